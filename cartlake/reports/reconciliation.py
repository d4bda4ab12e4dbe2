"""Reconciliation checks between the lake and the warehouse, and between the warehouse and its aggregate states."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    greatest,
    lit,
    unix_micros,
    when,
)

from cartlake.functions.events import (
    FUNNEL_STEPS,
    count_where,
    funnel_counts,
    is_event_type,
    all_not_null,
    purchase_revenue,
)
from cartlake.functions.numbers import ratio
from cartlake.functions.times import Day, parse_iso_timestamp, lookup_by_day, utc_date
from cartlake.operators.amplify import DEFAULT_MULTIPLIER, amplify
from cartlake.operators.conform import is_loadable, get_loadable_rows, rejected_rows
from cartlake.operators.idsets import bitmap_union_agg
from cartlake.operators.states import (
    ID_LIST_COLUMNS,
    STATE_KEY,
    SUM_COLUMNS,
    state_event_count,
    aggregate_event_bitmaps,
    finalize_states,
    merge_state_bitmaps,
)
from cartlake.operators.totals import sum_by_key, union_by_name
from cartlake.schema import (
    EVENT_FIELDS,
    EVENT_TYPE_PERCENT,
    EVENT_TYPES,
    MAX_PRICE,
    MIN_PRICE,
    PURCHASE,
)
from cartlake.sources.scratch import create_small_df

EXPECTED_AVG_CHECK = (MIN_PRICE + MAX_PRICE) / 2


def daily_totals(events: DataFrame, states: DataFrame) -> DataFrame:
    """Return `raw_events` and the states' `agg_events`, `revenue` and `state_rows` for each day in either table."""
    return sum_by_key(
        ["event_date"],
        events.select("event_date", lit(1).alias("raw_events")),
        states.select(
            "event_date",
            state_event_count().alias("agg_events"),
            "revenue",
            lit(1).alias("state_rows"),
        ),
    )


def raw_vs_aggregate_check(
    events: DataFrame, states: DataFrame, strict: bool = False
) -> DataFrame:
    """Compare raw and aggregated event counts per day. Days missing from one table are included only if `strict`."""
    totals = daily_totals(events, states)
    in_both_tables = (col("raw_events") > 0) & (col("state_rows") > 0)
    if not strict:
        totals = totals.filter(in_both_tables)
    counts_match = in_both_tables & (col("raw_events") == col("agg_events"))
    return totals.select(
        "event_date", "raw_events", "agg_events", counts_match.alias("ok")
    ).orderBy("event_date")


def reconciled_metrics(events: DataFrame, states: DataFrame) -> DataFrame:
    """Return daily metrics from the states, flagging whether the three funnel counts sum to the raw event count."""
    return sum_by_key(
        ["event_date"],
        events.select("event_date", lit(1).alias("raw_events")),
        finalize_states(
            states, ["event_date"], ["users", *SUM_COLUMNS]
        ).withColumnRenamed("users", "dau"),
    ).withColumn("ok", _sum_columns(FUNNEL_STEPS) == col("raw_events"))


def compare_sums(events: DataFrame, states: DataFrame) -> DataFrame:
    """Return the events' additive measures per day and category, alongside their `stored_` values from the states."""
    agg_exprs = [
        count("*").alias("raw_events"),
        *funnel_counts(),
        purchase_revenue().alias("revenue"),
    ]
    return sum_by_key(
        STATE_KEY,
        events.groupBy(*STATE_KEY).agg(*agg_exprs),
        _select_stored_sums(states),
    )


def sums_match() -> Column:
    """Return a predicate that is true when the stored and recomputed sums in a `compare_sums` row all match."""
    return reduce(and_, (col(name) == col(f"stored_{name}") for name in SUM_COLUMNS))


def aggregate_strict_check(events: DataFrame, states: DataFrame) -> DataFrame:
    """Reconcile every measure and id set in the states with the events, including keys missing from one side."""
    stored_bitmaps = merge_state_bitmaps(states, STATE_KEY).withColumnsRenamed(
        {name: f"stored_{name}" for name in ID_LIST_COLUMNS}
    )
    id_diff_counts = (
        bit_count(
            bitmap_union_agg(name).bitwiseXOR(bitmap_union_agg(f"stored_{name}"))
        ).alias(name)
        for name in ID_LIST_COLUMNS
    )
    bitmap_comparison = (
        union_by_name(
            aggregate_event_bitmaps(events, STATE_KEY, count("*").alias("raw_events")),
            stored_bitmaps,
        )
        .groupBy(*STATE_KEY, "word")
        .agg(
            *id_diff_counts,
            *(F.sum(name).alias(name) for name in ("raw_events", *SUM_COLUMNS)),
        )
        .drop("word")
    )
    unknown_count = col("raw_events") - _sum_columns(FUNNEL_STEPS)
    in_both_tables = (col("raw_events") > 0) & (col("state_rows") > 0)
    return sum_by_key(STATE_KEY, bitmap_comparison, _select_stored_sums(states)).select(
        *STATE_KEY,
        "raw_events",
        unknown_count.alias("unknown_events"),
        "agg_events",
        col("revenue").alias("raw_revenue"),
        col("stored_revenue").alias("agg_revenue"),
        col("users").alias("user_differences"),
        col("buyers").alias("buyer_differences"),
        (
            in_both_tables
            & sums_match()
            & (unknown_count == 0)
            & (_sum_columns(ID_LIST_COLUMNS) == 0)
        ).alias("ok"),
    )


def stale_day_report(
    lake_rows: DataFrame,
    events: DataFrame,
    multipliers: Mapping[Day, int] | None = None,
) -> DataFrame:
    """Compare the warehouse with the lake's loadable rows per day, by row count and event id.

    `multipliers` gives each day's expected warehouse rows per lake row (default 1). Amplified copies have their own
    ids, which count towards `foreign_ids`.
    """
    multiplier = coalesce(lookup_by_day(multipliers), lit(1)) if multipliers else lit(1)
    lake_count = col("lake_rows")
    warehouse_count = col("warehouse_rows")
    counts_by_id = sum_by_key(
        ["event_date", "event_id"],
        lake_rows.filter(is_loadable()).select(
            "event_date", "event_id", lit(1).alias("lake_rows")
        ),
        events.select("event_date", "event_id", lit(1).alias("warehouse_rows")),
    )
    status = (
        when(warehouse_count == 0, "not_loaded")
        .when(lake_count == 0, "no_source")
        .when(col("missing_ids") > 0, "stale")
        .when(
            (lake_count * multiplier != warehouse_count)
            | (col("foreign_ids") > lake_count * (multiplier - 1)),
            "mismatch",
        )
        .otherwise("current")
    )
    return (
        counts_by_id.groupBy("event_date")
        .agg(
            F.sum(lake_count).alias("lake_rows"),
            F.sum(warehouse_count).alias("warehouse_rows"),
            count_where(warehouse_count == 0).alias("missing_ids"),
            count_where(lake_count == 0).alias("foreign_ids"),
        )
        .withColumn("status", status)
    )


def rejected_row_summary(lake_rows: DataFrame) -> DataFrame:
    """Count rejected lake rows per day and reason, with the purchases and revenue excluded from the metrics."""
    return (
        rejected_rows(lake_rows)
        .groupBy("event_date", "reject_reason")
        .agg(
            count("*").alias("rejected_rows"),
            count_where(is_event_type(PURCHASE)).alias("purchases"),
            purchase_revenue().alias("missed_revenue"),
        )
    )


def amplification_check(
    lake_rows: DataFrame, multiplier: int = DEFAULT_MULTIPLIER
) -> DataFrame:
    """Amplify the loadable rows and compare daily totals with the source, to validate the copies before a load.

    A day is `ok` if its rows, users, funnel counts and revenue all scale by exactly the multiplier, which preserves
    conversion rates and average order value, and every copy has the same UTC date as its source row.
    """

    def aggregate_stage(
        events: DataFrame, stage: str, *extra_aggs: Column
    ) -> DataFrame:
        bitmaps = aggregate_event_bitmaps(
            events, ["event_date"], count("*").alias("rows"), *extra_aggs
        )
        partial_totals = bitmaps.withColumn("users", bit_count("users")).drop(
            "word", "buyers"
        )
        return partial_totals.withColumnsRenamed(
            {name: f"{stage}_{name}" for name in measures}
        )

    measures = ("rows", "users", *SUM_COLUMNS)
    stages = ("source", "amplified")
    source = get_loadable_rows(lake_rows)
    date_mismatch_count = count_where(
        utc_date("event_ts") != utc_date("source_ts")
    ).alias("rows_off_day")
    totals = sum_by_key(
        ["event_date"],
        aggregate_stage(source, "source"),
        aggregate_stage(amplify(source, multiplier), "amplified", date_mismatch_count),
    )
    scaling_checks = (
        col(f"amplified_{name}") == col(f"source_{name}") * multiplier
        for name in measures
    )
    return totals.select(
        "event_date",
        *(
            f"{stage}_{name}"
            for name in ("rows", "users", "revenue")
            for stage in stages
        ),
        "rows_off_day",
        reduce(and_, scaling_checks, col("rows_off_day") == 0).alias("ok"),
    )


def delivery_audit(outbox: DataFrame, lake_rows: DataFrame) -> DataFrame:
    """Compare sent and stored values per event field. The lake must contain only events from `outbox`.

    Values are matched by event id and content, counting duplicates, so a changed value is both lost and
    unexpected. Ingestion is lossy by design: ids that overflow 32 bits, non-finite prices and unparseable timestamps
    become null.
    """

    def unpivot_fields(df: DataFrame, event_ts: Column, count_col: str) -> DataFrame:
        string_cols = {field: col(field).cast("string") for field in EVENT_FIELDS} | {
            "event_ts": event_ts
        }
        wide_df = df.select(
            col("event_id").alias("event"),
            *(column.alias(field) for field, column in string_cols.items()),
        )
        return wide_df.unpivot("event", None, "field_name", "value").withColumn(
            count_col, all_not_null("value").cast("int")
        )

    sent_event_ts = coalesce(
        unix_micros(parse_iso_timestamp(col("event_ts"))).cast("string"), "event_ts"
    )
    stored_values = unpivot_fields(
        lake_rows, unix_micros("event_ts").cast("string"), "stored_values"
    )
    value_counts = sum_by_key(
        ["event", "field_name", "value"],
        unpivot_fields(outbox, sent_event_ts, "sent_values"),
        stored_values,
    )
    count_diff = col("stored_values") - col("sent_values")
    mismatch_cols = {
        "lost_values": greatest(-count_diff, lit(0)),
        "unexpected_values": greatest(count_diff, lit(0)),
    }
    fields_df = create_small_df(
        outbox.sparkSession, [(field,) for field in EVENT_FIELDS], field_name="string"
    )
    return sum_by_key(
        ["field_name"],
        fields_df,
        value_counts.withColumns(mismatch_cols).drop("event", "value"),
    )


def event_mix_check(events: DataFrame) -> DataFrame:
    """Measure each day's deviation from the expected event type distribution and average order value."""
    event_count = col("events")

    def chi_square_term(step: str) -> Column:
        """Return the step's chi-square term, computed with percentages so that a perfect match gives exactly 0."""
        expected = event_count * EVENT_TYPE_PERCENT[FUNNEL_STEPS[step]]
        return F.pow(col(step) * 100 - expected, 2) / (expected * 100.0)

    return (
        events.filter(is_event_type(*EVENT_TYPES))
        .groupBy("event_date")
        .agg(
            count("*").alias("events"),
            *funnel_counts(),
            purchase_revenue().alias("revenue"),
        )
        .select(
            "event_date",
            event_count,
            ratio("views", event_count).alias("view_share"),
            ratio("carts", event_count).alias("cart_share"),
            ratio("purchases", event_count).alias("purchase_share"),
            reduce(add, map(chi_square_term, FUNNEL_STEPS)).alias("chi_square"),
            (ratio("revenue", "purchases") / EXPECTED_AVG_CHECK).alias("check_ratio"),
        )
    )


def _select_stored_sums(states: DataFrame) -> DataFrame:
    stored_cols = [
        col(column).alias(f"stored_{name}") for name, column in SUM_COLUMNS.items()
    ]
    return states.select(
        *STATE_KEY,
        lit(1).alias("state_rows"),
        state_event_count().alias("agg_events"),
        *stored_cols,
    )


def _sum_columns(columns: Sequence[str]) -> Column:
    return reduce(add, map(col, columns))
