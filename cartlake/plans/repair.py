"""Repair warehouse drift by reconciling events with the lake and aggregate states with events."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    every,
    lit,
    size,
    struct,
    when,
)

from cartlake.errors import CountMismatch
from cartlake.functions.events import count_where, all_not_null
from cartlake.functions.times import Day, on_days, lookup_by_day
from cartlake.operators.amplify import validate_multiplier
from cartlake.operators.conform import is_loadable, get_loadable_rows, with_load_time
from cartlake.operators.layout import ROW_HASH, repartition_by_day_size, with_row_hash
from cartlake.operators.skew import find_hot_keys, prefilter_by_keys
from cartlake.operators.states import (
    build_states,
    aggregate_event_bitmaps,
    finalize_states,
)
from cartlake.operators.totals import sum_by_key, union_by_name
from cartlake.plans.load import load_days
from cartlake.reports.reconciliation import compare_sums, sums_match
from cartlake.schema import KAFKA_POSITION_COLUMNS, EVENT_FIELDS
from cartlake.sources.day_table import DayTable, collect_by_day, collect_distinct_days
from cartlake.sources.scratch import materialize
from cartlake.sources.warehouse import Warehouse


def reload_stale_days(
    lake_rows: DataFrame,
    warehouse: Warehouse,
    multiplier: int = 1,
    candidate_days: Collection[Day] | None = None,
) -> DataFrame:
    """Reload days whose row count differs from that expected from the lake, and report all days before and after.

    Late-arriving events are missing from a loaded day until it is reloaded. Days with an interrupted load are also
    reloaded. Each day reuses the multiplier of its last load; `multiplier` is the default for days with no recorded
    load. If `candidate_days` is given, only those days are checked.
    """
    validate_multiplier(multiplier)
    recorded = warehouse.loads.multipliers()
    multiplier_col = (
        coalesce(lookup_by_day(recorded), lit(multiplier))
        if recorded
        else lit(multiplier)
    )
    lake_rows = (
        lake_rows
        if candidate_days is None
        else lake_rows.filter(on_days(candidate_days))
    )
    expected = lake_rows.filter(is_loadable()).select(
        "event_date", multiplier_col.alias("due")
    )
    before = materialize(
        sum_by_key(
            ["event_date"],
            _partial_day_metrics(warehouse.events.read(candidate_days), "_before"),
            expected,
        )
    )
    is_stale = (col("due") > 0) & (
        (col("due") != col("rows_before")) | on_days(warehouse.loads.unfinished())
    )
    stale_days = {
        day: recorded.get(day, multiplier)
        for day in collect_distinct_days(before.filter(is_stale))
    }
    loads = []
    for day_multiplier in set(stale_days.values()):
        loads += load_days(
            lake_rows,
            warehouse,
            [day for day in stale_days if stale_days[day] == day_multiplier],
            day_multiplier,
        )
    if mismatched_loads := [load for load in loads if load.stored != load.expected]:
        raise CountMismatch(
            f"reloaded days do not hold what was written: {mismatched_loads}"
        )
    metrics = ("rows", "dau", "revenue")
    unchanged = {
        f"{name}_after": when(~is_stale, col(f"{name}_before")) for name in metrics
    }
    report = sum_by_key(
        ["event_date"],
        before.withColumns(unchanged),
        _partial_day_metrics(warehouse.events.read(stale_days), "_after"),
    )
    return report.select(
        "event_date",
        is_stale.alias("reloaded"),
        *(f"{name}_{suffix}" for name in metrics for suffix in ("before", "after")),
    )


def merge_late_events(
    lake_rows: DataFrame, events: DayTable
) -> tuple[DataFrame, list[Day]]:
    """Upsert lake rows into an unamplified event table by event id, rewriting only the day partitions that change.

    The latest message for an id replaces all of its existing rows, in any partition. Returns a per-day report and the
    days to pass to `rebuild_states`. These include unchanged days, since an interrupted merge may have modified them.
    """
    candidates = materialize(_get_upsert_candidates(lake_rows, events.read()))
    changed = candidates.filter("changed")
    affected_days = candidates.selectExpr(
        "explode(array_union(stored_on, array(event_date))) AS event_date",
        "1 AS winners",
        "int(changed) AS changes",
    )
    day_counts = collect_by_day(
        sum_by_key(
            ["event_date"],
            affected_days,
            events.read().selectExpr("event_date", "1 AS stored"),
        )
    )
    day_sizes = {
        day: max(counts.winners, counts.stored)
        for day, counts in day_counts.items()
        if counts.changes
    }

    def upsert(existing: DataFrame) -> DataFrame:
        hot_keys = find_hot_keys(existing, ["event_id"])
        salted = hot_keys.salted(with_row_hash(existing), spread_by=ROW_HASH)
        unchanged = salted.join(
            hot_keys.repeated(changed), hot_keys.join_columns, "left_anti"
        )
        return repartition_by_day_size(
            union_by_name(unchanged, with_load_time(with_row_hash(changed))), day_sizes
        )

    events.rewrite_days(day_sizes.keys(), upsert, arranged=True)
    is_new = size("stored_on") == 0
    upsert_counts = candidates.groupBy("event_date").agg(
        count_where(is_new).alias("inserted"), count_where(~is_new).alias("replaced")
    )
    report = sum_by_key(
        ["event_date"], upsert_counts, _partial_day_metrics(events.read())
    ).selectExpr(
        "event_date",
        "inserted",
        "replaced",
        "rows - inserted - replaced AS kept",
        "dau",
        "revenue",
    )
    return report, [day for day, counts in day_counts.items() if counts.winners]


def repair_states(events: DataFrame, states: DayTable) -> DataFrame:
    """Rebuild the aggregate states for days where an event count or the revenue does not match the events."""
    before = materialize(
        compare_sums(events, states.read())
        .groupBy("event_date")
        .agg(
            every(sums_match()).alias("intact"),
            F.sum("agg_events").alias("events_before"),
            F.sum("stored_revenue").alias("revenue_before"),
        )
        .filter(~col("intact"))
        .drop("intact")
    )
    mismatched_days = collect_distinct_days(before)
    rebuild_states(events, states, mismatched_days)
    after = finalize_states(states.read(mismatched_days), ["event_date"]).selectExpr(
        "event_date",
        "views + carts + purchases AS events_after",
        "revenue AS revenue_after",
        "users AS dau_after",
        "buyers AS buyers_after",
    )
    return sum_by_key(["event_date"], before, after).select(
        "event_date",
        "events_before",
        "events_after",
        "revenue_before",
        "revenue_after",
        "dau_after",
        "buyers_after",
    )


def rebuild_states(events: DataFrame, states: DayTable, days: Collection[Day]) -> None:
    """Recompute and overwrite the aggregate states for `days`, clearing any day that has no events."""
    if days:
        source = events.filter(on_days(days))
        states.replace_days(build_states(source))
        states.clear_days(set(days).difference(collect_distinct_days(source)))


def _get_upsert_candidates(lake_rows: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Return the latest loadable message per event id, its existing partitions (`stored_on`) and a `changed` flag."""
    payload = struct(*EVENT_FIELDS[1:], "event_date")
    incoming = get_loadable_rows(lake_rows).select(
        "event_id",
        struct(*KAFKA_POSITION_COLUMNS, payload.alias("event")).alias("offer"),
    )
    latest = F.max("offer")["event"]
    return (
        union_by_name(
            incoming,
            prefilter_by_keys(stored_events, incoming, ["event_id"]).select(
                "event_id", payload.alias("stored")
            ),
        )
        .groupBy("event_id")
        .agg(
            latest.alias("event"),
            collect_set("stored.event_date").alias("stored_on"),
            ((count("stored") != 1) | (F.max("stored") != latest)).alias("changed"),
        )
        .filter(all_not_null("event"))
        .select("event_id", "event.*", "stored_on", "changed")
    )


def _partial_day_metrics(events: DataFrame, suffix: str = "") -> DataFrame:
    """Return partial aggregates of row count, distinct users and revenue, to be summed per day."""
    return aggregate_event_bitmaps(
        events, ["event_date"], count("*").alias("rows")
    ).selectExpr(
        "event_date",
        f"rows AS rows{suffix}",
        f"bit_count(users) AS dau{suffix}",
        f"revenue AS revenue{suffix}",
    )
