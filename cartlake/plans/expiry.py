"""Lake retention: drop old day partitions only when no data would be lost."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from cartlake.errors import ConcurrentWriteError, LayoutError
from cartlake.functions.times import Day, day_literal, parse_day
from cartlake.operators.conform import is_loadable
from cartlake.operators.totals import sum_by_key, union_by_name
from cartlake.schema import KAFKA_POSITION_COLUMNS
from cartlake.sources.day_table import DayTable, collect_by_day, collect_distinct_days
from cartlake.sources.lake import mark_expired
from cartlake.sources.scratch import materialize

KEPT, HELD, EXPIRED = "kept", "held", "expired"


def expire_days(
    lake: DayTable, events: DataFrame, quarantine: DayTable, first_kept: Day | date
) -> DataFrame:
    """Drop lake partitions before `first_kept` whose loadable events are all present in the warehouse `events`.

    Unloadable rows are first copied unchanged to `quarantine`. A day with missing events is `held` until it has
    been reloaded; later days and undated rows are `kept`. Neither is rewritten. Returns one row per lake day.

    Loads skip expired days, since late-arriving rows would otherwise overwrite the whole warehouse partition.
    Merge such rows by event id instead.
    """
    is_past_retention = col("event_date") < day_literal(parse_day(first_kept))
    if quarantine.root.path == lake.root.path:
        raise LayoutError("the quarantine needs a folder of its own")
    for table in (lake, quarantine):
        table.prepare_to_write()
    rows = lake.read()
    status = when(
        is_past_retention, when(col("missing_ids") > 0, HELD).otherwise(EXPIRED)
    ).otherwise(KEPT)
    counts_before = materialize(
        sum_by_key(
            ["event_date"],
            _find_missing_ids(rows, events),
            _row_indicators(rows, "rows_before"),
        )
    )
    expired_counts = {
        day: stats.rows_before
        for day, stats in collect_by_day(
            counts_before.filter(status == EXPIRED)
        ).items()
    }
    _save_unloadable(lake, quarantine, expired_counts)
    _drop_days_if_unchanged(lake, expired_counts)
    indicators_after = _row_indicators(lake.read(), "rows_after"), _row_indicators(
        quarantine.read(), "quarantined_rows"
    )
    daily_counts = sum_by_key(["event_date"], counts_before, *indicators_after).filter(
        "rows_before > 0"
    )
    return daily_counts.select(
        "event_date",
        status.alias("status"),
        "missing_ids",
        "rows_before",
        "rows_after",
        "quarantined_rows",
    )


def _row_indicators(rows: DataFrame, output_column: str) -> DataFrame:
    return rows.select("event_date", lit(1).alias(output_column))


def _find_missing_ids(lake_rows: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per loadable event id missing from the same day in `events`.

    Unlike an anti join, grouping collapses duplicates before the shuffle.
    """
    keys = ("event_date", "event_id")
    combined = union_by_name(
        lake_rows.filter(is_loadable()).select(*keys),
        events.select(*keys, lit(True).alias("stored")),
    )
    return _row_indicators(
        combined.groupBy(*keys)
        .agg(count("stored").alias("stored"))
        .filter("stored = 0"),
        "missing_ids",
    )


def _save_unloadable(
    lake: DayTable, quarantine: DayTable, days: Collection[Day]
) -> None:
    """Upsert unloadable rows into `quarantine` by Kafka position, so reruns are idempotent and late rows are appended."""
    unloadable_rows = lake.read(days).filter(~is_loadable())
    positions = unloadable_rows.select(*KAFKA_POSITION_COLUMNS).distinct()
    quarantine.rewrite_days(
        collect_distinct_days(unloadable_rows),
        lambda existing: union_by_name(
            existing.join(positions, list(KAFKA_POSITION_COLUMNS), "left_anti"),
            unloadable_rows,
        ),
    )


def _drop_days_if_unchanged(lake: DayTable, expected_counts: Mapping[Day, int]) -> None:
    """Drop the given day partitions in one step, or raise if any row count has changed since it was checked."""

    def verify_and_expire(stored_rows: DataFrame) -> DataFrame:
        if {
            day: stats["count"]
            for day, stats in collect_by_day(
                stored_rows.groupBy("event_date").count()
            ).items()
        } != expected_counts:
            raise ConcurrentWriteError(
                f"{lake.path} received rows for days that were due to expire; nothing was dropped"
            )
        mark_expired(lake, expected_counts)
        return stored_rows.limit(0)

    lake.rewrite_days(expected_counts.keys(), verify_and_expire)
