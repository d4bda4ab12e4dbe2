"""Load lake days into the warehouse: amplify the rows, overwrite the event and state partitions, and reconcile.

Days are independent, so loading several in one distributed job gives the same result as loading them one by one.
A load only overwrites whole day partitions from the lake, so it is safe to rerun after any failure.
"""

import logging
import time
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from cartlake.errors import CountMismatch, EmptyDayError
from cartlake.functions.events import count_where, all_not_null
from cartlake.functions.times import Day, on_days, parse_day, lookup_by_day
from cartlake.operators.amplify import (
    DEFAULT_MULTIPLIER,
    validate_multiplier,
    make_copies,
    user_step,
    with_seeds,
)
from cartlake.operators.conform import (
    is_loadable,
    get_loadable_rows,
    rejected_rows,
    with_load_time,
)
from cartlake.operators.layout import repartition_by_day_size
from cartlake.operators.states import build_states
from cartlake.reports.reconciliation import daily_totals
from cartlake.schema import KAFKA_POSITION_COLUMNS
from cartlake.session import run_concurrently
from cartlake.sources.day_table import collect_by_day
from cartlake.sources.warehouse import EVENT_SORT_COLUMNS, Warehouse

LOADED = "loaded"
SKIPPED = "skipped"
FAILED = "failed"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DayLoad:
    """Counts for one day's load: rows read from the lake, events expected, and events found in each table."""

    day: Day
    lake_rows: int = 0
    rejected_rows: int = 0
    expected: int = 0
    stored: int = 0
    counted: int = 0
    error: str | None = None

    @property
    def status(self) -> str:
        """The load status. Success requires a nonzero expected count that both tables match exactly."""
        if self.error is None and not self.lake_rows:
            return SKIPPED
        return LOADED if 0 < self.expected == self.stored == self.counted else FAILED

    def raise_unless_loaded(self) -> None:
        if self.status == SKIPPED:
            raise EmptyDayError(f"the lake has no events on {self.day}")
        if self.status == FAILED:
            raise CountMismatch(f"the load does not reconcile: {self}")


def load_day(
    lake_rows: DataFrame,
    warehouse: Warehouse,
    day: str | date,
    multiplier: int = DEFAULT_MULTIPLIER,
) -> DayLoad:
    """Load one day into the warehouse.

    Raises `EmptyDayError` before any write if the day is empty, and `CountMismatch` if reconciliation fails.
    An unknown event type is stored but not counted in any state, so it fails the load; writes are not rolled back.
    """
    (report,) = load_days(lake_rows, warehouse, [parse_day(day)], multiplier)
    report.raise_unless_loaded()
    return report


def load_days(
    lake_rows: DataFrame,
    warehouse: Warehouse,
    days: Iterable[Day] | None,
    multiplier: int = DEFAULT_MULTIPLIER,
) -> list[DayLoad]:
    """Load `days`, or all days in `lake_rows`, and report on each. Days without loadable rows are not overwritten."""
    validate_multiplier(multiplier)
    days = None if days is None else sorted(set(days))
    rows = lake_rows.filter(
        all_not_null("event_date") if days is None else on_days(days)
    )
    profiles = collect_by_day(profile_lake_days(rows))
    loadable_profiles = {
        day: profile for day, profile in profiles.items() if _loadable_count(profile)
    }
    totals, _ = run_concurrently(
        warehouse.spark,
        lambda: _replace_days(rows, warehouse, loadable_profiles, multiplier),
        lambda: _quarantine_rejected_rows(rows, warehouse, profiles),
    )

    def build_report(day: Day) -> DayLoad:
        if day not in profiles:
            return DayLoad(day)
        profile = profiles[day]
        stored_totals = totals.get(day)
        counts = (
            (stored_totals.raw_events, stored_totals.agg_events)
            if stored_totals
            else ()
        )
        return DayLoad(
            day,
            profile.lake_rows,
            profile.unloadable_rows,
            _loadable_count(profile) * multiplier,
            *counts,
        )

    return [build_report(day) for day in (sorted(profiles) if days is None else days)]


def load_days_with_retries(
    lake_rows: DataFrame,
    warehouse: Warehouse,
    days: Iterable[Day],
    multiplier: int = DEFAULT_MULTIPLIER,
    max_retries: int = 0,
    retry_delay: float = 0.0,
) -> list[DayLoad]:
    """Like `load_days`, but report days that raise Spark or I/O errors as failed, and retry failed days."""
    reports = {
        report.day: report
        for report in _try_load_days(
            lake_rows, warehouse, sorted(set(days)), multiplier
        )
    }
    for _ in range(max_retries):
        if failed_days := [
            day for day, report in reports.items() if report.status == FAILED
        ]:
            log.warning("loading %s again in %s s", ", ".join(failed_days), retry_delay)
            time.sleep(retry_delay)
            reports |= {
                report.day: report
                for report in _try_load_days(
                    lake_rows, warehouse, failed_days, multiplier
                )
            }
    return list(reports.values())


def profile_lake_days(lake_rows: DataFrame) -> DataFrame:
    """Compute each day's total row count, unloadable row count, and maximum user id among loadable rows."""
    return lake_rows.groupBy("event_date").agg(
        count("*").alias("lake_rows"),
        count_where(~is_loadable()).alias("unloadable_rows"),
        F.max(when(is_loadable(), col("user_id"))).alias("largest_user"),
    )


def _loadable_count(profile: Row) -> int:
    return profile.lake_rows - profile.unloadable_rows


def _replace_days(
    lake_rows: DataFrame,
    warehouse: Warehouse,
    profiles: Mapping[Day, Row],
    multiplier: int,
) -> dict[Day, Row]:
    """Write both tables and read back their totals. States are built from the stored events, not the input query plan."""
    if not profiles:
        return {}
    with warehouse.loads.recording(profiles, multiplier):
        warehouse.events.replace_days(
            with_load_time(_amplify_loadable_rows(lake_rows, profiles, multiplier)),
            arranged=True,
        )
        stored_events = warehouse.events.read(profiles)
        warehouse.states.replace_days(build_states(stored_events))
    return collect_by_day(daily_totals(stored_events, warehouse.states.read(profiles)))


def _amplify_loadable_rows(
    lake_rows: DataFrame, profiles: Mapping[Day, Row], multiplier: int
) -> DataFrame:
    """Return amplified copies of the loadable rows, in partitions of roughly equal size.

    Source rows are shuffled and sorted before amplification, so the copies are never shuffled and reach the writer's
    sort in long presorted runs. Adjacent user ids share a file regardless of how many tasks write their day, so
    their events are combined map-side before the shuffle that builds the states.
    """
    rows_per_day = {
        day: _loadable_count(profile) * multiplier
        for day, profile in sorted(profiles.items())
    }
    source_rows = repartition_by_day_size(
        with_seeds(get_loadable_rows(lake_rows).drop(*KAFKA_POSITION_COLUMNS)),
        rows_per_day,
        order=EVENT_SORT_COLUMNS,
    )
    user_id_step = user_step(
        lookup_by_day({day: profile.largest_user for day, profile in profiles.items()})
    )
    return make_copies(
        source_rows.sortWithinPartitions("event_date", *EVENT_SORT_COLUMNS),
        multiplier,
        user_id_step,
    )


def _quarantine_rejected_rows(
    lake_rows: DataFrame, warehouse: Warehouse, profiles: Mapping[Day, Row]
) -> None:
    clean_days = [
        day for day, profile in profiles.items() if not profile.unloadable_rows
    ]
    if clean_days:
        warehouse.rejects.clear_days(clean_days)
    if len(clean_days) < len(profiles):
        warehouse.rejects.replace_days(rejected_rows(lake_rows))


def _try_load_days(
    lake_rows: DataFrame, warehouse: Warehouse, days: list[Day], multiplier: int
) -> list[DayLoad]:
    try:
        return load_days(lake_rows, warehouse, days, multiplier)
    except (PySparkException, Py4JJavaError, OSError) as error:
        log.exception("the load of %s broke off", ", ".join(days))
        if len(days) == 1:
            return [
                DayLoad(
                    days[0], error=f"{type(error).__name__}: {error}".splitlines()[0]
                )
            ]
    return [
        report
        for day in days
        for report in _try_load_days(lake_rows, warehouse, [day], multiplier)
    ]
