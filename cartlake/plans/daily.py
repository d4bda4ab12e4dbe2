"""Daily load and backfill jobs. A scheduler triggers them, and each job determines which days to load."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, date_sub

from cartlake.functions.times import Day, day_range, on_days, shift_day, utc_date
from cartlake.operators.amplify import DEFAULT_MULTIPLIER, validate_multiplier
from cartlake.operators.totals import sum_by_key
from cartlake.plans.load import (
    FAILED,
    LOADED,
    SKIPPED,
    DayLoad,
    profile_lake_days,
    load_days_with_retries,
)
from cartlake.reports.metrics import day_metrics
from cartlake.reports.reconciliation import daily_totals
from cartlake.sources.day_table import DayTable, collect_distinct_days
from cartlake.sources.lake import read_complete_days
from cartlake.sources.scratch import create_small_df
from cartlake.sources.warehouse import Warehouse

# Retry a failed daily load once, after one minute.
MAX_RETRIES = 1
RETRY_DELAY_SECONDS = 60.0

PRESENT = "present"

_RUN_STATUS = {LOADED: "success", SKIPPED: SKIPPED, FAILED: FAILED}


def target_day(run_time: datetime) -> Day:
    """Return the day to load: the UTC day before `run_time`. A naive datetime is treated as UTC."""
    utc_time = run_time.astimezone(UTC) if run_time.tzinfo else run_time
    return shift_day(utc_time.date().isoformat(), -1)


def with_target_day(runs: DataFrame) -> DataFrame:
    """Add each run's `target_day`. Manual runs have no data interval, so they fall back to `run_after`."""
    return runs.withColumn(
        "target_day", date_sub(utc_date(coalesce("data_interval_end", "run_after")), 1)
    )


def run_day(
    lake: DayTable,
    warehouse: Warehouse,
    run_time: datetime,
    multiplier: int = DEFAULT_MULTIPLIER,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> tuple[DayLoad, dict | None]:
    """Load the day before `run_time` and return the load report and, on success, the day's metrics.

    A day missing from the lake is skipped without raising an error or writing anything.
    """
    day = target_day(run_time)
    (report,) = load_days_with_retries(
        read_complete_days(lake, [day]),
        warehouse,
        [day],
        multiplier,
        MAX_RETRIES,
        retry_delay,
    )
    return report, (
        read_day_metrics(warehouse, [day]).first().asDict()
        if report.status == LOADED
        else None
    )


def run_days(
    runs: DataFrame,
    lake_rows: DataFrame,
    warehouse: Warehouse,
    multiplier: int = DEFAULT_MULTIPLIER,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Execute queued daily runs as a batch and return one row per run with its status and, on success, metrics.

    Runs with the same target day share a single load.
    """
    runs = with_target_day(runs).select("run_id", "target_day")
    reports = load_days_with_retries(
        lake_rows,
        warehouse,
        collect_distinct_days(runs, "target_day"),
        multiplier,
        MAX_RETRIES,
        retry_delay,
    )
    statuses = [(report.day, _RUN_STATUS[report.status]) for report in reports]
    metrics = read_day_metrics(
        warehouse, [report.day for report in reports if report.status == LOADED]
    )
    return (
        runs.join(
            create_small_df(
                warehouse.spark, statuses, target_day="date", status="string"
            ),
            "target_day",
        )
        .join(metrics, "target_day", "left")
        .select("run_id", "target_day", "status", *metrics.columns[1:])
    )


def backfill(
    lake_rows: DataFrame,
    warehouse: Warehouse,
    first_day: str | date,
    last_day: str | date,
    multiplier: int = DEFAULT_MULTIPLIER,
) -> DataFrame:
    """Load the days in a range that have no warehouse rows or an interrupted load, and report on every day.

    Days written by this backfill reuse the counts from their load reports. Only the other days are scanned for counts.
    """
    days = day_range(first_day, last_day)
    validate_multiplier(multiplier)
    status_by_day = dict.fromkeys(
        set(collect_distinct_days(warehouse.events.read(days)))
        - warehouse.loads.unfinished(),
        PRESENT,
    )
    missing_days = [day for day in days if day not in status_by_day]
    reports = load_days_with_retries(lake_rows, warehouse, missing_days, multiplier)
    status_by_day |= {report.day: report.status for report in reports}
    load_counts = {
        report.day: (
            report.day,
            report.lake_rows,
            report.rejected_rows,
            report.stored,
            report.counted,
        )
        for report in reports
        if report.expected
    }
    days_to_scan = [day for day in days if day not in load_counts]
    count_columns = ["lake_rows", "unloadable_rows", "raw_events", "agg_events"]
    daily_counts = sum_by_key(
        ["event_date"],
        create_small_df(
            warehouse.spark,
            list(load_counts.values()),
            event_date="date",
            **dict.fromkeys(count_columns, "bigint")
        ),
        profile_lake_days(lake_rows.filter(on_days(days_to_scan))),
        daily_totals(
            warehouse.events.read(days_to_scan), warehouse.states.read(days_to_scan)
        ),
    )
    return (
        create_small_df(
            warehouse.spark,
            list(status_by_day.items()),
            event_date="date",
            status="string",
        )
        .join(daily_counts.select("event_date", *count_columns), "event_date", "left")
        .fillna(0, count_columns)
    )


def read_day_metrics(warehouse: Warehouse, days: list[Day]) -> DataFrame:
    """Return one metrics row for each of `days`, reading only those days' stored states."""
    target_days = create_small_df(
        warehouse.spark, [(day,) for day in days], target_day="date"
    )
    return day_metrics(warehouse.states.read(days), target_days)
