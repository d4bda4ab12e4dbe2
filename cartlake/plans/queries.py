"""Named batch job entry points. Each job runs on scratch copies of the exported tables (see `ExportTables`)."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartlake.errors import CountMismatch, EmptyDayError
from cartlake.operators.amplify import amplify
from cartlake.operators.conform import conform_rows
from cartlake.operators.messages import encode_events
from cartlake.operators.states import STATE_KEY, finalize_states
from cartlake.plans import daily, erasure, expiry, load, maintenance, repair
from cartlake.reports.load_history import run_coverage
from cartlake.reports.metrics import day_metrics
from cartlake.schema import DEDUPLICATED_EVENTS, EVENT_FIELDS
from cartlake.session import run_concurrently
from cartlake.sources.lake import lake_table
from cartlake.sources.scratch import unique_scratch_path
from cartlake.sources.tables import ExportTables
from cartlake.sources.topic import FolderTopic
from cartlake.sources.warehouse import Warehouse

LOAD_DAY = "2026-10-05"
BACKFILL_FIRST_DAY = "2026-09-05"
BACKFILL_LAST_DAY = "2026-10-09"
ERASURE_CUTOFF = "2026-10-01"
FIRST_KEPT_DAY = "2026-09-24"

log = logging.getLogger(__name__)


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in shared scratch storage."""
    return Warehouse.at(spark, unique_scratch_path(spark, "warehouse"))


def create_warehouse_copy(tables: ExportTables) -> Warehouse:
    """Copy the exported events and aggregate states into a warehouse that jobs can modify."""
    warehouse = create_empty_warehouse(tables.spark)
    run_concurrently(
        tables.spark,
        lambda: warehouse.events.append(tables.warehouse(), arranged=True),
        lambda: warehouse.states.append(tables.states(), arranged=True),
    )
    return warehouse


def publish_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox to a new three-partition topic and read the messages back as text.

    Messages are keyed by user, so each user's events go to the same partition and stay in order.
    """
    topic = FolderTopic(spark, unique_scratch_path(spark, "topic"))
    topic.publish(encode_events(ExportTables(spark, data_dir).outbox()))
    reader = spark.read.schema(
        "send_seq bigint, msg_key binary, msg_value binary, kafka_partition int"
    )
    string_casts = {name: col(name).cast("string") for name in ("msg_key", "msg_value")}
    return reader.parquet(topic.path).withColumns(string_casts)


def topic_snapshot_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a text snapshot of all messages in the topic and read it back.

    Verifies connectivity to the topic and storage, and preserves messages beyond the topic's retention period.
    """
    return maintenance.snapshot_topic(
        ExportTables(spark, data_dir).topic().read(),
        unique_scratch_path(spark, "snapshot"),
    )


def conform_warehouse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every lake row to the warehouse schema, with a reject reason for rows that cannot be loaded.

    This is a dry run of the load's type conversion that shows which rows would be rejected.
    """
    return conform_rows(ExportTables(spark, data_dir).lake())


def amplify_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate ten copies of every lake event.

    Produces a larger dataset with the same dates and distributions for load testing.
    """
    columns = [*EVENT_FIELDS, "event_date"]
    amplified = amplify(ExportTables(spark, data_dir).lake().select(*columns))
    return amplified.select("source_event_id", "source_ts", "copy_no", *columns)


def load_day_to_warehouse(
    spark: SparkSession, data_dir: str, day: str = LOAD_DAY
) -> DataFrame:
    """Load one day and return its warehouse rows. Empty-day and count mismatch errors are logged, not raised.

    The whole day partition is overwritten, so rerunning the load does not create duplicates.
    """
    tables = ExportTables(spark, data_dir)
    warehouse = create_warehouse_copy(tables)
    try:
        log.info("%s", load.load_day(tables.lake(), warehouse, day))
    except (EmptyDayError, CountMismatch) as exc:
        log.error("%s", exc)
    return warehouse.events.read([day])


def daily_run_with_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute all requested daily runs against an empty warehouse.

    Each run loads the previous day, retries once on failure, and reports that day's metrics.
    """
    tables = ExportTables(spark, data_dir)
    return daily.run_days(
        tables.runs(), tables.lake(), create_empty_warehouse(spark), retry_delay=0
    )


def day_metric_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each requested day's metrics from the stored aggregate states, without running a load.

    Days with no states are reported as zeros rather than omitted.
    """
    tables = ExportTables(spark, data_dir)
    return day_metrics(tables.states(), daily.with_target_day(tables.runs()))


def daily_run_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the runs that targeted each day and why any day is missing from the warehouse.

    Distinguishes days that need a backfill from days whose run failed or had no data to load.
    """
    tables = ExportTables(spark, data_dir)
    return run_coverage(
        daily.with_target_day(tables.runs()), tables.lake(), tables.warehouse()
    )


def backfill_missed_days(
    spark: SparkSession,
    data_dir: str,
    first_day: str = BACKFILL_FIRST_DAY,
    last_day: str = BACKFILL_LAST_DAY,
) -> DataFrame:
    """Backfill the days in a date range that are missing from the warehouse.

    Catches up after an outage in a single job, with the same result as loading each day separately.
    """
    tables = ExportTables(spark, data_dir)
    return daily.backfill(
        tables.lake(), create_warehouse_copy(tables), first_day, last_day
    )


def reload_stale_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the days whose warehouse row count differs from the lake's.

    Picks up late-arriving events, which would otherwise be missing from days that are already loaded.
    """
    tables = ExportTables(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    warehouse.events.append(tables.warehouse(), arranged=True)
    return repair.reload_stale_days(tables.lake(), warehouse)


def merge_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert lake rows into the warehouse event table by event id.

    Unlike a reload, this also applies corrections that move an event to another day.
    """
    tables = ExportTables(spark, data_dir)
    events = create_empty_warehouse(spark).events
    events.append(tables.warehouse(), arranged=True)
    report, _ = repair.merge_late_events(tables.lake(), events)
    return report


def repair_aggregate_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the aggregate states for days where they do not match the events.

    States are derived data, so they can always be recomputed from the events.
    """
    tables = ExportTables(spark, data_dir)
    states = create_empty_warehouse(spark).states
    states.append(tables.states(), arranged=True)
    return repair.repair_states(tables.warehouse(), states)


def compact_aggregate_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the partial aggregate states in place and return their finalized metrics.

    Every insert adds partial states, and every metric query has to scan all of them.
    """
    states = create_empty_warehouse(spark).states
    states.append(ExportTables(spark, data_dir).states(), arranged=True)
    maintenance.compact_states(states)
    return finalize_states(states.read(), STATE_KEY)


def lake_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the lake deduplicated by event id and read it back.

    Intended for analyses that must count a resent event only once. The raw lake is not modified.
    """
    target = lake_table(spark, unique_scratch_path(spark, "lake"), DEDUPLICATED_EVENTS)
    return maintenance.deduplicate_lake(ExportTables(spark, data_dir).lake(), target)


def erase_users(
    spark: SparkSession, data_dir: str, cutoff: str = ERASURE_CUTOFF
) -> DataFrame:
    """Erase users last seen before `cutoff` from the lake, event and state tables, and return a per-day report.

    Personal data must not be retained longer than needed, and the three tables must be consistent afterwards.
    """
    tables = ExportTables(spark, data_dir)
    users = erasure.lapsed_users(tables.lake(), tables.warehouse(), cutoff)
    return erasure.erase_users(
        users,
        *run_concurrently(
            spark, tables.lake_folders, lambda: create_warehouse_copy(tables)
        )
    )


def expire_lake_days(
    spark: SparkSession, data_dir: str, cutoff: str = FIRST_KEPT_DAY
) -> DataFrame:
    """Drop lake partitions before `cutoff` that are fully loaded into the warehouse, and report each day's status.

    Bounds the lake's size without data loss: rows that cannot be loaded are quarantined.
    """
    tables = ExportTables(spark, data_dir)
    quarantine = lake_table(spark, unique_scratch_path(spark, "quarantine"))
    return expiry.expire_days(
        tables.lake_folders(), tables.warehouse(), quarantine, cutoff
    )
