"""Job entry points for schedulers. Commands take paths and scalar arguments, write tables and print results."""

import inspect
import json
from collections.abc import Callable
from dataclasses import asdict
from datetime import UTC, datetime
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from cartlake.errors import CountMismatch, LayoutError
from cartlake.functions.times import Day, day_range
from cartlake.models import queries as model_queries
from cartlake.operators.amplify import DEFAULT_MULTIPLIER
from cartlake.operators.messages import decode_events, encode_events
from cartlake.plans import daily, erasure, expiry, maintenance, repair
from cartlake.plans.database_export import export_days
from cartlake.plans.load import FAILED, DayLoad, load_day
from cartlake.reports import queries as report_queries
from cartlake.schema import DEDUPLICATED_EVENTS, OUTBOX_EVENTS
from cartlake.sources import synthetic
from cartlake.sources.database import CONNECTIONS, DEFAULT_TABLE, DatabaseTable
from cartlake.sources.day_table import collect_distinct_days
from cartlake.sources.lake import DEFAULT_VIEW, lake_table, read_complete_days
from cartlake.sources.scratch import materialize
from cartlake.sources.tables import LiveTables, resolve_tables
from cartlake.sources.topic import open_topic
from cartlake.sources.warehouse import ROWS_PER_FILE, Warehouse
from cartlake.streaming.aggregate_view import start_aggregate_view
from cartlake.streaming.counters import HourlyFunnel, TrendingProducts, UserTotals
from cartlake.streaming.deduplicate import start_deduplication
from cartlake.streaming.ingest import progress_log, start_ingest, start_quarantine
from cartlake.streaming.journeys import CartMatches, UserSessions
from cartlake.streaming.late_days import LateDays
from cartlake.streaming.runner import (
    DEFAULT_TRIGGER,
    LiveView,
    run_until_signalled,
    start_foreach_batch,
)

_DEFAULT_SHOW_ROWS = 100
_MAX_SHOW_DAYS = 10_000


def _discover_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: query for name, query in functions if query.__module__ == module.__name__
    }


REPORTS = _discover_queries(report_queries) | _discover_queries(model_queries)
LIVE_VIEWS = {
    "hourly-funnel": HourlyFunnel,
    "trending-products": TrendingProducts,
    "user-totals": UserTotals,
    "user-sessions": UserSessions,
    "cart-matches": CartMatches,
    "late-days": LateDays,
}


def generate(
    spark: SparkSession,
    *,
    topic: str,
    count: int | None = None,
    rate: int = synthetic.EVENTS_PER_SECOND,
    checkpoint: str | None = None,
    trigger: str = "1 second",
    seed: int = 0,
) -> None:
    """Publish synthetic shop events to the topic, as a single batch or a continuous stream."""
    target = open_topic(spark, topic)
    if count:
        target.publish(
            encode_events(
                synthetic.generate_events(spark, count, datetime.now(UTC), seed)
            )
        )
    elif checkpoint:
        messages = encode_events(synthetic.stream_events(spark, rate, seed))
        run_until_signalled(
            start_foreach_batch(
                messages, lambda batch: target.publish(batch.rows), checkpoint, trigger
            )
        )
    else:
        raise ValueError("give a --count, or a --checkpoint for an endless stream")


def publish(spark: SparkSession, *, outbox: str, topic: str) -> None:
    """Publish outbox events to the topic as JSON messages keyed by user, and print the message count."""
    messages = encode_events(spark.read.schema(OUTBOX_EVENTS).parquet(outbox))
    _print_record({"messages": open_topic(spark, topic).publish(messages)})


def snapshot(spark: SparkSession, *, topic: str, out: str) -> None:
    """Save all topic messages as text, overwriting any previous snapshot, and verify the count."""
    _print_record(
        {
            "messages": maintenance.snapshot_topic(
                open_topic(spark, topic).read(), out
            ).count()
        }
    )


def ingest(
    spark: SparkSession,
    *,
    topic: str,
    lake: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    progress: str | None = None,
) -> None:
    """Stream events from the topic into the lake, writing each message exactly once.

    If the checkpoint is lost, restart with a new one: messages already in the lake are not written again.
    """
    log = progress_log(spark, progress) if progress else None
    run_until_signalled(
        start_ingest(
            open_topic(spark, topic), lake_table(spark, lake), checkpoint, trigger, log
        )
    )


def show_progress(
    spark: SparkSession, *, progress: str, show: int = _DEFAULT_SHOW_ROWS
) -> None:
    """Print the latest batches from the ingestion progress log to monitor consumer lag."""
    progress_log(spark, progress).read().orderBy(
        desc("batch_id"), "kafka_partition"
    ).show(show, truncate=False)


def quarantine(
    spark: SparkSession,
    *,
    topic: str,
    out: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> None:
    """Quarantine messages rejected by ingestion, with their raw bytes and rejection reason."""
    run_until_signalled(
        start_quarantine(open_topic(spark, topic), out, checkpoint, trigger)
    )


def load(
    spark: SparkSession,
    *,
    lake: str,
    warehouse: str,
    day: Day,
    multiplier: int = DEFAULT_MULTIPLIER,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Overwrite a warehouse partition with amplified lake rows. Fails if the day is empty or does not reconcile."""
    lake_events = read_complete_days(lake_table(spark, lake).existing(), [day])
    _print_load_result(
        load_day(
            lake_events, Warehouse.at(spark, warehouse, rows_per_file), day, multiplier
        )
    )


def daily_run(
    spark: SparkSession,
    *,
    lake: str,
    warehouse: str,
    moment: datetime | None = None,
    multiplier: int = DEFAULT_MULTIPLIER,
    rows_per_file: int = ROWS_PER_FILE,
    retry_delay: float = daily.RETRY_DELAY_SECONDS,
) -> None:
    """Load the day before --moment (default: now) and print its metrics. A day with no data is skipped."""
    source = lake_table(spark, lake).existing()
    target = Warehouse.at(spark, warehouse, rows_per_file)
    result, metrics = daily.run_day(
        source, target, moment or datetime.now(UTC), multiplier, retry_delay
    )
    _print_load_result(result, metrics=metrics)
    if result.status == FAILED:
        result.raise_unless_loaded()


def show_metrics(spark: SparkSession, *, warehouse: str, day: Day) -> None:
    """Print one day's metrics from the stored aggregate states without running a load."""
    source = Warehouse.at(spark, warehouse)
    source.states.existing()
    _print_record(daily.read_day_metrics(source, [day]).first().asDict())


def backfill(
    spark: SparkSession,
    *,
    lake: str,
    warehouse: str,
    first_day: Day,
    last_day: Day,
    multiplier: int = DEFAULT_MULTIPLIER,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Backfill missing warehouse partitions in a date range. Fails at the end if any day failed to load."""
    lake_events = read_complete_days(
        lake_table(spark, lake).existing(), day_range(first_day, last_day)
    )
    target = Warehouse.at(spark, warehouse, rows_per_file)
    results = materialize(
        daily.backfill(lake_events, target, first_day, last_day, multiplier)
    )
    _show_daily_results(results)
    if failed_days := collect_distinct_days(results.filter(col("status") == FAILED)):
        raise CountMismatch(
            f"these days did not load: {', '.join(sorted(failed_days))}"
        )


def reload_stale(
    spark: SparkSession,
    *,
    lake: str,
    warehouse: str,
    multiplier: int = DEFAULT_MULTIPLIER,
    first_day: Day | None = None,
    last_day: Day | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Reload partitions whose row counts no longer reconcile with the lake, e.g. after late-arriving events.

    Each partition keeps its original multiplier; --multiplier applies only to days that have never been loaded.
    """
    days = _days(first_day, last_day)
    lake_events = read_complete_days(lake_table(spark, lake).existing(), days)
    _show_daily_results(
        repair.reload_stale_days(
            lake_events, Warehouse.at(spark, warehouse, rows_per_file), multiplier, days
        )
    )


def merge_late(
    spark: SparkSession,
    *,
    lake: str,
    warehouse: str,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> None:
    """Upsert lake rows into an unamplified warehouse by event ID and rebuild the affected days' aggregate states.

    If interrupted, rerun it and then run repair-states to fix any day that an event had already been moved out of.
    """
    target = Warehouse.at(spark, warehouse)
    if amplified_days := sorted(
        day for day, multiplier in target.loads.multipliers().items() if multiplier > 1
    ):
        raise LayoutError(
            f"these days are amplified, so use reload-stale: {', '.join(amplified_days)}"
        )
    lake_events = LiveTables(
        spark, lake_path=lake, days=_days(first_day, last_day)
    ).lake()
    results, affected_days = repair.merge_late_events(lake_events, target.events)
    repair.rebuild_states(
        target.events.read(affected_days), target.states, affected_days
    )
    _show_daily_results(results)


def repair_states(spark: SparkSession, *, warehouse: str) -> None:
    """Rebuild aggregate states for the days where they are inconsistent with the warehouse events."""
    target = Warehouse.at(spark, warehouse)
    _show_daily_results(
        repair.repair_states(target.events.existing().read(), target.states)
    )


def compact_states(
    spark: SparkSession,
    *,
    warehouse: str,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> None:
    """Merge the partial aggregate states written by inserts."""
    maintenance.compact_states(
        Warehouse.at(spark, warehouse).states.existing(), _days(first_day, last_day)
    )


def compact_lake(
    spark: SparkSession,
    *,
    lake: str,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> None:
    """Compact small lake files into larger ones. Do not run this on partitions that are still being written."""
    _show_daily_results(
        maintenance.compact_lake(
            lake_table(spark, lake).existing(), _days(first_day, last_day)
        )
    )


def expire_lake(
    spark: SparkSession, *, lake: str, warehouse: str, quarantine: str, first_kept: Day
) -> None:
    """Drop expired lake partitions that are fully loaded into the warehouse, after quarantining rejected rows."""
    source = LiveTables(spark, lake_path=lake, warehouse_root=warehouse)
    _show_daily_results(
        expiry.expire_days(
            source.lake_folders(),
            source.warehouse(),
            lake_table(spark, quarantine),
            first_kept,
        )
    )


def erase_users(
    spark: SparkSession,
    *,
    lake: str,
    warehouse: str,
    users: str | None = None,
    unseen_since: Day | None = None,
    quarantine: str | None = None,
) -> None:
    """Erase listed or inactive users from the lake, warehouse and aggregate states, and verify the erasure."""
    if bool(users) == bool(unseen_since):
        raise ValueError("give either --users or --unseen-since")
    source = LiveTables(spark, lake_path=lake, warehouse_root=warehouse)
    raw_table = source.lake_folders()
    warehouse_events = source.warehouse()
    user_ids = (
        spark.read.parquet(users)
        if users
        else erasure.lapsed_users(raw_table.read(), warehouse_events, unseen_since)
    )
    extra_tables = [lake_table(spark, quarantine).existing()] if quarantine else []
    _show_daily_results(
        erasure.erase_users(
            user_ids, raw_table, Warehouse.at(spark, warehouse), extra_tables
        )
    )


def export_database(
    spark: SparkSession,
    *,
    warehouse: str,
    database: str,
    table: str = DEFAULT_TABLE,
    user: str | None = None,
    password_file: str | None = None,
    first_day: Day | None = None,
    last_day: Day | None = None,
    connections: int = CONNECTIONS,
) -> None:
    """Export warehouse events to a JDBC table, replacing each exported day. Fails on a row count mismatch."""
    password = Path(password_file).read_text().rstrip("\r\n") if password_file else None
    events = LiveTables(
        spark, warehouse_root=warehouse, days=_days(first_day, last_day)
    ).warehouse()
    for result in export_days(
        events, DatabaseTable(spark, database, table, user, password, connections)
    ):
        _print_record(asdict(result))


def deduplicate_lake(spark: SparkSession, *, lake: str, out: str) -> None:
    """Write a copy of the lake, deduplicated by event ID."""
    target = lake_table(spark, out, DEDUPLICATED_EVENTS)
    _print_record(
        {
            "events": maintenance.deduplicate_lake(
                LiveTables(spark, lake_path=lake).lake(), target
            ).count()
        }
    )


def deduplicate_stream(
    spark: SparkSession,
    *,
    topic: str,
    out: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> None:
    """Stream events from the topic into a date-partitioned table, deduplicated by event ID."""
    events = decode_events(open_topic(spark, topic).stream())
    run_until_signalled(start_deduplication(events, out, checkpoint, trigger))


def insert_stream(
    spark: SparkSession,
    *,
    topic: str,
    warehouse: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> None:
    """Stream unamplified events from the topic into the warehouse and keep its aggregate states up to date."""
    events = decode_events(open_topic(spark, topic).stream())
    run_until_signalled(
        start_aggregate_view(
            events, Warehouse.at(spark, warehouse), checkpoint, trigger
        )
    )


def live(
    spark: SparkSession,
    view_name: str,
    *,
    topic: str,
    out: str,
    checkpoint: str,
    warehouse: str | None = None,
    trigger: str = DEFAULT_TRIGGER,
) -> None:
    """Continuously update a live view from the topic. The late-days view also reads the warehouse."""
    view = _create_live_view(spark, view_name, out, warehouse)
    messages = open_topic(spark, topic).stream()
    source = (
        messages
        if isinstance(view, HourlyFunnel | LateDays)
        else decode_events(messages)
    )
    run_until_signalled(view.start(source, checkpoint, trigger))


def show_live(
    spark: SparkSession, view_name: str, *, out: str, show: int = _DEFAULT_SHOW_ROWS
) -> None:
    """Print a live view as of its last completed batch."""
    _create_live_view(spark, view_name, out).read().show(show, truncate=False)


def report(
    spark: SparkSession,
    report_name: str,
    *,
    topic: str | None = None,
    lake: str | None = None,
    warehouse: str | None = None,
    export: str | None = None,
    first_day: Day | None = None,
    last_day: Day | None = None,
    cutoff: Day | None = None,
    out: str | None = None,
    show: int = _DEFAULT_SHOW_ROWS,
) -> None:
    """Run a report or model by name against the live tables it requires or against an export."""
    query = REPORTS[report_name]
    days = _days(first_day, last_day)
    if export and days:
        raise ValueError("a range of days applies to live tables only")
    accepts_cutoff = "cutoff" in inspect.signature(query).parameters
    query_kwargs = (
        {"cutoff": cutoff or datetime.now(UTC).date()} if accepts_cutoff else {}
    )
    _write_or_show(
        query(
            spark,
            export or LiveTables(spark, topic, lake, warehouse, days),
            **query_kwargs,
        ),
        out,
        show,
    )


def sql(
    spark: SparkSession,
    statement: str,
    *,
    topic: str | None = None,
    lake: str | None = None,
    warehouse: str | None = None,
    export: str | None = None,
    out: str | None = None,
    show: int = _DEFAULT_SHOW_ROWS,
) -> None:
    """Run a Spark SQL statement against the specified tables."""
    tables = resolve_tables(spark, export or LiveTables(spark, topic, lake, warehouse))
    if topic or export:
        tables.topic().read().createOrReplaceTempView("topic_messages")
    if lake or export:
        tables.lake().createOrReplaceTempView(DEFAULT_VIEW)
    if warehouse or export:
        tables.warehouse().createOrReplaceTempView("warehouse_events")
        tables.states().createOrReplaceTempView("aggregate_states")
    _write_or_show(spark.sql(statement), out, show)


COMMANDS = (
    generate,
    publish,
    snapshot,
    ingest,
    show_progress,
    quarantine,
    load,
    daily_run,
    show_metrics,
    backfill,
    reload_stale,
    merge_late,
    repair_states,
    compact_states,
    compact_lake,
    expire_lake,
    erase_users,
    export_database,
    deduplicate_lake,
    deduplicate_stream,
    insert_stream,
    live,
    show_live,
    report,
    sql,
)


def _days(first_day: Day | None, last_day: Day | None) -> list[Day] | None:
    if bool(first_day) != bool(last_day):
        raise ValueError(
            "give both --first-day and --last-day, or neither for all days"
        )
    return day_range(first_day, last_day) if first_day else None


def _create_live_view(
    spark: SparkSession, name: str, path: str, warehouse: str | None = None
) -> LiveView:
    if LIVE_VIEWS[name] is LateDays:
        return LateDays(
            spark,
            path,
            lambda days: LiveTables(
                spark, warehouse_root=warehouse, days=days
            ).warehouse(),
        )
    return LIVE_VIEWS[name](spark, path)


def _write_or_show(result: DataFrame, out: str | None, show: int) -> None:
    if out:
        result.write.parquet(out)
    else:
        result.show(show, truncate=False)


def _show_daily_results(results: DataFrame) -> None:
    results.orderBy("event_date").show(_MAX_SHOW_DAYS, truncate=False)


def _print_load_result(result: DayLoad, **extra_fields) -> None:
    _print_record({"status": result.status} | asdict(result) | extra_fields)


def _print_record(record: dict) -> None:
    print(json.dumps(record, default=str))
