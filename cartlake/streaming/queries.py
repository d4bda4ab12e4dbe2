"""Named streaming queries. Each processes a table export (see `ExportTables`) and returns its stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.functions.times import on_days
from cartlake.operators.messages import encode_events, value_bytes
from cartlake.operators.states import STATE_KEY, finalize_states
from cartlake.operators.totals import sum_by_key
from cartlake.plans.load import load_days
from cartlake.plans.queries import create_empty_warehouse
from cartlake.reports.reconciliation import delivery_audit, reconciled_metrics
from cartlake.schema import KAFKA_POSITION_COLUMNS, DECODED_EVENTS
from cartlake.sources.lake import lake_table
from cartlake.sources.scratch import unique_scratch_path
from cartlake.sources.tables import ExportTables
from cartlake.sources.topic import DEFAULT_BATCH_BYTES, FolderTopic
from cartlake.streaming.aggregate_view import start_aggregate_view
from cartlake.streaming.counters import HourlyFunnel, TrendingProducts, UserTotals
from cartlake.streaming.deduplicate import start_deduplication
from cartlake.streaming.journeys import CartMatches, UserSessions
from cartlake.streaming.late_days import LateDays
from cartlake.streaming.runner import DRAIN, LiveView


def maintain_aggregate_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lake into an empty warehouse and merge the resulting partial aggregate states.

    Each insert adds states only for its own rows, so metrics stay current without rescanning a day's partition.
    """
    events = ExportTables(spark, data_dir).lake_stream()
    warehouse = create_empty_warehouse(spark)
    start_aggregate_view(
        events, warehouse, _checkpoint_path(spark), DRAIN
    ).awaitTermination()
    return finalize_states(warehouse.states.read(), STATE_KEY)


def stream_deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the lake stream by event ID into a day-partitioned table and return its rows.

    For consumers that must see each event only once, no matter how late a duplicate arrives.
    """
    path = unique_scratch_path(spark, "unique-events")
    start_deduplication(
        ExportTables(spark, data_dir).lake_stream(),
        path,
        _checkpoint_path(spark),
        DRAIN,
    ).awaitTermination()
    return lake_table(spark, path).read()


def stream_hourly_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly funnel counts from the topic stream.

    Shows today's conversion without waiting for the daily load.
    """
    return _run_to_completion(
        HourlyFunnel(spark, unique_scratch_path(spark, "funnel")),
        ExportTables(spark, data_dir).topic().stream(),
    )


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed products in each six-hour sliding window.

    Identifies which products to feature right now. A late view event updates the windows it belongs to.
    """
    return _run_to_completion(
        TrendingProducts(spark, unique_scratch_path(spark, "trending")),
        ExportTables(spark, data_dir).lake_stream(),
    )


def stream_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime totals for each user.

    Keeps user profiles current without scanning their history.
    """
    return _run_to_completion(
        UserTotals(spark, unique_scratch_path(spark, "totals")),
        ExportTables(spark, data_dir).lake_stream(),
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events.

    Late events extend or merge existing sessions, so the result matches that of a batch job.
    """
    return _run_to_completion(
        UserSessions(spark, unique_scratch_path(spark, "sessions")),
        ExportTables(spark, data_dir).lake_stream(),
    )


def stream_cart_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each purchase to its latest add-to-cart event in the preceding hour.

    Measures checkout duration regardless of which event arrives first.
    """
    return _run_to_completion(
        CartMatches(spark, unique_scratch_path(spark, "matches")),
        ExportTables(spark, data_dir).lake_stream(),
    )


def stream_late_for_loaded_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loaded days with events that are in the topic but missing from the warehouse.

    Flags a day for reload as soon as a late event arrives.
    """
    tables = ExportTables(spark, data_dir)
    late_days = LateDays(
        spark,
        unique_scratch_path(spark, "late-days"),
        lambda days: tables.warehouse().filter(on_days(days)),
    )
    return _run_to_completion(late_days, tables.topic().stream())


def _run_to_completion(view: LiveView, source: DataFrame) -> DataFrame:
    view.start(source, _checkpoint_path(source.sparkSession), DRAIN).awaitTermination()
    return view.read()


def _checkpoint_path(spark: SparkSession) -> str:
    return unique_scratch_path(spark, "checkpoint")
