"""Table maintenance that keeps reads efficient: compaction, deduplication and snapshots."""

from collections.abc import Iterable
from math import ceil

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    count_distinct,
    lit,
    struct,
    xxhash64,
)

from cartlake.errors import CountMismatch, LayoutError
from cartlake.functions.payload import utf8_text
from cartlake.functions.times import Day
from cartlake.operators.layout import ROW_HASH, repartition_by_day_size, with_row_hash
from cartlake.operators.states import SUM_COLUMNS, finalize_states, merge_states
from cartlake.schema import KAFKA_POSITION_COLUMNS, LAKE_EVENTS
from cartlake.session import run_concurrently
from cartlake.sources.day_table import DayTable, collect_by_day
from cartlake.sources.files import StoragePath
from cartlake.sources.scratch import is_file_backed, create_small_df

# Smaller than one Parquet row group, so that a compacted file is never split between tasks.
TARGET_FILE_BYTES = 96 * 2**20


def compact_states(states: DayTable, days: Iterable[Day] | None = None) -> None:
    """Merge the partial states of `days`, or of all days, in place. Metrics are unchanged."""
    days = states.days() if days is None else list(days)

    def collect_totals(df: DataFrame) -> dict:
        return collect_by_day(finalize_states(df, ["event_date"], tuple(SUM_COLUMNS)))

    def verify_totals(staged: DataFrame) -> None:
        _check_counts_match(
            *run_concurrently(
                states.spark,
                lambda: collect_totals(staged),
                lambda: collect_totals(states.read(days)),
            )
        )

    states.rewrite_days(days, merge_states, verify_totals)


def compact_files(
    table: DayTable,
    days: Iterable[Day | None] | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact day partitions with more files than their size requires, and return each day's original file count.

    Each day's row count is verified in the staged files before they replace the originals.
    """
    table.prepare_to_write()
    stats_before = collect_by_day(get_file_stats(table.read(days)))
    target_file_counts = {
        day: ceil(stats.bytes / target_bytes) for day, stats in stats_before.items()
    }
    compaction_targets = {
        day: file_count
        for day, file_count in target_file_counts.items()
        if file_count < stats_before[day].files
    }

    def repartition_days(df: DataFrame) -> DataFrame:
        return repartition_by_day_size(
            with_row_hash(df),
            compaction_targets,
            tasks=sum(compaction_targets.values()),
        )

    def verify_row_counts(staged: DataFrame) -> None:
        staged_counts = {
            day: stats.rows
            for day, stats in collect_by_day(get_file_stats(staged)).items()
        }
        _check_counts_match(
            staged_counts, {day: stats_before[day].rows for day in compaction_targets}
        )

    table.rewrite_days(
        list(compaction_targets), repartition_days, verify_row_counts, arranged=True
    )
    file_counts = [(day, stats.files) for day, stats in stats_before.items()]
    return create_small_df(
        table.spark, file_counts, event_date="date", files_before="bigint"
    )


def get_file_stats(df: DataFrame) -> DataFrame:
    """Return the `files`, `bytes` and `rows` per day of a DataFrame read directly from a table."""
    file_columns = (
        ["_metadata.file_name", "_metadata.file_size"]
        if is_file_backed(df)
        else [lit(0).alias("file_size")]
    )
    rows_per_file = df.groupBy("event_date", *file_columns).count()
    return rows_per_file.groupBy("event_date").agg(
        count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
        F.sum("count").alias("rows"),
    )


def compact_lake(
    lake: DayTable,
    days: Iterable[Day | None] | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the small files left by frequent ingest batches, and return per-day statistics read back afterwards."""
    days = None if days is None else list(days)
    files_before = compact_files(lake, days, target_bytes).withColumnRenamed(
        "event_date", "day"
    )
    lake_rows = lake.read(days)
    event_stats = lake_rows.groupBy("event_date").agg(
        count("*").alias("events"),
        count_distinct("event_id").alias("distinct_events"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    files_after = get_file_stats(lake_rows).selectExpr(
        "event_date AS day", "files AS files_after"
    )
    same_day = col("event_date").eqNullSafe(col("day"))
    return (
        event_stats.join(files_before, same_day)
        .drop("day")
        .join(files_after, same_day)
        .drop("day")
    )


def deduplicate_lake(lake_rows: DataFrame, target: DayTable) -> DataFrame:
    """Write each event id's first message by Kafka position to the empty lake `target`, with its count in `copies`."""
    if target.days():
        raise ValueError(f"{target.path} holds a lake already")
    payload_columns = [
        name
        for name in LAKE_EVENTS.names
        if name not in ("event_id", *KAFKA_POSITION_COLUMNS)
    ]
    first_messages = lake_rows.groupBy("event_id").agg(
        F.min(struct(*KAFKA_POSITION_COLUMNS, *payload_columns)).alias("first"),
        count("*").alias("copies"),
    )
    deduplicated = first_messages.select(
        "event_id", "first.*", "copies", xxhash64("event_id").alias(ROW_HASH)
    )
    id_counts = collect_by_day(
        lake_rows.groupBy("event_date").agg(
            approx_count_distinct("event_id").alias("ids")
        )
    )
    target.replace_days(
        repartition_by_day_size(
            deduplicated, {day: stats.ids for day, stats in id_counts.items()}
        ),
        arranged=True,
    )
    return target.read()


def snapshot_topic(messages: DataFrame, path: str) -> DataFrame:
    """Overwrite the snapshot at `path` with each message's text payload and Kafka position, and read it back.

    Messages are counted during the write, because a second read of a live topic would return more. A directory that
    contains anything other than a snapshot is rejected, so that a mistyped path cannot overwrite a table.
    """
    spark = messages.sparkSession
    payloads = messages.select(
        *KAFKA_POSITION_COLUMNS, utf8_text(col("msg_value")).alias("payload")
    )
    if files := StoragePath(spark, path).data_files():
        if (
            not all(name.endswith(".parquet") for name in files)
            or spark.read.parquet(path).columns != payloads.columns
        ):
            raise LayoutError(f"{path} holds something other than a snapshot")
    observation = Observation()
    payloads.observe(observation, count("*").alias("messages")).write.mode(
        "overwrite"
    ).parquet(path)
    snapshot = spark.read.schema(payloads.schema).parquet(path)
    _check_counts_match(snapshot.count(), observation.get.get("messages", 0))
    return snapshot


def _check_counts_match(actual: object, expected: object) -> None:
    if actual != expected:
        raise CountMismatch(f"the written files hold {actual}, expected {expected}")
