"""Parquet tables partitioned by `event_date`, used for both the lake and the warehouse."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cartlake.errors import ConcurrentWriteError, LayoutError
from cartlake.functions.times import Day, on_days
from cartlake.session import JOB_SETTINGS, preferring
from cartlake.sources.files import StoragePath
from cartlake.sources.scratch import create_empty_df

_PARTITION_PREFIX = "event_date="
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FILE_SINK_LOG = "_spark_metadata"
_STAGING = "_staging"
_CLAIM = "_CLAIM"
_REVOKED = "_REVOKED"
_READY = "_READY"
_CLEARED = "_CLEARED"
_PUBLISHED = "_PUBLISHED"
_FILE_THREADS = 16

# Event IDs are nearly unique, so Parquet would build a dictionary per file only to fall back to plain encoding.
_PARQUET_OPTIONS = {"parquet.enable.dictionary#event_id": "false"}
# Hex IDs dominate file size. Snappy does not compress them, while even Zstandard level 1 halves them.
# Sorted user IDs compress better without dictionary encoding.
_COMPRESSED_PARQUET_OPTIONS = _PARQUET_OPTIONS | {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary#user_id": "false",
}
# A few rows can span many output files, so keep several tasks even for small writes.
_WRITE_SETTINGS = JOB_SETTINGS | {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k"
}


def collect_distinct_days(
    df: DataFrame, column: str = "event_date"
) -> list[Day | None]:
    """Collect the distinct dates in `column`. The result is bounded by the date range, not the row count."""
    return [
        row[0]
        for row in df.select(column)
        .distinct()
        .select(col(column).cast("string"))
        .collect()
    ]


def collect_by_day(daily_df: DataFrame) -> dict[Day | None, Row]:
    """Collect a DataFrame with one row per `event_date` into a dict keyed by date."""
    rows = daily_df.withColumn("event_date", col("event_date").cast("string")).collect()
    return {row.event_date: row for row in rows}


@dataclass(frozen=True)
class DayTable:
    """A date-partitioned table. Rows with a null date have their own partition, addressed as None.

    Each partition supports one writer at a time. Writes rebalance by date to avoid small files, letting Spark
    split large partitions. Pass `arranged=True` to skip the rebalance if the input is already partitioned.
    With `packed=True`, new files are compressed with Zstandard; a table may contain a mix of codecs.
    """

    spark: SparkSession
    path: str
    schema: StructType
    order: tuple[str, ...] = ()
    rows_per_file: int = 0
    packed: bool = False

    @cached_property
    def root(self) -> StoragePath:
        return StoragePath(self.spark, self.path)

    def existing(self) -> DayTable:
        """Return this table, or raise if it is missing, so that a mistyped path is not read as an empty table."""
        if not self.root.exists():
            raise LayoutError(f"there is no table at {self.path}")
        return self

    def days(self) -> list[Day | None]:
        """List the dates that have a partition directory."""
        values = (
            name.removeprefix(_PARTITION_PREFIX)
            for name in self.root.names(_PARTITION_PREFIX)
        )
        return [None if value == _NULL_PARTITION else value for value in values]

    def read(self, days: Iterable[Day | None] | None = None) -> DataFrame:
        """Read committed rows for `days` (default: all) without listing files in other partitions."""
        requested_days = None if days is None else set(days)
        pending_rewrite = self._unfinished_rewrite()
        if pending_rewrite is None:
            return self._scan(requested_days)
        staging, rewritten_days = pending_rewrite
        stale_days = set() if (staging.root / _CLEARED).exists() else rewritten_days
        valid_days = (
            set(self.days()) if requested_days is None else requested_days
        ) - stale_days
        return self._scan(valid_days).unionByName(staging._scan(requested_days))

    def append(self, df: DataFrame, arranged: bool = False) -> None:
        """Append rows to their date partitions."""
        self.prepare_to_write()
        self._write(df, arranged)

    def stage_once(
        self, df: DataFrame, idempotency_key: str, arranged: bool = False
    ) -> DayTable:
        """Write `df` to a staging directory, unless a write with the same `idempotency_key` has completed.

        Followed by `move_in`, this appends the rows exactly once, even if either step fails and is retried.
        """
        self._create()
        staging = self._stage(f"append-{idempotency_key}")
        if not (staging.root.create() / _READY).exists():
            staging._write(df, arranged, overwrite="static")
            staging.root.write_text(_READY)
        return staging

    def move_in(self, staging: DayTable) -> None:
        """Move the files remaining in `staging` into this table's partitions.

        An uncommitted rewrite of those partitions has its claim revoked and replaces nothing. If the rewrite is
        already being published, raise `ConcurrentWriteError` and leave the batch staged.
        """
        days = set(staging.days())
        for name in (self.root / _STAGING).names("rewrite-"):
            claim, ready, revoked = (
                self.root / _STAGING / name / marker
                for marker in (_CLAIM, _READY, _REVOKED)
            )
            if claim.exists() and days.intersection(json.loads(claim.read_text())):
                claim.move_to(revoked)
            elif ready.exists() and days.intersection(json.loads(ready.read_text())):
                raise ConcurrentWriteError(
                    f"days of {self.path} are being rewritten; let that job finish, or run it again"
                )
        self._move_files(staging)

    def replace_days(self, df: DataFrame, arranged: bool = False) -> None:
        """Overwrite the partitions present in `df`, if any. `df` must not be read from this table."""
        self.prepare_to_write()
        self._write(df, arranged, overwrite="dynamic")

    def clear_days(self, days: Iterable[Day | None]) -> None:
        """Truncate the partitions for `days`."""
        self.prepare_to_write()
        self._clear(days)

    def rewrite_days(
        self,
        days: Collection[Day | None],
        transform: Callable[[DataFrame], DataFrame],
        validate: Callable[[DataFrame], None] | None = None,
        arranged: bool = False,
    ) -> None:
        """Rewrite the partitions for `days` by applying `transform`, whose output must stay within `days`.

        The existing rows are the only source, so an interrupted in-place overwrite could lose data. Instead, claim
        the partitions, stage the output and check it with `validate`. If the claim is still valid, commit by
        renaming it to the ready marker. Readers then use the staged data while its files are moved into place.
        If the move is interrupted, the next batch write completes it.
        """
        self.prepare_to_write()
        if not days:
            return
        staging = self._stage(f"rewrite-{uuid4().hex}")
        staging.root.create().write_text(_CLAIM, json.dumps(list(days)))
        try:
            input_files = [self._folder(day).data_files() for day in days]
            staging._write(transform(self._scan(set(days))), arranged)
            if validate:
                validate(staging._scan(None))
            has_conflict = (staging.root / _REVOKED).exists() or self._is_receiving(
                days
            )
            if has_conflict or input_files != [
                self._folder(day).data_files() for day in days
            ]:
                raise ConcurrentWriteError(
                    f"{self.path} was written to during the rewrite; nothing was replaced"
                )
            (staging.root / _CLAIM).move_to(staging.root / _READY)
        except Exception:
            staging.root.discard()
            raise
        self._publish(staging, set(days))

    def prepare_to_write(self) -> None:
        """Create the table if needed and complete any interrupted rewrite."""
        self._create()
        if pending_rewrite := self._unfinished_rewrite():
            self._publish(*pending_rewrite)

    def _scan(self, days: set[Day | None] | None) -> DataFrame:
        partition_paths = [
            self._folder(day).path for day in self.days() if days is None or day in days
        ]
        if not partition_paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema)
        with preferring(self.spark, JOB_SETTINGS):
            if days is None:
                df = reader.parquet(self.path)
            elif (self.root / _FILE_SINK_LOG).exists():
                df = reader.parquet(self.path).filter(on_days(days))
            else:
                df = reader.option("basePath", self.path).parquet(*partition_paths)
        return df.select(*self.schema.names)

    def _write(
        self, df: DataFrame, arranged: bool, overwrite: str | None = None
    ) -> None:
        """Append `df`, or `overwrite` the whole table ("static") or the partitions present in `df` ("dynamic")."""
        typed_df = df.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            )
        )
        partitioned_df = (
            typed_df if arranged else typed_df.hint("rebalance", "event_date")
        )
        writer = partitioned_df.sortWithinPartitions(
            "event_date", *self.order
        ).write.partitionBy("event_date")
        parquet_options = (
            _COMPRESSED_PARQUET_OPTIONS if self.packed else _PARQUET_OPTIONS
        )
        writer = writer.options(maxRecordsPerFile=self.rows_per_file, **parquet_options)
        if overwrite:
            writer = writer.option("partitionOverwriteMode", overwrite)
        with preferring(df.sparkSession, _WRITE_SETTINGS):
            writer.parquet(self.path, mode="overwrite" if overwrite else "append")

    def _clear(self, days: Iterable[Day | None]) -> None:
        """Truncate the partitions for `days` with an empty partitioned overwrite, which leaves no data files."""

        def truncate_partition(day: Day | None) -> None:
            writer = empty_df.write.partitionBy("event_date").option(
                "partitionOverwriteMode", "static"
            )
            writer.parquet(self._folder(day).path, mode="overwrite")

        empty_df = create_empty_df(self.spark, self.schema)
        _run_in_parallel(truncate_partition, set(days).intersection(self.days()))

    def _move_files(self, staging: DayTable) -> None:
        moves = []
        for day in staging.days():
            source, target = staging._folder(day), self._folder(day)
            is_new_partition = not target.exists()
            moves += (
                [(source, target)]
                if is_new_partition
                else [(source / name, target / name) for name in source.data_files()]
            )
        _run_in_parallel(lambda move: move[0].move_to(move[1]), moves)

    def _is_receiving(self, days: Collection[Day | None]) -> bool:
        """Return whether a staged append still has files to move into any of these partitions."""
        staging_tables = map(self._stage, (self.root / _STAGING).names("append-"))
        ready_tables = [
            table for table in staging_tables if (table.root / _READY).exists()
        ]
        return any(
            table._folder(day).data_files()
            for table in ready_tables
            for day in table.days()
            if day in days
        )

    def _create(self) -> None:
        if (self.root.create() / _FILE_SINK_LOG).exists():
            raise LayoutError(
                f"{self.path} belongs to a Spark file sink and is read-only; copy it to a new table"
            )

    def _publish(self, staging: DayTable, days: set[Day | None]) -> None:
        if not (staging.root / _CLEARED).exists():
            self._clear(days)
            staging.root.write_text(_CLEARED)
        self._move_files(staging)
        (staging.root / _READY).move_to(staging.root / _PUBLISHED)
        staging.root.discard()

    def _unfinished_rewrite(self) -> tuple[DayTable, set[Day | None]] | None:
        for name in (self.root / _STAGING).names("rewrite-"):
            marker = self.root / _STAGING / name / _READY
            if marker.exists():
                return self._stage(name), set(json.loads(marker.read_text()))
        return None

    def _stage(self, name: str) -> DayTable:
        return replace(self, path=f"{self.root.path}/{_STAGING}/{name}")

    def _folder(self, day: Day | None) -> StoragePath:
        return (
            self.root / f"{_PARTITION_PREFIX}{_NULL_PARTITION if day is None else day}"
        )


def _run_in_parallel(func: Callable, items: Collection) -> None:
    """Apply `func` to `items` in threads to hide storage latency. Errors are raised after running calls finish."""
    with ThreadPoolExecutor(_FILE_THREADS) as pool:
        list(pool.map(func, items))
