"""Table access for the named queries, backed by either an export or the live tables.

An export is a read-only directory with one Parquet file or directory per pipeline stage. Queries that write use
copies in shared scratch storage, so they act as dry runs of the jobs that the CLI runs on live tables.
"""

from dataclasses import dataclass
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartlake import schema
from cartlake.functions.times import Day
from cartlake.sources.day_table import DayTable
from cartlake.sources.lake import lake_table, register_lake
from cartlake.sources.scratch import unique_scratch_path
from cartlake.sources.topic import (
    DEFAULT_BATCH_BYTES,
    FolderTopic,
    Topic,
    open_topic,
    stream_files,
)
from cartlake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ExportTables:
    """Exported tables under `folder`. Schemas are explicit, so opening a table triggers no Spark job."""

    spark: SparkSession
    folder: str

    def outbox(self) -> DataFrame:
        """Read the events waiting to be published."""
        return self._read("outbox_events", schema.OUTBOX_EVENTS)

    def topic(self, batch_bytes: int = DEFAULT_BATCH_BYTES) -> FolderTopic:
        """Open the retained messages as a file-backed topic."""
        return FolderTopic(
            self.spark, self._path("topic_messages"), batch_bytes=batch_bytes
        )

    def lake(self) -> DataFrame:
        """Read the raw lake."""
        return self._read("lake_events", schema.LAKE_EVENTS)

    def lake_stream(self) -> DataFrame:
        """Read the raw lake as a stream."""
        return stream_files(self.spark, self._path("lake_events"), schema.LAKE_EVENTS)

    def lake_folders(self) -> DayTable:
        """Copy the raw lake to a date-partitioned scratch table. Rows are in arrival order, so no shuffle is needed."""
        scratch_table = lake_table(self.spark, unique_scratch_path(self.spark, "lake"))
        scratch_table.append(self.lake(), arranged=True)
        return scratch_table

    def register_lake(self, view_name: str) -> None:
        """Register a date-partitioned copy of the lake as a temporary view."""
        register_lake(self.lake_folders(), view_name)

    def warehouse(self) -> DataFrame:
        """Read the warehouse events."""
        return self._read("warehouse_events", schema.WAREHOUSE_EVENTS)

    def states(self) -> DataFrame:
        """Read the warehouse's unmerged aggregate states."""
        return self._read("aggregate_states", schema.AGGREGATE_STATES)

    def multipliers(self) -> dict[Day, int]:
        """Return an empty mapping, since exported data is never amplified."""
        return {}

    def runs(self) -> DataFrame:
        """Read the requested runs of the daily load."""
        return self._read("daily_runs", schema.DAILY_RUNS)

    def _read(self, table_name: str, table_schema: StructType) -> DataFrame:
        return self.spark.read.schema(table_schema).parquet(self._path(table_name))

    def _path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"


@dataclass(frozen=True)
class LiveTables:
    """Live tables maintained by the jobs. Locations are only required for the tables a query reads.

    If `days` is set, only those lake and warehouse partitions are listed and read.
    """

    spark: SparkSession
    topic_address: str | None = None
    lake_path: str | None = None
    warehouse_root: str | None = None
    days: list[Day] | None = None

    def topic(self) -> Topic:
        return open_topic(self.spark, _require_location(self.topic_address, "topic"))

    def lake(self) -> DataFrame:
        return self.lake_folders().read(self.days)

    def lake_folders(self) -> DayTable:
        return lake_table(
            self.spark, _require_location(self.lake_path, "lake")
        ).existing()

    def register_lake(self, view_name: str) -> None:
        register_lake(self.lake_folders(), view_name, self.days)

    def warehouse(self) -> DataFrame:
        return self._warehouse().events.existing().read(self.days)

    def states(self) -> DataFrame:
        return self._warehouse().states.existing().read(self.days)

    def multipliers(self) -> dict[Day, int]:
        return self._warehouse().loads.multipliers()

    def _warehouse(self) -> Warehouse:
        return Warehouse.at(
            self.spark, _require_location(self.warehouse_root, "warehouse")
        )


TableSource = str | PathLike | LiveTables


def resolve_tables(
    spark: SparkSession, source: TableSource
) -> ExportTables | LiveTables:
    """Resolve `source` to its tables, treating a path as an export directory."""
    return (
        source if isinstance(source, LiveTables) else ExportTables(spark, str(source))
    )


def _require_location(location: str | None, table_name: str) -> str:
    if not location:
        raise ValueError(f"this query reads the {table_name}, but none was named")
    return location
