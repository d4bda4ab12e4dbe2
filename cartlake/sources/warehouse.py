"""Warehouse tables for cleaned events, their aggregate states, and rejected rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from cartlake.schema import AGGREGATE_STATES, REJECTED_EVENTS, WAREHOUSE_EVENTS
from cartlake.sources.day_table import DayTable
from cartlake.sources.files import StoragePath
from cartlake.sources.load_log import LoadLog

# Maximum events per file, and the sort order within each file that lets filters skip row groups.
ROWS_PER_FILE = 100_000
EVENT_SORT_COLUMNS = ("event_type", "user_id")


@dataclass(frozen=True)
class Warehouse:
    """Three day-partitioned tables and their load log, each created on first write."""

    events: DayTable
    states: DayTable
    rejects: DayTable
    loads: LoadLog

    @classmethod
    def at(
        cls, spark: SparkSession, root: str, rows_per_file: int = ROWS_PER_FILE
    ) -> Warehouse:
        """Open the warehouse under `root`. Increase `rows_per_file` once daily partitions reach billions of events."""
        return cls(
            events=DayTable(
                spark,
                f"{root}/events",
                WAREHOUSE_EVENTS,
                EVENT_SORT_COLUMNS,
                rows_per_file,
                packed=True,
            ),
            states=DayTable(
                spark, f"{root}/states", AGGREGATE_STATES, ("category",), packed=True
            ),
            rejects=DayTable(spark, f"{root}/rejects", REJECTED_EVENTS),
            loads=LoadLog(StoragePath(spark, f"{root}/loads")),
        )

    @property
    def spark(self) -> SparkSession:
        return self.events.spark
