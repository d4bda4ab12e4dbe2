"""The raw lake: every event as ingested, with its Kafka partition and offset."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, TimestampType

from cartlake.errors import LayoutError
from cartlake.functions.times import Day
from cartlake.schema import KAFKA_POSITION_COLUMNS, DEDUPLICATED_EVENTS, LAKE_EVENTS
from cartlake.sources.day_table import DayTable

DEFAULT_VIEW = "raw_events"

_EXPIRED = "_expired"


def lake_table(
    spark: SparkSession, path: str, schema: StructType = LAKE_EVENTS
) -> DayTable:
    """Return the lake at `path`. Files are sorted by Kafka partition and offset, so offset filters skip most data."""
    return DayTable(spark, str(path), schema, order=KAFKA_POSITION_COLUMNS)


def mark_expired(lake: DayTable, days: Iterable[Day]) -> None:
    """Mark `days` as expired, so their partitions are treated as incomplete from now on."""
    marker_dir = lake.root / _EXPIRED
    for day in set(days).difference(marker_dir.names()):
        marker_dir.write_text(day)


def read_complete_days(
    lake: DayTable, days: Iterable[Day | None] | None = None
) -> DataFrame:
    """Read `days` (default: all), skipping expired days, whose late rows must not overwrite warehouse partitions."""
    expired_days = (lake.root / _EXPIRED).names()
    return lake.read(
        set(lake.days() if days is None else days).difference(expired_days)
        if expired_days
        else days
    )


def register_lake(
    lake: DayTable, view_name: str = DEFAULT_VIEW, days: Iterable[Day] | None = None
) -> DataFrame:
    """Validate the lake's stored schema and register `days` (default: all) as a temporary view."""
    if lake.days():
        actual = lake.spark.read.parquet(lake.path).schema
        if set(actual.names) not in (
            set(LAKE_EVENTS.names),
            set(DEDUPLICATED_EVENTS.names),
        ):
            raise LayoutError(
                f"{lake.path} has the columns {actual.names}, expected {LAKE_EVENTS.names}"
            )
        if actual["event_ts"].dataType != TimestampType():
            raise LayoutError(
                f"{lake.path} stores event_ts as {actual['event_ts'].dataType.simpleString()}"
            )
    df = lake.read(days)
    df.createOrReplaceTempView(view_name)
    return df
