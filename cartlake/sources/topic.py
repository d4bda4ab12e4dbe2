"""Message topic backed by Kafka or by a directory of Parquet files.

Both backends return rows with the `schema.MESSAGES` schema, so jobs can use them interchangeably.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from math import ceil
from typing import Protocol
from urllib.parse import parse_qsl

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    expr,
    lit,
    percentile_approx,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from cartlake.operators.running import Running, with_running_aggregates
from cartlake.schema import KAFKA_POSITION_COLUMNS, MESSAGES
from cartlake.sources.files import StoragePath
from cartlake.sources.scratch import create_empty_df

# Name and partition count of the shop's event topic.
DEFAULT_TOPIC = "events"
DEFAULT_PARTITIONS = 3

DEFAULT_BATCH_BYTES = 64 * 2**30

_MESSAGES_PER_CHUNK = 65_536
_MAX_CHUNKS = 4_096
_MAX_OFFSET = 2**63 - 1

# Producer settings: wait for all replicas, let the broker deduplicate retries, batch for up to 50 ms.
_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.linger.ms": "50",
}

# Maps each message column to its name in Spark's Kafka connector.
_KAFKA_COLUMNS = {
    "topic": "topic",
    "msg_key": "key",
    "msg_value": "value",
    "broker_ts": "timestamp",
    "kafka_offset": "offset",
    "kafka_partition": "partition",
}


class Topic(Protocol):
    """A partitioned log of keyed messages."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(self) -> DataFrame:
        """Stream messages in bounded micro-batches, starting from the earliest offset or from a checkpoint."""

    def publish(self, messages: DataFrame) -> int:
        """Publish rows of `send_seq`, `msg_key` and `msg_value`, and return the message count.

        Messages with the same key go to the same partition, in order.
        """

    def backlog(self, offsets: Mapping[int, int], stream_id: str) -> dict[int, int]:
        """Return the consumer lag per partition relative to `offsets`, omitting partitions with unknown lag."""


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream existing and new Parquet files at `path` in micro-batches of about `batch_bytes`."""
    location = StoragePath(spark, path)
    if location.is_file():
        # Spark only streams from directories and globs, so convert a single file path to a glob.
        path = f"{location.path[:-1]}[{location.path[-1]}]"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(str(path))
    )


def get_latest_offsets(df: DataFrame) -> dict[int, int]:
    """Return the maximum offset per Kafka partition in a DataFrame of messages or lake rows."""
    return dict(df.groupBy("kafka_partition").agg(F.max("kafka_offset")).collect())


def in_offset_ranges(ranges: Mapping[int, tuple[int, int]]) -> Column:
    """Build a predicate for each partition's inclusive offset range that supports row group skipping."""
    if not ranges:
        return lit(False)
    starts, ends = (
        {partition: bounds[i] for partition, bounds in ranges.items()} for i in (0, 1)
    )
    offset = col("kafka_offset")
    return offset.between(min(starts.values()), max(ends.values())) & offset.between(
        lookup_by_partition(starts), lookup_by_partition(ends)
    )


def lookup_by_partition(values: Mapping[int, int]) -> Column:
    """Look up the row's Kafka partition in `values`, returning null if it is missing."""
    entries = ", ".join(
        f"{partition:d}, {value:d}L" for partition, value in values.items()
    )
    return expr(
        f"try_element_at(CAST(map({entries}) AS map<int, bigint>), kafka_partition)"
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files, used as a Kafka archive or when no broker is available."""

    spark: SparkSession
    path: str
    name: str = DEFAULT_TOPIC
    partitions: int = DEFAULT_PARTITIONS
    batch_bytes: int = DEFAULT_BATCH_BYTES

    def read(self) -> DataFrame:
        if not StoragePath(self.spark, self.path).exists():
            return create_empty_df(self.spark, MESSAGES)
        return self.spark.read.schema(MESSAGES).parquet(self.path)

    def stream(self) -> DataFrame:
        StoragePath(self.spark, self.path).create()
        return stream_files(self.spark, self.path, MESSAGES, self.batch_bytes)

    def publish(self, messages: DataFrame) -> int:
        """Assign consecutive offsets and append the messages, in parallel over evenly sized `send_seq` ranges."""
        count = messages.count()
        boundaries = _get_sequence_boundaries(
            messages, min(ceil(count / _MESSAGES_PER_CHUNK), _MAX_CHUNKS)
        )
        partition_key = when(col("msg_key").isNull(), col("send_seq")).otherwise(
            xxhash64("msg_key")
        )
        numbered = with_running_aggregates(
            messages.withColumn(
                "kafka_partition", pmod(partition_key, lit(self.partitions)).cast("int")
            ),
            ["kafka_partition"],
            ["send_seq"],
            expr(_build_range_index_sql(boundaries)),
            position=Running(F.sum, lit(1)),
        )
        last_offset = coalesce(
            lookup_by_partition(get_latest_offsets(self.read())), lit(-1)
        )
        records = numbered.withColumns(
            {
                "kafka_offset": last_offset + col("position"),
                "topic": lit(self.name),
                "broker_ts": current_timestamp(),
            }
        )
        writer = (
            records.select(*MESSAGES.names, "send_seq")
            .sortWithinPartitions(*KAFKA_POSITION_COLUMNS)
            .write
        )
        writer.mode("append").partitionBy("kafka_partition").parquet(self.path)
        return count

    def backlog(self, offsets: Mapping[int, int], stream_id: str) -> dict[int, int]:
        is_unread = in_offset_ranges(
            {
                partition: (offset + 1, _MAX_OFFSET)
                for partition, offset in offsets.items()
            }
        )
        lag_counts = self.read().filter(is_unread).groupBy("kafka_partition").count()
        return dict.fromkeys(offsets, 0) | dict(lag_counts.collect())


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, which receives `options` (e.g. security settings)."""

    spark: SparkSession
    servers: str
    name: str = DEFAULT_TOPIC
    batch_messages: int = 200_000_000
    task_messages: int = 1_000_000
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def read(self) -> DataFrame:
        return self._load(self.spark.read)

    def stream(self) -> DataFrame:
        return self._load(
            self.spark.readStream.option("maxOffsetsPerTrigger", self.batch_messages)
        )

    def publish(self, messages: DataFrame) -> int:
        """Publish in sequential batches, sending each key from one task per batch. Task retries can send duplicates.

        Kafka only guarantees ordering per producer, so a hot key can be split across batches but not across parallel
        tasks. The batch count is chosen to limit the hottest key to about `task_messages` per batch.
        """
        options = self._options(topic=self.name, **_PRODUCER_OPTIONS)
        null_key_salt = when(col("msg_key").isNull(), col("send_seq"))
        count_per_key = when(col("msg_key").isNotNull(), col("count"))
        count, max_per_key = (
            messages.groupBy("msg_key")
            .count()
            .agg(F.sum("count"), F.max(count_per_key))
            .first()
        )
        num_batches = max(
            ceil((count or 0) / self.batch_messages),
            ceil((max_per_key or 0) / self.task_messages),
        )
        for batch in _iter_ordered_batches(messages, num_batches):
            sorted_batch = batch.repartition(
                "msg_key", null_key_salt
            ).sortWithinPartitions("send_seq")
            records = sorted_batch.selectExpr("msg_key AS key", "msg_value AS value")
            records.write.format(self.connector).mode("append").options(
                **options
            ).save()
        return count or 0

    def backlog(self, offsets: Mapping[int, int], stream_id: str) -> dict[int, int]:
        """Return the consumer lag per partition, using the end offsets from the stream's previous trigger."""
        query = self.spark.streams.get(stream_id)
        progress = query and query.lastProgress
        latest_offsets = (
            json.loads(progress.json)["sources"][0].get("latestOffset")
            if progress
            else None
        )
        end_offsets = {
            int(partition): end
            for partition, end in (latest_offsets or {}).get(self.name, {}).items()
        }
        return {
            p: max(end_offsets[p] - offset - 1, 0)
            for p, offset in offsets.items()
            if p in end_offsets
        }

    def _load(self, reader) -> DataFrame:
        # Limit the records per task so that a skewed Kafka partition is not read by a single task.
        options = self._options(
            subscribe=self.name,
            startingOffsets="earliest",
            maxRecordsPerPartition=str(self.task_messages),
        )
        records = reader.format(self.connector).options(**options).load()
        return records.select(
            *(
                col(kafka_name).alias(name)
                for name, kafka_name in _KAFKA_COLUMNS.items()
            )
        )

    def _options(self, **extra_options: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            **extra_options,
            **self.options,
        }


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Return a `KafkaTopic` for `kafka://host:port[,host:port]/name[?option=value&...]`, otherwise a `FolderTopic`."""
    if not address.startswith("kafka://"):
        return FolderTopic(spark, address)
    location, _, query_string = address.removeprefix("kafka://").partition("?")
    servers, _, name = location.partition("/")
    return KafkaTopic(
        spark, servers, name or DEFAULT_TOPIC, options=dict(parse_qsl(query_string))
    )


def _get_sequence_boundaries(messages: DataFrame, num_ranges: int) -> list[int]:
    """Return `send_seq` boundaries for `num_ranges` ranges of similar row count, even if the sequence has gaps."""
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    return (
        messages.agg(percentile_approx("send_seq", quantiles)).first()[0]
        if quantiles
        else []
    )


def _build_range_index_sql(boundaries: list[int], start_index: int = 0) -> str:
    """Build a SQL expression that finds a message's range index by binary search over `boundaries`."""
    if not boundaries:
        return str(start_index)
    mid = len(boundaries) // 2
    left = _build_range_index_sql(boundaries[:mid], start_index)
    right = _build_range_index_sql(boundaries[mid + 1 :], start_index + mid + 1)
    return f"if(send_seq <= {boundaries[mid]:d}L, {left}, {right})"


def _iter_ordered_batches(messages: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Yield all messages in `num_batches` ascending ranges of `send_seq`."""
    sequence, remaining = col("send_seq"), messages
    for boundary in _get_sequence_boundaries(messages, num_batches):
        yield remaining.filter(sequence <= boundary)
        remaining = messages.filter(sequence > boundary)
    yield remaining
