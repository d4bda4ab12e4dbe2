"""Helpers for starting, draining and stopping streaming queries."""

import json
import signal
import time
from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import cache
from threading import Event
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartlake.session import is_local, preferring
from cartlake.sources.files import StoragePath

DEFAULT_TRIGGER = "30 seconds"
# Pass instead of a trigger interval to process all available data and then stop (`availableNow`).
DRAIN = "drain"
# Slightly shorter than the usual process manager timeout before SIGKILL.
STOP_GRACE_SECONDS = 25

_POLL_SECONDS = 0.2
_MIN_PARTITIONS = 200
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. After a crash, Spark replays it with the same `stream_id`, `number` and rows."""

    rows: DataFrame
    stream_id: str
    number: int


class LiveView(Protocol):
    """A materialized view maintained by a streaming query."""

    def start(
        self, source: DataFrame, checkpoint: str, trigger: str = DEFAULT_TRIGGER, /
    ) -> StreamingQuery:
        """Start or resume the stream."""

    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""


def create_stream_writer(
    df: DataFrame, checkpoint: str, trigger: str
) -> DataStreamWriter:
    """Create a stream writer with the given checkpoint location and trigger (an interval or `DRAIN`)."""
    trigger_options = (
        {"availableNow": True} if trigger == DRAIN else {"processingTime": trigger}
    )
    return df.writeStream.option("checkpointLocation", str(checkpoint)).trigger(
        **trigger_options
    )


def start_foreach_batch(
    df: DataFrame,
    handler: Callable[[MicroBatch], None],
    checkpoint: str,
    trigger: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream that passes each micro-batch to `handler` with at-least-once semantics."""

    @cache
    def get_stream_id() -> str:
        return json.loads(
            (StoragePath(df.sparkSession, checkpoint) / "metadata").read_text()
        )["id"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(MicroBatch(batch_df, get_stream_id(), batch_id))

    return (
        create_stream_writer(df, checkpoint, trigger)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .start()
    )


def configure_state_store(
    spark: SparkSession, on_disk: bool = True
) -> AbstractContextManager[None]:
    """Return a context manager for starting a stateful stream. Explicit session settings take precedence.

    `on_disk` selects RocksDB, for state that grows with users or events and would not fit in the executor heap.
    Spark never coalesces state partitions, so local mode uses one partition per core instead of 200.
    """
    cores = spark.sparkContext.defaultParallelism
    shuffle_config = {
        "spark.sql.shuffle.partitions": str(
            cores if is_local(spark) else max(cores, _MIN_PARTITIONS)
        )
    }
    return preferring(
        spark, shuffle_config | (_ROCKSDB_STATE_CONFIG if on_disk else {})
    )


def run_until(
    query: StreamingQuery,
    stop_requested: Event,
    grace_seconds: float = STOP_GRACE_SECONDS,
) -> None:
    """Block until the query finishes or fails, or stop it gracefully once `stop_requested` is set.

    An in-flight batch has `grace_seconds` to finish. If interrupted, it is replayed on restart.
    """
    try:
        while not stop_requested.is_set():
            if query.awaitTermination(_POLL_SECONDS):
                return
        deadline = time.monotonic() + grace_seconds
        last_batch_ts = _get_last_batch_timestamp(query)
        while (
            query.status["isTriggerActive"]
            and _get_last_batch_timestamp(query) == last_batch_ts
            and time.monotonic() < deadline
        ):
            if query.awaitTermination(_POLL_SECONDS):
                return
    finally:
        query.stop()


def run_until_signalled(query: StreamingQuery) -> None:
    """Run the query with `run_until`, stopping gracefully on SIGINT or SIGTERM."""
    stop_requested = Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        run_until(query, stop_requested)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _get_last_batch_timestamp(query: StreamingQuery) -> str | None:
    """Return the start timestamp of the last completed batch.

    The batch ID cannot be used to detect progress, because an idle stream reports the ID of the next batch.
    """
    progress = query.lastProgress
    return progress.timestamp if progress else None
