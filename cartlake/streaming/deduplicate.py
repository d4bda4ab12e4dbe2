"""Deduplicate an event stream by event ID."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.streaming import StreamingQuery

from cartlake.operators.layout import ROW_HASH, repartition_by_day_size
from cartlake.sources.day_table import collect_by_day
from cartlake.sources.lake import lake_table
from cartlake.sources.scratch import cached
from cartlake.streaming.runner import (
    DEFAULT_TRIGGER,
    MicroBatch,
    configure_state_store,
    start_foreach_batch,
)
from cartlake.streaming.sinks import Appender


def start_deduplication(
    events: DataFrame, path: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Start a stream that appends the first row for each event ID to the day-partitioned table at `path`.

    Duplicates can arrive at any time and with any `event_ts`, so a watermark cannot safely expire state. Seen IDs
    are stored on disk and restored from the checkpoint on restart. Each batch is repartitioned by day to limit the
    number of files, and the output is a regular lake table that can be compacted.
    """
    sink = Appender(lake_table(events.sparkSession, path, events.schema))

    def write_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as df:
            day_counts = {
                day: row["count"]
                for day, row in collect_by_day(df.groupBy("event_date").count()).items()
            }
            sink.append(
                repartition_by_day_size(
                    df.withColumn(ROW_HASH, xxhash64("event_id")), day_counts
                ),
                batch,
                arranged=True,
            )

    unique_events = _deduplicate_within_batches(events).dropDuplicates(["event_id"])
    with configure_state_store(events.sparkSession):
        return start_foreach_batch(unique_events, write_batch, checkpoint, trigger)


def _deduplicate_within_batches(events: DataFrame) -> DataFrame:
    """Deduplicate by event ID within each Arrow batch.

    Streaming `dropDuplicates` has no map-side step, so on its own it would shuffle all copies of a hot ID to one task.
    """

    def deduplicate_batches(batches):
        import pyarrow.compute as pc

        for batch in batches:
            ids = batch.column("event_id")
            yield batch.take(pc.index_in(pc.unique(ids), ids))

    return events.mapInArrow(deduplicate_batches, events.schema)
