"""Monitor the topic for late-arriving events that are missing from already loaded days."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from cartlake.functions.events import all_not_null
from cartlake.functions.times import Day, on_days
from cartlake.operators.messages import decode_events
from cartlake.operators.totals import union_by_name
from cartlake.sources.day_table import collect_by_day, collect_distinct_days
from cartlake.sources.scratch import cached
from cartlake.streaming.runner import DEFAULT_TRIGGER, MicroBatch, start_foreach_batch
from cartlake.streaming.sinks import KeyedTable

# Maximum number of event IDs to broadcast per batch, as 8-byte hashes.
MOST_BROADCAST_IDS = 1_000_000

_EVENT_KEY_COLUMNS = ["event_date", "event_id"]


class LateDays:
    """Tracks loaded days that need a reload, along with their missed message counts.

    `read_stored_events` returns the warehouse events for the given days; each batch requests only its own days.
    A day remains listed after a reload, and needs another if its `last_arrival` is later than that reload.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        read_stored_events: Callable[[list[Day]], DataFrame],
    ):
        arrival_schema = "first_arrival timestamp, last_arrival timestamp"
        missed_schema = f"event_date date, event_id string, batch_id bigint, messages bigint, {arrival_schema}"
        days_schema = f"event_date date, missed_messages bigint, missed_events bigint, {arrival_schema}"
        self._missed = KeyedTable(
            spark, f"{path}/missed", missed_schema, [*_EVENT_KEY_COLUMNS, "batch_id"]
        )
        self._days = KeyedTable(spark, f"{path}/days", days_schema, ["event_date"])
        self._stored_events = read_stored_events
        self._loaded_days: set[Day] = set()

    def start(
        self, messages: DataFrame, checkpoint: str, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        events = decode_events(messages, ["event_id"], keep=["broker_ts"]).filter(
            all_not_null("event_date")
        )
        return start_foreach_batch(events, self._check, checkpoint, trigger)

    def read(self) -> DataFrame:
        return self._days.read()

    def _check(self, batch: MicroBatch) -> None:
        arrivals = batch.rows.groupBy(*_EVENT_KEY_COLUMNS).agg(
            count("*").alias("messages"),
            F.min("broker_ts").alias("first_arrival"),
            F.max("broker_ts").alias("last_arrival"),
        )
        with cached(arrivals):
            day_counts = collect_by_day(
                arrivals.groupBy("event_date").agg(count("*").alias("ids"))
            )
            if days_to_check := [
                day for day in day_counts if day not in self._loaded_days
            ]:
                self._loaded_days.update(
                    collect_distinct_days(self._stored_events(days_to_check))
                )
            days = [day for day in day_counts if day in self._loaded_days]
            day_filter = on_days(days)
            missed = _find_missing_events(
                arrivals.filter(day_filter),
                sum(day_counts[day].ids for day in days),
                self._stored_events(days),
            )
            self._missed.upsert(missed.withColumn("batch_id", lit(batch.number)), batch)
        missed = self._missed.changes(batch)
        ids = missed.select(*_EVENT_KEY_COLUMNS)
        new_ids = ids.join(
            self._missed.read(batch.number, day_filter, among=ids),
            _EVENT_KEY_COLUMNS,
            "left_anti",
        )
        partial_totals = union_by_name(
            self._days.read(batch.number, day_filter),
            missed.withColumnRenamed("messages", "missed_messages"),
            new_ids.withColumn("missed_events", lit(1)),
        )
        totals = partial_totals.groupBy("event_date").agg(
            F.sum("missed_messages").alias("missed_messages"),
            F.sum("missed_events").alias("missed_events"),
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
        )
        self._days.upsert(totals, batch)


def _find_missing_events(
    candidates: DataFrame, candidate_count: int, stored_events: DataFrame
) -> DataFrame:
    """Return the candidates that are missing from `stored_events`.

    Small candidate sets are broadcast to filter the warehouse scan and avoid a full shuffle. Stored IDs are always
    deduplicated before the shuffle.
    """
    stored_ids = stored_events.select(*_EVENT_KEY_COLUMNS)
    id_hash = xxhash64(*_EVENT_KEY_COLUMNS)
    if candidate_count <= MOST_BROADCAST_IDS:
        candidate_hashes = broadcast(candidates.select(id_hash.alias("wanted")))
        stored_ids = stored_ids.join(
            candidate_hashes, id_hash == col("wanted"), "left_semi"
        )
    return candidates.join(stored_ids.distinct(), _EVENT_KEY_COLUMNS, "left_anti")
