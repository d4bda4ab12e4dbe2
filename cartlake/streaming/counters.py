"""Streaming counters. Spark maintains running aggregates with map-side combining, and changed rows are upserted.

No watermarks are used, because a single future-dated event would cause all other events to be treated as late.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    isnull,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cartlake.functions.events import (
    FUNNEL_STEPS,
    count_where,
    funnel_counts,
    is_event_type,
    all_not_null,
    purchase_revenue,
)
from cartlake.functions.times import HOUR, elapsed_micros, floor_time, time_slot
from cartlake.operators.messages import decode_events
from cartlake.operators.totals import union_by_name, top_n_per_group
from cartlake.reports.topic_health import ALLOWED_LATENESS
from cartlake.schema import KAFKA_POSITION_COLUMNS, EVENT_TYPES, VIEW
from cartlake.streaming.runner import (
    DEFAULT_TRIGGER,
    MicroBatch,
    configure_state_store,
    start_foreach_batch,
)
from cartlake.streaming.sinks import KeyedTable


class HourlyFunnel:
    """Funnel counts per UTC hour, computed directly from the topic. Late events are counted separately."""

    def __init__(
        self, spark: SparkSession, path: str, allowed_lateness: int = ALLOWED_LATENESS
    ):
        schema = """
            hour_start timestamp, views bigint, carts bigint, purchases bigint, other_events bigint, late_events bigint
        """
        self._hours = KeyedTable(spark, path, schema, ["hour_start"])
        self._allowed_lateness = allowed_lateness

    def start(
        self, messages: DataFrame, checkpoint: str, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        is_late = elapsed_micros("event_ts", "broker_ts") > self._allowed_lateness
        hourly_counts = (
            decode_events(messages, ["event_type", "event_ts"], keep=["broker_ts"])
            .filter(all_not_null("event_ts"))
            .groupBy(floor_time("event_ts", HOUR).alias("hour_start"))
            .agg(
                *(
                    count_where(~is_late & is_event_type(event_type)).alias(name)
                    for name, event_type in FUNNEL_STEPS.items()
                ),
                count_where(
                    ~is_late & ~is_event_type(*EVENT_TYPES).eqNullSafe(True)
                ).alias("other_events"),
                count_where(is_late).alias("late_events"),
            )
        )
        with configure_state_store(messages.sparkSession, on_disk=False):
            return _start_upsert_stream(self._hours, hourly_counts, checkpoint, trigger)

    def read(self) -> DataFrame:
        return self._hours.read()


class UserTotals:
    """Lifetime funnel counts, revenue, first and last event timestamps, and latest product per user."""

    def __init__(self, spark: SparkSession, path: str):
        schema = """
            user_id bigint, views bigint, carts bigint, purchases bigint, revenue decimal(38,2),
            first_ts timestamp, last_ts timestamp, last_product_id bigint
        """
        self._users = KeyedTable(spark, path, schema, ["user_id"])

    def start(
        self, events: DataFrame, checkpoint: str, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        latest_event = F.max(
            when(
                all_not_null("event_ts"),
                struct("event_ts", *KAFKA_POSITION_COLUMNS, "product_id"),
            )
        )
        user_totals = (
            events.filter(all_not_null("user_id"))
            .groupBy("user_id")
            .agg(
                *funnel_counts(),
                purchase_revenue().alias("revenue"),
                F.min("event_ts").alias("first_ts"),
                latest_event["event_ts"].alias("last_ts"),
                latest_event["product_id"].alias("last_product_id"),
            )
        )
        with configure_state_store(events.sparkSession):
            return _start_upsert_stream(self._users, user_totals, checkpoint, trigger)

    def read(self) -> DataFrame:
        return self._users.read()


class TrendingProducts:
    """The most viewed products per sliding window, updated whenever a view event arrives for that window."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        limit: int = 5,
        slide: int = 2 * HOUR,
        slides_per_window: int = 3,
    ):
        schema = """
            window_start timestamp, leaders array<struct<product_id: bigint, views: bigint>>, window_views bigint
        """
        self._windows = KeyedTable(spark, path, schema, ["window_start"])
        self._limit = limit
        self._slide = slide
        self._slides = slides_per_window

    def start(
        self, events: DataFrame, checkpoint: str, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        slot = time_slot("event_ts", self._slide)
        # Also count each view under a null product_id, which serves as the window's total row.
        view_counts = (
            events.filter(is_event_type(VIEW) & all_not_null("product_id", "event_ts"))
            .withColumn("slot", explode(sequence(slot - (self._slides - 1), slot)))
            .withColumn("product_id", explode(array("product_id", lit(None))))
            .groupBy(
                timestamp_micros(col("slot") * self._slide).alias("window_start"),
                "product_id",
            )
            .agg(count("*").alias("views"))
        )
        with configure_state_store(events.sparkSession):
            return start_foreach_batch(
                view_counts, self._revise, checkpoint, trigger, "update"
            )

    def read(self) -> DataFrame:
        rankings = self._windows.read().select(
            "window_start", posexplode("leaders"), "window_views"
        )
        return rankings.selectExpr(
            "window_start", "pos + 1 AS place", "col.*", "window_views"
        )

    def _revise(self, batch: MicroBatch) -> None:
        """Update the top N products of each affected window.

        Counts only increase, so the only candidates are the previous top N and the products updated in this batch.
        """
        updated_counts = batch.rows.withColumn("is_total", isnull("product_id"))
        candidates = union_by_name(
            top_n_per_group(
                updated_counts,
                ["window_start", "is_total"],
                [desc("views"), "product_id"],
                self._limit,
            ),
            self._windows.read(before=batch.number).select(
                "window_start", inline("leaders")
            ),
        )
        is_product = all_not_null("product_id")
        ranking = sort_array(
            collect_list(when(is_product, struct(-col("views"), "product_id", "views")))
        )
        top_products = transform(
            F.slice(ranking, 1, self._limit),
            lambda row: struct(row.product_id, row.views),
        )
        updated_windows = (
            candidates.groupBy("window_start", "product_id")
            .agg(F.max("views").alias("views"))
            .groupBy("window_start")
            .agg(
                top_products.alias("leaders"),
                F.max(when(~is_product, col("views"))).alias("window_views"),
            )
            .filter(all_not_null("window_views"))
        )
        self._windows.upsert(updated_windows, batch)


def _start_upsert_stream(
    table: KeyedTable, aggregates: DataFrame, checkpoint: str, trigger: str
) -> StreamingQuery:
    return start_foreach_batch(
        aggregates,
        lambda batch: table.upsert(batch.rows, batch),
        checkpoint,
        trigger,
        "update",
    )
