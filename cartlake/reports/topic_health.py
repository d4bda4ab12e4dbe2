"""Kafka topic health checks: ingestion completeness, partition skew, schema drift and late-arriving events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    datediff,
    inline,
    lit,
    struct,
    try_element_at,
    unix_date,
    unix_micros,
    when,
)

from cartlake.functions import payload
from cartlake.functions.events import count_where, all_not_null
from cartlake.functions.numbers import ratio, total
from cartlake.functions.times import DAY, SECOND, elapsed_seconds, utc_date
from cartlake.operators.idsets import bitmap_contains, build_id_bitmaps, word_index
from cartlake.operators.messages import (
    decode_events,
    expected_json_type,
    is_valid_event,
    value_bytes,
)
from cartlake.operators.totals import exact_quantiles
from cartlake.schema import KAFKA_POSITION_COLUMNS, EVENT_FIELDS
from cartlake.sources.topic import (
    get_latest_offsets,
    lookup_by_partition,
    in_offset_ranges,
)

ALLOWED_LATENESS = 3 * DAY

_MESSAGE_STATUSES = ("ingested", "pending", "dropped", "lost")


def topic_lake_audit(messages: DataFrame, lake_rows: DataFrame) -> DataFrame:
    """Count the messages per partition that are ingested, pending, dropped as invalid, or lost.

    The lake side of the join is reduced to bitmaps of the offsets that the topic still retains. Only messages that
    ingestion has skipped are parsed.
    """
    offset_ranges = (
        messages.groupBy("kafka_partition")
        .agg(F.min("kafka_offset"), F.max("kafka_offset"))
        .collect()
    )
    lake_rows_in_range = lake_rows.filter(
        in_offset_ranges(
            {
                partition: (min_offset, max_offset)
                for partition, min_offset, max_offset in offset_ranges
            }
        )
    )
    lake_offset = lookup_by_partition(get_latest_offsets(lake_rows))
    is_consumed = coalesce(col("kafka_offset") <= lake_offset, lit(False))
    status = (
        when(bitmap_contains("bits", "kafka_offset"), "ingested")
        .when(~is_consumed, "pending")
        .when(is_valid_event(), "lost")
        .otherwise("dropped")
    )
    consumed_value = when(is_consumed, col("msg_value")).alias("msg_value")
    return (
        messages.select(
            *KAFKA_POSITION_COLUMNS,
            word_index("kafka_offset").alias("word"),
            consumed_value,
        )
        .join(
            build_id_bitmaps(lake_rows_in_range, ["kafka_partition"], "kafka_offset"),
            ["kafka_partition", "word"],
            "left",
        )
        .groupBy("kafka_partition", status.alias("fate"))
        .count()
        .groupBy("kafka_partition")
        .agg(
            lake_offset.alias("lake_offset"),
            F.sum("count").alias("messages"),
            *(
                total(when(col("fate") == name, col("count"))).alias(name)
                for name in _MESSAGE_STATUSES
            ),
        )
    )


def key_partition_check(messages: DataFrame) -> DataFrame:
    """Find keys that appear in more than one partition, whose events may therefore be read out of order."""
    most_frequent_partition = F.min(struct(-col("count"), "kafka_partition"))[
        "kafka_partition"
    ]
    return (
        messages.groupBy("msg_key", "kafka_partition")
        .count()
        .groupBy("msg_key")
        .agg(
            F.sum("count").alias("messages"),
            count("*").alias("partition_count"),
            most_frequent_partition.alias("home_partition"),
            (F.sum("count") - F.max("count")).alias("stray_messages"),
        )
        .withColumn("msg_key", payload.utf8_text(col("msg_key")))
        .filter(all_not_null("msg_key") & (col("partition_count") > 1))
    )


def partition_load(messages: DataFrame) -> DataFrame:
    """Count messages, bytes and distinct keys per day and partition, along with the hottest key's message count."""
    has_key = col("msg_key").isNotNull()
    return (
        messages.groupBy(
            utc_date("broker_ts").alias("broker_date"), "kafka_partition", "msg_key"
        )
        .agg(count("*").alias("count"), F.sum(value_bytes()).alias("bytes"))
        .groupBy("broker_date", "kafka_partition")
        .agg(
            F.sum("count").alias("messages"),
            F.sum("bytes").alias("value_bytes"),
            total(when(~has_key, col("count"))).alias("keyless_messages"),
            count("msg_key").alias("distinct_keys"),
            F.max(when(has_key, col("count")).otherwise(0)).alias("top_key_messages"),
        )
        .withColumn(
            "day_share",
            ratio(
                "messages", F.sum("messages").over(Window.partitionBy("broker_date"))
            ),
        )
    )


def payload_field_drift(messages: DataFrame) -> DataFrame:
    """List the top-level fields and JSON types that producers send, flagging whether they match the ingestion schema."""
    expected_types = create_map(
        *(
            lit(text)
            for name in EVENT_FIELDS
            for text in (name, expected_json_type(name))
        )
    )
    return (
        messages.select(
            "broker_ts",
            inline(payload.parse_json_members(col("msg_value"))).alias(
                "field_name", "member"
            ),
        )
        .groupBy("field_name", payload.member_type(col("member")).alias("json_type"))
        .agg(
            count("*").alias("messages"),
            F.min("broker_ts").alias("first_seen"),
            F.max("broker_ts").alias("last_seen"),
        )
        .withColumn(
            "expected",
            try_element_at(expected_types, col("field_name")).eqNullSafe(
                col("json_type")
            ),
        )
    )


def arrival_lateness(messages: DataFrame) -> DataFrame:
    """Summarize event-to-broker delay per arrival date, and count the events that a load just after midnight would miss."""
    arrivals = decode_events(messages, ["event_ts"], keep=["broker_ts"]).filter(
        all_not_null("event_ts")
    )
    histogram = arrivals.groupBy(
        utc_date("broker_ts").alias("broker_date"),
        elapsed_seconds("event_ts", "broker_ts").alias("seconds"),
        (col("event_date") < utc_date("broker_ts")).alias("overnight"),
    ).count()
    delay_seconds = col("seconds")
    event_count = col("count")
    return exact_quantiles(
        histogram,
        ["broker_date"],
        "seconds",
        "count",
        {"p50_seconds": 50, "p95_seconds": 95, "max_seconds": 100},
        F.sum(event_count).alias("events"),
        total(when(delay_seconds < 0, event_count)).alias("early_events"),
        total(when(col("overnight"), event_count)).alias("after_midnight"),
        total(when(delay_seconds > ALLOWED_LATENESS // SECOND, event_count)).alias(
            "over_three_days"
        ),
    )


def day_completeness(messages: DataFrame) -> DataFrame:
    """Return the share of each day's events that had arrived 0 to 3 days after the end of that day.

    This shows when a day's metrics become final, and therefore when to reload it. The shares are null unless
    `coverage` is `complete`. Coverage is `expired` if the day starts before the topic's oldest message, and `open` if
    its three-day lateness window ends after the newest message.
    """
    delay_days = datediff(utc_date("broker_ts"), "event_date")
    max_delay_days = ALLOWED_LATENESS // DAY
    min_broker_micros, max_broker_micros = messages.agg(
        unix_micros(F.min("broker_ts")), unix_micros(F.max("broker_ts"))
    ).first()
    day_start_micros = unix_date("event_date").cast("long") * DAY
    coverage = (
        when(day_start_micros < lit(min_broker_micros), "expired")
        .when(
            day_start_micros + DAY + ALLOWED_LATENESS > lit(max_broker_micros), "open"
        )
        .otherwise("complete")
    )
    count_if_complete = when(coverage == "complete", count("*"))
    share_cols = (
        ratio(count_where(delay_days <= days), count_if_complete).alias(
            f"share_after_{days}d"
        )
        for days in range(max_delay_days + 1)
    )
    return (
        decode_events(messages, [], keep=["broker_ts"])
        .filter(all_not_null("event_date"))
        .groupBy("event_date")
        .agg(
            count("*").alias("events"),
            *share_cols,
            F.max("broker_ts").alias("last_arrival"),
        )
        .withColumn("coverage", coverage)
    )
