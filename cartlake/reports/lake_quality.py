"""Data quality checks on the raw lake: row counts, duplicates, offset gaps, invalid values and traffic anomalies."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    isnull,
    least,
    lit,
    map_from_entries,
    percentile,
    pmod,
    sequence,
    shiftright,
    struct,
    timestamp_micros,
    try_element_at,
    when,
    xxhash64,
)

from cartlake.functions.events import count_where, is_event_type, all_not_null
from cartlake.functions.numbers import percent, total
from cartlake.functions.times import HOUR, floor_div, time_slot
from cartlake.operators.idsets import (
    WORD_BITS,
    bit_mask,
    bitmap_contains,
    build_id_bitmaps,
    word_index,
)
from cartlake.operators.running import Running, with_running_aggregates
from cartlake.operators.totals import global_aggregate
from cartlake.schema import (
    CATEGORIES,
    KAFKA_POSITION_COLUMNS,
    EVENT_FIELDS,
    EVENT_TYPES,
    MAX_PRICE,
    MIN_PRICE,
)
from cartlake.sources.scratch import materialize

_OFFSET_BUCKET_BITS = 24
_BASELINE_DAYS = 7
_MIN_BASELINE_DAYS = 3
_ANOMALY_FACTOR = 3


def daily_counts(spark: SparkSession, view_name: str) -> DataFrame:
    """Count events per day and overall in the lake view `view_name`. Null dates sort first."""
    daily = spark.sql(
        "SELECT event_date, count(*) AS events FROM IDENTIFIER(:lake) GROUP BY ALL",
        {"lake": view_name},
    )
    return daily.withColumn(
        "total_events", global_aggregate(daily, F.sum("events"))
    ).orderBy("event_date")


def type_share(lake_events: DataFrame) -> DataFrame:
    """Return the count and percentage of each event type, including unknown types, most frequent first."""
    type_counts = lake_events.groupBy("event_type").agg(count("*").alias("events"))
    return (
        type_counts.withColumn(
            "all_events", global_aggregate(type_counts, F.sum("events"))
        )
        .select("event_type", "events", percent("events", "all_events").alias("pct"))
        .orderBy(desc("events"))
    )


def duplicate_check(lake_events: DataFrame) -> DataFrame:
    """Return a single row with the number of lake rows, distinct event IDs and duplicated event IDs."""
    id_counts = lake_events.groupBy("event_id").count()
    return id_counts.agg(
        total("count").alias("events"),
        count("*").alias("distinct_events"),
        count_where(col("count") > 1).alias("duplicated_events"),
    )


def duplicate_event_causes(lake_events: DataFrame) -> DataFrame:
    """Classify each duplicated event ID by cause.

    The cause is `replayed` (same Kafka message ingested again), `resent` (same payload in a new message) or
    `conflict` (same ID with a different payload). Candidates are found by counting ID hashes, so only their rows
    are compared in full.
    """
    cause = (
        when(col("versions") > 1, "conflict")
        .when(col("messages") > 1, "resent")
        .otherwise("replayed")
    )
    hashed = lake_events.withColumn("id_hash", xxhash64("event_id"))
    duplicate_hashes = materialize(
        hashed.groupBy("id_hash").count().filter(col("count") > 1).drop("count")
    )
    return (
        hashed.join(duplicate_hashes, "id_hash", "left_semi")
        .groupBy("event_id")
        .agg(
            count("*").alias("copies"),
            count_distinct(*KAFKA_POSITION_COLUMNS).alias("messages"),
            count_distinct(struct(*EVENT_FIELDS[1:])).alias("versions"),
            count_distinct("event_date").alias("day_count"),
        )
        .filter(col("copies") > 1)
        .withColumn("cause", cause)
    )


def offset_coverage(lake_events: DataFrame) -> DataFrame:
    """Return the row count, distinct offset count and offset range per Kafka partition and day.

    More rows than distinct offsets means a message was ingested more than once.
    """
    group_keys = ["kafka_partition", "event_date"]
    offset_bitmaps = lake_events.groupBy(*group_keys, word_index("kafka_offset")).agg(
        count("*").alias("events"),
        bit_or(bit_mask("kafka_offset")).alias("bits"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
    )
    return offset_bitmaps.groupBy(*group_keys).agg(
        F.sum("events").alias("events"),
        F.sum(bit_count("bits")).alias("distinct_offsets"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
    )


def offset_gaps(lake_events: DataFrame) -> DataFrame:
    """Find the missing offset ranges between each Kafka partition's first and last offset in the lake.

    Offsets are packed into bitmap words before the shuffle, and only the boundaries of contiguous offset ranges
    are sorted.
    """
    bit = col("at")
    is_set = bitmap_contains("bits", bit) & (bit < WORD_BITS)
    prev_is_set = bitmap_contains("bits", bit - 1) & (bit > 0)
    boundaries = (
        build_id_bitmaps(lake_events, ["kafka_partition"], "kafka_offset")
        .withColumn("at", explode(sequence(lit(0), lit(WORD_BITS))))
        .filter(is_set != prev_is_set)
        .select(
            "kafka_partition",
            (col("word") * WORD_BITS + bit).alias("offset"),
            is_set.alias("resumes"),
        )
    )
    offset = col("offset")
    first_missing = col("first_missing")
    return (
        with_running_aggregates(
            boundaries,
            ["kafka_partition"],
            ["offset"],
            shiftright(offset, _OFFSET_BUCKET_BITS),
            first_missing=Running(F.max, when(~col("resumes"), offset)),
        )
        .filter(col("resumes") & (first_missing < offset))
        .select(
            "kafka_partition",
            first_missing,
            (offset - 1).alias("last_missing"),
            (offset - first_missing).alias("missing_count"),
        )
    )


def quality_profile(lake_events: DataFrame) -> DataFrame:
    """Count, per day, the rows that fail each null or domain check and the rows that pass them all."""
    violations = {
        "null_user": isnull("user_id"),
        "null_product": isnull("product_id"),
        "null_category": isnull("category"),
        "null_price": isnull("price"),
        "null_type": isnull("event_type"),
        "bad_id": least("user_id", "product_id") < 1,
        "unknown_category": ~col("category").isin(*CATEGORIES),
        "unknown_type": ~is_event_type(*EVENT_TYPES),
        "odd_price": ~col("price").between(MIN_PRICE, MAX_PRICE),
    }
    return lake_events.groupBy("event_date").agg(
        count("*").alias("events"),
        *(count_where(condition).alias(name) for name, condition in violations.items()),
        count_where(~reduce(or_, violations.values())).alias("clean_events"),
    )


def hourly_traffic_anomalies(lake_events: DataFrame) -> DataFrame:
    """Flag hourly spikes and dips against the median for the same hour of day over the preceding week.

    Every day with traffic gets all 24 hours, including those with no events.
    """
    hourly = (
        lake_events.filter(all_not_null("event_ts"))
        .groupBy(time_slot("event_ts", HOUR).alias("hour"))
        .count()
    )
    hour = col("hour")
    events = col("events")
    expected = col("expected")
    all_hours = (
        hourly.groupBy(floor_div(hour, 24).alias("day"))
        .agg(map_from_entries(collect_list(struct("hour", "count"))).alias("counts"))
        .withColumn("hour", explode(sequence(col("day") * 24, col("day") * 24 + 23)))
        .select(
            "day",
            "hour",
            coalesce(try_element_at("counts", hour), lit(0)).alias("events"),
        )
    )
    baseline_window = (
        Window.partitionBy(pmod(hour, lit(24)))
        .orderBy("day")
        .rangeBetween(-_BASELINE_DAYS, -1)
    )
    anomaly_label = (
        when(col("baseline_days") < _MIN_BASELINE_DAYS, "unknown")
        .when(events > expected * _ANOMALY_FACTOR, "spike")
        .when(events * _ANOMALY_FACTOR < expected, "dip")
        .otherwise("normal")
    )
    return all_hours.select(
        timestamp_micros(hour * HOUR).alias("hour_start"),
        events,
        count("*").over(baseline_window).cast("int").alias("baseline_days"),
        percentile(events, 0.5).over(baseline_window).alias("expected"),
    ).withColumn("verdict", anomaly_label)
