"""Synthetic shop events for demos and load tests.

Every field is derived from a hash of the seed and the event's sequence number, so the output is independent of
partitioning and deterministic across task retries.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    element_at,
    lit,
    pmod,
    replace,
    timestamp_add,
    unix_seconds,
    xxhash64,
)

from cartlake.functions.identifiers import hashed_uuid
from cartlake.schema import CATEGORIES, EVENT_TYPE_PERCENT, MAX_PRICE, MIN_PRICE

# Generator settings: user and product counts, maximum event age at send time, and streaming rate.
NUM_USERS = 1000
NUM_PRODUCTS = 200
MAX_EVENT_AGE_SECONDS = 3 * 86_400
EVENTS_PER_SECOND = 20


def generate_events(
    spark: SparkSession,
    count: int,
    now: datetime,
    seed: int = 0,
    num_users: int = NUM_USERS,
) -> DataFrame:
    """Generate `count` outbox events with timestamps in the three days before `now`."""
    return _as_events(
        spark.range(count).toDF("send_seq"), lit(int(now.timestamp())), seed, num_users
    )


def stream_events(
    spark: SparkSession,
    rate: int = EVENTS_PER_SECOND,
    seed: int = 0,
    num_users: int = NUM_USERS,
) -> DataFrame:
    """Generate an unbounded stream of `rate` outbox events per second."""
    rate_df = spark.readStream.format("rate").option("rowsPerSecond", rate).load()
    return _as_events(
        rate_df.withColumnRenamed("value", "send_seq"),
        unix_seconds("timestamp"),
        seed,
        num_users,
    )


def _as_events(
    sequence_df: DataFrame, sent_epoch_seconds: Column, seed: int, num_users: int
) -> DataFrame:
    hash_inputs = [lit(seed), sent_epoch_seconds, col("send_seq")]

    def sample_int(salt: str, low: int, high: int) -> Column:
        return pmod(xxhash64(lit(salt), *hash_inputs), lit(high - low + 1)) + low

    def sample_choice(salt: str, choices: list[str]) -> Column:
        return element_at(lit(choices), sample_int(salt, 1, len(choices)).cast("int"))

    weighted_types = [
        name for name, percent in EVENT_TYPE_PERCENT.items() for _ in range(percent)
    ]
    event_epoch_seconds = sent_epoch_seconds - sample_int(
        "age", 0, MAX_EVENT_AGE_SECONDS
    )
    event_ts_utc = timestamp_add(
        "SECOND", event_epoch_seconds, lit("1970-01-01").cast("timestamp_ntz")
    )
    return sequence_df.select(
        "send_seq",
        hashed_uuid(*hash_inputs).alias("event_id"),
        sample_int("user", 1, num_users).alias("user_id"),
        sample_int("product", 1, NUM_PRODUCTS).alias("product_id"),
        sample_choice("category", list(CATEGORIES)).alias("category"),
        (sample_int("cents", MIN_PRICE * 100, MAX_PRICE * 100) / 100).alias("price"),
        sample_choice("type", weighted_types).alias("event_type"),
        replace(event_ts_utc.cast("string"), lit(" "), lit("T")).alias("event_ts"),
    )
