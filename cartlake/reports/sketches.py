"""Approximate metrics from small mergeable sketches, for when exact id sets are too large to store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    call_function,
    col,
    collect_set,
    count,
    date_add,
    date_sub,
    explode,
    explode_outer,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    size,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)
from pyspark.sql.types import BinaryType, DateType, LongType, StringType

from cartlake.functions.events import is_event_type, all_not_null
from cartlake.operators.states import STATE_KEY
from cartlake.schema import PURCHASE, build_schema

SKETCH_STATES = build_schema(
    event_date=DateType(),
    category=StringType(),
    events=LongType(),
    users=BinaryType(),
    buyers=BinaryType(),
)

# 2**14 registers give a standard error of 0.8% in at most 16 KB.
_HLL_BITS = 14
# 2**15 retained hashes give a standard error of 0.6% of the union.
_THETA_BITS = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_PRICE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# A frequent-items sketch of this size has a count error below 0.05% of the total row count.
_TRACKED_KEYS = 6000
_HEAVY_HITTER_THRESHOLD = 0.0095
_MERGE_GROUPS = 1000


def build_sketch_states(lake_rows: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of users and buyers per day and category. States from multiple loads can be appended."""
    return (
        lake_rows.filter(all_not_null(*STATE_KEY, "user_id"))
        .groupBy(*STATE_KEY)
        .agg(
            count("*").alias("events"),
            hll_sketch_agg("user_id", _HLL_BITS).alias("users"),
            hll_sketch_agg(
                when(is_event_type(PURCHASE), col("user_id")), _HLL_BITS
            ).alias("buyers"),
        )
    )


def approx_daily_users(sketch_states: DataFrame) -> DataFrame:
    """Estimate distinct users and buyers per day and category, plus a daily total with a null category."""
    return sketch_states.groupingSets([STATE_KEY, ["event_date"]], *STATE_KEY).agg(
        F.sum("events").alias("events"),
        _merged_estimate(col("users")).alias("approx_users"),
        _merged_estimate(col("buyers")).alias("approx_buyers"),
    )


def approx_rolling_users(sketch_states: DataFrame) -> DataFrame:
    """Estimate each category's distinct users over the 7-day and 30-day windows ending on each of its active days."""
    age_days = col("age")
    return (
        sketch_states.withColumn("age", explode(sequence(lit(0), lit(29))))
        .groupBy(date_add("event_date", age_days).alias("event_date"), "category")
        .agg(
            collect_set(age_days).alias("ages"),
            _merged_estimate(when(age_days < 7, col("users"))).alias("approx_7d"),
            _merged_estimate(col("users")).alias("approx_30d"),
        )
        .filter(array_contains("ages", 0))
        .select(
            *STATE_KEY, size("ages").alias("active_days"), "approx_7d", "approx_30d"
        )
    )


def approx_next_day_retention(states: DataFrame) -> DataFrame:
    """Estimate how many of each day's users return the next day, using theta sketches because they support intersection."""
    daily_sketches = (
        states.select("event_date", explode_outer("user_ids").alias("user_id"))
        .groupBy("event_date")
        .agg(theta_sketch_agg("user_id", _THETA_BITS).alias("users"))
    )
    day_offset = col("ahead")
    current_day_sketch, next_day_sketch = (
        first(when(day_offset == days, col("users")), ignorenulls=True)
        for days in (0, 1)
    )
    sketch_pairs = (
        daily_sketches.withColumn("ahead", explode(lit([0, 1])))
        .groupBy(date_sub("event_date", day_offset).alias("event_date"))
        .agg(current_day_sketch.alias("users"), next_day_sketch.alias("next_users"))
    )
    return sketch_pairs.filter(all_not_null("users", "next_users")).select(
        "event_date",
        theta_sketch_estimate("users").alias("approx_users"),
        theta_sketch_estimate(theta_intersection("users", "next_users")).alias(
            "approx_retained"
        ),
    )


def approx_price_quantiles(events: DataFrame) -> DataFrame:
    """Return the exact min and max price and approximate price quantiles per day and event type."""
    quantiles = percentile_approx(
        "price", list(_PRICE_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return events.groupBy("event_date", "event_type").agg(
        count("*").alias("events"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        *(quantiles[index].alias(name) for index, name in enumerate(_PRICE_QUANTILES)),
    )


def approx_heavy_keys(lake_rows: DataFrame) -> DataFrame:
    """Find users and products that account for at least 1% of rows, in a single pass with fixed memory.

    Per-task sketches are merged in two stages to bound the number of sketches that the final task reads.
    """
    key_kinds = ("user", "product")
    max_items_tracked = lit(_TRACKED_KEYS)
    bucketed_rows = lake_rows.withColumn("group", spark_partition_id() % _MERGE_GROUPS)
    partial_sketches = bucketed_rows.groupBy("group").agg(
        count("*").alias("rows"),
        *(
            call_function(
                "approx_top_k_accumulate", col(f"{kind}_id"), max_items_tracked
            ).alias(kind)
            for kind in key_kinds
        ),
    )
    # At most 1 / threshold keys can reach the threshold; add one slot for the null key.
    top_k = lit(int(1 / _HEAVY_HITTER_THRESHOLD) + 1)
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    return (
        partial_sketches.unpivot("rows", key_kinds, "key_kind", "sketch")
        .groupBy("key_kind")
        .agg(
            F.sum("rows").alias("rows"),
            call_function("approx_top_k_estimate", merged_sketch, top_k).alias(
                "leaders"
            ),
        )
        .select("rows", "key_kind", inline("leaders").alias("key_id", "approx_events"))
        .filter(
            all_not_null("key_id")
            & (col("approx_events") >= col("rows") * _HEAVY_HITTER_THRESHOLD)
        )
        .drop("rows")
    )


def _merged_estimate(sketch: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch))
