"""Core business metrics, computed from the aggregate states only."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, trunc, unix_date, when

from cartlake.functions.events import conversion_rates
from cartlake.functions.numbers import ratio, rounded_ratio
from cartlake.functions.times import week_start
from cartlake.operators.idsets import bitmap_union_agg, bitmap_cardinalities
from cartlake.operators.states import (
    ID_LIST_COLUMNS,
    STATE_KEY,
    SUM_COLUMNS,
    finalize_states,
    select_additive_metrics,
    merge_state_bitmaps,
)
from cartlake.operators.totals import sum_by_key, union_by_name, with_group_total
from cartlake.schema import REVENUE

# Grouping sets for the weekly rollup: each grain mapped to its grouping keys.
_GRAINS = {
    "week_category": ("week_start", "category"),
    "week": ("week_start",),
    "category": ("category",),
    "total": (),
}


def daily_active_users(states: DataFrame) -> DataFrame:
    """Count distinct users per day, deduplicated across categories and inserts."""
    return (
        finalize_states(states, ["event_date"], ["users"])
        .withColumnRenamed("users", "dau")
        .orderBy("event_date")
    )


def daily_funnel(states: DataFrame) -> DataFrame:
    """Return daily view, cart and purchase counts, with each step's conversion rate as a percentage."""
    steps = ["views", "carts", "purchases"]
    return (
        finalize_states(states, ["event_date"], steps)
        .select(
            "event_date",
            *(col(step).alias(f"total_{step}") for step in steps),
            *conversion_rates(),
        )
        .orderBy("event_date")
    )


def category_revenue(states: DataFrame) -> DataFrame:
    """Return revenue, purchases, distinct buyers and average purchase value per day and category.

    Within each day, categories are sorted by descending revenue.
    """
    metrics = ["revenue", "purchases", "buyers"]
    return (
        finalize_states(states, STATE_KEY, metrics)
        .select(
            *STATE_KEY,
            *(col(name).alias(f"total_{name}") for name in metrics),
            _average_check(),
        )
        .orderBy("event_date", desc("total_revenue"))
    )


def day_metrics(states: DataFrame, days: DataFrame) -> DataFrame:
    """Return one row of metrics per `target_day` in `days`. Days without states get zero totals and null rates."""
    target_dates = days.select(col("target_day").alias("event_date"))
    day_states = union_by_name(
        states.join(target_dates, "event_date", "left_semi"), target_dates
    )
    return finalize_states(day_states, ["event_date"], ["users", *SUM_COLUMNS]).select(
        col("event_date").alias("target_day"),
        col("users").alias("dau"),
        "views",
        "carts",
        "purchases",
        col("revenue").cast("double"),
        *conversion_rates(),
        _average_check(),
    )


def weekly_category_rollup(states: DataFrame) -> DataFrame:
    """Roll up metrics by week and category, with subtotals and a grand total.

    Users and buyers are distinct counts at every grain, not sums. States are pre-aggregated to the finest grain
    so that only those few rows are replicated for the other grouping sets.
    """
    finest_grain = _GRAINS["week_category"]
    keys = ["grain", *finest_grain]
    weekly = states.withColumn("week_start", week_start("event_date"))
    bitmaps = _expand_grouping_sets(merge_state_bitmaps(weekly, finest_grain)).groupBy(
        *keys, "word"
    )
    distinct_counts = bitmap_cardinalities(
        bitmaps.agg(*(bitmap_union_agg(name).alias(name) for name in ID_LIST_COLUMNS)),
        keys,
        *ID_LIST_COLUMNS,
    )
    sums = _expand_grouping_sets(
        sum_by_key(finest_grain, select_additive_metrics(weekly, finest_grain))
    )
    grand_total_placeholder = states.sparkSession.range(0, 1, 1, 1).select(
        lit("total").alias("grain")
    )
    return sum_by_key(keys, distinct_counts, sums, grand_total_placeholder)


def category_revenue_trend(states: DataFrame) -> DataFrame:
    """Return daily category revenue with week-over-week change, 7-day and month-to-date totals, and daily share."""
    daily = with_group_total(
        finalize_states(states, STATE_KEY, ["revenue"]),
        ["event_date"],
        "revenue",
        "day_revenue",
    )
    category_window = Window.partitionBy("category").orderBy("day_no")
    month_window = Window.partitionBy("category", trunc("event_date", "month")).orderBy(
        "day_no"
    )
    revenue_sum = F.sum("revenue")
    return daily.withColumn("day_no", unix_date("event_date")).select(
        *STATE_KEY,
        "revenue",
        (col("revenue") - revenue_sum.over(category_window.rangeBetween(-7, -7)))
        .cast(REVENUE)
        .alias("week_change"),
        revenue_sum.over(category_window.rangeBetween(-6, 0)).alias("revenue_7d"),
        revenue_sum.over(month_window).alias("month_to_date"),
        ratio("revenue", "day_revenue").alias("day_share"),
    )


def _average_check() -> Column:
    return rounded_ratio("revenue", "purchases", 2).alias("avg_check")


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    def null_unless_grouped(key: str) -> Column:
        return when(
            col("grain").isin(
                [grain for grain, keys in _GRAINS.items() if key in keys]
            ),
            col(key),
        )

    expanded = df.withColumn("grain", explode(lit(list(_GRAINS))))
    return expanded.withColumns(
        {key: null_unless_grouped(key) for key in _GRAINS["week_category"]}
    )
