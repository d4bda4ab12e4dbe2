"""Forecast daily purchases per category."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    median,
    nullif,
    struct,
    weekday,
    when,
)

from cartlake.functions.events import is_event_type
from cartlake.functions.numbers import ratio
from cartlake.functions.times import Day, day_literal, day_range, shift_day
from cartlake.operators.totals import sum_by_key
from cartlake.schema import CATEGORIES, PURCHASE
from cartlake.sources.scratch import create_small_df

# A day counts as a trading day if its sales reach this fraction of the sales-weighted daily mean.
_TRADING_SHARE = 0.1


def category_demand(
    lake_rows: DataFrame,
    cutoff: Day,
    baseline_days: int = 24,
    horizon_days: int = 7,
    categories: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Forecast daily purchases from `cutoff` onward using earlier data, alongside actuals and a daily mean baseline.

    The forecast is the shop's median total for that weekday, times the category's share of all historical sales.
    The median covers all earlier trading days, making it robust to outages, bad timestamps and one-off spikes.
    Only the baseline is limited to the last `baseline_days`.
    After one pruned scan, all steps operate on one row per category and day.
    """
    days = day_range(
        shift_day(cutoff, -baseline_days), shift_day(cutoff, horizon_days - 1)
    )
    date_spine = [(category, day) for category in categories for day in days]
    purchases = lake_rows.filter(
        is_event_type(PURCHASE)
        & col("category").isin(*categories)
        & (col("event_date") <= day_literal(days[-1]))
    )
    counts = (
        struct(
            lit(name).alias("category"),
            count_if(col("category") == name).alias("actual"),
        )
        for name in categories
    )
    daily_counts = sum_by_key(
        ["category", "event_date"],
        purchases.groupBy("event_date")
        .agg(array(*counts).alias("counts"))
        .select("event_date", inline("counts")),
        create_small_df(
            lake_rows.sparkSession, date_spine, category="string", event_date="date"
        ),
    )
    before_cutoff = col("event_date") < day_literal(cutoff)
    category_window = Window.partitionBy("category")
    weekday_window = Window.partitionBy("category", weekday("event_date"))
    sales = daily_counts.withColumn(
        "sold", when(before_cutoff, col("actual"))
    ).withColumn(
        "shop_sold",
        nullif(F.sum("sold").over(Window.partitionBy("event_date")), lit(0)),
    )
    shop_sales = col("shop_sold").cast("double")
    weighted_mean = ratio(
        F.sum(shop_sales * shop_sales).over(category_window),
        F.sum(shop_sales).over(category_window),
    )
    sales = sales.withColumn(
        "traded", when(shop_sales >= _TRADING_SHARE * weighted_mean, shop_sales)
    )
    median_sales = coalesce(
        median("traded").over(weekday_window), median("traded").over(category_window)
    )
    recent_sales = when(col("event_date") >= day_literal(days[0]), col("sold"))
    category_share = ratio(
        F.sum("sold").over(category_window), F.sum("shop_sold").over(category_window)
    )
    return sales.select(
        "category",
        "event_date",
        "actual",
        (F.sum(recent_sales).over(category_window) / baseline_days).alias("baseline"),
        coalesce(median_sales * category_share, lit(0.0)).alias("forecast"),
    ).filter(~before_cutoff)
