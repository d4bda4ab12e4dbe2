"""Named model queries that run on an export or on the live tables. Models are trained on data before `cutoff`."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.functions.times import parse_day
from cartlake.models import forecast, propensity, recommend, segments
from cartlake.sources.tables import TableSource, resolve_tables

CUTOFF_DATE = "2026-10-01"


def cart_conversion_model(
    spark: SparkSession, data: TableSource, cutoff: str = CUTOFF_DATE
) -> DataFrame:
    """Predict the probability that each cart from the cutoff onward converts within a day.

    Helps avoid spending reminders or discounts on carts that would convert anyway.
    """
    return propensity.cart_conversion(
        resolve_tables(spark, data).lake(), parse_day(cutoff)
    )


def user_return_model(
    spark: SparkSession, data: TableSource, cutoff: str = CUTOFF_DATE
) -> DataFrame:
    """Predict the probability that each known user is active in the coming week.

    Identifies users at risk of churn while they can still be reached.
    """
    return propensity.user_return(resolve_tables(spark, data).lake(), parse_day(cutoff))


def product_recommendations(
    spark: SparkSession, data: TableSource, cutoff: str = CUTOFF_DATE
) -> DataFrame:
    """Recommend ten products to each known user, excluding those they have already purchased.

    Products are ranked by popularity, the user's past interactions and their category affinity.
    """
    return recommend.recommend_products(
        resolve_tables(spark, data).lake(), parse_day(cutoff)
    )


def category_demand_forecast(
    spark: SparkSession, data: TableSource, cutoff: str = CUTOFF_DATE
) -> DataFrame:
    """Forecast one week of daily purchases per category.

    Supports inventory planning. Includes actuals and a daily mean baseline for evaluating the forecast.
    """
    return forecast.category_demand(
        resolve_tables(spark, data).lake(), parse_day(cutoff)
    )


def user_segments(spark: SparkSession, data: TableSource) -> DataFrame:
    """Cluster users into five segments.

    Groups users by browsing, purchasing and visit frequency, without manually set thresholds.
    """
    return segments.user_segments(resolve_tables(spark, data).lake())
