"""Event sequences per user and product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from cartlake.functions.events import is_event_type, all_not_null
from cartlake.functions.times import DAY, MINUTE, elapsed_micros, time_slot
from cartlake.operators.running import Running, Span, with_running_aggregates
from cartlake.operators.skew import HotKeys
from cartlake.schema import CART, PURCHASE

USER_PRODUCT_KEYS = ("user_id", "product_id")
ACTION_KEYS = (*USER_PRODUCT_KEYS, "event_ts", "event_type")
CART_CONVERSION_WINDOW = DAY


def filter_actions(lake_df: DataFrame, *event_types: str) -> DataFrame:
    """Return events of the given types with a non-null user, product and timestamp."""
    return lake_df.filter(
        is_event_type(*event_types) & all_not_null(*USER_PRODUCT_KEYS, "event_ts")
    )


def event_ts_if_type(event_type: str) -> Column:
    """Return `event_ts` for events of the given type, otherwise null."""
    return when(is_event_type(event_type), col("event_ts"))


def cart_outcomes(
    actions: DataFrame,
    hot_keys: HotKeys,
    conversion_window: int = CART_CONVERSION_WINDOW,
) -> DataFrame:
    """Return deduplicated cart events with the `next_purchase_ts` for the same user and product.

    `bought` indicates whether that purchase occurred within `conversion_window`. Extra input columns are preserved.
    """
    with_next_purchase = with_running_aggregates(
        actions,
        USER_PRODUCT_KEYS,
        ["event_ts"],
        time_slot("event_ts", MINUTE),
        hot_keys,
        distinct=True,
        next_purchase_ts=Running(F.min, event_ts_if_type(PURCHASE), Span.FROM),
    )
    is_converted = coalesce(
        elapsed_micros("event_ts", "next_purchase_ts") <= conversion_window, lit(False)
    )
    return (
        with_next_purchase.filter(is_event_type(CART))
        .withColumn("bought", is_converted)
        .withColumnRenamed("event_ts", "cart_ts")
    )
