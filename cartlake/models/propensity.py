"""Propensity models for cart conversion and user retention."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    coalesce,
    col,
    date_sub,
    datediff,
    greatest,
    least,
    lit,
    log,
    log1p,
    unix_date,
    unix_micros,
    when,
)

from cartlake.functions.events import is_event_type, all_not_null
from cartlake.functions.times import DAY, MINUTE, Day, day_literal, shift_day, time_slot
from cartlake.models.logistic import fit_probability
from cartlake.operators.actions import (
    ACTION_KEYS,
    CART_CONVERSION_WINDOW,
    USER_PRODUCT_KEYS,
    filter_actions,
    cart_outcomes,
)
from cartlake.operators.idsets import bit_mask, bitmap_union_agg
from cartlake.operators.running import Running, Span, with_running_aggregates
from cartlake.operators.skew import find_hot_keys
from cartlake.schema import CART, MAX_PRICE, MIN_PRICE, PURCHASE
from cartlake.sources.scratch import materialize

RETURN_DAYS = 7

_MAX_RECENCY_DAYS = 28


def cart_conversion(lake_rows: DataFrame, cutoff: Day) -> DataFrame:
    """Return each cart from `cutoff` onward with its probability of converting within a day and its actual outcome.

    The features are the cart's price and the user's historical conversion rate. The model is trained on carts
    whose conversion window closed before the cutoff.
    """
    events = filter_actions(lake_rows, CART, PURCHASE)
    hot_keys = find_hot_keys(events, ["user_id"])
    actions = events.groupBy(*ACTION_KEYS).agg(F.max("price").alias("price"))
    with_history = with_running_aggregates(
        actions.withColumn("micros", unix_micros("event_ts")),
        ["user_id"],
        ["micros"],
        time_slot("event_ts", MINUTE),
        hot_keys,
        earlier_carts=Running(F.sum, when(is_event_type(CART), 1), Span.BELOW),
        earlier_purchases=Running(F.sum, when(is_event_type(PURCHASE), 1), Span.BELOW),
    ).fillna(0, ["earlier_carts", "earlier_purchases"])
    carts = materialize(cart_outcomes(materialize(with_history), hot_keys))

    conversion_rate = least(
        (col("earlier_purchases") + 1) / (col("earlier_carts") + 2), lit(1.0)
    )
    price = coalesce("price", lit((MIN_PRICE * MAX_PRICE) ** 0.5))
    features = [
        conversion_rate,
        log(least(greatest(price, lit(MIN_PRICE)), lit(MAX_PRICE))),
    ]
    cutoff_micros = unix_date(day_literal(cutoff)).cast("long") * DAY
    probability = fit_probability(
        carts.filter(col("micros") + CART_CONVERSION_WINDOW < cutoff_micros),
        features,
        "bought",
    )
    score = conversion_rate if probability is None else probability
    carts_to_score = carts.filter(col("micros") >= cutoff_micros)
    return carts_to_score.select(
        *USER_PRODUCT_KEYS, "cart_ts", "bought", score.alias("score")
    )


def user_return(lake_rows: DataFrame, cutoff: Day) -> DataFrame:
    """Predict the probability that each user seen before `cutoff` is active in the week starting at `cutoff`.

    The model is trained on features as of one week earlier, so all labels are observed before the cutoff.
    """
    recency = least("absence", lit(_MAX_RECENCY_DAYS))
    features = [log(recency), log1p("days_of_last_7"), log1p("days_of_last_14")]
    probability = fit_probability(
        _build_activity_features(lake_rows, shift_day(cutoff, -RETURN_DAYS)),
        features,
        "returned",
    )
    score = 1 / (1 + recency) if probability is None else probability
    last_active = date_sub(day_literal(cutoff), "absence").alias("last_active")
    return _build_activity_features(lake_rows, cutoff).select(
        "user_id", last_active, "returned", score.alias("score")
    )


def _build_activity_features(lake_rows: DataFrame, as_of: Day) -> DataFrame:
    """Build per-user features from activity before `as_of`, labelled by activity in the week starting that day."""
    days_ago = datediff(day_literal(as_of), "event_date")
    return (
        lake_rows.filter(
            all_not_null("user_id")
            & (col("event_date") < day_literal(shift_day(as_of, RETURN_DAYS)))
        )
        .groupBy("user_id")
        .agg(
            F.min(when(days_ago > 0, days_ago)).alias("absence"),
            *(
                bit_count(
                    bitmap_union_agg(
                        when(days_ago.between(1, days), bit_mask(days_ago))
                    )
                ).alias(f"days_of_last_{days}")
                for days in (7, 14)
            ),
            bool_or(days_ago <= 0).alias("returned"),
        )
        .filter(all_not_null("absence"))
    )
