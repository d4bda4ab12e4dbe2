"""User behaviour reports: sessions, funnels, abandoned carts, attribution and burst rates.

No window is partitioned by user alone, because a shared or automated account can cause severe data skew.
These reports aggregate map-side first and then operate on time slices.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lag,
    least,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from cartlake.functions.events import count_where, is_event_type, all_not_null
from cartlake.functions.numbers import ratio
from cartlake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    elapsed_micros,
    elapsed_seconds,
    time_slot,
    utc_date,
)
from cartlake.operators.actions import (
    ACTION_KEYS,
    USER_PRODUCT_KEYS,
    filter_actions,
    cart_outcomes,
    event_ts_if_type,
)
from cartlake.operators.running import Running, Span, with_running_aggregates
from cartlake.operators.skew import find_hot_keys
from cartlake.operators.timeline import (
    is_in_hot_slice,
    with_time_slices,
    sessions,
    with_next_event,
)
from cartlake.operators.totals import sum_by_key, union_by_name, with_group_total
from cartlake.schema import CART, EVENT_TYPES, PURCHASE, VIEW

ATTRIBUTION_PERIOD = 7 * DAY

# Timeline marker types, in tie-break order for equal timestamps.
_PERIOD_OPENS, _VIEWED, _PERIOD_CLOSES = range(3)


def daily_session_metrics(lake_rows: DataFrame) -> DataFrame:
    """Compute sessions, users, bounces, purchasing sessions and mean session length by session start date."""
    return (
        sessions(lake_rows)
        .groupBy(utc_date("session_start").alias("session_date"))
        .agg(
            count("*").alias("sessions"),
            count_distinct("user_id").alias("users"),
            count_where(col("events") == 1).alias("bounces"),
            count_where(col("purchases") > 0).alias("buying_sessions"),
            avg("events").alias("mean_events"),
            (avg(elapsed_micros("session_start", "session_end")) / SECOND).alias(
                "mean_seconds"
            ),
        )
    )


def ordered_user_funnel(lake_rows: DataFrame) -> DataFrame:
    """Count the users who viewed, added to cart and purchased, in that order, per day and category.

    A viewer reaches the cart step if their last cart event is at or after their first view, and the purchase step if
    any cart event falls between that view and their last purchase. Checking the first and last cart events is almost
    always enough. Only when they straddle that interval are the other cart events checked, with a join keyed by hour.
    """
    group_keys = ["event_date", "category"]
    user_keys = [*group_keys, "user_id"]
    events = lake_rows.filter(
        is_event_type(*EVENT_TYPES) & all_not_null(*user_keys, "event_ts")
    )
    viewers = (
        events.groupBy(*user_keys)
        .agg(
            F.min(event_ts_if_type(VIEW)).alias("first_view"),
            F.min(event_ts_if_type(CART)).alias("first_cart"),
            F.max(event_ts_if_type(CART)).alias("last_cart"),
            F.max(event_ts_if_type(PURCHASE)).alias("last_purchase"),
        )
        .filter(all_not_null("first_view"))
    )

    def is_in_interval(cart_ts: str) -> Column:
        return col(cart_ts).between(col("first_view"), col("last_purchase"))

    step_flags = viewers.select(
        *group_keys,
        lit(1).alias("viewers"),
        (col("last_cart") >= col("first_view")).cast("int").alias("carters"),
        (is_in_interval("first_cart") | is_in_interval("last_cart"))
        .cast("int")
        .alias("buyers"),
    )
    first_hour = time_slot("first_view", HOUR)
    hours = sequence(
        first_hour, least(time_slot("last_purchase", HOUR), first_hour + 23)
    )
    unresolved = (
        viewers.filter(
            "first_cart < first_view AND first_view <= last_purchase AND last_purchase < last_cart"
        )
        .withColumn("hour", explode(hours))
        .withColumn("hour", pmod("hour", lit(24)))
    )
    carts = events.filter(is_event_type(CART)).withColumn(
        "hour", pmod(time_slot("event_ts", HOUR), lit(24))
    )
    matched_buyers = (
        carts.join(unresolved, [*user_keys, "hour"])
        .filter(is_in_interval("event_ts"))
        .select(*user_keys)
        .distinct()
    )
    funnel = sum_by_key(
        group_keys,
        step_flags,
        matched_buyers.select(*group_keys, lit(1).alias("buyers")),
    )
    return funnel.withColumn("conversion", ratio("buyers", "viewers"))


def abandoned_carts(lake_rows: DataFrame) -> DataFrame:
    """Return cart events with no purchase of the product within a day, and the time of the next purchase, if any."""
    actions = filter_actions(lake_rows, CART, PURCHASE).select(*ACTION_KEYS)
    return (
        cart_outcomes(actions, find_hot_keys(actions, USER_PRODUCT_KEYS))
        .filter(~col("bought"))
        .select(
            *USER_PRODUCT_KEYS, "cart_ts", col("next_purchase_ts").alias("recovered_ts")
        )
    )


def purchase_last_view(
    lake_rows: DataFrame, period: int = ATTRIBUTION_PERIOD
) -> DataFrame:
    """For each purchase, summarize the user's views of that product within the lookback `period`.

    To avoid a range join between purchases and views, each purchase emits marker rows at the start and end of its
    lookback window. The difference between the running view counts at the two markers is the window's view count.
    """
    markers = when(is_event_type(VIEW), lit([_VIEWED])).otherwise(
        lit([_PERIOD_OPENS, _PERIOD_CLOSES])
    )
    is_period_start = col("mark") == _PERIOD_OPENS
    marker_ts = timestamp_micros(
        unix_micros("event_ts") - when(is_period_start, period).otherwise(0)
    )
    actions = filter_actions(lake_rows, VIEW, PURCHASE).select(*ACTION_KEYS)
    running_counts = with_running_aggregates(
        actions.withColumn("mark", explode(markers)).withColumn("at", marker_ts),
        USER_PRODUCT_KEYS,
        ["at", "mark"],
        time_slot("at", MINUTE),
        find_hot_keys(actions, USER_PRODUCT_KEYS),
        distinct=True,
        views=Running(F.sum, when(is_event_type(VIEW), 1)),
        view_behind=Running(F.max, event_ts_if_type(VIEW)),
        view_ahead=Running(F.min, event_ts_if_type(VIEW), Span.FROM),
    )
    prior_views = coalesce(
        F.sum(when(is_period_start, -col("views")).otherwise(col("views"))), lit(0)
    )
    return (
        running_counts.filter(col("mark") != _VIEWED)
        .groupBy(*USER_PRODUCT_KEYS, col("event_ts").alias("purchase_ts"))
        .agg(
            prior_views.alias("prior_views"),
            when(
                prior_views > 0, F.min(when(is_period_start, col("view_ahead")))
            ).alias("first_view_ts"),
            when(prior_views > 0, F.max("view_behind")).alias("last_view_ts"),
        )
        .withColumn(
            "seconds_since_view", elapsed_seconds("last_view_ts", "purchase_ts")
        )
    )


def event_transitions(lake_rows: DataFrame) -> DataFrame:
    """Compute transition counts and probabilities between (category, event type) pairs. A null target is an exit."""
    source_keys = ["from_category", "from_type"]
    transitions = (
        with_next_event(lake_rows, ["category", "event_type"])
        .select("category", "event_type", "next.category", "next.event_type")
        .toDF(*source_keys, "to_category", "to_type")
        .groupBy(*source_keys, "to_category", "to_type")
        .agg(count("*").alias("moves"))
    )
    with_totals = with_group_total(transitions, source_keys, "moves", "all_moves")
    return with_totals.select(
        *transitions.columns, ratio("moves", "all_moves").alias("probability")
    )


def user_burst_rates(lake_rows: DataFrame) -> DataFrame:
    """Compute each user's peak event count in sliding one-minute and one-hour windows to detect automated accounts.

    Rows are normally deduplicated after the shuffle by user and time slice. Hot slices are pre-aggregated to one row
    per user and timestamp.
    """
    events = lake_rows.filter(all_not_null("user_id", "event_ts")).select(
        "user_id", "event_ts", "event_id"
    )
    is_hot = is_in_hot_slice(events, HOUR)
    event_counts = union_by_name(
        events.filter(~is_hot).withColumn("events", lit(1)),
        events.filter(is_hot)
        .groupBy("user_id", "event_ts")
        .agg(count_distinct("event_id").alias("events")),
    )
    slice_window = Window.partitionBy("user_id", "slice").orderBy("micros")

    def count_events_within(period: int) -> Column:
        """Count events as the difference of two running sums, since Spark recomputes a sliding frame for every row."""
        running_sums = (
            F.sum("events").over(
                slice_window.rangeBetween(Window.unboundedPreceding, end)
            )
            for end in (0, -period)
        )
        sum_at_end, sum_at_start = running_sums
        return sum_at_end - coalesce(sum_at_start, lit(0))

    is_same_hour = time_slot("event_ts", HOUR).eqNullSafe(
        time_slot(lag("event_ts").over(slice_window), HOUR)
    )
    rates = (
        with_time_slices(event_counts, HOUR)
        .repartition("user_id", "slice")
        .distinct()
        .withColumn("micros", unix_micros("event_ts"))
        .withColumns(
            {
                "in_minute": count_events_within(MINUTE),
                "in_hour": count_events_within(HOUR),
                "opens_hour": ~is_same_hour,
            }
        )
        .filter("own")
    )
    peak = F.max(struct("in_minute", (-col("micros")).alias("earliness")))
    return rates.groupBy("user_id").agg(
        F.sum("events").alias("events"),
        peak["in_minute"].alias("peak_minute"),
        timestamp_micros(-peak["earliness"]).alias("peak_ts"),
        F.max("in_hour").alias("peak_hour"),
        count_where(col("opens_hour")).alias("active_hours"),
    )
