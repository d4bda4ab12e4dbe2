"""Audience reports based on exact user counts: active users, retention, category overlap and RFM scores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    lag,
    lit,
    map_from_entries,
    struct,
    unix_date,
    when,
)

from cartlake.functions.events import is_event_type, all_not_null, purchase_revenue
from cartlake.functions.numbers import money_total, ratio, total
from cartlake.functions.times import week_start
from cartlake.operators.idsets import build_id_bitmaps, bitmap_difference
from cartlake.operators.skew import skew_join
from cartlake.operators.states import merge_state_bitmaps
from cartlake.operators.totals import sum_by_key, exact_quantiles, global_aggregate
from cartlake.schema import PURCHASE, REVENUE
from cartlake.sources.scratch import materialize

_ROLLING_DAYS = {"wau": 7, "mau": 30}
_SCORE_PERCENTILES = {f"p{percent}": percent for percent in (20, 40, 60, 80)}


def rolling_active_users(states: DataFrame) -> DataFrame:
    """Compute DAU, trailing 7-day WAU, trailing 30-day MAU and stickiness (DAU / MAU) for each day.

    To avoid exploding each user into 30 windows, this counts the users who enter a window (no earlier activity in it)
    and those who exit it (no later activity in it), then takes a cumulative sum of the deltas by date.
    """
    bitmaps = merge_state_bitmaps(states, ["event_date"], ["users"]).withColumn(
        "day_no", unix_date("event_date")
    )
    word_window = Window.partitionBy("word").orderBy("day_no")

    def count_inactive_between(start: int, end: int) -> Column:
        return bit_count(
            bitmap_difference(
                "users", bit_or("users").over(word_window.rangeBetween(start, end))
            )
        )

    partial_counts = bitmaps.select(
        "event_date",
        bit_count("users").alias("dau"),
        *(
            count_inactive_between(1 - days, -1).alias(f"{name}_in")
            for name, days in _ROLLING_DAYS.items()
        ),
        *(
            count_inactive_between(1, days - 1).alias(f"{name}_out")
            for name, days in _ROLLING_DAYS.items()
        ),
    )
    daily_counts = sum_by_key(
        ["event_date"], partial_counts, states.select("event_date")
    )
    is_same_day = col("delay") == 0
    deltas = daily_counts.withColumn(
        "delay", explode(lit([0, *_ROLLING_DAYS.values()]))
    ).select(
        date_add("event_date", "delay").alias("event_date"),
        when(is_same_day, col("dau")).alias("dau"),
        *(
            when(is_same_day, col(f"{name}_in"))
            .when(col("delay") == days, -col(f"{name}_out"))
            .alias(name)
            for name, days in _ROLLING_DAYS.items()
        ),
    )
    # Only three rows per day remain, so an unpartitioned window is safe.
    cumulative_window = Window.orderBy("event_date")
    return (
        deltas.withColumns(
            {name: F.sum(name).over(cumulative_window) for name in _ROLLING_DAYS}
        )
        .filter(col("dau").isNotNull())
        .withColumn("stickiness", ratio("dau", "mau"))
    )


def category_audience_overlap(states: DataFrame) -> DataFrame:
    """Compute the shared user count and Jaccard similarity for each pair of categories with users in common.

    Bitmaps are intersected one 64-bit word at a time, which avoids collecting each user's categories. A word that is
    a hot key because one account visited very many categories is spread across multiple tasks.
    """
    bitmaps = materialize(merge_state_bitmaps(states, ["category"], ["users"]))
    audience_sizes = bitmaps.groupBy("category").agg(F.sum(bit_count("users")))
    intersection = col("bits_a").bitwiseAND(col("bits_b"))
    union_size = col("users_a") + col("users_b") - col("shared_users")
    join_sides = bitmaps.toDF("category_a", "word", "bits_a"), bitmaps.toDF(
        "category_b", "word", "bits_b"
    )
    return (
        skew_join(*join_sides, ["word"], spread_by="category_a")
        .filter((col("category_a") < col("category_b")) & (intersection != 0))
        .groupBy("category_a", "category_b")
        .agg(F.sum(bit_count(intersection)).alias("shared_users"))
        .join(audience_sizes.toDF("category_a", "users_a"), "category_a")
        .join(audience_sizes.toDF("category_b", "users_b"), "category_b")
        .select("category_a", "category_b", "users_a", "users_b", "shared_users")
        .withColumn("jaccard", ratio("shared_users", union_size))
    )


def new_and_returning_users(lake_rows: DataFrame) -> DataFrame:
    """Split DAU into new, retained (active the previous day) and returned users, and count lapsed users."""
    bitmaps = build_id_bitmaps(
        lake_rows.filter(all_not_null("event_date")), ["event_date"], "user_id"
    )
    word_window = Window.partitionBy("word").orderBy("event_date")
    previously_seen_bits = bit_or("bits").over(
        word_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_consecutive_day = (
        datediff("event_date", lag("event_date").over(word_window)) == 1
    )
    previous_day_bits = when(is_consecutive_day, lag("bits").over(word_window))
    counts = bitmaps.select(
        "event_date",
        bit_count("bits").alias("active"),
        bit_count(bitmap_difference("bits", previously_seen_bits)).alias("new"),
        bit_count(col("bits").bitwiseAND(previous_day_bits)).alias("retained"),
    )
    # Emit each row for the next day too, since lapsed users are the previous day's active users minus retained users.
    is_same_day = col("ahead") == 0
    dau, new, retained = (
        total(when(is_same_day, col(name))) for name in ("active", "new", "retained")
    )
    return (
        counts.withColumn("ahead", explode(lit([0, 1])))
        .groupBy(date_add("event_date", "ahead").alias("event_date"))
        .agg(
            dau.alias("dau"),
            new.alias("new_users"),
            retained.alias("retained_users"),
            (dau - new - retained).alias("returned_users"),
            (total(when(~is_same_day, col("active"))) - retained).alias("lapsed_users"),
        )
        .filter(col("dau") > 0)
    )


def weekly_cohort_retention(lake_rows: DataFrame) -> DataFrame:
    """Compute weekly active users, retention and revenue for cohorts defined by the week of first activity."""
    user_weeks = (
        lake_rows.filter(all_not_null("user_id", "event_date"))
        .groupBy("user_id", week_start("event_date").alias("week"))
        .agg(purchase_revenue().alias("revenue"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    week_no = (datediff("week", "cohort_week") / 7).cast("int")
    return (
        user_weeks.groupBy("cohort_week", week_no.alias("week_no"))
        .agg(count("*").alias("active_users"), money_total("revenue").alias("revenue"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", ratio("active_users", "cohort_users"))
        .select(
            "cohort_week",
            "week_no",
            "cohort_users",
            "active_users",
            "retention",
            "revenue",
        )
    )


def buyer_rfm_scores(events: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM). Ties get the same score.

    A value exceeds those of at least k/5 of the buyers if and only if it is above the k-th quintile. Comparing each
    buyer against twelve thresholds therefore replaces three global rankings.
    """
    buyers = materialize(
        events.filter(is_event_type(PURCHASE))
        .groupBy("user_id")
        .agg(
            unix_date(F.max("event_date")).alias("last_day"),
            count("*").alias("purchases"),
            purchase_revenue().alias("revenue"),
        )
    )
    measures = [
        col(name).cast(REVENUE).alias(name)
        for name in ("last_day", "purchases", "revenue")
    ]
    histogram = (
        buyers.select(*measures)
        .unpivot([], None, "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    quantiles = exact_quantiles(
        histogram,
        ["measure"],
        "value",
        "count",
        _SCORE_PERCENTILES,
        F.max("value").alias("top"),
    )
    thresholds = global_aggregate(
        quantiles,
        map_from_entries(
            collect_list(struct("measure", struct("top", *_SCORE_PERCENTILES)))
        ),
    )

    def score(measure: str) -> Column:
        return sum(
            (
                (col(measure) > col("cuts")[measure][percentile]).cast("int")
                for percentile in _SCORE_PERCENTILES
            ),
            lit(1),
        )

    return buyers.withColumn("cuts", thresholds).select(
        "user_id",
        (col("cuts")["last_day"]["top"] - col("last_day"))
        .cast("int")
        .alias("recency_days"),
        "purchases",
        "revenue",
        score("last_day").alias("recency_score"),
        score("purchases").alias("frequency_score"),
        score("revenue").alias("money_score"),
    )
