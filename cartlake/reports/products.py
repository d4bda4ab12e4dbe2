"""Product reports: revenue rankings, conversion funnels, pricing and market basket analysis."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    coalesce,
    col,
    count_distinct,
    desc,
    greatest,
    lit,
    shiftright,
    size,
    struct,
    when,
)

from cartlake.functions.events import (
    conversion_rates,
    count_where,
    funnel_counts,
    is_event_type,
    all_not_null,
    purchase_revenue,
)
from cartlake.functions.numbers import magnitude_bucket, ratio, total
from cartlake.functions.times import HOUR, time_slot
from cartlake.operators.cooccurrence import get_top_cooccurring_items
from cartlake.operators.idsets import build_id_bitmaps, bitmap_union_agg
from cartlake.operators.itemsets import find_frequent_itemsets
from cartlake.operators.running import Running, Span, with_running_aggregates
from cartlake.operators.totals import exact_quantiles, global_aggregate, top_n_per_group
from cartlake.schema import CART, PURCHASE
from cartlake.sources.scratch import materialize

# Cumulative revenue percentage cutoffs for ABC classification. The remainder is class C.
_CLASS_THRESHOLDS = {"A": 80, "B": 95}
_TIED_PRODUCTS_BITS = 16
_OUTLIER_IQR_MULTIPLIER = Fraction(3, 2)


def top_products_by_category(events: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top `limit` products by revenue for each day and category."""
    sales = (
        events.filter(is_event_type(PURCHASE))
        .groupBy("event_date", "category", "product_id")
        .agg(
            purchase_revenue().alias("revenue"),
            F.count("*").alias("purchases"),
            count_distinct("user_id").alias("buyers"),
        )
    )
    top_products = top_n_per_group(
        sales, ["event_date", "category"], [desc("revenue"), "product_id"], limit
    )
    return top_products.select(
        "event_date",
        "category",
        "place",
        "product_id",
        "revenue",
        "purchases",
        "buyers",
    )


def product_revenue_classes(events: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share (80/15/5 percent)."""
    product_revenue = (
        events.filter(is_event_type(PURCHASE))
        .groupBy("product_id")
        .agg(purchase_revenue().alias("revenue"))
        .filter(col("revenue") > 0)
    )
    # Rank distinct revenue values first, then break ties within each: a group of tied products can be very large.
    revenue_levels = with_running_aggregates(
        product_revenue.groupBy("revenue")
        .count()
        .withColumn("shortfall", -col("revenue")),
        [],
        ["shortfall"],
        magnitude_bucket("shortfall"),
        products_above=Running(F.sum, col("count"), Span.BEFORE),
        revenue_above=Running(F.sum, col("revenue") * col("count"), Span.BEFORE),
        all_revenue=Running(F.sum, col("revenue") * col("count"), Span.ALL),
    )
    tie_ranks = with_running_aggregates(
        product_revenue,
        ["revenue"],
        ["product_id"],
        shiftright("product_id", _TIED_PRODUCTS_BITS),
        tie_place=Running(F.sum, lit(1)),
    )
    cumulative_revenue = coalesce("revenue_above", lit(0)) + col("revenue") * col(
        "tie_place"
    )
    prior_revenue = cumulative_revenue - col("revenue")
    classes = [
        when(prior_revenue * 100 < col("all_revenue") * pct, name)
        for name, pct in _CLASS_THRESHOLDS.items()
    ]
    return tie_ranks.join(revenue_levels, "revenue").select(
        "product_id",
        "revenue",
        (coalesce("products_above", lit(0)) + col("tie_place")).alias("place"),
        ratio(cumulative_revenue, "all_revenue").alias("cumulative_share"),
        coalesce(*classes, lit("C")).alias("revenue_class"),
    )


def check_percentiles(events: DataFrame) -> DataFrame:
    """Compute exact purchase price percentiles, the IQR outlier count and the mean excluding outliers per category."""
    histogram = (
        events.filter(is_event_type(PURCHASE)).groupBy("category", "price").count()
    )
    percentiles = {"p25": 25, "p50": 50, "p75": 75, "p99": 99}
    price_quantiles = exact_quantiles(
        histogram, ["category"], "price", "count", percentiles
    )
    price, q1, q3, count = (col(name) for name in ("price", "p25", "p75", "count"))
    distance = greatest(q1 - price, price - q3)
    is_outlier = (
        distance * _OUTLIER_IQR_MULTIPLIER.denominator
        > (q3 - q1) * _OUTLIER_IQR_MULTIPLIER.numerator
    )
    return (
        histogram.join(price_quantiles, "category")
        .groupBy("category", *percentiles)
        .agg(
            F.sum(count).alias("purchases"),
            total(when(is_outlier, count)).alias("outliers"),
            ratio(
                F.sum(when(~is_outlier, price * count)), F.sum(when(~is_outlier, count))
            ).alias("trimmed_check"),
        )
        .select("category", "purchases", *percentiles, "outliers", "trimmed_check")
    )


def product_funnel(lake_events: DataFrame) -> DataFrame:
    """Return each product's funnel counts, distinct users per step, conversion rates and most frequent category."""
    product_events = lake_events.filter(all_not_null("product_id"))
    user_cols = {"views": "viewers", "carts": "carters", "purchases": "buyers"}
    funnel = (
        product_events.groupBy("product_id", "user_id")
        .agg(*funnel_counts())
        .groupBy("product_id")
        .agg(
            *(F.sum(step).alias(step) for step in user_cols),
            *(
                count_where(all_not_null("user_id") & (col(step) > 0)).alias(name)
                for step, name in user_cols.items()
            ),
        )
    )
    category_counts = (
        product_events.filter(all_not_null("category"))
        .groupBy("product_id", "category")
        .count()
    )
    main_categories = category_counts.groupBy("product_id").agg(
        F.min(struct(-col("count"), "category"))["category"].alias("main_category")
    )
    return funnel.join(main_categories, "product_id", "left").select(
        "product_id",
        "main_category",
        *user_cols,
        *user_cols.values(),
        *conversion_rates(),
    )


def product_price_history(events: DataFrame) -> DataFrame:
    """Each product's price versions with their validity periods. Of prices at one instant the highest counts."""
    observations = with_running_aggregates(
        events.groupBy("product_id", "event_ts").agg(F.max("price").alias("price")),
        ["product_id"],
        ["event_ts"],
        time_slot("event_ts", HOUR),
        previous=Running(F.max, struct("event_ts", "price"), Span.BEFORE),
        position=Running(F.sum, lit(1)),
        points=Running(F.sum, lit(1), Span.ALL),
    )
    versions = with_running_aggregates(
        materialize(
            observations.filter(~col("price").eqNullSafe(col("previous.price"))).drop(
                "previous"
            )
        ),
        ["product_id"],
        ["event_ts"],
        time_slot("event_ts", HOUR),
        version_no=Running(F.sum, lit(1)),
        following=Running(F.min, struct("event_ts", "position"), Span.AFTER),
    )
    return versions.select(
        "product_id",
        "version_no",
        "price",
        col("event_ts").alias("valid_from"),
        col("following.event_ts").alias("valid_to"),
        (coalesce("following.position", col("points") + 1) - col("position")).alias(
            "observations"
        ),
    )


def products_bought_together(
    lake_events: DataFrame, limit: int = 5, min_shared_buyers: int = 2
) -> DataFrame:
    """Return each product's top co-purchased products, ranked by shared buyers, with the lift of each pair."""
    basket_items = materialize(
        lake_events.filter(
            is_event_type(PURCHASE) & all_not_null("user_id", "product_id")
        )
        .selectExpr("user_id AS basket", "product_id AS item")
        .distinct()
    )
    total_buyers = global_aggregate(
        basket_items, count_distinct("basket").cast("double")
    )
    lift_denominator = col("item_baskets").cast("double") * col("partner_baskets")
    return get_top_cooccurring_items(basket_items, limit, min_shared_buyers).select(
        col("item").alias("product_id"),
        "place",
        col("partner").alias("other_product_id"),
        col("shared").alias("shared_buyers"),
        (col("shared") * total_buyers / lift_denominator).alias("lift"),
    )


def frequent_product_sets(
    lake_events: DataFrame,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(2, 1000),
) -> DataFrame:
    """Find frequent itemsets of any size, where a basket is all products a user added to their cart or purchased."""
    basket_events = lake_events.filter(
        is_event_type(CART, PURCHASE) & all_not_null("product_id")
    ).withColumnRenamed("product_id", "item")
    item_bitmaps = materialize(build_id_bitmaps(basket_events, ["item"], "user_id"))
    all_users_bitmap = item_bitmaps.groupBy("word").agg(
        bitmap_union_agg("bits").alias("bits")
    )
    total_baskets = all_users_bitmap.agg(total(bit_count("bits"))).first()[0]
    return find_frequent_itemsets(
        item_bitmaps, max(min_baskets, ceil(min_support * total_baskets))
    ).select(
        array_join(col("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        "baskets",
        ratio("baskets", lit(total_baskets)).alias("support"),
    )
