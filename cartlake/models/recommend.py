"""Top-N product recommendations per user from a trained model, without scoring the whole catalogue.

The model uses product popularity, the user's interactions with the product and their category affinity. Training
features come from an earlier snapshot of the history, with labels from the following week. The `trial` column is
true for that training snapshot and false for the full history used in scoring.

Within a category, products a user has not interacted with differ only in popularity, and the same holds across all
categories the user has no history in. Scoring the user's own products plus the top few from each of those groups
therefore gives exactly the same result as scoring every product, regardless of the signs of the coefficients.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    least,
    lit,
    log,
    log1p,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from cartlake.functions.events import count_where, is_event_type, all_not_null
from cartlake.functions.numbers import ratio
from cartlake.functions.times import Day, day_literal, shift_day
from cartlake.models.logistic import fit_probability
from cartlake.operators.running import Running, with_running_aggregates
from cartlake.operators.totals import union_by_name, top_n_per_group
from cartlake.schema import PURCHASE
from cartlake.sources.scratch import materialize

HOLDOUT_DAYS = 7
TRAINING_PRODUCTS = 20

_USER_KEYS = ["trial", "user_id"]
_PRODUCT_KEYS = ["trial", "product_id"]
_HEAD_RANKS = 1024
_TIED_PRODUCTS_BITS = 16


def recommend_products(
    lake_rows: DataFrame,
    cutoff: Day,
    limit: int = 10,
    training_products: int = TRAINING_PRODUCTS,
) -> DataFrame:
    """For each user seen before `cutoff`, return the top `limit` known products they have not purchased.

    The model is fitted on a bounded sample per user: the products they interacted with, plus the N most popular
    products, where N is `training_products` plus the number of products they purchased.
    """
    events = lake_rows.filter(
        all_not_null("user_id", "product_id")
        & (col("event_date") < day_literal(cutoff))
    )
    interactions = materialize(
        _aggregate_interactions(events, shift_day(cutoff, -HOLDOUT_DAYS))
    )
    history = interactions.filter(col("interest") > 0)
    catalogue = materialize(_build_catalogue(events, history))
    seen = history.join(catalogue, _PRODUCT_KEYS)
    affinities = seen.groupBy(*_USER_KEYS, "category").agg(
        count("*").alias("in_category"), count_if("bought").alias("buys")
    )
    affinities = materialize(affinities)
    users = affinities.groupBy(*_USER_KEYS).agg(
        F.sum("in_category").alias("breadth"),
        count("*").alias("categories"),
        F.sum("buys").alias("purchases"),
    )

    def build_features(is_training: bool, *candidate_sets: DataFrame) -> DataFrame:
        return _build_candidate_features(
            union_by_name(seen, *candidate_sets).filter(col("trial") == is_training),
            users,
            affinities,
        )

    popular = _rank_products(catalogue.filter("trial"), ["trial"], col("audience"))
    examples = _get_top_candidates(
        users, col("purchases") + training_products, popular, ["trial"]
    )
    popularity = log("audience")
    interest = log1p("interest")
    features = [popularity, interest, col("taste"), log("breadth")]
    probability = fit_probability(
        build_features(True, examples, interactions.filter("wanted")),
        features,
        "wanted",
    )
    score = popularity + interest if probability is None else probability

    unseen = catalogue.filter("NOT trial").withColumns(
        {"interest": lit(0), "taste": lit(0.0), "breadth": lit(1)}
    )
    category_ranking = _rank_products(unseen, ["trial", "category"], score)
    global_ranking = _rank_products(
        category_ranking.filter(col("rank") <= limit).drop("rank"), ["trial"], score
    )
    candidates = build_features(
        False,
        _get_top_candidates(
            affinities,
            col("in_category") + limit,
            category_ranking,
            ["trial", "category"],
        ),
        _get_top_candidates(
            users, (col("categories") + 1) * limit, global_ranking, ["trial"]
        ),
    )
    top_n = top_n_per_group(
        candidates.withColumn("score", score),
        ["user_id"],
        [desc("score"), "product_id"],
        limit,
    )
    return top_n.select("user_id", "place", "product_id", "score")


def _aggregate_interactions(rows: DataFrame, training_cutoff: Day) -> DataFrame:
    """Compute the event count, purchase flag and later-interaction label per snapshot, user and product."""
    before_cutoff = col("event_date") < day_literal(training_cutoff)

    def aggregate_snapshot(is_training: bool, in_snapshot: Column) -> Column:
        return struct(
            lit(is_training).alias("trial"),
            count_where(in_snapshot).alias("interest"),
            (count_where(in_snapshot & is_event_type(PURCHASE)) > 0).alias("bought"),
            bool_or(~in_snapshot).alias("wanted"),
        )

    snapshots = array(
        aggregate_snapshot(True, before_cutoff), aggregate_snapshot(False, lit(True))
    ).alias("both")
    return (
        rows.groupBy("user_id", "product_id")
        .agg(snapshots)
        .select("user_id", "product_id", inline("both"))
    )


def _build_catalogue(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Return each known product with its most frequent `category` and its distinct user count (`audience`).

    Categories only need to be distinguishable, so they are hashed to numbers to avoid sort-based aggregation later.
    """
    category_counts = rows.groupBy(
        "product_id", xxhash64("category").alias("category")
    ).count()
    categories = category_counts.groupBy("product_id").agg(
        F.max(struct("count", "category"))["category"].alias("category")
    )
    return (
        history.groupBy(*_PRODUCT_KEYS)
        .agg(count("*").alias("audience"))
        .join(categories, "product_id")
    )


def _rank_products(products: DataFrame, keys: list[str], score: Column) -> DataFrame:
    """Add a `rank` column that orders products by descending `score` within each `keys` group."""
    bucket = struct("obscurity", shiftright("product_id", _TIED_PRODUCTS_BITS))
    scored = products.withColumn("obscurity", -score)
    return materialize(
        with_running_aggregates(
            scored,
            keys,
            ["obscurity", "product_id"],
            bucket,
            rank=Running(F.sum, lit(1)),
        )
    )


def _get_top_candidates(
    users: DataFrame, top_n: Column, ranked: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the `top_n` highest-ranked products for each user, joined on `keys`.

    Every user needs the top ranks, so those are materialized separately, letting Spark broadcast them if they are
    small enough. The few users who need lower ranks go through a regular join.
    """
    rank, block = col("rank"), col("block")
    user_ranks = users.withColumn(
        "block", explode(sequence(lit(0), top_n - 1, lit(_HEAD_RANKS)))
    ).select(
        "user_id",
        *keys,
        explode(sequence(block + 1, least(top_n, block + _HEAD_RANKS))).alias("rank")
    )
    is_head = rank <= _HEAD_RANKS
    is_tail = rank > _HEAD_RANKS
    return union_by_name(
        user_ranks.filter(is_head).join(
            materialize(ranked.filter(is_head)), [*keys, "rank"]
        ),
        user_ranks.filter(is_tail).join(ranked.filter(is_tail), [*keys, "rank"]),
    )


def _build_candidate_features(
    candidates: DataFrame, users: DataFrame, affinities: DataFrame
) -> DataFrame:
    """Build features per distinct user-product pair in `candidates`, excluding unknown and purchased products."""
    return (
        candidates.groupBy(*_USER_KEYS, "product_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("interest", "bought", "wanted", "audience", "category")
            )
        )
        .fillna({"interest": 0, "bought": False, "wanted": False})
        .filter(all_not_null("audience") & ~col("bought"))
        .join(users, _USER_KEYS)
        .join(affinities, [*_USER_KEYS, "category"], "left")
        .withColumn("taste", coalesce(ratio("in_category", "breadth"), lit(0.0)))
        .select(
            *_USER_KEYS,
            "product_id",
            "audience",
            "interest",
            "taste",
            "breadth",
            "wanted"
        )
    )
