"""Level-wise frequent itemset mining on basket bitmaps.

Each itemset stores its basket IDs as a bitmap (see `idsets`). Two frequent itemsets that differ only in their last
item form a candidate, whose bitmap is the intersection of theirs. Baskets are never collected or expanded, so their
size does not matter: the work per bitmap word is bounded by the number of candidates. (MLlib's FP-growth builds a
tree as deep as the longest basket, and overflows the stack on a few thousand items.)
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_count, col, concat, count

from cartlake.operators.skew import skew_join
from cartlake.operators.totals import union_by_name
from cartlake.sources.scratch import materialize, materialize_with_metrics


def find_frequent_itemsets(item_bitmaps: DataFrame, min_support: int) -> DataFrame:
    """Return all itemsets found in at least `min_support` baskets, as ascending `items` and a `baskets` count.

    `item_bitmaps` holds the basket bitmap of each `item` as `word` and `bits`.
    """
    candidates = item_bitmaps.withColumn("prefix", array().cast("array<bigint>"))
    level_bitmaps, itemsets_by_level = None, []
    while True:
        support_counts = candidates.groupBy("prefix", "item").agg(
            F.sum(bit_count("bits")).alias("baskets")
        )
        frequent_itemsets, metrics = materialize_with_metrics(
            support_counts.filter(col("baskets") >= min_support), sets=count("*")
        )
        itemsets_by_level.append(
            frequent_itemsets.select(
                concat("prefix", array("item")).alias("items"), "baskets"
            )
        )
        # Apriori property: a frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if (metrics["sets"] or 0) <= len(itemsets_by_level):
            return union_by_name(*itemsets_by_level)
        if level_bitmaps is None:
            level_bitmaps = materialize(
                candidates.join(frequent_itemsets, ["prefix", "item"], "left_semi")
            )
        else:
            level_bitmaps = materialize(
                _get_basket_bitmaps(frequent_itemsets, level_bitmaps)
            )
        siblings = skew_join(
            level_bitmaps,
            _as_extension_items(level_bitmaps),
            ["prefix", "word"],
            spread_by="item",
        )
        candidates = _intersect_siblings(siblings.filter("item < added"))


def _get_basket_bitmaps(itemsets: DataFrame, level_bitmaps: DataFrame) -> DataFrame:
    """Build each itemset's bitmap from its two parents in `level_bitmaps`, to avoid pairing all siblings again."""
    parents = itemsets.selectExpr(
        "slice(prefix, 1, size(prefix) - 1) AS prefix",
        "element_at(prefix, -1) AS item",
        "item AS added",
    )
    return _intersect_siblings(
        level_bitmaps.join(parents, ["prefix", "item"]).join(
            _as_extension_items(level_bitmaps), ["prefix", "word", "added"]
        )
    )


def _as_extension_items(level_bitmaps: DataFrame) -> DataFrame:
    return level_bitmaps.selectExpr(
        "prefix", "word", "item AS added", "bits AS added_bits"
    )


def _intersect_siblings(siblings: DataFrame) -> DataFrame:
    intersection = col("bits").bitwiseAND(col("added_bits"))
    return siblings.filter(intersection != 0).select(
        concat("prefix", array("item")).alias("prefix"),
        col("added").alias("item"),
        "word",
        intersection.alias("bits"),
    )
