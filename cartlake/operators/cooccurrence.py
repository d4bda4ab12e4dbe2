"""Exact top-k item co-occurrence, without expanding large baskets into pairs.

Co-occurrences are counted with a self-join on basket, which is quadratic in basket size. One shared account that
bought the whole catalogue would dominate the cost, so large ("giant") baskets are excluded from the self-join and
counted separately. Each item gets a bitmask with one bit per large basket containing it, and the large baskets'
contribution to a pair is the popcount of the AND of the two masks. If there are more large baskets than mask bits,
the rest stay in the self-join and are salted across tasks.

A partner that co-occurs with an item only in large baskets can be in its top k only if it is in the top k by that
popcount. Items with equal masks tie, so only the k + 1 smallest item IDs per mask need to be compared. Such a
partner must also reach the item's threshold (`floor`), the k-th highest count found by the self-join. Items with
fewer set bits than their own threshold therefore skip the search, and items with fewer set bits than every
threshold are pruned from the candidates.
"""

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cartlake.operators.idsets import WORD_BITS, bit_mask, bitmap_union_agg
from cartlake.operators.skew import HotKeys, find_hot_keys
from cartlake.operators.totals import union_by_name, top_n_per_group
from cartlake.sources.scratch import (
    materialize,
    materialize_with_metrics,
    create_empty_df,
)

LARGE_BASKET_SIZE = 128

_BLOCK_ITEMS = 2048


def get_top_cooccurring_items(
    members: DataFrame,
    limit: int,
    min_support: int,
    giant_size: int = LARGE_BASKET_SIZE,
) -> DataFrame:
    """Return the top `limit` partners per item, among those that co-occur with it in at least `min_support` baskets.

    `members` must have distinct (`basket`, `item`) rows and is scanned several times. The result has `item`, `place`,
    `partner`, `shared`, `item_baskets` and `partner_baskets`; ties are broken by ascending partner ID. `giant_size`
    only selects the counting strategy for a basket and never changes the result.
    """
    large_baskets = _get_large_baskets(members, giant_size)
    large_basket_index = (
        array_position(lit(large_baskets).cast("array<bigint>"), col("basket")) - 1
    )
    items = materialize(
        members.groupBy("item").agg(
            F.count("*").alias("baskets"),
            bitmap_union_agg(
                when(large_basket_index >= 0, bit_mask(large_basket_index))
            ).alias("mask"),
        )
    )
    regular_members = members.filter(large_basket_index < 0)
    hot_baskets = (
        find_hot_keys(regular_members, ["basket"], giant_size)
        if len(large_baskets) == WORD_BITS
        else HotKeys(("basket",), ())
    )
    pairs = (
        _count_cooccurrences(regular_members, items, min_support, hot_baskets)
        .groupBy("item", "partner")
        .agg(F.count("*").alias("shared"))
    )
    if large_baskets:
        mask_overlap = bit_count(col("item_mask").bitwiseAND(col("partner_mask")))
        pairs = _join_item_attribute(pairs, items, "mask").withColumn(
            "shared", col("shared") + mask_overlap
        )
    top_pairs = _get_top_pairs(
        pairs.filter(col("shared") >= min_support).select("item", "partner", "shared"),
        "item",
        limit,
    )
    if len(large_baskets) >= min_support:
        top_pairs = materialize(top_pairs)
        candidate_pairs = union_by_name(
            top_pairs,
            _best_in_giants(
                items,
                _get_unresolved_items(items, top_pairs, limit, min_support),
                limit,
            ),
        )
        top_pairs = _get_top_pairs(
            candidate_pairs.groupBy("item", "partner").agg(
                F.max("shared").alias("shared")
            ),
            "item",
            limit,
        )
    return _join_item_attribute(top_pairs, items, "baskets")


def _get_large_baskets(members: DataFrame, giant_size: int) -> list[int]:
    """Return the IDs of up to `WORD_BITS` baskets with more than `giant_size` items, largest first."""
    sizes = members.groupBy("basket").count().filter(col("count") > giant_size)
    return [
        row.basket for row in sizes.orderBy(desc("count"), "basket").take(WORD_BITS)
    ]


def _count_cooccurrences(
    members: DataFrame, items: DataFrame, min_support: int, hot_baskets: HotKeys
) -> DataFrame:
    """Self-join regular baskets into (`item`, `partner`) rows, which the caller counts map-side before any shuffle."""
    frequent_members = members.join(
        items.filter(col("baskets") >= min_support), "item", "left_semi"
    )
    partners = hot_baskets.repeated(
        frequent_members.withColumnRenamed("item", "partner")
    )
    return (
        hot_baskets.salted(frequent_members, spread_by="item")
        .join(partners, hot_baskets.join_columns)
        .filter("item != partner")
    )


def _get_unresolved_items(
    items: DataFrame, top_pairs: DataFrame, limit: int, min_support: int
) -> DataFrame:
    """Return `item`, `mask` and `floor` for items in enough large baskets that their `top_pairs` could change."""
    kth_counts = top_pairs.filter(col("place") == limit).select(
        "item", col("shared").alias("floor")
    )
    thresholds = (
        items.select("item", "mask")
        .join(kth_counts, "item", "left")
        .fillna(min_support, ["floor"])
    )
    return thresholds.filter(bit_count("mask") >= col("floor"))


def _best_in_giants(items: DataFrame, open_items: DataFrame, limit: int) -> DataFrame:
    """Return the top partners and `shared` counts for each of `open_items`, counting large baskets only.

    Distinct masks are hashed into blocks. Each task compares pairs of blocks (tiles) with vectorised operations and
    emits only the top candidates per mask, so the cross product of masks is never materialized as rows.
    """
    masks = open_items.groupBy("mask").agg(F.min("floor").alias("floor"))
    queries, query_metrics = materialize_with_metrics(
        masks, count=F.count("*"), floor=F.min("floor")
    )
    if not query_metrics["count"]:
        return create_empty_df(items.sparkSession, items.select("item").schema)
    eligible_items = items.filter(bit_count("mask") >= query_metrics["floor"]).select(
        "item", "mask"
    )
    candidates, candidate_metrics = materialize_with_metrics(
        top_n_per_group(eligible_items, ["mask"], ["item"], limit + 1),
        count=F.count("*"),
    )
    block_counts = {
        "left": ceil(query_metrics["count"] / _BLOCK_ITEMS),
        "right": ceil(candidate_metrics["count"] / _BLOCK_ITEMS),
    }

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        blocked_df = df.withColumn(
            side, pmod(xxhash64("mask"), lit(block_counts[side]))
        )
        return blocked_df.withColumn(
            other_side, explode(sequence(lit(0), lit(block_counts[other_side] - 1)))
        )

    tiled_df = union_by_name(
        assign_tiles(queries, "left", "right"),
        assign_tiles(candidates.drop("place"), "right", "left"),
    )
    tiles = tiled_df.repartition(sum(block_counts.values()), *block_counts).groupBy(
        *block_counts
    )
    candidate_pairs = tiles.applyInArrow(
        _make_tile_search(limit + 1), "mask bigint, partner bigint, shared bigint"
    )
    matches = open_items.join(
        _get_top_pairs(candidate_pairs, "mask", limit + 1), "mask"
    )
    return matches.filter("item != partner AND shared >= floor").select(
        "item", "partner", "shared"
    )


def _make_tile_search(count: int) -> Callable[[pa.Table], pa.Table]:
    """Build an Arrow function that finds the top `count` candidates for each query in a tile.

    Query rows have a non-null `floor`; candidate rows have a non-null `item`.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        queries = tile.filter(tile["floor"].is_valid())
        candidates = tile.filter(tile["item"].is_valid()).sort_by("item")
        masks = queries["mask"].to_numpy()
        thresholds = queries["floor"].to_numpy()
        overlap_counts = np.bitwise_count(
            (masks[:, None] & candidates["mask"].to_numpy()).view(np.uint64)
        )
        top_indices = np.argsort(~overlap_counts, axis=1, kind="stable")[:, :count]
        top_counts = np.take_along_axis(overlap_counts, top_indices, axis=1).astype(
            np.int64
        )
        meets_threshold = top_counts >= thresholds[:, None]
        partners = candidates["item"].to_numpy()[top_indices[meets_threshold]]
        return pa.table(
            {
                "mask": np.repeat(masks, meets_threshold.sum(axis=1)),
                "partner": partners,
                "shared": top_counts[meets_threshold],
            }
        )

    return search_tile


def _get_top_pairs(pairs: DataFrame, key: str, count: int) -> DataFrame:
    return top_n_per_group(pairs, [key], [desc("shared"), "partner"], count)


def _join_item_attribute(pairs: DataFrame, items: DataFrame, column: str) -> DataFrame:
    """Join `column` from `items` onto both sides of each pair, as `item_<column>` and `partner_<column>`."""
    for side in ("item", "partner"):
        pairs = pairs.join(
            items.select("item", column).toDF(side, f"{side}_{column}"), side
        )
    return pairs
