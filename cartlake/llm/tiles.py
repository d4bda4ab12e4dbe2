"""Pairwise search within arbitrarily large groups, using bounded-size tiles instead of materializing a row per pair."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cartlake.sources.scratch import materialize


def search_tiles(
    members: DataFrame,
    block_fraction: Column,
    search_fn: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `search_fn` to tiles of `members`, so that each pair within a `group` is compared in exactly one tile.

    Each member occupies `block_fraction` of a block. Groups larger than one block are hash-partitioned by `id`,
    and each pair of blocks forms a tile. Single-member groups are skipped.
    """
    group_sizes = members.groupBy("group").agg(
        count("*").alias("size"), ceil(F.sum(block_fraction)).alias("blocks")
    )
    blocked = members.join(
        materialize(group_sizes.filter("size > 1").drop("size")), "group"
    )
    blocked = blocked.withColumn("block", pmod(xxhash64("id"), "blocks"))
    tiled = blocked.withColumn(
        "other_block", explode(sequence(lit(0), col("blocks") - 1))
    )
    tiled = tiled.withColumn(
        "tile",
        least("block", "other_block") * col("blocks")
        + greatest("block", "other_block"),
    )
    return tiled.groupBy("group", "tile").applyInArrow(
        lambda tile: search_fn(tile), schema
    )


def iter_comparisons(tile: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (row index, indices of the rows to compare it with) for a tile."""
    block = tile["block"].to_numpy()
    other_block = tile["other_block"].to_numpy()
    if block[0] == other_block[0]:
        return ((row, np.arange(row + 1, len(block))) for row in range(len(block) - 1))
    upper_block_rows = np.flatnonzero(block > other_block)
    return ((row, upper_block_rows) for row in np.flatnonzero(block < other_block))
