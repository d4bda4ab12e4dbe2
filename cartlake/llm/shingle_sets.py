"""Represent documents as sets of word shingles, losslessly compressed for a similarity join.

A shingle unique to one document only affects that document's set size. Shingles that occur in exactly the same
documents are interchangeable, so they are merged into one weighted token. This reduces a near-duplicate's thousands
of shingles to a few tokens while preserving all intersection sizes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    flatten,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cartlake.llm.arrays import splitmix64, parent_indices, concat_ranges, run_starts
from cartlake.llm.columns import with_struct_fields
from cartlake.llm.postings import Tally, shuffle_postings, window_by_hash
from cartlake.llm.texts import HASH_BASES, TextBlock, make_block_udf, rolling_hashes


def count_distinct_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return each row's `id` and its distinct shingle count as `size`."""

    def count_block(column: pa.Array) -> dict:
        text_idx, hashes = _hash_shingles(TextBlock.of(column), width, HASH_BASES[:1])
        keys = hashes ^ splitmix64(text_idx).view(np.int64)
        order = np.argsort(keys)
        return {
            "size": np.bincount(
                text_idx[order[run_starts(keys[order])]], minlength=len(column)
            )
        }

    return with_struct_fields(
        texts, make_block_udf(count_block, "size long")("text")
    ).select("id", "size")


def get_shared_tokens(texts: DataFrame, width: int) -> DataFrame:
    """Return the `tokens`, rarest first, of each `id` that shares a shingle with another. Ids must be unique.

    Each token holds its document `frequency`, its identifier (`token`), the smallest id containing it (`anchor`) and
    the number of shingles it represents (`weight`).
    """
    postings = shuffle_postings(
        texts,
        partial(_build_shingle_postings, width),
        hash="long",
        id="long",
        party="int",
        count="int",
    )
    shingle_window = window_by_hash()
    shingle_stats = postings.select(
        "id",
        "party",
        when(col("count") == 0, col("hash")).alias("member"),
        F.sum("count").over(shingle_window).alias("frequency"),
        bit_xor(xxhash64("id", "party")).over(shingle_window).alias("token"),
        F.min("id").over(shingle_window).alias("anchor"),
    )
    weighted_tokens = (
        shingle_stats.filter("frequency != 1")
        .groupBy(*shingle_stats.columns)
        .agg(count("*").alias("weight"))
    )
    token = when(
        col("member").isNull(), struct("frequency", "token", "anchor", "weight")
    )
    doc_groups = weighted_tokens.groupBy("id", "party").agg(
        collect_list(token).alias("tokens"), collect_list("member").alias("members")
    )
    doc_tokens = doc_groups.select(
        explode(array_union(array("id"), "members")).alias("id"), "tokens"
    )
    return doc_tokens.groupBy("id").agg(
        sort_array(flatten(collect_list("tokens"))).alias("tokens")
    )


def _hash_shingles(
    texts: TextBlock, width: int, bases: tuple[int, ...]
) -> tuple[np.ndarray, ...]:
    """Return each shingle's text index and its hash per base. A non-empty text under `width` words is one shingle."""
    words = texts.lowered().words()
    widths = np.minimum(words.counts(), width)
    counts = np.where(widths > 0, words.counts() - widths + 1, 0)
    text_idx = parent_indices(counts)
    starts = concat_ranges(words.offsets[:-1], counts)
    word_hashes = words.hashes()
    return text_idx, *(
        rolling_hashes(word_hashes, starts, widths[text_idx], base) for base in bases
    )


def _build_shingle_postings(
    width: int, texts: TextBlock, ids: np.ndarray
) -> list[dict]:
    """Build one posting per distinct shingle in a block, regardless of how many documents contain it.

    Documents that share a shingle form a group, identified by its `party` number and smallest id. Each group's
    membership is emitted once, as postings with a count of 0 and a member id in the hash field.
    """
    text_idx, hashes, partition_keys = _hash_shingles(texts, width, HASH_BASES)
    ids = ids[text_idx]
    tally = Tally.of(hashes, ids)
    singleton_idx = tally.lone
    first_idx = tally.shared[tally.starts]
    group_hashes = np.add.reduceat(splitmix64(ids[tally.shared]), tally.starts)
    _, unique_idx, group_ids = np.unique(
        group_hashes, return_index=True, return_inverse=True
    )
    member_ids = ids[
        tally.shared[concat_ranges(tally.starts[unique_idx], tally.lengths[unique_idx])]
    ]
    member_group_ids = parent_indices(tally.lengths[unique_idx])
    return [
        {
            "route": partition_keys[singleton_idx],
            "hash": hashes[singleton_idx],
            "id": ids[singleton_idx],
            "party": -1,
            "count": 1,
        },
        {
            "route": partition_keys[first_idx],
            "hash": hashes[first_idx],
            "id": ids[first_idx],
            "party": group_ids,
            "count": tally.lengths,
        },
        {
            "route": member_ids,
            "hash": member_ids,
            "id": ids[first_idx[unique_idx]][member_group_ids],
            "party": member_group_ids,
            "count": 0,
        },
    ]
