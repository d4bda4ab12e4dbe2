"""Shuffle n-gram postings so that identical word n-grams from all documents land in the same partition.

There is roughly one n-gram per word, so one row per n-gram would make the shuffle many times larger than the corpus.
Instead, each task pre-aggregates duplicates within a block of texts and emits the rest as one row of arrays per
shuffle partition. Spark explodes and counts them on the reduce side, where it can spill to disk.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import arrays_zip, col, inline

from cartlake.llm.arrays import is_duplicated, splitmix64, run_starts, to_list_array
from cartlake.llm.texts import BLOCK_BYTES, TextBlock, iter_blocks

_NUMPY_DTYPES = {"int": np.int32, "long": np.int64}


def shuffle_postings(
    texts_df: DataFrame,
    build_postings: Callable[[TextBlock, np.ndarray], list[dict]],
    **column_types: str,
) -> DataFrame:
    """Build and shuffle postings for each block of `text` and `id`, returning `bucket` and the `column_types` columns.

    `build_postings` returns chunks, each with an array or constant per column and a `route` array of partition keys.
    Postings with the same key get the same bucket. If the key is a second hash of the n-gram, two n-grams collide only
    when both bucket and 64-bit hash match, so the collision rate does not grow as a corpus scales to more partitions.
    """
    num_buckets = int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, ids in iter_blocks([batch["text"], batch["id"]], 4 * BLOCK_BYTES):
                yield _pack_postings(
                    build_postings(TextBlock.of(text), ids.to_numpy()),
                    num_buckets,
                    column_types,
                )

    schema = ", ".join(
        [
            "bucket int",
            *(f"{name} array<{data_type}>" for name, data_type in column_types.items()),
        ]
    )
    packed_df = (
        texts_df.filter(col("id").isNotNull())
        .select("id", "text")
        .mapInArrow(pack_batches, schema)
    )
    return packed_df.repartitionById(num_buckets, "bucket").select(
        "bucket", inline(arrays_zip(*column_types))
    )


def window_by_hash() -> WindowSpec:
    """Return a window over the postings of each `hash`. They are already co-located, so it adds no shuffle."""
    return Window.partitionBy("hash", "bucket")


@dataclass(frozen=True)
class Tally:
    """Indices of the distinct (hash, document) pairs in a block.

    `lone` holds the pairs whose hash occurs in only one document of the block. `shared` holds the rest, sorted by hash
    and then document; `starts` and `lengths` give the offset and length of each hash's run in `shared`.
    """

    lone: np.ndarray
    shared: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, ids: np.ndarray) -> "Tally":
        duplicate_mask = is_duplicated(hashes)
        indices = np.flatnonzero(duplicate_mask)
        indices = indices[np.lexsort((ids[indices], hashes[indices]))]
        indices = indices[run_starts(hashes[indices], ids[indices])]
        in_multiple_docs = is_duplicated(hashes[indices])
        duplicate_mask[indices[~in_multiple_docs]] = False
        shared = indices[in_multiple_docs]
        starts = np.flatnonzero(run_starts(hashes[shared]))
        return cls(
            np.flatnonzero(~duplicate_mask),
            shared,
            starts,
            np.diff(starts, append=len(shared)),
        )


def _pack_postings(
    chunks: list[dict], num_buckets: int, column_types: dict[str, str]
) -> pa.RecordBatch:
    """Pack postings into one row per bucket, preserving order so that runs of the same document id compress well."""
    partition_keys = np.concatenate([chunk["route"] for chunk in chunks])
    bucket_ids = (splitmix64(partition_keys) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(run_starts(bucket_ids[order]))
    columns = {"bucket": bucket_ids[order[starts]].astype(np.int32)}
    for name, data_type in column_types.items():
        values = np.concatenate(
            [np.broadcast_to(chunk[name], len(chunk["route"])) for chunk in chunks],
            dtype=_NUMPY_DTYPES[data_type],
        )
        columns[name] = to_list_array(values[order], np.append(starts, len(order)))
    return pa.record_batch(columns)
