"""Substring deduplication: remove passages that already appear in an earlier document.

Each sliding window of words gets a Rabin-Karp hash, and Spark counts the earlier documents for each hash. Only the
duplicate hashes are joined back to each document, and their windows are merged into the intervals to remove.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, rank

from cartlake.llm.arrays import (
    interval_mask,
    from_list_array,
    splitmix64,
    lengths_to_offsets,
    parent_indices,
    segment_sums,
    to_list_array,
)
from cartlake.llm.columns import (
    select_id_and_text,
    quoted_col,
    with_struct_fields,
    temp_column_name,
)
from cartlake.llm.postings import Tally, shuffle_postings, window_by_hash
from cartlake.llm.texts import HASH_BASES, TextBlock, make_block_udf, rolling_hashes

WINDOW_WORDS = 50

_RESULT_SCHEMA = "n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept_text string"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also appears in a document with a smaller id.

    Returns all rows of `docs` with `n_words`, `n_removed`, `removed` (maximal word intervals, zero-based, end
    exclusive) and `kept_text` (the text without those words and their trailing whitespace). Windows are matched
    against the original input, and repeats within a single document are ignored.

    Null, empty and short texts are unchanged, and long texts are searched in full. Rows with the same id are all
    returned and are not deduplicated against each other. Rows with a null id are unchanged and do not affect others.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = select_id_and_text(docs, id_column, text_column)
    postings = shuffle_postings(
        texts,
        partial(_build_window_postings, window),
        hash="long",
        id="long",
        earlier="int",
    )
    n_earlier = col("earlier") + rank().over(window_by_hash().orderBy("id")) - 1
    duplicates = (
        postings.withColumn("earlier", n_earlier)
        .filter("earlier > 0")
        .groupBy("id")
        .agg(collect_set("hash"))
    )
    join_key = temp_column_name()
    hashes_column = temp_column_name()
    joined_docs = docs.join(
        duplicates.toDF(join_key, hashes_column),
        quoted_col(id_column).cast("long") == col(join_key),
        "left",
    )
    dedup_udf = make_block_udf(partial(_remove_windows, window), _RESULT_SCHEMA)
    return with_struct_fields(
        joined_docs, dedup_udf(quoted_col(text_column).cast("string"), hashes_column)
    ).drop(join_key, hashes_column)


def _build_window_postings(
    window: int, texts: TextBlock, ids: np.ndarray
) -> list[dict]:
    """Build a block's postings. Only the first document containing each window is compared across blocks.

    The rest are known duplicates (`earlier` > 0) and are partitioned by id, which avoids partition skew even when
    a passage appears in a third of all documents.
    """
    words = texts.words()
    word_hashes, (text_idx, window_starts) = words.hashes(), words.windows(window)
    hashes, partition_keys = (
        rolling_hashes(word_hashes, window_starts, window, base) for base in HASH_BASES
    )
    ids = ids[text_idx]
    tally = Tally.of(hashes, ids)
    n_earlier = np.arange(len(tally.shared)) - np.repeat(tally.starts, tally.lengths)
    first_idx = np.append(tally.lone, tally.shared[tally.starts])
    duplicate_idx = tally.shared[n_earlier > 0]
    return [
        {
            "route": partition_keys[first_idx],
            "hash": hashes[first_idx],
            "id": ids[first_idx],
            "earlier": 0,
        },
        {
            "route": ids[duplicate_idx],
            "hash": hashes[duplicate_idx],
            "id": ids[duplicate_idx],
            "earlier": n_earlier[n_earlier > 0],
        },
    ]


def _remove_windows(window: int, column: pa.Array, repeats: pa.Array) -> dict:
    texts = TextBlock.of(column)
    words = texts.words()
    duplicate_hashes, duplicate_offsets = from_list_array(repeats)
    text_idx, window_starts = words.windows(window)
    has_duplicates = (np.diff(duplicate_offsets) > 0)[text_idx]
    text_idx = text_idx[has_duplicates]
    window_starts = window_starts[has_duplicates]
    window_keys = rolling_hashes(words.hashes(), window_starts, window) ^ splitmix64(
        text_idx
    ).view(np.int64)
    duplicate_keys = duplicate_hashes.to_numpy() ^ splitmix64(
        parent_indices(np.diff(duplicate_offsets))
    ).view(np.int64)
    is_duplicate = pc.is_in(window_keys, pa.array(duplicate_keys)).to_numpy(
        zero_copy_only=False
    )
    text_idx, starts, ends = _merge_windows(
        text_idx[is_duplicate], window_starts[is_duplicate], window
    )

    interval_offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(column)))
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(texts.data))[ends], texts.offsets[text_idx + 1]
    )
    deduped_lengths = np.diff(texts.offsets) - segment_sums(
        byte_ends - byte_starts, interval_offsets
    )
    deduped_texts = TextBlock(
        texts.data[~interval_mask(byte_starts, byte_ends, len(texts.data))],
        lengths_to_offsets(deduped_lengths),
    )
    removed_intervals = pa.StructArray.from_arrays(
        [starts - words.offsets[text_idx], ends - words.offsets[text_idx]],
        ["start", "end"],
    )
    return {
        "n_words": words.counts(),
        "n_removed": segment_sums(ends - starts, interval_offsets),
        "removed": to_list_array(removed_intervals, interval_offsets),
        "kept_text": pc.if_else(column.is_valid(), deduped_texts.to_arrow(), None).view(
            pa.large_string()
        ),
    }


def _merge_windows(
    text_idx: np.ndarray, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent windows and return each interval's text index, start word and exclusive end."""
    is_interval_start = np.ones(len(starts), bool)
    is_interval_start[1:] = (np.diff(starts) > window) | (np.diff(text_idx) > 0)
    return (
        text_idx[is_interval_start],
        starts[is_interval_start],
        starts[np.roll(is_interval_start, -1)] + window,
    )
