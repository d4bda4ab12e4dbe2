"""MinHash LSH bands over character shingles, for matching texts with a large edit distance.

Walks over two whole texts are slow to resynchronize after an edit, so they rarely match when edits are frequent.
MinHash picks each sample independently (the shingle with the minimum hash), so an edit only affects the shingles
that overlap it.

With 10% of the characters edited at random, 35% of the 10-character shingles are unchanged and two texts match on 21%
of their samples. Each band combines one sample from each half of the text, so a single shared line is not enough to
match. A given band matches with probability 4.5%, and at least one of the 128 with probability 99.7%.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from cartlake.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    run_starts,
    to_list_array,
)
from cartlake.llm.columns import quoted_col, with_struct_fields
from cartlake.llm.texts import TextBlock, make_block_udf, rolling_hashes

MINHASH_BANDS = 128

_SHINGLE_LENGTH = 10
# A few edits affect a larger fraction of a short text, so short texts are also sampled with shorter shingles.
_SHORT_SHINGLE_LENGTH = 5
_SHORT_TEXT_LENGTH = 200
# Of the 256 samples, 54 are expected to match when 10% of the characters are edited.
_MIN_MATCHING_SAMPLES = 24
_SHINGLE_BATCH_SIZE = 2048
_HASH_MULTIPLIERS = splitmix64(np.arange(MINHASH_BANDS)).astype(np.uint32)[:, None] | 1


def with_minhash_sketches(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add `sketches` and `run_bands` columns to `docs` without a shuffle.

    Each shingle length produces one sketch (one byte per sample) and `MINHASH_BANDS` band keys. Null texts are
    treated as empty, and long texts are not truncated.
    """
    sketch_udf = make_block_udf(
        _compute_sketches, "sketches array<binary>, run_bands array<int>"
    )
    return with_struct_fields(
        docs, sketch_udf(make_valid_utf8(quoted_col(text_column)))
    )


def sketches_to_matrix(sketches: pa.Array) -> np.ndarray:
    """Convert an Arrow column of sketches to a matrix with one row per sketch."""
    return TextBlock.of(sketches).data.reshape(-1, 2 * MINHASH_BANDS)


def sketches_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Check whether sketches match on more samples than common words or a shared heading would explain."""
    return (left == right).sum(axis=-1) >= _MIN_MATCHING_SAMPLES


def _compute_sketches(column: pa.Array) -> dict:
    texts = column.fill_null("").to_pylist()
    widths = [
        (
            (_SHINGLE_LENGTH, _SHORT_SHINGLE_LENGTH)
            if len(text) < _SHORT_TEXT_LENGTH
            else (_SHINGLE_LENGTH,)
        )
        for text in texts
    ]
    samples = np.array(
        [
            _min_hashes(text, width)
            for text, text_widths in zip(texts, widths)
            for width in text_widths
        ]
    )
    offsets = lengths_to_offsets(np.array([len(text_widths) for text_widths in widths]))
    sketches = pa.array(
        [sketch.tobytes() for sketch in splitmix64(samples).astype(np.uint8)]
    )
    band_keys = splitmix64(samples.view(np.uint64).ravel()).astype(np.int32)
    return {
        "sketches": to_list_array(sketches, offsets),
        "run_bands": to_list_array(band_keys, offsets * MINHASH_BANDS),
    }


def _min_hashes(text: str, width: int) -> np.ndarray:
    """Return the minimum shingle hash in each half of the text, for each band.

    Padding ensures that both halves have a shingle, even for an empty text.
    """
    code_points = np.frombuffer(
        ("\0" * (width // 2) + text)
        .ljust(len(text) + width + 1, "\0")
        .encode("utf-32-le"),
        "<u4",
    )
    hashes = splitmix64(rolling_hashes(code_points, np.arange(len(text) + 2), width))
    signature = np.full((MINHASH_BANDS, 2), 2**32 - 1, np.uint32)
    for minima, half in zip(
        signature.T, map(_hash_occurrences, np.array_split(hashes, 2))
    ):
        for start in range(0, len(half), _SHINGLE_BATCH_SIZE):
            np.minimum(
                minima,
                (half[start : start + _SHINGLE_BATCH_SIZE] * _HASH_MULTIPLIERS).min(
                    axis=1
                ),
                out=minima,
            )
    return signature


def _hash_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Give each shingle occurrence its own odd hash, so that a few edits cannot dominate a repetitive text."""
    hashes, indices = np.sort(hashes), np.arange(len(hashes), dtype=np.uint64)
    return (
        splitmix64(
            hashes + indices - np.maximum.accumulate(indices * run_starts(hashes))
        ).astype(np.uint32)
        | 1
    )
