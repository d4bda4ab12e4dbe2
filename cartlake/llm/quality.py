"""Quality filtering for training documents: two heuristic rules, then boosted trees over text statistics.

The model is fitted on a bounded sample of labelled documents. Scoring is a single pass with no shuffle.
"""

import logging

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from cartlake.llm.arrays import (
    interval_mask,
    is_duplicated,
    splitmix64,
    parent_indices,
    run_starts,
    segment_sums,
    to_list_array,
)
from cartlake.llm.boosting import Forest, fit_forest
from cartlake.llm.columns import select_id_and_text, quoted_col, with_struct_fields
from cartlake.llm.texts import TextBlock, WordSpans, make_block_udf, rolling_hashes

log = logging.getLogger(__name__)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SAMPLE_ROWS = 20_000

# Maps each statistic to the characters it counts.
_COUNTED_CHARACTERS = {
    "n_symbols": b"#*$%&|<>",
    "n_exclamations": b"!",
    "n_stops": b".?",
}

# Ratio features as (numerator, denominator, monotonic constraint). With -1, a higher ratio never raises the score.
FEATURES = (
    ("n_symbols", "n_words", -1),
    ("n_exclamations", "n_words", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_echo_words", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_letters", "word_chars", 1),
    ("n_stops", "n_words", 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
)

_QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, quality_score double"
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> Forest:
    """Fit the model on at most `sample_rows` labelled documents, sampled by id hash. Label 1 means good quality.

    Null ids and labels are ignored, ids with conflicting labels count as negative, and documents are deduplicated.
    If either class is missing, log a warning and return a model that accepts everything.
    """
    labels_df = labels.select(
        quoted_col(id_column).cast("long").alias("id"),
        (quoted_col(label_column).cast("int") > 0).alias("good"),
    )
    sample_df = labels_df.dropna().groupBy("id").agg(F.min("good").alias("good"))
    texts_df = select_id_and_text(docs, id_column, text_column)
    sample_df = (
        sample_df.join(texts_df, "id", "left_semi")
        .orderBy(xxhash64("id"), "id")
        .limit(sample_rows)
    )

    def extract_features(texts: pa.Array) -> dict:
        matrix = _build_features(_compute_statistics(TextBlock.of(texts)))
        return {
            "features": to_list_array(
                matrix.ravel(), np.arange(len(matrix) + 1) * len(FEATURES)
            )
        }

    features_udf = make_block_udf(extract_features, "features array<double>")
    features_df = with_struct_fields(
        texts_df.join(broadcast(sample_df), "id"), features_udf("text")
    )
    train_table = (
        features_df.groupBy("id", "good")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("id")
    )
    is_good = train_table["good"].to_numpy()
    if is_good.all() or not is_good.any():
        log.warning(
            "the %d labelled documents lack good or bad ones; only the fixed rules will reject",
            len(is_good),
        )
        return Forest.constant(np.inf)
    features = (
        train_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(is_good), -1)
    )
    return fit_forest(features, is_good, [constraint for *_, constraint in FEATURES])


def evaluate_quality(
    docs: DataFrame, model: Forest, min_score: float = 0.5, text_column: str = "text"
) -> DataFrame:
    """Return `docs` with statistics computed over each full text, a quality score and a `kept` flag.

    - `n_words`, `word_chars`: number of words, and of code points in those words
    - `n_symbols`: number of characters from `#*$%&|<>`
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line
    - `n_repeat_words`: number of words covered by a trigram that occurs more than once in the text
    - `base_failed`: true if there are fewer than `MIN_WORDS` words or over `MAX_REPEAT_PERCENT` percent are repeats
    - `quality_score`: predicted probability of good quality; `kept` requires at least `min_score` and no failed rule

    Null or empty text gets zero counts and fails. Rows are scored independently, so duplicates are preserved.
    """

    def score_block(texts: pa.Array) -> dict:
        stats = _compute_statistics(TextBlock.of(texts))
        failed = (stats["n_words"] < MIN_WORDS) | (
            100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"]
        )
        score = model.probability(_build_features(stats))
        return stats | {
            "base_failed": failed,
            "kept": ~failed & (score >= min_score),
            "quality_score": score,
        }

    return with_struct_fields(
        docs,
        make_block_udf(score_block, _QUALITY_SCHEMA)(
            quoted_col(text_column).cast("string")
        ),
    )


def _build_features(stats: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            stats[numerator] / np.maximum(stats[denominator], 1)
            for numerator, denominator, _ in FEATURES
        ]
    )


def _compute_statistics(texts: TextBlock) -> dict[str, np.ndarray]:
    words = texts.words()
    hashes = words.hashes() + np.repeat(
        splitmix64(np.arange(len(words.counts()))), words.counts()
    )
    _, trigram_starts = words.windows(3)
    repeat_starts = trigram_starts[
        is_duplicated(rolling_hashes(hashes, trigram_starts, 3))
    ]
    word_chars = segment_sums(words.ends - words.starts, words.offsets) - texts.count(
        ~texts.starts_character()
    )
    is_non_letter = (
        texts.between("\0", "\x7f")
        & ~texts.lowered().between("a", "z")
        & ~texts.is_space()
    )
    n_lines, n_distinct_lines = _count_lines(words)
    return {
        "n_words": words.counts(),
        "word_chars": word_chars,
        "n_repeat_words": segment_sums(
            interval_mask(repeat_starts, repeat_starts + 3, len(words)), words.offsets
        ),
        "n_echo_words": segment_sums(~run_starts(hashes), words.offsets),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_capitals": texts.count(texts.between("A", "Z")),
        "n_digits": texts.count(texts.between("0", "9")),
        "n_letters": word_chars - texts.count(is_non_letter),
    } | {
        name: texts.count(np.logical_or.reduce([texts.data == byte for byte in chars]))
        for name, chars in _COUNTED_CHARACTERS.items()
    }


def _count_lines(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines for each text."""
    lines = pc.split_pattern(words.texts.to_arrow(), b"\n")
    line_starts = np.flatnonzero(words.texts.data == ord("\n")) + 1
    has_word = (
        np.diff(
            np.searchsorted(
                words.starts, np.sort(np.append(words.texts.offsets, line_starts))
            )
        )
        > 0
    )
    text_idx = parent_indices(lines.value_lengths().to_numpy())[has_word]
    line_codes = (
        lines.flatten()
        .dictionary_encode()
        .indices.to_numpy()[has_word]
        .astype(np.int64)
    )
    distinct_line_text_idx = np.unique(line_codes * len(lines) + text_idx) % len(lines)
    return np.bincount(text_idx, minlength=len(lines)), np.bincount(
        distinct_line_text_idx, minlength=len(lines)
    )
