"""Near-duplicate clustering that generates candidate pairs with LSH and verifies them by edit distance."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    lit,
    make_valid_utf8,
    min_by,
    posexplode,
    sha2,
    unhex,
)

from cartlake.llm.columns import select_id_and_text, with_struct_fields
from cartlake.llm.components import connected_components
from cartlake.llm.fingerprints import (
    BAND_BITS,
    NUM_WALKS,
    lsh_band_keys,
    with_fingerprints,
)
from cartlake.llm.run_samples import (
    MINHASH_BANDS,
    sketches_match,
    sketches_to_matrix,
    with_minhash_sketches,
)
from cartlake.llm.texts import make_block_udf
from cartlake.llm.tiles import search_tiles
from cartlake.sources.scratch import materialize

EDIT_PERCENT = 10
MIN_EDIT_THRESHOLD = 16

_TEXTS_PER_BLOCK = 512
_PAIR_BATCH_SIZE = 4096
_COLUMN_BATCH_SIZE = 128
# Broadcast candidate ids up to this limit. Above it, the join shuffles all texts.
_MAX_BROADCAST_IDS = 2_000_000


@dataclass(frozen=True)
class _EditThreshold:
    """Maximum edit distance: `percent` percent of the longer text, rounded down, with a minimum of `least`."""

    percent: int
    least: int

    def edits(
        self, left_length: np.ndarray | int, right_length: np.ndarray | int
    ) -> np.ndarray:
        return np.maximum(
            np.maximum(left_length, right_length, dtype=np.int64) * self.percent // 100,
            self.least,
        )

    def bridges(self, left_length: Column, right_length: Column) -> Column:
        """Check whether the length difference is within the edit threshold."""
        length_diff = F.abs(left_length - right_length)
        return (length_diff <= self.least) | (
            100 * length_diff <= self.percent * greatest(left_length, right_length)
        )


def group_by_edit_distance(
    docs: DataFrame,
    max_edits: int | None = None,
    walks: int = NUM_WALKS,
    band_bits: int = BAND_BITS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and `group_id`, the smallest id in its connected component of matching texts.

    Two texts match if they are identical, or are candidates whose Levenshtein distance in code points is within the
    threshold: 10% of the longer text with a minimum of 16, or a fixed `max_edits` if provided.

    Candidates share a fingerprint band, or share a MinHash band and have similar sketches. There are no false
    positives. False negatives are possible, especially when edits affect well over 10% of a short text or are spaced
    so evenly that few 10-character shingles remain intact.

    Exact duplicates are searched once. Texts in an LSH bucket are first verified only against the one with the lowest
    id. Other pairs are checked only if still in different components, so near-duplicates need few comparisons each.

    Null text is treated as empty, and long texts are not truncated. Every input row is returned, including
    duplicates. Rows with the same id share a group, and rows with a null id get a null group.
    """
    budget = (
        _EditThreshold(EDIT_PERCENT, MIN_EDIT_THRESHOLD)
        if max_edits is None
        else _EditThreshold(0, max_edits)
    )
    input_df = select_id_and_text(docs, id_column, text_column).fillna("")
    texts = input_df.filter("id IS NOT NULL").withColumn(
        "text", make_valid_utf8("text")
    )
    hashed_texts = texts.withColumn("digest", unhex(sha2("text", 256)))
    signatures = _compute_signatures(hashed_texts, walks, band_bits)
    sketches = signatures.select("id", posexplode("sketches").alias("scale", "sketch"))
    members = _get_band_members(signatures)

    duplicates = hashed_texts.selectExpr("id AS a", "digest").join(
        signatures.selectExpr("id AS b", "digest"), "digest"
    )
    edges = duplicates.select("a", "b").union(
        _verify_pairs(_get_star_candidates(members, sketches, budget), texts, budget)
    )
    initial_components = connected_components(edges).toDF("id", "component")

    members = members.join(initial_components, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )
    # Skip buckets with two members, since their only pair has already been checked.
    is_unresolved = (F.min("component") < F.max("component")) & (count("*") > 2)
    unresolved_buckets = (
        members.groupBy("group").agg(is_unresolved.alias("divided")).filter("divided")
    )
    members = members.join(materialize(unresolved_buckets), "group", "left_semi").join(
        sketches, ["id", "scale"], "left"
    )
    pairs = search_tiles(
        members,
        lit(1 / _TEXTS_PER_BLOCK),
        partial(_get_tile_candidates, budget),
        "a long, b long",
    )
    components = connected_components(
        _verify_pairs(pairs, texts, budget).union(initial_components)
    ).toDF("id", "component")
    labeled_df = input_df.join(components, "id", "left")
    return labeled_df.select(
        col("id").alias(id_column), coalesce("component", "id").alias("group_id")
    )


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Check whether the edit distance is at most `max_edits`, using a banded bit-vector algorithm (Myers, 1999).

    Each column of the DP matrix is stored as its value at row `top` plus bit vectors of positive (`vp`) and negative
    (`vn`) vertical deltas. Diagonals never decrease, so the check exits once the final cell's diagonal exceeds the limit.
    """
    if len(left) < len(right):
        left, right = right, left
    length_diff = len(left) - len(right)
    if length_diff > max_edits:
        return False
    for _ in range(2):
        prefix_length = _common_prefix_length(left, right)
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    code_points = _code_points(left)
    slack = (max_edits - length_diff) // 2
    top = bottom = distance = vp = vn = 0
    for start in range(0, len(right), _COLUMN_BATCH_SIZE):
        end = min(start + _COLUMN_BATCH_SIZE, len(right))
        rows_dropped = max(start - slack, 0) - top
        rows_added = min(end + length_diff + slack, len(left)) - bottom
        vp |= ((1 << rows_added) - 1) << (bottom - top)
        distance += _column_delta(vp, vn, rows_dropped) + end - start
        top = top + rows_dropped
        bottom = bottom + rows_added
        vp, vn = _advance_columns(
            code_points[top:bottom],
            right[start:end],
            vp >> rows_dropped,
            vn >> rows_dropped,
        )
        if distance + _column_delta(vp, vn, end + length_diff - top) > max_edits:
            return False
    return True


def _advance_columns(
    code_points: np.ndarray, chunk: str, vp: int, vn: int
) -> tuple[int, int]:
    """Advance the vertical delta vectors for the rows in `code_points` by one DP column per character of `chunk`."""
    alphabet = "".join(set(chunk))
    row_mask = (1 << len(code_points)) - 1
    packed = np.packbits(
        _code_points(alphabet)[:, None] == code_points, axis=1, bitorder="little"
    )
    match_masks = {
        char: int.from_bytes(bits.tobytes(), "little")
        for char, bits in zip(alphabet, packed)
    }
    for char in chunk:
        match_mask = match_masks[char]
        diagonal_zero = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp = (vn | (row_mask ^ (diagonal_zero | vp))) << 1 | 1
        vp = ((vp & diagonal_zero) << 1 | (row_mask ^ (diagonal_zero | hp))) & row_mask
        vn = hp & diagonal_zero & row_mask
    return vp, vn


def _column_delta(vp: int, vn: int, num_rows: int) -> int:
    """Sum the vertical deltas over the first `num_rows` rows of a DP column."""
    row_mask = (1 << num_rows) - 1
    return (vp & row_mask).bit_count() - (vn & row_mask).bit_count()


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def _common_prefix_length(left: str, right: str) -> int:
    """Find the length of the longest common prefix using exponential search."""
    length, stride = 0, 1
    while stride:
        if length + stride <= len(left) and right.startswith(
            left[length : length + stride], length
        ):
            length, stride = length + stride, stride * 2
        else:
            stride //= 2
    return length


def _compute_signatures(texts: DataFrame, walks: int, band_bits: int) -> DataFrame:
    """Return the lowest id, length, band keys and sketches for each distinct text, without shuffling the text."""
    signatures = with_minhash_sketches(with_fingerprints(texts, walks)).withColumns(
        {
            "length": F.length("text").cast("long"),
            "bands": lsh_band_keys(col("fingerprint"), band_bits),
        }
    )
    agg_exprs = (
        first(name).alias(name) for name in ("length", "bands", "run_bands", "sketches")
    )
    return materialize(
        signatures.groupBy("digest").agg(F.min("id").alias("id"), *agg_exprs)
    )


def _get_band_members(signatures: DataFrame) -> DataFrame:
    """Return the members of each LSH bucket (`group`) with multiple texts. For MinHash, `scale` is the sketch index."""
    fingerprint_members = signatures.select(
        "id", "length", explode("bands").alias("group")
    )
    minhash_members = signatures.select(
        "id", "length", posexplode("run_bands").alias("band", "key")
    ).selectExpr(
        "id",
        "length",
        "shiftleft(bigint(band), 32) + key AS group",
        f"int(band DIV {MINHASH_BANDS}) AS scale",
    )
    members = minhash_members.unionByName(fingerprint_members, allowMissingColumns=True)
    shared_buckets = materialize(
        members.groupBy("group").count().filter("count > 1").select("group")
    )
    return materialize(members.join(shared_buckets, "group", "left_semi"))


def _get_star_candidates(
    members: DataFrame, sketches: DataFrame, budget: _EditThreshold
) -> DataFrame:
    """Return candidate pairs of a text `a` and the lowest-id text `b` in one of its LSH buckets."""

    def compare_sketches(left: pa.Array, right: pa.Array) -> dict:
        return {
            "alike": pa.array(
                sketches_match(sketches_to_matrix(left), sketches_to_matrix(right))
            )
        }

    representatives = members.groupBy("group").agg(
        F.min("id").alias("b"), min_by("length", "id").alias("b_length")
    )
    pairs = members.join(materialize(representatives), "group").filter(
        budget.bridges(col("length"), col("b_length"))
    )
    pairs = materialize(
        pairs.selectExpr("id AS a", "b", "scale").filter("a != b").distinct()
    )
    sketch_pairs = pairs.join(sketches.toDF("b", "scale", "other"), ["b", "scale"])
    sketch_pairs = sketch_pairs.join(sketches.toDF("a", "scale", "one"), ["a", "scale"])
    minhash_pairs = with_struct_fields(
        sketch_pairs, make_block_udf(compare_sketches, "alike boolean")("one", "other")
    ).filter("alike")
    return minhash_pairs.select("a", "b").union(
        pairs.filter("scale IS NULL").select("a", "b")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, budget: _EditThreshold
) -> DataFrame:
    def is_near_duplicate(left: str, right: str) -> bool:
        return is_within_edit_distance(
            left, right, int(budget.edits(len(left), len(right)))
        )

    def verify_batch(left_texts: pa.Array, right_texts: pa.Array) -> dict:
        return {
            "near": pa.array(
                list(
                    map(
                        is_near_duplicate,
                        left_texts.to_pylist(),
                        right_texts.to_pylist(),
                    )
                )
            )
        }

    pairs = materialize(pairs.distinct())
    candidate_ids = materialize(
        pairs.select(explode(array("a", "b")).alias("id")).distinct()
    )
    if candidate_ids.count() <= _MAX_BROADCAST_IDS:
        candidate_ids = broadcast(candidate_ids)
    texts = materialize(texts.join(candidate_ids, "id", "left_semi").distinct())
    text_pairs = pairs.join(texts.toDF("b", "other"), "b").join(
        texts.toDF("a", "one"), "a"
    )
    return (
        with_struct_fields(
            text_pairs, make_block_udf(verify_batch, "near boolean")("one", "other")
        )
        .filter("near")
        .select("a", "b")
    )


def _get_tile_candidates(budget: _EditThreshold, tile: pa.Table) -> pa.Table:
    """Return the tile's candidate pairs that span different components and pass the length filter."""
    columns = ("id", "length", "component", "block", "other_block")
    ids, length, component, block, other_block = (
        tile[name].to_numpy() for name in columns
    )
    pair_mask = (
        np.tri(len(ids), k=-1, dtype=bool)
        if block[0] == other_block[0]
        else block[:, None] < block
    )
    left, right = np.nonzero(pair_mask & (component[:, None] != component))
    is_candidate = abs(length[left] - length[right]) <= budget.edits(
        length[left], length[right]
    )
    if is_candidate.any() and not tile["sketch"].null_count:
        sketches = sketches_to_matrix(tile["sketch"].combine_chunks())
        candidate_indices = np.flatnonzero(is_candidate)
        for start in range(0, len(candidate_indices), _PAIR_BATCH_SIZE):
            batch = candidate_indices[start : start + _PAIR_BATCH_SIZE]
            is_candidate[batch] = sketches_match(
                sketches[left[batch]], sketches[right[batch]]
            )
    left_ids = ids[left[is_candidate]]
    right_ids = ids[right[is_candidate]]
    return pa.table(
        {"a": np.maximum(left_ids, right_ids), "b": np.minimum(left_ids, right_ids)}
    )
