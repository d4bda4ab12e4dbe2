"""Text fingerprints that embed edit distance into Hamming distance (CGK embedding).

At each step, a random walk emits the current character, and a coin flip keyed by the step and character decides
whether it advances (Chakraborty, Goldenberg and Koucký, 2016). All texts use the same coin flips, so two walks
misaligned by an edit drift until they resynchronize, then produce the same output.

A fingerprint has 64 bits per walk. Each bit hashes the character emitted at a step chosen by shared reservoir
sampling: every step of a walk is equally likely, and texts of similar length mostly sample the same steps.
"""

from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bit_count,
    flatten,
    greatest,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    shiftleft,
    shiftrightunsigned,
    size,
    transform,
    xxhash64,
    zip_with,
)

from cartlake.llm.arrays import splitmix64, lengths_to_offsets, to_list_array
from cartlake.llm.columns import quoted_col, with_struct_fields
from cartlake.llm.texts import BLOCK_BYTES, TextBlock, make_block_udf, iter_blocks

NUM_WALKS = 8
BAND_BITS = 32

_BITS_PER_WALK = 64
_COIN_FLIP_BATCH_SIZE = 4096
# Small enough to keep the working set in the CPU cache.
_TEXT_BATCH_SIZE = 384


def with_fingerprints(
    docs: DataFrame, walks: int = NUM_WALKS, seed: int = 0, text_column: str = "text"
) -> DataFrame:
    """Add a `fingerprint` column, an array with one 64-bit word per walk, without a shuffle.

    Fingerprints are deterministic for a given text and `seed`, so duplicates get identical values. Null text is
    treated as empty and yields all zeros. Invalid UTF-8 is replaced with U+FFFD. Long texts are not truncated.
    """
    fingerprint_udf = make_block_udf(
        partial(_compute_fingerprints, walks, seed),
        "fingerprint array<long>",
        32 * BLOCK_BYTES,
    )
    return with_struct_fields(
        docs, fingerprint_udf(make_valid_utf8(quoted_col(text_column)))
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of steps (0 to 1) at which two texts' walks agree, corrected for chance agreement."""
    hamming_distance = aggregate(
        zip_with(left, right, lambda a, b: bit_count(a.bitwiseXOR(b))),
        lit(0),
        lambda acc, x: acc + x,
    )
    return greatest(1 - 2 * hamming_distance / (size(left) * _BITS_PER_WALK), lit(0.0))


def lsh_band_keys(fingerprint: Column, band_bits: int = BAND_BITS) -> Column:
    """Return one LSH key per band of `band_bits` bits. Texts a few edits apart are very likely to share a key."""
    if band_bits not in (8, 16, 32, 64):
        raise ValueError("a band has 8, 16, 32 or 64 bits")

    def hash_bands(word: Column, walk: Column) -> Column:
        bands = (
            shiftrightunsigned(shiftleft(word, offset), _BITS_PER_WALK - band_bits)
            for offset in range(0, _BITS_PER_WALK, band_bits)
        )
        return array(
            *(
                xxhash64(walk, lit(band_index), band)
                for band_index, band in enumerate(bands)
            )
        )

    return flatten(transform(fingerprint, hash_bands))


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return lower(
        array_join(transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0")), "")
    )


def _compute_fingerprints(walks: int, seed: int, column: pa.Array) -> dict:
    """Compute fingerprints with all walks in lockstep. Texts are sorted longest first so active ones form a prefix."""
    lengths = pc.utf8_length(column).fill_null(0).to_numpy().astype(np.int64)
    symbols = np.concatenate(
        [_hash_characters(*block) for block in iter_blocks([column, lengths])]
    )
    order = np.argsort(-lengths, kind="stable")
    offsets, lengths = lengths_to_offsets(lengths + 1)[:-1][order], lengths[order]
    # A walk averages two steps per character; add a margin of three standard deviations to reach the end.
    steps = (2 * lengths + 3 * np.sqrt(2 * lengths)).astype(np.int64)
    samples_by_step = _sampled_steps(walks, seed, int(steps[0]))
    positions = np.tile(offsets, (walks, 1))
    bits = np.zeros((len(order), walks, _BITS_PER_WALK), np.uint8)
    previous_step = 0
    for step in sorted(samples_by_step):
        num_active = np.count_nonzero(steps > step)
        positions = positions[:, :num_active]
        _advance_walks(symbols, positions, range(previous_step, step), seed)
        previous_step = step
        for walk, bit in samples_by_step[step]:
            emitted = symbols[
                np.minimum(
                    positions[walk], offsets[:num_active] + lengths[:num_active] - 1
                )
            ]
            bits[order[:num_active], walk, bit] = splitmix64(
                emitted, (step * walks + walk) * _BITS_PER_WALK + bit
            ) >> np.uint64(63)
    words = np.packbits(bits, axis=2).view("<i8").ravel()
    return {"fingerprint": to_list_array(words, np.arange(len(order) + 1) * walks)}


def _hash_characters(column: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """Hash each character to an odd 16-bit value and end each text with a 0 sentinel that walks cannot pass."""
    hashed = TextBlock.of(column).code_points() * np.uint32(0x9E3779B1)
    hashed ^= hashed >> 15
    hashed *= np.uint32(0x85EBCA6B)
    return np.insert((hashed >> 16).astype(np.uint16) | 1, np.cumsum(lengths), 0)


def _advance_walks(
    symbols: np.ndarray, positions: np.ndarray, steps: range, seed: int
) -> None:
    """Advance `positions` in place over `steps`. Each coin flip is the top bit of symbol * random multiplier."""
    top_bit_shift = np.array(15, np.uint16)
    for step_start in steps[::_COIN_FLIP_BATCH_SIZE]:
        counters = np.arange(
            step_start * len(positions),
            min(step_start + _COIN_FLIP_BATCH_SIZE, steps.stop) * len(positions),
        )
        multipliers = (
            splitmix64(counters, seed).astype(np.uint16).reshape(-1, len(positions), 1)
        )
        for batch_start in range(0, positions.shape[1], _TEXT_BATCH_SIZE):
            batch_positions = positions[
                :, batch_start : batch_start + _TEXT_BATCH_SIZE
            ].copy()
            for step_multipliers in multipliers:
                coin_flips = symbols.take(batch_positions)
                coin_flips *= step_multipliers
                coin_flips >>= top_bit_shift
                batch_positions += coin_flips
            positions[:, batch_start : batch_start + _TEXT_BATCH_SIZE] = batch_positions


def _sampled_steps(
    walks: int, seed: int, num_steps: int
) -> dict[int, list[tuple[int, int]]]:
    """Map steps to the (walk, bit) slots they resample. A slot is resampled at step s with probability 1 / (s + 1)."""
    samples_by_step = defaultdict(list)
    slots = np.arange(walks * _BITS_PER_WALK)
    next_steps = np.zeros(len(slots))
    state = splitmix64(slots, ~seed)
    while (is_active := next_steps < num_steps).any():
        slots = slots[is_active]
        next_steps = next_steps[is_active]
        state = splitmix64(state[is_active])
        for slot, step in zip(slots.tolist(), next_steps.tolist()):
            samples_by_step[int(step)].append(divmod(slot, _BITS_PER_WALK))
        next_steps = np.floor(
            (next_steps + 1) * 2.0**53 / ((state >> np.uint64(11)) + 1.0)
        )
    return samples_by_step
