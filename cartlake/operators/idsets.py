"""Exact sets of integer IDs, stored as bitmaps with one 64-bit word per row.

ID `n` maps to bit `n mod 64` of word `n div 64`. Union, intersection and cardinality become `bit_or`, `&` and
`bit_count` on plain longs, which Spark aggregates map-side in generated code. A set can be distributed over as
many tasks as it has words, and neighbouring IDs are shuffled as a single row.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_list,
    flatten,
    from_json,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from cartlake.functions.numbers import as_column

WORD_BITS = 64

# Set-bit positions for each byte value. Spark interprets lambdas, so eight lookups are faster than 64 bit tests.
_BIT_POSITIONS_BY_BYTE = [
    [position for position in range(8) if byte >> position & 1] for byte in range(256)
]


def word_index(id_col: Column | str) -> Column:
    """Return the index of the bitmap word that contains an ID."""
    return shiftright(as_column(id_col).cast("long"), 6)


def bit_mask(id_col: Column | str) -> Column:
    """Return the single-bit mask for an ID within its word."""
    position = as_column(id_col).bitwiseAND(WORD_BITS - 1).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), position)


def bitmap_union_agg(bits: Column | str) -> Column:
    """Aggregate bitmap words with bitwise OR, returning 0 for empty input."""
    return coalesce(bit_or(bits), lit(0))


def bitmap_difference(bits: Column | str, excluded_bits: Column) -> Column:
    """Return `bits` with `excluded_bits` cleared. A null `excluded_bits` is treated as empty."""
    return as_column(bits).bitwiseAND(bitwise_not(coalesce(excluded_bits, lit(0))))


def build_id_bitmaps(
    rows: DataFrame, keys: Sequence[str], id_col: str, **subsets: Column
) -> DataFrame:
    """Build a bitmap of the non-null `id_col` values per key, as rows of `keys`, `word` and `bits`.

    If `subsets` are given, `bits` is replaced by one column per subset, built from the rows matching its condition.
    """
    subsets = subsets or {"bits": lit(True)}
    return (
        rows.filter(col(id_col).isNotNull())
        .groupBy(*keys, word_index(id_col).alias("word"))
        .agg(
            *(
                bitmap_union_agg(when(condition, bit_mask(id_col))).alias(name)
                for name, condition in subsets.items()
            )
        )
    )


def bitmap_cardinalities(
    bitmaps: DataFrame, keys: Sequence[str], *bitmap_cols: str
) -> DataFrame:
    """Count the set bits in each word. Summing the counts per key gives each bitmap's cardinality."""
    return bitmaps.select(*keys, *(bit_count(name).alias(name) for name in bitmap_cols))


def collect_bitmap_ids(bitmap_col: str) -> Column:
    """Aggregate bitmap rows into an ascending array of IDs, skipping nulls. `word` must be unique within a group."""
    positions_by_byte = from_json(
        lit(json.dumps(_BIT_POSITIONS_BY_BYTE)), "array<array<int>>"
    )

    def decode_word(entry: Column) -> Column:
        def decode_byte(bit_offset: Column) -> Column:
            byte = (
                call_function("shiftright", entry[bitmap_col], bit_offset)
                .bitwiseAND(0xFF)
                .cast("int")
            )
            return transform(
                positions_by_byte[byte],
                lambda position: entry["word"] * WORD_BITS + bit_offset + position,
            )

        return flatten(
            transform(sequence(lit(0), lit(WORD_BITS - 1), lit(8)), decode_byte)
        )

    words = sort_array(
        collect_list(when(col(bitmap_col) != 0, struct("word", bitmap_col)))
    )
    return flatten(transform(words, decode_word))


def bitmap_contains(bits: Column | str, id_col: Column | str) -> Column:
    """Return whether the ID's bit is set in a word, or null if the word is null."""
    return as_column(bits).bitwiseAND(bit_mask(id_col)) != 0
