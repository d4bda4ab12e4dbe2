"""NumPy-backed text blocks and helpers for running vectorized code over a text column in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Iterator, Tuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cartlake.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
)

# Intermediate arrays take tens of times the size of a block, or of a single text if that is larger.
BLOCK_BYTES = 1 << 20

# Odd multipliers for two independent polynomial hashes modulo 2**64.
HASH_BASES = (0xD1342543DE82EF95, 0xF1357AEA2E62A9C5)


@dataclass(frozen=True)
class TextBlock:
    """UTF-8 texts in one contiguous buffer. Text i is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBlock:
        """Create a block from an Arrow string or binary column. Nulls become empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow binary column."""
        return self.cut_at(self.offsets)

    def cut_at(self, byte_offsets: np.ndarray) -> pa.Array:
        """Return the slices between consecutive byte offsets as a zero-copy Arrow binary column."""
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)

    def between(self, low: str, high: str) -> np.ndarray:
        """Return a mask of the bytes in the ASCII range `low` to `high`, inclusive."""
        return self.data - np.uint8(ord(low)) <= ord(high) - ord(low)

    def is_space(self) -> np.ndarray:
        """Return a mask of the ASCII whitespace bytes."""
        return (self.data == ord(" ")) | self.between("\t", "\r")

    def starts_character(self) -> np.ndarray:
        """Return a mask of the bytes that start a code point."""
        return (self.data & 0xC0) != 0x80

    def code_points(self) -> np.ndarray:
        """Decode all texts into a single array of code points."""
        return np.frombuffer(self.data.tobytes().decode().encode("utf-32-le"), "<u4")

    def lowered(self) -> TextBlock:
        """Return a copy with ASCII letters lowercased."""
        return TextBlock(
            self.data | (self.between("A", "Z").view(np.uint8) << 5), self.offsets
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def words(self) -> WordSpans:
        """Split the texts into words on ASCII whitespace."""
        in_word = ~self.is_space()
        is_boundary = np.append(run_starts(in_word), True)
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        return WordSpans(self, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class WordSpans:
    """The byte ranges of all words in a block. Text i has the words from `offsets[i]` to `offsets[i + 1]`."""

    texts: TextBlock
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        """Return all words as one Arrow binary column."""
        return TextBlock(
            self.texts.data[~self.texts.is_space()],
            lengths_to_offsets(self.ends - self.starts),
        ).to_arrow()

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        padded = np.append(self.texts.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        chunk_counts = (self.ends - self.starts + 7) >> 3
        chunk_starts = concat_ranges(self.starts, chunk_counts, step=8)
        remaining_bytes = (np.repeat(self.ends, chunk_counts) - chunk_starts).view(
            np.uint64
        )
        chunk_values = uint64_view[chunk_starts] << (
            64 - 8 * np.minimum(remaining_bytes, 8)
        )
        prefix_sums = np.cumsum(
            splitmix64(chunk_values + remaining_bytes * np.uint64(HASH_BASES[0]))
        )
        return np.diff(prefix_sums[np.cumsum(chunk_counts) - 1], prepend=np.uint64(0))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of `width` words within a text."""
        counts = np.maximum(self.counts() - width + 1, 0)
        return parent_indices(counts), concat_ranges(self.offsets[:-1], counts)


def rolling_hashes(
    tokens: np.ndarray,
    starts: np.ndarray,
    width: int | np.ndarray,
    base: int = HASH_BASES[0],
) -> np.ndarray:
    """Compute the Rabin-Karp hash of the `width` tokens at each of `starts`, in time independent of the width.

    A window's polynomial is the difference of two prefix sums, normalized by a power of the base's modular inverse.
    """
    powers = np.cumprod(np.full(len(tokens), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(tokens), pow(base, -1, 2**64), np.uint64))
    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(tokens * powers, out=prefix_sums[1:])
    return (
        (prefix_sums[starts + width] - prefix_sums[starts]) * inverse_powers[starts]
    ).view(np.int64)


def iter_blocks(
    columns: Sequence[pa.Array], block_bytes: int = BLOCK_BYTES
) -> Iterator[list[pa.Array]]:
    """Yield slices of equal-length columns, each with about `block_bytes` bytes or list items in the first column."""
    first_column = columns[0]
    sizes = (
        first_column.value_lengths()
        if pa.types.is_list(first_column.type)
        else pc.binary_length(first_column)
    )
    block_ids = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // block_bytes
    for start, end in pairwise(
        [*np.flatnonzero(run_starts(block_ids)), len(first_column)]
    ):
        yield [column[start:end] for column in columns]


def make_block_udf(
    kernel: Callable[..., Mapping], schema: str, block_bytes: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Wrap `kernel`, which returns one array per field of the DDL `schema`, in an Arrow UDF that returns a struct.

    Only the UDF's arguments leave the JVM. The kernel receives them as Arrow arrays, one block at a time.
    """
    return_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(return_type))

    def apply_kernel(batches: Iterator[Tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in iter_blocks(
                batch if isinstance(batch, tuple) else [batch], block_bytes
            ):
                result = kernel(*block)
                values = [
                    pc.cast(result[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(values, fields=arrow_fields)
        # The Python worker outlives the task, so release unused memory instead of holding it during other stages.
        pa.default_memory_pool().release_unused()

    return arrow_udf(apply_kernel, return_type)
