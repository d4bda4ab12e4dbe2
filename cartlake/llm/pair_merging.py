"""BPE merging: within each piece, merge the adjacent pair that forms the lowest-ranked token, leftmost first."""

from collections.abc import Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from cartlake.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    run_starts,
    to_list_array,
)
from cartlake.llm.texts import TextBlock

# Pieces up to this length use the vectorized merge and are cached. The limits bound a task's cache at about 100 MB.
_SHORT_PIECE_BYTES = 48
_MAX_CACHED_PIECES = 400_000

_NO_TOKEN = 2**31 - 1


class PairMerger:
    """Applies BPE merges by `ranks` and caches the results. A piece already in the vocabulary maps to one token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = dict(ranks)
        self._id_of_byte = np.array([ranks[bytes([byte])] for byte in range(256)])
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        pair_ranks = {
            ranks[a] << 32 | ranks[b]: rank
            for a, b, rank in splits
            if a in ranks and b in ranks
        }
        self._pairs = pd.Index(pair_ranks, np.int64)
        self._joined = np.array([*pair_ranks.values(), _NO_TOKEN])
        self._known = pa.array(list(ranks), pa.large_binary())
        self._known_ids = to_list_array(
            np.array(list(ranks.values()), np.int32), np.arange(len(ranks) + 1)
        )

    def ids_of(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids for each of the distinct `pieces`. Only cache misses are merged."""
        indices = pc.index_in(pieces, self._known).fill_null(-1).to_numpy().copy()
        is_short = pc.binary_length(pieces).to_numpy() <= _SHORT_PIECE_BYTES
        short_misses = np.flatnonzero((indices < 0) & is_short)
        long_misses = np.flatnonzero((indices < 0) & ~is_short)
        indices[np.append(short_misses, long_misses)] = len(self._known) + np.arange(
            len(short_misses) + len(long_misses)
        )
        long_ids = [
            _merge_long_piece(piece, self._ranks)
            for piece in pieces.take(long_misses).to_pylist()
        ]
        new_ids = [
            self._merge_short(TextBlock.of(pieces.take(short_misses))),
            pa.array(long_ids, self._known_ids.type),
        ]
        ids = pa.concat_arrays([self._known_ids, *new_ids])
        self._known = pa.concat_arrays([self._known, pieces.take(short_misses)])[
            : len(self._ranks) + _MAX_CACHED_PIECES
        ]
        self._known_ids = ids[: len(self._known)]
        return ids.take(indices)

    def _merge_short(self, pieces: TextBlock) -> pa.ListArray:
        """Encode short pieces in vectorized passes, applying each piece's lowest-ranked merge until none remain."""
        ids = self._id_of_byte[pieces.data]
        piece_idx = parent_indices(np.diff(pieces.offsets))
        pair_ranks = self._joined_at(np.arange(len(ids)), ids, piece_idx)
        finished = [(ids[:0], piece_idx[:0])]
        while len(ids):
            starts = np.flatnonzero(run_starts(piece_idx))
            min_ranks, positions = np.divmod(
                np.minimum.reduceat(pair_ranks << 32 | np.arange(len(ids)), starts),
                2**32,
            )
            is_active = np.repeat(
                min_ranks != _NO_TOKEN, np.diff(starts, append=len(ids))
            )
            finished.append((ids[~is_active], piece_idx[~is_active]))
            positions = positions[min_ranks != _NO_TOKEN]
            ids[positions], pair_ranks[positions], is_active[positions + 1] = (
                pair_ranks[positions],
                -1,
                False,
            )
            ids = ids[is_active]
            piece_idx = piece_idx[is_active]
            pair_ranks = pair_ranks[is_active]
            positions = np.flatnonzero(pair_ranks < 0)
            stale_positions = np.append(positions, np.maximum(positions - 1, 0))
            pair_ranks[stale_positions] = self._joined_at(
                stale_positions, ids, piece_idx
            )
        ids, piece_idx = map(np.concatenate, zip(*finished))
        return to_list_array(
            ids[np.argsort(piece_idx, kind="stable")].astype(np.int32),
            lengths_to_offsets(np.bincount(piece_idx)),
        )

    def _joined_at(
        self, positions: np.ndarray, ids: np.ndarray, piece_idx: np.ndarray
    ) -> np.ndarray:
        """Return the token formed by merging each position with the next in the same piece, or `_NO_TOKEN`."""
        next_positions = np.minimum(positions + 1, len(ids) - 1)
        pair_ranks = self._joined[
            self._pairs.get_indexer(ids[positions] << 32 | ids[next_positions])
        ]
        return np.where(
            (next_positions > positions)
            & (piece_idx[next_positions] == piece_idx[positions]),
            pair_ranks,
            _NO_TOKEN,
        )


def _merge_long_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Return the token ids of one piece, using a heap of candidate pairs to merge n bytes in O(n log n)."""
    size, get_rank = len(piece), ranks.get
    token_ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if token_ends[start] != middle or token_ends[middle] != end:
            continue
        token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
        prev_start = prev_starts[start]
        next_end = token_ends[end]
        if start > 0 and (rank := get_rank(piece[prev_start:end])) is not None:
            heappush(heap, (rank, prev_start, start, end))
        if end < size and (rank := get_rank(piece[start:next_end])) is not None:
            heappush(heap, (rank, start, end, next_end))
    return [
        ranks[piece[start:end]] for start, end in enumerate(token_ends[:size]) if end
    ]
