"""Count WordPiece tokens per document without materializing the tokens or shuffling.

WordPiece repeatedly takes the longest piece that is a prefix of the rest of the word. A trie with failure links
does this in one pass over the word (Song et al., "Fast WordPiece Tokenization", 2021). Here each link stores only
the number of pieces emitted by following it.
"""

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartlake.llm.arrays import segment_sums
from cartlake.llm.columns import quoted_col, with_struct_fields
from cartlake.llm.texts import BLOCK_BYTES, TextBlock, make_block_udf

_ROOT, _DEAD_END = 0, -1


def count_tokens(
    docs: DataFrame, pieces: Iterable[bytes], text_column: str = "text"
) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown` columns to `docs`.

    Words are split on ASCII whitespace. Word-initial `pieces` must start with a space. A word that greedy matching
    cannot fully tokenize is unknown and counts as one token. Null and empty texts get zero counts, and there is no
    limit on word or text length. Rows are processed independently, so duplicates are preserved.
    """
    automaton = LongestMatchAutomaton(pieces)

    def count_block(column: pa.Array) -> dict:
        words = TextBlock.of(column).words()
        encoded = words.to_arrow().dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(automaton.count, distinct_words), np.int64, len(distinct_words)
        )[encoded.indices.to_numpy()]
        n_unknown = segment_sums(counts == 0, words.offsets)
        return {
            "n_words": words.counts(),
            "n_tokens": segment_sums(counts, words.offsets) + n_unknown,
            "n_unknown": n_unknown,
        }

    count_udf = make_block_udf(
        count_block, "n_words long, n_tokens long, n_unknown long", 8 * BLOCK_BYTES
    )
    return with_struct_fields(docs, count_udf(quoted_col(text_column).cast("string")))


class LongestMatchAutomaton:
    """A trie of word pieces with failure links for greedy longest-match tokenization.

    When a node has no edge for the next byte, matching pops `_popped[node]` pieces off the front of the node's text
    and resumes at `_failure[node]`, which represents the remaining suffix.
    """

    def __init__(self, pieces: Iterable[bytes]):
        children, terminal_nodes = [{}], set()
        for piece in pieces:
            node = _ROOT
            for byte in piece:
                node = children[node].setdefault(byte, len(children))
                if node == len(children):
                    children.append({})
            terminal_nodes.add(node)
        self._edges = {
            node << 8 | byte: child
            for node, edges in enumerate(children)
            for byte, child in edges.items()
        }
        self._failure = [_DEAD_END] * len(children)
        self._popped = [0] * len(children)
        bfs_queue = deque([_ROOT])
        while bfs_queue:
            parent = bfs_queue.popleft()
            for byte, node in children[parent].items():
                self._failure[node], self._popped[node] = (
                    (_ROOT, 1) if node in terminal_nodes else self._fail(parent, byte)
                )
                bfs_queue.append(node)

    def count(self, word: bytes) -> int:
        """Return the number of pieces in `word`, or 0 if it cannot be tokenized."""
        edges = self._edges
        failure_links = self._failure
        pop_counts = self._popped
        node, total = _ROOT, 0
        for byte in b" " + word:
            while (child := edges.get(node << 8 | byte)) is None:
                total = total + pop_counts[node]
                node = failure_links[node]
                if node == _DEAD_END:
                    return 0
            node = child
        while node > _ROOT:
            total = total + pop_counts[node]
            node = failure_links[node]
        return total if node == _ROOT else 0

    def _fail(self, node: int, byte: int) -> tuple[int, int]:
        """Follow failure links from `node` until an edge matches `byte`. Return its target node and the pop count."""
        pop_count = 0
        while node != _DEAD_END:
            pop_count = pop_count + self._popped[node]
            node = self._failure[node]
            if (child := self._edges.get(node << 8 | byte)) is not None:
                return child, pop_count
        return _DEAD_END, 0
