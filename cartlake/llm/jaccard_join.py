"""Exact Jaccard similarity self-join on word shingles, using prefix filtering with multiple global orderings.

Under any global token ordering, two similar sets share a token in their prefixes. The first ordering, by ascending
frequency, generates candidate pairs. A pair is verified only if its prefixes also overlap under every other ordering.

Pairs are never materialized as rows. Documents with the same set size and shared tokens, such as duplicates or
templated text, form one equivalence class. Tasks emit only each class's match count and one class connected to it.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    first,
    greatest,
    lit,
    max_by,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from cartlake.llm.arrays import (
    from_list_array,
    splitmix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from cartlake.llm.columns import select_id_and_text, quoted_col, temp_column_name
from cartlake.llm.components import connected_components, local_components
from cartlake.llm.shingle_sets import count_distinct_shingles, get_shared_tokens
from cartlake.llm.tiles import iter_comparisons, search_tiles
from cartlake.sources.scratch import materialize

_TOKENS_PER_BLOCK = 500_000
# Broadcast the ids of dropped documents up to this limit. Above it, the join shuffles the texts.
_MAX_BROADCAST_IDS = 2_000_000


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose Jaccard similarity is at least `percent` percent.

    Each document is a set of shingles of `shingle_words` words, with ASCII letters lowercased. A shorter document
    forms a single shingle. Text that is null or has no words gives an empty set and never matches. Long texts are not
    truncated. Rows with the same id count as one document, using the lexicographically greatest text. Rows with a
    null id never match. Empty input produces an empty result.

    `orders` is the number of prefix filters, and `block_classes` is the number of equivalence classes in each block
    that a task compares. Neither affects the result.
    """

    shingle_words: int = 5
    percent: int = 80
    orders: int = 3
    block_classes: int = 256
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.orders, self.block_classes) < 1
        ):
            raise ValueError(
                "percent must be from 1 to 100, and the other numbers at least 1"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each document's id, `n_shingles`, `component_id` (the smallest id in its component) and `n_links`."""
        sizes, matched_docs = self._join(
            self._one_row_per_id(
                docs.select(quoted_col(self.id_column), quoted_col(self.text_column))
            )
        )
        return sizes.join(matched_docs, "id", "left").select(
            col("id").alias(self.id_column),
            col("size").alias("n_shingles"),
            coalesce("component", "id").alias("component_id"),
            coalesce("links", lit(0)).alias("n_links"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each component and all rows with a null id, preserving all columns."""
        docs = self._one_row_per_id(docs)
        duplicate_id_column = temp_column_name()
        duplicate_ids = (
            self._join(docs)[1]
            .filter("id != component")
            .select(col("id").alias(duplicate_id_column))
        )
        if duplicate_ids.count() <= _MAX_BROADCAST_IDS:
            duplicate_ids = broadcast(duplicate_ids)
        return docs.join(
            duplicate_ids,
            quoted_col(self.id_column).cast("long") == col(duplicate_id_column),
            "left_anti",
        )

    def _one_row_per_id(self, docs: DataFrame) -> DataFrame:
        """Deduplicate by id, checking the ids first so that texts are shuffled only if duplicates exist."""
        key = quoted_col(self.id_column)
        temp_column = temp_column_name()
        grouped_by_id = docs.filter(key.isNotNull()).groupBy(
            key.alias(temp_column_name())
        )
        if grouped_by_id.agg(count("*").alias("rows")).filter("rows > 1").isEmpty():
            return docs
        deduplicated = grouped_by_id.agg(
            max_by(struct("*"), struct(quoted_col(self.text_column))).alias(temp_column)
        )
        return materialize(
            deduplicated.select(f"{temp_column}.*").union(docs.filter(key.isNull()))
        )

    def _join(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the set sizes of all documents, and the `component` and match count (`links`) of matched documents."""
        texts = select_id_and_text(docs, self.id_column, self.text_column)
        sizes = materialize(count_distinct_shingles(texts, self.shingle_words))
        token_sets = get_shared_tokens(texts, self.shingle_words).join(sizes, "id")
        token_sets = token_sets.withColumn(
            "shared",
            aggregate("tokens.weight", lit(0).cast("long"), lambda acc, x: acc + x),
        )
        token_sets = token_sets.filter(
            100 * col("shared") >= self.percent * col("size")
        )
        class_key = concat_ws(",", "size", col("tokens.token").cast("array<string>"))
        token_sets = materialize(
            token_sets.withColumn("look", unhex(sha2(class_key, 256)))
        )
        classes = token_sets.groupBy("look", "size", "shared").agg(
            F.min("id").alias("id"),
            count("*").alias("members"),
            first("tokens").alias("tokens"),
        )
        matched_classes = materialize(self._link_classes(materialize(classes)))
        return sizes, materialize(
            token_sets.join(matched_classes, "look").select("id", "component", "links")
        )

    def _link_classes(self, classes: DataFrame) -> DataFrame:
        """Return the key (`look`), `component` and per-member match count (`links`) of each class with matches.

        The anchors of a class's prefix tokens are its blocking keys. Most tokens of near-duplicates share an anchor,
        so each set is replicated to only a few groups.
        """
        members = classes.select(
            "id",
            "size",
            "shared",
            "members",
            "tokens",
            explode(self._anchors()).alias("group"),
        )
        block_fraction = greatest(
            size("tokens") / _TOKENS_PER_BLOCK, lit(1 / self.block_classes)
        )
        tile_results = materialize(
            search_tiles(
                members,
                block_fraction,
                self._link_tile,
                "id long, root long, links long",
            )
        )
        labels = connected_components(
            tile_results.selectExpr("id AS a", "root AS b")
        ).toDF("id", "component")
        cross_class_stats = tile_results.unionByName(
            labels, allowMissingColumns=True
        ).groupBy("id")
        cross_class_stats = cross_class_stats.agg(
            F.sum("links").alias("links"), F.min("component").alias("component")
        )
        members_match = 100 * col("shared") >= self.percent * (
            2 * col("size") - col("shared")
        )
        match_count = coalesce("links", lit(0)) + when(
            members_match, col("members") - 1
        ).otherwise(0)
        matched_classes = (
            classes.join(cross_class_stats, "id", "left")
            .withColumn("links", match_count)
            .filter("links > 0")
        )
        return matched_classes.select(
            "look", coalesce("component", "id").alias("component"), "links"
        )

    def _anchors(self) -> Column:
        """Return the distinct anchors of a set's prefix: the tokens whose suffix weight still meets the threshold."""

        def extend_prefix(acc: Column, weight: Column) -> Column:
            in_prefix = 100 * acc.rest >= self.percent * col("size")
            return struct(
                (acc.rest - weight).alias("rest"),
                (acc.length + in_prefix.cast("int")).alias("length"),
            )

        initial = struct(col("shared").alias("rest"), lit(0).alias("length"))
        return array_distinct(
            F.slice(
                "tokens.anchor",
                1,
                aggregate("tokens.weight", initial, extend_prefix).length,
            )
        )

    def _link_tile(self, tile: pa.Table) -> pa.Table:
        tile_sets = _TileSets(tile, self.percent, self.orders)
        pairs = [
            (row, match)
            for row, candidates in iter_comparisons(tile)
            for match in tile_sets.partners(row, candidates).tolist()
        ]
        left, right = np.array(pairs, np.int64).reshape(-1, 2).T
        ids = tile["id"].to_numpy()
        class_sizes = tile["members"].to_numpy()
        match_counts = np.zeros(len(tile), np.int64)
        np.add.at(match_counts, left, class_sizes[right])
        np.add.at(match_counts, right, class_sizes[left])
        roots = ids[local_components(left, right, len(ids))]
        return pa.table({"id": ids, "root": roots, "links": match_counts}).filter(
            match_counts > 0
        )


class _TileSets:
    """The token sets in one tile and their prefixes under each ordering."""

    def __init__(self, tile: pa.Table, percent: int, num_orderings: int):
        self._percent = percent
        self._size = tile["size"].to_numpy()
        self._shared = tile["shared"].to_numpy()
        tokens, offsets = from_list_array(tile["tokens"].combine_chunks())
        frequencies, token_ids, anchors, weights = (
            field.to_numpy() for field in tokens.flatten()
        )
        row_indices = parent_indices(np.diff(offsets))
        local_ids = np.unique(token_ids, return_inverse=True)[1]
        self._whole = _WeightedTokenLists(local_ids, weights, offsets)
        self._is_anchored_here = np.zeros(len(local_ids), bool)
        self._is_anchored_here[local_ids] = anchors == tile["group"][0].as_py()
        self._prefixes = []
        for seed in range(num_orderings):
            # Later orderings keep rare tokens first, but randomize within frequency buckets spanning a factor of four.
            frequency_buckets = np.frexp(frequencies)[1] // 2
            order = (
                np.lexsort(
                    (splitmix64(token_ids, seed), frequency_buckets, row_indices)
                )
                if seed
                else np.arange(len(token_ids))
            )
            cumulative_weights = lengths_to_offsets(weights[order])
            suffix_weights = (
                cumulative_weights[offsets[1:]][row_indices] - cumulative_weights[:-1]
            )
            in_prefix = 100 * suffix_weights >= percent * self._size[row_indices]
            self._prefixes.append(
                _WeightedTokenLists(
                    local_ids[order][in_prefix],
                    suffix_weights[in_prefix],
                    lengths_to_offsets(segment_sums(in_prefix, offsets)),
                )
            )

    def partners(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the `candidates` that match `row`. Only the tile anchoring a pair's rarest common token reports it.

        Under each ordering, the suffix weight at the first common prefix token is an upper bound on the intersection.
        """

        def meets_threshold(overlap: np.ndarray) -> np.ndarray:
            return 100 * overlap >= self._percent * (
                self._size[row] + self._size[candidates] - overlap
            )

        candidates = candidates[
            meets_threshold(np.minimum(self._shared[row], self._shared[candidates]))
        ]
        for prefix in self._prefixes:
            tokens, suffix_weights, starts = prefix.common(row, candidates)
            upper_bound = np.maximum.reduceat(suffix_weights, starts)
            if prefix is self._prefixes[0]:
                upper_bound *= (
                    np.maximum.reduceat(
                        suffix_weights * self._is_anchored_here[tokens], starts
                    )
                    == upper_bound
                )
            candidates = candidates[meets_threshold(upper_bound)]
        _, weights, starts = self._whole.common(row, candidates)
        return candidates[meets_threshold(np.add.reduceat(weights, starts))]


class _WeightedTokenLists:
    """A non-empty list of weighted tokens for each row."""

    def __init__(self, tokens: np.ndarray, weights: np.ndarray, offsets: np.ndarray):
        self._tokens = tokens
        self._amounts = weights
        self._offsets = offsets
        self._marked = np.zeros(tokens.max() + 1, np.int64)

    def common(
        self, row: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the candidates' tokens, their weights capped at those in `row` (0 if absent), and the list offsets."""
        row_slice = slice(self._offsets[row], self._offsets[row + 1])
        lengths = self._offsets[candidates + 1] - self._offsets[candidates]
        indices = concat_ranges(self._offsets[candidates], lengths)
        tokens = self._tokens[indices]
        self._marked[self._tokens[row_slice]] = self._amounts[row_slice]
        min_weights = np.minimum(self._marked[tokens], self._amounts[indices])
        self._marked[self._tokens[row_slice]] = 0
        return tokens, min_weights, lengths_to_offsets(lengths)[:-1]
