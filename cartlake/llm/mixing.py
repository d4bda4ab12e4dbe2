"""Weighted source mixing: compute per-document repeat counts so that each source gets its target share of words.

The texts are scanned once for word counts. Planning uses only those counts and produces one small row per source,
from which each document's repeat count is derived. No step collects all documents of a source in a single task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    least,
    lit,
    pmod,
    posexplode,
    regexp_count,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cartlake.llm.columns import (
    WORD_PATTERN,
    quoted_col,
    with_struct_fields,
    temp_column_name,
)
from cartlake.sources.scratch import materialize, materialize_with_metrics

# Target number of documents per hash slice. A source's slice count is capped at the square root of its document count.
_DOCUMENTS_PER_SLICE = 256


@dataclass(frozen=True)
class SourceMixture:
    """A mixture of `share` times the corpus word count, allocated by `weights` (columns `source` and `weight`).

    Each source is capped at `max_epochs` epochs. Any shortfall is redistributed to the other sources by weight, and
    the mixture is smaller if all are capped. Every document is repeated once per full epoch of its source. For the
    remaining partial epoch, whole documents are sampled in an order determined by `seed`, which misses the source's
    target by at most half the size of one of its documents. Results are deterministic regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and duplicate weight rows
    are summed. Null or empty text has size 0. Ids may be null; rows with the same id and text are all counted and are
    sampled together. Empty input produces an empty mixture.
    """

    weights: DataFrame
    share: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"

    def allot(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, `source`, `size` in words and `repeats`, with its `source_size` and source `target`."""
        sizes_df = self._sizes(docs)
        plan = col("plan")
        return sizes_df.join(
            self._plans(sizes_df), col("source").eqNullSafe(plan.source)
        ).select(
            col("id").alias(self.id_column),
            "source",
            "size",
            _repeat_count(plan, col("draw")).alias("repeats"),
            plan.source_size.alias("source_size"),
            plan.target.alias("target"),
        )

    def sample(self, docs: DataFrame) -> DataFrame:
        """Repeat each row of `docs` by its count from `allot`, numbering the copies from 1 in `epoch`."""
        plan_column = temp_column_name()
        plan = col(plan_column)
        planned_df = docs.join(
            self._plans(self._sizes(docs)).toDF(plan_column),
            self._source().eqNullSafe(plan.source),
        )
        epochs = posexplode(array_repeat(lit(0), _repeat_count(plan, self._draw())))
        pos_column = temp_column_name()
        value_column = temp_column_name()
        exploded_df = planned_df.select("*", epochs.alias(pos_column, value_column))
        return with_struct_fields(
            exploded_df, struct((col(pos_column) + 1).alias("epoch"))
        ).drop(plan_column, pos_column, value_column)

    def _source(self) -> Column:
        return quoted_col(self.source_column).cast("string")

    def _draw(self) -> Column:
        return xxhash64(
            lit(self.seed), quoted_col(self.id_column), quoted_col(self.text_column)
        )

    def _sizes(self, docs: DataFrame) -> DataFrame:
        word_count = coalesce(
            regexp_count(quoted_col(self.text_column), lit(WORD_PATTERN)), lit(0)
        ).cast("long")
        columns = quoted_col(self.id_column), self._source(), word_count, self._draw()
        return materialize(docs.select(*columns).toDF("id", "source", "size", "draw"))

    def _plans(self, sizes_df: DataFrame) -> DataFrame:
        """Build one `plan` struct per source, materialized so Spark knows the size and broadcasts only if small."""
        targets_df = self._targets(sizes_df)
        cutoffs_df = _get_partial_epoch_cutoffs(sizes_df, targets_df).withColumnRenamed(
            "source", "ending_source"
        )
        plans_df = targets_df.join(
            cutoffs_df, col("source").eqNullSafe(col("ending_source")), "left"
        ).drop("ending_source")
        return materialize(plans_df.select(struct("*").alias("plan")))

    def _targets(self, sizes_df: DataFrame) -> DataFrame:
        """Compute each source's size and `target`, split into full epochs (`whole`) and leftover words (`fraction`)."""
        weights_df = self.weights.select(
            col("source").cast("string"), col("weight").cast("double")
        )
        totals_df = sizes_df.unionByName(
            weights_df.filter("weight > 0 AND NOT isnan(weight)"),
            allowMissingColumns=True,
        )
        totals_df = totals_df.groupBy("source").agg(
            F.sum("size").alias("source_size"),
            count("size").alias("documents"),
            F.sum("weight").alias("weight"),
        )
        sources_df, metrics = materialize_with_metrics(
            totals_df.filter("documents > 0").fillna(0), words=F.sum("source_size")
        )
        max_words = col("source_size") * float(self.max_epochs)
        target = least(
            max_words,
            col("weight")
            * _solve_words_per_weight(
                sources_df, max_words, self.share * (metrics["words"] or 0)
            ),
        )
        full_epochs = coalesce(floor(try_divide(target, "source_size")), lit(0))
        return sources_df.select(
            "source",
            "source_size",
            target.alias("target"),
            full_epochs.alias("whole"),
            (target - full_epochs * col("source_size")).alias("fraction"),
            ceil(
                least(col("documents") / _DOCUMENTS_PER_SLICE, sqrt("documents"))
            ).alias("slices"),
        )


def _solve_words_per_weight(
    sources_df: DataFrame, max_words: Column, budget: float
) -> float:
    """Solve for words per unit of weight by water-filling: repeatedly cap sources and redistribute the remainder."""
    level = 0.0
    while True:
        is_capped = max_words <= col("weight") * level
        totals_df = sources_df.agg(
            F.sum(when(is_capped, max_words)), F.sum(when(~is_capped, col("weight")))
        )
        capped_words, uncapped_weight = totals_df.first()
        next_level = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _get_partial_epoch_cutoffs(sizes_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Return the sampling cutoff for each source that has a partial epoch.

    The partial epoch includes all slices before `last_slice`, plus that slice's hashes below `cut` or in `extras`.
    """
    partial_df = targets_df.filter("fraction > 0").selectExpr(
        "source AS partial_source", "fraction", "slices"
    )
    sliced_df = sizes_df.filter("size > 0").join(
        partial_df, col("source").eqNullSafe(col("partial_source"))
    )
    sliced_df = sliced_df.select(
        "source", "size", "draw", "fraction", pmod("draw", "slices").alias("slice")
    )
    slice_totals_df = sliced_df.groupBy("source", "fraction", "slice").agg(
        F.sum("size").alias("words")
    )
    remaining = col("fraction") - (
        F.sum("words").over(Window.partitionBy("source").orderBy("slice"))
        - col("words")
    )
    last_slice_df = slice_totals_df.withColumn("room", remaining).filter(
        "room >= 0 AND room < words"
    )
    last_slice_df = materialize(
        last_slice_df.selectExpr("source AS last_source", "slice AS last_slice", "room")
    )
    candidates_df = sliced_df.join(
        last_slice_df,
        col("source").eqNullSafe(col("last_source"))
        & (col("slice") == col("last_slice")),
    )
    draws_df = candidates_df.groupBy("source", "last_slice", "room", "draw").agg(
        F.sum("size").alias("size")
    )
    grouped_df = draws_df.groupBy("source", "last_slice", "room").agg(
        sort_array(collect_list(struct("draw", "size"))).alias("draws")
    )
    return with_struct_fields(
        grouped_df, _greedy_fill(col("draws"), col("room"))
    ).select("source", "last_slice", "cut", "extras")


def _greedy_fill(draws: Column, budget: Column) -> Column:
    """Greedily select draws that fit `budget`, then add the smallest skipped one if that gets closer to the target."""

    def make_state(
        remaining: Column, cutoff: Column, extras: Column, smallest_skipped: Column
    ) -> Column:
        return struct(
            remaining.alias("room"),
            cutoff.alias("cut"),
            extras.alias("extras"),
            smallest_skipped.alias("spare"),
        )

    def merge(acc: Column, item: Column) -> Column:
        extras = when(acc.cut.isNull(), acc.extras).otherwise(
            array_append(acc.extras, item.draw)
        )
        smallest_skipped = least(
            acc.spare, struct(item.size.alias("size"), item.draw.alias("draw"))
        )
        selected_state = make_state(acc.room - item.size, acc.cut, extras, acc.spare)
        skipped_state = make_state(
            acc.room, coalesce(acc.cut, item.draw), acc.extras, smallest_skipped
        )
        return when(item.size <= acc.room, selected_state).otherwise(skipped_state)

    def finish(acc: Column) -> Column:
        extras = when(
            acc.spare.size < 2 * acc.room, array_append(acc.extras, acc.spare.draw)
        ).otherwise(acc.extras)
        return struct(acc.cut.alias("cut"), extras.alias("extras"))

    null = lit(None)
    initial_state = make_state(
        budget,
        null.cast("long"),
        array().cast("array<long>"),
        null.cast("struct<size:long,draw:long>"),
    )
    return aggregate(draws, initial_state, merge, finish)


def _repeat_count(plan: Column, sample_hash: Column) -> Column:
    slice_id = pmod(sample_hash, plan.slices)
    selected_in_last_slice = (slice_id == plan.last_slice) & (
        (sample_hash < plan.cut) | array_contains(plan.extras, sample_hash)
    )
    return (
        plan.whole
        + when((slice_id < plan.last_slice) | selected_in_last_slice, 1).otherwise(0)
    ).cast("int")
