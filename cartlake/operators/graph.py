"""Iterative graph algorithms implemented as joins, with periodic checkpoints to shared storage.

`edges` have a `source`, a destination `node` and a non-negative `weight`. There is no iteration limit: each
algorithm stops when its result is provably within the tolerance.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, least, lit, when, xxhash64

from cartlake.functions.events import count_where
from cartlake.operators.skew import find_hot_keys
from cartlake.operators.totals import union_by_name
from cartlake.sources.scratch import materialize, materialize_with_metrics

HUB_EDGES = 200_000

_CHECKPOINT_INTERVAL = 8
_DEFAULT_PATIENCE_STEPS = 48
# A node is a candidate for cycle elimination ("caught") if nearly all its value comes through a few strong edges.
_STRONG_WEIGHT, _CAUGHT_WEIGHT = 1 / 16, 0.8


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Return each `node` with its PageRank as `value`, within relative `tolerance`. Weights must sum to 1 per source.

    A node's rank in excess of its damped inflow comes from teleportation, and in the exact solution this term is equal
    for all nodes. Ranks are linear in it, so the spread between its maximum and minimum bounds the error.
    """
    step = _stepper(nodes.withColumn("base", lit(1.0)), edges)
    ranks = nodes.withColumn("value", lit(1.0))
    teleport = 1 - damping
    damped_inflow = col("inflow") * damping
    implied_teleport = col("value") - damped_inflow
    while True:
        for _ in range(_CHECKPOINT_INTERVAL - 1):
            ranks = step(ranks).withColumn("value", damped_inflow + teleport)
        checkpoint, metrics = materialize_with_metrics(
            step(ranks),
            least=F.min(implied_teleport),
            most=F.max(implied_teleport),
            mean=avg(implied_teleport),
            total=F.sum("value"),
        )
        if metrics["total"] is None or metrics["most"] <= metrics["least"] * (
            1 + tolerance
        ):
            return checkpoint.select(
                "node", (col("value") / (metrics["total"] or 1.0)).alias("value")
            )
        teleport = metrics["mean"]
        ranks = checkpoint.withColumn("value", damped_inflow + teleport)


def propagate_values(
    nodes: DataFrame,
    edges: DataFrame,
    tolerance: float,
    patience: int | None = _DEFAULT_PATIENCE_STEPS,
) -> DataFrame:
    """Solve value(node) = base(node) + the sum of weight * value(source) over the node's incoming edges.

    `nodes` has a non-negative `base` for each `node`, and the solution must be finite. Each returned `value`
    underestimates the exact solution by a relative error of at most `tolerance`.

    Iteration k adds the walks of length k, so values never decrease. If no value grew by more than a fraction g
    between iterations k and 2k, the relative error is at most g at iteration k and at most g squared at iteration 2k.
    This bound holds for every node, however small its value.

    Cycles that retain most of their inflow converge slowly. If the values have not converged after `patience`
    iterations, those cycles are eliminated by substitution and iteration restarts on the equivalent system.
    """
    step = _stepper(nodes, edges)
    checkpoints = [nodes.selectExpr("node", "0D AS value")]
    while True:
        values = checkpoints[-1]
        for _ in range(_CHECKPOINT_INTERVAL):
            values = step(values).selectExpr("node", "base + inflow AS value")
        midpoint_values = checkpoints[len(checkpoints) // 2].selectExpr(
            "node", "value AS halfway"
        )
        is_unconverged = col("value") > col("halfway") * (1 + tolerance**0.5)
        values, metrics = materialize_with_metrics(
            values.join(midpoint_values, "node"), growing=count_where(is_unconverged)
        )
        if not metrics["growing"]:
            return values.select("node", "value")
        if patience is not None and len(checkpoints) * _CHECKPOINT_INTERVAL >= patience:
            return propagate_values(
                *_eliminate_strong_cycles(nodes, edges), tolerance, patience=None
            )
        checkpoints.append(values)


def label_connected_components(links: DataFrame) -> DataFrame:
    """Label the connected components of a graph in which each `node` has one `target`, possibly itself.

    Every component ends in one cycle, and its `label` is the smallest node on that cycle. Pointer jumping doubles the
    distance covered in each iteration, so the iteration count is logarithmic in the chain length. Both sides of the
    join are read directly from storage, which lets Spark split the skewed partitions as nodes converge on a target.
    """
    state = links.select(
        "node", "target", col("node").alias("lowest"), col("node").alias("label")
    )
    for iteration in count():
        successors = state.selectExpr(
            "node AS target", "target AS beyond", "lowest AS lowest_ahead"
        )
        next_state = state.join(successors, "target").select(
            "node",
            col("beyond").alias("target"),
            least("lowest", "lowest_ahead").alias("lowest"),
            col("lowest_ahead").alias("label"),
            (col("lowest_ahead") != col("label")).alias("relabelled"),
        )
        state, metrics = materialize_with_metrics(
            next_state, relabelled=count_where(col("relabelled"))
        )
        if iteration and not metrics["relabelled"]:
            return state.select("node", "label")


def _eliminate_strong_cycles(
    nodes: DataFrame, edges: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return equivalent nodes and edges with no cycle of strong edges among candidate nodes (see `_CAUGHT_WEIGHT`).

    Each iteration replaces about half the edges on such cycles with their sources' equations, then solves any
    resulting self-loops. The iteration count is logarithmic in the cycle length. The only subtraction is 1 minus a
    node's self-loop weight, so weights stay non-negative and zeros stay exact.
    """
    terms = materialize(
        union_by_name(
            edges.select("source", "node", "weight"),
            nodes.selectExpr("node", "base AS weight"),
        )
    )
    for seed in count():
        strong_edges = terms.filter(
            col("source").isNotNull() & (col("weight") >= _STRONG_WEIGHT)
        )
        candidate_nodes = (
            strong_edges.groupBy("node")
            .agg(F.sum("weight").alias("kept"))
            .filter(col("kept") >= _CAUGHT_WEIGHT)
        )
        internal_edges = strong_edges.join(candidate_nodes, "node", "left_semi").join(
            candidate_nodes.selectExpr("node AS source"), "source", "left_semi"
        )
        candidate_edges = internal_edges.join(
            internal_edges.selectExpr("source AS node"), "node", "left_semi"
        )
        candidate_edges, metrics = materialize_with_metrics(
            candidate_edges, edges=F.count("*")
        )
        if not metrics["edges"]:
            return terms.filter("source IS NULL").selectExpr(
                "node", "weight AS base"
            ), terms.filter("source IS NOT NULL")
        selected_edges = candidate_edges.filter(
            xxhash64("source", lit(seed)) <= xxhash64("node", lit(seed))
        )
        source_terms = terms.selectExpr(
            "node AS source", "source AS further", "weight AS factor"
        )
        substituted_terms = selected_edges.join(source_terms, "source").selectExpr(
            "node", "further AS source", "weight * factor AS weight"
        )
        terms = union_by_name(
            terms.join(selected_edges, ["source", "node"], "left_anti"),
            substituted_terms,
        )
        terms = materialize(
            terms.groupBy("node", "source").agg(F.sum("weight").alias("weight"))
        )
        self_loops = terms.filter("source = node").selectExpr("node", "weight AS own")
        other_terms = terms.filter("NOT source <=> node").join(
            self_loops, "node", "left"
        )
        terms = materialize(
            other_terms.selectExpr(
                "source", "node", "weight / (1 - coalesce(own, 0)) AS weight"
            )
        )


def _stepper(nodes: DataFrame, edges: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a function that runs one iteration, returning each node's input `value`, `base` and weighted `inflow`.

    Every node gets a zero-weight self-loop that carries its base, so an iteration is one join and one aggregation,
    and its output is already partitioned for the next join.
    """
    self_loops = nodes.selectExpr("node AS source", "node", "0D AS weight", "base")
    links = materialize(
        union_by_name(edges.select("source", "node", "weight"), self_loops)
    )
    hubs = find_hot_keys(links, ["source"], HUB_EDGES)
    links = hubs.salted(links, spread_by="node")
    agg_exprs = [
        F.sum(col("weight") * col("value")).alias("inflow"),
        F.max(when(col("base").isNotNull(), col("value"))).alias("value"),
        F.max("base").alias("base"),
    ]

    def step(values: DataFrame) -> DataFrame:
        sources = hubs.repeated(values.selectExpr("node AS source", "value"))
        return (
            links.join(sources.hint("shuffle_hash"), hubs.join_columns)
            .groupBy("node")
            .agg(*agg_exprs)
        )

    return step
