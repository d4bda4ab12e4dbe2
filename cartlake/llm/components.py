"""Connected components via iterative graph contraction with a bounded number of edges per task."""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by

from cartlake.llm.arrays import splitmix64
from cartlake.sources.scratch import materialize, materialize_with_metrics

LINKS_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each `node` of the (`a`, `b`) edges with its smallest reachable node as `component`, ignoring self-loops.

    Each iteration assigns every node a leader, the highest-priority node connected to it within any partition, and
    merges nodes with the same leader. Priorities are random, so even a path graph shrinks by a constant factor. Range
    partitioning spreads high-degree nodes across tasks. Iteration stops once the remaining edges fit in one task.
    """
    mappings = []
    while True:
        edges, metrics = materialize_with_metrics(
            edges.filter("a != b"), count=count("*")
        )
        num_tasks = ceil((metrics["count"] or 0) / links_per_task)
        if num_tasks <= 1:
            break
        mappings.append(
            mapping := _merge_neighbours(edges, 2 * num_tasks, seed=len(mappings))
        )
        edges = edges.join(mapping.toDF("a", "new_a"), "a").join(
            mapping.toDF("b", "new_b"), "b"
        )
        edges = edges.selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        ).distinct()
    labels = materialize(
        _choose_leaders(edges.coalesce(1), None).selectExpr(
            "node", "leader AS component"
        )
    )
    for mapping in reversed(mappings):
        parent_labels = mapping.join(
            labels.toDF("merged", "component"), "merged", "left"
        )
        labels = materialize(
            parent_labels.selectExpr("node", "coalesce(component, merged) AS component")
        )
    return labels


def local_components(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest reachable node for each node in `range(num_nodes)`, given the (`left`, `right`) edges."""
    root = np.arange(num_nodes)
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
    return root


def _merge_neighbours(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Map each `node` to `merged`, the smallest node with the same leader."""
    symmetric_edges = edges.union(edges.select("b", "a")).repartitionByRange(
        num_partitions, "a", "b"
    )
    leaders = (
        _choose_leaders(symmetric_edges, seed)
        .groupBy("node")
        .agg(min_by("leader", "rank").alias("leader"))
    )
    leaders = materialize(leaders)
    merged_ids = materialize(
        leaders.groupBy("leader").agg(F.min("node").alias("merged"))
    )
    return materialize(leaders.join(merged_ids, "leader").select("node", "merged"))


def _choose_leaders(edges: DataFrame, seed: int | None) -> DataFrame:
    """Per partition, map each node to the connected node with the lowest `rank` (a seeded hash, or id if unseeded)."""
    return edges.mapInArrow(
        partial(_choose_partition_leaders, seed), "node long, leader long, rank long"
    )


def _choose_partition_leaders(
    seed: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    endpoints = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if not endpoints:
        return
    endpoints = np.concatenate(endpoints).ravel()
    ranks = endpoints if seed is None else splitmix64(endpoints, seed).view(np.int64)
    ranks, first_indices, local_ids = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    root = local_components(local_ids[0::2], local_ids[1::2], len(ranks))
    yield pa.record_batch({"node": nodes, "leader": nodes[root], "rank": ranks[root]})
