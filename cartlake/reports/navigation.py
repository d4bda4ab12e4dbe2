"""Graph analytics on product-to-product navigation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, nullif, struct, when

from cartlake.functions.events import is_event_type
from cartlake.functions.numbers import ratio, total
from cartlake.operators.graph import (
    label_connected_components,
    page_rank,
    propagate_values,
)
from cartlake.operators.timeline import with_next_event
from cartlake.operators.totals import sum_by_key
from cartlake.schema import PURCHASE, VIEW
from cartlake.sources.scratch import materialize

DAMPING = 0.85
TOLERANCE = 9e-5


def product_transitions(lake_events: DataFrame) -> DataFrame:
    """Count transitions from each viewed `source` product to the `target` product viewed next.

    `target` is null if there is no next view or it is of the same product.
    """
    views = with_next_event(lake_events.filter(is_event_type(VIEW)), ["product_id"])
    target = nullif(col("next.product_id"), col("product_id"))
    return views.groupBy(
        col("product_id").alias("source"), target.alias("target")
    ).count()


def product_navigation_rank(
    lake_events: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute the PageRank of every viewed product, within a relative error of `tolerance`."""
    transition_counts = materialize(product_transitions(lake_events))
    edge_counts = transition_counts.filter(col("target").isNotNull())
    products = sum_by_key(
        ["node"],
        transition_counts.selectExpr(
            "source AS node", "CASE WHEN target IS NOT NULL THEN count END AS moves_out"
        ),
        edge_counts.selectExpr("target AS node", "count AS moves_in"),
    )
    edges = edge_counts.join(
        products.withColumnRenamed("node", "source"), "source"
    ).select(
        "source",
        col("target").alias("node"),
        ratio("count", "moves_out").alias("weight"),
    )
    ranks = page_rank(products, edges, damping, tolerance)
    return products.join(ranks, "node").selectExpr(
        "node AS product_id", "moves_in", "value AS score"
    )


def related_product_groups(lake_events: DataFrame) -> DataFrame:
    """Link each product to the one most often viewed next, and group products by connected component."""
    sort_key = when(col("target").isNotNull(), struct(-col("count"), "target"))
    edges = materialize(
        product_transitions(lake_events)
        .groupBy(col("source").alias("node"))
        .agg(F.min(sort_key)["target"].alias("target"))
    )
    labels = label_connected_components(
        edges.withColumn("target", coalesce("target", "node"))
    )
    groups = materialize(
        labels.groupBy("label").agg(
            F.min("node").alias("group_id"), count("*").alias("group_size")
        )
    )
    return (
        edges.join(labels, "node")
        .join(groups, "label")
        .selectExpr(
            "node AS product_id", "target AS next_product_id", "group_id", "group_size"
        )
    )


def purchase_reach_probability(
    lake_events: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute the probability that a view of each product leads to a purchase, directly or through further views.

    Self-loops (consecutive views of the same product) do not affect the result and are excluded from the
    equations, so repeated page reloads do not slow convergence.
    """
    views = with_next_event(
        lake_events.filter(is_event_type(VIEW, PURCHASE)), ["product_id", "event_type"]
    ).filter(is_event_type(VIEW))
    transition_counts = materialize(
        views.groupBy(
            col("product_id").alias("node"),
            when(col("next.event_type") == VIEW, col("next.product_id")).alias(
                "source"
            ),
            (col("next.event_type") == PURCHASE).alias("purchased"),
        ).count()
    )
    products = transition_counts.groupBy("node").agg(
        F.sum("count").alias("views"),
        total(when(col("purchased"), col("count"))).alias("direct_purchases"),
        total(when(~col("source").eqNullSafe(col("node")), col("count"))).alias(
            "departures"
        ),
    )
    edges = transition_counts.filter("source != node").join(products, "node")
    reach = propagate_values(
        products.withColumn("base", ratio("direct_purchases", "departures")),
        edges.select("source", "node", ratio("count", "departures").alias("weight")),
        tolerance,
    )
    return products.join(reach, "node").selectExpr(
        "node AS product_id", "views", "direct_purchases", "value AS reach"
    )
