"""Warehouse load audit reports: load times, duplicate inserts and missing days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, greatest, lit, min_by, when

from cartlake.functions.events import (
    FUNNEL_STEPS,
    funnel_counts,
    is_event_type,
    all_not_null,
    purchase_revenue,
)
from cartlake.functions.numbers import money_total, percent
from cartlake.operators.totals import sum_by_key
from cartlake.schema import PURCHASE


def insert_history(events: DataFrame) -> DataFrame:
    """Summarize inserts per warehouse day, counting rows whose event ID was already loaded by an earlier insert.

    A load overwrites its day, so reinserted rows indicate a retry that appended instead.
    """
    insert_stats = events.groupBy("event_date").agg(
        count_distinct("loaded_at").alias("inserts"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    first_insert_rows = min_by("count", "loaded_at")
    row_counts = (
        events.groupBy("event_date", "event_id", "loaded_at")
        .count()
        .groupBy("event_date", "event_id")
        .agg(
            F.sum("count").alias("stored_rows"),
            (F.sum("count") - first_insert_rows).alias("reinserted_rows"),
        )
    )
    return insert_stats.join(
        sum_by_key(["event_date"], row_counts.drop("event_id")), "event_date"
    )


def repeated_event_impact(events: DataFrame) -> DataFrame:
    """Measure how much duplicate event IDs inflate funnel counts and revenue per warehouse day.

    Loads and aggregate states count every row. The deduplicated baseline counts each ID once per event type and
    keeps its highest-priced purchase.
    """
    max_purchase_price = F.max(when(is_event_type(PURCHASE), col("price"))).alias(
        "dearest"
    )
    return (
        events.groupBy("event_date", "event_id")
        .agg(*funnel_counts(), purchase_revenue().alias("revenue"), max_purchase_price)
        .groupBy("event_date")
        .agg(
            *(
                F.sum(greatest(col(step) - 1, lit(0))).alias(f"surplus_{step}")
                for step in FUNNEL_STEPS
            ),
            money_total("revenue").alias("revenue"),
            money_total(col("revenue") - col("dearest")).alias("surplus_revenue"),
        )
        .withColumn("surplus_revenue_pct", percent("surplus_revenue", "revenue"))
    )


def run_coverage(
    runs: DataFrame, lake_events: DataFrame, warehouse_events: DataFrame
) -> DataFrame:
    """Reconcile the daily `runs` for each `target_day` with that day's lake and warehouse row counts.

    `status` explains why a day is missing from the warehouse: `no_data`, `never_run` (needs a backfill) or
    `run_left_nothing` (needs on-call investigation).
    """
    daily_counts = sum_by_key(
        ["event_date"],
        runs.selectExpr("target_day AS event_date", "1 AS runs"),
        lake_events.filter(all_not_null("event_date")).selectExpr(
            "event_date", "1 AS lake_rows"
        ),
        warehouse_events.selectExpr("event_date", "1 AS warehouse_rows"),
    )
    status = (
        when(col("warehouse_rows") > 0, "loaded")
        .when(col("lake_rows") == 0, "no_data")
        .when(col("runs") == 0, "never_run")
        .otherwise("run_left_nothing")
    )
    return daily_counts.withColumn("status", status)
