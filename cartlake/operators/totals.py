"""Aggregation helpers for reports: combined metrics, group totals, top-N rows and exact quantiles."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import DecimalType

from cartlake.functions.numbers import magnitude_bucket, money_total, total
from cartlake.operators.running import Running, Span, with_running_aggregates


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def sum_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum every non-key column per key across all DataFrames, using 0 for missing metrics.

    Equivalent to a null-safe full outer join of aggregates, with a single shuffle of pre-aggregated rows.
    """
    combined = union_by_name(*dfs)
    sums = [
        (money_total if isinstance(field.dataType, DecimalType) else total)(
            field.name
        ).alias(field.name)
        for field in combined.schema
        if field.name not in keys
    ]
    return combined.groupBy(*keys).agg(*sums)


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of `df` as a scalar subquery for use in another DataFrame."""
    return df.agg(aggregate).scalar()


def with_group_total(
    df: DataFrame, keys: Sequence[str], column: str, output_column: str
) -> DataFrame:
    """Add the per-group sum of `column`, using a join to avoid buffering a group in one task. Keys must not be null."""
    return df.join(
        df.groupBy(*keys).agg(F.sum(column).alias(output_column)), list(keys)
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with their row number in `place`.

    Spark applies the limit within each task before the shuffle, so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_column: str,
    weight_column: str,
    percentiles: Mapping[str, int],
    *extra_aggs: Column
) -> DataFrame:
    """Compute nearest-rank `percentiles` per key: the value at position ceil(percent * n / 100) in ascending order.

    `weight_column` holds each `histogram` row's observation count. `extra_aggs` are also computed over those rows.
    """
    cumulative = with_running_aggregates(
        histogram,
        keys,
        [value_column],
        magnitude_bucket(value_column),
        _reached=Running(F.sum, col(weight_column)),
        _all=Running(F.sum, col(weight_column), Span.ALL),
    )
    quantiles = [
        F.min(
            when(col("_reached") * 100 >= col("_all") * percent, col(value_column))
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return cumulative.groupBy(*keys).agg(*extra_aggs, *quantiles)
