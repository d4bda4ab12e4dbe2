"""Scratch space on shared storage, so intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cartlake.session import JOB_SETTINGS, is_local, preferring


def shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartlake-"))
    return sc.getCheckpointDir()


def unique_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{shared_root(spark)}/cartlake-{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared scratch storage as Parquet and read them back.

    This truncates the lineage and gives the planner accurate sizes, so it only broadcasts small tables.
    """
    spark = rows.sparkSession
    path = unique_scratch_path(spark, "step")
    with preferring(spark, JOB_SETTINGS):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute aggregate `metrics` in the same pass. Metrics may be None for empty input."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, dict.fromkeys(metrics) | observation.get


def is_file_backed(rows: DataFrame) -> bool:
    """Return whether `rows` is read directly from files and so exposes Spark's hidden `_metadata` column."""
    try:
        rows.metadataColumn("_metadata")
    except AnalysisException:
        return False
    return True


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], **columns: str
) -> DataFrame:
    """Create a DataFrame with the given SQL types from job metadata (one row per day, partition or category)."""
    string_arrays = {
        name: pa.array(
            [None if row[index] is None else str(row[index]) for row in rows],
            pa.string(),
        )
        for index, name in enumerate(columns)
    }
    casts = (
        f"CAST({name} AS {sql_type}) AS {name}" for name, sql_type in columns.items()
    )
    return spark.createDataFrame(pa.table(string_arrays)).selectExpr(*casts)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that Catalyst recognizes as empty and prunes from joins and unions."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )
