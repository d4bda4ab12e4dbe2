"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "a\x00b",
    "é ß 字 😀́\x85",
    "y" * 70_000,
    "ha " * 30_000,
]


def create_documents_df(
    spark: SparkSession, texts, ids=None, parts: int = 3, **columns
) -> DataFrame:
    """Create a DataFrame of `texts` with `parts` partitions. IDs are sequential from 0 unless `ids` is given."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    extra_columns = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string()), **extra_columns})
    ).repartition(parts)


def with_conflicting_columns(docs: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns to `docs` whose names collide with common intermediate columns and with `output_columns`."""
    intermediate_columns = "id hash bucket count size value kind row plan draw weight group digest payload col pos a.b".split()
    return docs.withColumns(
        {name: lit("extra") for name in [*intermediate_columns, *output_columns]}
    )


def collect_sorted_rows(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect all rows as dicts, sorted by `key` with nulls last."""
    return df.toArrow().sort_by(key).to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(3, 11)))
        for _ in range(n_words)
    ]


def find_connected_components(nodes, edges) -> dict:
    """Find the connected components of a small graph by propagating labels until convergence."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
