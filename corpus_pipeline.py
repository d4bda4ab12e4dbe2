"""Convert raw documents to training tokens: filter, deduplicate, replace PII, mix sources and tokenize.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the `documents` and `labels` tables.
Every stage except the last preserves its input columns, regardless of their names. All stages accept an empty
DataFrame, and texts are never truncated.
"""

import argparse
import hashlib
import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from cartlake.llm import queries
from cartlake.llm.columns import temp_column_name
from cartlake.llm.jaccard_join import JaccardJoin
from cartlake.llm.mixing import SourceMixture
from cartlake.llm.quality import evaluate_quality
from cartlake.llm.resumable import run_stages
from cartlake.llm.surrogates import replace_personal_data
from cartlake.session import build_session
from cartlake.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by the quality rules and model. Null and empty texts are dropped; nulls in other columns are ignored."""
    return (
        evaluate_quality(_pack_rows(docs), queries.train_quality_model(spark, sf_dir))
        .filter("kept")
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ID. All rows with a null ID are kept."""
    return JaccardJoin().deduplicate(docs)


def replace_personal_details(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and update `n_chars` for modified texts. No rows are dropped."""
    pii_types_col = temp_column_name()
    masked_df = replace_personal_data(
        docs, queries.get_surrogate_key(spark), kinds_column=pii_types_col
    )
    if "n_chars" in docs.columns:
        masked_df = masked_df.withColumn(
            "n_chars",
            when(size(pii_types_col) > 0, length("text")).otherwise(col("n_chars")),
        )
    return masked_df.drop(pii_types_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0 to 3 times, keeping its ID, with source weights cycling 1, 2, 3. Null counts as a source."""
    return (
        SourceMixture(queries.rotating_weights(docs))
        .sample(_pack_rows(docs))
        .select("row.*")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs, with digests of the IDs and the decoded text. A null text yields no tokens."""
    encoded_df = queries.with_token_digests(docs)
    return encoded_df.select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "source", "token_ids"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("jaccard_join", drop_near_duplicates),
    ("pii_surrogates", replace_personal_details),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet on shared storage for the next stage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_into(spark: SparkSession, sf_dir: str, output_dir: str) -> list[dict]:
    """Like `run`, but checkpoint each stage under `output_dir` and skip stages completed by a previous run.

    Returns one dict per stage with the keys `stage`, `path` and `rows`. The corpus must not change between runs;
    resuming with a different corpus directory or surrogate key raises an error.
    """
    key_digest = hashlib.scrypt(
        queries.get_surrogate_key(spark).encode(),
        salt=sf_dir.encode(),
        n=2**14,
        r=8,
        p=1,
        dklen=8,
    )
    stages = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    settings = {"corpus": sf_dir, "surrogate_key_check": key_digest.hex()}
    return run_stages(
        queries.read_table(spark, sf_dir, "documents"), stages, output_dir, settings
    )


def main() -> None:
    """Run or resume the pipeline and print one JSON line per stage. The last line gives the token table's path."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "out", help="folder on shared storage for the tables of all stages"
    )
    args = parser.parse_args()
    for stage_report in run_into(
        build_session("corpus-pipeline"), args.corpus, args.out
    ):
        print(json.dumps(stage_report))


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select the operators' input columns and nest the full row in a `row` struct to avoid column name collisions."""
    return docs.select("doc_id", "text", "source", struct("*").alias("row"))


if __name__ == "__main__":
    main()
