"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The tables are `documents` (doc_id, text, source), `labels` (doc_id, quality) and `pages` (page_id, url, html). Where
an operator returns texts or token lists, its query returns their digests, which are cheap to store and compare.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    row_number,
    sha2,
    size,
    spark_partition_id,
    transform,
)

from cartlake.llm import bpe, quality, warc
from cartlake.llm.boosting import Forest
from cartlake.llm.columns import WORD_PATTERN, find_all
from cartlake.llm.edit_search import group_by_edit_distance
from cartlake.llm.jaccard_join import JaccardJoin
from cartlake.llm.mixing import SourceMixture
from cartlake.llm.secret_scan import RULES, scan_secrets
from cartlake.llm.substring_dedup import remove_repeated_passages
from cartlake.llm.surrogates import replace_personal_data
from cartlake.llm.token_counts import count_tokens
from cartlake.llm.vocabulary import read_ranks, resolve_tokenizer_path
from cartlake.sources.scratch import materialize, unique_scratch_path

log = logging.getLogger(__name__)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SURROGATE_KEY_SETTING = "spark.cartlake.surrogates.secret"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_production_ranks() -> dict[bytes, int]:
    """Load the vocabulary used for token counting and encoding."""
    return read_ranks(resolve_tokenizer_path(RANK_FILE))


def train_quality_model(spark: SparkSession, data_dir: str) -> Forest:
    """Train the quality model on the corpus's labelled documents."""
    return quality.fit_quality_model(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret for PII surrogates. If unset, warn and use a non-secret default for trial runs."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can test guesses against the surrogates",
            SURROGATE_KEY_SETTING,
        )
    return key or "public trial key"


def rotating_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3 round-robin to the sources, sorted by code point with nulls last.

    Sources are numbered within range partitions, so only one count per partition passes through a single task.
    """
    sort_order = col("source").asc_nulls_last()
    sources_df = (
        docs.select(col("source").cast("string"))
        .distinct()
        .repartitionByRange(sort_order)
    )
    sources_df = materialize(sources_df.withColumn("part", spark_partition_id()))
    partition_offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    offsets_df = (
        sources_df.groupBy("part")
        .count()
        .select("part", partition_offset.alias("before"))
    )
    source_idx = (
        col("before")
        + row_number().over(Window.partitionBy("part").orderBy(sort_order))
        - 1
    )
    return sources_df.join(offsets_df, "part").select(
        "source", (source_idx % 3 + 1).alias("weight")
    )


def with_token_digests(docs: DataFrame) -> DataFrame:
    """Encode and decode `docs`, adding `n_tokens` and SHA-256 digests of the token ids and decoded bytes."""
    digests = {
        "n_tokens": size("token_ids").cast("long"),
        "ids_sha256": sha2(
            array_join(col("token_ids").cast("array<string>"), ","), 256
        ),
        "decoded_sha256": sha2("decoded", 256),
    }
    return bpe.round_trip(docs, load_production_ranks()).withColumns(digests)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives to shared scratch space and read back their page index."""
    archive_path = unique_scratch_path(spark, "archives")
    warc.write_pages(read_table(spark, data_dir, "pages"), archive_path)
    return warc.read_page_index(spark, archive_path)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return each document's removals and a digest of the rest."""
    deduped_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalized_text = array_join(
        find_all(coalesce("kept_text", lit("")), WORD_PATTERN), " "
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
        "removed",
    )


def edit_distance_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first in its connected component, linking pairs within 10% or 16 character edits."""
    return group_by_edit_distance(read_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded bytes."""
    encoded_df = with_token_digests(read_table(spark, data_dir, "documents"))
    return encoded_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's five-word shingles, connected component and edges at a Jaccard threshold of 0.8."""
    return JaccardJoin().components(read_table(spark, data_dir, "documents"))


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and token counts under greedy longest-match tokenization."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), load_production_ranks()
    )
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per fixed rule, a digest of those spans, and all spans as `kind:start:end`."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    kinds = [rule.kind for rule in RULES]
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mixture, capped at three epochs."""
    docs = read_table(spark, data_dir, "documents")
    allocation_df = (
        SourceMixture(rotating_weights(docs))
        .allot(docs)
        .withColumn("taken", col("size") * col("repeats"))
    )
    return allocation_df.select(
        "doc_id", "size", "source_size", "target", "taken", "repeats", "source"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, whether it fails a heuristic rule, and whether it passes the filter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.evaluate_quality(docs, train_quality_model(spark, data_dir)).drop(
        "text"
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the number of replacements."""
    pseudonymized_df = replace_personal_data(
        read_table(spark, data_dir, "documents"), get_surrogate_key(spark)
    )
    return pseudonymized_df.select(
        "doc_id", "text", size("replaced").cast("long").alias("n_replaced")
    )
