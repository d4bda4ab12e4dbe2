import hashlib
import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import length

import corpus_pipeline
from cartlake.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted_rows,
    with_conflicting_columns,
)


def collect_stage_results(spark, docs, corpus):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert not results or results[-1].dtypes == docs.dtypes
        results.append(
            materialize(stage(spark, results[-1] if results else docs, corpus))
        )
    return [collect_sorted_rows(result) for result in results]


def get_clean_texts(corpus, count):
    labelled_docs = pq.read_table(f"{corpus}/documents.parquet").join(
        pq.read_table(f"{corpus}/labels.parquet"), "doc_id"
    )
    rows = [
        row
        for row in labelled_docs.sort_by("doc_id").to_pylist()
        if row["quality"] and row["n_chars"] > 1500
    ]
    return [row["text"] for row in rows if not re.search(r"\d", row["text"])][:count]


def test_each_stage_transforms_previous_stage_output(spark, corpus):
    clean_texts = get_clean_texts(corpus, 6)
    # The email address and the low-quality text are synthetic test data.
    pii_text, low_quality_text = clean_texts[
        4
    ] + " kim.roe@mail.example.com", clean_texts[5].replace(" ", "### ")
    texts = [
        *clean_texts[:4],
        pii_text,
        clean_texts[0],
        clean_texts[1] + " more",
        clean_texts[2],
        low_quality_text,
        *EDGE_CASE_TEXTS,
    ]
    ids = [0, 1, 2, None, 4, 5, 6, 2, *range(8, len(texts))]
    sources = ["a", "a", "a", "b", None] + ["a"] * (len(texts) - 5)
    docs = create_documents_df(spark, texts, ids, source=sources).withColumn(
        "n_chars", length("text").cast("long")
    )
    filtered, deduplicated, masked, mixed, encoded = collect_stage_results(
        spark, with_conflicting_columns(docs, "kept", "epoch", "replaced"), corpus
    )

    assert [row["doc_id"] for row in filtered] == [0, 1, 2, 2, 4, 5, 6, None]
    assert [row["doc_id"] for row in deduplicated] == [0, 1, 2, 4, None]
    assert [
        after == before for after, before in zip(masked, deduplicated, strict=True)
    ] == [True, True, True, False, True]
    assert "kim.roe" not in masked[3]["text"] and masked[3]["n_chars"] == len(
        masked[3]["text"]
    )
    assert (
        all(row in masked for row in mixed)
        and 2 <= Counter(row["doc_id"] for row in mixed)[4] <= 3
    )
    assert [row["decoded_sha256"] for row in encoded] == [
        hashlib.sha256(row["text"].encode()).hexdigest() for row in mixed
    ]


def test_all_stages_handle_empty_input(spark, corpus):
    assert collect_stage_results(
        spark, create_documents_df(spark, [], source=[]), corpus
    ) == [[]] * len(corpus_pipeline.STAGES)


def test_run_tokenizes_deduplicated_high_quality_documents(spark, corpus):
    rows = collect_sorted_rows(corpus_pipeline.run(spark, corpus))
    low_quality_ids = {
        row["doc_id"]
        for row in pq.read_table(f"{corpus}/labels.parquet").to_pylist()
        if not row["quality"]
    }
    repeats = Counter(row["doc_id"] for row in rows)
    assert len(repeats) == len({row["decoded_sha256"] for row in rows}) > 400
    assert max(repeats.values()) <= 3 and not low_quality_ids & repeats.keys()
    assert all(row["n_tokens"] == len(row["token_ids"]) > 0 for row in rows)
