import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import lit, xxhash64

from cartlake.llm import queries
from cartlake.llm.boosting import Forest, fit_forest
from cartlake.llm.quality import fit_quality_model, evaluate_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
    generate_words,
    collect_sorted_rows,
    with_conflicting_columns,
    split_words,
)


def compute_expected_stats(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    }


def test_edge_case_statistics_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        "".join(
            rng.choices(
                ["a", "é", "#", "<|", " ", " ", "\n", "\r\n"], k=rng.randrange(200)
            )
        )
        for _ in range(200)
    ]
    repeated_words = generate_words(rng, 25)
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(
            " ".join(generate_words(rng, n) + repeated_words * n_copies)
            for n in (49, 50)
            for n_copies in (0, 2)
        ),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, ids=[None, 1, 1, *range(3, len(texts))]),
        "kept",
        "N_WORDS",
    )
    rows = collect_sorted_rows(evaluate_quality(docs, Forest.constant(np.inf)))
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            row.items() >= compute_expected_stats(row["text"]).items()
            and row["kept"] != row["base_failed"]
        )


def test_forest_learns_feature_interaction_and_respects_monotonic_constraints():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    labels = (
        np.sin(9 * features[:, 0])
        + 3 * features[:, 0]
        - 4 * features[:, 1] * features[:, 2]
        > 0.5
    )
    unconstrained_model = fit_forest(features[:2000], labels[:2000], [0, 0, 0])
    assert (
        np.mean(
            (unconstrained_model.probability(features[2000:]) > 0.5) == labels[2000:]
        )
        > 0.93
    )

    def compute_slopes(forest, feature_index):
        sweep = np.repeat(features[:100], 50, axis=0)
        sweep[:, feature_index] = np.tile(np.linspace(0, 1, 50), 100)
        return np.diff(forest.probability(sweep).reshape(100, 50))

    constrained_model = fit_forest(features, labels, [1, -1, 0])
    assert compute_slopes(unconstrained_model, 0).min() < -0.05
    assert (
        compute_slopes(constrained_model, 0).min() > -1e-12
        and compute_slopes(constrained_model, 0).max() > 0.05
    )
    assert (
        compute_slopes(constrained_model, 1).max() < 1e-12
        and compute_slopes(constrained_model, 1).min() < -0.05
    )


def test_falls_back_to_fixed_rules_when_a_label_class_is_missing(spark, caplog):
    docs = create_documents_df(
        spark, [" ".join(generate_words(random.Random(1), 60)), "short", None]
    )
    labels = spark.createDataFrame(
        [(0, 0), (0, 1), (1, None), (None, 1), (2, 0), (9, 1)],
        "doc_id long, quality int",
    )
    assert [
        row["kept"]
        for row in collect_sorted_rows(
            evaluate_quality(docs, fit_quality_model(docs, labels))
        )
    ] == [True, False, False]
    assert "only the fixed rules" in caplog.text
    empty_df = create_documents_df(spark, [])
    assert (
        evaluate_quality(
            empty_df, fit_quality_model(empty_df, labels.limit(0))
        ).collect()
        == []
    )


def test_predictions_match_labels_on_held_out_documents(spark, corpus):
    docs, labels = (
        queries.read_table(spark, corpus, name) for name in ("documents", "labels")
    )
    is_train = xxhash64("doc_id", lit("fold")) > 0
    predictions_df = evaluate_quality(
        docs, fit_quality_model(docs, labels.filter(is_train), sample_rows=150)
    )
    assert (
        get_physical_plan(predictions_df.filter("kept")).count("ArrowEvalPython") == 1
    )
    rows = (
        predictions_df.join(labels.filter(~is_train), "doc_id")
        .filter("n_words >= 50")
        .select("kept", "quality")
        .collect()
    )
    assert np.mean([row.kept for row in rows if row.quality]) > 0.98
    assert np.mean([row.kept for row in rows if not row.quality]) < 0.1


def test_corpus_statistics_match_brute_force(spark, corpus):
    texts = (
        pq.read_table(f"{corpus}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    for row, text in zip(
        collect_sorted_rows(queries.quality_verdicts(spark, corpus)), texts, strict=True
    ):
        assert row.items() >= compute_expected_stats(text).items() and not (
            row["kept"] and row["base_failed"]
        )
