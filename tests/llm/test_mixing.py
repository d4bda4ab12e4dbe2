import random
from collections import Counter, defaultdict

import pytest

from cartlake.llm import queries
from cartlake.llm.mixing import SourceMixture
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted_rows,
    with_conflicting_columns,
    split_words,
)


def create_weights_df(spark, weights):
    return spark.createDataFrame(weights, "source string, weight double")


def water_filling(sizes: dict, weights: dict) -> dict:
    capped_sources = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped_sources
        )
        remaining_weight = sum(
            weights[source] for source in sizes.keys() - capped_sources
        )
        targets = {
            s: (
                3 * sizes[s]
                if s in capped_sources
                else remaining_budget * weights[s] / remaining_weight
            )
            for s in sizes
        }
        sources_over_cap = {
            source for source in sizes if targets[source] > 3 * sizes[source]
        }
        if not sources_over_cap:
            return targets
        capped_sources |= sources_over_cap


def assert_near_rotating_targets(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = water_filling(
        sizes, {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    )
    for source, source_rows in rows_by_source.items():
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(targets[source]))
            for row in source_rows
        )
        sampled_size = sum(row["size"] * row["repeats"] for row in source_rows)
        assert (
            abs(sampled_size - targets[source])
            <= max(row["size"] for row in source_rows) / 2
        )
        repeats = {row["repeats"] for row in source_rows}
        assert max(repeats) <= 3 and max(repeats) - min(repeats) <= 1


@pytest.fixture(scope="module")
def uneven(spark):
    rng = random.Random(1)
    counts = {
        "hot": 1500,
        "B": 300,
        "a": 120,
        "é": 20,
        "￿": 200,
        "😀": 1,
        "": 90,
        None: 400,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    texts = ["w " * rng.randrange(80) for _ in sources]
    return create_documents_df(
        spark, texts + [None, ""], source=sources + ["void", "void"]
    )


def test_allocation_redistributes_excess_from_capped_sources_and_meets_targets(uneven):
    rows = collect_sorted_rows(
        SourceMixture(queries.rotating_weights(uneven)).allot(uneven)
    )
    assert len(rows) == uneven.count()
    assert_near_rotating_targets(rows)


def test_sample_matches_allocation_and_depends_on_seed_not_partitioning(spark, uneven):
    weights_df = create_weights_df(
        spark,
        [
            ("hot", 2.0),
            ("B", 0.5),
            ("B", 0.5),
            (None, 1.0),
            ("a", -1.0),
            ("absent", 9.0),
        ],
    )
    allocations = collect_sorted_rows(SourceMixture(weights_df).allot(uneven))
    assert {row["source"] for row in allocations if row["repeats"]} == {
        "hot",
        "B",
        None,
    }
    docs = with_conflicting_columns(uneven.repartition(7), "epoch", "target")
    sampled_df = SourceMixture(weights_df).sample(docs)
    assert sorted(sampled_df.columns) == sorted(docs.columns)
    expected = Counter(
        (row["doc_id"], epoch + 1)
        for row in allocations
        for epoch in range(row["repeats"])
    )
    assert (
        Counter(map(tuple, sampled_df.select("doc_id", "epoch").collect())) == expected
    )
    assert (
        collect_sorted_rows(SourceMixture(weights_df, seed=1).allot(uneven))
        != allocations
    )


def test_oversized_budget_assigns_max_repeats_to_all_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice"]
    docs = create_documents_df(
        spark,
        texts,
        ids=[*range(len(EDGE_CASE_TEXTS)), None, None],
        source=["s"] * len(texts),
    )
    rows = collect_sorted_rows(
        SourceMixture(create_weights_df(spark, [("s", 1.0)]), share=10).allot(docs)
    )
    assert [(row["size"], row["repeats"]) for row in rows] == [
        (len(split_words(text)), 3) for text in texts
    ]


def test_empty_input_returns_empty_sample(spark):
    empty_df = create_documents_df(spark, [], source=[])
    assert (
        SourceMixture(queries.rotating_weights(empty_df)).sample(empty_df).collect()
        == []
    )


def test_corpus_mix_meets_source_targets(spark, corpus):
    rows = collect_sorted_rows(queries.source_mix(spark, corpus))
    assert_near_rotating_targets(rows)
    assert sum(row["taken"] for row in rows) == pytest.approx(
        sum(row["size"] for row in rows), rel=0.01
    )
