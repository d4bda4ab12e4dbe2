import random
from collections import Counter
from itertools import combinations, pairwise

import pyarrow.parquet as pq
import pytest

from cartlake.llm import queries
from cartlake.llm.components import connected_components
from cartlake.llm.jaccard_join import JaccardJoin
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    collect_sorted_rows,
    find_connected_components,
    with_conflicting_columns,
    split_words,
)


def shingles(text, width):
    words = split_words((text or "").encode().lower().decode())
    return {
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_jaccard_join(texts: dict, width=5, percent=80) -> list[dict]:
    shingle_sets = {
        doc_id: shingles(text, width) for doc_id, text in sorted(texts.items())
    }

    def are_similar(a, b):
        overlap = len(a & b)
        return overlap and 100 * overlap >= percent * (len(a) + len(b) - overlap)

    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if are_similar(shingle_sets[a], shingle_sets[b])
    ]
    component_ids = find_connected_components(shingle_sets, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(doc_shingles),
            "component_id": component_ids[doc_id],
            "n_links": degrees[doc_id],
        }
        for doc_id, doc_shingles in shingle_sets.items()
    ]


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(
            ["one", "two", *generate_words(rng, 2)]
        )
    return words


@pytest.mark.parametrize(
    ("width", "percent", "orders", "parts"),
    [(1, 80, 3, 4), (2, 50, 5, 1), (1, 100, 1, 2)],
)
def test_dense_small_sets_match_brute_force(spark, width, percent, orders, parts):
    rng = random.Random(percent)
    vocabulary = "abcdefghijkl" if width == 1 else "abcdE"
    texts = {
        doc_id: " ".join(rng.choices(vocabulary, k=rng.randrange(16)))
        for doc_id in rng.sample(range(-999, 999), 250)
    }
    join = JaccardJoin(width, percent, orders, block_classes=40)
    components_df = join.components(
        create_documents_df(spark, list(texts.values()), list(texts), parts)
    )
    assert collect_sorted_rows(components_df) == brute_force_jaccard_join(
        texts, width, percent
    )


def test_clusters_chains_templates_and_edge_cases_match_brute_force(spark):
    rng = random.Random(5)
    original = generate_words(rng, 150)
    chain_words = generate_words(rng, 400)
    template = generate_words(rng, 40)
    texts = [apply_random_edits(rng, original, rng.randrange(5)) for _ in range(120)]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 8)]
    # Filled-in templates match the blank template but not each other; the reversed ones match nothing.
    texts += [
        template,
        *(template + generate_words(rng, 6) for _ in range(5)),
        *(template[::-1] + generate_words(rng, 6) for _ in range(5)),
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b É",
        "a\nB É",
        "a b é",
        "a b c d e f g h",
        "a b c d e f g h i",
    ]
    rng.shuffle(texts)
    docs = with_conflicting_columns(
        create_documents_df(spark, texts), "component_id", "tokens", "look"
    )
    assert collect_sorted_rows(
        JaccardJoin(block_classes=16).components(docs)
    ) == brute_force_jaccard_join(dict(enumerate(texts)))


def test_deduplicate_handles_duplicate_and_null_ids(spark):
    texts = [
        "same words",
        "same words",
        "same words",
        "same words",
        "a",
        "b",
        "b",
        None,
        None,
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, ids=[3, 3, 4, None, 5, 5, 6, 7, 7])
    )
    deduplicated_df = JaccardJoin().deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert [
        (row["doc_id"], row["text"]) for row in collect_sorted_rows(deduplicated_df)
    ] == [
        (3, "same words"),
        (5, "b"),
        (7, None),
        (None, "same words"),
    ]


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin().components(create_documents_df(spark, [])).collect() == []


def test_connected_components_handles_chains_and_stars_spanning_tasks(spark):
    shuffled_nodes = random.Random(1).sample(range(1000, 1200), 200)
    edges = [
        *pairwise(range(200)),
        *pairwise(shuffled_nodes),
        *((999, leaf) for leaf in range(500, 700)),
        (-5, -4),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=100
    )
    assert dict(components_df.collect()) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_corpus_components_match_brute_force(spark, corpus):
    docs = pq.read_table(f"{corpus}/documents.parquet").to_pydict()
    assert collect_sorted_rows(
        queries.near_duplicate_components(spark, corpus)
    ) == brute_force_jaccard_join(dict(zip(docs["doc_id"], docs["text"])))
