"""Test that skew-aware operators match a naive implementation regardless of how hot keys are split."""

import random
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from cartlake.operators import cooccurrence, graph, skew
from cartlake.operators.cooccurrence import get_top_cooccurring_items
from cartlake.operators.idsets import build_id_bitmaps
from cartlake.operators.itemsets import find_frequent_itemsets
from cartlake.operators.running import Running, Span, with_running_aggregates
from cartlake.operators.skew import find_hot_keys
from cartlake.sources.scratch import create_small_df
from tests.support import assert_same_rows, collect_dicts, collect_tuples

SPAN_PREDICATES = {
    Span.UP_TO: lambda other, current: other <= current,
    Span.BEFORE: lambda other, current: other < current,
    Span.BELOW: lambda other, current: other < current,
    Span.FROM: lambda other, current: other >= current,
    Span.AFTER: lambda other, current: other > current,
    Span.ALL: lambda other, current: True,
}


@pytest.mark.parametrize(
    "hot_rows", [None, 20, 10**9], ids=["all cut", "some cut", "none cut"]
)
@pytest.mark.parametrize("ties", [False, True])
def test_running_aggregates_match_full_scan_per_key(spark, hot_rows, ties):
    rng = random.Random(2)
    times = (
        [rng.randrange(-30, 30) for _ in range(150)]
        if ties
        else rng.sample(range(-200, 200), 150)
    )
    data = [
        (
            rng.choice([None, 0, 0, rng.randrange(9)]),
            time,
            rng.choice([None, *range(-3, 4)]),
        )
        for time in times
    ]
    df = create_small_df(spark, data, key="bigint", time="bigint", amount="bigint")
    frames = [
        frame for frame in Span if not (ties and frame in (Span.BEFORE, Span.AFTER))
    ]
    cases = {
        f"{agg.__name__}_{frame.name}": (agg, frame)
        for agg in (sum, max)
        for frame in frames
    }
    aggregates = {
        name: Running(getattr(F, agg.__name__), col("amount"), frame)
        for name, (agg, frame) in cases.items()
    }
    hot_keys = hot_rows and find_hot_keys(df, ["key"], hot_rows)
    actual = collect_dicts(
        with_running_aggregates(
            df, ["key"], ["time"], shiftright("time", 3), hot_keys, **aggregates
        )
    )
    assert len(actual) == len(data)
    for row in actual:
        key_rows = [
            (time, amount)
            for key, time, amount in data
            if key == row["key"] and amount is not None
        ]
        for name, (agg, frame) in cases.items():
            amounts = [
                amount
                for time, amount in key_rows
                if SPAN_PREDICATES[frame](time, row["time"])
            ]
            assert row[name] == (agg(amounts) if amounts else None), name


def test_find_hot_keys_detects_only_skewed_key(spark):
    df = spark.range(300_000).selectExpr("if(id % 3 = 0, -7, id % 5000) AS key")
    hot_keys = find_hot_keys(df, ["key"])
    assert collect_tuples(df.filter(hot_keys.matches()).distinct()) == [(-7,)]


@pytest.mark.parametrize(
    ("giant_size", "min_shared"), [(10**6, 2), (12, 1), (12, 2), (1, 2), (1, 3)]
)
def test_top_cooccurring_items_are_independent_of_large_basket_threshold(
    spark, giant_size, min_shared
):
    rng = random.Random(4)
    baskets = [set(rng.sample(range(25), rng.randint(1, 4))) for _ in range(150)]
    baskets += [set(rng.sample(range(60), size)) for size in (60, 50, 40, 30, 20)]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for item in range(60):
        candidates = sorted(
            (-count, b)
            for (a, b), count in pair_counts.items()
            if a == item and count >= min_shared
        )
        expected += [
            (item, rank, partner, -count)
            for rank, (count, partner) in enumerate(candidates[:3], 1)
        ]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result_df = get_top_cooccurring_items(
        create_small_df(spark, basket_items, basket="bigint", item="bigint"),
        3,
        min_shared,
        giant_size,
    )
    assert_same_rows(result_df.select("item", "place", "partner", "shared"), expected)


@pytest.mark.parametrize("catalogue", [3, 8])
def test_skips_large_basket_comparison_when_top_items_cannot_change(
    spark, monkeypatch, catalogue
):
    original_compare = cooccurrence._best_in_giants
    compared_items = []

    def compare_spy(items, open_items, limit):
        compared_items.extend(row.item for row in open_items.collect())
        return original_compare(items, open_items, limit)

    monkeypatch.setattr(cooccurrence, "_best_in_giants", compare_spy)
    baskets = [*combinations(range(3), 2), range(catalogue), range(catalogue)]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result_df = get_top_cooccurring_items(
        create_small_df(spark, basket_items, basket="bigint", item="bigint"),
        2,
        2,
        giant_size=2,
    )
    large_basket_only_pairs = [
        (item, partner, 2) for item in range(3, catalogue) for partner in (0, 1)
    ]
    expected = [
        (*pair, 3) for pair in permutations(range(3), 2)
    ] + large_basket_only_pairs
    assert_same_rows(result_df.select("item", "partner", "shared"), expected)
    assert sorted(compared_items) == list(range(3, catalogue))


@pytest.mark.parametrize("wide_key_rows", [skew.WIDE_KEY_ROWS, 8])
def test_frequent_itemsets_match_brute_force_counts(spark, monkeypatch, wide_key_rows):
    monkeypatch.setattr(skew, "WIDE_KEY_ROWS", wide_key_rows)
    rng = random.Random(6)
    baskets = [sorted(rng.sample(range(-2, 7), rng.randint(1, 6))) for _ in range(150)]
    counts = Counter(
        items
        for basket in baskets
        for size in range(1, 7)
        for items in combinations(basket, size)
    )
    basket_items = [
        (i * 5 - 300, item) for i, basket in enumerate(baskets) for item in basket
    ]
    bitmaps_df = build_id_bitmaps(
        create_small_df(spark, basket_items, basket="bigint", item="bigint"),
        ["item"],
        "basket",
    )
    actual = [
        (tuple(items), count)
        for items, count in collect_tuples(find_frequent_itemsets(bitmaps_df, 6))
    ]
    assert_same_rows(
        actual, [(items, count) for items, count in counts.items() if count >= 6]
    )


def test_connected_components_handle_long_chains_and_cycles(spark):
    chain = [(node, node + 1) for node in range(100)] + [(100, 100)]
    cycle = [(node, 200 + (node - 199) % 37) for node in range(200, 237)] + [(150, 230)]
    edges_df = create_small_df(
        spark, [*chain, *cycle, (300, 301), (301, 300)], node="bigint", target="bigint"
    )
    expected = (
        {node: 100 for node, _ in chain}
        | {node: 200 for node, _ in cycle}
        | {300: 300, 301: 300}
    )
    assert dict(collect_tuples(graph.label_connected_components(edges_df))) == expected


def test_salting_hub_node_does_not_change_solution(spark, monkeypatch):
    monkeypatch.setattr(graph, "HUB_EDGES", 10)
    weights = np.zeros((30, 30))
    weights[1:, 0], weights[0, 1:] = 0.3, 0.01
    edges = [
        (source, node, weights[node, source])
        for node, source in zip(*np.nonzero(weights))
    ]
    result_df = graph.propagate_values(
        spark.range(30).selectExpr("id AS node", "CAST(id AS double) AS base"),
        create_small_df(spark, edges, source="bigint", node="bigint", weight="double"),
        tolerance=1e-6,
    )
    expected = np.linalg.solve(np.eye(30) - weights, np.arange(30))
    assert dict(collect_tuples(result_df)) == pytest.approx(
        dict(enumerate(expected)), rel=1e-6
    )


@pytest.mark.parametrize("buyers", [64, 200])
def test_top_cooccurring_items_match_matrix_product_with_many_large_baskets(
    spark, buyers, monkeypatch
):
    monkeypatch.setattr("cartlake.operators.cooccurrence._BLOCK_ITEMS", 50)
    incidence_matrix = np.random.default_rng(buyers).random((buyers, 160)) < 0.25
    pair_counts = incidence_matrix.T.astype(int) @ incidence_matrix
    np.fill_diagonal(pair_counts, 0)
    top_items = np.argsort(-pair_counts, axis=1, kind="stable")[:, :5]
    expected = [
        (item, i + 1, partner, pair_counts[item, partner])
        for (item, i), partner in np.ndenumerate(top_items)
    ]
    result_df = get_top_cooccurring_items(
        create_small_df(
            spark,
            np.argwhere(incidence_matrix).tolist(),
            basket="bigint",
            item="bigint",
        ),
        5,
        2,
        10,
    )
    assert_same_rows(result_df.select("item", "place", "partner", "shared"), expected)


def test_slowly_decaying_cycles_converge_in_few_iterations(spark, monkeypatch):
    original_stepper, step_calls = graph._stepper, []

    def counting_stepper(*args):
        step = original_stepper(*args)
        return lambda values: step_calls.append(1) or step(values)

    monkeypatch.setattr(graph, "_stepper", counting_stepper)
    cycles = {(0, 1): 1e-4, (2, 3, 4, 5, 6, 7): 0.5e-4, (8, 9): 0.0}
    nodes = [
        (node, base * (node == cycle[0]))
        for cycle, base in cycles.items()
        for node in cycle
    ]
    edges = [
        (cycle[i - 1], node, 1.0 if i else 0.9999)
        for cycle in cycles
        for i, node in enumerate(cycle)
    ]
    result_df = graph.propagate_values(
        create_small_df(spark, nodes, node="bigint", base="double"),
        create_small_df(spark, edges, source="bigint", node="bigint", weight="double"),
        1e-4,
    )
    assert [value for _, value in sorted(collect_tuples(result_df))] == pytest.approx(
        [1] * 2 + [0.5] * 6 + [0] * 2, 1e-4, 0
    )
    assert len(step_calls) <= 80
