"""Validate the graph reports against exact single-machine solutions."""

from collections import Counter

import numpy as np
import pytest

from cartlake.reports import queries
from tests.support import (
    assert_same_rows,
    parametrize_queries,
    collect_tuples,
    fetch_sql_rows,
)


def get_view_transitions(export: str, *event_types: str) -> list[tuple]:
    """Return each view's product with the product and type of the user's next event within 30 minutes."""
    rows = fetch_sql_rows(
        f"""
        SELECT DISTINCT user_id, epoch_us(event_ts), kafka_partition, kafka_offset, product_id, event_type
        FROM lake_events
        WHERE list_contains({list(event_types)}, event_type)
            AND user_id IS NOT NULL AND product_id IS NOT NULL AND event_ts IS NOT NULL
        ORDER BY ALL
        """,
        export,
    )
    transitions = []
    for row, next_row in zip(rows, [*rows[1:], None]):
        same_session = (
            next_row and next_row[0] == row[0] and next_row[1] - row[1] <= 1800 * 10**6
        )
        if row[5] == "view":
            transitions.append(
                (row[4], *(next_row[4:] if same_session else (None, None)))
            )
    return transitions


def get_products_and_transition_counts(export: str) -> tuple[list[int], Counter]:
    views = get_view_transitions(export, "view")
    transition_counts = Counter(
        (source, target) for source, target, _ in views if target not in (None, source)
    )
    return sorted({product for product, *_ in views}), transition_counts


@parametrize_queries(queries.product_navigation_rank)
def test_ranks_match_stationary_distribution(answer, export):
    products, transition_counts = get_products_and_transition_counts(export)
    size = len(products)
    product_index = {product: i for i, product in enumerate(products)}
    counts = np.zeros((size, size))
    for (source, target), count in transition_counts.items():
        counts[product_index[target], product_index[source]] = count
    weights = np.where(counts.any(axis=0), counts, 1.0)
    expected = np.linalg.solve(
        np.eye(size) - 0.85 * weights / weights.sum(axis=0), np.full(size, 0.15) / size
    )
    actual = sorted(collect_tuples(answer))
    assert [row[:2] for row in actual] == list(zip(products, counts.sum(axis=1)))
    assert [row[2] for row in actual] == pytest.approx(list(expected), rel=1e-4, abs=0)
    assert sum(row[2] for row in actual) == pytest.approx(min(size, 1))


@parametrize_queries(queries.related_product_groups)
def test_groups_match_connected_components(answer, export):
    products, transition_counts = get_products_and_transition_counts(export)
    links = {}
    for source, target in sorted(
        transition_counts, key=lambda edge: (-transition_counts[edge], edge)
    ):
        links.setdefault(source, target)
    groups = {product: {product} for product in products}
    for source, target in links.items():
        merged = groups[source] | groups[target]
        groups |= dict.fromkeys(merged, merged)
    expected = [
        (product, links.get(product), min(group), len(group))
        for product, group in groups.items()
    ]
    assert_same_rows(answer, expected)


@parametrize_queries(queries.purchase_reach_probability)
def test_reach_probability_matches_linear_system_solution(answer, export):
    transitions = get_view_transitions(export, "view", "purchase")
    products = sorted({product for product, *_ in transitions})
    size = len(products)
    product_index = {product: i for i, product in enumerate(products)}
    views = np.zeros(size)
    purchases = np.zeros(size)
    transition_counts = np.zeros((size, size))
    for product, next_product, event_type in transitions:
        views[product_index[product]] += 1
        purchases[product_index[product]] += event_type == "purchase"
        if event_type == "view":
            transition_counts[product_index[product], product_index[next_product]] += 1
    expected = np.linalg.solve(np.diag(views) - transition_counts, purchases).round(14)
    actual = sorted(collect_tuples(answer))
    assert [row[:3] for row in actual] == list(zip(products, views, purchases))
    assert [row[3] for row in actual] == pytest.approx(list(expected), rel=1e-4, abs=0)
