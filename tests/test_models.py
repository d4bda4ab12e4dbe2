"""The models score the expected rows, avoid data leakage, and match or beat simple baselines on held-out days."""

import math
import random
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cartlake.common_sql import FUNNEL_COUNTS, distinct_actions_sql
from cartlake.models import forecast, propensity, queries, recommend
from cartlake.models.queries import CUTOFF_DATE
from cartlake.schema import CATEGORIES
from cartlake.sources.tables import ExportTables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    parametrize_queries,
    make_event,
    create_df,
    parametrize_exports,
    collect_tuples,
    fetch_sql_rows,
)

CART_LABELS_SQL = f"""
SELECT
    user_id, product_id, event_ts AS cart_ts,
    EXISTS (
        FROM {distinct_actions_sql("purchase")} AS purchase
        WHERE purchase.user_id = cart.user_id AND purchase.product_id = cart.product_id
            AND purchase.us BETWEEN cart.us AND cart.us + 86400000000
    ) AS bought
FROM {distinct_actions_sql("add_to_cart")} AS cart
WHERE event_ts >= TIMESTAMPTZ '{CUTOFF_DATE}'
"""

KNOWN_USERS_SQL = f"""
SELECT
    user_id, max(event_date) FILTER (event_date < DATE '{CUTOFF_DATE}') AS last_active,
    bool_or(event_date BETWEEN DATE '{CUTOFF_DATE}' AND DATE '{CUTOFF_DATE}' + 6) AS returned
FROM lake_events
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING last_active IS NOT NULL
"""

INTERACTIONS_SQL = """
SELECT user_id, product_id, coalesce(bool_or(event_type = 'purchase'), false)
FROM lake_events
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_date {} DATE '{}'
GROUP BY ALL
"""

# History filters: the cart model filters by timestamp, leaving two days of carts to score; the others filter by date.
BEFORE_CUTOFF_TS_FILTER = "event_ts < TIMESTAMP '2026-10-03 00:00:00Z'"
BEFORE_CUTOFF_DATE_FILTER = f"event_date < DATE '{CUTOFF_DATE}'"


def area_under_curve(scores, labels) -> float:
    labels = np.array(labels)
    positive_ranks = pd.Series(scores).rank()[labels]
    num_positives = labels.sum()
    return (positive_ranks.sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )


@parametrize_queries(queries.cart_conversion_model, queries.user_return_model)
def test_propensity_models_return_label_and_probability_for_every_entity(
    query, answer, export
):
    expected_sql = (
        CART_LABELS_SQL if query is queries.cart_conversion_model else KNOWN_USERS_SQL
    )
    assert_matches_sql(answer.drop_columns("score"), expected_sql, export)
    assert all(0 <= score <= 1 for score in answer["score"].to_pylist())


@parametrize_exports("shop", "large")
@parametrize_queries(queries.cart_conversion_model)
def test_cart_scores_match_conversion_rate_baseline_auc_and_are_calibrated(
    answer, export
):
    def build_prior_count_sql(event_type):
        return f"(SELECT count(*) FROM {distinct_actions_sql(event_type)} WHERE user_id = cart.user_id AND event_ts < cart_ts)"

    baseline_sql = f"({build_prior_count_sql('purchase')} + 1) / ({build_prior_count_sql('add_to_cart')} + 2)"
    scores, labels, baseline_scores = zip(
        *fetch_sql_rows(
            f"SELECT score, bought, {baseline_sql} FROM cart", export, cart=answer
        )
    )
    assert (
        area_under_curve(scores, labels)
        >= area_under_curve(baseline_scores, labels) - 0.02
    )
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.1)


@parametrize_exports("shop", "large")
@parametrize_queries(queries.user_return_model)
def test_return_scores_match_recency_baseline_auc_and_are_calibrated(answer):
    _, last_active, labels, scores = zip(*collect_tuples(answer))
    assert (
        area_under_curve(scores, labels) >= area_under_curve(last_active, labels) - 0.02
    )
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.15)


def get_purchases_and_popular_products(export: str) -> tuple[dict[int, set], list[int]]:
    """Return each user's purchased products and all products by descending popularity, using pre-cutoff events."""
    purchases_by_user = defaultdict(set)
    user_counts = defaultdict(int)
    for user, product, is_purchased in fetch_sql_rows(
        INTERACTIONS_SQL.format("<", CUTOFF_DATE), export
    ):
        purchases_by_user[user] |= {product} if is_purchased else set()
        user_counts[product] += 1
    return purchases_by_user, sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )


@parametrize_queries(queries.product_recommendations)
def test_recommends_ten_known_unpurchased_products_per_user(answer, export):
    purchases_by_user, products = get_purchases_and_popular_products(export)
    recommendations = defaultdict(list)
    for user, *entry in sorted(collect_tuples(answer)):
        recommendations[user].append(entry)
    assert recommendations.keys() <= purchases_by_user.keys()
    for user, purchased in purchases_by_user.items():
        ranks, recommended, scores = (
            [entry[i] for entry in recommendations[user]] for i in range(3)
        )
        assert ranks == list(range(1, min(10, len(products) - len(purchased)) + 1))
        assert (
            len(set(recommended)) == len(recommended)
            and set(recommended) <= set(products) - purchased
        )
        assert all(map(math.isfinite, scores)) and scores == sorted(
            scores, reverse=True
        )


@parametrize_exports("large")
@parametrize_queries(queries.product_recommendations)
def test_recommendations_beat_popularity_baseline(answer, export):
    purchases_by_user, products = get_purchases_and_popular_products(export)
    holdout_pairs = {
        (user, product)
        for user, product, _ in fetch_sql_rows(
            INTERACTIONS_SQL.format(">=", CUTOFF_DATE), export
        )
    }
    baseline_pairs = {
        (user, p)
        for user, purchased in purchases_by_user.items()
        for p in islice((p for p in products if p not in purchased), 10)
    }
    assert len(
        {(user, product) for user, _, product, _ in collect_tuples(answer)}
        & holdout_pairs
    ) > len(baseline_pairs & holdout_pairs)


@parametrize_queries(queries.user_segments)
def test_user_features_match_sql_and_identical_features_share_segment(answer, export):
    expected_sql = f"""
        SELECT user_id, {FUNNEL_COUNTS}, count(DISTINCT event_date) AS active_days
        FROM lake_events WHERE user_id IS NOT NULL GROUP BY user_id
    """
    assert_matches_sql(answer.drop_columns("segment"), expected_sql, export)
    users = collect_tuples(answer)
    assert {row[5] for row in users} <= set(range(5))
    assert len({row[1:] for row in users}) == len({row[1:5] for row in users})


@parametrize_exports("shop", "large")
@parametrize_queries(queries.user_segments)
def test_segments_converge_with_lower_inertia_than_view_count_quintiles(answer):
    users = np.array(sorted(collect_tuples(answer), key=lambda row: (row[1], row[0])))
    log_features = np.log1p(users[:, 1:5])
    segments = users[:, 5]
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )

    def compute_squared_distances(labels):
        return np.stack(
            [
                (
                    (scaled_features - scaled_features[labels == label].mean(axis=0))
                    ** 2
                ).sum(axis=1)
                for label in range(5)
            ]
        )

    def compute_inertia(labels):
        return np.choose(labels, compute_squared_distances(labels)).sum()

    assert set(segments) == set(range(5))
    assert (
        compute_squared_distances(segments).argmin(axis=0) == segments
    ).mean() >= 0.95
    assert compute_inertia(segments) < compute_inertia(
        np.arange(len(users)) * 5 // len(users)
    )


@parametrize_queries(queries.category_demand_forecast)
def test_forecast_covers_every_category_and_day(answer, export):
    sales_sql_prefix = "SELECT count(*) FROM lake_events WHERE event_type = 'purchase' AND category = name AND event_date"
    expected_sql = f"""
        SELECT
            name AS category, DATE '{CUTOFF_DATE}' + ahead::INT AS day, ({sales_sql_prefix} = DATE '{CUTOFF_DATE}' + ahead::INT),
            ({sales_sql_prefix} BETWEEN DATE '{CUTOFF_DATE}' - 24 AND DATE '{CUTOFF_DATE}' - 1) / 24
        FROM unnest({list(CATEGORIES)}) AS categories (name), range(7) AS days (ahead)
    """
    assert_same_rows(
        answer.drop_columns("forecast"), fetch_sql_rows(expected_sql, export)
    )
    assert all(0 <= value < math.inf for value in answer["forecast"].to_pylist())


@parametrize_exports("large")
@parametrize_queries(queries.category_demand_forecast)
def test_forecast_beats_daily_mean_baseline(answer):
    actual, baseline, predicted = (
        answer[name].to_numpy() for name in ("actual", "baseline", "forecast")
    )
    assert np.abs(predicted - actual).sum() < np.abs(baseline - actual).sum()


@pytest.mark.parametrize(
    ("query", "model", "outcome", "known"),
    [
        pytest.param(
            queries.cart_conversion_model,
            propensity.cart_conversion,
            "bought",
            BEFORE_CUTOFF_TS_FILTER,
            id="carts",
        ),
        pytest.param(
            queries.user_return_model,
            propensity.user_return,
            "returned",
            BEFORE_CUTOFF_DATE_FILTER,
            id="returns",
        ),
        pytest.param(
            queries.product_recommendations,
            recommend.recommend_products,
            "place",
            BEFORE_CUTOFF_DATE_FILTER,
            id="picks",
        ),
        pytest.param(
            queries.category_demand_forecast,
            forecast.category_demand,
            "actual",
            BEFORE_CUTOFF_DATE_FILTER,
            id="demand",
        ),
    ],
)
@parametrize_exports("shop")
def test_future_data_does_not_leak_into_predictions(
    spark, answer, export, model, outcome, known
):
    history_only_df = model(
        ExportTables(spark, export).lake().where(known), CUTOFF_DATE
    )
    full_data_predictions = {
        row[:-1]: row[-1] for row in collect_tuples(answer.drop_columns(outcome))
    }
    predictions = {
        row[:-1]: row[-1] for row in collect_tuples(history_only_df.drop(outcome))
    }
    assert predictions and predictions == pytest.approx(
        {key: full_data_predictions[key] for key in predictions}, rel=1e-6
    )


@pytest.mark.parametrize("weights", [(1, 1, 9, 1), (-1, -1, -9, 0)])
def test_recommendations_match_brute_force_scoring(spark, monkeypatch, weights):
    def score_with_fixed_weights(training_df, features, label):
        return F.round(
            sum(feature * weight for feature, weight in zip(features, weights)), 9
        )

    monkeypatch.setattr(recommend, "fit_probability", score_with_fixed_weights)
    rng = random.Random(8)
    interactions = [
        (rng.randrange(60), int(120 * rng.random() ** 2), rng.random() < 0.3)
        for _ in range(400)
    ]
    event_types = {True: "purchase", False: "view"}
    rows = [
        make_event(
            user_id=u,
            product_id=p,
            category=str(p // 20),
            event_type=event_types[is_purchase],
        )
        for u, p, is_purchase in interactions
    ]
    interaction_counts = Counter(interaction[:2] for interaction in interactions)
    user_counts = Counter(product for _, product in interaction_counts)
    expected = []
    for user in {user for user, _ in interaction_counts}:
        seen_categories = [
            product // 20
            for interaction_user, product in interaction_counts
            if interaction_user == user
        ]
        features = {
            p: (
                math.log(user_count),
                math.log1p(interaction_counts[user, p]),
                seen_categories.count(p // 20) / len(seen_categories),
                math.log(len(seen_categories)),
            )
            for p, user_count in user_counts.items()
            if (user, p, True) not in interactions
        }
        ranked_products = sorted(
            features,
            key=lambda product: (
                -round(np.dot(features[product], weights), 9),
                product,
            ),
        )
        expected += [
            (user, rank, product)
            for rank, product in enumerate(ranked_products[:10], 1)
        ]
    assert_same_rows(
        recommend.recommend_products(create_df(spark, rows), "2026-10-06").drop(
            "score"
        ),
        expected,
    )


def test_forecast_uses_history_older_than_baseline_window(spark):
    sales = [
        make_event(event_type="purchase", event_ts=at(days=-days_ago))
        for days_ago in range(1, 71)
        for _ in range(2 + (days_ago > 24))
    ]
    forecast_df = forecast.category_demand(
        create_df(spark, sales), "2026-10-05", categories=["books"]
    )
    assert (
        collect_tuples(forecast_df.select("baseline", "forecast")) == [(2.0, 3.0)] * 7
    )
