"""Test that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F
from pyspark.sql.functions import length

from cartlake.reports import queries, sketches
from tests.support import parametrize_queries, collect_tuples, fetch_sql_rows

VALID_EVENTS_SQL = "(FROM lake_events WHERE event_date IS NOT NULL AND category IS NOT NULL AND user_id IS NOT NULL)"


def assert_close(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def pair_rows_by_key(result, expected: list[tuple], keys: int) -> list[tuple]:
    actual, exact = (
        {row[:keys]: row[keys:] for row in rows}
        for rows in (collect_tuples(result), expected)
    )
    assert actual.keys() == exact.keys() and len(actual) == result.num_rows
    return [(actual[key], exact[key]) for key in exact]


@parametrize_queries(queries.approx_daily_users)
def test_daily_users(answer, export):
    expected_sql = f"""
        SELECT
            event_date, category, count(*), count(DISTINCT user_id),
            count(DISTINCT user_id) FILTER (event_type = 'purchase')
        FROM {VALID_EVENTS_SQL} GROUP BY event_date, ROLLUP (category)
    """
    for actual, exact in pair_rows_by_key(
        answer, fetch_sql_rows(expected_sql, export), keys=2
    ):
        assert actual[0] == exact[0]
        assert_close(actual[1], exact[1])
        assert_close(actual[2], exact[2])


@parametrize_queries(queries.approx_rolling_users)
def test_rolling_users(answer, export):
    expected_sql = f"""
        SELECT
            day, category, count(DISTINCT event_date), count(DISTINCT user_id) FILTER (event_date > day - 7),
            count(DISTINCT user_id)
        FROM (SELECT DISTINCT event_date AS day, category FROM {VALID_EVENTS_SQL}) JOIN {VALID_EVENTS_SQL} USING (category)
        WHERE event_date BETWEEN day - 29 AND day
        GROUP BY ALL
    """
    for actual, exact in pair_rows_by_key(
        answer, fetch_sql_rows(expected_sql, export), keys=2
    ):
        assert actual[0] == exact[0]
        assert_close(actual[1], exact[1])
        assert_close(actual[2], exact[2])


@parametrize_queries(queries.approx_next_day_retention)
def test_next_day_retention(answer, export):
    expected_sql = """
        WITH days AS (SELECT event_date, list_distinct(flatten(list(user_ids))) AS ids FROM aggregate_states GROUP BY 1)
        SELECT today.event_date, today.ids, tomorrow.ids
        FROM days AS today JOIN days AS tomorrow ON tomorrow.event_date = today.event_date + 1
    """
    for (users, retained), (today, tomorrow) in pair_rows_by_key(
        answer, fetch_sql_rows(expected_sql, export), keys=1
    ):
        assert_close(users, len(today))
        assert retained >= 0 and abs(retained - len({*today} & {*tomorrow})) <= max(
            0.03 * len({*today, *tomorrow}), 2
        )


@parametrize_queries(queries.approx_price_quantiles)
def test_price_quantiles(answer, export):
    prices_sql = "SELECT event_date, event_type, list(price ORDER BY price) FROM warehouse_events GROUP BY ALL"
    expected = fetch_sql_rows(prices_sql, export)
    for (event_count, min_price, max_price, *quantiles), (prices,) in pair_rows_by_key(
        answer, expected, keys=2
    ):
        assert (event_count, min_price, max_price) == (
            len(prices),
            prices[0],
            prices[-1],
        )
        assert quantiles == sorted(quantiles)
        for probability, price in zip((0.1, 0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(prices, price) + 1
            max_rank = bisect_right(prices, price)
            tolerance = 0.005 * event_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * event_count
                <= max_rank + tolerance
            )


def assert_heavy_hitters(
    actual: list[tuple], counts: dict[tuple, int], total_rows: int
) -> None:
    estimates = {(kind, key): estimate for kind, key, estimate in actual}
    assert len(estimates) == len(actual)
    assert estimates.keys() >= {
        key for key, count in counts.items() if count >= 0.01 * total_rows
    }
    for key, estimate in estimates.items():
        assert (
            counts[key] >= 0.009 * total_rows
            and abs(estimate - counts[key]) <= 0.001 * total_rows
        )


@parametrize_queries(queries.approx_heavy_keys)
def test_heavy_hitters(answer, export):
    counts = {
        (kind, key): count
        for kind in ("user", "product")
        for key, count in fetch_sql_rows(
            f"SELECT {kind}_id, count(*) FROM lake_events GROUP BY 1", export
        )
        if key is not None
    }
    assert_heavy_hitters(
        collect_tuples(answer),
        counts,
        *fetch_sql_rows("SELECT count(*) FROM lake_events", export)[0],
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    user_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 1000 BETWEEN 1 AND 8 THEN -2 WHEN id % 2 = 0 THEN id END"
    df = spark.range(0, 400_000, 1, 20).selectExpr(
        f"{user_expr} AS user_id", "if(id < 4000, -3, id) AS product_id"
    )
    counts = {("user", -1): 4000, ("user", -2): 3200, ("product", -3): 4000}
    assert_heavy_hitters(
        collect_tuples(sketches.approx_heavy_keys(df)), counts, 400_000
    )


def test_sketch_states_stay_small_and_merge_across_overlapping_loads(spark):
    def build_states(start: int, end: int):
        key_exprs = ["DATE'2026-10-05' AS event_date", "'books' AS category"]
        event_exprs = ["id AS user_id", "if(id % 2 = 0, 'purchase', '') AS event_type"]
        return sketches.build_sketch_states(
            spark.range(start, end).selectExpr(*key_exprs, *event_exprs)
        )

    states_df = build_states(0, 200_000).union(build_states(100_000, 300_000))
    assert collect_tuples(states_df.select(F.max(length("users")) < 20_000)) == [
        (True,)
    ]
    for *_, event_count, user_count, buyer_count in collect_tuples(
        sketches.approx_daily_users(states_df)
    ):
        assert event_count == 400_000
        assert_close(user_count, 300_000)
        assert_close(buyer_count, 150_000)
