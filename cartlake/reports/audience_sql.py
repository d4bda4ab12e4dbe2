"""DuckDB reference queries for the `audience` reports."""

from cartlake.common_sql import REVENUE

ROLLING_ACTIVE_USERS = """
WITH active AS (SELECT DISTINCT event_date AS seen, unnest(user_ids) AS user_id FROM aggregate_states)
SELECT
    event_date,
    count(DISTINCT user_id) FILTER (seen = event_date) AS dau,
    count(DISTINCT user_id) FILTER (seen > event_date - 7) AS wau,
    count(DISTINCT user_id) AS mau,
    dau / nullif(mau, 0) AS stickiness
FROM (SELECT DISTINCT event_date FROM aggregate_states)
LEFT JOIN active ON seen BETWEEN event_date - 29 AND event_date
GROUP BY event_date
"""

CATEGORY_AUDIENCE_OVERLAP = """
WITH audience AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS users
    FROM (SELECT DISTINCT category, unnest(user_ids) AS user_id FROM aggregate_states)
    WHERE user_id IS NOT NULL
)
SELECT
    a.category AS category_a, b.category AS category_b, a.users AS users_a, b.users AS users_b,
    count(*) AS shared_users, count(*) / (a.users + b.users - count(*)) AS jaccard
FROM audience a JOIN audience b ON a.user_id = b.user_id AND a.category < b.category
GROUP BY 1, 2, 3, 4
"""

NEW_AND_RETURNING_USERS = """
WITH active AS (
    SELECT *, lag(event_date) OVER visits AS previous, lead(event_date) OVER visits AS upcoming
    FROM (SELECT DISTINCT user_id, event_date FROM lake_events WHERE user_id IS NOT NULL AND event_date IS NOT NULL)
    WINDOW visits AS (PARTITION BY user_id ORDER BY event_date)
)
SELECT
    event_date,
    count(*) AS dau,
    count(*) FILTER (previous IS NULL) AS new_users,
    count(*) FILTER (previous = event_date - 1) AS retained_users,
    count(*) FILTER (previous < event_date - 1) AS returned_users,
    (
        SELECT count(*) FROM active y WHERE y.event_date = a.event_date - 1 AND y.upcoming IS DISTINCT FROM a.event_date
    ) AS lapsed_users
FROM active a
GROUP BY event_date
"""

WEEKLY_COHORT_RETENTION = f"""
WITH visits AS (
    SELECT *, date_trunc('week', min(event_date) OVER (PARTITION BY user_id))::DATE AS cohort_week
    FROM lake_events
    WHERE user_id IS NOT NULL AND event_date IS NOT NULL
)
SELECT
    cohort_week, ((event_date - cohort_week) // 7)::INT AS week_no, cohort_users,
    count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention, {REVENUE} AS revenue
FROM visits
JOIN (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM visits GROUP BY 1) USING (cohort_week)
GROUP BY 1, 2, 3
"""

BUYER_RFM_SCORES = """
WITH buyers AS (
    SELECT
        user_id, (max(max(event_date)) OVER () - max(event_date))::INT AS recency_days,
        count(*) AS purchases, sum(price) AS revenue
    FROM warehouse_events
    WHERE event_type = 'purchase'
    GROUP BY user_id
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS money_score
FROM buyers
"""
