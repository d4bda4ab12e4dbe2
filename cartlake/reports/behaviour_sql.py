"""DuckDB reference queries for the `behaviour` reports."""

from cartlake.common_sql import SESSIONS, distinct_actions_sql

DAILY_SESSION_METRICS = f"""
SELECT
    (session_start AT TIME ZONE 'UTC')::DATE AS session_date, count(*) AS sessions, count(DISTINCT user_id) AS users,
    count(*) FILTER (events = 1) AS bounces, count(*) FILTER (purchases > 0) AS buying_sessions,
    avg(events) AS mean_events, avg(epoch_us(session_end) - epoch_us(session_start)) / 1e6 AS mean_seconds
FROM {SESSIONS}
GROUP BY session_date
"""

ORDERED_USER_FUNNEL = """
WITH viewed AS (
    SELECT *, min(event_ts) FILTER (event_type = 'view') OVER (PARTITION BY event_date, category, user_id) AS view_ts
    FROM lake_events
    WHERE user_id IS NOT NULL AND category IS NOT NULL AND event_ts IS NOT NULL AND event_date IS NOT NULL
),
carted AS (
    SELECT *, min(event_ts) FILTER (event_type = 'add_to_cart' AND event_ts >= view_ts) OVER person AS cart_ts
    FROM viewed
    WHERE view_ts IS NOT NULL
    WINDOW person AS (PARTITION BY event_date, category, user_id)
)
SELECT
    event_date, category,
    count(DISTINCT user_id) AS viewers,
    count(DISTINCT user_id) FILTER (cart_ts IS NOT NULL) AS carters,
    count(DISTINCT user_id) FILTER (event_type = 'purchase' AND event_ts >= cart_ts) AS buyers,
    buyers / viewers AS conversion
FROM carted
GROUP BY event_date, category
"""

ABANDONED_CARTS = f"""
SELECT c.user_id, c.product_id, c.event_ts AS cart_ts, min(p.event_ts) AS recovered_ts
FROM {distinct_actions_sql("add_to_cart")} c
LEFT JOIN {distinct_actions_sql("purchase")} p ON p.user_id = c.user_id AND p.product_id = c.product_id AND p.us >= c.us
GROUP BY 1, 2, 3
HAVING count(*) FILTER (p.us - c.us <= 24 * 3600e6) = 0
"""

PURCHASE_LAST_VIEW = f"""
SELECT
    p.user_id, p.product_id, p.event_ts AS purchase_ts, count(v.us) AS prior_views,
    min(v.event_ts) AS first_view_ts, max(v.event_ts) AS last_view_ts, min(p.us - v.us) // 1000000 AS seconds_since_view
FROM {distinct_actions_sql("purchase")} p
LEFT JOIN {distinct_actions_sql("view")} v
    ON v.user_id = p.user_id AND v.product_id = p.product_id AND p.us - v.us BETWEEN 0 AND 168 * 3600e6
GROUP BY 1, 2, 3
"""

EVENT_TRANSITIONS = """
WITH steps AS (
    SELECT
        category, event_type, lead(category) OVER line AS next_category, lead(event_type) OVER line AS next_type,
        lead(epoch_us(event_ts)) OVER line - epoch_us(event_ts) <= 1800e6 AS stays
    FROM (SELECT DISTINCT * FROM lake_events)
    WHERE user_id IS NOT NULL AND event_ts IS NOT NULL AND category IS NOT NULL AND event_type IS NOT NULL
    WINDOW line AS (PARTITION BY user_id ORDER BY event_ts, kafka_partition, kafka_offset)
)
SELECT
    category AS from_category, event_type AS from_type,
    CASE WHEN stays THEN next_category END AS to_category, CASE WHEN stays THEN next_type END AS to_type,
    count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY category, event_type) AS probability
FROM steps
GROUP BY 1, 2, 3, 4
"""

USER_BURST_RATES = """
WITH rates AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY user_id ORDER BY us RANGE 59999999 PRECEDING) AS in_minute,
        count(*) OVER (PARTITION BY user_id ORDER BY us RANGE 3599999999 PRECEDING) AS in_hour
    FROM (SELECT DISTINCT user_id, event_id, event_ts, epoch_us(event_ts) AS us FROM lake_events)
    WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT
    user_id, count(*) AS events, max(in_minute) AS peak_minute, first(event_ts ORDER BY in_minute DESC, us) AS peak_ts,
    max(in_hour) AS peak_hour, count(DISTINCT date_trunc('hour', event_ts AT TIME ZONE 'UTC')) AS active_hours
FROM rates
GROUP BY user_id
"""
