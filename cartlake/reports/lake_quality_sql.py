"""DuckDB SQL reference queries for the `lake_quality` reports."""

from cartlake.common_sql import KNOWN_EVENT_TYPES, rounded_ratio_sql

LAKE_DAILY_COUNTS = """
SELECT event_date, count(*) AS events, (SELECT count(*) FROM lake_events) AS total_events
FROM lake_events
GROUP BY event_date
ORDER BY event_date NULLS FIRST
"""

LAKE_TYPE_SHARE = f"""
SELECT event_type, count(*) AS events, {rounded_ratio_sql("100 * count(*)", "sum(count(*)) OVER ()", 1)} AS pct
FROM lake_events
GROUP BY event_type
ORDER BY events DESC
"""

LAKE_DUPLICATE_CHECK = """
SELECT
    count(*) AS events, count(DISTINCT event_id) AS distinct_events,
    count(DISTINCT event_id) FILTER (copies > 1) AS duplicated_events
FROM (SELECT event_id, count(*) OVER (PARTITION BY event_id) AS copies FROM lake_events)
"""

DUPLICATE_EVENT_CAUSES = """
SELECT
    event_id,
    count(*) AS copies,
    count(DISTINCT (kafka_partition, kafka_offset)) AS messages,
    count(DISTINCT (user_id, product_id, category, price, event_type, event_ts)) AS versions,
    count(DISTINCT event_date) AS day_count,
    CASE WHEN versions > 1 THEN 'conflict' WHEN messages > 1 THEN 'resent' ELSE 'replayed' END AS cause
FROM lake_events
GROUP BY event_id
HAVING copies > 1
"""

LAKE_OFFSET_GAPS = """
SELECT
    kafka_partition,
    lag(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) + 1 AS first_missing,
    kafka_offset - 1 AS last_missing,
    kafka_offset - first_missing AS missing_count
FROM lake_events
QUALIFY missing_count > 0
"""

LAKE_QUALITY_PROFILE = f"""
WITH faults AS (
    SELECT event_date, [
        user_id IS NULL, product_id IS NULL, category IS NULL, price IS NULL, event_type IS NULL,
        user_id < 1 OR product_id < 1,
        category NOT IN ('electronics', 'clothing', 'books', 'home', 'sport'),
        event_type NOT IN {KNOWN_EVENT_TYPES},
        price NOT BETWEEN 100 AND 5000
    ] AS broken
    FROM lake_events
)
SELECT
    event_date, count(*) AS events,
    count(*) FILTER (broken[1]) AS null_user, count(*) FILTER (broken[2]) AS null_product,
    count(*) FILTER (broken[3]) AS null_category, count(*) FILTER (broken[4]) AS null_price,
    count(*) FILTER (broken[5]) AS null_type, count(*) FILTER (broken[6]) AS bad_id,
    count(*) FILTER (broken[7]) AS unknown_category, count(*) FILTER (broken[8]) AS unknown_type,
    count(*) FILTER (broken[9]) AS odd_price, count(*) FILTER (NOT list_contains(broken, true)) AS clean_events
FROM faults
GROUP BY event_date
"""

HOURLY_TRAFFIC_ANOMALIES = """
WITH times AS (SELECT event_ts AT TIME ZONE 'UTC' AS ts FROM lake_events WHERE event_ts IS NOT NULL),
hourly AS (
    SELECT day, clock, count(ts) AS events
    FROM (SELECT day, unnest(range(24)) AS clock FROM (SELECT DISTINCT ts::DATE AS day FROM times))
    LEFT JOIN times ON ts::DATE = day AND hour(ts) = clock
    GROUP BY day, clock
)
SELECT
    (h.day + to_hours(h.clock)) AT TIME ZONE 'UTC' AS hour_start, h.events,
    count(b.day)::INT AS baseline_days, median(b.events) AS expected,
    CASE
        WHEN baseline_days < 3 THEN 'unknown'
        WHEN h.events > 3 * expected THEN 'spike'
        WHEN 3 * h.events < expected THEN 'dip'
        ELSE 'normal'
    END AS verdict
FROM hourly h LEFT JOIN hourly b ON b.clock = h.clock AND b.day BETWEEN h.day - 7 AND h.day - 1
GROUP BY h.day, h.clock, h.events
"""
