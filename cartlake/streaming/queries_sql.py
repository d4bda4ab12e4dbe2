"""DuckDB SQL for the expected output of each streaming query once all of its input is processed."""

from cartlake.common_sql import (
    DECODED,
    JSON_DOCUMENTS,
    FUNNEL_COUNTS,
    LOADABLE_EVENTS,
    REJECT_REASON,
    REVENUE,
    SESSIONS,
    distinct_actions_sql,
    parse_iso_timestamp_sql,
)

INGESTED_LAKE = f"SELECT * EXCLUDE (broker_ts) FROM {DECODED}"

RECOVERED_LAKE_DAYS = f"""
SELECT
    event_date, count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added,
    count(*) AS rows_after
FROM (
    SELECT event_date, false AS added FROM lake_events
    UNION ALL
    SELECT event_date, true FROM {DECODED} ANTI JOIN lake_events USING (kafka_partition, kafka_offset)
)
GROUP BY event_date
"""

DEAD_LETTERS = f"""
SELECT
    kafka_partition, kafka_offset, broker_ts,
    CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
        WHEN doc IS NULL THEN 'not_json'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN (doc ->> 'event_id') IS NULL THEN 'no_event_id'
    END AS reason,
    coalesce(octet_length(msg_value), 0) AS value_bytes
FROM {JSON_DOCUMENTS}
WHERE reason IS NOT NULL
"""

TOPIC_DAILY_METRICS = f"""
SELECT
    event_date, count(*) AS raw_events, count(DISTINCT user_id) AS dau, {FUNNEL_COUNTS}, {REVENUE} AS revenue,
    views + carts + purchases = raw_events AS ok
FROM {DECODED}
WHERE {REJECT_REASON} IS NULL
GROUP BY event_date
"""

AGGREGATE_VIEW = f"""
SELECT
    event_date, category, count(DISTINCT user_id) AS users,
    count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers, {FUNNEL_COUNTS}, {REVENUE} AS revenue
FROM {LOADABLE_EVENTS}
GROUP BY event_date, category
"""

HOURLY_FUNNEL = f"""
SELECT
    hour_start, {FUNNEL_COUNTS},
    count(*) FILTER (NOT late) - views - carts - purchases AS other_events, count(*) FILTER (late) AS late_events
FROM (
    SELECT
        date_trunc('hour', event_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
        epoch_us(broker_ts) - epoch_us(event_ts) > 72 * 3600e6 AS late,
        CASE WHEN NOT late THEN event_type END AS event_type
    FROM {DECODED}
    WHERE event_ts IS NOT NULL
)
GROUP BY hour_start
"""

TRENDING_PRODUCTS = """
WITH views AS (
    SELECT
        product_id,
        time_bucket(INTERVAL 2 HOUR, event_ts AT TIME ZONE 'UTC') - to_hours(unnest([0, 2, 4])) AS opens
    FROM lake_events
    WHERE event_type = 'view' AND product_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT
    opens AT TIME ZONE 'UTC' AS window_start,
    (row_number() OVER (PARTITION BY opens ORDER BY count(*) DESC, product_id))::INT AS place,
    product_id, count(*) AS views, (sum(count(*)) OVER (PARTITION BY opens))::BIGINT AS window_views
FROM views
GROUP BY opens, product_id
QUALIFY place <= 5
"""

USER_TOTALS = f"""
SELECT
    user_id, {FUNNEL_COUNTS}, {REVENUE} AS revenue, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
    last(product_id ORDER BY event_ts, kafka_partition, kafka_offset) FILTER (event_ts IS NOT NULL) AS last_product_id
FROM lake_events
WHERE user_id IS NOT NULL
GROUP BY user_id
"""

USER_SESSIONS = f"SELECT * FROM {SESSIONS}"

CART_MATCHES = f"""
SELECT
    user_id, product_id, p.event_ts AS purchase_ts, max(c.event_ts) AS cart_ts,
    min(p.us - c.us) // 1000000 AS seconds_to_purchase
FROM {distinct_actions_sql("purchase")} p JOIN {distinct_actions_sql("add_to_cart")} c USING (user_id, product_id)
WHERE p.us - c.us BETWEEN 0 AND 3600e6
GROUP BY 1, 2, 3
"""

LATE_DAYS = f"""
SELECT
    event_date, count(*) AS missed_messages, count(DISTINCT event_id) AS missed_events,
    min(broker_ts) AS first_arrival, max(broker_ts) AS last_arrival
FROM {DECODED} ANTI JOIN warehouse_events USING (event_date, event_id)
WHERE event_date IN (SELECT event_date FROM warehouse_events)
GROUP BY event_date
"""

DELIVERED_VALUES = f"""
SELECT *, sent_values - stored_values AS lost_values, 0::BIGINT AS unexpected_values
FROM (
    SELECT
        unnest(['event_id', 'user_id', 'product_id', 'category', 'price', 'event_type', 'event_ts']) AS field_name,
        unnest([
            count(event_id), count(user_id), count(product_id), count(category),
            count(price), count(event_type), count(event_ts)
        ]) AS sent_values,
        unnest([
            count(event_id), count(TRY_CAST(user_id AS INT)), count(TRY_CAST(product_id AS INT)), count(category),
            count(*) FILTER (isfinite(price)), count(event_type), count({parse_iso_timestamp_sql("event_ts")})
        ]) AS stored_values
    FROM outbox_events
)
"""
