"""DuckDB SQL equivalents of the `topic_health` reports."""

from cartlake.common_sql import DECODED, JSON_DOCUMENTS

TOPIC_LAKE_AUDIT = f"""
WITH fates AS (
    SELECT kafka_partition, lake_offset, CASE
        WHEN in_lake THEN 'ingested'
        WHEN lake_offset IS NULL OR kafka_offset > lake_offset THEN 'pending'
        WHEN event_id IS NULL THEN 'dropped'
        ELSE 'lost'
    END AS fate
    FROM topic_messages
    LEFT JOIN (SELECT kafka_partition, max(kafka_offset) AS lake_offset FROM lake_events GROUP BY 1)
        USING (kafka_partition)
    LEFT JOIN (SELECT DISTINCT kafka_partition, kafka_offset, true AS in_lake FROM lake_events)
        USING (kafka_partition, kafka_offset)
    LEFT JOIN {DECODED} USING (kafka_partition, kafka_offset)
)
SELECT
    kafka_partition, lake_offset, count(*) AS messages,
    count(*) FILTER (fate = 'ingested') AS ingested, count(*) FILTER (fate = 'pending') AS pending,
    count(*) FILTER (fate = 'dropped') AS dropped, count(*) FILTER (fate = 'lost') AS lost
FROM fates
GROUP BY ALL
"""

KEY_PARTITION_CHECK = """
SELECT
    msg_key, sum(n)::BIGINT AS messages, count(*) AS partition_count,
    first(kafka_partition ORDER BY n DESC, kafka_partition) AS home_partition,
    (sum(n) - max(n))::BIGINT AS stray_messages
FROM (SELECT TRY(decode(msg_key)) AS msg_key, kafka_partition, count(*) AS n FROM topic_messages GROUP BY 1, 2)
WHERE msg_key IS NOT NULL
GROUP BY msg_key
HAVING partition_count > 1
"""

TOPIC_PARTITION_LOAD = """
WITH messages AS (
    SELECT
        *, (broker_ts AT TIME ZONE 'UTC')::DATE AS broker_date,
        count(msg_key) OVER (PARTITION BY broker_date, kafka_partition, msg_key) AS key_messages
    FROM topic_messages
)
SELECT
    broker_date, kafka_partition, count(*) AS messages,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    count(*) - count(msg_key) AS keyless_messages, count(DISTINCT msg_key) AS distinct_keys,
    max(key_messages) AS top_key_messages, count(*) / sum(count(*)) OVER (PARTITION BY broker_date) AS day_share
FROM messages
GROUP BY broker_date, kafka_partition
"""

PAYLOAD_FIELD_DRIFT = f"""
WITH members AS (
    SELECT broker_ts, unnest(map_entries(from_json(doc, '"MAP(VARCHAR, JSON)"')), recursive := true)
    FROM {JSON_DOCUMENTS}
    WHERE json_type(doc) = 'OBJECT'
)
SELECT
    *,
    field_name IN ('event_id', 'category', 'event_type', 'event_ts') AND json_type = 'string'
        OR field_name IN ('user_id', 'product_id', 'price') AND json_type = 'number' AS expected
FROM (
    SELECT
        key AS field_name,
        CASE
            WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE coalesce(lower(json_type(value)), 'null')
        END AS json_type,
        count(*) AS messages, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen
    FROM members
    GROUP BY 1, 2
)
"""

ARRIVAL_LATENESS = f"""
WITH arrivals AS (
    SELECT
        event_date, (broker_ts AT TIME ZONE 'UTC')::DATE AS broker_date,
        floor((epoch_us(broker_ts) - epoch_us(event_ts)) * 0.000001)::BIGINT AS late
    FROM {DECODED}
    WHERE event_ts IS NOT NULL
)
SELECT
    broker_date, count(*) AS events, count(*) FILTER (late < 0) AS early_events,
    count(*) FILTER (event_date < broker_date) AS after_midnight, count(*) FILTER (late > 259200) AS over_three_days,
    list(late ORDER BY late)[(50 * count(*) + 99) // 100] AS p50_seconds,
    list(late ORDER BY late)[(95 * count(*) + 99) // 100] AS p95_seconds,
    max(late) AS max_seconds
FROM arrivals
GROUP BY broker_date
"""

DAY_COMPLETENESS = f"""
SELECT
    event_date, count(*) AS events,
    avg((waited <= 0)::INT) AS share_after_0d, avg((waited <= 1)::INT) AS share_after_1d,
    avg((waited <= 2)::INT) AS share_after_2d, avg((waited <= 3)::INT) AS share_after_3d,
    max(broker_ts) AS last_arrival, coverage
FROM (
    SELECT
        *,
        CASE
            WHEN event_date < oldest AT TIME ZONE 'UTC' THEN 'expired'
            WHEN event_date + 4 > newest AT TIME ZONE 'UTC' THEN 'open'
            ELSE 'complete'
        END AS coverage,
        CASE WHEN coverage = 'complete' THEN (broker_ts AT TIME ZONE 'UTC')::DATE - event_date END AS waited
    FROM {DECODED}, (SELECT min(broker_ts) AS oldest, max(broker_ts) AS newest FROM topic_messages)
)
WHERE event_date IS NOT NULL
GROUP BY event_date, coverage
"""
