"""DuckDB reference queries for the batch jobs' outputs. Jobs that generate new ids or files are not covered."""

from cartlake.common_sql import (
    DECIMAL_PRICE,
    TOTAL_EVENT_COUNT,
    FUNNEL_COUNTS,
    KNOWN_EVENT_TYPES,
    LOADABLE_EVENTS,
    MERGED_STATES,
    CONVERSION_RATES,
    REJECT_REASON,
    REVENUE,
    TARGET_DAY,
    rounded_ratio_sql,
)
from cartlake.plans.queries import (
    BACKFILL_FIRST_DAY,
    BACKFILL_LAST_DAY,
    ERASURE_CUTOFF,
    FIRST_KEPT_DAY,
)

TOPIC_SNAPSHOT = "SELECT kafka_partition, kafka_offset, TRY(decode(msg_value)) AS payload FROM topic_messages"

CONFORMED_ROWS = f"""
SELECT
    event_id, user_id, product_id, category, {DECIMAL_PRICE} AS price, event_type,
    floor(epoch_us(event_ts) * 0.000001)::BIGINT AS event_seconds, event_date, {REJECT_REASON} AS reject_reason
FROM lake_events
"""

DAILY_RUN_METRICS = f"""
WITH metrics AS (
    SELECT
        event_date AS target_day, 10 * users AS dau, 10 * views AS views, 10 * carts AS carts,
        10 * purchases AS purchases, (10 * amount)::DOUBLE AS revenue, {CONVERSION_RATES},
        {rounded_ratio_sql("amount", "purchases", 2)} AS avg_check
    FROM (
        SELECT event_date, count(DISTINCT user_id) AS users, {FUNNEL_COUNTS}, {REVENUE} AS amount
        FROM {LOADABLE_EVENTS}
        GROUP BY event_date
        HAVING bool_and(event_type IN {KNOWN_EVENT_TYPES})
    )
)
SELECT
    run_id, target_day,
    CASE
        WHEN dau IS NOT NULL THEN 'success'
        WHEN EXISTS (FROM lake_events WHERE event_date = target_day) THEN 'failed'
        ELSE 'skipped'
    END AS status,
    metrics.* EXCLUDE (target_day)
FROM (SELECT run_id, {TARGET_DAY} AS target_day FROM daily_runs) LEFT JOIN metrics USING (target_day)
"""

BACKFILLED_DAYS = f"""
WITH days AS (
    SELECT
        day AS event_date,
        (SELECT count(*) FROM lake_events WHERE event_date = day) AS lake_rows,
        (SELECT count(*) FROM {LOADABLE_EVENTS} WHERE event_date = day) AS loadable,
        (SELECT count(*) FROM {LOADABLE_EVENTS} WHERE event_date = day AND event_type IN {KNOWN_EVENT_TYPES}) AS known,
        (SELECT count(*) FROM warehouse_events WHERE event_date = day) AS raw_before,
        (SELECT {TOTAL_EVENT_COUNT} FROM aggregate_states WHERE event_date = day) AS agg_before
    FROM (
        SELECT unnest(generate_series(DATE '{BACKFILL_FIRST_DAY}', DATE '{BACKFILL_LAST_DAY}', INTERVAL 1 DAY))::DATE
    ) AS calendar (day)
)
SELECT
    event_date,
    CASE
        WHEN raw_before > 0 THEN 'present'
        WHEN lake_rows = 0 THEN 'skipped'
        WHEN loadable = 0 OR known < loadable THEN 'failed'
        ELSE 'loaded'
    END AS status,
    lake_rows,
    lake_rows - loadable AS unloadable_rows,
    if(raw_before = 0, 10 * loadable, raw_before) AS raw_events,
    if(raw_before = 0 AND loadable > 0, 10 * known, agg_before) AS agg_events
FROM days
"""

_DAY_METRICS = (
    f"event_date, count(*) AS n, count(DISTINCT user_id) AS dau, {REVENUE} AS revenue"
)

RELOADED_DAYS = f"""
SELECT
    event_date, l.n IS NOT NULL AND l.n IS DISTINCT FROM w.n AS reloaded,
    coalesce(w.n, 0) AS rows_before, if(reloaded, l.n, w.n) AS rows_after,
    coalesce(w.dau, 0) AS dau_before, if(reloaded, l.dau, w.dau) AS dau_after,
    coalesce(w.revenue, 0) AS revenue_before, if(reloaded, l.revenue, w.revenue) AS revenue_after
FROM (SELECT {_DAY_METRICS} FROM warehouse_events GROUP BY 1) w
FULL JOIN (SELECT {_DAY_METRICS} FROM {LOADABLE_EVENTS} GROUP BY 1) l USING (event_date)
"""

MERGED_EVENT_DAYS = f"""
WITH winners AS (SELECT DISTINCT ON (event_id) * FROM {LOADABLE_EVENTS} ORDER BY kafka_partition DESC, kafka_offset DESC),
merged AS (
    SELECT *, if(event_id IN (SELECT event_id FROM warehouse_events), 'replaced', 'inserted') AS origin FROM winners
    UNION ALL BY NAME
    SELECT *, 'kept' AS origin FROM warehouse_events ANTI JOIN winners USING (event_id)
)
SELECT
    event_date, count(*) FILTER (origin = 'inserted') AS inserted, count(*) FILTER (origin = 'replaced') AS replaced,
    count(*) FILTER (origin = 'kept') AS kept, count(DISTINCT user_id) AS dau, {REVENUE} AS revenue
FROM merged
GROUP BY event_date
"""

REPAIRED_STATE_DAYS = f"""
WITH differences AS (
    SELECT event_date, category, {FUNNEL_COUNTS}, {REVENUE} AS revenue FROM warehouse_events GROUP BY ALL
    UNION ALL
    SELECT event_date, category, -view_count, -cart_count, -purchase_count, -revenue FROM aggregate_states
),
broken AS (
    SELECT DISTINCT event_date AS day
    FROM differences
    GROUP BY event_date, category
    HAVING sum(views) <> 0 OR sum(carts) <> 0 OR sum(purchases) <> 0 OR sum(revenue) <> 0
)
SELECT
    day AS event_date,
    (SELECT {TOTAL_EVENT_COUNT} FROM aggregate_states WHERE event_date = day) AS events_before,
    count(*) FILTER (event_type IN {KNOWN_EVENT_TYPES}) AS events_after,
    (SELECT coalesce(sum(revenue), 0) FROM aggregate_states WHERE event_date = day) AS revenue_before,
    {REVENUE} AS revenue_after,
    count(DISTINCT user_id) AS dau_after,
    count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers_after
FROM broken LEFT JOIN warehouse_events ON event_date = day
GROUP BY day
"""

COMPACTED_STATES = f"SELECT event_date, category, {MERGED_STATES} FROM aggregate_states GROUP BY event_date, category"

DEDUPLICATED_LAKE = """
SELECT *, count(*) OVER (PARTITION BY event_id) AS copies
FROM lake_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_partition, kafka_offset) = 1
"""

DAYS_AFTER_ERASURE = f"""
WITH erased AS (
    SELECT user_id, true AS gone
    FROM (SELECT user_id, event_date FROM lake_events UNION ALL SELECT user_id, event_date FROM warehouse_events)
    WHERE user_id IS NOT NULL
    GROUP BY user_id HAVING max(event_date) < DATE '{ERASURE_CUTOFF}'
), lake AS (
    SELECT * FROM lake_events LEFT JOIN erased USING (user_id)
), stored AS (
    SELECT * FROM warehouse_events LEFT JOIN erased USING (user_id)
), rebuilt AS (
    SELECT * FROM stored WHERE gone IS NULL AND event_date IN (SELECT event_date FROM stored WHERE gone)
), thinned AS (
    SELECT * FROM aggregate_states WHERE event_date NOT IN (SELECT event_date FROM stored WHERE gone)
), listed AS (
    SELECT event_date, user_id, 'user' AS kind FROM rebuilt
    UNION ALL SELECT event_date, user_id, 'buyer' FROM rebuilt WHERE event_type = 'purchase'
    UNION ALL SELECT event_date, unnest(user_ids), 'user' FROM thinned
    UNION ALL SELECT event_date, unnest(buyer_ids), 'buyer' FROM thinned
)
SELECT
    event_date,
    count(*) FILTER (kind = 'lake' AND gone) AS lake_removed,
    count(*) FILTER (kind = 'lake' AND gone IS NULL) AS lake_rows,
    count(*) FILTER (kind = 'stored' AND gone) AS warehouse_removed,
    count(*) FILTER (kind = 'stored' AND gone IS NULL) AS warehouse_rows,
    count(DISTINCT user_id) FILTER (kind = 'user') AS dau,
    count(DISTINCT user_id) FILTER (kind = 'buyer') AS buyers,
    coalesce(sum(counted), 0)::BIGINT AS agg_events,
    coalesce(sum(revenue), 0)::DECIMAL(38, 2) AS revenue
FROM (
    SELECT event_date, 'lake' AS kind, gone FROM lake
    UNION ALL BY NAME SELECT event_date, 'stored' AS kind, gone FROM stored
    UNION ALL BY NAME SELECT * FROM listed ANTI JOIN erased USING (user_id)
    UNION ALL BY NAME SELECT event_date, view_count + cart_count + purchase_count AS counted, revenue FROM thinned
    UNION ALL BY NAME
    SELECT event_date, count(*) FILTER (event_type IN {KNOWN_EVENT_TYPES}) AS counted, {REVENUE} AS revenue
    FROM rebuilt GROUP BY event_date
)
GROUP BY event_date
"""

DAYS_AFTER_EXPIRY = f"""
SELECT
    event_date,
    CASE
        WHEN event_date IS NULL OR event_date >= DATE '{FIRST_KEPT_DAY}' THEN 'kept'
        WHEN missing_ids > 0 THEN 'held'
        ELSE 'expired'
    END AS status,
    missing_ids,
    rows_before,
    if(status = 'expired', 0, rows_before) AS rows_after,
    if(status = 'expired', unloadable, 0) AS quarantined_rows
FROM (
    SELECT
        event_date, count(*) AS rows_before, count(reason) AS unloadable,
        count(DISTINCT event_id) FILTER (reason IS NULL AND stored IS NULL) AS missing_ids
    FROM (SELECT event_date, event_id, {REJECT_REASON} AS reason FROM lake_events)
    LEFT JOIN (SELECT DISTINCT event_date, event_id, true AS stored FROM warehouse_events) USING (event_date, event_id)
    GROUP BY event_date
)
"""

EXPORTED_EVENTS = """
SELECT event_id, user_id, product_id, category, price, event_type, event_ts, event_date, loaded_at FROM warehouse_events
"""
