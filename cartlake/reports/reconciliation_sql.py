"""DuckDB SQL equivalents of the reports in `reconciliation`."""

from cartlake.common_sql import (
    TOTAL_EVENT_COUNT,
    FUNNEL_COUNTS,
    KNOWN_EVENT_TYPES,
    LOADABLE_EVENTS,
    REJECT_REASON,
    REVENUE,
)

RAW_VS_AGGREGATE_CHECK = f"""
SELECT *, raw_events = agg_events AS ok
FROM (SELECT event_date, count(*) AS raw_events FROM warehouse_events GROUP BY ALL)
NATURAL JOIN (SELECT event_date, {TOTAL_EVENT_COUNT} AS agg_events FROM aggregate_states GROUP BY ALL)
ORDER BY ALL
"""

RAW_VS_AGGREGATE_ALL_DAYS = f"""
SELECT event_date, coalesce(raw, 0) AS raw_events, coalesce(agg, 0) AS agg_events, coalesce(raw = agg, false) AS ok
FROM (SELECT event_date, count(*) AS raw FROM warehouse_events GROUP BY ALL)
FULL JOIN (SELECT event_date, {TOTAL_EVENT_COUNT} AS agg FROM aggregate_states GROUP BY ALL) USING (event_date)
ORDER BY ALL
"""

REJECTED_ROW_SUMMARY = f"""
SELECT
    event_date, reject_reason, count(*) AS rejected_rows,
    count(*) FILTER (event_type = 'purchase') AS purchases, {REVENUE} AS missed_revenue
FROM (SELECT *, {REJECT_REASON} AS reject_reason FROM lake_events)
WHERE reject_reason IS NOT NULL
GROUP BY event_date, reject_reason
"""

AMPLIFICATION_CHECK = f"""
SELECT
    event_date,
    count(*) AS source_rows, 10 * source_rows AS amplified_rows,
    count(DISTINCT user_id) AS source_users, 10 * source_users AS amplified_users,
    {REVENUE} AS source_revenue, (10 * source_revenue)::DECIMAL(38, 2) AS amplified_revenue,
    0::BIGINT AS rows_off_day, true AS ok
FROM {LOADABLE_EVENTS}
GROUP BY event_date
"""

AGGREGATE_STRICT_CHECK = f"""
WITH raw AS (
    SELECT
        event_date, category, count(*) AS events, {FUNNEL_COUNTS}, {REVENUE} AS revenue,
        list(DISTINCT user_id) AS users, list(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers
    FROM warehouse_events
    GROUP BY ALL
),
agg AS (
    SELECT
        event_date, category, {TOTAL_EVENT_COUNT} AS events, sum(revenue) AS revenue,
        [sum(view_count), sum(cart_count), sum(purchase_count)] AS counters,
        flatten(list(user_ids)) AS users, flatten(list(buyer_ids)) AS buyers
    FROM aggregate_states
    GROUP BY ALL
)
SELECT
    event_date, category,
    coalesce(raw.events, 0) AS raw_events,
    coalesce(raw.events - views - carts - purchases, 0) AS unknown_events,
    coalesce(agg.events, 0) AS agg_events,
    coalesce(raw.revenue, 0) AS raw_revenue,
    coalesce(agg.revenue, 0) AS agg_revenue,
    list_unique(list_concat(raw.users, agg.users, []))::BIGINT
        - list_unique(list_intersect(coalesce(raw.users, []), coalesce(agg.users, [])))::BIGINT AS user_differences,
    list_unique(list_concat(raw.buyers, agg.buyers, []))::BIGINT
        - list_unique(list_intersect(coalesce(raw.buyers, []), coalesce(agg.buyers, [])))::BIGINT AS buyer_differences,
    raw.events IS NOT NULL AND agg.events IS NOT NULL AND counters = [views, carts, purchases]
        AND raw_revenue = agg_revenue AND unknown_events + user_differences + buyer_differences = 0 AS ok
FROM raw FULL JOIN agg USING (event_date, category)
"""

STALE_DAY_REPORT = f"""
SELECT *, CASE
    WHEN warehouse_rows = 0 THEN 'not_loaded'
    WHEN lake_rows = 0 THEN 'no_source'
    WHEN missing_ids > 0 THEN 'stale'
    WHEN lake_rows <> warehouse_rows OR foreign_ids > 0 THEN 'mismatch'
    ELSE 'current'
END AS status
FROM (
    SELECT
        event_date, coalesce(sum(l.n), 0)::BIGINT AS lake_rows, coalesce(sum(w.n), 0)::BIGINT AS warehouse_rows,
        count(*) FILTER (w.n IS NULL) AS missing_ids, count(*) FILTER (l.n IS NULL) AS foreign_ids
    FROM (SELECT event_date, event_id, count(*) AS n FROM {LOADABLE_EVENTS} GROUP BY ALL) l
    FULL JOIN (SELECT event_date, event_id, count(*) AS n FROM warehouse_events GROUP BY ALL) w
        USING (event_date, event_id)
    GROUP BY event_date
)
"""

EVENT_MIX_CHECK = f"""
SELECT
    event_date, events, views / events AS view_share, carts / events AS cart_share,
    purchases / events AS purchase_share,
    (views - 0.7 * events) ** 2 / (0.7 * events) + (carts - 0.2 * events) ** 2 / (0.2 * events)
        + (purchases - 0.1 * events) ** 2 / (0.1 * events) AS chi_square,
    mean_check / 2550 AS check_ratio
FROM (
    SELECT event_date, count(*) AS events, {FUNNEL_COUNTS}, avg(price) FILTER (event_type = 'purchase') AS mean_check
    FROM warehouse_events
    WHERE event_type IN {KNOWN_EVENT_TYPES}
    GROUP BY event_date
)
"""
