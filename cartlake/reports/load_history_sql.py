"""DuckDB SQL reference queries for the `load_history` reports."""

from cartlake.common_sql import REVENUE, TARGET_DAY, rounded_ratio_sql

INSERT_HISTORY = """
SELECT
    event_date, count(DISTINCT loaded_at) AS inserts, min(loaded_at) AS first_loaded_at,
    max(loaded_at) AS last_loaded_at, count(*) AS stored_rows, count(*) FILTER (insert_no > 1) AS reinserted_rows
FROM (SELECT *, rank() OVER (PARTITION BY event_date, event_id ORDER BY loaded_at) AS insert_no FROM warehouse_events)
GROUP BY event_date
"""

REPEATED_EVENT_IMPACT = f"""
SELECT *, {rounded_ratio_sql("100 * surplus_revenue * sign(revenue)", "abs(revenue)", 1)} AS surplus_revenue_pct
FROM (
    SELECT
        event_date,
        count(*) FILTER (copy_no > 1 AND event_type = 'view') AS surplus_views,
        count(*) FILTER (copy_no > 1 AND event_type = 'add_to_cart') AS surplus_carts,
        count(*) FILTER (copy_no > 1 AND event_type = 'purchase') AS surplus_purchases,
        {REVENUE} AS revenue,
        coalesce(sum(price) FILTER (copy_no > 1 AND event_type = 'purchase'), 0)::DECIMAL(38, 2) AS surplus_revenue
    FROM (
        SELECT *, row_number() OVER (PARTITION BY event_date, event_id, event_type ORDER BY price DESC) AS copy_no
        FROM warehouse_events
    )
    GROUP BY event_date
)
"""

RUN_COVERAGE = f"""
SELECT
    event_date, coalesce(r.n, 0) AS runs, coalesce(l.n, 0) AS lake_rows, coalesce(w.n, 0) AS warehouse_rows,
    CASE
        WHEN w.n IS NOT NULL THEN 'loaded'
        WHEN l.n IS NULL THEN 'no_data'
        WHEN r.n IS NULL THEN 'never_run'
        ELSE 'run_left_nothing'
    END AS status
FROM (SELECT {TARGET_DAY} AS event_date, count(*) AS n FROM daily_runs GROUP BY ALL) r
FULL JOIN (SELECT event_date, count(*) AS n FROM lake_events WHERE event_date IS NOT NULL GROUP BY ALL) l
    USING (event_date)
FULL JOIN (SELECT event_date, count(*) AS n FROM warehouse_events GROUP BY ALL) w USING (event_date)
"""
