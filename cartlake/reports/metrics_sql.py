"""DuckDB SQL reference queries for the `metrics` reports."""

from cartlake.common_sql import (
    MERGED_STATES,
    CONVERSION_RATES,
    TARGET_DAY,
    count_distinct_ids_sql,
    rounded_ratio_sql,
)

DAILY_ACTIVE_USERS = f"""
SELECT event_date, {count_distinct_ids_sql("user_ids")} AS dau FROM aggregate_states GROUP BY event_date ORDER BY event_date
"""

DAILY_FUNNEL = f"""
SELECT event_date, views AS total_views, carts AS total_carts, purchases AS total_purchases, {CONVERSION_RATES}
FROM (SELECT event_date, {MERGED_STATES} FROM aggregate_states GROUP BY event_date)
ORDER BY event_date
"""

CATEGORY_REVENUE = f"""
SELECT
    event_date, category, revenue AS total_revenue, purchases AS total_purchases, buyers AS total_buyers,
    {rounded_ratio_sql("revenue", "purchases", 2)} AS avg_check
FROM (SELECT event_date, category, {MERGED_STATES} FROM aggregate_states GROUP BY event_date, category)
ORDER BY event_date, total_revenue DESC
"""

DAY_METRIC_RECORD = f"""
SELECT
    target_day, users AS dau, views, carts, purchases, revenue::DOUBLE AS revenue, {CONVERSION_RATES},
    {rounded_ratio_sql("day.revenue", "purchases", 2)} AS avg_check
FROM (
    SELECT target_day, {MERGED_STATES}
    FROM (SELECT DISTINCT {TARGET_DAY} AS target_day FROM daily_runs)
    LEFT JOIN aggregate_states ON event_date = target_day
    GROUP BY target_day
) AS day
"""

WEEKLY_CATEGORY_ROLLUP = f"""
SELECT
    ['week_category', 'week', 'category', 'total'][grouping(week_start, category) + 1] AS grain,
    week_start, category, {MERGED_STATES}
FROM (SELECT *, date_trunc('week', event_date)::DATE AS week_start FROM aggregate_states)
GROUP BY CUBE (week_start, category)
"""

CATEGORY_REVENUE_TREND = """
WITH daily AS (SELECT event_date, category, sum(revenue) AS revenue FROM aggregate_states GROUP BY ALL)
SELECT
    d.event_date, d.category, d.revenue,
    d.revenue - sum(e.revenue) FILTER (e.event_date = d.event_date - 7) AS week_change,
    sum(e.revenue) FILTER (e.event_date > d.event_date - 7) AS revenue_7d,
    sum(e.revenue) FILTER (e.event_date >= date_trunc('month', d.event_date)) AS month_to_date,
    d.revenue / (SELECT nullif(sum(revenue), 0) FROM daily WHERE event_date = d.event_date) AS day_share
FROM daily d JOIN daily e ON e.category = d.category AND e.event_date <= d.event_date
GROUP BY d.event_date, d.category, d.revenue
"""
