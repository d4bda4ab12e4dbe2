"""DuckDB SQL reference queries for the `products` reports."""

from cartlake.common_sql import FUNNEL_COUNTS, CONVERSION_RATES

TOP_PRODUCTS_BY_CATEGORY = """
SELECT
    event_date, category,
    (row_number() OVER (PARTITION BY event_date, category ORDER BY sum(price) DESC, product_id))::INT AS place,
    product_id, sum(price) AS revenue, count(*) AS purchases, count(DISTINCT user_id) AS buyers
FROM warehouse_events
WHERE event_type = 'purchase'
GROUP BY event_date, category, product_id
QUALIFY place <= 5
"""

PRODUCT_REVENUE_CLASSES = """
WITH earners AS (
    SELECT product_id, sum(price) AS revenue
    FROM warehouse_events
    WHERE event_type = 'purchase'
    GROUP BY product_id
    HAVING revenue > 0
)
SELECT
    product_id, revenue, row_number() OVER best AS place,
    sum(revenue) OVER best / sum(revenue) OVER () AS cumulative_share,
    CASE
        WHEN 100 * (sum(revenue) OVER best - revenue) < 80 * sum(revenue) OVER () THEN 'A'
        WHEN 100 * (sum(revenue) OVER best - revenue) < 95 * sum(revenue) OVER () THEN 'B'
        ELSE 'C'
    END AS revenue_class
FROM earners
WINDOW best AS (ORDER BY revenue DESC, product_id)
"""

CHECK_PERCENTILES = """
WITH purchases AS (SELECT category, price FROM warehouse_events WHERE event_type = 'purchase'),
quartiles AS (
    SELECT
        category, prices[(25 * n + 99) // 100] AS p25, prices[(50 * n + 99) // 100] AS p50,
        prices[(75 * n + 99) // 100] AS p75, prices[(99 * n + 99) // 100] AS p99
    FROM (SELECT category, list(price ORDER BY price) AS prices, count(*) AS n FROM purchases GROUP BY category)
)
SELECT
    category, count(*) AS purchases, p25, p50, p75, p99,
    count(*) FILTER (NOT usual) AS outliers, avg(price) FILTER (usual) AS trimmed_check
FROM (
    SELECT *, price BETWEEN p25 - 1.5 * (p75 - p25) AND p75 + 1.5 * (p75 - p25) AS usual
    FROM purchases JOIN quartiles USING (category)
)
GROUP BY ALL
"""

PRODUCT_FUNNEL = f"""
SELECT *, {CONVERSION_RATES}
FROM (
    SELECT
        product_id,
        (
            SELECT category FROM lake_events
            WHERE product_id = e.product_id AND category IS NOT NULL
            GROUP BY category ORDER BY count(*) DESC, category LIMIT 1
        ) AS main_category,
        {FUNNEL_COUNTS},
        count(DISTINCT user_id) FILTER (event_type = 'view') AS viewers,
        count(DISTINCT user_id) FILTER (event_type = 'add_to_cart') AS carters,
        count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers
    FROM lake_events e
    WHERE product_id IS NOT NULL
    GROUP BY product_id
)
"""

PRODUCT_PRICE_HISTORY = """
WITH points AS (
    SELECT product_id, event_ts, max(price) AS price, max(price) IS DISTINCT FROM lag(max(price)) OVER line AS changed
    FROM warehouse_events
    GROUP BY product_id, event_ts
    WINDOW line AS (PARTITION BY product_id ORDER BY event_ts)
)
SELECT
    product_id, version_no, price, min(event_ts) AS valid_from,
    lead(min(event_ts)) OVER (PARTITION BY product_id ORDER BY version_no) AS valid_to, count(*) AS observations
FROM (SELECT *, count(*) FILTER (changed) OVER (PARTITION BY product_id ORDER BY event_ts) AS version_no FROM points)
GROUP BY product_id, version_no, price
"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM (SELECT DISTINCT user_id, product_id FROM lake_events WHERE event_type = 'purchase')
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT
    a.product_id,
    (row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id))::INT AS place,
    b.product_id AS other_product_id,
    count(*) AS shared_buyers,
    count(*) * (SELECT count(DISTINCT user_id) FROM bought) / (a.buyers * b.buyers) AS lift
FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
HAVING count(*) >= 2
QUALIFY place <= 5
"""

FREQUENT_PRODUCT_SETS = """
WITH RECURSIVE chosen AS (
    SELECT DISTINCT user_id, product_id
    FROM lake_events
    WHERE event_type IN ('add_to_cart', 'purchase') AND user_id IS NOT NULL AND product_id IS NOT NULL
),
holders AS (
    SELECT user_id, []::BIGINT[] AS items, count(*) OVER () AS everybody FROM chosen GROUP BY user_id
    UNION ALL
    SELECT user_id, list_append(h.items, product_id), everybody
    FROM holders h JOIN chosen USING (user_id)
    WHERE len(h.items) = 0 OR product_id > h.items[-1]
    QUALIFY count(*) OVER (PARTITION BY h.items, product_id) * 500 >= greatest(5 * 500, everybody)
)
SELECT
    array_to_string(items, ',') AS product_ids, len(items)::INT AS set_size,
    count(*) AS baskets, count(*) / everybody AS support
FROM holders
WHERE len(items) > 0
GROUP BY items, everybody
"""
