"""SQL fragments shared by the `*_sql` modules.

Those modules are reference implementations of the queries, written in plain DuckDB SQL over exported tables and
not designed to scale. Jobs never run them: the tests use them to verify the results of the Spark plans.
"""

KNOWN_EVENT_TYPES = "('view', 'add_to_cart', 'purchase')"

# Cast via VARCHAR so that rounding applies to the decimal representation, not the binary floating-point value.
DECIMAL_PRICE = "TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(10, 2))"

FUNNEL_COUNTS = """
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'add_to_cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases
"""

REVENUE = f"coalesce(sum({DECIMAL_PRICE}) FILTER (event_type = 'purchase'), 0)::DECIMAL(38, 2)"

TOTAL_EVENT_COUNT = "coalesce(sum(view_count + cart_count + purchase_count), 0)::BIGINT"

REJECT_REASON = f"""
    CASE
        WHEN user_id IS NULL OR product_id IS NULL OR category IS NULL OR price IS NULL
            OR event_type IS NULL OR event_ts IS NULL OR event_date IS NULL THEN 'null_field'
        WHEN user_id < 0 OR product_id < 0 THEN 'negative_id'
        WHEN {DECIMAL_PRICE} IS NULL THEN 'bad_price'
    END
"""

LOADABLE_EVENTS = f"(SELECT * REPLACE ({DECIMAL_PRICE} AS price) FROM lake_events WHERE {REJECT_REASON} IS NULL)"

TARGET_DAY = "(coalesce(data_interval_end, run_after) AT TIME ZONE 'UTC')::DATE - 1"

JSON_DOCUMENTS = """(
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM (SELECT *, TRY(decode(msg_value)) AS payload FROM topic_messages)
)"""

_ISO_TIME = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
_ZONE = r"(Z|[+-]\d\d(:?\d\d)?)"


def parse_iso_timestamp_sql(text: str) -> str:
    """Return SQL that parses an ISO timestamp, assuming UTC if it has no offset. Other strings yield null."""
    return f"""TRY_CAST(CASE
        WHEN regexp_full_match({text}, '{_ISO_TIME}') THEN ({text}) || 'Z'
        WHEN regexp_full_match({text}, '{_ISO_TIME}{_ZONE}') THEN {text}
    END AS TIMESTAMPTZ)"""


DECODED = f"""(
    SELECT *, (event_ts AT TIME ZONE 'UTC')::DATE AS event_date
    FROM (
        SELECT
            doc ->> 'event_id' AS event_id,
            CASE WHEN json_type(doc, 'user_id') LIKE '%INT' THEN TRY_CAST(doc ->> 'user_id' AS INT) END AS user_id,
            CASE WHEN json_type(doc, 'product_id') LIKE '%INT'
                THEN TRY_CAST(doc ->> 'product_id' AS INT) END AS product_id,
            doc ->> 'category' AS category,
            CASE WHEN json_type(doc, 'price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(doc ->> 'price' AS DOUBLE) END AS price,
            doc ->> 'event_type' AS event_type,
            {parse_iso_timestamp_sql("doc ->> 'event_ts'")} AS event_ts,
            kafka_partition, kafka_offset, broker_ts
        FROM {JSON_DOCUMENTS}
        WHERE json_type(doc) = 'OBJECT'
    )
    WHERE event_id IS NOT NULL
)"""

SESSIONS = """(
    SELECT
        user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
        count(*) FILTER (event_type = 'add_to_cart') AS carts, count(*) FILTER (event_type = 'purchase') AS purchases
    FROM (
        SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY user_id ORDER BY event_ts) AS session_no
        FROM (
            SELECT
                *, epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER (PARTITION BY user_id ORDER BY event_ts) AS pause
            FROM lake_events
            WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
        )
    )
    GROUP BY user_id, session_no
)"""


def rounded_ratio_sql(numerator: str, denominator: str, digits: int) -> str:
    """Return SQL for the exact ratio of a count or monetary amount to a count, rounded half away from zero."""
    dividend = f"(({numerator}) * 100)::HUGEINT"
    divisor = f"(nullif({denominator}, 0) * 100)::HUGEINT"
    return f"(sign({dividend}) * ((2 * abs({dividend}) * {10**digits} + {divisor}) // (2 * {divisor})))::DOUBLE / {10**digits}"


def distinct_actions_sql(event_type: str) -> str:
    """Return a subquery of the distinct actions of one event type, with epoch microseconds in column `us`."""
    return f"""(
        SELECT DISTINCT user_id, product_id, event_ts, epoch_us(event_ts) AS us
        FROM lake_events
        WHERE event_type = '{event_type}' AND user_id IS NOT NULL AND product_id IS NOT NULL AND event_ts IS NOT NULL
    )"""


def count_distinct_ids_sql(list_column: str) -> str:
    """Return a SQL aggregate that counts the distinct non-null IDs in a list column."""
    return f"coalesce(list_unique(flatten(list({list_column}))), 0)::BIGINT"


CONVERSION_RATES = f"""
    {rounded_ratio_sql("100 * carts", "views", 1)} AS view_to_cart_pct,
    {rounded_ratio_sql("100 * purchases", "carts", 1)} AS cart_to_purchase_pct
"""

MERGED_STATES = f"""
    {count_distinct_ids_sql("user_ids")} AS users,
    {count_distinct_ids_sql("buyer_ids")} AS buyers,
    coalesce(sum(view_count), 0)::BIGINT AS views,
    coalesce(sum(cart_count), 0)::BIGINT AS carts,
    coalesce(sum(purchase_count), 0)::BIGINT AS purchases,
    coalesce(sum(revenue), 0)::DECIMAL(38, 2) AS revenue
"""
