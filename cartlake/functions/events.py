"""Predicates and aggregates over event rows."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count, expr, when

from cartlake.functions.numbers import percent, price_total, to_price
from cartlake.schema import CART, PURCHASE, VIEW

# Maps each funnel count column to its event type.
FUNNEL_STEPS = {"views": VIEW, "carts": CART, "purchases": PURCHASE}


def is_event_type(*event_types: str) -> Column:
    """Return whether the row's event type exactly matches one of `event_types`."""
    return col("event_type").isin(*event_types)


def all_not_null(*columns: str) -> Column:
    """Return whether all the given columns are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def count_where(condition: Column) -> Column:
    """Count the rows where `condition` is true."""
    return count(when(condition, 1))


def funnel_counts() -> list[Column]:
    """Return the `views`, `carts` and `purchases` count aggregates. Other event types are ignored."""
    return [
        count_where(is_event_type(event_type)).alias(name)
        for name, event_type in FUNNEL_STEPS.items()
    ]


def purchase_revenue() -> Column:
    """Sum purchase prices, each rounded to cents. Prices that do not fit the warehouse price type are ignored."""
    return price_total(when(is_event_type(PURCHASE), to_price("price")))


def conversion_rates() -> list[Column]:
    """Compute the two funnel conversion rates from the `views`, `carts` and `purchases` columns."""
    return [
        percent("carts", "views").alias("view_to_cart_pct"),
        percent("purchases", "carts").alias("cart_to_purchase_pct"),
    ]
