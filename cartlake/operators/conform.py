"""Validate lake rows and conform them to the warehouse schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, unix_seconds, when

from cartlake.functions.events import all_not_null
from cartlake.functions.numbers import to_price
from cartlake.functions.times import SECOND, floor_time
from cartlake.schema import LAKE_EVENTS

# The smallest price that exceeds ten digits of precision when rounded to cents.
_FIRST_PRICE_TOO_LARGE = 99_999_999.995


def _validation_rules() -> dict[str, Column]:
    """Return the warehouse validation rules in priority order, keyed by reject reason."""
    return {
        "null_field": all_not_null(*LAKE_EVENTS.names),
        "negative_id": (col("user_id") >= 0) & (col("product_id") >= 0),
        "bad_price": F.abs("price") < _FIRST_PRICE_TOO_LARGE,
    }


def is_loadable() -> Column:
    """Return whether a lake row passes validation; never null. Unexpected strings and negative prices are accepted."""
    is_complete, has_valid_ids, has_valid_price = _validation_rules().values()
    return is_complete & has_valid_ids & has_valid_price


def reject_reason() -> Column:
    """Return the name of the first validation rule a lake row fails, or null if it is loadable."""
    return coalesce(
        *(when(~is_valid, reason) for reason, is_valid in _validation_rules().items())
    )


def get_loadable_rows(lake_df: DataFrame) -> DataFrame:
    """Return valid rows with prices rounded to cents and timestamps truncated to seconds."""
    return lake_df.filter(is_loadable()).withColumns(
        {"price": to_price("price"), "event_ts": floor_time("event_ts", SECOND)}
    )


def rejected_rows(lake_df: DataFrame) -> DataFrame:
    """Return rows that fail validation, with their original values and a `reject_reason`."""
    return lake_df.filter(~is_loadable()).withColumn("reject_reason", reject_reason())


def with_load_time(events: DataFrame) -> DataFrame:
    """Add the current timestamp as `loaded_at`."""
    return events.withColumn("loaded_at", current_timestamp())


def conform_rows(lake_df: DataFrame) -> DataFrame:
    """Convert all lake rows to the warehouse columns and types, with a `reject_reason` for invalid rows."""
    return lake_df.select(
        "event_id",
        "user_id",
        "product_id",
        "category",
        to_price("price").alias("price"),
        "event_type",
        unix_seconds("event_ts").alias("event_seconds"),
        "event_date",
        reject_reason().alias("reject_reason"),
    )
