"""Encode and decode events as Kafka messages. All functions support both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    inline,
    inline_outer,
    length,
    lit,
    struct,
    to_json,
    try_element_at,
    when,
)

from cartlake.functions import payload
from cartlake.functions.times import parse_iso_timestamp, utc_date
from cartlake.schema import KAFKA_POSITION_COLUMNS, EVENT_FIELDS

_NUMBER_FIELDS = {"user_id": "int", "product_id": "int", "price": "double"}


def encode_events(events: DataFrame) -> DataFrame:
    """Encode events with a `send_seq` as UTF-8 messages, keyed by user ID, with the seven fields as a JSON value."""
    fields = {name: col(name) for name in EVENT_FIELDS}
    fields["price"] = when(F.abs("price") < float("inf"), col("price"))
    json_value = to_json(
        struct(*(column.alias(name) for name, column in fields.items())),
        {"ignoreNullFields": "false", "timeZone": "UTC"},
    )
    return events.select(
        "send_seq",
        col("user_id").cast("string").cast("binary").alias("msg_key"),
        json_value.cast("binary").alias("msg_value"),
    )


def decode_events(
    messages: DataFrame,
    fields: Sequence[str] = EVENT_FIELDS,
    keep: Sequence[str] = KAFKA_POSITION_COLUMNS,
    include_invalid: bool = False,
) -> DataFrame:
    """Decode messages whose value is a single well-formed JSON object with an `event_id`.

    The result has `fields`, the message columns in `keep` and `event_date`. A field of the wrong type becomes null
    instead of raising an error. With `include_invalid`, invalid messages are retained with all event fields null.
    """
    field_types = {
        name: _NUMBER_FIELDS.get(name, "string")
        for name in ("event_id", "event_ts", *fields)
    }
    parsed = payload.parse_json_object(col("msg_value"), field_types)
    # Drop invalid messages with a generator; a filter would be pushed down and parse each message twice.
    events = F.filter(array(parsed), lambda event: event["event_id"].isNotNull())
    inline_fn = inline_outer if include_invalid else inline
    return (
        messages.select(inline_fn(events), *keep)
        .withColumn("event_ts", parse_iso_timestamp(col("event_ts")))
        .select(*fields, *keep, utc_date("event_ts").alias("event_date"))
    )


def is_valid_event() -> Column:
    """Return whether `decode_events` accepts the message.

    Nesting over 1,000 levels deep in any string field makes the message invalid.
    """
    string_fields = {
        name: "string" for name in EVENT_FIELDS if name not in _NUMBER_FIELDS
    }
    return payload.parse_json_object(col("msg_value"), string_fields)[
        "event_id"
    ].isNotNull()


def value_bytes() -> Column:
    """Return the size of the message value in bytes, or 0 if it is null."""
    return coalesce(length("msg_value"), lit(0)).cast("long")


def get_dead_letters(messages: DataFrame) -> DataFrame:
    """Return the raw messages that `decode_events` drops, with a `reason` column added."""
    reason_by_type = create_map(
        lit("object"), lit("no_event_id"), lit("other"), lit("not_object")
    )
    reason = when(value_bytes() == 0, "empty").otherwise(
        coalesce(
            try_element_at(reason_by_type, payload.document_type(col("msg_value"))),
            lit("not_json"),
        )
    )
    return messages.filter(~is_valid_event()).withColumn("reason", reason)


def expected_json_type(field: str) -> str:
    """Return the JSON type that producers are expected to use for an event field."""
    return "number" if field in _NUMBER_FIELDS else "string"
