"""Event domain constants and the schema for each pipeline stage."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Event domain: event types with their typical percentages, product categories and the price range.
VIEW = "view"
CART = "add_to_cart"
PURCHASE = "purchase"
EVENT_TYPE_PERCENT = {VIEW: 70, CART: 20, PURCHASE: 10}
CATEGORIES = ("electronics", "clothing", "books", "home", "sport")
MIN_PRICE = 100
MAX_PRICE = 5000

EVENT_TYPES = tuple(EVENT_TYPE_PERCENT)
EVENT_FIELDS = (
    "event_id",
    "user_id",
    "product_id",
    "category",
    "price",
    "event_type",
    "event_ts",
)
KAFKA_POSITION_COLUMNS = ("kafka_partition", "kafka_offset")

PRICE = DecimalType(10, 2)
REVENUE = DecimalType(38, 2)


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from `columns`, overriding or extending the fields of `base`."""
    base_types = {field.name: field.dataType for field in base or ()}
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in (base_types | columns).items()
        ]
    )


OUTBOX_EVENTS = build_schema(
    send_seq=LongType(),
    event_id=StringType(),
    user_id=LongType(),
    product_id=LongType(),
    category=StringType(),
    price=DoubleType(),
    event_type=StringType(),
    event_ts=StringType(),
)

MESSAGES = build_schema(
    topic=StringType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    broker_ts=TimestampType(),
    kafka_offset=LongType(),
    kafka_partition=IntegerType(),
)

DECODED_EVENTS = build_schema(
    event_id=StringType(),
    user_id=IntegerType(),
    product_id=IntegerType(),
    category=StringType(),
    price=DoubleType(),
    event_type=StringType(),
    event_ts=TimestampType(),
    kafka_partition=IntegerType(),
    kafka_offset=LongType(),
    event_date=DateType(),
)

# Messages use 32-bit IDs. The Parquet reader widens them, so this schema supports both 32-bit and 64-bit lakes.
LAKE_EVENTS = build_schema(DECODED_EVENTS, user_id=LongType(), product_id=LongType())

DEDUPLICATED_EVENTS = build_schema(LAKE_EVENTS, copies=LongType())

REJECTED_EVENTS = build_schema(LAKE_EVENTS, reject_reason=StringType())

WAREHOUSE_EVENTS = build_schema(
    event_id=StringType(),
    user_id=LongType(),
    product_id=LongType(),
    category=StringType(),
    price=PRICE,
    event_type=StringType(),
    event_ts=TimestampType(),
    event_date=DateType(),
    loaded_at=TimestampType(),
)

AGGREGATE_STATES = build_schema(
    event_date=DateType(),
    category=StringType(),
    user_ids=ArrayType(LongType()),
    buyer_ids=ArrayType(LongType()),
    view_count=LongType(),
    cart_count=LongType(),
    purchase_count=LongType(),
    revenue=REVENUE,
)

DAILY_RUNS = build_schema(
    run_id=LongType(),
    run_type=StringType(),
    data_interval_end=TimestampType(),
    run_after=TimestampType(),
)
