"""Next-event lookup and sessionization per user, using time slices to limit skew from high-volume users."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lead,
    row_number,
    shiftright,
    struct,
    unix_micros,
    when,
)

from cartlake.functions.events import count_where, is_event_type, all_not_null
from cartlake.functions.times import HOUR, MINUTE, elapsed_micros, floor_div, time_slot
from cartlake.operators.skew import find_hot_keys
from cartlake.operators.totals import union_by_name
from cartlake.schema import CART, KAFKA_POSITION_COLUMNS, PURCHASE

SESSION_GAP = 30 * MINUTE
SESSION_COUNTS = ("events", "carts", "purchases")
CROWDED_SLICE_ROWS = 100_000

_EVENT_ORDER = ("event_ts", *KAFKA_POSITION_COLUMNS)
# A run is a group of rows with the same user, timestamp and Kafka partition, spanning at most 2**14 consecutive offsets.
_RUN_BITS = 14

# Slice width as a multiple of the lookback, which limits the rows replicated to adjacent slices to about a quarter.
_SLICE_WIDTH_FACTOR = 4
_MIN_SLICE_WIDTH = HOUR


def slice_width(lookback: int) -> int:
    """Return the slice width, in microseconds, that `with_time_slices` uses for `lookback`."""
    return max(abs(lookback) * _SLICE_WIDTH_FACTOR, _MIN_SLICE_WIDTH)


def with_time_slices(
    rows: DataFrame, lookback: int, lend: Column | None = None
) -> DataFrame:
    """Add a time `slice` for window partitioning, and replicate each row to the slice `lookback` microseconds away.

    A window over one slice then includes everything within `lookback` of its `own` rows: earlier rows if `lookback`
    is positive, later ones if it is negative. If `lend` is given, only rows matching that predicate are replicated.
    """
    width = slice_width(lookback)
    own_slice = time_slot("event_ts", width)
    target_slice = floor_div(unix_micros("event_ts") + lookback, width)
    should_replicate = (
        own_slice != target_slice
        if lend is None
        else (own_slice != target_slice) & lend
    )
    slices = when(should_replicate, array(own_slice, target_slice)).otherwise(
        array(own_slice)
    )
    return rows.withColumn("slice", explode(slices)).withColumn(
        "own", col("slice") == own_slice
    )


def is_in_hot_slice(events: DataFrame, lookback: int) -> Column:
    """Return whether the row's user and time slice are too large for one task, due to a burst or duplicates."""
    slice_expr = f"unix_micros(event_ts) DIV {slice_width(lookback)}"
    return find_hot_keys(events, ["user_id", slice_expr], CROWDED_SLICE_ROWS).matches()


def with_next_event(
    lake_rows: DataFrame, columns: Sequence[str], gap: int = SESSION_GAP
) -> DataFrame:
    """Return `columns` for each deduplicated message, plus a `next` struct holding the user's next event.

    Timestamp ties are broken by Kafka position. `next` is null unless the next event occurs within `gap`.
    Rows with a null in the user id, the timestamp or any of `columns` are excluded.

    Non-skewed rows are shuffled once, by slice. Rows in a hot slice are first linked within short runs, and only
    the first and last row of each run are shuffled to the slice.
    """
    events = lake_rows.filter(all_not_null("user_id", "event_ts", *columns)).select(
        "user_id", *_EVENT_ORDER, *columns
    )
    is_hot = is_in_hot_slice(events, gap)
    next_event = lead(struct(*_EVENT_ORDER, *columns))

    offset_bucket = shiftright("kafka_offset", _RUN_BITS)
    run_window = Window.partitionBy(
        "user_id", "event_ts", "kafka_partition", offset_bucket
    ).orderBy("kafka_offset")
    runs = (
        events.filter(is_hot)
        .distinct()
        .withColumns(
            {"next": next_event.over(run_window), "step": row_number().over(run_window)}
        )
    )
    run_boundaries = (
        runs.withColumn("linked", all_not_null("next"))
        .filter("step = 1 OR NOT linked")
        .drop("next", "step")
    )

    slice_window = Window.partitionBy("user_id", "slice").orderBy(*_EVENT_ORDER)
    next_is_duplicate = struct(*KAFKA_POSITION_COLUMNS).eqNullSafe(
        struct(*(f"next.{name}" for name in KAFKA_POSITION_COLUMNS))
    )
    remaining_events = (
        with_time_slices(union_by_name(events.filter(~is_hot), run_boundaries), -gap)
        .withColumn("next", next_event.over(slice_window))
        .filter(col("own") & ~col("linked").eqNullSafe(True) & ~next_is_duplicate)
    )
    within_gap = elapsed_micros("event_ts", "next.event_ts") <= gap
    return union_by_name(remaining_events, runs.filter(all_not_null("next"))).select(
        *columns, when(within_gap, col("next")).alias("next")
    )


def build_partial_sessions(lake_rows: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Pre-aggregate each user's events into time slots of length `gap`, within which a session cannot time out.

    The aggregation runs map-side and bounds the rows per user and day, even for the most active users.
    """
    return (
        lake_rows.filter(all_not_null("user_id", "event_ts"))
        .groupBy("user_id", time_slot("event_ts", gap).alias("slot"))
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            count("*").alias("events"),
            count_where(is_event_type(CART)).alias("carts"),
            count_where(is_event_type(PURCHASE)).alias("purchases"),
        )
        .drop("slot")
    )


def with_session_start(
    partial_sessions: DataFrame, gap: int = SESSION_GAP
) -> DataFrame:
    """Add `session_start` to each partial session. Their `first_ts` to `last_ts` intervals may overlap."""
    user_window = Window.partitionBy("user_id").orderBy("first_ts")
    previous_end = F.max("last_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_start = when(
        previous_end.isNull() | (elapsed_micros(previous_end, "first_ts") > gap),
        col("first_ts"),
    )
    return partial_sessions.withColumn("session_start", new_session_start).withColumn(
        "session_start", F.max("session_start").over(user_window)
    )


def merge_partial_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge partial sessions into one row per `user_id` and `session_start`."""
    return partial_sessions.groupBy("user_id", "session_start").agg(
        F.max("last_ts").alias("session_end"),
        *(F.sum(name).alias(name) for name in SESSION_COUNTS),
    )


def sessions(lake_rows: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Sessionize each user's events, starting a new session after inactivity longer than `gap`."""
    return merge_partial_sessions(
        with_session_start(build_partial_sessions(lake_rows, gap), gap)
    )
