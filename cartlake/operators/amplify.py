"""Scale up an event dataset while preserving its dates and distributions.

IDs and time offsets are derived from hashes of the source row's storage location instead of random numbers. This
distinguishes duplicate rows without a shuffle and keeps the output identical across task retries, reruns and backfills.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)

from cartlake.functions.identifiers import hex_id
from cartlake.functions.times import DAY, HOUR, SECOND, floor_div
from cartlake.operators.layout import ROW_HASH, with_row_hash
from cartlake.operators.totals import global_aggregate

# Default number of warehouse rows per lake row, and the granularity of the user ID offset between copies.
DEFAULT_MULTIPLIER = 10
USER_STEP_UNIT = 1000

_SHIFT_SECONDS = HOUR // SECOND
_DAY_SECONDS = DAY // SECOND
_SECOND_HASH = "_second_hash"
_SEED_COLUMNS = (ROW_HASH, _SECOND_HASH)


def validate_multiplier(multiplier: int) -> int:
    """Return `multiplier`, raising `ValueError` unless it is a positive integer."""
    if (
        isinstance(multiplier, bool)
        or not isinstance(multiplier, int)
        or multiplier < 1
    ):
        raise ValueError(f"the multiplier is a whole number from 1, got {multiplier!r}")
    return multiplier


def user_step(max_user_id: Column) -> Column:
    """Return the user ID offset between copies: the smallest positive multiple of 1000 above `max_user_id`."""
    return (
        floor_div(greatest(max_user_id.cast("long"), lit(0)), USER_STEP_UNIT) + 1
    ) * USER_STEP_UNIT


def amplify(events: DataFrame, multiplier: int = DEFAULT_MULTIPLIER) -> DataFrame:
    """Generate `multiplier` rows per event, numbered by `copy_no`, with `source_event_id` and `source_ts` added.

    Copy 0 is the original event. Copy k gets a new event ID, a user ID offset by k times `user_step`, and a
    timestamp up to an hour later, wrapping within the same UTC day.
    """
    validate_multiplier(multiplier)
    return make_copies(
        with_seeds(events),
        multiplier,
        global_aggregate(events, user_step(F.max("user_id"))),
    )


def with_seeds(events: DataFrame) -> DataFrame:
    """Add the two seed hashes used to generate copies (see `with_row_hash`). The result is safe to shuffle."""
    return with_row_hash(events, _SECOND_HASH).withColumns(
        {seed: xxhash64(seed, "event_id") for seed in _SEED_COLUMNS}
    )


def make_copies(
    seeded_events: DataFrame, multiplier: int, user_id_step: Column
) -> DataFrame:
    """Replicate the output of `with_seeds` as described in `amplify`, offsetting user IDs by `user_id_step` per copy."""
    copy_no = col("copy_no")
    new_id = hex_id(*(xxhash64(seed, copy_no) for seed in _SEED_COLUMNS))
    return (
        seeded_events.withColumn("_step", user_id_step)
        .withColumn("copy_no", explode(sequence(lit(0), lit(multiplier - 1))))
        .withColumns(
            {
                "source_event_id": col("event_id"),
                "source_ts": col("event_ts"),
                "event_id": when(copy_no > 0, new_id).otherwise(col("event_id")),
                "user_id": col("user_id") + copy_no * col("_step"),
                "event_ts": when(copy_no > 0, _shifted_time()).otherwise(
                    col("event_ts")
                ),
            }
        )
        .drop("_step", *_SEED_COLUMNS)
    )


def _shifted_time() -> Column:
    epoch_seconds = unix_seconds("event_ts")
    day_start = epoch_seconds - pmod(epoch_seconds, lit(_DAY_SECONDS))
    offset = pmod(xxhash64("copy_no", _SECOND_HASH), lit(_SHIFT_SECONDS))
    return timestamp_seconds(
        day_start + pmod(epoch_seconds + offset, lit(_DAY_SECONDS))
    )
