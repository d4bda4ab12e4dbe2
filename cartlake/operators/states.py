"""Aggregate states per day and category: additive counters, and id lists that merge by union.

Distinct user counts are not additive, because a user can appear in several categories and inserts, so each state
stores the ids instead. Any number of rows may share a day and category, and readers always merge them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, shiftright, when

from cartlake.functions.events import (
    FUNNEL_STEPS,
    funnel_counts,
    is_event_type,
    purchase_revenue,
)
from cartlake.functions.numbers import money_total, total
from cartlake.operators.idsets import (
    bit_mask,
    build_id_bitmaps,
    collect_bitmap_ids,
    bitmap_union_agg,
    word_index,
    bitmap_cardinalities,
)
from cartlake.operators.totals import sum_by_key, union_by_name
from cartlake.schema import AGGREGATE_STATES, PURCHASE

STATE_KEY = ("event_date", "category")

# Map each final metric to the state column it is computed from.
ID_LIST_COLUMNS = {"users": "user_ids", "buyers": "buyer_ids"}
SUM_COLUMNS = {
    "views": "view_count",
    "carts": "cart_count",
    "purchases": "purchase_count",
    "revenue": "revenue",
}

# Each state row covers one block of 2**10 bitmap words, or 65,536 consecutive ids. This bounds the size of its id
# lists and spreads a skewed day and category across as many tasks as it has id blocks.
_BLOCK_BITS = 10


def build_states(events: DataFrame) -> DataFrame:
    """Build aggregate states from the given warehouse events only."""
    return _bitmaps_to_states(aggregate_event_bitmaps(events, STATE_KEY))


def merge_states(states: DataFrame) -> DataFrame:
    """Merge states into one row per day, category and id block. The result can be merged again."""
    sums = sum_by_key(STATE_KEY, select_additive_metrics(states, STATE_KEY)).withColumn(
        "word", lit(0)
    )
    return _bitmaps_to_states(
        union_by_name(merge_state_bitmaps(states, STATE_KEY), sums)
    )


def aggregate_event_bitmaps(
    events: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute `users` and `buyers` bitmaps, additive metrics and `extra_aggs` per key and user id bitmap word."""
    user_mask = bit_mask("user_id")
    return events.groupBy(*keys, word_index("user_id").alias("word")).agg(
        bitmap_union_agg(user_mask).alias("users"),
        bitmap_union_agg(when(is_event_type(PURCHASE), user_mask)).alias("buyers"),
        *funnel_counts(),
        purchase_revenue().alias("revenue"),
        *extra_aggs,
    )


def finalize_states(
    states: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str] = (*ID_LIST_COLUMNS, *SUM_COLUMNS),
) -> DataFrame:
    """Merge states into final `metrics`, one row per value of `keys`. Only the required columns are read."""
    partials = [
        select_additive_metrics(
            states, keys, [name for name in metrics if name in SUM_COLUMNS]
        )
    ]
    if distinct_metrics := [name for name in metrics if name in ID_LIST_COLUMNS]:
        partials.append(
            bitmap_cardinalities(
                merge_state_bitmaps(states, keys, distinct_metrics),
                keys,
                *distinct_metrics,
            )
        )
    return sum_by_key(keys, *partials).select(*keys, *metrics)


def select_additive_metrics(
    states: DataFrame, keys: Sequence[str], metrics: Sequence[str] = tuple(SUM_COLUMNS)
) -> DataFrame:
    """Select `keys` and the additive state columns, aliased to their metric names."""
    return states.select(
        *keys, *(col(SUM_COLUMNS[name]).alias(name) for name in metrics)
    )


def merge_state_bitmaps(
    states: DataFrame,
    keys: Sequence[str],
    distinct_metrics: Sequence[str] = tuple(ID_LIST_COLUMNS),
) -> DataFrame:
    """Merge the id lists into `users` and `buyers` bitmaps per key."""
    return build_id_bitmaps(
        _explode_ids(states, keys, distinct_metrics),
        keys,
        "id",
        **{name: col(name) for name in distinct_metrics},
    )


def state_event_count() -> Column:
    """Return the number of events counted in a state row, which excludes unknown event types."""
    return col("view_count") + col("cart_count") + col("purchase_count")


def _explode_ids(
    states: DataFrame, keys: Sequence[str], distinct_metrics: Sequence[str]
) -> DataFrame:
    """Explode each id list into one row per `id`, with a boolean flag column named after its metric."""
    return union_by_name(
        *(
            states.select(
                *keys, explode(ID_LIST_COLUMNS[name]).alias("id"), lit(True).alias(name)
            )
            for name in distinct_metrics
        )
    )


def _bitmaps_to_states(bitmaps: DataFrame) -> DataFrame:
    """Group bitmap words by block before decoding them to id lists, as one row per id would exhaust task memory."""
    block_keys = [*STATE_KEY, "block"]
    return (
        bitmaps.withColumn("block", shiftright("word", _BLOCK_BITS))
        .repartition(*block_keys)
        .groupBy(*block_keys)
        .agg(
            *(
                collect_bitmap_ids(name).alias(column)
                for name, column in ID_LIST_COLUMNS.items()
            ),
            *(total(name).alias(SUM_COLUMNS[name]) for name in FUNNEL_STEPS),
            money_total("revenue").alias("revenue"),
        )
        .select(*AGGREGATE_STATES.names)
    )
