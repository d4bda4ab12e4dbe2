"""Streaming sessionization and cart-to-purchase matching that accept arbitrarily late events.

Spark's session windows and stream-stream joins need a watermark and send all of a user's rows to one task. These
jobs store history in a table instead. Each batch reads only the history for its users and nearby dates, then
upserts the changes.
"""

from functools import reduce
from heapq import nlargest
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from cartlake.functions.events import is_event_type, all_not_null
from cartlake.functions.times import (
    DAY,
    HOUR,
    elapsed_micros,
    elapsed_seconds,
    time_slot,
)
from cartlake.operators.actions import (
    ACTION_KEYS,
    USER_PRODUCT_KEYS,
    filter_actions,
    event_ts_if_type,
)
from cartlake.operators.timeline import (
    SESSION_GAP,
    with_time_slices,
    merge_partial_sessions,
    build_partial_sessions,
    slice_width,
    with_session_start,
)
from cartlake.operators.totals import union_by_name
from cartlake.schema import CART, PURCHASE
from cartlake.sources.scratch import cached
from cartlake.streaming.runner import DEFAULT_TRIGGER, MicroBatch, start_foreach_batch
from cartlake.streaming.sinks import REMOVED, KeyedTable

_MAX_PERIODS = 16


class UserSessions:
    """Sessions per user. A late event can extend an existing session or merge two sessions."""

    def __init__(self, spark: SparkSession, path: str, gap: int = SESSION_GAP):
        schema = """
            user_id bigint, session_start timestamp, session_end timestamp,
            events bigint, carts bigint, purchases bigint
        """
        self._sessions = KeyedTable(
            spark, path, schema, ["user_id", "session_start"], order="session_start"
        )
        self._gap = gap

    def start(
        self, events: DataFrame, checkpoint: str, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        return start_foreach_batch(
            events.select("user_id", "event_ts", "event_type"),
            self._absorb,
            checkpoint,
            trigger,
        )

    def read(self) -> DataFrame:
        return self._sessions.read()

    def _absorb(self, batch: MicroBatch) -> None:
        partial_sessions = build_partial_sessions(batch.rows, self._gap)
        if batch.number == 0:
            self._sessions.upsert(
                merge_partial_sessions(with_session_start(partial_sessions, self._gap)),
                batch,
            )
            return
        with cached(partial_sessions):
            overlap_filter = _build_overlap_filter(
                partial_sessions,
                "first_ts",
                2 * self._gap,
                "session_start",
                "session_end",
            )
            existing = self._sessions.read(
                before=batch.number,
                where=overlap_filter,
                among=partial_sessions.select("user_id"),
            )
            existing = existing.withColumnsRenamed(
                {"session_start": "first_ts", "session_end": "last_ts"}
            )
            sessionized = with_session_start(
                union_by_name(
                    partial_sessions, existing.withColumn("known", lit(True))
                ),
                self._gap,
            )
            tombstones = sessionized.filter(
                "known AND first_ts != session_start"
            ).selectExpr(
                "user_id",
                "first_ts AS session_start",
                "last_ts AS session_end",
                f"true AS {REMOVED}",
            )
            self._sessions.upsert(
                union_by_name(merge_partial_sessions(sessionized), tombstones), batch
            )


class CartMatches:
    """Matches each purchase to the latest preceding add-to-cart event for the same user and product.

    The add-to-cart event must fall within the lookback window. The two events can arrive in either order.
    """

    def __init__(self, spark: SparkSession, path: str, lookback: int = HOUR):
        key_schema = "user_id bigint, product_id bigint"
        action_schema = f"{key_schema}, event_ts timestamp, event_type string"
        match_schema = f"{key_schema}, purchase_ts timestamp, cart_ts timestamp, seconds_to_purchase bigint"
        self._actions = KeyedTable(
            spark, f"{path}/actions", action_schema, ACTION_KEYS, order="event_ts"
        )
        self._matches = KeyedTable(
            spark, f"{path}/matches", match_schema, [*USER_PRODUCT_KEYS, "purchase_ts"]
        )
        self._within = lookback

    def start(
        self, events: DataFrame, checkpoint: str, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        return start_foreach_batch(
            filter_actions(events, CART, PURCHASE).select(*ACTION_KEYS),
            self._match,
            checkpoint,
            trigger,
        )

    def read(self) -> DataFrame:
        return self._matches.read()

    def _match(self, batch: MicroBatch) -> None:
        self._actions.upsert(batch.rows.distinct(), batch)
        new_actions = self._actions.changes(batch)
        slice_keys = [*USER_PRODUCT_KEYS, "slice"]
        affected_actions = self._sliced(new_actions)
        if batch.number > 0:
            overlap_filter = _build_overlap_filter(
                new_actions,
                "event_ts",
                slice_width(self._within) + self._within,
                "event_ts",
                "event_ts",
            )
            stored_actions = self._sliced(
                self._actions.read(
                    where=overlap_filter, among=new_actions.select(*USER_PRODUCT_KEYS)
                )
            )
            affected_actions = stored_actions.join(
                affected_actions.select(*slice_keys).distinct(), slice_keys, "left_semi"
            )
        latest_cart_ts = F.max(event_ts_if_type(CART)).over(
            Window.partitionBy(*slice_keys).orderBy("event_ts")
        )
        matches = (
            affected_actions.withColumns(
                {"cart_ts": latest_cart_ts, "purchase_ts": event_ts_if_type(PURCHASE)}
            )
            .filter(
                col("own")
                & all_not_null("purchase_ts")
                & (elapsed_micros("cart_ts", "purchase_ts") <= self._within)
            )
            .withColumn(
                "seconds_to_purchase", elapsed_seconds("cart_ts", "purchase_ts")
            )
        )
        self._matches.upsert(matches, batch)

    def _sliced(self, actions: DataFrame) -> DataFrame:
        return with_time_slices(actions, self._within, lend=is_event_type(CART))


def _build_overlap_filter(
    df: DataFrame, time_col: str, margin: int, start_col: str, end_col: str
) -> Column:
    """Build a filter for intervals `start_col`..`end_col` within `margin` of any day in the `time_col` of `df`.

    The days are merged into at most `_MAX_PERIODS` periods, split at the largest gaps. This can produce false
    positives but never false negatives.
    """
    days = sorted(
        row[0] for row in df.select(time_slot(time_col, DAY)).distinct().collect()
    )
    if not days:
        return lit(False)
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(days)
        if next_day - prev_day > 1
    ]
    largest_gaps = sorted(
        nlargest(_MAX_PERIODS - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    starts = [days[0], *(next_day for _, next_day in largest_gaps)]
    ends = [*(prev_day for prev_day, _ in largest_gaps), days[-1]]
    periods = (
        (start * DAY - margin, (end + 1) * DAY + margin)
        for start, end in zip(starts, ends, strict=True)
    )
    return reduce(
        or_,
        (
            (col(end_col) >= timestamp_micros(lit(start)))
            & (col(start_col) <= timestamp_micros(lit(end)))
            for start, end in periods
        ),
    )
