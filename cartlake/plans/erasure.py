"""Erase users from the lake, the warehouse and its states, rewriting only the day partitions that contain them.

Each table is updated in one step, in an order that needs no checkpoint: states first, then the lake, and warehouse
events last. After an interruption, a rerun with the same cutoff can therefore still find the users remaining in any
table and identify the days whose states depend on them.
"""

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
)

from cartlake.errors import CountMismatch
from cartlake.functions.times import Day, day_literal, on_days, parse_day
from cartlake.operators.layout import ROW_HASH, with_row_hash
from cartlake.operators.skew import MOST_BROADCAST_KEYS, find_hot_keys
from cartlake.operators.states import ID_LIST_COLUMNS, build_states, finalize_states
from cartlake.operators.totals import sum_by_key, union_by_name
from cartlake.session import run_concurrently
from cartlake.sources.day_table import DayTable, collect_by_day
from cartlake.sources.scratch import materialize_with_metrics, create_small_df
from cartlake.sources.warehouse import Warehouse


def lapsed_users(
    lake_rows: DataFrame, events: DataFrame, cutoff: Day | date
) -> DataFrame:
    """Return each `user_id` whose latest event date across both tables is before `cutoff`, ignoring null dates."""
    is_lapsed = col("latest") < day_literal(parse_day(cutoff))
    activity = union_by_name(
        *(rows.select("user_id", "event_date") for rows in (lake_rows, events))
    ).dropna()
    return (
        activity.groupBy("user_id")
        .agg(F.max("event_date").alias("latest"))
        .filter(is_lapsed)
        .select("user_id")
    )


def erase_users(
    users: DataFrame,
    lake: DayTable,
    warehouse: Warehouse,
    extra_tables: Sequence[DayTable] = (),
) -> DataFrame:
    """Erase every `user_id` in `users`, which may be of any size, and report removed rows and new metrics per day.

    Their rows are also deleted from the warehouse rejects and from `extra_tables`, such as a quarantine. States are
    rebuilt for days that lose events; on other days the ids are only removed from the id lists. Amplified copies have
    their own ids and are erased only if those are listed. Raises `CountMismatch` if any id remains afterwards.
    """
    erased_ids = _UserIdSet(users)
    tables = [table for table in (*extra_tables, warehouse.rejects) if table.days()] + [
        lake,
        warehouse.events,
    ]
    for table in (warehouse.states, *tables):
        table.prepare_to_write()

    def count_matching_rows() -> list[dict[Day | None, int]]:
        dfs = [
            _explode_user_ids(warehouse.states.read(), "event_date"),
            *(table.read() for table in tables),
        ]
        return run_concurrently(
            lake.spark,
            *(lambda rows=rows: erased_ids.rows_per_day(rows) for rows in dfs),
        )

    state_counts, *table_counts = count_matching_rows()
    *_, lake_counts, event_counts = table_counts
    _rewrite_states(
        warehouse,
        erased_ids,
        rebuilt=event_counts.keys(),
        thinned=state_counts.keys() - event_counts.keys(),
    )
    for table, daily_counts in zip(tables, table_counts):
        table.rewrite_days(daily_counts.keys(), erased_ids.dropped_from)
    if remaining := {
        table.path: daily_counts
        for table, daily_counts in zip(
            (warehouse.states, *tables), count_matching_rows()
        )
        if daily_counts
    }:
        raise CountMismatch(
            f"erased users are still stored, perhaps by a job that wrote meanwhile: {remaining}"
        )
    return _build_erasure_report(lake, warehouse, lake_counts, event_counts)


class _UserIdSet:
    """A materialized set of user ids. Joins broadcast a small set, and salt hot keys for a large one."""

    def __init__(self, users: DataFrame):
        ids = users.select(col("user_id").cast("long")).dropna().distinct()
        self._ids, metrics = materialize_with_metrics(ids, size=count("*"))
        self._is_small = (metrics["size"] or 0) <= MOST_BROADCAST_KEYS

    def among(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Return rows whose user is in the set. The salting column `spread_by` must vary within a hot key."""
        return self._join(rows, spread_by, "left_semi")

    def dropped_from(self, rows: DataFrame) -> DataFrame:
        """Return rows whose `user_id` is null or not in the set."""
        return self._join(with_row_hash(rows), ROW_HASH, "left_anti").select(
            *rows.columns
        )

    def rows_per_day(self, rows: DataFrame) -> dict[Day | None, int]:
        """Count these users' rows per day, omitting days with no matches."""
        user_counts = self.among(
            rows.groupBy("event_date", "user_id").agg(count("*").alias("rows")),
            "event_date",
        )
        return {
            day: stats.rows
            for day, stats in collect_by_day(
                sum_by_key(["event_date"], user_counts.drop("user_id"))
            ).items()
        }

    def _join(self, rows: DataFrame, spread_by: str, how: str) -> DataFrame:
        if self._is_small:
            return rows.join(broadcast(self._ids), "user_id", how)
        hot_keys = find_hot_keys(rows, ["user_id"])
        joined = hot_keys.salted(rows, spread_by).join(
            hot_keys.repeated(self._ids), hot_keys.join_columns, how
        )
        return joined.select(*rows.columns)


def _explode_user_ids(states: DataFrame, key: str) -> DataFrame:
    return union_by_name(
        *(
            states.select(key, explode(column).alias("user_id"))
            for column in ID_LIST_COLUMNS.values()
        )
    )


def _rewrite_states(
    warehouse: Warehouse,
    erased_ids: _UserIdSet,
    rebuilt: Collection[Day | None],
    thinned: Collection[Day | None],
) -> None:
    def remove_users(stored_states: DataFrame) -> DataFrame:
        states = with_row_hash(stored_states).filter(on_days(thinned))
        matched_ids = erased_ids.among(_explode_user_ids(states, ROW_HASH), ROW_HASH)
        ids_to_remove = matched_ids.groupBy(ROW_HASH).agg(
            collect_set("user_id").alias("gone")
        )
        filtered_lists = {
            column: coalesce(array_except(column, "gone"), column)
            for column in ID_LIST_COLUMNS.values()
        }
        rebuilt_states = build_states(
            erased_ids.dropped_from(warehouse.events.read(rebuilt))
        )
        return union_by_name(
            states.join(ids_to_remove, ROW_HASH, "left").withColumns(filtered_lists),
            rebuilt_states,
        )

    warehouse.states.rewrite_days([*rebuilt, *thinned], remove_users)


def _build_erasure_report(
    lake: DayTable,
    warehouse: Warehouse,
    lake_removed: Mapping[Day | None, int],
    warehouse_removed: Mapping[Day | None, int],
) -> DataFrame:
    return sum_by_key(
        ["event_date"],
        create_small_df(
            lake.spark,
            list(lake_removed.items()),
            event_date="date",
            lake_removed="bigint",
        ),
        lake.read().selectExpr("event_date", "1 AS lake_rows"),
        create_small_df(
            lake.spark,
            list(warehouse_removed.items()),
            event_date="date",
            warehouse_removed="bigint",
        ),
        warehouse.events.read().selectExpr("event_date", "1 AS warehouse_rows"),
        finalize_states(warehouse.states.read(), ["event_date"]).selectExpr(
            "event_date",
            "users AS dau",
            "buyers",
            "views + carts + purchases AS agg_events",
            "revenue",
        ),
    )
