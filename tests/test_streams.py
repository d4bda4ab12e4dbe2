"""Test that streaming results match an uninterrupted run regardless of batching, restarts and crashes."""

import os
from pathlib import Path
from threading import Event

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cartlake import schema
from cartlake.functions.times import on_days
from cartlake.operators.messages import decode_events, encode_events
from cartlake.operators.states import STATE_KEY, finalize_states
from cartlake.plans.maintenance import compact_files
from cartlake.reports.reconciliation import raw_vs_aggregate_check
from cartlake.sources.files import StoragePath
from cartlake.sources.synthetic import stream_events
from cartlake.sources.tables import ExportTables
from cartlake.sources.topic import FolderTopic, stream_files
from cartlake.streaming import queries, queries_sql
from cartlake.streaming.aggregate_view import start_aggregate_view
from cartlake.streaming.counters import HourlyFunnel, TrendingProducts, UserTotals
from cartlake.streaming.deduplicate import start_deduplication
from cartlake.streaming.journeys import CartMatches, UserSessions
from cartlake.streaming.late_days import LateDays
from cartlake.streaming.runner import DRAIN, run_until, start_foreach_batch
from tests.support import (
    TABLES,
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    at,
    parametrize_queries,
    make_event,
    fail_on_call,
    delete_last_commit,
    make_message,
    payload,
    collect_tuples,
    fetch_sql_rows,
)

ONE_FILE = 1


class IncrementalFileSource:
    """An appendable streaming source that emits one file per micro-batch."""

    def __init__(self, spark, base_dir: Path, table: str):
        self.path = base_dir / "source"
        self.checkpoint = str(base_dir / "checkpoint")
        self.path.mkdir()
        self._spark, self._table = spark, table
        self.topic = FolderTopic(spark, str(self.path), batch_bytes=ONE_FILE)

    def stream(self):
        return stream_files(self._spark, str(self.path), TABLES[self._table], ONE_FILE)

    def add(self, rows: list[dict]) -> None:
        file_index = len(list(self.path.iterdir()))
        file = self.path / f"{file_index}.parquet"
        pq.write_table(create_arrow_table(rows, TABLES[self._table]), file)
        os.utime(file, (file.stat().st_mtime + file_index,) * 2)

    def run_roughly(self, export: str, start_query) -> list[list[dict]]:
        """Stream a table in three interleaved batches, simulating a crash that makes Spark replay the second."""
        rows = pq.read_table(f"{export}/{self._table}.parquet").to_pylist()
        batches = [rows[i::3] for i in range(3)]
        self.add(batches[0])
        self.add(batches[1])
        start_query().awaitTermination()
        delete_last_commit(self.checkpoint)
        self.add(batches[2])
        start_query().awaitTermination()
        return batches


@pytest.fixture
def awkward(exports):
    return exports["awkward"]


@pytest.fixture
def messages(spark, tmp_path):
    return IncrementalFileSource(spark, tmp_path, "topic_messages")


@pytest.fixture
def events(spark, tmp_path):
    return IncrementalFileSource(spark, tmp_path, "lake_events")


def collect_offsets(lake) -> list[int]:
    return sorted(
        offset for (offset,) in collect_tuples(lake.read().select("kafka_offset"))
    )


def make_messages(*offsets: int) -> list[dict]:
    return [
        make_message(payload(event_ts=f"2026-10-0{offset % 3 + 1}T10:00:00"), offset)
        for offset in offsets
    ]


def test_graceful_shutdown_completes_running_batch(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    stop_event = Event()

    def publish(batch):
        if not batch.rows.isEmpty():
            stop_event.set()
            topic.publish(batch.rows)

    query = start_foreach_batch(
        encode_events(stream_events(spark)),
        publish,
        str(tmp_path / "checkpoint"),
        "1 second",
    )
    run_until(query, stop_event, grace_seconds=120)
    assert not query.isActive and query.exception() is None
    assert decode_events(topic.read()).count() == topic.read().count() > 0


def test_aggregate_view_recovers_from_crash(events, awkward, warehouse):
    events.run_roughly(
        awkward,
        lambda: start_aggregate_view(
            events.stream(), warehouse, events.checkpoint, DRAIN
        ),
    )
    assert_matches_sql(
        finalize_states(warehouse.states.read(), STATE_KEY),
        queries_sql.AGGREGATE_VIEW,
        awkward,
    )
    expected_sql = (
        f"SELECT event_id, price, event_date FROM {queries_sql.LOADABLE_EVENTS}"
    )
    assert_matches_sql(
        warehouse.events.read().select("event_id", "price", "event_date"),
        expected_sql,
        awkward,
    )


@pytest.mark.parametrize("table", ["states", "events"])
def test_restart_completes_partial_insert_in_either_table(
    events, warehouse, monkeypatch, table
):
    events.add([make_event(event_ts=at(days=day)) for day in (0, 0, 1, 2)])
    fail_on_call(
        monkeypatch,
        StoragePath,
        "move_to",
        2,
        when=lambda _, target: f"/{table}/event_date=" in target.path,
    )
    with pytest.raises(StreamingQueryException):
        start_aggregate_view(
            events.stream(), warehouse, events.checkpoint, DRAIN
        ).awaitTermination()
    start_aggregate_view(
        events.stream(), warehouse, events.checkpoint, DRAIN
    ).awaitTermination()
    reconciliation_df = raw_vs_aggregate_check(
        warehouse.events.read(), warehouse.states.read(), strict=True
    )
    assert [row[1:] for row in collect_tuples(reconciliation_df)] == [
        (2, 2, True),
        (1, 1, True),
        (1, 1, True),
    ]


def assert_one_input_row_per_id(
    deduplicated, source: str, export: str, **extra_tables
) -> None:
    assert (
        fetch_sql_rows(
            f"FROM passed EXCEPT FROM {source}",
            export,
            passed=deduplicated,
            **extra_tables,
        )
        == []
    )
    assert_same_rows(
        deduplicated.select(["event_id"]),
        fetch_sql_rows("SELECT DISTINCT event_id FROM lake_events", export),
    )


@parametrize_queries(queries.stream_deduplicate_events)
def test_deduplication_emits_one_input_row_per_id(answer, export):
    assert_one_input_row_per_id(answer, "lake_events", export)


def test_deduplication_state_recovers_from_crash(events, awkward, lake):
    def start_query():
        return start_deduplication(events.stream(), lake.path, events.checkpoint, DRAIN)

    batches = events.run_roughly(awkward, start_query)
    first_batch_by_id = {row["event_id"]: i for i in (2, 1, 0) for row in batches[i]}
    first_seen = [
        row
        for i, batch in enumerate(batches)
        for row in batch
        if first_batch_by_id[row["event_id"]] == i
    ]
    assert max(
        file_count for _, file_count in collect_tuples(compact_files(lake))
    ) <= len(batches)
    deduplicated = lake.read().toArrow()
    assert_one_input_row_per_id(
        deduplicated,
        "firsts",
        awkward,
        firsts=create_arrow_table(first_seen, schema.LAKE_EVENTS),
    )


@pytest.mark.parametrize(
    ("view", "table", "expected"),
    [
        pytest.param(
            HourlyFunnel, "topic_messages", queries_sql.HOURLY_FUNNEL, id="funnel"
        ),
        pytest.param(
            TrendingProducts,
            "lake_events",
            queries_sql.TRENDING_PRODUCTS,
            id="trending",
        ),
        pytest.param(UserTotals, "lake_events", queries_sql.USER_TOTALS, id="totals"),
        pytest.param(
            UserSessions, "lake_events", queries_sql.USER_SESSIONS, id="sessions"
        ),
        pytest.param(
            CartMatches, "lake_events", queries_sql.CART_MATCHES, id="matches"
        ),
    ],
)
def test_live_view_recovers_from_crash(spark, awkward, tmp_path, view, table, expected):
    source = IncrementalFileSource(spark, tmp_path, table)
    path = str(tmp_path / "view")
    source.run_roughly(
        awkward,
        lambda: view(spark, path).start(source.stream(), source.checkpoint, DRAIN),
    )
    assert_matches_sql(view(spark, path).read(), expected, awkward)


def test_late_days_view_recovers_from_crash(spark, messages, awkward, tmp_path):
    def create_view():
        warehouse_df = ExportTables(spark, awkward).warehouse()
        return LateDays(
            spark,
            str(tmp_path / "view"),
            lambda days: warehouse_df.filter(on_days(days)),
        )

    messages.run_roughly(
        awkward,
        lambda: create_view().start(messages.stream(), messages.checkpoint, DRAIN),
    )
    assert_matches_sql(create_view().read(), queries_sql.LATE_DAYS, awkward)


def test_late_days_are_unchanged_when_batch_exceeds_broadcast_limit(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr("cartlake.streaming.late_days.MOST_BROADCAST_IDS", 0)
    assert_matches_sql(
        queries.stream_late_for_loaded_days(spark, awkward),
        queries_sql.LATE_DAYS,
        awkward,
    )


def test_late_event_merges_two_sessions_across_midnight(spark, events, tmp_path):
    sessions = UserSessions(spark, str(tmp_path / "view"))
    events.add(
        [make_event(event_ts=at(minutes=minutes)) for minutes in (690, 750, 781)]
    )
    events.add([make_event(event_ts=at(minutes=720), event_type="purchase")])
    sessions.start(events.stream(), events.checkpoint, DRAIN).awaitTermination()
    merged = (1, at(minutes=690), at(minutes=750), 3, 0, 1)
    separate = (1, at(minutes=781), at(minutes=781), 1, 0, 0)
    assert_same_rows(sessions.read(), [merged, separate])
