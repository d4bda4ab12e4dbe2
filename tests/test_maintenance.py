"""Tests for jobs that rewrite stored tables, including failure recovery and idempotency."""

import random
from decimal import Decimal

import pytest

from cartlake import schema
from cartlake.errors import ConcurrentWriteError, CountMismatch, LayoutError
from cartlake.operators.states import STATE_KEY, finalize_states
from cartlake.plans import maintenance, repair
from cartlake.plans.queries import create_warehouse_copy
from cartlake.reports.metrics import daily_active_users
from cartlake.sources.day_table import DayTable
from cartlake.sources.files import StoragePath
from cartlake.sources.lake import lake_table, register_lake
from cartlake.sources.tables import ExportTables
from tests.exports import generate_edge_case_events
from tests.support import (
    assert_same_rows,
    at,
    data_files,
    make_event,
    fail_on_call,
    create_df,
    make_message,
    collect_dicts,
    collect_tuples,
)

DAY = "2026-10-05"


@pytest.fixture
def awkward(spark, exports):
    return ExportTables(spark, exports["awkward"])


@pytest.fixture
def crowded_lake(spark, lake):
    events_df = create_df(
        spark,
        [make_event(), make_event(event_ts=None), make_event(event_ts=at(days=1))] * 2,
    )
    for _ in range(2):
        lake.append(events_df)
    return lake


def test_compaction_preserves_rows_and_writes_one_file_per_day(crowded_lake):
    rows_before = collect_tuples(crowded_lake.read())
    report_df = maintenance.compact_lake(crowded_lake).select(
        "events", "distinct_events", "files_before", "files_after"
    )
    assert collect_tuples(report_df) == [(4, 1, 2, 1)] * 3
    assert_same_rows(crowded_lake.read(), rows_before)
    files = data_files(crowded_lake.path)
    maintenance.compact_files(crowded_lake)
    assert data_files(crowded_lake.path) == files


def test_compaction_writes_multiple_files_for_large_partition(spark, lake):
    rows = [
        row | {"event_date": at().date()}
        for row in generate_edge_case_events(random.Random(5), 800)
    ]
    lake.append(create_df(spark, rows).repartition(16), arranged=True)
    total_bytes = sum(file.stat().st_size for file in data_files(lake.path))
    (report,) = collect_dicts(
        maintenance.compact_lake(lake, target_bytes=total_bytes // 6 + 1)
    )
    assert (report["events"], report["files_before"]) == (len(rows), 16)
    assert 1 < report["files_after"] <= 6


@pytest.mark.parametrize(
    "step",
    [(StoragePath, "write_text"), (DayTable, "_clear"), (DayTable, "_move_files")],
)
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    crowded_lake, monkeypatch, step
):
    rows_before = collect_tuples(crowded_lake.read())
    fail_on_call(monkeypatch, *step)
    with pytest.raises(OSError):
        maintenance.compact_files(crowded_lake)
    if step[1] == "_clear":
        data_files(crowded_lake.path)[0].unlink()
    assert_same_rows(crowded_lake.read(), rows_before)
    maintenance.compact_files(crowded_lake)
    assert_same_rows(crowded_lake.read(), rows_before)
    assert len(data_files(crowded_lake.path)) == 3


def test_rewrite_leaves_table_unchanged_when_validation_fails(crowded_lake):
    def fail_validation(staged_df):
        raise CountMismatch("staged failure")

    files = data_files(crowded_lake.path)
    with pytest.raises(CountMismatch):
        crowded_lake.rewrite_days([DAY], lambda df: df.limit(1), fail_validation)
    assert data_files(crowded_lake.path) == files
    assert crowded_lake.read().count() == 12


def test_rewrite_detects_concurrent_append(spark, crowded_lake):
    with pytest.raises(ConcurrentWriteError):
        crowded_lake.rewrite_days(
            [DAY],
            lambda df: df,
            lambda _: crowded_lake.append(create_df(spark, [make_event()])),
        )
    assert crowded_lake.read().count() == 13


def test_read_returns_all_rows_after_compaction_fails_between_file_moves(
    crowded_lake, monkeypatch
):
    rows_before = collect_tuples(crowded_lake.read())
    fail_on_call(
        monkeypatch,
        StoragePath,
        "move_to",
        2,
        when=lambda _, target: "event_date=" in target.path,
    )
    with pytest.raises(OSError):
        maintenance.compact_files(crowded_lake)
    assert_same_rows(crowded_lake.read(), rows_before)
    maintenance.compact_files(crowded_lake)
    assert_same_rows(crowded_lake.read(), rows_before)


def test_rewrite_commits_exactly_the_validated_files(crowded_lake):
    def get_file_names(df):
        return [file.rpartition("/")[2] for file in df.inputFiles()]

    validated_files = []
    crowded_lake.rewrite_days(
        [DAY],
        lambda df: df,
        lambda staged_df: validated_files.extend(get_file_names(staged_df)),
    )
    assert (
        validated_files and get_file_names(crowded_lake.read([DAY])) == validated_files
    )


def test_batch_committed_during_staging_aborts_rewrite(spark, crowded_lake):
    def commit_concurrent_batch(_):
        crowded_lake.move_in(
            crowded_lake.stage_once(create_df(spark, [make_event()]), "batch")
        )

    with pytest.raises(ConcurrentWriteError):
        crowded_lake.rewrite_days([DAY], lambda df: df, commit_concurrent_batch)
    assert crowded_lake.read().count() == 13


def test_batch_is_rejected_during_rewrite_commit_and_can_be_retried(
    spark, crowded_lake, monkeypatch
):
    original_clear = DayTable._clear
    staged_batches = []

    def clear_after_concurrent_write(table, days):
        staged_batches.append(
            table.stage_once(create_df(spark, [make_event()]), "batch")
        )
        with pytest.raises(ConcurrentWriteError):
            table.move_in(*staged_batches)
        original_clear(table, days)

    monkeypatch.setattr(DayTable, "_clear", clear_after_concurrent_write)
    maintenance.compact_files(crowded_lake)
    crowded_lake.move_in(*staged_batches)
    assert crowded_lake.read().count() == 13


def test_discard_only_deletes_directory_created_by_same_instance(spark, tmp_path):
    StoragePath(spark, tmp_path).create().discard()
    StoragePath(spark, tmp_path / "own").create().discard()
    assert tmp_path.exists() and not (tmp_path / "own").exists()


def test_register_lake_rejects_schema_mismatch(spark, tmp_path):
    events_df = create_df(spark, [make_event()])
    for name, invalid_df in {
        "short": events_df.drop("price"),
        "text": events_df.withColumn("event_ts", events_df.category),
    }.items():
        invalid_df.write.partitionBy("event_date").parquet(str(tmp_path / name))
        with pytest.raises(LayoutError):
            register_lake(lake_table(spark, tmp_path / name))


def test_state_compaction_is_incremental_and_recovers_from_interruption(
    awkward, warehouse, monkeypatch
):
    states_table = warehouse.states
    states_table.append(awkward.states())
    fail_on_call(monkeypatch, DayTable, "_move_files")
    with pytest.raises(OSError):
        maintenance.compact_states(states_table)
    states_table.append(awkward.states())
    maintenance.compact_states(states_table)
    uncompacted_df = awkward.states().union(awkward.states())
    assert_same_rows(
        finalize_states(states_table.read(), STATE_KEY),
        finalize_states(uncompacted_df, STATE_KEY),
    )
    assert_same_rows(
        daily_active_users(states_table.read()), daily_active_users(uncompacted_df)
    )
    assert states_table.read().count() < awkward.states().count()


def test_repair_states_is_idempotent(awkward, warehouse):
    warehouse.states.append(awkward.states())
    assert not repair.repair_states(awkward.warehouse(), warehouse.states).isEmpty()
    files = data_files(warehouse.states.path)
    assert repair.repair_states(awkward.warehouse(), warehouse.states).isEmpty()
    assert data_files(warehouse.states.path) == files


def test_reload_rewrites_only_stale_partitions_and_is_idempotent(awkward):
    warehouse = create_warehouse_copy(awkward)
    files_before = data_files(warehouse.events.path)
    report = collect_dicts(repair.reload_stale_days(awkward.lake(), warehouse))
    files_after = data_files(warehouse.events.path)
    rewritten_partitions = {
        file.parent.name for file in set(files_before) ^ set(files_after)
    }
    assert rewritten_partitions == {
        f"event_date={row['event_date']}" for row in report if row["reloaded"]
    }
    assert 0 < len(rewritten_partitions) < len(report)
    assert (
        repair.reload_stale_days(awkward.lake(), warehouse).filter("reloaded").isEmpty()
    )
    assert data_files(warehouse.events.path) == files_after


def test_merge_moves_corrected_event_to_new_partition_and_can_be_retried(
    spark, warehouse, monkeypatch
):
    existing_events = [
        make_event(event_id="moved"),
        *[make_event(event_id="kept", event_ts=at(days=1))] * 2,
    ]
    warehouse.events.append(
        create_df(
            spark,
            [row | {"price": Decimal(100)} for row in existing_events],
            schema.WAREHOUSE_EVENTS,
        )
    )
    lake_df = create_df(
        spark,
        [
            make_event(event_id="moved"),
            make_event(event_id="moved", event_ts=at(days=1), price=1.005),
        ],
    )
    fail_on_call(monkeypatch, DayTable, "_clear")
    with pytest.raises(OSError):
        repair.merge_late_events(lake_df, warehouse.events)
    repair.merge_late_events(lake_df, warehouse.events)
    day = at(days=1).date()
    assert_same_rows(
        warehouse.events.read().select("event_id", "event_date", "price"),
        [("kept", day, 100), ("kept", day, 100), ("moved", day, Decimal("1.01"))],
    )


def test_merge_rewrites_only_changed_partitions(spark, warehouse):
    existing_events = [make_event(), make_event(event_ts=at(days=1))]
    repair.merge_late_events(create_df(spark, existing_events), warehouse.events)
    unchanged_day_file, changed_day_file = data_files(warehouse.events.path)
    report_df, _ = repair.merge_late_events(
        create_df(spark, [*existing_events, make_event(event_ts=at(days=1))]),
        warehouse.events,
    )
    assert_same_rows(
        report_df.select("inserted", "replaced", "kept"), [(0, 1, 0), (1, 1, 0)]
    )
    assert unchanged_day_file.exists() and not changed_day_file.exists()


def test_deduplication_rejects_existing_lake_as_target(crowded_lake):
    with pytest.raises(ValueError):
        maintenance.deduplicate_lake(crowded_lake.read(), crowded_lake)


def test_snapshot_overwrites_previous_snapshot(spark, tmp_path):
    messages_df = create_df(
        spark,
        [make_message(b"", 0), make_message(None, 1), make_message(b" a", 2)],
        schema.MESSAGES,
    )
    for _ in range(2):
        snapshot_df = maintenance.snapshot_topic(
            messages_df, str(tmp_path / "snapshot")
        )
        assert_same_rows(snapshot_df, [(0, 0, ""), (0, 1, None), (0, 2, " a")])


def test_snapshot_does_not_overwrite_non_snapshot_data(spark, crowded_lake):
    for path in (crowded_lake.path, f"{crowded_lake.path}/event_date={DAY}"):
        with pytest.raises(LayoutError):
            maintenance.snapshot_topic(
                create_df(spark, [make_message(b"", 0)], schema.MESSAGES), path
            )
    assert crowded_lake.read().count() == 12
