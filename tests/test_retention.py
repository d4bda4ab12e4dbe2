"""Test user erasure and partition expiry, including failure recovery and idempotency."""

from decimal import Decimal

import pytest

from cartlake import cli, schema
from cartlake.errors import ConcurrentWriteError, CountMismatch
from cartlake.operators.conform import get_loadable_rows, rejected_rows, with_load_time
from cartlake.operators.skew import find_hot_keys
from cartlake.plans import erasure, expiry
from cartlake.sources.day_table import DayTable
from cartlake.sources.lake import lake_table
from tests.support import (
    assert_same_rows,
    at,
    data_files,
    make_event,
    fail_on_call,
    create_df,
    collect_tuples,
)

CUTOFF = "2026-10-05"
OLDEST, OLDER, OLD, NEW = (at(days=days) for days in (-3, -2, -1, 0))

# User 1 is in all tables, 4 only in the lake and states, and 5 has a date only in the warehouse. 2 and 3 are retained.
EXPECTED_AFTER_ERASURE = [
    (None, 2, 1, 0, 0, 0, 0, 0, 0),
    (OLDEST.date(), 1, 0, 0, 0, 1, 0, 9, 7),
    (OLDER.date(), 2, 0, 2, 0, 0, 0, 0, 0),
    (OLD.date(), 1, 2, 1, 1, 1, 1, 1, 100),
    (NEW.date(), 0, 1, 0, 1, 1, 0, 9, 7),
]


def make_aggregate_state(event_ts, user_ids, buyer_ids):
    totals = {
        "view_count": 4,
        "cart_count": 3,
        "purchase_count": 2,
        "revenue": Decimal(7),
    }
    return {
        "event_date": event_ts.date(),
        "category": "books",
        "user_ids": user_ids,
        "buyer_ids": buyer_ids,
    } | totals


def append_events(spark, warehouse, rows):
    warehouse.events.append(with_load_time(get_loadable_rows(create_df(spark, rows))))


@pytest.fixture
def shop(spark, lake, warehouse):
    visits = [
        (1, None),
        (3, None),
        (5, None),
        (4, OLDEST),
        (1, OLDER),
        (1, OLD),
        (None, OLD),
        (2, NEW),
    ]
    rows = [
        make_event(user_id=user_id, event_ts=event_ts) for user_id, event_ts in visits
    ]
    rows += [
        make_event(user_id=2, event_ts=OLD, event_type="purchase"),
        make_event(event_ts=OLDER, price=None),
    ]
    lake.append(create_df(spark, rows))
    append_events(
        spark,
        warehouse,
        [row for row in rows if row["user_id"] != 4]
        + [make_event(user_id=5, event_ts=OLDER)],
    )
    warehouse.rejects.append(rejected_rows(create_df(spark, rows)))
    states = [
        make_aggregate_state(OLDEST, [4, 2, None], [5]),
        make_aggregate_state(OLDER, [1], []),
        make_aggregate_state(OLD, [9], []),
        make_aggregate_state(NEW, [2], []),
    ]
    warehouse.states.append(create_df(spark, states, schema.AGGREGATE_STATES))
    return lake, warehouse


def erase_lapsed_users(lake, warehouse):
    return erasure.erase_users(
        erasure.lapsed_users(lake.read(), warehouse.events.read(), CUTOFF),
        lake,
        warehouse,
    )


def test_erasure_rewrites_only_affected_partitions_and_is_idempotent(shop, tmp_path):
    unaffected_files = [
        file for file in data_files(tmp_path) if CUTOFF in file.parent.name
    ]
    assert_same_rows(erase_lapsed_users(*shop), EXPECTED_AFTER_ERASURE)
    assert_same_rows(shop[1].rejects.read().select("user_id"), [(3,), (None,)])
    files = data_files(tmp_path)
    assert len(unaffected_files) == 3 and set(unaffected_files) < set(files)
    path_args = ["--lake", shop[0].path, "--warehouse", str(tmp_path / "warehouse")]
    assert cli.main(["erase-users", *path_args, "--unseen-since", CUTOFF]) == 0
    assert cli.main(["erase-users", *path_args]) == 1
    assert data_files(tmp_path) == files


def test_erasure_uses_salted_join_above_broadcast_limit(spark, shop, monkeypatch):
    monkeypatch.setattr(erasure, "MOST_BROADCAST_KEYS", 0)
    monkeypatch.setattr(
        erasure,
        "find_hot_keys",
        lambda df, columns: find_hot_keys(df, columns, min_rows=1),
    )
    users_df = spark.createDataFrame(
        [(1,), (1,), (4,), (5,), (77,), (None,)], "user_id int"
    )
    assert_same_rows(erasure.erase_users(users_df, *shop), EXPECTED_AFTER_ERASURE)


@pytest.mark.parametrize(
    "step", [("_move_files", 1), ("_clear", 3), ("rewrite_days", 4)]
)
def test_erasure_retry_matches_uninterrupted_run(shop, monkeypatch, step):
    fail_on_call(monkeypatch, DayTable, *step)
    with pytest.raises(OSError):
        erase_lapsed_users(*shop)
    remaining_df = erase_lapsed_users(*shop).drop("lake_removed", "warehouse_removed")
    assert_same_rows(
        remaining_df, [(row[0], row[2], *row[4:]) for row in EXPECTED_AFTER_ERASURE]
    )


def test_erasure_fails_if_user_id_remains(shop, monkeypatch):
    monkeypatch.setattr(DayTable, "rewrite_days", lambda *args: None)
    with pytest.raises(CountMismatch):
        erase_lapsed_users(*shop)


@pytest.fixture
def aging(spark, lake, warehouse, tmp_path):
    loaded = [make_event(event_ts=OLDER), make_event(event_ts=OLD)]
    unloadable = [make_event(event_ts=OLDER, user_id=-1)] * 2 + [
        make_event(event_ts=OLD, price=None),
        make_event(event_ts=None),
    ]
    late_event = make_event(event_ts=OLD)
    lake.append(
        create_df(spark, [*loaded, *unloadable, late_event, late_event, make_event()])
    )
    append_events(
        spark, warehouse, [*loaded, late_event | {"event_date": OLDER.date()}]
    )
    return lake, warehouse.events.read(), lake_table(spark, tmp_path / "quarantine")


def test_expires_only_fully_loaded_partitions_before_cutoff(aging, tmp_path):
    lake, _, quarantine = aging
    retained_files = [
        file
        for file in data_files(lake.path)
        if str(OLDER.date()) not in file.parent.name
    ]
    expected = [
        (None, "kept", 0, 1, 1, 0),
        (OLDER.date(), "expired", 0, 3, 0, 2),
        (OLD.date(), "held", 1, 4, 4, 0),
        (NEW.date(), "kept", 1, 1, 1, 0),
    ]
    assert_same_rows(expiry.expire_days(*aging, CUTOFF), expected)
    files = data_files(tmp_path)
    path_args = [
        "--lake",
        lake.path,
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--quarantine",
        quarantine.path,
    ]
    assert cli.main(["expire-lake", *path_args, "--first-kept", CUTOFF]) == 0
    assert data_files(tmp_path) == files and data_files(lake.path) == retained_files
    with pytest.raises(ValueError):
        expiry.expire_days(*aging, "2026-02-30")


@pytest.mark.parametrize(
    "step", [("_move_files", 1), ("rewrite_days", 2), ("_clear", 2)]
)
def test_expiry_retry_quarantines_original_and_late_invalid_rows(
    spark, aging, monkeypatch, step
):
    lake, _, quarantine = aging
    invalid_rows = collect_tuples(lake.read().filter("user_id < 0"))
    fail_on_call(monkeypatch, DayTable, *step)
    with pytest.raises(OSError):
        expiry.expire_days(*aging, CUTOFF)
    late_df = create_df(spark, [make_event(event_ts=OLDER, category=None)])
    lake.append(late_df)
    expiry.expire_days(*aging, CUTOFF)
    assert_same_rows(quarantine.read(), invalid_rows + collect_tuples(late_df))
    assert lake.read([str(OLDER.date())]).isEmpty()


def test_expiry_aborts_on_concurrent_write(spark, aging, monkeypatch):
    lake = aging[0]
    monkeypatch.setattr(
        expiry,
        "_save_unloadable",
        lambda *_: lake.append(create_df(spark, [make_event(event_ts=OLDER)])),
    )
    with pytest.raises(ConcurrentWriteError):
        expiry.expire_days(*aging, CUTOFF)
    assert lake.read([str(OLDER.date())]).count() == 4


def test_late_row_for_expired_date_does_not_overwrite_warehouse_partition(
    spark, aging, warehouse, tmp_path
):
    lake, day = aging[0], str(OLDER.date())
    expiry.expire_days(*aging, CUTOFF)
    lake.append(create_df(spark, [make_event(event_ts=OLDER)]))
    files = data_files(warehouse.events.path)
    path_args = ["--lake", lake.path, "--warehouse", str(tmp_path / "warehouse")]
    assert cli.main(["load", *path_args, "--day", day]) == 1
    assert cli.main(["daily-run", *path_args, "--moment", OLD.isoformat()]) == 0
    assert (
        cli.main(["reload-stale", *path_args, "--first-day", day, "--last-day", day])
        == 0
    )
    assert data_files(warehouse.events.path) == files
