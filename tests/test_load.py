from collections import Counter
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cartlake import commands
from cartlake.common_sql import LOADABLE_EVENTS
from cartlake.errors import CountMismatch, EmptyDayError, LayoutError
from cartlake.plans import daily, repair
from cartlake.plans.load import DayLoad, load_day, load_days_with_retries
from cartlake.plans.queries import LOAD_DAY, load_day_to_warehouse
from cartlake.reports.queries import stale_day_report
from cartlake.reports.reconciliation import daily_totals
from cartlake.sources.day_table import DayTable, collect_distinct_days
from cartlake.sources.tables import LiveTables
from cartlake.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    at,
    parametrize_queries,
    data_files,
    make_event,
    fail_on_call,
    create_df,
    collect_tuples,
    fetch_sql_rows,
)

DAY, NEXT_DAY = "2026-10-05", "2026-10-06"


def get_daily_totals(warehouse) -> dict[str, tuple[int, int]]:
    totals = collect_tuples(
        daily_totals(warehouse.events.read(), warehouse.states.read())
    )
    return {
        str(day): (stored_count, aggregated_count)
        for day, stored_count, aggregated_count, *_ in totals
    }


@parametrize_queries(load_day_to_warehouse)
def test_load_writes_ten_copies_of_each_valid_row(answer, export):
    day_sql = f"(FROM {LOADABLE_EVENTS} WHERE event_date = DATE '{LOAD_DAY}')"
    id_stride_sql = f"(SELECT max(user_id) // 1000 * 1000 + 1000 FROM {day_sql})"
    unchanged_columns = (
        "product_id, category, price, event_type, event_date, event_ts::DATE"
    )

    def run_sql(sql):
        return fetch_sql_rows(sql, export, loaded=answer)

    assert_same_rows(
        run_sql(
            f"SELECT user_id, {unchanged_columns} FROM loaded WHERE loaded_at IS NOT NULL"
        ),
        run_sql(
            f"SELECT user_id + copy_no * {id_stride_sql}, {unchanged_columns} FROM {day_sql}, range(10) AS copies (copy_no)"
        ),
    )
    assert_same_rows(
        run_sql(
            f"SELECT event_id, event_ts FROM loaded WHERE user_id < {id_stride_sql}"
        ),
        run_sql(f"SELECT event_id, date_trunc('second', event_ts) FROM {day_sql}"),
    )
    assert run_sql("SELECT count(DISTINCT event_id) FROM loaded") == run_sql(
        f"SELECT count(DISTINCT event_id) + 9 * count(*) FROM {day_sql}"
    )


def test_load_overwrites_only_target_partition(spark, lake, warehouse):
    lake.append(
        create_df(
            spark,
            [
                make_event(),
                make_event(price=None),
                make_event(user_id=-1),
                make_event(event_ts=at(days=1)),
            ],
        )
    )
    load_day(lake.read(), warehouse, NEXT_DAY)
    next_day_files = set(data_files(Path(warehouse.events.path).parent))
    assert load_day(lake.read(), warehouse, DAY, multiplier=5) == DayLoad(
        DAY, 3, 2, 5, 5, 5
    )
    assert load_day(lake.read(), warehouse, DAY, multiplier=2) == DayLoad(
        DAY, 3, 2, 2, 2, 2
    )
    assert get_daily_totals(warehouse) == {DAY: (2, 2), NEXT_DAY: (10, 10)}
    assert next_day_files < set(data_files(Path(warehouse.events.path).parent))
    assert sorted(collect_tuples(warehouse.rejects.read().select("reject_reason"))) == [
        ("negative_id",),
        ("null_field",),
    ]


def test_output_files_are_sorted_and_within_row_limit(spark, tmp_path):
    warehouse = Warehouse.at(spark, tmp_path, rows_per_file=70)
    rows = [
        make_event(user_id=i * 37 % 50, event_type=("view", "purchase")[i % 2])
        for i in range(50)
    ]
    load_day(create_df(spark, rows), warehouse, DAY)
    output_files = data_files(warehouse.events.path)
    keys_per_file = [
        collect_tuples(pq.read_table(file, columns=["event_type", "user_id"]))
        for file in output_files
    ]
    assert sum(map(len, keys_per_file)) == 500
    assert all(len(keys) <= 70 and keys == sorted(keys) for keys in keys_per_file)


def test_stored_event_is_smaller_than_its_uncompressed_id(spark, warehouse):
    report = load_day(
        create_df(spark, [make_event(user_id=user_id) for user_id in range(1000)]),
        warehouse,
        DAY,
    )
    assert (
        sum(file.stat().st_size for file in data_files(warehouse.events.path))
        < 32 * report.stored
    )


def test_large_day_splits_on_user_boundaries_except_for_hot_users(spark, warehouse):
    user_ids = [0] * 5000 + [*range(1, 501)] * 6
    load_day(
        create_df(spark, [make_event(user_id=user_id) for user_id in user_ids]),
        warehouse,
        DAY,
    )
    ids_per_file = [
        pq.read_table(file)["user_id"].to_pylist()
        for file in data_files(warehouse.events.path)
    ]
    file_count_by_user = Counter(
        user_id for ids in ids_per_file for user_id in set(ids)
    )
    assert file_count_by_user[0] > 1 and max(map(len, ids_per_file)) < 1.4 * 10 * len(
        user_ids
    ) / len(ids_per_file)
    assert sum(file_count_by_user[user_id] > 1 for user_id in range(1, 501)) < len(
        ids_per_file
    )


def test_load_without_valid_rows_preserves_existing_data(spark, warehouse):
    load_day(create_df(spark, [make_event()]), warehouse, DAY)
    with pytest.raises(EmptyDayError):
        load_day(create_df(spark, [make_event(event_ts=at(days=1))]), warehouse, DAY)
    with pytest.raises(CountMismatch):
        load_day(create_df(spark, [make_event(category=None)]), warehouse, DAY)
    assert get_daily_totals(warehouse) == {DAY: (10, 10)}


def test_unknown_event_type_fails_reconciliation_but_is_stored(spark, warehouse):
    with pytest.raises(CountMismatch):
        load_day(
            create_df(spark, [make_event(), make_event(event_type="View")]),
            warehouse,
            DAY,
        )
    assert get_daily_totals(warehouse) == {DAY: (20, 10)}


def test_daily_run_retries_failed_load_and_reports_metrics(
    spark, lake, warehouse, monkeypatch
):
    rows = [
        (1, "books", "view", 100.0),
        (1, "sport", "view", 150.0),
        (2, "books", "view", 100.0),
        (2, "books", "add_to_cart", 100.0),
        (2, "books", "purchase", 100.0),
        (3, "home", "add_to_cart", 250.5),
        (3, "home", "purchase", 250.5),
    ]
    columns = ("user_id", "category", "event_type", "price")
    lake.append(
        create_df(spark, [make_event(**dict(zip(columns, row))) for row in rows])
    )
    fail_on_call(
        monkeypatch,
        DayTable,
        "replace_days",
        when=lambda table, *_, **__: table is warehouse.states,
    )
    report, metrics = daily.run_day(
        lake, warehouse, at(hours=12), multiplier=1, retry_delay=0
    )
    assert report == DayLoad(DAY, 7, 0, 7, 7, 7)
    assert list(metrics.values()) == [
        at().date(),
        3,
        3,
        2,
        2,
        Decimal("350.50"),
        66.7,
        100.0,
        175.25,
    ]


def test_daily_run_skips_day_missing_from_lake(spark, lake, warehouse):
    lake.append(create_df(spark, [make_event()]))
    report, metrics = daily.run_day(lake, warehouse, at(days=5))
    assert (report.status, metrics) == ("skipped", None)
    assert not Path(warehouse.events.path).parent.exists()


def test_persistently_failing_day_does_not_block_other_days(spark, lake, warehouse):
    class FailingDayTable(DayTable):
        def replace_days(self, df, arranged=False):
            if DAY in collect_distinct_days(df):
                raise OSError("staged outage")
            super().replace_days(df, arranged)

    lake.append(create_df(spark, [make_event(), make_event(event_ts=at(days=1))]))
    failing_warehouse = replace(
        warehouse,
        states=FailingDayTable(spark, warehouse.states.path, warehouse.states.schema),
    )
    failed_report, loaded_report = load_days_with_retries(
        lake.read(), failing_warehouse, [DAY, NEXT_DAY]
    )
    assert (failed_report.status, failed_report.error, loaded_report.status) == (
        "failed",
        "OSError: staged outage",
        "loaded",
    )


def test_backfill_matches_daily_loads_and_is_idempotent(spark, lake, tmp_path):
    backfill_warehouse, daily_warehouse = (
        Warehouse.at(spark, tmp_path / name) for name in ("together", "singly")
    )
    lake.append(
        create_df(
            spark,
            [
                make_event(user_id=1500 * day + 1, event_ts=at(days=day))
                for day in (0, 0, 1)
            ]
            * 2,
        )
    )
    daily.backfill(lake.read(), backfill_warehouse, "2026-10-04", "2026-10-07")
    for day in (DAY, NEXT_DAY):
        load_day(lake.read([day]), daily_warehouse, day)
    assert_same_rows(
        backfill_warehouse.events.read().drop("loaded_at"),
        daily_warehouse.events.read().drop("loaded_at"),
    )

    files = data_files(tmp_path / "together")
    rerun_report_df = daily.backfill(
        lake.read(), backfill_warehouse, "2026-10-04", "2026-10-07"
    ).orderBy("event_date")
    assert [
        status for (status,) in collect_tuples(rerun_report_df.select("status"))
    ] == ["skipped", "present", "present", "skipped"]
    assert data_files(tmp_path / "together") == files


def test_backfill_report_does_not_rescan_written_partitions(spark, lake, warehouse):
    lake.append(
        create_df(spark, [make_event(), make_event(), make_event(user_id=None)])
    )
    report_df = daily.backfill(lake.read(), warehouse, DAY, DAY)
    assert report_df.inputFiles() == []
    assert collect_tuples(report_df.drop("event_date")) == [("loaded", 3, 1, 20, 20)]


@pytest.mark.parametrize(
    "arguments", [(NEXT_DAY, DAY, 10), ("yesterday", DAY, 10), (DAY, DAY, 0)]
)
def test_backfill_rejects_invalid_arguments(lake, warehouse, arguments):
    with pytest.raises(ValueError):
        daily.backfill(lake.read(), warehouse, *arguments)


@pytest.mark.parametrize("job", ["backfill", "reload"])
def test_next_job_completes_load_interrupted_between_table_writes(
    spark, warehouse, monkeypatch, job
):
    events_df = create_df(spark, [make_event(), make_event()])
    fail_on_call(
        monkeypatch,
        DayTable,
        "replace_days",
        when=lambda table, *_, **__: table is warehouse.states,
    )
    with pytest.raises(OSError):
        load_day(events_df, warehouse, DAY)
    assert get_daily_totals(warehouse) == {DAY: (20, 0)}
    if job == "backfill":
        daily.backfill(events_df, warehouse, DAY, DAY)
    else:
        repair.reload_stale_days(events_df, warehouse)
    assert (
        get_daily_totals(warehouse) == {DAY: (20, 20)}
        and not warehouse.loads.unfinished()
    )


def test_staleness_check_uses_per_day_load_multiplier(spark, lake, warehouse):
    lake.append(create_df(spark, [make_event(), make_event(event_ts=at(days=1))]))
    for day, multiplier in {DAY: 1, NEXT_DAY: 10}.items():
        load_day(lake.read(), warehouse, day, multiplier)
    root = str(Path(warehouse.events.path).parent)
    files = data_files(root)
    commands.reload_stale(spark, lake=lake.path, warehouse=root)
    assert data_files(root) == files
    report_df = stale_day_report(
        spark, LiveTables(spark, lake_path=lake.path, warehouse_root=root)
    )
    assert collect_tuples(report_df.select("status")) == [("current",)] * 2
    with pytest.raises(LayoutError, match=NEXT_DAY):
        commands.merge_late(spark, lake=lake.path, warehouse=root)
