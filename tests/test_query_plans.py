"""Test the query plan properties required to scale on a large cluster."""

import re

import pytest

from cartlake.operators.messages import decode_events
from cartlake.plans import queries as plans
from cartlake.plans import repair
from cartlake.reports import queries as reports
from cartlake.session import preferring
from cartlake.sources.scratch import materialize
from cartlake.sources.tables import ExportTables, LiveTables
from tests.support import at, make_event, create_df, collect_tuples


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for scan in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", scan)
    }


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (reports.daily_active_users, {"event_date", "user_ids"}),
        (
            reports.daily_funnel,
            {"event_date", "view_count", "cart_count", "purchase_count"},
        ),
        (
            reports.category_revenue,
            {"event_date", "category", "buyer_ids", "purchase_count", "revenue"},
        ),
        (
            reports.raw_vs_aggregate_check,
            {"event_date", "view_count", "cart_count", "purchase_count"},
        ),
        (reports.lake_duplicate_check, {"event_id"}),
        (reports.lake_offset_gaps, {"kafka_partition", "kafka_offset"}),
        (reports.key_partition_check, {"msg_key", "kafka_partition"}),
    ],
)
def test_unused_columns_are_pruned(spark, exports, plan, query, columns):
    assert get_scanned_columns(plan(query(spark, exports["awkward"]))) == columns


def test_event_type_filter_is_pushed_down(spark, exports, plan):
    assert "EqualTo(event_type,purchase)" in plan(
        reports.top_products_by_category(spark, exports["awkward"])
    )


@pytest.mark.parametrize("query", [plans.amplify_events, plans.conform_warehouse_rows])
def test_row_level_jobs_do_not_shuffle_events(spark, exports, plan, query):
    assert "partitioning" not in plan(query(spark, exports["awkward"])).replace(
        "SinglePartition", ""
    )


def test_decoding_parses_json_once_without_python_udf_or_shuffle(spark, exports, plan):
    plan_text = plan(
        decode_events(ExportTables(spark, exports["awkward"]).topic().read())
    )
    assert "Python" not in plan_text and "Exchange" not in plan_text
    assert sum("from_json" in line for line in plan_text.splitlines()) == 1


@pytest.mark.parametrize(
    "query",
    [
        reports.event_transitions,
        reports.user_burst_rates,
        reports.ordered_user_funnel,
        reports.product_revenue_classes,
        reports.check_percentiles,
        reports.arrival_lateness,
        reports.category_audience_overlap,
    ],
)
def test_avoids_cross_joins_and_unbounded_aggregation_buffers(
    spark, exports, plan, query
):
    assert not re.search(
        "Cartesian|NestedLoop|collect_list|percentile\\(",
        plan(query(spark, exports["awkward"])),
    )


@pytest.mark.parametrize("query", [reports.event_transitions, reports.user_burst_rates])
def test_event_windows_are_partitioned_by_user_and_time_slice(
    spark, exports, plan, query
):
    windows = re.findall(
        r"windowspecdefinition\((\w+)#\d+L?, (\w+)",
        plan(query(spark, exports["awkward"])),
    )
    assert set(windows) == {("user_id", "slice")}


def test_reading_one_date_lists_only_its_partition(spark, lake):
    lake.append(
        create_df(
            spark,
            [make_event(), make_event(event_ts=at(days=1)), make_event(event_ts=None)],
        )
    )
    assert [file.split("/")[-2] for file in lake.read(["2026-10-05"]).inputFiles()] == [
        "event_date=2026-10-05"
    ]


def test_report_counts_only_selected_dates(spark, lake):
    lake.append(
        create_df(
            spark,
            [make_event(), make_event(event_ts=at(days=1)), make_event(event_ts=None)],
        )
    )
    tables = LiveTables(spark, lake_path=lake.path, days=["2026-10-05"])
    assert collect_tuples(reports.lake_daily_counts(spark, tables)) == [
        (at().date(), 1, 1)
    ]


def test_materialize_writes_to_checkpoint_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize("query", [reports.abandoned_carts, reports.purchase_last_view])
def test_non_skewed_users_are_shuffled_once(spark, exports, plan, query):
    assert (
        len(
            re.findall(
                r"Arguments: \w+partitioning", plan(query(spark, exports["awkward"]))
            )
        )
        == 1
    )


def test_temporary_config_respects_session_settings_and_resets_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with preferring(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_temporary_config_persists_until_last_overlapping_context_exits(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    first_context = preferring(spark, {key: "5"})
    first_context.__enter__()
    with preferring(spark, {key: "5"}):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(key) == "5"
    assert spark.conf.get(key, None) is None


def test_audit_pushes_down_topic_offset_range(spark, exports, plan):
    assert "GreaterThanOrEqual(kafka_offset" in plan(
        reports.topic_lake_audit(spark, exports["awkward"])
    )


def test_upsert_filters_warehouse_with_broadcast_semi_join(spark, exports, plan):
    tables = ExportTables(spark, exports["awkward"])
    assert "BroadcastHashJoin LeftSemi" in plan(
        repair._get_upsert_candidates(tables.lake(), tables.warehouse())
    )
