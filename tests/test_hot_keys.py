"""Skew handling preserves report results, and no single task processes all rows of a hot key."""

import random
from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, spark_partition_id

from cartlake.functions.times import MINUTE, time_slot
from cartlake.operators import timeline
from cartlake.operators.layout import repartition_by_day_size, with_row_hash
from cartlake.operators.running import Running, with_running_aggregates
from cartlake.operators.skew import find_hot_keys, skew_join
from cartlake.operators.states import (
    STATE_KEY,
    build_states,
    finalize_states,
    merge_states,
)
from cartlake.reports import behaviour, behaviour_sql
from cartlake.schema import LAKE_EVENTS
from cartlake.sources.tables import ExportTables
from tests.exports import HOT_USER, generate_edge_case_events, write_empty_export
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    at,
    make_event,
    create_df,
    collect_tuples,
)


@pytest.fixture(scope="module")
def flooded(tmp_path_factory) -> str:
    """Write an export with edge-case events and a hot user's messages at a few timestamps, some of them re-ingested."""
    rng = random.Random(8)
    hot_user_events = [
        make_event(
            event_id=f"flood-{rng.randrange(300)}",
            user_id=HOT_USER,
            event_type=rng.choice(["view", "add_to_cart", "purchase"]),
            event_ts=at(seconds=rng.choice([-1, 0, 0, 0, 59, 60, 1800])),
            kafka_partition=5 + i % 2,
            kafka_offset=i * 1000,
        )
        for i in range(900)
    ]
    export_dir = write_empty_export(tmp_path_factory.mktemp("flooded"))
    rows = [
        *generate_edge_case_events(rng, 1500),
        *hot_user_events,
        *rng.choices(hot_user_events, k=200),
    ]
    pq.write_table(
        create_arrow_table(rows, LAKE_EVENTS), f"{export_dir}/lake_events.parquet"
    )
    return export_dir


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        pytest.param(
            behaviour.event_transitions,
            behaviour_sql.EVENT_TRANSITIONS,
            id="transitions",
        ),
        pytest.param(
            behaviour.user_burst_rates, behaviour_sql.USER_BURST_RATES, id="bursts"
        ),
        pytest.param(
            behaviour.abandoned_carts, behaviour_sql.ABANDONED_CARTS, id="carts"
        ),
        pytest.param(
            behaviour.purchase_last_view, behaviour_sql.PURCHASE_LAST_VIEW, id="views"
        ),
    ],
)
def test_splitting_hot_keys_preserves_results(
    spark, flooded, monkeypatch, report, expected
):
    monkeypatch.setattr(timeline, "CROWDED_SLICE_ROWS", 15)
    monkeypatch.setattr(behaviour, "find_hot_keys", partial(find_hot_keys, min_rows=15))
    assert_matches_sql(report(ExportTables(spark, flooded).lake()), expected, flooded)


@pytest.fixture
def many_tasks(spark):
    """Return a session with AQE partition coalescing disabled, to mimic shuffles on large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def generate_skewed_events(spark, seconds_expr: str):
    """Generate 600,000 events, a third of them for one hot user with timestamps given by `seconds_expr`."""
    return spark.range(600_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS user_id",
        f"timestamp_seconds(if(id % 3 = 0, {seconds_expr}, id)) AS event_ts",
        "0 AS kafka_partition",
        "id AS kafka_offset",
        "1 AS product_id",
    )


def measure_largest_task(df) -> int:
    """Return the largest partition's row count. Collect all columns so Spark cannot prune the windows under test."""
    return max(
        Counter(
            df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
        ).values()
    )


@pytest.mark.parametrize(
    "second", ["id", "id % 600", "0"], ids=["all along", "in a burst", "at one instant"]
)
def test_next_event_splits_hot_user_across_tasks(many_tasks, second):
    events_df = generate_skewed_events(many_tasks, second)
    assert (
        measure_largest_task(timeline.with_next_event(events_df, ["product_id"]))
        < 75_000
    )


def test_running_aggregates_split_hot_user_across_tasks(many_tasks):
    events_df = generate_skewed_events(many_tasks, "id % 3600")
    hot_keys = find_hot_keys(events_df, ["user_id"])
    minute_slot = time_slot("event_ts", MINUTE)
    counts_df = with_running_aggregates(
        events_df,
        ["user_id"],
        ["event_ts"],
        minute_slot,
        hot_keys,
        so_far=Running(F.sum, lit(1)),
    )
    assert measure_largest_task(counts_df) < 75_000


def test_skew_join_splits_hot_key_across_tasks(many_tasks):
    df = many_tasks.range(0, 3000, 1, 1).selectExpr(
        "if(id < 2000, -1, id % 100) AS word", "id AS a"
    )
    joined_df = skew_join(df, df.toDF("word", "b"), ["word"], spread_by="a")
    rows_per_task = [
        count
        for _, count in collect_tuples(
            joined_df.groupBy(spark_partition_id().alias("task")).count()
        )
    ]
    assert joined_df.columns == ["word", "a", "b"]
    assert (
        sum(rows_per_task) == 2000**2 + 100 * 10**2
        and max(rows_per_task) < sum(rows_per_task) / 8
    )


def test_repartition_splits_large_day_evenly_and_colocates_small_days(spark):
    date_expr = "CASE WHEN id < 9000 THEN DATE'2026-10-05' WHEN id < 9100 THEN DATE'2026-10-06' END AS event_date"
    day_sizes = {"2026-10-05": 9000, "2026-10-06": 100, None: 900}
    repartitioned_df = repartition_by_day_size(
        with_row_hash(spark.range(10_000).selectExpr("id", date_expr)),
        day_sizes,
        tasks=5,
    )
    assignments = collect_tuples(
        repartitioned_df.select(col("id") < 9000, spark_partition_id())
    )
    assert Counter(partition_id for _, partition_id in assignments) == pytest.approx(
        dict.fromkeys(range(5), 2000), rel=0.1
    )
    assert {
        partition_id for is_large_day, partition_id in assignments if not is_large_day
    } == {4}


def test_state_rows_have_bounded_size_for_hot_day_and_category(spark):
    key_exprs = ["DATE'2026-10-05' AS event_date", "'books' AS category"]
    event_exprs = [
        "id - 70000 AS user_id",
        "if(id % 4 = 0, 'purchase', 'view') AS event_type",
        "-99999999.99 AS price",
    ]
    states_df = build_states(spark.range(200_000).selectExpr(*key_exprs, *event_exprs))
    merged_df = merge_states(states_df.union(states_df))
    assert sorted(collect_tuples(merged_df.select(size("user_ids")))) == [
        (4464,),
        (64_464,),
        (65_536,),
        (65_536,),
    ]
    ((*_, users, buyers, views, carts, purchases, revenue),) = collect_tuples(
        finalize_states(merged_df, STATE_KEY)
    )
    assert (users, buyers, views, carts, purchases) == (
        200_000,
        50_000,
        300_000,
        0,
        100_000,
    )
    assert revenue == -9_999_999_999_000


def test_build_states_collects_all_ids_without_explode(spark, capsys):
    user_ids = [-(2**63), -65, -1, *range(0, 700, 3), *range(1024, 1088), 2**63 - 1]
    rows = [make_event(user_id=user_id) for user_id in [*user_ids, None]] + [
        make_event(user_id=63, event_type="purchase")
    ]
    states_df = build_states(create_df(spark, rows))
    state_rows = sorted(
        collect_tuples(states_df.select("user_ids", "buyer_ids", "view_count"))
    )
    assert [user_id for ids, _, _ in state_rows for user_id in ids] == user_ids
    assert [buyer_id for _, ids, _ in state_rows for buyer_id in ids] == [63]
    assert sum(views for *_, views in state_rows) == len(user_ids) + 1
    states_df.explain()
    assert "Generate" not in capsys.readouterr().out
