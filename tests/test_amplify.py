import pytest

from cartlake.operators.amplify import amplify, user_step
from cartlake.plans.queries import amplify_events
from cartlake.schema import LAKE_EVENTS
from cartlake.sources.scratch import create_small_df
from tests.support import (
    assert_same_rows,
    parametrize_queries,
    make_event,
    create_df,
    parametrize_exports,
    collect_tuples,
    fetch_sql_rows,
)

TIME_SHIFT_SQL = "((epoch(event_ts) - floor(epoch(source_ts)))::BIGINT + 86400) % 86400"


@parametrize_queries(amplify_events)
def test_produces_ten_copies_per_row_with_offset_user_ids(answer, export):
    expected_sql = """
        SELECT
            event_id, event_ts, copy_no,
            user_id + copy_no * (SELECT greatest(max(user_id), 0) // 1000 * 1000 + 1000 FROM lake_events),
            product_id, category, price, event_type, event_date
        FROM lake_events, range(10) AS copies (copy_no)
    """
    actual_sql = "SELECT * EXCLUDE (event_id, event_ts) FROM copies"
    diff_sql = f"({actual_sql} EXCEPT ALL {expected_sql}) UNION ALL ({expected_sql} EXCEPT ALL {actual_sql})"
    assert fetch_sql_rows(diff_sql, export, copies=answer) == []


@parametrize_queries(amplify_events)
def test_copies_have_unique_ids_and_bounded_same_day_time_shifts(answer, export):
    violations_sql = f"""
        FROM (SELECT *, count(*) OVER (PARTITION BY event_id) AS uses FROM copies)
        WHERE CASE
            WHEN copy_no = 0 THEN event_id != source_event_id OR event_ts IS DISTINCT FROM source_ts
            ELSE event_id IS NULL OR uses > 1 OR event_ts::DATE IS DISTINCT FROM source_ts::DATE
                OR {TIME_SHIFT_SQL} >= 3600 OR epoch_us(event_ts) % 1000000 != 0
        END
    """
    assert fetch_sql_rows(violations_sql, export, copies=answer) == []


@parametrize_exports("shop")
@parametrize_queries(amplify_events)
def test_time_shifts_are_uniformly_distributed(answer, export):
    histogram_sql = f"SELECT count(*) FROM copies WHERE copy_no > 0 AND event_ts IS NOT NULL GROUP BY {TIME_SHIFT_SQL} // 300"
    counts = [
        count for (count,) in fetch_sql_rows(histogram_sql, export, copies=answer)
    ]
    assert len(counts) == 12 and max(counts) < 1.06 * min(counts)


def test_multiplier_one_returns_the_input(spark):
    events_df = create_df(
        spark, [make_event(), make_event(user_id=None, event_ts=None)] * 2
    )
    assert_same_rows(amplify(events_df, 1).select(*LAKE_EVENTS.names), events_df)


def test_amplify_is_deterministic_for_same_input_files(spark, lake):
    lake.append(create_df(spark, [make_event()] * 50))
    copies = collect_tuples(amplify(lake.read(), 3))
    assert len({row[0] for row in copies}) == 101
    assert_same_rows(amplify(lake.read(["2026-10-05"]), 3), copies)


def test_user_step_exceeds_max_user_id(spark):
    expected = {
        None: 1000,
        -5: 1000,
        0: 1000,
        999: 1000,
        1000: 2000,
        2**31 - 1: 2_147_484_000,
    }
    max_user_ids_df = create_small_df(
        spark, [(user_id,) for user_id in expected], user="int"
    )
    assert (
        dict(
            collect_tuples(
                max_user_ids_df.select("user", user_step(max_user_ids_df.user))
            )
        )
        == expected
    )


@pytest.mark.parametrize("multiplier", [0, -1, 2.0, True, "3"])
def test_multiplier_must_be_positive_integer(spark, multiplier):
    with pytest.raises(ValueError):
        amplify(create_df(spark, []), multiplier)
