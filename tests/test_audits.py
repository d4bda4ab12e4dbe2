"""Tests for the audit reports against hand-computed expected results."""

from decimal import Decimal

from cartlake import schema
from cartlake.operators.states import build_states
from cartlake.reports import load_history, reconciliation, topic_health
from cartlake.sources.scratch import create_small_df
from tests.support import (
    assert_same_rows,
    at,
    make_event,
    create_df,
    make_message,
    payload,
    collect_tuples,
)


def stored(spark, *events: dict):
    rows = [
        {"loaded_at": at(days=1)} | row | {"price": Decimal(row["price"])}
        for row in events
    ]
    return create_df(spark, rows, schema.WAREHOUSE_EVENTS)


def test_completeness_ratios_are_null_unless_topic_covers_day(spark):
    event_days_and_arrivals = [(4, 0), (6, 1), (6, 1), (6, 2), (6, 5), (7, 2), (10, 5)]
    messages = [
        make_message(
            payload(event_ts=f"2026-10-{event_day:02d}T08:00:00"),
            offset,
            broker_ts=at(days=arrival_offset_days),
        )
        for offset, (event_day, arrival_offset_days) in enumerate(
            event_days_and_arrivals
        )
    ]
    result_df = topic_health.day_completeness(
        create_df(spark, messages, schema.MESSAGES)
    ).orderBy("event_date")
    null_ratios = (None,) * 4
    assert collect_tuples(result_df.drop("event_date", "last_arrival")) == [
        (1, *null_ratios, "expired"),
        (4, 0.5, 0.75, 0.75, 0.75, "complete"),
        (1, *null_ratios, "open"),
        (1, *null_ratios, "open"),
    ]


def test_missing_duplicated_and_modified_events_do_not_cancel_out(spark):
    missing = make_event()
    duplicated = make_event()
    modified = make_event()
    outbox_rows = [
        row | {"send_seq": 1, "event_ts": "2026-10-05T12:00:00"}
        for row in (missing, duplicated, modified)
    ]
    lake_df = create_df(
        spark, [duplicated, duplicated, modified | {"price": 1.0, "category": "home"}]
    )
    result_df = reconciliation.delivery_audit(
        create_df(spark, outbox_rows, schema.OUTBOX_EVENTS), lake_df
    )
    mismatch_counts = {
        field: 2 if field in ("price", "category") else 1
        for field in schema.EVENT_FIELDS
    }
    assert_same_rows(
        result_df,
        [(field, 3, 3, count, count) for field, count in mismatch_counts.items()],
    )


def test_orphaned_states_fail_reconciliation_even_with_zero_counts(spark):
    retained_event = make_event()
    dropped_event = make_event(event_ts=at(days=1), event_type="signup")
    states_df = build_states(stored(spark, retained_event, dropped_event))
    result_df = reconciliation.raw_vs_aggregate_check(
        stored(spark, retained_event), states_df, strict=True
    )
    assert collect_tuples(result_df.drop("event_date")) == [(1, 1, True), (0, 0, False)]


def test_rejected_purchases_count_as_missed_revenue(spark):
    events_df = create_df(
        spark,
        [
            make_event(),
            make_event(user_id=None),
            make_event(user_id=None, event_type="purchase", price=12.5),
        ],
    )
    assert collect_tuples(
        reconciliation.rejected_row_summary(events_df).drop(
            "event_date", "reject_reason"
        )
    ) == [(2, 1, 12.5)]


def test_amplified_metrics_scale_by_multiplier(spark):
    events_df = create_df(
        spark,
        [make_event(), make_event(), make_event(user_id=2, event_type="purchase")],
    )
    assert collect_tuples(
        reconciliation.amplification_check(events_df, 3).drop("event_date")
    ) == [(3, 9, 2, 6, 100, 300, 0, True)]


def test_only_duplicates_from_later_loads_count_as_reinserted(spark):
    duplicate = make_event()
    events_df = stored(
        spark,
        duplicate,
        duplicate,
        duplicate | {"loaded_at": at(days=2)},
        make_event(loaded_at=at(days=2)),
    )
    assert collect_tuples(
        load_history.insert_history(events_df).drop("event_date")
    ) == [(2, at(days=1), at(days=2), 4, 1)]


def test_duplicate_purchase_overstates_revenue_by_lower_price(spark):
    purchase = make_event(event_type="purchase", price=30)
    view = make_event()
    events_df = stored(
        spark,
        purchase,
        purchase | {"price": 20},
        make_event(event_type="purchase", price=50),
        view,
        view,
        view,
    )
    assert collect_tuples(
        load_history.repeated_event_impact(events_df).drop("event_date")
    ) == [(2, 0, 1, 100, 20, 20.0)]


def test_run_coverage_classifies_missing_days(spark):
    runs_df = create_small_df(
        spark, [(at(days=days).date(),) for days in (0, 1, 3)], target_day="date"
    )
    lake_rows = [make_event(event_ts=at(days=days)) for days in (0, 1, 2)]
    result_df = load_history.run_coverage(
        runs_df, create_df(spark, lake_rows), stored(spark, lake_rows[0])
    ).orderBy("event_date")
    assert [row.status for row in result_df.collect()] == [
        "loaded",
        "run_left_nothing",
        "never_run",
        "no_data",
    ]
