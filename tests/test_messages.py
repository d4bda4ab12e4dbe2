"""Tests for message encoding and decoding. All payloads, including the malformed ones, are synthetic."""

import json
import math
import random
from datetime import UTC, datetime

from cartlake import schema
from cartlake.operators.messages import get_dead_letters, decode_events
from cartlake.plans.queries import publish_event_messages
from cartlake.reports.topic_health import payload_field_drift
from tests.exports import MISTYPED_FIELDS
from tests.support import (
    NOON,
    parametrize_queries,
    create_df,
    make_message,
    payload,
    collect_dicts,
    collect_tuples,
    fetch_sql_table,
)


def create_messages_df(spark, payloads):
    return create_df(
        spark,
        [make_message(value, offset) for offset, value in enumerate(payloads)],
        schema.MESSAGES,
    )


def decode_payloads(spark, payloads) -> dict[bytes, dict]:
    return {
        payloads[row["kafka_offset"]]: row
        for row in collect_dicts(decode_events(create_messages_df(spark, payloads)))
    }


@parametrize_queries(publish_event_messages)
def test_published_messages_round_trip_to_outbox_rows(answer, export):
    outbox_rows = fetch_sql_table(
        "FROM outbox_events ORDER BY send_seq", export
    ).to_pylist()
    partition_by_key = {}
    for row, message in zip(
        outbox_rows, answer.sort_by("send_seq").to_pylist(), strict=True
    ):
        assert message["send_seq"] == row.pop("send_seq")
        if row["price"] is not None and not math.isfinite(row["price"]):
            row["price"] = None
        assert list(json.loads(message["msg_value"]).items()) == [
            (field, row[field]) for field in schema.EVENT_FIELDS
        ]
        assert all(
            char in message["msg_value"]
            for char in row["category"] or ""
            if not char.isascii()
        )
        assert message["msg_key"] == (
            None if row["user_id"] is None else str(row["user_id"])
        )
        assert message["kafka_partition"] in (0, 1, 2)
        if message["msg_key"] is not None:
            assert (
                partition_by_key.setdefault(
                    message["msg_key"], message["kafka_partition"]
                )
                == message["kafka_partition"]
            )


def test_type_mismatch_nulls_only_affected_field(spark):
    invalid_values = {
        "user_id": ["5", 5.0, 2**31, -(2**31) - 1, True, [5], {"id": 5}, ""],
        "price": ["349.90", "NaN", "Infinity", False, [1.0], ""],
    }
    field_by_payload = {
        payload(**{field: value}): field
        for field, values in invalid_values.items()
        for value in values
    }
    rows = decode_payloads(spark, list(field_by_payload))
    for value, field in field_by_payload.items():
        assert [column for column, actual in rows[value].items() if actual is None] == [
            field
        ], value


def test_string_fields_preserve_text_and_duplicate_keys_use_last_value(spark):
    expected = {
        b'{"event_id": 7, "category": {"a": "b"}, "event_type": true}': (
            "7",
            None,
            '{"a":"b"}',
            "true",
        ),
        b'{"event_id": 7, "user_id": "", "category": {"a": "b"}, "event_type": [1]}': (
            "7",
            None,
            '{"a":"b"}',
            "[1]",
        ),
        b'{"event_id": " a: ", "user_id": "x", "category": ":", "event_type": ":\\""}': (
            " a: ",
            None,
            ":",
            ':"',
        ),
        b'{"event_id": "", "user_id": -2147483648, "category": "\\u043a\\n"}': (
            "",
            -(2**31),
            "к\n",
            None,
        ),
        b'{"event_id": "a", "event_id": "b", "user_id": 1, "user_id": "2"}': (
            "b",
            None,
            None,
            None,
        ),
        b'{"event_id": null, "event_id": "b", "user_id": "1", "user_id": 2}': (
            "b",
            2,
            None,
            None,
        ),
        b' \n{"event_id": "a", "User_ID": 1, "broken": "x", "items": []}\t': (
            "a",
            None,
            None,
            None,
        ),
    }
    rows = decode_payloads(spark, list(expected))
    fields = ("event_id", "user_id", "category", "event_type")
    assert {
        value: tuple(row[field] for field in fields) for value, row in rows.items()
    } == expected


def test_timestamps_parse_as_iso_8601_and_dates_use_utc(spark):
    expected = {
        "2026-10-05T12:00:00": NOON,
        "2026-10-05 12:00:00": NOON,
        "2026-10-05T12:00": NOON,
        "2026-10-05T12:00:00Z": NOON,
        "2026-10-05T15:00+03:00": NOON,
        "2026-10-06T01:00:00+1300": NOON,
        "2026-10-05T07:00:00-05": NOON,
        "2026-10-05T23:59:59.9999999": datetime(2026, 10, 5, 23, 59, 59, 999_999, UTC),
        "2026-10-06T00:00:00": datetime(2026, 10, 6, tzinfo=UTC),
        "1969-12-31T23:59:59.5": datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    } | dict.fromkeys(
        [
            "2026-10-05",
            "2026-02-30T10:00:00",
            "2026-10-05T25:00:00",
            "12:00:00",
            "now",
            "",
            1791201600,
        ]
    )
    payloads = [payload(event_ts=raw_ts) for raw_ts in expected]
    rows = decode_payloads(spark, payloads)
    assert [rows[value]["event_ts"] for value in payloads] == list(expected.values())
    assert [rows[value]["event_date"] for value in payloads] == [
        ts and ts.date() for ts in expected.values()
    ]


def test_dead_letters_include_rejection_reason(spark):
    payloads_by_reason = {
        "empty": [None, b""],
        "not_json": [
            *(b" ", b"ping", b"NaN", b"1,2"),
            *(b'{"event_id": "a"', b'{"event_id": "a"}x', b'{"event_id": "\xff"}'),
        ],
        "not_object": [b"null", b"17", b'"{"', b'[{"event_id": "a"}]'],
        "no_event_id": [
            b"{}",
            b'{"Event_ID": "a"}',
            b'{"event_id": "a", "event_id": null}',
        ],
    }
    expected = [
        (value, reason)
        for reason, payloads in payloads_by_reason.items()
        for value in payloads
    ]
    dead_letters_df = get_dead_letters(
        create_messages_df(
            spark, [value for value, _ in expected] + [payload(price="oops")]
        )
    )
    assert (
        collect_tuples(
            dead_letters_df.orderBy("kafka_offset").select("msg_value", "reason")
        )
        == expected
    )


def test_decoding_matches_strict_parser_on_fuzzed_payloads(spark):
    rng = random.Random(3)
    fuzz_tokens = [b"", b"\xc3", *(bytes([b]) for b in b'"{}[],:\\ 1')]

    def generate_fuzzed_payload() -> bytes:
        value = bytearray(payload(**rng.choice([{}, *MISTYPED_FIELDS])))
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(value) + 1)
            value[position : position + rng.randrange(2)] = rng.choice(fuzz_tokens)
        return bytes(value)

    def parse_event(value: bytes) -> dict | None:
        try:
            document = json.loads(value.decode())
        except ValueError:
            return None
        return (
            document
            if isinstance(document, dict) and document.get("event_id") is not None
            else None
        )

    payloads = list({generate_fuzzed_payload() for _ in range(3000)})
    expected_events = {
        value: document for value in payloads if (document := parse_event(value))
    }
    rows = decode_payloads(spark, payloads)
    assert rows.keys() == expected_events.keys()
    assert {
        row["msg_value"]
        for row in collect_dicts(get_dead_letters(create_messages_df(spark, payloads)))
    } == set(payloads) - expected_events.keys()
    for value, document in expected_events.items():
        user_id, price, category = (
            document.get(field) for field in ("user_id", "price", "category")
        )
        assert rows[value]["user_id"] == (
            user_id if type(user_id) is int else None
        ), value
        assert rows[value]["price"] == (
            price if type(price) in (int, float) else None
        ), value
        assert (
            not isinstance(category, str) or rows[value]["category"] == category
        ), value


def test_field_drift_counts_duplicate_key_once_with_last_type(spark):
    drift_df = payload_field_drift(
        create_messages_df(spark, [b'{"price": 1, "x": null, "price": "1"}'])
    )
    actual = collect_tuples(
        drift_df.select("field_name", "json_type", "messages", "expected")
    )
    assert sorted(actual) == [("price", "string", 1, False), ("x", "null", 1, False)]


def test_price_overflow_is_null_regardless_of_other_type_mismatches(spark):
    payloads = [
        b'{"event_id":"a","price":1e999}',
        b'{"event_id":"a","price":1e999,"user_id":"5"}',
    ]
    assert [row["price"] for row in decode_payloads(spark, payloads).values()] == [
        None,
        None,
    ]


def test_number_in_string_field_preserves_original_literal(spark):
    literals = [
        *(
            "12345678.5",
            "1e999",
            "12345678901234567890.1",
            "12345678901234567890.2",
            "1.50",
            "-0",
            "2E+3",
            "7",
        ),
        *("[1.50,-1e-7]", '{"a":1.10,"b":"2.50, \\"3.0]"}'),
    ]
    expected = {
        f'{{"event_id": {literal} , "user_id": {user_id}, "price": 1.50, "c\\u0061tegory":{literal}}}'.encode(): literal
        for literal in literals
        for user_id in ("5", '"5"')
    } | {b'{"event_id": "1.50", "price": 15e-1, "category": "1.50"}': "1.50"}
    rows = decode_payloads(spark, list(expected))
    actual = {
        value: (row["event_id"], row["category"], row["price"])
        for value, row in rows.items()
    }
    assert actual == {
        value: (literal, literal, 1.5) for value, literal in expected.items()
    }


def test_malformed_number_invalidates_message(spark):
    members = [
        '"x": 01',
        '"x": 1.',
        '"x": -',
        '"x": 1e',
        '"x": +1',
        '"x": .5',
        '"x": 1 2',
        '1.5: "x"',
        '"x": {1.5}',
    ]
    assert (
        decode_payloads(
            spark, [f'{{"event_id": 1.5, {member}}}'.encode() for member in members]
        )
        == {}
    )


def test_extra_field_is_ignored_regardless_of_depth_or_length(spark):
    extra_values = [
        "[" * 20_000 + "]" * 20_000,
        '{"a":' * 1_100 + "1" + "}" * 1_100,
        "9" * 5_000,
        json.dumps("\\" * 50_000),
    ]
    payloads = [
        f'{{"x":{extra},"event_id":"a","user_id":{user_id}}}'.encode()
        for extra in extra_values
        for user_id in (5, '"5"')
    ]
    rows = decode_payloads(spark, payloads)
    assert [rows.get(value, {}).get("event_id") for value in payloads] == ["a"] * len(
        payloads
    )
    assert get_dead_letters(create_messages_df(spark, payloads)).isEmpty()


def test_string_field_too_deep_to_serialize_is_dead_lettered_without_failing_batch(
    spark,
):
    nested_payload = (
        b'{"event_id": "a", "category": ' + b"[" * 20_000 + b"]" * 20_000 + b"}"
    )
    messages_df = create_messages_df(spark, [nested_payload, payload()])
    assert decode_events(messages_df).count() == 1 and collect_tuples(
        get_dead_letters(messages_df).select("msg_value")
    ) == [(nested_payload,)]
    assert {
        count
        for (count,) in collect_tuples(
            payload_field_drift(messages_df).select("messages")
        )
    } == {1}
