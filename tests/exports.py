"""Small exports for tests. All data is synthetic, including the malformed messages.

The edge-case export concentrates a few users and products on timestamps at, or one microsecond either side of, the
time boundaries used by the jobs. One hot user accounts for a third of the rows, one row is heavily duplicated, and
every column contains nulls and edge-case values wherever the schemas allow them.
"""

import json
import math
import random
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from cartlake.schema import CATEGORIES, EVENT_FIELDS, EVENT_TYPES
from tests.support import NOON, TABLES, create_arrow_table

HOT_USER = 37
USERS = [
    0,
    1,
    2,
    3,
    5,
    8,
    63,
    64,
    65,
    127,
    999,
    1000,
    65_535,
    65_536,
    2**31 - 1,
    *range(200, 215),
]
PRODUCTS = [0, 1, 2, 3, 9, 10, 11, 64, 70_000]
DAYS = [date(2026, 9, day) for day in (5, 7, 8, 9, 13, 14, 21, 23, 24, 28, 29, 30)] + [
    date(2026, 10, day) for day in (1, 2, 4, 5, 6, 7)
]
DAYS_WITH_INVALID_EVENT_TYPES = {date(2026, 9, 8), date(2026, 9, 21), date(2026, 10, 4)}

EDGE_CASE_VALUES = {
    "user_id": [None, -1, -65, 2**40],
    "product_id": [None, -1, 2**33],
    "category": [
        None,
        "",
        " home",
        "Books",
        "de\u0301cor",
        "d\u00e9cor",
        "\uff5e",
        "🎁",
        'tv 32": \\ x:',
        "x" * 1200,
    ],
    "price": [
        None,
        0.0,
        -0.005,
        -250.0,
        0.285,
        1.005,
        99_999_999.994,
        99_999_999.995,
        -1e8,
        math.nan,
        math.inf,
    ],
    "event_type": [None],
    "event_ts": [
        None,
        datetime(1970, 1, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 58, 500_000, tzinfo=UTC),
        datetime(2031, 3, 9, 23, 59, 59, 999_999, tzinfo=UTC),
    ],
}
INVALID_EVENT_TYPES = ["", "View", "purchase ", "wishlist"]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"ping",
    b"\xff\xfe{}",
    b'{"event_id": "caf\xe9"}',
    b'{"event_id": "cut',
    b'{"event_id": "a"} and more',
    b'{"event_id": "a"}{"event_id": "b"}',
    b"{'event_id': 'a'}",
    b'[{"event_id": "a"}]',
    b"17",
    b'"text"',
    b"null",
    b"{}",
    b'{"Event_ID": "a", "user_id": 1}',
    b'{"event_id": null, "price": 1}',
    b'{"inner": {"event_id": "a"}}',
]
MISTYPED_FIELDS = [
    {"user_id": "5"},
    {"user_id": 17.0},
    {"product_id": True},
    {"product_id": [3]},
    {"price": "349.90"},
    {"price": 300},
    {"price": {"amount": 1}},
    {"category": 12},
    {"event_id": 77},
    {"event_ts": 1_791_700_000},
    {"event_ts": "2026-10-05"},
    {"event_ts": "2026-02-30T10:00:00"},
    {"event_ts": "today"},
    {"": 1, 'a"b:': {"price": "hidden"}, "tags": []},
]


def write_empty_export(output_dir) -> str:
    return _write(output_dir, dict.fromkeys(TABLES, []))


def write_edge_case_export(output_dir, seed: int = 1) -> str:
    rng = random.Random(seed)
    lake_rows = generate_edge_case_events(rng, 2400)
    lake_rows.append(
        lake_rows[0]
        | {"event_id": "alone", "user_id": None, "kafka_offset": 2**40}
        | _make_time_fields(date(2026, 9, 10))
    )
    warehouse_rows = _warehouse(rng, lake_rows)
    outbox_rows = [
        _to_payload_fields(rng, row) | {"send_seq": i * 40_000 - 5}
        for i, row in enumerate(lake_rows[:300])
    ]
    rng.shuffle(outbox_rows)
    tables = {
        "lake_events": lake_rows,
        "warehouse_events": warehouse_rows,
        "aggregate_states": _generate_partial_states(rng, warehouse_rows),
        "topic_messages": _generate_messages(rng, lake_rows),
        "outbox_events": outbox_rows,
        "daily_runs": _generate_load_runs(),
    }
    return _write(output_dir, tables)


def generate_edge_case_events(rng: random.Random, n_events: int) -> list[dict]:
    """Generate shuffled lake rows, including redelivered events, conflicting versions of an ID and re-ingested rows."""
    next_offset = {0: 0, 1: 60, 2: 2**24 - 100}
    rows = []
    for i in range(n_events):
        day = rng.choice(DAYS)
        minutes = rng.choice([0, 1, 30, 60, 90, 120, 239, 240, 1380, 1410, 1439])
        time_of_day = timedelta(
            minutes=minutes, microseconds=rng.choice([0, 0, 0, 1, -1])
        )
        row = {
            "event_id": f"id-{i}",
            "user_id": (
                HOT_USER
                if rng.random() < 1 / 3
                else rng.choice(USERS[: 6 + 2 * DAYS.index(day)])
            ),
            "product_id": rng.choice(PRODUCTS[: rng.choice([2, 9])]),
            "category": rng.choice(CATEGORIES[: rng.choice([1, 5])]),
            "price": rng.choice([100.0, 100.0, 250.5, 769.38, 5000.0]),
            "event_type": rng.choice([*EVENT_TYPES, "view"]),
            "event_ts": datetime(day.year, day.month, day.day, tzinfo=UTC)
            + time_of_day,
        }
        if rows and rng.random() < 0.06:
            row = rng.choice(rows) | rng.choice(
                [{}, {}, {"price": 1.0}, {"event_ts": row["event_ts"]}]
            )
        row |= {
            name: rng.choice(values)
            for name, values in EDGE_CASE_VALUES.items()
            if rng.random() < 0.04
        }
        if day in DAYS_WITH_INVALID_EVENT_TYPES and 0 < minutes and rng.random() < 0.1:
            row["event_type"] = rng.choice(INVALID_EVENT_TYPES)
        partition = rng.randrange(3)
        next_offset[partition] += rng.choice([1] * 40 + [2, 3, 64, 65, 200])
        has_event_date = row["event_ts"] and rng.random() > 0.01
        row |= {"kafka_partition": partition, "kafka_offset": next_offset[partition]}
        rows.append(
            row | {"event_date": row["event_ts"].date() if has_event_date else None}
        )
    duplicate_row = rows[-1] | {
        "event_id": "often",
        "user_id": 2,
        "product_id": 2,
        "category": "home",
        "price": 100.0,
    }
    duplicate_row |= {
        "event_type": "purchase",
        "kafka_partition": 0,
        "kafka_offset": next_offset[0] + 1,
    } | _make_time_fields(NOON.date())
    rows += rng.sample(rows, n_events // 30) + [duplicate_row] * (n_events // 10)
    rng.shuffle(rows)
    return rows


def _make_time_fields(day: date) -> dict:
    return {
        "event_date": day,
        "event_ts": datetime(day.year, day.month, day.day, 23, 30, tzinfo=UTC),
    }


def _round_to_cents(price: float) -> Decimal:
    return Decimal(repr(price)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def _warehouse(rng: random.Random, lake_rows: list[dict]) -> list[dict]:
    """Generate warehouse rows where each day matches the lake or has missing, duplicate, re-keyed or orphaned rows."""
    rows = []
    for row in lake_rows:
        if (
            None in row.values()
            or min(row["user_id"], row["product_id"]) < 0
            or not abs(row["price"]) < 99_999_999.995
        ):
            continue
        row = row | {
            "price": _round_to_cents(row["price"]),
            "event_ts": row["event_ts"].replace(microsecond=0),
        }
        row["loaded_at"] = NOON
        n_copies = {
            8: 0,
            13: 0,
            29: 0,
            14: 2,
            5: rng.randrange(2),
            24: rng.randrange(3),
        }.get(row["event_date"].day, 1)
        if row["event_date"].day == 28 and rng.random() < 0.2:
            row["event_id"] += "-renamed"
        rows += [row] * n_copies
    orphaned_rows = [
        row | {"event_id": row["event_id"] + "x" * rng.randrange(2)}
        for row in rows[:40]
    ]
    misdated_rows = [
        row for row in rows[:40] if not row["event_id"].endswith("renamed")
    ]
    return (
        rows
        + [row | _make_time_fields(date(2026, 9, 6)) for row in orphaned_rows]
        + [row | _make_time_fields(date(2026, 9, 1)) for row in misdated_rows]
    )


def _generate_partial_states(
    rng: random.Random, warehouse_rows: list[dict]
) -> list[dict]:
    """Generate partial aggregates per insert batch, with missing, duplicate, altered or stale states on some days."""
    insert_batches = defaultdict(list)
    for row in warehouse_rows:
        insert_batches[row["event_date"], row["category"], rng.randrange(3)].append(row)
    states = []
    for (day, category, _), rows in insert_batches.items():
        purchases = [row for row in rows if row["event_type"] == "purchase"]
        state = {
            "event_date": day,
            "category": category,
            "user_ids": [row["user_id"] for row in rows]
            + [None] * rng.randrange(2)
            + [-7] * (day.day == 30),
            "buyer_ids": sorted({row["user_id"] for row in purchases})
            + [4242] * (day.day == 2),
            "view_count": sum(row["event_type"] == "view" for row in rows),
            "cart_count": sum(row["event_type"] == "add_to_cart" for row in rows),
            "purchase_count": len(purchases),
            "revenue": sum((row["price"] for row in purchases), Decimal(0)),
        }
        states += [state] * {9: 0, 23: rng.randrange(3)}.get(day.day, 1)
    empty_state = {
        "user_ids": [],
        "buyer_ids": [],
        "view_count": 0,
        "cart_count": 0,
        "purchase_count": 0,
        "revenue": 0,
    }
    empty_state |= {"category": "books"}
    stale_metrics = {
        "view_count": 16,
        "cart_count": 1,
        "purchase_count": 12,
        "revenue": Decimal("-769.38"),
    }
    return states + [
        empty_state | {"event_date": date(2026, 9, 15)},
        empty_state
        | {"event_date": date(2026, 9, 13), "user_ids": [None]}
        | stale_metrics,
        empty_state | {"event_date": date(2027, 5, 1)},
    ]


def _to_payload_fields(rng: random.Random, row: dict) -> dict:
    fields = {name: row[name] for name in EVENT_FIELDS}
    if event_ts := row["event_ts"]:
        naive_ts = event_ts.replace(tzinfo=None)
        aware_ts = event_ts.astimezone(timezone(timedelta(hours=-3, minutes=-30)))
        ts_strings = [
            *[naive_ts.isoformat()] * 3,
            f"{naive_ts}",
            f"{naive_ts.isoformat()}Z",
            aware_ts.isoformat(),
        ]
        fields["event_ts"] = rng.choice(ts_strings)
    return fields


def _generate_messages(rng: random.Random, lake_rows: list[dict]) -> list[dict]:
    """Generate Kafka messages before and after the lake's latest offsets, and in a partition absent from the lake."""
    max_offsets = {
        p: max(
            row["kafka_offset"] for row in lake_rows[:-1] if row["kafka_partition"] == p
        )
        for p in range(3)
    }
    messages = []
    for partition in range(4):
        for offset in range(
            max_offsets.get(partition, 200) - 150, max_offsets.get(partition, 200) + 100
        ):
            row = rng.choice(lake_rows)
            fields = _to_payload_fields(rng, row) | (
                rng.choice(MISTYPED_FIELDS) if rng.random() < 0.15 else {}
            )
            if isinstance(fields["price"], float) and not math.isfinite(
                fields["price"]
            ):
                del fields["price"]
            json_options = rng.choice(
                [
                    {},
                    {},
                    {"separators": (",", ":")},
                    {"indent": "\t", "sort_keys": True},
                ]
            )
            payload = json.dumps(
                fields, ensure_ascii=rng.random() < 0.5, **json_options
            ).encode()
            delay = timedelta(
                hours=rng.choice([0, 0, 1, 72]),
                microseconds=rng.choice([0, 1, -1, 1_000_000]),
            )
            messages.append(
                {
                    "topic": "events",
                    "msg_key": rng.choice(
                        [
                            *[str(row["user_id"]).encode()] * 9,
                            None,
                            b"",
                            b"\xff",
                            b"%d" % offset,
                        ]
                    ),
                    "msg_value": (
                        rng.choice(MALFORMED_PAYLOADS)
                        if rng.random() < 0.12
                        else payload
                    ),
                    "broker_ts": (row["event_ts"] or NOON) + delay,
                    "kafka_offset": offset,
                    "kafka_partition": partition,
                }
            )
    return messages


def _generate_load_runs() -> list[dict]:
    interval_ends = [
        datetime(2026, 9, 6, tzinfo=UTC) + timedelta(days)
        for days in (0, 1, 2, 3, 5, 8, 10, 29, 30, 30)
    ]
    runs = [
        {"run_type": "scheduled", "data_interval_end": end, "run_after": NOON}
        for end in interval_ends
    ]
    runs += [
        {
            "run_type": "manual",
            "run_after": interval_ends[-1] - timedelta(microseconds=offset_us),
        }
        for offset_us in (0, 1)
    ]
    return [run | {"run_id": run_id} for run_id, run in enumerate(runs)]


def _write(output_dir, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(rows, TABLES[name]), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)
