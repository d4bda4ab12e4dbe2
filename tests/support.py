"""Test helpers for creating the Spark session, building small DataFrames, and comparing results with DuckDB."""

import json
import math
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cartlake import schema
from cartlake.session import build_session

TABLES = {
    "outbox_events": schema.OUTBOX_EVENTS,
    "topic_messages": schema.MESSAGES,
    "lake_events": schema.LAKE_EVENTS,
    "warehouse_events": schema.WAREHOUSE_EVENTS,
    "aggregate_states": schema.AGGREGATE_STATES,
    "daily_runs": schema.DAILY_RUNS,
}

NOON = datetime(2026, 10, 5, 12, tzinfo=UTC)

_offsets = count()


def create_local_session(base_dir) -> SparkSession:
    """Create a session tuned for many small jobs. Its time zone is far from UTC to expose time zone dependence."""
    java_options = (
        "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"
    )
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.warehouse.dir": f"{base_dir}/catalog",
        "spark.checkpoint.dir": f"{base_dir}/shared",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": java_options,
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("cartlake-tests", "local[*]", spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def parametrize_queries(*queries):
    """Parametrize a test over the given queries. The `answer` fixture provides each query's result."""
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def parametrize_exports(*exports: str):
    """Parametrize a test over the given exports instead of the three defaults."""
    return pytest.mark.parametrize("data", exports)


def at(**offset) -> datetime:
    """Return a timestamp offset from noon UTC on 2026-10-05."""
    return NOON + timedelta(**offset)


def make_event(**fields) -> dict:
    """Build a valid lake row with a unique event ID and Kafka offset. `fields` overrides the defaults."""
    offset = next(_offsets)
    row = {
        "event_id": f"e{offset}",
        "user_id": 1,
        "product_id": 1,
        "category": "books",
        "price": 100.0,
        "event_type": "view",
        "event_ts": NOON,
        "kafka_partition": 0,
        "kafka_offset": offset,
    } | fields
    return {"event_date": row["event_ts"] and row["event_ts"].date()} | row


def make_message(
    value: bytes | None, offset: int, partition: int = 0, **fields
) -> dict:
    row = {"topic": "events", "msg_key": b"1", "msg_value": value, "broker_ts": NOON}
    return row | {"kafka_offset": offset, "kafka_partition": partition} | fields


def payload(**fields) -> bytes:
    """Build the JSON message value for a valid event. `fields` overrides the defaults."""
    row = make_event() | {"event_ts": "2026-10-05T12:00:00"}
    return json.dumps(
        {name: row[name] for name in schema.EVENT_FIELDS} | fields
    ).encode()


def data_files(directory) -> list[Path]:
    """List the Parquet files under `directory`, excluding hidden paths that readers ignore."""
    files = Path(directory).rglob("*.parquet")
    return sorted(
        file
        for file in files
        if not any(part[0] in "_." for part in file.relative_to(directory).parts)
    )


def delete_last_commit(checkpoint_dir) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in commits_dir.iterdir():
        if file.name.strip(".").split(".")[0] == str(last_batch_id):
            file.unlink()


def fail_on_call(
    monkeypatch,
    target,
    method_name: str,
    call_number: int = 1,
    when=lambda *args, **kwargs: True,
) -> None:
    """Simulate a storage outage by raising OSError on the `call_number`-th method call that satisfies `when`."""
    original = getattr(target, method_name)
    call_counter = count(1)

    def flaky_method(*args, **kwargs):
        if when(*args, **kwargs) and next(call_counter) == call_number:
            raise OSError("staged outage")
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, flaky_method)


def create_arrow_table(rows: list[dict], spark_schema) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(spark_schema))


def create_df(spark, rows: list[dict], spark_schema=schema.LAKE_EVENTS) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, spark_schema), spark_schema)


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples. Using Arrow keeps timestamps independent of the system time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def fetch_sql_table(sql: str, export: str, **extra_tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL against an export's tables and any `extra_tables`, which are registered by name."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            conn.read_parquet(f"{export}/{name}.parquet").create_view(name)
        for name, table in extra_tables.items():
            conn.register(name, table)
        return conn.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, export: str, **extra_tables: pa.Table) -> list[tuple]:
    return collect_tuples(fetch_sql_table(sql, export, **extra_tables))


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, export: str) -> None:
    expected = fetch_sql_table(sql, export)
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicate counts. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(
            collect_tuples(rows) if isinstance(rows, DataFrame | pa.Table) else rows,
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_same_value, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def _same_value(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_key(row) -> list:
    return [
        (0, 0) if value is None else (2, 0) if value != value else (1, value)
        for value in row
    ]
