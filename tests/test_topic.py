"""Test topic reads and writes, and synthetic event generation."""

import json
import time
from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path
from uuid import UUID, uuid4

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from cartlake import schema
from cartlake.operators.messages import encode_events
from cartlake.sources.synthetic import generate_events, stream_events
from cartlake.sources.topic import FolderTopic, KafkaTopic, open_topic
from tests.support import NOON, assert_same_rows, create_df, collect_dicts


def outbox(spark, event_ids):
    rows = [
        {"send_seq": n * 300_000, "event_id": str(n), "user_id": n % 7 or None}
        for n in event_ids
    ]
    return encode_events(create_df(spark, rows, schema.OUTBOX_EVENTS).repartition(4))


def assert_ordered_per_key(messages):
    ids_by_key = {}
    for key, value in messages:
        ids_by_key.setdefault(key, []).append(int(json.loads(value)["event_id"]))
    assert all(
        event_ids == sorted(event_ids) for key, event_ids in ids_by_key.items() if key
    )


def test_folder_topic_assigns_sequential_offsets_across_publishes(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    topic.publish(outbox(spark, range(60)))
    topic.publish(outbox(spark, range(60, 100)))
    messages = collect_dicts(topic.read().orderBy("kafka_offset"))
    assert len(messages) == 100
    for partition in range(3):
        offsets = [
            row["kafka_offset"]
            for row in messages
            if row["kafka_partition"] == partition
        ]
        assert offsets == list(range(len(offsets)))
    assert_ordered_per_key((row["msg_key"], row["msg_value"]) for row in messages)


def test_open_topic_resolves_uri_to_kafka_or_folder_topic(spark):
    assert open_topic(spark, "kafka://a:1,b:2/clicks") == KafkaTopic(
        spark, "a:1,b:2", "clicks"
    )
    assert open_topic(spark, "kafka://a:1").name == "events"
    assert open_topic(spark, "kafka://a:1/x?kafka.security.protocol=SSL").options == {
        "kafka.security.protocol": "SSL"
    }
    assert open_topic(spark, "s3a://bucket/topic") == FolderTopic(
        spark, "s3a://bucket/topic"
    )


@pytest.fixture
def kafka(spark, tmp_path):
    """Return a Kafka topic with a fake connector that echoes its options on read and writes one file per task."""
    output_dir = str(tmp_path)
    connector_name = f"connector_{uuid4().hex}"

    class FakeKafkaConnector(DataSource, DataSourceReader, DataSourceWriter):
        @classmethod
        def name(cls):
            return connector_name

        def schema(self):
            return "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"

        def reader(self, schema):
            return self

        def writer(self, schema, overwrite):
            return self

        def read(self, partition):
            yield b"7", json.dumps(dict(self.options)).encode(), self.options[
                "subscribe"
            ], 2, 40, None

        def write(self, rows):
            messages = [
                (row.key and row.key.decode(), row.value.decode()) for row in rows
            ]
            file = Path(output_dir, f"{time.time_ns()}-{uuid4()}.json")
            file.write_text(
                json.dumps({"options": dict(self.options), "sent": messages})
            )
            return WriterCommitMessage()

    session = spark.newSession()
    session.dataSource.register(FakeKafkaConnector)
    return KafkaTopic(
        session,
        "broker.invalid:9092",
        options={"kafka.security.protocol": "SSL"},
        connector=connector_name,
    )


def test_kafka_read_starts_from_earliest_offset(kafka):
    (row,) = collect_dicts(kafka.read())
    options = json.loads(row.pop("msg_value"))
    assert row == {
        "topic": "events",
        "msg_key": b"7",
        "broker_ts": None,
        "kafka_offset": 40,
        "kafka_partition": 2,
    }
    assert options["startingoffsets"] == "earliest"
    assert (options["kafka.bootstrap.servers"], options["kafka.security.protocol"]) == (
        "broker.invalid:9092",
        "SSL",
    )


def test_kafka_publish_writes_each_key_in_order_from_one_task(kafka, tmp_path):
    kafka.publish(outbox(kafka.spark, range(100)))
    tasks = [json.loads(file.read_text()) for file in tmp_path.glob("*.json")]
    assert sum(len(task["sent"]) for task in tasks) == 100
    assert set(
        Counter(
            key for task in tasks for key in {key for key, _ in task["sent"] if key}
        ).values()
    ) == {1}
    for task in tasks:
        assert (task["options"]["topic"], task["options"]["kafka.acks"]) == (
            "events",
            "all",
        )
        assert_ordered_per_key(task["sent"])


def test_kafka_publish_limits_batch_size_and_preserves_order_per_key(kafka, tmp_path):
    replace(kafka, batch_messages=40).publish(outbox(kafka.spark, range(100)))
    tasks = [
        json.loads(file.read_text())["sent"] for file in sorted(tmp_path.glob("*.json"))
    ]
    assert sum(map(len, tasks)) == 100 and max(map(len, tasks)) <= 40
    assert_ordered_per_key(message for messages in tasks for message in messages)


def test_synthetic_events_match_expected_distributions(spark):
    events = collect_dicts(generate_events(spark, 20_000, NOON))
    columns = {name: [row[name] for row in events] for name in schema.EVENT_FIELDS}
    assert len({UUID(event_id) for event_id in columns["event_id"]}) == 20_000
    assert set(columns["user_id"]) == set(range(1, 1001))
    assert set(columns["product_id"]) == set(range(1, 201))
    assert set(columns["category"]) == set(schema.CATEGORIES)
    assert all(
        100 <= price <= 5000 and round(price, 2) == price for price in columns["price"]
    )
    assert sum(columns["price"]) / 20_000 == pytest.approx(2550, rel=0.02)
    percentages = {
        name: count / 200 for name, count in Counter(columns["event_type"]).items()
    }
    assert percentages == pytest.approx(schema.EVENT_TYPE_PERCENT, abs=1.5)
    ages = [
        NOON.replace(tzinfo=None) - datetime.fromisoformat(event_ts)
        for event_ts in columns["event_ts"]
    ]
    assert timedelta(0) <= min(ages) < timedelta(hours=1) and timedelta(hours=71) < max(
        ages
    ) <= timedelta(hours=72)


def test_synthetic_events_depend_only_on_seed_and_time(spark):
    assert_same_rows(
        generate_events(spark, 500, NOON).filter("send_seq < 50"),
        generate_events(spark, 50, NOON),
    )
    assert collect_dicts(generate_events(spark, 1, NOON, seed=1)) != collect_dicts(
        generate_events(spark, 1, NOON)
    )


def test_synthetic_stream_matches_outbox_schema(spark):
    stream_df = stream_events(spark)
    assert (
        stream_df.isStreaming
        and stream_df.dtypes == create_df(spark, [], schema.OUTBOX_EVENTS).dtypes
    )
