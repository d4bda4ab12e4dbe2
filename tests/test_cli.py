"""End-to-end tests that run CLI commands on synthetic traffic, as a scheduler would."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cartlake import cli, commands, schema
from tests.support import create_arrow_table, make_event


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Provide a CLI runner that expands @name to a path under `tmp_path`, checks the exit code and returns stdout."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(command_line: str, *extra_args: str, status: int = 0) -> str:
        assert (
            cli.main(
                [
                    *(arg.replace("@", f"{tmp_path}/") for arg in command_line.split()),
                    *extra_args,
                ]
            )
            == status
        )
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def send(run, tmp_path):
    def publish_and_ingest(outbox_name: str, *events: dict) -> None:
        rows = [
            row | {"send_seq": seq, "event_ts": "2026-10-05T12:00:00"}
            for seq, row in enumerate(events)
        ]
        pq.write_table(
            create_arrow_table(rows, schema.OUTBOX_EVENTS), tmp_path / outbox_name
        )
        run(f"publish --outbox @{outbox_name} --topic @topic")
        run("ingest --topic @topic --lake @lake --checkpoint @ingest --trigger drain")

    return publish_and_ingest


def test_end_to_end_metrics_match_synthetic_traffic_distribution(run):
    now = datetime.now(UTC)
    first_day, last_day = ((now + timedelta(days)).date() for days in (-4, 1))
    run("generate --topic @topic --count 20000")
    assert json.loads(run("snapshot --topic @topic --out @snapshot")) == {
        "messages": 20_000
    }
    run(
        "ingest --topic @topic --lake @lake --checkpoint @ingest --trigger drain --progress @progress"
    )
    assert "|backlog|" in run("show-progress --progress @progress")
    result = json.loads(
        run(f"daily-run --lake @lake --warehouse @warehouse --moment {now.isoformat()}")
    )
    assert result["status"] == "loaded" and result["stored"] == 10 * result["lake_rows"]
    metrics = [
        result["metrics"][name]
        for name in ("view_to_cart_pct", "cart_to_purchase_pct", "avg_check")
    ]
    assert metrics == pytest.approx([28.6, 50, 2550], rel=0.25)
    assert (
        json.loads(run(f"show-metrics --warehouse @warehouse --day {result['day']}"))
        == result["metrics"]
    )
    run(
        f"backfill --lake @lake --warehouse @warehouse --first-day {first_day} --last-day {last_day}"
    )
    assert "200000" in run(
        "sql --warehouse @warehouse",
        "SELECT count(DISTINCT event_id) FROM warehouse_events",
    )
    report_output = run("report raw_vs_aggregate_check --warehouse @warehouse")
    assert "true" in report_output and "false" not in report_output


def test_maintenance_commands_propagate_late_events_to_metrics(run, send, tmp_path):
    def get_total_views(output_name: str) -> list[int]:
        run(
            f"report daily_funnel --warehouse @warehouse --first-day 2026-10-05 --last-day 2026-10-05 --out @{output_name}"
        )
        return pq.read_table(tmp_path / output_name)["total_views"].to_pylist()

    send("first", make_event(event_id="a"))
    run("load --lake @lake --warehouse @warehouse --day 2026-10-05 --multiplier 1")
    send("late", make_event(event_id="a"), make_event(event_id="b"))
    run("compact-lake --lake @lake")
    run("reload-stale --lake @lake --warehouse @warehouse --multiplier 1")
    assert get_total_views("reloaded") == [3]
    run("merge-late --lake @lake --warehouse @warehouse")
    run("compact-states --warehouse @warehouse")
    assert "2026" not in run("repair-states --warehouse @warehouse")
    assert get_total_views("merged") == [2]
    assert json.loads(run("deduplicate-lake --lake @lake --out @unique")) == {
        "events": 2
    }


def test_streaming_commands_consume_topic(run, send):
    send(
        "outbox",
        make_event(event_id="a", user_id=4711),
        make_event(event_id="a", user_id=4711),
    )
    run("quarantine --topic @topic --out @letters --checkpoint @c1 --trigger drain")
    run(
        "deduplicate-stream --topic @topic --out @unique --checkpoint @c2 --trigger drain"
    )
    assert "|1 " in run("sql --lake @unique", "SELECT count(*) FROM raw_events")
    run(
        "insert-stream --topic @topic --warehouse @warehouse --checkpoint @c3 --trigger drain"
    )
    assert "|2 " in run(
        "sql --warehouse @warehouse", "SELECT sum(view_count) FROM aggregate_states"
    )
    run(
        "live user-sessions --topic @topic --out @sessions --checkpoint @c4 --trigger drain"
    )
    assert "4711" in run("show-live user-sessions --out @sessions")
    run(
        "live late-days --topic @topic --warehouse @warehouse --out @late --checkpoint @c5 --trigger drain"
    )
    assert "2026" not in run("show-live late-days --out @late")


def test_exit_code_distinguishes_failure_from_skip(run, send):
    run("daily-run --lake @lake --warehouse @warehouse", status=1)
    send("outbox", make_event(event_type="wishlist"))
    table_args = "--lake @lake --warehouse @warehouse"
    assert (
        json.loads(run(f"daily-run {table_args} --moment 2026-10-09"))["status"]
        == "skipped"
    )
    run(f"load {table_args} --day 2026-10-08", status=1)
    run(f"backfill {table_args} --first-day 2026-10-05 --last-day 2026-10-06", status=1)
    run(f"daily-run {table_args} --moment 2026-10-06 --retry-delay 0", status=1)
    run("report daily_funnel --lake @lake", status=1)


@pytest.mark.parametrize(
    "options", ["--day 2026-13-01", "--day 2026-10-05 --multiplier 0", ""]
)
def test_rejects_invalid_arguments_before_spark_starts(options):
    with pytest.raises(SystemExit, match="2"):
        cli.build_parser().parse_args(f"load --lake a --warehouse b {options}".split())


def test_help_and_docs_list_all_commands_and_reports(capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.build_parser().parse_args(["report", "--help"])
    help_text = capsys.readouterr().out
    repo_root = Path(__file__).parents[1]
    readme, query_docs = (
        repo_root.joinpath(name).read_text()
        for name in ("README.md", "docs/queries.md")
    )
    assert all(
        f"{name}: " in help_text and f"`{name}`" in query_docs
        for name in commands.REPORTS
    )
    assert all(
        f"`{command.__name__.replace('_', '-')}`" in readme
        for command in commands.COMMANDS
    )
