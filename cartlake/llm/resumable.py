"""Run a pipeline with per-stage checkpoints, so that an interrupted job resumes after its last completed stage."""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame

from cartlake.session import JOB_SETTINGS, preferring
from cartlake.sources.files import StoragePath

log = logging.getLogger(__name__)

Stage = tuple[str, Callable[[DataFrame], DataFrame]]

_SETTINGS_FILE = "settings.json"


def run_stages(
    docs: DataFrame,
    stages: Sequence[Stage],
    output_path: str,
    settings: Mapping[str, str],
) -> list[dict]:
    """Run each stage on the previous stage's Parquet output and return the `stage`, `path` and `rows` of each.

    Each attempt writes to a new directory under `output_path`, and a commit marker records the one that succeeded.
    Reruns skip stages that have a marker. Output from failed attempts is never read, reused or deleted.

    `settings` must cover everything the results depend on. To avoid mixing results from different runs, `ValueError`
    is raised if `output_path` was initialized with other settings or stages. Concurrent runs must not share a path.
    """
    output_dir = StoragePath(docs.sparkSession, output_path)
    _save_or_validate_settings(
        output_dir, {**settings, "stages": [name for name, _ in stages]}
    )
    report = []
    for stage_number, (name, transform) in enumerate(stages, 1):
        commit_marker = f"{stage_number}-{name}.json"
        if not (output_dir / commit_marker).exists():
            attempt_dir = f"{stage_number}-{name}-{uuid4().hex}"
            with preferring(output_dir.spark, JOB_SETTINGS):
                transform(docs).write.parquet((output_dir / attempt_dir).path)
            output_dir.write_text(commit_marker, json.dumps({"table": attempt_dir}))
        table_dir = (
            output_dir / json.loads((output_dir / commit_marker).read_text())["table"]
        )
        docs = output_dir.spark.read.parquet(table_dir.path)
        report.append({"stage": name, "path": table_dir.path, "rows": docs.count()})
        log.info("%(stage)s has %(rows)d rows in %(path)s", report[-1])
    return report


def _save_or_validate_settings(output_dir: StoragePath, settings: dict) -> None:
    if not (output_dir / _SETTINGS_FILE).exists():
        output_dir.create().write_text(_SETTINGS_FILE, json.dumps(settings))
    saved_settings = json.loads((output_dir / _SETTINGS_FILE).read_text())
    if changed_keys := sorted(
        key
        for key in saved_settings | settings
        if saved_settings.get(key) != settings.get(key)
    ):
        raise ValueError(
            f"the run in {output_dir.path} differs in {', '.join(changed_keys)}; choose a new folder"
        )
