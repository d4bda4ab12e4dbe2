"""Spark session configuration and concurrent job execution."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Defaults for the library's reads and writes, applied unless the session sets them explicitly.
JOB_SETTINGS = {
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type is fast to write and has statistics, so timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Listing three months of daily partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100",
    # Let identical stages, such as loop iterations, share one compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
}

# CLI session settings. Results do not depend on these: the library computes in UTC on any session.
SETTINGS = JOB_SETTINGS | {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Let streams and loops reuse generated code, and skip call-site capture on each column operation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_conf_override_lock = Lock()
_conf_override_refcounts: WeakKeyDictionary[SparkSession, Counter] = WeakKeyDictionary()


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Memory, connectors and storage credentials come from `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings` for any keys the session has not set explicitly.

    Contexts may overlap across threads. Each setting is reference-counted and unset when its last context exits.
    """
    with _conf_override_lock:
        refcounts = _conf_override_refcounts.setdefault(spark, Counter())
        acquired_keys = [
            key
            for key in settings
            if refcounts[key] or spark.conf.get(key, None) is None
        ]
        for key in acquired_keys:
            if not refcounts[key]:
                spark.conf.set(key, settings[key])
        refcounts.update(acquired_keys)
    try:
        yield
    finally:
        with _conf_override_lock:
            refcounts.subtract(acquired_keys)
            for key in acquired_keys:
                if not refcounts[key]:
                    spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent Spark jobs concurrently and return their results. Errors are raised after all jobs finish."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
