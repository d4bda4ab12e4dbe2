"""Repartition data into balanced write tasks using known per-day sizes.

Hash partitioning by day would send a large day to one task, while skipping the shuffle would write one file per
task per day.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, lit, pmod, xxhash64

from cartlake.functions.times import Day, lookup_by_day
from cartlake.sources.scratch import is_file_backed, materialize

ROW_HASH = "_row_hash"

# Give each write task enough rows to avoid small files, but few enough to sort in memory.
_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 4_000_000
# Range partitions are only roughly balanced, so leave headroom for the largest.
_MAX_ROWS_PER_RANGE = 2_000_000


def with_row_hash(df: DataFrame, *extra_hash_cols: str) -> DataFrame:
    """Add `ROW_HASH`, a hash of the file path and row index, plus an independent hash for each of `extra_hash_cols`.

    Unlike a content hash it distinguishes duplicate rows, and unlike a random number it is stable across task
    retries. Input that is not file-backed is materialized first. If a join has duplicated file-backed rows, the
    caller must `materialize` them first.
    """
    file_backed_df = df if is_file_backed(df) else materialize(df)
    location_cols = ("_metadata.file_path", "_metadata.row_index")
    return file_backed_df.withColumns(
        {
            name: xxhash64(lit(name), *location_cols)
            for name in (ROW_HASH, *extra_hash_cols)
        }
    )


def repartition_by_day_size(
    df: DataFrame,
    day_sizes: Mapping[Day | None, int],
    tasks: int | None = None,
    order: Sequence[str] = (),
) -> DataFrame:
    """Repartition into `tasks` evenly sized partitions, assigning days by their cumulative `day_sizes`.

    A small day stays together and a large one spans as many partitions as needed; `ROW_HASH` sets a row's offset
    within its day. If `tasks` is omitted, it is derived by treating the sizes as row counts. The sizes only affect
    partitioning, so estimates are sufficient.

    If `order` is given, each day is range-partitioned by those columns to co-locate adjacent rows, with `ROW_HASH`
    only as a tiebreaker. Spark scans the input once more to find the range boundaries.
    """
    if not day_sizes:
        return df
    total_size = sum(day_sizes.values())
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    max_rows = _MAX_ROWS_PER_RANGE if order else _MAX_ROWS_PER_TASK
    tasks = tasks or max(
        ceil(total_size / max_rows),
        min(ceil(total_size / _MIN_ROWS_PER_TASK), parallelism),
    )
    if order:
        return df.repartitionByRange(tasks, "event_date", *order, ROW_HASH)
    day_offsets = dict(zip(day_sizes, accumulate(day_sizes.values(), initial=0)))
    row_offset = lookup_by_day(day_offsets) + pmod(ROW_HASH, lookup_by_day(day_sizes))
    return df.repartitionById(
        tasks,
        call_function("div", row_offset, lit(ceil(total_size / tasks))).cast("int"),
    )
