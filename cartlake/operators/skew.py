"""Detect hot keys with too many rows for one task, so that only those keys incur the cost of skew handling.

The detected keys only affect partitioning, never a job's results.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

HOT_KEY_ROWS = 10_000
# Many-to-many joins are quadratic in the rows per key, so they use a lower hot key threshold.
WIDE_KEY_ROWS = 1_000
# Maximum number of keys to broadcast, as 8-byte hashes.
MOST_BROADCAST_KEYS = 4_000_000

# Any key outside the N largest accounts for less than 1/N of all rows.
_MAX_HOT_KEYS = 10_000
# Expected number of sampled rows for a key at the hot key threshold.
_HOT_KEY_SAMPLE_HITS = 20
_SALT_BUCKETS = 256


@dataclass(frozen=True)
class HotKeys:
    """Hot values of the key `columns` (names or SQL expressions), identified by their hashes."""

    columns: tuple[str, ...]
    hashes: tuple[int, ...]

    def matches(self) -> Column:
        """Return whether the row has a hot key."""
        if not self.hashes:
            return lit(False)
        hash_literals = ", ".join(f"{key_hash}L" for key_hash in self.hashes)
        return expr(f"{_hash_of(self.columns)} IN ({hash_literals})")

    def salted(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Salt the large side of a join on `join_columns`, distributing hot key rows by the hash of `spread_by`."""
        salt = pmod(xxhash64(spread_by), lit(_SALT_BUCKETS))
        return (
            rows.withColumn("_salt", when(self.matches(), salt).otherwise(0))
            if self.hashes
            else rows
        )

    def repeated(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate hot key rows on the lookup side of a salted join, once per salt value."""
        max_salt = when(self.matches(), _SALT_BUCKETS - 1).otherwise(0).cast("long")
        return (
            lookup_df.withColumn("_salt", explode(sequence(lit(0), max_salt)))
            if self.hashes
            else lookup_df
        )

    @property
    def join_columns(self) -> list[str]:
        return [*self.columns, "_salt"] if self.hashes else list(self.columns)


def find_hot_keys(
    rows: DataFrame, columns: Sequence[str], min_rows: int = HOT_KEY_ROWS
) -> HotKeys:
    """Find keys with roughly `min_rows` rows or more, scanning only the key columns and shuffling a small sample."""
    sample_fraction = min(_HOT_KEY_SAMPLE_HITS / min_rows, 1.0)
    sample_counts = (
        rows.sample(sample_fraction, seed=0)
        .groupBy(expr(_hash_of(columns)).alias("key"))
        .count()
    )
    top_keys = (
        sample_counts.filter(col("count") >= min_rows * sample_fraction)
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    return HotKeys(tuple(columns), tuple(row.key for row in top_keys))


def skew_join(
    left: DataFrame, right: DataFrame, columns: Sequence[str], spread_by: str
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys to distribute their output across tasks.

    The partition count is set explicitly because Spark would otherwise base it on the join's small input size.
    """
    hot_keys = find_hot_keys(left, columns, WIDE_KEY_ROWS)
    if not hot_keys.hashes:
        return left.join(right, list(columns))
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = hot_keys.salted(left, spread_by).repartition(
        num_partitions, *hot_keys.join_columns
    )
    right = hot_keys.repeated(right).repartition(num_partitions, *hot_keys.join_columns)
    return left.join(right, hot_keys.join_columns).drop("_salt")


def prefilter_by_keys(
    rows: DataFrame, wanted: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Semi-join `rows` to `wanted` on the key `columns`. Hash collisions may cause a few false positives.

    If `wanted` is small enough to broadcast, unmatched rows are dropped at the scan and never shuffled.
    """
    if wanted.count() > MOST_BROADCAST_KEYS:
        return rows.join(wanted.select(*columns), list(columns), "left_semi")
    cast_keys = (col(name).cast(rows.schema[name].dataType) for name in columns)
    key_hashes = broadcast(wanted.select(xxhash64(*cast_keys).alias("_wanted")))
    return rows.join(key_hashes, xxhash64(*columns) == col("_wanted"), "left_semi")


def _hash_of(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(columns)})"
