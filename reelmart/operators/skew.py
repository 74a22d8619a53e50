"""Salted joins for skewed join keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. The lookup
side here is usually an aggregate on the join key, which prevents that, so hot keys are salted instead.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from reelmart.session import broadcast_limit

SALT_COLUMN = "_salt"

MIN_HOT_KEY_ROWS = 1000
MAX_SALTS = 1024
SALTS_PER_PARTITION = 4
SKETCH_ITEMS_PER_SALT = 8
MAX_SKETCHES = 4096


@dataclass(frozen=True)
class HotKeys:
    """Keys that each account for more than ``1 / n_salts`` of a DataFrame's rows. There are at most ``n_salts``.

    The set of hot keys affects only how rows are distributed across tasks, never the join result.
    """

    hashes: tuple[int, ...]
    n_salts: int
    n_rows: int

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "HotKeys":
        """Detect hot keys with a frequent-items sketch, in a single pass that shuffles no rows."""
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_salts = min(SALTS_PER_PARTITION * n_partitions, MAX_SALTS)
        max_items_tracked = SKETCH_ITEMS_PER_SALT * n_salts
        sketch = call_function(
            "approx_top_k", xxhash64(key), lit(n_salts), lit(max_items_tracked)
        )
        frequent_items, n_rows = (
            df.coalesce(MAX_SKETCHES).agg(sketch, F.count("*")).first()
        )
        threshold = max(n_rows / n_salts, MIN_HOT_KEY_ROWS)
        return cls(
            tuple(key_hash for key_hash, count in frequent_items if count > threshold),
            n_salts,
            n_rows,
        )

    def scatter(self, df: DataFrame, key: str) -> DataFrame:
        """Salt hot-key rows with a hash of their contents, so the salt is deterministic across retries."""
        salt = pmod(F.hash(*df.columns), lit(self.n_salts))
        return df.withColumn(SALT_COLUMN, when(self.holds(key), salt).otherwise(0))

    def replicate(self, lookup_df: DataFrame, key: str) -> DataFrame:
        """Replicate hot-key rows once per salt value."""
        max_salt = when(self.holds(key), self.n_salts - 1).otherwise(0)
        return lookup_df.withColumn(SALT_COLUMN, explode(sequence(lit(0), max_salt)))

    def join(
        self, skewed_df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Join ``skewed_df`` to a ``lookup_df`` with few rows per key. Supports inner, left, semi and anti joins."""
        if not self.hashes:
            return skewed_df.join(lookup_df, key, how)
        return (
            self.scatter(skewed_df, key)
            .join(self.replicate(lookup_df, key), [key, SALT_COLUMN], how)
            .drop(SALT_COLUMN)
        )

    def holds(self, key: str) -> Column:
        """Return a condition that is true when the row's ``key`` is a hot key."""
        return xxhash64(key).isin(*self.hashes)


def skew_join(
    skewed_df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``skewed_df`` to a ``lookup_df`` with few rows per key. Both sides can be arbitrarily large.

    Unless Spark estimates that ``lookup_df`` is small enough to broadcast, hot-key detection scans the
    key column of ``skewed_df`` before the join, so it should already be materialized.
    """
    n_bytes = lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if int(str(n_bytes)) <= broadcast_limit(skewed_df.sparkSession):
        return skewed_df.join(lookup_df, key, how)
    return HotKeys.of(skewed_df, key).join(skewed_df, lookup_df, key, how)
