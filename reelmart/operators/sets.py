"""Unions, joins and diffs of DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    octet_length,
    struct,
    when,
)

from reelmart.functions.bitmaps import build_bitmap_filter
from reelmart.operators.skew import HotKeys
from reelmart.session import broadcast_limit
from reelmart.sources.scratch import materialize_with_metrics

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

_BYTES_PER_ENTRY = 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def join_small_table(
    large_df: DataFrame, small_df: DataFrame, key: str, how: str, skewed: bool = True
) -> DataFrame:
    """Join a large materialized table to a small one (inner, left, semi or anti) without a full shuffle.

    If ``small_df`` fits within the session's broadcast threshold, the large table is only scanned. Otherwise a
    bounded-size Bloom filter selects candidate rows, and only those are shuffled, with hot keys salted.
    Detecting hot keys takes a second scan, so disable ``skewed`` for keys with inherently few rows, such as ids.
    """
    row_bytes = (
        octet_length(struct(*small_df.columns).cast("string")) + _BYTES_PER_ENTRY
    )
    small_df, metrics = materialize_with_metrics(
        small_df, n_rows=count("*"), n_bytes=F.sum(row_bytes)
    )
    spark = large_df.sparkSession
    if (metrics["n_bytes"] or 0) <= broadcast_limit(spark):
        return large_df.join(broadcast(small_df), key, how)
    bloom_predicate = build_bitmap_filter([key], "{few}", metrics["n_rows"])
    candidate_df, unmatched_df = (
        spark.sql(
            f"SELECT * FROM {{rows}} WHERE {negation}({bloom_predicate})",
            rows=large_df,
            few=small_df,
        )
        for negation in ("", "NOT")
    )
    # Spark estimates size from the compressed files, so without the hint it would broadcast this oversized table.
    small_df = small_df.hint("merge")
    joined_df = (
        HotKeys.of(candidate_df, key).join(candidate_df, small_df, key, how)
        if skewed
        else candidate_df.join(small_df, key, how)
    )
    return (
        joined_df
        if how in ("inner", "left_semi")
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, skewed: bool = True) -> DataFrame:
    """Filter a large materialized table to the rows whose key appears in the single-column ``keys_df``."""
    (key,) = keys_df.columns
    return join_small_table(df, keys_df.distinct(), key, "left_semi", skewed)


def anti_join_large_table(df: DataFrame, large_df: DataFrame, key: str) -> DataFrame:
    """Anti join a materialized ``df`` against a much larger table, shuffling only that table's matching keys."""
    return df.join(large_df.select(key).join(df, key, "left_semi"), key, "left_anti")


def diff(old_df: DataFrame, new_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the row-level changes from ``old_df`` to ``new_df``. The key must be unique and non-null in both.

    ``action`` is insert, update or delete. Each row contains the new values, or the old values for a delete.
    For updates, ``changed_columns`` is a sorted, comma-separated list of the columns that differ.
    Comparisons are null-safe.
    """
    value_columns = [column for column in new_df.columns if column not in key_columns]
    value_struct = struct(lit(True).alias("_present"), *value_columns)
    joined_df = old_df.select(*key_columns, value_struct.alias("old")).join(
        new_df.select(*key_columns, value_struct.alias("new")),
        list(key_columns),
        "full",
    )
    old, new = col("old"), col("new")
    action = when(old.isNull(), INSERT).when(new.isNull(), DELETE).otherwise(UPDATE)
    changed_columns = concat_ws(
        ",",
        *(
            when(~old[name].eqNullSafe(new[name]), name)
            for name in sorted(value_columns)
        ),
    )
    return joined_df.where(~old.eqNullSafe(new)).select(
        *key_columns,
        action.alias("action"),
        *(coalesce(new, old)[name].alias(name) for name in value_columns),
        when(action == UPDATE, changed_columns).alias("changed_columns"),
    )
