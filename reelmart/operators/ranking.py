"""Top-k and first-row selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct


def top_per_group(
    df: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``rank_column``.

    Spark plans a rank filter as a group limit on both sides of the shuffle. Each map task emits at
    most ``k`` rows per group, so a large group is never shuffled in full to a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).where(col(rank_column) <= k)


def first_per_group(
    df: DataFrame, group_by: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group. Unlike ``dropDuplicates``, the choice of row is deterministic."""
    return top_per_group(df, group_by, order_by, 1, "_rank").drop("_rank")


def first_per_group_with_count(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    count_column: str,
) -> DataFrame:
    """Return the first row of each group in ascending order, with the group's row count in ``count_column``.

    Implemented as an aggregation, so it is partially aggregated before the shuffle and supports streaming.
    """
    value_struct = struct(*(column for column in df.columns if column not in group_by))
    aggregated_df = df.groupBy(*group_by).agg(
        min_by(value_struct, struct(*order_by)).alias("_first"),
        count("*").alias(count_column),
    )
    return aggregated_df.select(*group_by, "_first.*", count_column).select(
        *df.columns, count_column
    )
