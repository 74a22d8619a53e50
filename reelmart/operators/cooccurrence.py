"""Pairwise co-occurrence counts for values in the same set."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, posexplode, size, sort_array


def aggregate_distinct_sets(
    df: DataFrame, array_column: str, *weight_columns: str
) -> DataFrame:
    """Group by the sorted, non-empty sets in ``array_column`` and sum ``weight_columns``."""
    non_empty_df = df.where(size(array_column) > 0)
    return non_empty_df.groupBy(sort_array(array_column).alias(array_column)).agg(
        *(F.sum(name).alias(name) for name in weight_columns)
    )


def sum_pair_weights(
    sets_df: DataFrame, array_column: str, *weight_columns: str
) -> DataFrame:
    """Sum ``weight_columns`` for each co-occurring pair ``a`` < ``b`` in the output of ``aggregate_distinct_sets``.

    Each set is exploded once regardless of how many source rows share it, and no generated pair is discarded.
    """
    exploded_df = sets_df.select(
        array_column, *weight_columns, posexplode(array_column).alias("index", "a")
    )
    pairs_df = exploded_df.withColumn(
        "b", explode(F.slice(array_column, col("index") + 2, size(array_column)))
    )
    return pairs_df.groupBy("a", "b").agg(
        *(F.sum(name).alias(name) for name in weight_columns)
    )
