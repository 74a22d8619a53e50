"""Exact profiling statistics for string columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length, lit, when

from reelmart.functions.aggregates import leader


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's row count, null count, distinct count, maximum length and most frequent value.

    All statistics are derived from per-column value counts, computed in a single scan. Ties for the
    most frequent value are broken by choosing the smallest.
    """
    value_counts = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    zero_counts = df.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("column_name"),
        lit(None).alias("value"),
        lit(0).alias("count"),
    )
    value, count = col("value"), col("count")
    return (
        value_counts.unionByName(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("n_rows"),
            F.sum(when(value.isNull(), count)).alias("n_null"),
            F.count(value).alias("n_distinct"),
            F.max(length(value)).alias("max_length"),
            leader(value, count).alias("top_value"),
            F.max(when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
        )
    )
