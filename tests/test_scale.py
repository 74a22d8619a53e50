"""Scalability tests covering shuffle counts, column pruning and hot-key skew handling."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    md5,
    nullif,
    repeat,
    spark_partition_id,
    when,
)

from reelmart.functions.bitmaps import build_bitmap_filter
from reelmart.models import queries
from reelmart.operators.sets import join_small_table
from reelmart.operators.skew import HotKeys, skew_join
from tests.support import rows

N_ROWS = 30_000

SHUFFLE_JOINS_ONLY = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def measure_max_shuffle_rows(df, column):
    """Execute ``df`` and return the maximum number of rows written by any shuffle exchange containing ``column``."""

    def iter_shuffle_counts(node):
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames():
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for child_index in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(child_index))

    df.collect()
    return max(iter_shuffle_counts(df._jdf.queryExecution().executedPlan()))


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows have key 0, a third a null key, and the rest unique keys."""
    remainder = col("id") % 3
    return spark.range(N_ROWS).withColumn(
        "key", when(remainder == 0, 0).when(remainder == 1, col("id"))
    )


def test_staging_shuffles_once_after_map_side_deduplication(spark, small_data, capsys):
    plan = get_query_plan(queries.title_genres(spark, small_data), capsys)
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)

    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1] == "WindowGroupLimit"
    assert (
        "ReadSchema: struct<show_id:string,type:string,title:string,listed_in:string>"
        in plan
    )


def test_director_country_plan_has_no_join(spark, small_data, capsys):
    assert "Join" not in get_query_plan(
        queries.director_country(spark, small_data), capsys
    )


def test_only_high_frequency_keys_are_detected_as_hot(skewed):
    assert len(HotKeys.of(skewed, "key").hashes) == 2
    assert HotKeys.of(skewed, "id").hashes == ()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, skewed, configure, how):
    configure(SHUFFLE_JOINS_ONLY)
    right_df = spark.range(0, N_ROWS, 2).select(
        col("id").alias("key"), explode(lit(["x", "y"])).alias("value")
    )
    assert rows(skew_join(skewed, right_df, "key", how)) == rows(
        skewed.join(right_df, "key", how)
    )


def test_salted_join_distributes_hot_and_null_keys_across_partitions(
    spark, skewed, configure
):
    configure(SHUFFLE_JOINS_ONLY)
    right_df = spark.range(N_ROWS).toDF("key")

    def get_max_partition_rows(joined_df):
        return (
            joined_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )

    assert get_max_partition_rows(skewed.join(right_df, "key", "left")) > N_ROWS / 3
    assert (
        get_max_partition_rows(skew_join(skewed, right_df, "key", "left")) < N_ROWS / 5
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_filter_join_matches_standard_join(spark, skewed, configure, how):
    configure(SHUFFLE_JOINS_ONLY)
    small_df = spark.range(0, N_ROWS, 100).select(
        nullif("id", lit(100)).alias("key"), lit("x").alias("value")
    )
    columns = skewed.join(small_df, "key", how).columns
    assert rows(join_small_table(skewed, small_df, "key", how).select(columns)) == rows(
        skewed.join(small_df, "key", how)
    )


def test_high_capacity_bloom_filter_has_bounded_plan_size_and_no_false_negatives(
    spark, configure
):
    configure(SHUFFLE_JOINS_ONLY)
    filtered_df = spark.sql(
        f"SELECT id FROM range({N_ROWS}) WHERE {build_bitmap_filter(['id'], 'range(100)', 5_000_000)}"
    )

    assert {row.id for row in filtered_df.collect()} >= set(range(100))
    (bitmap,) = (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .subqueriesAll()
        .head()
        .executeCollect()
    )
    assert bitmap.getSizeInBytes() < 1_100_000


def test_increment_keys_are_not_broadcast_above_threshold(
    spark, warehouse, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    text_columns = (
        md5(concat(lit(f"{i}:"), "id")).alias(f"text_{i}") for i in range(11)
    )
    wide_df = spark.range(8000).select(
        col("id").cast("string").alias("show_id"), *text_columns
    )
    table_name = "raw_titles"
    warehouse.table(table_name).replace(wide_df)
    warehouse.table(table_name).merge(wide_df)

    for merged_df in (
        warehouse.read(table_name),
        spark.table(warehouse.sql_name(table_name)),
    ):
        assert "Broadcast" not in get_query_plan(merged_df, capsys)
        assert rows(merged_df) == rows(wide_df)


def test_table_is_not_broadcast_when_uncompressed_size_exceeds_threshold(
    spark, skewed, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    compressible_df = spark.range(1000).select(
        col("id").alias("key"), repeat(lit("x"), 1000).alias("value")
    )
    assert "Broadcast" not in get_query_plan(
        join_small_table(skewed, compressible_df, "key", "left"), capsys
    )
