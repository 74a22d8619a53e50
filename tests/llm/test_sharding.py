from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    octet_length,
    spark_partition_id,
    when,
)

from reelmart.llm import queries
from reelmart.llm.sharding import TOLERANCE, assign_shards, build_content_key
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    make_edge_case_documents,
    table,
    with_conflicting_columns,
)
from tests.support import rows


def assert_contiguous_slots(assignments):
    row_counts = Counter(row.shard for row in assignments)
    expected_slots = [
        (shard, slot)
        for shard in sorted(row_counts)
        for slot in range(row_counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in assignments) == expected_slots


def assert_balanced(assignments, n_shards):
    target_bytes = sum(row.size for row in assignments) / n_shards
    max_deviation = max(
        TOLERANCE * target_bytes, max(row.size for row in assignments) / 2
    )
    cumulative_bytes = accumulate(
        sum(row.size for row in assignments if row.shard == shard)
        for shard in range(n_shards)
    )
    assert all(
        abs(n_bytes - i * target_bytes) <= max_deviation
        for i, n_bytes in enumerate(cumulative_bytes, 1)
    )


@pytest.mark.parametrize("n_shards", [1, 5, 32])
def test_shards_are_sorted_key_ranges_balanced_by_size(spark, n_shards):
    # Keys share a long prefix, some are prefixes of others, and row size grows with the key.
    key = concat(lit("https://example.org/é/"), col("id")).alias("key")
    skewed_df = spark.range(6000).select(
        key, (col("id") % 1000 + col("id") / 10).cast("long").alias("size")
    )
    assignments = assign_shards(
        skewed_df, col("key"), col("size"), n_shards, n_ranges=20
    ).collect()
    assert len(assignments) == 6000
    assert sorted(assignments, key=lambda row: (row.shard, row.slot)) == sorted(
        assignments, key=lambda row: row.key
    )
    assert_contiguous_slots(assignments)
    assert_balanced(assignments, n_shards)


def test_heavily_duplicated_text_is_distributed_across_partitions_and_shards(spark):
    text = when(col("id") % 3 == 0, "the same").otherwise(col("id").cast("string"))
    docs = spark.range(9000).select("id", text.alias("text"), lit(10).alias("size"))
    result = assign_shards(
        docs, build_content_key("text", "id"), col("size"), 8, n_ranges=30
    )
    assignments = result.withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in assignments).values()) <= 2 * 9000 / 30
    assert_contiguous_slots(assignments)
    assert_balanced(assignments, 8)


@pytest.mark.parametrize("hot", ["41", None])
def test_hot_key_is_distributed_across_partitions_within_one_shard(spark, hot):
    name = (
        when(col("id") % 3 == 0, hot).otherwise(col("id").cast("string")).alias("name")
    )
    input_df = with_conflicting_columns(spark.range(9000).select(name))
    result = assign_shards(input_df, input_df["name"], lit(10), 4, n_ranges=30)
    assert result.columns == [*input_df.columns, "shard", "slot"]
    assignments = sorted(
        result.withColumn("task", spark_partition_id()).collect(),
        key=lambda row: (row.shard, row.slot),
    )
    assert [row.name or "" for row in assignments] == sorted(
        row.name or "" for row in input_df.collect()
    )
    assert max(Counter(row.task for row in assignments).values()) <= 2 * 9000 / 30
    assert_contiguous_slots(assignments)
    assert preserves_conflicting_columns(assignments)

    single_partition_df = assign_shards(
        input_df, input_df["name"], lit(10), 4, n_ranges=1
    ).where(col("name").eqNullSafe(hot))
    assert {row.shard for row in assignments if row.name == hot} == {
        single_partition_df.first().shard
    }


def test_equal_keys_share_a_shard_and_nulls_sort_first(spark):
    input_df = table(
        spark, [("b", 5), ("b", 5), (None, None), ("a", 10)], "key string, size long"
    )
    assignments = rows(
        assign_shards(input_df, col("key"), col("size"), 2).select(
            "shard", "slot", "key"
        )
    )
    assert assignments == [(0, 0, None), (0, 1, "a"), (1, 0, "b"), (1, 1, "b")]


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_documents())
    ).withColumn("slot", lit("replaced"))
    assignments = assign_shards(
        docs, build_content_key("text", "doc_id"), octet_length("text"), 8
    ).collect()
    assert rows([row[:3] for row in assignments]) == rows(make_edge_case_documents())
    assert preserves_conflicting_columns(assignments)
    assert_contiguous_slots(assignments)


def test_shards_sample_corpus_with_one_shuffle_and_no_python_udfs(spark, sample_data):
    result = queries.document_shards(spark, sample_data)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    assignments = result.collect()
    assert_contiguous_slots(assignments)
    assert_balanced(assignments, 8)
