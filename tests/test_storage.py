"""Tests for warehouse tables, the write journal and the scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error, upper

from reelmart.session import run_concurrently, create_report_df
from reelmart.sources import table as table_module
from reelmart.sources.files import Location
from reelmart.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_path,
    scratch_scope,
)
from reelmart.sources.table import MissingTableError
from reelmart.sources.warehouse import Warehouse
from tests.support import rows


@pytest.fixture
def table(warehouse):
    return warehouse.table("dim_genre")


@pytest.fixture
def genres(spark):
    return lambda *pairs: create_report_df(
        spark, pairs, "genre_key string, genre string"
    )


def assert_table_contents(warehouse, expected):
    """Assert that the warehouse API, Spark SQL and a reopened warehouse all return the expected rows."""
    assert rows(warehouse.read("dim_genre")) == expected
    assert (
        rows(warehouse.spark.sql(f"SELECT * FROM {warehouse.prefix}marts.dim_genre"))
        == expected
    )
    assert rows(warehouse.reopened().read("dim_genre")) == expected


def test_first_write_creates_namespace(spark, table, genres):
    assert not spark.catalog.databaseExists(table.namespace)
    with pytest.raises(MissingTableError):
        table.read()

    table.replace(genres())

    assert spark.catalog.databaseExists(table.namespace)
    assert table.read().columns == ["genre_key", "genre"]


def test_replace_accepts_dataframe_derived_from_same_table(warehouse, table, genres):
    table.replace(genres(("a", "old")))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("genre", upper("genre")))

    assert_table_contents(warehouse, [("a", "OLD")])
    assert rows(snapshot_df) == [("a", "old")]


@pytest.mark.parametrize("patience", [10, 0])
def test_write_returns_row_count_even_if_metrics_time_out(
    table, genres, monkeypatch, patience
):
    monkeypatch.setattr("reelmart.sources.scratch.MAX_REPORT_DELAY_SECONDS", patience)
    assert [
        table.replace(genres(*pairs)) for pairs in ([], [("a", "1"), ("b", "1")])
    ] == [0, 2]


def test_failed_or_uncommitted_writes_are_not_visible(warehouse, table, genres):
    table.replace(genres(("a", "kept")))
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("genre", raise_error("genre").cast("string"))
        )
    uncommitted_df = genres(("a", "half")).withColumn("_deleted", lit(False))
    writer = uncommitted_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(f"{warehouse.root}/marts/dim_genre/00000007/rows")
    writer.parquet(
        f"{warehouse.root}/marts/dim_genre/00000001/increments/write=00000001.append"
    )
    assert_table_contents(warehouse, [("a", "kept")])

    table.append(genres(("b", "next")))
    assert_table_contents(warehouse, [("a", "kept"), ("b", "next")])


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_merge_inserts_updates_and_deletes_by_key(
    warehouse, table, genres, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    table.replace(genres(("a", "1"), ("b", "1"), ("c", "1"), (None, "1")))
    table.merge(
        genres(("a", "2"), ("d", "2"), (None, "2")),
        deletes=genres(("b", ""), ("unknown", "")),
    )
    table.append(genres(("e", "3")))
    table.merge(genres(("b", "4")), deletes=genres(("d", "")))

    assert_table_contents(
        warehouse, [("a", "2"), ("b", "4"), ("c", "1"), ("e", "3"), (None, "2")]
    )


def test_tagged_write_is_idempotent_across_compaction(warehouse, table, genres):
    for batch_id in ("1", "1", "11", "11"):
        table.append(genres((batch_id, "once")), tag=f"batch-{batch_id}")
    table.compact()
    warehouse.reopened().table("dim_genre").append(
        genres(("11", "once")), tag="batch-11"
    )

    assert_table_contents(warehouse, [("1", "once"), ("11", "once")])
    assert [Path(directory).name for directory in table.superseded()] == [
        "00000001.batch-1"
    ]


def test_exceeding_max_increments_triggers_compaction(
    warehouse, table, genres, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_INCREMENTS", 1)
    for version in "123":
        table.merge(genres(("a", version)))

    assert not any("/increments/" in file for file in table.read().inputFiles())
    assert_table_contents(warehouse, [("a", "3")])


def test_warehouse_path_supports_special_characters(spark, tmp_path, genres):
    warehouse = Warehouse(spark, str(tmp_path / "Bo's data 100%"), prefix="awkward_")
    warehouse.table("dim_genre").replace(genres(("a", "1")))
    assert_table_contents(warehouse, [("a", "1")])


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_files = run_concurrently(
            spark, lambda n: materialize(spark.range(n)).inputFiles()[0], [1, 2]
        )

    assert unscoped_df.count() == 1
    assert not any(Location(spark, file).exists() for file in scoped_files)


def test_scratch_path_uses_shared_checkpoint_dir(spark):
    path = scratch_path(spark, "rows")
    assert path.startswith(
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_path(mock_spark, "rows")
