"""Incremental jobs that build tables from a data folder's ``raw_titles``, then apply its ``title_changes``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.incremental import history
from reelmart.incremental.new_titles import get_appended_titles, load_new_titles
from reelmart.models.queries import dim_title
from reelmart.operators.sets import join_small_table, union_all
from reelmart.schema import TITLE_COLUMNS
from reelmart.sources.inputs import read_input
from reelmart.sources.scratch import materialize
from reelmart.sources.warehouse import Warehouse, session_warehouse


def title_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store every version of each record with its validity period."""
    versions = history.build_title_history(
        read_input(spark, data_dir, "raw_titles"), _read_title_changes(spark, data_dir)
    )
    return (warehouse or session_warehouse(spark, data_dir)).store(
        "title_history", versions
    )


def corrected_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often source corrections fill, clear or rewrite each column."""
    changes = _read_title_changes(spark, data_dir)
    changed_rows = read_input(spark, data_dir, "raw_titles").join(
        changes.select("show_id").distinct(), "show_id"
    )
    versions = history.build_title_history(
        changed_rows, changes, [name for name in TITLE_COLUMNS if name != "show_id"]
    )
    return history.count_column_corrections(materialize(versions))


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with its own copy of ``raw_titles`` from ``data_dir``."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table("raw_titles").replace(read_input(spark, data_dir, "raw_titles"))
    return warehouse


def _read_title_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "title_changes")
