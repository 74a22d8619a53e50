"""Read the four Parquet input tables in a data directory with their declared schemas."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelmart.schema import (
    CHANGE_SCHEMA,
    DELIVERY_SCHEMA,
    EXPORT_LINE_SCHEMA,
    RAW_SCHEMA,
)

INPUT_SCHEMAS = {
    "raw_titles": RAW_SCHEMA,
    "incoming_titles": DELIVERY_SCHEMA,
    "title_changes": CHANGE_SCHEMA,
    "export_lines": EXPORT_LINE_SCHEMA,
}

# Queries on a data directory use this instead of the current date, so that their results are reproducible.
AS_OF_DATE = date(2025, 2, 1)


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory of files."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )
