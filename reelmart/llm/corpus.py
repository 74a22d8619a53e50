"""Helpers for reading corpus tables and joining results back to documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from reelmart.sources.inputs import input_path

ROW_KEY = ("doc", "version")

_MAX_ID = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents`` (doc_id, text, lang, ...), ``benchmark`` (item_id, text) or ``pages`` (page_id, url, html)."""
    return spark.read.parquet(input_path(data_dir, table_name))


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("string"), lit("")).cast("binary")


def row_key() -> list[Column]:
    """Return the ``ROW_KEY`` columns, which identify a document even when ``doc_id`` is null or duplicated.

    Keys sort by ``doc_id``, nulls last. Rows share a key only if they have the same ID and text.
    """
    doc_id = coalesce(col("doc_id").cast("long"), lit(_MAX_ID))
    return [doc_id.alias("doc"), xxhash64("text").alias("version")]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def join_results(
    docs_df: DataFrame, results_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join ``results_df`` to the documents on ``ROW_KEY``, adding each match as the struct ``output_col``."""
    join_condition = [
        value == col(output_col)[field] for field, value in zip(ROW_KEY, row_key())
    ]
    return docs_df.join(
        results_df.select(struct("*").alias(output_col)), join_condition, "left"
    )
