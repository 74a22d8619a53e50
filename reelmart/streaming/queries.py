"""Run each streaming job over all input in a data directory and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelmart.incremental.queries import create_scratch_warehouse
from reelmart.models.queries import director_country
from reelmart.sources.inputs import INPUT_SCHEMAS, input_path, read_input
from reelmart.sources.warehouse import Warehouse
from reelmart.streaming import changes
from reelmart.streaming.landing import load_landing_files
from reelmart.streaming.runner import read_parquet_stream
from reelmart.streaming.titles import keep_survivors


def stream_validate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each distinct change was accepted or quarantined, with any rejection reasons."""
    warehouse = Warehouse.scratch(spark)
    changes.validate_changes(
        _read_input_stream(spark, data_dir, "title_changes"), warehouse
    ).awaitTermination()
    accepted_df = warehouse.read("accepted_changes").withColumn(
        "destination", lit("accepted")
    )
    quarantined_df = warehouse.read("quarantined_changes").withColumn(
        "destination", lit("quarantine")
    )
    combined_df = accepted_df.unionByName(quarantined_df, allowMissingColumns=True)
    return combined_df.select("change_id", "show_id", "destination", "reasons")


def stream_upsert_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned state of each ``show_id`` that has a valid change."""
    warehouse = Warehouse.scratch(spark)
    changes.keep_latest_titles(
        _read_input_stream(spark, data_dir, "title_changes"), warehouse
    ).awaitTermination()
    return warehouse.read("latest_titles")


def stream_dedup_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table as a stream and return the deduplicated titles."""
    warehouse = Warehouse.scratch(spark)
    keep_survivors(
        _read_input_stream(spark, data_dir, "raw_titles"), warehouse
    ).awaitTermination()
    return warehouse.read("surviving_titles").drop("folded_title")


def stream_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of changes, deletes, affected titles and late arrivals per change date."""
    warehouse = Warehouse.scratch(spark)
    changes.count_daily_changes(
        _read_input_stream(spark, data_dir, "title_changes"), warehouse
    ).awaitTermination()
    return warehouse.read("daily_changes")


def stream_country_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed title's countries, backfilling missing values by director from the stored catalogue."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table("director_country").replace(director_country(spark, data_dir))
    changes.assign_countries(
        _read_input_stream(spark, data_dir, "title_changes"), warehouse
    ).awaitTermination()
    return warehouse.read("change_countries")


def stream_content_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly mix of movies and TV shows after applying all changes."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    changes.maintain_content_mix(
        _read_input_stream(spark, data_dir, "title_changes"), warehouse
    ).awaitTermination()
    return warehouse.read("content_mix_by_year").orderBy("year_added")


def _read_input_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet_stream(spark, input_path(data_dir, name), INPUT_SCHEMAS[name])
