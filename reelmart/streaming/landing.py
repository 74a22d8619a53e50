"""Incrementally ingest CSV files from a landing directory."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from reelmart.operators.skew import skew_join
from reelmart.quality.exports import validate_files, parse_export
from reelmart.schema import TITLE_COLUMNS
from reelmart.session import create_report_df
from reelmart.sources import csv, deliveries
from reelmart.sources.exports import export_date_of
from reelmart.sources.files import Location
from reelmart.sources.scratch import materialize
from reelmart.sources.table import Table
from reelmart.sources.warehouse import Warehouse
from reelmart.streaming.runner import create_file_stream_reader, start

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_FILE_VALIDATION_SCHEMA = (
    "file string, header_ok boolean, n_records bigint, n_bad bigint, loaded boolean"
)
_LOG_COLUMNS = ("export_date", "file_name", "header_ok", "n_records", "n_bad", "loaded")


def load_landing_files(
    landing_dir: str, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Watch a landing directory, log every file in ``landed_files`` and load valid files into ``landed_titles``.

    A file is valid if its header and all records satisfy the data contract. IDs are not checked for
    uniqueness because the export may still be incomplete. Multipart files are ingested once their completion
    marker arrives. Empty and hidden files are logged as not loaded, both at startup and in each batch.
    """
    spark = warehouse.spark
    file_log = warehouse.table("landed_files")

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        log_df = _find_unreadable_files(landing_dir, file_log)
        if new_files := batch_df.collect():
            trigger_paths, source_paths = (
                [unquote(uri) for uri in column] for column in zip(*new_files)
            )
            data_files = [
                file
                for source_path in source_paths
                for file in Location(spark, source_path).files()
            ]
            parsed_df = materialize(
                parse_export(
                    csv.file_segments(csv.read_lines(spark, *source_paths), data_files)
                )
            )
            named_files_df = deliveries.with_file_names(
                materialize(validate_files(parsed_df)), *trigger_paths
            )
            validation_df = named_files_df.withColumn(
                "export_date", export_date_of("file")
            )
            valid_records_df = skew_join(
                csv.records(parsed_df), validation_df.where("loaded"), "file"
            )
            warehouse.table("landed_titles").append(
                valid_records_df.select(*file_log.key, *TITLE_COLUMNS), tag
            )
            log_df = log_df.unionByName(validation_df.select(*_LOG_COLUMNS))
        file_log.append(log_df, tag)

    unreadable_df = _find_unreadable_files(landing_dir, file_log)
    if not file_log.exists() or not unreadable_df.isEmpty():
        file_log.append(unreadable_df)

    # Stream only the paths of new files so that each batch can read them with as many tasks as needed.
    uri = col("_metadata.file_path")
    files_df = (
        create_file_stream_reader(spark)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(landing_dir, recursiveFileLookup=True)
    )
    source_uri = when(
        deliveries.is_marker(uri), deliveries.completed_file(uri)
    ).otherwise(uri)
    new_files_df = files_df.where(~deliveries.is_part(uri)).select(
        uri.alias("notice"), source_uri.alias("source")
    )
    return start(
        new_files_df, warehouse, "landed_files", write_batch, every, stateful=False
    )


def _find_unreadable_files(landing_dir: str, file_log: Table) -> DataFrame:
    """Return log rows for the empty and hidden files that the stream skips, excluding those already logged."""
    listing = deliveries.Listing.of(file_log.spark, landing_dir)
    validation_rows = [
        (file.uri, False, 0, 0, False) for file in listing.empty + listing.hidden
    ]
    key_columns = {
        "export_date": export_date_of("file"),
        "file_name": deliveries.own_name("file"),
    }
    log_df = (
        create_report_df(file_log.spark, validation_rows, _FILE_VALIDATION_SCHEMA)
        .withColumns(key_columns)
        .select(*_LOG_COLUMNS)
    )
    return (
        log_df.subtract(file_log.read())
        if validation_rows and file_log.exists()
        else log_df
    )
