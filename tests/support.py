"""Helpers for building test inputs and comparing results. All titles and people in the tests are fictional."""

import csv
import math
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from reelmart.expected import build_expected_sql
from reelmart.schema import CSV_COLUMNS, TITLE_COLUMNS
from reelmart.sources.inputs import INPUT_SCHEMAS, input_path
from reelmart.sources.table import Table

START_TIME = datetime(2025, 1, 1)


def title(show_id, **overrides):
    """Build a raw title record from defaults that satisfy the input contract, then apply ``overrides``."""
    defaults = {
        "type": "Movie",
        "title": f"Title {show_id}",
        "release_year": 2000,
        "listed_in": "Dramas",
    }
    return dict.fromkeys(TITLE_COLUMNS) | defaults | {"show_id": show_id} | overrides


def make_change(change_id, show_id, minute, delay_minutes=0, **overrides):
    """Build a change event that occurs ``minute`` minutes after ``START_TIME`` and is extracted ``delay_minutes`` later."""
    changed_at = START_TIME + timedelta(minutes=minute)
    timestamps = {
        "changed_at": changed_at,
        "extracted_at": changed_at + timedelta(minutes=delay_minutes),
    }
    return (
        {"change_id": change_id, "is_deleted": False}
        | timestamps
        | title(show_id, **overrides)
    )


def make_delete_change(change_id, show_id, minute, delay_minutes=0):
    tombstone = dict.fromkeys(TITLE_COLUMNS) | {"show_id": show_id, "is_deleted": True}
    return make_change(change_id, show_id, minute, delay_minutes) | tombstone


def to_arrow_table(table_name, records):
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(INPUT_SCHEMAS[table_name])
    )


def create_input_df(spark, table_name, records):
    """Create a DataFrame from ``records`` using the named input table's schema."""
    return spark.createDataFrame(
        to_arrow_table(table_name, records), INPUT_SCHEMAS[table_name]
    )


def write_data_folder(folder, **tables):
    """Write each input table to ``folder`` as Parquet and return the path. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), input_path(str(folder), name)
        )
    return str(folder)


def read_records(data_dir, table_name):
    return pq.read_table(input_path(data_dir, table_name)).to_pylist()


def write_export(folder, records, filename="titles.csv", header=tuple(CSV_COLUMNS)):
    """Write ``records`` to a CSV file in the export folder and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    with open(folder / filename, "w", newline="", encoding="utf-8") as file:
        csv_rows = (
            [record.get(CSV_COLUMNS.get(column)) for column in header]
            for record in records
        )
        csv.writer(file).writerows([header, *csv_rows])
    return str(folder)


@contextmanager
def crash_before_writing(table_name):
    """Inject a failure just before a write to ``table_name`` and assert that the job raises it."""
    original_write = Table._write

    def write_or_crash(table, *args):
        if table.name == table_name:
            raise OSError("simulated crash")
        original_write(table, *args)

    with mock.patch.object(Table, "_write", write_or_crash), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield


def connect_duckdb(data_dir):
    """Open a DuckDB connection with the input tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(input_path(data_dir, name))
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def expected_rows(data_dir, query_name):
    """Run the named reference SQL query against ``data_dir`` and return its rows."""
    return connect_duckdb(data_dir).execute(build_expected_sql(query_name)).fetchall()


def rows(result):
    """Return the rows of a DataFrame or list as sorted tuples, with nulls last."""
    records = result if isinstance(result, list) else result.collect()
    return sorted(
        map(tuple, records), key=lambda row: [(value is None, value) for value in row]
    )


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order. Floats use a tolerance because summation order can vary."""
    actual, expected = rows(actual), rows(expected)
    actual_counts = Counter(map(_mask_floats, actual))
    expected_counts = Counter(map(_mask_floats, expected))
    assert (
        list(actual_counts - expected_counts)[:5],
        list(expected_counts - actual_counts)[:5],
    ) == ([], []), "(unexpected, missing)"
    for actual_row, expected_row in zip(actual, expected):
        float_pairs = [
            (a, b) for a, b in zip(actual_row, expected_row) if isinstance(a, float)
        ]
        assert all(
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in float_pairs
        ), (actual_row, expected_row)


def assert_matches_sql(df, data_dir, query_name, **sql_options):
    """Assert that ``df`` has the same columns and rows as the named reference SQL query run against ``data_dir``."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(build_expected_sql(query_name, **sql_options))
    assert df.columns == expected.columns
    assert_same_rows(df, expected.fetchall())


def _mask_floats(row):
    return tuple(float if isinstance(value, float) else value for value in row)


def measure_shuffle_bytes(spark, job):
    """Run ``job`` and return the number of shuffle bytes its tasks wrote."""
    return _measure_metric_delta(spark, "shuffleBytesWritten", job)


def measure_rows_read(spark, job):
    """Run ``job`` and return the number of rows its tasks read from storage."""
    return _measure_metric_delta(spark, "recordsRead", job)


def _measure_metric_delta(spark, metric, job):
    executor_source = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    counter = executor_source.metricRegistry().counter(metric)
    initial_count = counter.getCount()
    job()
    return counter.getCount() - initial_count
