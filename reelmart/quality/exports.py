"""Validate CSV exports against the input contract and diff consecutive exports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_position,
    bool_and,
    col,
    count,
    count_if,
    get,
    lit,
    size,
    struct,
    when,
)

from reelmart.operators.sets import DELETE, INSERT, diff, union_all
from reelmart.quality import contract
from reelmart.schema import CSV_COLUMNS, TITLE_COLUMNS
from reelmart.sources import csv


def parse_export(segments: DataFrame) -> DataFrame:
    """Parse catalogue files into the headers and typed records expected by the other functions in this module."""
    return contract.coerce_types(
        csv.parse(segments, CSV_COLUMNS).withColumn("year_text", col("release_year"))
    )


def count_export_failures(parsed_df: DataFrame, *group_by: str) -> DataFrame:
    """Return ``n_failures`` for each violated rule, treating the files as one export or one per ``group_by`` group."""
    records = csv.records(parsed_df)
    header_violations = contract.find_header_violations(
        csv.headers(parsed_df, *group_by)
    )
    parse_error_flags = records.unpivot(
        list(group_by), ["too_long", "damaged"], "rule", "found"
    )
    failure_counts = [
        header_violations.groupBy(*group_by, "rule", "column_name").agg(
            count("*").alias("n_failures")
        ),
        parse_error_flags.where("found")
        .groupBy(*group_by, "rule")
        .agg(_null_column_name(), count("*").alias("n_failures")),
        contract.report(records, *group_by),
    ]
    return union_all(failure_counts).where(col("n_failures") > 0)


def find_invalid_records(parsed_df: DataFrame) -> DataFrame:
    """Return one export's invalid records, with ``file``, ``record_no``, the raw field values and ``failures``.

    A column missing from a file's header is a header violation, so it is not reported for each record.
    """
    fields = {"rule": "too_long", "column_name": None, "value": None}
    too_long_failure = struct(
        *(lit(value).cast("string").alias(name) for name, value in fields.items())
    )
    column_failures = F.filter(
        "failures", lambda failure: ~array_contains("lacking", failure["column_name"])
    )
    failures = when(
        col("too_long"), array_append(column_failures, too_long_failure)
    ).otherwise(column_failures)
    validated_df = contract.with_failures(csv.records(parsed_df)).withColumn(
        "failures", failures
    )
    invalid_df = csv.with_record_numbers(
        validated_df.where((size("failures") > 0) | col("damaged")), parsed_df
    )
    raw_values_df = invalid_df.withColumn("release_year", col("year_text"))
    return raw_values_df.select(
        "file", "record_no", *TITLE_COLUMNS, "damaged", "failures"
    )


def validate_files(parsed_df: DataFrame) -> DataFrame:
    """Return a validation summary per file: ``header_ok``, ``n_records``, ``n_bad`` and a ``loaded`` flag."""
    is_record = col("header").isNull()
    is_invalid = (
        col("too_long")
        | col("damaged")
        | contract.has_any_violation(contract.row_violation_conditions())
    )
    file_results = parsed_df.groupBy("file").agg(
        bool_and(contract.is_valid_header("header")).alias("header_ok"),
        count_if(is_record).alias("n_records"),
        count_if(is_record & is_invalid).alias("n_bad"),
    )
    return file_results.withColumn("loaded", col("header_ok") & (col("n_bad") == 0))


def diff_exports(records: DataFrame, export_dates: Sequence[date]) -> DataFrame:
    """Diff each export against the previous one in ``export_dates``, matching records on ``show_id``.

    ``records`` contains ``export_date`` and the raw columns. Shifting each export to the next export's
    date allows all consecutive pairs to be compared in a single join.
    """
    export_date = col("export_date")
    date_array = lit(list(export_dates)).cast("array<date>")
    next_export_date = get(
        date_array, array_position(date_array, export_date).cast("int")
    )
    old_df = records.where(export_date.isin(*export_dates[:-1])).withColumn(
        "export_date", next_export_date
    )
    new_df = records.where(export_date.isin(*export_dates[1:]))
    action = (
        when(col("action") == INSERT, "added")
        .when(col("action") == DELETE, "removed")
        .otherwise("changed")
    )
    changes = diff(old_df, new_df, ["export_date", "show_id"])
    return changes.select(
        "export_date", "show_id", action.alias("action"), "changed_columns"
    )


def _null_column_name() -> Column:
    return lit(None).cast("string").alias("column_name")
