"""Data contract reports, data quality checks and audits for the tables in a data directory.

The checks run on an *unvalidated* warehouse: models built from ``incoming_titles`` without enforcing
the input contract. They show which invalid records such a load would let through.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelmart.models import lists, staging, star
from reelmart.models.countries import BACKFILL_COLUMNS
from reelmart.models.lineage import create_model_reader
from reelmart.models.queries import materialize_staged_titles, read_staged_titles
from reelmart.operators import checks
from reelmart.operators.profile import profile_columns
from reelmart.operators.sets import union_all
from reelmart.quality import audits, contract, drift
from reelmart.quality.backfill_accuracy import score_backfill
from reelmart.quality.exports import diff_exports, count_export_failures, parse_export
from reelmart.quality.suite import review_checks, warehouse_checks
from reelmart.schema import STAR_DIMENSIONS, TITLE_COLUMNS
from reelmart.session import run_concurrently
from reelmart.sources.inputs import AS_OF_DATE, read_input
from reelmart.sources.scratch import materialize
from reelmart.sources.warehouse import Warehouse


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming record's release year as both raw text and an integer."""
    years = _read_delivery(spark, data_dir).withColumn(
        "release_year_text", col("release_year")
    )
    return contract.coerce_types(years).select(
        "record_id", "release_year_text", "release_year"
    )


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contract violations for each incoming record."""
    return contract.find_record_violations(
        _read_typed_delivery(spark, data_dir), "record_id"
    )


def contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming records that violate each contract rule."""
    return contract.report(_read_typed_delivery(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each incoming column: missing values, distinct values, lengths and most frequent value."""
    return profile_columns(_read_delivery(spark, data_dir), TITLE_COLUMNS)


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delivery's distribution drift from the stored catalogue in type, rating, genre, country and year."""
    return drift.delivery_drift(
        read_input(spark, data_dir, "raw_titles"), _read_typed_delivery(spark, data_dir)
    )


def check_not_null(
    spark: SparkSession, data_dir: str, read_table: checks.TableReader | None = None
) -> DataFrame:
    """Return the rows that fail any not-null check, with the source ``record_id`` if the table has one."""
    return _union_violations(
        _get_checks_for_rule("not_null"),
        read_table or _materialize_unvalidated_models(spark, data_dir),
        "record_id",
    )


def check_unique(
    spark: SparkSession, data_dir: str, read_table: checks.TableReader | None = None
) -> DataFrame:
    """Return the duplicate values that fail any uniqueness check."""
    return _union_violations(
        _get_checks_for_rule("unique"),
        read_table or _materialize_unvalidated_models(spark, data_dir),
        "value",
        "n_records",
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title types outside the accepted values, with their row counts."""
    read_table = _derive_unvalidated_models(spark, data_dir)
    return _union_violations(
        _get_checks_for_rule("accepted_values"), read_table, "value", "n_records"
    ).drop("column_name")


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles with a non-null runtime below one minute."""
    (check,) = _get_checks_for_rule("accepted_range")
    violations = checks.find_violations(
        check, _derive_unvalidated_models(spark, data_dir)
    )
    return violations.select("record_id", "show_id", "duration_minutes")


def check_not_in_future(
    spark: SparkSession, data_dir: str, as_of_date: date | None = AS_OF_DATE
) -> DataFrame:
    """Return the staged titles whose ``date_added`` is after ``as_of_date`` (the current date if None)."""
    (check,) = _get_checks_for_rule("not_in_future", as_of_date)
    return checks.find_violations(
        check, _derive_unvalidated_models(spark, data_dir)
    ).select("record_id", "show_id", "date_added")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming bridge rows whose genre, director or country is missing from the stored catalogue."""
    existing_titles = materialize_staged_titles(
        spark, data_dir, *BACKFILL_COLUMNS, "listed_in"
    )
    incoming_titles = materialize(
        staging.stage(_read_typed_delivery(spark, data_dir)).select(
            *BACKFILL_COLUMNS, "listed_in"
        )
    )
    read_incoming = create_model_reader(
        {"stg_titles": incoming_titles}, unique_ids=False
    )

    def find_orphan_rows(dimension: str) -> DataFrame:
        check = checks.relationship(
            f"bridge_title_{dimension}", f"{dimension}_key", f"dim_{dimension}"
        )
        tables = {
            check.table: materialize(read_incoming(check.table)),
            check.parent: star.member_dimension(
                lists.title_members(existing_titles, dimension), dimension
            ),
        }
        return checks.find_violations(check, tables.__getitem__).select(
            lit(check.table).alias("table_name"),
            "title_key",
            col(check.column).alias("missing_key"),
        )

    return union_all(run_concurrently(spark, find_orphan_rows, STAR_DIMENSIONS))


def dropped_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows dropped by deduplication in staging, classified as a copy, a conflict or a possible remake."""
    return audits.dropped_duplicates(read_input(spark, data_dir, "raw_titles"))


def parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and duration strings that staging converts to null, repairs or parses in the wrong unit."""
    return audits.parse_failures(read_input(spark, data_dir, "raw_titles"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile rows across layers, from the raw table to the star schema."""
    return audits.layer_reconciliation(read_input(spark, data_dir, "raw_titles"))


def backfill_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of the country backfill with a baseline that imputes the most frequent country."""
    return score_backfill(materialize_staged_titles(spark, data_dir, *BACKFILL_COLUMNS))


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find genres, directors and countries with multiple spellings, and suggest a canonical one for each."""
    return audits.name_variants(
        materialize_staged_titles(spark, data_dir, *BACKFILL_COLUMNS, "listed_in")
    )


def near_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of titles that differ by a single space, accent or typo."""
    return audits.near_duplicate_titles(read_staged_titles(spark, data_dir))


def _read_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "incoming_titles")


def _read_typed_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract.coerce_types(_read_delivery(spark, data_dir))


def _derive_unvalidated_models(
    spark: SparkSession, data_dir: str
) -> checks.TableReader:
    return create_model_reader(
        {"raw_titles": _read_typed_delivery(spark, data_dir)}, unique_ids=False
    )


def _materialize_unvalidated_models(
    spark: SparkSession, data_dir: str
) -> checks.TableReader:
    """Return a reader for checks that scan every model. Staging is materialized once, with long text columns nulled."""
    delivery = _read_typed_delivery(spark, data_dir)
    null_text_columns = dict.fromkeys(
        ("description", "cast_members"), lit(None).cast("string")
    )
    staged = materialize(staging.stage(delivery.withColumns(null_text_columns)))
    return create_model_reader(
        {"raw_titles": delivery, "stg_titles": staged}, unique_ids=False
    )


def _get_checks_for_rule(
    rule: str, as_of_date: date | None = None
) -> list[checks.Check]:
    return [check for check in warehouse_checks(as_of_date) if check.rule == rule]


def _union_violations(
    selected_checks: Sequence[checks.Check],
    read_table: checks.TableReader,
    *columns: str,
) -> DataFrame:
    def get_labelled_violations(check: checks.Check) -> DataFrame:
        violations = checks.find_violations(check, read_table)
        output_columns = (
            column if column in violations.columns else lit(None).alias(column)
            for column in columns
        )
        return violations.select(
            lit(check.table).alias("table_name"),
            lit(check.column).alias("column_name"),
            *output_columns,
        )

    return union_all(map(get_labelled_violations, selected_checks))
