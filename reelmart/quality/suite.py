"""The 37 data quality checks that a built warehouse must pass, plus advisory checks for manual review."""

from datetime import date

from pyspark.sql import DataFrame

from reelmart.operators.checks import (
    Check,
    TableReader,
    accepted_range,
    accepted_values,
    no_rows,
    not_in_future,
    not_null,
    relationship,
    unique,
)
from reelmart.schema import MOVIE, STAR_DIMENSIONS, TITLE_TYPES

# Typical minimum and maximum runtime of a feature film, in minutes.
FEATURE_MINUTES = (60, 180)


def warehouse_checks(as_of_date: date | None = None) -> list[Check]:
    """Return all required checks, from the raw table to the bridges. ``as_of_date`` defaults to the current date."""
    key_columns = [
        ("stg_titles", "show_id"),
        ("dim_title", "title_key"),
        ("dim_title", "show_id"),
    ]
    key_columns += [
        (f"dim_{name}", column)
        for name in STAR_DIMENSIONS
        for column in (f"{name}_key", name)
    ]
    return [
        not_null("raw_titles", "show_id"),
        not_null("stg_titles", "type"),
        not_null("stg_titles", "title"),
        accepted_values("stg_titles", "type", TITLE_TYPES),
        not_in_future("stg_titles", "date_added", as_of_date),
        accepted_values("dim_title", "type", TITLE_TYPES),
        accepted_range("dim_title", "duration_minutes", minimum=1),
        *(
            rule(table, column)
            for table, column in key_columns
            for rule in (not_null, unique)
        ),
        *bridge_checks(),
    ]


def bridge_checks() -> list[Check]:
    """Return not-null and referential integrity checks for both foreign keys of each bridge table."""
    checks = []
    for dimension in STAR_DIMENSIONS:
        bridge = f"bridge_title_{dimension}"
        for parent in ("title", dimension):
            checks += [
                not_null(bridge, f"{parent}_key"),
                relationship(bridge, f"{parent}_key", f"dim_{parent}"),
            ]
    return checks


def review_checks() -> list[Check]:
    """Return checks that flag titles for manual review. They also demonstrate each way to declare a check."""

    def find_titles_added_before_release(read_table: TableReader) -> DataFrame:
        return read_table("stg_titles").where("year(date_added) < release_year")

    def find_titles_without_country(read_table: TableReader) -> DataFrame:
        return read_table("dim_title").join(
            read_table("bridge_title_country"), "title_key", "left_anti"
        )

    def build_runtime_check(inclusive: bool) -> Check:
        return accepted_range(
            "dim_title", "duration_minutes", *FEATURE_MINUTES, inclusive
        ).where(f"type = '{MOVIE}'")

    return [
        build_runtime_check(inclusive=True).named("runtime_inclusive"),
        build_runtime_check(inclusive=False).named("runtime_exclusive"),
        relationship(
            "dim_title", "release_year", "acquisition_lag", "release_decade"
        ).named("year_in_lag"),
        no_rows("stg_titles", "added_before_release", find_titles_added_before_release),
        no_rows("dim_title", "no_country", find_titles_without_country),
    ]
