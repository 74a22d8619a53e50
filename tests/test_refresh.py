"""Tests for builds with quality gates and for scheduled runs, including retries and restarts."""

from datetime import date

import pytest
from reelmart.operators import checks
from reelmart.plans import queries
from reelmart.plans.access import open_warehouse
from reelmart.sources import scratch
from reelmart.sources.table import Table
from tests.support import (
    connect_duckdb,
    create_input_df,
    read_records,
    rows,
    measure_rows_read,
    title,
)

TODAY = date(2025, 2, 1)


def load(warehouse, *records):
    warehouse.table("raw_titles").replace(
        create_input_df(warehouse.spark, "raw_titles", records)
    )


def get_stored_table_names(warehouse):
    return [table.name for table in warehouse.stored_tables()]


def test_country_view_scans_raw_table_once(spark, warehouse):
    load(
        warehouse,
        *(
            title(f"s{n}", director=f"D{n // 2}", country=None if n % 2 else "Peru")
            for n in range(100)
        ),
    )
    session = spark.newSession()
    open_warehouse(session, warehouse.root, in_catalog=False)

    assert measure_rows_read(spark, session.table("title_countries").collect) == 100


def test_country_view_handles_null_ids_duplicate_ids_and_empty_lists(spark, warehouse):
    # Synthetic data that includes input contract violations and stray commas.
    source_titles = [
        title("s1", director="Ann", country="Peru, Chad, Peru"),
        title("s2", director="Bo", country="Japan,"),
    ]
    backfillable_titles = [
        title(None, director="Ann, Bo, Ann"),
        title("s1", title="Echo", director="Ann"),
    ]
    unresolved_titles = [
        title("s3"),
        title("s4", director="Bo"),
        title("s5", director="Cy", country=""),
    ]
    load(
        warehouse,
        *(source_titles + backfillable_titles + unresolved_titles) * 2,
        title("s6", country="Ann"),
    )
    reopened_warehouse = open_warehouse(
        spark.newSession(), warehouse.root, in_catalog=False
    )

    expected = [
        ("s1", "Chad"),
        ("s1", "Peru"),
        ("s2", "Japan"),
        ("s6", "Ann"),
        (None, "Chad"),
    ]
    assert rows(reopened_warehouse.read("title_countries")) == expected
    load(reopened_warehouse)
    assert rows(reopened_warehouse.read("title_countries")) == []
