"""Tests for each data quality check's failure count, and that the single-job suite matches the violating rows."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import lit

from reelmart.models.lineage import create_model_reader
from reelmart.operators import checks
from reelmart.quality import queries
from reelmart.quality.suite import warehouse_checks
from reelmart.session import create_report_df
from tests.support import create_input_df, rows, title

TODAY = date(2020, 2, 1)

EXPECTED_FAILURE_COUNTS = [
    (checks.not_null("child", "key"), 2),
    (checks.not_null("parent", "key"), 1),
    (checks.unique("child", "key"), 2),
    (checks.accepted_values("child", "key", ["a"]), 2),
    (checks.accepted_range("child", "minutes", minimum=1), 3),
    (checks.not_in_future("child", "day", TODAY), 2),
    (checks.not_in_future("child", "day"), 1),
    (checks.relationship("child", "key", "parent"), 4),
    (checks.accepted_range("child", "minutes", minimum=-5), 0),
    (checks.accepted_range("child", "minutes", maximum=1), 1),
    (checks.accepted_range("child", "minutes", 0, 90), 1),
    (checks.accepted_range("child", "minutes", 0, 90, inclusive=False), 4),
    (checks.accepted_range("child", "minutes", minimum=1).where("key = 'b'"), 2),
    (checks.unique("child", "key").where("minutes < 1"), 1),
    (checks.unique("parent", "key"), 1),
    (checks.relationship("child", "minutes", "parent", "limit"), 2),
    (
        checks.no_rows(
            "child", "long", lambda read: read("child").join(read("parent"), "key")
        ),
        4,
    ),
]


@pytest.fixture(scope="module")
def read(spark):
    keys = ["a", "a", "b", "b", "b", "", None, None]
    minutes = [1, 0, 0, -5, 90, None, None, None]
    days = [TODAY, date(2020, 2, 2), date(2999, 1, 1), *[None] * 5]
    limits = [0.0, 90.0, 1.5, None]
    return {
        "child": create_report_df(
            spark, zip(keys, minutes, days), "key string, minutes int, day date"
        ),
        "parent": create_report_df(
            spark, zip(["a", "a", "unused", None], limits), "key string, limit double"
        ),
    }.get


def test_run_checks_returns_expected_failure_counts(read):
    results = checks.run_checks([check for check, _ in EXPECTED_FAILURE_COUNTS], read)
    assert [result.n_failures for result in results] == [
        n_failures for _, n_failures in EXPECTED_FAILURE_COUNTS
    ]


def test_find_violations_matches_failure_counts(read):
    assert [
        checks.find_violations(check, read).count()
        for check, _ in EXPECTED_FAILURE_COUNTS
    ] == [count for _, count in EXPECTED_FAILURE_COUNTS]


def test_require_checks_pass_raises_with_all_failures(read):
    with pytest.raises(
        checks.FailedChecksError,
        match="not_null on child.key: 2 .*unique on child.key: 2",
    ):
        checks.require_checks_pass(
            [check for check, _ in EXPECTED_FAILURE_COUNTS], read
        )


def test_reports_null_bridge_key_and_duplicate_dimension_member(spark):
    read_valid = create_model_reader(
        {
            "raw_titles": create_input_df(
                spark, "raw_titles", [title("s1", director="Ann", country="Peru")]
            )
        }
    )
    invalid_tables = {
        "bridge_title_country": read_valid("bridge_title_country").withColumn(
            "country_key", lit(None).cast("string")
        ),
        "dim_director": create_report_df(
            spark, [("1", "Ann"), ("2", "Ann")], "director_key string, director string"
        ),
    }

    def read(name):
        return invalid_tables[name] if name in invalid_tables else read_valid(name)

    assert rows(queries.check_not_null(spark, "", read)) == [
        ("bridge_title_country", "country_key", None)
    ]
    assert rows(queries.check_unique(spark, "", read)) == [
        ("dim_director", "director", "Ann", 2)
    ]


def test_warehouse_suite_has_expected_check_counts_by_rule():
    assert Counter(check.rule for check in warehouse_checks()) == {
        "not_null": 18,
        "unique": 9,
        "relationships": 6,
        "accepted_values": 2,
        "accepted_range": 1,
        "not_in_future": 1,
    }
