"""Declarative data quality checks: find a check's violations, or count failures for a whole suite in one job.

Null values violate only ``not_null``.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    current_date,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
)

from reelmart.operators.sets import union_all
from reelmart.operators.skew import skew_join

TableReader = Callable[[str], DataFrame]
Bound = float | date | None


@dataclass(frozen=True)
class Check:
    """A data quality rule on one column, or on the rows returned by a ``query``.

    A value is a violation if it matches the ``suspect`` predicate, occurs in at least ``min_rows`` rows, and is
    missing from ``parent_column`` of the ``parent`` table, if any. Only rows matching the SQL condition ``scope``
    are checked. Failures are counted per row, or per distinct value if ``per_value`` is set.
    """

    table: str
    column: str | None
    rule: str
    suspect: Callable[[Column], Column] = isnotnull
    min_rows: int = 1
    parent: str | None = None
    parent_column: str | None = None
    per_value: bool = False
    scope: str | None = None
    query: Callable[[TableReader], DataFrame] | None = None

    def where(self, condition: str) -> "Check":
        """Return a copy of this check restricted to rows matching a SQL condition."""
        return replace(self, scope=condition)

    def named(self, name: str) -> "Check":
        """Return a copy of this check reported under a custom rule name."""
        return replace(self, rule=name)


class CheckResult(NamedTuple):
    """The failure count for one check."""

    table_name: str
    column_name: str | None
    rule: str
    n_failures: int

    @property
    def passed(self) -> bool:
        return self.n_failures == 0

    def __str__(self) -> str:
        qualified_name = ".".join(filter(None, (self.table_name, self.column_name)))
        return f"{self.rule} on {qualified_name}: {self.n_failures} failures"


class FailedChecksError(RuntimeError):
    """Raised when required data quality checks fail."""


def not_null(table: str, column: str) -> Check:
    """Check that the column has no nulls. Empty strings pass."""
    return Check(table, column, "not_null", isnull)


def unique(table: str, column: str) -> Check:
    """Check that the column has no duplicate values."""
    return Check(table, column, "unique", min_rows=2, per_value=True)


def accepted_values(table: str, column: str, values: Sequence[str]) -> Check:
    """Check that every value exactly matches one of ``values``."""
    return Check(
        table,
        column,
        "accepted_values",
        lambda value: ~value.isin(*values),
        per_value=True,
    )


def accepted_range(
    table: str,
    column: str,
    minimum: Bound = None,
    maximum: Bound = None,
    inclusive: bool = True,
) -> Check:
    """Check that every value is within the given bounds. Values equal to a bound pass if ``inclusive`` is set."""
    if minimum is None and maximum is None:
        raise ValueError("A range needs a minimum, a maximum or both")

    def is_out_of_range(value: Column) -> Column:
        low, high = lit(minimum), lit(maximum)
        return (
            (value < low) | (value > high)
            if inclusive
            else (value <= low) | (value >= high)
        )

    return Check(table, column, "accepted_range", is_out_of_range)


def not_in_future(table: str, column: str, today: date | None = None) -> Check:
    """Check that no date is after ``today``, which defaults to the current date."""
    return Check(
        table, column, "not_in_future", lambda value: value > (today or current_date())
    )


def relationship(
    table: str, column: str, parent: str, parent_column: str | None = None
) -> Check:
    """Check referential integrity against the ``parent`` table's ``parent_column``, which defaults to ``column``."""
    return Check(
        table,
        column,
        "relationships",
        parent=parent,
        parent_column=parent_column or column,
    )


def no_rows(table: str, name: str, query: Callable[[TableReader], DataFrame]) -> Check:
    """Check that a query returns no rows. It can read any table by name; violations are reported against ``table``."""
    return Check(table, None, name, query=query)


def find_violations(check: Check, read_table: TableReader) -> DataFrame:
    """Return the violating rows or, for per-value checks, each violating ``value`` with its ``n_records``."""
    if check.query:
        return check.query(read_table).where(check.scope or "true")
    candidates_df = read_table(check.table).where(_is_candidate_violation(check))
    if check.parent:
        common_type = _get_comparison_type(check, read_table)
        parent_keys_df = (
            read_table(check.parent)
            .select(col(check.parent_column).cast(common_type).alias("_value"))
            .distinct()
        )
        keyed_df = candidates_df.withColumn(
            "_value", col(check.column).cast(common_type)
        )
        candidates_df = skew_join(keyed_df, parent_keys_df, "_value", "left_anti").drop(
            "_value"
        )
    if not check.per_value:
        return candidates_df
    value_counts_df = candidates_df.groupBy(col(check.column).alias("value")).agg(
        count("*").alias("n_records")
    )
    return value_counts_df.where(col("n_records") >= check.min_rows)


def run_checks(checks: Sequence[Check], read_table: TableReader) -> list[CheckResult]:
    """Run all checks without stopping on failures.

    Each table is scanned once for all of its column checks. Candidate violations and parent keys are counted
    in one aggregation, and a key column is counted once for all checks that depend on it. This avoids joins
    that hot keys could skew, and only one count per check is collected to the driver.
    """
    if not checks:
        return []
    failure_dfs = [
        find_violations(check, read_table).select(
            lit(check_id).alias("check"), lit(1).alias("n_failures")
        )
        for check_id, check in enumerate(checks)
        if check.query
    ]
    if column_checks := {
        check_id: check for check_id, check in enumerate(checks) if not check.query
    }:
        failure_dfs.append(_count_column_failures(column_checks, read_table))
    failure_counts = dict(
        union_all(failure_dfs).groupBy("check").sum("n_failures").collect()
    )
    return [
        CheckResult(
            check.table, check.column, check.rule, failure_counts.get(check_id, 0)
        )
        for check_id, check in enumerate(checks)
    ]


def require_checks_pass(checks: Sequence[Check], read_table: TableReader) -> None:
    """Raise ``FailedChecksError`` unless all checks pass."""
    if failed := [
        result for result in run_checks(checks, read_table) if not result.passed
    ]:
        raise FailedChecksError("; ".join(map(str, failed)))


class _ValueDomain(NamedTuple):
    """A column whose values are counted together with those of the foreign keys that reference it."""

    table: str
    column: str
    data_type: str


def _is_candidate_violation(check: Check) -> Column:
    is_candidate = check.suspect(col(check.column))
    return is_candidate & expr(check.scope) if check.scope else is_candidate


def _get_comparison_type(check: Check, read_table: TableReader) -> str:
    """Return the checked column's data type, or its common type with the parent column if there is one."""
    values_df = read_table(check.table).select(check.column)
    if check.parent:
        values_df = values_df.union(
            read_table(check.parent).select(check.parent_column)
        )
    return values_df.dtypes[0][1]


def _count_column_failures(
    checks: dict[int, Check], read_table: TableReader
) -> DataFrame:
    """Return partial failure counts as (``check``, ``n_failures``) rows for the caller to sum.

    Each value in a domain has several counters. Counter 0 covers the domain's own column, for checks that need it unfiltered.
    """
    check_ids_by_domain: dict[_ValueDomain, list[int]] = defaultdict(list)
    for check_id, check in checks.items():
        domain_column = (
            (check.parent, check.parent_column)
            if check.parent
            else (check.table, check.column)
        )
        check_ids_by_domain[
            _ValueDomain(*domain_column, _get_comparison_type(check, read_table))
        ].append(check_id)

    entries_by_table: dict[str, dict[tuple[int, int], Column]] = defaultdict(dict)
    failure_exprs = []
    for domain_id, (domain, check_ids) in enumerate(check_ids_by_domain.items()):
        for counter_id, check_id in enumerate(check_ids, start=1):
            check = checks[check_id]
            is_whole_column = (
                check.suspect is isnotnull and not check.scope and not check.parent
            )
            if is_whole_column or check.parent:
                entries_by_table[domain.table][domain_id, 0] = _build_counter_entry(
                    isnotnull(domain.column), domain.column, domain, domain_id, 0
                )
            if not is_whole_column:
                entries_by_table[check.table][domain_id, counter_id] = (
                    _build_counter_entry(
                        _is_candidate_violation(check),
                        check.column,
                        domain,
                        domain_id,
                        counter_id,
                    )
                )
            count_column = f"n_{0 if is_whole_column else counter_id}"
            violation_condition = (
                f"domain = {domain_id} AND {count_column} >= {check.min_rows}"
                + " AND n_0 = 0" * bool(check.parent)
            )
            weight = "1L" if check.per_value else count_column
            failure_exprs.append(
                f"if({violation_condition}, struct({check_id} AS check, {weight} AS n_failures), NULL)"
            )

    values_df = union_all(
        read_table(table).select(inline(array(*entries.values())))
        for table, entries in entries_by_table.items()
    )
    counter_ids = range(max(map(len, check_ids_by_domain.values())) + 1)
    grouped_values = values_df.where(isnotnull("domain")).groupBy("domain", "value")
    value_counts_df = grouped_values.agg(
        *(
            count_if(col("counter") == counter_id).alias(f"n_{counter_id}")
            for counter_id in counter_ids
        )
    )
    return value_counts_df.selectExpr(
        f"inline(array({', '.join(failure_exprs)}))"
    ).where(isnotnull("check"))


def _build_counter_entry(
    condition: Column,
    column: str,
    domain: _ValueDomain,
    domain_id: int,
    counter_id: int,
) -> Column:
    value_expr = f"string(CAST(`{column}` AS {domain.data_type}))"
    return when(
        condition,
        expr(
            f"struct({domain_id} AS domain, {value_expr} AS value, {counter_id} AS counter)"
        ),
    )
