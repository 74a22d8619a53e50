"""The input contract: validation rules that a file and its records must pass before loading.

Identifiers and types are validated strictly, while columns that staging cleans are not checked.
String comparisons are exact, and a null violates only ``not_null``.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    array_union,
    coalesce,
    col,
    concat_ws,
    count_if,
    create_map,
    explode,
    greatest,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from reelmart.functions.parsing import parse_whole_number
from reelmart.operators.skew import skew_join
from reelmart.schema import CSV_COLUMNS, TITLE_TYPES

# Non-nullable columns, and the inclusive range of plausible release years.
REQUIRED_COLUMNS = ("show_id", "type", "title", "release_year", "listed_in")
RELEASE_YEARS = (1900, 2100)


class Rule(NamedTuple):
    """A contract rule, formatted as ``name:column``."""

    name: str
    column: str

    def __str__(self) -> str:
        return f"{self.name}:{self.column}"


UNIQUE_ID_RULE = Rule("unique", "show_id")

_ROW_RULES: dict[Rule, Callable[[Column], Column]] = {
    **{Rule("not_null", column): isnull for column in REQUIRED_COLUMNS},
    Rule("isin", "type"): lambda value: value.isNotNull() & ~value.isin(*TITLE_TYPES),
    Rule("in_range", "release_year"): lambda value: value.isNotNull()
    & ~value.between(*RELEASE_YEARS),
}


def coerce_types(records: DataFrame) -> DataFrame:
    """Parse ``release_year`` as an integer. Unparseable values become null and therefore fail validation."""
    return records.withColumn("release_year", parse_whole_number("release_year"))


def row_violation_conditions() -> dict[Rule, Column]:
    """Map each row-level rule to a non-null condition that is true when a typed record violates it."""
    return {
        rule: is_violated(col(rule.column)) for rule, is_violated in _ROW_RULES.items()
    }


def change_violation_conditions() -> dict[Rule, Column]:
    """Return the row-level violation conditions for change records. Deletes require only an id."""
    return {
        rule: condition if rule.column == "show_id" else condition & ~col("is_deleted")
        for rule, condition in row_violation_conditions().items()
    }


def has_any_violation(conditions: Mapping[Rule, Column]) -> Column:
    """Return a condition that is true when a row violates at least one rule."""
    return greatest(*conditions.values())


def reasons(conditions: Mapping[Rule, Column]) -> Column:
    """Return a row's violated rules as a sorted, comma-separated string, or null if there are none."""
    violated_rules = concat_ws(
        ",",
        *(when(conditions[rule], str(rule)) for rule in sorted(conditions, key=str)),
    )
    return when(has_any_violation(conditions), violated_rules)


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the change records that satisfy the contract. Supports batch and streaming DataFrames."""
    return changes.where(~has_any_violation(change_violation_conditions()))


def with_failure_reasons(typed_df: DataFrame) -> DataFrame:
    """Add a ``reasons`` column listing the rules each record violates, including uniqueness."""
    flagged_df, conditions = _with_violation_conditions(typed_df)
    return flagged_df.select(*typed_df.columns, reasons(conditions).alias("reasons"))


def with_failures(typed_df: DataFrame) -> DataFrame:
    """Add a ``failures`` array of structs with the ``rule``, ``column_name`` and invalid ``value`` as a string."""
    flagged_df, conditions = _with_violation_conditions(typed_df)
    failure_structs = (
        when(
            condition,
            _build_rule_struct(rule, col(rule.column).cast("string").alias("value")),
        )
        for rule, condition in conditions.items()
    )
    return flagged_df.select(
        *typed_df.columns, array_compact(array(*failure_structs)).alias("failures")
    )


def find_record_violations(typed_df: DataFrame, *id_columns: str) -> DataFrame:
    """Return one row per record and violated rule, with the invalid ``value`` as a string."""
    validated_df = with_failures(typed_df.select(*id_columns, *REQUIRED_COLUMNS))
    return validated_df.select("*", inline("failures")).select(
        *id_columns, "rule", "column_name", "show_id", "value"
    )


def report(typed_df: DataFrame, *group_by: str) -> DataFrame:
    """Return ``n_failures`` for every rule, including zero counts, either overall or per ``group_by`` group.

    All rules are evaluated in a single scan: counts are first aggregated per id, which also detects duplicate ids.
    """
    conditions = row_violation_conditions()
    id_counts = typed_df.groupBy(*group_by, "show_id").agg(
        F.count("show_id").alias("n_records"),
        *(
            count_if(condition).alias(str(rule))
            for rule, condition in conditions.items()
        ),
    )
    failure_counts = {rule: col(str(rule)) for rule in conditions}
    failure_counts[UNIQUE_ID_RULE] = when(col("n_records") > 1, col("n_records"))
    totals = (
        _build_rule_struct(rule, coalesce(F.sum(count), lit(0)).alias("n_failures"))
        for rule, count in failure_counts.items()
    )
    return (
        id_counts.groupBy(*group_by)
        .agg(array(*totals).alias("totals"))
        .select(*group_by, inline("totals"))
    )


def is_valid_header(header: Column | str) -> Column:
    """Check whether a header contains exactly the expected column names, in any order."""
    return sort_array(header) == lit(sorted(CSV_COLUMNS))


def find_header_violations(headers: DataFrame) -> DataFrame:
    """Return the missing and unexpected columns in each file's ``header``. Duplicate names count as unexpected."""
    header = col("header")
    expected = lit(list(CSV_COLUMNS))
    duplicate_names = F.filter(
        header, lambda name, index: array_position(header, name) <= index
    )
    columns_by_rule = create_map(
        lit("missing_column"),
        array_except(expected, header),
        lit("unexpected_column"),
        array_union(array_except(header, expected), duplicate_names),
    )
    violations = headers.select("*", explode(columns_by_rule).alias("rule", "names"))
    return violations.withColumn("column_name", explode("names")).drop(
        "header", "names"
    )


def _with_violation_conditions(
    typed_df: DataFrame,
) -> tuple[DataFrame, dict[Rule, Column]]:
    """Flag duplicate ids with a salted join. A window would send all rows sharing a placeholder id to one task."""
    id_counts = typed_df.groupBy("show_id").agg(F.count("show_id").alias("_n_copies"))
    flagged_df = skew_join(
        typed_df, id_counts.where(col("_n_copies") > 1), "show_id", "left"
    )
    return flagged_df, {
        **row_violation_conditions(),
        UNIQUE_ID_RULE: col("_n_copies").isNotNull(),
    }


def _build_rule_struct(rule: Rule, *fields: Column) -> Column:
    return struct(
        lit(rule.name).alias("rule"), lit(rule.column).alias("column_name"), *fields
    )
