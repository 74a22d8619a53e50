"""Parsers for dates, durations and numbers. Unparseable input returns null and never raises an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    find_in_set,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    substring_index,
    when,
)

MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

LONG_DATE_PATTERN = (
    r"^[\s\p{Zs}]*+([A-Za-z]++)\s++(\d{1,2}),\s++(?!0000)(\d{4})[\s\p{Zs}]*+\z"
)
INTEGER_PATTERN = r"^\s*+([+-]?\d++)\s*+\z"
_NUMBER_PATTERN = r"^\s*+([+-]?)(?=\.?\d)(\d*+)\.?+(\d*+)(?:[eE]([+-]?\d++))?\s*+\z"
_BIGINT_DIGITS = 19


def parse_long_date(text: Column | str) -> Column:
    """Parse a date like "March 7, 2019", ignoring case and extra whitespace.

    The result is independent of the session's time zone and time parser policy.
    """
    month_name, day, year = (
        regexp_extract(text, LONG_DATE_PATTERN, group) for group in (1, 2, 3)
    )
    month = find_in_set(lower(month_name), lit(",".join(MONTHS)))
    return concat_ws("-", year, month, day).try_cast("date")


def parse_integer(text: Column | str, data_type: str = "int") -> Column:
    """Parse an optionally signed integer, ignoring leading and trailing ASCII whitespace."""
    digits = regexp_extract(text, INTEGER_PATTERN, 1)
    return when(digits != "", digits.try_cast(data_type))


def parse_minutes(duration: Column) -> Column:
    """Parse the number of minutes from a duration like "94 min"."""
    return when(
        duration.contains("min"), parse_integer(replace(duration, lit(" min"), lit("")))
    )


def parse_seasons(duration: Column) -> Column:
    """Parse the number of seasons from a duration like "1 Season" or "3 Seasons"."""
    return when(
        duration.contains("Season"), parse_integer(substring_index(duration, " ", 1))
    )


def parse_whole_number(text: Column | str) -> Column:
    """Parse a 64-bit integer from integer, decimal or scientific notation: "2019", "2019.0" or "2.019e3".

    The decimal point is shifted with string operations. Casting to double would lose precision on
    large numbers and accept "2019.0000000000000001" as an integer.
    """
    sign, integer_part, fraction, exponent = (
        regexp_extract(text, _NUMBER_PATTERN, group) for group in (1, 2, 3, 4)
    )
    digits = concat(integer_part, fraction)
    significant_digits = regexp_replace(digits, r"(?<!0)0++\z", "")
    shift = when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
    n_zeros = shift + length(integer_part) - length(significant_digits)
    expanded = concat(
        sign, significant_digits, repeat(lit("0"), n_zeros.try_cast("int"))
    )
    return coalesce(
        parse_integer(text, "bigint"),
        when(digits.rlike("^0+$"), 0).when(
            n_zeros.between(0, _BIGINT_DIGITS), expanded.try_cast("bigint")
        ),
    )
