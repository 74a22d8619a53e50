"""Column expressions for normalizing names and parsing comma-separated lists.

A *piece* is a list element trimmed of leading and trailing Unicode space separators. Tabs and line
breaks are not trimmed. A *value* is a non-empty piece.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_min,
    concat,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    transform,
    trim,
    when,
)

VALUE_PATTERN = r"[^,\p{Zs}](?:[^,]*[^,\p{Zs}])?"
EMPTY_PIECE_PATTERN = r"(?:^|,)\p{Zs}*+(?:,|\z)"


def fold_case(text: Column | str) -> Column:
    """Return a case-insensitive comparison key using length-preserving case folding.

    ``upper`` alone expands some characters into several, which would make "Straße" equal "Strasse".
    Those characters are mapped to lowercase instead. Only the rare strings that contain one
    are processed character by character.
    """

    def fold_character(character: Column) -> Column:
        upper = F.upper(character)
        return when(length(upper) == 1, upper).otherwise(lower(character))

    text = replace(text, lit("ß"), lit("ẞ"))
    upper = F.upper(text)
    folded_by_character = array_join(transform(split(text, ""), fold_character), "")
    return when(length(upper) == length(text), upper).otherwise(folded_by_character)


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    return trim(regexp_replace(text, r"[\s\p{Zs}]+", " "))


def list_pieces(packed: Column | str) -> Column:
    """Split a comma-separated list into trimmed elements, keeping empty strings and duplicates."""
    return regexp_extract_all(
        concat(lit(","), packed), lit(rf",\p{{Zs}}*+({VALUE_PATTERN})?"), 1
    )


def list_values(packed: Column | str) -> Column:
    """Return the distinct non-empty list elements in order of first appearance, or null for null input."""
    return array_distinct(regexp_extract_all(packed, lit(VALUE_PATTERN), 0))


def first_list_value(packed: Column | str) -> Column:
    """Return the first non-empty list element, or null if there is none."""
    return get(regexp_extract_all(packed, lit(VALUE_PATTERN), 0), 0)


def smallest_piece(packed: Column | str) -> Column:
    """Return the minimum list element by code point, which is the empty string if any element is empty."""
    return when(regexp_like(packed, lit(EMPTY_PIECE_PATTERN)), "").otherwise(
        array_min(list_values(packed))
    )


def join_sorted_values(values: Column | str) -> Column:
    """Sort an array and join it into a comma-separated string. Return null for an empty array."""
    return when(size(values) > 0, array_join(sort_array(values), ", "))


def words(text: Column | str) -> Column:
    """Tokenize text into distinct lowercase words."""
    return array_distinct(regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0))
