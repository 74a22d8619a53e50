"""Deterministic, hash-based surrogate keys that jobs can compute without a lookup."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    md5,
    sha2,
    struct,
    to_json,
    unhex,
)

# Placeholder for nulls in a key. Changing it would invalidate keys that are already stored.
NULL_MARKER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: Column | str) -> Column:
    """Return the hex MD5 of the values cast to strings and joined with dashes. The result is never null."""
    values = (col(column) if isinstance(column, str) else column for column in columns)
    return md5(
        concat_ws(
            "-", *(coalesce(value.cast("string"), lit(NULL_MARKER)) for value in values)
        )
    )


def fingerprint(*columns: Column | str) -> Column:
    """Return a SHA-256 digest for comparing wide rows.

    Unlike ``surrogate_key``, it distinguishes ("a-b", "c") from ("a", "b-c").
    """
    return unhex(sha2(to_json(struct(*columns)), 256))
