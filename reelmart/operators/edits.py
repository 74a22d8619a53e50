"""Find strings at edit distance 1 without comparing all pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    least,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    when,
    xxhash64,
)

_WHOLE = 0


def find_one_edit_pairs(
    df: DataFrame, id_column: str, text_column: str, within: Sequence[str]
) -> DataFrame:
    """Return all row pairs in the same ``within`` group whose ``text_column`` values differ by one code point.

    Each pair is returned as structs ``a`` and ``b``, with the smaller ID first. IDs must be globally
    unique, and strings must be unique within each group.

    Each string is hashed unchanged and once per single-character deletion. Strings that differ by a
    substitution match after a deletion at the same position; for an insertion, one is a deletion variant
    of the other. Only such near matches are joined, regardless of group size.
    """
    position = col("position")
    variant = when(position == _WHOLE, col(text_column)).otherwise(
        overlay(text_column, lit(""), position, 1)
    )
    variants_df = df.withColumn(
        "position", explode(sequence(lit(_WHOLE), length(text_column)))
    ).select(
        col(id_column).alias("id"),
        "position",
        xxhash64(*within, variant).alias("signature"),
    )
    # Force a sort-merge join: Spark underestimates the row count after explode and might otherwise broadcast.
    matches_df = variants_df.alias("a").join(
        variants_df.alias("b").hint("merge"), "signature"
    )
    is_one_edit = (col("a.position") == col("b.position")) | (
        least("a.position", "b.position") == _WHOLE
    )
    pairs_df = (
        matches_df.where((col("a.id") < col("b.id")) & is_one_edit)
        .select(col("a.id").alias("id_a"), col("b.id").alias("id_b"))
        .distinct()
    )
    for side in ("a", "b"):
        pairs_df = pairs_df.join(
            df.select(col(id_column).alias(f"id_{side}"), struct("*").alias(side)),
            f"id_{side}",
        )
    a, b = col("a"), col("b")
    is_same_group = struct(*(a[column] for column in within)) == struct(
        *(b[column] for column in within)
    )
    return pairs_df.where(
        is_same_group & (levenshtein(a[text_column], b[text_column], 1) == 1)
    ).select("a", "b")
