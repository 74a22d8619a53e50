"""Explode comma-separated lists into one row per title and genre, director or actor."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, posexplode

from reelmart.functions.text import list_values
from reelmart.schema import PACKED_LISTS


def dimension_values(dimension: str) -> Column:
    """Return an array of the distinct genres, directors, countries or actors listed in a title's row."""
    return list_values(PACKED_LISTS[dimension])


def explode_dimension(dimension: str) -> Column:
    """Explode a title's dimension values into one row each, in a column named after the dimension."""
    return explode(dimension_values(dimension)).alias(dimension)


def title_members(
    staged_df: DataFrame, dimension: str, unique_ids: bool = True
) -> DataFrame:
    """Return distinct (``show_id``, dimension value) pairs.

    Values are deduplicated within each list, so a shuffle is only needed when IDs may not be unique.
    """
    pairs_df = staged_df.select("show_id", explode_dimension(dimension))
    return pairs_df if unique_ids else pairs_df.distinct()


def explode_title_cast(staged_df: DataFrame) -> DataFrame:
    """Return one row per title and actor, with a 1-based ``billing_order``."""
    cast_df = staged_df.select(
        "show_id", posexplode(dimension_values("actor")).alias("position", "actor")
    )
    return cast_df.select(
        "show_id", "actor", (col("position") + 1).alias("billing_order")
    )


def build_director_actor_pairs(staged_df: DataFrame) -> DataFrame:
    """Return one row per title, ``director`` and ``actor``, excluding self-pairs."""
    pairs_df = staged_df.select("cast_members", explode_dimension("director")).select(
        "director", explode_dimension("actor")
    )
    return pairs_df.where(col("director") != col("actor"))
