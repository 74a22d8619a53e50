"""Title countries, with missing values backfilled from other titles by the same directors.

Each director maps to one country: the lexicographically smallest token in the country lists of
their titles. Only titles with a null list are backfilled, and backfilled countries do not propagate
further. An empty token sorts before any name, so one stray comma excludes a director from the backfill.

These functions read the staged titles more than once. Pass a materialized DataFrame to avoid
recomputing the staging step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, bool_or, col, collect_set, lit

from reelmart.functions.text import smallest_piece
from reelmart.models.lists import explode_dimension, dimension_values, title_members
from reelmart.operators.skew import HotKeys, skew_join
from reelmart.sources.scratch import materialize

# The only title columns the backfill reads.
BACKFILL_COLUMNS = ("show_id", "director", "country")


def get_director_countries(
    staged_df: DataFrame, ignore_empty_pieces: bool = False
) -> DataFrame:
    """Return the backfill ``country`` for each ``director``. Both come from the same row, so no join is needed."""
    min_country = (
        array_min(dimension_values("country"))
        if ignore_empty_pieces
        else smallest_piece("country")
    )
    candidates_df = staged_df.where(col("country").isNotNull()).select(
        "director", min_country.alias("country")
    )
    director_countries_df = (
        candidates_df.select(explode_dimension("director"), "country")
        .groupBy("director")
        .agg(F.min("country").alias("country"))
    )
    return director_countries_df.where(col("country").isNotNull())


def get_backfill_candidates(
    titles_df: DataFrame, director_countries_df: DataFrame, *id_columns: str
) -> DataFrame:
    """Join titles with a null country to their directors' backfill countries, including empty strings."""
    credits_df = titles_df.where(col("country").isNull()).select(
        *id_columns, explode_dimension("director")
    )
    return skew_join(credits_df, director_countries_df, "director").select(
        *id_columns, "director", "country"
    )


def fill_countries(
    titles_df: DataFrame, director_countries_df: DataFrame, *id_columns: str
) -> DataFrame:
    """Return one row per title (keyed by ``id_columns``) and ``country``. ``borrowed`` flags backfilled rows."""
    listed_df = titles_df.select(*id_columns, explode_dimension("country"))
    backfilled_df = (
        get_backfill_candidates(titles_df, director_countries_df, *id_columns)
        .where(col("country") != "")
        .drop("director")
        .distinct()
    )
    return listed_df.withColumn("borrowed", lit(False)).unionByName(
        backfilled_df.withColumn("borrowed", lit(True))
    )


def title_countries(staged_df: DataFrame, unique_ids: bool = True) -> DataFrame:
    """Return distinct (``show_id``, ``country``) pairs, including backfilled countries."""
    if unique_ids:
        return fill_countries(
            staged_df, get_director_countries(staged_df), "show_id"
        ).drop("borrowed")
    credits_df = materialize(_merge_credits_by_show_id(staged_df))
    missing_country_df = credits_df.where("borrows").withColumn(
        "country", lit(None).cast("string")
    )
    backfilled_df = get_backfill_candidates(
        missing_country_df, get_director_countries(credits_df), "show_id"
    ).where(col("country") != "")
    return (
        title_members(staged_df, "country")
        .unionByName(backfilled_df.drop("director"))
        .distinct()
    )


def with_countries(titles_df: DataFrame, director_countries_df: DataFrame) -> DataFrame:
    """Add a ``countries`` array, which may be empty or null. Only titles that need a backfill are shuffled."""
    candidates_df = get_backfill_candidates(
        titles_df, director_countries_df, "show_id"
    ).where(col("country") != "")
    backfilled_df = candidates_df.groupBy("show_id").agg(
        collect_set("country").alias("countries")
    )
    listed_df = titles_df.where(col("country").isNotNull()).withColumn(
        "countries", dimension_values("country")
    )
    return listed_df.unionByName(
        titles_df.where(col("country").isNull()).join(backfilled_df, "show_id", "left")
    )


def _merge_credits_by_show_id(staged_df: DataFrame) -> DataFrame:
    """Return one row per ID and director, merging titles that share an ID and dropping null IDs."""
    non_null_id_df = staged_df.where(col("show_id").isNotNull())
    merged_df = non_null_id_df.groupBy("show_id").agg(
        F.min(smallest_piece("country")).alias("country"),
        bool_or(col("country").isNull()).alias("borrows"),
    )
    credits_df = title_members(non_null_id_df, "director", unique_ids=False)
    return HotKeys.of(non_null_id_df, "show_id").join(credits_df, merged_df, "show_id")
