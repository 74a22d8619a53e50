"""Star schema: a title dimension that holds the measures, bridged to one dimension per multi-valued column.

Surrogate keys are hashes of the values, so bridge tables are built without joins and independently of their dimensions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelmart.functions.keys import surrogate_key
from reelmart.functions.text import join_sorted_values
from reelmart.models.countries import get_director_countries, with_countries
from reelmart.models.lists import dimension_values
from reelmart.models.staging import get_lineage_columns

TITLE_ATTRIBUTES = (
    "show_id",
    "type",
    "title",
    "date_added",
    "release_year",
    "rating",
    "duration_minutes",
    "num_seasons",
    "description",
)


def title_dimension(staged_df: DataFrame) -> DataFrame:
    """Return one row per staged title with a surrogate key, omitting the multi-valued columns."""
    return staged_df.select(
        surrogate_key("show_id").alias("title_key"),
        *TITLE_ATTRIBUTES,
        *get_lineage_columns(staged_df),
    )


def member_dimension(pairs_df: DataFrame, dimension: str) -> DataFrame:
    """Return one row per distinct dimension value with a surrogate key. The exact string is the natural key."""
    return (
        pairs_df.select(dimension)
        .distinct()
        .select(surrogate_key(dimension).alias(f"{dimension}_key"), dimension)
    )


def bridge(pairs_df: DataFrame, dimension: str, *attributes: str) -> DataFrame:
    """Build a bridge table by mapping (``show_id``, dimension value) pairs to surrogate keys."""
    return pairs_df.select(
        surrogate_key("show_id").alias("title_key"),
        surrogate_key(dimension).alias(f"{dimension}_key"),
        *attributes,
    )


def build_wide_titles(staged_df: DataFrame) -> DataFrame:
    """Return one row per title with its cleaned lists as delimited strings, for tools that need a flat table."""
    countries = join_sorted_values("countries")
    return with_countries(staged_df, get_director_countries(staged_df)).select(
        "show_id",
        "type",
        "title",
        "date_added",
        "release_year",
        join_sorted_values(dimension_values("genre")).alias("genres"),
        join_sorted_values(dimension_values("director")).alias("directors"),
        countries.alias("countries"),
        (col("country").isNull() & countries.isNotNull()).alias("country_borrowed"),
    )
