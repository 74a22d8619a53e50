"""Report queries over the ``raw_titles`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.models.countries import BACKFILL_COLUMNS
from reelmart.models.queries import materialize_staged_titles, read_staged_titles
from reelmart.reports import breakdowns, directors, estimates, growth


def catalogue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return title counts and runtime by type, genre and country, with subtotals that count each title once."""
    return breakdowns.catalogue_cube(_staged_for_breakdowns(spark, data_dir))


def top_genres_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three genres per country, separately for movies and TV shows."""
    return breakdowns.top_genres_by_country(_staged_for_breakdowns(spark, data_dir))


def genre_pair_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the directors and movies that appear in both genres of each genre pair."""
    return breakdowns.genre_pair_directors(read_staged_titles(spark, data_dir))


def coproduction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of co-produced titles and the Jaccard similarity for each country pair."""
    return breakdowns.coproduction_pairs(read_staged_titles(spark, data_dir))


def monthly_catalogue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly additions, cumulative catalogue size and trailing TV share."""
    return growth.monthly_catalogue_growth(read_staged_titles(spark, data_dir))


def forecast_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each genre's monthly additions for the next year from its linear trend."""
    return growth.forecast_additions(read_staged_titles(spark, data_dir))


def director_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each director's title count, active years, longest gap between releases and main genre."""
    return directors.director_careers(
        materialize_staged_titles(
            spark, data_dir, "director", "release_year", "listed_in"
        )
    )


def director_regular_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three actors that each director works with most often."""
    return directors.director_regular_cast(read_staged_titles(spark, data_dir))


def approx_people_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct director and actor counts for each country's movies and TV shows."""
    return estimates.people_by_country(
        materialize_staged_titles(
            spark, data_dir, *BACKFILL_COLUMNS, "type", "cast_members"
        )
    )


def approx_genre_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of movie runtime and acquisition lag per genre."""
    return estimates.genre_quantiles(read_staged_titles(spark, data_dir))


def approx_frequent_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actors whose estimated share of all credits meets the frequency threshold."""
    return estimates.frequent_cast(read_staged_titles(spark, data_dir))


def _staged_for_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize_staged_titles(
        spark, data_dir, *BACKFILL_COLUMNS, "type", "listed_in", "duration_minutes"
    )
