"""The seven standard analytical queries on the catalogue.

Each (title, dimension member) pair is unique, so plain counts equal distinct counts. Stored tables are
unordered, so results are sorted on read.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    median,
    pmod,
    try_subtract,
    when,
    xxhash64,
    year,
)

from reelmart.models.catalogue import Catalogue
from reelmart.operators.ranking import first_per_group
from reelmart.schema import MOVIE, TV_SHOW

# Exact genre names matched by the comedy and horror analyses.
COMEDY = "Comedies"
HORROR = "Horror Movies"

CONTENT_MIX_COUNT_COLUMNS = ("movies_added", "tv_shows_added", "total_added")


def is_movie() -> Column:
    return col("type") == MOVIE


def is_tv_show() -> Column:
    return col("type") == TV_SHOW


def year_added() -> Column:
    return year("date_added").cast("bigint")


def acquisition_lag_years() -> Column:
    """Return the years between release and addition to the catalogue; null if undated or added before release."""
    lag = try_subtract(year_added(), col("release_year"))
    return when(lag >= 0, lag)


def director_movie_tv_split(catalogue: Catalogue) -> DataFrame:
    """Count movies and TV shows for each director with more than one title type."""
    credits_df = catalogue.link(
        catalogue.titles.where(col("type").isNotNull()), "director"
    )
    counts_df = credits_df.groupBy("director_key").agg(
        count_if(is_movie()).alias("no_of_movies"),
        count_if(is_tv_show()).alias("no_of_tv_shows"),
        # Aggregate numeric hashes instead of strings to avoid a sort-based aggregation.
        (F.min(xxhash64("type")) != F.max(xxhash64("type"))).alias("has_several_types"),
    )
    multi_type_df = catalogue.with_names(
        counts_df.where("has_several_types"), "director"
    )
    return multi_type_df.select("director", "no_of_movies", "no_of_tv_shows")


def top_comedy_country(catalogue: Catalogue) -> DataFrame:
    """Count comedy movies for each country that has at least one."""
    movies_df = catalogue.link(catalogue.titles.where(is_movie()), "genre")
    comedies_df = catalogue.link(
        movies_df.where(col("genre_key") == catalogue.key_of(COMEDY)), "country"
    )
    counts_df = comedies_df.groupBy("country_key").agg(
        count("*").alias("no_of_comedy_movies")
    )
    return catalogue.with_names(counts_df, "country").select(
        "country", "no_of_comedy_movies"
    )


def top_director_by_year(catalogue: Catalogue) -> DataFrame:
    """Return the director with the most movies added in each year, breaking ties by name in ascending order."""
    movies_df = catalogue.titles.where(is_movie()).withColumn(
        "year_added", year_added()
    )
    credits_df = catalogue.link(
        movies_df.where(col("year_added").isNotNull()), "director"
    )
    counts_df = credits_df.groupBy("year_added", "director_key").agg(
        count("*").alias("no_of_movies")
    )
    named_counts_df = catalogue.with_names(counts_df, "director").select(
        "year_added", "director", "no_of_movies"
    )
    return first_per_group(
        named_counts_df, ["year_added"], [desc("no_of_movies"), "director"]
    )


def avg_duration_by_genre(catalogue: Catalogue) -> DataFrame:
    """Return the average duration and movie count per genre, excluding movies with a null duration."""
    movies_df = catalogue.link(
        catalogue.titles.where(is_movie() & col("duration_minutes").isNotNull()),
        "genre",
    )
    stats_df = movies_df.groupBy("genre_key").agg(
        F.round(avg("duration_minutes"), 1).alias("avg_duration_minutes"),
        count("*").alias("movie_count"),
    )
    return catalogue.with_names(stats_df, "genre").select(
        "genre", "avg_duration_minutes", "movie_count"
    )


def horror_comedy_directors(catalogue: Catalogue) -> DataFrame:
    """Return directors of both comedy and horror movies. A single movie in both genres qualifies."""
    is_comedy, is_horror = (
        col("genre_key") == catalogue.key_of(genre) for genre in (COMEDY, HORROR)
    )
    movies_df = catalogue.link(catalogue.titles.where(is_movie()), "genre").where(
        is_comedy | is_horror
    )
    counts_df = (
        catalogue.link(movies_df, "director")
        .groupBy("director_key")
        .agg(
            count_if(is_comedy).alias("no_of_comedy"),
            count_if(is_horror).alias("no_of_horror"),
        )
        .where((col("no_of_comedy") > 0) & (col("no_of_horror") > 0))
    )
    return catalogue.with_names(counts_df, "director").select(
        "director", "no_of_comedy", "no_of_horror"
    )


def content_mix_by_year(catalogue: Catalogue) -> DataFrame:
    """Count movies and TV shows added per year, with the TV share as a percentage."""
    return with_tv_share(count_yearly_additions(catalogue.titles))


def count_yearly_additions(titles_df: DataFrame) -> DataFrame:
    """Compute the yearly content mix counts. They are additive, so stored counts can be updated incrementally."""
    count_exprs = (count_if(is_movie()), count_if(is_tv_show()), count("*"))
    dated_df = titles_df.where(col("date_added").isNotNull())
    return dated_df.groupBy(year_added().alias("year_added")).agg(
        *(
            expr.alias(name)
            for expr, name in zip(count_exprs, CONTENT_MIX_COUNT_COLUMNS)
        )
    )


def with_tv_share(additions_df: DataFrame) -> DataFrame:
    """Add ``tv_share_pct``, the percentage of each year's additions that are TV shows."""
    share = F.round(col("tv_shows_added") * 100 / col("total_added"), 1)
    return additions_df.withColumn("tv_share_pct", share)


def acquisition_lag(catalogue: Catalogue) -> DataFrame:
    """Aggregate acquisition lag by release year.

    Despite its name, the stored ``release_decade`` column has always held individual years as doubles.
    This is kept for backward compatibility; use ``acquisition_lag_by_decade`` for actual decades.
    """
    return _lag_by_period(catalogue.titles, col("release_year").cast("double"))


def acquisition_lag_by_decade(catalogue: Catalogue) -> DataFrame:
    """Aggregate acquisition lag by release decade."""
    return _lag_by_period(
        catalogue.titles, col("release_year") - pmod("release_year", lit(10))
    )


def _lag_by_period(titles_df: DataFrame, period: Column) -> DataFrame:
    """Return the title count and the mean and median acquisition lag per period.

    The exact median is cheap because lag has low cardinality and Spark pre-aggregates value counts before the shuffle.
    """
    lags_df = titles_df.select(
        period.alias("release_decade"), acquisition_lag_years().alias("lag")
    ).where(isnotnull("lag"))
    return lags_df.groupBy("release_decade").agg(
        count("*").alias("titles"),
        F.round(F.sum("lag") / count("*"), 1).alias("avg_lag_years"),
        median("lag").alias("median_lag_years"),
    )
