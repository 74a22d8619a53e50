"""Title breakdowns by type, genre and country, and genre and country co-occurrence.

There are far fewer distinct list combinations than titles, so titles are pre-aggregated by
combination before the lists are exploded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    sort_array,
)

from reelmart.models.analyses import is_movie
from reelmart.models.countries import get_director_countries, with_countries
from reelmart.models.lists import explode_dimension, dimension_values
from reelmart.operators.cooccurrence import aggregate_distinct_sets, sum_pair_weights
from reelmart.operators.ranking import top_per_group
from reelmart.sources.scratch import materialize


def catalogue_cube(staged: DataFrame) -> DataFrame:
    """Return title counts and total minutes for all eight grouping sets of type, genre and country; null means "all".

    A cube over the joined bridge tables would count a title once per list element in the subtotals.
    Instead, "all" is appended to each list as an extra element, so a title is counted once per cell.
    """
    cells = _aggregate_list_combinations(staged).withColumn("types", array("type"))
    for dimension, array_column in (
        ("type", "types"),
        ("genre", "genres"),
        ("country", "countries"),
    ):
        cells = cells.withColumn(dimension, _explode_with_subtotal(array_column))
    return cells.groupBy("type", "genre", "country").agg(
        F.sum("n_titles").alias("n_titles"),
        coalesce(F.sum("minutes"), lit(0)).alias("total_minutes"),
    )


def top_genres_by_country(staged: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` genres per country and type, with each genre's share of the group's titles."""
    genre_counts = (
        _aggregate_list_combinations(staged)
        .withColumn("country", explode("countries"))
        .withColumn("genre", _explode_with_subtotal("genres"))
        .groupBy("country", "type", "genre")
        .agg(F.sum("n_titles").alias("n_titles"))
    )
    group_total = F.max("n_titles").over(Window.partitionBy("country", "type"))
    shares = genre_counts.withColumn("share", col("n_titles") / group_total).where(
        col("genre").isNotNull()
    )
    top_genres = top_per_group(
        shares, ["country", "type"], [desc("n_titles"), "genre"], k, "genre_rank"
    )
    return top_genres.select(
        "country", "type", "genre_rank", "genre", "n_titles", "share"
    )


def genre_pair_directors(staged: DataFrame) -> DataFrame:
    """For each genre pair, count the directors with a movie in each genre and the movies listed in both."""
    movies = materialize(
        staged.where(is_movie()).select(
            "director", dimension_values("genre").alias("genres")
        )
    )
    credits = movies.select("genres", explode_dimension("director")).select(
        "director", explode("genres").alias("genre")
    )
    director_genres = credits.groupBy("director").agg(
        collect_set("genre").alias("genres")
    )
    weight_columns = ("n_directors", "n_movies")
    weighted_genres = director_genres.select("genres", lit(1), lit(0)).union(
        movies.select("genres", lit(0), lit(1))
    )
    genre_sets = aggregate_distinct_sets(
        weighted_genres.toDF("genres", *weight_columns), "genres", *weight_columns
    )
    return sum_pair_weights(genre_sets, "genres", *weight_columns).toDF(
        "genre_a", "genre_b", *weight_columns
    )


def coproduction_pairs(staged: DataFrame) -> DataFrame:
    """Return the number of co-produced titles and the Jaccard similarity for each country pair."""
    titles = staged.select(
        dimension_values("country").alias("countries"), lit(1).alias("n_titles")
    )
    country_sets = materialize(aggregate_distinct_sets(titles, "countries", "n_titles"))
    totals = (
        country_sets.select(explode("countries").alias("country"), "n_titles")
        .groupBy("country")
        .sum("n_titles")
    )
    pairs = (
        sum_pair_weights(country_sets, "countries", "n_titles")
        .toDF("country_a", "country_b", "n_titles")
        .join(totals.toDF("country_a", "n_a"), "country_a")
        .join(totals.toDF("country_b", "n_b"), "country_b")
    )
    union_size = col("n_a") + col("n_b") - col("n_titles")
    return pairs.select(
        "country_a",
        "country_b",
        "n_titles",
        (col("n_titles") / union_size).alias("jaccard"),
    )


def _aggregate_list_combinations(staged: DataFrame) -> DataFrame:
    return (
        with_countries(staged, get_director_countries(staged))
        .groupBy(
            "type",
            sort_array(dimension_values("genre")).alias("genres"),
            sort_array("countries").alias("countries"),
        )
        .agg(count("*").alias("n_titles"), F.sum("duration_minutes").alias("minutes"))
    )


def _explode_with_subtotal(array_column: str) -> Column:
    """Explode an array into one row per element plus a null subtotal row, which is emitted even for a null array."""
    return explode(
        array_append(coalesce(array_column, array()), lit(None).cast("string"))
    )
