"""Director career summaries and most frequent cast members.

Titles are always pre-aggregated before grouping by director. This limits skew: even the most
prolific director's group is bounded by their distinct years, genres or top actors.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lag

from reelmart.functions.aggregates import leader
from reelmart.models.lists import (
    build_director_actor_pairs,
    explode_dimension,
    dimension_values,
)
from reelmart.operators.ranking import top_per_group


def director_careers(staged: DataFrame) -> DataFrame:
    """Return each director's title count, first and last release year, longest gap between releases and main genre."""
    credits = staged.select(
        "release_year",
        dimension_values("genre").alias("genres"),
        explode_dimension("director"),
    )
    previous_year = lag("release_year").over(
        Window.partitionBy("director").orderBy("release_year")
    )
    career_stats = (
        credits.groupBy("director", "release_year")
        .count()
        .withColumn("gap", col("release_year") - previous_year)
        .groupBy("director")
        .agg(
            F.sum("count").alias("n_titles"),
            F.min("release_year").alias("first_year"),
            F.max("release_year").alias("last_year"),
            F.max("gap").alias("longest_gap"),
        )
    )
    genre_counts = (
        credits.select("director", explode("genres").alias("genre"))
        .groupBy("director", "genre")
        .count()
    )
    main_genres = genre_counts.groupBy("director").agg(
        leader("genre", "count").alias("main_genre")
    )
    return career_stats.join(main_genres, "director", "left")


def director_regular_cast(
    staged: DataFrame, k: int = 3, min_titles: int = 2
) -> DataFrame:
    """Return each director's top ``k`` actors by shared title count, among those with at least ``min_titles``."""
    pair_counts = (
        build_director_actor_pairs(staged)
        .groupBy("director", "actor")
        .agg(count("*").alias("n_titles"))
    )
    frequent_pairs = pair_counts.where(col("n_titles") >= min_titles)
    top_actors = top_per_group(
        frequent_pairs, ["director"], [desc("n_titles"), "actor"], k, "actor_rank"
    )
    return top_actors.select("director", "actor_rank", "actor", "n_titles")
