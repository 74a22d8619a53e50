"""Connected components, distances, centrality and country propagation over director and actor graphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    explode,
    lit,
    size,
    when,
)

from reelmart.functions.aggregates import leader
from reelmart.models.countries import get_director_countries
from reelmart.models.lists import (
    build_director_actor_pairs,
    dimension_values,
    title_members,
)
from reelmart.operators import graph
from reelmart.operators.skew import skew_join
from reelmart.sources.scratch import materialize


def director_groups(staged_df: DataFrame) -> DataFrame:
    """Return each director's connected component of co-directors: its smallest name, size and title count.

    Linking a title's directors to the one that sorts first gives the same components as linking all pairs.
    The title is attributed to that director only, so it is counted once per component.
    """
    teams_df = staged_df.select(dimension_values("director").alias("team"))
    credits_df = teams_df.select(
        explode("team").alias("src"), array_min("team").alias("dst")
    )
    edges_df = materialize(credits_df.groupBy("src", "dst").count())
    attributed_title_count = F.sum(
        when(col("src") == col("dst"), col("count")).otherwise(0)
    )
    directors_df = materialize(
        edges_df.groupBy(col("src").alias("vertex"))
        .agg(attributed_title_count.alias("led_titles"))
        .join(graph.connected_components(edges_df), "vertex", "left")
        .select(
            col("vertex").alias("director"),
            coalesce("component", "vertex").alias("component"),
            "led_titles",
        )
    )
    components_df = directors_df.groupBy("component").agg(
        F.min("director").alias("group_name"),
        count("*").alias("group_size"),
        F.sum("led_titles").alias("group_titles"),
    )
    return skew_join(directors_df.drop("led_titles"), components_df, "component").drop(
        "component"
    )


def collaboration_distance(staged_df: DataFrame) -> DataFrame:
    """Return each director's distance in co-directed titles from the most prolific one, or null if unreachable."""
    teams_df = staged_df.select(
        col("show_id").alias("item"), dimension_values("director").alias("team")
    )
    credits_df = materialize(
        teams_df.select(
            "item", explode("team").alias("member"), (size("team") > 1).alias("shared")
        )
    )
    title_counts_df = credits_df.groupBy("member").count()
    seed_df = materialize(
        title_counts_df.agg(
            leader("member", "count").alias("member"), lit(0).alias("value")
        )
    )
    reachable_df = graph.spread(credits_df.where("shared").drop("shared"), seed_df)
    distances_df = (
        credits_df.join(reachable_df, "item", "left")
        .select("member", "step")
        .union(seed_df.dropna())
    )
    return distances_df.groupBy(col("member").alias("director")).agg(
        F.min("step").alias("distance")
    )


def backfill_until_stable(staged_df: DataFrame) -> DataFrame:
    """Backfill missing countries transitively until convergence, recording the iteration that fills each title.

    Empty tokens do not block this backfill. All of a director's unfilled titles are filled as soon as the
    director has a country, so each iteration processes only the directors reached in the previous one.
    """
    edges_df = title_members(staged_df.where(col("country").isNull()), "director").toDF(
        "item", "member"
    )
    seeds_df = get_director_countries(staged_df, ignore_empty_pieces=True).toDF(
        "member", "value"
    )
    backfilled_df = graph.spread(edges_df, seeds_df)
    return backfilled_df.select("item", explode("values"), "step").toDF(
        "show_id", "country", "fill_round"
    )


def people_rank(
    staged_df: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over people, where two are neighbours if one directs a title in which the other acts."""
    ranks_df = graph.page_rank(
        build_director_actor_pairs(staged_df).toDF("src", "dst"), iterations, damping
    )
    return ranks_df.toDF("person", "n_neighbours", "score")
