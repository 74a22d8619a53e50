"""Leave-one-out evaluation of country backfill accuracy.

Holding out one title barely changes a director's statistics, so no self-join of titles is needed.
Each director gets a compact summary from which any single title's contribution can be removed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    bool_and,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    lit,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from reelmart.functions.text import smallest_piece
from reelmart.models.lists import explode_dimension, dimension_values
from reelmart.operators.ranking import top_per_group
from reelmart.operators.skew import skew_join


def score_backfill(staged_df: DataFrame) -> DataFrame:
    """Count titles tested, filled and correctly filled when imputing a director's minimum or most frequent country."""
    titles = staged_df.where(col("country").isNotNull()).select(
        "show_id",
        "director",
        dimension_values("country").alias("own"),
        smallest_piece("country").alias("piece"),
    )
    credits = titles.select("show_id", "own", "piece", explode_dimension("director"))
    director_summaries = _get_smallest_country_entries(credits).join(
        _get_top_country_candidates(credits), "director"
    )
    evaluation_df = skew_join(
        credits.where(size("own") > 0), director_summaries, "director"
    )

    predictions = {
        "smallest": _leave_one_out_min_country(),
        "most_frequent": _leave_one_out_mode_country(),
    }
    # Null if no country is imputed for the title, otherwise whether every imputed country is correct.
    title_results = evaluation_df.groupBy("show_id").agg(
        *(
            bool_and(array_contains("own", country)).alias(method)
            for method, country in predictions.items()
        )
    )
    scores = (
        struct(
            lit(method).alias("method"),
            F.count("*").alias("n_tested"),
            F.count(method).alias("n_filled"),
            count_if(method).alias("n_right"),
        )
        for method in predictions
    )
    totals = title_results.agg(array(*scores).alias("scores")).select(inline("scores"))
    return totals.withColumn("accuracy", try_divide("n_right", "n_filled"))


def _get_smallest_country_entries(credits: DataFrame) -> DataFrame:
    """Return each director's two titles with the smallest country entries, so one remains if the other is held out."""
    smallest_entries = top_per_group(
        credits, ["director"], ["piece", "show_id"], 2, "rank"
    )
    return smallest_entries.groupBy("director").agg(
        collect_list(struct("piece", "show_id")).alias("smallest_pieces")
    )


def _leave_one_out_min_country() -> Column:
    other_titles = F.filter(
        "smallest_pieces", lambda title: title["show_id"] != col("show_id")
    )
    min_country = array_min(other_titles["piece"])
    return when(min_country != "", min_country)


def _get_top_country_candidates(credits: DataFrame) -> DataFrame:
    """Return each director's countries within one of the top count. No other can rank first with a title held out."""
    counts = (
        credits.select("director", explode("own").alias("country"))
        .groupBy("director", "country")
        .count()
    )
    max_count = F.max("count").over(Window.partitionBy("director"))
    candidates = counts.withColumn("lead", max_count).where(
        col("count") >= col("lead") - 1
    )
    return candidates.groupBy("director").agg(
        collect_list(struct("country", "count")).alias("leading_countries")
    )


def _leave_one_out_mode_country() -> Column:
    def build_holdout_sort_key(entry: Column) -> Column:
        count = entry["count"] - array_contains("own", entry["country"]).cast("int")
        return when(
            count > 0,
            struct((-count).alias("order"), entry["country"].alias("country")),
        )

    return array_min(transform("leading_countries", build_holdout_sort_key))["country"]
