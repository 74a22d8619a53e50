"""Approximations of metrics that are expensive to compute exactly, using fixed-size mergeable sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    posexplode_outer,
    size,
    spark_partition_id,
    when,
    xxhash64,
)

from reelmart.models.analyses import is_movie, acquisition_lag_years
from reelmart.models.countries import get_director_countries, with_countries
from reelmart.models.lists import explode_dimension, dimension_values

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_LOG2_REGISTERS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# An actor is frequent if they have at least 1 / FREQUENCY_THRESHOLD_DENOMINATOR of all credits.
# Tracking ten times that many actors keeps each count's error within a quarter of the threshold.
FREQUENCY_THRESHOLD_DENOMINATOR = 1000
MAX_TRACKED_ACTORS = 10 * FREQUENCY_THRESHOLD_DENOMINATOR
SKETCH_MERGE_TASKS = 256


def people_by_country(staged: DataFrame) -> DataFrame:
    """Return the exact title count and approximate distinct director and actor counts per country and type."""
    directors, actors = (
        coalesce(dimension_values(role), array()) for role in ("director", "actor")
    )
    titles = with_countries(staged, get_director_countries(staged)).select(
        "type",
        size(directors).alias("n_listed"),
        concat(directors, actors).alias("people"),
        "countries",
    )
    credits = titles.withColumn("country", explode("countries")).select(
        "country",
        "type",
        "n_listed",
        posexplode_outer("people").alias("position", "person"),
    )

    def estimate_distinct_people(role_filter: Column) -> Column:
        return hll_sketch_estimate(
            hll_sketch_agg(when(role_filter, xxhash64("person")), HLL_LOG2_REGISTERS)
        )

    is_director = col("position") < col("n_listed")
    return credits.groupBy("country", "type").agg(
        count_if(coalesce("position", lit(0)) == 0).alias("n_titles"),
        estimate_distinct_people(is_director).alias("n_directors"),
        estimate_distinct_people(~is_director).alias("n_actors"),
    )


def genre_quantiles(staged: DataFrame) -> DataFrame:
    """Return approximate quantiles of movie runtime and acquisition lag (in years) per genre."""
    runtime = when(is_movie(), col("duration_minutes")).cast("bigint")
    titles = staged.select(
        "listed_in", runtime.alias("runtime"), acquisition_lag_years().alias("lag")
    )
    unpivoted = titles.unpivot(
        "listed_in", ["runtime", "lag"], "measure", "value"
    ).where(col("value").isNotNull())
    estimates = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        unpivoted.select(explode_dimension("genre"), "measure", "value")
        .groupBy("genre", "measure")
        .agg(
            count("*").alias("n_values"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def frequent_cast(staged: DataFrame) -> DataFrame:
    """Return the actors with roughly 0.1% or more of all credits, with approximate counts.

    A frequent-items sketch never underestimates, so there are no false negatives. Only sketches are
    shuffled, and they are merged in two stages so that no task receives one from every partition.
    """
    sketches = (
        staged.select(explode_dimension("actor"))
        .groupBy(spark_partition_id() % SKETCH_MERGE_TASKS)
        .agg(
            expr(f"approx_top_k_accumulate(actor, {MAX_TRACKED_ACTORS})").alias(
                "sketch"
            ),
            count("*").alias("n"),
        )
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {MAX_TRACKED_ACTORS}), {2 * FREQUENCY_THRESHOLD_DENOMINATOR})"
    )
    merged = sketches.groupBy(lit(0).alias("all")).agg(
        top_k.alias("leading"), F.sum("n").alias("total_credits")
    )
    actor_counts = merged.select(
        inline("leading").alias("actor", "n_credits"), "total_credits"
    )
    return actor_counts.where(
        col("n_credits") * FREQUENCY_THRESHOLD_DENOMINATOR >= col("total_credits")
    )
