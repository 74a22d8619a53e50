"""K-means clustering of titles by genre combination."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, avg, ceil, col, explode, lit, size

from reelmart.models.lists import dimension_values
from reelmart.operators.cooccurrence import aggregate_distinct_sets
from reelmart.session import run_concurrently
from reelmart.sources.scratch import materialize

POINTS_PER_MEAN_SET = 10


def cluster_titles_by_genre(
    staged_titles: DataFrame, k: int = 8, n_init: int = 6
) -> DataFrame:
    """Assign each title that has a genre to one of ``k`` segments, using k-means on multi-hot genre vectors.

    Training runs on the distinct genre sets, weighted by title count. This optimizes the same objective
    as training on all titles, but the input barely grows with the catalogue. K-means on binary vectors
    has many local optima, so the best of ``n_init`` runs is kept.
    """
    titles = materialize(
        staged_titles.select(
            "show_id", dimension_values("genre").alias("genres")
        ).where(size("genres") > 0)
    )
    genre_sets = materialize(
        aggregate_distinct_sets(
            titles.withColumn("n_titles", lit(1)), "genres", "n_titles"
        )
    )
    mean_titles = genre_sets.agg(avg("n_titles")).first()[0]
    if mean_titles is None:
        segmented = titles.withColumn("segment", lit(0))
    else:
        n_genres = genre_sets.select(explode("genres")).distinct().count()
        vectorizer = CountVectorizer(
            inputCol="genres", outputCol="features", vocabSize=n_genres
        ).fit(genre_sets)
        points = materialize(
            vectorizer.transform(
                _split_heavy_sets(genre_sets, mean_titles / POINTS_PER_MEAN_SET)
            )
        )
        segmented = _fit_best_kmeans(points, k, n_init).transform(
            vectorizer.transform(titles)
        )
    return segmented.select("show_id", size("genres").alias("n_genres"), "segment")


def _split_heavy_sets(genre_sets: DataFrame, max_weight: float) -> DataFrame:
    """Replicate frequent genre sets and split their weight, since Spark ignores weights when seeding centroids."""
    n_points = ceil(col("n_titles") / max_weight).cast("int")
    weights = explode(array_repeat(col("n_titles") / n_points, n_points))
    return genre_sets.orderBy("genres").select("genres", weights.alias("weight"))


def _fit_best_kmeans(points: DataFrame, k: int, n_init: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, seed=seed, weightCol="weight", predictionCol="segment").fit(
            points
        )

    return min(
        run_concurrently(points.sparkSession, fit, range(n_init)),
        key=lambda model: model.summary.trainingCost,
    )
