"""Entry points that run the graph analyses on ``raw_titles`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.models.countries import BACKFILL_COLUMNS
from reelmart.models.queries import materialize_staged_titles, read_staged_titles
from reelmart.networks import collaboration


def director_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group directors into connected components of the co-director graph."""
    return collaboration.director_groups(read_staged_titles(spark, data_dir))


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each director's degrees of separation from the most prolific director."""
    return collaboration.collaboration_distance(read_staged_titles(spark, data_dir))


def backfill_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate the country backfill through the co-director graph until convergence."""
    return collaboration.backfill_until_stable(
        materialize_staged_titles(spark, data_dir, *BACKFILL_COLUMNS)
    )


def people_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank centrality of each director and actor in the collaboration graph."""
    return collaboration.people_rank(read_staged_titles(spark, data_dir))
