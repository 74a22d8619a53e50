"""Queries that train and apply ML models on a data folder's ``raw_titles``."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.learning import segments
from reelmart.models.queries import read_staged_titles
from reelmart.sources.scratch import materialize


def title_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the catalogue into eight segments by genre combination."""
    return segments.cluster_titles_by_genre(read_staged_titles(spark, data_dir))
