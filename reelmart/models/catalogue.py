"""Two implementations for looking up a title's genres, directors and countries.

Each analysis is written once against the ``Catalogue`` protocol. Warehouse builds run it on the stored star
schema. Standalone runs use staged titles, whose multi-valued columns make the bridge joins unnecessary.
"""

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, explode, inline, lit, struct

from reelmart.functions.keys import surrogate_key
from reelmart.models.countries import get_director_countries, fill_countries
from reelmart.models.lists import dimension_values
from reelmart.schema import STAR_DIMENSIONS
from reelmart.sources.scratch import materialize

# Title columns used by the analyses.
_MEASURES = ("type", "date_added", "release_year", "duration_minutes")


class Catalogue(Protocol):
    """Interface to titles, which have unique ids, and their dimension members."""

    titles: DataFrame

    def link(self, titles_df: DataFrame, dimension: str) -> DataFrame:
        """Explode each row into one row per dimension member, identified by the ``<dimension>_key`` column."""

    def key_of(self, name: str) -> Column:
        """Return the key of the dimension member with the given name."""

    def with_names(self, aggregated_df: DataFrame, dimension: str) -> DataFrame:
        """Add dimension member names. Call this after aggregating so that hot keys do not skew the join."""


class StarCatalogue:
    """A catalogue backed by the star schema tables, which ``read_table`` loads by name.

    Titles are combined with their three bridge tables in a single shuffle. The narrow result is materialized and
    reused by all analyses.
    """

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self._read = read_table
        union_df = read_table("dim_title").select(
            "title_key", struct(*_MEASURES).alias("title")
        )
        for dimension in STAR_DIMENSIONS:
            union_df = union_df.unionByName(
                read_table(f"bridge_title_{dimension}"), allowMissingColumns=True
            )
        key_columns = [f"{dimension}_key" for dimension in STAR_DIMENSIONS]
        by_title = union_df.repartition("title_key").groupBy("title_key")
        arrays_df = by_title.agg(
            *(
                collect_list(column).alias(f"{column}s")
                for column in ("title", *key_columns)
            )
        )
        self.titles = materialize(
            arrays_df.select(inline("titles"), *(f"{key}s" for key in key_columns))
        )

    def link(self, titles_df: DataFrame, dimension: str) -> DataFrame:
        return titles_df.withColumn(f"{dimension}_key", explode(f"{dimension}_keys"))

    def key_of(self, name: str) -> Column:
        return surrogate_key(lit(name))

    def with_names(self, aggregated_df: DataFrame, dimension: str) -> DataFrame:
        return aggregated_df.join(self._read(f"dim_{dimension}"), f"{dimension}_key")


class StagedCatalogue:
    """A catalogue backed by staged titles, using dimension member names as natural keys."""

    def __init__(self, staged_df: DataFrame):
        self.titles = staged_df

    def link(self, titles_df: DataFrame, dimension: str) -> DataFrame:
        if dimension != "country":
            return titles_df.withColumn(
                f"{dimension}_key", explode(dimension_values(dimension))
            )
        passthrough_columns = [
            column
            for column in titles_df.columns
            if column not in ("director", "country")
        ]
        filled_df = fill_countries(
            titles_df, get_director_countries(self.titles), *passthrough_columns
        )
        return filled_df.withColumnRenamed("country", "country_key").drop("borrowed")

    def key_of(self, name: str) -> Column:
        return lit(name)

    def with_names(self, aggregated_df: DataFrame, dimension: str) -> DataFrame:
        return aggregated_df.withColumn(dimension, col(f"{dimension}_key"))
