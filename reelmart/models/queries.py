"""Standalone entry points that build each model from ``raw_titles`` in a data directory.

Models persisted as tables take a ``warehouse`` and overwrite their table in it. They default to
the session's scratch warehouse for that directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, explode

from reelmart.functions import keys
from reelmart.functions.text import list_pieces
from reelmart.models import analyses, countries, lists, staging, star
from reelmart.models.cast import write_cast_tables
from reelmart.models.catalogue import StagedCatalogue
from reelmart.models.countries import BACKFILL_COLUMNS
from reelmart.sources.inputs import read_input
from reelmart.sources.scratch import materialize
from reelmart.sources.warehouse import Warehouse, session_warehouse


def read_staged_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the raw titles, for jobs that scan them once."""
    return staging.stage(read_input(spark, data_dir, "raw_titles"))


def materialize_staged_titles(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialize selected staged columns, so jobs that scan them repeatedly deduplicate only once."""
    return materialize(read_staged_titles(spark, data_dir).select(*columns))


def stg_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per title and register the result as the temp view ``stg_titles``."""
    staged_df = read_staged_titles(spark, data_dir)
    staged_df.createOrReplaceTempView("stg_titles")
    return staged_df


def parsed_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's date and duration strings alongside their parsed values."""
    text_columns = {
        "date_text": col("date_added"),
        "duration_text": staging.duration_text(),
    }
    return staging.parse_measures(
        read_input(spark, data_dir, "raw_titles").withColumns(text_columns)
    ).select(
        "show_id",
        "date_text",
        "date_added",
        "duration_text",
        "duration_minutes",
        "num_seasons",
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate an unvalidated batch, returning each title's retained record and original record count."""
    incoming_df = read_input(spark, data_dir, "incoming_titles").select(
        "record_id", "show_id", "type", "title"
    )
    return staging.deduplicate_titles_with_counts(incoming_df).drop("folded_title")


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two surrogate keys per incoming record: one from its ID and one from its title, type and year."""
    return read_input(spark, data_dir, "incoming_titles").select(
        "record_id",
        keys.surrogate_key("show_id").alias("title_key"),
        keys.surrogate_key("title", "type", "release_year").alias("edition_key"),
    )


def title_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per title and genre."""
    return lists.title_members(read_staged_titles(spark, data_dir), "genre")


def title_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per title and director."""
    return lists.title_members(read_staged_titles(spark, data_dir), "director")


def known_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each title's country list, keeping the empty tokens that block the backfill."""
    return read_staged_titles(spark, data_dir).select(
        "show_id", explode(list_pieces("country")).alias("country")
    )


def director_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country used to backfill each director's titles that have none."""
    return countries.get_director_countries(read_staged_titles(spark, data_dir))


def backfill_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backfill candidates and their source directors for each title with a null country."""
    staged_df = materialize_staged_titles(spark, data_dir, *BACKFILL_COLUMNS)
    return countries.get_backfill_candidates(
        staged_df, countries.get_director_countries(staged_df), "show_id"
    )


def title_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per title and country, including backfilled countries."""
    return countries.title_countries(
        materialize_staged_titles(spark, data_dir, *BACKFILL_COLUMNS)
    )


def dim_title(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the title dimension."""
    df = star.title_dimension(read_staged_titles(spark, data_dir))
    return _write_table("dim_title", df, data_dir, warehouse)


def dim_genre(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the genre dimension."""
    df = star.member_dimension(title_genres(spark, data_dir), "genre")
    return _write_table("dim_genre", df, data_dir, warehouse)


def dim_director(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the director dimension."""
    df = star.member_dimension(title_directors(spark, data_dir), "director")
    return _write_table("dim_director", df, data_dir, warehouse)


def dim_country(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the country dimension. The backfill only copies countries from other titles, so it is skipped."""
    listed_countries_df = lists.title_members(
        read_staged_titles(spark, data_dir), "country"
    )
    df = star.member_dimension(listed_countries_df, "country")
    return _write_table("dim_country", df, data_dir, warehouse)


def bridge_title_genre(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the title-genre bridge table."""
    df = star.bridge(title_genres(spark, data_dir), "genre")
    return _write_table("bridge_title_genre", df, data_dir, warehouse)


def bridge_title_director(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the title-director bridge table."""
    df = star.bridge(title_directors(spark, data_dir), "director")
    return _write_table("bridge_title_director", df, data_dir, warehouse)


def bridge_title_country(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the title-country bridge table, including backfilled countries."""
    df = star.bridge(title_countries(spark, data_dir), "country")
    return _write_table("bridge_title_country", df, data_dir, warehouse)


def bridge_title_cast(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the actor dimension and bridge table, check referential integrity, and return each title's cast."""
    return write_cast_tables(
        materialize_staged_titles(spark, data_dir, "show_id", "cast_members"),
        warehouse or Warehouse.scratch(spark),
    )


def title_wide(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write one denormalized row per title, for export to other tools."""
    staged_df = materialize_staged_titles(
        spark,
        data_dir,
        *BACKFILL_COLUMNS,
        "type",
        "title",
        "date_added",
        "release_year",
        "listed_in"
    )
    df = star.build_wide_titles(staged_df)
    return _write_table("title_wide", df, data_dir, warehouse)


def director_movie_tv_split(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write movie and TV show counts for each director who has made both."""
    df = analyses.director_movie_tv_split(_load_catalogue(spark, data_dir))
    return _write_table("director_movie_tv_split", df, data_dir, warehouse)


def top_comedy_country(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the ranking of countries by comedy movie count."""
    catalogue = StagedCatalogue(
        materialize_staged_titles(
            spark, data_dir, *BACKFILL_COLUMNS, "type", "listed_in"
        )
    )
    df = analyses.top_comedy_country(catalogue)
    ranking_df = _write_table("top_comedy_country", df, data_dir, warehouse)
    return ranking_df.orderBy(desc("no_of_comedy_movies"), "country")


def top_director_by_year(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the director with the most movies added in each year."""
    df = analyses.top_director_by_year(_load_catalogue(spark, data_dir))
    return _write_table("top_director_by_year", df, data_dir, warehouse).orderBy(
        "year_added"
    )


def avg_duration_by_genre(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the average movie runtime per genre."""
    df = analyses.avg_duration_by_genre(_load_catalogue(spark, data_dir))
    return _write_table("avg_duration_by_genre", df, data_dir, warehouse).orderBy(
        desc("avg_duration_minutes"), "genre"
    )


def horror_comedy_directors(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the directors who have made both horror and comedy movies."""
    df = analyses.horror_comedy_directors(_load_catalogue(spark, data_dir))
    return _write_table("horror_comedy_directors", df, data_dir, warehouse)


def content_mix_by_year(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the counts of movies and TV shows added per year."""
    df = analyses.content_mix_by_year(_load_catalogue(spark, data_dir))
    return _write_table("content_mix_by_year", df, data_dir, warehouse).orderBy(
        "year_added"
    )


def acquisition_lag(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the lag in years between release and date added, per release year."""
    df = analyses.acquisition_lag(_load_catalogue(spark, data_dir))
    return _write_table("acquisition_lag", df, data_dir, warehouse).orderBy(
        "release_decade"
    )


def acquisition_lag_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag in years between release and date added, per release decade."""
    return analyses.acquisition_lag_by_decade(_load_catalogue(spark, data_dir)).orderBy(
        "release_decade"
    )


def _load_catalogue(spark: SparkSession, data_dir: str) -> StagedCatalogue:
    return StagedCatalogue(read_staged_titles(spark, data_dir))


def _write_table(
    name: str, df: DataFrame, data_dir: str, warehouse: Warehouse | None
) -> DataFrame:
    return (warehouse or session_warehouse(df.sparkSession, data_dir)).store(name, df)
