"""Staging layer: deduplicate and parse raw records into one typed row per title."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, struct

from reelmart.functions.parsing import parse_long_date, parse_minutes, parse_seasons
from reelmart.functions.text import fold_case
from reelmart.operators.ranking import first_per_group_with_count, first_per_group

STAGED_COLUMNS = (
    "show_id",
    "type",
    "title",
    "director",
    "country",
    "cast_members",
    "date_added",
    "release_year",
    "rating",
    "listed_in",
    "description",
    "duration_minutes",
    "num_seasons",
)


def title_dedup_key() -> Column:
    """Return the deduplication key: the case-folded, untrimmed title and the type."""
    return struct(fold_case("title").alias("folded_title"), "type")


def get_lineage_columns(df: DataFrame) -> list[str]:
    """Return ``["record_id"]`` if that column exists, else an empty list. It traces rows from an unvalidated batch."""
    return [column for column in df.columns if column == "record_id"]


def deduplicate_titles(raw: DataFrame, *within: str) -> DataFrame:
    """Keep the record with the lexicographically smallest ``show_id`` per title (s10 sorts before s9)."""
    order_by = [asc_nulls_last("show_id"), *get_lineage_columns(raw)]
    return first_per_group(raw, [fold_case("title"), "type", *within], order_by)


def deduplicate_titles_with_counts(raw: DataFrame) -> DataFrame:
    """Deduplicate like ``deduplicate_titles``, adding ``folded_title`` and the group size ``n_records``."""
    order_by = [col("show_id").isNull(), "show_id", *get_lineage_columns(raw)]
    keyed_df = raw.withColumn("folded_title", fold_case("title"))
    return first_per_group_with_count(
        keyed_df, ["folded_title", "type"], order_by, "n_records"
    )


def duration_text() -> Column:
    """Return the raw duration, falling back to ``rating``, where the source sometimes misplaces it."""
    return coalesce("duration", "rating")


def parse_measures(df: DataFrame) -> DataFrame:
    """Parse ``date_added`` and add minutes and seasons. The unit comes from the duration string, not ``type``."""
    return df.withColumns(
        {
            "date_added": parse_long_date("date_added"),
            "duration_minutes": parse_minutes(duration_text()),
            "num_seasons": parse_seasons(duration_text()),
        }
    )


def stage(raw: DataFrame, *within: str) -> DataFrame:
    """Deduplicate and parse titles, separately for each group defined by the ``within`` columns.

    Requires one shuffle, pruned to the columns that are used downstream.
    """
    return parse_measures(deduplicate_titles(raw, *within)).select(
        *STAGED_COLUMNS, *get_lineage_columns(raw), *within
    )
