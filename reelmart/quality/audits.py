"""Audits of the silent effects of cleaning: dropped rows, parse failures, missed duplicates and imputed values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, lit, struct, when

from reelmart.functions.aggregates import leader
from reelmart.functions.keys import fingerprint
from reelmart.functions.parsing import parse_long_date
from reelmart.functions.text import fold_case, normalize_whitespace
from reelmart.models import countries, staging
from reelmart.models.analyses import is_movie, is_tv_show
from reelmart.models.lists import dimension_values, title_members
from reelmart.operators.edits import find_one_edit_pairs
from reelmart.operators.sets import union_all
from reelmart.operators.skew import skew_join
from reelmart.schema import TITLE_COLUMNS
from reelmart.sources.scratch import materialize


def dropped_duplicates(raw_df: DataFrame) -> DataFrame:
    """Return the duplicates dropped in staging, each with the retained id and the ``kind`` of difference.

    ``other_year`` may be a remake, ``copy`` is redundant, and ``conflict`` differs in another column.
    The compared columns are shuffled as a single fingerprint.
    """
    details_hash = fingerprint(
        *(column for column in TITLE_COLUMNS if column not in ("show_id", "title"))
    )
    dedup_key = staging.title_dedup_key().alias("identity")
    records = materialize(
        raw_df.select(
            "show_id", "title", "release_year", dedup_key, details_hash.alias("details")
        )
    )
    groups = records.groupBy("identity").agg(
        F.min(struct("show_id", "release_year", "details")).alias("kept"),
        count("*").alias("n_records"),
    )
    duplicates = skew_join(records, groups.where(col("n_records") > 1), "identity")
    kind = (
        when(col("release_year") != col("kept.release_year"), "other_year")
        .when(col("details") == col("kept.details"), "copy")
        .otherwise("conflict")
    )
    return duplicates.where(col("show_id") != col("kept.show_id")).select(
        "show_id",
        "identity.type",
        "title",
        col("kept.show_id").alias("kept_show_id"),
        kind.alias("kind"),
    )


def parse_failures(raw_df: DataFrame) -> DataFrame:
    """Count titles per raw date or duration value that is unparseable, in the wrong column or in the wrong unit."""
    titles = staging.parse_measures(
        staging.deduplicate_titles(raw_df).withColumn("date_text", col("date_added"))
    )
    has_minutes = col("duration_minutes").isNotNull()
    has_seasons = col("num_seasons").isNotNull()
    checks = {
        "bad_date": when(col("date_added").isNull(), col("date_text")),
        "bad_duration": when(~has_minutes & ~has_seasons, col("duration")),
        "duration_in_rating": when(
            col("duration").isNull() & (has_minutes | has_seasons), col("rating")
        ),
        "wrong_unit": when(
            (is_movie() & has_seasons) | (is_tv_show() & has_minutes),
            staging.duration_text(),
        ),
    }
    check_results = titles.withColumns(checks).unpivot(
        [], list(checks), "problem", "raw_text"
    )
    return (
        check_results.where(col("raw_text").isNotNull())
        .groupBy("problem", "raw_text")
        .agg(count("*").alias("n_titles"))
    )


def layer_reconciliation(raw_df: DataFrame) -> DataFrame:
    """Count, per type, the raw rows, dropped duplicates and titles that missing values exclude from an analysis."""
    records = raw_df.select(
        "show_id",
        "type",
        "title",
        "director",
        "country",
        parse_long_date("date_added").isNull().alias("undated"),
        _is_empty(dimension_values("genre")).alias("no_genre"),
    )
    titles = materialize(
        staging.deduplicate_titles_with_counts(records).drop("title", "folded_title")
    )
    no_country = _is_empty(col("countries"))
    return (
        countries.with_countries(titles, countries.get_director_countries(titles))
        .groupBy("type")
        .agg(
            F.sum("n_records").alias("raw_rows"),
            F.sum(col("n_records") - 1).alias("dropped"),
            count("*").alias("titles"),
            count_if("undated").alias("undated"),
            count_if("no_genre").alias("no_genre"),
            count_if(_is_empty(dimension_values("director"))).alias("no_director"),
            count_if(~no_country & col("country").isNotNull()).alias("own_country"),
            count_if(~no_country & col("country").isNull()).alias("borrowed_country"),
            count_if(no_country).alias("no_country"),
        )
    )


def name_variants(staged_df: DataFrame) -> DataFrame:
    """Return dimension values that differ only in case or whitespace, along with their most frequent spelling."""
    dimension_dfs = {
        "genre": title_members(staged_df, "genre"),
        "director": title_members(staged_df, "director"),
        "country": countries.title_countries(staged_df),
    }
    occurrences = union_all(
        df.select(lit(name).alias("dimension"), col(name).alias("value"))
        for name, df in dimension_dfs.items()
    )
    spelling_counts = occurrences.groupBy("dimension", "value").agg(
        count("*").alias("n_titles")
    )
    # The window processes one row per spelling, regardless of how many titles use it.
    variant_window = Window.partitionBy(
        "dimension", fold_case(normalize_whitespace("value"))
    )
    variants = spelling_counts.withColumns(
        {
            "preferred": leader("value", "n_titles").over(variant_window),
            "n_variants": count("*").over(variant_window),
        }
    )
    return variants.where(col("n_variants") > 1).drop("n_variants")


def near_duplicate_titles(staged_df: DataFrame) -> DataFrame:
    """Find title pairs missed by deduplication: same type and release year, with an edit distance of one."""
    titles = staged_df.select(
        "show_id",
        "type",
        "release_year",
        "title",
        fold_case("title").alias("folded_title"),
    )
    return find_one_edit_pairs(
        materialize(titles), "show_id", "folded_title", within=["type", "release_year"]
    ).select(
        *(
            col(f"{side}.{column}").alias(f"{column}_{side}")
            for column in ("show_id", "title")
            for side in "ab"
        )
    )


def _is_empty(values: Column) -> Column:
    return get(values, 0).isNull()
