"""SCD Type 2 history of catalogue records, preserving the versions that a full reload would lose."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, desc, lit, struct, when

from reelmart.functions.keys import fingerprint
from reelmart.operators.ranking import first_per_group
from reelmart.operators.versions import build_version_periods
from reelmart.quality.contract import filter_valid_changes
from reelmart.schema import TITLE_COLUMNS

TRACKED_COLUMNS = ("title", "director", "country", "rating", "listed_in")


def build_title_history(
    raw: DataFrame, changes: DataFrame, tracked_columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Return one row per ID and version, with its validity period and ``tracked_columns``.

    The raw row is the initial version and has no start time. A change to any of the twelve title
    columns opens a new version, and a delete closes the current one. If changes to an ID share a
    timestamp, only the one with the highest ``change_id`` applies.
    """
    changes = filter_valid_changes(changes)
    changed_ids = changes.select("show_id").distinct()
    row_hash = fingerprint(*TITLE_COLUMNS)
    initial_versions = raw.join(changed_ids, "show_id", "left_semi").select(
        "show_id",
        lit(None).cast("timestamp_ntz").alias("at"),
        row_hash.alias("state"),
        *tracked_columns,
    )
    events = changes.withColumns(
        {"at": col("changed_at"), "state": when(~col("is_deleted"), row_hash)}
    )
    events = first_per_group(events, ["show_id", "at"], [desc("change_id")]).select(
        *initial_versions.columns
    )
    versions = build_version_periods(
        initial_versions.unionByName(events), "show_id", tracked_columns
    )
    unchanged = raw.join(changed_ids, "show_id", "left_anti").withColumn(
        "version_no", lit(1)
    )
    return versions.unionByName(
        unchanged.select("show_id", "version_no", *tracked_columns),
        allowMissingColumns=True,
    )


def count_column_corrections(versions: DataFrame) -> DataFrame:
    """Count the corrections that filled, cleared or rewrote each tracked column in the stored history.

    A correction is a version that starts exactly when the previous one ends, so reinserts after a delete are excluded.
    """
    tracked_columns = [
        name for name in versions.columns if name in TITLE_COLUMNS and name != "show_id"
    ]
    old_versions = versions.select(
        "show_id", col("valid_to").alias("at"), struct(*tracked_columns).alias("old")
    )
    new_versions = versions.select(
        "show_id", col("valid_from").alias("at"), struct(*tracked_columns).alias("new")
    )

    def classify_change(name: str) -> Column:
        old, new = col("old")[name], col("new")[name]
        kind = (
            when(old.isNull(), "filled")
            .when(new.isNull(), "cleared")
            .otherwise("rewritten")
        )
        return when(~old.eqNullSafe(new), kind).alias(name)

    corrections = old_versions.join(new_versions, ["show_id", "at"]).select(
        *map(classify_change, tracked_columns)
    )
    return (
        corrections.unpivot([], tracked_columns, "column_name", "kind")
        .where(col("kind").isNotNull())
        .groupBy("column_name")
        .agg(
            *(
                count_if(col("kind") == kind).alias(f"n_{kind}")
                for kind in ("filled", "cleared", "rewritten")
            )
        )
    )
