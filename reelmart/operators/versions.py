"""Build versioned records with validity periods (SCD Type 2) from an event log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    unix_date,
    when,
)

from reelmart.sources.scratch import materialize

_MIN_HOUR_SENTINEL = -(2**62)


def build_version_periods(
    events: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Return one row per ``key`` and ``version_no``, with ``valid_from``, ``valid_to`` and ``value_columns``.

    Each event has a timestamp ``at``, unique per key and null for an unbounded start, and a ``state``
    that is null for a delete. Events that do not change the state are ignored. Every other event closes
    the current version and, unless it is a delete, opens a new one.

    Partitioning windows by key alone would put a hot key's entire log in one task. Events are instead
    partitioned by key and hour, and one summary row per hour carries state across hours.
    """
    hour = unix_date(col("at").cast("date")).cast("bigint") * 24 + F.hour("at")
    hour_window = Window.partitionBy(key, "hour").orderBy("at")
    flagged_events = events.withColumn(
        "hour", coalesce(hour, lit(_MIN_HOUR_SENTINEL))
    ).withColumns(
        {
            "is_first": row_number().over(hour_window) == 1,
            "repeats": col("state").eqNullSafe(lag("state").over(hour_window)),
        }
    )
    candidates = materialize(flagged_events.where(col("is_first") | ~col("repeats")))

    state_changes = candidates.join(
        _summarize_hours(candidates, key), [key, "hour"]
    ).where(~col("is_first") | col("first_takes_effect"))
    versions = state_changes.withColumns(
        {
            "version_no": (
                col("earlier_versions") + count("state").over(hour_window)
            ).cast("int"),
            "valid_to": coalesce(lead("at").over(hour_window), "next_at"),
        }
    )
    upserts = versions.where(col("state").isNotNull())
    return upserts.select(
        key, "version_no", col("at").alias("valid_from"), "valid_to", *value_columns
    )


def _summarize_hours(candidates: DataFrame, key: str) -> DataFrame:
    """Compute the cross-hour context for each key and hour. Only an hour's first candidate can be a no-op."""
    is_first = col("is_first")
    hourly_df = candidates.groupBy(key, "hour").agg(
        F.max(when(is_first, col("state"))).alias("first_state"),
        max_by("state", struct("at")).alias("last_state"),
        F.min("at").alias("first_at"),
        F.min(when(~is_first, col("at"))).alias("second_at"),
        count("state").alias("n_opened"),
        count(when(~is_first, col("state"))).alias("n_opened_after_first"),
    )
    key_window = Window.partitionBy(key).orderBy("hour")
    earlier_hours_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    later_hours_window = (
        Window.partitionBy(key)
        .orderBy(desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hourly_df = hourly_df.withColumn(
        "first_takes_effect",
        ~col("first_state").eqNullSafe(lag("last_state").over(key_window)),
    )
    n_new_versions = when(col("first_takes_effect"), col("n_opened")).otherwise(
        col("n_opened_after_first")
    )
    first_change_at = when(col("first_takes_effect"), col("first_at")).otherwise(
        col("second_at")
    )
    return hourly_df.select(
        key,
        "hour",
        "first_takes_effect",
        coalesce(F.sum(n_new_versions).over(earlier_hours_window), lit(0)).alias(
            "earlier_versions"
        ),
        F.min(first_change_at).over(later_hours_window).alias("next_at"),
    )
