"""Streaming jobs for title change events.

Events may be duplicated or arrive arbitrarily late. None of these jobs uses a watermark, so their
results do not depend on arrival order or micro-batch boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from reelmart.incremental.raw_update import RECENCY, RawUpdate
from reelmart.incremental.star_update import apply_update
from reelmart.models import analyses, staging
from reelmart.models.countries import (
    BACKFILL_COLUMNS,
    get_director_countries,
    fill_countries,
)
from reelmart.operators.sets import union_all
from reelmart.quality import contract
from reelmart.sources.warehouse import Warehouse
from reelmart.streaming.runner import start, start_upserts

LATE_ARRIVAL_THRESHOLD = "INTERVAL 24 HOURS"

LATEST_COLUMNS = (
    "type",
    "title",
    "release_year",
    "date_added",
    "duration_minutes",
    "num_seasons",
)


def validate_changes(
    changes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Deduplicate changes and route them to ``accepted_changes``, or to ``quarantined_changes`` with ``reasons``."""
    validated_df = changes.dropDuplicates(["change_id"]).withColumn(
        "reasons", contract.reasons(contract.change_violation_conditions())
    )
    is_valid = col("reasons").isNull()

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        warehouse.table("accepted_changes").append(
            batch_df.where(is_valid).drop("reasons"), tag
        )
        warehouse.table("quarantined_changes").append(batch_df.where(~is_valid), tag)

    return start(validated_df, warehouse, "accepted_changes", write_batch, every)


def keep_latest_titles(
    changes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Clean the latest valid change for each ``show_id`` and upsert it into ``latest_titles``.

    Deletes are retained as tombstones with null values so that an older change cannot restore the title.
    """
    value_columns = (
        when(~col("is_deleted"), col(column)).alias(column) for column in LATEST_COLUMNS
    )
    latest_df = (
        staging.parse_measures(contract.filter_valid_changes(changes))
        .groupBy("show_id")
        .agg(
            max_by(
                struct("change_id", "is_deleted", *value_columns), struct(*RECENCY)
            ).alias("latest")
        )
    )
    return start_upserts(
        latest_df.select("show_id", "latest.*"), warehouse, "latest_titles", every
    )


def count_daily_changes(
    changes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain counts of changes, deletes, distinct titles and late arrivals per change date in ``daily_changes``.

    Deduplicating by date and ``show_id`` gives exact title counts without storing a day's IDs in one state row.
    """
    dated_df = changes.withColumn("change_date", col("changed_at").cast("date"))
    is_late = col("extracted_at") > col("changed_at") + expr(LATE_ARRIVAL_THRESHOLD)
    events_df = dated_df.select(
        "change_date", "change_id", "is_deleted", is_late.alias("is_late")
    )
    titles_df = dated_df.select("change_date", "show_id").where(
        col("show_id").isNotNull()
    )
    daily_counts_df = (
        events_df.dropDuplicates(["change_id"])
        .unionByName(titles_df.dropDuplicates(), allowMissingColumns=True)
        .groupBy("change_date")
        .agg(
            count("change_id").alias("n_changes"),
            count_if("is_deleted").alias("n_deletes"),
            count("show_id").alias("n_titles"),
            count_if("is_late").alias("n_late"),
        )
    )
    return start_upserts(daily_counts_df, warehouse, "daily_changes", every)


def assign_countries(
    changes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append the original or backfilled countries of each valid change to ``change_countries``.

    Missing countries are filled from the ``director_country`` lookup table. If it does not exist, it is
    built once from the raw table and persisted, so it stays consistent across restarts.
    """
    lookup_table = warehouse.table("director_country")
    if not lookup_table.exists():
        lookup_table.replace(
            get_director_countries(staging.stage(warehouse.read("raw_titles")))
        )
    titles_df = (
        contract.filter_valid_changes(changes)
        .where(~col("is_deleted"))
        .select("change_id", *BACKFILL_COLUMNS)
    )

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        countries_df = fill_countries(
            batch_df, lookup_table.read(), "change_id", "show_id"
        )
        warehouse.table("change_countries").append(
            countries_df.select("change_id", "country", "show_id", "borrowed"), tag
        )

    return start(
        titles_df.dropDuplicates(["change_id"]),
        warehouse,
        "change_countries",
        write_batch,
        every,
    )


def maintain_content_mix(
    changes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Merge changes into the raw table and any stored star, and keep ``content_mix_by_year`` in step.

    Each batch takes the titles that it affects out of the stored counts and adds them as they now are.
    """
    mix_table = warehouse.table("content_mix_by_year")
    if not mix_table.exists():
        mix_table.replace(
            analyses.with_tv_share(
                analyses.count_yearly_additions(
                    staging.stage(warehouse.read("raw_titles"))
                )
            )
        )

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        update = RawUpdate(warehouse, batch_df)
        old_counts_df = analyses.count_yearly_additions(update.staged.before)
        count_dfs = [
            mix_table.read().select(*old_counts_df.columns),
            old_counts_df.withColumns(
                {column: -col(column) for column in analyses.CONTENT_MIX_COUNT_COLUMNS}
            ),
            analyses.count_yearly_additions(update.staged.after),
        ]
        sum_exprs = (
            F.sum(column).alias(column) for column in analyses.CONTENT_MIX_COUNT_COLUMNS
        )
        totals_df = union_all(count_dfs).groupBy("year_added").agg(*sum_exprs)
        mix_table.replace(
            analyses.with_tv_share(totals_df.where(col("total_added") > 0)), tag
        )
        apply_update(warehouse, update)

    return start(
        changes, warehouse, "content_mix_by_year", write_batch, every, stateful=False
    )
