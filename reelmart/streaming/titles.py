"""Streaming deduplication of raw titles."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelmart.models.staging import deduplicate_titles_with_counts
from reelmart.sources.warehouse import Warehouse
from reelmart.streaming.runner import start_upserts


def keep_survivors(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert deduplicated titles and their record counts into ``surviving_titles``.

    As in the batch job, the record with the smallest ID is retained, regardless of arrival order.
    """
    deduplicated_df = deduplicate_titles_with_counts(
        raw.select("show_id", "type", "title", "release_year")
    )
    return start_upserts(deduplicated_df, warehouse, "surviving_titles", every)
