"""Append-only load that inserts new titles into the star schema without modifying existing rows.

A *candidate* is the first valid change for an ID that is not in the raw table. It is appended unless
the star schema or an earlier candidate already has the same title and type. All candidates are recorded
in ``new_title_candidates``, so later changes to a rejected ID are also ignored.
"""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelmart.incremental.star_update import titles_sharing_a_director
from reelmart.models import staging, star
from reelmart.models.countries import get_director_countries, fill_countries
from reelmart.models.lists import title_members
from reelmart.operators import checks
from reelmart.operators.ranking import first_per_group
from reelmart.operators.sets import anti_join_large_table, union_all
from reelmart.quality.contract import filter_valid_changes
from reelmart.quality.suite import bridge_checks
from reelmart.schema import STAR_DIMENSIONS, TITLE_COLUMNS
from reelmart.session import run_concurrently
from reelmart.sources.journal import Journal
from reelmart.sources.scratch import materialize, scratch_scope
from reelmart.sources.warehouse import Warehouse

ARRIVAL_ORDER = ("extracted_at", "change_id")

_INITIAL_WATERMARK = "0001-01-01 00:00:00"


def load_new_titles(warehouse: Warehouse, extract: DataFrame) -> None:
    """Append new titles from the unprocessed part of ``extract``.

    A journal in the warehouse records each load's ``extracted_at`` watermark. An interrupted load is
    resumed first; its writes are tagged to make them idempotent. Each load rereads rows at the previous
    watermark, since late-arriving rows may have the same timestamp.
    """
    journal = Journal(warehouse.spark, f"{warehouse.root}/loads/new_titles")
    watermark = _run_pending_loads(warehouse, extract, journal)
    max_extracted_at = (
        extract.agg(F.max("extracted_at").cast("string")).first()[0]
        or _INITIAL_WATERMARK
    )
    with scratch_scope(warehouse.spark):
        has_late_rows = (
            max_extracted_at == watermark
            and not _get_first_unseen_changes(
                warehouse,
                _filter_by_extracted_at(extract, max_extracted_at, max_extracted_at),
            ).isEmpty()
        )
    if max_extracted_at > watermark or has_late_rows or not journal.entries():
        journal.record("planned", max_extracted_at)
        _run_pending_loads(warehouse, extract, journal)


def get_appended_titles(warehouse: Warehouse) -> DataFrame:
    """Return the ``dim_title`` rows added by append-only loads, each with its source ``change_id``."""
    appended = (
        warehouse.read("new_title_candidates")
        .where("appended")
        .select("show_id", "change_id")
    )
    return warehouse.read("dim_title").join(appended, "show_id")


def _run_pending_loads(
    warehouse: Warehouse, extract: DataFrame, journal: Journal
) -> str:
    """Run all planned but unfinished loads and return the latest watermark."""
    watermarks = [
        _INITIAL_WATERMARK,
        *(end_time for event, end_time in journal.entries() if event == "planned"),
    ]
    n_finished = sum(event == "finished" for event, _ in journal.entries())
    for load_no, (start_time, end_time) in list(
        enumerate(pairwise(watermarks), start=1)
    )[n_finished:]:
        with scratch_scope(warehouse.spark):
            _load_batch(
                warehouse,
                _filter_by_extracted_at(extract, start_time, end_time),
                load_no,
            )
        journal.record("finished", end_time)
    return watermarks[-1]


def _filter_by_extracted_at(extract: DataFrame, *bounds: str) -> DataFrame:
    return extract.where(
        col("extracted_at").between(
            *(lit(bound).cast("timestamp_ntz") for bound in bounds)
        )
    )


def _load_batch(warehouse: Warehouse, changes: DataFrame, load_no: int) -> None:
    tag = f"load-{load_no}"
    candidates_table = warehouse.table("new_title_candidates")
    candidates_table.append(
        _get_new_candidates(warehouse, changes).withColumn("load_no", lit(load_no)), tag
    )
    titles = staging.parse_measures(
        candidates_table.read().where((col("load_no") == load_no) & col("appended"))
    )
    warehouse.table("dim_title").append(star.title_dimension(titles), tag)
    director_bridge = warehouse.read("bridge_title_director")

    def append_members(dimension: str) -> None:
        pairs = title_members(titles, dimension)
        members = materialize(star.member_dimension(pairs, dimension))
        dimension_table = warehouse.table(f"dim_{dimension}")
        dimension_table.append(
            anti_join_large_table(members, dimension_table.read(), f"{dimension}_key"),
            tag,
        )
        if dimension == "country":
            # Impute countries only from the raw table, so the result does not depend on batch boundaries.
            titles_without_country = titles.where(col("country").isNull())
            reference_titles = titles_sharing_a_director(
                titles_without_country, director_bridge, warehouse.read("raw_titles")
            )
            pairs = fill_countries(
                titles, get_director_countries(reference_titles), "show_id"
            )
        warehouse.table(f"bridge_title_{dimension}").append(
            star.bridge(pairs, dimension), tag
        )

    run_concurrently(warehouse.spark, append_members, STAR_DIMENSIONS)
    checks.require_checks_pass(bridge_checks(), warehouse.read)


def _get_first_unseen_changes(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Return the first valid, non-delete change for each previously unseen ID."""
    first_changes = first_per_group(
        filter_valid_changes(changes).where(~col("is_deleted")),
        ["show_id"],
        ARRIVAL_ORDER,
    )
    existing_tables = [
        table
        for table in map(warehouse.table, ("raw_titles", "new_title_candidates"))
        if table.exists()
    ]
    existing_ids = union_all(
        table.read().select("show_id") for table in existing_tables
    )
    return anti_join_large_table(materialize(first_changes), existing_ids, "show_id")


def _get_new_candidates(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    dedup_key = staging.title_dedup_key().alias("identity")
    candidates = materialize(
        _get_first_unseen_changes(warehouse, changes).select("*", dedup_key)
    )

    deduplicated = first_per_group(candidates, ["identity"], ARRIVAL_ORDER).select(
        "show_id", "identity"
    )
    to_append = anti_join_large_table(
        deduplicated, warehouse.read("dim_title").select(dedup_key), "identity"
    )
    joined = candidates.drop("identity").join(to_append, "show_id", "left")
    return joined.select(
        "change_id", *TITLE_COLUMNS, col("identity").isNotNull().alias("appended")
    )
