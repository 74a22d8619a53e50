"""Test that streaming jobs match batch results given incremental input and a crash between micro-batches."""

import shutil

import pyarrow.parquet as pq
import pytest
from reelmart.sources.inputs import INPUT_SCHEMAS, read_input
from reelmart.streaming import changes
from reelmart.streaming.landing import load_landing_files
from reelmart.streaming.runner import STATE_STORE_SETTINGS, read_parquet_stream, start
from reelmart.streaming.titles import keep_survivors
from tests.dirty_catalogue import generate_dirty_tables
from tests.support import (
    to_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    crash_before_writing,
    expected_rows,
    read_records,
    rows,
    title,
    write_data_folder,
    write_export,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("dirty"), **generate_dirty_tables(seed=2)
    )


@pytest.fixture
def run_with_crash(spark, warehouse, data_dir, tmp_path):
    """Return a runner that feeds a job a table in three parts, crashes it on the second batch and restarts it."""
    warehouse.table("raw_titles").replace(read_input(spark, data_dir, "raw_titles"))

    def run(job, source, crash_at):
        def write_part_and_run(part):
            pq.write_table(
                to_arrow_table(source, read_records(data_dir, source)[part::3]),
                tmp_path / f"{part}.parquet",
            )
            job(
                read_parquet_stream(spark, str(tmp_path), INPUT_SCHEMAS[source]),
                warehouse.reopened(),
            ).awaitTermination()

        write_part_and_run(2)
        with crash_before_writing(crash_at):
            write_part_and_run(1)
        write_part_and_run(0)

    return run


def test_each_change_is_accepted_or_quarantined_exactly_once(
    run_with_crash, warehouse, data_dir
):
    run_with_crash(
        changes.validate_changes, "title_changes", crash_at="quarantined_changes"
    )

    stored_df = warehouse.read("accepted_changes").unionByName(
        warehouse.read("quarantined_changes"), True
    )
    expected = [
        (change_id, reasons)
        for change_id, *_, reasons in expected_rows(data_dir, "stream_validate_changes")
    ]
    assert_same_rows(stored_df.select("change_id", "reasons"), expected)


def test_out_of_order_change_does_not_overwrite_newer_record(
    run_with_crash, warehouse, data_dir
):
    run_with_crash(
        changes.keep_latest_titles, "title_changes", crash_at="latest_titles"
    )
    assert_matches_sql(
        warehouse.read("latest_titles"), data_dir, "stream_upsert_titles"
    )


def test_late_changes_update_daily_aggregates(run_with_crash, warehouse, data_dir):
    run_with_crash(
        changes.count_daily_changes, "title_changes", crash_at="daily_changes"
    )
    assert_matches_sql(
        warehouse.read("daily_changes"), data_dir, "stream_daily_changes"
    )


def test_countries_are_assigned_once_per_change(run_with_crash, warehouse, data_dir):
    run_with_crash(
        changes.assign_countries, "title_changes", crash_at="change_countries"
    )
    assert_matches_sql(
        warehouse.read("change_countries"), data_dir, "stream_country_backfill"
    )


@pytest.mark.parametrize("crash_at", ["raw_titles", "applied_changes"])
def test_content_mix_counts_replayed_batch_once(
    run_with_crash, warehouse, data_dir, crash_at
):
    run_with_crash(changes.maintain_content_mix, "title_changes", crash_at)
    assert_matches_sql(
        warehouse.read("content_mix_by_year"), data_dir, "stream_content_mix"
    )


def test_deduplication_keeps_smallest_id_across_batches(
    run_with_crash, warehouse, data_dir
):
    run_with_crash(keep_survivors, "raw_titles", crash_at="surviving_titles")
    assert_matches_sql(
        warehouse.read("surviving_titles").drop("folded_title"),
        data_dir,
        "stream_dedup_titles",
    )


def test_loads_only_valid_files_exactly_once(warehouse, tmp_path):
    write_export(
        tmp_path / "export_date=2025-01-02",
        [title("s1", description="two\nlines"), title("s1")],
        "a b.csv",
    )
    write_export(
        tmp_path / "export_date=2025-01-02",
        [title("s2"), title(None, type="Short")],
        "invalid.csv",
    )
    with crash_before_writing("landed_files"):
        load_landing_files(str(tmp_path), warehouse).awaitTermination()

    write_export(tmp_path / "export_date=2025-01-01", [title("s3")], "late.csv")
    write_export(
        tmp_path / "export_date=2025-01-01", [], "narrow.csv", header=["show_id"]
    )
    load_landing_files(str(tmp_path), warehouse.reopened()).awaitTermination()

    assert rows(warehouse.read("landed_titles").select("show_id")) == [
        ("s1",),
        ("s1",),
        ("s3",),
    ]
    assert rows(warehouse.read("landed_files").drop("export_date")) == [
        ("a b.csv", True, 2, 0, True),
        ("invalid.csv", True, 2, 1, False),
        ("late.csv", True, 1, 0, True),
        ("narrow.csv", False, 0, 0, False),
    ]


def test_empty_and_hidden_files_are_logged_once_as_not_loaded(warehouse, tmp_path):
    partition_dir = tmp_path / "export_date=2025-01-02"
    write_export(partition_dir, [title("s1")], "_b.csv")
    load_landing_files(str(tmp_path), warehouse).awaitTermination()
    (partition_dir / "empty.csv").touch()
    write_export(partition_dir, [title("s2")], "{a}[1] 100%.csv")
    load_landing_files(str(tmp_path), warehouse).awaitTermination()

    assert rows(warehouse.read("landed_files").drop("export_date")) == [
        ("_b.csv", False, 0, 0, False),
        ("empty.csv", False, 0, 0, False),
        ("{a}[1] 100%.csv", True, 1, 0, True),
    ]


def test_running_query_processes_backlog_in_bounded_batches(spark, warehouse, tmp_path):
    for i in range(3):
        pq.write_table(
            to_arrow_table("raw_titles", [title(f"s{i}")]), tmp_path / f"{i}.parquet"
        )
    stream_df = read_parquet_stream(
        spark, str(tmp_path), INPUT_SCHEMAS["raw_titles"], max_bytes_per_batch=1
    )
    batches = []

    query = start(
        stream_df,
        warehouse,
        "backlog",
        lambda batch_df, tag: batches.append((tag, batch_df.count())),
        "1 second",
    )
    query.processAllAvailable()
    query.stop()

    assert batches == [("batch-0", 1), ("batch-1", 1), ("batch-2", 1)]
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_SETTINGS)
