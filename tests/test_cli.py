"""End-to-end CLI tests, from loading an export to warehouse maintenance."""

import pyarrow.parquet as pq
import pytest

from reelmart.cli import main
from tests.support import to_arrow_table, make_change, rows, title, write_export


def test_second_export_on_same_day_is_loaded_and_queryable(spark, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "warehouse")
    for genre in ("Westerns", "Musicals, Operas"):
        export_dir = write_export(tmp_path / "export", [title("s1", listed_in=genre)])
        assert main(["--prefix", "daily_", "scheduled", export_dir, warehouse_dir]) == 0

    assert (
        main(
            [
                "--prefix",
                "later_",
                "sql",
                warehouse_dir,
                "SELECT max(genre) FROM later_dim_genre",
            ]
        )
        == 0
    )
    assert "Operas" in capsys.readouterr().out


def test_refresh_check_stream_and_compact(spark, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "warehouse")
    changes_dir = tmp_path / "changes"
    export_dir = write_export(
        tmp_path / "export", [title("s1", date_added="March 7, 2019")]
    )
    changes_dir.mkdir()
    new_show = make_change(1, "s2", minute=0, type="TV Show", date_added="May 9, 2019")
    pq.write_table(
        to_arrow_table("title_changes", [new_show]), changes_dir / "first.parquet"
    )

    assert main(["refresh", export_dir, warehouse_dir]) == 0
    assert main(["check", warehouse_dir, "--today", "2019-03-06"]) == 3
    assert "failed   not_in_future on stg_titles.date_added" in capsys.readouterr().out

    assert main(["stream", "content-mix", str(changes_dir), warehouse_dir]) == 0
    assert main(["compact", warehouse_dir]) == 0
    assert "raw/raw_titles/00000001" in capsys.readouterr().out
    assert rows(spark.sql("SELECT * FROM analysis.content_mix_by_year")) == [
        (2019, 1, 1, 2, 50.0)
    ]


def test_runs_query_by_name(spark, small_data, tmp_path):
    assert (
        main(
            [
                "query",
                "quality.contract_report",
                small_data,
                "--output",
                str(tmp_path / "report"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "report")).count() == 8


def test_error_exit_codes_differ_from_check_failures(spark, tmp_path):
    assert main(["check", str(tmp_path)]) == 1
    assert main(["merge", str(tmp_path / "absent"), str(tmp_path)]) == 4
    with pytest.raises(SystemExit) as exc_info:
        main(["query", "quality.unheard_of", str(tmp_path)])
    assert exc_info.value.code == 4
