"""Tests that incremental jobs match a full rebuild regardless of batching, replays or interruptions."""

from datetime import timedelta
from hashlib import md5

import pytest
from reelmart.incremental.history import build_title_history
from reelmart.models.lineage import get_warehouse_models
from reelmart.models.staging import stage
from reelmart.models.star import title_dimension
from tests.dirty_catalogue import generate_dirty_tables
from tests.support import (
    START_TIME,
    make_change,
    create_input_df,
    rows,
    title,
    make_delete_change,
    write_data_folder,
)

STAR_SCHEMA_TABLES = [
    model.name for model in get_warehouse_models() if model.layer == "marts"
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("dirty"), **generate_dirty_tables(seed=1)
    )


def test_title_history_tracks_validity_intervals_across_hours(spark):
    changes = [
        make_change(1, "s1", minute=5),
        make_change(2, "s1", minute=10, rating="lost"),
        make_change(3, "s1", minute=10, rating="7+"),
        make_change(4, "s1", minute=70, rating="7+"),
        make_change(5, "s1", minute=130, rating="7+"),
        make_change(6, "s1", minute=135, rating="7+", description="new"),
        make_delete_change(7, "s1", minute=200),
        make_delete_change(8, "s1", minute=260),
        make_change(9, "s1", minute=320, type="Short"),
        make_change(10, "s1", minute=380, rating="7+", description="new"),
        make_delete_change(11, "unknown", minute=0),
    ]
    raw_df = create_input_df(spark, "raw_titles", [title("s1"), title("s2")])
    history_df = build_title_history(
        raw_df, create_input_df(spark, "title_changes", changes[::-1] * 2)
    )

    def timestamp_at(minute):
        return START_TIME + timedelta(minutes=minute)

    assert rows(
        history_df.select("show_id", "version_no", "valid_from", "valid_to", "rating")
    ) == [
        ("s1", 1, None, timestamp_at(10), None),
        ("s1", 2, timestamp_at(10), timestamp_at(135), "7+"),
        ("s1", 3, timestamp_at(135), timestamp_at(200), "7+"),
        ("s1", 4, timestamp_at(380), None, "7+"),
        ("s2", 1, None, None, None),
    ]
