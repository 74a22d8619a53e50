"""Test reports on a small synthetic catalogue against hand-calculated results."""

from datetime import date

import pytest
from reelmart.models import queries as models
from reelmart.quality import queries as quality
from reelmart.schema import CSV_COLUMNS
from tests.support import make_change, title, make_delete_change, write_data_folder

FIELDS = (
    "director",
    "cast_members",
    "country",
    "listed_in",
    "release_year",
    "date_added",
    "duration",
)
TITLES = {
    "s1": (
        "Ann",
        "Cy, Di, Ann",
        "Peru, Chad",
        "Dramas, Comedies",
        1990,
        "March 7, 2019",
        "90 min",
    ),
    "s2": ("Ann", "Di, Cy, Ann, Ed", "Peru", "Horror", 2000, "2019-03-07", "2 Seasons"),
    "s3": ("Ann, Bo", "Di, Di", None, "Dramas", 2003, "2019-03-07", None),
    "s4": ("Bo", "Cy", "Chad, Peru, Mali", "dramas", 2003, None, "long"),
    "s5": (None, None, None, ",", 2010, "May 1, 2020", "45 min"),
}
TITLE_OVERRIDES = {
    "s3": {"rating": "74 min"},
    "s4": {"type": "TV Show"},
    "s5": {"type": "TV Show"},
}

HEADER = ",".join(CSV_COLUMNS)
EXPORTS = {
    1: [
        HEADER,
        "s1,Movie,A,,,,,2019,,,Dramas,",
        "s2,Movie,B,,,,,2019,,,Dramas,",
        "s3,Movie,C,,,,,2019,,,Dramas,",
    ],
    2: [HEADER, "s9,Short,Refused,,,,,2019,,,Dramas,"],
    4: [
        HEADER,
        's1,Movie,"A",N/A,,,,2019.0,,,Dramas,',
        "s2,Movie,b,,Cy,,,2019,,,Dramas,",
        "s4,Movie,D,,,,,2019,,,X,",
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    raw_records = [
        title(show_id, **dict(zip(FIELDS, values)) | TITLE_OVERRIDES.get(show_id, {}))
        for show_id, values in TITLES.items()
    ]
    lines = [(day, text) for day, file_lines in EXPORTS.items() for text in file_lines]
    descriptions = [None, "first", "second", None]
    return write_data_folder(
        tmp_path_factory.mktemp("worked"),
        raw_titles=[
            *raw_records,
            title("s6", title="TITLE S1", director="Dropped", country="Dropped"),
        ],
        incoming_titles=[
            {"record_id": record_id, "title": name, "rating": "All"}
            for record_id, name in enumerate(["b", "b", "B", "B", "\U0001f3ac é", None])
        ],
        export_lines=[
            {
                "line_id": line_id,
                "export_date": date(2025, 1, day),
                "file_name": "a.csv",
                "line_text": text,
            }
            for line_id, (day, text) in enumerate(lines)
        ],
        title_changes=[
            *(
                make_change(n, "s7", n, description=text, rating="7+" if n else None)
                for n, text in enumerate(descriptions)
            ),
            make_delete_change(4, "s7", minute=4),
            make_change(5, "s7", minute=5, description="back, which is no correction"),
        ],
    )


def test_column_profile_uses_code_points_for_length_and_tie_breaking(spark, data_dir):
    profile = {
        column_name: tuple(stats)
        for column_name, *stats in quality.column_profile(spark, data_dir).collect()
    }

    assert profile.pop("title") == (6, 1, 3, 3, "B", 2)
    assert profile.pop("rating") == (6, 0, 1, 3, "All", 6)
    assert list(profile.values()) == [(6, 6, 0, None, None, 0)] * 10
