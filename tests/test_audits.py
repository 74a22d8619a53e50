"""Tests for audits and reports, using small inputs with hand-computed expected results."""

from datetime import date

from reelmart.models.staging import stage
from reelmart.quality import audits
from reelmart.quality.backfill_accuracy import score_backfill
from reelmart.quality.drift import delivery_drift
from reelmart.reports.breakdowns import catalogue_cube
from reelmart.reports.growth import forecast_additions, monthly_catalogue_growth
from tests.support import assert_same_rows, create_input_df, rows, title


def titles(spark, *row_overrides):
    return create_input_df(
        spark,
        "raw_titles",
        [title(f"s{i}", **overrides) for i, overrides in enumerate(row_overrides)],
    )


def test_dropped_duplicates_are_classified_as_copy_conflict_or_other_year(spark):
    row_overrides = [{}, {"title": "ECHO"}, {"description": ""}, {"release_year": 1950}]
    dropped_df = audits.dropped_duplicates(
        titles(spark, *({"title": "Echo"} | overrides for overrides in row_overrides))
    )

    assert rows(dropped_df.select("show_id", "kept_show_id", "kind")) == [
        ("s1", "s0", "copy"),
        ("s2", "s0", "conflict"),
        ("s3", "s0", "other_year"),
    ]


def test_near_duplicate_detection_compares_full_titles(spark):
    prefix = "la " * 2000
    names = [prefix + "Straße", prefix + "STRASE", prefix + "Srtase", "Straße"]
    pairs_df = audits.near_duplicate_titles(
        titles(spark, *({"title": name} for name in names))
    )

    assert rows(pairs_df.select("show_id_a", "show_id_b")) == [("s0", "s1")]


def test_held_out_title_is_excluded_from_its_own_backfill(spark):
    director_countries = [
        ("Ann", "Chad"),
        ("Ann", "Peru"),
        ("Ann", "Peru"),
        ("Ann", "Peru"),
        ("Bo", "Japan"),
    ]
    scores_df = score_backfill(
        titles(
            spark,
            *(
                {"director": name, "country": country}
                for name, country in director_countries
            ),
        )
    )

    assert rows(scores_df) == [
        ("most_frequent", 5, 4, 3, 0.75),
        ("smallest", 5, 4, 0, 0.0),
    ]


def test_drift_detects_translated_country_names(spark):
    stored_df = titles(spark, {"country": "Chad"}, {"country": "Peru"})
    incoming_df = titles(
        spark,
        *({"country": country} for country in ("Tchad", "Tschad", "Peru", "Peru")),
    )

    drift = {
        attribute: metrics
        for attribute, *metrics in delivery_drift(stored_df, incoming_df).collect()
    }

    assert drift.pop("country") == [0.5, 0.5, "Chad"]
    assert {distance for distance, *_ in drift.values()} == {0.0}


def test_cube_subtotals_do_not_double_count_multi_valued_titles(spark):
    staged_df = stage(
        titles(
            spark,
            {"listed_in": "A, B", "country": "X, Y", "duration": "90 min"},
            {"listed_in": "A"},
        )
    )
    cells = {
        (genre, country): totals
        for title_type, genre, country, *totals in catalogue_cube(staged_df).collect()
        if title_type
    }

    assert len(cells) == 9
    assert cells[None, None] == cells["A", None] == [2, 90]
    assert cells[None, "X"] == cells["B", "Y"] == [1, 90]


def test_growth_and_forecast_include_months_without_additions(spark):
    additions = [("November 30, 2019", "TV Show"), *[("January 1, 2020", "Movie")] * 5]
    staged_df = stage(
        titles(
            spark,
            *(
                {"date_added": date_added, "type": title_type}
                for date_added, title_type in additions
            ),
        )
    )

    assert rows(monthly_catalogue_growth(staged_df)) == [
        (date(2019, 11, 1), 1, 1, 1.0),
        (date(2019, 12, 1), 0, 1, 1.0),
        (date(2020, 1, 1), 5, 6, 1 / 6),
    ]
    assert_same_rows(
        forecast_additions(staged_df, horizon=2),
        [("Dramas", date(2020, 2, 1), 6.0), ("Dramas", date(2020, 3, 1), 8.0)],
    )


def test_forecast_is_constant_with_one_month_of_history(spark):
    staged_df = stage(titles(spark, {"date_added": "May 9, 2019"}))
    assert [row.forecast for row in forecast_additions(staged_df).collect()] == [
        1.0
    ] * 12
