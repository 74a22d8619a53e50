"""Tests for the ML models, evaluated on held-out titles or against exhaustive search."""

import hashlib
import math
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest

from reelmart.learning import queries
from tests.dirty_catalogue import generate_dirty_tables
from tests.support import expected_rows, title, write_data_folder


def is_held_out(show_id):
    return hashlib.md5(show_id.encode()).hexdigest()[0] in "012"


def group_by_split(predictions_df):
    splits = defaultdict(list)
    for row in predictions_df.collect():
        assert row.split == (
            "unlabelled"
            if row.label is None
            else "test" if is_held_out(row.show_id) else "train"
        )
        splits[row.split].append(row)
    return splits


def read_genre_sets(data_dir):
    genres_by_title = defaultdict(set)
    for show_id, genre in expected_rows(data_dir, "title_genres"):
        genres_by_title[show_id].add(genre)
    return genres_by_title


@pytest.fixture(scope="module")
def secret_labels(tmp_path_factory):
    """Write dirty titles whose held-out rows have sentinel labels and features, to detect data leakage."""
    sentinel_values = dict.fromkeys(
        ["country", "listed_in", "rating", "director", "description"], "Secret"
    )
    records = [
        (
            record | sentinel_values | {"duration": "5000 min"}
            if is_held_out(record["show_id"])
            else record
        )
        for record in generate_dirty_tables(seed=4)["raw_titles"]
    ]
    return write_data_folder(tmp_path_factory.mktemp("secret"), raw_titles=records)


@pytest.fixture(scope="module")
def nothing_to_learn(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("blank"), raw_titles=[title("s1", listed_in=",")]
    )


def test_genre_clustering_reduces_within_cluster_variance(spark, sample_data):
    def sum_squared_errors(genre_sets):
        counts = Counter(genre for genres in genre_sets for genre in genres)
        return sum(count * (1 - count / len(genre_sets)) for count in counts.values())

    genres_by_title = read_genre_sets(sample_data)
    assignments = queries.title_segments(spark, sample_data).collect()
    clusters = defaultdict(list)
    for row in assignments:
        clusters[row.segment].append(frozenset(genres_by_title[row.show_id]))

    assert sorted(row[:2] for row in assignments) == sorted(
        (show_id, len(genres)) for show_id, genres in genres_by_title.items()
    )
    assert set(clusters) == set(range(8))
    assert sum(len(set(genre_sets)) for genre_sets in clusters.values()) == len(
        set(map(frozenset, genres_by_title.values()))
    )
    assert sum(map(sum_squared_errors, clusters.values())) <= 0.7 * sum_squared_errors(
        genres_by_title.values()
    )


@pytest.mark.parametrize("lists", [[], ["Dramas"], ["Dramas", "Comedies", "Dramas,"]])
def test_small_inputs_get_one_cluster_per_distinct_genre_set(spark, tmp_path, lists):
    records = [title(f"s{i}", listed_in=genres) for i, genres in enumerate(lists)]
    data_dir = write_data_folder(tmp_path, raw_titles=records)
    cluster_ids = [
        row.segment for row in queries.title_segments(spark, data_dir).collect()
    ]

    assert len(cluster_ids) == len(lists)
    assert len(set(cluster_ids)) == len({genres.strip(",") for genres in lists})


def collect_unit_vectors(vectors_df):
    return {
        show_id: np.array(vector) / np.linalg.norm(vector)
        for show_id, vector in vectors_df.collect()
    }
