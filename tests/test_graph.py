"""Tests for graph operators against pure-Python references, including long chains and hubs that need salting."""

import random
from collections import defaultdict

import pytest

from reelmart.networks.collaboration import (
    backfill_until_stable,
    collaboration_distance,
)
from reelmart.operators import graph
from reelmart.operators.skew import MIN_HOT_KEY_ROWS
from reelmart.session import create_report_df
from tests.support import (
    assert_same_rows,
    measure_shuffle_bytes,
    create_input_df,
    rows,
    title,
)

HUB_EDGES = [(0, spoke) for spoke in range(1, 2 * MIN_HOT_KEY_ROWS)]


def create_edges_df(spark, edges):
    return create_report_df(spark, edges, "src bigint, dst bigint")


def test_connected_components_finds_hub_long_chain_and_pair(spark):
    chain = [(vertex, vertex + 1) for vertex in range(10_000, 10_500)]
    edges_df = create_edges_df(spark, [*HUB_EDGES, *chain, (-1, -2), (-2, -1)])
    components = defaultdict(set)
    for vertex, component in graph.connected_components(edges_df).collect():
        components[component].add(vertex)

    assert sorted(components.values(), key=min) == [
        {-1, -2},
        set(range(len(HUB_EDGES) + 1)),
        set(range(10_000, 10_501)),
    ]


def test_page_rank_matches_reference_implementation(spark):
    rng = random.Random(0)
    edges = (
        HUB_EDGES
        + [(rng.randrange(50), rng.randrange(3000)) for _ in range(500)]
        + [(7, 7), (1, 0)]
    )
    neighbours = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            neighbours[src].add(dst)
            neighbours[dst].add(src)
    scores = dict.fromkeys(neighbours, 1.0)
    for _ in range(6):
        scores = {
            v: 0.15 + 0.85 * sum(scores[n] / len(neighbours[n]) for n in neighbours[v])
            for v in neighbours
        }

    actual = graph.page_rank(
        create_edges_df(spark, edges), iterations=6, damping=0.85
    ).collect()

    assert_same_rows(
        actual,
        [(vertex, len(neighbours[vertex]), score) for vertex, score in scores.items()],
    )
    assert sum(row.score for row in actual) == pytest.approx(len(actual))


@pytest.mark.parametrize(
    "edges",
    [
        [],
        [(1, 2), (2, 3)],
        [*HUB_EDGES, *((-1, spoke) for spoke in range(1500)), (5, 6)],
    ],
)
def test_page_rank_handles_empty_graph_fewer_vertices_than_blocks_and_adjacent_hubs(
    spark, edges
):
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    scores = dict.fromkeys(neighbours, 1.0)
    for _ in range(3):
        scores = {
            v: 0.15 + 0.85 * sum(scores[n] / len(neighbours[n]) for n in neighbours[v])
            for v in neighbours
        }

    actual = graph.page_rank(
        create_edges_df(spark, edges), iterations=3, damping=0.85
    ).collect()

    assert_same_rows(
        actual,
        [(vertex, len(neighbours[vertex]), score) for vertex, score in scores.items()],
    )


def test_page_rank_iteration_shuffles_at_most_one_value_per_edge_endpoint(spark):
    rng, n_edges = random.Random(0), 60_000
    edges_df = create_edges_df(
        spark, [(rng.randrange(20_000), rng.randrange(20_000)) for _ in range(n_edges)]
    )

    def measure_page_rank_shuffle(iterations):
        return measure_shuffle_bytes(
            spark, lambda: graph.page_rank(edges_df, iterations, 0.85)
        )

    assert (
        0
        < (measure_page_rank_shuffle(5) - measure_page_rank_shuffle(2)) / 3
        < 2 * n_edges * 9
    )


def test_collaboration_distance_counts_hops_from_hub_director(spark):
    director_lists = [f"Hub, D{spoke}" for _, spoke in HUB_EDGES] + [
        "D1, Ann, Bo",
        "Bo, Cy",
        "Cy, Ann",
        "Cy, Di",
        "Eve, Flo",
        "Gus",
    ]
    staged_df = create_input_df(
        spark,
        "raw_titles",
        [
            title(f"s{i}", director=directors)
            for i, directors in enumerate(director_lists)
        ],
    )

    distances = dict(collaboration_distance(staged_df).collect())

    expected = {
        "Hub": 0,
        "Ann": 2,
        "Bo": 2,
        "Cy": 3,
        "Di": 4,
        "Eve": None,
        "Flo": None,
        "Gus": None,
    }
    assert distances == expected | {f"D{spoke}": 1 for _, spoke in HUB_EDGES}


def test_backfill_propagates_countries_without_updating_filled_titles(spark):
    records = [
        title("own1", director="Ann", country="Peru,"),
        title("own2", director="Eve", country="Chad"),
        title("s1", director="Ann, Bo"),
        title("s2", director="Bo, Cy, Di"),
        title("s3", director="Cy, Eve"),
        title("s4", director="Di"),
        title("blank", director="Ann, Flo", country=","),
        title("unreached", director="Flo"),
    ]
    assert rows(
        backfill_until_stable(create_input_df(spark, "raw_titles", records))
    ) == [
        ("s1", "Peru", 1),
        ("s2", "Chad", 2),
        ("s2", "Peru", 2),
        ("s3", "Chad", 1),
        ("s4", "Chad", 3),
    ]
