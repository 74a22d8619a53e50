import random
import re

import numpy as np
import pytest
import xxhash

from reelmart.llm import queries
from reelmart.llm.gray_index import find_spanning_edges
from reelmart.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tests.llm.support import (
    evaluate_column,
    documents,
    preserves_conflicting_columns,
    make_edge_case_documents,
    generate_text,
    records,
    table,
    with_conflicting_columns,
)
from tests.support import rows


def plain_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match.group().lower(), text or ""),
    )
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_connected_components(vertices, edges):
    """Map each vertex to the set of vertices in its connected component."""
    components = {vertex: {vertex} for vertex in vertices}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def find_pairs_within_distance(values, max_distance):
    unsigned = np.array([value % 2**64 for value in values], np.uint64)
    return [
        (values[a], values[b])
        for a, b in np.argwhere(
            np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance
        )
    ]


def generate_clustered_fingerprints():
    """Generate random fingerprint chains with steps around the usual Hamming threshold, plus one dense cluster."""
    rng, values = random.Random(1), {0, 2**64 - 1, 2**63}
    for _ in range(250):
        value = rng.getrandbits(64)
        for _ in range(4):
            values.add(value)
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([1, 4, 4, 5]))
            )
    values |= {
        value ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), 4))
        for _ in range(500)
    }
    return [value - (value >> 63 << 64) for value in values]


def test_fingerprints_match_reference_simhash(spark):
    texts = [text for _, text, _ in make_edge_case_documents()] + [
        "A b\tC  d",
        "a b c d",
        "É é",
        "a b c d " * 9 + "e",
    ]
    assert [
        value % 2**64 for value in evaluate_column(spark, texts, fingerprint)
    ] == list(map(plain_simhash, texts))


@pytest.mark.parametrize(
    "distance, page_size, n_leading",
    [(4, 1024, None), (4, 1, 1), (4, 50, 2), (0, 9, 1), (7, 64, 1)],
)
def test_index_connected_components_match_brute_force(
    spark, distance, page_size, n_leading
):
    values = generate_clustered_fingerprints()
    fingerprints = table(spark, [(value,) for value in values], "fingerprint long")
    edges = find_spanning_edges(fingerprints, distance, page_size, n_leading).collect()
    expected = find_connected_components(
        values, find_pairs_within_distance(values, distance)
    )
    assert set(
        map(frozenset, find_connected_components(values, edges).values())
    ) == set(map(frozenset, expected.values()))


def test_fully_connected_cluster_yields_sparse_edge_set(spark):
    values = {1 << a | 1 << b for a in range(63) for b in range(63)}
    edges = find_spanning_edges(
        table(spark, [(value,) for value in values], "fingerprint long"), 4
    )
    assert edges.count() < 10 * len(values)


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    groups = rows(near_duplicate_groups(docs).select("doc_id", "component_id"))
    representatives = [
        (doc_id, doc_id) for doc_id in (-8, 1, 4, 5, 5, 6, 6, 9, 10, 11, None)
    ]
    assert groups == rows([*representatives, (2, 1), (3, 1), (None, 1), (7, 6)])


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_text(3000, 9)
    near_duplicates = [(20, f"{long_text} more", "en"), (21, long_text.upper(), "en")]
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_documents() + near_duplicates)
    )
    result = drop_near_duplicates(docs)
    deduped_rows = result.collect()
    assert [doc_id for doc_id, in rows([(row.doc_id,) for row in deduped_rows])] == [
        -8,
        1,
        4,
        5,
        6,
        6,
        9,
        10,
        11,
        20,
        None,
    ]
    assert result.columns == docs.columns and preserves_conflicting_columns(
        deduped_rows
    )


def test_near_duplicate_report_on_sample_corpus(spark, sample_data):
    fingerprints = {
        doc["doc_id"]: plain_simhash(doc["text"])
        for doc in records(sample_data, "documents")
    }
    min_doc_ids = {
        value: doc_id for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    components = find_connected_components(
        min_doc_ids, find_pairs_within_distance(list(min_doc_ids), 4)
    )
    expected = [
        (doc_id, f"{value:016x}", min(map(min_doc_ids.get, components[value])))
        for doc_id, value in fingerprints.items()
    ]
    assert rows(queries.near_duplicate_groups(spark, sample_data)) == sorted(expected)
