import random

import pytest
import regex

from reelmart.llm import queries
from reelmart.llm.containment import ContainmentIndex, required_permutations
from reelmart.llm.decontamination import Benchmark
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    make_edge_case_documents,
    generate_text,
    records,
    table,
    with_conflicting_columns,
)
from tests.support import rows

BENCHMARK_ITEM_SCHEMA = "item_id long, text string"


def shingles(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def find_matches_brute_force(texts, items):
    shingled_items = [
        (item_id, item_shingles)
        for item_id, text in items
        if (item_shingles := shingles(text))
    ]
    scores = (
        [(item_id, len(item & doc) / len(item)) for item_id, item in shingled_items]
        for doc in map(shingles, texts)
    )
    return [sorted(match for match in matches if match[1] >= 0.8) for matches in scores]


def search(items, texts):
    index = ContainmentIndex(items, 5, 0.8, required_permutations(0.8, 1e-7))
    return [sorted(map(tuple, matches)) for matches in index.search(texts)]


def test_search_matches_brute_force_for_intact_truncated_edited_and_split_items():
    rng = random.Random(1)
    items = [
        (item_id, generate_text(rng.choice([5, 6, 9, 14, 20, 36, 68, 300]), item_id))
        for item_id in range(300)
    ]
    texts = []
    for item_id, item in items:
        words = item.split()
        filler = [
            generate_text(rng.choice([0, 7, 900]), -item_id - n / 4) for n in range(3)
        ]
        mid = len(words) // 2
        edited = [*words[:mid], "x", *words[mid + 1 :]]
        fragmented = [*words[: mid + 4], filler[2], *words[mid:]]
        words = rng.choice([words, words[len(words) // 6 :], edited, fragmented])
        texts.append(" ".join([filler[0], *words, filler[1]]))
    expected = find_matches_brute_force(texts, items)
    assert search(items, texts) == expected
    assert 150 < sum(map(bool, expected)) < 300


def test_templated_items_match_but_template_alone_yields_no_candidates(monkeypatch):
    # The question stem is synthetic test data.
    stem = "which of the following statements is most likely true"
    rng = random.Random(2)
    unique_words = (
        [f"q{item_id}w{i}" for i in range(rng.choice([5, 10, 15, 41]))]
        for item_id in range(400)
    )
    items = [
        (item_id, " ".join([stem, *words]))
        for item_id, words in enumerate(unique_words)
    ]
    items += [(item_id, generate_text(20, item_id)) for item_id in range(400, 450)] + [
        (450, "")
    ]
    texts = []
    for item_id, item in items:
        words, n_trimmed = item.split(), rng.randrange(5)
        excerpt = rng.choice([words[n_trimmed:], words[: len(words) - n_trimmed]])
        texts.append(
            " ".join(
                [
                    generate_text(30, -item_id - 0.5),
                    *excerpt,
                    generate_text(30, -item_id - 0.25),
                ]
            )
        )
    expected = find_matches_brute_force(texts, items)
    assert search(items, texts) == expected
    assert {0.8, 1.0} <= {
        score for matches in expected[:400] for _, score in matches
    } and [] in expected[:400]

    monkeypatch.setattr(
        ContainmentIndex,
        "_verified",
        lambda *_: pytest.fail("A text became a candidate."),
    )
    assert (
        search(
            items,
            [f"{stem} {generate_text(50, 1000 + seed)} {stem}" for seed in range(20)],
        )
        == [[]] * 20
    )


def test_search_uses_inclusive_threshold_and_ignores_case_and_punctuation():
    words = [f"wört{i}" for i in range(14)]
    texts = [
        ",\n".join(words[:12]).upper(),
        " ".join(words[:11]),
        " ".join(words[:7]),
        " ".join(words[7:]),
    ]
    assert search([(1, " ".join(words))], texts) == [[(1, 0.8)], [], [], []]


def test_item_shorter_than_shingle_matches_consecutive_words():
    texts = [
        "yes two",
        "yes two of them",
        f"{generate_text(50, 1)} YES two",
        "two yes",
        "yes twofold",
        "yes",
        "two",
        "?!",
    ]
    assert search([(1, "Yes, two"), (2, "?!")], texts) == [[(1, 1.0)]] * 3 + [[]] * 5


def test_finds_short_items_alongside_full_shingle_items():
    items = [
        (item_id, generate_text(1 + item_id % 5, item_id)) for item_id in range(100)
    ]
    texts = [
        f"{generate_text(40, -item_id - 0.5)} {item} {generate_text(item_id % 3, -item_id - 0.25)}"
        for item_id, item in items
    ]
    expected = [
        [(item_id, 1.0) for item_id, item in items if f" {item} " in f" {text} "]
        for text in texts
    ]
    assert all(expected) and search(items, texts) == expected


@pytest.mark.parametrize("stretch_chars", [7, 1 << 20])
def test_finds_embedded_items_in_scripts_without_spaces(monkeypatch, stretch_chars):
    monkeypatch.setattr("reelmart.llm.words.STRETCH_CHARS", stretch_chars)
    # The questions are synthetic test data.
    items = [
        (1, "哪一条河流经过这座城市？"),
        (2, "一番速いサーバー"),
        (3, "แม่น้ำสายใดยาวที่สุด"),
        (4, "山顶"),
    ]
    cases = {
        "上课时，老师问哪一条河流经过这座城市的时候，没有人回答。": [(1, 1.0)],
        "では、この中で一番速いサーバー2台を選びなさい。": [(2, 1.0)],
        "ครูถามว่าแม่น้ำสายใดยาวที่สุดในโลก": [(3, 1.0)],
        "他们在8点到达山顶看日出。": [(4, 1.0)],
        "哪一条河流最长？这座城市没有山。": [],
    }
    assert search(items, list(cases)) == list(cases.values())
    assert [search(items, [text])[0] for text in cases] == list(cases.values())


def test_chunk_boundaries_do_not_drop_or_add_shingles(monkeypatch):
    monkeypatch.setattr("reelmart.llm.words.STRETCH_CHARS", 11)
    items = [
        (1, generate_text(30, 1)),
        (2, "just three words"),
        (3, "just three"),
        (4, "just words"),
        (5, "three wor"),
    ]
    assert search(items, [f"just three words{'.' * 40} {items[0][1]}{' ' * 40}"]) == [
        [(1, 1.0), (2, 1.0), (3, 1.0)]
    ]
    assert search(items, [f"just three{'.' * 40}words{' ' * 40}"]) == [
        [(2, 1.0), (3, 1.0)]
    ]


def test_multi_block_benchmark_matches_brute_force(spark):
    items = [(item_id, generate_text(20, item_id)) for item_id in range(12)]
    texts = [
        f"{generate_text(30, -n)} {items[n][1]} {items[(5 * n) % 12][1]}"
        for n in range(1, 12)
    ] + [generate_text(30, 99), None]
    benchmark = Benchmark(
        table(spark, items, BENCHMARK_ITEM_SCHEMA), block_bytes=25_000
    )
    docs = documents(spark, texts)
    assert len(benchmark._blocks()) > 2
    actual = [
        list(map(tuple, row.matches))
        for row in sorted(benchmark.flag(with_conflicting_columns(docs)).collect())
    ]
    assert actual == find_matches_brute_force(texts, items)
    assert rows(benchmark.remove_from(docs).select("doc_id")) == [(11,), (12,)]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents()
    suffix = " ".join(docs[-2][1].split()[-12:])
    items = [
        (1, None),
        (2, ""),
        (None, generate_text(20, 1)),
        (5, suffix),
        *((item_id, generate_text(20, 2)) for item_id in (3, 3, 4)),
    ]
    flagged = (
        Benchmark(table(spark, items, BENCHMARK_ITEM_SCHEMA))
        .flag(with_conflicting_columns(documents(spark, docs)))
        .collect()
    )
    assert len(flagged) == len(docs) and preserves_conflicting_columns(flagged)
    pairs = [(row.doc_id, match.item_id) for row in flagged for match in row.matches]
    assert rows(pairs) == [(5, 3), (5, 3), (5, 4), (5, 4), (10, 5), (None, None)]


def test_empty_benchmark_removes_no_documents(spark):
    assert (
        Benchmark(table(spark, [], BENCHMARK_ITEM_SCHEMA))
        .remove_from(documents(spark, ["a text", None]))
        .count()
        == 2
    )


def test_contamination_report_on_sample_corpus(spark, sample_data):
    docs = records(sample_data, "documents")
    items = records(sample_data, "benchmark")
    matches = find_matches_brute_force(
        [doc["text"] for doc in docs],
        [(item["item_id"], item["text"]) for item in items],
    )
    expected = [
        (doc["doc_id"], bool(hits), ",".join(str(item_id) for item_id, _ in hits))
        for doc, hits in zip(docs, matches)
    ]
    result = queries.benchmark_contamination(spark, sample_data)
    assert any(matches) and rows(
        result.select("doc_id", "contaminated", "item_ids")
    ) == sorted(expected)
