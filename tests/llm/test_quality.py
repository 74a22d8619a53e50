import base64
import math
import random
import re
from collections import Counter

import pytest
import sentencepiece

from reelmart.llm import queries
from reelmart.llm.quality import evaluate_quality
from reelmart.llm.text_measures import (
    COUNT_FIELDS,
    PieceVocabulary,
    RankVocabulary,
    measure,
)
from reelmart.llm.vocabularies import (
    BYTE_RANKS_FILE,
    SENTENCEPIECE_MODEL_FILE,
    resolve_tokenizer_path,
)
from tests.llm.support import (
    evaluate_column,
    documents,
    make_edge_case_documents,
    generate_text,
    records,
    with_conflicting_columns,
)
from tests.support import rows

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def vocabularies():
    return {
        "pieces": PieceVocabulary(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)),
        "bytes": RankVocabulary(resolve_tokenizer_path(BYTE_RANKS_FILE)),
    }


def compute_reference_counts(text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    symbols = re.findall("[#*$%&|<>]", text)
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_known_example(spark, vocabularies):
    text = "a b c d e f g #é\n \na b c d e f g #é\n \nend\r\nend"
    (metrics,) = evaluate_column(
        spark, [text], lambda column: measure(column, vocabularies)
    )
    assert [metrics[name] for name in COUNT_FIELDS] == [18, 24, 2, 1, 16]


def test_fertility_matches_reference_tokenizers_on_full_text(
    spark, vocabularies, tiktoken_ids
):
    model = sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    )
    texts = [
        generate_text(80, 1),
        generate_text(40, 2, "ru"),
        "the the the",
        "ᚠᚢᚦ runes ᚨᚱᚲ",
    ]
    metrics = evaluate_column(
        spark, texts, lambda column: measure(column, vocabularies)
    )
    assert [result.script for result in metrics] == [
        "Latin",
        "Cyrillic",
        "Latin",
        "Other",
    ]
    assert [result.fertility.bytes.n_tokens for result in metrics] == [
        len(tiktoken_ids(f" {text}")) for text in texts
    ]
    assert (
        metrics[0].fertility.bytes.fallback_share == 0
        and metrics[3].fertility.bytes.fallback_share > 0.8
    )
    for text, result in zip(texts, metrics):
        ids = model.encode(text)
        entropy = -sum(
            n / len(ids) * math.log2(n / len(ids)) for n in Counter(ids).values()
        )
        expected = (
            len(ids),
            len(text.replace(" ", "")) / len(ids),
            sum(map(model.is_byte, ids)) / len(ids),
            entropy,
        )
        assert tuple(result.fertility.pieces) == pytest.approx(expected)


def test_measures_over_a_million_non_breaking_spaces_as_one_word(
    spark, vocabularies, tiktoken_ids
):
    nbsp_run = "\u00a0" * 1024
    (metrics,) = evaluate_column(
        spark, [f"x{nbsp_run * 1200}"], lambda column: measure(column, vocabularies)
    )
    assert (metrics.n_words, metrics.word_chars) == (1, 1 + 1200 * len(nbsp_run))
    assert metrics.fertility.bytes.n_tokens == 1 + 1200 * len(tiktoken_ids(nbsp_run))


def test_applies_thresholds_per_language_or_script(spark, vocabularies):
    clean_docs = [
        (doc_id, generate_text(100, doc_id, lang), lang)
        for doc_id, lang in enumerate(["en", "ru"] * 60)
    ]
    # Synthetic test data with deliberately corrupted text.
    outliers = [
        (
            -1,
            " ".join(
                base64.b64encode(random.Random(seed).randbytes(9)).decode()
                for seed in range(60)
            ),
            "en",
        ),
        (-2, " ".join(chr(0x16A0 + offset) * 4 for offset in range(60)), "ru"),
        (-3, " ".join(random.Random(1).choices(["th", "sh", "wh"], k=150)), "en"),
        (-4, generate_text(100, 1000, "ru"), "en"),
        (-5, generate_text(100, 1000, "ru"), None),
        (-6, generate_text(100, 1000, "ru"), "rare"),
    ]
    result = {
        row.doc_id: row
        for row in evaluate_quality(
            documents(spark, clean_docs + outliers), vocabularies
        ).collect()
    }
    assert sorted(doc_id for doc_id, row in result.items() if not row.kept) == [
        -4,
        -3,
        -2,
        -1,
    ]
    assert "pieces chars_per_token too low" in result[-1].reasons
    assert "pieces fallback_share too high" in result[-2].reasons
    assert "pieces entropy too low" in result[-3].reasons
    assert [result[doc_id].judged_as for doc_id in (-4, -5, -6)] == [
        "en",
        "Cyrillic",
        "Cyrillic",
    ]


@pytest.mark.parametrize("lang", ["en", None])
def test_heavily_duplicated_corrupt_text_does_not_change_quality_results(
    spark, vocabularies, lang
):
    def get_quality_results(docs):
        result = evaluate_quality(documents(spark, docs), vocabularies).collect()
        return {row.doc_id: (row.kept, row.judged_as, row.reasons) for row in result}

    clean_docs = [(doc_id, generate_text(100, doc_id), lang) for doc_id in range(60)]
    # Synthetic test data with deliberately corrupted text.
    corrupt_docs = [
        (doc_id, generate_text(100, 1000 - doc_id).replace(" ", " # | % "), lang)
        for doc_id in (-1, -2)
    ]
    duplicates = [(doc_id, corrupt_docs[0][1], lang) for doc_id in range(100, 131)]
    baseline = get_quality_results(clean_docs + corrupt_docs)
    assert sorted(
        doc_id for doc_id, (passed, *_) in baseline.items() if not passed
    ) == [-2, -1]
    assert get_quality_results(clean_docs + corrupt_docs + duplicates) == baseline | {
        doc_id: baseline[-1] for doc_id, *_ in duplicates
    }


@pytest.mark.parametrize("n_russian", [1, 60])
def test_script_with_few_documents_falls_back_to_default_thresholds(
    spark, vocabularies, n_russian
):
    clean_docs = [
        (doc_id, generate_text(100, doc_id, "ru"), "ru") for doc_id in range(n_russian)
    ]
    clean_docs += [
        (100, generate_text(100, 1), "en"),
        (101, generate_text(100, 2, "de"), None),
    ]
    # Synthetic test data with deliberately corrupted text.
    base64_text = " ".join(
        base64.b64encode(random.Random(seed).randbytes(9)).decode()
        for seed in range(60)
    )
    repetitive_text = " ".join(random.Random(1).choices(["th", "sh", "wh"], k=150))
    docs = documents(
        spark,
        [
            *clean_docs,
            (-1, base64_text, "en"),
            (-2, base64_text, None),
            (-3, repetitive_text, "rare"),
        ],
    )
    result = {row.doc_id: row for row in evaluate_quality(docs, vocabularies).collect()}
    rejected = {doc_id: row.reasons for doc_id, row in result.items() if not row.kept}
    assert rejected == {
        -1: ["chars_per_token too low"],
        -2: ["chars_per_token too low"],
        -3: ["entropy too low"],
    }
    assert {result[doc_id].judged_as for doc_id in (-1, -2, -3, 100, 101)} == {
        "default Latin"
    }


def test_handles_edge_case_rows(spark, vocabularies):
    result = evaluate_quality(
        with_conflicting_columns(documents(spark, make_edge_case_documents())),
        vocabularies,
    ).collect()
    assert rows([row[:6] for row in result]) == rows(
        [
            (doc[0], *compute_reference_counts(doc[1]))
            for doc in make_edge_case_documents()
        ]
    )
    assert [
        doc_id for doc_id, in rows([(row.doc_id,) for row in result if row.kept])
    ] == [5, 5, 6, 6, 7, 10, None]


def test_quality_report_on_sample_corpus(spark, sample_data):
    expected = {
        doc["doc_id"]: compute_reference_counts(doc["text"])
        for doc in records(sample_data, "documents")
    }
    result = queries.document_quality(spark, sample_data).collect()
    assert {row.doc_id: row[1:6] for row in result} == expected
    assert all(
        row.base_failed
        == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        for row in result
    )
    assert not any(row.kept for row in result if row.base_failed)
    symbol_free_passed = [
        row.kept for row in result if not row.base_failed and row.n_symbols == 0
    ]
    assert sum(symbol_free_passed) > 0.99 * len(symbol_free_passed)
    symbol_heavy_passed = [
        row.kept
        for row in result
        if not row.base_failed and row.n_symbols > 2 * row.n_words
    ]
    assert sum(symbol_heavy_passed) < 0.2 * len(symbol_heavy_passed)
