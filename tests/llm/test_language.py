from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from reelmart.llm import queries
from reelmart.llm.crf import WordTagger, forward_backward
from reelmart.llm.language import MAX_LANGUAGES, LanguageModel, filter_by_language_score
from reelmart.llm.words import LETTERS, Words
from tests.llm.support import (
    SYLLABLES,
    evaluate_column,
    documents,
    preserves_conflicting_columns,
    make_edge_case_documents,
    generate_text,
    records,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import rows

LABELLED_DOCUMENTS = [
    (doc_id, generate_text(50, doc_id, lang), lang)
    for doc_id, lang in enumerate(list(SYLLABLES) * 30)
]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(documents(spark, LABELLED_DOCUMENTS))


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(9, 3))
    transitions = rng.normal(size=(3, 3))
    bounds = [0, 3, 4, 9]
    label_marginals = np.zeros((9, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(bounds):
        paths = list(product(range(3), repeat=end - start))
        weights = np.exp(
            [
                scores[range(start, end), p].sum() + transitions[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            label_marginals[range(start, end), path] += probability
            for pair in pairwise(path):
                transition_counts[pair] += probability
    posterior = forward_backward(scores, transitions, np.array(bounds[:-1]))
    assert posterior.labels == pytest.approx(label_marginals)
    assert posterior.transitions == pytest.approx(transition_counts)


def test_segments_code_switched_text_at_language_boundaries(spark, model):
    segments = [
        ("en", generate_text(12, 100)),
        ("de", generate_text(30, 101, "de")),
        ("ru", generate_text(8, 102, "ru").upper()),
    ]
    text = ", ".join(segment for _, segment in segments)
    (prediction,) = evaluate_column(spark, [text], model.identify)
    assert [
        (span.lang, text[span.start : span.end]) for span in prediction.spans
    ] == segments
    assert (prediction.lang, prediction.score) == (
        "de",
        pytest.approx(30 / 50, abs=0.03),
    )


def test_learned_transitions_assign_surrounding_language_to_unknown_word(spark, model):
    texts = [
        f"{generate_text(5, 1, lang)} qvq {generate_text(5, 2, lang)}"
        for lang in SYLLABLES
    ]
    predictions = evaluate_column(spark, texts, model.identify)
    assert [[span.lang for span in prediction.spans] for prediction in predictions] == [
        [lang] for lang in SYLLABLES
    ]


def test_scores_long_text_without_truncation(spark, model):
    (prediction,) = evaluate_column(
        spark,
        [f"{generate_text(60_000, 1)} {generate_text(140_000, 2, 'de')}"],
        model.identify,
    )
    assert (prediction.lang, prediction.score) == ("de", pytest.approx(0.7, abs=0.01))


def test_spans_continue_across_chunk_boundaries(model, monkeypatch):
    text = f"{generate_text(90, 1)} {generate_text(90, 2, 'ru')}"
    unchunked_spans = model._label([text]).field("spans")
    monkeypatch.setattr("reelmart.llm.words.STRETCH_CHARS", 100)
    assert (
        model._label([text]).field("spans") == unchunked_spans
        and len(unchunked_spans.flatten()) == 2
    )


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = evaluate_column(spark, [None, "", " 12 ?!", "\u0301"], model.identify)
    assert list(map(tuple, predictions)) == [("und", 0.0, [])] * 4


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    filtered_rows = filter_by_language_score(docs, LanguageModel.fit(docs)).collect()
    assert [doc_id for doc_id, in rows([(row.doc_id,) for row in filtered_rows])] == [
        -8,
        5,
        5,
        6,
        6,
        7,
        9,
        10,
        11,
        None,
    ]
    assert preserves_conflicting_columns(filtered_rows)


@pytest.mark.parametrize(
    "labelled", [[], [(1, "words", None), (2, None, "en"), (3, "123", "de")]]
)
def test_model_without_usable_training_data_predicts_undetermined(spark, labelled):
    untrained_model = LanguageModel.fit(documents(spark, labelled))
    assert [
        prediction.lang
        for prediction in evaluate_column(
            spark, ["some words"], untrained_model.identify
        )
    ] == ["und"]
    assert rows(
        filter_by_language_score(
            documents(spark, ["words", "123", None]), untrained_model
        ).select("text")
    ) == [("words",)]


def test_filters_out_text_without_majority_language(spark, model):
    mixed_text = " ".join(generate_text(30, 1, lang) for lang in SYLLABLES)
    docs = documents(spark, [mixed_text, f"{mixed_text} {generate_text(40, 2)}"])
    assert rows(filter_by_language_score(docs, model).select("doc_id")) == [(1,)]


def test_fit_is_independent_of_row_order_and_partitioning(spark, model):
    retrained_model = LanguageModel.fit(
        documents(spark, LABELLED_DOCUMENTS[::-1]).repartition(7)
    )
    assert np.array_equal(retrained_model.tagger.weights, model.tagger.weights)


def test_small_training_sample_includes_rare_language(spark):
    docs = documents(
        spark,
        [(doc_id, generate_text(9, doc_id), "en") for doc_id in range(3000)]
        + LABELLED_DOCUMENTS[2:9:3],
    )
    assert LanguageModel.fit(docs, sample_rows=40).languages == ("en", "ru")


def test_fit_raises_when_language_count_exceeds_broadcast_limit(spark):
    with pytest.raises(ValueError, match="at most"):
        LanguageModel.fit(
            spark.range(MAX_LANGUAGES + 1).select(
                col("id").alias("lang"), lit("a").alias("text")
            )
        )


def test_held_out_accuracy(spark, sample_data):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in records(sample_data, "documents")
    }
    result = queries.document_languages(spark, sample_data).collect()
    assert sorted(row.doc_id for row in result) == sorted(true_labels)
    assert all(0 <= row.score <= 1 for row in result)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in result if row.held_out]
        )
        > 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    result = rows(
        queries.document_languages(
            spark, write_corpus(tmp_path_factory.mktemp("true"), LABELLED_DOCUMENTS)
        )
    )
    mislabelled = [
        (*doc[:2], "xx" if held_out else doc[2])
        for doc, (_, held_out, *_) in zip(LABELLED_DOCUMENTS, result)
    ]
    assert mislabelled != LABELLED_DOCUMENTS
    assert (
        rows(
            queries.document_languages(
                spark, write_corpus(tmp_path_factory.mktemp("false"), mislabelled)
            )
        )
        == result
    )


@pytest.mark.parametrize("evidence, stickiness", [(2.0, 3.0), (0.05, 12.0)])
def test_long_sequence_marginals_match_sequential_forward_backward(
    evidence, stickiness
):
    lengths = [700, 0, 128, 1, 129, 256, 0]
    rng = np.random.default_rng(1)
    scores = evidence * rng.normal(size=(sum(lengths), 3))
    transitions = rng.normal(size=(3, 3)) + stickiness * np.eye(3)
    starts = np.cumsum([0, *lengths[:-1]])

    forward = scores.copy()
    backward = np.zeros_like(scores)
    non_start_indices = np.setdiff1d(np.arange(len(scores)), starts)
    for i in non_start_indices:
        forward[i] += np.logaddexp.reduce(forward[i - 1][:, None] + transitions, axis=0)
    for i in non_start_indices[::-1]:
        backward[i - 1] = np.logaddexp.reduce(
            transitions + scores[i] + backward[i], axis=1
        )
    expected = np.exp(
        forward
        + backward
        - np.logaddexp.reduce(forward + backward, axis=1, keepdims=True)
    )

    assert np.allclose(
        forward_backward(scores, transitions, starts).labels,
        expected,
        rtol=1e-8,
        atol=0,
    )


def test_tagger_uses_context_regardless_of_word_position():
    words = Words([text for _, text, _ in LABELLED_DOCUMENTS], LETTERS)
    tagger = WordTagger.fit(
        words, np.repeat(np.arange(len(LABELLED_DOCUMENTS)) % 3, words.counts), 3
    )
    texts = [
        f"{'ungkeit ' * position}qq {'ungkeit ' * (300 - position)}"
        for position in range(100, 160)
    ]
    marginals = tagger.marginals(Words(texts, LETTERS)).reshape(len(texts), 301, 3)
    unknown_word_marginals = marginals[range(len(texts)), range(100, 160)]
    assert np.allclose(unknown_word_marginals, unknown_word_marginals[0])
