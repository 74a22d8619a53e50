"""Tests for PII detection and redaction. All addresses and numbers, plain or obfuscated, are synthetic."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import queries
from reelmart.llm.deobfuscation import NormalisedText
from reelmart.llm.pii import KINDS, personal_data, redact
from tests.llm.support import (
    evaluate_column,
    documents,
    preserves_conflicting_columns,
    make_edge_case_documents,
    records,
    with_conflicting_columns,
)
from tests.support import rows

OBFUSCATED_PII = [
    ("email", "jane.doe [at] example [dot] org"),
    ("email", "jane(AT)example.org"),
    ("email", "jane dot doe at mail dot example dot org"),
    ("email", "jane AT example DOT org"),
    ("email", "jane_at_example_dot_org"),
    ("email", "jane @ example . org"),
    ("email", "ｊａｎｅ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
    ("email", "jаn\u200be {at} еxample (dot) οrg"),
    ("email", "&#106;ane&commat;example&#x2e;org"),
    ("email", "jane%40example.org"),
    ("email", "jane-at-example-dot-org"),
    ("email", "jane\n[at]\nexample.org"),
    ("email", "j\u0336a\u0336ne@example\u0336.org"),
    ("email", "jürgen.groß@bücher.example"),
    ("email", "rené [at] example.org"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot one seven"),
    ("ip", "192 dot 0 dot 2 dot 17"),
    ("card", "Four one one one 1111 1111 one-one-one-one"),
    ("card", "٤١١١ ١١١١ ١١١١ ١١١١"),
    ("card", "4111\u00a01111–1111\u200b1111"),
    ("card", "4\ufe0f\u20e3111 1111 1111 1111"),
    ("card", "4l11 1111 I111 111l"),
    ("phone", "+1 555 O1O O199"),
    ("phone", "triple five, oh one oh, oh one double nine"),
    ("phone", "plus one, five five five, zero one zero, zero one nine nine"),
    ("phone", "five five five, zero one zero, zero one nine nine"),
    ("phone", "+49 drei null 1234 fünf sechs sieben"),
]

NON_PII_TEXTS = [
    "Look at example.org or meet at noon. One or two at that point may go.",
    "We are at the point of no return, one, two, three, four.",
    "Version 1.2.3.400 costs 4111 1111 1111 1112, or +1 23.",
    "Oh, look at polka-dot-dresses for stay-at-home days: double two or triple one, 10l of oil &amp; 5%40.",
    "Это обычный русский текст, 2 или 3 слова.",
]


def plain_spans(text):
    """Return the unobfuscated PII spans matched by the reference regexes and validators."""

    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value):
        doubled = "".join(
            str(digit * (1 + i % 2))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        return sum(extract_digits(doubled)) % 10 == 0

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
    )
    spans = [
        (kind, *match.span())
        for kind, match, is_valid in matches
        if is_valid(match.group())
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def test_unobfuscated_spans_match_reference_patterns(spark):
    rng = random.Random(1)
    parts = [
        *"a@.1 -(é_",
        "@b.c",
        ".1",
        "00",
        "256",
        "1.2.3",
        "+1",
        "4111 1111 ",
        "11111111",
    ]
    texts = ["".join(rng.choices(parts, k=14)) for _ in range(20_000)]
    actual = [
        [span[:3] for span in spans if not span.disguised]
        for spans in evaluate_column(spark, texts, personal_data)
    ]
    assert actual == list(map(plain_spans, texts))
    assert {span[0] for spans in actual for span in spans} == set(KINDS)


def test_obfuscated_pii_spans_map_to_source_offsets(spark):
    texts = [
        f"\U0001f600 İ ﬁrst\u200b write to: {obfuscated}; thanks"
        for _, obfuscated in OBFUSCATED_PII
    ]
    detected = evaluate_column(spark, texts, personal_data)
    actual = [
        [(s.kind, text[s.start : s.end]) for s in spans if s.disguised]
        for text, spans in zip(texts, detected)
    ]
    assert actual == [[case] for case in OBFUSCATED_PII]


def test_redacts_adjacent_numeric_identifiers(spark):
    texts = [
        "+1 (555) 010-0199 4111111111111111 4111-1111-1111-1111 192.0.2.1",
        "1990 1991 1992 1993 1994 1995 1996",
    ]
    assert evaluate_column(spark, texts, redact) == [
        "<PHONE> <CARD> <CARD> <IP>",
        texts[1],
    ]


def test_fully_redacts_emails_with_accented_characters(spark):
    texts = ["Grüße an müller@example.org, schön", "連絡はjane@example.orgまで"]
    assert evaluate_column(spark, texts, redact) == [
        "Grüße an <EMAIL>, schön",
        "連絡は<EMAIL>まで",
    ]


def test_text_without_pii_is_unchanged(spark):
    assert evaluate_column(spark, NON_PII_TEXTS, redact) == NON_PII_TEXTS


def test_preserves_text_adjacent_to_email(spark):
    assert evaluate_column(
        spark, ["At that point jane@example.org . Then"], redact
    ) == ["At that point <EMAIL> . Then"]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(["x", " ", "one ", "2", "\u200b", "ﬁ", " dot ", "[at]", "а"]),
        max_size=30,
    )
)
def test_unmodified_characters_map_to_source_offsets(parts):
    source = "".join(parts)
    normalised = NormalisedText(source)
    source_ranges = [
        normalised.source_range(*match.span())
        for match in re.finditer("x", normalised.text)
    ]
    assert source_ranges == [match.span() for match in re.finditer("x", source)]


def test_overlapping_spans_share_a_placeholder(spark):
    texts = [
        "jаne@example.org, +1 555 010 0199",
        "root@192.0.2.1 or 192.0.2.2",
        None,
        "",
    ]
    assert evaluate_column(spark, texts, redact) == [
        "<EMAIL>, <PHONE>",
        "<EMAIL> or <IP>",
        None,
        "",
    ]


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "1",
        "1.",
        "+1 ",
        "@a.b",
        " at a",
        "one ",
        " ",
        "а",
        "-at",
        "é@",
        "1l",
        "&#1",
    ],
)
def test_redacts_long_repetitive_input_in_linear_time(spark, unit):
    (redacted,) = evaluate_column(
        spark, [f"{unit * 100_000}\nend: jane [at] example.org"], redact
    )
    assert redacted.endswith("\nend: <EMAIL>")


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    result = docs.withColumns(
        {"found": personal_data("text"), "masked": redact("text")}
    ).collect()
    assert [(row.found, row.masked) for row in result] == [
        ([], text) for _, text, _ in make_edge_case_documents()
    ]
    assert preserves_conflicting_columns(result)


def test_pii_report_on_sample_corpus(spark, sample_data):
    expected = []
    for doc in records(sample_data, "documents"):
        spans = plain_spans(doc["text"])
        serialised = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in KINDS]
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(serialised.encode()).hexdigest(),
                serialised,
            )
        )
    result = rows(queries.personal_data_spans(spark, sample_data))
    assert [row[:-1] for row in result] == [row[:-1] for row in sorted(expected)]

    texts = {doc["doc_id"]: doc["text"] for doc in records(sample_data, "documents")}
    for (doc_id, *_, spans), (*_, expected_spans) in zip(result, sorted(expected)):
        assert set(expected_spans.split(",")) - {""} <= set(spans.split(","))
        assert spans == expected_spans or re.search("[0-9] [0-9]", texts[doc_id])
