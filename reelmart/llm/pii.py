"""Detection and redaction of plain or obfuscated PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors run on the raw text, then again on the text normalised by the ``deobfuscation`` transducers. Matches
from the second pass are mapped back to source offsets. Offsets are in code points, and end offsets are exclusive.

These column functions require no shuffle and run in time linear in the text length. Rows are processed
independently, so duplicate rows get identical results, other columns have no effect regardless of their names, and
an empty table stays empty. Null or empty text has no matches.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, when

from reelmart.llm.corpus import encode_utf8
from reelmart.llm.deobfuscation import NormalisedText
from reelmart.llm.edits import EDITS_TYPE, Edit, apply_edits
from reelmart.llm.workers import arrow_type, decoded, map_column

KINDS = ("email", "ip", "card", "phone")
SPANS_TYPE = "array<struct<kind: string, start: long, end: long, disguised: boolean>>"

CARD_DIGITS = range(14, 20)
PHONE_DIGITS = range(10, 16)

_MAILBOX = re.compile(r"[A-Za-z0-9._%+-]*")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NATIONAL_PHONE = re.compile(r"(?<![0-9+])(?<![0-9][ -])[0-9]{10,13}(?![ -]?[0-9])")
_NUMERIC_SEQUENCE = re.compile(r"[0-9+][ ().0-9+-]{6,}")
_DIGIT = re.compile(r"[0-9]")

# When adjacent numbers match as one, only these stricter formats can identify their boundaries.
_STANDARD_FORMATS = {
    "card": re.compile(r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}(?:-[0-9]{4}){3})(?![0-9])"),
    "phone": re.compile(r"\+(?:[0-9][ ().-]*){9}[0-9]+(?:-[0-9]+)*"),
}


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool = False


def personal_data(text: Column | str) -> Column:
    """Return all PII spans in the text, sorted by start offset and then in ``KINDS`` order.

    A span is ``disguised`` if the base patterns miss it, either because it only appears after deobfuscation or
    because it and an adjacent number match as one. Spans may overlap.
    """
    return _map_texts(_find_text_spans, text, SPANS_TYPE)


def build_redaction_edits(text: Column | str) -> Column:
    """Build edits that replace each PII span with a placeholder such as ``<EMAIL>``. Overlapping spans are merged."""
    return _map_texts(_build_text_redactions, text, EDITS_TYPE)


def redact(text: Column | str) -> Column:
    """Apply the edits from ``build_redaction_edits`` to the text. Nulls are preserved."""
    return when(isnotnull(text), _map_texts(_redact_text, text, "string"))


def _map_texts(
    func: Callable[[str], object], text: Column | str, data_type: str
) -> Column:
    value_type = arrow_type(data_type)

    def scan_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([func(value) for value in decoded(batch)], value_type)

    return map_column(scan_texts, encode_utf8(text), data_type)


def _find_text_spans(text: str) -> list[Span]:
    spans = set(_detect_pii(text))
    normalised = NormalisedText(text)
    if normalised.text != text:
        for kind, start, end, _ in _detect_pii(normalised.text):
            if (span := Span(kind, *normalised.source_range(start, end))) not in spans:
                spans.add(span._replace(disguised=True))
        spans.update(_find_spelled_phones(text, normalised))
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _find_spelled_phones(text: str, normalised: NormalisedText) -> Iterator[Span]:
    """Find phone-length numbers with spelled-out digits. These suggest obfuscation, so no plus sign is required."""
    for match in _NATIONAL_PHONE.finditer(normalised.text):
        start, end = normalised.source_range(*match.span())
        if any(map(str.isalpha, text[start:end])):
            yield Span("phone", start, end, disguised=True)


def _build_text_redactions(text: str) -> list[Edit]:
    edits: list[Edit] = []
    for span in _find_text_spans(text):
        if edits and span.start < edits[-1].end:
            edits[-1] = edits[-1]._replace(end=max(edits[-1].end, span.end))
        else:
            edits.append(Edit(span.start, span.end, f"<{span.kind.upper()}>"))
    return edits


def _redact_text(text: str) -> str:
    return apply_edits(text, _build_text_redactions(text))


def _detect_pii(text: str) -> Iterator[Span]:
    """Yield valid leftmost non-overlapping matches of each kind, rescanning invalid matches for standard formats."""
    yield from _find_emails(text)
    for sequence in _NUMERIC_SEQUENCE.finditer(text):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            for match in pattern.finditer(text, *sequence.span()):
                if is_valid(match.group()):
                    yield Span(kind, *match.span())
                elif kind in _STANDARD_FORMATS:
                    submatches = _STANDARD_FORMATS[kind].finditer(text, *match.span())
                    yield from (
                        Span(kind, *m.span(), disguised=True)
                        for m in submatches
                        if is_valid(m.group())
                    )


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan backwards for the local part. A forward search is quadratic on long words."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        at_pos = domain.start()
        local_part_len = _MAILBOX.match(text[search_start:at_pos][::-1]).end()
        if local_part_len:
            yield Span("email", at_pos - local_part_len, domain.end())
        search_start = domain.end() if local_part_len else at_pos


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT.findall(match))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return len(digits) in CARD_DIGITS and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return len(_DIGIT.findall(match)) in PHONE_DIGITS
