"""Text edits, represented as replacements of code point ranges."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

EDITS_TYPE = "array<struct<start: long, end: long, replacement: string>>"


class Edit(NamedTuple):
    """An edit that replaces the characters from ``start`` (inclusive) to ``end`` (exclusive) with ``replacement``."""

    start: int
    end: int
    replacement: str


def normalise_edits(
    records: Iterable[Mapping | None] | None, text_length: int
) -> list[Edit]:
    """Convert ``EDITS_TYPE`` records to sorted, non-overlapping edits within the text bounds.

    Null edits and edits with a null bound are ignored, and a null replacement is a deletion. Ranges are clamped to
    the text and trimmed where they overlap earlier edits. Edits with the same range keep their input order.
    """
    valid_records = [
        record
        for record in records or []
        if record and None not in (record["start"], record["end"])
    ]
    edits, position = [], 0
    for record in sorted(
        valid_records, key=lambda record: (record["start"], record["end"])
    ):
        start = min(max(record["start"], position), text_length)
        position = min(max(record["end"], start), text_length)
        edits.append(Edit(start, position, record["replacement"] or ""))
    return edits


def apply_edits(text: str, edits: Iterable[Edit]) -> str:
    """Apply sorted, non-overlapping edits to ``text``. All offsets refer to the original text."""
    parts, position = [], 0
    for start, end, replacement in edits:
        parts += [text[position:start], replacement]
        position = end
    return "".join([*parts, text[position:]])
