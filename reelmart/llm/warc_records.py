"""Parse WARC records (ISO 28500) from a byte stream."""

import re
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

CRLF = "\r\n"
RECORD_END = 2 * CRLF

MAX_HEADER_BYTES = 16 << 20
_CHUNK_BYTES = 1 << 20
_CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,20}")


class CorruptRecordError(ValueError):
    """Raised when the next WARC record in the stream is malformed or truncated."""


class RecordHeader(NamedTuple):
    """A record's raw header bytes and its parsed ``fields``, keyed by lowercase name."""

    raw: bytes
    fields: dict[str, str]


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into fields keyed by lowercase name, unfolding continuation lines."""
    unfolded = (
        header.decode("utf-8", "replace")
        .replace(CRLF, "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    entries = (line.partition(":") for line in unfolded.split("\n")[1:] if line)
    return {name.lower(): value.strip(" \t") for name, _, value in entries}


def read_header(stream: BinaryIO) -> RecordHeader | None:
    """Read the next record's header, skipping leading blank lines. Return None at the end of the stream."""
    while (line := stream.readline(MAX_HEADER_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptRecordError(f"A record starts with {line[:20]!r}.")
    header = bytearray(line)
    while line.strip(b"\r\n"):
        line = stream.readline(MAX_HEADER_BYTES - len(header))
        if not line.endswith(b"\n"):
            raise CorruptRecordError("A record's header does not end.")
        header += line
    fields = parse_fields(header)
    if not _CONTENT_LENGTH_PATTERN.fullmatch(fields.get("content-length", "")):
        raise CorruptRecordError("A record has no valid Content-Length.")
    return RecordHeader(bytes(header), fields)


def read_block(stream: BinaryIO, header: RecordHeader) -> Iterator[bytes]:
    """Yield the content block that follows ``header`` in chunks. Only Content-Length determines where it ends."""
    remaining = int(header.fields["content-length"])
    while remaining:
        chunk = stream.read(min(remaining, _CHUNK_BYTES))
        if not chunk:
            raise CorruptRecordError("A record is cut short.")
        remaining -= len(chunk)
        yield chunk
