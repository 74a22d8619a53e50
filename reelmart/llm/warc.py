"""Make WARC archives seekable and read their records through an index.

An archive compressed as a single gzip stream is not splittable: one task must read it from the start.
``normalise_archives`` decompresses it once and writes each record as a separate gzip member, with a sidecar index
of offsets. Any task then has random access to any record.

Tasks stream the files through ``pyarrow.fs``, so directories must be on shared storage that it supports: a mounted
file system, S3, GCS, Azure or HDFS.
"""

import gzip
import hashlib
import io
import json
import posixpath
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from reelmart.llm.warc_records import (
    RECORD_END,
    CorruptRecordError,
    parse_fields,
    read_block,
    read_header,
)
from reelmart.llm.workers import SLAB_BYTES, arrow_type, to_record_batch, map_rows
from reelmart.sources.files import Location
from reelmart.sources.scratch import materialize

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".index.jsonl"
COMPRESSION_LEVEL = 3

INDEX_SCHEMA = (
    "archive string, offset long, length long, record_type string, url string"
)
REPORT_SCHEMA = (
    "source string, archive string, n_records long, n_bytes long, error string"
)
RECORD_SCHEMA = (
    "archive string, offset long, headers map<string, string>, http_headers map<string, string>, "
    "payload binary, payload_digest string"
)

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
# Some servers terminate header lines with LF instead of CRLF.
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n|\Z")
_CORRUPTION_ERRORS = (CorruptRecordError, EOFError, gzip.BadGzipFile, zlib.error)


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = COMPRESSION_LEVEL
) -> DataFrame:
    """Recursively rewrite the files in ``source`` as seekable archives and return one report row per file.

    Relative paths are preserved under ``target``, which must be new or empty. Input may be single-member gzip,
    multi-member gzip or uncompressed. Records are copied byte for byte and in order, including duplicates, with one
    compressed record in memory at a time. For a corrupt file, the records before the corruption are kept and
    ``error`` describes the failure. Empty files and hidden files (leading ``_`` or ``.``) are skipped.

    A file name without ``ARCHIVE_SUFFIX`` has its own hash and that suffix appended to avoid collisions.
    Output files are written atomically, each index after its archive, so failed tasks are safe to retry.
    """
    target_dir = Location(spark, target)
    if target_dir.names():
        raise FileExistsError(f"{target} is not empty.")
    target_dir.make_folder()
    root, target, row_type = (
        Location(spark, source).absolute(),
        target_dir.absolute(),
        arrow_type(REPORT_SCHEMA),
    )

    def rewrite_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield to_record_batch(
                [
                    _rewrite_archive(path, root, target, level)
                    for path in batch["path"].to_pylist()
                ],
                row_type,
            )

    files_df = (
        spark.read.format("binaryFile")
        .load(source, recursiveFileLookup=True)
        .select("path")
    )
    return materialize(map_rows(rewrite_archives, files_df, REPORT_SCHEMA))


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the sidecar indexes of a normalised directory: one row per record, with an absolute ``archive`` path."""
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    index_df = reader.schema(INDEX_SCHEMA).json(archive_dir, mode="FAILFAST")
    return index_df.withColumn(
        "archive", concat(lit(f"{Location(spark, archive_dir).absolute()}/"), "archive")
    )


def read_records(index_df: DataFrame) -> DataFrame:
    """Fetch the records for any subset of ``read_index`` rows, reading only their byte ranges.

    ``headers`` and ``http_headers`` have lowercase keys. ``payload`` is the body for HTTP messages and the whole
    content block otherwise. ``payload_digest`` is its base32-encoded SHA-1, computed from the bytes read.
    """
    row_type = arrow_type(RECORD_SCHEMA)

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, n_bytes = [], 0
        for archive, entries in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("archive"),
        ):
            fs, path = _resolve_filesystem(archive)
            with fs.open_input_file(path) as file:
                for entry in entries:
                    content = zlib.decompress(
                        file.read_at(entry["length"], entry["offset"]), _GZIP_FORMAT
                    )
                    records.append((archive, entry["offset"], *_parse_record(content)))
                    n_bytes += len(content)
                    if n_bytes >= SLAB_BYTES:
                        yield to_record_batch(records, row_type)
                        records, n_bytes = [], 0
        yield to_record_batch(records, row_type)

    return map_rows(
        fetch_records, index_df.select("archive", "offset", "length"), RECORD_SCHEMA
    )


def _archive_name(source: str, root: str) -> str:
    """Return the output path relative to the target. ``root`` is an ancestor directory, a matching glob or the file."""
    name = posixpath.relpath(
        source, posixpath.commonpath([posixpath.dirname(source), root])
    )
    if name.endswith(ARCHIVE_SUFFIX):
        return name
    return f"{name}-{hashlib.sha256(name.encode()).hexdigest()[:16]}{ARCHIVE_SUFFIX}"


def _rewrite_archive(
    source: str, root: str, target: str, level: int
) -> tuple[str, str, int, int, str | None]:
    name = _archive_name(source, root)
    n_records, offset, error = 0, 0, None
    with _atomic_write(f"{target}/{name}{INDEX_SUFFIX}") as index, _atomic_write(
        f"{target}/{name}"
    ) as archive:
        try:
            for fields, member in _iter_gzip_members(source, level):
                location = {"archive": name, "offset": offset, "length": len(member)}
                entry = location | {
                    "record_type": fields.get("warc-type"),
                    "url": fields.get("warc-target-uri"),
                }
                archive.write(member)
                index.write(f"{json.dumps(entry)}\n".encode())
                n_records, offset = n_records + 1, offset + len(member)
        except _CORRUPTION_ERRORS as exc:
            error = str(exc)
    return source, f"{target}/{name}", n_records, offset, error


def _iter_gzip_members(
    source: str, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields along with the record compressed as a single gzip member."""
    fs, path = _resolve_filesystem(source)
    with io.BufferedReader(
        fs.open_input_stream(path, compression=None), SLAB_BYTES
    ) as file:
        stream = (
            gzip.GzipFile(fileobj=file)
            if file.peek(2).startswith(_GZIP_MAGIC)
            else file
        )
        while header := read_header(stream):
            compressor = zlib.compressobj(level, zlib.DEFLATED, _GZIP_FORMAT)
            chunks = [
                compressor.compress(header.raw),
                *map(compressor.compress, read_block(stream, header)),
            ]
            yield header.fields, b"".join(
                [*chunks, compressor.compress(RECORD_END.encode()), compressor.flush()]
            )


def _parse_record(content: bytes) -> tuple[dict[str, str], dict[str, str], bytes, str]:
    stream = io.BytesIO(content)
    header = read_header(stream)
    http_header = b""
    payload = b"".join(read_block(stream, header))
    if header.fields.get("content-type", "").startswith("application/http"):
        http_header, payload = _HTTP_HEAD_END.split(payload, maxsplit=1)
    return (
        header.fields,
        parse_fields(http_header),
        payload,
        b32encode(hashlib.sha1(payload).digest()).decode(),
    )


@contextmanager
def _atomic_write(uri: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file unique to this attempt. Rename it on success and delete it on failure."""
    fs, path = _resolve_filesystem(uri)
    fs.create_dir(posixpath.dirname(path))
    temp_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    try:
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=SLAB_BYTES
        ) as file:
            yield file
        fs.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            fs.delete_file(temp_path)
        raise


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI, which is not percent-encoded, to a PyArrow file system and path."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
