"""Write web pages as WARC archives, one gzip stream per file, using only built-in Spark functions."""

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    isnotnull,
    length,
    lit,
    lpad,
    md5,
    regexp_replace,
    replace,
    struct,
    substring,
    translate,
    when,
)

from reelmart.llm.corpus import encode_utf8
from reelmart.llm.warc_records import CRLF, RECORD_END
from reelmart.operators.skew import HotKeys
from reelmart.sources.scratch import materialize

RECORDS_PER_ARCHIVE = 50_000

PAGE_ID_FIELD = "WARC-Page-ID"
REFERS_TO_PAGE_FIELD = "WARC-Refers-To-Page-ID"
NO_URL = "about:blank"

# Standard WARC profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Base32 alphabets used by ``conv`` and RFC 4648, respectively.
_RADIX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    records_per_archive: int = RECORDS_PER_ARCHIVE,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to ``output_dir``, which must not exist yet.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a response
    record, and the rest become revisit records that refer to it and contain only their HTTP header. Duplicate
    detection shuffles digests, not pages. If the responses are too many to broadcast, rows with a hot payload
    digest are spread across tasks to avoid skew.

    Null ``html`` becomes an empty payload, and payload size is unlimited. A null ``url`` becomes ``NO_URL``, and
    whitespace in URLs is percent-encoded. Null ids are omitted from the record and sort last. Rows tied for the
    smallest id, such as duplicate rows, are all responses. Empty input writes no records. Other columns are ignored.
    """
    url = coalesce(col("url").cast("string"), lit(NO_URL))
    for char in " \t\r\n":
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    payloads_df = pages_df.select(
        col("page_id").cast("long"),
        url.alias("url"),
        encode_utf8("html").alias("payload"),
    )
    payloads_df = payloads_df.withColumn("sha1", F.sha1("payload"))

    digests_df = materialize(
        payloads_df.select("page_id", "url", "sha1", length("payload").alias("n_bytes"))
    )
    by_digest = digests_df.where(col("n_bytes") >= min_revisit_bytes).groupBy("sha1")
    first_page = F.min(when(isnotnull("page_id"), struct("page_id", "url"))).alias(
        "original"
    )
    # Materialize so Spark knows the actual size and can broadcast it if it is small enough.
    originals_df = materialize(
        by_digest.agg(first_page, count("*").alias("n")).where(col("n") > 1).drop("n")
    )
    joined_df = HotKeys.of(digests_df, "sha1").join(
        payloads_df, originals_df, "sha1", "left"
    )
    original = when(
        ~col("original.page_id").eqNullSafe(col("page_id")), col("original")
    )

    # The text sink writes each value's bytes unchanged, using one gzip stream per file.
    records_df = joined_df.withColumn("original", original).select(
        _build_record(captured_at).cast("string")
    )
    options = {
        "maxRecordsPerFile": records_per_archive,
        "zlib.compress.level": "BEST_SPEED",
    }
    records_df.write.options(**options).text(
        output_dir, compression="gzip", lineSep=RECORD_END
    )


def _build_record(captured_at: datetime) -> Column:
    original = col("original")
    is_revisit = isnotnull("original")
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": length("payload"),
    }
    http_header = _build_header("HTTP/1.1 200 OK", http_fields)
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("page_id"), col("url")),
        "WARC-Date": captured_at.astimezone(timezone.utc).strftime(
            "%Y-%m-%dT%H:%M:%SZ"
        ),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _encode_base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit, _record_id(original["page_id"], original["url"])
        ),
        "WARC-Refers-To-Target-URI": original["url"],
        PAGE_ID_FIELD: col("page_id"),
        REFERS_TO_PAGE_FIELD: original["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": length(http_header) + length(body),
    }
    return concat(_build_header("WARC/1.1", warc_fields), http_header, body)


def _build_header(start_line: str, fields: Mapping[str, Column | str]) -> Column:
    """Build a header and its terminating blank line as a binary column, omitting fields with null values."""
    lines = (
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    )
    return concat_ws(CRLF, lit(start_line), *lines, lit(CRLF)).cast("binary")


def _record_id(page_id: Column, url: Column) -> Column:
    """Derive a deterministic UUID from the page id, URL and payload digest, so it is stable across task retries."""
    hex_digest = md5(concat_ws(" ", page_id, url, "sha1"))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _encode_base32(sha1: Column) -> Column:
    groups = (
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return translate(concat(*groups), _RADIX_DIGITS, _BASE32_DIGITS)
