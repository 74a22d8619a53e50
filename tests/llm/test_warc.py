import gzip
import hashlib
from base64 import b32encode
from datetime import datetime, timezone

import pytest

from reelmart.llm import queries, warc
from reelmart.llm.warc_writer import write_archives
from tests.llm.support import (
    generate_text,
    records,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import rows

PAGE_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2025, 1, 1, 12, tzinfo=timezone.utc)


def record(url, content):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n {url}\r\nContent-Length: {len(content)}\r\n\r\n"
    return header.encode() + content + b"\r\n\r\n"


RECORDS = [
    record("a:1", b"first"),
    record("a:2", record("a:inner", b"\xff\x00")),
    *[record("a:3", b"")] * 2,
]


def run_normalise(spark, base_dir, **files):
    (base_dir / "in").mkdir()
    for name, content in files.items():
        (base_dir / "in" / f"{name}.warc.gz").write_bytes(content)
    target = base_dir / "out é 100%"
    return (
        warc.normalise_archives(spark, str(base_dir / "in"), str(target)).collect(),
        target,
    )


def expected_report(pages):
    first_id_by_html = {}
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        first_id_by_html.setdefault(html or "", page_id)
    report = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = first_id_by_html[html or ""]
        type_and_reference = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        report.append(
            (
                page_id,
                len(payload),
                b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
    return rows(report)


def test_each_record_is_a_gzip_member_at_its_indexed_offset(spark, tmp_path):
    uncompressed = b"".join(RECORDS)
    multi_member = gzip.compress(uncompressed[:50]) + gzip.compress(uncompressed[50:])
    report, target = run_normalise(
        spark,
        tmp_path,
        single=gzip.compress(uncompressed),
        split=multi_member,
        plain=uncompressed,
    )
    assert [(row.n_records, row.error) for row in report] == [(4, None)] * 3
    index_df = warc.read_index(spark, str(target))
    for name in ("single", "split", "plain"):
        content = (target / f"{name}.warc.gz").read_bytes()
        entries = [
            entry
            for entry in sorted(index_df.collect())
            if entry.archive.endswith(f"/{name}.warc.gz")
        ]
        assert [
            gzip.decompress(content[entry.offset :][: entry.length])
            for entry in entries
        ] == RECORDS
        assert gzip.decompress(content) == uncompressed
    fetched_df = warc.read_records(index_df.where("url = 'a:2'"))
    assert [row.payload for row in fetched_df.collect()] == [
        record("a:inner", b"\xff\x00")
    ] * 3


@pytest.mark.parametrize(
    "source, n_files", [("in", 5), ("in/day=*", 2), ("in/day=1/a.warc.gz", 1)]
)
def test_preserves_nested_and_similarly_named_archives(
    spark, tmp_path, source, n_files
):
    names = [
        "day=1/a.warc.gz",
        "day=2/a.warc.gz",
        "segment/deep/a.warc.gz",
        "a.warc.gz",
        "a",
    ]
    for name in names:
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(
            gzip.compress(record("a:1", name.encode()))
        )
    target = tmp_path / "out"
    assert (
        warc.normalise_archives(spark, str(tmp_path / source), str(target)).count()
        == n_files
    )
    warc_records = warc.read_records(warc.read_index(spark, str(target))).collect()
    assert sorted(row.payload.decode() for row in warc_records) == sorted(
        names[:n_files]
    )


def test_parses_lf_only_and_unterminated_http_headers(spark, tmp_path):
    messages = [
        b"HTTP/1.0 200 OK\nServer: old\n\nbody\r\n\r\nmore",
        b"HTTP/1.0 204 No Content\r\nServer: old",
    ]
    with_content_type = b"Content-Type: application/http\r\nwarc-type"
    content = b"".join(
        record("a:1", message).replace(b"warc-type", with_content_type)
        for message in messages
    )
    _, target = run_normalise(spark, tmp_path, old=content)
    warc_records = (
        warc.read_records(warc.read_index(spark, str(target)))
        .orderBy("offset")
        .collect()
    )
    assert [row.payload for row in warc_records] == [b"body\r\n\r\nmore", b""]
    assert [row.http_headers for row in warc_records] == [{"server": "old"}] * 2


def test_oversized_content_length_is_reported_as_invalid(spark, tmp_path):
    # Synthetic record, deliberately corrupted.
    corrupt_record = b"WARC/1.0\r\nContent-Length: " + b"9" * 5000 + b"\r\n\r\n"
    (report,), _ = run_normalise(spark, tmp_path, endless=RECORDS[0] + corrupt_record)
    assert (report.n_records, report.error) == (
        1,
        "A record has no valid Content-Length.",
    )


def test_recovers_records_preceding_archive_corruption(spark, tmp_path):
    # Synthetic files, deliberately corrupted.
    long_record = record("a:4", generate_text(9000, 1).encode())
    truncated = gzip.compress(RECORDS[0] + long_record)[:-2000]
    malformed = gzip.compress(RECORDS[0] + b"no record")
    report, target = run_normalise(
        spark,
        tmp_path,
        cut=truncated,
        junk=malformed,
        short=RECORDS[0] + long_record[:900],
    )
    assert [(row.n_records, bool(row.error)) for row in report] == [(1, True)] * 3
    assert [
        row.payload
        for row in warc.read_records(warc.read_index(spark, str(target))).collect()
    ] == [b"first"] * 3


def test_task_retry_is_idempotent_but_job_rerun_raises(spark, tmp_path):
    (report,), target = run_normalise(
        spark, tmp_path, one=gzip.compress(b"".join(RECORDS))
    )
    files_before = {path.name: path.read_bytes() for path in target.iterdir()}
    retry_report = warc._rewrite_archive(
        report.source,
        f"file:{tmp_path / 'in'}",
        f"file:{target}",
        warc.COMPRESSION_LEVEL,
    )
    assert retry_report == tuple(report)
    assert {path.name: path.read_bytes() for path in target.iterdir()} == files_before
    with pytest.raises(FileExistsError):
        warc.normalise_archives(spark, str(tmp_path / "in"), str(target))


def test_failed_task_leaves_no_temp_files(tmp_path):
    with pytest.raises(FileNotFoundError):
        warc._rewrite_archive(
            f"file:{tmp_path}/in/gone.warc.gz",
            f"file:{tmp_path}/in",
            f"file:{tmp_path}/out",
            1,
        )
    assert list((tmp_path / "out").iterdir()) == []


def test_duplicate_pages_are_distributed_across_archives(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    pages = [
        (page_id, f"a:{page_id}", f"page {page_id}" if page_id % 3 else "not found")
        for page_id in range(6000)
    ]
    write_archives(table(spark, pages, PAGE_SCHEMA), str(tmp_path / "in"), NOON)
    archives = [
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "in").glob("*.gz")
    ]
    assert (
        sum(archive.count(b"WARC-Refers-To-Page-ID: 0\r\n") for archive in archives)
        == 1999
    )
    assert sum(archive.count(b"WARC-Type: response") for archive in archives) == 4001
    assert max(archive.count(b"WARC-Type") for archive in archives) < len(pages) / 4


def test_revisits_reference_original_response_and_skip_small_payloads(spark, tmp_path):
    pages = [
        (1, "a:b c\r\nd: e", "a long page"),
        (2, None, "a long page"),
        (3, "a:3", "tiny"),
        (4, "a:4", "tiny"),
    ]
    source = str(tmp_path / "in")
    target = str(tmp_path / "out")
    write_archives(
        with_conflicting_columns(table(spark, pages, PAGE_SCHEMA)),
        source,
        NOON,
        min_revisit_bytes=5,
    )
    warc.normalise_archives(spark, source, target)
    warc_records = warc.read_records(warc.read_index(spark, target)).collect()
    warc_records.sort(key=lambda row: row.headers["warc-page-id"])
    assert [row.payload for row in warc_records] == [
        b"a long page",
        b"",
        b"tiny",
        b"tiny",
    ]
    response = warc_records[0].headers
    revisit = warc_records[1].headers
    assert (response["warc-target-uri"], revisit["warc-target-uri"]) == (
        "a:b%20c%0D%0Ad:%20e",
        "about:blank",
    )
    assert (
        revisit["warc-refers-to"]
        == response["warc-record-id"]
        != revisit["warc-record-id"]
    )
    assert revisit["warc-payload-digest"] == f"sha1:{warc_records[0].payload_digest}"
    assert revisit["warc-date"] == "2025-01-01T12:00:00Z"


def test_archived_pages_handles_edge_case_rows(spark, tmp_path):
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00é\U0001f600\r"
    pages = [
        (3, "a:3", None),
        (2, None, ""),
        (None, "a:", ""),
        (None, None, "alone"),
        (9, "a:9", generate_text(400_000, 1)),
    ]
    pages += [
        (5, "a:5", warc_like_html),
        (5, "a:5", warc_like_html),
        (6, "a:6", warc_like_html),
    ]
    assert rows(
        queries.archived_pages(spark, write_corpus(tmp_path, pages=pages))
    ) == expected_report(pages)


def test_archived_pages_matches_reference_on_sample_data(spark, sample_data):
    pages = [
        (page["page_id"], page["url"], page["html"])
        for page in records(sample_data, "pages")
    ]
    assert rows(queries.archived_pages(spark, sample_data)) == expected_report(pages)
