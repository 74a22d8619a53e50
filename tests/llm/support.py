"""Helpers for building small test corpora. All texts, addresses and numbers are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from reelmart.sources.inputs import input_path

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"

# Intermediate and output column names used by the operators, which may collide with a caller's columns.
CONFLICTING_COLUMN_NAMES = (
    "doc version content start end anchor copied windows staying_windows fingerprint first leader row row_key "
    "copy_number key size prefix range_number measured script reasons score spans earlier_matches match payload sha1 "
    "original n count untied _salt _rank a.b"
).split()

SYLLABLES = {
    "en": "th er ing an sh wh ly ed".split(),
    "de": "sch ung ä keit pf ö ein tz".split(),
    "ru": "ст ов ни ра ко ще ть ый".split(),
}


def generate_text(n_words, seed, lang="en"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_edge_case_documents():
    """Return rows covering nulls in every column, blank and very long texts, duplicate IDs and duplicate rows."""
    return [
        (1, None, "en"),
        (2, "", "en"),
        (3, " \t\r\n ", None),
        (4, "12 34 !?", "de"),
        (None, None, None),
        (None, generate_text(60, 1), "en"),
        (5, generate_text(60, 2), "en"),
        (5, generate_text(60, 2), "en"),
        (6, generate_text(60, 3, "de"), "de"),
        (6, generate_text(60, 4, "de"), "de"),
        (7, generate_text(60, 4, "de"), None),
        (-8, "Zwei Wörter", "de"),
        (9, "漢字かな \U0001f600\x00\u00a0İ ß\x1c\x85 x" * 30, "de"),
        (10, generate_text(200_000, 5), "en"),
        (11, "a" * 30_000, "en"),
    ]


def documents(spark, rows):
    """Create a multi-partition DataFrame from (doc_id, text, lang) tuples or plain texts indexed from 0."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row, "en")
        for doc_id, row in enumerate(rows)
    ]
    return table(spark, rows, DOCUMENT_SCHEMA)


def table(spark, rows, schema):
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), schema)


def with_conflicting_columns(rows):
    return rows.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def preserves_conflicting_columns(records):
    return all(
        record[name] == "mine"
        for record in records
        for name in CONFLICTING_COLUMN_NAMES
    )


def evaluate_column(spark, texts, column_fn):
    """Apply a column function to each text and return the results in input order."""
    result_df = documents(spark, texts).select("doc_id", column_fn("text"))
    return [value for _, value in sorted(result_df.collect(), key=lambda row: row[0])]


def records(data_dir, name):
    return pq.read_table(input_path(data_dir, name)).to_pylist()


def write_corpus(data_dir, docs=(), benchmark_items=(), pages=()):
    """Write documents, benchmark items and pages to ``data_dir`` as Parquet and return its path."""
    string_type, long_type = pa.string(), pa.int64()
    docs = [(*row, None, row[1] and len(row[1]) or None) for row in docs]
    tables = {
        "documents": (
            docs,
            {
                "doc_id": long_type,
                "text": string_type,
                "lang": string_type,
                "source": string_type,
                "n_chars": long_type,
            },
        ),
        "benchmark": (benchmark_items, {"item_id": long_type, "text": string_type}),
        "pages": (
            pages,
            {"page_id": long_type, "url": string_type, "html": string_type},
        ),
    }
    for name, (rows, fields) in tables.items():
        arrow_table = pa.Table.from_pylist(
            [dict(zip(fields, row)) for row in rows], pa.schema(fields)
        )
        pq.write_table(arrow_table, input_path(str(data_dir), name))
    return str(data_dir)
