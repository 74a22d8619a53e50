import pytest

import corpus_pipeline
from reelmart.llm import queries
from reelmart.llm.corpus import read_table
from tests.llm.support import (
    preserves_conflicting_columns,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import rows

JOBS = [
    queries.repeated_strings,
    queries.document_languages,
    queries.near_duplicate_groups,
    queries.document_shards,
    queries.document_quality,
    queries.token_round_trip,
    queries.benchmark_contamination,
    queries.archived_pages,
    queries.token_counts_after_redaction,
    queries.personal_data_spans,
    corpus_pipeline.run,
]


def test_pipeline_applies_all_stages(spark, tmp_path, tiktoken_ids):
    item = generate_text(30, 50)
    clean_docs = [
        (doc_id, generate_text(2000, doc_id, lang), lang)
        for doc_id, lang in enumerate(["en", "de", "ru"] * 3)
    ]
    # The email address is synthetic test data.
    pii_doc = (20, f"{generate_text(40, 20)} jane [at] example.org", "en")
    rejected_docs = [
        (21, "12 345", "en"),
        (22, clean_docs[1][1], "de"),
        (23, f"{clean_docs[0][1]} more", "en"),
    ]
    contaminated_doc = (
        24,
        f"{generate_text(500, 24)} {item} {generate_text(500, 25)}",
        "en",
    )
    result = corpus_pipeline.run(
        spark,
        write_corpus(
            tmp_path,
            [*clean_docs, pii_doc, *rejected_docs, contaminated_doc],
            [(1, item)],
        ),
    )

    texts = {doc_id: text for doc_id, text, _ in clean_docs} | {
        20: f"{generate_text(40, 20)} <EMAIL>"
    }
    ids = {doc_id: tiktoken_ids(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, text, len(text), ids[doc_id], len(ids[doc_id]))
        for doc_id, text in texts.items()
    ]
    assert (
        rows(result.select("doc_id", "text", "n_chars", "token_ids", "n_tokens"))
        == expected
    )


@pytest.mark.parametrize("number, n_kept", list(enumerate([10, 10, 13, 15, 15])))
def test_each_stage_handles_edge_case_rows(spark, tmp_path, number, n_kept):
    _, stage = corpus_pipeline.STAGES[number]
    corpus_dir = write_corpus(
        tmp_path, make_edge_case_documents(), [(1, generate_text(20, 2))]
    )
    docs = with_conflicting_columns(read_table(spark, corpus_dir, "documents"))
    result = stage(spark, docs, corpus_dir)
    added_columns = (
        ["token_ids", "n_tokens"] if stage is corpus_pipeline.tokenise else []
    )
    assert (
        result.dtypes[: len(docs.columns)] == docs.dtypes
        and result.columns == docs.columns + added_columns
    )
    output_rows = result.collect()
    assert len(output_rows) == n_kept and preserves_conflicting_columns(output_rows)


@pytest.mark.parametrize("job", JOBS)
def test_jobs_return_no_rows_for_empty_tables(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []
