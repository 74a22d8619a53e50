import hashlib
import random
import struct
import sys
import unicodedata

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from reelmart.llm import queries
from reelmart.llm.arrays import BatchCache
from reelmart.llm.bpe import BytePairTokenizer, decode, encode
from reelmart.llm.merging import BUCKET_WIDTHS, BpeMerger
from reelmart.llm.vocabularies import (
    MULTILINGUAL_RANKS_FILE,
    SPLIT_PATTERN,
    read_ranks,
    resolve_tokenizer_path,
)
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    make_edge_case_documents,
    generate_text,
    records,
    table,
    with_conflicting_columns,
)
from tests.support import rows

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


def encode_token_ids(tokenizer, text):
    pieces = [piece for batch, _ in tokenizer.split([text]) for piece in batch]
    return tokenizer.piece_encoder()(pieces).flatten().to_pylist()


def test_merges_leftmost_lowest_rank_pair_first():
    merger = BpeMerger(
        BYTE_VOCAB | {b"bc": 256, b"aa": 257, b"ab": 258, b"aabc": 259, b"xyz": 260}
    )
    pieces = [b"aaa", b"abc", b"aabcd", b"xyz", b"xyzz"]
    assert merger.encode(pieces).to_pylist() == [
        [257, 97],
        [97, 256],
        [259, 100],
        [260],
        list(b"xyzz"),
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.text(
        st.sampled_from("aeht's'llD 019 \n\t\r\x1c\x85\u00a0.!é漢\U0001f600\x00"),
        max_size=80,
    )
)
def test_token_ids_match_tiktoken(tokenizer, tiktoken_ids, text):
    assert encode_token_ids(tokenizer, text) == tiktoken_ids(text)


def test_splitting_matches_tiktoken_for_all_assigned_code_points(
    tokenizer, tiktoken_ids
):
    excluded_categories = ("Cn", "Cs", "Co")
    chars = (
        char
        for char in map(chr, range(sys.maxunicode))
        if unicodedata.category(char) not in excluded_categories
    )
    text = "".join(f"{char}'s" for char in chars)
    assert encode_token_ids(tokenizer, text) == tiktoken_ids(text)


def test_encodes_words_at_and_beyond_bucket_boundaries(tokenizer, tiktoken_ids):
    rng = random.Random(1)
    lengths = [
        width + offset for width in (*BUCKET_WIDTHS, 5000) for offset in (-2, -1, 0, 1)
    ]
    text = " ".join(
        "".join(rng.choices(letters, k=n))
        for n in lengths
        for letters in ("a", "ab", "etaoinsh")
    )
    assert encode_token_ids(tokenizer, text) == tiktoken_ids(text)


def test_multilingual_vocabulary_matches_tiktoken():
    ranks = read_ranks(resolve_tokenizer_path(MULTILINGUAL_RANKS_FILE))
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    text = f"{generate_text(300, 1, 'ru')} {generate_text(300, 2, 'de')} 漢字とかな"
    assert encode_token_ids(
        BytePairTokenizer(ranks), text
    ) == reference_encoding.encode_ordinary(text)


def test_cache_returns_correct_results_when_capacity_is_exceeded(tokenizer):
    cache = BatchCache(tokenizer.merger.encode, capacity=3)
    pieces = [word.encode() for word in generate_text(40, 1).split()]
    for start in range(0, 40, 2):
        assert cache(pieces[start : start + 5]) == tokenizer.merger.encode(
            pieces[start : start + 5]
        )


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, tokenizer, tiktoken_ids, packed):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_documents())
    ).withColumn("ids", encode("text", tokenizer, packed))
    result = docs.withColumn("decoded", decode(col("ids"), tokenizer)).collect()
    assert len(result) == len(
        make_edge_case_documents()
    ) and preserves_conflicting_columns(result)
    for row in result:
        ids = tiktoken_ids(row.text or "")
        assert row.ids == (struct.pack(f"<{len(ids)}I", *ids) if packed else ids)
        assert row.decoded == (row.text or "").encode()


def test_null_and_unknown_ids_decode_to_null(spark, tokenizer, tiktoken_ids):
    id_lists = [None, [1, None], [-1], [10**6], [], tiktoken_ids("fine")]
    input_df = table(spark, list(enumerate(id_lists)), "n long, ids array<int>")
    result = input_df.select("n", decode(col("ids"), tokenizer))
    assert [decoded for _, decoded in rows(result)] == [
        None,
        None,
        None,
        None,
        b"",
        b"fine",
    ]


def test_truncated_packed_ids_decode_to_null(spark, tokenizer, tiktoken_ids):
    packed = struct.pack("<I", *tiktoken_ids("fine"))
    # Synthetic test data with deliberately truncated IDs.
    input_df = table(
        spark,
        list(enumerate([packed[:3], packed + packed[:1], None, b"", packed])),
        "n long, ids binary",
    )
    result = input_df.select("n", decode(col("ids"), tokenizer))
    assert [decoded for _, decoded in rows(result)] == [None, None, None, b"", b"fine"]


def test_round_trip_report_on_sample_corpus(spark, sample_data, tiktoken_ids):
    expected = []
    for doc in records(sample_data, "documents"):
        ids = tiktoken_ids(doc["text"])
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = (
            hashlib.sha256(data).hexdigest() for data in (packed, doc["text"].encode())
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert rows(queries.token_round_trip(spark, sample_data)) == sorted(expected)
