"""Text metrics used by the quality rules: word and line counts, and tokenizer fertility statistics.

Words are split on ASCII whitespace. Each word is tokenized as if preceded by a space, and whitespace itself is not
measured, so formatting does not affect a text's fertility.
"""

from collections.abc import Iterator, Mapping
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tiktoken
from pyspark.sql import Column, SparkSession

from reelmart.llm.arrays import (
    BatchCache,
    lists,
    run_offsets,
    run_indices,
    concat_ranges,
    run_sums,
    make_struct_array,
)
from reelmart.llm.corpus import encode_utf8
from reelmart.llm.vocabularies import SPLIT_PATTERN, read_ranks, read_vocabulary
from reelmart.llm.words import detect_dominant_scripts
from reelmart.llm.workers import decoded, map_column

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 8

COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORDS_PER_BATCH = 1 << 17
_LONG_WORD_CHARS = 1 << 16
_PRE_TOKEN = regex.compile(SPLIT_PATTERN)
_WHITE_SPACE = b" \t\n\v\f\r"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_FERTILITY_TYPE = "struct<n_tokens: long, chars_per_token: double, fallback_share: double, entropy: double>"


class Vocabulary(Protocol):
    """Tokenizer interface. ``is_fallback`` flags the byte or partial-character ids used for out-of-vocabulary text."""

    is_fallback: np.ndarray

    def encode(self, words: list[str]) -> list[list[int]]: ...


class PieceVocabulary:
    """A tokenizer backed by a SentencePiece model."""

    def __init__(self, path: Path | str):
        self._processor = model = sentencepiece.SentencePieceProcessor(
            model_proto=read_vocabulary(path)
        )
        self.is_fallback = np.array(
            [
                model.is_byte(piece) or model.is_unknown(piece)
                for piece in range(len(model))
            ]
        )

    def encode(self, words: list[str]) -> list[list[int]]:
        return self._processor.encode(words, num_threads=1) if words else []


class RankVocabulary:
    """A tokenizer backed by a byte-level BPE rank file."""

    def __init__(self, path: Path | str):
        self._ranks = read_ranks(path)
        self.is_fallback = np.zeros(max(self._ranks.values()) + 1, bool)
        for token, rank in self._ranks.items():
            self.is_fallback[rank] = token.decode("utf-8", "ignore").encode() != token

    @cached_property
    def _word_encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "words",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _piece_encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "pieces", pat_str="(?s).+", mergeable_ranks=self._ranks, special_tokens={}
        )

    def encode(self, words: list[str]) -> list[list[int]]:
        return [self._ids(f" {word}") for word in words]

    def _ids(self, word: str) -> list[int]:
        """Encode a word. Long words are pre-tokenized here with the same pattern to avoid a tiktoken stack overflow."""
        if len(word) < _LONG_WORD_CHARS:
            return self._word_encoding.encode_ordinary(word)
        return list(
            chain.from_iterable(
                map(self._piece_encoding.encode_ordinary, _PRE_TOKEN.findall(word))
            )
        )


def measure(text: Column | str, vocabularies: Mapping[str, Vocabulary]) -> Column:
    """Return a struct of the full text's ``COUNT_FIELDS``, dominant ``script`` and ``fertility`` per named vocabulary.

    ``word_chars`` counts the code points in words, ``n_symbols`` the occurrences of ``SYMBOLS``, ``n_dup_lines`` the
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words covered by n-grams of
    ``REPEAT_WORDS`` words that occur at least twice in the text. Fertility consists of ``n_tokens``,
    ``chars_per_token``, ``fallback_share`` (the fraction of fallback tokens) and the token ``entropy`` in bits. All
    of these metrics are 0 for null or blank text.
    """
    broadcast_vocabularies = SparkSession.active().sparkContext.broadcast(
        dict(vocabularies)
    )

    def measure_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_words = BatchCache(
            lambda words: _encode_words(words, broadcast_vocabularies.value)
        )
        for batch in batches:
            texts = batch.to_pylist()
            word_lists = [text.split() for text in texts]
            words, n_words = list(chain.from_iterable(word_lists)), np.array(
                [len(word_list) for word_list in word_lists]
            )
            n_chars = np.array(
                [
                    len(text.translate(None, _WHITE_SPACE + _CONTINUATION_BYTES))
                    for text in texts
                ]
            )
            starts = range(0, len(words) + 1, _WORDS_PER_BATCH)
            tokens = pa.concat_arrays(
                [
                    encode_words(words[start : start + _WORDS_PER_BATCH])
                    for start in starts
                ]
            )
            fertility = {
                name: _compute_fertility(
                    tokens.field(name), n_words, n_chars, vocabulary.is_fallback
                )
                for name, vocabulary in broadcast_vocabularies.value.items()
            }
            yield make_struct_array(
                n_words=n_words,
                word_chars=n_chars,
                n_symbols=[
                    len(text) - len(text.translate(None, SYMBOLS)) for text in texts
                ],
                n_dup_lines=[_count_duplicate_lines(text) for text in texts],
                n_repeat_words=_count_repeated_words(words, n_words),
                script=detect_dominant_scripts(decoded(batch)),
                fertility=make_struct_array(**fertility),
            )

    counts_ddl = ", ".join(f"{name}: long" for name in COUNT_FIELDS)
    fertility_ddl = ", ".join(f"`{name}`: {_FERTILITY_TYPE}" for name in vocabularies)
    return map_column(
        measure_texts,
        encode_utf8(text),
        f"struct<{counts_ddl}, script: string, fertility: struct<{fertility_ddl}>>",
    )


def _encode_words(
    words: list[bytes], vocabularies: Mapping[str, Vocabulary]
) -> pa.StructArray:
    decoded_words = [word.decode("utf-8", "replace") for word in words]
    encoded = {
        name: vocabulary.encode(decoded_words)
        for name, vocabulary in vocabularies.items()
    }
    flat_ids = {
        name: np.fromiter(chain.from_iterable(ids), np.int32)
        for name, ids in encoded.items()
    }
    return make_struct_array(
        **{
            name: lists(flat_ids[name], list(map(len, ids)))
            for name, ids in encoded.items()
        }
    )


def _compute_fertility(
    ids_per_word: pa.ListArray,
    n_words: np.ndarray,
    n_chars: np.ndarray,
    is_fallback: np.ndarray,
) -> pa.Array:
    ids = ids_per_word.flatten().to_numpy()
    n_tokens = run_sums(ids_per_word.value_lengths().to_numpy(), n_words)
    divisor = np.maximum(n_tokens, 1)
    pairs, frequency = np.unique(
        run_indices(n_tokens) * len(is_fallback) + ids, return_counts=True
    )
    text_idx, token_id = np.divmod(pairs, len(is_fallback))
    probability = frequency / divisor[text_idx]
    return make_struct_array(
        n_tokens=n_tokens,
        chars_per_token=n_chars / divisor,
        fallback_share=np.bincount(
            text_idx, frequency * is_fallback[token_id], len(n_words)
        )
        / divisor,
        entropy=np.bincount(
            text_idx, probability * np.log2(1 / probability), len(n_words)
        ),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: list[bytes], n_words: np.ndarray) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text. Prefix doubling gives collision-free n-gram ids."""
    ngram_ids = _factorize(
        run_indices(n_words) << 32 | _factorize(pa.array(words, pa.binary()))
    )
    ngram_size = 1
    while ngram_size < REPEAT_WORDS:
        step = min(ngram_size, REPEAT_WORDS - ngram_size)
        ngram_ids = _factorize(
            ngram_ids[:-step].astype(np.int64) << 32 | ngram_ids[step:]
        )
        ngram_size = ngram_size + step
    starts = concat_ranges(
        run_offsets(n_words)[:-1], np.maximum(n_words - REPEAT_WORDS + 1, 0)
    )
    repeated_starts = starts[np.bincount(ngram_ids[starts])[ngram_ids[starts]] > 1]
    is_covered = np.zeros(len(words), bool)
    for offset in range(REPEAT_WORDS):
        is_covered[repeated_starts + offset] = True
    return run_sums(is_covered, n_words)


def _factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode ``values`` as small integer codes, with equal values sharing a code."""
    return pc.dictionary_encode(values).indices.to_numpy()
