"""Word-level language identification, aggregated to a language per document.

The model is fitted on a bounded sample of labelled documents and broadcast. Inference requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    char_length,
    col,
    greatest,
    isnotnull,
    lit,
    make_valid_utf8,
    map_from_arrays,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from reelmart.llm.arrays import lists, run_indices, make_struct_array
from reelmart.llm.corpus import encode_utf8
from reelmart.llm.crf import WordTagger
from reelmart.llm.words import LETTERS, Words, iter_text_chunks
from reelmart.llm.workers import decoded, map_column

UNDETERMINED = "und"

SAMPLE_ROWS = 4000
SAMPLE_CHARS = 400
# Each language's weights take 1 MiB, so this caps the broadcast size.
MAX_LANGUAGES = 128
MIN_SCORE = 0.5

LANGUAGE_TYPE = "struct<lang: string, score: double, spans: array<struct<lang: string, start: long, end: long>>>"

_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """A word tagger and the mapping from its labels to languages."""

    languages: tuple[str, ...]
    tagger: WordTagger

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample_rows: int = SAMPLE_ROWS,
        sample_chars: int = SAMPLE_CHARS,
    ) -> "LanguageModel":
        """Train on the ``text`` and ``lang`` of at most ``sample_rows`` documents, balanced across languages.

        Each document contributes one passage of at most ``sample_chars`` from anywhere in its text. Documents and
        offsets are selected by text hash, so the sample is independent of partitioning and duplicate rows count
        once. Rows with no language or no letters are ignored. Without training data (e.g. an empty table), the
        model labels every text as undetermined.
        """
        sample = _sample_passages(docs, sample_rows, sample_chars)
        languages, labels = np.unique(
            np.array([lang for lang, _ in sample], object), return_inverse=True
        )
        words = Words([passage for _, passage in sample], LETTERS)
        return cls(
            tuple(languages),
            WordTagger.fit(
                words, np.repeat(labels, words.counts), max(len(languages), 1)
            ),
        )

    def identify(self, text: Column | str) -> Column:
        """Return a struct with the text's ``lang``, its ``score`` and ``spans`` of consecutive same-language words.

        ``lang`` is the language with the largest expected share of the words, with ties broken by name, and
        ``score`` is that share. Span offsets are in code points. Text that is null, empty or has no letters is
        ``UNDETERMINED``, with score 0 and no spans. Other columns have no effect, regardless of their names. To
        bound memory, text longer than ``STRETCH_CHARS`` is tagged in separate chunks of about that length.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)

        def label_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (broadcast_model.value._label(decoded(batch)) for batch in batches)

        return map_column(label_words, encode_utf8(text), LANGUAGE_TYPE)

    def _label(self, texts: list[str]) -> pa.Array:
        expected_words = np.zeros((len(self.tagger.transitions), len(texts)))
        runs = []
        for offset, chunks in iter_text_chunks(
            [text if self.languages and _LETTER.search(text) else "" for text in texts]
        ):
            words = Words(chunks, LETTERS)
            marginals, text_ids = self.tagger.marginals(words), run_indices(
                words.counts
            )
            expected_words += [
                np.bincount(text_ids, probs, len(texts)) for probs in marginals.T
            ]
            shift = offset - words.text_starts[text_ids]
            runs.append(
                _merge_adjacent_runs(
                    text_ids,
                    marginals.argmax(axis=1),
                    words.starts + shift,
                    words.ends + shift,
                )
            )

        lang_codes = pa.array([*self.languages, UNDETERMINED])
        n_words = expected_words.sum(axis=0)
        shares = (expected_words / np.maximum(n_words, 1)).round(6)
        text_ids, labels, starts, ends = _merge_adjacent_runs(
            *np.concatenate(runs, axis=1)
        )
        return make_struct_array(
            lang=lang_codes.take(
                np.where(n_words > 0, shares.argmax(axis=0), len(self.languages))
            ),
            score=shares.max(axis=0),
            spans=lists(
                make_struct_array(lang=lang_codes.take(labels), start=starts, end=ends),
                np.bincount(text_ids, minlength=len(texts)),
            ),
        )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep documents in which one language accounts for at least ``min_score`` of the words.

    Documents without letters are dropped. If the model has no languages, all other documents are kept.
    """
    if not model.languages:
        return docs.where(col("text").rlike(_LETTER.pattern))
    return docs.where(model.identify("text")["score"] >= min_score)


def _merge_adjacent_runs(
    text_ids: np.ndarray, labels: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Merge adjacent spans with the same text id and label, returning a 4 x N array with rows in argument order."""
    boundaries = np.flatnonzero(
        np.diff(text_ids * MAX_LANGUAGES + labels, prepend=-1, append=-1)
    )
    return np.stack(
        [
            text_ids[boundaries[:-1]],
            labels[boundaries[:-1]],
            starts[boundaries[:-1]],
            ends[boundaries[1:] - 1],
        ]
    )


def _sample_passages(
    docs: DataFrame, n_rows: int, n_chars: int
) -> list[tuple[str, str]]:
    labelled = docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).where(isnotnull("lang"))
    lang_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages.")
    if not lang_counts:
        return []

    # Estimate each document's pseudo-random rank within its language from its hash, to avoid a sort.
    text_hash = shiftrightunsigned(xxhash64("text"), 11)
    rank = (
        text_hash
        / 2.0**53
        * map_from_arrays(lit(list(lang_counts)), lit(list(lang_counts.values())))[
            col("lang")
        ]
    )
    start = text_hash % greatest(char_length("text") - n_chars + 1, lit(1)) + 1
    passage = make_valid_utf8(substring("text", start.cast("int"), n_chars))
    prefiltered = labelled.where(rank < 2 * n_rows / len(lang_counts))
    candidates = (
        prefiltered.select(rank.alias("place"), "lang", passage.alias("passage"))
        .dropna()
        .distinct()
    )
    sample = candidates.orderBy("place", "lang", "passage").take(n_rows)
    return [(row.lang, row.passage) for row in sample if _LETTER.search(row.passage)]
