"""Exact substring deduplication using a partitioned suffix array and longest previous factors (LPF).

A window is the substring of ``min_length`` bytes at a given position, and its anchor is its minimizer hash. Equal
windows always have the same anchor, so the suffix array can be partitioned into small independent groups:

1. Split texts into fragments: runs of consecutive windows with the same anchor. Only the anchors are shuffled at
   this stage. An anchor that occurs once cannot belong to a duplicate, which prunes most of a typical corpus.
2. Deduplicate the fragments, keeping the earliest, so a passage with a billion copies is sorted only once.
3. Re-split anchors that still have too many fragments using longer anchors, which bounds the size of every group.
4. Sort the suffixes of each group within a task. A window whose LPF is shorter than ``min_length`` is a first
   occurrence. Every window not reported as a first occurrence is a duplicate.

Hashes are used only for partitioning. Matching compares the raw bytes, so the result is exact.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_prepend,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    length,
    lit,
    size,
    sort_array,
    struct,
    zip_with,
)

from reelmart.llm.arrays import run_offsets, run_indices, concat_ranges
from reelmart.llm.corpus import (
    ROW_KEY,
    join_results,
    row_key,
    unique_column_name,
    encode_utf8,
)
from reelmart.llm.suffixes import split_at_anchors, longest_previous_factors
from reelmart.llm.workers import SLAB_BYTES, arrow_type, map_column, map_rows
from reelmart.operators.sets import union_all
from reelmart.operators.skew import HotKeys
from reelmart.session import configured
from reelmart.sources.scratch import materialize

MIN_LENGTH = 200
MAX_FRAGMENTS_PER_ANCHOR = 256

_ANCHOR_SCHEMA = "doc long, version long, start int, end int, anchor long"
_FRAGMENT_SCHEMA = (
    "doc long, version long, copied boolean, start int, anchor long, content binary"
)
_RUN_SCHEMA = "doc long, version long, start int, end int, copied boolean"
_RESULT_TYPE = "struct<removed: array<struct<start: long, end: long>>, kept: binary>"
_SORT_BATCH_BYTES = 4 * SLAB_BYTES
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    keep_first: bool = True,
    max_fragments: int = MAX_FRAGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Add ``removed``, the maximal byte ranges covered by duplicate windows, and ``kept``, the remaining bytes.

    With ``keep_first``, a window is removed if it also occurs earlier, ordered by ``doc_id`` and then position.
    Otherwise every occurrence of a duplicated window is removed. Windows are matched against the original input, may
    overlap and never span documents. A range boundary can split a multi-byte character, so ``kept`` is binary.
    ``max_fragments`` affects only the execution plan, not the result.

    Null text is treated as empty, text shorter than a window is unchanged, and there is no maximum text length. A
    null ``doc_id`` sorts last, and texts with the same id are ordered by their hash. Duplicate rows count as copies
    of each other and tie for first occurrence. Empty input returns an empty DataFrame. Existing ``removed`` and
    ``kept`` columns are overwritten, and all other columns are preserved.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1.")
    texts = docs.select(*row_key(), encode_utf8("text").alias("content")).where(
        length("content") >= min_length
    )
    with configured(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        unique_runs = materialize(
            _merge_adjacent_runs(_find_unique_anchor_fragments(texts, min_length))
        )
        fragments = _build_bounded_fragments(
            _find_candidate_spans(texts, unique_runs, min_length),
            min_length,
            max_fragments,
        )
        first_runs = (
            _find_first_occurrences(fragments, min_length)
            .where(lit(keep_first) | ~col("copied"))
            .drop("copied")
        )
        exploded_unique_runs = unique_runs.select(
            *ROW_KEY, inline(arrays_zip("start", "end"))
        )
        retained_runs = materialize(
            _merge_adjacent_runs(first_runs.unionByName(exploded_unique_runs))
        )

    runs_col = unique_column_name(docs, "staying_windows")
    duplicate_runs = _find_gaps(
        col(runs_col)["start"],
        col(runs_col)["end"],
        length(encode_utf8("text")) - min_length + 1,
    )
    result = join_results(docs, retained_runs, runs_col).withColumn(
        runs_col, _remove_windows(encode_utf8("text"), duplicate_runs, min_length)
    )
    return result.withColumns(
        {name: col(runs_col)[name] for name in ("removed", "kept")}
    ).drop(runs_col)


def _anchor_lengths(min_length: int) -> list[int]:
    """Return anchor lengths from a third of a window (few fragments) to a full window (shared only by duplicates)."""
    margins = [2 * min_length // 3]
    while margins[-1]:
        margins.append(margins[-1] // 6)
    return [min_length - margin for margin in margins]


def _find_unique_anchor_fragments(texts: DataFrame, min_length: int) -> DataFrame:
    """Return the window runs whose anchor occurs once in the corpus. Selecting these avoids a join on hot anchors."""
    ngram_size = _anchor_lengths(min_length)[0]

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_idx, start, end, anchor = split_at_anchors(
                batch["content"].to_pylist(), min_length, ngram_size
            )
            yield _build_record_batch(
                batch,
                text_idx,
                ROW_KEY,
                start=start.astype(np.int32),
                end=end.astype(np.int32),
                anchor=anchor,
            )

    location_cols = [*ROW_KEY, "start", "end"]
    by_anchor = map_rows(extract_anchors, texts, _ANCHOR_SCHEMA).groupBy("anchor")
    anchor_counts = by_anchor.agg(
        count("*").alias("n"), *(F.min(name).alias(name) for name in location_cols)
    )
    return anchor_counts.where(col("n") == 1).select(*location_cols)


def _merge_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Merge adjacent runs and return them as sorted ``start`` and ``end`` arrays, one row per document."""
    starts = collect_list("start")
    ends = collect_list("end")
    by_document = runs.repartition(*ROW_KEY).groupBy(*ROW_KEY)
    return by_document.agg(
        sort_array(array_except(starts, ends)).alias("start"),
        sort_array(array_except(ends, starts)).alias("end"),
    )


def _find_gaps(starts: Column, ends: Column, n_windows: Column) -> Column:
    """Return the window runs not covered by the given runs. Null arrays are treated as empty."""
    empty = array().cast("array<int>")
    bounds = array_prepend(coalesce(ends, empty), 0), array_append(
        coalesce(starts, empty), n_windows
    )
    gaps = zip_with(
        *bounds, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )
    return F.filter(gaps, lambda gap: gap["start"] < gap["end"])


def _find_candidate_spans(
    texts: DataFrame, unique_runs: DataFrame, min_length: int
) -> DataFrame:
    """Return the texts that may contain duplicates, with their candidate runs in ``windows``."""
    windows = _find_gaps(
        col("start"), col("end"), length("content") - min_length + 1
    ).alias("windows")
    joined = texts.join(unique_runs, list(ROW_KEY), "left")
    spans = joined.select(
        *ROW_KEY, lit(False).alias("copied"), lit(0).alias("start"), "content", windows
    )
    return spans.where(size("windows") > 0)


def _build_bounded_fragments(
    spans: DataFrame, min_length: int, max_fragments: int
) -> DataFrame:
    """Return distinct fragments covering every window's first occurrence, re-splitting hot anchors to limit skew."""
    finalized = []
    for ngram_size in _anchor_lengths(min_length):
        fragments = materialize(
            _deduplicate_fragments(_split_into_fragments(spans, min_length, ngram_size))
        )
        oversized = materialize(
            fragments.groupBy("anchor")
            .count()
            .where(col("count") > max_fragments)
            .drop("count")
        )
        if ngram_size == min_length or oversized.isEmpty():
            break
        hot_keys = HotKeys.of(fragments, "anchor")
        finalized.append(hot_keys.join(fragments, oversized, "anchor", "left_anti"))
        all_windows = struct(
            lit(0).alias("start"), (length("content") - min_length + 1).alias("end")
        )
        spans = hot_keys.join(fragments, oversized, "anchor", "left_semi").withColumn(
            "windows", array(all_windows)
        )
    return union_all([*finalized, fragments])


def _split_into_fragments(
    spans: DataFrame, min_length: int, ngram_size: int
) -> DataFrame:
    """Split the ``windows`` of each ``content`` into fragments, using anchors of ``ngram_size`` bytes.

    The ``start`` column is the offset of ``content`` in its document.
    """
    overlap = min_length - 1
    batch_size = SLAB_BYTES // min_length + 1

    def extract_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, row_idx = batch["content"].to_pylist(), run_indices(
                batch["windows"].value_lengths().to_numpy()
            )
            run_starts, run_ends = (
                bound.to_numpy() for bound in batch["windows"].flatten().flatten()
            )
            segments = [
                contents[i][start : end + overlap]
                for i, start, end in zip(row_idx, run_starts, run_ends)
            ]
            segment_offsets = batch["start"].to_numpy()[row_idx] + run_starts
            fragments = split_at_anchors(segments, min_length, ngram_size)
            for offset in range(0, len(fragments.text), batch_size):
                segment_idx, start, end, anchor = (
                    values[offset : offset + batch_size] for values in fragments
                )
                bounds = zip(
                    segment_idx.tolist(), start.tolist(), (end + overlap).tolist()
                )
                content = pa.array(
                    [segments[i][begin:stop] for i, begin, stop in bounds], pa.binary()
                )
                position = (segment_offsets[segment_idx] + start).astype(np.int32)
                yield _build_record_batch(
                    batch,
                    row_idx[segment_idx],
                    (*ROW_KEY, "copied"),
                    start=position,
                    anchor=anchor,
                    content=content,
                )

    return map_rows(extract_fragments, spans, _FRAGMENT_SCHEMA)


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    has_duplicate = ((count("*") > 1) | bool_or("copied")).alias("copied")
    earliest = fragments.groupBy("anchor", "content").agg(
        F.min(struct(*ROW_KEY, "start")).alias("place"), has_duplicate
    )
    return earliest.select("anchor", "place.*", "copied", "content")


def _find_first_occurrences(fragments: DataFrame, min_length: int) -> DataFrame:
    """Return the runs of first-occurrence windows, with ``copied`` set on those that occur again later."""

    def factorize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        buffer, n_windows = [], 0
        for _, anchor_group in groupby(rows, key=itemgetter(0)):
            for _, *fragment in anchor_group:
                buffer.append(fragment)
                n_windows += len(fragment[-1]) - min_length + 1
            if n_windows * min_length >= _SORT_BATCH_BYTES:
                yield _find_first_occurrence_runs(buffer, min_length)
                buffer, n_windows = [], 0
        if buffer:
            yield _find_first_occurrence_runs(buffer, min_length)

    projected = fragments.select("anchor", *ROW_KEY, "start", "copied", "content")
    return map_rows(
        factorize_partition,
        projected.repartition("anchor").sortWithinPartitions("anchor"),
        _RUN_SCHEMA,
    )


def _find_first_occurrence_runs(
    fragments: list[list], min_length: int
) -> pa.RecordBatch:
    *columns, contents = zip(*sorted(fragments))
    doc, version, start, fragment_has_duplicate = map(np.array, columns)
    sizes = np.fromiter(map(len, contents), np.int64)
    offsets = run_offsets(sizes)
    n_windows = sizes - min_length + 1
    suffixes = concat_ranges(offsets[:-1], n_windows)
    fragment_idx = run_indices(n_windows)
    lpf, has_duplicate = longest_previous_factors(
        b"".join(contents), suffixes, min_length
    )
    is_first = lpf < min_length
    has_duplicate = has_duplicate | fragment_has_duplicate[fragment_idx]

    run_starts = np.flatnonzero(
        np.append(
            True,
            (np.diff(fragment_idx) > 0) | np.diff(is_first) | np.diff(has_duplicate),
        )
    )
    run_starts, run_lengths = (
        run_starts[is_first[run_starts]],
        np.diff(run_starts, append=len(suffixes))[is_first[run_starts]],
    )
    source_idx = fragment_idx[run_starts]
    start_in_doc = (
        start[source_idx] + suffixes[run_starts] - offsets[source_idx]
    ).astype(np.int32)
    end_in_doc = (start_in_doc + run_lengths).astype(np.int32)
    runs = {
        "doc": doc[source_idx],
        "version": version[source_idx],
        "start": start_in_doc,
        "end": end_in_doc,
        "copied": has_duplicate[run_starts],
    }
    return pa.RecordBatch.from_pydict(runs)


def _remove_windows(content: Column, windows: Column, min_length: int) -> Column:
    """Return a struct of the byte ranges covered by the sorted runs in ``windows`` and the remaining ``content``."""
    result_type = arrow_type(_RESULT_TYPE)

    def remove_runs(
        content: bytes, windows: list[dict]
    ) -> tuple[list[tuple[int, int]], bytes]:
        removed_ranges = []
        retained_chunks = []
        position = 0
        for run in windows:
            start = (
                removed_ranges.pop()[0]
                if removed_ranges and run["start"] <= position
                else run["start"]
            )
            retained_chunks.append(content[position:start])
            position = run["end"] + min_length - 1
            removed_ranges.append((start, position))
        return removed_ranges, b"".join([*retained_chunks, content[position:]])

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [remove_runs(**row) for row in batch.to_pylist()], result_type
            )

    inputs = struct(content.alias("content"), windows.alias("windows"))
    return map_column(process_batches, inputs, _RESULT_TYPE)


def _build_record_batch(
    batch: pa.RecordBatch,
    row_idx: np.ndarray,
    passthrough_cols: tuple[str, ...],
    **columns
) -> pa.RecordBatch:
    """Take ``passthrough_cols`` from the ``batch`` rows at ``row_idx`` and append the new ``columns``."""
    return pa.RecordBatch.from_pydict(
        {name: batch[name].take(row_idx) for name in passthrough_cols} | columns
    )
