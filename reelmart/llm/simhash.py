"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002).

Finding the groups reads each text once and never shuffles it. Fingerprints are deduplicated before the similarity
search, so a group of exact duplicates costs the same as a single document.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, xxhash64

from reelmart.llm.corpus import ROW_KEY, row_key, unique_column_name, encode_utf8
from reelmart.llm.gray_index import find_spanning_edges
from reelmart.llm.workers import map_column
from reelmart.operators.graph import connected_components
from reelmart.operators.ranking import top_per_group
from reelmart.operators.skew import skew_join
from reelmart.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

_COUNT_BATCH_SIZE = np.iinfo(np.uint16).max


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text: the bits set in the XXH64 of more than half its word shingles.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle is counted. Text
    shorter than a shingle is treated as a single shingle, and null or blank text has fingerprint 0.
    """

    def fingerprint_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [_compute_simhash(value, shingle_words) for value in batch.to_pylist()],
                pa.int64(),
            )

    return map_column(fingerprint_texts, encode_utf8(text), "long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are connected if the Hamming distance between their fingerprints is at most ``max_distance``. Null and
    blank texts are matched like any other. A null id sorts last, so it is the component id only if the group has no
    other ids. Duplicate rows each produce an output row, and empty input returns an empty DataFrame. Columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    grouped = skew_join(
        fingerprints, _find_representatives(fingerprints, max_distance), "fingerprint"
    )
    return grouped.select(
        "row.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each of the ``near_duplicate_groups``, preserving all columns.

    Ties are broken by a hash of the text, then by a hash of the other columns.
    """
    representatives = _find_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    doc_col, version_col, rank_col = (
        unique_column_name(docs, name) for name in (*ROW_KEY, "copy_number")
    )
    retained_keys = (
        representatives.where(col("first") == col("leader"))
        .select("leader.*")
        .select(*ROW_KEY)
        .toDF(doc_col, version_col)
    )
    # Duplicate rows are dropped on the map side of the shuffle, and the join reuses that shuffle.
    keyed = docs.withColumns(dict(zip((doc_col, version_col), row_key())))
    deduplicated = top_per_group(
        keyed, [doc_col, version_col], [_content_hash(docs)], 1, rank_col
    )
    return deduplicated.join(retained_keys, [doc_col, version_col]).drop(
        doc_col, version_col, rank_col
    )


def _content_hash(docs: DataFrame) -> Column:
    non_text_cols = (name.replace("`", "``") for name in docs.columns if name != "text")
    return xxhash64(struct(*(f"`{name}`" for name in non_text_cols)).cast("string"))


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    row = struct(*row_key(), "doc_id").alias("row")
    return materialize(
        docs.select(row, fingerprint("text", shingle_words).alias("fingerprint"))
    )


def _find_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``first`` row and the first row of its component (``leader``)."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("row").alias("first"))
    )
    components = connected_components(
        find_spanning_edges(distinct.select("fingerprint"), max_distance)
    )
    members = materialize(
        distinct.join(
            components.withColumnRenamed("vertex", "fingerprint"), "fingerprint"
        )
    )
    with_representative = skew_join(
        members,
        members.groupBy("component").agg(F.min("first").alias("leader")),
        "component",
    )
    all_fingerprints = distinct.join(
        with_representative.select("fingerprint", "leader"), "fingerprint", "left"
    )
    return all_fingerprints.withColumn("leader", coalesce("leader", "first"))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    normalized = b" ".join(text.lower().split())
    if not normalized:
        return 0
    spaces = np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" "))
    ends = np.append(spaces[shingle_words - 1 :], len(normalized))
    starts = np.append(0, spaces[: len(ends) - 1] + 1)
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(ends), _COUNT_BATCH_SIZE):
        bounds = (
            bound[offset : offset + _COUNT_BATCH_SIZE].tolist()
            for bound in (starts, ends)
        )
        shingles = [normalized[start:end] for start, end in zip(*bounds)]
        hashes = np.frombuffer(
            b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), np.uint8
        )
        bit_counts += np.unpackbits(hashes).reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(ends)).tobytes(), "big", signed=True
    )
