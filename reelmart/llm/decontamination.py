"""Benchmark decontamination: find documents that contain benchmark items to keep test data out of training data.

The item index is broadcast, so documents are scanned but not shuffled. A benchmark whose estimated size exceeds
``block_bytes`` is split into blocks, with one scan per block, to keep the broadcast size bounded.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from reelmart.llm.containment import ContainmentIndex, required_permutations
from reelmart.llm.corpus import (
    ROW_KEY,
    join_results,
    row_key,
    unique_column_name,
    encode_utf8,
)
from reelmart.llm.workers import arrow_type, decoded, map_column
from reelmart.operators.sets import union_all
from reelmart.sources.scratch import materialize

MATCHES_TYPE = "array<struct<item_id: long, containment: double>>"

_BYTES_PER_MINHASH = 48
_BYTES_PER_CHAR = 32


@dataclass(frozen=True)
class Benchmark:
    """Benchmark ``items`` (item_id, text) and the settings for matching documents against them.

    A document matches an item if at least ``threshold`` of the item's distinct ``shingle_words``-word shingles appear
    anywhere in its text. Every match is verified on the actual words, and the false negative rate is at most
    ``miss_probability``. ``block_bytes`` limits index memory per block. See ``ContainmentIndex`` for short texts.

    Null and empty texts never match, on either side. Duplicate items count once, items with the same text all match,
    and IDs may be null. Duplicate documents produce identical results. Either table may be empty.
    """

    items: DataFrame
    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-7
    block_bytes: int = 256 << 20

    def flag(self, docs_df: DataFrame, output_col: str = "matches") -> DataFrame:
        """Add ``output_col``, a sorted array of the (``item_id``, ``containment``) matches for each document.

        An existing column with that name is replaced. All other columns are preserved.
        """
        prior_col = unique_column_name(docs_df, "earlier_matches")
        searched_df, matches = self._search(docs_df, prior_col)
        return searched_df.withColumn(output_col, sort_array(matches)).drop(prior_col)

    def remove_from(self, docs_df: DataFrame) -> DataFrame:
        """Filter out documents that contain a benchmark item, preserving all columns."""
        prior_col = unique_column_name(docs_df, "earlier_matches")
        searched_df, matches = self._search(docs_df, prior_col)
        return searched_df.where(size(matches) == 0).drop(prior_col)

    def _search(self, docs_df: DataFrame, prior_col: str) -> tuple[DataFrame, Column]:
        """Return the documents with any prior blocks' matches in ``prior_col``, and an expression for all matches."""
        *prior_blocks, last_block = self._blocks()
        match_dfs = []
        for block_df in prior_blocks:
            index = self._index(block_df)
            match_df = docs_df.select(
                *row_key(), explode(_find_matches(index)).alias("match")
            )
            match_dfs.append(materialize(match_df))
            index.destroy()
        matches = _find_matches(self._index(last_block))
        if not match_dfs:
            return docs_df, matches
        prior_df = (
            union_all(match_dfs)
            .groupBy(*ROW_KEY)
            .agg(collect_set("match").alias("matches"))
        )
        return join_results(docs_df, prior_df, prior_col), concat(
            matches, coalesce(col(prior_col)["matches"], array())
        )

    def _blocks(self) -> list[DataFrame]:
        """Hash-partition the distinct items until each block, excluding its largest item, fits in ``block_bytes``."""
        items_df = self.items.select(
            col("item_id").cast("long"), encode_utf8("text").alias("text")
        ).distinct()
        n_bytes = (
            _BYTES_PER_CHAR * length("text").cast("long")
            + _BYTES_PER_MINHASH * self._n_permutations()
        )
        n_blocks = 1
        while True:
            block_id = pmod(xxhash64("item_id", "text"), n_blocks)
            sizes_df = items_df.groupBy(block_id).agg(
                (F.sum(n_bytes) - F.max(n_bytes)).alias("n_bytes")
            )
            max_size = sizes_df.agg(F.max("n_bytes")).first()[0] or 0
            if max_size <= self.block_bytes:
                return [items_df.where(block_id == i) for i in range(n_blocks)]
            n_blocks = n_blocks * max_size // self.block_bytes + 1

    def _index(self, block_df: DataFrame) -> Broadcast:
        items = [
            (item_id, text.decode("utf-8", "replace"))
            for item_id, text in block_df.collect()
        ]
        index = ContainmentIndex(
            items, self.shingle_words, self.threshold, self._n_permutations()
        )
        return block_df.sparkSession.sparkContext.broadcast(index)

    def _n_permutations(self) -> int:
        return required_permutations(self.threshold, self.miss_probability)


def _find_matches(index: Broadcast) -> Column:
    matches_type = arrow_type(MATCHES_TYPE)

    def search_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(index.value.search(decoded(batch)), matches_type)
            for batch in batches
        )

    return map_column(search_texts, encode_utf8("text"), MATCHES_TYPE)
