"""Hamming-distance self-join of 64-bit fingerprints using a Gray-order hierarchical index (Tang et al., 2015).

Fingerprints are sorted by Gray code rank, so those with a common bit prefix are adjacent. Each index node stores
the bit pattern common to all its fingerprints as two masks, ``ones`` and ``zeros``. The distance between two
patterns never decreases further down the tree, so a node pair is pruned as soon as it exceeds the maximum distance.
Spark traverses the levels above the fingerprint pages, and each task traverses the levels within a page pair. Page
size is fixed, so dense clusters do not produce oversized tasks.

Prefix pruning alone becomes less effective as the corpus grows. However, when the bits are split into blocks, two
similar fingerprints differ in only a few blocks. One index is therefore built per combination of ``leading`` blocks,
and any mismatch in those blocks prunes the pair immediately. Together, the indexes find every matching pair.
"""

from collections.abc import Iterator
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    col,
    collect_list,
    explode,
    expr,
    shiftright,
    spark_partition_id,
    struct,
)

from reelmart.llm.arrays import chunk_starts, lists
from reelmart.llm.workers import map_rows
from reelmart.sources.scratch import materialize

PAGE_SIZE = 1024
MAX_LEADING_BLOCKS = 3

_UPPER_FANOUT_BITS = 5
_LOWER_FANOUT = 4
_PAGE_SCHEMA = (
    "leading long, part int, page long, ones long, zeros long, fingerprints array<long>"
)


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    page_size: int = PAGE_SIZE,
    n_leading: int | None = None,
) -> DataFrame:
    """Return ``src``, ``dst`` edges that span each connected component of the fingerprint similarity graph.

    Two fingerprints match if they differ in at most ``max_distance`` bits. ``fingerprints`` must be materialized
    and have a ``fingerprint`` column of distinct values. Each task reduces its matches to a spanning forest, which
    keeps the edge count low even when nearly all pairs match. ``page_size`` and ``n_leading`` (the number of leading
    blocks) affect only the execution plan.
    """
    if not 0 <= max_distance <= 64 - MAX_LEADING_BLOCKS:
        raise ValueError(f"max_distance must be from 0 to {64 - MAX_LEADING_BLOCKS}.")
    n_leading = n_leading or _min_leading_blocks(
        fingerprints.count() / page_size, max_distance
    )
    pages = materialize(
        _build_pages(_gray_ranks(fingerprints, max_distance, n_leading), page_size)
    )

    def find_batch_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(_to_uint64(batch["leading"]), batch["left"], batch["right"])
            edges_by_pair = (
                _find_page_edges(
                    _to_uint64(a.values), _to_uint64(b.values), mask, max_distance
                )
                for mask, a, b in pairs
            )
            edges = _spanning_forest(
                np.concatenate(
                    [_spanning_forest(pair_edges) for pair_edges in edges_by_pair],
                    axis=1,
                )
            )
            yield pa.record_batch(list(edges.view(np.int64)), ["src", "dst"])

    # A retried task may produce a different forest. Materialize so a downstream shuffle cannot mix two attempts.
    return materialize(
        map_rows(
            find_batch_edges,
            _find_candidate_page_pairs(pages, max_distance),
            "src long, dst long",
        )
    )


def _min_leading_blocks(n_pages: float, max_distance: int) -> int:
    """Return the fewest leading blocks for which random fingerprints sharing those blocks fit in one page."""
    sufficient_counts = (
        count
        for count in range(1, MAX_LEADING_BLOCKS)
        if 2 ** (64 * count / (max_distance + count)) >= n_pages
    )
    return next(sufficient_counts, MAX_LEADING_BLOCKS)


def _gray_ranks(
    fingerprints: DataFrame, max_distance: int, n_leading: int
) -> DataFrame:
    """Compute each fingerprint's Gray code ``rank`` in every index. The ``leading`` bit mask identifies the index.

    The index number occupies the highest bits of the rank, so a single sort on one integer orders all indexes.
    """
    n_blocks = max_distance + n_leading
    blocks = [
        range(*bounds)
        for bounds in pairwise(64 * block // n_blocks for block in range(n_blocks + 1))
    ]
    indexes = [
        f"struct({index_id}L AS number, {_block_mask(*leading)}L AS leading, array({_block_offsets_sql(blocks, leading)}) AS places)"
        for index_id, leading in enumerate(
            sorted(
                combinations(blocks, n_leading),
                key=lambda leading: _block_mask(*leading),
            )
        )
    ]
    shifted_blocks = (
        f"shiftleft((fingerprint & {_block_mask(block)}L) >>> {block.start}, places[{position}])"
        for position, block in enumerate(blocks)
    )
    ranked = fingerprints.selectExpr(
        "fingerprint", f"inline(array({', '.join(indexes)}))"
    )
    ranked = ranked.withColumn("rank", expr(" | ".join(shifted_blocks)))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn("rank", expr(f"rank ^ (rank >>> {shift})"))
    index_bits = len(indexes).bit_length() + 1
    rank_sql = f"shiftleft(number, {64 - index_bits}) | (rank >>> {index_bits}) AS rank"
    return ranked.selectExpr("leading", "fingerprint", rank_sql)


def _block_mask(*blocks: range) -> int:
    """Return the bit mask of the given blocks as a signed 64-bit integer."""
    bits = sum(1 << bit for block in blocks for bit in block)
    return bits - (bits >> 63 << 64)


def _block_offsets_sql(blocks: list[range], leading_blocks: tuple[range, ...]) -> str:
    """Return a SQL list of each block's bit offset after moving ``leading_blocks`` to the highest bits."""
    order = [block for block in blocks if block not in leading_blocks] + list(
        leading_blocks
    )
    offsets = dict(zip(order, accumulate(map(len, order), initial=0)))
    return ", ".join(str(offsets[block]) for block in blocks)


def _build_pages(ranked: DataFrame, page_size: int) -> DataFrame:
    """Split Gray-ordered fingerprints into pages of at most ``page_size``, numbered per partition (``part``)."""

    def paginate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_pages = 0
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            index_sizes = np.unique(batch["leading"], return_counts=True)[1]
            starts, _ = chunk_starts(index_sizes, page_size)
            yield pa.RecordBatch.from_pydict(
                {
                    "leading": batch["leading"].take(starts),
                    "part": batch["part"].take(starts),
                    "page": n_pages + np.arange(len(starts)),
                    "ones": np.bitwise_and.reduceat(values, starts),
                    "zeros": np.bitwise_and.reduceat(~values, starts),
                    "fingerprints": lists(values, np.diff(starts, append=len(values))),
                }
            )
            n_pages += len(starts)

    ordered = ranked.repartitionByRange("rank").sortWithinPartitions(
        "rank", "fingerprint"
    )
    return map_rows(
        paginate,
        ordered.select("leading", "fingerprint", spark_partition_id().alias("part")),
        _PAGE_SCHEMA,
    )


def _find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Traverse the index top-down and return the ``left`` and ``right`` fingerprints of each unpruned page pair."""
    max_partition, max_page = (
        value or 0 for value in pages.agg(F.max("part"), F.max("page")).first()
    )
    leaves = pages.withColumn(
        "node", col("part").cast("long") * (max_page + 1) + col("page")
    )
    node_bits = ((max_partition + 1) * (max_page + 1)).bit_length()

    levels = [leaves]
    for _ in range(0, node_bits, _UPPER_FANOUT_BITS):
        child = struct("node", "ones", "zeros").alias("child")
        children = levels[-1].select(
            "leading", shiftright("node", _UPPER_FANOUT_BITS).alias("node"), child
        )
        common_bits = (
            bit_and(col("child")[field]).alias(field) for field in ("ones", "zeros")
        )
        levels.append(
            children.groupBy("leading", "node").agg(
                collect_list("child").alias("children"), *common_bits
            )
        )

    n_partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = levels.pop().select(
        "leading", col("children").alias("left"), col("children").alias("right")
    )
    for level in reversed(levels):
        content_col = "fingerprints" if level is leaves else "children"
        pairs = _find_candidate_child_pairs(pairs, max_distance)
        for side in ("left", "right"):
            nodes = level.select("leading", col("node").alias(side), content_col)
            if level is leaves and side == "right":
                # Pairs are small but expensive to process, so stop Spark from coalescing them into a few partitions.
                pairs = pairs.repartition(n_partitions, "leading", side)
            pairs = (
                pairs.join(nodes, ["leading", side])
                .drop(side)
                .withColumnRenamed(content_col, side)
            )
    return pairs


def _find_candidate_child_pairs(pairs: DataFrame, max_distance: int) -> DataFrame:
    """Expand pairs of node arrays into the pairs of node ids whose bit patterns could still match."""
    left = col("left_child")

    def is_candidate(right: Column) -> Column:
        diff_bits = (
            left["ones"]
            .bitwiseAND(right["zeros"])
            .bitwiseOR(left["zeros"].bitwiseAND(right["ones"]))
        )
        can_match = (bit_count(diff_bits) <= max_distance) & (
            diff_bits.bitwiseAND(col("leading")) == 0
        )
        return (left["node"] <= right["node"]) & can_match

    candidates = explode(F.filter("right", is_candidate)["node"]).alias("right")
    return pairs.withColumn("left_child", explode("left")).select(
        "leading", left["node"].alias("left"), candidates
    )


def _find_page_edges(
    left: np.ndarray, right: np.ndarray, leading_mask: np.uint64, max_distance: int
) -> np.ndarray:
    """Return the matching fingerprint pairs of two pages as a 2 x N array, using the same top-down pruning."""
    levels = [(np.stack([left, ~left]), np.stack([right, ~right]))]
    while max(nodes.shape[1] for nodes in levels[-1]) > _LOWER_FANOUT:
        levels.append(tuple(map(_build_parent_nodes, levels[-1])))

    same_page = left[0] == right[0]
    left_child, right_child = np.divmod(np.arange(_LOWER_FANOUT**2), _LOWER_FANOUT)
    a = b = np.zeros(1, np.int64)
    for (left_ones, left_zeros), (right_ones, right_zeros) in reversed(levels):
        a = (_LOWER_FANOUT * a[:, None] + left_child).ravel()
        b = (_LOWER_FANOUT * b[:, None] + right_child).ravel()
        is_valid = (
            (a < len(left_ones)) & (b < len(right_ones)) & ((a <= b) | ~same_page)
        )
        a, b = a[is_valid], b[is_valid]
        diff_bits = left_ones[a] & right_zeros[b] | left_zeros[a] & right_ones[b]
        can_match = (np.bitwise_count(diff_bits) <= max_distance) & (
            diff_bits & leading_mask == 0
        )
        a, b = a[can_match], b[can_match]
    return np.stack([left[a], right[b]])


def _build_parent_nodes(nodes: np.ndarray) -> np.ndarray:
    return np.bitwise_and.reduceat(
        nodes, np.arange(0, nodes.shape[1], _LOWER_FANOUT), axis=1
    )


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Return one edge from each non-root vertex to its root, the smallest vertex in its connected component."""
    vertices, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(vertices))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(root != np.arange(len(root)))
    return vertices[np.stack([non_roots, root[non_roots]])]


def _to_uint64(values: pa.Array) -> np.ndarray:
    return values.to_numpy().view(np.uint64)
