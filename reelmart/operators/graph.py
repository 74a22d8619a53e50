"""Iterative graph algorithms implemented with joins and aggregations.

High-degree vertices are salted in every join. Intermediate state is checkpointed to shared storage,
so losing an executor costs at most the work done since the last checkpoint.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)

from reelmart.operators.edge_blocks import SUMS_SCHEMA, EdgeBlocks
from reelmart.operators.sets import union_all
from reelmart.operators.skew import SALT_COLUMN, HotKeys
from reelmart.sources.scratch import materialize, materialize_with_metrics, scratch_path

CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` in the edge list (``src``, ``dst``) with a representative vertex as its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each vertex is merged into the
    vertex with the lowest hash among itself and its neighbours. The graph shrinks by a constant factor
    per iteration, so even a long chain converges in a logarithmic number of iterations.
    """
    levels: list[tuple[DataFrame, HotKeys]] = []
    for level in count():
        graph = materialize(_deduplicate_edges(edges))
        hot_keys = HotKeys.of(_symmetrize_edges(graph), "src")
        if hot_keys.n_rows == 0:
            break
        hashed_endpoints = (
            struct(xxhash64(lit(level), endpoint), col(endpoint).alias("id"))
            for endpoint in ("src", "dst")
        )
        parent = F.min(least(*hashed_endpoints))["id"].alias("parent")
        parents = materialize(_symmetrize_edges(graph).groupBy("src").agg(parent))
        levels.append((parents, hot_keys))
        edges = _relabel_vertices(graph, parents, hot_keys)

    roots = graph.select(col("src").alias("parent"), col("dst").alias("component"))
    for parents, hot_keys in reversed(levels):
        resolved = hot_keys.join(parents, roots, "parent", "left")
        roots = resolved.select(
            col("src").alias("parent"),
            coalesce("component", "parent").alias("component"),
        )
    return roots.withColumnRenamed("parent", "vertex")


def spread(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Propagate values from ``seeds`` by breadth-first search until no new items are reached.

    ``edges`` is a bipartite graph of ``item`` and ``member``, and ``seeds`` assigns some members a ``value``.
    At each ``step``, an unvisited item collects the ``values`` of its labelled members, and its unlabelled
    members receive the minimum value across their items. Returns one row per visited item.
    Traversing through items avoids generating all pairs of their members.
    """
    checkpoint_dir = scratch_path(edges.sparkSession, "spread")
    hot_keys = HotKeys.of(edges, "member")
    frontier, recently_visited = seeds, []
    with _persist_partitioned(
        hot_keys.scatter(edges, "member"), "member", SALT_COLUMN
    ) as by_member, _persist_partitioned(edges, "item") as by_item:
        for step in count(1):
            messages = by_member.join(
                hot_keys.replicate(frontier, "member"), ["member", SALT_COLUMN]
            )
            items = messages.groupBy("item").agg(
                collect_set("value").alias("values"), lit(step).alias("step")
            )
            if recently_visited:
                # Any candidate that was already visited must come from one of the last two steps.
                items = items.join(union_all(recently_visited), "item", "left_anti")
            new_items, metrics = materialize_with_metrics(
                items, f"{checkpoint_dir}/{step}", n_items=F.count("*")
            )
            if metrics["n_items"] == 0:
                break
            recently_visited = [*recently_visited[-1:], new_items]
            frontier = (
                by_item.join(new_items, "item")
                .groupBy("member")
                .agg(F.min(array_min("values")).alias("value"))
            )
    return edges.sparkSession.read.schema(new_items.schema).parquet(
        checkpoint_dir, recursiveFileLookup=True
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the ``degree`` and PageRank ``score`` of each ``vertex`` in an undirected edge list (``src``, ``dst``).

    Self-loops and duplicate edges are ignored. Scores start at 1 and their sum is preserved. Vertices get numeric
    ids and edges are packed into blocks once, up front. Each iteration then shuffles eight bytes per vertex for
    each block containing any of its neighbours, which is at most eight bytes per edge direction.
    """
    graph, metrics = materialize_with_metrics(
        _deduplicate_edges(edges), n_edges=F.count("*")
    )
    degrees = _symmetrize_edges(graph).groupBy("src").agg(F.count("*").alias("degree"))
    vertices = materialize(degrees.withColumn("id", monotonically_increasing_id()))
    indexed_edges = _relabel_vertices(
        graph, vertices.select("src", "id"), HotKeys.of(_symmetrize_edges(graph), "src")
    )
    block_layout = EdgeBlocks.of(vertices, 2 * metrics["n_edges"])

    def compute_scores(block: pa.Table, messages: pa.Table) -> np.ndarray:
        return 1 - damping + damping * block_layout.receive(block, messages)

    def send_checkpointed_scores(block: pa.Table, checkpoint: pa.Table) -> pa.Table:
        return block_layout.send(block, checkpoint["scores"][0].values.to_numpy())

    def send_updated_scores(block: pa.Table, messages: pa.Table) -> pa.Table:
        return (
            block_layout.send(block, compute_scores(block, messages))
            if len(block)
            else pa.table({})
        )

    def build_score_table(block: pa.Table, messages: pa.Table) -> pa.Table:
        if not len(block):
            return pa.table({})
        return block.select(["block", "ids"]).append_column(
            "scores", pa.array([compute_scores(block, messages)])
        )

    with _persist_partitioned(
        block_layout.pack(_symmetrize_edges(indexed_edges)), "block"
    ) as blocks:

        def apply_per_block(
            func: Callable[[pa.Table, pa.Table], pa.Table], df: DataFrame, schema: str
        ) -> DataFrame:
            return (
                blocks.groupBy("block")
                .cogroup(df.groupBy("block"))
                .applyInArrow(func, schema)
            )

        scores = materialize(
            blocks.select(
                "block", "ids", array_repeat(lit(1.0), size("ids")).alias("scores")
            )
        )
        for remaining_iterations in range(iterations, 0, -CHECKPOINT_INTERVAL):
            messages = apply_per_block(send_checkpointed_scores, scores, SUMS_SCHEMA)
            for _ in range(min(remaining_iterations, CHECKPOINT_INTERVAL) - 1):
                messages = apply_per_block(send_updated_scores, messages, SUMS_SCHEMA)
            scores = materialize(
                apply_per_block(
                    build_score_table,
                    messages,
                    "block int, ids array<bigint>, scores array<double>",
                )
            )
    vertex_scores = (
        scores.select(inline(arrays_zip("ids", "scores")))
        .toDF("id", "score")
        .dropDuplicates(["id"])
    )
    return vertices.join(vertex_scores, "id").select(
        col("src").alias("vertex"), "degree", "score"
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    )
    return canonical_edges.where(col("src") != col("dst")).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    return edges.select(inline(array(struct("src", "dst"), reversed_edge)))


def _relabel_vertices(
    edges: DataFrame, id_mapping: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Relabel both endpoints of each edge using a two-column mapping of old id to new id."""
    for endpoint in ("src", "dst"):
        edges = (
            hot_keys.join(edges, id_mapping.toDF(endpoint, "name"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("name", endpoint)
        )
    return edges


@contextmanager
def _persist_partitioned(df: DataFrame, *key_columns: str) -> Iterator[DataFrame]:
    """Persist ``df`` partitioned by ``key_columns`` for repeated joins. Lost blocks are recomputed from storage."""
    persisted_df = (
        df.repartition(*key_columns).sortWithinPartitions(*key_columns).persist()
    )
    try:
        yield persisted_df
    finally:
        persisted_df.unpersist()
