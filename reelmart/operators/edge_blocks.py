"""Partition an undirected graph into edge blocks that aggregate neighbour values by exchanging partial sums.

Each vertex is assigned to one block with all its edges. Edges are stored in both directions, so sender and receiver
can independently derive which vertices a message covers, and in what order. Messages therefore need no vertex IDs.

A hub (high-degree vertex) has too many edges for one block. They go to its neighbours' blocks, and its value is
replicated to every block.
"""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from reelmart.operators.skew import MIN_HOT_KEY_ROWS

# Serialize this module with each task, so the library need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_BLOCK = 2**22
MAX_HUBS_PER_BLOCK = 4

SUMS_SCHEMA = "block int, sender int, sums binary"

# Each column is a packed int32 array. All except ``degrees`` hold indices into other arrays.
_PACKED_COLUMNS = ("degrees", "edge_sources", "edge_targets", "outbox_ends", "inbox")


@dataclass(frozen=True)
class EdgeBlocks:
    """A graph partitioning: the number of blocks, and the IDs and degrees of the few hubs, sorted by ID."""

    n_blocks: int
    hubs: np.ndarray
    hub_degrees: np.ndarray

    @classmethod
    def of(cls, vertices_df: DataFrame, n_edges: int) -> "EdgeBlocks":
        """Compute the partitioning from each vertex's ``id`` and ``degree``. ``n_edges`` counts both directions."""
        n_blocks = max(
            vertices_df.sparkSession.sparkContext.defaultParallelism,
            n_edges // EDGES_PER_BLOCK + 1,
        )
        is_hub = col("degree") > max(
            n_edges / (n_blocks * MAX_HUBS_PER_BLOCK), MIN_HOT_KEY_ROWS
        )
        hubs = vertices_df.where(is_hub).select("id", "degree").toArrow().sort_by("id")
        return cls(n_blocks, hubs["id"].to_numpy(), hubs["degree"].to_numpy())

    def pack(self, edges_df: DataFrame) -> DataFrame:
        """Pack distinct edges, given in both directions, into one row per ``block`` with its vertex ``ids``."""
        partition_key = when(col("src").isin(self.hubs.tolist()), col("dst")).otherwise(
            col("src")
        )
        schema = ", ".join(
            [
                "block int",
                "ids array<bigint>",
                *(f"{name} binary" for name in _PACKED_COLUMNS),
            ]
        )
        edges_by_block = edges_df.withColumn(
            "block", (partition_key % self.n_blocks).cast("int")
        ).groupBy("block")
        return edges_by_block.applyInArrow(
            lambda block_edges: self._pack_one(block_edges), schema
        )

    def send(self, block: pa.Table, values: np.ndarray) -> pa.Table:
        """Split each vertex's value evenly among its neighbours and emit one message of partial sums per target block."""
        contributions = values / _unpack(block, "degrees")
        end_offsets = _unpack(block, "outbox_ends")
        sums = np.bincount(
            _unpack(block, "edge_targets"),
            contributions[_unpack(block, "edge_sources")],
            end_offsets[-1],
        )
        hub_sums, *sums_by_block = np.split(sums, end_offsets[:-1])
        return pa.table(
            {
                "block": np.arange(self.n_blocks, dtype=np.int32),
                "sender": pa.repeat(block["block"][0], self.n_blocks),
                "sums": [
                    hub_sums.tobytes() + block_sums.tobytes()
                    for block_sums in sums_by_block
                ],
            }
        )

    def receive(self, block: pa.Table, messages: pa.Table) -> np.ndarray:
        """Aggregate incoming ``messages`` into a total for each vertex in the block."""
        payloads = [
            np.frombuffer(payload)
            for payload in messages.sort_by("sender")["sums"].to_pylist()
        ]
        n_hubs = len(self.hubs)
        sums = [
            sum(payload[:n_hubs] for payload in payloads),
            *(payload[n_hubs:] for payload in payloads),
        ]
        return np.bincount(_unpack(block, "inbox"), np.concatenate(sums))

    def _pack_one(self, edges: pa.Table) -> pa.Table:
        block_id = edges["block"][0].as_py()
        src = edges["src"].to_numpy()
        dst = edges["dst"].to_numpy()
        (ids, edge_sources), (target_ids, edge_targets), n_hubs = (
            self._listed(src),
            self._listed(dst),
            len(self.hubs),
        )
        degrees = np.concatenate([self.hub_degrees, np.bincount(edge_sources)[n_hubs:]])
        outbox_ends = n_hubs + np.searchsorted(
            target_ids[n_hubs:] % self.n_blocks, np.arange(self.n_blocks + 1)
        )
        senders = np.where(edge_targets < n_hubs, block_id, dst % self.n_blocks)
        sender_vertex_keys = np.unique(
            (senders * len(ids) + edge_sources)[edge_sources >= n_hubs]
        )
        inbox = np.concatenate([np.arange(n_hubs), sender_vertex_keys % len(ids)])
        arrays = (degrees, edge_sources, edge_targets, outbox_ends, inbox)
        packed = {
            name: [array.astype(np.int32).tobytes()]
            for name, array in zip(_PACKED_COLUMNS, arrays)
        }
        return pa.table({"block": np.int32([block_id]), "ids": [ids], **packed})

    def _listed(self, endpoints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct IDs (all hubs, then other ``endpoints`` by block and ID) and each endpoint's index into them."""
        ids, inverse_indices = np.unique(
            np.concatenate([self.hubs, endpoints]), return_inverse=True
        )
        order = np.argsort(
            np.where(np.isin(ids, self.hubs), -1, ids % self.n_blocks), kind="stable"
        )
        return ids[order], np.argsort(order)[inverse_indices[len(self.hubs) :]]


def _unpack(block: pa.Table, name: str) -> np.ndarray:
    return np.frombuffer(block[name][0].as_buffer(), np.int32)
