"""Byte-level BPE encoding and decoding as column functions. Neither requires a shuffle.

Rows are processed independently: duplicate rows produce identical results, other columns are ignored
regardless of their names, and an empty DataFrame stays empty.
"""

from collections.abc import Iterator, Mapping
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession

from reelmart.llm.arrays import BatchCache, lists, run_offsets, run_sums
from reelmart.llm.corpus import encode_utf8
from reelmart.llm.merging import BpeMerger
from reelmart.llm.vocabularies import SPLIT_PATTERN, read_ranks
from reelmart.llm.workers import decoded, map_column

# The dtype of a token ID in the packed format, which training data loaders memory-map directly.
PACKED_ID = np.dtype("<u4")

_PIECES_PER_BATCH = 1 << 17


class BytePairTokenizer:
    """A BPE tokenizer defined by token ranks and a regex that splits text into independently encoded pre-tokens."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self.merger = BpeMerger(ranks)
        self.pattern = regex.compile(pattern)

    @classmethod
    def from_file(
        cls, path: Path | str, pattern: str = SPLIT_PATTERN
    ) -> "BytePairTokenizer":
        return cls(read_ranks(path), pattern)

    def broadcast(self) -> Broadcast:
        return SparkSession.active().sparkContext.broadcast(self)

    def split(self, texts: list[str]) -> Iterator[tuple[list[str], np.ndarray]]:
        """Yield batches of pre-tokens with their counts per text. A single long text yields multiple batches."""
        if len(texts) > 1:
            pieces = [self.pattern.findall(text, concurrent=False) for text in texts]
            yield list(chain.from_iterable(pieces)), np.fromiter(
                map(len, pieces), np.int64, len(pieces)
            )
            return
        matches = self.pattern.finditer(texts[0], concurrent=False)
        n_pieces = _PIECES_PER_BATCH
        while n_pieces == _PIECES_PER_BATCH:
            batch = [match.group() for match in islice(matches, _PIECES_PER_BATCH)]
            n_pieces = len(batch)
            yield batch, np.array([n_pieces])

    def piece_encoder(self) -> BatchCache:
        """Return a cached encoder from pre-tokens to token ID lists. BPE merges run only on a cache miss."""
        return BatchCache(
            lambda pieces: self.merger.encode([piece.encode() for piece in pieces])
        )


def encode(
    text: Column | str, tokenizer: BytePairTokenizer, packed: bool = False
) -> Column:
    """Encode text of any length as an array of token IDs, or as little-endian 32-bit integers if ``packed``.

    Special tokens are not recognised and are encoded as ordinary text. Null or empty text produces no IDs.
    """
    broadcast_tokenizer = tokenizer.broadcast()

    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_pieces = broadcast_tokenizer.value.piece_encoder()
        for batch in batches:
            id_chunks, n_ids = [], 0
            for pieces, n_pieces in broadcast_tokenizer.value.split(decoded(batch)):
                piece_ids = encode_pieces(pieces)
                id_chunks.append(piece_ids.flatten())
                n_ids += run_sums(piece_ids.value_lengths().to_numpy(), n_pieces)
            ids = pa.concat_arrays(id_chunks)
            yield _pack_token_ids(ids, n_ids) if packed else lists(ids, n_ids)

    return map_column(
        encode_texts, encode_utf8(text), "binary" if packed else "array<int>"
    )


def decode(token_ids: Column, tokenizer: BytePairTokenizer) -> Column:
    """Decode token IDs to bytes, accepting either output format of ``encode``.

    The result is null if the input is null, or if any ID is null, out of vocabulary or truncated.
    """
    tokens_by_id = {rank: token for token, rank in tokenizer.merger.ranks.items()}
    unk_id = max(tokens_by_id) + 1
    vocab = SparkSession.active().sparkContext.broadcast(
        pa.array(map(tokens_by_id.get, range(unk_id + 1)), pa.binary())
    )

    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            id_lists = (
                batch if pa.types.is_list(batch.type) else _unpack_token_ids(batch)
            )
            ids = id_lists.flatten().fill_null(unk_id).to_numpy()
            tokens = vocab.value.take(
                np.where((ids >= 0) & (ids < unk_id), ids, unk_id)
            )
            joined = pc.binary_join(
                lists(tokens, id_lists.value_lengths().fill_null(0).to_numpy()), b""
            )
            yield pc.if_else(id_lists.is_valid(), joined, None)

    return map_column(decode_ids, token_ids, "binary")


def _pack_token_ids(ids: pa.Array, n_ids: np.ndarray) -> pa.Array:
    rows = np.split(ids.to_numpy().astype(PACKED_ID), run_offsets(n_ids)[1:-1])
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _unpack_token_ids(batch: pa.Array) -> pa.ListArray:
    def unpack_row(row: bytes | None) -> np.ndarray | None:
        return (
            None
            if row is None or len(row) % PACKED_ID.itemsize
            else np.frombuffer(row, PACKED_ID)
        )

    return pa.array(
        [unpack_row(row) for row in batch.to_pylist()], pa.list_(pa.uint32())
    )
