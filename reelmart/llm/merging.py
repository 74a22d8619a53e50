"""Vectorised byte-pair encoding (BPE) merges, with pre-tokens batched as rows of padded matrices."""

import heapq
from array import array
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from reelmart.llm.arrays import GOLDEN_RATIO_64, lists, run_offsets, concat_ranges

# Sentinel rank for a pair that cannot be merged. Also used as row padding.
NO_RANK = np.iinfo(np.int32).max

# Maximum pre-token length of each bucket, in bytes.
BUCKET_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512)


class PairRankTable:
    """An open-addressing hash table from two token ids to the rank of their concatenation."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._bits = len(merges).bit_length() + 2
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, NO_RANK, np.int32)

        keys = np.fromiter(merges, np.int64)
        values = np.fromiter(merges.values(), np.int32)
        slots = self._home(keys)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``NO_RANK`` if it cannot be merged."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._home(keys)
        collisions = np.flatnonzero(self._holds_another(slots, keys))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) % len(self._keys)
            collisions = collisions[
                self._holds_another(slots[collisions], keys[collisions])
            ]
        return self._ranks[slots].reshape(left.shape)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def _holds_another(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        stored_keys = self._keys[slots]
        return (stored_keys != keys) & (stored_keys >= 0)


class BpeMerger:
    """Encodes pre-tokens as token ids. A token's id is its rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = PairRankTable(ranks)

    def encode(self, pieces: Sequence[bytes]) -> pa.ListArray:
        """Return the token ids of each piece. A piece already in the vocabulary is encoded as a single token."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = run_offsets(lengths)[:-1]
        byte_ids = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        piece_ranks = np.fromiter(
            (self.ranks.get(piece, NO_RANK) for piece in pieces), np.int32, len(pieces)
        )
        buckets = np.where(
            piece_ranks == NO_RANK, np.searchsorted(BUCKET_WIDTHS, lengths), -1
        )

        # Write each piece's ids starting at its byte offset, leaving the remaining positions as padding.
        ids = np.full(len(byte_ids), NO_RANK, np.int32)
        ids[starts] = piece_ranks
        for bucket, width in enumerate(BUCKET_WIDTHS):
            piece_indices = np.flatnonzero(buckets == bucket)
            byte_indices = concat_ranges(starts[piece_indices], lengths[piece_indices])
            cell_indices = concat_ranges(
                np.arange(len(piece_indices)) * (width + 2) + 1, lengths[piece_indices]
            )
            matrix = np.full(len(piece_indices) * (width + 2), NO_RANK, np.int32)
            matrix[cell_indices] = byte_ids[byte_indices]
            ids[byte_indices] = self._merge_rows(matrix.reshape(-1, width + 2)).ravel()[
                cell_indices
            ]
        for piece_index in np.flatnonzero(buckets == len(BUCKET_WIDTHS)):
            merged = self._merge_long(pieces[piece_index])
            ids[starts[piece_index] : starts[piece_index] + len(merged)] = merged
        is_token = ids != NO_RANK
        return lists(ids[is_token], np.add.reduceat(is_token, starts, dtype=np.int64))

    def _merge_rows(self, tokens: np.ndarray) -> np.ndarray:
        """Repeatedly merge the leftmost lowest-ranked pair in each row. The first and last columns are padding.

        Each iteration shifts tokens left after the merge, shrinking the matrix by one column, and drops finished rows.
        """
        result = np.full_like(tokens, NO_RANK)
        ranks = self._pairs.ranks(tokens, np.roll(tokens, -1, axis=1))
        row_ids = np.arange(len(tokens))
        while len(tokens):
            merge_pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(tokens)), merge_pos]
            active = merged != NO_RANK
            result[row_ids[~active], : tokens.shape[1]] = tokens[~active]
            tokens, ranks, row_ids, merge_pos, merged = (
                arr[active] for arr in (tokens, ranks, row_ids, merge_pos, merged)
            )

            shift_mask = np.arange(tokens.shape[1] - 1) > merge_pos[:, None]
            tokens = np.where(shift_mask, tokens[:, 1:], tokens[:, :-1])
            ranks = np.where(shift_mask, ranks[:, 1:], ranks[:, :-1])
            rows = np.arange(len(tokens))
            tokens[rows, merge_pos] = merged
            ranks[rows, merge_pos - 1] = self._pairs.ranks(
                tokens[rows, merge_pos - 1], merged
            )
            ranks[rows, merge_pos] = self._pairs.ranks(
                merged, tokens[rows, merge_pos + 1]
            )
        return result

    def _merge_long(self, piece: bytes) -> list[int]:
        """Apply the same merges using a heap, since the matrix approach is quadratic in the piece length."""
        size, ranks = len(piece), self.ranks
        ends = array("i", range(1, size + 1))
        prev_starts = array("i", range(-1, size))

        def get_heap_key(start: int) -> int | None:
            """Pack the rank and position of the token pair beginning at ``start`` into one integer."""
            if start < 0 or not 0 < ends[start] < size:
                return None
            rank = ranks.get(piece[start : ends[ends[start]]])
            return None if rank is None else rank * size + start

        heap = sorted(key for key in map(get_heap_key, range(size)) if key is not None)
        while heap:
            min_key = heapq.heappop(heap)
            if get_heap_key(start := min_key % size) == min_key:
                right_start = ends[start]
                ends[start], ends[right_start] = ends[right_start], 0
                prev_starts[ends[start]] = start
                for key in (get_heap_key(prev_starts[start]), get_heap_key(start)):
                    if key is not None:
                        heapq.heappush(heap, key)
        return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]
