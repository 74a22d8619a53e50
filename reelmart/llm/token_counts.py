"""Incremental token counting for edited documents.

``count_tokens`` builds a segment tree over each document's pre-tokens, to be stored alongside the text.
``recount_after_edits`` then re-encodes only the leaves affected by edits and updates their ancestors' sums.

Both are column functions and require no shuffle. Rows are processed independently, so duplicate rows get identical
results, other columns are ignored regardless of their names, and empty input produces empty output.
"""

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import struct

from reelmart.llm.arrays import BatchCache, run_offsets, make_struct_array
from reelmart.llm.bpe import BytePairTokenizer
from reelmart.llm.corpus import encode_utf8
from reelmart.llm.edits import Edit, apply_edits, normalise_edits
from reelmart.llm.workers import decoded, map_column

PIECES_PER_LEAF = 16
MAX_PIECES_PER_LEAF = 64

# Number of characters the standard split pattern looks ahead past the end of a pre-token.
LOOKAHEAD = 2

CHARS, TOKENS = 0, 1
_NODE_DTYPE = np.dtype("<i4")


class TokenTree:
    """Segment tree of character and token counts over pre-tokens. Node i has children 2i and 2i + 1."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes

    @classmethod
    def of_pieces(cls, sizes: np.ndarray) -> "TokenTree":
        """Build a tree from one (character count, token count) row per pre-token."""
        return cls(
            _build_sum_tree(_build_leaves(sizes, -(-len(sizes) // PIECES_PER_LEAF)))
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "TokenTree | None":
        """Deserialise the output of ``to_bytes``. Return None if the data is truncated or has the wrong size."""
        if (
            len(data) < _NODE_DTYPE.itemsize
            or len(data) != np.frombuffer(data, _NODE_DTYPE, 1)[0]
        ):
            return None
        return cls(np.frombuffer(data, _NODE_DTYPE).reshape(-1, 2).copy())

    def to_bytes(self) -> bytes:
        """Serialise the nodes, storing their total size in bytes in the otherwise unused node 0."""
        self.nodes[0] = self.nodes.nbytes
        return self.nodes.tobytes()

    @property
    def leaves(self) -> np.ndarray:
        return self.nodes[len(self.nodes) // 2 :]

    def total(self, metric: int) -> int:
        return int(self.nodes[1, metric])

    def locate(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the character at ``position``."""
        node, start, n_leaves = 1, 0, len(self.leaves)
        while node < n_leaves:
            node *= 2
            if position >= start + self.nodes[node, CHARS]:
                start += int(self.nodes[node, CHARS])
                node += 1
        return node - n_leaves, start

    def replace(self, first: int, last: int, sizes: np.ndarray) -> None:
        """Distribute new pre-tokens across the leaves in ``[first, last)`` and update their ancestors' sums.

        Extra leaves are inserted if the range would overflow. Leaves before ``first`` keep their indices.
        """
        if len(sizes) > MAX_PIECES_PER_LEAF * (last - first):
            tail = self.leaves[last:]
            inserted = _build_leaves(sizes, len(sizes) // PIECES_PER_LEAF)
            self.nodes = _build_sum_tree(
                np.concatenate(
                    [self.leaves[:first], inserted, tail[tail[:, CHARS] > 0]]
                )
            )
        else:
            self.leaves[first:last] = _build_leaves(sizes, last - first)
            _update_sums(self.nodes, first, last)


class _Region(NamedTuple):
    """Replacement pre-tokens for the leaves in ``[first, last)``."""

    first: int
    last: int
    pieces: list[str]


def count_tokens(text: Column | str, tokenizer: BytePairTokenizer) -> Column:
    """Encode the full text and return a struct of ``n_tokens`` and ``tree``. Null or empty text has zero tokens."""
    tokenizer_bc = tokenizer.broadcast()

    def build_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_pieces = tokenizer_bc.value.piece_encoder()
        for batch in batches:
            chunks = (
                (_measure_pieces(pieces, encode_pieces), n)
                for pieces, n in tokenizer_bc.value.split(decoded(batch))
            )
            sizes, n_pieces = zip(*chunks)
            trees = list(
                map(
                    TokenTree.of_pieces,
                    np.split(np.concatenate(sizes), run_offsets(sum(n_pieces))[1:-1]),
                )
            )
            yield make_struct_array(
                n_tokens=[tree.total(TOKENS) for tree in trees],
                tree=[tree.to_bytes() for tree in trees],
            )

    return map_column(
        build_trees, encode_utf8(text), "struct<n_tokens: long, tree: binary>"
    )


def recount_after_edits(
    text: Column | str,
    tree: Column,
    edits: Column,
    tokenizer: BytePairTokenizer,
    lookahead: int = LOOKAHEAD,
) -> Column:
    """Apply edits and return a struct of the new ``text``, ``n_tokens``, ``tree`` and ``n_reencoded_chars``.

    ``edits`` has type ``EDITS_TYPE``; see ``normalise_edits`` for how irregular edits are handled. The count matches
    a full re-encode of the edited text, provided that the tokenizer's pattern matches every character, has no
    lookbehind and looks at most ``lookahead`` characters ahead. Null text is treated as empty. Falls back to a full
    recount if the tree is null, is truncated or does not match the text length.
    """
    tokenizer_bc = tokenizer.broadcast()

    def update_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_pieces = tokenizer_bc.value.piece_encoder()
        for batch in batches:
            rows = zip(
                decoded(batch.field("text")),
                batch.field("tree").to_pylist(),
                batch.field("edits").to_pylist(),
            )
            texts, trees, regions = zip(
                *(
                    _plan_recount(*row, tokenizer_bc.value.pattern, lookahead)
                    for row in rows
                )
            )
            updates = [
                (tree, region)
                for tree, row_regions in zip(trees, regions)
                for region in reversed(row_regions)
            ]
            sizes = _measure_pieces(
                [piece for _, region in updates for piece in region.pieces],
                encode_pieces,
            )
            for (tree, region), start in zip(
                updates, run_offsets([len(region.pieces) for _, region in updates])
            ):
                tree.replace(
                    region.first, region.last, sizes[start : start + len(region.pieces)]
                )
            yield make_struct_array(
                text=texts,
                n_tokens=[tree.total(TOKENS) for tree in trees],
                tree=[tree.to_bytes() for tree in trees],
                n_reencoded_chars=[
                    sum(len(piece) for region in row_regions for piece in region.pieces)
                    for row_regions in regions
                ],
            )

    inputs = struct(
        encode_utf8(text).alias("text"), tree.alias("tree"), edits.alias("edits")
    )
    result_type = (
        "struct<text: string, n_tokens: long, tree: binary, n_reencoded_chars: long>"
    )
    return map_column(update_trees, inputs, result_type)


def _plan_recount(
    text: str,
    tree_bytes: bytes | None,
    raw_edits: list | None,
    pattern: regex.Pattern,
    lookahead: int,
) -> tuple[str, TokenTree, list[_Region]]:
    """Return the edited text, the tree before the update, and the regions to re-encode."""
    edits = normalise_edits(raw_edits, len(text))
    new_text = apply_edits(text, edits)
    tree = TokenTree.from_bytes(tree_bytes) if tree_bytes else None
    if tree is None or tree.total(CHARS) != len(text):
        tree = TokenTree.of_pieces(np.empty((0, 2), _NODE_DTYPE))
        edits = [Edit(0, 0, new_text)]
    return (
        new_text,
        tree,
        list(_find_affected_regions(tree, edits, new_text, pattern, lookahead)),
    )


def _find_affected_regions(
    tree: TokenTree,
    edits: list[Edit],
    new_text: str,
    pattern: regex.Pattern,
    lookahead: int,
) -> Iterator[_Region]:
    """Re-split the new text from just before each edit until a pre-token ends at the start of an unaffected leaf.

    ``old_end`` is the region's end offset in the old text. Adding ``length_delta`` maps it to the new text.
    """
    pending = deque(edits)
    leaf_chars = tree.leaves[:, CHARS]
    length_delta = 0
    while pending:
        first, old_end = tree.locate(max(pending[0].start - lookahead, 0))
        edit_end = old_end
        split_end = old_end + length_delta
        pieces = []
        matches = pattern.finditer(new_text, split_end)
        for leaf in range(first, len(leaf_chars)):
            old_end += int(leaf_chars[leaf])
            while pending and pending[0].start <= old_end + lookahead:
                edit_start, edit_end, replacement = pending.popleft()
                length_delta += len(replacement) - (edit_end - edit_start)
            if old_end < edit_end:
                continue
            while split_end < old_end + length_delta:
                pieces.append(next(matches).group())
                split_end += len(pieces[-1])
            if split_end == old_end + length_delta:
                break
        yield _Region(first, leaf + 1, pieces)


def _measure_pieces(pieces: list[str], encode_pieces: BatchCache) -> np.ndarray:
    n_chars = np.fromiter(map(len, pieces), _NODE_DTYPE, len(pieces))
    return np.column_stack([n_chars, encode_pieces(pieces).value_lengths().to_numpy()])


def _build_leaves(sizes: np.ndarray, n_leaves: int) -> np.ndarray:
    """Sum pre-token sizes over ``n_leaves`` contiguous, near-equal groups. Unused leaves stay empty."""
    leaves = np.zeros((n_leaves, 2), _NODE_DTYPE)
    n_filled = min(n_leaves, len(sizes))
    leaves[:n_filled] = np.add.reduceat(
        sizes, np.arange(n_filled) * len(sizes) // max(n_filled, 1)
    )
    return leaves


def _build_sum_tree(leaves: np.ndarray) -> np.ndarray:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    nodes = np.zeros((2 * width, 2), _NODE_DTYPE)
    nodes[width : width + len(leaves)] = leaves
    _update_sums(nodes, 0, len(leaves))
    return nodes


def _update_sums(nodes: np.ndarray, first_leaf: int, last_leaf: int) -> None:
    low = len(nodes) // 2 + first_leaf
    high = len(nodes) // 2 + last_leaf
    while low > 1:
        low, high = low // 2, (high + 1) // 2
        nodes[low:high] = (
            nodes[2 * low : 2 * high : 2] + nodes[2 * low + 1 : 2 * high : 2]
        )
