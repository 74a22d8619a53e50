"""A MinHash index for finding short items inside long texts, partitioned by item size (Zhu et al., 2016).

The Jaccard similarity between an item and a text a thousand times longer is near zero even if the text contains the
whole item. Items in each size partition are therefore compared with text windows of similar length.

Items generated from the same template share MinHash values, so a text containing the template would collide with all
of them. These items use prefix filtering on their rarest shingles instead (Chaudhuri et al., 2006), which has no
false negatives.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from reelmart.llm.arrays import (
    chunk_starts,
    run_offsets,
    run_indices,
    concat_ranges,
    mix_hash64,
)
from reelmart.llm.words import LETTERS_AND_DIGITS, Words, spaced_out, iter_text_chunks

MAX_ITEMS_PER_VALUE = 32


class Match(NamedTuple):
    item_id: int | None
    containment: float


def required_permutations(threshold: float, miss_probability: float) -> int:
    """Return the number of permutations that caps the false negative rate at ``miss_probability``.

    For an item with containment of at least ``threshold``, its minimum-hash shingle is in the text with probability
    at least ``threshold``. With probability over 1/3, that shingle is also the minimum of its window, which is at
    most twice the item's size. Neither bound depends on how the item's shingles are distributed in the text, so each
    LSH band is a single value.
    """
    return math.ceil(math.log(miss_probability) / math.log(1 - threshold / 3))


class _Postings:
    """An inverted index from hash values to items. The last axis of ``values`` is aligned with ``items``."""

    def __init__(self, items: np.ndarray, values: np.ndarray):
        order = np.argsort(values, axis=None)
        self._values = values.ravel()[order]
        self._items = items[order % len(items)]
        self._present = np.zeros(16 << len(order).bit_length(), bool)
        self._present[self._slots(self._values)] = True

    def likely(self, values: np.ndarray) -> np.ndarray:
        """Return the positions of all ``values`` in the index, possibly with a few false positives."""
        return np.flatnonzero(self._present[self._slots(values)])

    def collisions(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of positions in ``values`` and the items indexed under those values."""
        positions = self.likely(values)
        low, high = (
            np.searchsorted(self._values, values[positions], side)
            for side in ("left", "right")
        )
        return (
            np.repeat(positions, high - low),
            self._items[concat_ranges(low, high - low)],
        )

    def _slots(self, values: np.ndarray) -> np.ndarray:
        return values.view(np.int64) & len(self._present) - 1


def _has_hot_value(signatures: np.ndarray) -> np.ndarray:
    """Return a mask of the items with a MinHash value shared by more than ``MAX_ITEMS_PER_VALUE`` items."""
    return np.any(
        [_frequencies(values) > MAX_ITEMS_PER_VALUE for values in signatures], axis=0
    )


def _index_rarest_shingles(
    items: np.ndarray, shingles: np.ndarray, prefix_lengths: np.ndarray
) -> _Postings:
    """Index each item by its ``prefix_lengths[item]`` distinct shingles that occur in the fewest items."""
    items, shingles = _distinct_pairs(items, shingles)
    shingles = shingles[np.lexsort((_frequencies(shingles), items))]
    in_prefix = (
        np.arange(len(items)) - np.searchsorted(items, items) < prefix_lengths[items]
    )
    return _Postings(items[in_prefix], shingles[in_prefix])


def _frequencies(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]


def _distinct_pairs(
    indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate (index, hash) pairs and sort them by index."""
    indices, signed_hashes = np.unique(
        np.stack([indices, hashes.view(np.int64)]), axis=1
    )
    return indices, signed_hashes.astype(np.uint64)


def _tokenize_words(texts: list[str]) -> Words:
    return Words(list(map(spaced_out, texts)), LETTERS_AND_DIGITS)


def _shingle_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``length``-word shingles in order, and the shingle count per text."""
    counts = np.maximum(words.counts - length + 1, 0)
    starts = concat_ranges(run_offsets(words.counts)[:-1], counts)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = mix_hash64(hashes ^ words.hashes[starts + offset])
    return hashes, counts


def _shingles(words: list[str], length: int) -> Iterator[tuple[str, ...]]:
    return zip(*(words[offset:] for offset in range(length)))


def _index_whole_items(words: Words, length: int) -> _Postings:
    """Index the items with exactly ``length`` words by the hash of their full word sequence."""
    shingles, counts = _shingle_hashes(words, length)
    items = np.flatnonzero(words.counts == length)
    return _Postings(items, shingles[run_offsets(counts)[items]])


def _find_direct_candidates(
    postings: _Postings, shingles: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Return (text, item) index pairs that share an indexed shingle. Lookups are deduplicated per text."""
    likely_positions = postings.likely(shingles)
    text_indices, distinct_shingles = _distinct_pairs(
        run_indices(counts)[likely_positions], shingles[likely_positions]
    )
    positions, items = postings.collisions(distinct_shingles)
    return zip(text_indices[positions].tolist(), items.tolist())


class ContainmentIndex:
    """An index for searching items by containment: the fraction of their distinct word shingles found in a text.

    Words are lowercased runs of letters and digits; in scripts without spaces, each character is a word. An item
    shorter than the shingle size is treated as a single shingle and matches any text that contains its words
    consecutively. An item with no words never matches.

    Each partition holds the items whose shingle count is in ``[window / 2, window)``.
    """

    def __init__(
        self,
        items: list[tuple[int | None, str]],
        shingle_words: int,
        threshold: float,
        n_permutations: int,
    ):
        self._ids = [item_id for item_id, _ in items]
        self._shingle_words = shingle_words
        self._threshold = threshold
        self._factors = mix_hash64(
            np.arange(1, n_permutations + 1, dtype=np.uint64)
        ) | np.uint64(1)

        words = _tokenize_words([text for _, text in items])
        self._texts = [" ".join(words.of_text(item)) for item in range(len(items))]
        short_lengths = [
            length for length in range(1, shingle_words) if length in words.counts
        ]
        self._short = {
            length: _index_whole_items(words, length) for length in short_lengths
        }

        shingles, counts = _shingle_hashes(words, shingle_words)
        indexed = np.flatnonzero(counts)
        starts = run_offsets(counts)[:-1][counts > 0]
        signatures = np.array(
            [np.minimum.reduceat(shingles * factor, starts) for factor in self._factors]
        )
        sizes = np.array(
            [len(self._item_shingles(item)) for item in range(len(items))], np.int64
        )
        windows = np.array(
            [1 << size.bit_length() for size in sizes[indexed].tolist()], np.int64
        )
        is_hot = _has_hot_value(signatures)
        masks = {
            window: ~is_hot & (windows == window)
            for window in np.unique(windows[~is_hot]).tolist()
        }
        self._partitions = {
            window: _Postings(indexed[mask], signatures[:, mask])
            for window, mask in masks.items()
        }

        item_indices = run_indices(counts)
        is_templated = np.isin(item_indices, indexed[is_hot])
        max_missing = sizes - np.ceil(threshold * sizes - 1e-9)
        self._templated = _index_rarest_shingles(
            item_indices[is_templated], shingles[is_templated], max_missing + 1
        )

    def search(self, texts: list[str]) -> list[list[Match]]:
        """Return the items that meet the containment threshold for each text, with their exact containment."""
        candidates: list[set[int]] = [set() for _ in texts]
        for words in self._overlapping_stretches(texts):
            for text_index, item in self._collisions(words):
                candidates[text_index].add(item)
        return [
            self._verified(text, items) if items else []
            for text, items in zip(texts, candidates)
        ]

    def _verified(self, text: str, items: set[int]) -> list[Match]:
        by_item = {item: self._item_shingles(item) for item in items}
        unseen = set().union(*by_item.values())
        for words in self._overlapping_stretches([text]):
            chunk_words = words.of_text(0)
            for length in set(map(len, unseen)):
                unseen.difference_update(_shingles(chunk_words, length))
        matches = (
            Match(self._ids[item], len(shingles - unseen) / len(shingles))
            for item, shingles in by_item.items()
        )
        return [match for match in matches if match.containment >= self._threshold]

    def _overlapping_stretches(self, texts: list[str]) -> Iterator[Words]:
        """Tokenize the texts. A long text is split into chunks that overlap by one shingle, so no shingle is lost."""
        if len(texts) > 1:
            yield _tokenize_words(texts)
            return
        overlap = ""
        for _, (chunk,) in iter_text_chunks(texts):
            words = _tokenize_words([f"{overlap} {chunk}"])
            overlap = " ".join(words.of_text(0)[-self._shingle_words :])
            yield words

    def _collisions(self, words: Words) -> Iterator[tuple[int, int]]:
        """Yield candidate (text, item) index pairs for verification."""
        shingles, counts = _shingle_hashes(words, self._shingle_words)
        yield from self._minhash_collisions(shingles, counts)
        yield from _find_direct_candidates(self._templated, shingles, counts)
        for length, postings in self._short.items():
            yield from _find_direct_candidates(
                postings, *_shingle_hashes(words, length)
            )

    def _minhash_collisions(
        self, shingles: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (text, item) index pairs where a text window and the item share a MinHash value in any permutation."""
        layouts, prev_window = [], 1
        for window, partition in self._partitions.items():
            starts, counts = chunk_starts(counts, window // prev_window)
            layouts.append((partition, starts, run_indices(counts)))
            prev_window = window
        for factor in self._factors:
            min_hashes = shingles * factor
            for partition, starts, text_indices in layouts:
                min_hashes = np.minimum.reduceat(min_hashes, starts)
                windows, items = partition.collisions(min_hashes)
                yield from zip(text_indices[windows].tolist(), items.tolist())

    def _item_shingles(self, item: int) -> set[tuple[str, ...]]:
        words = self._texts[item].split()
        return set(_shingles(words, min(self._shingle_words, len(words))))
