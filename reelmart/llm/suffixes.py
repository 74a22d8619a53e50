"""Per-task routines for substring deduplication: splitting at minimizers and computing longest previous factors.

A window is the substring of ``window_size`` bytes at a given position. Its anchor, or minimizer, is the smallest hash
among its substrings of ``ngram_size`` bytes (Roberts et al., 2004), so equal windows have equal anchors regardless
of position.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from reelmart.llm.arrays import run_offsets, mix_hash64

# Number of windows hashed per block, sized so that the working arrays fit in the CPU cache.
_BLOCK_SIZE = 1 << 15


class Fragments(NamedTuple):
    """Runs of consecutive windows with the same ``anchor``, spanning ``[start, end)`` in the text at index ``text``."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray


def split_at_anchors(
    texts: list[bytes], window_size: int, ngram_size: int
) -> Fragments:
    """Assign every window to exactly one fragment. The anchor of a duplicated window has at least two fragments.

    A new fragment starts where the anchor changes or recurs. In periodic text the anchor recurs constantly, so after
    the first recurrence there is only one split per ``window_size - ngram_size + 1`` positions.
    """
    data = b"".join(texts)
    ngrams_per_window = window_size - ngram_size + 1
    offsets = run_offsets([len(text) for text in texts])
    positions = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    last_bucket = -1
    for block_start in range(0, len(data) - window_size + 1, _BLOCK_SIZE):
        lookback = min(block_start, 1)
        hashes = _gram_hashes(
            data[block_start - lookback : block_start + _BLOCK_SIZE + window_size - 1],
            ngram_size,
        )
        minimizers = _sliding_minima(hashes, ngrams_per_window)
        is_change = np.append(True, minimizers[1:] != minimizers[:-1])[lookback:]
        is_recurrence = minimizers == hashes[ngrams_per_window - 1 :]
        low, high = np.searchsorted(
            offsets, [block_start, block_start + len(is_change)]
        )
        is_change[offsets[low:high] - block_start] = True

        candidates = np.flatnonzero(is_change | is_recurrence[lookback:])
        offset_in_text = (
            candidates
            + block_start
            - offsets[np.searchsorted(offsets, candidates + block_start, "right") - 1]
        )
        buckets = np.append(
            last_bucket,
            np.where(is_change[candidates], -1, offset_in_text // ngrams_per_window),
        )
        split_points = candidates[is_change[candidates] | (buckets[1:] != buckets[:-1])]
        last_bucket = buckets[-1]
        positions.append(split_points + block_start)
        anchors.append(minimizers[split_points + lookback])

    start = np.concatenate(positions)
    anchor = np.concatenate(anchors).view(np.int64)
    text_idx = np.searchsorted(offsets, start, "right") - 1
    end = np.minimum(
        np.append(start, len(data))[1:], offsets[text_idx + 1] - window_size + 1
    )
    is_valid = start < end
    return Fragments(
        text_idx[is_valid],
        (start - offsets[text_idx])[is_valid],
        (end - offsets[text_idx])[is_valid],
        anchor[is_valid],
    )


def longest_previous_factors(
    data: bytes, suffixes: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the longest previous factor (LPF) of the given ``suffixes`` of ``data``, up to ``max_length`` bytes.

    ``suffixes`` must be ordered from earliest to latest. Returns, for each suffix, the length of its longest match
    with an earlier suffix, and whether a later suffix was matched to it on all ``max_length`` bytes. That flag is
    always set for the first suffix in a group of duplicates. The longest earlier match is always the nearest earlier
    suffix to the left or right in the suffix array (Crochemore and Ilie, 2008).
    """
    prefixes = sliding_window_view(np.frombuffer(data, np.uint8), max_length)[suffixes]
    suffix_array = np.argsort(prefixes.view(f"S{max_length}").ravel())
    prefixes = prefixes[suffix_array]
    mismatches = prefixes[1:] != prefixes[:-1]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), max_length)

    lpf = np.zeros(len(suffixes), np.int64)
    has_duplicate = np.zeros(len(suffixes), bool)
    for direction in (1, -1):
        order = suffix_array[::direction]
        neighbor, match_length = _previous_smaller(
            order, np.append(0, lcp[::direction])
        )
        lpf[order] = np.maximum(lpf[order], match_length)
        has_duplicate[order[neighbor[match_length == max_length]]] = True
    return lpf, has_duplicate


def _previous_smaller(
    values: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each entry's previous smaller value and the minimum ``lcp`` after it, up to the entry.

    ``lcp`` holds longest common prefix lengths. ``lcp[0]`` is 0, so the result is 0 where no smaller value precedes.
    Uses binary lifting to skip blocks of larger values, trying each power of two in descending order.
    """
    values = values.astype(np.int32)
    lcp = lcp.astype(np.int32)
    levels = [(1, values, lcp)]
    while (width := levels[-1][0]) < len(values):
        next_level = (
            np.append(mins[:width], np.minimum(mins[width:], mins[:-width]))
            for mins in levels[-1][1:]
        )
        levels.append((2 * width, *next_level))

    neighbor = np.maximum(np.arange(len(values)) - 1, 0)
    match_length = lcp.copy()
    for width, min_value, min_lcp in reversed(levels):
        active_idx = np.flatnonzero(min_value[neighbor] > values)
        match_length[active_idx] = np.minimum(
            match_length[active_idx], min_lcp[neighbor[active_idx]]
        )
        neighbor[active_idx] = np.maximum(neighbor[active_idx] - width, 0)
    return neighbor, match_length


def _gram_hashes(data: bytes, ngram_size: int) -> np.ndarray:
    """Hash the ``ngram_size`` bytes at each position using prefix doubling."""
    covered = 8 if ngram_size >= 8 else 1
    hashes = np.ndarray(
        len(data) - covered + 1, f"<u{covered}", data, strides=1
    ).astype(np.uint64)
    while covered < ngram_size:
        step = min(covered, ngram_size - covered)
        hashes = mix_hash64(hashes[:-step] + np.uint64(covered)) + hashes[step:]
        covered += step
    return mix_hash64(hashes)


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
