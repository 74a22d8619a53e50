"""A linear-chain conditional random field for word-level language identification (Lafferty et al., 2001).

A word's score for a language is the sum of the weights of its hashed features: prefixes and suffixes of up to four
characters, character n-grams of up to three, the word itself, and the word's language in the lexicon.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from reelmart.llm.arrays import (
    chunk_starts,
    run_offsets,
    run_indices,
    concat_ranges,
    mix_hash64,
)
from reelmart.llm.words import CODE_POINT_BITS, Words

FEATURE_BITS = 18
MAX_AFFIX = 4
MIN_LEXICON_COUNT = 3

# Chains are split into segments of this many words so that each step is vectorised across thousands of segments.
SEGMENT_WORDS = 128

EPOCHS = 3
BATCH_WORDS = 32 * SEGMENT_WORDS
LEARNING_RATE = 0.1
MEAN_WORDS_BETWEEN_SWITCHES = 16

_SCORING_BATCH_SIZE = 1 << 14
_ROUNDING_ERROR = 1e-12


class Posterior(NamedTuple):
    """Marginal label probabilities for each word, and expected transition counts."""

    labels: np.ndarray
    transitions: np.ndarray


class _Features(NamedTuple):
    """Sparse features, stored as parallel arrays of word indices and feature indices."""

    word: np.ndarray
    feature: np.ndarray


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray
) -> Posterior:
    """Compute exact marginals for the chains beginning at ``starts``, given label and transition log-potentials."""
    lengths = np.diff(starts, append=len(scores))
    transition_matrix = np.exp(transitions - transitions.max())
    potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
    alpha = (
        _compute_forward_messages(potentials, transition_matrix, lengths) * potentials
    )
    beta = _compute_forward_messages(
        potentials[::-1].copy(), transition_matrix.T, lengths[::-1]
    )[::-1]

    forward = alpha[:-1]
    backward = potentials[1:] * beta[1:]
    same_chain = np.diff(run_indices(lengths))[:, None] == 0
    pair_weights = (
        forward * (same_chain / _row_sums(forward @ transition_matrix * backward))
    ).T @ backward
    return Posterior(_normalise_rows(alpha * beta), pair_weights * transition_matrix)


def _compute_forward_messages(
    potentials: np.ndarray, transition_matrix: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each word from all preceding words in its chain.

    Each segment passes its final message to the next segment, which is recomputed if that message has changed. A
    message's influence decays within a segment, so a chain of any length usually converges in two passes.
    """
    starts, n_segments = chunk_starts(lengths, SEGMENT_WORDS)
    sizes = np.diff(starts, append=len(potentials))
    has_next = np.diff(run_indices(n_segments), append=-1) == 0
    messages = np.ones(potentials.shape)
    pending = np.arange(len(starts))
    while len(pending):
        pending = pending[np.argsort(-sizes[pending], kind="stable")]
        pending_starts = starts[pending]
        pending_sizes = sizes[pending]
        current = messages[pending_starts]
        for step in range(pending_sizes[0]):
            positions = pending_starts[: np.count_nonzero(pending_sizes > step)] + step
            messages[positions] = incoming = current[: len(positions)]
            current[: len(positions)] = _normalise_rows(
                incoming * potentials.take(positions, axis=0) @ transition_matrix
            )

        next_segments = pending[has_next[pending]] + 1
        outgoing = current[has_next[pending]]
        has_changed = ~np.isclose(
            messages[starts[next_segments]], outgoing, rtol=_ROUNDING_ERROR, atol=0
        ).all(axis=1)
        pending = next_segments[has_changed]
        messages[starts[pending]] = outgoing[has_changed]
    return messages


@dataclass
class WordTagger:
    """A CRF tagger with per-label feature weights, transition weights and a lexicon of sorted, labelled word hashes."""

    weights: np.ndarray
    transitions: np.ndarray
    lexicon: np.ndarray
    lexicon_labels: np.ndarray

    @classmethod
    def fit(cls, words: Words, labels: np.ndarray, n_labels: int) -> "WordTagger":
        """Train deterministically with AdaGrad, maximising the conditional likelihood of code-switched text.

        The text is synthesised by shuffling runs of ``words``, so the input need not contain any code-switching.
        """
        shape = (n_labels, 1 << FEATURE_BITS)
        tagger = cls(
            np.zeros(shape, np.float32),
            np.zeros((n_labels, n_labels)),
            *_build_lexicon(words, labels)
        )
        weight_grad_sq = np.ones_like(tagger.weights)
        transition_grad_sq = np.ones_like(tagger.transitions)
        rng = np.random.default_rng(0)
        n_epochs = max(EPOCHS, 16 * BATCH_WORDS // max(len(labels), SEGMENT_WORDS))
        shuffled_indices = np.concatenate(
            [_shuffle_word_runs(len(labels), rng) for _ in range(n_epochs)]
        )
        for batch in np.array_split(
            shuffled_indices, len(shuffled_indices) // BATCH_WORDS + 1
        ):
            features, targets = (
                tagger._features(words, batch),
                np.eye(n_labels)[labels[batch]],
            )
            starts = np.arange(0, len(batch), SEGMENT_WORDS)
            expected = forward_backward(
                tagger._scores(features, len(batch)), tagger.transitions, starts
            )

            active_features, inverse = np.unique(features.feature, return_inverse=True)
            gradient = np.array(
                [
                    np.bincount(inverse, error[features.word])
                    for error in (targets - expected.labels).T
                ]
            )
            weight_grad_sq[:, active_features] += gradient**2
            tagger.weights[:, active_features] += (
                LEARNING_RATE * gradient / np.sqrt(weight_grad_sq[:, active_features])
            )

            non_starts = np.setdiff1d(np.arange(len(batch)), starts)
            gradient = (
                targets[non_starts - 1].T @ targets[non_starts] - expected.transitions
            )
            transition_grad_sq += gradient**2
            tagger.transitions += gradient / np.sqrt(transition_grad_sq)
        return tagger

    def marginals(self, words: Words) -> np.ndarray:
        """Return label probabilities per word, treating each text as one chain. Duplicate words are scored once."""
        _, unique_indices, inverse = np.unique(
            words.hashes, return_index=True, return_inverse=True
        )
        batches = np.array_split(
            unique_indices, len(unique_indices) // _SCORING_BATCH_SIZE + 1
        )
        scores = np.concatenate(
            [
                self._scores(self._features(words, batch), len(batch))
                for batch in batches
            ]
        )
        return forward_backward(
            scores[inverse], self.transitions, run_offsets(words.counts)[:-1]
        ).labels

    def _scores(self, features: _Features, n_words: int) -> np.ndarray:
        return np.column_stack(
            [
                np.bincount(features.word, row[features.feature], n_words)
                for row in self.weights
            ]
        )

    def _features(self, words: Words, indices: np.ndarray) -> _Features:
        starts = words.starts[indices]
        lengths = words.lengths[indices]
        hashes = words.hashes[indices]
        positions = concat_ranges(starts, lengths)
        prev_char, char, next_char = (
            words.chars[positions + shift].astype(np.uint64) for shift in (-1, 0, 1)
        )
        bigram = char << CODE_POINT_BITS | next_char
        char_feats = [char, bigram, prev_char << 2 * CODE_POINT_BITS | bigram]

        entry = np.searchsorted(self.lexicon[:-1], hashes)
        lexicon_feat = np.where(
            self.lexicon[entry] == hashes, self.lexicon_labels[entry] + 1, 0
        )
        word_feats = [hashes, lexicon_feat.astype(np.uint64)]
        for boundary, direction in ((starts, 1), (starts + lengths - 1, -1)):
            affix = np.zeros_like(hashes)
            for offset in range(MAX_AFFIX):
                affix = (
                    mix_hash64(affix)
                    + words.chars[boundary + direction * np.minimum(offset, lengths)]
                )
                word_feats.append(affix)

        salts = mix_hash64(
            np.arange(len(char_feats) + len(word_feats), dtype=np.uint64)
        )
        keys = np.concatenate(
            [values ^ salt for values, salt in zip(char_feats + word_feats, salts)]
        )
        rows = np.concatenate(
            [run_indices(lengths)] * len(char_feats)
            + [np.arange(len(indices))] * len(word_feats)
        )
        return _Features(
            rows, (mix_hash64(keys) >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
        )


def _build_lexicon(words: Words, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and labels of words that are frequent under a strict majority label, plus a final sentinel."""
    unique_hashes, word_ids, totals = np.unique(
        words.hashes, return_inverse=True, return_counts=True
    )
    (word_ids, label_ids), counts = np.unique(
        np.stack([word_ids, labels]), axis=1, return_counts=True
    )
    in_lexicon = (counts >= MIN_LEXICON_COUNT) & (2 * counts > totals[word_ids])
    return np.append(
        unique_hashes[word_ids[in_lexicon]], np.uint64(2**64 - 1)
    ), np.append(label_ids[in_lexicon], -1)


def _shuffle_word_runs(n_words: int, rng: np.random.Generator) -> np.ndarray:
    """Split the word indices into runs of random length and shuffle the runs."""
    bounds = np.unique(
        np.minimum(
            run_offsets(rng.geometric(1 / MEAN_WORDS_BETWEEN_SWITCHES, n_words)),
            n_words,
        )
    )
    order = rng.permutation(len(bounds) - 1)
    return concat_ranges(bounds[order], np.diff(bounds)[order])


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    return matrix @ np.ones((matrix.shape[1], 1))


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / _row_sums(matrix)
