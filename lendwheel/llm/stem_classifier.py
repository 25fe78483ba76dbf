"""A classifier for labels determined by a few predictive words, regardless of text length.

It learns a lexicon of stems: word prefixes that are far more frequent in the positive class, so
unseen forms of a known word also match. Logistic regression converts a text's lexicon matches into
a probability. It is fitted on out-of-fold features, from lexicons built without that text.
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendwheel.llm.arrays import (
    to_code_points,
    lengths_to_offsets,
    splitmix64,
    text_batch_slices,
)
from lendwheel.llm.character_model import BOUNDARY_SYMBOL, to_symbols
from lendwheel.llm.super_kmers import hash_phrases
from lendwheel.llm.words import SPACE, Words
from lendwheel.llm.workers import BATCH_BYTES, release_memory

_STEM_LENGTHS = range(3, 13)
# Assumed positive-to-negative frequency ratio of a predictive stem, and the prior of being one.
_TELLING_RATIO, _TELLING_SHARE = 50.0, 1e-3
_MIN_WEIGHT = 0.05
_SMOOTHING_WORDS = 50
_NUM_FOLDS = 10
_L2_PENALTY = 0.1
_COPY_WORDS, _COPY_SKETCH_SIZE = 3, 8


class StemClassifier(NamedTuple):
    """A lexicon of stems weighted from 0 to 1, with its logistic regression coefficients."""

    stems: pa.Array
    weights: np.ndarray
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, base_rate: float
    ) -> "StemClassifier":
        """Fit on ``normalize_words`` output from a corpus whose positive rate is ``base_rate``."""
        is_original = ~_find_near_duplicates(texts)
        labels = labels[is_original]
        if labels.all() or not labels.any():
            intercept_only = np.array([np.log(base_rate / (1 - base_rate)), 0, 0])
            return cls(pa.array([], pa.string()), np.zeros(0), intercept_only)

        bow = _BagOfWords(texts.filter(is_original))
        stem_tree = _StemTree(bow.stems())
        features = np.zeros((len(labels), 3))
        release_memory()
        for fold in range(_NUM_FOLDS):
            held_out = np.arange(len(labels)) % _NUM_FOLDS == fold
            weights = _compute_stem_weights(
                bow, stem_tree, labels & ~held_out, ~labels & ~held_out
            )
            features[held_out] = bow.features(weights[stem_tree.of_words].max(axis=0))[
                held_out
            ]
        sample_weights = np.where(
            labels, base_rate / labels.mean(), (1 - base_rate) / (~labels).mean()
        )

        weights = _compute_stem_weights(bow, stem_tree, labels, ~labels)
        predictive_idx = np.flatnonzero(weights)
        coefficients = _fit_logistic_regression(features, labels, sample_weights)
        return cls(
            stem_tree.names.take(predictive_idx), weights[predictive_idx], coefficients
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability of each text. Expects ``normalize_words`` output."""
        bow = _BagOfWords(texts)
        stem_idx = pc.index_in(bow.stems(), self.stems).fill_null(-1).to_numpy()
        weights_by_length = np.append(self.weights, 0)[stem_idx].reshape(
            len(_STEM_LENGTHS), -1
        )
        return _sigmoid(bow.features(weights_by_length.max(axis=0)) @ self.coefficients)


def normalize_words(texts: list[str]) -> pa.Array:
    """Reduce lowercase texts to letters and spaces, and collapse runs of the same character."""
    code_points = to_code_points("".join(texts))
    code_points = np.where(
        to_symbols(code_points) == BOUNDARY_SYMBOL, np.uint32(SPACE), code_points
    )
    offsets = lengths_to_offsets(list(map(len, texts)))
    repeat_idx = np.setdiff1d(
        np.flatnonzero(code_points[1:] == code_points[:-1]) + 1, offsets, True
    )
    joined = np.delete(code_points, repeat_idx).tobytes().decode("utf-32-le")
    offsets -= np.searchsorted(repeat_idx, offsets)
    return pa.array(
        [joined[start:end] for start, end in pairwise(offsets)], pa.large_string()
    )


class _BagOfWords:
    """Sparse word counts for each text."""

    def __init__(self, texts: pa.Array):
        batch_counts = (
            _count_words(texts[rows], rows.start)
            for rows in text_batch_slices(texts, BATCH_BYTES)
        )
        vocabularies, local_ids, *arrays = zip(*batch_counts, strict=True)
        self.text, self._repeats, self._lengths = map(np.concatenate, arrays)
        merged = pa.concat_arrays(vocabularies).dictionary_encode()
        global_ids = merged.indices.to_numpy()
        offsets = lengths_to_offsets(list(map(len, vocabularies)))
        self.word = np.concatenate(
            [global_ids[offset:][ids] for offset, ids in zip(offsets, local_ids)]
        )
        self.vocabulary = merged.dictionary.cast(pa.string())

    def stems(self) -> pa.Array:
        """Return the vocabulary's stems, grouped by length. A trailing space marks a whole word."""
        terminated = pc.binary_join_element_wise(self.vocabulary, "", " ")
        return pa.concat_arrays(
            [pc.utf8_slice_codeunits(terminated, 0, length) for length in _STEM_LENGTHS]
        )

    def features(self, word_weights: np.ndarray) -> np.ndarray:
        """Return each text's features: intercept, weighted distinct matches and match density."""
        matches = np.flatnonzero((word_weights > 0)[self.word])
        text_idx = self.text[matches]
        weights = word_weights[self.word[matches]]
        num_texts = len(self._lengths)
        distinct_score = np.bincount(text_idx, weights, num_texts)
        frequency_score = np.bincount(
            text_idx, weights * np.sqrt(self._repeats[matches]), num_texts
        )
        density_pct = 100 * frequency_score / (self._lengths + _SMOOTHING_WORDS)
        return np.column_stack(
            [np.ones(num_texts), np.log1p(distinct_score), np.tanh(density_pct)]
        )


class _StemTree:
    """Prefix tree of a vocabulary's stems. ``of_words`` has one row of stem ids per stem length."""

    def __init__(self, stems: pa.Array):
        encoded = stems.dictionary_encode()
        self.names = encoded.dictionary
        self.of_words = encoded.indices.to_numpy().reshape(len(_STEM_LENGTHS), -1)
        # A short word yields the same stem at several lengths, so count it only once.
        is_new = np.diff(self.of_words, axis=0, prepend=-1) != 0
        self._stems = self.of_words[is_new]
        self._words = is_new.nonzero()[1].astype(np.int32)
        parents = np.full(len(self.names), -1)
        parents[self.of_words[1:]] = self.of_words[:-1]
        is_whole_word = pc.ends_with(self.names, " ").to_numpy(zero_copy_only=False)
        self._longer = np.flatnonzero((parents >= 0) & ~is_whole_word)
        self._shorter = parents[self._longer]

    def own_counts(
        self, positive_counts: np.ndarray, negative_counts: np.ndarray
    ) -> np.ndarray:
        """Return each stem's class counts, minus those of its child with the most positives.

        This prevents overgeneralising: "worthless" alone makes neither "wor" nor "work" predictive.
        """
        counts = np.array(
            [
                np.bincount(self._stems, n[self._words])
                for n in (positive_counts, negative_counts)
            ]
        )
        with_positives = np.flatnonzero(counts[0, self._longer])
        ranked = with_positives[
            np.argsort(-counts[0, self._longer[with_positives]], kind="stable")
        ]
        top_children = ranked[np.unique(self._shorter[ranked], return_index=True)[1]]
        counts[:, self._shorter[top_children]] -= counts[:, self._longer[top_children]]
        return counts.astype(np.float32)


def _count_words(
    texts: pa.Array, text_offset: int
) -> tuple[pa.Array, *tuple[np.ndarray, ...]]:
    """Return the vocabulary, sparse (word id, text index, count) arrays and words per text."""
    words = Words(texts)
    encoded = words.values.dictionary_encode()
    pairs, pair_counts = np.unique(
        words.text_of << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    arrays = pairs, (pairs >> 32) + text_offset, pair_counts, words.counts
    return encoded.dictionary, *(array.astype(np.int32) for array in arrays)


def _compute_stem_weights(
    bow: _BagOfWords,
    stem_tree: _StemTree,
    is_positive: np.ndarray,
    is_negative: np.ndarray,
) -> np.ndarray:
    """Weight each stem by the confidence and strength of its association with positive texts."""
    doc_freqs = [
        np.bincount(bow.word[mask[bow.text]], minlength=len(bow.vocabulary))
        for mask in (is_positive, is_negative)
    ]
    positives, negatives = stem_tree.own_counts(*doc_freqs)
    base_odds = float((doc_freqs[0].sum() + 1) / (doc_freqs[1].sum() + 1))

    log_normalizer = math.log((1 + _TELLING_RATIO * base_odds) / (1 + base_odds))
    log_likelihood_ratio = (
        positives * math.log(_TELLING_RATIO) - (positives + negatives) * log_normalizer
    )
    frequency_ratio = np.clip(
        positives / ((negatives + 0.5) * base_odds), 1, _TELLING_RATIO
    )
    posterior = _sigmoid(log_likelihood_ratio + math.log(_TELLING_SHARE))
    weights = posterior * np.log(frequency_ratio) / math.log(_TELLING_RATIO)
    return np.where(weights < _MIN_WEIGHT, 0, weights)


def _find_near_duplicates(texts: pa.Array) -> np.ndarray:
    """Flag near-duplicates of earlier texts by MinHash. Their rare words would look predictive."""
    sketches = np.tile(np.arange(len(texts), dtype=np.uint64), (_COPY_SKETCH_SIZE, 1))
    for rows in text_batch_slices(texts, BATCH_BYTES):
        words = Words(texts[rows])
        counts = words.window_counts(_COPY_WORDS)
        hashes = hash_phrases(*words.spaced(), _COPY_WORDS)[words.windows(_COPY_WORDS)]
        for sketch in sketches[:, rows]:
            hashes = splitmix64(hashes)
            sketch[counts > 0] = np.minimum.reduceat(
                hashes, lengths_to_offsets(counts[counts > 0])[:-1]
            )
    first_occurrences = np.concatenate(
        [np.unique(sketch, return_index=True)[1] for sketch in sketches]
    )
    return 2 * np.bincount(first_occurrences, minlength=len(texts)) < _COPY_SKETCH_SIZE


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit by Newton's method with step halving. The L2 penalty ensures a finite, unique optimum."""

    def compute_loss(candidate: np.ndarray) -> float:
        margins = np.where(labels, -1, 1) * (features @ candidate)
        return (
            sample_weights @ np.logaddexp(0, margins)
            + _L2_PENALTY / 2 * candidate @ candidate
        )

    coefficients = np.zeros(features.shape[1])
    while True:
        probs = _sigmoid(features @ coefficients)
        gradient = (
            features.T @ (sample_weights * (probs - labels))
            + _L2_PENALTY * coefficients
        )
        hessian = (features.T * sample_weights * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(gradient)), gradient)
        while compute_loss(coefficients - step) > compute_loss(coefficients):
            step /= 2
        if np.abs(step).max() < 1e-6:
            return coefficients
        coefficients = coefficients - step


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
