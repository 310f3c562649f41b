"""A support vector machine on the gap-weighted subsequence kernel, with Nystrom landmarks.

Two words are similar if they share subsequences: characters in the same order, not necessarily
contiguous. A subsequence's weight decays with every character it skips, so an inserted character
reduces the similarity of two words without eliminating it (Lodhi et al., 2002).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from forgepulse.llm.arrays import splitmix64
from forgepulse.llm.training import minimise

MAX_WORD_LENGTH = 16

_ORDER = 3
_DECAY = 0.6
_CODE_BITS = 20
_WORDS_PER_BATCH = 512


@dataclass(frozen=True)
class Landmarks:
    """Nystrom landmark words, used to represent any word by its kernel values against them.

    ``profiles`` has one column per landmark and one row per entry in ``subsequences``, plus a
    zero row for unseen subsequences. ``whitening`` is the inverse square root of the landmark
    kernel matrix.
    """

    subsequences: np.ndarray
    profiles: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, words: Sequence[str]) -> "Landmarks":
        features = list(_iter_feature_vectors(words))
        subsequences = np.unique(np.concatenate([codes for _, codes, _ in features]))
        profiles = np.zeros((len(subsequences) + 1, len(words)), np.float32)
        for landmark_idx, codes, values in features:
            profiles[np.searchsorted(subsequences, codes), landmark_idx] = values
        unwhitened = cls(subsequences, profiles, np.eye(len(words)))
        eigvals, eigvecs = np.linalg.eigh(unwhitened.similarities(words))
        is_stable = eigvals > 1e-3
        return cls(
            subsequences, profiles, eigvecs[:, is_stable] / np.sqrt(eigvals[is_stable])
        )

    def similarities(self, words: Sequence[str]) -> np.ndarray:
        """Return the kernel value, from 0 to 1, between each word and each landmark."""
        code_to_row = _table(
            self.subsequences, np.arange(len(self.subsequences), dtype=np.int32), -1
        )
        kernel = np.zeros((len(words), self.profiles.shape[1]), np.float32)
        for word_idx, codes, values in _iter_feature_vectors(words):
            kernel[word_idx] = np.einsum(
                "s,sl->l", values, self.profiles[code_to_row[codes]]
            )
        return kernel

    def embed(self, words: Sequence[str]) -> np.ndarray:
        """Return embeddings whose dot products are the Nystrom approximation of the kernel."""
        vectors = np.empty((len(words), self.whitening.shape[1]), np.float32)
        for start in range(0, len(words), _WORDS_PER_BATCH):
            batch_slice = slice(start, start + _WORDS_PER_BATCH)
            vectors[batch_slice] = (
                self.similarities(words[batch_slice]) @ self.whitening
            )
        return vectors


@dataclass(frozen=True)
class KernelMachine:
    """A fitted SVM, with the sum over landmarks precomputed as one weight per subsequence."""

    weights: np.ndarray
    bias: float

    @classmethod
    def constant(cls, margin: float) -> "KernelMachine":
        return cls(np.zeros(1 << _CODE_BITS, np.float32), margin)

    @classmethod
    def fit(
        cls,
        landmarks: Landmarks,
        vectors: np.ndarray,
        signs: np.ndarray,
        costs: np.ndarray,
    ) -> "KernelMachine":
        """Minimise the squared hinge loss on word embeddings labelled 1 or -1 by ``signs``."""

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            margins = (
                np.einsum("wd,d->w", vectors, params[:-1].astype(np.float32))
                + params[-1]
            )
            slack = np.maximum(1 - signs * margins, 0)
            residuals = (costs * slack * signs).astype(np.float32)
            loss_descent = np.append(
                np.einsum("w,wd->d", residuals, vectors), residuals.sum()
            )
            return params @ params / 2 + costs @ slack**2, params - 2 * loss_descent

        params = minimise(objective, np.zeros(vectors.shape[1] + 1))
        weights = landmarks.profiles[:-1] @ (landmarks.whitening @ params[:-1]).astype(
            np.float32
        )
        return cls(_table(landmarks.subsequences, weights, 0), params[-1])

    def margins(self, words: Sequence[str]) -> np.ndarray:
        margins = np.full(len(words), self.bias)
        for indices, starts, codes, values in _iter_feature_batches(words):
            margins[indices] += np.add.reduceat(
                values * self.weights.take(codes), starts
            )
        return margins


def _table(codes: np.ndarray, values: np.ndarray, default: int) -> np.ndarray:
    table = np.full(1 << _CODE_BITS, default, values.dtype)
    table[codes] = values
    return table


def _iter_feature_vectors(
    words: Sequence[str],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for indices, starts, codes, values in _iter_feature_batches(words):
        yield from zip(
            indices, np.split(codes, starts[1:]), np.split(values, starts[1:])
        )


def _iter_feature_batches(words: Sequence[str]) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the kernel's sparse, L2-normalised feature vectors in batches of equal-length words.

    Each batch contains the word indices, each word's start offset, and the subsequence hash and
    value of every entry. Words are padded with spaces so that word boundaries contribute.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    gap_bits = 32 - _CODE_BITS
    for length in np.unique(lengths[lengths > 0]):
        positions = np.array(list(combinations(range(length + 2), _ORDER)))
        gaps = (positions[:, -1] - positions[:, 0] + 1 - _ORDER).astype(np.uint32)
        decays = _DECAY ** np.arange(length, dtype=np.float32)
        same_length = np.flatnonzero(lengths == length)
        for indices in np.split(
            same_length, range(_WORDS_PER_BATCH, len(same_length), _WORDS_PER_BATCH)
        ):
            padded = np.array([f" {words[index]} " for index in indices])
            characters = padded.view(np.uint32).reshape(len(indices), -1)
            # Pack each occurrence's hash into the high bits and its gap into the low bits, so a
            # single sort groups all occurrences of a subsequence.
            occurrences = gaps
            for i in range(_ORDER):
                hashes = (
                    splitmix64(characters * _ORDER + i).astype(np.uint32) << gap_bits
                )
                occurrences = occurrences + hashes.take(positions[:, i], axis=1)
            occurrences.sort(axis=1)
            codes = occurrences >> gap_bits
            is_new = np.ones(occurrences.shape, bool)
            is_new[:, 1:] = codes[:, 1:] != codes[:, :-1]
            entry_ids = np.cumsum(is_new) - 1
            values = np.bincount(
                entry_ids, decays.take(occurrences & (1 << gap_bits) - 1).ravel()
            )
            starts = entry_ids[:: len(positions)]
            norms = np.sqrt(np.add.reduceat(values**2, starts))
            values /= np.repeat(norms, np.diff(starts, append=len(values)))
            yield indices, starts, codes[is_new], values.astype(np.float32)
