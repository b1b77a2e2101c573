"""A blocked Bloom filter for well-mixed 64-bit keys that stores each key's bits in one word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from protonflow.llm.arrays import find_run_offsets

# Gives a false positive rate of about 1%.
BITS_PER_KEY = 16


class KeyFilter(NamedTuple):
    words: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> KeyFilter:
        n_words = len(keys) * BITS_PER_KEY // 64 + 1
        return cls.from_words(n_words, *compute_word_masks(keys, n_words))

    @classmethod
    def from_words(
        cls, n_words: int, indices: np.ndarray, masks: np.ndarray
    ) -> KeyFilter:
        words = np.zeros(n_words, np.uint64)
        words[indices] = masks.view(np.uint64)
        return cls(words)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        return (
            _bits(keys) & ~self.words.take(_word_indices(keys, len(self.words)))
        ) == 0


def compute_word_masks(keys: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return word indices and bitmasks for ``keys``. Merge partial results with bitwise OR."""
    keys = np.sort(keys)
    indices = _word_indices(keys, n_words)
    run_starts = find_run_offsets(indices)[:-1]
    return indices[run_starts], np.bitwise_or.reduceat(_bits(keys), run_starts).view(
        np.int64
    )


def _word_indices(keys: np.ndarray, n_words: int) -> np.ndarray:
    return ((keys >> 32) * np.uint64(n_words) >> 32).view(np.int64)


def _bits(keys: np.ndarray) -> np.ndarray:
    one = np.uint64(1)
    return one << (keys & 63) | one << (keys >> 6 & 63) | one << (keys >> 12 & 63)
