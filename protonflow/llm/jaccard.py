"""Jaccard similarity matching for shingle sets, with filter bounds in exact integer arithmetic."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from protonflow.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    find_run_offsets,
)
from protonflow.llm.superminhash import build_shingle_sets
from protonflow.llm.texts import iter_chunks

_MATRIX_CELLS = 2**21


@dataclass(frozen=True)
class JaccardRule:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Each shingle consists of ``shingle_words`` consecutive words.
    """

    threshold: float = 0.8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must lie in (0, 1], and a shingle have at least one word"
            )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted shingle hashes as a flat array with offsets."""
        chunks = [
            build_shingle_sets(texts[rows], self.shingle_words)
            for rows in iter_chunks(texts)
        ]
        sizes = np.concatenate([np.diff(offsets) for _, offsets in chunks])
        return np.concatenate([shingles for shingles, _ in chunks]), lengths_to_offsets(
            sizes
        )

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        numerator, denominator = self._ratio()
        return -(-size * numerator // denominator)

    def largest_partner(self, size: np.ndarray, overlap: np.ndarray) -> np.ndarray:
        """Return the maximum size of a matching set that shares at most ``overlap`` shingles."""
        numerator, denominator = self._ratio()
        return overlap * (numerator + denominator) // numerator - size

    def most_differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between two matching sets."""
        numerator, denominator = self._ratio()
        return (
            (size + other_size) * (denominator - numerator) // (denominator + numerator)
        )

    def links(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Find matching pairs of sets using matrix multiplication.

        Returns four rows: left index, right index, intersection size and union size.
        """
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        elements = np.concatenate(sets)
        order = np.argsort(elements)
        doc_freqs = np.diff(find_run_offsets(elements[order]))
        row = lengths_to_segment_ids(sizes)[order][np.repeat(doc_freqs > 1, doc_freqs)]
        column = lengths_to_segment_ids(doc_freqs[doc_freqs > 1])

        intersection = np.zeros((len(sets), len(sets)), np.int64)
        for start, end in pairwise(
            find_run_offsets(column // max(_MATRIX_CELLS // len(sets), 1))
        ):
            incidence = np.zeros(
                (len(sets), column[end - 1] - column[start] + 1), np.float32
            )
            incidence[row[start:end], column[start:end] - column[start]] = 1
            intersection += (incidence @ incidence.T).astype(np.int64)
        (numerator, denominator), union = (
            self._ratio(),
            sizes[:, None] + sizes - intersection,
        )
        matches = np.nonzero(
            np.triu(intersection * denominator >= union * numerator, 1)
        )
        return np.stack([*matches, intersection[matches], union[matches]])

    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
