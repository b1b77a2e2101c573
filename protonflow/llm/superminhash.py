"""Shingle sets and their SuperMinHash signatures (Ertl, 2017).

Each element has its own permutation of the signature slots and generates a candidate value in
``[j, j + 1)`` for the ``j``-th slot. An element that is the minimum in one slot is thus unlikely to
be the minimum in another, which gives lower variance than independent hashes. Processing of a set
can stop as soon as all its slots are filled.
"""

from __future__ import annotations

import math
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from protonflow.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    changes,
    hash_combine,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
)
from protonflow.llm.texts import hash_words

_EMPTY = np.uint64(2**64 - 1)
_FRACTION_BITS = 48


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated 64-bit shingle hashes, and the per-text offsets.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    word_hashes, n_words = hash_words(texts)
    starts = lengths_to_offsets(n_words + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = word_hashes
    sizes = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    shingles = hash_combine(
        *(padded[shift : shift + starts[-1]] for shift in range(width))
    )
    shingles = shingles[concat_ranges(starts[:-1], sizes)]
    offsets = lengths_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = changes(shingles, lengths_to_segment_ids(sizes))
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return one SuperMinHash signature per set.

    Two signatures match at each position with probability equal to the sets' Jaccard similarity.
    Each element's permutation is an arithmetic progression modulo a prime number of slots. It need
    not be stored, and it ranks any two slots as a fully random permutation would, so the variance
    is the same.
    """
    n_slots = _next_prime(length)
    signatures = np.full((len(offsets) - 1, n_slots), _EMPTY)
    active_sets = np.flatnonzero(np.diff(offsets))
    sizes = np.diff(offsets)[active_sets]
    row_start, state = np.repeat(active_sets * n_slots, sizes), mix64(elements)
    slot = ((state >> 32) * np.uint64(n_slots) >> 32).view(np.int64)
    stride = ((state & 0xFFFFFFFF) * np.uint64(n_slots - 1) >> 32).view(np.int64) + 1
    for rank in range(n_slots):
        state += GOLDEN_RATIO_64
        candidates = mix64(state) >> (64 - _FRACTION_BITS) | np.uint64(
            rank << _FRACTION_BITS
        )
        np.minimum.at(signatures.reshape(-1), row_start + slot, candidates)
        has_empty_slot = signatures[active_sets].max(axis=1) == _EMPTY
        if not has_empty_slot.any():
            break
        if not has_empty_slot.all():
            is_active = np.repeat(has_empty_slot, sizes)
            active_sets = active_sets[has_empty_slot]
            sizes = sizes[has_empty_slot]
            row_start, state, slot, stride = (
                a[is_active] for a in (row_start, state, slot, stride)
            )
        slot += stride
        slot -= n_slots * (slot >= n_slots)
    return signatures[:, :length]


def _next_prime(minimum: int) -> int:
    return next(
        n
        for n in count(max(minimum, 2))
        if all(n % d for d in range(2, math.isqrt(n) + 1))
    )
