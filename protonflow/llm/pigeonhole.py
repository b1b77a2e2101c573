"""The universe-partition filter for set similarity joins (Deng, Li, Wen and Feng, 2015).

Two matching sets differ in at most ``H`` shingles. Hash all shingles into segments, and give each
segment an allowance of 0, 1 or 2 so that they sum to ``H + 1``. By the pigeonhole principle, the
two sets differ by less than the allowance in some segment: their subsets there are equal or differ
by one shingle. An inverted index of subsets and their one-deletion neighbourhoods finds both cases,
and each set can allocate its allowances to the segments with the shortest posting lists.

``H`` grows with set size, so the number of segments is fixed per size *band*. A set is indexed in
its own band, and probes that band and any lower ones that could contain a match.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from protonflow.llm.arrays import (
    lengths_to_offsets,
    hash_combine,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
)
from protonflow.llm.jaccard import JaccardRule
from protonflow.llm.key_counts import KeyBatch

_BAND_STARTS = np.unique(np.ceil(1.4 ** np.arange(70)).astype(np.int64))
# Having more segments than differences lets a set skip its empty and high-frequency subsets.
_SEGMENTS_PER_DIFFERENCE = 1.2


class Postings(NamedTuple):
    """Inverted index postings: the set's row, the key, and whether it probes or is only indexed."""

    row: np.ndarray
    keys: np.ndarray
    probes: np.ndarray


class SegmentedSets:
    """Shingle sets partitioned into segments. An *entry* is a (set, size band) pair.

    ``row`` and ``n_segments`` hold each entry's set index and segment count. ``entry`` and
    ``subsets`` hold each segment's entry index and subset key.
    """

    def __init__(
        self, shingles: np.ndarray, offsets: np.ndarray, rule: JaccardRule
    ) -> None:
        self._rule = rule
        self._shingles = shingles
        self._bounds = offsets
        self.sizes = np.diff(offsets)
        own_band = _size_band_index(self.sizes)
        lowest_band = _size_band_index(rule.smallest_partner(self.sizes))
        n_entries = (own_band - lowest_band + 1) * (self.sizes > 0)
        self.row = lengths_to_segment_ids(n_entries)
        band = concat_ranges(lowest_band, n_entries)
        self._indexed = band == own_band[self.row]
        self._band_top = _BAND_STARTS[band + 1] - 1
        max_diffs = self._most_differences_upwards(self._band_top)
        self.n_segments = np.ceil((max_diffs + 1) * _SEGMENTS_PER_DIFFERENCE).astype(
            np.int64
        )
        self.entry = lengths_to_segment_ids(self.n_segments)

        # Key each subset by the sum of its shingle hashes, so a deletion is a single subtraction.
        self._empty = hash_combine(
            band[self.entry], concat_ranges(np.zeros_like(band), self.n_segments)
        )
        self._sums = self._empty.copy()
        np.add.at(self._sums, *self._elements())
        self.subsets = mix64(self._sums)

    def subset_keys(self) -> KeyBatch:
        return KeyBatch.all_held(self.subsets, self.row[self.entry])

    def may_have_partner(self, other_counts: np.ndarray) -> np.ndarray:
        """Return a per-set mask, false where unique subsets cover all allowances at zero cost."""
        size = self.sizes[self.row]
        lower_band_diffs = self._rule.most_differences(size, self._band_top)
        max_diffs = np.where(
            self._indexed, self._most_differences_upwards(size), lower_band_diffs
        )
        n_unique = np.bincount(self.entry[other_counts == 0], minlength=len(size))
        return (
            np.bincount(self.row[n_unique <= max_diffs], minlength=len(self.sizes)) > 0
        )

    def least_keys(
        self, eligible: np.ndarray, keys_per_entry: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows and smallest keys of each entry's ``eligible``, non-empty subsets."""
        segments = np.flatnonzero(eligible & (self._sums != self._empty))
        segments = segments[np.lexsort((self.subsets[segments], self.entry[segments]))]
        entry = self.entry[segments]
        within_limit = (
            np.arange(len(entry)) - np.searchsorted(entry, entry) < keys_per_entry
        )
        return self.row[entry[within_limit]], self.subsets[segments[within_limit]]

    def index_keys(self) -> KeyBatch:
        """Return all index keys and potential probe keys, in the order ``allocate`` expects.

        A subset is indexed under its key, and a deletion under the bitwise complement of its key.
        """
        segment, deletions = self._deletions()
        row = self.row[self.entry]
        hashes = np.concatenate([self.subsets, ~deletions, ~self.subsets, deletions])
        is_index_key = np.repeat([True, False], len(hashes) // 2)
        return KeyBatch(hashes, np.concatenate([row, row[segment]] * 2), is_index_key)

    def allocate(self, list_lengths: np.ndarray) -> Postings:
        """Allocate the cheapest allowances and return postings for lists shared with another set.

        A segment's first allowance probes for equal subsets. The second probes for subsets with
        one shingle added or removed.
        """
        segment, deletions = self._deletions()
        split_points = np.cumsum([len(self.subsets), len(deletions), len(self.subsets)])
        n_equal, _, n_larger, n_smaller = np.split(list_lengths, split_points)
        second_cost = n_larger + np.bincount(segment, n_smaller, len(n_larger)).astype(
            np.int64
        )
        allowance = self.allowances(n_equal, second_cost)

        indexed = self._indexed[self.entry]
        probe_exact = allowance >= 1
        probe_near = allowance == 2
        all_segments = np.arange(len(allowance))
        no_probe = np.zeros(len(allowance), bool)
        # Each tuple is (segment indices, keys, mask of keys to emit, per-segment probe flags).
        posting_specs = [
            (
                all_segments,
                self.subsets,
                probe_exact & (n_equal > 0) | indexed & (n_equal + n_larger > 0),
                probe_exact,
            ),
            (all_segments, ~self.subsets, probe_near & (n_larger > 0), probe_near),
            (segment, deletions, probe_near[segment] & (n_smaller > 0), probe_near),
            (segment, ~deletions, indexed[segment] & (n_smaller > 0), no_probe),
        ]
        row = self.row[self.entry]
        postings = [
            (row[idx[mask]], keys[mask], probes[idx[mask]])
            for idx, keys, mask, probes in posting_specs
        ]
        return Postings(*map(np.concatenate, zip(*postings)))

    def allowances(self, first_cost: np.ndarray, second_cost: np.ndarray) -> np.ndarray:
        """Greedily assign allowances so that each entry finds all matches up to its own size."""
        size = self.sizes[self.row]
        n_required = (
            self._rule.most_differences(size, np.minimum(size, self._band_top)) + 1
        )
        # A segment's second allowance never costs less than its first, so it is selected later.
        costs = np.column_stack(
            [first_cost, np.maximum(first_cost, second_cost)]
        ).ravel()
        cost_order = np.lexsort((costs, np.repeat(self.entry, 2)))
        selected = cost_order[
            concat_ranges(2 * lengths_to_offsets(self.n_segments)[:-1], n_required)
        ]
        return np.bincount(selected // 2, minlength=len(first_cost))

    def _elements(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the segment index and hash of every shingle in every entry."""
        size = self.sizes[self.row]
        shingles = self._shingles[concat_ranges(self._bounds[self.row], size)]
        segment = (shingles >> 32).view(np.int64)
        segment *= np.repeat(self.n_segments, size)
        segment >>= 32
        segment += np.repeat(lengths_to_offsets(self.n_segments)[:-1], size)
        return segment, shingles

    def _deletions(self) -> tuple[np.ndarray, np.ndarray]:
        segment, shingles = self._elements()
        return segment, mix64(self._sums[segment] - shingles)

    def _most_differences_upwards(self, size: np.ndarray) -> np.ndarray:
        return self._rule.most_differences(size, self._rule.largest_partner(size, size))


def _size_band_index(sizes: np.ndarray) -> np.ndarray:
    return np.searchsorted(_BAND_STARTS, sizes, side="right") - 1
