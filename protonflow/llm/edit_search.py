"""Approximate substring search for items in texts, within an edit distance threshold.

A ``cgk`` key collision aligns an item with a window of a text. A q-gram count filter (q = 4) prunes
nearly all spurious collisions, and the remaining candidates are verified by exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from protonflow.llm.arrays import (
    lengths_to_offsets,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    hash_spans,
)
from protonflow.llm.cgk import (
    BYTES_PER_KEY,
    HASH_MULTIPLIER,
    MAX_BATCH_WORK,
    KeyTable,
    Walk,
    to_byte_codes,
    lengths_to_scales,
)
from protonflow.llm.edit_distance import find_closest_passage
from protonflow.llm.texts import (
    CharacterTable,
    Texts,
    as_code_points,
    fold_character,
    slice_by_weight,
)

_QGRAM_SIZE = 4
_QGRAM_BITS_PER_CHARACTER = 32
# Diagonals are bucketed at this width, so nearby alignments share one slightly wider window.
_DIAGONAL_STEP = 8

# Maps each excerpt scale to the walks used to search for excerpts of that scale.
WalksByScale = Mapping[int, Sequence[Walk]]


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a text against an item.

    A text matches if it contains the item, or one of its excerpts, with at most ``edit_rate`` edits
    per character. The excerpt length is ``excerpt_share`` of the item length, clamped between
    ``min_chars`` and ``excerpt_chars``. Excerpts are spaced so that any passage covering
    ``quoted_share`` of the item, or 1.5 times ``excerpt_chars``, contains a complete excerpt.

    Phrases shorter than ``min_chars`` occur by chance, so an item that short matches only if it
    equals the entire text.
    """

    edit_rate: float = 0.1
    excerpt_share: float = 0.7
    quoted_share: float = 0.8
    min_chars: int = 32
    excerpt_chars: int = 256

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_rate < 0.5
            and 0 < self.excerpt_share <= self.quoted_share <= 1
        ):
            raise ValueError(
                "need 0 <= edit_rate < 0.5 and 0 < excerpt_share <= quoted_share <= 1"
            )
        if not 1 <= self.min_chars <= self.excerpt_chars:
            raise ValueError("need 1 <= min_chars <= excerpt_chars")

    def excerpt_sizes(self, lengths: np.ndarray) -> np.ndarray:
        """Return the excerpt length for each item length, or 0 if it is below ``min_chars``."""
        sizes = np.ceil(lengths * self.excerpt_share).clip(
            self.min_chars, self.excerpt_chars
        )
        return sizes.astype(np.int64) * (lengths >= self.min_chars)

    def excerpt_starts(self, length: int) -> np.ndarray:
        size = self.excerpt_sizes(np.array(length))
        stride = min(int(length * self.quoted_share) - size, self.excerpt_chars // 2)
        return np.append(np.arange(0, length - size, max(stride, 1)), length - size)

    def edits(self, lengths: np.ndarray | int) -> np.ndarray:
        return np.multiply(lengths, self.edit_rate).astype(np.int64)


class Match(NamedTuple):
    """An item's closest passage in a text, with code point offsets into the original text."""

    text: int
    item: int
    distance: int
    start: int
    end: int


class ItemIndex:
    """An LSH index of normalised, non-empty items. Search cost grows slowly with the item count."""

    def __init__(
        self, items: Sequence[str], rule: MatchRule, walks: WalksByScale
    ) -> None:
        encoded = as_code_points(items)
        self._items = items
        self._rule = rule
        self._bounds = encoded.bounds
        self._lengths = np.diff(encoded.bounds) - 1
        self._sizes = rule.excerpt_sizes(self._lengths)
        self._tables = [
            KeyTable(*args) for args in _walks_with_items(encoded, rule, walks)
        ]
        self._short: dict[str, list[int]] = {}
        for item_idx in np.flatnonzero(self._sizes == 0).tolist():
            self._short.setdefault(items[item_idx], []).append(item_idx)

        hash_bits = min(
            (_QGRAM_BITS_PER_CHARACTER * (len(encoded.symbols) + 1)).bit_length(), 32
        )
        self._gram_shift = 32 - hash_bits
        self._gram_filter = np.zeros(2**hash_bits // 8, np.uint8)
        byte_idx, bit_idx = self._gram_places(
            _extract_qgrams(to_byte_codes(encoded)),
            lengths_to_segment_ids(self._lengths + 1),
        )
        for bit in range(8):
            self._gram_filter[byte_idx[bit_idx == bit]] |= 1 << bit

    @staticmethod
    def bytes_per_character(n_walks: int) -> int:
        """Return an upper bound on the index bytes per item character for ``n_walks`` walks."""
        return n_walks * BYTES_PER_KEY + 2 * _QGRAM_BITS_PER_CHARACTER // 8 + 4

    def search(self, texts: Sequence[str]) -> list[Match]:
        """Return the best match for each (text, item) pair.

        Full-item matches take priority, then the lowest edit distance, then the earliest position.
        """
        encoded, source_offsets = _normalise(texts)
        codes = to_byte_codes(encoded)
        joined_text = _decode_texts(encoded)
        matches = []
        qgrams = _extract_qgrams(codes)

        def add_match(
            text_idx: int, item_idx: int, distance: int, start: int, end: int
        ) -> None:
            span = (
                source_offsets[[start, end]] - source_offsets[encoded.bounds[text_idx]]
            )
            matches.append(Match(text_idx, item_idx, distance, *span.tolist()))

        for text_idx, start, end in _find_short_texts(encoded, self._rule).T.tolist():
            for item_idx in self._short.get(joined_text[start:end], ()):
                add_match(text_idx, item_idx, 0, start, end)
        alignments = self._alignments(encoded, codes, qgrams)
        for run_start, run_end in pairwise(find_run_offsets(*alignments[:2]).tolist()):
            item_idx, text_idx = alignments[:2, run_start].tolist()
            text_bounds = encoded.bounds[text_idx], encoded.bounds[text_idx + 1] - 1
            for size, starts, diagonals in self._passages(
                item_idx, *alignments[2:, run_start:run_end]
            ):
                windows = self._windows(
                    item_idx, size, starts, diagonals, text_bounds, qgrams
                )
                if best := min(
                    self._verify(item_idx, size, windows, joined_text), default=None
                ):
                    add_match(text_idx, item_idx, *best)
                    break
        return matches

    def _alignments(
        self, encoded: Texts, codes: np.ndarray, qgrams: np.ndarray
    ) -> np.ndarray:
        """Return (item, text, diagonal, block) columns for collisions that pass the q-gram filter.

        The diagonal is the item's implied start offset in the concatenated texts. The block is the
        index of the ``excerpt_chars``-long segment of the item that contains the collision.
        """
        block_size = self._rule.excerpt_chars
        candidates = np.zeros((4, 0), np.int64)
        for table in self._tables:
            for text_offsets, item_offsets in table.collisions(codes):
                item_idx = np.searchsorted(self._bounds, item_offsets, side="right") - 1
                offset = item_offsets - self._bounds[item_idx]
                diagonal = (text_offsets - offset) // _DIAGONAL_STEP * _DIAGONAL_STEP
                alignments = np.stack(
                    [
                        item_idx,
                        encoded.text_at(text_offsets),
                        diagonal,
                        offset // block_size,
                    ]
                )
                item_idx, text_idx, diagonal, block = alignments = _deduplicate_columns(
                    alignments
                )
                start = np.maximum(block - 2, 0) * block_size
                size = (
                    np.minimum((block + 3) * block_size, self._lengths[item_idx])
                    - start
                )
                text_bounds = encoded.bounds[text_idx], encoded.bounds[text_idx + 1] - 1
                window = self._around(diagonal + start, size, text_bounds)
                passes_filter = self._has_enough_grams(
                    item_idx, self._sizes[item_idx], *window, qgrams
                )
                candidates = _deduplicate_columns(
                    np.hstack([candidates, alignments[:, passes_filter]])
                )
        return candidates

    def _passages(
        self, item_idx: int, diagonals: np.ndarray, blocks: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (size, starts, diagonals) for the full item, then for the excerpts in ``blocks``."""
        length = self._lengths[item_idx]
        size = self._sizes[item_idx]
        block_size = self._rule.excerpt_chars
        yield length, np.zeros_like(diagonals), diagonals
        starts = self._rule.excerpt_starts(length)
        first_excerpts = np.searchsorted(
            starts + size, blocks * block_size, side="right"
        )
        counts = np.searchsorted(starts, (blocks + 1) * block_size) - first_excerpts
        yield size, starts[concat_ranges(first_excerpts, counts)], np.repeat(
            diagonals, counts
        )

    def _windows(
        self,
        item_idx: int,
        size: int,
        starts: np.ndarray,
        diagonals: np.ndarray,
        text_bounds: tuple[int, int],
        qgrams: np.ndarray,
    ) -> np.ndarray:
        """Return candidate (passage start, window start, window end) columns, merging overlaps."""
        starts, diagonals = _deduplicate_columns(np.stack([starts, diagonals]))
        window_starts, window_ends = self._around(diagonals + starts, size, text_bounds)
        runs = find_run_offsets(
            starts, np.cumsum(window_starts > np.roll(window_ends, 1))
        )
        windows = np.stack(
            [starts[runs[:-1]], window_starts[runs[:-1]], window_ends[runs[1:] - 1]]
        )
        item_indices = np.full(windows.shape[1], item_idx)
        return windows[
            :, self._has_enough_grams(item_indices, size, *windows[1:], qgrams)
        ]

    def _verify(
        self, item_idx: int, size: int, windows: np.ndarray, texts: str
    ) -> Iterator[tuple[int, int, int]]:
        for start, window_start, window_end in windows.T.tolist():
            passage = self._items[item_idx][start : start + size]
            distance, match_start, match_end = find_closest_passage(
                passage, texts[window_start:window_end]
            )
            if distance <= self._rule.edits(size):
                yield distance, window_start + match_start, window_start + match_end

    def _around(
        self, start: np.ndarray, size: np.ndarray | int, text_bounds: tuple
    ) -> np.ndarray:
        max_edits = self._rule.edits(size)
        return np.stack(
            [start - max_edits, start + _DIAGONAL_STEP + size + max_edits]
        ).clip(*text_bounds)

    def _has_enough_grams(
        self,
        item_indices: np.ndarray,
        size: np.ndarray | int,
        start: np.ndarray,
        end: np.ndarray,
        qgrams: np.ndarray,
    ) -> np.ndarray:
        """Return whether each window shares enough q-grams with its item to contain a match.

        An edit changes at most ``_QGRAM_SIZE`` q-grams of a passage, so a match contains the rest.
        """
        widths = end - start
        shared_counts = np.zeros(len(item_indices), np.int64)
        for batch in slice_by_weight(widths, MAX_BATCH_WORK // 16):
            window_qgrams = qgrams.take(concat_ranges(start[batch], widths[batch]))
            byte_idx, bit_idx = self._gram_places(
                window_qgrams, np.repeat(item_indices[batch], widths[batch])
            )
            hits = self._gram_filter.take(byte_idx) >> bit_idx & 1
            shared_counts[batch] = np.diff(
                lengths_to_offsets(hits)[lengths_to_offsets(widths[batch])]
            )
        return shared_counts > size - _QGRAM_SIZE * (self._rule.edits(size) + 1)

    def _gram_places(
        self, qgrams: np.ndarray, item_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte and bit index in the filter for each (q-gram, item) pair."""
        hashes = (
            qgrams * HASH_MULTIPLIER + item_indices.astype(np.uint32)
        ) * HASH_MULTIPLIER >> self._gram_shift
        return hashes >> 3, (hashes & 7).astype(np.uint8)


def item_keys(
    items: Sequence[str], rule: MatchRule, walks: WalksByScale
) -> tuple[np.ndarray, np.ndarray]:
    """Return all keys of the normalised items, and the item index of each key.

    An item shorter than ``min_chars`` is keyed by a hash of its full text.
    """
    encoded = as_code_points(items)
    walk_keys = [
        walk.item_keys(*args) for walk, *args in _walks_with_items(encoded, rule, walks)
    ]
    return _with_short_texts(walk_keys, encoded, rule)


def text_keys(
    texts: Sequence[str], rule: MatchRule, walks: WalksByScale
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probe keys to join against ``item_keys``, and the text index of each key."""
    encoded, _ = _normalise(texts)
    codes = to_byte_codes(encoded)
    walk_keys = [
        walk.text_keys(codes) for scale_walks in walks.values() for walk in scale_walks
    ]
    return _with_short_texts(walk_keys, encoded, rule)


def normalise_texts(texts: Sequence[str]) -> list[str]:
    """Lowercase and trim the texts, collapsing each run of whitespace to a single space."""
    encoded, _ = _normalise(texts)
    joined_text = _decode_texts(encoded)
    return [
        joined_text[start:end].strip(" ")
        for start, end in pairwise(encoded.bounds.tolist())
    ]


def _walks_with_items(
    items: Texts, rule: MatchRule, walks: WalksByScale
) -> Iterator[tuple[Walk, Texts, np.ndarray]]:
    scales = lengths_to_scales(rule.excerpt_sizes(np.diff(items.bounds) - 1))
    for scale in sorted(set(scales.tolist()) - {0}):
        yield from (
            (walk, items, np.flatnonzero(scales == scale)) for walk in walks[scale]
        )


def _find_short_texts(encoded: Texts, rule: MatchRule) -> np.ndarray:
    """Return (text, start, end) columns for trimmed, non-empty texts shorter than ``min_chars``."""
    start = encoded.bounds[:-1]
    end = encoded.bounds[1:] - 1
    start = start + (encoded.symbols[start] == 32)
    end = end - (encoded.symbols[end - 1] == 32)
    short_indices = np.flatnonzero((start < end) & (end - start < rule.min_chars))
    return np.stack([short_indices, start[short_indices], end[short_indices]])


def _with_short_texts(
    walk_keys: list[tuple[np.ndarray, np.ndarray]], encoded: Texts, rule: MatchRule
) -> tuple[np.ndarray, np.ndarray]:
    _, start, end = _find_short_texts(encoded, rule)
    short_text_keys = mix64(hash_spans(encoded.symbols, start, end)), start
    keys, starts = map(np.concatenate, zip(*walk_keys, short_text_keys))
    return keys, encoded.text_at(starts)


def _normalise(texts: Sequence[str]) -> tuple[Texts, np.ndarray]:
    """Fold case and collapse whitespace. Also return each remaining symbol's original offset."""
    code_points, bounds = as_code_points(texts)
    code_points = CharacterTable(fold_character)(code_points)
    keep_mask = code_points != ord(" ")
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[bounds[:-1]] = keep_mask[bounds[1:] - 1] = True
    source_offsets = np.flatnonzero(keep_mask)
    return (
        Texts(code_points[source_offsets], np.searchsorted(source_offsets, bounds)),
        source_offsets,
    )


def _decode_texts(texts: Texts) -> str:
    return texts.symbols.tobytes().decode("utf-32-le")


def _extract_qgrams(codes: np.ndarray) -> np.ndarray:
    padded = np.append(codes, np.zeros(_QGRAM_SIZE, np.uint8))
    return np.ndarray(len(codes), "<u4", padded, strides=(1,)).copy()


def _deduplicate_columns(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix[:, np.lexsort(matrix[::-1])]
    return matrix[:, find_run_offsets(*matrix)[:-1]]
