"""Edit-tolerant locality-sensitive hashing (LSH) using CGK embedding and bit sampling.

At each step, a CGK random walk (Chakraborty, Goldenberg and Koucky, 2016) emits the current
character and advances by a random bit that is fixed per step and character. Two walks misaligned by
an edit tend to resynchronise, so a small edit distance maps to a small Hamming distance, and
sampled positions of the embedding form an LSH key.

Distortion is quadratic in the number of edits, so a single walk over a long window preserves almost
no positions. An item-sized window is therefore embedded in segments, restarting the walk for each.
Items are indexed at every offset and texts are probed at a stride; one key collision aligns them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from protonflow.llm.arrays import mix64, concat_ranges
from protonflow.llm.key_filter import BITS_PER_KEY, KeyFilter
from protonflow.llm.texts import Texts, as_code_points, slice_by_weight

# All passages of at least this many characters share the same walks.
MAX_SCALE = 128
# More walks would cost more than the exact search.
MAX_WALKS = 12
RECALL_TRIALS = 1000
BYTES_PER_KEY = 8 + BITS_PER_KEY // 8
MAX_BATCH_WORK = 2**20
# Knuth's multiplier for hashing 32-bit integers.
HASH_MULTIPLIER = np.uint32(2654435761)

_WALK_BATCH_SIZE = 2**15


class Walk:
    """A CGK embedding with bit sampling, for passages of at least ``scale`` characters."""

    def __init__(self, scale: int, seed: int) -> None:
        rng = np.random.default_rng([scale, seed])
        # The walk plus one stride fits within the passage, so an exact copy is never missed.
        self.steps = max(min(3 * scale // 4, 12 + 12 * (scale // 32).bit_length()), 1)
        self.stride = min(max(scale // 4, 1), 8)
        self._coins = rng.integers(256, size=(self.steps, 2), dtype=np.uint8)
        spans = np.array_split(np.arange(self.steps), min(self.steps, 16))
        self._sampled = [rng.choice(span) for span in spans]
        self._salt = rng.integers(2**32)

    def embed(
        self, codes: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the embeddings (one column per start offset) and each walk's end offset."""
        embeddings = np.empty((self.steps, len(starts)), np.uint8)
        positions = starts.copy()
        for step, (factor, offset) in enumerate(self._coins):
            codes.take(positions, out=embeddings[step], mode="clip")
            positions += (embeddings[step] * (factor | 1) + offset) >> 7
        return embeddings, positions

    def text_keys(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe keys for the texts, one per stride, and their start offsets."""
        starts = np.arange(0, len(codes), self.stride)
        return self._keys(codes, starts)[0], starts

    def item_keys(
        self, items: Texts, item_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys and start offsets of all walks that stay within a selected item."""
        lengths = np.diff(items.bounds)[item_indices] - 1
        starts = concat_ranges(items.bounds[item_indices], lengths)
        keys, ends = self._keys(to_byte_codes(items), starts)
        in_bounds = ends < np.repeat(items.bounds[item_indices + 1], lengths)
        return keys[in_bounds], starts[in_bounds]

    def _keys(
        self, codes: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = np.empty(len(starts), np.uint64)
        ends = np.empty_like(starts)
        for batch_start in range(0, len(starts), _WALK_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WALK_BATCH_SIZE)
            embeddings, ends[batch] = self.embed(codes, starts[batch])
            hash_halves = np.full((2, embeddings.shape[1]), self._salt, np.uint32)
            for i, step in enumerate(self._sampled):
                hash_halves[i % 2] += embeddings[step]
                hash_halves[i % 2] *= HASH_MULTIPLIER
            keys[batch] = mix64(hash_halves[0].astype(np.uint64) << 32 | hash_halves[1])
        return keys, ends


class ExhaustiveWalk(Walk):
    """A walk that starts at every offset and always advances. Slower, but has full recall.

    By the pigeonhole principle, k edits leave at least one of a passage's k + 1 segments intact.
    """

    def __init__(self, scale: int, edit_rate: float) -> None:
        self.steps = min(max(int(scale / (scale * edit_rate + 1)), 1), 16)
        self.stride = 1
        self._sampled = range(self.steps)
        self._salt = scale

    def embed(
        self, codes: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            codes.take(np.arange(self.steps)[:, None] + starts, mode="clip"),
            starts + self.steps,
        )


class KeyTable:
    """A sorted index of one walk's item keys, with each start offset packed into the low bits."""

    def __init__(self, walk: Walk, items: Texts, item_indices: np.ndarray) -> None:
        keys, starts = walk.item_keys(items, item_indices)
        self._walk = walk
        self._filter = KeyFilter.of(keys)
        self._start_bits = np.uint64(2 ** len(items.symbols).bit_length() - 1)
        self._entries = np.sort(keys & ~self._start_bits | starts.view(np.uint64))

    def collisions(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of text offsets and item offsets whose keys collide."""
        keys, starts = self._walk.text_keys(codes)
        probes = np.flatnonzero(self._filter.may_hold(keys))
        first_hits = np.searchsorted(self._entries, keys[probes] & ~self._start_bits)
        hit_counts = (
            np.searchsorted(self._entries, keys[probes] | self._start_bits, "right")
            - first_hits
        )
        for batch in slice_by_weight(hit_counts, MAX_BATCH_WORK):
            item_offsets = (
                self._entries[concat_ranges(first_hits[batch], hit_counts[batch])]
                & self._start_bits
            )
            yield np.repeat(
                starts[probes[batch]], hit_counts[batch]
            ), item_offsets.view(np.int64)


def select_walks_for_recall(
    passages: Sequence[str], edit_rate: float, recall: float
) -> list[Walk]:
    """Select enough walks to reach the target ``recall`` for passages of one scale.

    Recall is estimated on copies with the maximum allowed edits at random positions; it is higher
    with fewer edits. Falls back to exact search if ``recall`` is 1 or is not reached within
    ``MAX_WALKS`` walks.
    """
    rng = np.random.default_rng(0)
    scale = int(lengths_to_scales(min(map(len, passages))))
    samples = [passages[i] for i in rng.integers(len(passages), size=RECALL_TRIALS)]
    originals = as_code_points(samples)
    copies = as_code_points(
        [_apply_random_edits(passage, edit_rate, rng) for passage in samples]
    )
    matched, walks = np.zeros(len(samples), bool), []
    while recall < 1 and len(walks) < MAX_WALKS:
        walks.append(Walk(scale, len(walks)))
        table = KeyTable(walks[-1], originals, np.flatnonzero(~matched))
        for copy_offsets, original_offsets in table.collisions(to_byte_codes(copies)):
            copy_indices = copies.text_at(copy_offsets)
            matched[
                copy_indices[copy_indices == originals.text_at(original_offsets)]
            ] = True
        if matched.mean() >= recall:
            return walks
    return [ExhaustiveWalk(scale, edit_rate)]


def lengths_to_scales(lengths: np.ndarray | int) -> np.ndarray:
    """Round each length down to a power of two, capped at ``MAX_SCALE``; 0 stays 0."""
    return np.minimum(2 ** np.frexp(lengths)[1].astype(np.int64) // 2, MAX_SCALE)


def to_byte_codes(texts: Texts) -> np.ndarray:
    """Hash each character to one byte. Collisions affect walks and filters, not verification."""
    return (texts.symbols ^ (texts.symbols >> 8)).astype(np.uint8)


def _apply_random_edits(
    passage: str, edit_rate: float, rng: np.random.Generator
) -> str:
    characters = list(passage)
    positions = rng.choice(len(passage), int(len(passage) * edit_rate), replace=False)
    source_positions, edit_types = (
        rng.integers(bound, size=len(positions)) for bound in (len(passage), 3)
    )
    for pos, source_pos, edit_type in zip(positions, source_positions, edit_types):
        characters[pos] = ("", passage[source_pos], passage[source_pos] + passage[pos])[
            edit_type
        ]
    return "".join(characters)
