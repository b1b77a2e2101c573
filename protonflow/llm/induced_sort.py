"""External-memory suffix array and LCP construction (based on Bingmann, Fischer and Osipov).

A suffix is *S-type* if it sorts before the next suffix in the text, and *L-type* otherwise. An
S-type suffix that follows an L-type suffix is an *LMS* (leftmost S-type) suffix, or seed. Once the
LMS suffixes are sorted, an ascending pass induces the order of the L-type suffixes and a descending
pass induces the S-type suffixes: each suffix popped from a priority queue pushes its predecessor,
keyed by its first symbol and the current rank. The LMS suffixes are sorted by assigning
lexicographic names to short substrings and recursively sorting the reduced text of names.

Each tuple caches the symbols preceding its suffix and its longest common prefix (LCP) length with
its neighbour, so the text is read sequentially and needs random access only when a tuple's cache
is exhausted. The text is a concatenation of strings, each terminated by a zero sentinel that never
matches any symbol. Strings never span chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from protonflow.llm.arrays import changes, concat_ranges
from protonflow.llm.spill import PriorityQueue, ScratchDirectory, SpillBuffer

MAX_SYMBOLS = 2**31 - 1

# Tuple field indices. _COMMON is the LCP length; _RUN is the run length of the first symbol.
_KEY, _POSITION, _BEFORE, _COMMON, _RUN = range(5)
# Key layout, from high to low bits: bucket, flag for initial (non-induced) tuples, rank.
_GIVEN, _BUCKET_SHIFT = 2**31, 32
_BYTES_PER_SYMBOL_IN_MEMORY = 48


class _TextChunk(NamedTuple):
    """A text chunk and its sampled suffixes: LMS positions plus extra samples in long gaps."""

    start: int
    symbols: np.ndarray
    is_small: np.ndarray
    run_ends: np.ndarray
    samples: np.ndarray
    is_seed: np.ndarray


def sort_suffixes(
    text: SpillBuffer, scratch: ScratchDirectory, depth: int = 0, bits: int = 8
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of suffix positions and LCP lengths in descending lexicographic order.

    Suffixes starting with a sentinel are skipped. Each LCP is relative to the previous suffix in
    the output and capped at ``depth``. Symbols are ``bits`` bits wide and must be bytes if
    ``depth`` is nonzero.
    """
    if len(text) > MAX_SYMBOLS:
        raise ValueError(
            f"one text may have at most {MAX_SYMBOLS} symbols; use more shards"
        )
    level = _RecursionLevel(text, scratch, depth, bits)
    ascending_queue = level.seeds()
    descending_queue = PriorityQueue(scratch, 5)
    pending = np.zeros((0, 5), np.int64)
    for rank, tuples in level.induce(ascending_queue, flip=0):
        l_type_idx = np.flatnonzero(tuples[:, _KEY] & _GIVEN == 0)
        tuples = tuples.take(l_type_idx, axis=0)
        bucket = (tuples[:, _KEY] >> _BUCKET_SHIFT) ^ level.mask
        tuples[:, _KEY] = (
            bucket << _BUCKET_SHIFT | _GIVEN | (MAX_SYMBOLS - rank - l_type_idx)
        )
        # The descending pass reverses the order, so each L-type suffix takes its successor's LCP.
        tuples = np.concatenate([pending, tuples])
        tuples[:-1, _COMMON] = tuples[1:, _COMMON]
        descending_queue.push(tuples[:-1])
        pending = tuples[-1:]
    descending_queue.push(pending)
    for _, tuples in level.induce(descending_queue, flip=level.mask):
        yield tuples[:, _POSITION], tuples[:, _COMMON]


class _RecursionLevel:
    """One recursion level of the induced sort."""

    def __init__(
        self, text: SpillBuffer, scratch: ScratchDirectory, depth: int, bits: int
    ) -> None:
        self.mask = 2**bits - 1
        self._text = text
        self._scratch = scratch
        self._depth = depth
        self._bits = bits
        self._name_symbols = 63 // (bits + 1)
        self._carried_symbols = 62 // bits

    def seeds(self) -> PriorityQueue:
        """Build a queue of LMS suffix tuples, keyed by suffix order."""
        sample_ranks = self._sample_ranks()
        n_words = self._depth // 8 + 1
        prefix_queue = PriorityQueue(self._scratch, 5 + n_words)
        for chunk in self._pieces():
            pos = chunk.samples[chunk.is_seed]
            ranks = _take_sample_values(chunk, sample_ranks)[chunk.is_seed]
            tuples = np.zeros((len(pos), 5 + n_words), np.int64)
            tuples[:, _KEY] = (
                chunk.symbols[pos].astype(np.int64) << _BUCKET_SHIFT | _GIVEN | ranks
            )
            tuples[:, _POSITION] = chunk.start + pos
            padded = np.pad(chunk.symbols, (self._carried_symbols, self._depth))
            tuples[:, _BEFORE] = self._carry(
                sliding_window_view(padded, self._carried_symbols)[pos]
            )
            if self._depth:
                tuples[:, _RUN] = np.minimum(chunk.run_ends[pos] - pos + 1, self._depth)
                prefixes = sliding_window_view(padded, self._depth)[
                    pos + self._carried_symbols
                ]
                tuples[:, 5:].view(np.uint8)[:, : self._depth] = prefixes
            prefix_queue.push(tuples)

        lms_queue = PriorityQueue(self._scratch, 5)
        last_prefix = np.zeros((1, 8 * n_words), np.uint8)
        for tuples in prefix_queue.drain():
            prefixes = np.concatenate([last_prefix, tuples[:, 5:].view(np.uint8)])
            tuples = tuples[:, :5].copy()
            last_prefix = prefixes[-1:]
            tuples[:, _COMMON] = (
                (prefixes[1:] != prefixes[:-1]) | (prefixes[1:] == 0)
            ).argmax(1)
            lms_queue.push(tuples)
        return lms_queue

    def induce(
        self, queue: PriorityQueue, flip: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Drain the queue in order, inducing predecessors and yielding ``(start_rank, batch)``.

        The bucket id is the symbol XOR ``flip``. Each batch contains the tuples that can be popped
        before any tuple they induce.
        """
        rank = 0
        lookahead = 1024
        lcp_inducer = _LcpInducer(self._depth)
        while len(tuples := queue.peek()[:lookahead]):
            keys = tuples[:, _KEY].copy()
            prev_symbols = tuples[:, _BEFORE] & self.mask
            max_induced_keys = (prev_symbols ^ flip) << _BUCKET_SHIFT | (_GIVEN - 1)
            can_induce = (prev_symbols != 0) & (max_induced_keys >= keys)
            key_limits = np.minimum.accumulate(
                np.where(can_induce, max_induced_keys, keys[-1])
            )
            batch_size = np.count_nonzero(keys <= key_limits)
            queue.drop(batch_size)

            tuples = tuples[:batch_size]
            source_idx = np.flatnonzero(can_induce[:batch_size])
            bucket = prev_symbols[source_idx] ^ flip
            induced = tuples.take(source_idx, axis=0)
            if self._depth:
                induced[:, _COMMON] = lcp_inducer.advance(tuples, source_idx, bucket)
                run_lengths = induced[:, _RUN] * (
                    bucket == keys[source_idx] >> _BUCKET_SHIFT
                )
                induced[:, _RUN] = np.minimum(run_lengths + 1, self._depth)
            induced[:, _KEY] = bucket << _BUCKET_SHIFT | (rank + source_idx)
            induced[:, _POSITION] -= 1
            induced[:, _BEFORE] >>= self._bits
            if len(exhausted := np.flatnonzero(induced[:, _BEFORE] == 1)):
                refill = self._text.before(
                    induced[exhausted, _POSITION], self._carried_symbols
                )
                induced[exhausted, _BEFORE] = self._carry(refill)
            queue.push(induced)
            yield rank, tuples
            rank = rank + batch_size
            lookahead = 4 * batch_size + 1024

    def _sample_ranks(self) -> PriorityQueue:
        """Return the ranks of all non-sentinel samples, in text order."""
        substrings = PriorityQueue(self._scratch, 2)
        n_samples = 0
        for chunk in self._pieces():
            pos = chunk.samples[chunk.symbols[chunk.samples] != 0]
            typed_symbols = np.pad(
                chunk.symbols.astype(np.int64) << 1 | chunk.is_small, (0, 63)
            )
            substring = np.zeros(len(pos), np.int64)
            for offset in range(self._name_symbols):
                substring = substring << (self._bits + 1) | typed_symbols[pos + offset]
            substrings.push(np.column_stack([substring, chunk.start + pos]))
            n_samples += len(pos)

        names = PriorityQueue(self._scratch, 2)
        n_names = 0
        last_substring = -1
        for substring, pos in (records.T for records in substrings.drain()):
            name = n_names + np.cumsum(np.diff(substring, prepend=last_substring) != 0)
            names.push(np.column_stack([pos, name]))
            n_names = int(name[-1])
            last_substring = substring[-1]
        if n_names == n_samples:
            return names

        reduced_text = SpillBuffer(self._scratch)
        ranks = PriorityQueue(self._scratch, 2)
        for chunk in self._pieces():
            reduced_text.append(_take_sample_values(chunk, names).astype(np.int32))
        if len(reduced_text) * _BYTES_PER_SYMBOL_IN_MEMORY <= self._scratch.memory:
            ranks.push(
                _rank_in_memory(np.concatenate([chunk for _, chunk in reduced_text]))
            )
            return ranks
        for positions, _ in sort_suffixes(
            reduced_text, self._scratch, bits=n_names.bit_length()
        ):
            ranks.push(
                np.column_stack([positions, n_samples - np.arange(len(positions))])
            )
            n_samples -= len(positions)
        return ranks

    def _pieces(self) -> Iterator[_TextChunk]:
        for start, symbols in self._text:
            next_symbols = np.roll(symbols, -1)
            is_sentinel = symbols == 0
            ends = np.flatnonzero((symbols != next_symbols) | is_sentinel)
            run_ends = np.repeat(ends, np.diff(ends, prepend=-1))
            is_s_type = ((symbols < next_symbols) | is_sentinel)[run_ends]
            lms_positions = np.flatnonzero(
                is_sentinel | (is_s_type & ~np.roll(is_s_type, 1))
            )
            counts = -(
                -np.diff(lms_positions, append=len(symbols)) // self._name_symbols
            )
            steps = concat_ranges(np.zeros_like(counts), counts)
            samples = np.repeat(lms_positions, counts) + steps * self._name_symbols
            yield _TextChunk(start, symbols, is_s_type, run_ends, samples, steps == 0)

    def _carry(self, prev_symbols: np.ndarray) -> np.ndarray:
        """Bit-pack each row of symbols, last symbol lowest, with a leading 1 bit as end marker."""
        packed = np.ones(len(prev_symbols), np.int64)
        for symbols in prev_symbols.T:
            packed = packed << self._bits | symbols
        return packed


class _LcpInducer:
    """Computes LCP lengths during induced sorting (Fischer, 2011).

    The LCP of two adjacent suffixes in a bucket is one, for the bucket's symbol, plus the minimum
    LCP over the range of tuples popped between the two that induced them.
    """

    def __init__(self, depth: int) -> None:
        self._depth = depth
        self._last_class = -2
        self._last_run = 0
        self._least_since_induced = np.full(256, -1, np.int16)

    def advance(
        self, tuples: np.ndarray, source_idx: np.ndarray, bucket: np.ndarray
    ) -> np.ndarray:
        """Finalise a batch's LCP lengths in place and return the LCPs of the tuples it induces."""
        self._close_seams(tuples)
        lcps = np.append(tuples[:, _COMMON], self._depth).astype(np.int16)
        order = np.argsort(bucket.astype(np.uint8), kind="stable")
        bucket = bucket[order]
        next_idx = source_idx[order] + 1
        starts = np.flatnonzero(changes(bucket))
        range_min = np.empty(len(order), np.int16)
        range_min[1:] = np.minimum.reduceat(lcps, next_idx)[:-1]
        forward_min = np.minimum.accumulate(lcps)
        reverse_min = np.minimum.accumulate(lcps[::-1])
        bucket_min = self._least_since_induced
        range_min[starts] = np.minimum(
            bucket_min[bucket[starts]], forward_min[next_idx[starts] - 1]
        )
        np.minimum(bucket_min, forward_min[-1], out=bucket_min)
        bucket_min[bucket[starts - 1]] = reverse_min[::-1][next_idx[starts - 1]]
        induced_lcps = np.empty_like(range_min)
        induced_lcps[order] = np.minimum(range_min + 1, self._depth)
        return induced_lcps

    def _close_seams(self, tuples: np.ndarray) -> None:
        """Set the LCP at each bucket's induced/initial boundary, where only leading runs match."""
        classes = tuples[:, _KEY] >> (_BUCKET_SHIFT - 1)
        deltas = classes - np.append(self._last_class, classes[:-1])
        boundaries = np.flatnonzero(deltas * (classes & 1))
        if len(boundaries):
            prev_run = np.where(
                boundaries > 0, tuples[boundaries - 1, _RUN], self._last_run
            )
            lcps = np.minimum(tuples[boundaries, _RUN], prev_run)
            tuples[boundaries, _COMMON] = lcps * (deltas[boundaries] == 1)
        self._last_class, self._last_run = classes[-1], tuples[-1, _RUN]


def _take_sample_values(
    piece: _TextChunk, values_by_position: PriorityQueue
) -> np.ndarray:
    """Pop the lexicographic name or rank of each sample in a chunk. Sentinels get zero."""
    has_value = piece.symbols[piece.samples] != 0
    values = np.zeros(len(has_value), np.int64)
    values[has_value] = values_by_position.pop(np.count_nonzero(has_value))[:, 1]
    return values


def _rank_in_memory(symbols: np.ndarray) -> np.ndarray:
    """Return each suffix's position and rank using prefix doubling (the recursion's base case)."""
    max_length = np.diff(np.flatnonzero(symbols == 0), prepend=-1).max()
    ranks, prefix_length = symbols.astype(np.int64), 1
    while prefix_length < max_length:
        bits, keys = int(ranks.max()).bit_length(), ranks
        for i in range(1, 63 // bits):
            keys = keys << bits | np.roll(ranks, -i * prefix_length)
        order = np.argsort(keys)
        ranks[order] = np.cumsum(changes(keys[order]))
        prefix_length *= 63 // bits
    return np.column_stack([np.flatnonzero(symbols), ranks[symbols != 0]])
