"""NumPy utilities for hashing and for ragged arrays stored as flat values plus offsets."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_combine(first: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    """Combine integer arrays element-wise into order-sensitive hashes."""
    hashes = first.astype(np.uint64, copy=False)
    for other in others:
        hashes = mix64(
            hashes * GOLDEN_RATIO_64 + np.asarray(other).astype(np.uint64, copy=False)
        )
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always true."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of equal rows."""
    return np.append(np.flatnonzero(changes(*columns)), len(columns[0]))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, with their counts."""
    values = np.sort(values)
    offsets = find_run_offsets(values)
    return values[offsets[:-1]], np.diff(offsets)


class RowGroups(NamedTuple):
    """Group id per row (in order of first appearance) and a representative row index per group."""

    number: np.ndarray
    example: np.ndarray


def group_equal_rows(*columns: np.ndarray) -> RowGroups:
    """Group equal rows without sorting. Columns must hold non-negative integers below 2**31."""

    def factorize(keys: np.ndarray) -> tuple[np.ndarray, int]:
        encoded = pa.array(keys).dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary)

    keys, n_keys = np.zeros(len(columns[0]), np.int64), 1
    for column in columns:
        n_values = int(column.max(initial=0)) + 1
        if n_keys * n_values > 2**63:
            keys, n_keys = factorize(keys)
        keys, n_keys = keys * n_values + column, n_keys * n_values
    group_ids, n_groups = factorize(keys)
    representatives = np.empty(n_groups, np.int64)
    representatives[group_ids] = np.arange(len(group_ids))
    return RowGroups(group_ids, representatives)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded 8-byte window at each byte offset as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of the symbols in each span."""
    words = sliding_uint64(symbols.view(np.uint8))
    starts, lengths = starts * symbols.itemsize, (ends - starts) * symbols.itemsize

    def hash_words(pos: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (words[pos] & _LOW_BYTE_MASKS.take(remaining, mode="clip"))
            + remaining.view(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_words(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_words = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_extra_words)
    offsets = 8 * concat_ranges(np.ones_like(n_extra_words), n_extra_words)
    np.add.at(
        hashes,
        span_idx,
        hash_words(starts[span_idx] + offsets, lengths[span_idx] - offsets),
    )
    return hashes


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the segments in an Arrow binary array without copying their bytes."""
    values = np.ascontiguousarray(values)
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_binary_buffers(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and offsets of a string or binary column, which must have no nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
