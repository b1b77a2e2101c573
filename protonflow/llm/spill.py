"""A task-local priority queue and append-only buffer that spill to disk above a memory budget."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyarrow.fs import FileSystem

_MAX_KEY = 2**63 - 1
# Rows read from each sorted run at a time: enough to vectorise, but cheap to re-sort after a push.
_ROWS_PER_RUN = 2**13


class ScratchDirectory:
    """A temporary directory under ``parent``, created lazily and deleted on exit.

    Each queue and buffer may hold ``memory`` bytes before spilling to it.
    """

    def __init__(self, parent: str, memory: int) -> None:
        self.memory, self.files_written = memory, 0
        self._location = f"{parent}/spill-{uuid.uuid4().hex}"

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *_: object) -> None:
        if self.files_written:
            self._files.delete_dir(self._folder)

    def store(self, values: np.ndarray) -> _SpilledArray:
        if not self.files_written:
            self._files, self._folder = FileSystem.from_uri(self._location)
            self._files.create_dir(self._folder)
        self.files_written += 1
        return _SpilledArray(
            self._files, f"{self._folder}/{self.files_written}", values
        )


class _SpilledArray:
    """A file-backed array."""

    def __init__(self, filesystem: FileSystem, path: str, values: np.ndarray) -> None:
        self._files = filesystem
        self._path = path
        self._length = len(values)
        self._row = np.dtype((values.dtype, values.shape[1:]))
        with filesystem.open_output_stream(path) as file:
            file.write(np.ascontiguousarray(values))

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, rows: slice) -> np.ndarray:
        start, end, _ = rows.indices(self._length)
        return self.read([start], end - start)

    def read(self, starts: Iterable[int], length: int) -> np.ndarray:
        row_bytes = self._row.itemsize
        with self._files.open_input_file(self._path) as file:
            chunks = [
                file.read_at(length * row_bytes, start * row_bytes) for start in starts
            ]
        return np.frombuffer(b"".join(chunks), self._row)


class SpillBuffer:
    """An append-only, spillable buffer of array chunks, read back in insertion order."""

    def __init__(self, scratch: ScratchDirectory) -> None:
        self._scratch = scratch
        self._room = scratch.memory
        self._pieces: list[np.ndarray | _SpilledArray] = []
        self._bounds = [0]

    def __len__(self) -> int:
        return self._bounds[-1]

    def __iter__(self) -> Iterator[tuple[int, np.ndarray]]:
        """Iterate over ``(start offset, chunk)`` pairs."""
        return ((start, chunk[:]) for start, chunk in zip(self._bounds, self._pieces))

    def append(self, chunk: np.ndarray) -> None:
        self._room -= chunk.nbytes
        self._pieces.append(chunk if self._room >= 0 else self._scratch.store(chunk))
        self._bounds.append(len(self) + len(chunk))

    def before(self, positions: np.ndarray, width: int) -> np.ndarray:
        """Return the ``width`` values before each position in its chunk, left-padded with zeros."""
        windows = np.zeros((len(positions), width), np.int64)
        chunk_ids = np.searchsorted(self._bounds, positions, side="right") - 1
        for chunk_id in np.unique(chunk_ids):
            chunk = self._pieces[chunk_id]
            ends = positions[chunk_ids == chunk_id] - self._bounds[chunk_id]
            length = min(width, len(chunk))
            starts = np.maximum(ends - width, 0)
            if isinstance(chunk, _SpilledArray):
                values = chunk.read(starts.tolist(), length).reshape(-1, length)
            else:
                values = sliding_window_view(chunk, length)[starts]
            indices = (ends - starts)[:, None] + np.arange(-width, 0)
            windows[chunk_ids == chunk_id] = np.take_along_axis(
                values, indices.clip(0), 1
            ) * (indices >= 0)
        return windows


class _SortedRun:
    """A sorted run of records, with buffered reads if it was spilled to disk."""

    def __init__(self, records: np.ndarray | _SpilledArray) -> None:
        self.on_disk = isinstance(records, _SpilledArray)
        self.buffer = records[:0] if self.on_disk else records
        self._records, self._read = records, len(self.buffer)

    def __len__(self) -> int:
        return len(self.buffer) + len(self._records) - self._read

    def front(self, n_rows: int) -> np.ndarray:
        if len(self.buffer) < min(n_rows, len(self)):
            chunk = self._records[self._read : self._read + n_rows]
            self.buffer, self._read = np.concatenate(
                [self.buffer, chunk]
            ), self._read + len(chunk)
        return self.buffer[:n_rows]


class PriorityQueue:
    """A spillable, batched min-priority queue of integer rows, keyed on the first column."""

    def __init__(self, scratch: ScratchDirectory, width: int) -> None:
        self._scratch = scratch
        self._capacity = max(scratch.memory // (8 * width), 1)
        # Invariant: the head is sorted, and its last key is <= every key outside the head.
        self._head = np.zeros((0, width), np.int64)
        self._unsorted: list[np.ndarray] = []
        self._runs: list[_SortedRun] = []
        self._held = 0

    def push(self, records: np.ndarray) -> None:
        if (
            len(self._head)
            and (belongs_in_head := records[:, 0] < self._head[-1, 0]).any()
        ):
            self._head = _merged(
                [self._head, records.compress(belongs_in_head, axis=0)]
            )
            records = records.compress(~belongs_in_head, axis=0)
        self._unsorted.append(records)
        self._held += len(records)
        if self._held > self._capacity:
            in_memory = [run.buffer for run in self._runs if not run.on_disk]
            self._runs = [run for run in self._runs if run.on_disk]
            self._runs.append(
                _SortedRun(
                    self._scratch.store(_sort_records(in_memory + self._unsorted))
                )
            )
            self._unsorted, self._held = [], 0

    def peek(self) -> np.ndarray:
        """Return a sorted batch of the smallest records, empty only if the queue is empty."""
        if not len(self._head):
            self._refill()
        return self._head

    def drop(self, count: int) -> None:
        """Remove the first ``count`` records returned by ``peek``."""
        self._head = self._head[count:]

    def pop(self, count: int = _MAX_KEY, below: int = _MAX_KEY) -> np.ndarray:
        """Remove and return up to ``count`` smallest records with keys less than ``below``."""
        chunks = [self._head[:0]]
        while n_rows := min(count, int(np.searchsorted(self.peek()[:, 0], below))):
            chunks.append(self._head[:n_rows])
            self.drop(n_rows)
            count -= n_rows
        return np.concatenate(chunks)

    def drain(self) -> Iterator[np.ndarray]:
        while len(records := self.peek()):
            self.drop(len(records))
            yield records

    def drain_groups(self) -> Iterator[np.ndarray]:
        """Like ``drain``, but keep records with the same key in the same batch."""
        while len(records := self.peek()):
            yield self.pop(below=int(records[-1, 0]) + 1)

    def _refill(self) -> None:
        if self._unsorted:
            self._runs.append(_SortedRun(_sort_records(self._unsorted)))
        self._runs, self._unsorted = [run for run in self._runs if len(run)], []
        n_rows = min(self._capacity // (4 * len(self._runs) + 1) + 1, _ROWS_PER_RUN)
        prefixes = [run.front(n_rows) for run in self._runs]
        boundary_keys = [
            prefix[-1, 0]
            for prefix, run in zip(prefixes, self._runs)
            if len(run) > n_rows
        ]
        cutoff_key = min(boundary_keys, default=_MAX_KEY)
        chunks = [self._head]
        for prefix, run in zip(prefixes, self._runs):
            if prefix[0, 0] <= cutoff_key:
                chunks.append(
                    prefix[: np.searchsorted(prefix[:, 0], cutoff_key, side="right")]
                )
                run.buffer = run.buffer[len(chunks[-1]) :]
        self._head = _merged(chunks)


def _sort_records(chunks: list[np.ndarray], kind: str | None = None) -> np.ndarray:
    records = np.concatenate(chunks)
    return records.take(np.argsort(records[:, 0], kind=kind), axis=0)


def _merged(runs: list[np.ndarray]) -> np.ndarray:
    """Merge sorted runs with NumPy's stable sort, which takes advantage of presorted input."""
    return _sort_records(runs, "stable")
