"""Exact substring deduplication across documents, using one suffix array per shard.

Identical windows must reach the same shard, wherever they occur. Each window is therefore
partitioned by its *anchor* (minimizer), the minimum hash over its substrings of about half its
length. Consecutive windows with the same anchor are shuffled together as a *segment*. Hashes are
used only for routing; duplicates are confirmed by comparing bytes.

1. Each block of documents looks up which of its anchors occur in multiple documents. Only those
   segments can contain duplicates, so only they are shuffled. To avoid shard skew, the windows of
   a hot anchor are partitioned individually by their own hash.
2. Identical segments are deduplicated before and after the shuffle, keeping those of the earliest
   document.
3. Segments that still share an anchor across documents are suffix-sorted by external induced
   sorting. Adjacent suffixes that start with the same window form a group, and only the group's
   earliest document keeps that window.
4. The spans to remove are shuffled back to their source blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from protonflow.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    lengths_to_offsets,
    changes,
    hash_combine,
    distinct,
    to_list_array,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    hash_spans,
    sliding_uint64,
)
from protonflow.llm.blocks import (
    BLOCK_BYTES,
    DocumentBlocks,
    KeyCounts,
    KeySpace,
    read_counts,
)
from protonflow.llm.induced_sort import sort_suffixes
from protonflow.llm.parcels import (
    MESSAGE_SCHEMA,
    MESSAGE_DDL,
    ShuffleRouter,
    decode_messages,
)
from protonflow.llm.spill import PriorityQueue, ScratchDirectory, SpillBuffer
from protonflow.llm.texts import as_bytes, iter_chunks, slice_by_weight
from protonflow.workspace import get_shared_folder

_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept binary"
_MAX_WINDOWS_PER_SEGMENT = 30
_SEGMENT_BATCH_SIZE = 2**16
_PIECE_BYTES = 2**17
# Column indices of a segment record: header fields, then the payload. _START is block-relative.
_ANCHOR, _DOC_ID, _BLOCK, _START, _LENGTH, _BYTES = range(6)


class _Segments(NamedTuple):
    """The segments of a block, sorted by anchor and then by position."""

    anchor: np.ndarray
    row: np.ndarray
    start: np.ndarray
    length: np.ndarray


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = BLOCK_BYTES // 4,
    queue_bytes: int = 2**26,
    spill_folder: str | None = None,
) -> DataFrame:
    """Remove every span of ``window`` bytes that also occurs in a document with a smaller id.

    Texts are compared as UTF-8 bytes against the original input, and matches never cross document
    boundaries. Returns each row's ``doc_id``, ``n_bytes``, the maximal ``removed`` spans
    (end-exclusive), and the ``kept`` bytes, which may contain partial UTF-8 characters.

    One shard is created per ``shard_bytes`` of text. Each of its queues holds ``queue_bytes`` in
    memory and spills the rest to ``spill_folder``, which defaults to the shared folder and must be
    accessible to pyarrow.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and rows with a null id are excluded from matching. Empty input returns no rows. A text longer
    than ``block_bytes`` is not split, so its task needs memory proportional to its size.
    """
    if not 8 <= window <= 1024:
        raise ValueError("the window must be from 8 to 1024 bytes long")
    blocks = DocumentBlocks(docs, block_bytes)
    spark = docs.sparkSession
    key_space, spill_folder = blocks.key_space(
        shard_bytes
    ), spill_folder or get_shared_folder(spark)
    shard_router = ShuffleRouter.to(key_space.shards, spark)
    block_router = blocks.route
    # Above this document count, one anchor's segments would take up a significant part of a shard.
    hot_threshold = max(blocks.n_bytes // key_space.shards // (2 * window), 2)

    def count_anchors(block: pa.RecordBatch) -> Iterator[KeyCounts]:
        segments = _find_segments(block, window, key_space)
        yield distinct(segments.anchor[changes(segments.anchor, segments.row)])

    def route_segments(
        block_id: int, block: pa.RecordBatch, replies: Iterator[list[np.ndarray]]
    ) -> pa.Table:
        messages = []
        for records in _emit_shared_segments(
            block_id, block, replies, window, key_space, hot_threshold
        ):
            fields = records[:, :_BYTES].T.copy()
            data = records[:, _BYTES:].view(np.uint8)
            messages.append(
                shard_router.send(
                    block_id, key_space.shard_of(fields[_ANCHOR]), *fields, data
                )
            )
        return pa.Table.from_batches(messages, MESSAGE_SCHEMA)

    def search_shard(
        shard_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        segment_batches = (
            np.column_stack([*c[:-1], c[-1].view(np.int64)])
            for c in decode_messages(batches)
        )
        with ScratchDirectory(spill_folder, queue_bytes) as scratch:
            spans = PriorityQueue(scratch, 3)
            for span_batch in _find_repeats_in_shard(segment_batches, window, scratch):
                spans.push(span_batch)
            for span_batch in spans.drain():
                yield block_router.send(
                    shard_key[0].as_py(), *span_batch[np.lexsort(span_batch.T[::-1])].T
                )

    segments = blocks.join(
        blocks.count_keys(count_anchors, key_space), route_segments, MESSAGE_DDL
    )
    spans = shard_router.deliver(segments).applyInArrow(search_shard, MESSAGE_DDL)
    return blocks.join(block_router.deliver(spans), _remove_spans, _RESULT_SCHEMA)


def _find_segments(
    block: pa.RecordBatch, window: int, key_space: KeySpace
) -> _Segments:
    has_id = block["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    segment_batches, offset = [], 0
    for rows in iter_chunks(block["text"], 2**16):
        joined = as_bytes(block["text"][rows])
        n_windows = np.maximum(np.diff(joined.bounds) - window, 0) * has_id[rows]
        window_ends = joined.bounds[:-1] + n_windows
        anchors = _compute_anchors(joined.symbols, window)
        is_run_start = changes(anchors)
        is_run_start[joined.bounds[:-1]] = is_run_start[window_ends] = True
        start = np.flatnonzero(is_run_start)
        end = np.append(start[1:], len(anchors))
        row = lengths_to_segment_ids(joined.count_per_text(start))
        n_segments = -((start - end) // _MAX_WINDOWS_PER_SEGMENT) * (
            start < window_ends[row]
        )
        run = lengths_to_segment_ids(n_segments)
        start = start[run] + _MAX_WINDOWS_PER_SEGMENT * concat_ranges(
            np.zeros_like(n_segments), n_segments
        )
        length = np.minimum(end[run] - start, _MAX_WINDOWS_PER_SEGMENT) + window - 1
        keys = key_space.keys(mix64(anchors[start]))
        segment_batches.append((keys, row[run] + rows.start, start + offset, length))
        offset += len(anchors)
    columns = [np.concatenate(parts) for parts in zip(*segment_batches)]
    order = np.argsort(columns[0], kind="stable")
    return _Segments(*(column[order] for column in columns))


def _compute_anchors(data: np.ndarray, window: int) -> np.ndarray:
    """Return the anchor hash of the window starting at each position."""
    ngram_bytes = 8 * max(window // 16, 1)
    ngrams_per_window = window - ngram_bytes + 1
    words = sliding_uint64(np.append(data, np.zeros(window, np.uint8))).copy()
    hashes = words[: len(data) + ngrams_per_window - 1] * GOLDEN_RATIO_64
    for offset in range(8, ngram_bytes, 8):
        hashes ^= hashes >> 32
        hashes += words[offset : offset + len(hashes)]
        hashes *= GOLDEN_RATIO_64
    n_covered = 1
    while step := min(n_covered, ngrams_per_window - n_covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered = n_covered + step
    return hashes


def _emit_shared_segments(
    block_id: int,
    block: pa.RecordBatch,
    replies: Iterator[list[np.ndarray]],
    window: int,
    key_space: KeySpace,
    hot_threshold: int,
) -> Iterator[np.ndarray]:
    """Yield a block's records to shuffle. Duplicate spans found locally have a zeroed payload."""
    segments = _find_segments(block, window, key_space)
    n_docs = read_counts(replies, len(segments.anchor))[
        np.cumsum(changes(segments.anchor)) - 1
    ]
    segments, n_docs = (
        _Segments(*(column[n_docs > 1] for column in segments)),
        n_docs[n_docs > 1],
    )
    doc_ids = block["doc_id"].fill_null(0).to_numpy()
    width = 8 * (_record_width(window) - _BYTES)
    # UTF-8 never uses byte 255, so adding one reserves zero as the segment terminator.
    symbols = np.append(as_bytes(block["text"]).symbols + 1, np.zeros(width, np.uint8))
    masks = np.tri(width + 1, width, -1, np.uint8)

    def build_records(
        anchor: np.ndarray, doc_id: np.ndarray, *span: np.ndarray
    ) -> np.ndarray:
        data = sliding_window_view(symbols, width)[span[0]] * masks.take(
            span[1], 0, mode="clip"
        )
        block_ids = np.full(len(anchor), block_id)
        return np.column_stack([anchor, doc_id, block_ids, *span, data.view(np.int64)])

    duplicate_spans = [np.zeros((0, 2), np.int64)]
    for batch_slice in slice_by_weight(np.ones_like(n_docs), _SEGMENT_BATCH_SIZE):
        anchor, row, start, length = (column[batch_slice] for column in segments)
        records = build_records(anchor, doc_ids[row], start, length)
        is_duplicate = _is_duplicate_segment(records)
        duplicate_spans.append(records[is_duplicate, _START:_BYTES])
        yield records[~is_duplicate & (n_docs[batch_slice] <= hot_threshold)]

        hot_records = records[~is_duplicate & (n_docs[batch_slice] > hot_threshold)]
        for hot_slice in slice_by_weight(
            hot_records[:, _LENGTH] - window + 1, _SEGMENT_BATCH_SIZE
        ):
            n_windows = hot_records[hot_slice, _LENGTH] - window + 1
            start = concat_ranges(hot_records[hot_slice, _START], n_windows)
            window_keys = key_space.keys(hash_spans(symbols, start, start + window))
            doc_id = np.repeat(hot_records[hot_slice, _DOC_ID], n_windows)
            records = build_records(
                window_keys, doc_id, start, np.full(len(start), window)
            )
            is_duplicate = _is_duplicate_segment(records)
            duplicate_spans.append(records[is_duplicate, _START:_BYTES])
            yield records[~is_duplicate]

    start, end = _merge_spans(*np.concatenate(duplicate_spans).T)
    records = build_records(
        key_space.keys(hash_combine(start, block_id)), start * 0, start, end - start
    )
    records[:, _BYTES:] = 0
    yield records


def _find_repeats_in_shard(
    segment_batches: Iterator[np.ndarray], window: int, scratch: ScratchDirectory
) -> Iterator[np.ndarray]:
    """Yield batches of (block, start, length) rows for the spans to remove."""
    by_anchor = PriorityQueue(scratch, _record_width(window))
    for records in segment_batches:
        is_local_duplicate = records[:, _BYTES] == 0
        yield records[is_local_duplicate, _BLOCK:_BYTES]
        by_anchor.push(records[~is_local_duplicate])

    text = SpillBuffer(scratch)
    headers = SpillBuffer(scratch)
    for records in by_anchor.drain_groups():
        is_duplicate = _is_duplicate_segment(records)
        yield records[is_duplicate, _BLOCK:_BYTES]
        records = records[~is_duplicate]
        offsets = find_run_offsets(records[:, _ANCHOR])
        has_multiple_docs = np.logical_or.reduceat(
            _is_later_document(records[:, _DOC_ID], offsets), offsets[:-1]
        )
        records = records[np.repeat(has_multiple_docs, np.diff(offsets))]
        for chunk in (
            records[rows] for rows in slice_by_weight(records[:, _LENGTH], _PIECE_BYTES)
        ):
            symbols = chunk[:, _BYTES:].view(np.uint8)
            text.append(symbols[np.arange(symbols.shape[1]) <= chunk[:, _LENGTH, None]])
            headers.append(chunk[:, :_BYTES].copy())

    repeats = _find_repeated_windows(text, window, scratch)
    by_group = PriorityQueue(scratch, _BYTES)
    chunk_start = 0
    for _, chunk in headers:
        offsets = chunk_start + lengths_to_offsets(chunk[:, _LENGTH] + 1)
        position, group_id = repeats.pop(below=offsets[-1]).T
        segment = np.searchsorted(offsets, position, side="right") - 1
        chunk_start = offsets[-1]
        windows = chunk[segment]
        windows[:, _ANCHOR], windows[:, _LENGTH] = group_id, window
        windows[:, _START] += position - offsets[segment]
        by_group.push(windows)
    for windows in by_group.drain_groups():
        is_later_doc = _is_later_document(
            windows[:, _DOC_ID], find_run_offsets(windows[:, _ANCHOR])
        )
        yield windows[is_later_doc, _BLOCK:_BYTES]


def _find_repeated_windows(
    text: SpillBuffer, window: int, scratch: ScratchDirectory
) -> PriorityQueue:
    """Return (position, group id) for each repeated window; identical windows share a group id."""
    repeats = PriorityQueue(scratch, 2)
    last_position = 0
    last_matched = False
    n_groups = 0
    for positions, lcp in sort_suffixes(text, scratch, depth=window):
        positions = np.append(last_position, positions)
        matches_prev = np.append(last_matched, lcp >= window)
        group_ids = n_groups + np.append(0, np.cumsum(~matches_prev[1:]))
        is_repeated = np.append(False, matches_prev[1:]) | np.append(
            matches_prev[1:] & ~matches_prev[:-1], False
        )
        repeats.push(np.column_stack([positions[is_repeated], group_ids[is_repeated]]))
        last_position = positions[-1]
        last_matched = matches_prev[-1]
        n_groups = group_ids[-1]
    return repeats


def _is_duplicate_segment(records: np.ndarray) -> np.ndarray:
    """Flag segments that are byte-identical to one in a document with a smaller id."""
    data = records[:, _BYTES:]
    encoded = to_binary_array(
        data, np.arange(len(data) + 1) * data.shape[1]
    ).dictionary_encode()
    content_ids = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), 2**63 - 1)
    np.minimum.at(min_doc_ids, content_ids, records[:, _DOC_ID])
    return records[:, _DOC_ID] > min_doc_ids[content_ids]


def _is_later_document(doc_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, offsets[:-1]), np.diff(offsets)
    )


def _record_width(window: int) -> int:
    return _BYTES + -(-(window + _MAX_WINDOWS_PER_SEGMENT) // 8)


def _merge_spans(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return their starts and ends."""
    starts, ends = np.sort(starts), np.sort(starts + lengths)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])


def _remove_spans(
    _: int, block: pa.RecordBatch, parcels: Iterator[list[np.ndarray]]
) -> pa.Table:
    joined = as_bytes(block["text"])
    start, end = _merge_spans(*np.hstack([np.zeros((2, 0), np.int64), *parcels]))
    doc_starts = joined.bounds[joined.text_at(start)]
    span_offsets = np.searchsorted(start, joined.bounds)
    removed_spans = pa.StructArray.from_arrays(
        [start - doc_starts, end - doc_starts], ["start", "end"]
    )
    data = memoryview(joined.symbols)
    deduplicated_texts = []
    for (first, last), (text_start, text_end) in zip(
        pairwise(span_offsets), pairwise(joined.bounds)
    ):
        retained_spans = zip(
            [text_start, *end[first:last]], [*start[first:last], text_end - 1]
        )
        deduplicated_texts.append(
            b"".join(data[low:high] for low, high in retained_spans)
        )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(joined.bounds) - 1,
            "removed": to_list_array(removed_spans, span_offsets),
            "kept": deduplicated_texts,
        }
    )
