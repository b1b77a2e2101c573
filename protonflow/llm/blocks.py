"""Split a corpus into document blocks and join their keys with corpus-wide counts.

Keys such as n-grams outnumber documents a thousandfold and are heavily skewed. Each block therefore
requests counts only for its distinct keys. A hot key then costs one record per block, and responses
need no document ids because each block recomputes its keys from its own text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from protonflow.llm.arrays import find_run_offsets
from protonflow.llm.parcels import (
    MESSAGE_DDL,
    ShuffleRouter,
    group_by_address,
    decode_messages,
)
from protonflow.llm.texts import ROW_BYTES, iter_chunks, select_id_and_text
from protonflow.workspace import checkpoint

BLOCK_BYTES = 2**24
# Key bits added to the bit length of the corpus size, so that fewer than one key in four million
# collides at any corpus size.
_SPARE_KEY_BITS = 22

KeyCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class KeySpace:
    """Hashes truncated to ``bits`` bits and range-partitioned into ``shards`` shards."""

    bits: int
    shards: int

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes.view(np.uint64) >> (64 - self.bits)).view(np.int64)

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> (self.bits - 32)) * self.shards >> 32


class DocumentBlocks:
    """Numbered, compressed blocks of whole documents, checkpointed to the shared folder.

    Checkpointing fixes the contents of each block, so a retried task sends identical requests.
    Blocks contain the id and text columns plus the passthrough columns named in ``carry``.
    """

    def __init__(
        self, docs: DataFrame, block_bytes: int = BLOCK_BYTES, carry: Sequence[str] = ()
    ) -> None:
        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block_idx, block in enumerate(_coalesce_batches(batches, block_bytes)):
                row = [
                    TaskContext.get().partitionId(),
                    block_idx,
                    block.nbytes,
                    compress(block),
                ]
                yield pa.record_batch(
                    [[cell] for cell in row], ["task", "place", "size", "docs"]
                )

        schema = "task long, place long, size long, docs binary"
        blocks_df = checkpoint(
            select_id_and_text(docs, *carry).mapInArrow(build_blocks, schema)
        )
        stats_df = blocks_df.agg(F.max("task") + 1, F.max("place") + 1, F.sum("size"))
        n_tasks, max_blocks_per_task, total_bytes = stats_df.first()
        block_id = F.col("task") * (max_blocks_per_task or 1) + F.col("place")
        self.n_bytes = total_bytes or 0
        self.route = ShuffleRouter.to(
            (n_tasks or 1) * (max_blocks_per_task or 1), docs.sparkSession
        )
        self._rows = blocks_df.select(block_id.cast("int").alias("address"), "docs")

    def key_space(self, bytes_per_shard: int) -> KeySpace:
        """Return a key space sized for this corpus, with a shard per ``bytes_per_shard`` of text."""
        bits = min(max(self.n_bytes.bit_length() + _SPARE_KEY_BITS, 48), 63)
        parallelism = self._rows.sparkSession.sparkContext.defaultParallelism
        return KeySpace(bits, max(-(-self.n_bytes // bytes_per_shard), parallelism))

    def count_keys(
        self,
        extract_keys: Callable[[pa.RecordBatch], Iterable[KeyCounts]],
        key_space: KeySpace,
        stored_counts: DataFrame | None = None,
    ) -> GroupedData:
        """Sum counts by key in each shard and send the totals to the blocks; see ``read_counts``.

        ``extract_keys`` yields arrays of a block's keys in ascending order, with their local counts.
        The optional ``stored_counts`` table of ``hash`` and ``count`` is added to the totals.
        """
        shard_router = ShuffleRouter.to(key_space.shards, self._rows.sparkSession)
        block_router = self.route

        def emit_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for address, docs in (
                row for batch in batches for row in zip(*batch.columns)
            ):
                block_id, offset = address.as_py(), 0
                for keys, counts in extract_keys(decompress(docs)):
                    block_ids = np.full(len(keys), block_id)
                    slots = np.arange(offset, offset + len(keys))
                    yield shard_router.send(
                        block_id,
                        key_space.shard_of(keys),
                        keys,
                        counts,
                        block_ids,
                        slots,
                    )
                    offset += len(keys)

        def emit_stored_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = key_space.keys(batch["hash"].to_numpy())
                sentinel = np.full(len(batch), -1)
                columns = keys, batch["count"].to_numpy(), sentinel, sentinel
                yield shard_router.send(
                    TaskContext.get().partitionId(), key_space.shard_of(keys), *columns
                )

        def aggregate_shard(shard_key: tuple, messages: pa.Table) -> pa.Table:
            decoded = sorted(
                decode_messages(messages.to_batches()), key=lambda c: (c[2][0], c[3][0])
            )
            keys, counts, block_ids, slots = map(np.concatenate, zip(*decoded))
            del decoded
            order = np.argsort(keys)
            offsets = find_run_offsets(keys[order])
            counts[order] = np.repeat(
                np.add.reduceat(counts[order], offsets[:-1]), np.diff(offsets)
            )
            responses = (
                column[block_ids >= 0] for column in (block_ids, slots, counts)
            )
            return pa.Table.from_batches(
                [block_router.send(shard_key[0].as_py(), *responses)]
            )

        messages = self._rows.mapInArrow(emit_requests, MESSAGE_DDL)
        if stored_counts is not None:
            valid_counts = stored_counts.select("hash", "count").dropna()
            messages = messages.union(
                valid_counts.mapInArrow(emit_stored_counts, MESSAGE_DDL)
            )
        return block_router.deliver(
            shard_router.deliver(messages).applyInArrow(aggregate_shard, MESSAGE_DDL)
        )

    def join(
        self,
        messages: GroupedData,
        func: Callable[[int, pa.RecordBatch, Iterator[list[np.ndarray]]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup blocks with messages and call ``func(block_id, docs, messages)`` for each block."""

        def process_block(
            key: tuple, block: pa.Table, block_messages: pa.Table
        ) -> pa.Table:
            docs = decompress(block["docs"][0])
            return func(
                key[0].as_py(), docs, decode_messages(block_messages.to_batches())
            )

        return (
            group_by_address(self._rows)
            .cogroup(messages)
            .applyInArrow(process_block, schema)
        )


def read_counts(responses: Iterable[list[np.ndarray]], max_keys: int) -> np.ndarray:
    """Return the corpus-wide counts of a block's keys (at most ``max_keys``) in request order."""
    totals = np.zeros(max_keys, np.int64)
    for slots, counts in responses:
        totals[slots] = counts
    return totals


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for rows in iter_chunks(batch["text"], max(block_bytes // 16, 1)):
            buffer.append(batch[rows])
            buffered_bytes += buffer[-1].nbytes + ROW_BYTES * len(buffer[-1])
            if buffered_bytes >= block_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def compress(block: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
        writer.write_batch(block)
    return sink.getvalue().to_pybytes()


def decompress(cell: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(cell.as_py()).read_next_batch()
