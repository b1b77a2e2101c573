"""Shuffle large numbers of small records as compressed columnar batches.

Each Spark row costs about a microsecond and several times the size of an n-gram hash. To amortise
this overhead, records sent from one task to the same receiver are batched into a single row, a
*message*, which goes through the normal Spark shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from protonflow.llm.arrays import find_run_offsets

MESSAGE_DDL = "address int, sender long, payload binary"
MESSAGE_SCHEMA = pa.schema(
    {"address": pa.int32(), "sender": pa.int64(), "payload": pa.binary()}
)
FAN_OUT_SETTING = "spark.protonflow.maxParcelFanOut"

_PLAIN, _ASCENDING, _BYTE_ROWS = range(3)


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records to receivers numbered from 0, assuming about as many senders as receivers.

    With a million of each, a direct shuffle would put a single record in every message. Instead, a
    task partitions its records at most ``fan_out`` ways, and each subsequent hop merges ``fan_out``
    messages and repartitions their records.
    """

    fan_out: int
    hops: int

    @classmethod
    def to(cls, n_receivers: int, spark: SparkSession) -> ShuffleRouter:
        max_fan_out = max(int(spark.conf.get(FAN_OUT_SETTING, "4096")), 2)
        hops = 1
        while max_fan_out**hops < n_receivers:
            hops += 1
        return cls(math.ceil(max(n_receivers, 1) ** (1 / hops)), hops)

    def send(
        self, sender: int, receivers: np.ndarray, *columns: np.ndarray
    ) -> pa.RecordBatch:
        """Batch records into messages. Each column is a 64-bit integer array or a byte matrix."""
        columns = (receivers, *columns)
        if (receivers[1:] < receivers[:-1]).any():
            order = np.argsort(receivers, kind="stable")
            columns = [column[order] for column in columns]
        addresses = columns[0] // self.fan_out ** (self.hops - 1)
        offsets = find_run_offsets(addresses)
        compressor = zstandard.ZstdCompressor(level=1)
        payloads = [
            _encode_payload([column[start:end] for column in columns], compressor)
            for start, end in pairwise(offsets.tolist())
        ]
        arrays = [addresses[offsets[:-1]], [sender] * len(payloads), payloads]
        return pa.record_batch(arrays, schema=MESSAGE_SCHEMA)

    def deliver(self, messages: DataFrame) -> GroupedData:
        """Shuffle the messages produced by ``send`` and group them by receiver."""
        if self.hops == 1:
            return group_by_address(messages)
        next_hop = ShuffleRouter(self.fan_out, self.hops - 1)

        def forward_messages(key: tuple, group: pa.Table) -> pa.Table:
            decode = partial(_decode_payload, decompressor=zstandard.ZstdDecompressor())
            columns = map(
                np.concatenate, zip(*map(decode, group["payload"].to_pylist()))
            )
            return pa.Table.from_batches([next_hop.send(key[1].as_py(), *columns)])

        rekeyed = messages.withColumn("sender", F.floor(F.col("sender") / self.fan_out))
        return next_hop.deliver(
            rekeyed.groupBy("address", "sender").applyInArrow(
                forward_messages, MESSAGE_DDL
            )
        )


def group_by_address(df: DataFrame) -> GroupedData:
    """Group by address, partitioned round-robin because hashing these large groups causes skew."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(n_partitions, "address").groupBy("address")


def decode_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Yield the data columns of each message, as they were passed to ``send``."""
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        for payload in batch["payload"]:
            yield _decode_payload(payload.as_py(), decompressor)[1:]


def _encode_payload(
    columns: Sequence[np.ndarray], compressor: zstandard.ZstdCompressor
) -> bytes:
    """Compress columns. Integers are frame-of-reference or delta encoded, in byte planes."""
    header = [(len(columns), len(columns[0]), 0, 0)]
    planes = []
    for column in columns:
        if column.ndim == 2:
            header.append((_BYTE_ROWS, column.shape[1], 0, 0))
            planes.append(column)
            continue
        deltas = column[1:] - column[:-1]
        is_ascending = len(deltas) and (base := deltas.min()) >= 0
        base = base if is_ascending else column.min()
        offsets = (np.append(base, deltas) if is_ascending else column) - base
        width = (int(offsets.view(np.uint64).max()).bit_length() + 7) // 8
        header.append((_ASCENDING if is_ascending else _PLAIN, width, base, column[0]))
        planes.extend(offsets.view(np.uint8).reshape(-1, 8).T[:width])
    planes.insert(0, np.array(header, np.int64))
    stream = compressor.compressobj(sum(plane.nbytes for plane in planes))
    chunks = []
    for plane in planes:
        chunks += stream.compress(plane.tobytes()), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*chunks, stream.flush()])


def _decode_payload(
    payload: bytes, decompressor: zstandard.ZstdDecompressor
) -> list[np.ndarray]:
    data = np.frombuffer(decompressor.decompress(payload), np.uint8)
    n_columns, n_rows = data[:16].view(np.int64).tolist()
    pos, columns = 32 * (n_columns + 1), []
    for encoding, width, base, first_value in (
        data[32:pos].view(np.int64).reshape(-1, 4).tolist()
    ):
        column_bytes = data[pos : pos + width * n_rows]
        pos = pos + width * n_rows
        if encoding == _BYTE_ROWS:
            columns.append(column_bytes.reshape(n_rows, width))
            continue
        values = np.zeros(n_rows, np.int64)
        for byte_idx, plane in enumerate(column_bytes.reshape(width, n_rows)):
            values.view(np.uint8)[byte_idx::8] = plane
        values += base
        values[0] = first_value
        columns.append(values.cumsum() if encoding == _ASCENDING else values)
    return columns
