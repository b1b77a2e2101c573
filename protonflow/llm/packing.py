"""Pack examples into training sequences using vector bin packing.

Each sequence has three capacity limits: tokens, segments (which attention kernels pad to a fixed
count) and loss tokens (which determine the size of the logits). Sequences are filled one at a time
with the dot-product heuristic of Panigrahy et al. (2011): among the segments that fit, pick the one
whose demand vector has the largest weighted dot product with the remaining capacity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from protonflow.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from protonflow.llm.bpe import BpeTokenizer
from protonflow.llm.texts import binary_lengths, slice_by_weight, sanitise_text

# Segments are packed in pools of about this many text bytes, or this many short examples.
POOL_BYTES = 2**22
POOL_EXAMPLES = 2**12
_ENCODE_BATCH_BYTES = 2**21
# Number of least-filled sequences per pool whose segments are repacked with the next pool.
_REOPENED_SEQUENCES = 8

_SCHEMA = (
    "doc_id long, start long, length long, loss_tokens long, doc_tokens long, ids binary, "
    "sequence_id long, offset long"
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single packed sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


def pack_examples(
    examples: DataFrame,
    tokenizer: BpeTokenizer,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
) -> DataFrame:
    """Tokenize the examples and assign every token to exactly one sequence.

    An example consists of its ``prompt`` column's tokens (excluded from the loss), its ``text``
    tokens and ``eos_id``. It is split only if it alone exceeds a limit. Returns a row per segment:

    - ``doc_id``, ``start``, ``length``: the token range within an example of ``doc_tokens`` tokens;
    - ``ids``: little-endian uint32 token ids; the last ``loss_tokens`` contribute to the loss;
    - ``sequence_id`` (unique but not consecutive) and ``offset`` (contiguous from 0).

    Each partition is packed independently, without a shuffle, and sorted first so that task retries
    are deterministic. A null text or prompt is treated as empty; the EOS token is still emitted.
    Null ids and duplicate rows are packed normally, ties go to the earlier segment, and empty input
    returns no rows. Each text is tokenized whole and needs about 30 times its size in memory.
    """

    def tokenize_pool(pool: pa.RecordBatch) -> pa.Table:
        chunks = _parts(pool, _ENCODE_BATCH_BYTES)
        return pa.concat_tables(
            _tokenize_and_split(chunk, tokenizer, eos_id, limits) for chunk in chunks
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pools = (
            tokenize_pool(pool)
            for batch in batches
            for pool in _parts(batch, POOL_BYTES)
        )
        for packed in _pack_pools(pools, limits, TaskContext.get().partitionId() << 32):
            yield from packed.to_batches()

    input_df = examples.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (sanitise_text(prompt) if prompt else F.lit("")).alias("prompt"),
        sanitise_text().alias("text"),
    )
    return input_df.sortWithinPartitions(*input_df.columns).mapInArrow(
        pack_partition, _SCHEMA
    )


def assemble_sequences(segments: DataFrame) -> DataFrame:
    """Aggregate ``pack_examples`` output by sequence into unpadded ``ids`` and ``segments``."""
    segment_struct = F.struct("offset", "length", "loss_tokens", "doc_id", "ids")
    sorted_segments = F.sort_array(F.collect_list(segment_struct))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        segments.groupBy("sequence_id")
        .agg(sorted_segments.alias("parts"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.transform("parts", lambda segment: segment.dropFields("ids")).alias(
                "segments"
            ),
        )
    )


def pack_bins(demands: np.ndarray, capacity: np.ndarray) -> list[list[int]]:
    """Assign items (the columns of ``demands``) to bins without exceeding ``capacity``.

    Each dimension is weighted by its mean demand, which prioritises the scarcest resource.
    """
    relative_demands = demands / capacity[:, None]
    weighted_demands = (
        relative_demands * (relative_demands.mean(axis=1) / capacity)[:, None]
    )
    unassigned = np.ones(demands.shape[1], bool)
    bins = []
    for first_item in np.argsort(
        -(capacity @ weighted_demands), kind="stable"
    ).tolist():
        if not unassigned[first_item]:
            continue
        item = first_item
        remaining_capacity = capacity
        fits = unassigned
        bins.append([])
        while fits[item]:
            bins[-1].append(item)
            unassigned[item] = False
            remaining_capacity = remaining_capacity - demands[:, item]
            fits = unassigned & (demands <= remaining_capacity[:, None]).all(axis=0)
            item = int(np.argmax((remaining_capacity @ weighted_demands) * fits))
    return bins


def _parts(examples: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    sizes = binary_lengths(examples["prompt"]) + binary_lengths(examples["text"])
    weights = np.maximum(sizes, POOL_BYTES // POOL_EXAMPLES)
    return (examples[rows] for rows in slice_by_weight(weights, max_bytes))


def _tokenize_and_split(
    examples: pa.RecordBatch,
    tokenizer: BpeTokenizer,
    eos_id: int,
    limits: SequenceLimits,
) -> pa.Table:
    pairs = zip(examples["prompt"].to_pylist(), examples["text"].to_pylist())
    ids, offsets = tokenizer.encode([text for pair in pairs for text in pair])
    ids = np.insert(ids, offsets[2::2], eos_id).astype("<u4", copy=False)
    prompt_sizes = np.diff(offsets)[::2].tolist()
    sizes = (np.diff(offsets[::2]) + 1).tolist()

    segments = []
    for example_idx, (prompt_size, size) in enumerate(zip(prompt_sizes, sizes)):
        start = 0
        while start < size:
            loss_start = max(start, prompt_size)
            end = min(start + limits.tokens, loss_start + limits.loss_tokens, size)
            segments.append(
                (example_idx, start, end - start, max(end - loss_start, 0), size)
            )
            start = end
    example_idx, start, length, loss_tokens, doc_tokens = np.array(segments, np.int64).T
    return pa.table(
        {
            "doc_id": examples["doc_id"].take(example_idx),
            "start": start,
            "length": length,
            "loss_tokens": loss_tokens,
            "doc_tokens": doc_tokens,
            "ids": to_binary_array(ids, lengths_to_offsets(length)),
        }
    )


def _pack_pools(
    pools: Iterator[pa.Table], limits: SequenceLimits, next_id: int
) -> Iterator[pa.Table]:
    pool = next(pools, None)
    while pool is not None:
        lengths = pool["length"].to_numpy()
        demands = np.stack(
            [lengths, np.ones_like(lengths), pool["loss_tokens"].to_numpy()]
        )
        sequences = pack_bins(demands, np.array(astuple(limits)))
        next_pool = next(pools, None)
        if next_pool is not None:
            sequences.sort(key=lambda segment_indices: lengths[segment_indices].sum())
            reopened, sequences = (
                sequences[:_REOPENED_SEQUENCES],
                sequences[_REOPENED_SEQUENCES:],
            )
            next_pool = pa.concat_tables(
                [pool.take(np.concatenate(reopened)), next_pool]
            )
        if sequences:
            order = np.concatenate(sequences)
            sizes = np.array([len(s) for s in sequences])
            pool_offsets = lengths_to_offsets(lengths[order])
            offsets = pool_offsets[:-1] - np.repeat(
                pool_offsets[lengths_to_offsets(sizes)[:-1]], sizes
            )
            packed = pool.take(order).append_column(
                "sequence_id", [next_id + lengths_to_segment_ids(sizes)]
            )
            yield packed.append_column("offset", [offsets])
            next_id += len(sequences)
        pool = next_pool
