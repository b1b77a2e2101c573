"""Count how often each document's keys occur in the rest of the corpus.

Similarity searches use these counts to plan lookups: unique keys can be skipped, and rare keys are
cheaper to probe than frequent ones. See ``blocks`` for how the counts are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from protonflow.llm.arrays import hash_combine
from protonflow.llm.blocks import DocumentBlocks, KeyCounts, read_counts

Work = TypeVar("Work")


class KeyBatch(NamedTuple):
    """Key hashes and their row indices. ``held`` is false for lookup-only, uncounted keys."""

    hashes: np.ndarray
    row: np.ndarray
    held: np.ndarray

    @classmethod
    def all_held(cls, hashes: np.ndarray, rows: np.ndarray) -> KeyBatch:
        return cls(hashes, rows, np.ones(len(hashes), bool))


class KeyFrequencies(NamedTuple):
    """Per-key counts: the corpus total, and the count excluding the row (or its group, if any)."""

    total: np.ndarray
    others: np.ndarray


def with_key_counts(
    docs: DataFrame,
    extract_keys: Callable[[pa.Array], tuple[KeyBatch, Work]],
    process_block: Callable[[pa.RecordBatch, Work, KeyFrequencies], pa.Table],
    schema: str,
    block_bytes: int,
    group: str | None = None,
) -> DataFrame:
    """Count keys across the corpus, then process blocks of about ``block_bytes`` of text.

    ``extract_keys`` returns the keys for a block's texts and any intermediate state to reuse.
    ``process_block`` receives the block with all its columns, that state and the key counts.
    ``group`` optionally names an integer grouping column.
    """
    blocks = DocumentBlocks(
        docs, block_bytes, carry=docs.drop("doc_id", "text").columns
    )
    key_space = blocks.key_space(block_bytes)
    if group:
        # Use wide keys: collisions only inflate a count, but can reduce a difference of two counts.
        key_space = replace(key_space, bits=63)

    def extract_distinct_keys(
        block: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, Work]:
        (hashes, rows, is_counted), state = extract_keys(block["text"])
        if group:
            hashes = np.concatenate(
                [hashes, hash_combine(hashes, block[group].to_numpy()[rows])]
            )
        keys, inverse = np.unique(key_space.keys(hashes), return_inverse=True)
        return keys, inverse.reshape(2 if group else 1, -1), is_counted, state

    def count_block_keys(block: pa.RecordBatch) -> Iterator[KeyCounts]:
        keys, inverse, is_counted = extract_distinct_keys(block)[:3]
        yield keys, np.bincount(inverse[:, is_counted].ravel(), minlength=len(keys))

    def apply_counts(
        block_id: int, block: pa.RecordBatch, responses: Iterator[list[np.ndarray]]
    ) -> pa.Table:
        keys, inverse, is_counted, state = extract_distinct_keys(block)
        counts = read_counts(responses, len(keys))[inverse]
        return process_block(
            block,
            state,
            KeyFrequencies(counts[0], counts[0] - (counts[1] if group else is_counted)),
        )

    return blocks.join(
        blocks.count_keys(count_block_keys, key_space), apply_counts, schema
    )
