"""Exact filters on the shingles that a text shares with other components (Xiao et al., 2008).

Sort every set in the same global order, rarest shingles first. The overlap of two sets is then at
most the number of shingles remaining in either from their first common shingle onwards. This bounds
the size of a match at each position, so only a short prefix can produce one. Pages that share only
a template have their own rare words in that prefix, and never become candidates.

Both functions expect ``doc_id``, ``text`` and ``node``, the text's known connected component.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from protonflow.llm.arrays import lengths_to_segment_ids
from protonflow.llm.jaccard import JaccardRule
from protonflow.llm.key_counts import KeyFrequencies, KeyBatch, with_key_counts
from protonflow.llm.tiles import POSTINGS, build_postings_table

_BLOCK_BYTES = 2**22


def build_prefix_postings(texts: DataFrame, rule: JaccardRule) -> DataFrame:
    """Build postings so that matching texts in different components share a key; see ``tiles``."""

    def build_block_postings(
        block: pa.RecordBatch, shingles: KeyBatch, counts: KeyFrequencies
    ) -> pa.Table:
        sizes = np.bincount(shingles.row, minlength=len(block))
        shared_idx = np.flatnonzero(counts.others)
        # The sort is stable, so shingles with equal frequency stay in hash order.
        shared_idx = shared_idx[
            np.lexsort((counts.total[shared_idx], shingles.row[shared_idx]))
        ]
        row = shingles.row[shared_idx]
        n_remaining = np.searchsorted(row, row, side="right") - np.arange(len(row))
        max_match_size = rule.largest_partner(sizes[row], n_remaining)
        in_prefix = max_match_size >= rule.smallest_partner(sizes)[row]
        keys = shingles.hashes[shared_idx[in_prefix]]
        return build_postings_table(
            block,
            sizes,
            row[in_prefix],
            keys,
            max_match_size[in_prefix],
            in_prefix[in_prefix],
        )

    return _with_shingle_counts(texts, rule, build_block_postings, POSTINGS)


def with_reach(texts: DataFrame, rule: JaccardRule) -> DataFrame:
    """Keep texts with enough cross-component overlap and add ``reach``, the maximum match size."""

    def filter_by_overlap(
        block: pa.RecordBatch, shingles: KeyBatch, counts: KeyFrequencies
    ) -> pa.Table:
        sizes = np.bincount(shingles.row, minlength=len(block))
        n_shared = np.bincount(shingles.row[counts.others > 0], minlength=len(block))
        max_match_size = rule.largest_partner(sizes, n_shared)
        is_candidate = max_match_size >= rule.smallest_partner(sizes)
        return (
            pa.table(block)
            .append_column("reach", [max_match_size])
            .filter(is_candidate)
        )

    schema = "doc_id long, text string, node long, reach long"
    return _with_shingle_counts(texts, rule, filter_by_overlap, schema)


def _with_shingle_counts(
    texts: DataFrame, rule: JaccardRule, process_block: Callable, schema: str
) -> DataFrame:
    def extract_shingles(block: pa.Array) -> tuple[KeyBatch, KeyBatch]:
        hashes, offsets = rule.sets(block)
        keys = KeyBatch.all_held(hashes, lengths_to_segment_ids(np.diff(offsets)))
        return keys, keys

    return with_key_counts(
        texts, extract_shingles, process_block, schema, _BLOCK_BYTES, group="node"
    )
