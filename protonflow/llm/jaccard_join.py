"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Candidates come from the universe-partition filter in ``pigeonhole``, which has no false negatives.

1. Count the per-segment subsets of all documents. Most documents have enough unique subsets to
   cover their mismatch budgets at zero probe cost; they cannot match and are pruned.
2. Deduplicate identical sets, keeping one *representative* of each.
3. For connected components, first compare the members of a few subset posting lists per set. This
   connects most near-duplicates, and connected sets no longer count towards a list's probe cost.
4. For sets that still share enough shingles with other components, index their subsets and
   one-deletion neighbourhoods, then probe the cheapest posting lists.
5. Verify sets that share a posting list by full comparison, in size-bounded tiles (see ``tiles``).

The filter needs several shingles per segment, so below a threshold of about 0.7 it prunes little.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from protonflow.llm.arrays import lengths_to_offsets, to_list_array
from protonflow.llm.components import connected_components, with_component
from protonflow.llm.jaccard import JaccardRule
from protonflow.llm.key_counts import KeyFrequencies, KeyBatch, with_key_counts
from protonflow.llm.pigeonhole import SegmentedSets
from protonflow.llm.prefix_filter import with_reach
from protonflow.llm.tables import join_on_id
from protonflow.llm.texts import select_id_and_text
from protonflow.llm.tiles import (
    POSTINGS,
    TILE_WEIGHT,
    assign_group_tiles,
    verify_links,
    verify_pairs,
    assign_posting_tiles,
    build_postings_table,
)
from protonflow.operators.joins import join_skewed
from protonflow.workspace import checkpoint

_SCREENED_SCHEMA = "doc_id long, size long, digest binary, text string, circles array<long>, centrality double"
# Block sizes that yield about a million keys, for subsets only and for the full index respectively.
_SUBSET_BLOCK_BYTES = 3 * 2**22
_INDEX_BLOCK_BYTES = 2**20
_CIRCLES_PER_BAND = 2


class JaccardJoin:
    """Jaccard similarity self-join on ``docs``. Reads only ``doc_id`` and ``text``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    forms a single shingle. The threshold is inclusive. Null texts, texts without words and rows
    with a null id never match. Rows that share an id are treated as one document with the matches
    of all its texts. Empty input produces empty output. Each text is processed whole and uses
    about 15 times its size in memory, or 100 times if it has a near miss.
    """

    def __init__(
        self,
        docs: DataFrame,
        rule: JaccardRule = JaccardRule(),
        tile_weight: int = TILE_WEIGHT,
    ) -> None:
        self._rule, self._tile_weight = rule, tile_weight
        self._rows = checkpoint(_screen_candidates(docs, rule))
        candidates = self._rows.where("doc_id is not null and digest is not null")
        self._sets = checkpoint(
            candidates.groupBy("digest").agg(
                F.min("doc_id").alias("doc_id"),
                F.max("doc_id").alias("last_id"),
                *(
                    F.first(name).alias(name)
                    for name in ("size", "text", "circles", "centrality")
                ),
            )
        )

    def copies(self) -> DataFrame:
        """Map each duplicate's ``doc_id`` to ``representative``, the lowest id with an equal set."""
        duplicated_sets = self._sets.where("last_id > doc_id")
        duplicated_sets = duplicated_sets.selectExpr(
            "digest", "doc_id as representative"
        )
        digests = self._rows.select("digest", "doc_id").dropna()
        duplicates = join_skewed(digests, duplicated_sets, "digest", "doc_id").where(
            "doc_id > representative"
        )
        return duplicates.select("doc_id", "representative")

    def pairs(self) -> DataFrame:
        """Return matching pairs of representatives with their ``intersection`` and ``union`` sizes.

        ``doc_id`` is less than ``other_id``. With many near-duplicates, prefer ``components``.
        """
        return verify_pairs(self._candidates(self._texts()), self._rule)

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (lowest connected id) per row."""
        blocking_key = F.explode("circles").alias("circle")
        members = self._sets.select(blocking_key, "doc_id", "size", "centrality")
        tiles = checkpoint(assign_group_tiles(members, self._tile_weight))
        initial_edges = verify_links(
            join_on_id(self._texts(), tiles, "doc_id"), self._rule
        )
        roots = checkpoint(connected_components(initial_edges.union(self.copies())))

        texts = with_component(self._sets.select("doc_id", "text"), roots, "node")
        remaining_edges = checkpoint(verify_links(self._candidates(texts), self._rule))
        if not remaining_edges.isEmpty():
            roots = checkpoint(connected_components(roots.union(remaining_edges)))
        sizes = self._rows.selectExpr("doc_id", "size as n_shingles")
        return with_component(sizes, roots, "component_id")

    def _texts(self) -> DataFrame:
        return self._sets.selectExpr("doc_id", "text", "doc_id as node")

    def _candidates(self, texts: DataFrame) -> DataFrame:
        """Assign tiles so that every matching pair with different ``node`` values shares a tile."""
        texts = checkpoint(with_reach(texts, self._rule))
        tiles = assign_posting_tiles(
            _build_postings(texts, self._rule), self._tile_weight
        )
        return join_on_id(texts, tiles, "doc_id")


def _screen_candidates(docs: DataFrame, rule: JaccardRule) -> DataFrame:
    """Compute each row's shingle set size. Digest and text are null for rows that cannot match."""

    def extract_subset_keys(
        texts: pa.Array,
    ) -> tuple[KeyBatch, tuple[SegmentedSets, list[np.ndarray]]]:
        shingles, offsets = rule.sets(texts)
        segmented = SegmentedSets(shingles, offsets, rule)
        return segmented.subset_keys(), (segmented, np.split(shingles, offsets[1:-1]))

    def screen_block(
        block: pa.RecordBatch, state: tuple, counts: KeyFrequencies
    ) -> pa.Table:
        (segmented, shingle_sets), other_counts = state, counts.others
        candidate_mask = segmented.may_have_partner(other_counts)
        subset_rows = segmented.row[segmented.entry]
        key_rows, blocking_keys = segmented.least_keys(
            candidate_mask[subset_rows] & (other_counts > 0), _CIRCLES_PER_BAND
        )
        n_keys, n_subsets = (
            np.bincount(rows, minlength=len(block)) for rows in (key_rows, subset_rows)
        )
        log_freq_sums = np.bincount(subset_rows, np.log(counts.total), len(block))
        digests = [
            (
                hashlib.blake2b(shingle_set, digest_size=16).digest()
                if is_candidate
                else None
            )
            for shingle_set, is_candidate in zip(shingle_sets, candidate_mask)
        ]
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "size": segmented.sizes,
                "digest": pa.array(digests, pa.binary()),
                "text": pc.if_else(candidate_mask, block["text"], None),
                "circles": to_list_array(
                    blocking_keys.view(np.int64), lengths_to_offsets(n_keys)
                ),
                "centrality": log_freq_sums / np.maximum(n_subsets, 1),
            }
        )

    return with_key_counts(
        select_id_and_text(docs),
        extract_subset_keys,
        screen_block,
        _SCREENED_SCHEMA,
        _SUBSET_BLOCK_BYTES,
    )


def _build_postings(texts: DataFrame, rule: JaccardRule) -> DataFrame:
    def extract_index_keys(block_texts: pa.Array) -> tuple[KeyBatch, SegmentedSets]:
        segmented = SegmentedSets(*rule.sets(block_texts), rule)
        return segmented.index_keys(), segmented

    def build_block_postings(
        block: pa.RecordBatch, segmented: SegmentedSets, counts: KeyFrequencies
    ) -> pa.Table:
        rows, keys, probes = segmented.allocate(counts.others)
        max_match_size = block["reach"].to_numpy()[rows]
        return build_postings_table(
            block, segmented.sizes, rows, keys, max_match_size, probes
        )

    return with_key_counts(
        texts,
        extract_index_keys,
        build_block_postings,
        POSTINGS,
        _INDEX_BLOCK_BYTES,
        group="node",
    )
