"""Verify similarity links from candidate lists without enumerating each list's pairs.

Candidates are grouped into *tiles* of bounded weight, and one task compares the full shingle sets
within each tile. Two tiling strategies produce DataFrames of ``doc_id`` and ``tile``:

- ``assign_group_tiles`` is cheap and connects most of a near-duplicate group of any size.
- ``assign_posting_tiles`` is exhaustive, but skips pairs that are already known to be connected.

A *posting* is a set's entry in the posting list of a key. Its *reach* is the size of the largest
set it can match through that key. Two postings in a list are a *candidate pair* if they belong to
different components, at least one is a *probe*, and each set's size is within the other's reach.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from protonflow.llm.arrays import lengths_to_offsets, to_list_array
from protonflow.llm.components import EDGE_SCHEMA, union_find
from protonflow.llm.jaccard import JaccardRule
from protonflow.llm.tables import join_on_id
from protonflow.llm.texts import iter_chunks
from protonflow.operators.joins import join_skewed
from protonflow.operators.reshape import explode_range
from protonflow.workspace import checkpoint

TILE_WEIGHT = 2**19
# Per-document overhead added to the shingle count, so tiles of short texts are also bounded.
DOCUMENT_WEIGHT = 4096
POSTINGS = (
    "doc_id long, node long, size long, "
    "keys array<long>, reaches array<long>, probing array<boolean>"
)
PAIRS = "doc_id long, other_id long, intersection long, union long"

# A text is replicated for each cell it is compared with, so cells hold more texts than other tiles.
_CELL_DOCUMENT_WEIGHT = DOCUMENT_WEIGHT // 4
_TILES_PER_BATCH = 1024
# Maximum number of ids tracked per cell and posting list. Above this, fall back to the whole cell.
_FEW = 8
_CANDIDATE_CONDITION = """(own.first != other.last or own.last != other.first) and (own.probes or other.probes)
    and own.size <= other.reach and other.size <= own.reach"""


def build_postings_table(
    block: pa.RecordBatch,
    sizes: np.ndarray,
    row_idx: np.ndarray,
    keys: np.ndarray,
    reach: np.ndarray,
    is_probe: np.ndarray,
) -> pa.Table:
    """Build a ``POSTINGS`` table for a block, dropping rows that have no postings."""
    order = np.argsort(row_idx, kind="stable")
    counts = np.bincount(row_idx, minlength=len(block))
    columns = keys.view(np.int64), reach, is_probe
    lists = [
        to_list_array(column[order], lengths_to_offsets(counts)) for column in columns
    ]
    names = ["doc_id", "node", "size", "keys", "reaches", "probing"]
    return pa.table([block["doc_id"], block["node"], sizes, *lists], names).filter(
        counts > 0
    )


def assign_group_tiles(members: DataFrame, tile_weight: int) -> DataFrame:
    """Assign tiles per group (``circle``), given rows with ``doc_id``, ``size`` and ``centrality``.

    An oversized group is hash-partitioned into several tiles, salted by its group id, and its most
    central member is replicated to all of them. Single-tile groups with identical members are
    deduplicated.
    """
    groups = members.groupBy("circle").agg(
        F.ceil(F.sum(F.col("size") + DOCUMENT_WEIGHT) / tile_weight).alias("parts"),
        F.max(F.struct("centrality", "doc_id")).doc_id.alias("hub"),
        F.bit_xor(F.xxhash64("doc_id", "centrality")).alias("membership"),
        F.count("*").alias("n"),
    )
    groups = checkpoint(
        groups.where("n > 1")
        .groupBy(
            F.when(F.col("parts") > 1, F.col("circle")).otherwise(F.col("membership"))
        )
        .agg(F.min(F.struct("circle", "parts", "hub")).alias("first"))
        .select("first.*")
    )
    non_hubs = join_skewed(members, groups, "circle", "doc_id").where("doc_id != hub")
    non_hubs = non_hubs.withColumn(
        "part", F.pmod(F.xxhash64("circle", "doc_id"), "parts")
    )
    hubs = explode_range(groups, F.lit(0), F.col("parts") - 1, "part")
    tile = F.xxhash64("circle", F.col("part").cast("long")).alias("tile")
    return non_hubs.select("doc_id", tile).union(hubs.select("hub", tile))


def assign_posting_tiles(sets: DataFrame, tile_weight: int) -> DataFrame:
    """Assign tiles covering every candidate pair in ``sets``, which has the ``POSTINGS`` schema.

    Each set belongs to one *cell* and each tile is a pair of cells, so two sets are compared once
    regardless of how many keys they share. Posting lists are self-joined at the cell level rather
    than the set level, and a list's largest component is never joined with itself. Each set is
    then sent only to the tiles where it may have a candidate.
    """
    candidates = _filter_candidate_postings(checkpoint(sets), tile_weight)
    if candidates.isEmpty():
        return candidates.select("doc_id", F.col("key").alias("tile"))
    docs = _assign_cells(candidates, tile_weight)
    cell_pairs = _build_cell_pairs(
        join_on_id(candidates, docs.select("doc_id", "cell"), "doc_id")
    )
    by_id = cell_pairs.select(F.explode("few").alias("doc_id"), "tile")
    dense_cells = (
        cell_pairs.where(F.isnull("few")).groupBy("cell", "tile").agg(_merged("other"))
    )
    by_cell = join_skewed(docs, checkpoint(dense_cells), "cell", "doc_id").where(
        _CANDIDATE_CONDITION
    )
    return checkpoint(by_id.union(by_cell.select("doc_id", "tile")).distinct())


def verify_links(tiled_docs: DataFrame, rule: JaccardRule) -> DataFrame:
    """Compare the texts within each ``tile`` and return edges connecting the matching nodes."""

    def build_edges(nodes: np.ndarray, links: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(union_find(*nodes[links[:2]]))

    return _compare_within_tiles(
        tiled_docs, rule, build_edges, EDGE_SCHEMA, _TILES_PER_BATCH
    )


def verify_pairs(tiled_docs: DataFrame, rule: JaccardRule) -> DataFrame:
    """Like ``verify_links``, but return all matching node pairs as ``PAIRS``, smaller id first."""

    def build_pairs(nodes: np.ndarray, links: np.ndarray) -> pa.RecordBatch:
        left, right = np.sort(nodes[links[:2]], axis=0)
        names = ["doc_id", "other_id", "intersection", "union"]
        return pa.record_batch([left, right, *links[2:]], names).filter(left != right)

    return _compare_within_tiles(tiled_docs, rule, build_pairs, PAIRS, 1).distinct()


def _compare_within_tiles(
    tiled_docs: DataFrame,
    rule: JaccardRule,
    build_result: Callable[[np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
    tiles_per_batch: int,
) -> DataFrame:
    def iter_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_chunks(batch["text"])
        ):
            shingles, offsets = rule.sets(chunk["text"])
            shingle_sets = np.split(shingles, offsets[1:-1])
            yield from zip(
                chunk["tile"].to_pylist(), chunk["node"].to_pylist(), shingle_sets
            )

    def compare_tile(rows: Iterator[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
        _, nodes, shingle_sets = zip(*rows)
        return build_result(np.array(nodes), rule.links(shingle_sets))

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            compare_tile(rows) for _, rows in groupby(iter_rows(batches), itemgetter(0))
        )
        while buffered := list(islice(results, tiles_per_batch)):
            yield pa.concat_batches(buffered)

    by_tile = (
        tiled_docs.select("tile", "node", "text")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return by_tile.mapInArrow(compare_partition, schema)


def _filter_candidate_postings(sets: DataFrame, tile_weight: int) -> DataFrame:
    """Keep postings that may have a candidate; add their list's ``length`` and ``main`` component.

    The ``own`` and ``other`` structs each summarize a group of postings: the minimum (``first``)
    and maximum (``last``) component id, the minimum ``size``, the maximum ``reach``, and whether
    any posting is a probe (``probes``).
    """
    weights = sets.groupBy("node").agg(
        F.sum(F.col("size") + _CELL_DOCUMENT_WEIGHT).alias("mass")
    )
    oversized = checkpoint(weights.where(F.col("mass") > tile_weight))
    exploded = F.inline(F.arrays_zip("keys", "reaches", "probing")).alias(
        "key", "reach", "probes"
    )
    summary = F.expr("struct(node as first, node as last, size, reach, probes) as own")
    sets = join_skewed(sets, oversized, "node", "doc_id", "left")
    postings = sets.select("*", exploded).select("key", "doc_id", "mass", summary)
    main = F.max_by("own.first", "mass").alias("main")
    length = F.count("*").alias("length")
    key_stats = postings.groupBy("key").agg(_merged("own"), main, length)
    key_stats = checkpoint(
        key_stats.withColumn("other", F.col("own"))
        .where(_CANDIDATE_CONDITION)
        .drop("own")
    )
    return checkpoint(
        join_skewed(postings, key_stats, "key", "doc_id")
        .where(_CANDIDATE_CONDITION)
        .drop("other")
    )


def _assign_cells(postings: DataFrame, tile_weight: int) -> DataFrame:
    """Assign each ``doc_id`` to a ``cell``.

    An oversized component gets dedicated cells, and its neighbouring sets share separate cells.
    All remaining sets are grouped by their longest posting list.
    """
    top_key = F.max_by("key", F.struct("length", "key"))
    neighbour = F.max_by(
        "main", F.when(F.isnotnull("main"), F.struct("length", "main"))
    )
    is_oversized = F.count("mass") > 0
    group_key = F.xxhash64(
        is_oversized,
        F.coalesce(F.when(is_oversized, F.min("own.first")), neighbour, top_key),
    )
    docs = checkpoint(
        postings.groupBy("doc_id").agg(group_key.alias("family"), _merged("own"))
    )
    n_cells = F.ceil(F.sum(F.col("own.size") + _CELL_DOCUMENT_WEIGHT) / tile_weight)
    split_groups = checkpoint(
        docs.groupBy("family").agg(n_cells.alias("parts")).where("parts > 1")
    )
    cell = F.xxhash64("family", F.pmod(F.xxhash64("doc_id"), "parts")).alias("cell")
    docs = join_skewed(docs, split_groups, "family", "doc_id", "left")
    return checkpoint(docs.select("doc_id", "own", cell))


def _build_cell_pairs(postings: DataFrame) -> DataFrame:
    """Return one row per ``cell`` of each candidate cell pair in each posting list.

    Each row has the pair's ``tile``, a summary of the ``other`` cell's postings, and this cell's
    document ids in ``few`` (null if there are more than ``_FEW``).
    """
    doc_ids = F.collect_list("doc_id")
    is_main = F.col("own.first").eqNullSafe(F.col("main")).alias("is_main")
    cell_stats = checkpoint(
        postings.groupBy("key", "cell", is_main).agg(
            _merged("own"), F.when(F.size(doc_ids) <= _FEW, doc_ids).alias("few")
        )
    )
    match_flags = F.when(F.col("is_main"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    right = cell_stats.withColumn("for_main", F.explode(match_flags)).selectExpr(
        "xxhash64(key, for_main) as audience", "cell as other_cell", "own as other"
    )
    left = cell_stats.withColumn("audience", F.xxhash64("key", "is_main"))
    tile = F.xxhash64(F.least("cell", "other_cell"), F.greatest("cell", "other_cell"))
    cell_pairs = join_skewed(left, right, "audience", "cell").where(
        _CANDIDATE_CONDITION
    )
    return checkpoint(cell_pairs.select("cell", tile.alias("tile"), "other", "few"))


def _merged(name: str) -> Column:
    aggs = {
        "first": F.min,
        "last": F.max,
        "size": F.min,
        "reach": F.max,
        "probes": F.bool_or,
    }
    return F.struct(
        *(agg(f"{name}.{field}").alias(field) for field, agg in aggs.items())
    ).alias(name)
