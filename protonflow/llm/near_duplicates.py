"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute each text's shingle set digest and SuperMinHash LSH bands in a single pass.
2. Deduplicate identical sets: link them to the lowest ``doc_id`` and continue with only that one.
3. Make the lowest ``doc_id`` in each LSH bucket its *leader*. Group each leader and the members of
   its buckets into one or more bounded-size *tiles*, and compare the full sets within each tile.
4. A bucket is resolved if it fits in one tile or now forms a single component. Members of other
   buckets go through an exact prefix and positional filter, and the remaining candidates are
   verified. This loses no links and avoids comparing pages that only share a template.
5. Compute connected components from the verified links using union-find.

Only candidate texts are shuffled, and each tile returns a spanning forest instead of all pairs. In
a very large cluster, each member is compared against one tile rather than the whole cluster.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from protonflow.llm.arrays import hash_combine, to_list_array
from protonflow.llm.components import connected_components, with_component
from protonflow.llm.jaccard import JaccardRule
from protonflow.llm.prefix_filter import build_prefix_postings
from protonflow.llm.superminhash import build_shingle_sets, compute_signatures
from protonflow.llm.tables import join_on_id
from protonflow.llm.texts import select_id_and_text, map_texts, select_id_and_fields
from protonflow.llm.tiles import (
    DOCUMENT_WEIGHT,
    TILE_WEIGHT,
    verify_links,
    assign_posting_tiles,
)
from protonflow.operators.joins import join_skewed
from protonflow.workspace import checkpoint

_COPIES_PER_BUNDLE = 256


@dataclass(frozen=True)
class MinHashConfig(JaccardRule):
    """Similarity criteria and LSH parameters for near-duplicate detection.

    Each band has ``band_rows`` rows. The band count is chosen so that a pair at the ``threshold``
    shares no band with probability at most ``miss_rate``. ``tile_weight`` limits the number of
    shingles that a task compares at once.
    """

    band_rows: int = 6
    miss_rate: float = 1e-6
    tile_weight: int = TILE_WEIGHT

    def __post_init__(self) -> None:
        super().__post_init__()
        if not 0 < self.miss_rate < 1:
            raise ValueError("miss_rate must lie in (0, 1)")

    @property
    def bands(self) -> int:
        miss_per_band = max(1 - self.threshold**self.band_rows, self.miss_rate)
        return math.ceil(math.log(self.miss_rate, miss_per_band))


def group_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Texts are split on ASCII whitespace, and A-Z is lowercased. ``component_id`` is the lowest id in
    the connected component, and that document is kept. Null texts and texts without words are never
    linked. Neither are rows with a null id, which are kept with a null component. Rows that share
    an id are treated as one document with the links of all its texts. Empty input returns no rows.
    The threshold is inclusive. Each text is processed whole and needs about 15 times its size in
    memory.
    """
    sketches = _compute_sketches(docs, config)
    shingle_counts = sketches.select("doc_id", "n_shingles")
    roots = _find_component_roots(docs, sketches, config)
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return with_component(shingle_counts, roots, "component_id").withColumn(
        "kept", is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` marks as kept, with all input columns.

    The result is also deduplicated on ``doc_id`` and ``text``.
    """
    sketches = _compute_sketches(docs, config)
    ids_to_drop = _find_component_roots(docs, sketches, config).select(
        F.col("node").alias("doc_id")
    )
    retained_docs = join_on_id(docs, ids_to_drop, "doc_id", "left_anti")
    repeated_ids = checkpoint(
        sketches.groupBy("doc_id").count().where("count > 1").drop("count")
    )
    if repeated_ids.isEmpty():
        return retained_docs
    deduped_docs = join_on_id(
        retained_docs, repeated_ids, "doc_id", "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return join_on_id(retained_docs, repeated_ids, "doc_id", "left_anti").union(
        deduped_docs
    )


def _compute_sketches(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    n_bands = config.bands
    band_rows = config.band_rows

    def sketch_batch(texts: pa.Array) -> dict[str, object]:
        shingles, offsets = build_shingle_sets(texts, config.shingle_words)
        bands = compute_signatures(shingles, offsets, n_bands * band_rows).reshape(
            -1, band_rows
        )
        buckets = hash_combine(np.tile(np.arange(n_bands), len(texts)), *bands.T).view(
            np.int64
        )
        shingle_sets = np.split(shingles, offsets[1:-1])
        return {
            "n_shingles": np.diff(offsets),
            "digest": [
                hashlib.blake2b(s, digest_size=16).digest() for s in shingle_sets
            ],
            "buckets": to_list_array(buckets, np.arange(len(offsets)) * n_bands),
        }

    schema = "n_shingles long, digest binary, buckets array<long>"
    return checkpoint(
        select_id_and_fields(docs, map_texts(sketch_batch, schema, chunk_bytes=2**20))
    )


def _find_component_roots(
    docs: DataFrame, sketches: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return ``node`` and ``root`` for every document that is not the root of its component."""
    valid_sketches = sketches.where(F.isnotnull("doc_id") & (F.col("n_shingles") > 0))
    distinct_sets = checkpoint(
        valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("root"),
            F.max("doc_id").alias("last"),
            (F.first("n_shingles") + DOCUMENT_WEIGHT).alias("weight"),
            F.first("buckets").alias("buckets"),
        )
    )
    duplicate_digests = distinct_sets.where(F.col("last") > F.col("root")).select(
        "digest", "root"
    )
    node_digests = valid_sketches.select("digest", F.col("doc_id").alias("node"))
    exact_links = join_skewed(node_digests, duplicate_digests, "digest", "node").select(
        "node", "root"
    )

    members = _find_shared_buckets(distinct_sets)
    tiles, split_leaders = _build_leader_tiles(members, config.tile_weight)
    links = verify_links(_with_texts(docs, tiles), config)
    roots = checkpoint(connected_components(links.union(exact_links)))
    if split_leaders.isEmpty():
        return roots

    members = join_skewed(members, split_leaders, "leader", "doc_id", "left_semi")
    unresolved = _find_unresolved_bucket_members(with_component(members, roots, "node"))
    if unresolved.isEmpty():
        return roots
    texts = checkpoint(
        join_on_id(select_id_and_text(docs), unresolved, "doc_id").distinct()
    )
    tiles = assign_posting_tiles(
        build_prefix_postings(texts, config), config.tile_weight
    )
    prefix_links = checkpoint(verify_links(join_on_id(texts, tiles, "doc_id"), config))
    if prefix_links.isEmpty():
        return roots
    return checkpoint(connected_components(roots.union(prefix_links)))


def _find_shared_buckets(distinct_sets: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc_id``, ``weight`` and ``leader`` for buckets with multiple members."""
    members = distinct_sets.selectExpr(
        "explode(buckets) as bucket", "root as doc_id", "weight"
    )
    bucket_size = F.count("*").alias("n")
    leaders = members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), bucket_size
    )
    leaders = checkpoint(leaders.where(F.col("n") > 1).drop("n"))
    return checkpoint(join_skewed(members, leaders, "bucket", "doc_id"))


def _build_leader_tiles(
    members: DataFrame, tile_weight: int
) -> tuple[DataFrame, DataFrame]:
    """Return tile assignments for each leader's group, and the leaders that span multiple tiles."""
    leader_groups = checkpoint(members.select("leader", "doc_id", "weight").distinct())
    tile_counts = leader_groups.groupBy("leader").agg(
        F.ceil(F.sum("weight") / tile_weight).alias("parts")
    )
    tile_counts = checkpoint(tile_counts.where(F.col("parts") > 1))
    n_tiles = F.coalesce("parts", F.lit(1))
    is_leader = F.col("doc_id") == F.col("leader")
    salt = F.when(is_leader, F.col("copy")).otherwise(
        F.pmod(F.xxhash64("doc_id"), n_tiles)
    )
    tiles = (
        join_skewed(leader_groups, tile_counts, "leader", "doc_id", "left")
        .transform(_replicate_rows, F.when(is_leader, n_tiles).otherwise(1))
        .withColumn("tile", F.xxhash64("leader", salt))
    )
    return tiles, tile_counts.select("leader")


def _find_unresolved_bucket_members(members: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``node`` (its component) for members of multi-component buckets."""
    members = checkpoint(members.select("bucket", "doc_id", "node"))
    buckets = members.groupBy("bucket").agg(
        (F.min("node") < F.max("node")).alias("unsettled")
    )
    buckets = checkpoint(buckets.where("unsettled").select("bucket"))
    members = join_skewed(members, buckets, "bucket", "doc_id", "left_semi")
    return checkpoint(members.select("doc_id", "node").distinct())


def _replicate_rows(rows: DataFrame, times: Column) -> DataFrame:
    """Replicate rows, indexed by ``copy``. Consecutive replicas share a bounded-size ``bundle``."""
    bundle_starts = F.sequence(
        F.lit(0).cast("long"), times - 1, F.lit(_COPIES_PER_BUNDLE)
    )
    copy_indices = F.sequence(
        "bundle", F.least(F.col("bundle") + _COPIES_PER_BUNDLE, times) - 1
    )
    return rows.withColumn("bundle", F.explode(bundle_starts)).withColumn(
        "copy", F.explode(copy_indices)
    )


def _with_texts(docs: DataFrame, tiles: DataFrame) -> DataFrame:
    """Join texts to tiles, distributing each text by bundle before exploding it to limit skew."""
    tiles_by_bundle = tiles.groupBy("doc_id", "bundle").agg(
        F.collect_list("tile").alias("tiles")
    )
    return (
        join_on_id(select_id_and_text(docs), checkpoint(tiles_by_bundle), "doc_id")
        .dropDuplicates(["doc_id", "bundle", "text"])
        .select(F.explode("tiles").alias("tile"), F.col("doc_id").alias("node"), "text")
    )
