"""Connected components by union-find within partitions and pointer jumping between them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from protonflow.llm.tables import join_on_id
from protonflow.operators.joins import join_skewed
from protonflow.workspace import checkpoint

EDGE_SCHEMA = "node long, root long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest id in its component. Roots have no row.

    ``edges`` has the same two columns and is undirected. Tasks process one batch at a time.
    """
    while True:
        star_edges = checkpoint(
            partition_edges_by_node(edges).mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        unconverged = checkpoint(_find_unconverged_nodes(star_edges))
        if unconverged.isEmpty():
            return star_edges.distinct()
        shortcut_edges = join_skewed(star_edges, unconverged, "root", "node", "left")
        shortcut_edges = shortcut_edges.select(
            "node", F.coalesce("lowest", "root").alias("root")
        )
        edges = shortcut_edges.union(unconverged.select("highest", "lowest"))


def with_component(df: DataFrame, roots: DataFrame, output_col: str) -> DataFrame:
    """Add each ``doc_id``'s component id, using the ``roots`` from ``connected_components``."""
    df = join_on_id(df, roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return df.withColumn(output_col, F.coalesce("root", "doc_id")).drop("root")


def partition_edges_by_node(edges: DataFrame) -> DataFrame:
    """Return edges with the same connectivity, partitioned and sorted by ``node``, the larger id.

    Each batch is contracted first, so even a high-degree node is shuffled only once per batch.
    """
    return (
        edges.mapInArrow(_contract_edges, EDGE_SCHEMA)
        .repartition("node")
        .sortWithinPartitions("node")
    )


def union_find(src: np.ndarray, dst: np.ndarray) -> dict[str, np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = parent != np.arange(len(nodes))
    return {"node": nodes[has_parent], "root": nodes[parent[has_parent]]}


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            union_find(batch["node"].to_numpy(), batch["root"].to_numpy())
        )


def _find_unconverged_nodes(star_edges: DataFrame) -> DataFrame:
    """Return the nodes that point to multiple roots, or have both a parent and children."""
    as_node = F.struct(F.col("node").alias("root"), F.col("root").alias("target"))
    as_root = F.struct(F.col("root"), F.lit(None).cast("long").alias("target"))
    return (
        star_edges.select(F.inline(F.array(as_node, as_root)))
        .groupBy("root")
        .agg(
            F.min("target").alias("lowest"),
            F.max("target").alias("highest"),
            F.bool_or(F.isnull("target")).alias("has_children"),
        )
        .where("lowest is not null and (has_children or lowest < highest)")
        .drop("has_children")
    )
