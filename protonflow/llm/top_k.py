"""Exact top-k search by inner product, with distributed histogram selection.

Every query is scored against every candidate, block by block, without sorting or shuffling the
scores. Each pass aggregates a histogram per query and narrows its range to the bin containing the
k-th highest score, until that score is known. A final pass filters on that threshold.

Ranges and histograms are DataFrames, so each pass handles all queries without collecting them to
the driver. Scores are integers, so the result is exact and deterministic on any cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from protonflow.llm.blocks import compress, decompress
from protonflow.llm.texts import slice_by_weight
from protonflow.operators.joins import broadcast_limit
from protonflow.operators.ordering import top_per_group
from protonflow.sources.files import create_local_dataframe
from protonflow.workspace import checkpoint

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
_BIN_BITS = 8
_SCORES_PER_BATCH = 2**19
_COMPONENTS_PER_BLOCK = 2**20
# Per-query overhead, excluding the vector.
_BYTES_PER_QUERY = 40
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
# At or above this magnitude, every double is an integer, but not every integer is representable.
_EXACT_DOUBLE_LIMIT = 2.0**52


class _ScoreBatch(NamedTuple):
    """A batch of queries with their ranges, ascending candidate ids and one score row per query."""

    queries: pa.RecordBatch
    ids: np.ndarray
    values: np.ndarray
    allowed: np.ndarray
    clipped: np.ndarray | bool

    def column(self, name: str) -> np.ndarray:
        return self.queries[name].to_numpy()[:, None]


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize each component x of ``embedding`` to ``floor(scale * x)``, stored as a double.

    Returns ``vec_id`` and ``vector``. Rows are dropped only if the id or vector is null, or a
    component is null or not finite.
    """

    def quantize_value(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < _EXACT_DOUBLE_LIMIT, F.floor(scaled)).otherwise(
            scaled
        )

    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    return embeddings.where(F.isnotnull("vec_id") & is_finite).select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", quantize_value).alias("vector"),
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, query_block: int = 4096
) -> DataFrame:
    """Return the top ``k`` matches per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs use the output format of ``quantize``. Ranks start at 1 and ties are broken by the
    smaller id. A query with fewer than ``k`` candidates returns all of them. Candidates with the
    query's own id are excluded. Query rows are deduplicated; candidate rows are not. Shorter
    vectors are zero-padded, and empty input gives no rows. Vectors may have any magnitude; an
    ``OverflowError`` is raised only if a score in the result does not fit in 64 bits.

    Candidates are never shuffled. Queries are grouped into blocks of about ``query_block`` rows,
    which are broadcast if small enough and otherwise read directly from shared storage.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    queries = queries.select("vec_id", "vector").distinct()
    queries = checkpoint(queries.withColumn("query", F.monotonically_increasing_id()))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    total_size = F.sum(F.size("vector") * 8 + _BYTES_PER_QUERY)
    n_queries, max_query_norm, n_bytes = queries.agg(
        F.count("*"), F.max(norm), total_size
    ).first()
    candidates = checkpoint(_build_candidate_blocks(candidates))
    (max_candidate_norm,) = candidates.agg(F.max("longest")).first()
    if max_candidate_norm is None or not n_queries:
        return create_local_dataframe(spark, [], _RESULT_SCHEMA)

    n_blocks = math.ceil(n_queries / query_block)
    broadcast = n_bytes <= broadcast_limit(spark)
    score_bound = max(max_query_norm, 1) * max(max_candidate_norm, 1) * (1 + 1e-9)
    bits = int(min(score_bound, _HIGHEST)).bit_length() + 1
    # Invariant: the k-th score is the ``wanted``-th highest in [low, low + 2 ** bits).
    initial = {"low": -(2 ** (bits - 1)), "wanted": k}
    queries = queries.withColumns(
        {name: F.lit(value).cast("long") for name, value in initial.items()}
    )
    while bits:
        pairs = _cross_join_blocks(queries, candidates, n_blocks, broadcast)
        shift = max(bits - _BIN_BITS, 0)
        histograms = _build_score_histograms(pairs, shift, 2 ** (bits - shift))
        queries = checkpoint(_narrow_score_ranges(queries, histograms, shift))
        bits = shift
    return _select_top_k(
        _cross_join_blocks(queries, candidates, n_blocks, broadcast), k
    )


def _build_candidate_blocks(candidates: DataFrame) -> DataFrame:
    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_dims = pc.list_value_length(batch["vector"]).to_numpy().max(initial=0)
            for rows in slice_by_weight(
                np.full(len(batch), n_dims + 1), _COMPONENTS_PER_BLOCK
            ):
                block = batch[rows].sort_by("vec_id")
                max_norm = np.hypot.reduce(
                    _to_matrix(block["vector"]), axis=1, initial=0
                ).max()
                yield pa.record_batch(
                    {"candidates": [compress(block)], "longest": [max_norm]}
                )

    schema = "candidates binary, longest double"
    return candidates.select("vec_id", "vector").mapInArrow(split_into_blocks, schema)


def _cross_join_blocks(
    queries: DataFrame, candidates: DataFrame, n_blocks: int, broadcast: bool
) -> DataFrame:
    """Cross join blocks of ``queries`` with blocks of ``candidates``, one row per block pair."""

    def serialize_block(key: tuple, rows: pa.Table) -> pa.Table:
        (block,) = rows.combine_chunks().to_batches()
        return pa.table({"block": [key[0]], "queries": [compress(block)]})

    blocks = queries.groupBy(F.pmod(F.hash("query"), F.lit(n_blocks)))
    blocks = blocks.applyInArrow(serialize_block, "block int, queries binary")
    if broadcast:
        block_ids = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
        pairs = candidates.withColumn("block", block_ids).join(
            F.broadcast(blocks), "block"
        )
    else:
        pairs = candidates.join(checkpoint(blocks).hint("shuffle_replicate_nl"))
    return pairs.select("queries", "candidates")


def _build_score_histograms(pairs: DataFrame, shift: int, n_bins: int) -> DataFrame:
    """Count in-range scores (``n``) per ``query`` and ``bin``, with bins ``2 ** shift`` wide.

    Each block emits only its highest bins, stopping once they contain at least ``wanted`` scores.
    """

    def count_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for scores in _score_block_pairs(batches):
            low = scores.column("low")
            n_rows = len(scores.queries)
            bins = (scores.values - low).view(np.uint64) >> shift
            in_range = scores.allowed & (scores.values >= low) & (bins < n_bins)
            flat_idx = (bins.view(np.int64) + np.arange(n_rows)[:, None] * n_bins)[
                in_range
            ]
            counts = np.bincount(flat_idx, minlength=n_rows * n_bins).reshape(
                n_rows, n_bins
            )
            n_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
            row, bin_idx = np.nonzero(
                (counts > 0) & (n_above < scores.column("wanted"))
            )
            columns = [scores.queries["query"].take(row), bin_idx, counts[row, bin_idx]]
            yield pa.record_batch(columns, ["query", "bin", "n"])

    partial_counts = pairs.mapInArrow(count_bins, "query long, bin long, n long")
    return partial_counts.groupBy("query", "bin").agg(F.sum("n").alias("n"))


def _narrow_score_ranges(
    queries: DataFrame, histograms: DataFrame, shift: int
) -> DataFrame:
    """Narrow each query's range to the bin of its last result; drop queries with no candidates."""
    window = Window.partitionBy("query").orderBy(F.desc("bin"))
    bins = histograms.withColumn("above", F.sum("n").over(window) - F.col("n"))
    bins = bins.groupBy("query").agg(
        F.collect_list(F.struct("bin", "above")).alias("bins")
    )
    cutoff = F.array_min(F.filter("bins", lambda entry: entry.above < F.col("wanted")))
    # The full range is wider than the maximum int64, so add the offset in halves to avoid overflow.
    half_width = (1 << shift) // 2
    low = (
        F.col("low")
        + cutoff.bin * half_width
        + cutoff.bin * ((1 << shift) - half_width)
    )
    narrowed = {"low": low, "wanted": F.col("wanted") - cutoff.above}
    return queries.join(bins, "query").withColumns(narrowed).drop("bins")


def _select_top_k(pairs: DataFrame, k: int) -> DataFrame:
    """Rank candidates at or above the k-th score. Each block emits only the smallest tied ids."""

    def filter_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for scores in _score_block_pairs(batches):
            is_tied = scores.allowed & (scores.values == scores.column("low"))
            is_above = scores.allowed & (scores.values > scores.column("low"))
            selected = is_above | (
                is_tied & (is_tied.cumsum(axis=1) <= scores.column("wanted"))
            )
            for row, column in np.argwhere(selected & scores.clipped):
                pair = f"{scores.queries['vec_id'][row]} and {scores.ids[column]}"
                raise OverflowError(
                    f"the score of vectors {pair} does not fit in 64 bits"
                )
            row, column = np.nonzero(selected)
            query_keys = scores.queries.select(["query", "vec_id"]).take(row)
            columns = [
                *query_keys.columns,
                scores.ids[column],
                scores.values[row, column],
            ]
            yield pa.record_batch(columns, ["query", "query_id", "vec_id", "score"])

    matches = pairs.mapInArrow(
        filter_scores, "query long, query_id long, vec_id long, score long"
    )
    ranked = top_per_group(matches, ["query"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _score_block_pairs(pairs: Iterator[pa.RecordBatch]) -> Iterator[_ScoreBatch]:
    for compressed_pair in (pair for batch in pairs for pair in zip(*batch.columns)):
        queries, candidates = map(decompress, compressed_pair)
        ids = candidates["vec_id"].to_numpy()
        vectors = _to_matrix(candidates["vector"])
        step = max(_SCORES_PER_BATCH // len(ids), 1)
        max_abs = float(np.abs(vectors).max(initial=0))
        for start in range(0, len(queries), step):
            chunk = queries[start : start + step]
            values, clipped = _compute_inner_products(
                _to_matrix(chunk["vector"]), vectors, max_abs
            )
            yield _ScoreBatch(
                chunk, ids, values, chunk["vec_id"].to_numpy()[:, None] != ids, clipped
            )


def _compute_inner_products(
    left: np.ndarray, right: np.ndarray, right_max_abs: float
) -> tuple[np.ndarray, np.ndarray | bool]:
    """Return the exact inner products, clipped to 64 bits, and a mask of the clipped entries."""
    n_dims = min(left.shape[1], right.shape[1])
    left, right = left[:, :n_dims], right[:, :n_dims]
    with np.errstate(over="ignore", invalid="ignore"):
        products = (left @ right.T).astype(np.int64)
        if np.abs(left).sum(axis=1).max() * right_max_abs < _EXACT_DOUBLE_LIMIT:
            return products, False
        upper_bound = np.abs(left) @ np.abs(right).T
        products = left.astype(np.int64) @ right.astype(np.int64).T
    clipped = np.zeros(products.shape, bool)
    for row, column in np.argwhere(upper_bound >= _HIGHEST / 2):
        exact = sum(int(x) * int(y) for x, y in zip(left[row], right[column]))
        products[row, column] = clamped = min(max(exact, _LOWEST), _HIGHEST)
        clipped[row, column] = clamped != exact
    return products, clipped


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    # Scaling can overflow a finite component to infinity.
    return np.nan_to_num(matrix, copy=False)
