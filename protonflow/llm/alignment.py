"""Token alignment between two tokenizers, A and B, e.g. for distillation or vocabulary transfer.

A text is split into *groups* at the byte offsets where both an A and a B token end. A *link* is a
pair of tokens with overlapping byte spans. Corpus-wide link counts give the best A id for each B id.

Each task works on Arrow columns with one row per token. Id lists are flattened along with their
parent indices, a per-document cumulative sum gives the token end offsets, a hash join on document
and end offset finds the groups, and ``Table.group_by`` counts the links. Spark sums these partial
counts, so even the most frequent id pair is shuffled only once per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from protonflow.llm.arrays import lengths_to_offsets, to_list_array
from protonflow.llm.texts import iter_chunks, select_id_and_text, slice_by_weight
from protonflow.llm.vocabularies import Vocabulary
from protonflow.operators.joins import broadcast_limit, join_lookup
from protonflow.sources.files import save
from protonflow.workspace import checkpoint, resolve_output_folder

_PAIR_COLUMNS = ["a_id", "b_id"]
_LINK_COLUMNS = ["link_a_ids", "link_b_ids", "link_counts"]
_ALIGNED_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "link_a_ids array<int>, link_b_ids array<int>, link_counts array<int>"
)
# Each distinct word is encoded once per batch, so larger batches avoid more repeated work.
_ENCODE_BATCH_BYTES = 2**23
_LINK_BATCH_SIZE = 2**21
# Two ids, a count and a flag.
_BYTES_PER_PAIR = 17


def align_tokens(
    docs: DataFrame, vocab_a: Vocabulary, vocab_b: Vocabulary
) -> DataFrame:
    """Tokenize each document with both vocabularies and align the tokens.

    Returns ``doc_id``, the counts ``n_a``, ``n_b``, ``n_groups`` and ``n_links``, and:

    - ``groups``: all token ids in order, e.g. ``a1,a2|b1;a3|b2,b3``; see ``parse_groups``.
    - ``link_a_ids``, ``link_b_ids`` and ``link_counts``: the linked id pairs and their counts.

    A space is prepended to the text before encoding. A text has no tokens if it is null, empty, or
    fails to round-trip through either vocabulary. Null ids and duplicate rows are preserved, other
    columns are ignored, and empty input returns no rows. No shuffle is needed. Texts are never
    split, and each needs about 100 times its size in memory.
    """

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_strings = pa.array(
            np.arange(max(len(vocab_a.token_bytes), len(vocab_b.token_bytes)))
        ).cast("string")
        chunks = (
            batch[rows]
            for batch in batches
            for rows in iter_chunks(batch["text"], _ENCODE_BATCH_BYTES)
        )
        for chunk in chunks:
            prefixed = pc.binary_join_element_wise(
                " ", chunk["text"].cast("string"), ""
            )
            a_ids = vocab_a.encode(prefixed)
            b_ids = vocab_b.encode(prefixed)
            for rows in iter_chunks(prefixed):
                texts = prefixed[rows]
                round_trips = pc.and_(
                    vocab_a.spells(a_ids[rows], texts),
                    vocab_b.spells(b_ids[rows], texts),
                )
                is_valid = pc.and_(round_trips, pc.not_equal(texts, " "))
                tokens = _build_token_table(
                    a_ids[rows], is_valid, vocab_a
                ), _build_token_table(b_ids[rows], is_valid, vocab_b)
                yield _align_batch(chunk["doc_id"][rows], *tokens, id_strings)

    return select_id_and_text(docs).mapInArrow(align_partition, _ALIGNED_SCHEMA)


def parse_groups(groups: Column | str = "groups") -> Column:
    """Parse ``groups`` from ``align_tokens`` into an array of (``a_ids``, ``b_ids``) structs."""

    def parse_group(group: Column) -> Column:
        sides = (F.split(F.substring_index(group, "|", side), ",") for side in (1, -1))
        return F.struct(*sides).cast("struct<a_ids array<int>, b_ids array<int>>")

    return F.transform(F.array_remove(F.split(groups, ";"), ""), parse_group)


def count_links(aligned: DataFrame) -> DataFrame:
    """Return the link ``count`` for each (``a_id``, ``b_id``) pair across all aligned rows.

    ``is_best`` flags the highest count for each B id, including ties. The number of rows per B id
    is bounded by the size of vocabulary A, regardless of corpus size.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for _, links in _flatten_links(batches):
            links = pa.concat_tables([*buffer, links.drop_columns("doc")])
            buffer = [_sum_by(links, _PAIR_COLUMNS, ["n"])]
            if len(buffer[0]) > _LINK_BATCH_SIZE:
                yield from buffer.pop().to_batches()
        yield from (batch for table in buffer for batch in table.to_batches())

    partial_counts = aligned.select(*_LINK_COLUMNS).mapInArrow(
        count_partition, "a_id int, b_id int, n long"
    )
    max_count = F.max("count").over(Window.partitionBy("b_id"))
    totals = partial_counts.groupBy(*_PAIR_COLUMNS).agg(F.sum("n").alias("count"))
    return totals.withColumn("is_best", F.col("count") == max_count)


def score_links(aligned: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Replace the link columns with link frequency scores, preserving all other columns.

    ``n_best`` is the number of a row's links flagged ``is_best``, and ``count_sum`` is the sum of
    the counts of all its links. Counts are looked up in ``counts`` (0 for missing pairs), which is
    computed from ``aligned`` if omitted. The input is materialized first to avoid tokenizing twice;
    drop ``groups`` beforehand if it is not needed. The counts are broadcast if they fit within the
    broadcast limit; otherwise a shuffle join is used.
    """
    spark = aligned.sparkSession
    aligned = save(aligned, resolve_output_folder(spark, "aligned-tokens"))
    counts = checkpoint(count_links(aligned) if counts is None else counts)
    if counts.count() * _BYTES_PER_PAIR > broadcast_limit(spark):
        return _score_with_shuffle_join(aligned, counts)
    broadcast_counts = spark.sparkContext.broadcast(
        counts.select(*_PAIR_COLUMNS, "count", "is_best").toArrow()
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, links in _flatten_links(batches):
            links = links.join(
                broadcast_counts.value,
                _PAIR_COLUMNS,
                join_type="inner",
                use_threads=False,
            )
            metrics = {
                "n_best": pc.if_else(links["is_best"], links["n"], 0),
                "count_sum": pc.multiply_checked(links["count"], links["n"]),
            }
            sums = _sum_by(
                pa.table({"doc": links["doc"], **metrics}), ["doc"], list(metrics)
            )
            sums = sums.take(pc.index_in(np.arange(len(docs)), sums["doc"]))
            for name in metrics:
                docs = docs.append_column(
                    name, sums[name].combine_chunks().fill_null(0)
                )
            yield docs

    schema = (
        aligned.drop(*_LINK_COLUMNS)
        .schema.add("n_best", "long")
        .add("count_sum", "long")
    )
    return aligned.mapInArrow(score_partition, schema)


def _score_with_shuffle_join(saved_df: DataFrame, counts: DataFrame) -> DataFrame:
    # Ids may be duplicated or null, so key on file name and row index, which survive task retries.
    row_key = F.struct(F.xxhash64("_metadata.file_name"), "_metadata.row_index")
    keyed_df = saved_df.withColumn("_row", row_key)
    links = keyed_df.select(
        "_row", F.inline(F.arrays_zip(*_LINK_COLUMNS)).alias(*_PAIR_COLUMNS, "n")
    )
    sums = (
        join_lookup(links, counts, _PAIR_COLUMNS, broadcast=False)
        .groupBy("_row")
        .agg(
            F.sum(F.when(F.col("is_best"), F.col("n"))).alias("n_best"),
            F.sum(F.col("n") * F.col("count")).alias("count_sum"),
        )
    )
    scored_df = keyed_df.drop(*_LINK_COLUMNS).join(sums, "_row", "left").drop("_row")
    return scored_df.fillna(0, ["n_best", "count_sum"])


def _build_token_table(
    ids: pa.Array, is_valid: pa.Array, vocab: Vocabulary
) -> pa.Table:
    """Return one row per token of the valid texts: ``doc``, ``id`` and a (doc, end) join ``key``."""
    doc_idx = pc.list_parent_indices(ids)
    flat_ids = pc.list_flatten(ids)
    sizes = pc.binary_length(vocab.token_bytes).take(flat_ids).cast("int64")
    offsets = pc.cumulative_sum(pa.concat_arrays([pa.array([0]), sizes]))
    doc_offsets = offsets.take(pc.subtract(ids.offsets, ids.offsets[0]))
    ends = pc.subtract(offsets[1:], doc_offsets.take(doc_idx))
    tokens = pa.table(
        {
            "doc": doc_idx,
            "id": flat_ids,
            "key": pc.add(pc.shift_left(doc_idx, 32), ends),
        }
    )
    return (
        tokens
        if is_valid.true_count == len(is_valid)
        else tokens.filter(is_valid.take(doc_idx))
    )


def _align_batch(
    doc_ids: pa.Array, a_tokens: pa.Table, b_tokens: pa.Table, id_strings: pa.Array
) -> pa.RecordBatch:
    def count_per_doc(table: pa.Table) -> np.ndarray:
        return np.diff(np.searchsorted(table["doc"], np.arange(len(doc_ids) + 1)))

    def format_group_ids(tokens: pa.Table, last_indices: np.ndarray) -> pa.Array:
        ids = id_strings.take(tokens["id"].combine_chunks())
        return pc.binary_join(to_list_array(ids, np.append(0, last_indices + 1)), ",")

    a_ends = pa.table({"key": a_tokens["key"], "a_last": np.arange(len(a_tokens))})
    b_ends = pa.table({"key": b_tokens["key"], "b_last": np.arange(len(b_tokens))})
    common_ends = a_ends.join(b_ends, "key", join_type="inner", use_threads=False)
    a_last = np.sort(common_ends["a_last"])
    b_last = np.sort(common_ends["b_last"])
    n_groups = count_per_doc(a_tokens.select(["doc"]).take(a_last))
    sides = format_group_ids(a_tokens, a_last), format_group_ids(b_tokens, b_last)
    groups = to_list_array(
        pc.binary_join_element_wise(*sides, "|"), lengths_to_offsets(n_groups)
    )

    links = _build_link_table(a_tokens, b_tokens)
    link_counts = links.group_by(["doc", *_PAIR_COLUMNS], use_threads=False).aggregate(
        [([], "count_all")]
    )
    link_counts = link_counts.sort_by("doc").combine_chunks()
    link_arrays = [
        link_counts[name].combine_chunks().cast("int32")
        for name in (*_PAIR_COLUMNS, "count_all")
    ]
    offsets = lengths_to_offsets(count_per_doc(link_counts))
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_a": count_per_doc(a_tokens),
            "n_b": count_per_doc(b_tokens),
            "n_groups": n_groups,
            "n_links": count_per_doc(links),
            "groups": pc.binary_join(groups, ";"),
            **{
                name: to_list_array(values, offsets)
                for name, values in zip(_LINK_COLUMNS, link_arrays)
            },
        }
    )


def _build_link_table(a_tokens: pa.Table, b_tokens: pa.Table) -> pa.Table:
    """Return one link per distinct end offset: the first A and B tokens ending at or after it."""
    keys = np.concatenate([a_tokens["key"], b_tokens["key"]])
    order = np.argsort(keys, kind="stable")
    run_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    a_idx = lengths_to_offsets(order < len(a_tokens))[run_starts]
    columns = [
        a_tokens["doc"].take(a_idx),
        a_tokens["id"].take(a_idx),
        b_tokens["id"].take(run_starts - a_idx),
    ]
    return pa.table(columns, ["doc", *_PAIR_COLUMNS])


def _flatten_links(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Table]]:
    """Yield each chunk without its link columns, plus its exploded links (``doc``, ids, ``n``)."""
    for batch in batches:
        for rows in slice_by_weight(
            pc.list_value_length(batch["link_counts"]).to_numpy(), _LINK_BATCH_SIZE
        ):
            docs = batch[rows]
            a_id, b_id, n = (pc.list_flatten(docs[name]) for name in _LINK_COLUMNS)
            columns = [
                pc.list_parent_indices(docs["link_counts"]),
                a_id,
                b_id,
                n.cast("int64"),
            ]
            yield docs.drop_columns(_LINK_COLUMNS), pa.table(
                columns, ["doc", *_PAIR_COLUMNS, "n"]
            )


def _sum_by(table: pa.Table, key_cols: list[str], value_cols: list[str]) -> pa.Table:
    sums = table.group_by(key_cols, use_threads=False).aggregate(
        [(name, "sum") for name in value_cols]
    )
    return sums.rename_columns({f"{name}_sum": name for name in value_cols})
