"""Stupid backoff language-model scoring (Brants et al., 2007) via a join with n-gram counts.

A word's score is the count of its longest known n-gram divided by the count of that n-gram's
context, multiplied by ``backoff`` for each dropped context word. An out-of-vocabulary word backs
off once more, to 1 / (total words + 1). Text is split on ASCII whitespace and A-Z is lowercased.

No model has to fit in memory. N-grams from all documents are counted in hash-partitioned shards,
the exploded n-grams are joined with the counts in each shard, and log scores are summed per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from protonflow.llm.arrays import (
    lengths_to_offsets,
    hash_combine,
    distinct,
    lengths_to_segment_ids,
    concat_ranges,
)
from protonflow.llm.blocks import (
    BLOCK_BYTES,
    DocumentBlocks,
    KeyCounts,
    KeySpace,
    read_counts,
)
from protonflow.llm.texts import iter_chunks, sanitise_text, hash_words

_SCORES_SCHEMA = (
    "doc_id long, n_words long, n_backed_off long, n_unknown long, log10_score double"
)


def count_ngrams(docs: DataFrame, order: int = 3) -> DataFrame:
    """Count the n-grams of a reference corpus, returning ``n``, ``hash`` and ``count`` for each.

    N-grams do not cross document boundaries. The row with ``n`` = 0 holds the total word count.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            b["text"][rows]
            for b in batches
            for rows in iter_chunks(b["text"], BLOCK_BYTES)
        ):
            for n, (_, hashes) in enumerate(_iter_ngram_hashes(*_words(texts), order)):
                hashes, counts = distinct(hashes.view(np.int64))
                lengths = np.full(len(hashes), n, np.int32)
                yield pa.record_batch({"n": lengths, "hash": hashes, "count": counts})

    texts = docs.select(sanitise_text().alias("text"))
    partial_counts = texts.mapInArrow(count_partition, "n int, hash long, count long")
    return partial_counts.groupBy("n", "hash").agg(F.sum("count").alias("count"))


def score_documents(
    docs: DataFrame,
    counts: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each document against ``counts`` from ``count_ngrams``, or leave-one-out if omitted.

    Leave-one-out scoring excludes a document's own counts so that it cannot predict itself. Returns
    ``doc_id``, the word counts ``n_words``, ``n_backed_off`` and ``n_unknown``, the summed
    ``log10_score`` and ``perplexity``. A text's first words use the available context without penalty.

    Null text is treated as empty. A document with no words has score 0 and null perplexity. Null ids
    are preserved, and duplicate rows are separate documents that contribute to each other's counts.
    Empty input returns no rows. A text longer than ``block_bytes`` is not split, so its task needs
    memory proportional to its length.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be at least 1, and backoff in (0, 1]")
    blocks = DocumentBlocks(docs, block_bytes)
    leave_one_out = counts is None
    key_space = blocks.key_space(max(block_bytes // order, 1))
    if not leave_one_out:
        key_space = KeySpace(63, key_space.shards + 16 * counts.count() // block_bytes)

    def count_block_ngrams(block: pa.RecordBatch) -> Iterator[KeyCounts]:
        for _, hashes in _iter_ngram_hashes(*_words(block["text"]), order):
            keys, occurrences = distinct(key_space.keys(hashes))
            yield keys, occurrences * leave_one_out

    def score_block(
        _: int, block: pa.RecordBatch, responses: Iterator[list[np.ndarray]]
    ) -> pa.Table:
        requested_keys = [keys for keys, _ in count_block_ngrams(block)]
        offsets = lengths_to_offsets([len(keys) for keys in requested_keys])
        count_tables = list(
            zip(
                requested_keys,
                np.split(read_counts(responses, offsets[-1]), offsets[1:-1]),
            )
        )
        results = []
        for chunk in (block[rows] for rows in iter_chunks(block["text"])):
            word_hashes, n_words = hash_words(chunk["text"])
            ngram_counts = _lookup_ngram_counts(
                word_hashes, n_words, count_tables, key_space, leave_one_out
            )
            sums = _sum_scores(ngram_counts, n_words, backoff)
            results.append(pa.record_batch({"doc_id": chunk["doc_id"], **sums}))
        return pa.Table.from_batches(results)

    scores = blocks.join(
        blocks.count_keys(count_block_ngrams, key_space, counts),
        score_block,
        _SCORES_SCHEMA,
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    )


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    word_hashes, n_words = zip(
        *(hash_words(texts[rows]) for rows in iter_chunks(texts))
    )
    return np.concatenate(word_hashes), np.concatenate(n_words)


def _iter_ngram_hashes(
    word_hashes: np.ndarray, n_words: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 0 to ``order``, yield a mask of words that end an n-gram, and the n-gram hashes."""
    context_len = np.minimum(
        concat_ranges(np.zeros_like(n_words), n_words), order
    ).astype(np.int16)
    yield context_len >= 0, np.zeros_like(word_hashes)
    hashes = word_hashes
    for n in range(1, order + 1):
        yield context_len >= n - 1, hashes[context_len >= n - 1]
        hashes = hash_combine(np.roll(hashes, 1), word_hashes) if n < order else hashes


def _lookup_ngram_counts(
    word_hashes: np.ndarray,
    n_words: np.ndarray,
    count_tables: list[KeyCounts],
    key_space: KeySpace,
    leave_one_out: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Like ``_iter_ngram_hashes``, but yield n-gram counts looked up in one table per n."""
    doc_idx = lengths_to_segment_ids(n_words)
    ngrams = _iter_ngram_hashes(word_hashes, n_words, len(count_tables) - 1)
    for (end_mask, hashes), (table_keys, totals) in zip(ngrams, count_tables):
        keys, inverse = np.unique(key_space.keys(hashes), return_inverse=True)
        counts = totals[np.searchsorted(table_keys, keys)][inverse]
        if leave_one_out:
            doc_keys = doc_idx[end_mask] * len(keys) + inverse
            _, inverse, doc_counts = np.unique(
                doc_keys, return_inverse=True, return_counts=True
            )
            counts -= doc_counts[inverse]
        yield end_mask, counts


def _sum_scores(
    ngram_counts: Iterator[tuple[np.ndarray, np.ndarray]],
    n_words: np.ndarray,
    backoff: float,
) -> dict[str, np.ndarray]:
    _, corpus_size = next(ngram_counts)
    _, counts = next(ngram_counts)
    is_unknown = counts == 0
    scores = np.where(is_unknown, backoff, counts) / (corpus_size + is_unknown)
    for end_mask, next_counts in ngram_counts:
        context_counts = np.maximum(np.roll(counts, 1)[end_mask], 1)
        scores[end_mask] = np.where(
            next_counts > 0, next_counts / context_counts, backoff * scores[end_mask]
        )
        counts[end_mask] = next_counts
    doc_idx = lengths_to_segment_ids(n_words)
    return {
        "n_words": n_words,
        "n_backed_off": np.bincount(doc_idx[counts == 0], minlength=len(n_words)),
        "n_unknown": np.bincount(doc_idx[is_unknown], minlength=len(n_words)),
        "log10_score": np.bincount(doc_idx, np.log10(scores), len(n_words)).astype(
            np.float64
        ),
    }
