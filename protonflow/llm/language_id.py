"""Language identification with a string kernel.

The blended-spectrum presence kernel counts the character n-grams of length up to ``MAX_NGRAM_SIZE``
shared by two texts, normalised to 1 for identical texts. A one-vs-rest ridge regression is fitted
for each language. The Nyström method restricts the solutions to combinations of a few landmark
texts, so training needs only fixed-size partial sums from each task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from protonflow.llm.tables import balanced_sample
from protonflow.llm.texts import (
    CHUNK_BYTES,
    CharacterTable,
    as_code_points,
    binary_lengths,
    fold_character,
    map_texts,
    select_id_and_fields,
    slice_by_weight,
    sanitise_text,
)
from protonflow.operators.ordering import top_per_group
from protonflow.workspace import checkpoint

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 4

_BUCKET_BITS = 15
_BUCKETS = 2**_BUCKET_BITS
_ROWS_PER_MATRIX = 128
_TRAINING_TASKS = 8
# Knuth's multiplier for hashing 32-bit integers.
_HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class LanguageModel:
    """N-gram weights (landmark features times their coefficients), one column per language."""

    languages: tuple[str, ...]
    weights: np.ndarray


def train_language_model(
    docs: DataFrame,
    max_examples: int = 20_000,
    landmarks: int = 384,
    ridge: float = 0.01,
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, sampling at most ``max_examples`` full texts.

    Rows with a null language or empty text are ignored, and duplicate rows count once. The
    ``landmarks`` are divided equally among languages.
    """
    examples = docs.select(
        F.col("lang").cast("string").alias("lang"), sanitise_text().alias("text")
    )
    sample, languages = balanced_sample(
        examples.where(F.col("text") != ""), "lang", max_examples
    )
    if not languages:
        return LanguageModel((), np.zeros((_BUCKETS, 0), np.float32))
    sample = checkpoint(sample.repartition(_TRAINING_TASKS))
    bitsets = _collect_landmark_bitsets(sample, max(landmarks // len(languages), 1))
    equations = _build_normal_equations(sample, bitsets, languages)
    gram = equations[:, : len(bitsets)]
    rhs = equations[:, len(bitsets) :]

    basis = _normalise_rows(np.unpackbits(bitsets, axis=1))
    eigenvalues, eigenvectors = np.linalg.eigh((basis @ basis.T).astype(np.float64))
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    regularised_gram = whitening.T @ gram @ whitening + ridge * np.eye(
        whitening.shape[1]
    )
    coefficients = whitening @ np.linalg.solve(regularised_gram, whitening.T @ rhs)
    return LanguageModel(tuple(languages), basis.T @ coefficients.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, based only on its full text.

    The score is the highest regression output, clipped to [0, 1]; ties go to the first language.
    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    had no training examples. Null ids and duplicate rows are preserved, empty input produces empty
    output, and no shuffle is needed. Each text is processed whole and uses about 40 times its size
    in memory.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)

    def predict(texts: pa.Array) -> dict[str, np.ndarray]:
        scores = np.vstack(
            [
                _normalise_rows(rows) @ model.weights
                for rows in _iter_ngram_presence(texts)
            ]
        )
        has_letters = np.array(
            [any(map(str.isalpha, text)) for text in texts.to_pylist()]
        )
        best_idx = scores.argmax(axis=1) if model.languages else -1
        return {
            "lang_pred": labels[np.where(has_letters, best_idx, -1)],
            "score": np.minimum(scores.max(axis=1, initial=0), 1).astype(np.float64)
            * has_letters,
        }

    return select_id_and_fields(
        docs, map_texts(predict, "lang_pred string, score double")
    )


def _collect_landmark_bitsets(sample: DataFrame, n_per_language: int) -> np.ndarray:
    def encode_bitsets(texts: pa.Array) -> dict[str, list[bytes]]:
        return {
            "bits": [
                np.packbits(row).tobytes()
                for rows in _iter_ngram_presence(texts)
                for row in rows
            ]
        }

    landmarks = top_per_group(
        sample, ["lang"], [F.hash("text"), "text"], n_per_language
    )
    rows = landmarks.select(map_texts(encode_bitsets, "bits binary").bits).collect()
    bitsets = b"".join(sorted(row[0] for row in rows))
    return np.frombuffer(bitsets, np.uint8).reshape(len(rows), _BUCKETS // 8)


def _build_normal_equations(
    sample: DataFrame, bitsets: np.ndarray, languages: list[str]
) -> np.ndarray:
    """Return ``[K'K | K'Y]`` for the example-by-landmark kernel matrix ``K`` and targets ``Y``."""
    shape = (len(bitsets), len(bitsets) + len(languages))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        basis = _normalise_rows(np.unpackbits(bitsets, axis=1))
        sums = np.zeros(shape)
        for batch in batches:
            kernel = np.vstack(
                [
                    _normalise_rows(rows) @ basis.T
                    for rows in _iter_ngram_presence(batch["text"])
                ]
            )
            kernel = kernel.astype(np.float64)
            targets = np.equal.outer(
                np.array(batch["lang"]), np.array(languages, object)
            )
            sums += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = sample.mapInArrow(aggregate_partition, "sums binary").collect()
    return sum(
        (np.frombuffer(row.sums).reshape(shape) for row in partial_sums),
        np.zeros(shape),
    )


def _iter_ngram_presence(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield hashed n-gram presence matrices for the lowercased, space-padded texts."""
    fold_case = CharacterTable(fold_character)
    padding = " " * (MAX_NGRAM_SIZE - 1)
    weights = np.maximum(binary_lengths(texts), CHUNK_BYTES // _ROWS_PER_MATRIX)
    for rows in slice_by_weight(weights, CHUNK_BYTES):
        # Each text's left padding also right-pads the previous one; an empty text pads the last.
        code_points, offsets = as_code_points(
            [padding + text for text in [*texts[rows].to_pylist(), ""]]
        )
        symbols = fold_case(code_points).view(np.uint32)
        lengths = np.diff(offsets[:-1])
        presence = np.zeros((len(lengths), _BUCKETS), bool)
        row_starts = np.repeat(np.arange(len(lengths)) * _BUCKETS, lengths)
        ngram_hashes = np.zeros(len(row_starts), np.uint32)
        for shift in range(MAX_NGRAM_SIZE):
            ngram_hashes += symbols[shift : shift + len(ngram_hashes)]
            ngram_hashes *= _HASH_MULTIPLIER
            presence.reshape(-1)[
                row_starts + (ngram_hashes >> (32 - _BUCKET_BITS))
            ] = True
        yield presence


def _normalise_rows(presence: np.ndarray) -> np.ndarray:
    ngram_counts = np.array([np.count_nonzero(row) for row in presence], np.float32)
    rows = presence.astype(np.float32)
    rows *= 1 / np.sqrt(ngram_counts)[:, None]
    return rows
