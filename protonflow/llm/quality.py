"""Document quality scoring with an ordinal cumulative-link model.

All grades share one weight per hashed text feature. Given the sum ``s`` of a text's weights and
ordered thresholds ``t``, the probability of grade ``k`` or higher is ``sigmoid(s - t[k])``. This
yields an expected grade for ranking and monotonic tail probabilities for filtering.
"""

from __future__ import annotations

import string
import warnings
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from protonflow.llm.arrays import (
    lengths_to_offsets,
    hash_combine,
    distinct,
    to_list_array,
    lengths_to_segment_ids,
    hash_spans,
    find_true_runs,
)
from protonflow.llm.ordinal import (
    TrainingExamples,
    tail_probabilities,
    fit_with_best_penalty,
)
from protonflow.llm.tables import balanced_sample
from protonflow.llm.texts import (
    as_bytes,
    map_texts,
    select_id_and_fields,
    sanitise_text,
)

_FEATURE_BITS = 48
_STEM_BYTES = (4, 6)
# Each ratio produces one binary feature per threshold that it meets.
_RATIO_THRESHOLDS = np.array(
    [0.01, 0.02, 0.04, 0.08, 0.12, 0.2, 0.3, 0.4, 0.55, 0.7, 0.85]
)
# Classify bytes as lowercase, uppercase or digit; other ASCII bytes map to themselves.
_BYTE_CLASS_TABLE = bytes.maketrans(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)
_TRAINING_TASKS = 16


@dataclass(frozen=True)
class QualityModel:
    """A sparse model over ``2 ** slot_bits`` hash buckets, with non-zero weights at ``slots``."""

    grades: np.ndarray
    thresholds: np.ndarray
    slot_bits: int
    slots: np.ndarray
    weights: np.ndarray
    converged: bool


def train_quality_model(
    labelled_docs: DataFrame,
    max_examples: int = 20_000,
    slot_bits: int = 26,
    l1_choices: Sequence[float] = (8, 2, 0.5),
    l2: float = 0.1,
) -> QualityModel:
    """Train on ``text`` and a numeric ``grade``, using at most ``max_examples`` whole texts.

    Larger inputs are downsampled, with a higher sampling rate for rare grades. Examples are weighted
    by their inverse sampling rate, so probabilities are comparable at any input size. Every hashed
    feature can get a weight, regularised by ``l2`` and the value in ``l1_choices`` that performs
    best on held-out examples. Warns if the fit has not ``converged``. Rows without a grade are
    ignored, duplicate rows count once, and null text is treated as empty.
    """
    if not (1 <= slot_bits <= 31 and min(l1_choices) >= 0 and l2 > 0):
        raise ValueError("need 1 <= slot_bits <= 31, every l1 >= 0 and l2 > 0")
    grade = F.nanvl(F.col("grade").cast("double"), F.lit(None))
    labelled_docs = labelled_docs.select(
        grade.alias("grade"), sanitise_text().alias("text")
    )
    sample, grades = balanced_sample(labelled_docs, "grade", max_examples)
    if len(grades) > 1:
        examples, grades, slots = _collect_examples(sample, slot_bits)
    if len(grades) < 2:
        empty = np.zeros(0, np.int64)
        return QualityModel(np.array(grades), empty, slot_bits, empty, empty, True)

    weights, thresholds, converged = fit_with_best_penalty(examples, l1_choices, l2)
    if not converged:
        warnings.warn(
            "the quality model has not converged; try a larger l2", stacklevel=2
        )
    nonzero_idx = np.flatnonzero(weights)
    return QualityModel(
        grades,
        thresholds,
        slot_bits,
        slots[nonzero_idx],
        weights[nonzero_idx],
        converged,
    )


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``keep`` for each row.

    ``tail_probability`` is the probability of ``min_grade`` or higher, and ``keep`` is true when it
    is at least ``min_probability``. Null text is treated as empty. A model trained on no examples
    keeps every row and returns null scores. Null ids and duplicate rows are preserved, and empty
    input returns no rows. No shuffle is required. Texts are never split, and each needs about 30
    times its size in memory.
    """
    return select_id_and_fields(
        docs, _predict_quality(model, min_grade, min_probability)
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that ``grade_documents`` marks as ``keep``, with all input columns."""
    return docs.where(_predict_quality(model, min_grade, min_probability).keep)


def _predict_quality(
    model: QualityModel, min_grade: float, min_probability: float
) -> Column:
    slots = pd.Index(model.slots)

    def predict_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        text_idx, features = _extract_text_features(texts)
        weight_idx = slots.get_indexer(features >> (_FEATURE_BITS - model.slot_bits))
        weight_idx, offsets = _group_features_by_text(
            text_idx[weight_idx >= 0], weight_idx[weight_idx >= 0], len(texts)
        )
        scores = np.bincount(
            lengths_to_segment_ids(np.diff(offsets)),
            model.weights[weight_idx],
            len(texts),
        )
        grade_probs = -np.diff(tail_probabilities(scores, model.thresholds), axis=1)
        tail_probs = grade_probs[:, model.grades >= min_grade].sum(axis=1)
        return {
            "expected_grade": grade_probs @ model.grades,
            "tail_probability": tail_probs,
            "keep": tail_probs >= min_probability,
        }

    schema = "expected_grade double, tail_probability double, keep boolean"
    if not len(model.grades):
        return F.struct(F.lit(None), F.lit(None), F.lit(True)).cast(f"struct<{schema}>")
    return map_texts(predict_batch, schema)


def _collect_examples(
    sample: DataFrame, slot_bits: int
) -> tuple[TrainingExamples, np.ndarray, np.ndarray]:
    """Collect examples with zero-based feature ids, the sorted grades, and each id's hash slot."""

    def extract_slots(texts: pa.Array) -> dict[str, pa.Array]:
        text_idx, features = _extract_text_features(texts)
        slots, offsets = _group_features_by_text(
            text_idx, features >> (_FEATURE_BITS - slot_bits), len(texts)
        )
        return {"slots": to_list_array(slots.astype(np.int32), offsets)}

    slots = map_texts(extract_slots, "slots array<int>").slots.alias("slots")
    table = (
        sample.repartition(_TRAINING_TASKS)
        .select("grade", "label_size", slots)
        .toArrow()
    )
    grades, grade_idx, n_sampled = np.unique(
        table["grade"], return_inverse=True, return_counts=True
    )
    sample_weights = table["label_size"].to_numpy() / n_sampled[grade_idx]
    offsets = lengths_to_offsets(pc.list_value_length(table["slots"]).to_numpy())
    features = pc.list_flatten(table["slots"]).dictionary_encode().combine_chunks()
    examples = TrainingExamples(
        features.indices.to_numpy(),
        offsets,
        grade_idx,
        sample_weights / sample_weights.mean(),
    )
    return examples, grades, features.dictionary.to_numpy().astype(np.int64)


def _group_features_by_text(
    text_idx: np.ndarray, features: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    pairs, _ = distinct(text_idx << _FEATURE_BITS | features)
    sizes = np.bincount(pairs >> _FEATURE_BITS, minlength=n_texts)
    return pairs & (2**_FEATURE_BITS - 1), lengths_to_offsets(sizes)


def _extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel text indices and feature hashes for words, stems and thresholded ratios.

    The ratios measure the frequency of each byte class, words followed by a long gap, consecutive
    duplicate words, and repeated word trigrams.
    """
    joined, n_texts = as_bytes(texts), len(texts)
    raw = joined.symbols.tobytes()
    n_bytes = np.diff(joined.bounds)
    byte_classes = np.frombuffer(raw.translate(_BYTE_CLASS_TABLE), np.uint8)
    lowercased = np.frombuffer(raw.lower(), np.uint8)
    starts, ends = find_true_runs(
        (byte_classes == ord("a"))
        | (byte_classes == ord("A"))
        | (byte_classes == ord("0"))
    )
    n_words = joined.count_per_text(starts)
    text_idx = lengths_to_segment_ids(n_words)
    word_hashes = hash_spans(lowercased, starts, ends)

    features = [(text_idx, word_hashes)]
    for stem_len in _STEM_BYTES:
        long_idx = np.flatnonzero(ends - starts > stem_len)
        features.append(
            (
                text_idx[long_idx],
                ~hash_spans(lowercased, starts[long_idx], starts[long_idx] + stem_len),
            )
        )

    class_counts = np.bincount(
        lengths_to_segment_ids(n_bytes) * 128 + byte_classes, minlength=n_texts * 128
    )
    gaps = starts[1:] - ends[:-1]
    valid_bigram = text_idx[1:] == text_idx[:-1]
    bigram_counts = [
        np.bincount(text_idx[1:][valid_bigram & mask], minlength=n_texts)
        for mask in (gaps > 1, gaps > 2, gaps > 3, word_hashes[1:] == word_hashes[:-1])
    ]
    valid_trigram = text_idx[2:] == text_idx[:-2]
    trigrams = _truncate_hashes(
        hash_combine(word_hashes[:-2], word_hashes[1:-1], word_hashes[2:])
    )
    _, trigram_offsets = _group_features_by_text(
        text_idx[2:][valid_trigram], trigrams[valid_trigram], n_texts
    )
    word_stats = np.column_stack(
        [*bigram_counts, n_words - 2 - np.diff(trigram_offsets)]
    )
    ratios = np.hstack(
        [
            class_counts.reshape(-1, 128) / n_bytes[:, None],
            word_stats / np.maximum(n_words, 1)[:, None],
        ]
    )
    ratio_text_idx, ratio_idx, threshold_idx = np.nonzero(
        ratios[:, :, None] >= _RATIO_THRESHOLDS
    )
    features.append((ratio_text_idx, hash_combine(ratio_idx, threshold_idx)))
    return np.concatenate([t for t, _ in features]), _truncate_hashes(
        np.concatenate([f for _, f in features])
    )


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _FEATURE_BITS)).view(np.int64)
