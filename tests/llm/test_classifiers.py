"""Tests for language identification and quality grading on held-out texts."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from protonflow.llm import language_id, ordinal
from protonflow.llm.arrays import lengths_to_offsets
from protonflow.llm.language_id import identify_languages, train_language_model
from protonflow.llm.model_files import load_model, save_model
from protonflow.llm.quality import (
    grade_documents,
    filter_by_quality,
    train_quality_model,
)
from protonflow.llm.tables import balanced_sample
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_by_doc_id,
    documents,
    generate_text,
    words,
)

LANGUAGES = sorted(SYLLABLES)


def test_identifies_languages_of_held_out_and_edge_case_texts(spark):
    examples = [
        (generate_text(i, 10 + i % 60, LANGUAGES[i % 3]), LANGUAGES[i % 3])
        for i in range(240)
    ]
    examples += [(None, "xx"), (generate_text(0, 30), None), *[examples[0]] * 50]
    examples = spark.createDataFrame(examples, "text string, lang string")
    model = train_language_model(examples, max_examples=200, landmarks=60)
    assert model.languages == ("de", "en", "fr")

    held_out = [
        (i, generate_text(i, 8, LANGUAGES[i % 3]).title()) for i in range(1000, 1150)
    ]
    mixed_language_text = (
        generate_text(1, 30, "en") + " " + generate_text(2, 3000, "de")
    )
    rows = [*held_out, *EDGE_CASE_ROWS, (1, "12 34 !? ²"), (2, mixed_language_text)]
    result = identify_languages(documents(spark, rows), model).collect()
    predictions = {row.doc_id: row.lang_pred for row in result}
    assert len(result) == len(rows) and all(0 <= row.score <= 1 for row in result)
    assert np.mean([predictions[i] == LANGUAGES[i % 3] for i, _ in held_out]) >= 0.98
    assert {i for i, language in predictions.items() if language == "und"} == {
        1,
        9001,
        9002,
        9003,
    }
    assert (predictions[2], predictions[9006], predictions[None]) == ("de", "en", "en")


def test_language_is_undetermined_without_training_examples(spark):
    model = train_language_model(documents(spark, []).withColumn("lang", F.lit("en")))
    assert identify_languages(documents(spark, [(1, "word")]), model).collect() == [
        (1, "und", 0)
    ]
    assert identify_languages(documents(spark, []), model).collect() == []


def ngrams(text):
    padded = f"   {text.lower()}    "
    return {
        padded[i : i + size] for size in range(1, 5) for i in range(len(padded) - 3)
    }


def test_scores_match_dense_kernel_ridge_regression_when_all_examples_are_landmarks(
    spark,
):
    texts = [generate_text(i, 6 + i % 9, LANGUAGES[i % 3]) for i in range(75)]
    examples = [(text, LANGUAGES[i % 3]) for i, text in enumerate(texts[:45])]
    model = train_language_model(
        spark.createDataFrame(examples, ["text", "lang"]), ridge=0.3
    )
    result = sorted(
        identify_languages(documents(spark, list(enumerate(texts))), model).collect()
    )

    # A few n-gram hashes collide, so the kernel only approximates the exact set-based kernel.
    (features,) = language_id._iter_ngram_presence(pa.array(texts))
    overlap = features.astype(float) @ features.T
    kernel = overlap / np.sqrt(np.outer(*[overlap.diagonal()] * 2))
    ngram_sets = list(map(ngrams, texts))
    exact_kernel = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for a in ngram_sets] for b in ngram_sets
    ]
    assert kernel == pytest.approx(np.array(exact_kernel), abs=0.05)
    targets = np.eye(3)[np.arange(45) % 3]
    scores = kernel[:, :45] @ np.linalg.solve(
        kernel[:45, :45] + 0.3 * np.eye(45), targets
    )
    assert [row.lang_pred for row in result] == [
        LANGUAGES[i] for i in scores.argmax(axis=1)
    ]
    assert [row.score for row in result] == pytest.approx(
        scores.max(axis=1).clip(0, 1), abs=1e-4
    )


def test_reloaded_model_breaks_ties_by_first_language(spark, tmp_path):
    weights = np.full((2**15, 2), 0.01, np.float32)
    save_model(spark, language_id.LanguageModel(("de", "en"), weights), str(tmp_path))
    model = load_model(spark, language_id.LanguageModel, str(tmp_path))
    assert (
        identify_languages(documents(spark, [(1, "word")]), model).first().lang_pred
        == "de"
    )


def graded_text(seed, grade):
    """Generate text of a given quality grade: 1 is spam, 3 has fake insults, and 5 is clean."""
    rng = random.Random(seed)
    tokens = words(seed, rng.randint(30, 400))
    if grade == 1:
        tokens = rng.choice(
            [[f"{word.upper()}!!" for word in tokens], tokens[:3] * (len(tokens) // 3)]
        )
    elif grade == 3:
        tokens += rng.choices(["zorblat", "grumfuzz", "quaxwit"], k=2)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def quality_model(spark):
    examples = [
        (graded_text(i, grade), grade)
        for i, grade in enumerate([1.0, 3.0, 5.0, 5.0] * 120)
    ]
    examples += [
        (generate_text(0, 9), None),
        (generate_text(1, 9), float("nan")),
        (None, 5.0),
        examples[0],
    ]
    return train_quality_model(
        spark.createDataFrame(examples, "text string, grade double")
    )


def test_predicts_grades_of_held_out_texts(spark, quality_model):
    labels = dict(enumerate([1, 3, 5] * 50, 1000))
    docs_df = documents(
        spark, [(i, graded_text(i, grade)) for i, grade in labels.items()]
    )
    strict, lenient = (
        collect_by_doc_id(grade_documents(docs_df, quality_model, min_grade))
        for min_grade in (5, 3)
    )
    assert quality_model.thresholds[0] < quality_model.thresholds[1]
    assert (
        np.mean([abs(strict[i].expected_grade - grade) for i, grade in labels.items()])
        < 0.25
    )
    assert all(strict[i].keep == (grade == 5) for i, grade in labels.items())
    assert (
        np.mean([lenient[i].keep == (grade >= 3) for i, grade in labels.items()])
        >= 0.95
    )
    assert all(
        0 <= strict[i].tail_probability <= lenient[i].tail_probability <= 1
        for i in labels
    )


def test_grades_and_filters_edge_case_rows_preserving_columns(spark, quality_model):
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1, graded_text(1, 1)),
            (2, generate_text(2, 9000) + " zorblat"),
        ],
    )
    graded_rows = grade_documents(docs_df, quality_model, 5).collect()
    assert len(graded_rows) == docs_df.count() and all(
        1 <= row.expected_grade <= 5 for row in graded_rows
    )
    filtered_df = filter_by_quality(docs_df, quality_model, 5)
    assert filtered_df.columns == docs_df.columns
    assert set(collect_by_doc_id(filtered_df)) == {
        row.doc_id for row in graded_rows if row.keep
    }
    assert {1, 2, 9006, 9008, None} & set(collect_by_doc_id(filtered_df)) == {
        9006,
        9008,
        None,
    }
    assert grade_documents(documents(spark, []), quality_model, 5).collect() == []


@pytest.mark.parametrize(
    ("grades", "expected"), [([], (None, None, True)), ([2], (2, 0, False))]
)
def test_handles_training_data_with_fewer_than_two_grades(spark, grades, expected):
    train_df = spark.createDataFrame(
        [("text", grade) for grade in grades], "text string, grade int"
    )
    graded_df = grade_documents(
        documents(spark, [(1, "word")]), train_quality_model(train_df), 3
    )
    assert graded_df.collect() == [(1, *expected)]


def small_ordinal_problem():
    rng = np.random.default_rng(0)
    features = rng.random((300, 12)) < 0.3
    labels = np.digitize(
        features[:, :6] @ rng.normal(0, 2, 6) + rng.logistic(size=300), [-1, 0, 2]
    )
    offsets = lengths_to_offsets(features.sum(axis=1))
    sample_weights = rng.uniform(0.5, 2, 300)
    return features, ordinal.TrainingExamples(
        np.nonzero(features)[1], offsets, labels, sample_weights
    )


def test_fit_minimizes_reference_ordinal_loss():
    features, examples = small_ordinal_problem()

    def loss(params):
        weights = params[:12]
        thresholds = np.array([-np.inf, *params[12:], np.inf])
        cdf = [
            1 / (1 + np.exp(features @ weights - thresholds[examples.level + k]))
            for k in (0, 1)
        ]
        penalty = 3 * np.abs(weights).sum() + 0.5 * (weights**2).sum() / 2
        return penalty - examples.weight @ np.log(cdf[1] - cdf[0])

    fit = ordinal.fit_ordinal(examples, l1=3, l2=0.5, tolerance=1e-5)
    optimum = np.concatenate([fit.weights, fit.thresholds])
    assert fit.converged and 0 < np.count_nonzero(fit.weights) < 12
    assert all(
        loss(optimum + 1e-3 * step) > loss(optimum)
        for step in [*np.eye(15), *-np.eye(15)]
    )


def test_warns_when_fit_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(ordinal, "_MAX_ROUNDS", 1)
    rows = [(graded_text(i, i % 2), i % 2) for i in range(20)]
    train_df = spark.createDataFrame(rows, "text string, grade int")
    with pytest.warns(UserWarning, match="not converged"):
        assert not train_quality_model(train_df).converged


def test_learns_ten_thousand_rare_word_features(spark):
    rng = random.Random(0)
    rare_words = [
        "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=9)) for _ in range(10_000)
    ]

    def generate_examples(seed):
        """Yield texts of two rare words, using each word once. Even-indexed words imply grade 1."""
        for grade in (0, 1):
            shuffled = random.Random(seed).sample(rare_words[1 - grade :: 2], 5000)
            yield from (
                (f"it is {a} and {b} too", grade)
                for a, b in zip(shuffled[::2], shuffled[1::2])
            )

    examples = [row for seed in range(4) for row in generate_examples(seed)]
    model = train_quality_model(
        spark.createDataFrame(examples, "text string, grade int")
    )
    docs_df = documents(
        spark,
        [(i, f"it is {word} and {word} too") for i, word in enumerate(rare_words)],
    )
    is_correct = [
        row.keep == (row.doc_id % 2 == 0)
        for row in grade_documents(docs_df, model, 1).collect()
    ]
    assert model.converged and np.mean(is_correct) > 0.99


def test_downsampling_noisy_labels_preserves_predicted_grade_distribution(spark):
    rng, examples = random.Random(0), []
    for i in range(10_000):
        grade = rng.choices([0, 1, 2], [5, 15, 80])[0]
        signal_word = ["awful", "plain", "great"][
            grade if rng.random() < 0.4 else rng.randrange(3)
        ]
        examples.append((i, f"{signal_word} {generate_text(i, 5)}", grade))
    examples = spark.createDataFrame(examples, "doc_id long, text string, grade int")
    for max_examples in (10_000, 1000):
        model = train_quality_model(examples, max_examples)
        graded_dfs = [
            grade_documents(examples, model, min_grade) for min_grade in (1, 2)
        ]
        mean_probabilities = [
            df.agg(F.avg("tail_probability")).first()[0] for df in graded_dfs
        ]
        assert mean_probabilities == pytest.approx([0.95, 0.8], abs=0.025)


def test_min_probability_threshold_is_inclusive(spark, quality_model):
    zero_weights = np.zeros_like(quality_model.weights)
    constant_model = replace(
        quality_model, thresholds=np.array([-1.0, 0.0]), weights=zero_weights
    )
    docs_df = documents(spark, [(1, "word")])
    assert grade_documents(docs_df, constant_model, 5).first()[2:] == (0.5, True)
    assert filter_by_quality(
        docs_df, constant_model, 5, min_probability=np.nextafter(0.5, 1)
    ).isEmpty()


def test_balanced_sample_limits_size_and_keeps_all_minority_rows(spark):
    rows = [(f"text {i}", "rare" if i < 10 else "common") for i in range(1000)]
    examples_df = spark.createDataFrame(
        rows + [rows[500]] * 500, "text string, label string"
    )
    sample_df, labels = balanced_sample(examples_df, "label", 100)
    counts = dict(sample_df.groupBy("label").count().collect())
    assert (
        labels == ["common", "rare"]
        and counts["rare"] == 10
        and 70 <= counts["common"] <= 90
    )
