import math
from collections import Counter

import numpy as np
import pytest

from protonflow.llm.backoff_lm import count_ngrams, score_documents
from protonflow.llm.parcels import FAN_OUT_SETTING, ShuffleRouter, decode_messages
from tests.llm.corpora import EDGE_CASE_ROWS, documents, lowercase_words, generate_text


def ngrams(text, order):
    words = lowercase_words(text)
    sizes = range(1, order + 1)
    counts = Counter(
        tuple(words[i : i + n]) for n in sizes for i in range(len(words) - n + 1)
    )
    counts[()] = len(words)
    return counts


def log_score(text, counts, order):
    def score(ngram):
        if not ngram:
            return 1 / (counts[()] + 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score(ngram[1:])
        )

    words = tuple(lowercase_words(text))
    return sum(
        math.log10(score(words[max(i - order, 0) : i]))
        for i in range(1, len(words) + 1)
    )


def assert_scores(scored_df, expected):
    rows = sorted(
        ((row.doc_id, row.log10_score) for row in scored_df.collect()), key=str
    )
    assert rows == [(i, pytest.approx(score)) for i, score in sorted(expected, key=str)]


@pytest.mark.parametrize(
    ("order", "block_bytes", "fan_out"), [(3, 2**24, 4096), (4, 30_000, 3)]
)
def test_leave_one_out_scores_match_reference(
    spark, set_conf, order, block_bytes, fan_out
):
    set_conf({FAN_OUT_SETTING: str(fan_out)})
    rows = [
        (i, f"The cat {generate_text(i % 9, 40)} SAT {generate_text(i, 300)}")
        for i in range(60)
    ] + EDGE_CASE_ROWS
    corpus_counts = Counter()
    for _, text in rows:
        corpus_counts.update(ngrams(text, order))
    expected = []
    for i, text in rows:
        other_counts = Counter(
            {
                ngram: corpus_counts[ngram] - n
                for ngram, n in ngrams(text, order).items()
            }
        )
        expected.append((i, log_score(text, other_counts, order)))
    scored_df = score_documents(
        documents(spark, rows), order=order, block_bytes=block_bytes
    )
    assert_scores(scored_df, expected)


def test_scores_with_precomputed_counts_match_manual_calculation(spark):
    counts_df = count_ngrams(
        documents(spark, [(1, "a b c"), (2, "a b d b c"), (3, None)])
    )
    assert dict(counts_df.groupBy("n").sum("count").collect()) == {
        0: 8,
        1: 8,
        2: 6,
        3: 4,
    }
    scored_df = score_documents(
        documents(spark, [(7, "A b c b d z"), (8, None)]), counts_df
    )
    scored_row, empty_row = sorted(scored_df.collect())
    word_scores = [2 / 8, 2 / 2, 1 / 2, 0.4**2 * 3 / 8, 0.4 * 1 / 3, 0.4**3 / 9]
    assert scored_row[:4] == (7, 6, 3, 1)
    assert scored_row.log10_score == pytest.approx(math.log10(math.prod(word_scores)))
    assert scored_row.perplexity == pytest.approx(math.prod(word_scores) ** (-1 / 6))
    assert empty_row == (8, 0, 0, 0, 0.0, None)


def test_handles_empty_input_and_empty_text(spark):
    assert score_documents(documents(spark, [])).collect() == []
    assert score_documents(documents(spark, [(1, "")])).collect() == [
        (1, 0, 0, 0, 0.0, None)
    ]


def test_shuffle_messages_round_trip_all_columns():
    boundary_values = np.array([-(2**63), 2**63 - 1, 0, -1, 5, 5])
    byte_rows = np.arange(18, dtype=np.uint8).reshape(6, 3)
    columns = [boundary_values, np.sort(boundary_values), np.arange(6), byte_rows]
    messages = ShuffleRouter(fan_out=4, hops=1).send(
        0, np.array([0, 0, 0, 0, 0, 3]), *columns
    )
    assert messages["address"].to_pylist() == [0, 3]
    for expected, chunks in zip(
        columns, zip(*decode_messages([messages])), strict=True
    ):
        assert np.array_equal(np.concatenate(chunks), expected)
