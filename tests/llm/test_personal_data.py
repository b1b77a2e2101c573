"""All names, addresses, numbers and secrets in these tests are synthetic."""

import hashlib
import random
import re
from dataclasses import replace
from itertools import product
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from protonflow.llm import jobs, personal_data, skip_chain, token_features
from protonflow.llm.arrays import group_equal_rows
from protonflow.llm.model_files import load_model, save_model
from protonflow.llm.personal_data import (
    default_tagger,
    find_personal_data,
    mask_personal_data,
    find_pattern_spans,
    train_tagger,
)
from protonflow.llm.seed_mentions import generate_seed_mentions
from protonflow.llm.token_features import Tokenizer
from tests.llm.annotated_texts import HELD_OUT, DEV_SET, parse_annotated_texts
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    generate_text,
    sort_rows,
)

SAMPLE_LETTER = (
    "Yesterday Dr. Okafor met the board in Lisbon. The board agreed. "
    f"{generate_text(0, 300)}, and then Okafor left Lisbon while Okafors car stayed. "
    'Write to né.x@mail.example.com in 2019, with token = "9f3a77c01be24d5e" '
    "or call +1 (202) 555-0143."
)


def extract_span_texts(text, spans):
    return [(kind, text[start:end]) for kind, start, end in spans]


def reference_spans(text):
    """Yield spans using an unoptimized implementation of the four patterns and their validators."""

    def passes_luhn(digits):
        doubled = [
            digit * (1 + position % 2)
            for position, digit in enumerate(reversed(digits))
        ]
        return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0

    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for kind, pattern in patterns.items():
        for match in re.finditer(pattern, text):
            digits = [int(char) for char in match[0] if char in "0123456789"]
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 13 <= len(digits) <= 19 and passes_luhn(digits))
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


FRAGMENTS = [*"a1_-.@ +()é٣", "1.", "0.", "256", "+1 ", "@b.c"]
FRAGMENTS += ["4111", "1111 1111 1111", "4222222222222"]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_optimized_patterns_match_reference(text):
    for variant in (text, text.replace("a", "1.").replace("_", "0.")):
        assert find_pattern_spans(variant) == list(reference_spans(variant))


def test_report_matches_reference(spark, tmp_path):
    rng = random.Random(0)
    kinds = ("email", "ip", "card", "phone")
    texts = [
        "".join(rng.choices([*FRAGMENTS, "1.2.3.4"], k=rng.randint(0, 40)))
        for _ in range(800)
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = sorted(jobs.personal_data(spark, str(tmp_path)).collect())
    for row, text in zip(report, texts, strict=True):
        spans = list(reference_spans(text))
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in kinds
        ]
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
    assert np.sum([row[1:5] for row in report], axis=0).min() > 30


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("a@b.c_d@e.f", [("email", "a@b.c"), ("email", "_d@e.f")]),
        ("999.1.2.3.4 and 0001.2.3.255", [("ip", "0001.2.3.255")]),
        ("4111 1111-1111 1111, 4111111111111112", [("card", "4111 1111-1111 1111")]),
        ("12345 4111111111111111", []),
        ("+49 30 1234-567 or +1 234", [("phone", "+49 30 1234-567")]),
        pytest.param(
            "7" * 200_000 + ".1.1.1 " + "a" * 200_000 + "@", [], id="long runs"
        ),
    ],
)
def test_pattern_matching_and_validation(text, expected):
    assert extract_span_texts(text, find_pattern_spans(text)) == expected


def test_prefilter_skips_plain_words_and_short_numbers(monkeypatch):
    email_spy = Mock(wraps=personal_data._EMAIL)
    is_card_spy = Mock(wraps=personal_data._is_card)
    monkeypatch.setattr(personal_data, "_EMAIL", email_spy)
    monkeypatch.setattr(personal_data, "_is_card", is_card_spy)
    text = f"{generate_text(0, 300)} in 2019, a@b.c\nd@e.f paid 12.50 by 4111111111111111 {generate_text(1, 300)}"
    expected = [("email", "a@b.c"), ("email", "d@e.f"), ("card", "4111111111111111")]
    assert extract_span_texts(text, find_pattern_spans(text)) == expected
    email_spy.finditer.assert_called_once_with(
        text, text.index("a@b"), text.index(" paid 12")
    )
    is_card_spy.assert_called_once_with("4111111111111111")


def test_tagger_caches_character_flags(monkeypatch):
    tagger = replace(default_tagger())
    flags_spy = Mock(wraps=token_features._flags_of)
    expected = default_tagger().tag([SAMPLE_LETTER]).spans
    monkeypatch.setattr(token_features, "_flags_of", flags_spy)
    for _, text in EDGE_CASE_ROWS:
        assert tagger.tag([text or "", SAMPLE_LETTER]).spans[1:] == expected
    call_args = [call.args for call in flags_spy.call_args_list]
    assert len(call_args) == len(set(call_args)) > 0


def test_repeated_names_are_tagged_only_if_a_mention_has_a_cue():
    with_cue, without_cue = (
        default_tagger().tag([SAMPLE_LETTER, SAMPLE_LETTER.replace("Dr. ", "")]).spans
    )
    names = [("person", "Okafor"), ("person", "Okafor"), ("person", "Okafors")]
    assert extract_span_texts(SAMPLE_LETTER, with_cue) == [
        *names,
        ("secret", "9f3a77c01be24d5e"),
    ]
    assert [span.kind for span in without_cue] == ["secret"]


def precision_and_recall(predicted_spans, gold_spans):
    true_positives = sum(
        len({*predicted} & {*gold})
        for predicted, gold in zip(predicted_spans, gold_spans)
    )
    return true_positives / sum(map(len, predicted_spans)), true_positives / sum(
        map(len, gold_spans)
    )


def test_held_out_accuracy_and_recall_gain_from_skip_edges():
    (texts, gold_spans), tagger = generate_seed_mentions(200, seed=1), default_tagger()
    linear_chain_tagger = replace(tagger, couplings=0 * tagger.couplings)
    precision, recall = precision_and_recall(tagger.tag(texts).spans, gold_spans)
    assert precision > 0.95 and recall > 0.95
    assert (
        precision_and_recall(linear_chain_tagger.tag(texts).spans, gold_spans)[1]
        < recall - 0.15
    )


@pytest.mark.parametrize("collection", [DEV_SET, HELD_OUT], ids=["studied", "held out"])
def test_accuracy_on_hand_annotated_texts(collection):
    texts, gold_spans = parse_annotated_texts(collection)
    result = default_tagger().tag(texts)
    precision, recall = precision_and_recall(result.spans, gold_spans)
    assert precision >= 0.85 and recall >= 0.8 and result.converged.all()
    assert [default_tagger().tag([text]).spans[0] for text in texts] == result.spans


def test_secrets_and_names_are_fully_masked(spark):
    cases = {
        "api_key=sk-live-abcdefghijklmnop": "api_key=[SECRET]",
        "password: correct-horse-battery": "password: [SECRET]",
        "secret: abc.def/ghi+jkl, I think": "secret: [SECRET], I think",
        "token=q7ab+cd/ef== next": "token=[SECRET] next",
        "DB_PASSWORD=$p@ssw0rd! next": "DB_PASSWORD=[SECRET] next",
        'password = "blue horse at noon" next': 'password = "[SECRET]" next',
        'secret="Ab9x4111111111111111Zq77k"': 'secret="[SECRET]"',
        "password: swordfish. He typed swordfish in.": "password: [SECRET]. He typed [SECRET] in.",
        "Dr. Okafor came.": "Dr. [PERSON] came.",
        "Dr. Okafor came. Then OKAFOR left.": "Dr. [PERSON] came. Then [PERSON] left.",
        "Dr. Okafor came"
        + ", OKAFOR sat" * 3000: "Dr. [PERSON] came"
        + ", [PERSON] sat" * 3000,
        "Patient: JOHN SMITH": "Patient: [PERSON]",
        "We met Jane Miller, and Miller paid.": "We met [PERSON], and [PERSON] paid.",
        "Dear Customer, the Customer is right.": "Dear Customer, the Customer is right.",
    }
    masked_df = mask_personal_data(documents(spark, list(enumerate(cases)))).orderBy(
        "doc_id"
    )
    assert [row.text for row in masked_df.collect()] == list(cases.values())


def test_beliefs_approximate_exact_marginals_on_loopy_graph():
    rng = np.random.default_rng(0)
    tagger = default_tagger()
    tokens = Tokenizer(tagger.word_classes)(["Ann Lee met Ann Lee"])
    scores = rng.normal(0, 0.7, (5, 7))
    gains = rng.uniform(0.5, 1.5, tagger.couplings.shape)
    transitions = np.where(
        np.isinf(tagger.transitions), -np.inf, rng.normal(0, 0.4, (3, 7, 7))
    )
    potentials = replace(tagger, transitions=transitions).potentials()
    field = skip_chain.Field(tokens, scores, potentials, gains)
    assert sorted(map(sorted, zip(*field.skips[:2]))) == [[0, 3], [1, 4]]

    marginal_weights = np.zeros(scores.shape)
    positions = np.arange(len(scores))
    for labels in map(np.array, product(range(7), repeat=len(scores))):
        weight = np.exp(scores[positions, labels].sum())
        weight *= potentials[tokens.edge, [0, *labels[:-1]], labels].prod()
        for centre, repeat, similar, kind in zip(*field.skips):
            kinds_match = (labels[centre] - 1) // 2 == (labels[repeat] - 1) // 2 == kind
            weight *= 1 + kinds_match * gains[similar, kind]
        marginal_weights[positions, labels] += weight
    assert field.beliefs == pytest.approx(
        marginal_weights / marginal_weights.sum(axis=1)[:, None], abs=0.01
    )


@pytest.fixture
def fields(monkeypatch):
    """Record each ``Field`` created during a test, along with its number of input scores."""
    default_tagger()
    instances = []

    class RecordedField(skip_chain.Field):
        def __init__(self, tokens, scores, *args):
            super().__init__(tokens, scores, *args)
            self.n_scores = len(scores)
            instances.append(self)

    monkeypatch.setattr(skip_chain, "Field", RecordedField)
    return instances


def test_tokens_with_identical_features_are_scored_once(fields):
    default_tagger().tag([generate_text(i, 100) for i in range(100)])
    assert len(fields[0].beliefs) == 10_000 and fields[0].n_scores < 2_500


@pytest.mark.parametrize("senders_at_once", [2**16, 500])
def test_deduplicated_scores_preserve_per_token_beliefs(
    fields, monkeypatch, senders_at_once
):
    monkeypatch.setattr(skip_chain, "_SENDERS_AT_ONCE", senders_at_once)
    edge_case_texts = [text or "" for _, text in EDGE_CASE_ROWS]
    texts = [
        SAMPLE_LETTER,
        *edge_case_texts,
        SAMPLE_LETTER,
        *generate_seed_mentions(200, seed=2)[0],
    ]
    tagger = default_tagger()
    tagger.tag(texts)

    tokens = Tokenizer(tagger.word_classes)(texts)
    feature_to_row = {
        feature: row for row, feature in enumerate(tagger.features.tolist())
    }
    scores = sum(
        tagger.weights.astype(np.float32)[
            [feature_to_row.get(feature, -1) for feature in feature_ids.tolist()]
        ]
        for feature_ids in tokens.contexts().features()
    )
    reference_field = skip_chain.Field(
        tokens, scores, tagger.potentials(), np.expm1(tagger.couplings)
    )
    np.testing.assert_allclose(fields[0].beliefs, reference_field.beliefs, rtol=1e-9)


@pytest.mark.parametrize("n_rows", [0, 1, 2000])
def test_row_grouping_is_exact_for_large_key_spaces(n_rows):
    rows = np.random.default_rng(0).choice([0, 2**30, 2**31 - 1], (n_rows, 6))
    group_ids = {}
    expected = [group_ids.setdefault(tuple(row), len(group_ids)) for row in rows]
    groups = group_equal_rows(*rows.T)
    assert groups.number.tolist() == expected
    assert list(map(tuple, rows[groups.example])) == list(group_ids)


def test_tie_break_prefers_no_entity_then_first_kind():
    tagger = default_tagger()

    def predict_kinds(*log_odds):
        weights = np.zeros(tagger.weights.shape)
        weights[:, 1::2] = log_odds
        tied_tagger = replace(tagger, weights=weights)
        return [span.kind for span in tied_tagger.tag(["word"]).spans[0]]

    assert predict_kinds(0, 0, 0) == [] and predict_kinds(0, 1, 1) == [tagger.kinds[1]]


def test_reports_non_convergence_per_text(monkeypatch):
    tagger = default_tagger()
    monkeypatch.setattr(skip_chain, "_MAX_ROUNDS", 1)
    assert tagger.tag(["plain words", SAMPLE_LETTER]).converged.tolist() == [
        True,
        False,
    ]


def test_tagger_save_load_round_trip(spark, tmp_path):
    save_model(spark, default_tagger(), str(tmp_path))
    loaded = load_model(spark, skip_chain.SkipChain, str(tmp_path))
    assert (
        loaded.tag([SAMPLE_LETTER]).spans == default_tagger().tag([SAMPLE_LETTER]).spans
    )


def test_detection_and_masking_on_edge_case_rows(spark):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (1, SAMPLE_LETTER), (2, "😀 +4222222222222 end")]
    )
    report = find_personal_data(docs_df).collect()
    spans = {row.doc_id: row.spans for row in report if row.spans}
    assert len(report) == len(EDGE_CASE_ROWS) + 2 and set(spans) == {1, 2}
    assert [span.kind for span in spans[1]] == [
        "email",
        "phone",
        *["person"] * 3,
        "secret",
    ]
    assert spans[2] == [("card", 3, 16), ("phone", 2, 16)]

    masked_df = mask_personal_data(docs_df)
    assert masked_df.columns == docs_df.columns
    texts = {doc_id: row.text for doc_id, row in collect_by_doc_id(masked_df).items()}
    assert (
        texts[2] == "😀 [PHONE] end"
        and "Okafor" not in texts[1]
        and "Lisbon" in texts[1]
    )
    assert texts[1].endswith(
        'né[EMAIL] in 2019, with token = "[SECRET]" or call [PHONE].'
    )
    edge_case_df = masked_df.where("doc_id is null or doc_id not in (1, 2)").select(
        "doc_id", "text"
    )
    assert sort_rows(edge_case_df.collect()) == sort_rows(EDGE_CASE_ROWS)
    assert find_personal_data(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "secret", ["9F3A77C01BE24D5E", "QX7T2LMW90ZK4RPB", "qX7t2LmW90zK4rPb"]
)
@pytest.mark.parametrize(
    "line", ['TOKEN = "{}"!! AND SO ON', "then set api_key={} there"]
)
def test_detects_secrets_regardless_of_case(line, secret):
    text = line.format(secret)
    assert extract_span_texts(text, default_tagger().tag([text]).spans[0]) == [
        ("secret", secret)
    ]


@pytest.mark.parametrize("word", ["A", "Un", "The", "Yesterday", "NATO", "2019"])
def test_repetition_does_not_cause_false_positives(word):
    texts = [
        " ".join(f"{word} {generate_text(i, 8)}." for i in range(n))
        for n in (1, 5, 50, 2000)
    ]
    assert default_tagger().tag(texts).spans == [[]] * len(texts)


def test_adjacent_numbers_are_all_masked(spark):
    cases = {
        "call +1 (202) 555-0143 192.168.10.200 now": "call [NUMBER] [IP] now",
        "paid 4111 1111 1111 1111 10.0.0.1 now": "paid [NUMBER] [IP] now",
        "paid 4111111111111111 5500-0000-0000-0004 now": "paid [NUMBER] [NUMBER] now",
        "call +1 (202) 555-0143 4111111111111111 now": "call [NUMBER] [NUMBER] now",
    }
    years = "in " + " ".join(map(str, range(1950, 2000)))
    docs_df = documents(spark, list(enumerate([*cases, years])))
    masked_df = mask_personal_data(docs_df).orderBy("doc_id")
    assert [row.text for row in masked_df.collect()] == [*cases.values(), years]
    assert collect_by_doc_id(find_personal_data(docs_df))[0].spans == [
        ("ip", 23, 37),
        ("number", 5, 22),
    ]


def test_tagger_learns_custom_entity_kinds_from_annotations(spark):
    rows = [(None, None)]
    for i in range(40):
        ship = generate_text(f"ship {i}", 1).title() + "ia"
        port = generate_text(f"port {i}", 1).title() + "by"
        rows.append(
            (f"the vessel {ship} lay in {port} then", [("ship", 11, 11 + len(ship))])
        )
    schema = "text string, spans array<struct<kind string, start int, end int>>"
    tagger = train_tagger(spark.createDataFrame(rows, schema))
    assert tagger.tag(["the vessel Zebra lay in Dover then"]).spans == [
        [("ship", 11, 16)]
    ]
    assert train_tagger(spark.createDataFrame([], schema)).tag(["Dr. Who"]).spans == [
        []
    ]
