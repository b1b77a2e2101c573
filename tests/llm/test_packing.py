import random
from collections import defaultdict
from fractions import Fraction
from operator import le, sub

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from protonflow.llm.bpe import BpeTokenizer
from protonflow.llm.jobs import pack_documents, read_documents
from protonflow.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_bins,
    pack_examples,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

END = 1


@pytest.fixture(scope="module")
def bpe(tokenizer_dir):
    return BpeTokenizer(tokenizer_dir / "word_bpe_49k.json")


@pytest.fixture(scope="module")
def encode(tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def validate_sequences(segments, limits):
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        sequence = sequences[segment.sequence_id]
        assert segment.offset == sum(previous.length for previous in sequence)
        sequence.append(segment)
    for sequence in sequences.values():
        assert (
            sequence[-1].offset + sequence[-1].length <= limits.tokens
            and len(sequence) <= limits.segments
        )
        assert sum(segment.loss_tokens for segment in sequence) <= limits.loss_tokens
    return sequences


def flatten_packed_tokens(segments):
    """Return sorted (document ID, position, token ID, loss mask) tuples, one per token."""
    return sorted(
        (
            str(segment.doc_id),
            segment.start + n,
            token,
            n >= segment.length - segment.loss_tokens,
        )
        for segment in segments
        for n, token in enumerate(np.frombuffer(segment.ids, "<u4").tolist())
    )


def test_packs_every_token_once_with_minimal_padding(spark, set_conf, bpe, encode):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    rng = random.Random(0)
    limits = SequenceLimits(tokens=256)
    rows = [
        (i, generate_text(i, int(rng.lognormvariate(3, 1)))) for i in range(900)
    ] + EDGE_CASE_ROWS
    segments = pack_examples(documents(spark, rows), bpe, END, limits).collect()
    tokenized = [(str(i), [*encode(text), END]) for i, text in rows]
    expected = [
        (i, n, token, True)
        for i, token_ids in tokenized
        for n, token in enumerate(token_ids)
    ]
    assert flatten_packed_tokens(segments) == sorted(expected)
    assert {(s.doc_id, s.doc_tokens) for s in segments} == {
        (i, len(encode(t)) + 1) for i, t in rows
    }
    assert len(expected) > 0.99 * limits.tokens * len(
        validate_sequences(segments, limits)
    )


def test_instruction_data_respects_token_segment_and_loss_limits(spark, bpe, encode):
    rng = random.Random(1)
    limits = SequenceLimits(tokens=128, segments=4, loss_tokens=40)
    sizes = [(rng.choice([0, 2, 30, 70]), rng.choice([0, 3, 25])) for _ in range(200)]
    rows = [
        (i, generate_text(i, prompt_len), generate_text(-i, response_len))
        for i, (prompt_len, response_len) in enumerate(sizes)
    ]
    schema = "doc_id long, ask string, text string"
    examples_df = spark.createDataFrame([*rows, (900, None, None)], schema)
    packed_df = pack_examples(examples_df.coalesce(2), bpe, END, limits, prompt="ask")
    segments = packed_df.collect()
    expected = [("900", 0, END, True)]
    for i, prompt, response in rows:
        tokens = [(t, False) for t in encode(prompt)] + [
            (t, True) for t in [*encode(response), END]
        ]
        expected += [(str(i), n, *token) for n, token in enumerate(tokens)]
    assert flatten_packed_tokens(segments) == sorted(expected)
    sequences = validate_sequences(segments, limits)
    expected_sequences = {
        i: b"".join(segment.ids for segment in sequence)
        for i, sequence in sequences.items()
    }
    assert (
        dict(assemble_sequences(packed_df).select("sequence_id", "ids").collect())
        == expected_sequences
    )


def test_packing_is_independent_of_row_order_within_partition(spark, bpe):
    docs = documents(
        spark, [(i % 40, generate_text(i, i % 17)) for i in range(80)], partitions=1
    )
    first, second = (
        pack_examples(
            docs.sortWithinPartitions(F.rand(seed)).checkpoint(),
            bpe,
            END,
            SequenceLimits(64),
        ).collect()
        for seed in (1, 2)
    )
    assert first == second


def test_items_with_complementary_demands_share_a_bin():
    demands = np.array([[6, 4, 4, 3], [1, 8, 1, 9]])
    assert sorted(map(sorted, pack_bins(demands, np.array([10, 10])))) == [
        [0, 3],
        [1, 2],
    ]


def test_handles_empty_input_and_rejects_invalid_limits(spark, bpe):
    assert pack_examples(documents(spark, []), bpe, END).collect() == []
    with pytest.raises(ValueError, match="at least 1"):
        SequenceLimits(loss_tokens=0)


def reference_pack(demands, capacity):
    """Pack bins with a non-vectorized dot-product heuristic, using exact rational arithmetic."""
    weights = [
        Fraction(sum(column), limit) for column, limit in zip(zip(*demands), capacity)
    ]
    unassigned, bins = list(range(len(demands))), []

    def score_item(item, remaining):
        dimensions = zip(weights, demands[item], remaining, capacity)
        return sum(
            weight * Fraction(demand * free, limit**2)
            for weight, demand, free, limit in dimensions
        )

    while unassigned:
        remaining = capacity
        bins.append([])
        while candidates := [
            i for i in unassigned if all(map(le, demands[i], remaining))
        ]:
            bins[-1].append(
                max(candidates, key=lambda item: score_item(item, remaining))
            )
            unassigned.remove(bins[-1][-1])
            remaining = list(map(sub, remaining, demands[bins[-1][-1]]))
    return bins


@pytest.mark.parametrize("capacity", [(128, 4, 40), (500, 500, 500), (97, 2, 97)])
def test_pack_bins_matches_reference(capacity):
    rng = random.Random(0)
    lengths = [rng.choice([5, 5, rng.randint(1, 97)]) for _ in range(120)]
    demands = [(length, 1, rng.randint(0, min(length, 40))) for length in lengths]
    assert pack_bins(np.array(demands).T, np.array(capacity)) == reference_pack(
        demands, capacity
    )


def test_short_documents_pack_into_full_sequences(spark, tokenizer_dir):
    docs = documents(
        spark, [(i, "one two three four five six seven") for i in range(6400)], 1
    )
    sizes = pack_documents(docs).groupBy("sequence_id").sum("length").collect()
    assert [size for _, size in sizes] == [2048] * 25


@pytest.mark.parametrize(("chosen", "expected"), [(None, 2**23), ("268435456", 2**28)])
def test_arrow_batch_size_is_lowered_only_by_jobs_when_unset(
    spark, bpe, typical_data, chosen, expected
):
    session = spark.newSession()
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.unset(conf_key)
    if chosen:
        session.conf.set(conf_key, chosen)
    pack_examples(documents(session, []), bpe, END)
    assert session.conf.get(conf_key, None) == chosen
    read_documents(session, typical_data)
    assert int(session.conf.get(conf_key)) == expected
