import json
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from protonflow.llm.bpe import BpeTokenizer
from protonflow.llm.token_counts import (
    count_tokens,
    compute_prefix_counts,
    max_prefix_length,
    count_prefix_tokens,
    token_count_at,
    truncate_to_budget,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    generate_text,
    sort_rows,
)

FRAGMENTS = [
    *(
        "a",
        "the",
        "E",
        "aaa",
        "'",
        "s",
        "re",
        "ll",
        " ",
        " ",
        "\n",
        "\t",
        "1",
        "23",
        "!",
        "--",
    ),
    *(
        "é",
        "e\u0301",
        "İ",
        "Σ",
        "中",
        "😀",
        "²",
        "\xa0",
        "\x1c",
        "\x85",
        "\u2028",
        "\u3000",
    ),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|"),
]
TEXT = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join)
TEXTS = st.lists(TEXT, max_size=30)


@pytest.fixture(scope="module")
def load(tokenizer_dir):
    def load_with_reference(name):
        reference = Tokenizer.from_file(str(tokenizer_dir / name))
        return (
            BpeTokenizer.named(name),
            lambda text: reference.encode(text, add_special_tokens=False).ids,
        )

    return {
        "bytes": load_with_reference("byte_bpe_50k.json"),
        "words": load_with_reference("word_bpe_49k.json"),
    }


@pytest.mark.parametrize("kind", ["bytes", "words"])
@settings(max_examples=150, deadline=None)
@given(texts=TEXTS)
def test_token_ids_match_reference_tokenizer(load, kind, texts):
    bpe, encode = load[kind]
    ids, offsets = bpe.encode(texts)
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        *map(encode, texts)
    ]


@settings(max_examples=150, deadline=None)
@given(texts=TEXTS)
def test_prefix_counts_match_independently_encoded_prefixes(load, texts):
    bpe, encode = load["bytes"]
    counts, offsets = compute_prefix_counts(texts, bpe)
    expected = [[len(encode(text[:n])) for n in range(len(text) + 1)] for text in texts]
    assert [counts[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_counts_cover_full_text_of_edge_case_rows(spark, load):
    bpe, encode = load["bytes"]
    counts_df = count_tokens(documents(spark, EDGE_CASE_ROWS), bpe, 10)[
        "doc_id", "n_bytes", "n_tokens"
    ]
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    expected = [
        (doc_id, len(text.encode()), len(encode(text))) for doc_id, text in texts
    ]
    assert sort_rows(counts_df.collect()) == sort_rows(expected)
    assert count_tokens(documents(spark, []), bpe, 10).collect() == []


def test_truncation_keeps_longest_prefix_within_budget(spark, load):
    bpe, encode = load["bytes"]
    texts = {
        1: "It is extraordinary, naïve 😀",
        2: generate_text(2, 30),
        3: "",
        4: "short",
    }
    docs_df = documents(spark, [*texts.items(), (5, None)])
    truncated_df = truncate_to_budget(docs_df, bpe, 3)
    assert truncated_df.columns == docs_df.columns
    max_lengths = {
        i: max(n for n in range(len(text) + 1) if len(encode(text[:n])) <= 3)
        for i, text in texts.items()
    }
    expected = {i: text[: max_lengths[i]] for i, text in texts.items()}
    assert {
        i: row.text for i, row in collect_by_doc_id(truncated_df).items()
    } == expected | {5: None}
    assert expected[1] == "It is extraordinary" and len(encode("It is extraordina")) > 3

    counts_df = count_prefix_tokens(docs_df, bpe)
    result_df = counts_df.select(
        "doc_id",
        max_prefix_length(counts_df.counts, 3),
        token_count_at(counts_df.counts, 12),
    )
    expected_rows = [
        (i, max_lengths[i], len(encode(text[:12]))) for i, text in texts.items()
    ]
    assert sorted(result_df.collect()) == [*expected_rows, (5, 0, 0)]


def test_rejects_unsupported_tokenizers(spark, load, tokenizer_dir, tmp_path):
    spec = json.loads((tokenizer_dir / "byte_bpe_50k.json").read_text())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="supported"):
        BpeTokenizer.named("other.json", str(tmp_path))
    with pytest.raises(ValueError, match="does not rewrite"):
        count_tokens(documents(spark, []), load["words"][0], 5)
