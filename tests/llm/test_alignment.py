import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from protonflow.llm.alignment import (
    align_tokens,
    count_links,
    parse_groups,
    score_links,
)
from protonflow.llm.vocabularies import load_vocabulary
from protonflow.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, sort_rows

TOKENIZER_FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"
FRAGMENTS = [
    *(" ", " ", " ", "  ", "\n", "\t", " ", "　", "\x00", "'s", "'", "the", "ing", "A"),
    *("12", "é", "😀", "中文", "ﬁ", "!?", "<s>", "<0x41>", "<|endoftext|>", "�"),
]
# Byte-level vocabularies map these bytes to the same code points, and the rest to U+0100 upwards.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE}
CHAR_TO_BYTE |= {
    chr(256 + n): byte for n, byte in enumerate(sorted({*range(256)} - {*PRINTABLE}))
}


class ReferenceTokenizers:
    """Wrapper that calls both tokenizer libraries directly, one full text at a time."""

    def __init__(self, tokenizer_dir):
        self.a = Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILES[0]))
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(
            model_file=str(tokenizer_dir / TOKENIZER_FILES[1])
        )

    def ids(self, text):
        return self.a.encode(" " + text, add_special_tokens=False).ids, self.b.encode(
            text
        )

    def tokens(self, text):
        """Return each tokenizer's tokens as ``(id, start, end)`` tuples with byte offsets."""
        a_ids, b_ids = self.ids(text or "")
        a_bytes = [bytes(map(CHAR_TO_BYTE.get, self.a.id_to_token(n))) for n in a_ids]
        b_bytes = [
            (
                bytes([int(piece[3:5], 16)])
                if self.b.is_byte(n)
                else piece.replace("▁", " ").encode()
            )
            for n, piece in zip(b_ids, map(self.b.id_to_piece, b_ids))
        ]
        if (
            not text
            or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode()
        ):
            return [], []
        return [
            [
                (n, *span)
                for n, span in zip(
                    ids, pairwise(accumulate(map(len, token_bytes), initial=0))
                )
            ]
            for ids, token_bytes in ((a_ids, a_bytes), (b_ids, b_bytes))
        ]


def brute_force(rows, tokenizers):
    """Compute expected scored rows and corpus-wide link counts from the tokens covering each byte."""
    aligned_rows = []
    for doc_id, text in rows:
        a_tokens, b_tokens = tokenizers.tokens(text)
        a_by_byte, b_by_byte = (
            [t for t in tokens for _ in range(*t[1:])]
            for tokens in (a_tokens, b_tokens)
        )
        links = [(a[0], b[0]) for a, b in set(zip(a_by_byte, b_by_byte))]
        boundaries = sorted(
            {0} | {end for *_, end in a_tokens} & {end for *_, end in b_tokens}
        )
        groups = [
            "|".join(
                ",".join(str(t[0]) for t in dict.fromkeys(tokens[i:j]))
                for tokens in (a_by_byte, b_by_byte)
            )
            for i, j in pairwise(boundaries)
        ]
        aligned_rows.append(
            (
                doc_id,
                len(a_tokens),
                len(b_tokens),
                len(groups),
                len(links),
                ";".join(groups),
                links,
            )
        )
    counts = Counter(link for *_, links in aligned_rows for link in links)
    max_counts = defaultdict(int)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    is_best = {link: count == max_counts[link[1]] for link, count in counts.items()}
    scored_rows = [
        (*row, sum(map(is_best.get, doc_links)), sum(map(counts.get, doc_links)))
        for *row, doc_links in aligned_rows
    ]
    return scored_rows, [
        (*link, count, is_best[link]) for link, count in counts.items()
    ]


@pytest.fixture(scope="module")
def libraries(tokenizer_dir):
    return ReferenceTokenizers(tokenizer_dir)


@pytest.fixture(scope="module")
def vocabularies(tokenizer_dir):
    return [load_vocabulary(name, str(tokenizer_dir)) for name in TOKENIZER_FILES]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4)
)
def test_token_ids_match_reference_tokenizers(libraries, vocabularies, texts):
    prefixed_texts = pa.array([f" {text}" for text in texts])
    encoded = [
        vocabulary.encode(prefixed_texts).to_pylist() for vocabulary in vocabularies
    ]
    assert list(zip(*encoded)) == [libraries.ids(text) for text in texts]


@pytest.mark.parametrize("broadcast_limit", [2**26, -1], ids=["broadcast", "shuffle"])
def test_scored_alignments_match_brute_force(
    spark, set_conf, libraries, vocabularies, broadcast_limit
):
    set_conf({BROADCAST_LIMIT_SETTING: str(broadcast_limit)})
    rng = random.Random(0)
    rows = [
        (i, "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 20)))) for i in range(300)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (None, "no id"),
        (-1, "B reads a▁mark as a space"),
        (-2, generate_text(2, 60_000)),
    ]
    aligned_df = align_tokens(documents(spark, rows, partitions=2), *vocabularies)
    expected_rows, expected_counts = brute_force(rows, libraries)
    assert sort_rows(score_links(aligned_df).collect()) == sort_rows(expected_rows)
    assert sort_rows(count_links(aligned_df).collect()) == sort_rows(expected_counts)
    assert (-1, 0, 0, 0, 0, "", 0, 0) in expected_rows


def test_tied_links_all_count_as_best_and_groups_are_parsed(spark, vocabularies):
    # Tokenizer A yields " 12", " f" and "ür"; B yields "▁", "1", "2" and "▁für".
    aligned_df = align_tokens(
        documents(spark, [(1, "12 für"), (2, None)]), *vocabularies
    )
    result = (
        score_links(aligned_df)
        .withColumn("groups", parse_groups())
        .orderBy("doc_id")
        .collect()
    )
    group_sizes = [(len(group.a_ids), len(group.b_ids)) for group in result[0].groups]
    assert group_sizes == [(1, 3), (2, 1)] and result[1].groups == []
    assert result[0].n_links == result[0].n_best == result[0].count_sum == 5


def test_scores_links_with_counts_from_another_corpus(spark, vocabularies):
    counts_df = count_links(
        align_tokens(documents(spark, [(1, "the the the")]), *vocabularies)
    )
    aligned_df = align_tokens(
        documents(spark, [(1, "the end"), (2, "end")]), *vocabularies
    )
    scored_df = score_links(aligned_df, counts_df).select(
        "doc_id", "n_links", "n_best", "count_sum"
    )
    assert sorted(scored_df.collect()) == [(1, 2, 1, 3), (2, 1, 0, 0)]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no tokens"]
)
def test_handles_input_without_tokens(spark, vocabularies, rows):
    result = score_links(align_tokens(documents(spark, rows), *vocabularies)).collect()
    assert sorted(result) == [(doc_id, 0, 0, 0, 0, "", 0, 0) for doc_id, _ in rows]


def test_rejects_tokenizer_that_normalizes_text(tokenizer_dir):
    with pytest.raises(ValueError, match="rewrites"):
        load_vocabulary("word_bpe_49k.json", str(tokenizer_dir))
