import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from protonflow.llm.fill_in_middle import (
    InfillingConfig,
    apply_fill_in_middle,
    restore_text,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, sort_rows

FRAGMENTS = [
    "\n",
    "\n",
    "\r\n",
    "word ",
    "é",
    "😀",
    "<",
    "P>",
    "<M",
    ">",
    "\x00",
    " ",
    "«",
    "中",
]


def reference_fill_in_middle(doc_id, text, config):
    text = text or ""
    units = (
        re.findall(r"[^\n]*\n|[^\n]+", text) if config.unit == "line" else list(text)
    )
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    )
    hashes = [
        int(digest.hexdigest()[offset : offset + 8], 16) for offset in (0, 8, 16, 24)
    ]
    has_sentinel = any(sentinel in text for sentinel in config.sentinels)
    if not text or has_sentinel or hashes[2] % 100 >= config.percent:
        return doc_id, len(units), "plain", None, None, text, text
    i, j = sorted(value % (len(units) + 1) for value in hashes[:2])
    parts = ["".join(part_units) for part_units in (units[:i], units[i:j], units[j:])]
    p, m, s = (sentinel + part for sentinel, part in zip(config.sentinels, parts))
    form, output = (
        ("spm", s + p + m)
        if hashes[3] % 100 < config.spm_percent
        else ("psm", p + s + m)
    )
    return doc_id, len(units), form, len(parts[0]), len(parts[1]), output, text


@pytest.mark.parametrize(
    "infilling",
    [
        InfillingConfig(),
        InfillingConfig(percent=60, spm_percent=20, unit="character", seed=1),
        InfillingConfig(unit="character", sentinels=("<|prefix|>", "«", "<|s|>")),
    ],
    ids=["lines", "characters", "sentinels"],
)
def test_output_matches_reference_and_round_trips(spark, infilling):
    rng = random.Random(0)
    rows = [
        (i, "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14)))) for i in range(1500)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (-1, "\n"),
        (-2, "a <S> b\nc\n"),
        (-3, f"{generate_text(0, 9)} é\n" * 60_000),
    ]
    examples_df = apply_fill_in_middle(documents(spark, rows), infilling)
    result = examples_df.withColumn(
        "restored", restore_text(infilling=infilling)
    ).collect()
    assert sort_rows(result) == sort_rows(
        reference_fill_in_middle(*row, infilling) for row in rows
    )
    assert (
        min(
            Counter(row.form for row in result)[form]
            for form in ("plain", "psm", "spm")
        )
        > 50
    )


def test_known_input_produces_expected_output(spark):
    # This doc_id hashes to split points after lines 1 and 3, in suffix-first (SPM) order.
    (row,) = apply_fill_in_middle(documents(spark, [(26, "é\nb\nc\nd")])).collect()
    assert row == (26, 4, "spm", 2, 4, "<S>d<P>é\n<M>b\nc\n")


def test_restore_text_returns_null_for_malformed_output(spark):
    cases = [
        ("<P>a<S>c<M>b", "psm", "abc"),
        ("<P>a<S>c<M>b", "spm", None),
        ("<P>a<S>c<M>b", "plain", "<P>a<S>c<M>b"),
        ("<P>a<S>c", "psm", None),
        ("<S>c<P>a<M>b", "spm", "abc"),
        ("x<P>a<S>c<M>b", "psm", None),
        ("<P>a<M>b<S>c", "psm", None),
        ("no marks", "psm", None),
        ("<S>c<P>a<M>b", "other", None),
        ("text", None, None),
        (None, "plain", None),
        ("<P><S><M>", "psm", ""),
    ]
    cases_df = spark.createDataFrame(
        cases, "out string, kind string, expected string"
    ).coalesce(1)
    restored = cases_df.select(restore_text("out", F.col("kind")), "expected").collect()
    assert [actual for actual, _ in restored] == [expected for _, expected in restored]


def test_empty_input_returns_no_rows(spark):
    assert (
        apply_fill_in_middle(documents(spark, [])).select(restore_text()).collect()
        == []
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"percent": 101},
        {"unit": "word"},
        {"sentinels": ("<A>", "<A>", "<B>")},
        {"sentinels": ("ab", "bc", "x")},
        {"sentinels": ("##", "<M>", "<S>")},
        {"sentinels": ("", "<M>", "<S>")},
    ],
)
def test_rejects_invalid_or_irreversible_config(settings):
    with pytest.raises(ValueError):
        InfillingConfig(**settings)
