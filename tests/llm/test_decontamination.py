import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from protonflow.llm.cgk import ExhaustiveWalk, Walk, select_walks_for_recall
from protonflow.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
    short_items,
)
from protonflow.llm.edit_distance import find_closest_passage
from protonflow.llm.edit_search import ItemIndex
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    generate_text,
)

pytestmark = pytest.mark.filterwarnings(
    "ignore:some items can match only whole documents"
)

BENCHMARK_ITEMS = [generate_text(f"item {i}", 14 + i) for i in range(40)]


def edit_distances_by_end(item, text, free_start=True):
    """Return the last row of the Levenshtein dynamic programming table."""
    row = [0 if free_start else end for end in range(len(text) + 1)]
    for i, item_char in enumerate(item, 1):
        prev_row, row = row, [i]
        for end, text_char in enumerate(text):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[end + 1] + 1,
                    prev_row[end] + (item_char != text_char),
                )
            )
    return row


def add_typos(item, count, rng):
    chars = list(item)
    for pos in rng.sample(range(len(item)), count):
        chars[pos] = rng.choice(["", "q", chars[pos] + "z"])
    return "".join(chars)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def collect_leak_distances(spark, texts, items, config=ContaminationConfig()):
    """Return the edit distance of each match, keyed by (text index, item index)."""
    dfs = documents(spark, list(enumerate(texts))), benchmark(
        spark, list(enumerate(items))
    )
    report = find_contamination(*dfs, config).collect()
    return {
        (row.doc_id, match.item_id): match.distance
        for row in report
        for match in row.matches
    }


def exhaustive_search(texts, items, config):
    """Compute ``collect_leak_distances`` by brute force, comparing every passage with every text."""
    width = max(map(len, texts))
    code_points = np.array(
        [[ord(char) for char in text.ljust(width, "#")] for text in texts]
    )
    offsets = np.arange(code_points.shape[1] + 1)
    matches = {}

    def compute_match_distances(passage):
        row = np.zeros((len(texts), len(offsets)), int)
        for char in passage:
            row, diagonal = row + 1, row[:, :-1] + (code_points != ord(char))
            row[:, 1:] = np.minimum(row[:, 1:], diagonal)
            row = np.minimum.accumulate(row - offsets, axis=1) + offsets
        distances = row.min(axis=1)
        return np.where(distances <= len(passage) * config.edit_rate, distances, np.inf)

    for item_id, item in enumerate(items):
        size = config.excerpt_sizes(np.array(len(item)))
        excerpt_distances = [
            compute_match_distances(item[start : start + size])
            for start in config.excerpt_starts(len(item))
        ]
        item_distances = compute_match_distances(item)
        best = np.where(
            np.isfinite(item_distances),
            item_distances,
            np.min(excerpt_distances, axis=0),
        )
        matches |= {
            (doc_id, item_id): distance
            for doc_id, distance in enumerate(best)
            if np.isfinite(distance)
        }
    return matches


@settings(max_examples=300, deadline=None)
@given(st.text("abc", min_size=1, max_size=12), st.text("abc", max_size=25))
def test_closest_passage_matches_reference_edit_distance(item, text):
    distance, start, end = find_closest_passage(item, text)
    assert distance == min(edit_distances_by_end(item, text))
    assert (
        distance == edit_distances_by_end(item, text[start:end], free_start=False)[-1]
    )


def test_walk_realigns_after_insertion():
    text = np.frombuffer(generate_text(0, 30).encode(), np.uint8)
    shifted = np.insert(text, 2, ord("q"))
    start = np.array([0])
    walks = [Walk(64, seed) for seed in range(200)]
    mismatch_rate = np.mean(
        [w.embed(text, start)[0] != w.embed(shifted, start)[0] for w in walks]
    )
    assert mismatch_rate < 0.4 < 0.8 < np.mean(text[:48] != shifted[:48])


def test_meets_target_recall_near_max_edit_distance(spark):
    rng = random.Random(0)
    copies = [
        add_typos(item, len(item) // 10 - 1, rng) for item in BENCHMARK_ITEMS * 15
    ]
    texts = [
        f"{generate_text(i, i % 23)} {copy} {generate_text(-i, 9)}"
        for i, copy in enumerate(copies)
    ]
    matches = set(collect_leak_distances(spark, texts, BENCHMARK_ITEMS))
    assert matches <= {(i, i % len(BENCHMARK_ITEMS)) for i in range(len(texts))}
    assert len(matches) >= 0.985 * len(texts)


@pytest.mark.parametrize(
    "index_bytes", [2**28, 40_000], ids=["shared index", "key join"]
)
def test_reports_leak_spans_and_keeps_clean_documents(spark, index_bytes):
    rng, prefix = random.Random(1), "Ünï  😀\n\n"
    uppercased = BENCHMARK_ITEMS[1].upper().replace(" ", " \n")
    leaks = {
        1: f"{prefix}{BENCHMARK_ITEMS[0]} and more",
        2: prefix + uppercased,
        3: f"{generate_text(3, 20_000)} {add_typos(BENCHMARK_ITEMS[30], 5, rng)}",
        4: f"{BENCHMARK_ITEMS[5]} {BENCHMARK_ITEMS[4]} {BENCHMARK_ITEMS[5]}",
        5: "我想知道北京在哪里吗",
        6: " NO\n",
    }
    clean_rows = [
        (10, BENCHMARK_ITEMS[9][:80]),
        (11, BENCHMARK_ITEMS[9][80:]),
        (12, add_typos(BENCHMARK_ITEMS[39], 70, rng)),
    ]
    docs = documents(spark, [*leaks.items(), *clean_rows, *EDGE_CASE_ROWS])
    items = [
        *enumerate(BENCHMARK_ITEMS),
        (0, BENCHMARK_ITEMS[0]),
        (50, None),
        (51, " "),
        (52, "No"),
        (None, "北京在哪里"),
    ]
    args = (
        docs,
        benchmark(spark, items),
        ContaminationConfig(min_chars=5, max_index_bytes=index_bytes),
    )

    report = find_contamination(*args).collect()
    matches = {row.doc_id: row.matches for row in report if row.contaminated}
    assert len(report) == docs.count() and set(matches) == set(leaks)
    assert matches[1] == [(0, 0, len(prefix), len(prefix) + len(BENCHMARK_ITEMS[0]))]
    assert matches[2] == [(1, 0, len(prefix), len(leaks[2]))]
    assert matches[3][0].item_id == 30 and 0 < matches[3][0].distance <= 5
    assert [match.item_id for match in matches[4]] == [4, 5] and matches[4][
        1
    ].start == 0
    assert matches[5] == [(None, 0, 4, 9)] and matches[6] == [(52, 0, 1, 3)]
    clean_df = drop_contaminated(*args)
    assert clean_df.columns == docs.columns and clean_df.count() == len(
        clean_rows
    ) + len(EDGE_CASE_ROWS)


def test_detects_long_excerpt_from_any_part_of_long_item(spark):
    item = generate_text("reading passage", 400)
    rng = random.Random(2)
    starts = [*range(0, len(item) - 384, 97), len(item) - 384]
    excerpt_texts = {
        start: f"{generate_text(start, 20)} {item[start : start + 384]}"
        for start in starts
    }
    other_texts = {
        -1: add_typos(item[700:1200], 15, rng),
        -2: item[:1000] + "q" + item[1000:],
        -3: f"{generate_text(3, 50)} {item[500:600]} {generate_text(4, 50)}",
    }
    docs = documents(spark, [*excerpt_texts.items(), *other_texts.items()])
    report = collect_by_doc_id(find_contamination(docs, benchmark(spark, [(7, item)])))
    for doc_id, text in excerpt_texts.items():
        ((item_id, distance, start, end),) = report[doc_id].matches
        assert (item_id, distance, end - start) == (7, 0, 256) and text[
            start:end
        ] in item
    assert 0 < report[-1].matches[0].distance <= 15
    assert report[-2].matches == [(7, 1, 0, len(item) + 1)]
    assert not report[-3].contaminated
    with pytest.raises(ValueError, match="excerpt_chars"):
        ContaminationConfig(excerpt_chars=10)


def test_results_match_exhaustive_search(spark):
    rng, texts = random.Random(3), []
    items = [
        generate_text(f"sized {size}", 120)[:size].strip()
        for size in (33, 50, 80, 130, 250, 420)
    ]
    for i, item in enumerate(items * 25):
        size = int(len(item) * rng.choice([0.6, 0.7, 0.8, 1, 1]))
        start = rng.randint(0, len(item) - size)
        excerpt = add_typos(item[start : start + size], rng.randint(0, size // 7), rng)
        texts.append(
            " ".join(
                f"{generate_text(i, i % 5)} {excerpt} {generate_text(-i, 3)}".split()
            )
        )
    expected = exhaustive_search(texts, items, ContaminationConfig())
    assert 50 < len(expected) < 120
    assert (
        collect_leak_distances(spark, texts, items, ContaminationConfig(recall=1))
        == expected
    )
    actual = collect_leak_distances(spark, texts, items)
    assert actual.items() <= expected.items() and len(actual) >= len(expected) - 1
    assert (
        collect_leak_distances(
            spark, texts, items, ContaminationConfig(max_index_bytes=10_000)
        )
        == actual
    )


def test_detects_80_percent_overlap_but_not_50_percent_across_item_lengths(spark):
    items = [generate_text(size, 200)[:size].strip() for size in range(45, 460, 7)]
    texts = []
    for item in items:
        size = -(-len(item) * 4 // 5)
        texts += [
            f"so {item[start : start + size]}!"
            for start in (0, len(item) // 13, len(item) - size)
        ]
        texts.append(f"so {item[: len(item) // 2]}!")
    expected = {(i, i // 4) for i in range(len(texts)) if i % 4 < 3}
    assert set(collect_leak_distances(spark, texts, items)) == expected


def test_short_items_match_only_whole_documents_and_are_reported(spark):
    items = ["No", "All of the above", BENCHMARK_ITEMS[0]]
    texts = ["No, nothing is known.", "all of the above is true", "ALL OF\nTHE ABOVE "]
    with pytest.warns(UserWarning, match="short_items"):
        assert collect_leak_distances(spark, texts, items) == {(2, 1): 0}
    short_items_df = short_items(benchmark(spark, list(enumerate([*items, None]))))
    assert sorted(short_items_df.collect()) == [(0, "no"), (1, "all of the above")]


def test_falls_back_to_exhaustive_walk_when_target_recall_is_unreachable():
    passages = [item[:64] for item in BENCHMARK_ITEMS]
    assert [type(walk) for walk in select_walks_for_recall(passages, 0.3, 0.995)] == [
        ExhaustiveWalk
    ]
    assert {type(walk) for walk in select_walks_for_recall(passages, 0.1, 0.995)} == {
        Walk
    }


def test_index_is_built_once_for_all_batches(spark, set_conf, monkeypatch, tmp_path):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    log_path = tmp_path / "builds"

    def build_index_with_logging(*args):
        with log_path.open("a") as log_file:
            print("built", file=log_file)
        return ItemIndex(*args)

    build_index_with_logging.bytes_per_character = ItemIndex.bytes_per_character
    monkeypatch.setattr(
        "protonflow.llm.decontamination.ItemIndex", build_index_with_logging
    )
    assert (
        len(collect_leak_distances(spark, BENCHMARK_ITEMS, BENCHMARK_ITEMS))
        == len(BENCHMARK_ITEMS)
        and log_path.read_text() == "built\n"
    )


def test_empty_tables(spark):
    result = find_contamination(
        documents(spark, [(1, BENCHMARK_ITEMS[0])]), benchmark(spark, [])
    )
    assert result.collect() == [(1, False, [])]
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "x")])).collect()
        == []
    )
