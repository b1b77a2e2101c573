import os
import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from protonflow.llm import induced_sort
from protonflow.llm.parcels import FAN_OUT_SETTING
from protonflow.llm.repeated_passages import remove_repeated_passages
from protonflow.llm.spill import PriorityQueue, ScratchDirectory, SpillBuffer
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, sort_rows


def brute_force(rows, window):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(data) - window + 1):
            first_doc_ids.setdefault(data[start : start + window], doc_id)
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + window]] < doc_id
            ):
                removal_mask[start : start + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def removed(spark, rows, window=50, **options):
    result = remove_repeated_passages(
        documents(spark, rows), window, **options
    ).collect()
    return sort_rows(
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), r.kept) for r in result
    )


def make_repeated_passage_corpus():
    rng = random.Random(0)
    source = generate_text("source", 300, "fr")
    rows = []
    for i in rng.sample(range(1000), 90):
        starts = [rng.randrange(len(source)) for _ in range(2)]
        excerpts = [source[start : start + rng.randint(30, 150)] for start in starts]
        common_line = generate_text("line", 14) * (i % 3 == 0)
        rows.append(
            (
                i,
                f"{generate_text(i, 10)}{excerpts[0]}{common_line}{generate_text(-i, 8)}{excerpts[1]}",
            )
        )
    rows += [(2000 + i, generate_text("copy", 60)) for i in range(40)]
    return rows + [
        (3000, "ab" * 90),
        (3001, "ba" * 40 + "c"),
        (3002, generate_text("self", 20) * 2),
    ]


def test_removal_matches_brute_force_on_edge_case_rows(spark):
    passage = "".join(map(chr, range(65, 115)))
    rows = [
        *make_repeated_passage_corpus(),
        *EDGE_CASE_ROWS,
        (9100, "a" * 70),
        (9101, generate_text("nameless", 30)),
    ]
    rows += [
        (4000, passage),
        (4001, passage[:49]),
        (4002, f"<{passage}>"),
        (9008, generate_text("twice", 25)),
    ]
    result = removed(spark, rows)
    assert result == sort_rows(brute_force(rows, 50))
    assert (4002, 52, [(1, 51)], b"<>") in result


def test_removal_matches_brute_force_with_small_blocks_low_fan_out_and_skew(
    spark, set_conf
):
    set_conf({FAN_OUT_SETTING: "6"})
    rows = make_repeated_passage_corpus()
    result = removed(spark, rows, block_bytes=5000, shard_bytes=1500)
    assert result == sort_rows(brute_force(rows, 50))


def test_shards_exceeding_queue_memory_spill_and_clean_up(spark, tmp_path):
    rows = make_repeated_passage_corpus()
    spill_dir = tmp_path / "spills"
    result = removed(spark, rows, 20, queue_bytes=20_000, spill_folder=str(spill_dir))
    assert result == sort_rows(brute_force(rows, 20))
    assert list(spill_dir.iterdir()) == []


def test_handles_empty_input_and_null_text(spark):
    assert removed(spark, []) == []
    assert removed(spark, [(1, None)]) == [(1, 0, [], b"")]


def assert_sorted(strings, scratch, max_lcp=12):
    buffer = SpillBuffer(scratch)
    concatenated = b"".join(string + b"\0" for string in strings)
    for offset in range(0, len(strings), 5):
        buffer.append(
            np.frombuffer(b"\0".join([*strings[offset : offset + 5], b""]), np.uint8)
        )
    batches = list(induced_sort.sort_suffixes(buffer, scratch, max_lcp))
    positions = [position for batch, _ in batches for position in batch]
    suffixes = [
        concatenated[start : concatenated.index(0, start)] for start in positions
    ]
    assert sorted(positions) == [
        start for start, byte in enumerate(concatenated) if byte
    ]
    assert suffixes == sorted(suffixes, reverse=True)
    expected_lcp = [
        len(os.path.commonprefix(pair)[:max_lcp])
        for pair in zip([b"", *suffixes], suffixes)
    ]
    assert [length for _, batch in batches for length in batch] == expected_lcp


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text("abc", max_size=40).map(str.encode), max_size=12))
def test_induced_sort_matches_builtin_sort(strings):
    assert_sorted(strings, ScratchDirectory("unused", memory=2**24))


def test_induced_sort_recurses_on_disk(tmp_path, monkeypatch):
    fibonacci = [b"a", b"ab"]
    while len(fibonacci[-1]) < 300:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    calls = []
    original_sort = induced_sort.sort_suffixes
    monkeypatch.setattr(
        induced_sort,
        "sort_suffixes",
        lambda *args, **kwargs: calls.append(kwargs) or original_sort(*args, **kwargs),
    )
    with ScratchDirectory(str(tmp_path), memory=800) as scratch:
        assert_sorted(
            [*fibonacci, bytes(range(60, 1, -1)), bytes(range(1, 60))] * 2, scratch
        )
    assert len(calls) >= 4
    assert scratch.files_written > 100


def test_priority_queue_preserves_order_when_spilling(tmp_path):
    rng, expected_keys = np.random.default_rng(0), []
    with ScratchDirectory(str(tmp_path), memory=1600) as scratch:
        queue = PriorityQueue(scratch, 2)
        for _ in range(60):
            keys = rng.integers(300, size=50)
            queue.push(np.column_stack([keys, -keys]))
            expected_keys = sorted([*expected_keys, *keys])
            assert queue.pop(20).tolist() == [[key, -key] for key in expected_keys[:20]]
            expected_keys = expected_keys[20:]
        assert (
            np.concatenate(list(queue.drain_groups()))[:, 0].tolist() == expected_keys
        )
    assert scratch.files_written > 10
