import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest

from protonflow.llm.arrays import lengths_to_offsets, mix64
from protonflow.llm.jaccard import JaccardRule
from protonflow.llm.jaccard_join import JaccardJoin
from protonflow.llm.pigeonhole import SegmentedSets
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, sort_rows
from tests.llm.test_near_duplicates import (
    brute_force,
    get_shingles,
    generate_near_duplicates,
)


def make_partition(sets, rule):
    elements = np.concatenate(
        [np.sort(mix64(np.array(sorted(members), np.uint64))) for members in sets]
    )
    return SegmentedSets(
        elements, lengths_to_offsets([len(members) for members in sets]), rule
    )


def count_other_key_occurrences(keys):
    counts = Counter(keys.hashes[keys.held].tolist())
    return np.array([counts[key] for key in keys.hashes.tolist()]) - keys.held


def candidates(partition):
    inverted_index = defaultdict(list)
    for row, key, is_probe in zip(
        *partition.allocate(count_other_key_occurrences(partition.index_keys()))
    ):
        inverted_index[key].append((int(row), is_probe))
    pairs = (
        pair
        for postings in inverted_index.values()
        for pair in combinations(sorted(postings), 2)
    )
    return {
        (a, b)
        for (a, a_is_probe), (b, b_is_probe) in pairs
        if a != b and (a_is_probe or b_is_probe)
    }


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_filter_has_no_false_negatives_across_set_sizes(percent):
    rng, unique_ids, sets = random.Random(percent), iter(range(1, 10**9)), []
    for size in [*range(1, 40), *range(40, 400, 9)]:
        base = [next(unique_ids) for _ in range(size)]
        max_extra = size * (100 - percent) // percent
        sets += [set(base), set(base[: -(-size * percent // 100)])]
        sets += [{*base, *(next(unique_ids) for _ in range(max_extra))}]
        for _ in range(4):
            subset = rng.sample(base, max(size - rng.randint(0, max_extra // 2 + 1), 1))
            sets.append(
                {
                    *subset,
                    *(
                        next(unique_ids)
                        for _ in range(rng.randint(0, max_extra // 2 + 1))
                    ),
                }
            )
    similar_pairs = {
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if j - i < 7 and 100 * len(a & b) >= percent * len(a | b)
    }
    partition = make_partition(sets, JaccardRule(percent / 100))
    assert len(similar_pairs) > 200 and similar_pairs <= candidates(partition)
    is_candidate = partition.may_have_partner(
        count_other_key_occurrences(partition.subset_keys())
    )
    assert is_candidate[np.array(list(similar_pairs))].all()


def test_sets_sharing_only_boilerplate_are_not_candidates():
    sets = [{*range(1, 100), *range(1000 * n, 1000 * n + 200)} for n in range(1, 200)]
    partition = make_partition(sets, JaccardRule(0.8))
    assert candidates(partition) == set()
    assert (
        partition.may_have_partner(
            count_other_key_occurrences(partition.subset_keys())
        ).mean()
        < 0.05
    )


def test_allowances_sum_to_budget_and_cost_at_most_twice_optimal():
    rng = np.random.default_rng(0)
    partition = make_partition([range(1, 21)], JaccardRule(0.8))
    assert partition.n_segments.tolist() == [8]
    allocations = np.array(
        [
            allocation
            for allocation in product(range(3), repeat=8)
            if sum(allocation) == 5
        ]
    )
    for first_costs, second_costs in rng.integers(0, 30, (200, 2, 8)):
        allowances = partition.allowances(first_costs, second_costs)
        costs = (np.vstack([allowances, allocations])[:, :, None] > [0, 1]) * np.c_[
            first_costs, second_costs
        ]
        actual_cost, *feasible_costs = costs.sum(axis=(1, 2))
        assert allowances.sum() == 5 and actual_cost <= 2 * min(feasible_costs)


def corpus():
    tokens = [f"w{i}" for i in range(104)]
    rows = [*enumerate(generate_near_duplicates(1, 40, 120, 6)), *EDGE_CASE_ROWS]
    rows += [
        (100, " ".join(tokens)),
        (101, " ".join(tokens[:84])),
        (102, " ".join(tokens[21:])),
    ]
    rows += [
        (110, "Two  Words"),
        (111, "two\twords"),
        (112, "two words É"),
        (113, "two words é"),
    ]
    rows += [(120, None), (121, generate_text("nameless", 30))]
    rows += [
        (200 + i, " ".join(f"c{n}" for n in range(9 * i, 9 * i + 100)))
        for i in range(12)
    ]
    return rows + [(300 + i, generate_text("copy", 40)) for i in range(30)]


def test_components_and_pairs_match_brute_force(spark):
    rows = corpus()
    join = JaccardJoin(documents(spark, rows))
    components = join.components().collect()
    assert sort_rows(components) == sort_rows(row[:3] for row in brute_force(rows, 80))
    component_ids = {row.doc_id: row.component_id for row in components}
    assert [component_ids[i] for i in (101, 102, 111, 113, 211)] == [
        100,
        102,
        110,
        113,
        200,
    ]

    duplicates = {8: 3, 10: 3, 111: 110} | dict.fromkeys(range(301, 330), 300)
    assert dict(join.copies().collect()) == duplicates
    shingle_sets = {
        i: get_shingles(text)
        for i, text in rows
        if i is not None and i not in duplicates
    }
    assert sorted(join.pairs().collect()) == [
        (i, j, len(a & b), len(a | b))
        for (i, a), (j, b) in combinations(sorted(shingle_sets.items()), 2)
        if a and 100 * len(a & b) >= 80 * len(a | b)
    ]


def test_components_match_brute_force_when_groups_exceed_tile_weight(
    spark, as_on_a_cluster
):
    rows = [
        *enumerate(generate_near_duplicates(3, 90, 100, 6)),
        (5, generate_text(5, 50)),
        (500, generate_text(5, 50) + " tail"),
    ]
    result = (
        JaccardJoin(documents(spark, rows), tile_weight=9000).components().collect()
    )
    assert sort_rows(result) == sort_rows(row[:3] for row in brute_force(rows, 80))


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_handles_input_without_shingles(spark, rows):
    components_df = JaccardJoin(documents(spark, rows)).components()
    assert sorted(components_df.collect()) == [
        (doc_id, 0, doc_id) for doc_id, _ in rows
    ]
