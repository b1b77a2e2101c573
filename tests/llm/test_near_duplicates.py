import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from protonflow.llm.arrays import mix64
from protonflow.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    partition_edges_by_node,
)
from protonflow.llm.near_duplicates import (
    MinHashConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from protonflow.llm.superminhash import compute_signatures
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    lowercase_words,
    generate_text,
    sort_rows,
    words,
)
from tests.measure import measured


def reference_connected_components(nodes, edges):
    root = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if root[a] != root[b]]:
        for a, b in unmerged_edges:
            root[a] = root[b] = min(root[a], root[b])
    return root


def get_shingles(text):
    tokens = lowercase_words(text)
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force(rows, threshold_pct):
    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    valid_sets = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    edges = [
        (i, j)
        for i, a in valid_sets
        for j, b in valid_sets
        if 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    root = reference_connected_components([doc_id for doc_id, _ in rows], edges)
    return sort_rows(
        (i, len(shingles), root[i], root[i] == i) for i, shingles in shingle_sets
    )


def generate_near_duplicates(seed, count, length, max_edits):
    rng = random.Random(seed)
    base = words(seed, length)
    for i in range(count):
        edited = list(base)
        for pos in rng.sample(range(length), rng.randint(0, max_edits)):
            edited[pos] = f"edit{i % 7}"
        yield " ".join(edited)


def test_groups_match_brute_force_on_edge_cases_and_at_threshold(spark):
    tokens = [f"w{i}" for i in range(104)]
    rows = [*enumerate(generate_near_duplicates(1, 25, 120, 4)), *EDGE_CASE_ROWS]
    rows += [
        (100, " ".join(tokens)),
        (101, " ".join(tokens[:89])),
        (102, " ".join(tokens[16:])),
    ]
    rows += [
        (110, "Two  Words"),
        (111, "two\twords"),
        (112, "two words É"),
        (113, "two words é"),
    ]
    rows += [(120, None), (121, generate_text("nameless", 30))]
    result = group_near_duplicates(
        documents(spark, rows), MinHashConfig(0.85)
    ).collect()
    assert sort_rows(result) == brute_force(rows, 85)
    component_ids = {row.doc_id: row.component_id for row in result}
    assert [component_ids[i] for i in (101, 102, 111, 113, 120)] == [
        100,
        102,
        110,
        113,
        120,
    ]


def test_components_match_brute_force_when_groups_exceed_tile_weight(
    spark, as_on_a_cluster
):
    # Document 0 falls in most LSH buckets but has no near duplicate; its variants form pairs.
    base, rows = words(2, 150), []
    for pair_id in range(20):
        edited = [
            f"pair{pair_id}" if pos % 50 == pair_id else word
            for pos, word in enumerate(base)
        ]
        rows += [
            (pair_id + 1, " ".join(edited)),
            (pair_id + 51, " ".join([*edited, "more"])),
        ]
    rows += [(0, " ".join(base))] + [
        (100 + i, generate_text("copy", 40)) for i in range(30)
    ]
    result = group_near_duplicates(
        documents(spark, rows), MinHashConfig(0.85, tile_weight=4000)
    )
    assert sort_rows(result.collect()) == brute_force(rows, 85)


def template_pages(count):
    """Generate pages with 200 shared and 30 page-specific words; only 7 and 8 are near duplicates."""
    rows = [
        (i, f"{generate_text('template', 200)} {generate_text(i, 30)}")
        for i in range(count)
    ]
    rows[8] = (8, rows[7][1] + " more")
    return rows


def test_shuffle_size_scales_linearly_for_templated_pages(spark, as_on_a_cluster):
    shuffled_bytes = []
    for count in (1000, 2000):
        docs = documents(spark, template_pages(count))
        with measured(spark) as metrics:
            groups_df = group_near_duplicates(docs, MinHashConfig(0.85))
            assert groups_df.where("not kept").collect() == [(8, 227, 7, False)]
        shuffled_bytes.append(metrics.shuffled_bytes)
    assert shuffled_bytes[1] <= 2.2 * shuffled_bytes[0]


def test_groups_pages_transitively_through_template_only_document(spark):
    rows = [*template_pages(1500), (1500, generate_text("template", 200))]
    rows += [(1501, f"{generate_text('template', 200)} {generate_text('longer', 35)}")]
    groups_df = group_near_duplicates(documents(spark, rows), MinHashConfig(0.85))
    assert sorted(groups_df.groupBy("component_id").count().collect()) == [
        (0, 1501),
        (1501, 1),
    ]


def test_deduplication_preserves_schema_and_keeps_one_row_per_group(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (5, generate_text(5, 80)),
        (3, generate_text(5, 80) + " tail"),
        (4, generate_text(4, 80)),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        {*rows} - {rows[-3]}
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_on_long_chain_and_large_star(spark, set_conf):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    chain = random.Random(0).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(100, 400)), (7, 7)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result = connected_components(spark.createDataFrame(edges, EDGE_SCHEMA)).collect()
    assert sorted(result) == sorted(
        (n, root) for n, root in expected.items() if n != root
    )


@pytest.mark.parametrize("hub", [-1, 10**6])
def test_hub_edges_are_partitioned_without_skew(spark, as_on_a_cluster, hub):
    edges_df = spark.range(8000).select(
        F.lit(hub).cast("long").alias("node"), F.expr("id as root")
    )
    partition_ids_df = partition_edges_by_node(edges_df).select(
        F.spark_partition_id().alias("task")
    )
    sizes = [size for _, size in partition_ids_df.groupBy("task").count().collect()]
    assert sum(sizes) == 8000 and max(sizes) < 1200


def test_signatures_are_unbiased_with_lower_variance_than_standard_minhash():
    trials, length, similarity = 1500, 128, 0.5
    elements = mix64(np.arange(trials * 40, dtype=np.uint64)).reshape(trials, 40)
    first, second = (
        compute_signatures(part.ravel(), np.arange(trials + 1) * 30, length)
        for part in (elements[:, :30], elements[:, 10:])
    )
    estimates = (first == second).mean(axis=1)
    assert estimates.mean() == pytest.approx(similarity, abs=0.004)
    assert estimates.var() < 0.65 * similarity * (1 - similarity) / length


def test_band_count_is_derived_from_false_negative_rate():
    assert [MinHashConfig(threshold).bands for threshold in (0.8, 0.85, 1.0)] == [
        46,
        30,
        1,
    ]
    with pytest.raises(ValueError, match="threshold"):
        MinHashConfig(0)
