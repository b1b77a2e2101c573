"""End-to-end tests for the jobs and the pipeline on complete data directories."""

import hashlib
import zlib
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from protonflow.llm import jobs, jobs_sql
from protonflow.llm.stages import StageCheckpoints
from tests.compare import assert_same_table, run_sql
from tests.llm import test_alignment
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    generate_text,
)
from tests.llm.test_repeated_passages import brute_force


@pytest.fixture(scope="module")
def small_data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def huge_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("huge")
    item = generate_text("item", 30)
    lines = "".join(f"{generate_text(i, 17)}.\n" for i in range(30_000))
    # The email address is synthetic.
    texts = ["short", lines, f"{lines}{item}\nwrite to a@example.com"]
    pq.write_table(
        pa.table({"doc_id": [1, 2, 3], "text": texts}), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [7], "text": [item]}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def table(data_dir, name="documents"):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


@pytest.fixture
def executors_keep_failing(spark, monkeypatch):
    """Simulate executor loss by dropping all shuffle output after every checkpoint."""
    spark_env = spark.sparkContext._jsc.sc().env()
    dataframe_class = type(spark.range(1))
    original_checkpoint = dataframe_class.checkpoint

    def checkpoint_and_drop_shuffle_output(df):
        checkpointed_df = original_checkpoint(df)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return checkpointed_df

    monkeypatch.setattr(
        dataframe_class, "checkpoint", checkpoint_and_drop_shuffle_output
    )


@pytest.mark.usefixtures("executors_keep_failing")
@pytest.mark.parametrize(
    "name", [name.lower() for name in dir(jobs_sql) if name[0] != "_"]
)
def test_job_matches_reference_sql(spark, typical_data, name):
    expected = run_sql(getattr(jobs_sql, name.upper()), typical_data)
    assert_same_table(getattr(jobs, name)(spark, typical_data), expected)


def test_repeated_passages_match_brute_force(spark, typical_data):
    rows = table(typical_data)[["doc_id", "text"]].itertuples(index=False)
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force(list(rows), 50)
    ]
    assert sorted(jobs.repeated_passages(spark, typical_data).collect()) == sorted(
        expected
    )


def test_language_detection_accuracy_on_held_out_documents(spark, typical_data):
    result = jobs.languages(spark, typical_data).toPandas().merge(table(typical_data))
    assert list(result.held_out) == [
        zlib.crc32(str(i).encode()) % 5 == 0 for i in result.doc_id
    ]
    assert (result.lang_pred == result.lang)[result.held_out].mean() >= 0.97


def test_quality_filter_accuracy_on_held_out_labels(spark, data_root, tmp_path):
    labels = table(data_root / "sf0.1", "labels")
    labels[labels.doc_id % 3 > 0].to_parquet(tmp_path / "labels.parquet", index=False)
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )
    held_out = labels[labels.doc_id % 3 == 0]
    result = jobs.quality_grades(spark, str(tmp_path)).toPandas().merge(held_out)
    keep_rate = result.groupby(["quality", "toxic"]).keep.mean()
    assert (
        keep_rate[1, 0] >= 0.98 and keep_rate[0, 0] <= 0.05 and keep_rate[1, 1] <= 0.05
    )


def test_token_counts_match_reference_tokenizer(spark, small_data, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    result = jobs.token_counts(spark, small_data).toPandas().merge(table(small_data))
    expected = np.array([len(tokenizer.encode(text).ids) for text in result.text])
    assert (result.n_tokens == expected).all() and (
        result.over_limit == (expected > 512)
    ).all()


def test_reports_all_verbatim_leaks_without_false_positives(spark, typical_data):
    def normalize(texts):
        return [" ".join(text.lower().split()) for text in texts]

    items = normalize(table(typical_data, "benchmark").text)
    result = (
        jobs.benchmark_leaks(spark, typical_data).toPandas().merge(table(typical_data))
    )
    assert list(result.n_items) == [
        sum(item in text for item in items) for text in normalize(result.text)
    ]
    assert result.contaminated.any()


def test_personal_data_job_reports_pii_counts_and_spans(spark, tmp_path):
    # The email addresses, IP address and name are synthetic.
    texts = ["10.0.0.1 é a@example.com, Mr. Quill b@example.com", None]
    pq.write_table(
        pa.table({"doc_id": [1, 2], "text": texts}), tmp_path / "documents.parquet"
    )
    base_spans = "email:11:24,email:36:49,ip:0:8"
    assert sorted(jobs.personal_data(spark, str(tmp_path)).collect()) == [
        (
            1,
            2,
            1,
            0,
            0,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},person:30:35",
        ),
        (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]


def test_pipeline_applies_every_stage(spark, typical_data, tmp_path, tokenizer_dir):
    segments = corpus_pipeline.run(spark, typical_data, str(tmp_path)).toPandas()
    stages = [table(typical_data)]
    stages += [
        pd.read_parquet(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    raw, filtered, deduplicated, decontaminated, masked = (
        set(stage.doc_id) for stage in stages
    )
    assert raw > filtered > deduplicated > decontaminated == masked and len(
        decontaminated
    ) > 0.6 * len(raw)
    assert all(
        list(stage.dtypes.items()) == list(stages[0].dtypes.items()) for stage in stages
    )
    assert stages[2].text.is_unique and not stages[1].text.is_unique
    assert (
        stages[3].text.str.contains("@").any()
        and not stages[4].text.str.contains("@").any()
    )
    assert (stages[4].n_chars == stages[4].text.str.len()).all()

    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    token_ids = segments.sort_values("start").groupby("doc_id").ids.agg(b"".join)
    for doc_id, text in zip(stages[4].doc_id, stages[4].text):
        assert np.frombuffer(token_ids[doc_id], "<u4").tolist() == [
            *tokenizer.encode(text).ids,
            1,
        ]
    assert list(segments.ids_crc32) == [
        zlib.crc32(id_bytes) for id_bytes in segments.ids
    ]


@pytest.mark.parametrize(
    "rows",
    [[], [*EDGE_CASE_ROWS, (1, generate_text("twice", 30))]],
    ids=["empty", "odd"],
)
def test_stages_handle_edge_cases_and_column_name_collisions(
    spark, small_data, tokenizer_dir, rows
):
    docs = documents(spark, rows)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        result = stage(spark, docs, small_data)
        assert result.dtypes == docs.dtypes
        dropped_ids = {doc_id for doc_id, _ in rows} - set(collect_by_doc_id(result))
        if name != "quality":
            assert dropped_ids == (
                {9008} if rows and name == "near_duplicates" else set()
            )
    assert pack(spark, docs, small_data).where(F.col("start") == 0).count() == len(rows)


def check_a_huge_text(spark, data_dir, job):
    result = getattr(jobs, job)(spark, data_dir).toPandas()
    assert set(result.doc_id) == {1, 2, 3}
    last_doc = result[result.doc_id == 3].iloc[0]
    assert all(
        last_doc[column] == value
        for column, value in FINAL_STAGE_EXPECTATIONS[job].items()
    )


# Expected values per job, used to check that a 3 MB document is processed without truncation.
FINAL_STAGE_EXPECTATIONS = {
    "near_duplicates": {"component_id": 2},
    "similar_documents": {"component_id": 2},
    "benchmark_leaks": {"item_ids": "7"},
    "personal_data": {"n_email": 1},
    "infilling_examples": {"n": 30_002},
    "token_alignments": {},
    "token_counts": {"over_limit": True},
}


@pytest.mark.parametrize("job", FINAL_STAGE_EXPECTATIONS)
def test_job_handles_multi_megabyte_document(
    side_by_side, tokenizer_dir, huge_data, job
):
    side_by_side(partial(check_a_huge_text, data_dir=huge_data))


def test_pipeline_resumes_from_failed_stage(
    spark, small_data, tokenizer_dir, tmp_path, monkeypatch
):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    started_stages = []
    data_dir.mkdir()
    for name in ("documents", "labels", "benchmark"):
        table(small_data, name).to_parquet(data_dir / f"{name}.parquet")

    def run_instrumented_stage(name, stage, *args):
        started_stages.append(name)
        df = stage(*args)
        should_fail = started_stages == [
            "quality",
            "near_duplicates",
            "decontamination",
        ]
        return (
            df.withColumn("text", F.raise_error("stopped").cast("string"))
            if should_fail
            else df
        )

    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    stages = [
        (name, partial(run_instrumented_stage, name, stage))
        for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, str(data_dir), output_dir)
    segments = corpus_pipeline.run(spark, str(data_dir), output_dir).collect()
    assert started_stages == stage_names[:3] + stage_names[2:]
    masked = pd.read_parquet(f"{output_dir}/personal_data")
    assert {segment.doc_id for segment in segments} == set(masked.doc_id)
    assert corpus_pipeline.run(spark, str(data_dir), output_dir).count() == len(
        segments
    )
    assert len(started_stages) == 6
    model_files = sorted(
        path.name for path in (tmp_path / "output/models").glob("*/*.json")
    )
    assert model_files == ["QualityModel.json", "SkipChain.json"]

    table(small_data, "benchmark").head(5).to_parquet(data_dir / "benchmark.parquet")
    with pytest.raises(
        ValueError, match="decontamination was made before a change in benchmark"
    ):
        corpus_pipeline.run(spark, str(data_dir), output_dir)


def test_rejects_checkpoint_when_upstream_stage_changes(spark, tmp_path):
    def run_stages(*names):
        checkpoints = StageCheckpoints(spark, str(tmp_path))
        return [
            checkpoints.run(name, {}, lambda models: spark.range(3)).count()
            for name in names
        ]

    assert run_stages("first", "second") == [3, 3]
    with pytest.raises(ValueError, match="the stage before"):
        run_stages("other", "second")


def test_stage_reuses_saved_model(spark, small_data, tmp_path):
    docs = jobs.read_documents(spark, small_data)
    first_df = corpus_pipeline.filter_quality(spark, docs, small_data, str(tmp_path))
    rerun_df = corpus_pipeline.filter_quality(
        spark, docs, "no such folder", str(tmp_path)
    )
    assert (
        set(collect_by_doc_id(first_df))
        == set(collect_by_doc_id(rerun_df))
        != set(collect_by_doc_id(docs))
    )


def test_token_alignments_match_brute_force(spark, small_data, tokenizer_dir):
    rows = table(small_data)[["doc_id", "text"]].itertuples(index=False)
    scored_rows, _ = test_alignment.brute_force(
        rows, test_alignment.ReferenceTokenizers(tokenizer_dir)
    )
    expected = [
        (*row[:5], *row[6:], hashlib.sha256(row[5].encode()).hexdigest())
        for row in scored_rows
    ]
    assert sorted(jobs.token_alignments(spark, small_data).collect()) == sorted(
        expected
    )


def test_repartitions_only_single_small_file_input(spark, data_root, tmp_path):
    def is_repartitioned(data_dir):
        docs = jobs.read_documents(spark, str(data_dir), spread=True)
        return "Repartition" in docs._jdf.queryExecution().analyzed().toString()

    (tmp_path / "documents.parquet").mkdir()
    for name in ("a.parquet", "b.parquet"):
        (tmp_path / "documents.parquet" / name).symlink_to(
            data_root / "sf0.1/documents.parquet"
        )
    assert is_repartitioned(data_root / "sf0.1") == (
        spark.sparkContext.defaultParallelism > 1
    )
    assert not is_repartitioned(data_root / "sf0.001") and not is_repartitioned(
        tmp_path
    )
