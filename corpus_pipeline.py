"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Stages that
fit a model save it to the ``models`` directory, if given, and reuse an existing model from there.
All stages except the last preserve the input columns.

Null text is treated as empty. Rows with a null id are evaluated on their text and never treated as
duplicates. Empty input produces empty output. ``deduplicate`` merges rows with the same id and
text; all other stages process them independently. Texts are never split, and ``mask`` can use up
to 80 times a text's size in memory.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from protonflow.llm import jobs
from protonflow.llm.decontamination import ContaminationConfig, drop_contaminated
from protonflow.llm.model_files import load_or_fit
from protonflow.llm.near_duplicates import MinHashConfig, drop_near_duplicates
from protonflow.llm.personal_data import default_tagger, mask_personal_data
from protonflow.llm.quality import QualityModel, filter_by_quality
from protonflow.llm.skip_chain import SkipChain
from protonflow.llm.stages import StageCheckpoints, fingerprint_table
from protonflow.session import apply_arrow_batch_defaults
from protonflow.sources.files import read_table
from protonflow.workspace import resolve_output_folder

# Lower than the 0.85 in ``jobs.near_duplicates``: for training, prefer to drop borderline matches.
NEAR_COPY = MinHashConfig(threshold=0.8, shingle_words=5)
LEAK = ContaminationConfig()


def filter_quality(
    spark: SparkSession, docs: DataFrame, sf_dir: str, models: str | None = None
) -> DataFrame:
    """Drop low-quality and toxic documents, training on the ``labels`` table if available."""
    apply_arrow_batch_defaults(spark)
    model = load_or_fit(
        spark, QualityModel, models, partial(jobs.quality_model, spark, sf_dir)
    )
    return filter_by_quality(docs, model, jobs.CLEAN)


def deduplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str, models: str | None = None
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (80% shingle similarity)."""
    apply_arrow_batch_defaults(spark)
    return drop_near_duplicates(docs, NEAR_COPY)


def decontaminate(
    spark: SparkSession, docs: DataFrame, sf_dir: str, models: str | None = None
) -> DataFrame:
    """Drop documents that overlap with an item in the ``benchmark`` table."""
    apply_arrow_batch_defaults(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), LEAK)


def mask(
    spark: SparkSession, docs: DataFrame, sf_dir: str, models: str | None = None
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present."""
    apply_arrow_batch_defaults(spark)
    masked = mask_personal_data(
        docs, load_or_fit(spark, SkipChain, models, default_tagger)
    )
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(
    spark: SparkSession, docs: DataFrame, sf_dir: str, models: str | None = None
) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per chunk with its ids."""
    apply_arrow_batch_defaults(spark)
    return jobs.pack_documents(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each to ``output`` or the shared directory.

    Pass the ``output`` of an interrupted run to resume from its first incomplete stage. Resuming
    fails if the input tables or settings of a completed stage have changed.
    """

    def fingerprint_tables(*names: str) -> dict[str, str]:
        return {
            name: fingerprint_table(read_table(spark, sf_dir, name)) for name in names
        }

    inputs = {
        "quality": fingerprint_tables("documents", "labels"),
        "near_duplicates": {"settings": repr(NEAR_COPY)},
        "decontamination": {"settings": repr(LEAK), **fingerprint_tables("benchmark")},
        "packing": {"settings": repr(jobs.SEQUENCE)},
    }
    checkpoints = StageCheckpoints(
        spark, resolve_output_folder(spark, "corpus", output)
    )
    docs = jobs.read_documents(spark, sf_dir, spread=True)
    for name, stage in STAGES:
        docs = checkpoints.run(
            name, inputs.get(name, {}), partial(stage, spark, docs, sf_dir)
        )
    return docs
