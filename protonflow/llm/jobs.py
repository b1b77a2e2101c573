"""Jobs that run each operator on a full table in a data directory, with production settings.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). Tokenizer files are read from
``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.

Operators never modify the session config. Like ``build_session``, these jobs set a small Arrow
batch size unless one is already configured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from protonflow.llm.alignment import align_tokens, score_links
from protonflow.llm.backoff_lm import score_documents
from protonflow.llm.bpe import BpeTokenizer
from protonflow.llm.decontamination import find_contamination
from protonflow.llm.fill_in_middle import apply_fill_in_middle, restore_text
from protonflow.llm.jaccard import JaccardRule
from protonflow.llm.jaccard_join import JaccardJoin
from protonflow.llm.language_id import identify_languages, train_language_model
from protonflow.llm.near_duplicates import MinHashConfig, group_near_duplicates
from protonflow.llm.packing import SequenceLimits, pack_examples
from protonflow.llm.personal_data import PATTERN_KINDS, find_personal_data
from protonflow.llm.quality import QualityModel, grade_documents, train_quality_model
from protonflow.llm.repeated_passages import remove_repeated_passages
from protonflow.llm.tables import join_on_id, spread_small_file
from protonflow.llm.token_counts import count_tokens
from protonflow.llm.top_k import quantize, top_k
from protonflow.llm.vocabularies import load_vocabulary
from protonflow.session import apply_arrow_batch_defaults
from protonflow.sources.files import read_table
from protonflow.workspace import checkpoint

# Quality grades derived from the labels, ordered from worst to best.
TOXIC, JUNK, CLEAN = range(3)
TOKEN_LIMIT = 512
END_ID = 1
# Only the token limit applies: any number of documents can share a sequence, and all of them
# contribute to the loss.
SEQUENCE = SequenceLimits(tokens=2048, segments=2048, loss_tokens=2048)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.85."""
    return group_near_duplicates(read_documents(spark, data_dir), MinHashConfig(0.85))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours by inner product for every hundredth embedding."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors, k=10)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model of the corpus."""
    return score_documents(read_documents(spark, data_dir))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with 20% of documents ``held_out`` from training."""
    docs = read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(
        0
    )
    predictions = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document and keep those that are more likely clean than toxic or junk."""
    docs = read_documents(spark, data_dir)
    return grade_documents(docs, quality_model(spark, data_dir), CLEAN)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte passages that occur in an earlier document and summarise the result."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and report truncation points for ``over_limit`` documents."""
    tokenizer = BpeTokenizer.named("byte_bpe_50k.json", tokenizer_dir)
    counts = count_tokens(
        read_documents(spark, data_dir, spread=True), tokenizer, TOKEN_LIMIT
    )
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "fit_chars", "fit_tokens"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and list the matching items."""
    docs = read_documents(spark, data_dir, spread=True)
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        F.array_join(F.col("matches.item_id").cast("array<string>"), ",").alias(
            "item_ids"
        ),
        F.array_min("matches.distance").alias("edit_distance"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest of the pattern-based matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return find_personal_data(read_documents(spark, data_dir, spread=True)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and list each segment with its checksum."""
    return pack_documents(
        read_documents(spark, data_dir, spread=True), tokenizer_dir
    ).drop("ids")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with an exact Jaccard join on five-word shingles at a threshold of 0.8."""
    return JaccardJoin(read_documents(spark, data_dir), JaccardRule(0.8)).components()


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build line-level fill-in-the-middle examples, with digests of the output and restored text."""
    return apply_fill_in_middle(read_documents(spark, data_dir)).select(
        *("doc_id", "n", "form", "prefix_chars", "middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text("output", "form"), 256).alias("restored_sha256"),
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and score the alignment links."""
    vocab_files = "byte_bpe_50k.json", "piece_bpe_32k.model"
    vocabularies = (load_vocabulary(name, tokenizer_dir) for name in vocab_files)
    aligned = align_tokens(read_documents(spark, data_dir, spread=True), *vocabularies)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return score_links(
        aligned.withColumn("groups_sha256", digest).drop("groups")
    ).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def read_documents(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read ``documents``. Set ``spread`` so CPU-heavy jobs use all cores even on one small file."""
    apply_arrow_batch_defaults(spark)
    docs = read_table(spark, data_dir, "documents")
    return spread_small_file(docs) if spread else docs


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2048-token sequences. Return segments with ``ids`` and their CRC-32."""
    segments = pack_examples(
        docs, BpeTokenizer.named("word_bpe_49k.json", tokenizer_dir), END_ID, SEQUENCE
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on the labelled documents, using the worst grade per document."""
    toxic, quality = F.col("toxic"), F.col("quality")
    grade = F.when(toxic == 1, TOXIC).when(quality == 0, JUNK)
    grade = grade.when((toxic == 0) & (quality == 1), CLEAN)
    labels = read_table(spark, data_dir, "labels")
    grades = labels.groupBy("doc_id").agg(F.min(grade).alias("grade"))
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return train_quality_model(join_on_id(docs, checkpoint(grades), "doc_id"))
