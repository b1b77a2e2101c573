"""Detect documents that contain an exact or approximate copy of a benchmark item.

``MatchRule`` defines the match criteria, applied after normalising case and whitespace, and ``cgk``
generates the candidates. The benchmark is indexed once. If the index is small enough, it is
broadcast and the corpus is not shuffled. Otherwise texts and items are joined on their LSH keys,
and each text is searched only for items that share a key with it. Both strategies return the same
matches.

Each row is evaluated on its own text, so null ids and duplicate rows are preserved, and empty input
gives empty output. Null and empty texts are never contaminated. Items without text match nothing,
duplicate items count once, and an empty benchmark flags no documents. A text is never split and
needs about 40 times its size in memory.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from protonflow.llm.cgk import RECALL_TRIALS, lengths_to_scales, select_walks_for_recall
from protonflow.llm.edit_search import (
    ItemIndex,
    MatchRule,
    WalksByScale,
    item_keys,
    normalise_texts,
    text_keys,
)
from protonflow.llm.key_filter import BITS_PER_KEY, KeyFilter, compute_word_masks
from protonflow.llm.tables import broadcast_value
from protonflow.llm.texts import (
    CHUNK_BYTES,
    iter_chunks,
    select_id_and_text,
    map_texts,
    slice_by_weight,
    sanitise_text,
)
from protonflow.operators.joins import join_skewed
from protonflow.operators.ordering import top_per_group
from protonflow.workspace import checkpoint

_MATCH_SCHEMA = "item_id long, distance int, start long, end long"
_MATCHES = f"array<struct<{_MATCH_SCHEMA}>>"
# Per-item overhead, in characters, added when estimating the index size.
_CHARS_PER_ITEM = 8


@dataclass(frozen=True)
class ContaminationConfig(MatchRule):
    """Match criteria and search settings for contamination detection.

    ``recall`` is the target recall for excerpts with the maximum allowed edits; 1 selects exact
    search. Exact copies are always found, and there are no false positives. ``max_index_bytes``
    limits the size of the benchmark index held by each Python worker.
    """

    recall: float = 0.995
    max_index_bytes: int = 2**28

    def __post_init__(self) -> None:
        super().__post_init__()
        if not (0 < self.recall <= 1 and self.max_index_bytes > 0):
            raise ValueError(
                "recall must lie in (0, 1], and max_index_bytes be positive"
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the ``doc_id``, ``contaminated`` flag and benchmark ``matches`` for each row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each match holds the item id, the edit
    distance and the code point span of the closest passage, with ties broken by earliest position.
    An excerpt is reported only if the full item does not match.
    """
    annotated = _with_matches(select_id_and_text(docs), benchmark, config)
    contaminated = (F.size("matches") > 0).alias("contaminated")
    return annotated.select(
        "doc_id", contaminated, F.sort_array("matches").alias("matches")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop rows that match a benchmark item, preserving all input columns."""
    packed_docs = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return (
        _with_matches(packed_docs, benchmark, config)
        .where(F.size("matches") == 0)
        .select("row.*")
    )


def short_items(
    benchmark: DataFrame, config: ContaminationConfig = ContaminationConfig()
) -> DataFrame:
    """Return the ``item_id`` and normalised ``text`` of items shorter than ``min_chars``.

    These items can only match an entire document.
    """
    return _items(benchmark, config).where("scale = 0").select("item_id", "text")


def _items(benchmark: DataFrame, config: ContaminationConfig) -> DataFrame:
    """Normalise and deduplicate the non-empty items, adding the excerpt ``size`` and ``scale``."""

    def prepare_items(texts: pa.Array) -> dict[str, Sequence]:
        items = normalise_texts(texts.to_pylist())
        sizes = config.excerpt_sizes(np.array([len(item) for item in items]))
        return {"text": items, "size": sizes, "scale": lengths_to_scales(sizes)}

    item_col = map_texts(prepare_items, "text string, size int, scale int").alias(
        "item"
    )
    prepared = benchmark.select(F.col("item_id").cast("long"), item_col).select(
        "item_id", "item.*"
    )
    return checkpoint(prepared.distinct()).where("text != ''")


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    items = _items(benchmark, config)
    walks = _calibrate_walks(items, config)
    char_counts = dict(
        items.groupBy("scale").agg(F.sum(F.length("text") + _CHARS_PER_ITEM)).collect()
    )
    if 0 in char_counts:
        warnings.warn(
            "some items can match only whole documents; see short_items", stacklevel=3
        )
    n_walks = {scale: len(walks.get(scale, ())) for scale in char_counts}
    index_bytes = sum(
        char_counts[scale] * ItemIndex.bytes_per_character(n_walks[scale])
        for scale in char_counts
    )
    if index_bytes <= config.max_index_bytes:
        return docs.withColumn("matches", _match_with_index(items, walks, config))

    n_keys = sum(char_counts[scale] * max(n_walks[scale], 1) for scale in char_counts)
    n_words = min(n_keys * BITS_PER_KEY // 8, config.max_index_bytes // 4) // 8 + 1
    docs = docs.withColumn("digest", F.unhex(F.md5(sanitise_text())))
    candidates = _candidates(docs, items, walks, config, n_words)
    matches = _verify(
        docs, candidates, walks, config, math.ceil(index_bytes / config.max_index_bytes)
    )
    docs = join_skewed(docs, checkpoint(matches), "digest", "doc_id", "left")
    return docs.withColumn("matches", F.coalesce("matches", F.array().cast(_MATCHES)))


def _calibrate_walks(items: DataFrame, config: ContaminationConfig) -> WalksByScale:
    """Select the walks for each scale using the first excerpts of a bounded sample of items."""
    excerpts = items.where("scale > 0").selectExpr("scale", "left(text, size) as text")
    samples = top_per_group(
        excerpts, ["scale"], [F.hash("text"), "text"], RECALL_TRIALS
    )
    samples_by_scale = (
        samples.groupBy("scale").agg(F.sort_array(F.collect_list("text"))).collect()
    )
    target = config.edit_rate, config.recall
    return {
        scale: select_walks_for_recall(passages, *target)
        for scale, passages in samples_by_scale
    }


def _match_with_index(
    items: DataFrame, walks: WalksByScale, config: ContaminationConfig
) -> Column:
    item_ids, item_texts = (
        items.select("item_id", "text").toArrow().to_pydict().values()
    )
    broadcast_index = broadcast_value(
        items.sparkSession, (item_ids, ItemIndex(item_texts, config, walks))
    )

    def find_matches(texts: pa.Array) -> dict[str, list]:
        (ids, index), matches = broadcast_index.value, [[] for _ in range(len(texts))]
        for text_idx, item_idx, *match in index.search(texts.to_pylist()):
            matches[text_idx].append((ids[item_idx], *match))
        return {"matches": matches}

    return map_texts(find_matches, f"matches {_MATCHES}").matches


def _candidates(
    docs: DataFrame,
    items: DataFrame,
    walks: WalksByScale,
    config: ContaminationConfig,
    n_words: int,
) -> DataFrame:
    """Return candidate pairs of a text ``digest`` and an ``item`` that share a key.

    A broadcast filter of ``n_words`` words drops most text keys before the shuffle.
    """

    def explode_keys(
        df: DataFrame, key_fn: Callable, key_filter: Broadcast | None = None
    ) -> DataFrame:
        def generate_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[rows] for batch in batches for rows in iter_chunks(batch["text"])
            ):
                keys, row_indices = key_fn(chunk["text"].to_pylist(), config, walks)
                mask = key_filter.value.may_hold(keys) if key_filter else slice(None)
                source_rows = chunk.drop_columns("text").take(row_indices[mask])
                yield source_rows.append_column(
                    "key", pa.array(keys[mask].view(np.int64))
                )

        return df.mapInArrow(generate_keys, df.drop("text").schema.add("key", "long"))

    items = items.withColumn("item_digest", F.unhex(F.md5("text")))
    index = checkpoint(
        explode_keys(items.select("item_digest", "text"), item_keys).distinct()
    )
    key_filter = broadcast_value(docs.sparkSession, _build_key_filter(index, n_words))
    probes = checkpoint(
        explode_keys(
            docs.select("digest", sanitise_text().alias("text")), text_keys, key_filter
        )
    )
    pairs = (
        join_skewed(probes, index, "key", "digest")
        .select("digest", "item_digest")
        .distinct()
    )
    items = items.select("item_digest", F.struct("item_id", "text").alias("item"))
    return join_skewed(checkpoint(pairs), items, "item_digest", "digest")


def _build_key_filter(index: DataFrame, n_words: int) -> KeyFilter:
    def compute_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = compute_word_masks(batch["key"].to_numpy().view(np.uint64), n_words)
            yield pa.record_batch(list(words), ["place", "bits"])

    masks = index.select("key").mapInArrow(compute_masks, "place long, bits long")
    words = masks.groupBy("place").agg(F.bit_or("bits")).toArrow()
    return KeyFilter.from_words(
        n_words, *(column.to_numpy() for column in words.columns)
    )


def _verify(
    docs: DataFrame,
    candidates: DataFrame,
    walks: WalksByScale,
    config: ContaminationConfig,
    n_buckets: int,
) -> DataFrame:
    """Verify the candidate pairs and return the ``matches`` for each ``digest``.

    Each text's candidate items are hashed into ``n_buckets`` buckets to fit in task memory.
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_weight(batch["weight"].to_numpy(), CHUNK_BYTES):
                candidate_items = batch["items"][rows].flatten().to_pylist()
                ids, item_texts = zip(
                    *{(item["item_id"], item["text"]) for item in candidate_items}
                )
                matches = ItemIndex(item_texts, config, walks).search(
                    batch["text"][rows].to_pylist()
                )
                digests = batch["digest"][rows].to_pylist()
                records = [
                    (digests[text_idx], ids[item_idx], *match)
                    for text_idx, item_idx, *match in matches
                ]
                yield pa.RecordBatch.from_struct_array(
                    pa.array(records, to_arrow_type(schema))
                )

    schema = StructType.fromDDL(f"digest binary, {_MATCH_SCHEMA}")
    buckets = candidates.groupBy(
        "digest", F.pmod(F.hash("item"), F.lit(n_buckets))
    ).agg(
        F.collect_list("item").alias("items"),
        F.sum(F.length("item.text")).alias("item_chars"),
    )
    buckets = checkpoint(buckets.select("digest", "items", "item_chars"))
    candidate_docs = join_skewed(
        docs, buckets.select("digest"), "digest", "doc_id", "left_semi"
    )
    return (
        candidate_docs.select("digest", sanitise_text().alias("text"))
        .dropDuplicates(["digest"])
        .join(buckets, "digest")
        .withColumn("weight", F.length("text") + F.col("item_chars"))
        .mapInArrow(verify_batches, schema)
        .groupBy("digest")
        .agg(F.collect_set(F.struct(*schema.names[1:])).alias("matches"))
    )
