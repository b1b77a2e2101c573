"""Exact token counts for every prefix of a text, and token budget operations built on them.

A prefix count is the number of tokens in the text truncated at that position. Counts are not
monotonic, since a complete word may need fewer tokens than one of its prefixes.

No shuffle is needed. Rows are processed independently, so null ids and duplicates are preserved.
Null text is treated as empty, and empty input gives an empty result. A text is never split, and
processing it takes about 35 times its size in memory.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from protonflow.llm.arrays import (
    get_binary_buffers,
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
)
from protonflow.llm.bpe import BpeTokenizer, PreTokenizedTexts
from protonflow.llm.texts import (
    binary_lengths,
    map_texts,
    select_id_and_fields,
    sanitise_text,
)

# Larger chunks contain more repeated words, and each repeat costs only a lookup.
CHUNK_BYTES = 2**21


def count_tokens(docs: DataFrame, bpe: BpeTokenizer, budget: int) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``n_tokens`` and how much text fits the budget.

    ``fit_chars`` is the length of the longest prefix with at most ``budget`` tokens, and
    ``fit_tokens`` is the token count of that prefix.
    """
    return select_id_and_fields(docs, _compute_budget_stats(bpe, budget))


def truncate_to_budget(docs: DataFrame, bpe: BpeTokenizer, budget: int) -> DataFrame:
    """Truncate each ``text`` to its longest prefix within the token budget, preserving nulls."""
    truncated = F.left(
        sanitise_text(), _compute_budget_stats(bpe, budget).fit_chars.cast("int")
    )
    return docs.withColumn("text", F.when(F.isnotnull("text"), truncated))


def count_prefix_tokens(docs: DataFrame, bpe: BpeTokenizer) -> DataFrame:
    """Return ``doc_id`` and ``counts``, whose entry ``n`` is the token count at ``n`` characters.

    Store the result to use ``token_count_at`` and ``max_prefix_length`` later without a tokenizer.
    """
    _require_no_normalizer(bpe)

    def compute_counts(texts: pa.Array) -> dict[str, pa.Array]:
        return {"counts": to_list_array(*compute_prefix_counts(texts.to_pylist(), bpe))}

    return select_id_and_fields(
        docs, map_texts(compute_counts, "counts array<int>", CHUNK_BYTES)
    )


def token_count_at(counts: Column, n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` characters, or the whole text if shorter."""
    return F.get(counts, F.least(F.lit(n_chars), F.size(counts) - 1).cast("int"))


def max_prefix_length(counts: Column, budget: Column | int) -> Column:
    """Return the length in characters of the longest prefix with at most ``budget`` tokens."""
    return F.array_max(
        F.transform(counts, lambda count, n_chars: F.when(count <= budget, n_chars))
    )


def compute_prefix_counts(
    texts: Sequence[str], bpe: BpeTokenizer
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token counts at 0, 1, ... characters, and the offsets of each text."""
    words = bpe.split(texts)
    table = bpe.prefix_table(words.distinct)
    data, _ = get_binary_buffers(words.distinct)
    char_offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    word_prefix_counts = table.count[char_offsets[1:] - 1]
    word_prefix_offsets = np.searchsorted(char_offsets, table.bounds)

    words_per_text = np.diff(words.text_bounds)
    prior_counts = lengths_to_offsets(table.totals[words.numbers])
    prior_counts = prior_counts[:-1] - np.repeat(
        prior_counts[words.text_bounds[:-1]], words_per_text
    )
    lengths = np.diff(word_prefix_offsets)[words.numbers]
    counts = word_prefix_counts[
        concat_ranges(word_prefix_offsets[words.numbers], lengths)
    ]
    counts += np.repeat(prior_counts.astype(np.int32), lengths)

    # Re-encode the last two words wherever truncation changes how they are pre-tokenized.
    word_starts = lengths_to_offsets(lengths)
    text_starts = word_starts[words.text_bounds]
    word_idx, offset = _find_unstable_prefixes(words, lengths, bpe)
    text_idx = np.searchsorted(words.text_bounds, word_idx, side="right") - 1
    prev_idx = np.maximum(word_idx - 1, words.text_bounds[text_idx])
    last_char = word_starts[word_idx] + offset
    spans = zip(
        text_idx,
        word_starts[prev_idx] - text_starts[text_idx],
        last_char + 1 - text_starts[text_idx],
    )
    _, tail_offsets = bpe.encode([texts[i][start:end] for i, start, end in spans])
    counts[last_char] = prior_counts[prev_idx] + np.diff(tail_offsets)
    return np.insert(counts, text_starts[:-1], 0), text_starts + np.arange(
        len(text_starts)
    )


def _find_unstable_prefixes(
    words: PreTokenizedTexts, lengths: np.ndarray, bpe: BpeTokenizer
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and offset of each character whose pre-tokenization needs lookahead.

    These are the character after a whitespace-only word, and the inner characters of contractions
    and special token strings.
    """

    def find_words(pattern: str) -> np.ndarray:
        is_match = pc.match_substring_regex(
            words.distinct.cast(pa.string()), f"^(?:{pattern})$"
        )
        return np.flatnonzero(is_match.to_numpy(zero_copy_only=False)[words.numbers])

    after_space = find_words(r"[\t-\r\x{85}\pZ]+") + 1
    after_space = after_space[after_space < len(lengths)]
    compound_idx = find_words("|".join(["'[a-z]{2}", *map(re.escape, bpe.specials)]))
    n_inner = lengths[compound_idx] - 1
    return (
        np.concatenate([after_space, np.repeat(compound_idx, n_inner)]),
        np.concatenate(
            [np.zeros_like(after_space), concat_ranges(np.zeros_like(n_inner), n_inner)]
        ),
    )


def _compute_budget_stats(bpe: BpeTokenizer, budget: int) -> Column:
    _require_no_normalizer(bpe)
    if budget < 0:
        raise ValueError("the budget cannot be negative")

    def compute_stats(texts: pa.Array) -> dict[str, np.ndarray]:
        counts, offsets = compute_prefix_counts(texts.to_pylist(), bpe)
        within_budget = np.flatnonzero(counts <= budget)
        longest_idx = within_budget[np.searchsorted(within_budget, offsets[1:]) - 1]
        return {
            "n_bytes": binary_lengths(texts),
            "n_tokens": counts[offsets[1:] - 1],
            "fit_chars": longest_idx - offsets[:-1],
            "fit_tokens": counts[longest_idx],
        }

    schema = "n_bytes long, n_tokens long, fit_chars long, fit_tokens long"
    return map_texts(compute_stats, schema, CHUNK_BYTES)


def _require_no_normalizer(bpe: BpeTokenizer) -> None:
    if bpe.normalizer is not None:
        raise ValueError(
            "prefix counts need a tokenizer that does not rewrite its text"
        )
