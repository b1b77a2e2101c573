"""Byte-pair encoding (BPE) using dynamic programming over prefixes.

Dropping the last token of an encoding gives the encoding of the remaining prefix. Storing the last
token of every prefix therefore determines all encodings, and a prefix's token count is one more than
the count before its last token. The prefix table is computed once per distinct word in a chunk.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from protonflow.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    lengths_to_offsets,
    changes,
    concat_ranges,
)
from protonflow.llm.texts import CharacterTable, as_code_points

_LETTER, _NUMBER, _OTHER, _SPECIAL, _SPACE, _END = range(6)
# Suffixes that form a separate word together with a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Expected normalizer and pre-tokenizer steps for the two supported tokenizer configurations.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL_STEPS = [{**_BYTE_LEVEL, "use_regex": True}]
_WORD_END_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {**_BYTE_LEVEL, "use_regex": False},
]
# Latin letters and common punctuation are already NFC, and ``str.lower`` matches the normalizer.
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u02ff\u2010-\u2027]")
# Below this many unfinished words, NumPy's per-step overhead outweighs the gain from vectorizing.
_FEW_WORDS = 32


class PreTokenizedTexts(NamedTuple):
    """Texts split into words that are encoded independently."""

    numbers: np.ndarray  # Index of each word in ``distinct``.
    text_bounds: np.ndarray  # Offsets delimiting each text's words.
    distinct: pa.Array


class PrefixTable(NamedTuple):
    """The last token and token count for every byte prefix of each word."""

    last_token: np.ndarray
    count: np.ndarray
    bounds: np.ndarray

    @property
    def totals(self) -> np.ndarray:
        return self.count[self.bounds[1:] - 1]


class BpeTokenizer:
    """BPE encoder for a ``tokenizers`` file, matching that library with ``add_special_tokens=False``.

    Supports two configurations and rejects all others: byte-level BPE whose words include their
    leading space, and lowercasing BPE that drops whitespace and uses an end-of-word suffix. A special
    token in the input is encoded as one token, or as ordinary text if ``special_strings`` is false.
    """

    def __init__(self, path: str | Path, special_strings: bool = True) -> None:
        tokenizer = Tokenizer.from_file(str(path))
        spec = json.loads(tokenizer.to_str())
        _validate_tokenizer_spec(spec)
        self.normalizer = tokenizer.normalizer
        added_tokens = [
            token
            for token in spec["added_tokens"]
            if special_strings or not token["special"]
        ]
        self.specials = {token["content"]: token["id"] for token in added_tokens}
        self._classes = CharacterTable(_classify_character)

        vocab = spec["model"]["vocab"]
        merges = spec["model"]["merges"]
        suffix = spec["model"]["end_of_word_suffix"] or ""
        self._inner_bytes = np.array(
            [vocab[symbol] for symbol in byte_level_alphabet()], np.int32
        )
        self._final_bytes = np.array(
            [vocab[symbol + suffix] for symbol in byte_level_alphabet()], np.int32
        )

        self._n_ids = max([*vocab.values(), *self.specials.values()]) + 1
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self._pairs = pd.Index(
            [vocab[left] * self._n_ids + vocab[right] for left, right in merges]
        )
        # Per token: the rank of the merge that produces it, its right half, and its byte length.
        self._rank, self._right_half = np.full((2, self._n_ids), -1)
        self._size = np.zeros(self._n_ids, np.int64)
        self._size[self._inner_bytes] = self._size[self._final_bytes] = 1
        for rank, (left, right) in enumerate(merges):
            token, sizes = vocab[left + right], (
                self._size[vocab[left]],
                self._size[vocab[right]],
            )
            if self._size[token] or not all(sizes):
                raise ValueError(
                    "each merge must make a new token from two earlier ones"
                )
            self._rank[token], self._right_half[token] = rank, vocab[right]
            self._size[token] = sum(sizes)
        for special, token in self.specials.items():
            self._size[token] = len(special.encode())

    @classmethod
    def named(cls, file_name: str, folder: str | None = None) -> BpeTokenizer:
        """Load a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(Path(folder or os.environ["TOKENIZER_DIR"], file_name))

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets delimiting each text."""
        words = self.split(texts)
        table = self.prefix_table(words.distinct)
        id_offsets = lengths_to_offsets(table.totals)
        ids = np.empty(id_offsets[-1], np.uint32)
        pos = table.bounds[1:] - 1
        out_idx = id_offsets[1:] - 1
        while len(pos):
            ids[out_idx] = token = table.last_token[pos]
            active = table.count[pos] > 1
            pos = (pos - self._size[token])[active]
            out_idx = out_idx[active] - 1
        counts = table.totals[words.numbers]
        return (
            ids[concat_ranges(id_offsets[words.numbers], counts)],
            lengths_to_offsets(counts)[words.text_bounds],
        )

    def split(self, texts: Sequence[str]) -> PreTokenizedTexts:
        parts, is_special, parts_per_text = self._parts(texts)
        code_points, part_offsets = as_code_points(parts)
        classes = self._classes(code_points).astype(np.uint8)
        classes[
            concat_ranges(
                part_offsets[:-1][is_special], np.diff(part_offsets)[is_special]
            )
        ] = _SPECIAL
        classes[part_offsets[1:] - 1] = _END
        keep_whitespace = self.normalizer is None
        starts = np.flatnonzero(
            _find_word_starts(code_points, classes, keep_whitespace)
        )
        keep_mask = classes[starts] < (_END if keep_whitespace else _SPACE)

        data = np.frombuffer("\n".join([*parts, ""]).encode(), np.uint8)
        char_offsets = np.flatnonzero((data & 0xC0) != 0x80)
        words = to_binary_array(
            data, np.append(char_offsets[starts], len(data))
        ).filter(keep_mask)
        words = words.dictionary_encode()
        text_offsets = np.searchsorted(
            starts[keep_mask], part_offsets[lengths_to_offsets(parts_per_text)]
        )
        return PreTokenizedTexts(
            words.indices.to_numpy(), text_offsets, words.dictionary
        )

    def prefix_table(self, words: pa.Array) -> PrefixTable:
        """Build the prefix table for all words at once, advancing one byte per step."""
        data, offsets = get_binary_buffers(words)
        starts, ends = offsets[:-1], offsets[1:]
        table = PrefixTable(
            self._inner_bytes[data], np.ones(len(data), np.int32), offsets
        )
        table.last_token[ends - 1] = self._final_bytes[data[ends - 1]]
        prefix_len = 1
        while len(starts) >= _FEW_WORDS:
            active = ends - starts > prefix_len
            starts, ends = starts[active], ends[active]
            self._extend_words(table, starts, starts + prefix_len)
            prefix_len += 1
        for start, end in zip(starts, ends):
            self._finish_word(table, slice(start, end), prefix_len)
        for special, token in self.specials.items():
            if (word_idx := pc.index(words, special.encode()).as_py()) >= 0:
                (
                    table.last_token[offsets[word_idx + 1] - 1],
                    table.count[offsets[word_idx + 1] - 1],
                ) = (token, 1)
        return table

    def _finish_word(
        self, table: PrefixTable, word_slice: slice, prefix_len: int
    ) -> None:
        """Fill one word's entries from ``prefix_len``, merging each new byte left while possible."""
        last_token = table.last_token[word_slice].tolist()
        count = table.count[word_slice].tolist()
        cached_merge = lru_cache(2**16)(self._merge)
        for pos in range(prefix_len, len(last_token)):
            prev_pos = pos - 1
            while prev_pos >= 0 and (
                merged := cached_merge(last_token[prev_pos], last_token[pos])
            ):
                last_token[pos], size = merged
                prev_pos = pos - size
            count[pos] = count[prev_pos] + 1 if prev_pos >= 0 else 1
        table.last_token[word_slice], table.count[word_slice] = last_token, count

    def _merge(self, left: int, token: int) -> tuple[int, int] | None:
        """Merge ``token`` into a prefix ending in ``left``; return (id, byte length) or ``None``.

        As merges are applied, the left neighbour of ``token`` grows from one byte through successively
        larger right halves of ``left``. It merges with the first of these that has not already been
        consumed by an earlier merge.
        """
        rank_limit, merged = len(self._merged), None
        while rank_limit > self._rank[token]:
            pair_key = left * self._n_ids + token
            if (
                pair_key in self._pairs
                and (rank := self._pairs.get_loc(pair_key)) < rank_limit
            ):
                merged = int(self._merged[rank])
            left, rank_limit = int(self._right_half[left]), self._rank[left]
        return None if merged is None else (merged, int(self._size[merged]))

    def _extend_words(
        self, table: PrefixTable, start: np.ndarray, pos: np.ndarray
    ) -> None:
        """Run one step of ``_finish_word``, vectorized across words."""
        token, prev_pos = table.last_token[pos], pos - 1
        while len(pos):
            left = table.last_token[prev_pos].astype(np.int64)
            rank_limit = len(self._merged)
            merge_rank = np.full(len(pos), -1)
            word_idx = np.arange(len(pos))
            while len(word_idx):
                right = token[word_idx]
                rank = self._pairs.get_indexer(left * self._n_ids + right)
                eligible = np.flatnonzero((rank >= 0) & (rank < rank_limit))
                merge_rank[word_idx[eligible]] = rank[eligible]
                rank_limit = self._rank[left]
                active = np.flatnonzero(rank_limit > self._rank[right])
                word_idx = word_idx[active]
                left = self._right_half[left[active]]
                rank_limit = rank_limit[active]
            done = np.flatnonzero(merge_rank < 0)
            merged = np.flatnonzero(merge_rank >= 0)
            table.count[pos[done]] = table.count[prev_pos[done]] + 1
            pos = pos[merged]
            start = start[merged]
            token = self._merged[merge_rank[merged]]
            table.last_token[pos] = token
            prev_pos = pos - self._size[token]
            active = np.flatnonzero(prev_pos >= start)
            pos = pos[active]
            start = start[active]
            token = token[active]
            prev_pos = prev_pos[active]

    def _parts(self, texts: Sequence[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Split texts on special tokens and normalize the remaining parts."""
        longest_first = sorted(self.specials, key=len, reverse=True)
        pattern = re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")
        parts, is_special, parts_per_text = [], [], []
        for text in texts:
            text_parts = pattern.split(text)
            text_parts[::2] = map(self._normalise, text_parts[::2])
            parts += text_parts
            is_special += [i % 2 for i in range(len(text_parts))]
            parts_per_text.append(len(text_parts))
        return parts, np.array(is_special, bool), np.array(parts_per_text, np.int64)

    def _normalise(self, text: str) -> str:
        if self.normalizer is None:
            return text
        return (
            self.normalizer.normalize_str(text)
            if _NON_LATIN_PATTERN.search(text)
            else text.lower()
        )


def _find_word_starts(
    code_points: np.ndarray, classes: np.ndarray, keep_whitespace: bool
) -> np.ndarray:
    """Return a mask of word starts. A word is a run of one character class, or a contraction."""
    starts = changes(classes)
    if keep_whitespace:
        # Split off the last whitespace character before a word; a plain space joins the word.
        is_leading_space = (classes[:-1] == _SPACE) & (classes[1:] <= _OTHER)
        starts[:-1] |= is_leading_space
        starts[1:] &= ~(is_leading_space & (code_points[:-1] == ord(" ")))
    else:
        starts |= classes == _NUMBER
    apostrophes = np.flatnonzero(starts & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        pos = apostrophes
        for offset, letter in enumerate(suffix, 1):
            pos = pos[code_points[pos + offset] == ord(letter)]
        starts[pos + 1], starts[pos + 1 + len(suffix)] = False, True
    return starts


def _classify_character(character: str) -> int:
    """Classify a character by probing ``tokenizers``, whose Unicode tables differ from Python's."""
    pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    for probe, char_class in (("a", _LETTER), ("1", _NUMBER), ("!", _OTHER)):
        if len(pre_tokenizer.pre_tokenize_str(probe + character)) == 1:
            return char_class
    return _SPACE


def byte_level_alphabet() -> list[str]:
    """Return each byte's vocabulary symbol: itself if printable, else a code point from U+0100 up."""
    alphabet = set(pre_tokenizers.ByteLevel.alphabet())
    substitutes = iter(sorted(symbol for symbol in alphabet if ord(symbol) > 255))
    return [
        chr(byte) if chr(byte) in alphabet else next(substitutes) for byte in range(256)
    ]


def _validate_tokenizer_spec(spec: dict) -> None:
    model, steps = spec["model"], []
    for stage, key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        steps += spec[stage].get(key, [spec[stage]]) if spec[stage] else []
    unsupported_options = [
        model.get(key)
        for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in spec["added_tokens"]:
        unsupported_options += [
            token[key] for key in ("single_word", "lstrip", "rstrip", "normalized")
        ]
    expected_steps = (
        _WORD_END_STEPS if model.get("end_of_word_suffix") else _BYTE_LEVEL_STEPS
    )
    if model["type"] != "BPE" or steps != expected_steps or any(unsupported_options):
        raise ValueError(
            "only plain byte-level BPE and lower-casing word-end BPE are supported"
        )
