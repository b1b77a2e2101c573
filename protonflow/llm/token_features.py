"""Extract tokens, features and edges for the conditional random field in ``skip_chain``.

A token is a run of letters and digits. The separator between two tokens is their *gap*; it is a
feature of both and determines the type of edge between them. Tokens separated only by symbols,
as in ``sk-live-4f/9+a.b``, form a *compound*, whose shape is a feature of each of its tokens.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd

from protonflow.llm.arrays import (
    GOLDEN_RATIO_64,
    RowGroups,
    hash_combine,
    group_equal_rows,
    lengths_to_segment_ids,
    hash_spans,
    find_true_runs,
)
from protonflow.llm.texts import CharacterTable, Texts, as_code_points, fold_character

# Edge types to the previous token: separated only by symbols or inside a quoted value, directly
# after an equals sign or colon, after a space, or across a boundary that no entity can span.
JOINED, BOUND, SPACED, APART = range(4)

_LOWER, _UPPER, _DIGIT = 1, 2, 4
_SPACE, _BREAK, _EQUALS, _COLON, _QUOTE, _APOSTROPHE = (1 << bit for bit in range(3, 9))
_COMMA, _STOP, _DASH, _BRACKET, _AT, _SYMBOL = (1 << bit for bit in range(9, 15))
_PUNCTUATION = {
    "\n\r": _BREAK,
    "=": _EQUALS,
    ":": _COLON,
    '"`“”„«»': _QUOTE,
    "'’": _APOSTROPHE,
    ",;": _COMMA,
    ".": _STOP,
    "-_/+": _DASH,
    "()[]{}<>": _BRACKET,
    "@": _AT,
}
# A gap is classified by the first of these flags it contains, and whether it has a space or quote.
_GAP_MARKS = (_COMMA, _BREAK, _EQUALS, _COLON, _STOP, _BRACKET, _SYMBOL, _AT, _DASH)
_LENGTH_STEPS = np.searchsorted([2, 3, 5, 9, 16, 24], np.arange(25), side="right")
_STEM_CHARS = 6
# Longer quoted text after a colon is treated as speech, so its spaces separate words as usual.
_MOST_VALUE_TOKENS = 6
# Indices of the only two feature templates that use word identity.
_OWN_WORD, _WORD_BEFORE = 2, 7


class TokenContexts(NamedTuple):
    """Attributes of each token and its neighbours. A *cue* is the class of a preceding word."""

    word: np.ndarray
    word_before: np.ndarray
    kind: np.ndarray
    shape: np.ndarray
    length: np.ndarray
    compound: np.ndarray
    gap: np.ndarray
    edge: np.ndarray
    cue: np.ndarray
    earlier_cue: np.ndarray
    compound_cue: np.ndarray
    compound_gap: np.ndarray
    shape_before: np.ndarray
    gap_before: np.ndarray
    same_before: np.ndarray
    kind_after: np.ndarray
    shape_after: np.ndarray
    gap_after: np.ndarray
    edge_after: np.ndarray
    same_after: np.ndarray

    def take(self, tokens: np.ndarray) -> TokenContexts:
        return TokenContexts(*(column[tokens] for column in self))

    def alike(self, known_features: pd.Index) -> RowGroups:
        """Group tokens with identical contexts, treating words with no known feature as equal."""
        word, word_before, *others = self
        lexical = _hash_feature(_OWN_WORD, word), _hash_feature(
            _WORD_BEFORE, word_before, self.gap
        )
        return group_equal_rows(
            *others, *(known_features.get_indexer(hashes) + 1 for hashes in lexical)
        )

    def features(self) -> Iterator[np.ndarray]:
        """Yield an array of per-token feature hashes for each feature template."""
        kind = self.kind
        shape = self.shape
        gap = self.gap
        cue = self.cue
        compound = self.compound
        compound_shape = compound // 8
        templates = [
            (self.compound_cue,),
            (self.edge, self.compound_cue, self.compound_gap),
            (self.word,),
            (shape, self.length),
            (compound, self.edge == JOINED),
            (kind, shape, gap),
            (kind, compound // 32, compound % 8 > 4, self.gap_after),
            (self.word_before, gap),
            (cue, gap, shape),
            (cue, gap, kind),
            (cue, gap, compound_shape),
            (self.earlier_cue, self.gap_before, cue, gap),
            (
                self.earlier_cue,
                self.gap_before,
                cue,
                gap,
                compound // 32,
                compound_shape % 4 > 1,
            ),
            (self.shape_before, gap, shape),
            (cue, self.shape_before, gap, shape),
            (kind, shape, self.gap_after, self.shape_after),
            (shape, self.gap_after, self.kind_after),
            (shape, self.gap_after, self.same_before, self.same_after),
        ]
        return (
            _hash_feature(template_id, *parts)
            for template_id, parts in enumerate(templates)
        )


class Tokens(NamedTuple):
    """The tokens of a batch of texts, in order."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    edge: np.ndarray  # Type of the edge to the previous token.
    contexts: Callable[
        [], TokenContexts
    ]  # Built lazily, as they are large and short-lived.
    word: np.ndarray  # Case-insensitive token hash.
    stem: (
        np.ndarray
    )  # Shared by similar tokens within a text; 0 if repeats are uninformative.


class Tokenizer:
    """Extracts tokens and features, treating words in each of ``word_classes`` as equivalent."""

    def __init__(self, word_classes: Mapping[str, Sequence[str]]) -> None:
        self._flags = CharacterTable(_flags_of)
        self._fold = CharacterTable(fold_character)
        word_lists = [word_classes[name] for name in sorted(word_classes)]
        word_to_class = {
            word: i for i, words in enumerate(word_lists, 1) for word in words
        }
        lexicon = as_code_points(list(word_to_class))
        hashes = hash_spans(
            self._codes(lexicon), lexicon.bounds[:-1], lexicon.bounds[1:] - 1
        )
        self._words = pd.Index(hashes)
        self._classes = np.array([*word_to_class.values(), 0])

    def __call__(self, texts: Sequence[str]) -> Tokens:
        batch = as_code_points(texts)
        flags = self._flags(batch.symbols).astype(np.uint16)
        codes = self._codes(batch)
        start, end = find_true_runs(flags < _SPACE)
        text_idx = lengths_to_segment_ids(batch.count_per_text(start))
        span_flags = np.bitwise_or.reduceat(
            flags, np.column_stack([start, end]).ravel()
        )
        token_flags = span_flags[::2].astype(np.int32)
        gap = _shift(span_flags[1::2].astype(np.int32), 1)
        # Reset the gap between texts, including their margins, so adjacent texts cannot leak in.
        is_first = text_idx != _shift(text_idx, 1, -1)
        gap[is_first] = _BREAK

        length = _LENGTH_STEPS.take(end - start, mode="clip")
        shape = token_flags * 4 + (flags[start] == _UPPER) * 2 + (end - start == 1)
        edge = _classify_edges(
            gap, flags[start - 1], _shift(token_flags * (end - start == 1), 1) == _UPPER
        )
        word = hash_spans(codes, start, end)
        kind = self._word_class(word, codes, flags, end)

        heads = np.flatnonzero(edge != JOINED)
        n_parts = np.diff(heads, append=len(edge))
        compound_start = start[heads]
        compound_end = end[heads + n_parts - 1]
        compound_shape = np.bitwise_or.reduceat(token_flags, heads) * 4 + np.minimum(
            n_parts, 3
        )
        compound = np.repeat(
            compound_shape * 8
            + _LENGTH_STEPS.take(compound_end - compound_start, mode="clip"),
            n_parts,
        )

        # Names recur inflected or in other compounds; other tokens must match the whole compound.
        is_name = (flags[start] == _UPPER) & (token_flags < _DIGIT)
        stem = (
            np.repeat(hash_spans(codes, compound_start, compound_end), n_parts) + word
        )
        stem_end = np.minimum(end[is_name], start[is_name] + _STEM_CHARS)
        stem[is_name] = hash_spans(codes, start[is_name], stem_end)
        is_informative = (
            is_name
            | (token_flags != _LOWER)
            | np.repeat(compound_end - compound_start >= _STEM_CHARS, n_parts)
        )
        stem = hash_combine(stem, text_idx) * is_informative

        word_or_class = np.where(kind > 0, kind, word.view(np.int64))
        downcast = (
            col.astype(np.int16)
            for col in (kind, shape, length, compound, _classify_gaps(gap))
        )
        contexts = partial(_build_contexts, is_first, word_or_class, *downcast, edge)
        text_start = batch.bounds[text_idx]
        return Tokens(
            text_idx, start - text_start, end - text_start, edge, contexts, word, stem
        )

    def _codes(self, texts: Texts) -> np.ndarray:
        folded = self._fold(texts.symbols)
        return (folded ^ (folded >> 8)).astype(np.uint8)

    def _word_class(
        self, word: np.ndarray, codes: np.ndarray, flags: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        """Return each word's class, else that of its camelCase suffix (``clientSecret``), or 0."""
        kind = self._classes[self._words.get_indexer(word)]
        splits = np.flatnonzero((flags[:-1] == _LOWER) & (flags[1:] == _UPPER)) + 1
        token = np.searchsorted(end, splits, side="right")
        use_suffix = (
            (kind[token] == 0)
            & (end[token] - splits > 2)
            & (token != _shift(token, -1, -1))
        )
        suffix_hashes = hash_spans(codes, splits[use_suffix], end[token[use_suffix]])
        kind[token[use_suffix]] = self._classes[self._words.get_indexer(suffix_hashes)]
        return kind


def _build_contexts(
    is_first: np.ndarray,
    word: np.ndarray,
    kind: np.ndarray,
    shape: np.ndarray,
    length: np.ndarray,
    compound: np.ndarray,
    gap: np.ndarray,
    edge: np.ndarray,
) -> TokenContexts:
    def lag(values: np.ndarray) -> np.ndarray:
        return _shift(values, 1) * ~is_first

    def lead(values: np.ndarray) -> np.ndarray:
        return _shift(values * ~is_first, -1)

    word_before, cue = lag(word), lag(kind)
    head = np.maximum.accumulate(np.arange(len(edge)) * (edge != JOINED))
    return TokenContexts(
        word,
        word_before,
        kind,
        shape,
        length,
        compound,
        gap,
        edge,
        cue,
        earlier_cue=lag(cue),
        compound_cue=cue[head],
        compound_gap=gap[head],
        shape_before=lag(shape),
        gap_before=lag(gap),
        same_before=word == word_before,
        kind_after=lead(kind),
        shape_after=lead(shape),
        gap_after=lead(gap),
        edge_after=_shift(edge, -1, APART),
        same_after=word == lead(word),
    )


def _hash_feature(
    template_id: int, first: np.ndarray, *others: np.ndarray
) -> np.ndarray:
    # All parts except the first are below 64, so only hashed words can cause feature collisions.
    code = first.astype(np.int64)
    for part in others:
        code *= 64
        code += part
    return code.view(np.uint64) * GOLDEN_RATIO_64 + np.uint64(template_id)


def _classify_edges(
    gap: np.ndarray, last_gap_flag: np.ndarray, after_initial: np.ndarray
) -> np.ndarray:
    quotes = _QUOTE | _APOSTROPHE
    assignment_ops = _EQUALS | _COLON
    is_assignment = ((gap & assignment_ops) > 0) & ((gap & (_COMMA | _BREAK)) == 0)
    opens_value = is_assignment & ((last_gap_flag & quotes) > 0)
    is_delimiter = (gap & (quotes | _BREAK)) > 0
    n_tokens = np.diff(np.flatnonzero(is_delimiter), append=len(gap))
    is_value = opens_value[is_delimiter] & (n_tokens <= _MOST_VALUE_TOKENS)
    in_value = np.repeat(is_value, n_tokens) & ~is_delimiter
    joined = (
        ((gap & ~(_STOP | _DASH | _AT | _SYMBOL)) == 0)
        | (gap == _APOSTROPHE)
        | in_value
    )
    bound = (gap & (_SPACE | _BREAK | quotes)) == 0
    spaced = (gap == _SPACE) | ((gap == _STOP | _SPACE) & after_initial)
    return np.select([joined, bound, spaced], [JOINED, BOUND, SPACED], APART).astype(
        np.int8
    )


def _classify_gaps(gap: np.ndarray) -> np.ndarray:
    flags = np.arange(0, 2 * _SYMBOL, _SPACE)
    mark_id = np.select(
        [(flags & mark) > 0 for mark in _GAP_MARKS], range(1, len(_GAP_MARKS) + 1)
    )
    has_space = (flags & (_SPACE | _BREAK)) > 0
    has_quote = (flags & (_QUOTE | _APOSTROPHE)) > 0
    # Ignore spaces in gaps that contain an equals sign or colon.
    return (
        mark_id * 4 + (has_space & ((flags & (_EQUALS | _COLON)) == 0)) * 2 + has_quote
    )[gap // _SPACE]


def _shift(values: np.ndarray, by: int, fill_value: int = 0) -> np.ndarray:
    """Shift the values one position right, or one position left if ``by`` is -1."""
    shifted = np.roll(values, by)
    shifted[slice(0, 1) if by > 0 else slice(-1, None)] = fill_value
    return shifted


def _flags_of(character: str) -> int:
    if character.isalpha() or unicodedata.category(character).startswith("M"):
        return _UPPER if character.isupper() else _LOWER
    if character.isdigit():
        return _DIGIT
    matches = (
        flag for characters, flag in _PUNCTUATION.items() if character in characters
    )
    return next(matches, _SPACE if character.isspace() else _SYMBOL)
