"""Detect and mask personal data (PII).

Regexes detect fixed formats: email and IP addresses, card and phone numbers. A skip-chain
conditional random field adds context-dependent entities (names, secrets and account numbers),
including repeated mentions in the same text. A card or phone number that fails validation only
because of an adjacent number is added as ``number``. Additional spans may overlap regex spans, and
are dropped only if regex spans cover them completely.

Each row is processed independently without a shuffle, so null ids and duplicate rows are preserved.
Null and empty texts have no spans, and empty input returns no rows. Each text is processed whole
and needs about 80 times its size in memory.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from protonflow.llm.lexicon import WORD_CLASSES
from protonflow.llm.seed_mentions import generate_seed_mentions
from protonflow.llm.skip_chain import SkipChain, Span, TaggingResult
from protonflow.llm.texts import map_texts, select_id_and_fields, sanitise_text

PATTERN_KINDS = ("email", "ip", "card", "phone")

# The optional domain and the lookbehind do not affect the results. They only stop the search from
# restarting inside a long failed match, which would take quadratic time. Starting a pattern with
# a digit lets the regex engine skip ahead to the next digit.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){12,}")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_UNSPACED_CARD = re.compile(r"[0-9](?:-?[0-9]){12,}")
_DIGIT = re.compile(r"[0-9]")
# Leading and trailing symbols that a secret may include outside its first and last tokens.
_SECRET_SYMBOLS = "!#$%&*+-/?@\\^_|~"


@cache
def default_tagger() -> SkipChain:
    """Return a ``person``/``secret``/``account`` tagger trained on ``generate_seed_mentions``."""
    return SkipChain.fit(*generate_seed_mentions(), WORD_CLASSES)


def train_tagger(annotated: DataFrame, max_examples: int = 5000) -> SkipChain:
    """Train a tagger on up to ``max_examples`` rows of ``text`` and ``spans``, sampled by hash.

    ``spans`` is an array of (``kind``, ``start``, ``end``) structs; null is treated as empty.
    """
    rows = annotated.select(sanitise_text().alias("text"), "spans")
    rows = rows.orderBy(F.xxhash64("text", "spans")).limit(max_examples).collect()
    spans = [
        [Span(s.kind, s.start, s.end) for s in row.spans or () if s] for row in rows
    ]
    valid_spans = [
        [span for span in row_spans if None not in span] for row_spans in spans
    ]
    return SkipChain.fit([row.text for row in rows], valid_spans, WORD_CLASSES)


def find_personal_data(docs: DataFrame, tagger: SkipChain | None = None) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` as (``kind``, ``start``, ``end``) structs.

    Offsets are in code points, and ``end`` is exclusive. Spans are sorted by kind
    (``PATTERN_KINDS`` first, the rest alphabetically), then by start. ``converged`` is false in the
    rare case that belief propagation did not converge; the tagger's last estimate is then used.
    """
    tagger = tagger or default_tagger()

    def tag_batch(texts: pa.Array) -> dict[str, list]:
        return find_all_spans(texts.to_pylist(), tagger)._asdict()

    schema = "spans array<struct<kind string, start long, end long>>, converged boolean"
    return select_id_and_fields(docs, map_texts(tag_batch, schema))


def mask_personal_data(docs: DataFrame, tagger: SkipChain | None = None) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, such as ``[EMAIL]``. Nulls are preserved.

    Overlapping spans are merged and labelled with the first one's kind. Other columns are unchanged.
    """
    tagger = tagger or default_tagger()

    def mask_batch(texts: pa.Array) -> dict[str, list]:
        texts = texts.to_pylist()
        tagged_texts = zip(texts, find_all_spans(texts, tagger).spans)
        return {
            "masked": [
                _mask_spans(text, spans) if spans else None
                for text, spans in tagged_texts
            ]
        }

    # Most texts are unchanged, so use the original column to avoid serialising them back to the JVM.
    return docs.withColumn(
        "text", F.coalesce(map_texts(mask_batch, "masked string").masked, "text")
    )


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, dropping any that fail validation."""
    matches = [("email", match) for match in _find_emails(text)]
    if _has_digit(text):
        matches += [
            ("ip", match) for match in _IP.finditer(text) if _is_ip_address(match[0])
        ]
        matches += [
            ("card", match) for match in _CARD.finditer(text) if _is_card(match[0])
        ]
        matches += [
            ("phone", match) for match in _PHONE.finditer(text) if _is_phone(match[0])
        ]
    return [Span(kind, *match.span()) for kind, match in matches]


def find_all_spans(texts: list[str], tagger: SkipChain) -> TaggingResult:
    """Return each text's regex spans, followed by its adjacent-number and tagger spans."""
    tagging, results = tagger.tag(texts), []
    for text, tagger_spans in zip(texts, tagging.spans):
        spans = find_pattern_spans(text)
        extra_spans = _find_adjacent_numbers(text, spans)
        blanked = _blank_spans(text, spans + extra_spans)
        extra_spans += [
            _extend_over_symbols(text, s)
            for s in tagger_spans
            if blanked[s.start : s.end].strip("\0")
        ]
        results.append(spans + sorted(extra_spans))
    return tagging._replace(spans=results)


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield email matches. Addresses contain no spaces, so only the word around each @ is scanned."""
    end = 0
    while (at_pos := text.find("@", end)) >= 0:
        start, end = text.rfind(" ", 0, at_pos) + 1, text.find(" ", at_pos)
        end = len(text) if end < 0 else end
        yield from (match for match in _EMAIL.finditer(text, start, end) if match[1])


def _has_digit(text: str) -> bool:
    # Ten single-character searches are much faster than one regex search.
    return any(digit in text for digit in string.digits)


def _extend_over_symbols(text: str, span: Span) -> Span:
    """Extend a secret span to include leading and trailing symbols, such as base64 padding."""
    kind, start, end = span
    while kind == "secret" and start > 0 and text[start - 1] in _SECRET_SYMBOLS:
        start -= 1
    while kind == "secret" and end < len(text) and text[end] in _SECRET_SYMBOLS + "=":
        end += 1
    return Span(kind, start, end)


def _find_adjacent_numbers(text: str, found: list[Span]) -> list[Span]:
    """Find numbers that the regexes miss because a greedy match consumes an adjacent number.

    Only card numbers without spaces are extracted from a longer run. Otherwise, any list of small
    numbers would contain a substring that passes the Luhn check by chance.
    """
    if not _has_digit(blanked := _blank_spans(text, found)):
        return []
    extra_spans = [
        Span("card", *m.span())
        for m in _UNSPACED_CARD.finditer(blanked)
        if _is_card(m[0])
    ]
    if found or extra_spans:
        extra_spans += find_pattern_spans(_blank_spans(blanked, extra_spans))
    return [span._replace(kind="number") for span in extra_spans]


def _blank_spans(text: str, spans: list[Span]) -> str:
    """Return the text with the spans overwritten by NUL characters, which no pattern matches."""
    parts, cursor = [], 0
    for _, start, end in sorted(spans, key=lambda span: span.start):
        parts += text[cursor:start], "\0" * (end - max(start, cursor))
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Return whether the match has 13 to 19 digits and passes the Luhn check."""
    digits = [int(digit) for digit in reversed(_DIGIT.findall(match))]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_DIGIT.findall(match)) <= 15
