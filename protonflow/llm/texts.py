"""Helpers for converting whole texts to NumPy arrays in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from protonflow.llm.arrays import (
    lengths_to_offsets,
    find_run_offsets,
    hash_spans,
    find_true_runs,
)

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 2**18
# Per-row overhead added to the text size, so that a chunk of empty texts is bounded too.
ROW_BYTES = 64


class Texts(NamedTuple):
    """Concatenated, newline-terminated texts, stored as bytes or code points."""

    symbols: np.ndarray
    bounds: np.ndarray

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def count_per_text(self, sorted_positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(sorted_positions, self.bounds))


class CharacterTable:
    """A memoised lookup table that applies ``function`` to arrays of code points.

    ``function`` must return a non-negative integer and is called once per distinct character.
    """

    def __init__(self, function: Callable[[str], int]) -> None:
        self._function = function
        self._values = np.full(0, -1, np.int32)

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        if (pad_width := int(code_points.max(initial=0)) + 1 - len(self._values)) > 0:
            self._values = np.pad(self._values, (0, pad_width), constant_values=-1)
        values = self._values.take(code_points)
        if values.min(initial=0) < 0:
            uncached = np.unique(code_points[values < 0])
            self._values[uncached] = [
                self._function(chr(code_point)) for code_point in uncached
            ]
            values = self._values.take(code_points)
        return values


def fold_character(character: str) -> int:
    """Return the lowercase code point, normalising any whitespace character to a space."""
    return ord(" " if character.isspace() else character.lower()[0])


def sanitise_text(column: Column | str = "text") -> Column:
    """Cast to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def select_id_and_text(docs_df: DataFrame, *extra_cols: str) -> DataFrame:
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return docs_df.select(doc_id, sanitise_text().alias("text"), *extra_cols)


def select_id_and_fields(docs_df: DataFrame, struct_col: Column) -> DataFrame:
    """Select ``doc_id`` and expand the fields of ``struct_col`` into top-level columns."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return docs_df.select(doc_id, struct_col.alias("result")).select(
        "doc_id", "result.*"
    )


def map_texts(
    function: Callable[[pa.Array], Mapping[str, Any]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute a struct column from ``text`` with an Arrow UDF.

    ``function`` returns the struct's fields for a chunk of texts. Only the text column is sent to
    Python workers, and no shuffle is needed.
    """
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    def apply(texts: pa.Array) -> pa.Array:
        results = []
        for chunk_slice in iter_chunks(texts, chunk_bytes):
            columns = function(texts[chunk_slice])
            arrays = [pa.array(columns[field.name], field.type) for field in fields]
            results.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(results)

    return F.arrow_udf(apply, struct_type)(sanitise_text())


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices of about ``chunk_bytes`` bytes each, without splitting any text."""
    return slice_by_weight(binary_lengths(texts) + ROW_BYTES, chunk_bytes)


def binary_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total weight, excluding the last row, is below ``limit``."""
    offsets = find_run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist()
    return (slice(start, end) for start, end in pairwise(offsets))


def as_bytes(texts: pa.Array) -> Texts:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return Texts(
        np.frombuffer(b"\n".join([*encoded, b""]), np.uint8), _line_bounds(encoded)
    )


def as_code_points(texts: Sequence[str]) -> Texts:
    code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.int32)
    return Texts(code_points, _line_bounds(texts))


def find_word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of words delimited by ASCII whitespace."""
    return find_true_runs(
        (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each ASCII-lowercased word, and the word count of each text."""
    concatenated = as_bytes(pc.ascii_lower(texts))
    starts, ends = find_word_spans(concatenated.symbols)
    return hash_spans(concatenated.symbols, starts, ends), concatenated.count_per_text(
        starts
    )


def _line_bounds(lines: Sequence[str] | Sequence[bytes]) -> np.ndarray:
    return lengths_to_offsets(np.fromiter(map(len, lines), np.int64, len(lines)) + 1)
