"""Apply and invert the fill-in-the-middle (FIM) training transform (Bavarian et al., 2022).

Each text is split into prefix, middle and suffix, and the middle is moved to the end:

    psm    <P> prefix <S> suffix <M> middle
    spm    <S> suffix <P> prefix <M> middle
    plain  the unchanged text

The transform is vectorised per batch. All bytes of a part shift by the same offset, so the shifts
are delta-encoded at the split points, one cumulative sum gives every byte's destination, and one
scatter builds all outputs. The inverse derives the same positions from the sentinels and gathers.

Rows are transformed independently, without a shuffle, so duplicate rows are preserved, other
columns are ignored and empty input gives empty output. A text is never split across chunks and
needs about 15 times its size in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from protonflow.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    lengths_to_offsets,
)
from protonflow.llm.texts import iter_chunks, select_id_and_text

FORMS = ("plain", "psm", "spm")
_PLAIN, _PSM, _SPM = range(3)
# Output positions of the prefix, middle and suffix for each form.
_PART_POSITIONS = np.array([[0, 1, 2], [0, 2, 1], [1, 2, 0]])
_SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


@dataclass(frozen=True)
class InfillingConfig:
    """Settings for the fill-in-the-middle transform.

    ``percent`` of the texts are transformed, and ``spm_percent`` of those use the suffix-first
    form. Split points fall on ``unit`` boundaries: ``"line"`` (including the line feed) or
    ``"character"``. The ``sentinels`` precede the prefix, middle and suffix respectively.
    """

    percent: int = 100
    spm_percent: int = 50
    unit: str = "line"
    seed: int = 7
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self) -> None:
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("percent and spm_percent must lie between 0 and 100")
        if self.unit not in ("line", "character"):
            raise ValueError("the unit must be 'line' or 'character'")
        pairs = product(self.sentinels, repeat=2)
        if len(set(self.sentinels)) != 3 or any(
            self._can_overlap(*pair) for pair in pairs
        ):
            raise ValueError(
                "restoring needs three different sentinels that cannot overlap"
            )

    @staticmethod
    def _can_overlap(first: str, second: str) -> bool:
        is_substring = first != second and first in second
        return is_substring or any(
            second.startswith(first[pos:]) for pos in range(1, len(first))
        )


def apply_fill_in_middle(
    docs: DataFrame, infilling: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Return the ``doc_id``, unit count ``n``, ``form``, part sizes and FIM ``output`` of each row.

    The random draws for the split points and form depend only on the seed and id, so results are
    deterministic across retries and repartitioning; a null id is hashed as an empty string. Equal
    split points give an empty middle. A text stays plain if it is null (treated as empty), is empty
    or contains a sentinel. ``prefix_chars`` and ``middle_chars`` count code points, and are null
    for plain texts.
    """

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _rearrange_batch(batch[rows], infilling)
                for rows in iter_chunks(batch["text"])
            )

    docs_with_draws = select_id_and_text(docs).withColumn(
        "draws", _random_draws(infilling.seed)
    )
    return docs_with_draws.mapInArrow(transform_batches, _SCHEMA)


def restore_text(
    output: Column | str = "output",
    form: Column | str = "form",
    infilling: InfillingConfig = InfillingConfig(),
) -> Column:
    """Reconstruct the original text from the FIM ``output``.

    Returns null if an argument is null, the form is unknown, or the sentinels do not match the form.
    """

    def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        forms = pc.index_in(forms, pa.array(FORMS))
        forms = pc.if_else(outputs.is_valid(), forms, None).fill_null(-1).to_numpy()
        outputs = outputs.fill_null("")
        chunks = [
            _restore_batch(outputs[rows], forms[rows], infilling)
            for rows in iter_chunks(outputs)
        ]
        return pa.concat_arrays(chunks)

    return F.arrow_udf(restore, "string")(output, form)


def _random_draws(seed: int) -> Column:
    """Derive four uint32 values: two for the split points, one for the rate, one for the form."""
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), "doc_id"), 256)
    return F.array(
        *(F.conv(digest.substr(pos, 8), 16, 10).cast("long") for pos in (1, 9, 17, 25))
    )


def _rearrange_batch(
    docs: pa.RecordBatch, infilling: InfillingConfig
) -> pa.RecordBatch:
    data, bounds = get_binary_buffers(docs["text"])
    draws = docs["draws"].flatten().to_numpy().reshape(-1, 4)
    has_sentinel = (_sentinel_offsets(docs["text"], infilling) >= 0).any(axis=1)
    is_plain = (
        has_sentinel | (np.diff(bounds) == 0) | (draws[:, 2] % 100 >= infilling.percent)
    )
    forms = np.select(
        [is_plain, draws[:, 3] % 100 < infilling.spm_percent], [_PLAIN, _SPM], _PSM
    )

    is_continuation_byte = (data & 0xC0) == 0x80
    is_boundary = np.zeros(len(data) + 1, bool)
    if infilling.unit == "line":
        is_boundary[1:] = data == ord("\n")
    else:
        is_boundary[:-1] = ~is_continuation_byte
    is_boundary[bounds] = True
    unit_bounds = np.flatnonzero(is_boundary)
    first_unit = np.searchsorted(unit_bounds, bounds)
    n_units = np.diff(first_unit)
    split_points = unit_bounds[
        first_unit[:-1, None] + np.sort(draws[:, :2] % (n_units[:, None] + 1))
    ]
    part_bounds = np.column_stack([bounds[:-1], split_points, bounds[1:]])
    sizes = np.diff(part_bounds)
    char_counts = sizes - np.diff(
        np.searchsorted(np.flatnonzero(is_continuation_byte), part_bounds)
    )

    widths = _sentinel_widths(forms, infilling)
    output_bounds = lengths_to_offsets((sizes + widths).sum(axis=1))
    starts = (
        output_bounds[:-1, None] + _preceding_part_sizes(sizes + widths, forms) + widths
    )
    output = np.empty(output_bounds[-1], np.uint8)
    output[_output_byte_positions(sizes, starts)] = data
    for part, sentinel in enumerate(infilling.sentinels):
        sentinel_bytes = np.frombuffer(sentinel.encode(), np.uint8)
        output[starts[~is_plain, part, None] + np.arange(-len(sentinel_bytes), 0)] = (
            sentinel_bytes
        )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n": n_units,
            "form": pa.array(FORMS).take(forms),
            "prefix_chars": pa.array(char_counts[:, 0], mask=is_plain),
            "middle_chars": pa.array(char_counts[:, 1], mask=is_plain),
            "output": to_binary_array(output, output_bounds).view(pa.string()),
        }
    )


def _restore_batch(
    outputs: pa.Array, forms: np.ndarray, infilling: InfillingConfig
) -> pa.Array:
    data, bounds = get_binary_buffers(outputs)
    sentinel_starts = _sentinel_offsets(outputs, infilling) * (forms != _PLAIN)[:, None]
    segment_bounds = np.column_stack([np.sort(sentinel_starts), np.diff(bounds)])
    segment_sizes = np.take_along_axis(
        np.diff(segment_bounds), _PART_POSITIONS[forms], axis=1
    )
    is_valid = (forms >= 0) & (
        sentinel_starts == _preceding_part_sizes(segment_sizes, forms)
    ).all(axis=1)

    widths = _sentinel_widths(forms, infilling)
    sizes = (segment_sizes - widths) * is_valid[:, None]
    texts = data[
        _output_byte_positions(sizes, bounds[:-1, None] + sentinel_starts + widths)
    ]
    texts = to_binary_array(texts, lengths_to_offsets(sizes.sum(axis=1))).view(
        pa.string()
    )
    return pc.if_else(is_valid, texts, None)


def _output_byte_positions(sizes: np.ndarray, output_starts: np.ndarray) -> np.ndarray:
    """Map each input byte to its output position, given each part's size and output offset."""
    part_offsets = lengths_to_offsets(sizes.ravel())
    shifts = output_starts.ravel() - part_offsets[:-1]
    # Consecutive positions differ by one, plus the change in shift at each part boundary.
    deltas = np.ones(part_offsets[-1] + 1, np.int64)
    np.add.at(deltas, part_offsets[:-1], np.diff(shifts, prepend=1))
    return np.cumsum(deltas, out=deltas)[:-1]


def _preceding_part_sizes(segment_sizes: np.ndarray, forms: np.ndarray) -> np.ndarray:
    """Return, for each part, the total size of the parts that precede it in the output."""
    positions = _PART_POSITIONS[forms]
    return (
        (positions[:, None, :] < positions[:, :, None]) * segment_sizes[:, None, :]
    ).sum(axis=2)


def _sentinel_offsets(texts: pa.Array, infilling: InfillingConfig) -> np.ndarray:
    """Return the byte offset of each sentinel's first occurrence in each text, or -1 if absent."""
    return np.column_stack(
        [pc.find_substring(texts, sentinel) for sentinel in infilling.sentinels]
    )


def _sentinel_widths(forms: np.ndarray, infilling: InfillingConfig) -> np.ndarray:
    return np.outer(
        forms != _PLAIN, [len(sentinel.encode()) for sentinel in infilling.sentinels]
    )
