"""Exact edit distance between a pattern and its closest substring in a text."""

from __future__ import annotations


def find_closest_passage(pattern: str, text: str) -> tuple[int, int, int]:
    """Return ``(distance, start, end)`` for the first substring with the minimum edit distance."""
    if (start := text.find(pattern)) >= 0:
        return 0, start, start + len(pattern)
    distance, end = _find_best_match_end(pattern, text, free_start=True)
    _, length = _find_best_match_end(pattern[::-1], text[:end][::-1], free_start=False)
    return distance, end - length, end


def _find_best_match_end(pattern: str, text: str, free_start: bool) -> tuple[int, int]:
    """Return the best match's edit distance and end offset using Myers' bit-parallel algorithm.

    Each dynamic programming column is stored as two bit vectors, ``vp`` and ``vn``, which mark its
    positive and negative vertical deltas. ``hp`` and ``hn`` mark the horizontal deltas.
    """
    char_masks: dict[str, int] = {}
    for pos, character in enumerate(pattern):
        char_masks[character] = char_masks.get(character, 0) | 1 << pos
    column_mask = (1 << len(pattern)) - 1
    last_row_bit = 1 << (len(pattern) - 1)
    vp, vn, distance = column_mask, 0, len(pattern)
    best = (distance, 0)
    for end, character in enumerate(text, 1):
        xv = char_masks.get(character, 0) | vn
        diagonal_zero = (((xv & vp) + vp) ^ vp) | xv
        hp = vn | ~(diagonal_zero | vp)
        hn = vp & diagonal_zero
        distance += bool(hp & last_row_bit) - bool(hn & last_row_bit)
        hp = hp << 1 | (not free_start)
        vp = (hn << 1 | ~(diagonal_zero | hp)) & column_mask
        vn = hp & diagonal_zero & column_mask
        best = min(best, (distance, end))
    return best
