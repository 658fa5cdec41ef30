"""Approximate substring search using the bit-parallel algorithm of Myers (1999)."""

from collections.abc import Hashable, Iterator, Sequence
from typing import NamedTuple


class ApproximateMatch(NamedTuple):
    """A match where `text[start:end]` differs from the pattern by `edits` insertions, deletions and substitutions."""

    edits: int
    start: int
    end: int


def best_occurrence(
    pattern: Sequence[Hashable], text: Sequence[Hashable], max_edits: int
) -> ApproximateMatch | None:
    """Return the closest match in `text`, or None if it exceeds `max_edits`. Ties are broken by earliest end."""
    distances = list(substring_edit_distances(pattern, text))
    edits = min(distances, default=max_edits + 1)
    if edits > max_edits:
        return None
    end = distances.index(edits) + 1
    window = text[max(0, end - len(pattern) - edits) : end]
    length = (
        list(substring_edit_distances(pattern[::-1], window[::-1])).index(edits) + 1
    )
    return ApproximateMatch(edits, end - length, end)


def substring_edit_distances(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> Iterator[int]:
    """For each position in `text`, yield the minimum edit distance between the pattern and a substring ending there.

    Each column of the dynamic-programming table is stored as two bit vectors marking its +1 and -1 vertical deltas.
    """
    symbol_masks: dict[Hashable, int] = {}
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << row
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    vertical_pos = all_rows_mask
    vertical_neg = 0
    distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += bool(horizontal_pos & last_row_mask) - bool(
            horizontal_neg & last_row_mask
        )
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & all_rows_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & all_rows_mask
        yield distance
