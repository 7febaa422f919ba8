"""Sorted whole numbers kept as ranges, so that gaps take room and numbers do not."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def merged_ranges(ranges: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """The same numbers in as few (first, last) ranges as possible, in order."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted(map(tuple, ranges)):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = merged[-1][0], max(merged[-1][1], last)
        else:
            merged.append((first, last))
    return merged


def in_ranges(number: int, ranges: Iterable[Sequence[int]]) -> bool:
    return any(first <= number <= last for first, last in ranges)
