"""Longest common subsequence of two sequences."""

from __future__ import annotations

from collections.abc import Hashable, Sequence


def common_length(a: Sequence[Hashable], b: Sequence[Hashable]) -> int:
    """Length of the longest common subsequence, with one big-integer step per element of ``b``.

    A zero bit of ``row`` marks where the subsequence grows along ``a``.
    """
    places: dict[Hashable, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b:
        if hit := row & places.get(x, 0):
            row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()
