"""Byte-pair merging of single pieces of text, remembered by piece."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Hashable


def merge(parts: list, rank: Callable[[Hashable, Hashable], int | None]) -> list:
    """Join neighbouring parts, lowest rank first and leftmost among equals, until no pair has a rank.

    A heap of ranked pairs over a linked list keeps very long pieces near linear.
    """
    n = len(parts)
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    heap = [(r, i, parts[i], parts[i + 1]) for i in range(n - 1) if (r := rank(parts[i], parts[i + 1])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, left, right = heapq.heappop(heap)
        j = after[i]
        if parts[i] != left or j >= n or parts[j] != right:
            continue  # one of the two was merged meanwhile
        parts[i], parts[j] = left + right, None
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (r := rank(parts[i], parts[k])) is not None:
                heapq.heappush(heap, (r, i, parts[i], parts[k]))
        h = before[i]
        if h >= 0 and (r := rank(parts[h], parts[i])) is not None:
            heapq.heappush(heap, (r, h, parts[h], parts[i]))
    return [p for p in parts if p is not None]


class Remembered(dict):
    """Results of a function by argument, forgotten together when there are too many."""

    def __init__(self, compute: Callable, most: int = 200_000):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, piece):
        if len(self) >= self.most:
            self.clear()
        out = self[piece] = self.compute(piece)
        return out
