"""Find which sets of a group overlap enough, with a tree of signatures.

Each set has a bitmap of its tokens.  The sets, ordered by size, are the leaves
of a binary tree; a node holds its sets' combined bitmaps and their range of
sizes.  Two nodes are visited together, from the root with itself.  A pair of
nodes is left when even its largest possible overlap is too small, or when all
sets below it are already linked; only the remaining pairs of sets are compared.
"""

from __future__ import annotations

import numpy as np

BITS = 2048
LEAF = 4


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` of their union."""
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    if 100 * len(small) < percent * len(large):
        return False
    places = np.searchsorted(large, small)
    places[places == len(large)] = 0
    shared = int((large[places] == small).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)


class SignatureTree:
    """Links of a group of sets; ``roots[i]`` names the component of set i.

    ``sets`` are sorted arrays of distinct 64-bit tokens, none empty.  ``joined``
    gives components that are known already; pairs inside one aren't compared.
    """

    def __init__(self, sets: list[np.ndarray], percent: int, joined: list[int] | None = None):
        self.order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
        self.sets = [sets[i] for i in self.order]
        self.percent = percent
        self.links: list[tuple[int, int]] = []
        known: dict[int, int] = {}
        self.parent = list(range(len(sets)))
        if joined is not None:
            self.parent = [known.setdefault(joined[i], place) for place, i in enumerate(self.order)]
        bits = np.zeros((len(sets), BITS), bool)
        for row, tokens in zip(bits, self.sets):
            row[(tokens >> np.uint64(40)) % np.uint64(BITS)] = True
        self.some = {}
        self.every = {}
        if sets:
            self._combine(0, len(sets), np.packbits(bits, axis=1))

    def _combine(self, low: int, high: int, bits: np.ndarray) -> None:
        self.some[low, high] = np.bitwise_or.reduce(bits[low:high])
        self.every[low, high] = np.bitwise_and.reduce(bits[low:high])
        if high - low > 1:
            middle = (low + high) // 2
            self._combine(low, middle, bits)
            self._combine(middle, high, bits)

    def _root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def _may_overlap(self, a: tuple[int, int], b: tuple[int, int]) -> bool:
        """Whether a set of a and one of b can be similar.

        A token whose bit all sets of a have, but none of b, is not shared.
        """
        least_a, most_a = len(self.sets[a[0]]), len(self.sets[a[1] - 1])
        least_b, most_b = len(self.sets[b[0]]), len(self.sets[b[1] - 1])
        if 100 * most_a < self.percent * least_b or 100 * most_b < self.percent * least_a:
            return False
        only_a = int(np.bitwise_count(self.every[a] & ~self.some[b]).sum())
        only_b = int(np.bitwise_count(self.every[b] & ~self.some[a]).sum())
        # The overlap is at most either size less its own bits, and the union at least the overlap and both rests.
        overlap = min(most_a - only_a, most_b - only_b)
        return 100 * overlap >= self.percent * (overlap + only_a + only_b)

    def _compare(self, i: int, j: int) -> None:
        a, b = self._root(i), self._root(j)
        if a != b and similar(self.sets[i], self.sets[j], self.percent):
            self.parent[max(a, b)] = min(a, b)
            self.links.append((self.order[i], self.order[j]))

    def _visit(self, a: tuple[int, int], b: tuple[int, int]) -> None:
        if len({self._root(i) for i in (*range(*a), *range(*b))}) == 1 or not self._may_overlap(a, b):
            return
        if a[1] - a[0] <= LEAF and b[1] - b[0] <= LEAF:
            for i in range(*a):
                for j in range(*b) if a != b else range(i + 1, b[1]):
                    self._compare(i, j)
            return
        halves = [[(low, (low + high) // 2), ((low + high) // 2, high)] if high - low > 1 else [(low, high)] for low, high in (a, b)]
        for i, x in enumerate(halves[0]):
            for y in halves[1] if a != b else halves[1][i:]:
                self._visit(x, y)

    def join(self) -> list[tuple[int, int]]:
        """Links that connect exactly the components of all similar pairs."""
        if self.sets:
            middle = len(self.sets) // 2
            for i in range(len(self.sets)):  # copies of one text are mostly similar to any of them
                self._compare(middle, i)
            self._visit((0, len(self.sets)), (0, len(self.sets)))
        return self.links
