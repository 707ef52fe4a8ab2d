"""Store token ids as wavelet matrices, one for each shard of the corpus.

A wavelet matrix holds a sequence as one plane of bits for each bit of its
symbols.  In every plane the symbols with a 0 so far go before those with a 1,
so ones counted up to a place lead from a token to its next bit.  With stored
counts for each block of a plane, a shard answers what token stands at a place, how
often a token occurs before it, and where its k-th occurrence is, without decoding.
"""

from __future__ import annotations

import numpy as np

BLOCK = 512


class WaveletMatrix:
    """``planes``: packed bits, highest first; ``ones``: ones before each block of a plane."""

    def __init__(self, size: int, planes: list[bytes], ones: list[bytes]):
        self.size = size
        self.planes = [np.frombuffer(x, np.uint8) for x in planes]
        self.ones = [np.frombuffer(x, np.uint32) for x in ones]

    @classmethod
    def build(cls, tokens: np.ndarray, bits: int) -> WaveletMatrix:
        """The matrix of a sequence of whole numbers under ``2 ** bits``."""
        planes, ones = [], []
        tokens = tokens.astype(np.uint16 if bits <= 16 else np.uint32)
        for bit in reversed(range(bits)):
            high = (tokens >> bit & 1).astype(bool)
            packed = np.packbits(high)
            counts = np.bitwise_count(np.pad(packed, (0, -len(packed) % (BLOCK // 8)))).reshape(-1, BLOCK // 8).sum(1, dtype=np.uint32)
            planes.append(packed.tobytes())
            ones.append(np.concatenate([[0], np.cumsum(counts)]).astype(np.uint32).tobytes())
            # Several times faster than masks where zeros and ones alternate at random; so are places below.
            tokens = np.concatenate([tokens.compress(~high), tokens.compress(high)])
        return cls(len(tokens), planes, ones)

    def _ones_before(self, level: int, place: int) -> int:
        block, plane = place // BLOCK, self.planes[level]
        start = block * BLOCK // 8
        part = int(np.bitwise_count(plane[start : place // 8]).sum())
        rest = int(plane[place // 8]) >> (8 - place % 8) if place % 8 else 0
        return int(self.ones[level][block]) + part + rest.bit_count()

    def access(self, place: int) -> int:
        """The token at a place."""
        token = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[place // 8]) >> (7 - place % 8) & 1
            before = self._ones_before(level, place)
            place = self.size - int(self.ones[level][-1]) + before if bit else place - before
            token = token << 1 | bit
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a token before ``end`` stand below the last plane."""
        start = 0
        for level in range(len(self.planes)):
            low, high = self._ones_before(level, start), self._ones_before(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                zeros = self.size - int(self.ones[level][-1])
                start, end = zeros + low, zeros + high
            else:
                start, end = start - low, end - high
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often a token occurs before place ``end``, by default in all."""
        if token >> len(self.planes) or token < 0:
            return 0
        start, end = self._range(token, self.size if end is None else end)
        return end - start

    def find(self, token: int, k: int) -> int:
        """The place of a token's k-th occurrence, from 0; -1 if there are fewer."""
        if not 0 <= k < self.count(token):
            return -1
        low, high = 0, self.size - 1
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.count(token, middle + 1) > k else (middle + 1, high)
        return low

    def tokens(self) -> np.ndarray:
        """The whole sequence."""
        found = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in reversed(range(len(self.planes))):
            high = np.unpackbits(self.planes[level], count=self.size).astype(bool)
            zeros = self.size - int(self.ones[level][-1])
            above = np.empty_like(found)
            above[np.flatnonzero(~high)] = found[:zeros]
            above[np.flatnonzero(high)] = found[zeros:] | found.dtype.type(1 << (len(self.planes) - 1 - level))
            found = above
        return found.astype(np.uint32)
