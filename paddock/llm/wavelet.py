"""Wavelet matrix: a sequence of token ids as succinct bit-planes.

The highest bits of all ids come first, in order; the ids are then parted by that bit, zeros first, and the
next bits follow in the new order, down to the lowest.  Counts of ones per block answer how often an id
occurs before a place, and where it occurs, without unpacking the sequence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Bits for which one count of ones is kept.
BLOCK = 512


@dataclass
class WaveletMatrix:
    n: int
    planes: np.ndarray  #: levels x bytes, the first id's bit in the highest bit of the first byte
    ones: np.ndarray  #: levels x (blocks + 1), ones before each block

    @classmethod
    def build(cls, ids: np.ndarray, levels: int) -> WaveletMatrix:
        planes = np.empty((levels, -(-len(ids) // 8)), np.uint8)
        for level in range(levels):
            bits = (ids >> (levels - 1 - level)) & 1 == 1
            planes[level] = np.packbits(bits)
            ids = np.concatenate([ids[~bits], ids[bits]])
        padded = np.zeros((levels, -(-planes.shape[1] * 8 // BLOCK) * (BLOCK // 8)), np.uint8)
        padded[:, :planes.shape[1]] = planes
        counts = np.bitwise_count(padded).reshape(levels, -1, BLOCK // 8).sum(axis=2, dtype=np.int64)
        ones = np.concatenate([np.zeros((levels, 1), np.int64), np.cumsum(counts, axis=1)], axis=1).astype(np.uint32)
        return cls(len(ids), planes, ones)

    @classmethod
    def from_bytes(cls, n: int, planes: bytes, ones: bytes, levels: int) -> WaveletMatrix:
        return cls(n, np.frombuffer(planes, np.uint8).reshape(levels, -1), np.frombuffer(ones, "<u4").reshape(levels, -1))

    def ones_before(self, level: int, at: int) -> int:
        block = at // BLOCK
        piece = self.planes[level, block * (BLOCK // 8):-(-at // 8)]
        over = int(piece[-1] & (0xFF >> (at % 8))) if at % 8 else 0
        return int(self.ones[level, block]) + int(np.bitwise_count(piece).sum()) - over.bit_count()

    def zeros(self, level: int) -> int:
        return self.n - int(self.ones[level, -1])

    def access(self, at: int) -> int:
        """The id at a place."""
        out = 0
        for level in range(len(self.planes)):
            bit = int(self.planes[level, at // 8]) >> (7 - at % 8) & 1
            before = self.ones_before(level, at)
            at = self.zeros(level) + before if bit else at - before
            out = out << 1 | bit
        return out

    def descend(self, token: int, at: int) -> int:
        """Where ``token`` would stand in the lowest order, if it were at a place."""
        for level in range(len(self.planes)):
            before = self.ones_before(level, at)
            at = self.zeros(level) + before if token >> (len(self.planes) - 1 - level) & 1 else at - before
        return at

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often an id occurs from ``start`` up to ``stop``."""
        if token >> len(self.planes):
            return 0
        return self.descend(token, self.n if stop is None else stop) - self.descend(token, start)

    def locate(self, token: int, k: int) -> int:
        """The place of the ``k``-th occurrence, from 0, of an id."""
        if not 0 <= k < self.count(token):
            raise IndexError(f"id {token} occurs {self.count(token)} times")
        at = self.descend(token, 0) + k
        for level in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - level) & 1
            nth = at - self.zeros(level) if bit else at
            low, high = 0, self.n - 1
            while low < high:  # the first place up to which more than nth such bits stand
                middle = (low + high) // 2
                seen = self.ones_before(level, middle + 1)
                low, high = (low, middle) if (seen if bit else middle + 1 - seen) > nth else (middle + 1, high)
            at = low
        return at

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        out = np.zeros(self.n, np.uint32)
        for level in reversed(range(len(self.planes))):
            bits = np.unpackbits(self.planes[level], count=self.n).view(bool)
            above, zeros = np.empty_like(out), self.n - np.count_nonzero(bits)
            above[~bits] = out[:zeros]
            above[bits] = out[zeros:] | np.uint32(1 << (len(self.planes) - 1 - level))
            out = above
        return out
