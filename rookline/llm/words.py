"""Words of many texts at once, as numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
SPACE = 32
#: Bytes hashed at once.
SLICE = 1 << 20


def byte_table(separators: bytes) -> bytes:
    """Translation that lower-cases A-Z and turns separators into spaces."""
    lowered = bytes(range(256)).lower()
    return bytes(SPACE if b in separators else b for b in lowered)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.cumprod(np.full(n, x, np.uint64)) for x in (FACTOR, INVERSE))
    return up, down


@dataclass
class Words:
    """Words of texts laid end to end: byte positions, hashes, and where each text's words begin.

    Text t has the words ``first[t]`` to ``first[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def joined(self, a: int, b: int) -> bytes:
        """Words a to b (exclusive), space-joined."""
        return b" ".join(self.data[self.starts[a] : self.ends[b - 1]].split())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word; equal words have equal hashes wherever they stand."""
        out = np.empty(len(self.starts), np.uint64)
        data, at = np.frombuffer(self.data, np.uint8), 0
        while at < len(out):
            low = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.ends, low + SLICE, "right")))
            size = int(self.ends[to - 1] - low)
            up, down = _powers(1 << max(20, size.bit_length()))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data[low : low + size].astype(np.uint64) + np.uint64(1)) * up[:size])])
            a, b = self.starts[at:to] - low, self.ends[at:to] - low
            out[at:to] = (sums[b] - sums[a]) * down[a]
            at = to
        return mixed(out)


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def split_words(texts: list[str], table: bytes) -> Words:
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = b" ".join(encoded).translate(table)
    inside = np.concatenate([[False], np.frombuffer(data, np.uint8) != SPACE, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    offsets = np.concatenate([[0], np.cumsum([len(e) + 1 for e in encoded])])
    return Words(data, edges[0::2], edges[1::2], np.searchsorted(edges[0::2], offsets))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, in order."""
    n = len(hashes) - length + 1
    total = np.zeros(max(0, n), np.uint64)
    for j in range(length if n > 0 else 0):
        total = total * np.uint64(FACTOR) + hashes[j : n + j]
    return mixed(total)
