"""Minimal perfect hashing: every key of a fixed set gets its own index below the number of keys.

Keys are thrown at a bit array larger than their number. A key alone at its position has found its
place and sets the bit there; the others try again in a further, smaller array. A key's index is the
number of bits set before its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from geoledger.llm.words import mix

#: Positions per key in each bit array.
ROOM = 1.5


def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(mix(keys) + np.uint64(level)) % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Sizes of the bit arrays and their bits, one after the other, for distinct 64-bit `keys`."""
    sizes, bits = [], []
    while len(keys):
        size = int(len(keys) * ROOM) + 8
        at = _positions(keys, len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        keys = keys[~alone[at]]
        sizes.append(size)
        bits.append(alone)
    return sizes, np.concatenate(bits) if bits else np.zeros(0, bool)


@dataclass
class PerfectHash:
    """Looks up the index of keys; `keys`, in index order, tells foreign keys from its own."""

    sizes: list[int]
    bits: np.ndarray
    keys: np.ndarray | None = None

    def __post_init__(self):
        self.rank = np.cumsum(self.bits, dtype=np.int32) - np.int32(1)

    def index(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key, -1 for keys outside the set."""
        found = np.full(len(keys), -1, np.int32)
        left, base = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = _positions(keys[left], level, size) + base
            hit = self.bits[at]
            found[left[hit]] = self.rank[at[hit]]
            left, base = left[~hit], base + size
        if self.keys is not None and len(self.keys):
            found[self.keys[found] != keys] = -1
        return found
