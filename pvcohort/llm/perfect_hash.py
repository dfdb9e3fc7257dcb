"""Minimal perfect hashing of distinct 64-bit keys into consecutive slots.

Keys are hashed into a bit array; positions hit once are taken, and the keys that collide go
on to the next, smaller array.  A key's slot is the number of taken positions before its own.
That is about three bits per key, found in a constant expected number of steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pvcohort.llm.words import scramble

SPARSITY = 1.5
MAX_LEVELS = 64


@dataclass
class PerfectHash:
    sizes: np.ndarray  # positions of each level
    taken: np.ndarray  # one byte per position of all levels: 1 when taken
    before: np.ndarray  # taken positions before each one

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """From distinct keys; repeated keys raise an error."""
        sizes, levels, rest = [], [], keys
        while len(rest):
            if len(sizes) == MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            size = int(len(rest) * SPARSITY) + 1
            at = _position(rest, len(sizes), size)
            single = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(single)
            rest = rest[~single[at]]
        taken = np.concatenate(levels) if levels else np.zeros(0, bool)
        return cls.load(np.array(sizes, np.int64), taken)

    @classmethod
    def load(cls, sizes: np.ndarray, taken: np.ndarray) -> PerfectHash:
        return cls(sizes, taken, np.concatenate([[0], np.cumsum(taken)]).astype(np.int64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; a key that was not built in gets -1 or another key's slot."""
        out, open_, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = start + _position(keys[open_], level, int(size))
            hit = self.taken[at]
            out[open_[hit]] = self.before[at[hit]]
            open_, start = open_[~hit], start + size
        return out


def _position(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (scramble(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) % np.uint64(size)).astype(np.int64)
