"""Words of Arrow text columns as NumPy arrays of 64-bit codes.

Every function works on the UTF-8 bytes of many texts at once, so a batch costs a few
vector operations instead of a Python loop over its words.  A word's code is a polynomial
over its bytes, scrambled; two different words share one with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def byte_table(separators: set[int], fold_case: bool = False) -> np.ndarray:
    """Value of each byte inside a word, 0 for bytes that separate words.

    ``fold_case`` gives A-Z the values of a-z.
    """
    table = _BYTE_VALUES.copy()
    if fold_case:
        table[65:91] = table[97:123]
    table[sorted(separators)] = 0
    return table


SPACES = {0x20, *range(0x09, 0x0E)}
#: Words are runs of bytes that are not white space; case matters.
PLAIN = byte_table(SPACES)
#: The same words with A-Z lower-cased.
FOLDED = byte_table(SPACES, fold_case=True)
#: Words are runs of letters, digits and non-ASCII bytes, with A-Z lower-cased.
ALPHANUMERIC = byte_table(set(range(0x30)) | set(range(0x3A, 0x41)) | set(range(0x5B, 0x61)) | set(range(0x7B, 0x80)),
                          fold_case=True)


@dataclass
class Words:
    """Words of several texts: text i has words ``first[i]`` to ``first[i + 1] - 1``."""
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least n of them."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        _powers[base] = known
    return known


def rolling(codes: np.ndarray, width: int) -> np.ndarray:
    """Code of every run of ``width`` consecutive values; the last width - 1 values start none."""
    n = len(codes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out, step = np.empty(n, np.uint64), 1 << 18
    for a in range(0, n, step):
        part = codes[a: min(a + step, n) + width - 1]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * powers(_BASE, len(part))[:len(part)])])
        k = len(part) - width + 1
        out[a: a + k] = (sums[width:] - sums[:-width]) * powers(_INVERSE, k)[:k]
    return scramble(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column in one array and each text's offset; null counts as empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]: offsets[-1]]
    return data, offsets - offsets[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a column into ranges of rows with about ``limit`` bytes; a longer text is a range of its own."""
    _, offsets = text_bytes(texts)
    a = 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + limit, "right")) - 1)
        yield a, b
        a = b


def split_words(texts: pa.Array, table: np.ndarray, cuts: tuple[np.ndarray, np.ndarray] | None = None) -> Words:
    """The words of each text, with their codes and byte ranges.

    ``cuts`` are two flags for each byte value: a word also ends between a byte with the first
    flag and one with the second.
    """
    data, offsets = text_bytes(texts)
    inside = (table != 0)[data]
    filled = offsets[:-1][offsets[:-1] < offsets[1:]]
    before = np.concatenate([np.zeros(1, bool), inside[:-1]]) if len(data) else inside
    before[filled] = False
    if cuts and len(data):
        before[1:] &= ~(cuts[0][data[:-1]] & cuts[1][data[1:]])
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate([inside[1:], np.zeros(1, bool)]) if len(data) else inside
    after[offsets[1:][offsets[:-1] < offsets[1:]] - 1] = False
    if cuts and len(data):
        after[:-1] &= ~(cuts[0][data[:-1]] & cuts[1][data[1:]])
    ends = np.flatnonzero(inside & ~after) + 1
    codes, a = np.empty(len(starts), np.uint64), 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(ends, starts[a] + (1 << 18), "right")))
        at, part = starts[a], data[starts[a]: ends[b - 1]]
        sums = np.concatenate([np.zeros(1, np.uint64),
                               np.cumsum(table[part] * powers(_BASE, len(part))[:len(part)])])
        codes[a:b] = (sums[ends[a:b] - at] - sums[starts[a:b] - at]) * powers(_INVERSE, len(part))[starts[a:b] - at]
        a = b
    return Words(scramble(codes), starts, ends, np.searchsorted(starts, offsets), data)
