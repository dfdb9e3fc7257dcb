"""Counts over the characters, words and lines of Arrow text columns, as NumPy arrays with one entry per text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pvcohort.llm.words import PLAIN, byte_table, slices, split_words, text_bytes

#: Kinds of bytes that are counted apart.  Every character has one byte that is not a continuation.
KINDS = ["lower", "capital", "digit", "space", "stop", "mark", "other_sign", "accented", "continuation"]
LINES = byte_table({0x0A, 0x0D})


def _kind_table() -> np.ndarray:
    kind = np.full(256, KINDS.index("other_sign"), np.int64)
    for name, members in {"lower": range(0x61, 0x7B), "capital": range(0x41, 0x5B), "digit": range(0x30, 0x3A),
                          "space": [0x20, *range(0x09, 0x0E)], "stop": b".,;:!?'\"-()", "mark": b"#$%&*|",
                          "continuation": range(0x80, 0xC0), "accented": range(0xC0, 0x100)}.items():
        kind[list(members)] = KINDS.index(name)
    return kind


_KIND = _kind_table()


def _repeats(codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text, how many different codes it has and how often the most frequent one occurs."""
    distinct, most = np.zeros(len(first) - 1, np.int64), np.zeros(len(first) - 1, np.int64)
    for i, (a, b) in enumerate(zip(first.tolist(), first[1:].tolist())):
        if b > a:
            ordered = np.sort(codes[a:b])
            runs = np.flatnonzero(ordered[1:] != ordered[:-1])
            distinct[i] = len(runs) + 1
            most[i] = np.diff(runs, prepend=-1, append=b - a - 1).max()
    return distinct, most


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts for each text; a null text counts as empty.

    ``characters``, one count for each of ``KINDS``, ``words`` (runs of characters that aren't white
    space, case matters), ``distinct_words``, ``top_word`` (occurrences of the most frequent one),
    ``echoes`` (words equal to the one before), ``lines`` that aren't empty and ``distinct_lines``.
    """
    parts = [_statistics(texts.slice(a, b - a)) for a, b in slices(texts)] or [_statistics(texts)]
    return {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}


def _statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = text_bytes(texts)
    n, k = len(texts), len(KINDS)
    of_text = np.repeat(np.arange(n) * k, np.diff(offsets))
    kinds = np.bincount(of_text + _KIND[data], minlength=n * k).reshape(n, k)
    out = {name: kinds[:, i] for i, name in enumerate(KINDS)}
    out["characters"] = np.diff(offsets) - out["continuation"]
    words = split_words(texts, PLAIN)
    out["words"] = np.diff(words.first)
    out["distinct_words"], out["top_word"] = _repeats(words.codes, words.first)
    same = np.concatenate([[0], np.cumsum(words.codes[1:] == words.codes[:-1]), [0]])[: len(words.codes)]
    some = out["words"] > 0
    out["echoes"] = np.zeros(n, np.int64)
    out["echoes"][some] = same[words.first[1:][some] - 1] - same[words.first[:-1][some]]
    lines = split_words(texts, LINES)
    out["lines"] = np.diff(lines.first)
    out["distinct_lines"], _ = _repeats(lines.codes, lines.first)
    return out
