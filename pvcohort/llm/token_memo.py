"""Tokenises texts piece by piece with a memo, so a repeated piece is encoded once per worker.

A text may only be cut where its tokenizer always starts a new token, whatever surrounds the
cut; the callers choose such cuts.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np

#: Pieces a worker remembers; a full memo is emptied, so its memory is bounded.
MEMO_PIECES = 250_000
TABLE_PIECES = 1_000_000
ENCODE_PIECES = 4_096


def tokenizer_path(path: str | None, default: str) -> str:
    """``path``, or the file ``default`` in the folder named by TOKENIZER_DIR on this machine."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], default)


def load_tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PieceMemo:
    """Token ids of pieces as packed integers of ``kind``."""

    def __init__(self, tokenizer, kind=np.uint32, pieces: int = MEMO_PIECES):
        self.tokenizer, self.kind, self.pieces, self.known = tokenizer, np.dtype(kind), pieces, {}

    def encode(self, texts: Sequence[list]) -> list[bytes]:
        """The packed ids of each text, given as a list of str or UTF-8 pieces."""
        new = list(set().union(*texts) - self.known.keys())
        if len(self.known) + len(new) > self.pieces:
            self.known.clear()
            new = list(set().union(*texts))
        for a in range(0, len(new), ENCODE_PIECES):  # the library's results are large until they are packed
            some = new[a: a + ENCODE_PIECES]
            plain = [p.decode() if isinstance(p, bytes) else p for p in some]
            for piece, e in zip(some, self.tokenizer.encode_batch_fast(plain, add_special_tokens=False)):
                self.known[piece] = np.array(e.ids, self.kind).tobytes()
        return [b"".join(map(self.known.__getitem__, t)) for t in texts]


class PieceTable:
    """Token ids of pieces in one array, so that the ids of many pieces are gathered at once.

    A piece is known by the 64-bit code of its bytes, so remembering it takes some 40 bytes.
    """

    def __init__(self, tokenizer, pieces: int = TABLE_PIECES):
        self.tokenizer, self.pieces = tokenizer, pieces
        self._empty()

    def _empty(self) -> None:
        self.codes, self.begins, self.ends = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids, self.used = np.empty(1 << 16, np.uint32), 0

    def _append(self, pieces: Sequence[bytes]) -> np.ndarray:
        """Encode ``pieces`` and return where in ``ids`` each ends; the first begins at the old end."""
        ends = []
        for a in range(0, len(pieces), ENCODE_PIECES):
            found = self.tokenizer.encode_batch_fast([p.decode() for p in pieces[a: a + ENCODE_PIECES]], add_special_tokens=False)
            found = [e.ids for e in found]
            ends.append(self.used + np.cumsum([len(ids) for ids in found]))
            end = int(ends[-1][-1])
            if end > len(self.ids):
                self.ids = np.concatenate([self.ids[:self.used], np.empty(max(end, 2 * len(self.ids)) - self.used, np.uint32)])
            self.ids[self.used: end] = np.fromiter(chain.from_iterable(found), np.uint32, end - self.used)
            self.used = end
        return np.concatenate(ends)

    def encode(self, codes: np.ndarray, pieces: Callable[[np.ndarray], list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``ids`` each piece begins and ends.

        ``codes`` are different and ascend; ``pieces`` gives the UTF-8 bytes of those at the given positions.
        """
        at = np.searchsorted(self.codes, codes)
        known = at < len(self.codes)
        known[known] = self.codes[at[known]] == codes[known]
        new = np.flatnonzero(~known)
        if len(new) and len(self.codes) + len(new) > self.pieces:
            self._empty()
            at, new = np.zeros(len(codes), np.int64), np.arange(len(codes))
        if len(new):
            start, ends = self.used, self._append(pieces(new))
            self.begins = np.insert(self.begins, at[new], np.concatenate([[start], ends[:-1]]))
            self.ends = np.insert(self.ends, at[new], ends)
            self.codes = np.insert(self.codes, at[new], codes[new])
            at = np.searchsorted(self.codes, codes)
        return self.begins[at], self.ends[at]
