"""Exact token counts of whole documents, huge ones included.

A huge document is encoded in overlapping chunks with offsets.  Two neighbouring chunks are
spliced at a boundary that both encodings have and that is proven stable: a place where the
tokenizer's split pattern always ends a match, far enough from either chunk's end that no
special string can cross it.  When the overlap has no such boundary it is widened, in the
worst case until the chunks cover the document as one.

Other documents are cut at the same kind of boundary, before a space that a word follows,
and counted piece by piece with a memo.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvcohort.llm.token_memo import PieceMemo, load_tokenizer, tokenizer_path
from pvcohort.llm.words import slices
from pvcohort.sources.tables import read_table

BYTE_BPE = "byte_bpe_50k.json"
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 1_024
#: No special string of a vocabulary is longer than this.
MARGIN = 64
TOKEN_LIMIT = 512
MEMO_PIECES = 700_000

_spaces_in_row = re.compile(r" (?=\s|$)")
# Between a letter and something else that is no letter, and between a word and white space,
# byte-level split patterns always end a match; so they do before the last space of a run.
_stable = re.compile(r"(?<=[^\W\d_])(?=[^\w\s])|(?<=\S)(?=\s)|(?= \S)")


def pieces(text: str) -> list[str]:
    """Cut a text before each space that a word follows."""
    if "\0" in text or _spaces_in_row.search(text):
        cuts = [0, *(m.start() for m in re.finditer(r" (?=\S)", text) if m.start()), len(text)]
        return [text[a:b] for a, b in zip(cuts, cuts[1:])]
    return text.replace(" ", "\0 ").split("\0")


def _boundaries(tokenizer, text: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each token of text[start:end], as positions in the text."""
    offsets = np.array(tokenizer.encode(text[start:end], add_special_tokens=False).offsets, np.int64).reshape(-1, 2)
    return offsets[:, 0] + start, offsets[:, 1] + start


def count_in_chunks(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Number of tokens of ``text`` from overlapping chunks spliced at common stable boundaries."""
    total, counted_to = 0, 0
    start, end = 0, min(chunk, len(text))
    left = _boundaries(tokenizer, text, start, end)
    while end < len(text):
        width = overlap
        while True:
            next_start = max(counted_to, end - width)
            next_end = min(next_start + max(chunk, 2 * width), len(text))
            right = _boundaries(tokenizer, text, next_start, next_end)
            cut = _common_cut(text, left, right, max(next_start + MARGIN, counted_to), end - MARGIN)
            if cut is not None:
                break
            if next_start == counted_to:  # no boundary since the last splice: one larger chunk takes over
                cut = counted_to
                break
            width *= 2
        total += int(np.sum((left[0] >= counted_to) & (left[0] < cut)))
        counted_to, left, end = cut, right, next_end
        chunk = max(chunk, 2 * width) if next_start == cut else chunk
    return total + int(np.sum(left[0] >= counted_to))


def _common_cut(text: str, left, right, low: int, high: int) -> int | None:
    """The last stable position from low to high at which neither encoding has a token under way."""
    for m in reversed(list(_stable.finditer(text, low, high)) if low < high else []):
        p = m.start()
        if p > low and not any(np.any((s < p) & (e > p)) for s, e in (left, right)):
            return p
    return None


def token_counts(docs: DataFrame, path: str | None = None, key: str = "doc_id", text: str = "text",
                 chunk: int = CHUNK_CHARS) -> DataFrame:
    """``key``, n_bytes (UTF-8) and n_tokens of every row of ``docs``.

    A null or empty text has no bytes and no tokens.  Repeated rows and null keys keep their
    own result rows; other columns are ignored.  Special strings inside a text count as the
    tokenizer's default has them.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path(path, BYTE_BPE))
        memo = PieceMemo(tokenizer, np.uint16 if tokenizer.get_vocab_size() <= 1 << 16 else np.uint32, MEMO_PIECES)
        for batch in batches:
            for a, b in slices(batch.column(1)):
                part = batch.slice(a, b - a)
                texts = ["" if t is None else t for t in part.column(1).to_pylist()]
                short = memo.encode([pieces(t) if len(t) <= chunk else [] for t in texts])
                counts = [len(s) // memo.kind.itemsize if len(t) <= chunk else count_in_chunks(tokenizer, t, chunk)
                          for t, s in zip(texts, short)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(counts, pa.int64())],
                    ["key", "n_bytes", "n_tokens"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(count, f"key {kind}, n_bytes bigint, n_tokens bigint").withColumnRenamed("key", key)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of TOKEN_LIMIT tokens."""
    return token_counts(read_table(spark, folder, "documents")).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
