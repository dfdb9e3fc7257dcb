"""Finds benchmark passages in documents with Wu-Manber multi-pattern search over words.

Every run of WINDOW words of a benchmark item is a pattern; a shorter item is one pattern.
For patterns of one length, a shift table tells from the last two words under the search
window how far it can move without missing an occurrence.  Only where it cannot move, the
patterns that end in those two words are compared with the text word by word.

Many search windows move at once as NumPy vectors.  Benchmark items go to the workers in
blocks of bounded size, and all documents pass through once per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvcohort.llm.words import ALPHANUMERIC, scramble, slices, split_words
from pvcohort.sources.tables import read_table

WINDOW = 10
#: Text bytes of the benchmark items that are searched for in one pass over the documents.
BLOCK_BYTES = 8 << 20
TABLE_BITS = 16
LANE = 64


@dataclass
class Patterns:
    """Patterns of one length, sorted by the hash of their last words."""
    words: np.ndarray  # one row of word codes per pattern
    items: np.ndarray  # the item of each pattern
    suffixes: np.ndarray
    shifts: np.ndarray

    @property
    def length(self) -> int:
        return self.words.shape[1]

    @classmethod
    def of(cls, words: np.ndarray, items: np.ndarray) -> Patterns:
        length = words.shape[1]
        block = min(2, length)
        shifts = np.full(1 << TABLE_BITS, length - block + 1, np.int64)
        for end in range(block, length + 1):
            np.minimum.at(shifts, _slot(_block_hash(words[:, end - block], words[:, end - 1])), length - end)
        suffixes = _block_hash(words[:, length - block], words[:, length - 1])
        order = np.argsort(suffixes, kind="stable")
        return cls(words[order], items[order], suffixes[order], shifts)

    def find(self, codes: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start word and pattern of each occurrence within one text."""
        length, block = self.length, min(2, self.length)
        at = np.arange(length - 1, len(codes), LANE)  # the last word under each search window
        stop = np.minimum(at + LANE, len(codes))
        stuck = []
        while len(at):
            hashes = _block_hash(codes[at - block + 1], codes[at])
            shift = self.shifts[_slot(hashes)]
            stuck.append((at[shift == 0], hashes[shift == 0]))
            at = at + np.maximum(shift, 1)
            at, stop = at[at < stop], stop[at < stop]
        ends = np.concatenate([s[0] for s in stuck]) if stuck else np.empty(0, np.int64)
        hashes = np.concatenate([s[1] for s in stuck]) if stuck else np.empty(0, np.uint64)
        starts = ends - length + 1
        inside = text_of[starts] == text_of[ends]
        starts, hashes = starts[inside], hashes[inside]
        low, high = np.searchsorted(self.suffixes, hashes, "left"), np.searchsorted(self.suffixes, hashes, "right")
        found_at, found = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        while len(low := low[(more := low < high)]):
            starts, high = starts[more], high[more]
            same = np.ones(len(starts), bool)
            for k in range(length):
                same[same] = codes[starts[same] + k] == self.words[low[same], k]
            found_at.append(starts[same])
            found.append(low[same])
            low = low + 1
        return np.concatenate(found_at), np.concatenate(found)


def _block_hash(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    return scramble(first * np.uint64(3) + last)


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def compile_patterns(texts: list[str | None], window: int = WINDOW) -> list[Patterns]:
    """Pattern sets by length, from the item texts; items without words have none."""
    words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    by_length: dict[int, tuple[list, list]] = {}
    for item, (a, b) in enumerate(zip(words.first, words.first[1:])):
        if a < b:
            length = min(window, int(b - a))
            rows, items = by_length.setdefault(length, ([], []))
            runs = np.lib.stride_tricks.sliding_window_view(words.codes[a:b], length)
            rows.append(runs)
            items.append(np.full(len(runs), item))
    return [Patterns.of(np.concatenate(rows), np.concatenate(items)) for rows, items in by_length.values()]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a column ``hits``: n_words, spans and items of the benchmark text in each row.

    ``spans`` lists maximal runs of covered words as (start, end) word numbers, end excluded;
    ``items`` lists the ids, as sorted distinct strings, of the items with a window in the text.
    A null text has no words, an item without words is found nowhere, and an item without an
    id covers words but is not listed.  Every input row stays one row; an existing column named
    ``hits`` is replaced.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    kind = "struct<n_words: bigint, spans: array<struct<start: bigint, end: bigint>>, items: array<string>>"
    out = docs.drop("hits").withColumn("hits", F.lit(None).cast(kind))
    dealt = items.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))
    for b in range(blocks):
        rows = dealt.where(F.col("block") == b).select("id", "text").collect()
        out = _search(out, [r["id"] for r in rows], [r["text"] for r in rows], text, window)
    return out


def _search(docs: DataFrame, ids: list[str | None], texts: list[str | None], text: str, window: int) -> DataFrame:
    """Add the hits of one block of items to those of the blocks before it."""
    place, schema = docs.columns.index(text), docs.schema

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = compile_patterns(texts, window)
        for batch in batches:
            for a, b in slices(batch.column(place).cast(pa.string())):
                part = batch.slice(a, b - a)
                words = split_words(part.column(place).cast(pa.string()), ALPHANUMERIC)
                text_of, change = words.text_of(), np.zeros(len(words.codes) + 1, np.int64)
                seen = [(np.empty(0, np.int64), np.empty(0, np.int64))]
                for p in patterns:
                    starts, found = p.find(words.codes, text_of)
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + p.length, -1)
                    seen.append((text_of[starts], p.items[found]))
                pairs = np.unique(np.stack([np.concatenate(x) for x in zip(*seen)]), axis=1)
                items: dict[int, set] = {}
                for t, i in pairs.T.tolist():
                    items.setdefault(t, set()).add(ids[i])
                covered = np.cumsum(change)[:-1] > 0
                hits = [_merged(old, int(n), [], set()) for old, n in
                        zip(part.column("hits").to_pylist(), np.diff(words.first))]
                for t in items:
                    a0, b0 = words.first[t], words.first[t + 1]
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered[a0:b0], [False]]).astype(np.int8)))
                    hits[t] = _merged(hits[t], int(b0 - a0), edges.reshape(-1, 2).tolist(), items[t])
                columns = [pa.array(hits, f.type) if f.name == "hits" else c for f, c in zip(part.schema, part.columns)]
                yield pa.RecordBatch.from_arrays(columns, schema=part.schema)

    return docs.mapInArrow(search, schema)


def _merged(old: dict | None, n_words: int, spans: list[list[int]], items: set[str | None]) -> dict:
    """The union of what earlier blocks and this one cover."""
    joined: list[dict] = []
    for start, end in sorted([[s["start"], s["end"]] for s in (old or {}).get("spans", [])] + spans):
        if joined and start <= joined[-1]["end"]:
            joined[-1]["end"] = max(end, joined[-1]["end"])
        else:
            joined.append({"start": start, "end": end})
    return {"n_words": n_words, "spans": joined, "items": sorted({*(old or {}).get("items", []), *items} - {None})}


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much benchmark text each document holds, and of which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    hits = benchmark_hits(docs, read_table(spark, folder, "benchmark")).drop("text")
    n_hit = F.aggregate("hits.spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return hits.select("doc_id", "hits.n_words", n_hit.alias("n_hit"), F.size("hits.items").cast("bigint").alias("n_items"),
                       F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
