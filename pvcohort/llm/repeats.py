"""Removes passages that an earlier document already holds, found with partitioned suffix trees.

A passage is repeated when WINDOW consecutive words also occur in a document with a smaller key.
Every window has a landmark, the smallest hash among its short word runs; equal windows have
equal landmarks, so only suffixes under landmarks of several documents can repeat.  They are
dealt by landmark into groups that fit in memory, and each group grows a suffix tree level by
level: suffixes whose node holds a single document drop out, and the nodes WINDOW words deep are
the repeats.  Where one landmark alone would overfill a group, its suffixes are dealt by a
longer prefix, the whole window, and only the smallest key of each node is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvcohort.llm.sieve import key_sieve
from pvcohort.llm.storage import stored
from pvcohort.llm.words import PLAIN, Words, rolling, scramble, slices, split_words
from pvcohort.sources.tables import read_table

WINDOW = 50
RUN = 10
LEVELS = (20, 35)
#: Passages (suffixes under one landmark) in a group, and under one landmark before it is split.
GROUP_PASSAGES = 10_000


def landmarks(codes: np.ndarray, window: int) -> np.ndarray:
    """For each window of words, the smallest hash of its runs of RUN words."""
    runs, width = rolling(codes, RUN), window - RUN + 1
    n = len(runs) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    # The minimum of a window is that of a block's end and of the next block's beginning.
    blocks = np.concatenate([runs, np.full(-len(runs) % width, np.iinfo(np.uint64).max)]).reshape(-1, width)
    begin = np.minimum.accumulate(blocks, 1).ravel()
    end = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(end[:n], begin[width - 1: width - 1 + n])


def _spans(starts: np.ndarray, length: int) -> np.ndarray:
    """Merge windows that begin at the sorted ``starts`` into maximal (start, end) spans."""
    if not len(starts):
        return np.empty((0, 2), np.int64)
    new = np.concatenate([[True], starts[1:] > starts[:-1] + length])
    return np.stack([starts[new], np.concatenate([starts[:-1][new[1:]], starts[-1:]]) + length], 1)


def repeated_suffixes(codes: np.ndarray, starts: np.ndarray, docs: np.ndarray, window: int) -> np.ndarray:
    """Which suffixes share their first ``window`` words with one of a smaller document."""
    alive = np.arange(len(starts))
    for depth in (*(x for x in LEVELS if x < window), window):
        prefix = rolling(codes, depth)[starts[alive]]
        order = np.lexsort([docs[alive], prefix])
        alive, prefix = alive[order], prefix[order]
        first = np.flatnonzero(np.concatenate([[True], prefix[1:] != prefix[:-1]])[:len(prefix)])
        sizes = np.diff(np.append(first, len(prefix)))
        low = np.repeat(docs[alive[first]], sizes)
        high = np.repeat(docs[alive[first + sizes - 1]], sizes)
        alive, later = alive[low < high], (docs[alive] > low)[low < high]
    return alive[later]


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``key``, text_hash, n_words, spans and kept for every row of ``docs``.

    ``spans`` are the word ranges (start, end excluded) to remove; ``kept`` is what then remains,
    with one space between words, or null when nothing is removed.  A null text has no words.
    Rows with equal keys don't count as earlier than each other.  Rows with a null key neither
    lose passages nor make others lose them.  Other columns are ignored.
    """
    rows = docs.select(F.col(key).cast("bigint").alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text).cast("string").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(2)):
                words = split_words(batch.column(2).slice(a, b - a), PLAIN)
                marks, found = landmarks(words.codes, window), []
                bags = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.codes)])
                whole = []
                for x, y in zip(words.first.tolist(), words.first[1:].tolist()):
                    own = scramble(words.codes[x:y] + np.arange(y - x, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                    whole.append(int(own.sum(dtype=np.uint64)) - (1 << 63))
                    found.append(np.unique(marks[x: max(x, y - window + 1)]).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a), pa.array(np.diff(words.first)),
                     pa.array(whole, pa.int64()), pa.array((bags[words.first[1:]] - bags[words.first[:-1]]).view(np.int64)),
                     pa.array(found, pa.list_(pa.int64()))],
                    ["id", "text_hash", "n_words", "whole", "bag", "marks"])

    known = stored(rows.mapInArrow(describe, "id bigint, text_hash bigint, n_words bigint, whole bigint, bag bigint, marks array<bigint>"), "marks")
    # Of documents with the same words only the first is searched; the others repeat it as a whole.
    first = known.where("id IS NOT NULL").groupBy("whole", "bag", "n_words").agg(F.min("id").alias("first"))
    known = known.join(first, ["whole", "bag", "n_words"], "left")
    dealt = known.where("id = first").select("id", "text_hash", F.explode("marks").alias("mark")).repartition("mark")
    shared = (dealt.groupBy("mark").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n"))
              .where("low < high").select("mark", (F.col("n") > GROUP_PASSAGES).alias("split")))
    marked = (dealt.join(shared.hint("shuffle_hash"), "mark").groupBy("id", "text_hash")
              .agg(F.collect_set(F.when(~F.col("split"), F.col("mark"))).alias("marks"),
                   F.collect_set(F.when(F.col("split"), F.col("mark"))).alias("split")))
    marked = stored(marked, "marked")
    searched = stored(rows.where(key_sieve(marked.select("id"))(F.col("id"))).join(marked, ["id", "text_hash"]).select("id", "text_hash", "text", "marks", "split"), "searched")
    found = _from_trees(searched, window).unionByName(_from_nodes(searched, window))
    spans = found.groupBy("id", "text_hash").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    cut = _cut(searched.select("id", "text_hash", "text").join(spans, ["id", "text_hash"])).dropDuplicates(["id", "text_hash"])
    copy = (F.col("id") > F.col("first")) & (F.col("n_words") >= window)
    kind = "array<struct<start: bigint, end: bigint>>"
    return (known.join(cut, ["id", "text_hash"], "left")
            .select(F.col("id").alias(key), "text_hash", "n_words",
                    F.when(copy, F.array(F.struct(F.lit(0).cast("bigint").alias("start"), F.col("n_words").alias("end"))))
                    .otherwise(F.coalesce("spans", F.array().cast(kind))).alias("spans"),
                    F.when(copy, "").otherwise(F.col("kept")).alias("kept")))


def _windows(batch: pa.RecordBatch, column: str, window: int) -> Iterator[tuple[int, Words, np.ndarray, np.ndarray]]:
    """Row, words, landmarks and the window starts whose landmark is listed in ``column``."""
    texts = batch.column(batch.schema.get_field_index("text")).cast(pa.string())
    listed = batch.column(batch.schema.get_field_index(column))
    for row in range(len(texts)):
        wanted = listed[row].values.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        if len(wanted):
            words = split_words(texts.slice(row, 1), PLAIN)
            marks = landmarks(words.codes, window)
            yield row, words, marks, np.flatnonzero(np.isin(marks, wanted))


def _from_trees(searched: DataFrame, window: int) -> DataFrame:
    """Repeats under ordinary landmarks: id, text_hash, start, end."""
    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for row, words, marks, at in _windows(batch, "marks", window):
                breaks = np.flatnonzero((np.diff(at) > 1) | (marks[at[1:]] != marks[at[:-1]])) + 1
                for run in np.split(at, breaks):
                    a, b = int(run[0]), int(run[-1]) + window
                    out.append((int(marks[a].view(np.int64)), batch.column(0)[row].as_py(), batch.column(1)[row].as_py(), a,
                                words.data[words.starts[a]: words.ends[b - 1]].tobytes().decode()))
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(
                zip(*out) if out else [[]] * 5, (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                ["mark", "id", "text_hash", "start", "passage"])

    def grow(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        words = split_words(group.column("passage").combine_chunks().cast(pa.string()), PLAIN)
        counts = np.diff(words.first) - window + 1
        owner = np.repeat(np.arange(len(counts)), counts)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        ids = group.column("id").to_numpy()
        hit = np.sort(repeated_suffixes(words.codes, words.first[owner] + offset, ids[owner], window))
        begin = group.column("start").to_numpy()[owner[hit]] + offset[hit]
        pieces = np.split(np.arange(len(hit)), np.flatnonzero(np.diff(owner[hit])) + 1) if len(hit) else []
        spans = [(owner[hit[p[0]]], s, e) for p in pieces for s, e in _spans(begin[p], window).tolist()]
        rows = np.array([s[0] for s in spans], np.int64)
        return pa.table({"id": ids[rows], "text_hash": group.column("text_hash").to_numpy()[rows],
                         "start": pa.array([s[1] for s in spans], pa.int64()), "end": pa.array([s[2] for s in spans], pa.int64())})

    total = searched.agg(F.sum(F.size("marks"))).first()[0] or 0
    return (searched.mapInArrow(passages, "mark bigint, id bigint, text_hash bigint, start bigint, passage string")
            .withColumn("group", F.pmod("mark", F.lit(total // GROUP_PASSAGES + 1))).drop("mark")
            .groupBy("group").applyInArrow(grow, "id bigint, text_hash bigint, start bigint, end bigint"))


def _from_nodes(searched: DataFrame, window: int) -> DataFrame:
    """Repeats under landmarks that very many documents share: id, text_hash, start, end."""
    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words, _, at in _windows(batch, "split", window):
                node = rolling(words.codes, window)[at].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node), *(pa.array(np.full(len(at), batch.column(c)[row].as_py(), np.int64)) for c in (0, 1)),
                     pa.array(at.astype(np.int64))], ["node", "id", "text_hash", "start"])

    split = searched.where(F.size("split") > 0)
    suffixes = split.mapInArrow(nodes, "node bigint, id bigint, text_hash bigint, start bigint")
    low = suffixes.groupBy("node").agg(F.min("id").alias("low"))
    return (suffixes.join(low, "node").where("id > low")
            .select("id", "text_hash", "start", (F.col("start") + window).alias("end")))


def _cut(rows: DataFrame) -> DataFrame:
    """Merge each row's spans and take them out of its text: id, text_hash, spans, kept."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged, kept = [], []
            for text, spans in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                words, left, at, own = text.encode().split(), [], 0, []
                for s in spans:
                    if own and s["start"] <= own[-1]["end"]:
                        own[-1]["end"] = max(own[-1]["end"], s["end"])
                    else:
                        own.append(dict(s))
                for s in own:
                    left += words[at: s["start"]]
                    at = s["end"]
                merged.append(own)
                kept.append(b" ".join(left + words[at:]).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(merged, batch.schema.field(3).type),
                                              pa.array(kept, pa.string())], ["id", "text_hash", "spans", "kept"])

    return rows.mapInArrow(cut, "id bigint, text_hash bigint, spans array<struct<start: bigint, end: bigint>>, kept string")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat earlier documents, and a digest of what is kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    plain = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    whole = docs.select(F.xxhash64("text").alias("text_hash"), F.sha2(plain, 256).alias("whole")).dropDuplicates(["text_hash"])
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return (repeated_passages(docs).join(whole, "text_hash")
            .select("doc_id", "n_words", removed.alias("n_removed"),
                    F.when(F.col("kept").isNull(), F.col("whole")).otherwise(F.sha2("kept", 256)).alias("kept_sha256")))
