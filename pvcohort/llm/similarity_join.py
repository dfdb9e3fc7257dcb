"""Exact Jaccard join of documents on word n-grams, with skipping by set relations.

The universe of shingle codes is cut into ranges.  Two sets that are similar enough differ in
fewer shingles than there are ranges, so they agree in at least one whole range.  The index
therefore keeps one list per range position and content, and a set is only ever looked up at
the positions of its own: everything else is skipped as a block.

The smallest document of a list leads it.  All members are compared with their leader; how one
member relates to another is then derived from the shingles in which each differs from the
leader, and members that a link to the leader already joins are not compared again.  Groups
too large for one task are compared in pairs of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvcohort.llm.components import connected_components
from pvcohort.llm.sieve import key_sieve
from pvcohort.llm.storage import stored
from pvcohort.llm.words import FOLDED, rolling, scramble, slices, split_words
from pvcohort.sources.tables import read_table

WORDS = 3
PERCENT = 90
#: Shingles of the sets that one task compares at a time.
BLOCK_SHINGLES = 1_000_000


def shingle_sets(texts: pa.Array, width: int = WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle codes of each text; a shorter text is one shingle, an empty one none."""
    words = split_words(texts, FOLDED)
    codes, sets = rolling(words.codes, width), []
    for a, b in zip(words.first.tolist(), words.first[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(codes[a: b - width + 1]))
        else:
            sets.append(rolling(words.codes[a:b] + np.uint64(b - a), b - a) if b > a else np.empty(0, np.uint64))
    return sets


class RangeIndex:
    """Index keys of sets for a similarity of ``percent``."""

    def __init__(self, percent: int = PERCENT):
        self.percent, self.edges = percent, [1]

    def _level(self, size: int) -> int:
        """Sizes fall into levels so that similar sets are of the same or of neighbouring ones."""
        while self.edges[-1] <= size:
            self.edges.append(max(self.edges[-1] + 1, -(-self.edges[-1] * 100 // self.percent)))
        return int(np.searchsorted(self.edges, size, "right")) - 1

    def _ranges(self, level: int) -> tuple[int, int]:
        """The number of ranges, and how many of them similar sets have in common at least.

        That is more than the ranges that are likely to be empty, so that a common one is filled.
        """
        largest = self.edges[level + 1] - 1
        differing = (largest + largest * 100 // self.percent) * (100 - self.percent) // (100 + self.percent)
        common = 2 + int(2 * differing * math.exp(-self.edges[level] / max(differing, 1)))
        return (differing + common, common) if differing else (0, 0)

    def keys(self, codes: np.ndarray) -> np.ndarray:
        size = len(codes)
        if not size:
            return np.empty(0, np.int64)
        own, out = self._level(size), []
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scramble(codes))])
        for level in {own, self._level(-(-size * self.percent // 100))}:
            n, common = self._ranges(level)
            if n:
                cuts = np.searchsorted(codes, (np.arange(1, n, dtype=np.uint64) * np.uint64((1 << 64) // n)))
                cuts = np.concatenate([[0], cuts, [size]])
                position = np.arange(n, dtype=np.uint64) + np.uint64(level << 32)
                keys = scramble((sums[cuts[1:]] - sums[cuts[:-1]]) ^ scramble(position + np.uint64(1)))
                filled = cuts[1:] > cuts[:-1]
                out.append(keys if n - filled.sum() >= common else keys[filled])
        return np.concatenate(out).view(np.int64) if out else np.empty(0, np.int64)


def linked(sizes: np.ndarray, size: int, common: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (sizes + size - common)


def star_links(sets: list[np.ndarray], leader: int, percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect whatever is similar enough among ``sets``, at most one per set and group."""
    base, sizes = sets[leader], np.array([len(s) for s in sets])
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    place = np.minimum(np.searchsorted(base, flat), len(base) - 1)
    shared = base[place] == flat
    near = linked(sizes, len(base), np.bincount(owner[shared], minlength=len(sets)), percent)
    group, out = np.where(near, leader, np.arange(len(sets))), [(leader, int(i)) for i in np.flatnonzero(near) if i != leader]
    rest = np.flatnonzero(~near)
    if not len(rest) or len(sets) < 3:
        return out
    kept = np.zeros((len(sets), len(base)), np.float32)  # which of the leader's shingles each set keeps
    kept[owner[shared], place[shared]] = 1
    added, added_by = flat[~shared], owner[~shared]
    order = np.argsort(added, kind="stable")
    added, holder = added[order], added_by[order]
    for i in rest.tolist():
        own = added[np.sort(np.flatnonzero(holder == i))]
        low, high = np.searchsorted(added, own, "left"), np.searchsorted(added, own, "right")
        holders = np.concatenate([holder[a:b] for a, b in zip(low, high) if b - a > 1] or [np.empty(0, np.int64)])
        common = np.rint(kept @ kept[i]).astype(np.int64) + np.bincount(holders, minlength=len(sets))
        common[i] = sizes[i]
        for g in np.unique(group[linked(sizes, int(sizes[i]), common, percent)]).tolist():
            if g != group[i]:
                mate = int(np.flatnonzero(linked(sizes, int(sizes[i]), common, percent) & (group == g))[0])
                out.append((mate, i))
                group[group == g] = group[i]
    return out


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WORDS,
                      percent: int = PERCENT) -> DataFrame:
    """``key``, n_shingles and component_id of every row of ``docs``.

    Two documents are linked when ``percent`` or more of their joint distinct shingles are in
    both; component_id is the smallest key that links lead to.  Texts without words are linked
    with nothing.  Rows with the same key are one document in the links and keep a result row
    each; a row with a null key has a null component_id.  Other columns are ignored.
    """
    rows = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).cast("string").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RangeIndex(percent)
        for batch in batches:
            for a, b in slices(batch.column(1)):
                sets = shingle_sets(batch.column(1).slice(a, b - a), width)
                marks = [(int(scramble(s).sum() >> np.uint64(1)), int(scramble(s ^ np.uint64(77)).sum() >> np.uint64(1))) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([m[0] for m in marks], pa.int64()), pa.array([m[1] for m in marks], pa.int64()),
                     pa.array([index.keys(s) for s in sets], pa.list_(pa.int64()))],
                    ["id", "n_shingles", "mark", "mark2", "keys"])

    sets = stored(rows.mapInArrow(describe, "id bigint, n_shingles bigint, mark bigint, mark2 bigint, keys array<bigint>"), "sets")
    filled = sets.where("id IS NOT NULL AND n_shingles > 0")
    # Equal sets are one class, led by its smallest document; only leaders are indexed.
    first = filled.groupBy("mark", "mark2").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    copies = (filled.select("id", "mark", "mark2").join(first.where("n > 1"), ["mark", "mark2"])
              .where("id != first").select("id", "first"))
    maybe = key_sieve(copies.select("id"))(F.col("id"))
    classes = filled.where(~maybe).unionByName(filled.where(maybe).join(copies.select("id").distinct(), "id", "left_anti"))
    # The leaders and the join read the same two columns, so that both use one exchange of the lists.
    listed = classes.select(F.explode("keys").alias("list"), "id").repartition("list")
    leaders = (listed.groupBy(F.col("list").alias("led")).agg(F.min("id").alias("leader"), F.max("id").alias("last"))
               .where("leader < last").select("led", "leader"))
    members = listed.join(leaders.hint("shuffle_hash"), F.col("list") == F.col("led")).select("leader", "id").distinct()
    stars = stored(members.join(filled.groupBy("id").agg(F.max("n_shingles").alias("n_shingles")), "id"), "stars")
    links = _star_links(stars, rows, width, percent)
    roots = connected_components(links.unionByName(copies.select(F.col("first").alias("a"), F.col("id").alias("b"))))
    return (sets.join(roots.select(F.col("node").alias("id"), "root"), "id", "left")
            .select(F.col("id").alias(key), "n_shingles", F.coalesce("root", "id").alias("component_id")))


def _star_links(stars: DataFrame, rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Compare the members of each star, large stars in pairs of blocks."""
    blocks = (stars.groupBy("leader").agg(F.sum("n_shingles").alias("size"))
              .select("leader", F.ceil(F.col("size") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    # A member meets the members of every block; the leader takes part everywhere.
    pairs = F.when(F.col("id") == F.col("leader"), F.flatten(F.transform(every, lambda i: F.transform(
        F.sequence(i, F.col("blocks") - 1), lambda j: F.struct(i.alias("i"), j.alias("j")))))).otherwise(
        F.transform(every, lambda j: F.struct(F.least(own, j).alias("i"), F.greatest(own, j).alias("j"))))
    dealt = stars.join(blocks, "leader").select("leader", "id", F.explode(pairs).alias("pair"))

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        sets = shingle_sets(table.column("text").combine_chunks(), width)
        full = [k for k, s in enumerate(sets) if len(s)]
        lead = next((n for n, k in enumerate(full) if ids[k] == table.column("leader")[0].as_py()), 0)
        found = star_links([sets[k] for k in full], lead, percent) if len(full) > 1 else []
        return pa.table({"a": pa.array([ids[full[i]] for i, _ in found], pa.int64()),
                         "b": pa.array([ids[full[j]] for _, j in found], pa.int64())})

    texts = rows.where(key_sieve(stars.select("id"))(F.col("id")))
    return (dealt.join(texts, "id").select("leader", "pair.i", "pair.j", "id", "text")
            .groupBy("leader", "i", "j").applyInArrow(compare, "a bigint, b bigint"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal documents: each document's shingle count and component."""
    return similar_documents(read_table(spark, folder, "documents"))
