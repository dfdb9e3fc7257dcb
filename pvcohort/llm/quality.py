"""Quality of texts by gradient-boosted trees over statistics of the document.

Trees are grown on histograms: every statistic is cut into bins once, and a node's best split
comes from the sums of gradients by bin.  The finished trees lie in flat arrays, so that a batch
of documents goes down all of them level by level with a few NumPy operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvcohort.llm.text_statistics import KINDS, text_statistics
from pvcohort.sources.tables import read_table

#: Labelled documents of either label that the trees are grown on, at most.
SAMPLE_PER_LABEL = 10_000
BINS = 64
TRAVERSE_ROWS = 4_096


def document_features(texts: pa.Array) -> np.ndarray:
    """Statistics of each text as one row: sizes on a log scale, the others as shares and means.

    A null or empty text has zeros throughout.
    """
    s = {name: x.astype(float) for name, x in text_statistics(texts).items()}
    characters, words, lines = (np.maximum(s[x], 1) for x in ("characters", "words", "lines"))
    return np.column_stack([
        np.log1p(s["characters"]), np.log1p(s["words"]), s["characters"] / words, s["words"] / lines,
        s["distinct_words"] / words, s["top_word"] / words, s["echoes"] / words, s["distinct_lines"] / lines,
        *[s[kind] / characters for kind in KINDS]])


@dataclass
class Forest:
    """Complete binary trees of one depth.  Inner node i of a tree has the children 2i + 1 and 2i + 2."""
    features: np.ndarray  # trees x inner nodes
    cuts: np.ndarray      # trees x inner nodes; larger values go right
    leaves: np.ndarray    # trees x leaves
    bias: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for each row of features."""
        out = np.empty(len(x))
        trees, inner = np.arange(len(self.leaves)), self.features.shape[1]
        for a in range(0, len(x), TRAVERSE_ROWS):
            part = x[a: a + TRAVERSE_ROWS]
            rows, at = np.arange(len(part))[:, None], np.zeros((len(part), len(trees)), np.int64)
            for _ in range((inner + 1).bit_length() - 1):
                at = 2 * at + 1 + (part[rows, self.features[trees, at]] > self.cuts[trees, at])
            out[a: a + TRAVERSE_ROWS] = self.bias + self.leaves[trees, at - inner].sum(1)
        return 1 / (1 + np.exp(-out))


def grow(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, trees: int = 80, depth: int = 4,
         rate: float = 0.15, l2: float = 1.0, least: float = 5.0) -> Forest:
    """Boost trees for the logistic loss of labels ``y`` (0 or 1) with ``weight`` per row.

    A node is split only if either side keeps a summed hessian of ``least / 4``, which is about
    ``least`` undecided rows.
    """
    weight = np.ones(len(y)) if weight is None else weight
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    bins = np.column_stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)])
    good = float(np.clip(np.average(y, weights=weight), 1e-3, 1 - 1e-3))
    inner, bias = (1 << depth) - 1, float(np.log(good / (1 - good)))
    forest = Forest(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), bias)
    margin, shift = np.full(len(y), bias), np.arange(x.shape[1]) * BINS
    for tree in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve, node = weight * (p - y), weight * p * (1 - p), np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = (1 << level) - 1, 1 << level
            cell = ((node - first)[:, None] * (BINS * x.shape[1]) + shift + bins).ravel()
            sums = [np.bincount(cell, np.repeat(v, x.shape[1]), width * BINS * x.shape[1]).reshape(width, x.shape[1], BINS)
                    for v in (slope, curve)]
            (gl, hl), (g, h) = ([s.cumsum(2) for s in sums], [s.sum(2, keepdims=True) for s in sums])
            gain = gl ** 2 / (hl + l2) + (g - gl) ** 2 / (h - hl + l2) - g ** 2 / (h + l2)
            gain[(hl < least / 4) | (h - hl < least / 4)] = 0
            best = gain.reshape(width, -1).argmax(1)
            for i, (at, value) in enumerate(zip(best.tolist(), gain.reshape(width, -1).max(1).tolist())):
                feature, cut = divmod(at, BINS)
                if value > 1e-6 and cut < len(edges[feature]):
                    forest.features[tree, first + i], forest.cuts[tree, first + i] = feature, edges[feature][cut]
            node = 2 * node + 1 + (x[np.arange(len(y)), forest.features[tree, node]] > forest.cuts[tree, node])
        leaf = node - inner
        slopes, curves = (np.bincount(leaf, v, inner + 1) for v in (slope, curve))
        forest.leaves[tree] = -rate * slopes / (curves + l2)
        margin += forest.leaves[tree, leaf]
    return forest


def text_features(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        x = document_features(texts)
        return pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], x.ravel())

    return features(text.cast("string"))


def learn_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                  sample: int = SAMPLE_PER_LABEL) -> Forest | None:
    """Trees grown on the documents that have a label of 0 or 1; None when one of the two is missing.

    At most ``sample`` documents of either label are drawn, by a hash of their keys, and weighted up to
    the number that has it.  A key that occurs several times counts once.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).alias("label"))
    known = known.join(docs.select(key).distinct(), key, "left_semi")
    sizes = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return None
    # A few more than wanted are drawn by share, so that only they are ranked.
    share = F.create_map(*[F.lit(v) for name, n in sizes.items() for v in (name, 1.2 * sample / n)])
    turn = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / (1 << 30)
    place = F.row_number().over(Window.partitionBy("label").orderBy("turn", key))
    drawn = (known.withColumn("turn", turn).where(F.col("turn") < share[F.col("label")])
             .withColumn("place", place).where(F.col("place") <= sample).select(key, "label"))
    rows = (docs.select(key, text).join(F.broadcast(drawn), key).select(key, "label", text_features(F.col(text)).alias("x"))
            .groupBy(key, "label").agg(F.min("x").alias("x")).toPandas().sort_values(key))
    y = rows["label"].to_numpy(float)
    if len(set(y)) < 2:
        return None
    return grow(np.array(rows["x"].tolist()), y, np.where(y == 1, sizes[1] / y.sum(), sizes[0] / (1 - y).sum()))


def quality_score(text: Column, forest: Forest | None) -> Column:
    """Probability that a text is good; null texts are scored as empty ones.  Without a forest it is 0.5."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(forest.score(document_features(texts)) if forest else np.full(len(texts), 0.5))

    return score(text.cast("string"))


def held_out(key: Column) -> Column:
    """True for a fixed third of the documents, whose labels are never learned from; a null key is in it."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(True))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from the labels of documents that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    forest = learn_quality(docs.where(~held_out(F.col("doc_id"))), read_table(spark, folder, "labels"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), forest).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
