"""How the filters of a corpus overlap: what each removes, in every order they could be applied in.

Spark reduces the documents to one count per part of the corpus and failure mask (the set of
filters that a document fails).  A part's counts then form a decision diagram with one level
per filter.  Swapping two neighbouring levels gives the diagram of the next order, and the
path of documents that pass every filter gives that order's steps.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvcohort.llm.storage import stored
from pvcohort.llm.text_statistics import text_statistics
from pvcohort.sources.tables import read_table


def adjacent_swaps(n: int) -> Iterator[int]:
    """Positions i to swap with i + 1, one after another, so that n things take every order once."""
    if n < 2:
        return
    left = True  # the last thing travels to the front and back, the others take their next order in between
    for inner in [*adjacent_swaps(n - 1), None]:
        yield from range(n - 2, -1, -1) if left else range(n - 1)
        if inner is not None:
            yield inner + left
        left = not left


class FailureDiagram:
    """Counts by failure mask, as a decision diagram whose levels are filters.

    A node above the last level has a branch of documents that pass its filter and one of those
    that fail it.  Equal branches are one node.  ``totals`` holds the counts below each node.
    """

    def __init__(self, filters: Sequence[str], counts: Mapping[tuple[bool, ...], Sequence[int]], width: int):
        self.order = list(filters)
        self.branches: list[tuple[int, int] | None] = []
        self.totals: list[np.ndarray] = []
        self._known: dict[tuple, int] = {}

        def build(mask: tuple[bool, ...]) -> int:
            if len(mask) == len(filters):
                return self._leaf(tuple(int(x) for x in counts.get(mask, [0] * width)))
            return self._node(build((*mask, False)), build((*mask, True)))
        self.root = build(())

    def _leaf(self, counts: tuple[int, ...]) -> int:
        return self._add(("leaf", *counts), None, np.array(counts, np.int64))

    def _node(self, passed: int, failed: int) -> int:
        return self._add((passed, failed), (passed, failed), self.totals[passed] + self.totals[failed])

    def _add(self, key: tuple, branches: tuple[int, int] | None, total: np.ndarray) -> int:
        if key not in self._known:
            self._known[key] = len(self.totals)
            self.branches.append(branches)
            self.totals.append(total)
        return self._known[key]

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the level below it; nodes further down stay."""
        done: dict[tuple[int, int], int] = {}

        def rebuilt(node: int, depth: int) -> int:
            if (node, depth) not in done:
                passed, failed = self.branches[node]
                if depth < level:
                    new = self._node(rebuilt(passed, depth + 1), rebuilt(failed, depth + 1))
                else:
                    (pp, pf), (fp, ff) = self.branches[passed], self.branches[failed]
                    new = self._node(self._node(pp, fp), self._node(pf, ff))
                done[node, depth] = new
            return done[node, depth]
        self.root = rebuilt(self.root, 0)
        self.order[level: level + 2] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """For each filter in order, the counts that it keeps and removes."""
        node = self.root
        for name in self.order:
            passed, failed = self.branches[node]
            yield name, self.totals[passed], self.totals[failed]
            node = passed


def filter_interactions(docs: DataFrame, part: str, filters: Sequence[str], losses: Sequence[str] = (),
                        weight: Column | None = None) -> DataFrame:
    """What each filter removes from each part of ``docs``, for every order of the filters.

    ``filters`` are boolean columns that are true for documents that fail; a null counts as passed.
    ``losses`` are boolean columns whose removed documents are counted apart.  ``weight`` tells how
    many documents a row stands for (one).  A null ``part`` is the empty string.

    Returns one row per part, ``filter_order`` (the names joined) and ``step``: ``kept`` after it,
    ``removed`` by it, ``redundant`` (fail its filter but went earlier), ``unique_fails`` (fail this
    filter alone), ``<loss>_lost`` for each of ``losses`` and ``shapley``, the filter's removals summed
    over all orders.  An empty table gives no rows.
    """
    n = F.lit(1) if weight is None else weight
    masks = (docs.select(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), n.cast("bigint").alias("n"),
                         *[F.coalesce(F.col(c), F.lit(False)).alias(f"f{i}") for i, c in enumerate(filters)],
                         *[F.coalesce(F.col(c), F.lit(False)).alias(f"l{i}") for i, c in enumerate(losses)])
             .groupBy("part", *[f"f{i}" for i in range(len(filters))])
             .agg(F.sum("n").alias("n"), *[F.sum(F.when(F.col(f"l{i}"), F.col("n")).otherwise(0)).alias(f"l{i}")
                                           for i in range(len(losses))]))
    lost = [f"{name}_lost" for name in losses]
    names = ["kept", "removed", "redundant", "unique_fails", *lost, "shapley"]

    def audit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        flags = rows[[f"f{i}" for i in range(len(filters))]].to_numpy(bool)
        numbers = rows[["n", *[f"l{i}" for i in range(len(losses))]]].to_numpy(np.int64)
        diagram = FailureDiagram(filters, {tuple(f): c for f, c in zip(flags.tolist(), numbers)}, numbers.shape[1])
        fails = dict(zip(filters, (flags * numbers[:, :1]).sum(0).tolist()))
        alone = dict(zip(filters, (flags * numbers[:, :1])[flags.sum(1) == 1].sum(0).tolist()))
        out, shapley = [], dict.fromkeys(filters, 0)
        for swap in [None, *adjacent_swaps(len(filters))]:
            if swap is not None:
                diagram.swap(swap)
            order = "".join(diagram.order)
            for step, (name, kept, removed) in enumerate(diagram.steps(), 1):
                shapley[name] += int(removed[0])
                out.append((key[0], order, step, int(kept[0]), int(removed[0]), fails[name] - int(removed[0]), alone[name],
                            *removed[1:].tolist(), name))
        frame = pd.DataFrame(out, columns=["part", "filter_order", "step", *names])
        return frame.assign(shapley=frame["shapley"].map(shapley))

    return masks.groupBy("part").applyInPandas(
        audit, "part string, filter_order string, step int, " + ", ".join(f"`{c}` bigint" for c in names))


def text_failures(text: Column) -> Column:
    """Struct of the filters on a text alone: few words, few different words, many capitals, markup signs."""
    @F.arrow_udf("struct<A: boolean, B: boolean, C: boolean, D: boolean>")
    def failures(texts: pa.Array) -> pa.Array:
        s = text_statistics(texts)
        fails = [s["words"] < 200, 100 * s["distinct_words"] < 50 * s["words"], 100 * s["capital"] > 3 * s["characters"], s["mark"] > 0]
        return pa.StructArray.from_arrays([pa.array(f) for f in fails], list("ABCD"))

    return failures(text)


def with_copies_marked(rows: DataFrame, key: str, text: str, name: str) -> DataFrame:
    """Adds ``name``: true when a smaller ``key`` has the same ``text``; never for a null key.

    The smallest key of each text is found by an aggregate and joined by text and key together, so
    a text that very many rows share isn't gathered in one task.
    """
    first = rows.groupBy(text).agg(F.min(key).alias(key)).where(F.col(key).isNotNull()).withColumn("_first", F.lit(True))
    return rows.join(first, [text, key], "left").withColumn(name, F.col(key).isNotNull() & F.col("_first").isNull()).drop("_first")


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Overlap of five filters in each language, with the good and the toxic documents that each step removes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
    facts = stored(docs.select("doc_id", "lang", F.unhex(F.sha2("text", 256)).alias("digest"), text_failures("text").alias("x"))
                   .select("doc_id", "lang", "digest", "x.*"), "filter_facts")
    rows = facts.groupBy(*facts.columns).agg(F.count(F.lit(1)).alias("n"))  # repeated rows collapse before the joins
    labels = (read_table(spark, folder, "labels").groupBy("doc_id")
              .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    marked = with_copies_marked(rows, "doc_id", "digest", "E").join(labels, "doc_id", "left")
    return filter_interactions(marked, "lang", list("ABCDE"), ["good", "toxic"], F.col("n"))
