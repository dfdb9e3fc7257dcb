import re

import pytest

from pvcohort.llm.decontaminate import benchmark_hits
from pvcohort.sources.tables import read_table


def words(text):
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def expected(docs, items, window=10):
    patterns = {}
    for i, t in items:
        w = words(t)
        n = min(window, len(w))
        for s in range(len(w) - n + 1 if w else 0):
            patterns.setdefault(n, {}).setdefault(tuple(w[s:s + n]), set()).add(i)
    for i, t in docs:
        w, hit, found = words(t), set(), set()
        for n, of in patterns.items():
            for s in range(len(w) - n + 1):
                if tuple(w[s:s + n]) in of:
                    hit |= set(range(s, s + n))
                    found |= of[tuple(w[s:s + n])]
        yield i, len(w), len(hit), sorted(str(x) for x in found if x is not None)


def result(docs, benchmark, **options):
    return sorted(((r.doc_id, r.hits.n_words, sum(s.end - s.start for s in r.hits.spans), list(r.hits["items"]))
                   for r in benchmark_hits(docs, benchmark, **options).collect()), key=repr)


@pytest.mark.parametrize("block_bytes", [8 << 20, 2000])
def test_documents_match_brute_force(spark, sf01, block_bytes):
    docs, benchmark = read_table(spark, sf01, "documents").select("doc_id", "text"), read_table(spark, sf01, "benchmark")
    want = sorted(expected([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in benchmark.collect()]), key=repr)
    assert result(docs, benchmark, block_bytes=block_bytes) == want
    assert any(n for _, _, n, _ in want)


def test_odd_rows(spark):
    items = [(1, "Alpha, beta GAMMA"), (2, "beta"), (3, None), (4, " ... "), (None, "omega"), (5, "one two three four five six seven eight nine ten eleven")]
    rows = [(1, "alpha beta-gamma beta"), (1, "alpha beta-gamma beta"), (2, None), (3, ""), (None, "omega É1"), (4, "x " * 100_000 + "alpha beta gamma"),
            (5, "two three four five six seven eight nine ten eleven twelve"), (6, "two three four five six seven eight nine ten")]
    docs = spark.createDataFrame([(i, t, "old") for i, t in rows], "doc_id long, text string, hits string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert result(docs, benchmark) == sorted(expected(rows, items), key=repr)
    assert result(docs.limit(0), benchmark) == []
    assert {n for _, _, n, _ in result(docs, benchmark.limit(0))} == {0}
