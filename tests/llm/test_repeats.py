import hashlib
import re

import pytest

from pvcohort.llm import repeats
from pvcohort.llm.repeats import document_repeats, repeated_passages
from pvcohort.sources.tables import read_table


def expected(rows, window=50):
    """Spans by looking every window up in a table of first occurrences."""
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, w in words:
        for s in range(len(w) - window + 1 if i is not None else 0):
            x = tuple(w[s:s + window])
            first[x] = min(i, first.get(x, i))
    for i, w in words:
        gone = set()
        for s in range(len(w) - window + 1 if i is not None else 0):
            if first[tuple(w[s:s + window])] < i:
                gone |= set(range(s, s + window))
        yield i, len(w), len(gone), " ".join(x for n, x in enumerate(w) if n not in gone)


@pytest.mark.parametrize("passages", [10_000, 3])
def test_documents_match_brute_force(spark, sf01, monkeypatch, passages):
    monkeypatch.setattr(repeats, "GROUP_PASSAGES", passages)
    rows = [(r.doc_id, r.text) for r in read_table(spark, sf01, "documents").collect()]
    want = sorted((i, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, n, gone, kept in expected(rows))
    assert sorted(map(tuple, document_repeats(spark, sf01).collect())) == want
    assert sum(0 < gone < n for _, n, gone, _ in want) > 10


def test_odd_rows(spark):
    part = " ".join(f"w{i}" for i in range(60))
    rows = [(1, part), (1, "x " + part), (2, part.replace(" ", "\n")), (3, "a " * 70), (4, "a " * 50), (5, "y " + part + " z"),
            (6, None), (7, ""), (None, part), (8, " ".join(part.split()[:49])), (9, part + " " + part), (10, "b " * 200_000), (11, "b " * 49)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int")
    got = [(r.doc_id, r.n_words, sum(s.end - s.start for s in r.spans), r.kept) for r in repeated_passages(docs).collect()]
    want = [(i, n, gone, kept if gone else None) for i, n, gone, kept in expected(rows)]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert repeated_passages(docs.limit(0)).collect() == []
