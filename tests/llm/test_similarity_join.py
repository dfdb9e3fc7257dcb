import re

import numpy as np
import pytest

from pvcohort.llm.similarity_join import similar_documents, star_links
from pvcohort.sources.tables import read_table


def shingles(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if len(words) >= width else {tuple(words)} if words else set()


def expected(rows, width=3, percent=90):
    """Components by comparing every pair of rows that share a shingle."""
    sets = [shingles(t, width) for _, t in rows]
    root, holders = {i: i for i, _ in rows}, {}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, s in enumerate(sets):
        for m in {m for x in s for m in holders.get(x, ())}:
            if 100 * len(s & sets[m]) >= percent * len(s | sets[m]):
                a, b = find(rows[n][0]), find(rows[m][0])
                root[max(a, b)] = min(a, b)
        for x in s:
            holders.setdefault(x, []).append(n)
    return sorted((i, len(s), find(i)) for (i, _), s in zip(rows, sets))


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_documents_match_brute_force(spark, sf01, width, percent):
    docs = read_table(spark, sf01, "documents")
    got = sorted(map(tuple, similar_documents(docs, width=width, percent=percent).collect()))
    assert got == expected([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], width, percent)
    assert len({c for _, _, c in got}) < len(got)


def test_groups_of_near_copies_with_chains_and_odd_rows(spark):
    rng = np.random.default_rng(5)  # made-up words
    base = [f"w{i}" for i in range(60)]
    rows = [(900, None), (901, ""), (902, " \t\n"), (903, "one"), (904, "ONE"), (905, "one two"), (906, "x" * 200_000)]
    for i in range(300):
        words = list(base)
        for at in rng.integers(0, 60, rng.integers(0, 4)):
            words[at] = f"e{rng.integers(0, 40)}"
        rows.append((i, " ".join(words)))
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, n_shingles int, leader string")
    assert sorted(map(tuple, similar_documents(df).collect())) == expected(rows)


def test_repeated_and_null_keys_and_empty_table(spark):
    schema = "doc_id long, text string"
    rows = [(1, "a b c d"), (1, "p q r s"), (2, "p q r s"), (3, "a b c d"), (None, "a b c d")]
    got = similar_documents(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (1, 1), (1, 1), (2, 1), (3, 1)]
    assert similar_documents(spark.createDataFrame([], schema)).collect() == []


def test_star_links_joins_members_that_only_link_to_each_other():
    base = np.arange(0, 100, dtype=np.uint64)
    one = np.concatenate([base[:88], np.arange(200, 212, dtype=np.uint64)])
    two = np.concatenate([base[:88], np.arange(200, 211, dtype=np.uint64), np.array([300], np.uint64)])
    assert star_links([base, one, two], 0) in ([(1, 2)], [(2, 1)])
