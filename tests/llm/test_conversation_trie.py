import hashlib

from pyspark.sql import functions as F

from pvcohort.llm import running
from pvcohort.llm.conversation_trie import conversation_trie
from pvcohort.llm.running import numbered, total_before

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(conversations):
    """conversations: conv_id -> list of (role, text).  Members of every beginning, then each subtree by itself."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {n: [] for n in members}
    for n in members:
        if n:
            children[n[:-1]].append(n)
    leaves, saved = {}, {}
    for n in sorted(members, key=len, reverse=True):
        leaves[n] = sum(leaves[m] for m in children[n]) or 1
        saved[n] = sum(saved[m] for m in children[n]) + (len(members[n]) - 1) * (len(n[-1][1].encode()) if n else 0)
    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n],
             hashlib.sha256(",".join(map(str, sorted(c for c in m if len(conversations[c]) == len(n)))).encode()).hexdigest())
            for n, m in members.items()}


def trie_rows(frame):
    rows = [tuple(r) for r in frame.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_numbers_and_totals_inside_large_groups(spark, monkeypatch):
    monkeypatch.setattr(running, "SPAN", 7)
    rows = spark.range(3000).selectExpr("if(id % 3 = 0, id % 50, 1) AS g", "if(id % 11 = 0, null, (id * 37) % 101) AS x", "id")
    got = numbered(rows.repartition(5), "g", ["x", "id"]).collect()
    order = {}
    for r in sorted(got, key=lambda r: (r.g, r.x is not None, r.x or 0, r.id)):
        order[r.g] = order.get(r.g, 0) + 1
        assert r.place == order[r.g]
    assert len(got) == 3000
    totals = total_before(rows.select("g", "id", (F.col("id") % 5).alias("v")), "g", "id", ["v"]).collect()
    run = {}
    for r in sorted(totals, key=lambda r: r.id):
        assert r.before_v == run.get(r.g, 0)
        run[r.g] = run.get(r.g, 0) + r.v


def test_trie_equals_plain_prefixes(spark):
    """Made-up chats over a small vocabulary: shared beginnings, equal chats, one of several blocks, some turnless."""
    chats = {c: [("user" if i % 2 == 0 else "assistant", "aé" * (hash((c % k, i // 3)) % 3)) for i in range(c * 7 % 11)]
             for k in (3,) for c in range(60)}
    chats |= {100 + c: [("user", f"w{i}") for i in range(30 + 9 * (c % 3))] for c in range(7)} | {-5: [], 200: []}
    rows = [(c, i * 10 - 5, *t) for c, turns in chats.items() for i, t in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    assert trie_rows(conversation_trie(spark.createDataFrame(rows, SCHEMA), ids)) == plain_trie(chats)


def test_odd_rows(spark):
    """Made-up chats: null ids, turns, roles and texts, repeated rows, ties, a clashing column, an empty table."""
    rows = [(None, 1, "user", "x"), (1, 5, "user", "b"), (1, None, None, None), (2, None, "", ""), (2, 5, "user", "b"), (3, 1, "user", "z" * 3_000_000),
            (4, 1, "user", "b"), (4, 1, "user", "b")]
    turns = spark.createDataFrame([(*r, "b") for r in rows], f"{SCHEMA}, block string")
    chats = {1: [("", ""), ("user", "b")], 2: [("", ""), ("user", "b")], 3: [("user", "z" * 3_000_000)], 4: [("user", "b")] * 2}
    assert trie_rows(conversation_trie(turns)) == plain_trie(chats)
    assert conversation_trie(turns.limit(0)).count() == 0
