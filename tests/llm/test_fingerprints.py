import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from pvcohort.llm.fingerprints import fingerprint_edits, likeness, with_fingerprint
from pvcohort.sources.tables import read_table


def test_edits_and_likeness_of_documents(spark, sf01):
    docs = read_table(spark, sf01, "documents")
    rows = sorted(((r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()), reverse=True)
    got = {r.doc_id: r for r in fingerprint_edits(docs).collect()}
    assert len(got) == len(rows)
    prints = defaultdict(set)
    for (i, t), (_, after) in zip(rows, rows[1:] + rows[:1]):
        third = len(t) // 3
        assert got[i].n_chars == len(t)
        assert got[i].edited_sha256 == hashlib.sha256((t[:len(t) - third] + after[:third]).encode()).hexdigest()
        prints[t].add(got[i].fingerprint)
    assert all(len(p) == 1 for p in prints.values())
    long = [got[i] for i, t in rows if len(t) > 600]
    assert sum(r.near_edited for r in long) / len(long) > 0.4
    assert sum(r.near_edited > r.near_next for r in long) > 0.97 * len(long)


def test_order_matters_and_odd_texts(spark):
    words = [f"w{i * i % 997}" for i in range(900)]
    texts = {"same": words, "cut": words[:800], "turned": words[450:] + words[:450], "shuffled": sorted(words),
             "empty": [], "one": ["a"], "again": ["a"] * 30_000, "unbroken": ["x" * 100_000]}
    df = spark.createDataFrame([(k, " ".join(v)) for k, v in texts.items()] + [("null", None)], "id string, text string")
    prints = with_fingerprint(df, "text", "print")
    first = prints.where("id = 'same'").select(F.col("print").alias("first"))
    near = {r.id: r.near for r in prints.crossJoin(first).select("id", likeness(F.col("print"), F.col("first")).alias("near")).collect()}
    assert near["same"] == 1 and near["cut"] > 0.7 and near["cut"] > near["turned"] > near["shuffled"]
    assert near["empty"] == near["null"] == 0


def test_one_character_more_in_text_without_spaces(spark):
    text = "".join(chr(0x4E00 + i * i * 31 % 5003) for i in range(3000))  # made-up text
    df = spark.createDataFrame([(text, "\u4e00" + text, text[::-1])], "text string, longer string, other string")
    for name in df.columns:
        df = with_fingerprint(df, name, f"{name}_print")
    near, far = df.select(likeness(F.col("text_print"), F.col("longer_print")),
                          likeness(F.col("text_print"), F.col("other_print"))).first()
    assert near > 0.9 and far < 0.3


def test_small_tables(spark):
    schema = "doc_id long, text string, _block int"
    assert fingerprint_edits(spark.createDataFrame([], schema)).collect() == []
    got = fingerprint_edits(spark.createDataFrame([(1, "a b c", 0), (1, "a b c", 0), (None, None, 0), (3, "", 0)], schema)).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in got) == [(0, 0), (1, 5), (1, 5), (3, 0)]
