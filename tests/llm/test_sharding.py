import zlib

import numpy as np

from pvcohort.llm import sharding
from pvcohort.sources.tables import read_table


def check(rows, got, shards=16):
    want = sorted((k is None, k or 0, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for k, t in rows)
    assert sorted((r.doc_id is None, r.doc_id or 0, r.size, r.text_crc32) for r in got) == want
    slots, sizes = {s: [] for s in range(shards)}, np.zeros(shards)
    for r in got:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    return sizes


def test_shards_of_documents_are_even_and_keep_equal_texts(spark, sf01):
    docs = read_table(spark, sf01, "documents")
    rows = docs.select("doc_id", "text").collect()
    got = sharding.shard_documents(docs).collect()
    sizes = check([(r.doc_id, r.text) for r in rows], got)
    assert sizes.max() < 1.1 * sizes.mean() and sizes.min() > 0.9 * sizes.mean()
    shard, of_text = {r.doc_id: r.shard for r in got}, {}
    for r in rows:
        assert of_text.setdefault(r.text, shard[r.doc_id]) == shard[r.doc_id]


def test_text_on_a_third_of_the_rows_is_subdivided(spark):
    rows = [(i, "same words here") for i in range(3000)] + [(i, f"text number {i}") for i in range(3000, 9000)]
    rows += [(None, None), (None, "x"), (5, ""), (5, "")]
    sizes = check(rows, sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert sizes.max() < 1.1 * sizes.min()


def test_no_rows_and_written_shards(spark, tmp_path):
    schema = "doc_id long, text string, size string"
    assert sharding.shard_documents(spark.createDataFrame([], schema)).collect() == []
    docs = spark.createDataFrame([(i, f"t{i}", "s") for i in range(200)], schema)
    t, k = sharding._hashes("doc_id", "text")
    plan = sharding.plan_shards(docs.select(t.alias("text_hash"), k.alias("key_hash"), (docs.doc_id * 0 + 3).alias("size")), 4)
    sharding.write_shards(docs, plan, str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(r.doc_id for r in back.collect()) == list(range(200))
    assert all(45 <= r["count"] <= 55 for r in back.groupBy("shard").count().collect())
