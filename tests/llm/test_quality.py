import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pvcohort.llm.quality import document_quality, grow, learn_quality, quality_score
from pvcohort.llm.text_statistics import text_statistics
from pvcohort.sources.tables import read_table


def test_statistics_equal_plain_counts():
    texts = [None, "", "one two two  TWO\n\ntwo", "Äpfel #1 & más\r\nx\r\nx", "   ", "a" * 3_000_000 + " b b", "語 語 x"]
    got = text_statistics(pa.array(texts))
    for i, t in enumerate(t or "" for t in texts):
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", t), [x for x in re.split("[\r\n]", t) if x]
        want = {"characters": len(t), "words": len(words), "distinct_words": len(set(words)), "top_word": max(map(words.count, set(words)), default=0),
                "echoes": sum(a == b for a, b in zip(words, words[1:])), "lines": len(lines), "distinct_lines": len(set(lines)),
                "capital": len(re.findall("[A-Z]", t)), "digit": len(re.findall("[0-9]", t)), "mark": len(re.findall(r"[#$%&*|]", t)),
                "accented": sum(c > "\x7f" for c in t)}
        assert {name: got[name][i] for name in want} == want, t[:20]
    assert len(text_statistics(pa.array([], pa.string()))["words"]) == 0


def test_trees_learn_an_interaction_and_traverse_like_a_plain_walk():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 4))
    y = ((x[:, 0] > 0) ^ (x[:, 2] > 0.5)).astype(float)
    forest = grow(x[:2000], y[:2000])
    score = forest.score(x)
    assert ((score >= 0.5) == y)[2000:].mean() > 0.97
    for row, s in zip(x[:50], score):
        margin = forest.bias
        for features, cuts, leaves in zip(forest.features, forest.cuts, forest.leaves):
            at = 0
            while at < len(features):
                at = 2 * at + (2 if row[features[at]] > cuts[at] else 1)
            margin += leaves[at - len(features)]
        assert abs(1 / (1 + np.exp(-margin)) - s) < 1e-12


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    label = {r.doc_id: r.quality for r in read_table(spark, folder, "labels").collect()}
    rows = document_quality(spark, folder).collect()
    assert len(rows) == read_table(spark, folder, "documents").count() and all(0 <= r.score <= 1 for r in rows)
    held = [(r.score, label[r.doc_id]) for r in rows if r.held_out and r.doc_id in label]
    good, bad = (np.array([s for s, y in held if y == k]) for k in (1, 0))
    area = (good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2
    right = np.mean([(s >= 0.5) == y for s, y in held])
    print(len(held), area, right)
    assert len(bad) > 100 and area > 0.97 and right > 0.95


def test_odd_rows(spark):
    """Made-up documents: null and repeated keys, null, empty and very long texts, a clashing column."""
    rows = [(i, f"some plain words {i} " * 9, 3) for i in range(40)] + [(i, f"$$$ {i} ### " * 9, 3) for i in range(40, 80)]
    rows += [(None, None, 3), (80, "", 3), (81, "long text " * 300_000, 3), (1, "some plain words", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(80)] + [(None, 1), (80, None), (7, 1)], "doc_id long, quality int")
    forest = learn_quality(docs, labels)
    scores = [r.s for r in docs.select(quality_score(F.col("text"), forest).alias("s")).collect()]
    assert all(0 <= s <= 1 for s in scores) and min(scores[:40]) > 0.5 > max(scores[40:80])
    assert learn_quality(docs, labels.where("quality = 1")) is None and learn_quality(docs.limit(0), labels) is None
    assert docs.select(quality_score(F.col("text"), None).alias("s")).first().s == 0.5
    assert learn_quality(docs, labels, sample=10) is not None
