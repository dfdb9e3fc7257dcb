from collections import Counter

from pyspark.sql import functions as F

from pvcohort.llm.mixing import fill, leaf_budgets, mix_sources, mixed_documents
from pvcohort.sources.tables import read_table


def test_shortage_goes_to_siblings_before_the_parents_siblings():
    tokens = {("web", "a"): 100, ("web", "b"): 10, ("books", "c"): 1000}
    weights = {("web",): 1, ("books",): 1, ("web", "a"): 1, ("web", "b"): 1}
    assert leaf_budgets(tokens, 100, weights, 1) == {("web", "a"): 40, ("web", "b"): 10, ("books", "c"): 50}
    assert leaf_budgets(tokens, 400, weights, 1) == {("web", "a"): 100, ("web", "b"): 10, ("books", "c"): 290}
    unwanted = {("A", "a"): 0, ("A", "b"): 1, ("A",): 1, ("B",): 1}
    assert leaf_budgets({("A", "a"): 100, ("A", "b"): 10, ("B", "c"): 100}, 100, unwanted, 1) == {("A", "a"): 0, ("A", "b"): 10, ("B", "c"): 90}
    assert fill(5, {"x": 0, "y": 1}, {"x": 9, "y": 2}) == {"x": 0, "y": 2}


def test_each_source_gets_its_budget_in_whole_epochs_and_a_seeded_rest(spark):
    rows = [(i, "w " * (i % 7 + 1), "big" if i % 3 else None, "e") for i in range(3000)] + [(9000, None, "big", "e"), (9001, " ", "big", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, epoch string")
    sizes = Counter()
    for _, t, s, _ in rows:
        sizes[s] += len((t or "").split())
    weights = {("big",): 1, (None,): 3}
    got = mix_sources(docs, [F.col("source")], weights, total=10_000, max_epochs=4).collect()
    taken, times = Counter(), Counter()
    for r in got:
        taken[r.source] += len(r.text.split())
        times[r.source, r.doc_id] += 1
    for s, want in (("big", 2500), (None, 7500)):
        assert abs(taken[s] - want) <= 4
        assert {n for (source, _), n in times.items() if source == s} <= {want // sizes[s], want // sizes[s] + 1}
    again = mix_sources(docs.repartition(5), [F.col("source")], weights, total=10_000, max_epochs=4).collect()
    assert sorted((r.doc_id, r.epoch) for r in again) == sorted((r.doc_id, r.epoch) for r in got)


def test_documents_table_and_empty_table(spark, sf01):
    docs = read_table(spark, sf01, "documents")
    total = sum(len(r.text.split()) for r in docs.select("text").collect())
    got = mixed_documents(docs)
    assert got.columns == [*docs.columns, "epoch"]
    words = sum(len(r.text.split()) for r in got.select("text").collect())
    assert abs(words - total) < 0.05 * total
    assert mixed_documents(docs.limit(0)).collect() == []
