from pyspark.sql import functions as F

import corpus_pipeline
from pvcohort.llm.storage import stored
from pvcohort.sources.tables import read_table


def test_stages_keep_the_columns_and_take_effect(spark, sf01):
    docs = read_table(spark, sf01, "documents")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf01), name)
        assert sorted(docs.columns) == sorted(columns)
        sizes.append(docs.count())
    assert 0.95 * sizes[0] <= sizes[1] and sizes[2] < sizes[1] and sizes[3] < sizes[2]
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, sf01)
    assert tokens.count() == docs.count()
    assert tokens.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_near_copies_go_from_four_fifths_of_shared_shingles_on(spark, sf01):
    words = [f"w{i}" for i in range(95)]  # made-up words, 91 shingles of five
    others = [f"v{i}" for i in range(95)]
    texts = [words, words[:-9] + [f"x{i}" for i in range(9)],  # 82 of 100 are shared
             others, others[:-11] + [f"y{i}" for i in range(11)]]  # 80 of 102
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.remove_near_copies(spark, docs, sf01).collect()) == [0, 2, 3]


def test_documents_without_labels_stay(spark, sf01):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 34", None), (3, None, None), (4, "mehr", None)],
                                 "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.identify_languages(spark, docs, sf01).collect()) == [1, 4]


def test_stages_on_an_empty_table(spark, sf01):
    docs = read_table(spark, sf01, "documents").where(F.lit(False))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf01).count() == 0
