from pyspark.sql import functions as F

from pvcohort.llm import language
from pvcohort.llm.language import document_languages, held_out, learn_languages, predicted_language
from pvcohort.sources.tables import read_table


def test_held_out_accuracy_and_calibration(spark, data_root):
    folder = f"{data_root}/sf0.1"
    truth = {r.doc_id: (r.lang, r.text) for r in read_table(spark, folder, "documents").collect()}
    rows = [r for r in document_languages(spark, folder).collect() if r.held_out and r.lang_pred != "und"]
    assert len(rows) > 2000
    right = [r.lang_pred == truth[r.doc_id][0] for r in rows]
    wrong = [(truth[r.doc_id][0], r.lang_pred, round(r.score, 2), truth[r.doc_id][1][:60]) for r, ok in zip(rows, right) if not ok]
    print(len(wrong), wrong[:30])
    accuracy = sum(right) / len(right)
    assert accuracy > 0.98
    assert abs(sum(r.score for r in rows) / len(rows) - accuracy) < 0.02


def test_odd_texts(spark):
    rows = [(i, f"the cat number {i} is here", "en", 0.5) for i in range(40)] + [(i, f"die katze nummer {i} ist da", "de", 0.5) for i in range(40, 80)]
    rows += [(80, None, "en", 0.1), (81, "", None, 0.1), (82, "123 ½ ² ① ... _", "de", 0.1), (83, "the cat", None, 0.1), (None, "die katze " * 300_000, None, 0.1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    model = learn_languages(docs)
    got = {r.doc_id: r.x for r in docs.select("doc_id", predicted_language(F.col("text"), model).alias("x")).collect()}
    assert [got[i].lang_pred for i in (0, 50, 80, 81, 82, 83, None)] == ["en", "de", "und", "und", "und", "en", "de"]
    assert all(0 <= x.score <= 1 for x in got.values())
    assert learn_languages(docs.limit(0)) is None
    assert docs.select(predicted_language(F.col("text"), None).alias("x")).first().x.lang_pred == "und"
    assert docs.where(held_out(F.col("doc_id"))).count() < len(rows) / 2


def test_sample_is_bounded_when_texts_are_equal(spark, monkeypatch):
    docs = spark.range(600).selectExpr("id AS doc_id", "'the same words' AS text", "'en' AS lang")
    monkeypatch.setattr(language, "fit", lambda texts, *_: len(texts))
    assert 25 <= learn_languages(docs, sample=50) <= 50
