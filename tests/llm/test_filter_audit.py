import itertools
import re
from math import factorial

from pyspark.sql import functions as F

from pvcohort.llm.filter_audit import adjacent_swaps, document_filter_audit, filter_interactions
from pvcohort.sources.tables import read_table


def plain_audit(docs, filters, losses):
    """docs: (part, failed filters, properties).  Applies every order to every document."""
    out = {}
    for part in {p for p, _, _ in docs}:
        mine = [(f, x) for p, f, x in docs if p == part]
        shapley = dict.fromkeys(filters, 0)
        for order in itertools.permutations(filters):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                shapley[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for f, _ in mine) - len(gone), sum(f == {name} for f, _ in mine),
                    *[sum(x in d[1] for d in gone) for x in losses]]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return out


def test_adjacent_swaps_reach_every_order():
    for n in range(6):
        order, seen = list(range(n)), set()
        for i in [None, *adjacent_swaps(n)]:
            if i is not None:
                order[i], order[i + 1] = order[i + 1], order[i]
            seen.add(tuple(order))
        assert len(seen) == factorial(n) and len(list(adjacent_swaps(n))) == factorial(n) - 1


def test_interactions_equal_plain_filtering(spark):
    rows = [(None if i % 7 == 0 else f"p{i % 3}", i % 2 == 0, None if i % 5 == 0 else i % 3 == 0, i % 11 < 4, i % 4 == 1) for i in range(200)]
    docs = spark.createDataFrame(rows, "where string, X boolean, Y boolean, Z boolean, good boolean")
    want = plain_audit([(p or "", {n for n, f in zip("XYZ", (x, y, z)) if f}, {"good"} if g else set()) for p, x, y, z, g in rows], "XYZ", ["good"])
    got = {(r.part, r.filter_order, r.step): list(r)[3:] for r in filter_interactions(docs, "where", list("XYZ"), ["good"]).collect()}
    assert got == want
    assert filter_interactions(docs.limit(0), "where", list("XYZ")).count() == 0


def test_documents_audited_like_plain_python(spark, data_root):
    for folder in (f"{data_root}/sf0.001", f"{data_root}/odd"):
        labels = {r.doc_id: r for r in read_table(spark, folder, "labels").collect()}
        first, docs = {}, []
        rows = read_table(spark, folder, "documents").collect()
        for r in rows:
            if r.doc_id is not None:
                first[r.text or ""] = min(r.doc_id, first.get(r.text or "", r.doc_id))
        for r in rows:
            text, label = r.text or "", labels.get(r.doc_id)
            words = re.findall(r"[^\x20\x09-\x0D]+", text)
            fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                     "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                     "E": r.doc_id is not None and first[text] < r.doc_id}
            known = {n for n, x in (("good", label and label.quality == 1), ("toxic", label and label.toxic == 1)) if x}
            docs.append((r.lang or "", {n for n, f in fails.items() if f}, known))
        got = {(r.part, r.filter_order, r.step): list(r)[3:] for r in document_filter_audit(spark, folder).collect()}
        assert got == plain_audit(docs, "ABCDE", ["good", "toxic"])


def test_odd_rows(spark, tmp_path):
    """Made-up documents: null and repeated ids, null and very long texts, columns with clashing names."""
    rows = [(1, None, "en", 5), (2, "", "en", 5), (2, "", "en", 5), (None, "", None, 5), (3, "Aa " * 400_000, "en", 5), (4, "Aa " * 400_000, "de", 5)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, n long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(2, 1, None), (9, 1, 1)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    got = {(r.part, r.step): r for r in document_filter_audit(spark, str(tmp_path)).where(F.col("filter_order") == "EBCDA").collect()}
    assert [got["en", s].removed for s in range(1, 6)] == [2, 1, 0, 0, 1]
    assert got["en", 1].good_lost == 2 and got["", 5].removed == 1 and got["de", 1].removed == 1
    assert sum(r.shapley for (p, _), r in got.items() if p == "en") == 4 * 120  # each order removes all four
