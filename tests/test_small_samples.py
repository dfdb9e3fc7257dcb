import pytest
from pyspark.sql import functions as F

from pvcohort.functions.text import parse_decimal
from pvcohort.operators import charts, inference, models
from pvcohort.sources.extract import scan_delimited


@pytest.mark.parametrize("constant", [False, True])
def test_statistics_of_small_samples_are_null_or_numbers(spark, constant):
    rows = [(f"n{n}", i, 5.0 if constant else float(i * i % 7)) for n in range(1, 13) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, i int, x double")
    k2 = {r.g: r for r in inference.normality_k2(df, "x", ["g"]).collect()}
    sw = {r.g: r for r in inference.shapiro_wilk(df, "x", ["g"], "i").collect()}
    for n in range(1, 13):
        assert k2[f"n{n}"].n == n and (k2[f"n{n}"].p is None) == (n < 8 or constant)
        assert sw[f"n{n}"].n == n and (sw[f"n{n}"].w is None) == (n < 3 or constant)
    assert inference.normality_k2(df.limit(0), "x").first().p is None
    assert inference.shapiro_wilk(df.limit(0), "x", ["g"], "i").collect() == []
    if constant:
        assert {r.p_adj for r in models.tukey_hsd(df.where("i < 3"), "x", "g").collect()} == {None}


def test_two_proportions_with_empty_groups(spark):
    df = spark.createDataFrame([("a", 1), ("a", 0)], "g string, flag int")
    for rows in (df, df.limit(0), df.where("flag = 1")):
        got = inference.prop_test_two(rows, "flag", "g", "a", "b").first()
        assert got.chi2 is None and got.p is None and got.ci_low is None and got.n_b == 0


def test_histogram_counts_follow_the_stated_edges(spark):
    values = [float(v) for v in range(14, 61)]
    bins = charts.histogram(spark.createDataFrame([(v,) for v in values], "x double"), "x", 30, 60.0).collect()
    for b in bins:
        assert b.n == sum(b.lower <= v < b.upper or (b.bin == 30 and v == b.upper) for v in values)


def test_numbers_and_lines_end_where_they_end(spark, tmp_path):
    texts = ["5", " 5 ", "5\n", "5\r", "-.5e1", "5d"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_decimal("t").alias("v")).collect()
    assert [r.v for r in got] == [5.0, 5.0, None, None, -5.0, None]
    (tmp_path / "DEMO25Q1.txt").write_bytes(b"a$b\n1$x\ry\n")
    lines = scan_delimited(spark, [str(tmp_path / "DEMO25Q1.txt")], str(tmp_path / "copy")).orderBy("line_no").collect()
    assert [r.line for r in lines] == ["a$b", "1$x\ry"]
