"""Models and selections whose groups, levels or predictors are very many."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pvcohort.operators import models
from pvcohort.operators.charts import density_grid
from pvcohort.operators.selection import first_rows
from pvcohort.operators.sparse_models import SparseRows


def test_first_rows_of_large_groups(spark):
    rows = [("big" if i % 4 else f"g{i % 3}", None if i % 97 == 0 else (i * 7919) % 5000, i) for i in range(12_000)]
    df = spark.createDataFrame(rows, "g string, x int, i int").repartition(7)
    got = {}
    for r in first_rows(df, ["g"], ["x", "i"], 40).collect():
        got.setdefault(r.g, []).append(r.i)
    for g in {r[0] for r in rows}:
        want = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))[:40]
        assert sorted(got[g]) == sorted(r[2] for r in want)
    assert first_rows(df.limit(0), ["g"], ["x"], 3).count() == 0


def test_nested_fits_on_tasks_equal_those_on_the_driver(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = [(f"a{a}", f"b{b}", float(a % 5 + b * 0.3 + rng.normal())) for a, b in zip(rng.zipf(1.6, 900) % 40, rng.integers(0, 9, 900))]
    rows += [("alone", "apart", 3.0), ("alone", "apart", 4.0)]  # levels that nothing connects with the others
    df = spark.createDataFrame(rows, "a string, b string, y double")
    tables = [f(df, "y", "a", "b") for f in (models.anova_two_way, models.anova_additive)]
    want = [t.collect() for t in tables]
    monkeypatch.setattr(models, "LOCAL_CELLS", 0)
    for f, w in zip((models.anova_two_way, models.anova_additive), want):
        for x, y in zip(f(df, "y", "a", "b").collect(), w):
            assert x.term == y.term and x.df == y.df and x.sum_sq == pytest.approx(y.sum_sq, rel=1e-9) and (x.p or 0) == pytest.approx(y.p or 0, abs=1e-9)


def test_a_hundred_thousand_levels(spark):
    df = spark.range(300_000).selectExpr("cast(id % 100000 as string) AS a", "cast(id % 7 as string) AS b", "cast(id % 100000 % 2 + id % 7 as double) AS y")
    got = {r.term: r for r in models.anova_additive(df, "y", "a", "b").collect()}
    assert got["a"].df == 99_999 and got["b"].df == 6 and got["Residual"].df == 300_000 - 100_006
    assert got["Residual"].sum_sq < 1e-6 and got["a"].sum_sq > 1e4


def test_a_thousand_predictors_agree_with_numpy(spark):
    rng = np.random.default_rng(8)
    n, k = 4000, 1000
    columns = [sorted(set((rng.zipf(1.4, 6) % k).tolist())) for _ in range(n)]
    dense, weight, y = np.column_stack([np.ones(n), rng.normal(50, 10, n)]), rng.integers(1, 4, n).astype(float), rng.normal(3, 2, n)
    df = spark.createDataFrame([(float(a), float(w), d, c) for a, w, d, c in zip(y, weight, dense.tolist(), columns)],
                               "y double, weight double, dense array<double>, columns array<int>")
    x = np.zeros((n, 2 + k))
    x[:, :2] = dense
    for i, c in enumerate(columns):
        x[i, [2 + j for j in c]] = 1
    want = np.linalg.solve(x.T @ (weight[:, None] * x) + np.diag([0, 0] + [1] * k), x.T @ (weight * y))
    assert np.abs(SparseRows(df, 2, k).fit(penalty=1.0) - want).max() < 1e-8


def test_constant_outcome_has_a_summary(spark):
    df = spark.range(50).select(F.col("id").cast("string").alias("primaryid"), F.lit(1).alias("y"), F.col("id").cast("double").alias("x"))
    fit = models.ols_fit(df, "y", {"x": F.col("x")})
    r = models.ols_summary(df, fit).first()
    assert r.n == 50 and r.cond_no > 1 and {r.r2, r.f, r.f_p, r.log_lik, r.skew, r.omnibus_p, r.jb_p, r.durbin_watson} == {None}


def test_density_grid_counts_every_point(spark):
    rng = np.random.default_rng(2)
    points = [(float(a), float(b)) for a, b in zip(rng.normal(size=3000), rng.exponential(size=3000))] + [(None, 1.0)]
    grid = density_grid(spark.createDataFrame(points, "u double, v double"), "u", "v", 30).collect()
    x, y = np.array(points[:-1]).T
    want = np.histogram2d(x, y, 30)[0]
    assert sum(r.n for r in grid) == 3000 and {(r.u_bin - 1, r.v_bin - 1): r.n for r in grid} == {(i, j): want[i, j] for i, j in np.argwhere(want)}
    same = density_grid(spark.createDataFrame([(2.0, 5.0)] * 3, "u double, v double"), "u", "v").collect()
    assert [tuple(r) for r in same] == [(1, 1, 2.0, 5.0, 3)]
    assert density_grid(spark.createDataFrame([], "u double, v double"), "u", "v").collect() == []
