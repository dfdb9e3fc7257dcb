"""Known answers on a small unbalanced design (values computed from textbook formulas)."""

import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from pvcohort.functions.distributions import t_quantile, t_two_sided_p
from pvcohort.operators import charts, inference, models, order_stats

ROWS = [("A", "F", 1.0), ("A", "F", 2.0), ("A", "F", 4.0), ("A", "M", 3.0), ("A", "M", 5.0),
        ("B", "F", 4.0), ("B", "M", 6.0), ("B", "M", 7.0), ("B", "M", 11.0),
        ("C", "F", 8.0), ("C", "F", 12.0), ("C", "M", 9.0)]


@pytest.fixture(scope="module")
def design(spark):
    return spark.createDataFrame(ROWS, "g string, sex string, y double")


def approx(a, b, tol=1e-5):
    return a is not None and abs(a - b) <= tol * max(1.0, abs(b))


def test_one_sample_t(design):
    r = inference.ttest_one_sample(design, "y", 5.0).first()
    assert r.n == 12 and approx(r.mean, 6.0) and approx(r.sd, 3.490246) and approx(r.t, 0.992509)
    assert r.df == 11 and 0.3 < r.p < 0.4


def test_levene_and_welch(design):
    r = inference.levene(design, "y", ["g"]).first()
    assert approx(r.w, 0.373646) and (r.df1, r.df2) == (2, 9)
    w = inference.ttest_welch(design, "y", "g", "A", "B").first()
    assert approx(w.t, -2.449490) and approx(w.df, 4.369844)


def test_anova_tables(design):
    one = {r.term: r for r in models.anova_one_way(design, "y", "g").collect()}
    assert approx(one["g"].sum_sq, 89.333333) and approx(one["Residual"].sum_sq, 44.666667)
    assert approx(one["g"].f, 9.0) and one["g"].df == 2 and one["Residual"].df == 9
    t1 = {r.term: r for r in models.anova_two_way(design, "y", "g", "sex", 1).collect()}
    assert approx(t1["g"].sum_sq, 89.333333) and approx(t1["sex"].sum_sq, 7.176221)
    assert approx(t1["g:sex"].sum_sq, 8.823779) and approx(t1["Residual"].sum_sq, 28.666667)
    assert approx(sum(r.sum_sq for r in t1.values()), 134.0)
    t2 = {r.term: r for r in models.anova_two_way(design, "y", "g", "sex", 2).collect()}
    assert approx(t2["g"].sum_sq, 88.176221) and approx(t2["sex"].sum_sq, 7.176221)


def test_tukey_pair(design):
    rows = {(r.group1, r.group2): r for r in models.tukey_hsd(design, "y", "g").collect()}
    ab = rows[("A", "B")]
    assert approx(ab.meandiff, 4.0)
    se = math.sqrt(44.666667 / 9 / 2 * (1 / 5 + 1 / 4))
    assert approx(abs(ab.meandiff) / se, 3.785282)
    assert 0 < ab.p_adj < 1 and ab.lower < ab.meandiff < ab.upper


def test_two_group_tukey_matches_pooled_t(spark):
    rng = np.random.default_rng(7)
    a, b = rng.normal(0, 1, 30), rng.normal(0.8, 1, 25)
    df = spark.createDataFrame([("a", float(v)) for v in a] + [("b", float(v)) for v in b], "g string, y double")
    r = models.tukey_hsd(df, "y", "g").first()
    sp = ((len(a) - 1) * a.var(ddof=1) + (len(b) - 1) * b.var(ddof=1)) / (len(a) + len(b) - 2)
    t = (b.mean() - a.mean()) / math.sqrt(sp * (1 / len(a) + 1 / len(b)))
    p_t = spark.range(1).select(t_two_sided_p(F.lit(float(t)), F.lit(len(a) + len(b) - 2))).first()[0]
    assert abs(r.p_adj - p_t) < 1e-6


def test_quartiles_and_histogram(design):
    q = order_stats.exact_quantiles(design, [], "y", {"q1": 0.25, "median": 0.5, "q3": 0.75}).first()
    assert (q.q1, q.median, q.q3) == (3.75, 5.5, 8.25)
    h = charts.histogram(design, "y", bins=4, reference=60.0).collect()
    assert [r.n for r in h] == [3, 4, 3, 2]
    assert [round(r.lower, 6) for r in h] == [1, 3.75, 6.5, 9.25] and h[-1].upper == 12


def test_proportion_tests(spark):
    def flags(x, n):
        return [(1,)] * x + [(0,)] * (n - x)
    one = inference.prop_test_one(spark.createDataFrame(flags(30, 100), "f int"), "f", 0.2).first()
    assert approx(one.chi2, 5.640625) and approx(one.p, 0.017549, 1e-4)
    one = inference.prop_test_one(spark.createDataFrame(flags(1441, 7326), "f int"), "f", 0.2).first()
    assert approx(one.chi2, 0.47919, 1e-4) and approx(one.p, 0.48879, 1e-4)
    rows = [("a", v) for (v,) in flags(30, 100)] + [("b", v) for (v,) in flags(20, 100)]
    two = inference.prop_test_two(spark.createDataFrame(rows, "g string, f int"), "f", "g", "a", "b").first()
    assert approx(two.chi2, 2.16) and approx(two.p, 0.141645, 1e-4)
    rows = [("a", v) for (v,) in flags(1441, 7326)] + [("b", v) for (v,) in flags(538, 2528)]
    two = inference.prop_test_two(spark.createDataFrame(rows, "g string, f int"), "f", "g", "a", "b").first()
    assert approx(two.chi2, 2.94322, 1e-4) and approx(two.p, 0.086239, 1e-4)


def test_normality_tests(design):
    k = inference.normality_k2(design, "y").first()
    assert approx(k.k2, 0.784337) and approx(k.p, 0.675590)
    w = inference.shapiro_wilk(design.withColumn("k", design.y), "y", [], "k").first()
    assert approx(w.w, 0.963950) and approx(w.p, 0.838363, 1e-4)


def test_degenerate_inputs(spark):
    one = spark.createDataFrame([(5.0,)], "y double")
    r = inference.ttest_one_sample(one, "y", 1.0).first()
    assert r.n == 1 and r.t is None and r.p is None
    const = spark.createDataFrame([(2.0,)] * 10, "y double")
    assert inference.normality_k2(const, "y").first().k2 is None
    empty = spark.createDataFrame([], "f int")
    assert inference.prop_test_one(empty, "f", 0.2).first().chi2 is None


def test_ranked_values_paths_agree(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.normal(50, 15, 3000), 0)
    groups = rng.choice(["a", "b", "c"], 3000, p=[0.7, 0.2, 0.1])
    df = spark.createDataFrame([(str(g), float(v)) for g, v in zip(groups, vals)], "g string, y double")
    one = {(r.g, r.y): (r.cnt, r.start, r.n) for r in order_stats.ranked_values(df, ["g"], "y").collect()}
    split = {(r.g, r.y): (r.cnt, r.start, r.n)
             for r in order_stats.ranked_values(df, ["g"], "y", max_values_per_task=7).collect()}
    assert one == split
    for g in "abc":
        v = np.sort(vals[groups == g])
        for (gg, y), (cnt, start, n) in one.items():
            if gg == g:
                assert n == len(v) and start == int(np.searchsorted(v, y)) and cnt == int((v == y).sum())


def test_boxplot_against_numpy(spark):
    rng = np.random.default_rng(5)
    vals = np.round(rng.standard_t(3, 2000), 1)
    df = spark.createDataFrame([(float(v),) for v in vals], "y double")
    b = order_stats.boxplot_stats(df, [], "y").first()
    q1, med, q3 = np.quantile(vals, [0.25, 0.5, 0.75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = vals[(vals >= lo) & (vals <= hi)]
    assert (b.q1, b.median, b.q3) == (q1, med, q3)
    assert (b.whisker_low, b.whisker_high) == (inside.min(), inside.max())
    assert b.outliers == sorted(vals[(vals < lo) | (vals > hi)].tolist()) and b.n_outliers == len(b.outliers)


def test_qq_positions_with_heavy_ties(spark):
    vals = [1.0] * 500 + [2.0] * 3 + [0.5]
    df = spark.createDataFrame([(v,) for v in vals], "y double")
    pts = sorted(order_stats.positions(df, "y", chunk=64).collect())
    assert [r.i for r in pts] == list(range(1, len(vals) + 1))
    assert [r.y for r in pts] == sorted(vals)


def test_t_quantiles(spark):
    """Closed forms for one and two degrees of freedom, the normal limit, symmetry and the tail as the inverse."""
    def at(p, df):
        return spark.range(1).select(t_quantile(F.lit(p), F.lit(df).cast("double"))).first()[0]

    for p in (0.6, 0.975, 0.9999):
        assert math.isclose(at(p, 1), math.tan(math.pi * (p - 0.5)), rel_tol=1e-9)
        assert math.isclose(at(p, 2), (2 * p - 1) / math.sqrt(2 * p * (1 - p)), rel_tol=1e-9)
        assert math.isclose(at(p, 1e7), NormalDist().inv_cdf(p), rel_tol=1e-5)
        assert math.isclose(at(1 - p, 7), -at(p, 7), rel_tol=1e-9)
        tail = spark.range(1).select(t_two_sided_p(t_quantile(F.lit(p), F.lit(12.5)), F.lit(12.5))).first()[0]
        assert math.isclose(tail, 2 * (1 - p), rel_tol=1e-9)
    assert at(0.5, 3) == 0
    assert [at(1.0, 3), at(0.9, 0), at(0.9, None), at(0.9, math.nan)] == [None] * 4
