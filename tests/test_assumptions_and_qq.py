"""Assumption checks and Q-Q points against their formulas."""

import math
from statistics import NormalDist, mean, median, pstdev

import pytest

from pvcohort.operators import order_stats
from pvcohort.plans import analyses


def k2(e):
    """D'Agostino and Pearson's omnibus statistic, from its published formula."""
    n, m = len(e), mean(e)
    m2, m3, m4 = (sum((x - m) ** k for x in e) / n for k in (2, 3, 4))
    y = m3 / m2 ** 1.5 * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    b = 3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = math.sqrt(2 * (b - 1)) - 1
    z1 = math.asinh(y / math.sqrt(2 / (w2 - 1))) / math.sqrt(math.log(math.sqrt(w2)))
    x = (m4 / m2 ** 2 - 3 * (n - 1) / (n + 1)) / math.sqrt(24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5)))
    g = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + 8 / g * (2 / g + math.sqrt(1 + 4 / g ** 2))
    z2 = (1 - 2 / (9 * a) - math.cbrt((1 - 2 / a) / (1 + x * math.sqrt(2 / (a - 4))))) / math.sqrt(2 / (9 * a))
    return z1 * z1 + z2 * z2


def levene(groups):
    z = [[abs(x - median(g)) for x in g] for g in groups]
    n, grand = sum(map(len, z)), mean([x for g in z for x in g])
    between, within = sum(len(g) * (mean(g) - grand) ** 2 for g in z), sum((x - mean(g)) ** 2 for g in z for x in g)
    return between / (len(z) - 1) / (within / (n - len(z)))


@pytest.mark.parametrize("job, value, cell", [(analyses.weight_anova_assumptions, "weight_kg", "drugname"),
                                              (analyses.reactions_anova_assumptions, "num_reactions", "drugname || sex")])
def test_assumption_checks(spark, duck, sf01, job, value, cell):
    cells = {}
    for c, x in duck(sf01).execute(f"SELECT {cell}, {value} FROM cohort WHERE {value} IS NOT NULL").fetchall():
        cells.setdefault(c, []).append(float(x))
    got = {r.test: r for r in job(spark, sf01).collect()}
    assert got["levene"].statistic == pytest.approx(levene(list(cells.values())), rel=1e-8)
    k = k2([x - mean(g) for g in cells.values() for x in g])
    assert got["normality"].statistic == pytest.approx(k, rel=1e-6)
    assert got["normality"].p == pytest.approx(math.exp(-k / 2), rel=1e-5, abs=1e-12)


def test_qq_points_lie_at_normal_quantiles(spark):
    values = [3.0, 1.0, 1.0, 7.5, 2.0, 9.0, 4.0]
    df = spark.createDataFrame([(v,) for v in [*values, None]], "x double")
    counted = order_stats.count_values(df, [], "x")
    for points in (order_stats.qq_points(df, "x"), order_stats.qq_points(df, "x", counts=counted)):
        for i, (r, v) in enumerate(zip(sorted(points.collect()), sorted(values)), 1):
            q = NormalDist().inv_cdf(i / 8)
            assert (r.i, r.value) == (i, v) and r.theoretical == pytest.approx(q, abs=1e-8)
            assert r.line == pytest.approx(mean(values) + pstdev(values) * q, abs=1e-7)


def test_one_table_of_values_answers_for_all_groupings(spark):
    rows = [("a" if i % 3 else "b", "F" if i % 2 else "M", float(i * i % 17)) for i in range(101)]
    df = spark.createDataFrame(rows, "g string, s string, x double")
    counted = order_stats.count_values(df, ["g", "s"], "x")
    for by in (["g", "s"], ["g"], []):
        assert sorted(order_stats.boxplot_stats(counted, by, "x", "cnt").collect()) == sorted(order_stats.boxplot_stats(df, by, "x").collect())
