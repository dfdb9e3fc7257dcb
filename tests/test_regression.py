"""The reaction-count regression against a brute-force numpy fit of the same rows.

The rows come from the reference SQL of the cohort (DuckDB), the fit from ``numpy.linalg``;
tail probabilities are checked by numerical integration of the t and F densities.
"""

import math
import os

import numpy as np
import pytest

from pvcohort.plans import analyses as A

TERMS = ["Intercept", "drug_OZEMPIC", "drug_TRULICITY", "age_years", "weight_kg", "num_concomitant_drugs"]


def _simpson(f, a, b, steps=200_000):
    x = np.linspace(a, b, steps + 1)
    y = f(x)
    h = (b - a) / steps
    return h / 3.0 * (y[0] + y[-1] + 4.0 * y[1:-1:2].sum() + 2.0 * y[2:-1:2].sum())


def t_two_sided(t, dof):
    c = math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - 0.5 * math.log(dof * math.pi)

    def dens(x):
        return np.exp(c - (dof + 1) / 2 * np.log1p(x * x / dof))
    return 2.0 * _simpson(dens, abs(t), abs(t) + 80.0)


def f_upper(f, d1, d2):
    c = (math.lgamma((d1 + d2) / 2) - math.lgamma(d1 / 2) - math.lgamma(d2 / 2)
         + d1 / 2 * math.log(d1 / d2))

    def dens(x):
        return np.exp(c + (d1 / 2 - 1) * np.log(x) - (d1 + d2) / 2 * np.log1p(d1 * x / d2))
    return _simpson(dens, f, f + 200.0)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root, duck):
    folder = os.path.join(data_root, request.param)
    con = duck(folder)
    rows = con.execute("""
        SELECT primaryid, drugname, age_years, weight_kg, CAST(num_concomitant_drugs AS DOUBLE),
               CAST(num_reactions AS DOUBLE)
        FROM cohort WHERE num_reactions IS NOT NULL AND drugname IS NOT NULL AND age_years IS NOT NULL
          AND weight_kg IS NOT NULL AND num_concomitant_drugs IS NOT NULL""").fetchall()
    ids = [r[0] for r in rows]
    X = np.array([[1.0, r[1] == "OZEMPIC", r[1] == "TRULICITY", r[2], r[3], r[4]] for r in rows], dtype=float)
    y = np.array([r[5] for r in rows])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    e = y - X @ beta
    return folder, ids, X, y, beta, e


def test_coefficients_match_numpy(spark, case):
    folder, _, X, y, beta, e = case
    n, k = X.shape
    rss = float(e @ e)
    se = np.sqrt(np.diag(rss / (n - k) * np.linalg.inv(X.T @ X)))
    got = {r.term: r for r in A.reaction_count_regression(spark, folder).collect()}
    assert list(got) == TERMS
    for i, term in enumerate(TERMS):
        r = got[term]
        assert r.estimate == pytest.approx(beta[i], rel=1e-7, abs=1e-9)
        assert r.std_error == pytest.approx(se[i], rel=1e-7)
        assert r.t == pytest.approx(beta[i] / se[i], rel=1e-6, abs=1e-9)
        assert r.p == pytest.approx(t_two_sided(beta[i] / se[i], n - k), abs=1e-7)
        half = r.ci_high - r.estimate
        assert r.estimate - r.ci_low == pytest.approx(half, rel=1e-9)
        assert t_two_sided(half / se[i], n - k) == pytest.approx(0.05, abs=1e-6)
    forest = {r.label: r for r in A.coefficient_forest(spark, folder).collect()}
    assert len(forest) == 5 and sorted(r.position for r in forest.values()) == [1, 2, 3, 4, 5]
    by_estimate = sorted(forest.values(), key=lambda r: r.estimate)
    assert [r.position for r in by_estimate] == [1, 2, 3, 4, 5]
    assert forest["Age"].estimate == pytest.approx(beta[3], rel=1e-7, abs=1e-9)


def test_residuals_match_numpy(spark, case):
    folder, ids, X, y, beta, e = case
    got = sorted((r.primaryid, round(r.residual, 6), round(r.fitted, 6))
                 for r in A.reaction_regression_residuals(spark, folder).collect())
    exp = sorted((i, round(float(v), 6), round(float(f), 6)) for i, v, f in zip(ids, e, X @ beta))
    assert got == exp


def test_fit_summary_matches_numpy(spark, case):
    folder, ids, X, y, beta, e = case
    n, k = X.shape
    rss = float(e @ e)
    tss = float(((y - y.mean()) ** 2).sum())
    r2 = 1 - rss / tss
    f = ((tss - rss) / (k - 1)) / (rss / (n - k))
    ll = -(n / 2) * (math.log(2 * math.pi * rss / n) + 1)
    c = e - e.mean()
    m2, m3, m4 = (c ** 2).mean(), (c ** 3).mean(), (c ** 4).mean()
    skew, kurt = m3 / m2 ** 1.5, m4 / m2 ** 2
    jb = n / 6 * (skew ** 2 + (kurt - 3) ** 2 / 4)
    order = sorted(range(n), key=lambda i: (ids[i], e[i]))
    dw = float(np.sum(np.diff(e[order]) ** 2)) / rss
    eig = np.linalg.eigvalsh(X.T @ X)
    r = A.reaction_regression_fit_summary(spark, folder).first()
    assert r.n == n
    assert r.r2 == pytest.approx(r2, rel=1e-7)
    assert r.adj_r2 == pytest.approx(1 - (n - 1) / (n - k) * (1 - r2), rel=1e-7)
    assert r.f == pytest.approx(f, rel=1e-7)
    assert r.f_p == pytest.approx(f_upper(f, k - 1, n - k), abs=1e-9)
    assert r.log_lik == pytest.approx(ll, rel=1e-9)
    assert r.aic == pytest.approx(2 * k - 2 * ll, rel=1e-9)
    assert r.bic == pytest.approx(k * math.log(n) - 2 * ll, rel=1e-9)
    assert r.skew == pytest.approx(skew, rel=1e-6)
    assert r.kurtosis == pytest.approx(kurt, rel=1e-6)
    assert r.jb == pytest.approx(jb, rel=1e-6)
    assert r.jb_p == pytest.approx(math.exp(-jb / 2), rel=1e-6, abs=1e-300)
    assert r.durbin_watson == pytest.approx(dw, rel=1e-9)
    assert r.cond_no == pytest.approx(math.sqrt(eig.max() / eig.min()), rel=1e-6)


def test_durbin_watson_ties_and_hot_key(spark):
    """Ties on the order key are taken by residual; a key on most rows costs one row."""
    from pvcohort.operators.models import durbin_watson

    rows = [("k%03d" % i, float((i * 7) % 5) - 2.0) for i in range(40)]
    rows += [("hot", 1.5)] * 500 + [("hot", -0.5)] * 300 + [("hot", 4.0)]
    df = spark.createDataFrame(rows, "primaryid string, residual double")
    ordered = sorted(rows)
    e = np.array([r[1] for r in ordered])
    expect = float(np.sum(np.diff(e) ** 2)) / float(e @ e)
    for parts in (1, 3, 8):
        assert durbin_watson(df, "primaryid", parts) == pytest.approx(expect, rel=1e-12)
