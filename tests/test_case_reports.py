"""Per-case reduction, interval estimates, sketches and the one-sample report against
brute-force Python over the cohort built by the reference SQL."""

import math
import os
from collections import defaultdict

import numpy as np
import pytest

from pvcohort.plans import analyses as A
from pvcohort.plans import reports as R


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root, duck):
    folder = os.path.join(data_root, request.param)
    con = duck(folder)
    cur = con.execute("SELECT * FROM cohort")
    cols = [d[0] for d in cur.description]
    cohort = [dict(zip(cols, r)) for r in cur.fetchall()]
    demo = con.execute("SELECT primaryid, caseversion, fda_dt FROM report_demo WHERE primaryid IS NOT NULL").fetchall()
    return folder, cols, cohort, demo


def _nulls_low(v):
    return (0,) if v is None else (1, v)


def test_latest_version_per_case_matches_brute_force(spark, case):
    folder, cols, cohort, demo = case
    version, fda = {}, {}
    for pid, ver, dt in demo:
        v = int(ver.strip()) if ver is not None and ver.strip().lstrip("+-").isdigit() else None
        if v is not None:
            version[pid] = max(version.get(pid, v), v)
        if dt is not None:
            fda[pid] = max(fda.get(pid, dt), dt)
    best = {}
    for row in cohort:
        pid = row["primaryid"]
        key = (version.get(pid, -1), fda.get(pid, ""), pid, tuple(_nulls_low(row[c]) for c in cols))
        if row["caseid"] not in best or key > best[row["caseid"]][0]:
            best[row["caseid"]] = (key, row)
    exp = sorted((tuple(r[c] for c in cols) for _, r in best.values()), key=repr)
    got_df = R.latest_version_per_case(spark, folder)
    assert got_df.columns == cols
    got = sorted((tuple(r) for r in got_df.collect()), key=repr)
    assert len(got) == len(exp) == len({r["caseid"] for r in cohort})
    assert got == exp


def t_quantile_975(dof):
    """0.975 quantile of Student's t by bisection on a numerically integrated tail."""
    c = math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - 0.5 * math.log(dof * math.pi)

    def tail(t):
        x = np.linspace(t, t + 80.0, 200_001)
        y = np.exp(c - (dof + 1) / 2 * np.log1p(x * x / dof))
        h = x[1] - x[0]
        return h / 3.0 * (y[0] + y[-1] + 4.0 * y[1:-1:2].sum() + 2.0 * y[2:-1:2].sum())

    lo, hi = 0.0, 20.0
    for _ in range(60):
        mid = (lo + hi) / 2
        lo, hi = (mid, hi) if tail(mid) > 0.025 else (lo, mid)
    return (lo + hi) / 2


def test_weight_mean_ci_matches_numpy(spark, case):
    folder, _, cohort, _ = case
    groups = defaultdict(list)
    for r in cohort:
        if r["weight_kg"] is not None:
            groups[r["drugname"]].append(r["weight_kg"])
    got = {r.drugname: r for r in A.weight_mean_ci_by_drug(spark, folder).collect()}
    assert set(got) == set(groups)
    for g, values in groups.items():
        v = np.array(values)
        n, r = len(v), got[g]
        assert r.n == n and r.mean == pytest.approx(v.mean(), rel=1e-9)
        if n == 1:
            assert r.sd is None and r.se is None and r.ci_low is None and r.ci_high is None
            continue
        sd = v.std(ddof=1)
        se = sd / math.sqrt(n)
        q = t_quantile_975(n - 1)
        assert r.sd == pytest.approx(sd, rel=1e-9) and r.se == pytest.approx(se, rel=1e-9)
        assert r.ci_low == pytest.approx(v.mean() - q * se, rel=1e-6)
        assert r.ci_high == pytest.approx(v.mean() + q * se, rel=1e-6)


def test_sketches_stay_within_their_error(spark, case):
    folder, _, cohort, _ = case
    ages, cases, rows = defaultdict(list), defaultdict(set), defaultdict(int)
    for r in cohort:
        rows[r["drugname"]] += 1
        if r["age_years"] is not None:
            ages[r["drugname"]].append(r["age_years"])
        if r["caseid"] is not None:
            cases[r["drugname"]].add(r["caseid"])
    for r in R.approx_age_quartiles_by_drug(spark, folder).collect():
        v = sorted(ages[r.drugname])
        n = len(v)
        assert r.n == n
        for p, got in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            first = v.index(got) + 1
            last = n - v[::-1].index(got)
            assert first - 0.01 * n <= p * n <= last + 0.01 * n, (r.drugname, p, got)
    for r in R.approx_distinct_cases_by_drug(spark, folder).collect():
        exact = len(cases[r.drugname])
        assert r.row_count == rows[r.drugname]
        assert abs(r.approx_cases - exact) <= 0.05 * exact and r.approx_cases <= r.row_count


def test_one_sample_report_agrees_with_its_parts(spark, case):
    folder = case[0]
    report = {r.statistic: r for r in A.ozempic_age_report(spark, folder).orderBy("position").collect()}
    assert [r.position for r in report.values()] == list(range(1, 15))
    assert report["Drug group"].value_text == "Ozempic" and report["Drug group"].value_num is None
    assert report["Variable"].value_text == "age_years"
    assert report["Reference mean"].value_num == 60.0
    t = A.ozempic_age_t_test(spark, folder).first()
    d = A.ozempic_age_cohens_d(spark, folder).first()
    k2 = A.ozempic_age_normality_k2(spark, folder).first()
    pairs = [("Sample size", t.n), ("Sample mean", t.mean), ("Standard deviation", t.sd),
             ("Standard error", t.se), ("t-statistic", t.t), ("Degrees of freedom", t.df),
             ("p-value", t.p), ("Cohen's d", d.cohens_d), ("Normality test p-value", k2.p)]
    for name, value in pairs:
        assert report[name].value_num == pytest.approx(value, rel=1e-9), name
    q = t_quantile_975(t.df)
    assert report["95% CI lower"].value_num == pytest.approx(t.mean - q * t.se, rel=1e-6)
    assert report["95% CI upper"].value_num == pytest.approx(t.mean + q * t.se, rel=1e-6)


# Royston (1995) polynomial coefficients of the two extreme weights and of the
# log-normal p-value for n of 12 or more, in ascending powers.
ROYSTON_AN = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
ROYSTON_AN1 = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
ROYSTON_MU = (-1.5861, -0.31082, -0.083751, 0.0038915)
ROYSTON_LOG_SIGMA = (-0.4803, -0.082676, 0.0030302)


def _poly(c, x):
    return sum(ck * x ** k for k, ck in enumerate(c))


def shapiro_wilk_brute(values):
    from statistics import NormalDist

    x = np.sort(np.asarray(values, dtype=float))
    n = len(x)
    m = np.array([NormalDist().inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    s = float(m @ m)
    u = 1 / math.sqrt(n)
    an = m[-1] / math.sqrt(s) + _poly(ROYSTON_AN, u)
    an1 = m[-2] / math.sqrt(s) + _poly(ROYSTON_AN1, u)
    phi = (s - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an ** 2 - 2 * an1 ** 2)
    a = m / math.sqrt(phi)
    a[0], a[1], a[-2], a[-1] = -an, -an1, an1, an
    w = min(1.0, float(a @ x) ** 2 / float(((x - x.mean()) ** 2).sum()))
    ln = math.log(n)
    z = (math.log(1 - w) - _poly(ROYSTON_MU, ln)) / math.exp(_poly(ROYSTON_LOG_SIGMA, ln))
    return w, 1 - NormalDist().cdf(z)


def test_shapiro_wilk_sample_and_statistic(spark, case):
    """The first rows by (primaryid, age) per drug, then W and p as a sequential numpy pass."""
    from pvcohort.operators.inference import shapiro_wilk

    folder, _, cohort, _ = case
    rows = [(r["primaryid"], r["drugname"], r["age_years"]) for r in cohort
            if r["drugname"] in ("OZEMPIC", "TRULICITY") and r["age_years"] is not None]
    df = spark.createDataFrame(rows, "primaryid string, drugname string, age_years double")
    for max_n in (200, 5000):
        got = {r.drugname: r for r in shapiro_wilk(df, "age_years", ["drugname"], "primaryid", max_n).collect()}
        for drug in ("OZEMPIC", "TRULICITY"):
            sample = sorted((pid, age) for pid, d, age in rows if d == drug)[:max_n]
            w, p = shapiro_wilk_brute([age for _, age in sample])
            assert got[drug].n == len(sample)
            assert got[drug].w == pytest.approx(w, rel=1e-9)
            assert got[drug].p == pytest.approx(p, rel=1e-6, abs=1e-12)
