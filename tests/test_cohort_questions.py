"""Jobs over the whole cohort and all drugs against plain Python and numpy."""

import math
from collections import Counter, defaultdict
from statistics import NormalDist

import numpy as np
import pytest
from compare import assert_same_rows, rows_of
from pyspark.sql import functions as F
from reference_cohort import code

from pvcohort.functions.distributions import chi2_sf, f_sf
from pvcohort.operators.missing_predictor import regression_with_missing
from pvcohort.operators.models import UndefinedModel
from pvcohort.operators.signals import interactions, signals_by_quarter
from pvcohort.plans import analyses, reports, safety

TARGETS = ("MOUNJARO", "OZEMPIC", "TRULICITY")


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def rows(con, sql):
    return con.execute(sql).fetchall()


def test_attrition_names_the_first_reason(spark, duck, folder):
    con = duck(folder)
    known = {r[0] for r in rows(con, "SELECT primaryid FROM report_demo")}
    usable, terms, kept = ({r[0] for r in rows(con, f"SELECT primaryid FROM {t}")} for t in ("demographics", "reactions", "cohort"))
    suspects = defaultdict(list)
    for pid, role, name in rows(con, "SELECT primaryid, role_cod, drugname FROM report_drug"):
        if pid is not None and code(role) == "PS":
            suspects[pid].append(code(name) or "")
    want = []
    for pid, names in suspects.items():
        found = sorted({t for n in names for t in TARGETS if t in n.split(" ")})
        if found:
            outcome = ("several_suspects" if len(names) > 1 else "other_name" if names[0] not in TARGETS else "no_demographics" if pid not in known
                       else "demographics" if pid not in usable else "no_reactions" if pid not in terms else "kept")
            want.append((pid, found, outcome))
    got = rows_of(reports.cohort_attrition(spark, folder))
    assert_same_rows(got, want)
    assert {r[0] for r in got if r[2] == "kept"} == kept


def test_rank_tests(spark, duck, folder):
    want = []
    for measure in ("age_years", "weight_kg", "num_reactions"):
        data = rows(duck(folder), f"SELECT drugname, {measure} FROM cohort WHERE {measure} IS NOT NULL")
        values, n = sorted(v for _, v in data), len(data)
        place = defaultdict(list)
        for i, v in enumerate(values, 1):
            place[v].append(i)
        rank = {v: sum(p) / len(p) for v, p in place.items()}
        of = defaultdict(list)
        for d, v in data:
            of[d].append(rank[v])
        v = sum((rank[x] - (n + 1) / 2) ** 2 for x in values) / (n - 1)
        mean = {d: sum(r) / len(r) for d, r in of.items()}
        h = sum(len(r) * (mean[d] - (n + 1) / 2) ** 2 for d, r in of.items()) / v
        p = spark.range(1).select(chi2_sf(F.lit(h), F.lit(len(of) - 1.0))).first()[0]
        want.append((measure, "all", n, h, p))
        names = sorted(of)
        for i, a in enumerate(names):
            for b in names[i + 1:]:
                z = (mean[b] - mean[a]) / math.sqrt(v * (1 / len(of[a]) + 1 / len(of[b])))
                want.append((measure, f"{a}-{b}", len(of[a]) + len(of[b]), z, min(1, math.erfc(abs(z) / math.sqrt(2)) * len(names) * (len(names) - 1) / 2)))
    assert_same_rows(rows_of(analyses.rank_tests_by_drug(spark, folder)), want)


def test_comedication_effects(spark, duck, folder):
    con = duck(folder)
    taken = defaultdict(set)
    for pid, role, name in rows(con, "SELECT primaryid, role_cod, drugname FROM report_drug"):
        if code(role) not in (None, "PS") and code(name):
            taken[pid].add(code(name))
    data = rows(con, "SELECT primaryid, drugname, sex, age_years, num_reactions FROM cohort")
    names = sorted({n for pid, own, *_ in data for n in taken[pid] - {own}})
    x = np.zeros((len(data), 5 + len(names)))
    at = {n: i for i, n in enumerate(names, 5)}
    for row, (pid, own, sex, age, _) in zip(x, data):
        row[:5] = 1, own == "OZEMPIC", own == "TRULICITY", sex == "M", age
        row[[at[n] for n in taken[pid] - {own}]] = 1
    effects = np.linalg.solve(x.T @ x + np.diag([0] * 5 + [1] * len(names)), x.T @ np.array([r[4] for r in data], float))[5:]
    got = {r.comedication: r for r in safety.comedication_effects(spark, folder).collect()}
    assert sorted(got) == names
    assert max(abs(got[n].effect - e) for n, e in zip(names, effects)) < 1e-8
    assert [got[n].n_cases for n in names] == x[:, 5:].sum(0).astype(int).tolist()


def test_anova_over_all_drugs_and_countries(spark, duck, folder):
    con = duck(folder)
    suspects, terms = defaultdict(list), defaultdict(set)
    for pid, role, name in rows(con, "SELECT primaryid, role_cod, drugname FROM report_drug"):
        if code(role) == "PS":
            suspects[pid].append(code(name))
    for pid, pt in rows(con, "SELECT primaryid, pt FROM report_reac"):
        if code(pt):
            terms[pid].add(code(pt))
    data = [(suspects[p][0], c, len(terms[p])) for p, c in rows(con, "SELECT primaryid, country FROM demographics WHERE country IS NOT NULL")
            if len(suspects[p]) == 1 and suspects[p][0] and terms[p]]
    y = np.array([r[2] for r in data], float)
    drug, country = (np.array([[r[i] == level for level in sorted({s[i] for s in data})] for r in data], float) for i in (0, 1))

    def fit(x):
        beta, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
        return ((y - x @ beta) ** 2).sum(), rank
    (full, k), (rd, kd), (rc, kc) = (fit(x) for x in (np.hstack([drug, country]), drug, country))
    got = {r.term: r for r in safety.reactions_anova_all_drugs(spark, folder).collect()}
    for term, ss, df in (("drugname", rc - full, k - kc), ("country", rd - full, k - kd), ("Residual", full, len(y) - k)):
        assert got[term].df == df and got[term].sum_sq == pytest.approx(ss, rel=1e-7, abs=1e-7)
    r = got["country"]
    assert r.p == pytest.approx(spark.range(1).select(f_sf(F.lit(r.sum_sq / r.df / (full / (len(y) - k))), F.lit(r.df), F.lit(float(len(y) - k)))).first()[0], abs=1e-8)


def test_missing_predictor_maximises_the_likelihood(spark):
    """Estimates and errors from the likelihood itself: a flat slope and the inverse of its numerical curvature."""
    rng = np.random.default_rng(6)
    n = 400
    x = np.column_stack([np.ones(n), rng.normal(size=n)])
    w = 1 + 0.5 * x[:, 1] + rng.normal(size=n)
    y = 2 - x[:, 1] + 0.7 * w + rng.normal(size=n)
    missing = rng.random(n) < 0.6
    df = spark.createDataFrame([(float(a), float(b), None if m else float(c)) for a, b, c, m in zip(y, x[:, 1], w, missing)], "y double, x double, w double")
    got = regression_with_missing(df, "y", {"x": df.x}, "w").collect()
    beta = np.array([r.estimate for r in got])  # Intercept, x, w

    def loss(t):
        m, b, g, tau, sigma = t[:2], t[2:4], t[4], math.exp(t[5]), math.exp(t[6])
        mean = x @ m
        full = ((w - mean) ** 2 / tau + (y - x @ b - g * w) ** 2 / sigma + math.log(tau) + math.log(sigma))[~missing].sum()
        total = sigma + g * g * tau
        return (full + ((y - x @ b - g * mean) ** 2 / total + math.log(total))[missing].sum()) / 2

    def slope(t, h=1e-5):
        return np.array([(loss(t + h * e) - loss(t - h * e)) / (2 * h) for e in np.eye(7)])

    t = np.array([1, 0.5, 2, -1, 0.7, 0.0, 0.0])
    for _ in range(40):
        curve = np.array([(slope(t + 1e-4 * e) - slope(t - 1e-4 * e)) / 2e-4 for e in np.eye(7)])
        t = t - np.linalg.solve(curve, slope(t))
    assert np.allclose(beta, t[2:5], atol=1e-5)
    assert np.allclose([r.std_error for r in got], np.sqrt(np.diag(np.linalg.inv(curve)))[2:5], rtol=1e-3)
    with pytest.raises(UndefinedModel):
        regression_with_missing(df.where("w IS NULL"), "y", {"x": df.x}, "w")


def test_regression_of_all_cases(spark, sf01):
    got = {r.term: r for r in analyses.reaction_regression_all_cases(spark, sf01).collect()}
    complete = {r.term: r for r in analyses.reaction_count_regression(spark, sf01).collect()}
    assert {t: r.complete_estimate for t, r in got.items()} == {t: r.estimate for t, r in complete.items()}
    assert got["age_years"].std_error < complete["age_years"].std_error


def random_reports(rng, n=250):
    """Made-up drug and reaction lines over few names."""
    drugs = [(str(rng.integers(n)), ["PS", "C", "ps ", None][rng.integers(4)], ["A", "b ", "C", " d", "", None][rng.integers(6)]) for _ in range(3 * n)]
    return drugs, [(str(rng.integers(n)), ["x", "Y ", "z", "", None][rng.integers(5)]) for _ in range(2 * n)]


def test_interactions(spark):
    drugs, terms = random_reports(np.random.default_rng(1))
    d, t = defaultdict(set), defaultdict(set)
    for store, lines in ((d, [(p, n) for p, _, n in drugs]), (t, terms)):
        for p, name in lines:
            if code(name):
                store[p].add(code(name))
    reports_ = [(d[p], t[p]) for p in d if t.get(p)]
    want, z = [], NormalDist().inv_cdf(0.975)
    for target in ("A", "B"):
        for other, pt in {(o, x) for ds, ts in reports_ if target in ds for o in ds - {target} for x in ts}:
            def count(a, b, term=None):
                return sum((target in ds) == a and (other in ds) == b and (term is None or term in ts) for ds, ts in reports_)
            p = {k: count(*k, pt) / count(*k) if count(*k) else 0 for k in ((False, False), (True, False), (False, True))}
            n, both = count(True, True, pt), count(True, True)
            if 1 in p.values():
                expected = both
            else:
                o00, o10, o01 = (v / (1 - v) for v in p.values())
                expected = both * (1 - 1 / (max(o00, o10) + max(o00, o01) - o00 + 1))
            omega = math.log2((n + 0.5) / (expected + 0.5))
            if n:
                want.append((target, other, pt, n, both, float(expected), omega, omega - z / (math.log(2) * math.sqrt(n))))
    got = interactions(spark.createDataFrame(drugs, "primaryid string, role_cod string, drugname string"), spark.createDataFrame(terms, "primaryid string, pt string"), ["A", "B"])
    assert len(want) > 10
    assert_same_rows(rows_of(got), want)


def test_signals_by_quarter(spark):
    rng = np.random.default_rng(12)
    drugs = [(str(i), "PS", "A" if i % 3 == 0 else "B" if i % 3 == 1 else f"D{i % 5}") for i in range(200)]
    terms = [(str(i), "x" if rng.random() < (0.7 if i % 3 == 0 else 0.15) else "y") for i in range(200) for _ in range(2)]
    demo = [(str(i), None if i % 41 == 0 else f"c{i // 2 if i % 4 else i}", f"2025{rng.integers(1, 9)}", f"DEMO25Q{rng.integers(1, 5)}.txt") for i in range(200) for _ in range(1 + i % 2)]
    history, quarters = {}, sorted({f[4:8] for *_, f in demo})
    pts = defaultdict(set)
    for p, t in terms:
        pts[p].add(t.upper())
    for q in quarters:
        newest = {}
        for p, c, date, f in demo:
            if c and f[4:8] <= q:
                newest[c] = max(newest.get(c, ("", "")), (date, p))
        now = {p for _, p in newest.values()}
        pairs = Counter((d, t) for p, _, d in drugs if p in now for t in pts[p])
        of_drug, of_term, n = Counter(d for p, _, d in drugs if p in now), Counter(t for p in now for t in pts[p]), len(now)
        for (drug, pt), a in pairs.items():
            b, c = of_drug[drug] - a, of_term[pt] - a
            d = n - a - b - c
            low = (a + b) * (c + d) * (a + c) * (b + d)
            chi2 = n * max(0, abs(a * d - b * c) - n / 2) ** 2 / low if low else None
            prr = a / (a + b) / (c / (c + d)) if c else None
            if a >= 3 and chi2 and chi2 >= 4 and (not c or prr >= 2):
                history.setdefault((drug, pt), []).append((q, a, prr, chi2))
    want = [(*pair, *h[0], h[-1][0] == quarters[-1]) for pair, h in history.items()]
    got = signals_by_quarter(spark.createDataFrame(demo, "primaryid string, caseid string, fda_dt string, src_file string"),
                             spark.createDataFrame(drugs, "primaryid string, role_cod string, drugname string"), spark.createDataFrame(terms, "primaryid string, pt string"))
    assert want
    assert_same_rows(rows_of(got), want)


def test_labels(spark, sf001):
    got = {(r.section, r.item, r.statistic): r.label for r in reports.report_labels(spark, sf001).collect()}
    for r in reports.weight_describe_by_drug(spark, sf001).collect():
        assert got["weight", r.drugname, "count"] == str(r["count"]) and float(got["weight", r.drugname, "mean"]) == pytest.approx(r["mean"], abs=6e-4)
    for r in reports.nausea_percent_by_drug_levels(spark, sf001).collect():
        assert got["nausea", r.drugname, "percent"] == (None if r.percent is None else f"{r.percent:.1f}%")
    assert len([k for k in got if k[0] == "events"]) == 10
    assert {k[1:]: v for k, v in got.items() if k[0] == "cases"} == {(r.drugname, "n"): str(r.n) for r in reports.cases_per_drug(spark, sf001).collect()}
