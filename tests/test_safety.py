"""Signals, duplicate cases and adjusted odds against plain Python."""

import math
from collections import defaultdict

import numpy as np
import pytest
from compare import assert_same_rows, rows_of

from pvcohort.operators.logistic import logistic_coefficients
from pvcohort.operators.models import UndefinedModel
from pvcohort.operators.signals import disproportionality, matching_cases
from pvcohort.plans import safety

DRUG = "primaryid string, role_cod string, drugname string"
REAC = "primaryid string, pt string"


def code(text):
    return (text or "").strip(" ").upper()


def signals_brute(drugs, terms):
    suspects, reactions = defaultdict(list), defaultdict(set)
    for pid, role, name in drugs:
        if pid is not None and code(role) == "PS":
            suspects[pid].append(code(name))
    for pid, pt in terms:
        if pid is not None and code(pt):
            reactions[pid].add(code(pt))
    kept = {p: d[0] for p, d in suspects.items() if len(d) == 1 and d[0] and reactions.get(p)}
    out = {}
    for drug, pt in {(d, t) for p, d in kept.items() for t in reactions[p]}:
        a, b, c, d = (sum((x == drug) == with_drug and (pt in reactions[p]) == with_term for p, x in kept.items())
                      for with_drug, with_term in ((True, True), (True, False), (False, True), (False, False)))
        ror = a * d / (b * c) if b and c and d else None
        half = 1.959963984540054 * math.sqrt(1 / a + 1 / b + 1 / c + 1 / d) if ror else None
        out[drug, pt] = (a, b, c, d, (a / (a + b)) / (c / (c + d)) if c else None, ror,
                         ror and math.exp(math.log(ror) - half), ror and math.exp(math.log(ror) + half))
    return out


def test_signals_match_a_count_over_all_reports(spark):
    rng = np.random.default_rng(4)
    drugs = [(str(i), "PS", ["A", " b", "C "][rng.integers(3)]) for i in range(60)]
    drugs += [("1", "PS", "A"), ("2", "SS", "B"), (None, "PS", "A"), ("70", "ps ", None), ("71", "PS", " "), ("72", None, "A")]
    terms = [(str(rng.integers(0, 75)), ["rash", "RASH ", "Fever", "pain", "", None][rng.integers(6)]) for _ in range(150)]
    terms += [(None, "rash"), ("5", "only once")]
    got = disproportionality(spark.createDataFrame(drugs, DRUG), spark.createDataFrame(terms, REAC))
    assert_same_rows(rows_of(got), [(*k, *v) for k, v in signals_brute(drugs, terms).items()], digits=9)


def test_signals_of_empty_tables_and_of_a_single_drug(spark):
    assert disproportionality(spark.createDataFrame([], DRUG), spark.createDataFrame([], REAC)).count() == 0
    one = disproportionality(spark.createDataFrame([("1", "PS", "A")], DRUG), spark.createDataFrame([("1", "X")], REAC)).collect()
    assert [tuple(r) for r in one] == [("A", "X", 1, 0, 0, 0, None, None, None, None)]


def test_matching_cases(spark):
    people = [("1", "c1", "20250101", "US"), ("2", "c2", "20250101", "US"), ("2", "c2", "20250101", "US"),
              ("3", "c1", "20250101", "US"), ("4", "c4", None, "US"), ("5", "c5", "20250101", "US"), ("6", "c6", "20250101", None)]
    drugs = [(p, "PS", d) for p in "123456" for d in ("B", " a ")] + [("5", "PS", "C"), ("1", "SS", "Z"), ("2", "PS", "")]
    terms = [(p, t) for p in "123456" for t in ("Pain", "pain ", "Fever")]
    got = matching_cases(spark.createDataFrame(people, "primaryid string, caseid string, event_dt string, country string"),
                         spark.createDataFrame(drugs, DRUG), spark.createDataFrame(terms, REAC), ["event_dt", "country"])
    assert [tuple(r) for r in got.collect()] == [("20250101", "US", ["A", "B"], ["FEVER", "PAIN"], ["c1", "c2"], 2)]


def test_adjusted_odds_match_newton_in_numpy(spark, sf01, duck):
    rows = duck(sf01).execute("SELECT nausea_binary, drugname, sex, age_years, num_concomitant_drugs FROM cohort").fetchall()
    x = np.array([[1, d == "OZEMPIC", d == "TRULICITY", s == "M", a, n] for _, d, s, a, n in rows], float)
    y, beta = np.array([r[0] for r in rows], float), np.zeros(6)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        information = x.T @ (x * (p * (1 - p))[:, None])
        beta += np.linalg.solve(information, x.T @ (y - p))
    got = safety.nausea_adjusted_odds(spark, sf01).collect()
    assert [r.term for r in got] == ["Intercept", "drug_OZEMPIC", "drug_TRULICITY", "sex_M", "age_years", "num_concomitant_drugs"]
    error = np.sqrt(np.diag(np.linalg.inv(information)))
    assert [r.estimate for r in got] == pytest.approx(beta, abs=1e-10)
    assert [r.std_error for r in got] == pytest.approx(error, rel=1e-8)
    assert [r.p for r in got] == pytest.approx([math.erfc(abs(b / s) / math.sqrt(2)) for b, s in zip(beta, error)], rel=1e-6)
    assert [r.ci_high for r in got] == pytest.approx(np.exp(beta + 1.959963984540054 * error), rel=1e-8)


def test_separated_outcomes_are_refused(spark):
    df = spark.createDataFrame([(int(i > 9), float(i)) for i in range(20)], "y int, x double")
    with pytest.raises(UndefinedModel, match="no finite maximum"):
        logistic_coefficients(df, "y", {"x": df.x})
