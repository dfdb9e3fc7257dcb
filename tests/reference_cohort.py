"""The cohort steps in plain Python, one report at a time, as tables for DuckDB."""

import re
from collections import defaultdict

import pyarrow as pa

TO_YEARS = {"YR": lambda v: v, "MON": lambda v: v / 12, "WK": lambda v: v / 52, "DY": lambda v: v / 365, "DEC": lambda v: v * 10}
TO_KG = {"KG": lambda v: v, "LB": lambda v: v * 0.453592, "LBS": lambda v: v * 0.453592}
TO_MG = {"MG": lambda v: v, "G": lambda v: v * 1000, "MCG": lambda v: v / 1000, "UG": lambda v: v / 1000}
DOSES = {"OZEMPIC": (0.25, 2), "TRULICITY": (0.75, 4.5), "MOUNJARO": (2.5, 15)}
EVENTS = ("NAUSEA", "VOMITING", "DIARRHOEA")

DEMOGRAPHICS = pa.schema([("primaryid", pa.string()), ("caseid", pa.string()), ("age_years", pa.float64()),
                          ("weight_kg", pa.float64()), ("sex", pa.string()), ("country", pa.string())])
EXPOSURES = pa.schema([("primaryid", pa.string()), ("drugname", pa.string()), ("dose_mg", pa.float64()),
                       ("num_concomitant_drugs", pa.int64())])
REACTIONS = pa.schema([("primaryid", pa.string()), ("pt", pa.string())])
COUNTS = pa.schema([("primaryid", pa.string()), ("num_reactions", pa.int64())])
COHORT = pa.schema([*[DEMOGRAPHICS.field(i) for i in (0, 1)], *[EXPOSURES.field(i) for i in (1, 2, 3)],
                    *[DEMOGRAPHICS.field(i) for i in (2, 3, 4, 5)], ("num_reactions", pa.int64()),
                    *[(f"{e.lower()}_binary", pa.int32()) for e in EVENTS]])
REJECTS = pa.schema([("primaryid", pa.string()), ("caseid", pa.string()), ("src_file", pa.string()), ("reason", pa.string())])


def code(text):
    return None if text is None else text.strip(" ").upper()


def measure(text, unit, table):
    """The number in its standard unit; None for an unknown unit or anything but a decimal literal."""
    digits = (text or "").strip(" ")
    plain = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", digits, re.ASCII)
    return table[code(unit)](float(digits)) if plain and code(unit) in table else None


def first_fault(primaryid, caseid, age, weight, sex):
    """The first rule that a demographics line breaks."""
    if None in (primaryid, caseid):
        return "missing_id"
    if age is None or not 0 <= age <= 120:
        return "age"
    if weight is not None and not 20 <= weight <= 300:
        return "weight"
    return None if sex in ("M", "F") else "sex"


def cohort_tables(con):
    """Arrow tables by name, from the raw tables that ``con`` has as views."""
    people, rejects = [], []
    for pid, case, age, age_cod, wt, wt_cod, sex, *countries, file in con.execute(
            "SELECT primaryid, caseid, age, age_cod, wt, wt_cod, sex, occr_country, reporter_country, src_file FROM report_demo").fetchall():
        years, kilos = measure(age, age_cod, TO_YEARS), measure(wt, wt_cod, TO_KG)
        fault = first_fault(pid, case, years, kilos, code(sex))
        if fault:
            rejects.append((pid, case, file, fault))
        else:
            people.append((pid, case, years, kilos, code(sex), next((code(c) for c in countries if code(c)), None)))

    lines = defaultdict(list)
    for pid, *drug in con.execute("SELECT primaryid, role_cod, drugname, dose_amt, dose_unit FROM report_drug").fetchall():
        if pid is not None:
            lines[pid].append((code(drug[0]), code(drug[1]), measure(drug[2], drug[3], TO_MG)))
    converted, exposures = [], {}
    for pid, drugs in lines.items():
        suspects = [d for d in drugs if d[0] == "PS"]
        if len(suspects) == 1 and suspects[0][1] in DOSES:
            _, name, dose = suspects[0]
            others, (low, high) = sum(d[0] not in (None, "PS") for d in drugs), DOSES[name]
            converted.append((pid, name, dose, others))
            exposures[pid] = (name, dose if dose is not None and low <= dose <= high else None, others)

    terms = defaultdict(set)
    for pid, term in con.execute("SELECT primaryid, pt FROM report_reac").fetchall():
        if pid in exposures and code(term):
            terms[pid].add(code(term))
    cohort = [(pid, case, *exposures[pid], years, kilos, sex, country, len(terms[pid]), *(int(e in terms[pid]) for e in EVENTS))
              for pid, case, years, kilos, sex, country in people if pid in exposures and terms.get(pid)]
    found = {
        "demographics": (people, DEMOGRAPHICS), "demographics_rejects": (rejects, REJECTS),
        "converted_exposures": (converted, EXPOSURES), "exposures": ([(p, *e) for p, e in exposures.items()], EXPOSURES),
        "reactions": ([(p, t) for p, ts in terms.items() for t in ts], REACTIONS),
        "reaction_counts": ([(p, len(ts)) for p, ts in terms.items() if ts], COUNTS), "cohort": (cohort, COHORT),
    }
    return {name: pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(schema), schema)], schema=schema)
            for name, (rows, schema) in found.items()}
