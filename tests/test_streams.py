import os
import tempfile

import pyarrow.parquet as pq
import pytest
from compare import assert_same_rows, rows_of
from pyspark.sql import functions as F

from pvcohort.operators import summaries as S
from pvcohort.plans import streams
from pvcohort.plans.build import case_cohort, cohort_steps, shared_cohort
from pvcohort.sources import extract as X
from pvcohort.streaming import cohort_stream


def _chunked_copy(src_folder, dst_folder, tables, chunks, upto):
    """Copy each table as ``chunks`` shuffled Parquet parts; only parts < ``upto`` land."""
    for t in tables:
        table = pq.read_table(os.path.join(src_folder, f"{t}.parquet"))
        n = table.num_rows
        order = sorted(range(n), key=lambda i: (i * 7919) % n)   # a fixed shuffle
        d = os.path.join(dst_folder, f"{t}.parquet")
        os.makedirs(d, exist_ok=True)
        for k in range(min(upto, chunks)):
            idx = order[k * n // chunks:(k + 1) * n // chunks]
            pq.write_table(table.take(idx), os.path.join(d, f"part-{k:03d}.parquet"))


@pytest.fixture()
def landing():
    return tempfile.mkdtemp(prefix="pvcohort-landing-")


@pytest.fixture(params=[None, "1", "2"], ids=["default", "merge-every-batch", "merge-every-2"])
def compact_every(request, spark):
    if request.param is not None:
        spark.conf.set("pvcohort.stream.compactEvery", request.param)
    yield request.param
    spark.conf.unset("pvcohort.stream.compactEvery")


def test_stream_cohort_restart_equals_batch(spark, sf001, landing, compact_every):
    tables = ["report_demo", "report_drug", "report_reac"]
    _chunked_copy(sf001, landing, tables, 4, 2)
    streams.stream_case_cohort(spark, landing, files_per_trigger=1)
    _chunked_copy(sf001, landing, tables, 4, 4)          # the rest lands after a stop
    got = streams.stream_case_cohort(spark, landing, files_per_trigger=1)
    assert_same_rows(rows_of(got), rows_of(case_cohort(spark, sf001)))
    again = streams.stream_case_cohort(spark, landing)   # a rerun adds nothing
    assert again.count() == got.count()
    if compact_every is not None:
        root = streams._locations(spark, landing, "reports")[0]
        merged = os.listdir(os.path.join(root, "state_merged", "exposure_parts"))
        assert len(merged) >= 4 // int(compact_every)
    rates = streams.stream_nausea_rate_by_drug(spark, landing, files_per_trigger=2)
    assert_same_rows(rows_of(rates), rows_of(S.event_rate(case_cohort(spark, sf001), "drugname", "nausea_binary")))


def test_stream_top_terms_equals_batch(spark, sf001, landing, compact_every):
    _chunked_copy(sf001, landing, ["report_drug", "report_reac"], 3, 3)
    got = streams.stream_target_top_reaction_terms(spark, landing, files_per_trigger=1)
    exp = S.top_k(cohort_steps(spark, sf001).reactions, "pt", 20, "n")
    assert_same_rows(rows_of(got), rows_of(exp))


def test_stream_parse_headers_late(spark, sf001, landing):
    _chunked_copy(sf001, landing, ["extract_lines"], 5, 3)
    streams.stream_parse_extract_lines(spark, landing, files_per_trigger=1)
    _chunked_copy(sf001, landing, ["extract_lines"], 5, 5)
    got = streams.stream_parse_extract_lines(spark, landing, files_per_trigger=1)
    lines = spark.read.parquet(os.path.join(sf001, "extract_lines.parquet"))
    exp = X.parse_extract_lines(lines)
    def key(r):
        return (r[1], r[2])

    assert sorted(((r[0], r[1], r[2], sorted(r[3].items(), key=str)) for r in rows_of(got)), key=key) == \
        sorted(((r[0], r[1], r[2], sorted(r[3].items(), key=str)) for r in rows_of(exp)), key=key)


def _land(folder, table, part, rows, columns):
    import pyarrow as pa

    d = os.path.join(folder, f"{table}.parquet")
    os.makedirs(d, exist_ok=True)
    data = {c: [r.get(c) for r in rows] for c in columns}
    pq.write_table(pa.table(data, schema=pa.schema([(c, pa.string()) for c in columns])),
                   os.path.join(d, f"part-{part:03d}.parquet"))


DEMO = ["primaryid", "caseid", "age", "age_cod", "wt", "wt_cod", "sex", "occr_country", "reporter_country"]
DRUG = ["primaryid", "role_cod", "drugname", "dose_amt", "dose_unit"]
REAC = ["primaryid", "pt"]


def _demo(pid, age="50"):
    return {"primaryid": pid, "caseid": "c" + pid, "age": age, "age_cod": "YR", "wt": "80", "wt_cod": "KG",
            "sex": "F", "occr_country": "US"}


def test_stream_retracts_reports_a_later_line_disqualifies(spark, landing):
    # Small made-up reports: "1" gains a second PS line in the second batch and leaves; "2"
    # gains NAUSEA later; "3" has a repeated demographics line; "4" never gets a term.
    _land(landing, "report_demo", 0, [_demo("1"), _demo("2"), _demo("3"), _demo("3"), _demo("4")], DEMO)
    _land(landing, "report_drug", 0, [
        {"primaryid": "1", "role_cod": "PS", "drugname": "OZEMPIC", "dose_amt": "1", "dose_unit": "MG"},
        {"primaryid": "2", "role_cod": "ps ", "drugname": "trulicity", "dose_amt": "1.5", "dose_unit": "MG"},
        {"primaryid": "3", "role_cod": "PS", "drugname": "OZEMPIC", "dose_amt": "250", "dose_unit": "MCG"},
        {"primaryid": "4", "role_cod": "PS", "drugname": "MOUNJARO", "dose_amt": "5", "dose_unit": "MG"},
    ], DRUG)
    _land(landing, "report_reac", 0, [{"primaryid": "1", "pt": "NAUSEA"}, {"primaryid": "2", "pt": "HEADACHE"},
                                      {"primaryid": "3", "pt": "nausea"}, {"primaryid": "3", "pt": "NAUSEA "},
                                      {"primaryid": "4", "pt": "  "}], REAC)
    first = streams.stream_case_cohort(spark, landing, files_per_trigger=1)
    assert sorted(r.primaryid for r in first.collect()) == ["1", "2", "3", "3"]
    _land(landing, "report_demo", 1, [], DEMO)
    _land(landing, "report_drug", 1, [
        {"primaryid": "1", "role_cod": "PS", "drugname": "ASPIRIN", "dose_amt": None, "dose_unit": None},
        {"primaryid": "2", "role_cod": "C", "drugname": "ASPIRIN", "dose_amt": None, "dose_unit": None},
    ], DRUG)
    _land(landing, "report_reac", 1, [{"primaryid": "2", "pt": "NAUSEA"}], REAC)
    got = {(r.primaryid, r.drugname, r.num_concomitant_drugs, r.num_reactions, r.nausea_binary)
           for r in streams.stream_case_cohort(spark, landing, files_per_trigger=1).collect()}
    assert got == {("2", "TRULICITY", 1, 2, 1), ("3", "OZEMPIC", 0, 1, 1)}
    rates = {(r.drugname, r.total_cases, r.nausea_cases)
             for r in streams.stream_nausea_rate_by_drug(spark, landing).collect()}
    assert rates == {("TRULICITY", 1, 1), ("OZEMPIC", 2, 2)}
    terms = {(r.pt, r.n) for r in streams.stream_target_top_reaction_terms(spark, landing).collect()}
    assert terms == {("NAUSEA", 2), ("HEADACHE", 1)}


def test_results_start_and_end_empty_like_the_batch_jobs(spark, landing):
    # A made-up report that is complete only after the second batch and disqualified by the third.
    suspect = {"primaryid": "1", "role_cod": "PS", "drugname": "OZEMPIC", "dose_amt": "1", "dose_unit": "MG"}
    steps = [([_demo("1")], [suspect], [], 0), ([], [], [{"primaryid": "1", "pt": "NAUSEA"}], 1),
             ([], [{**suspect, "drugname": "ASPIRIN"}], [], 0)]
    for part, (demo, drug, reac, rows) in enumerate(steps):
        _land(landing, "report_demo", part, demo, DEMO)
        _land(landing, "report_drug", part, drug, DRUG)
        _land(landing, "report_reac", part, reac, REAC)
        assert streams.stream_case_cohort(spark, landing).count() == rows
        assert streams.stream_nausea_rate_by_drug(spark, landing).count() == rows
        assert streams.stream_target_top_reaction_terms(spark, landing).count() == rows
        # The jobs that share one cohort see every change of the tables too.
        assert shared_cohort(spark, landing).count() == case_cohort(spark, landing).count() == rows


def _tasks_with_rows(df):
    return df.select(F.spark_partition_id()).distinct().count()


def test_large_batches_are_derived_in_bounded_shares(spark, sf001, landing, monkeypatch):
    monkeypatch.setattr(cohort_stream, "TASK_BYTES", 3 << 10)
    monkeypatch.setattr(cohort_stream, "FEW_KEYS_BYTES", 0)
    _chunked_copy(sf001, landing, ["report_demo", "report_drug", "report_reac"], 2, 2)
    got = streams.stream_case_cohort(spark, landing, files_per_trigger=1)
    assert_same_rows(rows_of(got), rows_of(case_cohort(spark, sf001)))
    state = cohort_stream.CohortState(spark, streams._locations(spark, landing, "reports")[0])
    shuffled = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for batch in (0, 1):
        assert _tasks_with_rows(state.reactions(batch, state.touched_keys(batch))) > shuffled
    assert _tasks_with_rows(got) > shuffled
