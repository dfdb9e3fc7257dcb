import os

import pyarrow.parquet as pq
import pytest

from pvcohort.plans import extracts
from pvcohort.sources import extract as X


def brute_force_parse(text):
    """Straightforward reading of the quoting rules, one line at a time."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j = i + 1
            while True:
                k = text.find('"', j)
                if k == -1:
                    return None
                if k + 1 == n or text[k + 1] == "$":
                    break
                j = k + 1
            fields.append(text[i + 1:k].replace('""', '"'))
            i = k + 1
            if i == n:
                return fields
            i += 1
        else:
            k = text.find("$", i)
            if k == -1:
                fields.append(text[i:])
                return fields
            fields.append(text[i:k])
            i = k + 1


def brute_force_results(path):
    t = pq.read_table(path).to_pylist()
    heads = {r["file_name"]: r["line"].removesuffix("\r").split("$") for r in t if r["line_no"] == 1}
    parsed, bad = {}, {}
    for r in t:
        if r["line_no"] <= 1:
            continue
        text = r["line"].removesuffix("\r")
        if text == "":
            continue
        head = heads[r["file_name"]]
        f = brute_force_parse(text)
        key = (r["file_name"], r["line_no"])
        if f is not None and len(f) == len(head):
            parsed[key] = {h: (v if v != "" else None) for h, v in zip(head, f)}
        else:
            reason = ("unclosed_quote" if text.count('"') % 2 else
                      "too_few_fields" if f is not None and len(f) < len(head) else
                      "too_few_fields" if f is None and len(text.split("$")) < len(head) else "too_many_fields")
            bad[key] = reason
    return parsed, bad


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_parse_matches_brute_force_reading(spark, data_root, which):
    path = os.path.join(data_root, which, "extract_lines.parquet")
    lines = spark.read.parquet(path)
    exp_parsed, exp_bad = brute_force_results(path)
    got = {(r.file_name, r.line_no): dict(r.fields) for r in X.parse_extract_lines(lines).collect()}
    assert got == exp_parsed
    bad = {(r.file_name, r.line_no): r.reason for r in X.quarantine_malformed_lines(lines).collect()}
    assert set(bad) == set(exp_bad)
    assert {k: v for k, v in bad.items() if v == "unclosed_quote"} == \
        {k: v for k, v in exp_bad.items() if v == "unclosed_quote"}


def test_made_up_lines(spark):
    # Lines made up for this test: quoting, doubled quotes, a trailing delimiter, an
    # unclosed quote, a carriage return and a header that lists columns in another order.
    rows = [
        ("REAC25Q3.000.txt", 1, "pt$primaryid\r"),
        ("REAC25Q3.000.txt", 2, 'NAUSEA$11\r'),
        ("REAC25Q3.000.txt", 3, '"A$B ""Q"""$12'),
        ("REAC25Q3.000.txt", 4, "X$13$"),
        ("REAC25Q3.000.txt", 5, '"open$14'),
        ("REAC25Q3.000.txt", 6, ""),
        ("REAC25Q3.000.txt", 7, "only"),
        ("REAC25Q3.000.txt", 8, 'a"b$15'),
        ("REAC25Q3.000.txt", 9, '$'),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {r.line_no: dict(r.fields) for r in X.parse_extract_lines(lines).collect()}
    assert got == {2: {"pt": "NAUSEA", "primaryid": "11"}, 3: {"pt": 'A$B "Q"', "primaryid": "12"},
                   8: {"pt": 'a"b', "primaryid": "15"}, 9: {"pt": None, "primaryid": None}}
    bad = {r.line_no: r.reason for r in X.quarantine_malformed_lines(lines).collect()}
    assert bad == {4: "too_many_fields", 5: "unclosed_quote", 7: "too_few_fields"}


def test_parse_job_writes_entity_tables(spark, sf001):
    parsed = extracts.parse_extract_lines(spark, sf001)
    assert parsed.count() > 0
    assert set(parsed.columns) == {"entity", "file_name", "line_no", "fields"}


@pytest.mark.parametrize("broadcast_limit", [X.MAX_BROADCAST_HEADERS, 0])
def test_scan_delimited_files_parse_like_the_line_table(spark, sf001, monkeypatch, tmp_path, broadcast_limit):
    monkeypatch.setattr(X, "MAX_BROADCAST_HEADERS", broadcast_limit)
    t = pq.read_table(os.path.join(sf001, "extract_lines.parquet")).to_pylist()
    files = {}
    for r in sorted(t, key=lambda r: (r["file_name"], r["line_no"])):
        files.setdefault(r["file_name"], []).append(r["line"])
    for name, lines in files.items():
        with open(tmp_path / name, "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(lines) + "\n")
    # Small splits, so that most files are read as several splits.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        scanned = X.scan_delimited(spark, [str(tmp_path / n) for n in files], str(tmp_path / "copy")).cache()
        numbered = {}
        for r in scanned.collect():
            numbered.setdefault(r.file_name, []).append((r.line_no, r.line))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    for name, lines in files.items():
        got = sorted(numbered[name])
        assert got == list(enumerate(lines, 1))

    def per_file(parsed):
        out = {}
        for r in parsed.collect():
            out.setdefault(r.file_name, []).append(sorted(r.fields.items(), key=str))
        return {k: sorted(v, key=str) for k, v in out.items()}

    expected = per_file(X.parse_extract_lines(spark.read.parquet(os.path.join(sf001, "extract_lines.parquet"))))
    assert per_file(X.parse_extract_lines(scanned)) == expected
    assert scanned.where("line_no = 1").count() == len(files)
