"""Cleaning and descriptive jobs over an extract folder.

Each job takes ``(spark, folder)``, where ``folder`` holds the raw tables as
``<name>.parquet``, and returns a DataFrame.  The ``*_table`` jobs also write the curated
table they compute (replacing an earlier version whole) and return the written copy.
Reference SQL constants state the same results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvcohort.functions.text import normalize_code
from pvcohort.operators import attrition
from pvcohort.operators import cohort as C
from pvcohort.operators import summaries as S
from pvcohort.operators.order_stats import exact_median
from pvcohort.plans.build import case_cohort, cohort_steps, shared_cohort, shared_values
from pvcohort.session import output_dir, source_tag
from pvcohort.sources.sinks import materialize_table
from pvcohort.sources.tables import read_report_tables, read_table
from pvcohort.spec import DEFAULT_SPEC

TARGET_LEVELS = sorted(DEFAULT_SPEC.targets)
FLAGS = {name: name.replace("_binary", "_rate") for _, name in DEFAULT_SPEC.flagged_terms}


def curated_path(spark: SparkSession, folder: str, table: str) -> str:
    """Where the curated ``table`` of an extract folder is written."""
    return output_dir(spark, "curated", source_tag(folder), table)


# ---------------------------------------------------------------- curated tables


def clean_demographics_table(spark: SparkSession, folder: str) -> DataFrame:
    """Usable demographics rows (age in years, weight in kg, sex, country), written."""
    steps = cohort_steps(spark, folder)
    return materialize_table(steps.demographics, curated_path(spark, folder, "demographics"))


def single_suspect_exposures_table(spark: SparkSession, folder: str) -> DataFrame:
    """Single-suspect target-drug reports with dose in mg and co-medication count, written."""
    steps = cohort_steps(spark, folder)
    return materialize_table(steps.exposures, curated_path(spark, folder, "exposures"))


def exposure_reactions_table(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct normalised reaction terms of the exposure reports, written."""
    steps = cohort_steps(spark, folder)
    return materialize_table(steps.reactions, curated_path(spark, folder, "reactions"))


def reaction_counts_table(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct usable reaction terms per exposure report, written."""
    steps = cohort_steps(spark, folder)
    return materialize_table(steps.reaction_counts, curated_path(spark, folder, "reaction_counts"))


def case_cohort_table(spark: SparkSession, folder: str) -> DataFrame:
    """The 13-column analysis table, one row per report, written."""
    return materialize_table(case_cohort(spark, folder), curated_path(spark, folder, "cohort"))


# ---------------------------------------------------------------- cohort views


def nausea_rate_by_drug(spark: SparkSession, folder: str) -> DataFrame:
    """Cases, nausea cases and nausea rate per target drug, from the raw tables."""
    return S.event_rate(case_cohort(spark, folder), "drugname", "nausea_binary")


def cases_per_drug(spark: SparkSession, folder: str) -> DataFrame:
    return S.value_counts(shared_cohort(spark, folder), "drugname", "n")


def cohort_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The five cohort rows with the smallest primaryid."""
    return S.preview(shared_cohort(spark, folder), 5, ["primaryid"])


def event_rates_by_drug(spark: SparkSession, folder: str) -> DataFrame:
    return S.event_rates(shared_cohort(spark, folder), "drugname", FLAGS, "cases")


def nausea_percent_by_drug_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Nausea rate and percent per drug in the fixed level order, absent drugs as NULL."""
    rates = shared_cohort(spark, folder).groupBy("drugname").agg(F.avg("nausea_binary").alias("nausea_rate"))
    return (S.reindex_levels(spark, rates, "drugname", TARGET_LEVELS)
            .select("position", "drugname", "nausea_rate", (F.col("nausea_rate") * 100.0).alias("percent")))


def factor_levels(spark: SparkSession, folder: str) -> DataFrame:
    return S.factor_levels(shared_cohort(spark, folder), ["drugname", "sex"])


def _pair(spark, folder):
    return shared_cohort(spark, folder).where(F.col("drugname").isin("OZEMPIC", "TRULICITY"))


def success_failure_counts(spark: SparkSession, folder: str) -> DataFrame:
    return S.success_failure_counts(_pair(spark, folder), "drugname", "nausea_binary")


def nausea_contingency_table(spark: SparkSession, folder: str) -> DataFrame:
    return S.contingency_table(_pair(spark, folder), "drugname", "nausea_binary", {0: "no_nausea", 1: "nausea"})


def mosaic_cells(spark: SparkSession, folder: str) -> DataFrame:
    return S.mosaic_cells(_pair(spark, folder), "drugname", "nausea_binary", [0, 1]) \
        .withColumnRenamed("nausea_binary", "nausea")


def reaction_means_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return S.pivot_means(shared_cohort(spark, folder), "drugname", "sex", "num_reactions", ["F", "M"])


def reaction_cell_means(spark: SparkSession, folder: str) -> DataFrame:
    return S.cell_means(shared_cohort(spark, folder), ["drugname", "sex"], "num_reactions", "mean_reactions")


def case_duplication_by_drug(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort rows against distinct reports and distinct cases per drug.

    Distinct counts are two keyed de-duplications (drug, id) followed by a count, which
    partial aggregation keeps cheap even when one drug holds most rows.
    """
    c = shared_cohort(spark, folder)
    rows = c.groupBy("drugname").agg(F.count(F.lit(1)).alias("row_count"))
    reports = (c.select("drugname", "primaryid").where(F.col("primaryid").isNotNull()).distinct()
               .groupBy("drugname").agg(F.count(F.lit(1)).alias("distinct_reports")))
    cases = (c.select("drugname", "caseid").where(F.col("caseid").isNotNull()).distinct()
             .groupBy("drugname").agg(F.count(F.lit(1)).alias("distinct_cases")))
    return (rows.join(reports, "drugname", "left").join(cases, "drugname", "left")
            .select("drugname", "row_count",
                    F.coalesce("distinct_reports", F.lit(0)).alias("distinct_reports"),
                    F.coalesce("distinct_cases", F.lit(0)).alias("distinct_cases")))


def weight_missingness_by_drug(spark: SparkSession, folder: str) -> DataFrame:
    return S.missingness(shared_cohort(spark, folder), "drugname", "weight_kg")


def describe_by(df: DataFrame, by: list[str], col: str, values: DataFrame) -> DataFrame:
    """Count, mean, sample SD, exact median, min and max of ``col`` per group; ``values`` has its values counted."""
    base = df.where(F.col(col).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("count"), F.avg(col).alias("mean"), F.stddev_samp(col).alias("std"),
        F.min(col).cast("double").alias("min"), F.max(col).cast("double").alias("max"))
    med = exact_median(values, by, col, count="cnt").select(*by, "median")
    return base.join(med, by).select(*by, "count", "mean", "std", "median", "min", "max")


def weight_describe_by_drug(spark: SparkSession, folder: str) -> DataFrame:
    return describe_by(shared_cohort(spark, folder), ["drugname"], "weight_kg", shared_values(spark, folder, "weight_kg"))


def reactions_describe_by_drug_sex(spark: SparkSession, folder: str) -> DataFrame:
    return describe_by(shared_cohort(spark, folder), ["drugname", "sex"], "num_reactions", shared_values(spark, folder, "num_reactions"))


def approx_age_quartiles_by_drug(spark: SparkSession, folder: str) -> DataFrame:
    """Age quartiles from a bounded quantile sketch per drug (rank error below 1/10000 n)."""
    c = shared_cohort(spark, folder).where(F.col("age_years").isNotNull())
    q = F.percentile_approx("age_years", [0.25, 0.5, 0.75], 10000)
    return (c.groupBy("drugname").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("drugname", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3")))


def approx_distinct_cases_by_drug(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cases per drug from a HyperLogLog++ sketch (1% relative standard error)."""
    c = shared_cohort(spark, folder)
    return c.groupBy("drugname").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.least(F.approx_count_distinct("caseid", 0.01), F.count("caseid")).alias("approx_cases"))


def latest_version_per_case(spark: SparkSession, folder: str) -> DataFrame:
    """One cohort row per case: the report with the highest case version (then the
    latest receipt date and primaryid) among the case's cohort reports.  A report with
    several cohort rows (repeated demographics lines) gives its largest row, so the
    choice never depends on row order.

    The choice is a keyed ``max_by`` per case, partially aggregated on the map side, so a
    case with many repeated lines never gathers in one task.
    """
    raw = read_report_tables(spark, folder)
    versions = (raw.demo.where(F.col("primaryid").isNotNull())
                .groupBy("primaryid")
                .agg(F.max(F.trim("caseversion").try_cast("int")).alias("_version"),
                     F.max("fda_dt").alias("_fda_dt")))
    c = shared_cohort(spark, folder)
    cols = c.columns
    ranked = c.join(versions, "primaryid", "left")
    row = F.struct(*cols)
    order_key = F.struct(F.coalesce("_version", F.lit(-1)), F.coalesce("_fda_dt", F.lit("")), "primaryid", row)
    best = ranked.groupBy("caseid").agg(F.max_by(row, order_key).alias("r"))
    return best.select(*[F.col(f"r.{c}").alias(c) for c in cols])


# ---------------------------------------------------------------- raw-table reports


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows after each cleaning stage, from raw lines to the cohort, in one pass over each raw table."""
    return attrition.stage_counts(attrition.report_stages(read_report_tables(spark, folder)))


def cohort_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Why each report that suspects a target drug is in the cohort or isn't."""
    return attrition.report_outcomes(attrition.report_stages(read_report_tables(spark, folder)))


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    names = ["report_demo", "report_drug", "report_reac", "extract_lines"]
    return S.table_profile(spark, [(n, read_table(spark, folder, n)) for n in names])


def demographics_summary(spark: SparkSession, folder: str) -> DataFrame:
    d = cohort_steps(spark, folder).demographics
    return S.numeric_summary(d, {"age_years": "age", "weight_kg": "weight"})


def sex_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return S.value_counts(cohort_steps(spark, folder).demographics, "sex", "n")


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    return S.top_k(cohort_steps(spark, folder).demographics, "country", 10, "n")


def demographics_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return C.demographics_rejects(read_table(spark, folder, "report_demo"))


def drug_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    return C.drug_line_counts(read_table(spark, folder, "report_drug"))


def target_suspect_counts(spark: SparkSession, folder: str) -> DataFrame:
    """PS lines per target drug, before and after keeping single-PS reports.

    One aggregate per report (PS lines in all and per target), then one over reports;
    no join and no window, so a report with very many lines stays a partial aggregate.
    """
    spec = DEFAULT_SPEC
    drug = read_table(spark, folder, "report_drug")
    ps = drug.select("primaryid", normalize_code("drugname").alias("drugname")) \
        .where(normalize_code(drug["role_cod"]) == spec.suspect_role)
    targets = list(spec.targets)
    per_report = ps.groupBy("primaryid").agg(
        F.count(F.lit(1)).alias("n_ps"),
        *[F.count_if(F.col("drugname") == t).alias(f"c{i}") for i, t in enumerate(targets)])
    single = F.col("primaryid").isNotNull() & (F.col("n_ps") == 1)
    totals = per_report.agg(
        *[F.sum(f"c{i}").alias(f"ps{i}") for i in range(len(targets))],
        *[F.sum(F.when(single, F.col(f"c{i}")).otherwise(F.lit(0))).alias(f"s{i}") for i in range(len(targets))])
    rows = F.explode(F.array(*[
        F.struct(F.lit(t).alias("drugname"), F.col(f"ps{i}").cast("bigint").alias("ps_lines"),
                 F.col(f"s{i}").cast("bigint").alias("single_ps_reports")) for i, t in enumerate(targets)]))
    return totals.select(rows.alias("r")).select("r.*").where(F.col("ps_lines") > 0)


def dose_profile_by_drug(spark: SparkSession, folder: str) -> DataFrame:
    """Dose and co-medication profile per drug, before ('converted') and after ('masked')
    implausible doses are set to NULL: one aggregate, stacked into two rows per drug."""
    e = C.single_suspect_exposures(read_table(spark, folder, "report_drug"), keep_converted=True)
    agg = e.groupBy("drugname").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("num_concomitant_drugs").alias("mean_concomitant"),
        *[x for col, tag in (("dose_converted", "c"), ("dose_mg", "m")) for x in (
            F.count_if(F.col(col).isNull()).alias(f"null_{tag}"), F.avg(col).alias(f"mean_{tag}"),
            F.min(col).alias(f"min_{tag}"), F.max(col).alias(f"max_{tag}"))])
    stages = F.explode(F.array(*[
        F.struct(F.lit(stage).alias("stage"), F.col(f"null_{tag}").alias("null_doses"),
                 F.col(f"mean_{tag}").alias("mean_dose"), F.col(f"min_{tag}").alias("min_dose"),
                 F.col(f"max_{tag}").alias("max_dose"))
        for stage, tag in (("converted", "c"), ("masked", "m"))]))
    return (agg.select("drugname", "rows", "mean_concomitant", stages.alias("s"))
            .select("drugname", "s.stage", "rows", "s.null_doses", "s.mean_dose", "s.min_dose",
                    "s.max_dose", "mean_concomitant"))


def top_reaction_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most reported terms over all reports, repeated terms per report removed."""
    pairs = C.normalized_reactions(read_table(spark, folder, "report_reac")).distinct()
    return S.top_k(pairs, "pt", 20, "n")


def target_top_reaction_terms(spark: SparkSession, folder: str) -> DataFrame:
    return S.top_k(cohort_steps(spark, folder).reactions, "pt", 20, "n")


def top_terms_per_drug(spark: SparkSession, folder: str) -> DataFrame:
    s = cohort_steps(spark, folder)
    tagged = s.reactions.join(s.exposures.select("primaryid", "drugname"), "primaryid")
    return S.top_k_per_group(tagged, "drugname", "pt", 15, "n")


def reaction_count_summary(spark: SparkSession, folder: str) -> DataFrame:
    rc = cohort_steps(spark, folder).reaction_counts
    return rc.agg(F.min("num_reactions").alias("min_reactions"), F.avg("num_reactions").alias("mean_reactions"),
                  F.max("num_reactions").alias("max_reactions"))


def unit_code_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of every raw unit code, its normalised form and whether it converts."""
    spec = DEFAULT_SPEC
    raw = read_report_tables(spark, folder)
    demo_units = raw.demo.select(F.explode(F.array(
        F.struct(F.lit("age_cod").alias("column_name"), F.col("age_cod").alias("value")),
        F.struct(F.lit("wt_cod").alias("column_name"), F.col("wt_cod").alias("value")))).alias("u")).select("u.*")
    drug_units = raw.drug.select(F.lit("dose_unit").alias("column_name"), F.col("dose_unit").alias("value"))
    counts = demo_units.unionByName(drug_units).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    norm = normalize_code("value")
    known = (F.when(F.col("column_name") == "age_cod", norm.isin(*[u for u, _, _ in spec.age_units]))
             .when(F.col("column_name") == "wt_cod", norm.isin(*[u for u, _, _ in spec.weight_units]))
             .otherwise(norm.isin(*[u for u, _, _ in spec.dose_units])))
    return counts.select("column_name", "value", norm.alias("normalised"),
                         F.coalesce(known, F.lit(False)).alias("convertible"), "n")


# ---------------------------------------------------------------- labels


def _labels(df: DataFrame, section: str, item: Column, shown: dict[str, tuple[str, str]]) -> DataFrame:
    """One row per row of ``df`` and entry of ``shown``: statistic -> (column, printf pattern)."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(name).alias("statistic"), F.when(F.col(c).isNotNull(), F.format_string(pattern, F.col(c))).alias("label"))
        for name, (c, pattern) in shown.items()]))
    return df.select(F.lit(section).alias("section"), item.alias("item"), cells.alias("cell")).select("section", "item", "cell.*")


def report_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels of the bar charts and the rounded descriptive tables: one row per section, item and statistic.

    Whole numbers are printed plainly, percents with one decimal and other figures with three.  A NULL
    figure keeps its row with a NULL label.
    """
    described = {"count": ("count", "%d")} | {c: (c, "%.3f") for c in ("mean", "std", "median", "min", "max")}
    events = S.top_k(cohort_steps(spark, folder).reactions, "pt", 10, "n")
    parts = [
        _labels(cases_per_drug(spark, folder), "cases", F.col("drugname"), {"n": ("n", "%d")}),
        _labels(events, "events", F.col("pt"), {"n": ("n", "%d")}),
        _labels(nausea_percent_by_drug_levels(spark, folder), "nausea", F.col("drugname"), {"percent": ("percent", "%.1f%%")}),
        _labels(weight_describe_by_drug(spark, folder), "weight", F.col("drugname"), described),
        _labels(reactions_describe_by_drug_sex(spark, folder), "reactions", F.concat_ws("_", "drugname", "sex"), described),
    ]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- reference SQL

# DuckDB SQL over the raw tables and the tables of the cohort steps (demographics, exposures,
# reactions, reaction_counts, cohort), stating what the jobs return.

NAUSEA_RATE_BY_DRUG_SQL = """
SELECT drugname, count(*) AS total_cases, CAST(sum(nausea_binary) AS BIGINT) AS nausea_cases,
       sum(nausea_binary) / count(*) AS nausea_rate
FROM cohort GROUP BY drugname"""

CASES_PER_DRUG_SQL = "SELECT drugname, count(*) AS n FROM cohort GROUP BY drugname"

COHORT_PREVIEW_SQL = "SELECT * FROM cohort ORDER BY primaryid LIMIT 5"

EVENT_RATES_BY_DRUG_SQL = """
SELECT drugname, count(*) AS cases, avg(nausea_binary) AS nausea_rate, avg(vomiting_binary) AS vomiting_rate,
       avg(diarrhoea_binary) AS diarrhoea_rate
FROM cohort GROUP BY drugname"""

NAUSEA_PERCENT_BY_DRUG_LEVELS_SQL = """
SELECT l.position, l.drugname, avg(c.nausea_binary) AS nausea_rate, 100 * avg(c.nausea_binary) AS percent
FROM (VALUES (1, 'MOUNJARO'), (2, 'OZEMPIC'), (3, 'TRULICITY')) AS l(position, drugname)
LEFT JOIN cohort c USING (drugname)
GROUP BY l.position, l.drugname"""

FACTOR_LEVELS_SQL = """
SELECT 'drugname' AS factor, CAST(row_number() OVER (ORDER BY drugname) AS INTEGER) AS position, drugname AS level
FROM (SELECT DISTINCT drugname FROM cohort WHERE drugname IS NOT NULL)
UNION ALL
SELECT 'sex', CAST(row_number() OVER (ORDER BY sex) AS INTEGER), sex
FROM (SELECT DISTINCT sex FROM cohort WHERE sex IS NOT NULL)"""

SUCCESS_FAILURE_COUNTS_SQL = """
SELECT drugname, count(*) AS trials, count(*) FILTER (WHERE nausea_binary = 1) AS successes,
       count(*) - count(*) FILTER (WHERE nausea_binary = 1) AS failures
FROM cohort WHERE drugname IN ('OZEMPIC', 'TRULICITY') GROUP BY drugname"""

NAUSEA_CONTINGENCY_TABLE_SQL = """
SELECT drugname, count(*) FILTER (WHERE nausea_binary = 0) AS no_nausea,
       count(*) FILTER (WHERE nausea_binary = 1) AS nausea
FROM cohort WHERE drugname IN ('OZEMPIC', 'TRULICITY') GROUP BY drugname"""

MOSAIC_CELLS_SQL = """
WITH d AS (SELECT drugname, count(*) AS dn FROM cohort WHERE drugname IN ('OZEMPIC', 'TRULICITY') GROUP BY drugname),
cells AS (SELECT d.drugname, v.nausea, d.dn,
            (SELECT count(*) FROM cohort c WHERE c.drugname = d.drugname AND c.nausea_binary = v.nausea) AS n
          FROM d, (VALUES (0), (1)) AS v(nausea))
SELECT drugname, CAST(nausea AS INTEGER) AS nausea, n, dn / (SELECT sum(dn) FROM d) AS width, n / dn AS height
FROM cells"""

REACTION_MEANS_PIVOT_SQL = """
SELECT drugname, avg(num_reactions) FILTER (WHERE sex = 'F') AS "F", avg(num_reactions) FILTER (WHERE sex = 'M') AS "M"
FROM cohort GROUP BY drugname"""

REACTION_CELL_MEANS_SQL = """
SELECT drugname, sex, avg(num_reactions) AS mean_reactions FROM cohort GROUP BY drugname, sex"""

CASE_DUPLICATION_BY_DRUG_SQL = """
SELECT drugname, count(*) AS row_count, count(DISTINCT primaryid) AS distinct_reports,
       count(DISTINCT caseid) AS distinct_cases
FROM cohort GROUP BY drugname"""

WEIGHT_MISSINGNESS_BY_DRUG_SQL = """
SELECT drugname, count(*) AS total, count(weight_kg) AS present, count(*) - count(weight_kg) AS missing,
       100.0 * (count(*) - count(weight_kg)) / count(*) AS missing_pct
FROM cohort GROUP BY drugname"""

WEIGHT_DESCRIBE_BY_DRUG_SQL = """
SELECT drugname, count(*) AS count, avg(weight_kg) AS mean, stddev_samp(weight_kg) AS std,
       quantile_cont(weight_kg, 0.5) AS median, min(weight_kg) AS min, max(weight_kg) AS max
FROM cohort WHERE weight_kg IS NOT NULL GROUP BY drugname"""

REACTIONS_DESCRIBE_BY_DRUG_SEX_SQL = """
SELECT drugname, sex, count(*) AS count, avg(num_reactions) AS mean, stddev_samp(num_reactions) AS std,
       quantile_cont(num_reactions, 0.5) AS median, CAST(min(num_reactions) AS DOUBLE) AS min,
       CAST(max(num_reactions) AS DOUBLE) AS max
FROM cohort GROUP BY drugname, sex"""

STAGE_ROW_COUNTS_SQL = """
SELECT 'demo_all' AS stage, count(*) AS row_count FROM report_demo
UNION ALL SELECT 'demo_final', count(*) FROM demographics
UNION ALL SELECT 'drug_all', count(*) FROM report_drug
UNION ALL SELECT 'drug_ps', count(*) FROM report_drug WHERE upper(trim(role_cod)) = 'PS'
UNION ALL SELECT 'single_ps_cases', count(*) FROM (
  SELECT primaryid FROM report_drug WHERE upper(trim(role_cod)) = 'PS' GROUP BY primaryid HAVING count(*) = 1)
UNION ALL SELECT 'drug_final', count(*) FROM exposures
UNION ALL SELECT 'reac_all', count(*) FROM report_reac
UNION ALL SELECT 'reac_clean', count(*) FROM (
  SELECT DISTINCT primaryid, upper(trim(pt)) FROM report_reac
  WHERE primaryid IS NOT NULL AND pt IS NOT NULL AND upper(trim(pt)) <> '')
UNION ALL SELECT 'reac_final', count(*) FROM reactions
UNION ALL SELECT 'cohort', count(*) FROM cohort"""

DEMOGRAPHICS_SUMMARY_SQL = """
SELECT min(age_years) AS min_age, avg(age_years) AS mean_age, max(age_years) AS max_age,
       min(weight_kg) AS min_weight, avg(weight_kg) AS mean_weight, max(weight_kg) AS max_weight
FROM demographics"""

SEX_DISTRIBUTION_SQL = "SELECT sex, count(*) AS n FROM demographics GROUP BY sex"

TOP_COUNTRIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, country ASC NULLS LAST) AS INTEGER) AS rank, country, n
FROM (SELECT country, count(*) AS n FROM demographics GROUP BY country)
ORDER BY n DESC, country ASC NULLS LAST LIMIT 10"""

DRUG_LINE_COUNTS_SQL = """
SELECT primaryid, count(*) AS total_drugs,
       count(*) FILTER (WHERE upper(trim(role_cod)) IS NOT NULL AND upper(trim(role_cod)) <> 'PS') AS num_concomitant_drugs
FROM report_drug WHERE primaryid IS NOT NULL GROUP BY primaryid"""

TARGET_SUSPECT_COUNTS_SQL = """
WITH ps AS (SELECT primaryid, upper(trim(drugname)) AS drugname FROM report_drug WHERE upper(trim(role_cod)) = 'PS'),
single AS (SELECT primaryid FROM ps WHERE primaryid IS NOT NULL GROUP BY primaryid HAVING count(*) = 1)
SELECT drugname, count(*) AS ps_lines,
       count(*) FILTER (WHERE primaryid IN (SELECT primaryid FROM single)) AS single_ps_reports
FROM ps WHERE drugname IN ('OZEMPIC', 'TRULICITY', 'MOUNJARO') GROUP BY drugname"""

DOSE_PROFILE_BY_DRUG_SQL = """
WITH both_stages AS (
  SELECT c.primaryid, c.drugname, 'converted' AS stage, c.dose_mg AS dose, c.num_concomitant_drugs
  FROM converted_exposures c
  UNION ALL
  SELECT primaryid, drugname, 'masked', dose_mg, num_concomitant_drugs FROM exposures)
SELECT drugname, stage, count(*) AS rows, count(*) FILTER (WHERE dose IS NULL) AS null_doses,
       avg(dose) AS mean_dose, min(dose) AS min_dose, max(dose) AS max_dose,
       avg(num_concomitant_drugs) AS mean_concomitant
FROM both_stages GROUP BY drugname, stage"""

TOP_REACTION_TERMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, pt) AS INTEGER) AS rank, pt, n
FROM (SELECT pt, count(*) AS n FROM (
        SELECT DISTINCT primaryid, upper(trim(pt)) AS pt FROM report_reac
        WHERE primaryid IS NOT NULL AND pt IS NOT NULL AND upper(trim(pt)) <> '')
      GROUP BY pt)
ORDER BY n DESC, pt LIMIT 20"""

TARGET_TOP_REACTION_TERMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, pt) AS INTEGER) AS rank, pt, n
FROM (SELECT pt, count(*) AS n FROM reactions GROUP BY pt)
ORDER BY n DESC, pt LIMIT 20"""

TOP_TERMS_PER_DRUG_SQL = """
SELECT drugname, rank, pt, n FROM (
  SELECT drugname, pt, n, CAST(row_number() OVER (PARTITION BY drugname ORDER BY n DESC, pt) AS INTEGER) AS rank
  FROM (SELECT e.drugname, r.pt, count(*) AS n FROM reactions r JOIN exposures e USING (primaryid)
        GROUP BY e.drugname, r.pt))
WHERE rank <= 15"""

REACTION_COUNT_SUMMARY_SQL = """
SELECT min(num_reactions) AS min_reactions, avg(num_reactions) AS mean_reactions, max(num_reactions) AS max_reactions
FROM reaction_counts"""

UNIT_CODE_AUDIT_SQL = """
WITH u AS (
  SELECT 'age_cod' AS column_name, age_cod AS value FROM report_demo
  UNION ALL SELECT 'wt_cod', wt_cod FROM report_demo
  UNION ALL SELECT 'dose_unit', dose_unit FROM report_drug)
SELECT column_name, value, upper(trim(value)) AS normalised,
  coalesce(CASE column_name
    WHEN 'age_cod' THEN upper(trim(value)) IN ('YR', 'MON', 'WK', 'DY', 'DEC')
    WHEN 'wt_cod' THEN upper(trim(value)) IN ('KG', 'LB', 'LBS')
    ELSE upper(trim(value)) IN ('MG', 'G', 'MCG', 'UG') END, false) AS convertible,
  count(*) AS n
FROM u GROUP BY column_name, value"""

TABLE_PROFILE_SQL = """
SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS position,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                      WHEN 'SMALLINT' THEN 'smallint' WHEN 'TINYINT' THEN 'tinyint' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'FLOAT' THEN 'float' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'
                      ELSE lower(data_type) END AS data_type,
       CASE table_name WHEN 'report_demo' THEN (SELECT count(*) FROM report_demo)
                       WHEN 'report_drug' THEN (SELECT count(*) FROM report_drug)
                       WHEN 'report_reac' THEN (SELECT count(*) FROM report_reac)
                       WHEN 'extract_lines' THEN (SELECT count(*) FROM extract_lines) END AS row_count
FROM information_schema.columns
WHERE table_name IN ('report_demo', 'report_drug', 'report_reac', 'extract_lines')"""
