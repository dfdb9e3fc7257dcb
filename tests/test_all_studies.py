"""The report over all studies: one row per test, with the values of the single analyses."""

import pytest
from compare import assert_same_rows, rows_of
from pyspark.sql import functions as F

from pvcohort.plans import analyses as A
from pvcohort.plans import reports as R
from pvcohort.plans.studies import all_studies_report
from pvcohort.session import output_dir, source_tag
from pvcohort.sources.sinks import current_version
from pvcohort.sources.tables import read_table


def test_report_rows(spark, sf001):
    got = {(r.question, r.test): r for r in all_studies_report(spark, sf001).collect()}
    assert list(got) == [(1, "t_test"), (2, "shapiro_ozempic"), (2, "shapiro_trulicity"), (2, "levene"), (2, "welch"),
                         (3, "proportion"), (4, "proportion"), (5, "regression"), (6, "drugname"),
                         (7, "drugname"), (7, "sex"), (7, "drugname:sex")]
    t = A.ozempic_age_t_test(spark, sf001).first()
    assert (got[1, "t_test"].statistic, got[1, "t_test"].df1) == (pytest.approx(t.t, abs=6e-4), t.df)
    assert got[1, "t_test"].p == pytest.approx(t.p, rel=1e-9)
    anova = {r.term: r for r in A.reactions_anova_type1(spark, sf001).collect()}
    for term in ("drugname", "sex", "drugname:sex"):
        row = got[7, term]
        assert (row.statistic, row.df1, row.df2) == (pytest.approx(anova[term].f, abs=6e-4), anova[term].df, anova["Residual"].df)


def test_one_reaction_per_report(spark, sf001, tmp_path):
    """A constant outcome leaves tests undefined, but every test keeps its row."""
    for name in ("report_demo", "report_drug", "report_reac"):
        table = read_table(spark, sf001, name)
        (table.withColumn("pt", F.lit("NAUSEA")) if name == "report_reac" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    got = {(r.question, r.test): r for r in all_studies_report(spark, str(tmp_path)).collect()}
    assert len(got) == 12 and got[5, "regression"].statistic is None and got[7, "sex"].p is None
    assert got[1, "t_test"].p is not None


def test_files_of_the_studies_hold_the_single_results(spark, sf001):
    all_studies_report(spark, sf001)

    def written(study, name, kind="csv"):
        folder = current_version(spark, output_dir(spark, "studies", source_tag(sf001), study, name))
        return (spark.read.csv(folder, header=True, inferSchema=True) if kind == "csv" else spark.read.parquet(folder)).collect()

    for study, name, kind, job in [
            ("age_one_sample", "age_histogram", "parquet", A.age_histogram), ("age_one_sample", "age_qq_points", "parquet", A.age_qq_points),
            ("nausea_two_group", "success_failure", "csv", R.success_failure_counts), ("nausea_two_group", "contingency", "csv", R.nausea_contingency_table),
            ("nausea_two_group", "mosaic_cells", "csv", R.mosaic_cells), ("reaction_regression", "coefficients", "csv", A.reaction_count_regression),
            ("reaction_regression", "fit", "csv", A.reaction_regression_fit_summary), ("reaction_regression", "coefficient_plot", "csv", A.coefficient_forest),
            ("weight_by_drug", "weight_missingness", "csv", R.weight_missingness_by_drug), ("weight_by_drug", "weight_descriptives", "csv", R.weight_describe_by_drug),
            ("weight_by_drug", "weight_anova", "csv", A.weight_anova_one_way), ("weight_by_drug", "weight_assumptions", "csv", A.weight_anova_assumptions),
            ("weight_by_drug", "weight_tukey", "csv", A.weight_tukey_hsd), ("weight_by_drug", "weight_boxplot", "parquet", A.weight_boxplot_by_drug),
            ("weight_by_drug", "weight_residual_qq", "parquet", A.weight_residual_qq), ("reactions_factorial", "reactions_anova", "csv", A.reactions_anova_type1),
            ("reactions_factorial", "reactions_tukey", "csv", A.reactions_tukey_by_drug), ("reactions_factorial", "reactions_boxplot", "parquet", A.reactions_boxplot_by_drug_sex)]:
        assert_same_rows([tuple(r) for r in written(study, name, kind)], rows_of(job(spark, sf001)), digits=5)
