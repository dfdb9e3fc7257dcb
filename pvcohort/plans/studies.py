"""The seven research questions, each end to end from the raw tables.

Each study returns its main result table and writes its result files (headed CSV for
tables, Parquet for chart data with list columns) below
``<output root>/studies/<input tag>/<study>``.  Result tables hold a few rows, so CSVs are
written as one file each.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvcohort.operators.charts import coefficient_forest
from pvcohort.operators.models import UndefinedModel, ols_coefficients, ols_summary
from pvcohort.plans import analyses as A
from pvcohort.plans import reports as R
from pvcohort.plans.build import shared_values
from pvcohort.session import output_dir, source_tag
from pvcohort.sources.sinks import sink_csv, sink_parquet


def _out(spark: SparkSession, folder: str, study: str, name: str) -> str:
    return output_dir(spark, "studies", source_tag(folder), study, name)


def _once(df: DataFrame) -> DataFrame:
    """A result of a few rows, computed once for the files and reports that hold it."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def _age_one_sample(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    report = _once(A.ozempic_age_report(spark, folder))
    sink_csv(report.select("statistic", F.coalesce(F.col("value_num").cast("string"), "value_text").alias("value")),
             _out(spark, folder, "age_one_sample", "one_sample_ttest_results"))
    sink_parquet(A.age_histogram(spark, folder), _out(spark, folder, "age_one_sample", "age_histogram"))
    sink_parquet(A.age_qq_points(spark, folder), _out(spark, folder, "age_one_sample", "age_qq_points"))
    return {"result": report}


def age_one_sample_study(spark: SparkSession, folder: str) -> DataFrame:
    """Question 1: is mean OZEMPIC age 60?  The fourteen-line result table."""
    return _age_one_sample(spark, folder)["result"]


def _age_two_group(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    shapiro, levene, welch = (_once(job(spark, folder)) for job in (
        A.age_shapiro_wilk_by_drug, A.age_levene_ozempic_trulicity, A.age_welch_ozempic_trulicity))
    tests = spark.createDataFrame([("shapiro_ozempic", "OZEMPIC", 1), ("shapiro_trulicity", "TRULICITY", 2)],
                                  "test string, drugname string, pos int")
    out = (F.broadcast(tests).join(shapiro, "drugname", "left").select("test", F.col("w").alias("statistic"), "p", "pos")
           .unionByName(levene.select(F.lit("levene").alias("test"), F.col("w").alias("statistic"), "p", F.lit(3).alias("pos")))
           .unionByName(welch.select(F.lit("welch").alias("test"), F.col("t").alias("statistic"), "p", F.lit(4).alias("pos"))))
    pair = A.age_boxplot_by_drug(spark, folder).where(F.col("drugname").isin("OZEMPIC", "TRULICITY"))
    sink_parquet(pair, _out(spark, folder, "age_two_group", "age_boxplot"))
    return {"result": out.orderBy("pos").select("test", "statistic", "p"), "shapiro": shapiro, "levene": levene, "welch": welch}


def age_two_group_study(spark: SparkSession, folder: str) -> DataFrame:
    """Question 2: does age differ between OZEMPIC and TRULICITY?  Shapiro-Wilk per drug,
    Levene and Welch in one four-row table."""
    return _age_two_group(spark, folder)["result"]


def nausea_one_sample_study(spark: SparkSession, folder: str) -> DataFrame:
    """Question 3: is the OZEMPIC nausea rate 20%?  Adequacy check, then the test."""
    expected = A.nausea_expected_counts(spark, folder)
    sink_csv(expected.withColumn("adequate", (F.col("expected_successes") >= 5) & (F.col("expected_failures") >= 5)),
             _out(spark, folder, "nausea_one_sample", "expected_counts"))
    test = A.ozempic_nausea_prop_test(spark, folder)
    return _once(test.select("*", (F.col("n") * A.NAUSEA_P0).alias("expected_successes"),
                             (F.col("n") * (1.0 - A.NAUSEA_P0)).alias("expected_failures")))


def nausea_two_group_study(spark: SparkSession, folder: str) -> DataFrame:
    """Question 4: does the nausea rate differ between OZEMPIC and TRULICITY?"""
    sink_csv(R.success_failure_counts(spark, folder), _out(spark, folder, "nausea_two_group", "success_failure"))
    sink_csv(R.nausea_contingency_table(spark, folder), _out(spark, folder, "nausea_two_group", "contingency"))
    sink_csv(R.mosaic_cells(spark, folder), _out(spark, folder, "nausea_two_group", "mosaic_cells"))
    return _once(A.nausea_two_prop_test(spark, folder))


def _reaction_regression(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    rows, fit = A.fit_reaction_regression(spark, folder)
    coefficients, summary = _once(ols_coefficients(spark, fit)), _once(ols_summary(rows, fit, "primaryid"))
    sink_csv(coefficients, _out(spark, folder, "reaction_regression", "coefficients"))
    sink_csv(summary, _out(spark, folder, "reaction_regression", "fit"))
    sink_csv(coefficient_forest(coefficients, A.COEFFICIENT_LABELS), _out(spark, folder, "reaction_regression", "coefficient_plot"))
    return {"result": coefficients, "fit": summary}


def reaction_regression_study(spark: SparkSession, folder: str) -> DataFrame:
    """Question 5: what predicts the number of reactions?"""
    return _reaction_regression(spark, folder)["result"]


def weight_by_drug_study(spark: SparkSession, folder: str) -> DataFrame:
    """Question 6: does body weight differ by drug?  One-way ANOVA with its checks."""
    def out(name: str) -> str:
        return _out(spark, folder, "weight_by_drug", name)

    sink_csv(R.weight_missingness_by_drug(spark, folder), out("weight_missingness"))
    sink_csv(R.weight_describe_by_drug(spark, folder), out("weight_descriptives"))
    anova = _once(A.weight_anova_one_way(spark, folder))
    sink_csv(anova, out("weight_anova"))
    sink_csv(A.weight_anova_assumptions(spark, folder), out("weight_assumptions"))
    sink_csv(A.weight_tukey_hsd(spark, folder), out("weight_tukey"))
    sink_parquet(A.weight_mean_ci_by_drug(spark, folder), out("weight_mean_ci"))
    sink_parquet(A.weight_boxplot_by_drug(spark, folder), out("weight_boxplot"))
    sink_parquet(A.weight_residual_qq(spark, folder), out("weight_residual_qq"))
    sink_parquet(A.weight_residuals_vs_fitted(spark, folder), out("weight_residuals_vs_fitted"))
    return anova


def reactions_factorial_study(spark: SparkSession, folder: str) -> DataFrame:
    """Question 7: do reaction counts differ by drug, sex and their interaction?"""
    def out(name: str) -> str:
        return _out(spark, folder, "reactions_factorial", name)

    sink_csv(R.reactions_describe_by_drug_sex(spark, folder), out("reactions_descriptives"))
    anova = _once(A.reactions_anova_type1(spark, folder))
    sink_csv(anova, out("reactions_anova"))
    sink_csv(A.reactions_anova_assumptions(spark, folder), out("reactions_assumptions"))
    sink_csv(A.reactions_tukey_by_drug(spark, folder), out("reactions_tukey"))
    sink_parquet(R.reaction_cell_means(spark, folder), out("reaction_cell_means"))
    sink_parquet(A.reactions_boxplot_by_drug_sex(spark, folder), out("reactions_boxplot"))
    sink_parquet(A.reactions_residual_qq(spark, folder), out("reactions_residual_qq"))
    sink_parquet(A.reactions_residuals_vs_fitted(spark, folder), out("reactions_residuals_vs_fitted"))
    return anova


def all_studies_report(spark: SparkSession, folder: str) -> DataFrame:
    """All seven questions in one run: one row per test, rounded, with every study's files written.

    The rows come from the studies' own results.  A test that the data leave undefined keeps its row, with
    NULL statistic and p.
    """
    def row(question: int, test: str, df: DataFrame, statistic: str, df1: Column = F.lit(None), df2: Column = F.lit(None),
            p: str = "p") -> DataFrame:
        return df.select(F.lit(question).alias("question"), F.lit(test).alias("test"), F.col(statistic).alias("statistic"),
                         df1.cast("double").alias("df1"), df2.cast("double").alias("df2"), F.col(p).alias("p"))

    def term_rows(question: int, anova: DataFrame, terms: list[str]) -> list[DataFrame]:
        residual = anova.where("term = 'Residual'").select(F.col("df").alias("df2"))
        return [row(question, t, anova.where(F.col("term") == t), "f", F.col("df"), residual.scalar()) for t in terms]

    def reported(name: str) -> Column:
        return F.max(F.when(F.col("statistic") == name, F.col("value_num")))

    # The studies are many small jobs that don't wait for each other; what they share is named first.
    for column in ("age_years", "weight_kg", "num_reactions"):
        shared_values(spark, folder, column)
    studies = [_age_one_sample, _age_two_group, nausea_one_sample_study, nausea_two_group_study, _reaction_regression,
               weight_by_drug_study, reactions_factorial_study]
    with ThreadPoolExecutor(len(studies)) as pool:
        runs = [pool.submit(inheritable_thread_target(spark)(study), spark, folder) for study in studies]
    one = runs[0].result()["result"].agg(
        reported("t-statistic").alias("t"), reported("Degrees of freedom").alias("df"), reported("p-value").alias("p"))
    tests, two = [row(1, "t_test", one, "t", F.col("df"))], runs[1].result()
    for drug in ("OZEMPIC", "TRULICITY"):  # a drug without reports still has its row
        of_drug = two["shapiro"].where(F.col("drugname") == drug).agg(F.first("w").alias("w"), F.first("p").alias("p"))
        tests.append(row(2, f"shapiro_{drug.lower()}", of_drug, "w"))
    tests += [
        row(2, "levene", two["levene"], "w", F.col("df1"), F.col("df2")),
        row(2, "welch", two["welch"], "t", F.col("df")),
        row(3, "proportion", runs[2].result(), "chi2", F.lit(1)),
        row(4, "proportion", runs[3].result(), "chi2", F.lit(1)),
    ]
    try:
        tests.append(row(5, "regression", runs[4].result()["fit"], "f", F.lit(5), F.col("n") - 6, "f_p"))
    except UndefinedModel:
        nothing = spark.range(1).select(F.lit(None).cast("double").alias("f"), F.lit(None).cast("double").alias("f_p"))
        tests.append(row(5, "regression", nothing, "f", p="f_p"))
    tests += term_rows(6, runs[5].result(), ["drugname"]) + term_rows(7, runs[6].result(), ["drugname", "sex", "drugname:sex"])
    return reduce(DataFrame.unionByName, tests).withColumns({c: F.round(c, 3) for c in ("statistic", "df1", "df2")})


__all__ = ["age_one_sample_study", "age_two_group_study", "nausea_one_sample_study", "nausea_two_group_study",
           "reaction_regression_study", "weight_by_drug_study", "reactions_factorial_study", "all_studies_report"]
