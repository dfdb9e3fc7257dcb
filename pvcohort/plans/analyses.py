"""Hypothesis tests, linear models and chart data of the cohort, as named jobs.

Every job builds the cohort from the raw tables of ``folder`` as one lazy plan and reduces
it with the operators of ``pvcohort.operators``; only aggregated rows (one per test, group
or model parameter) are ever collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvcohort.functions.distributions import t_quantile, t_two_sided_p
from pvcohort.operators import charts, inference, models
from pvcohort.operators.missing_predictor import regression_with_missing
from pvcohort.operators.order_stats import boxplot_stats, qq_points
from pvcohort.operators.ranks import rank_tests
from pvcohort.plans.build import shared_cohort, shared_values
from pvcohort.spec import DEFAULT_SPEC

REFERENCE_AGE = 60.0
NAUSEA_P0 = 0.2
BASELINE_DRUG = "MOUNJARO"
COEFFICIENT_LABELS = {
    "drug_OZEMPIC": "Ozempic vs Mounjaro",
    "drug_TRULICITY": "Trulicity vs Mounjaro",
    "age_years": "Age",
    "weight_kg": "Weight",
    "num_concomitant_drugs": "Concomitant drugs",
}


def _drug(spark, folder, *drugs) -> DataFrame:
    return shared_cohort(spark, folder).where(F.col("drugname").isin(*drugs))


# ---------------------------------------------------------------- age (questions 1 and 2)


def ozempic_age_t_test(spark: SparkSession, folder: str) -> DataFrame:
    return inference.ttest_one_sample(_drug(spark, folder, "OZEMPIC"), "age_years", REFERENCE_AGE)


def ozempic_age_cohens_d(spark: SparkSession, folder: str) -> DataFrame:
    return inference.cohens_d(_drug(spark, folder, "OZEMPIC"), "age_years", REFERENCE_AGE)


def ozempic_age_normality_k2(spark: SparkSession, folder: str) -> DataFrame:
    return inference.normality_k2(_drug(spark, folder, "OZEMPIC"), "age_years")


def one_sample_report(df: DataFrame, col: str, mu: float, group_label: str) -> DataFrame:
    """The fourteen-line result table of a one-sample study: sample figures, t-test,
    interval, effect size and normality p-value, from one shared aggregate."""
    src = df.where(F.col(col).isNotNull())
    agg = src.agg(F.count(F.lit(1)).alias("n"), F.avg(col).alias("mean"), F.stddev_samp(col).alias("sd"),
                  F.skewness(col).alias("b1"), (F.kurtosis(col) + 3.0).alias("b2"), F.var_pop(col).alias("m2"))
    n = F.col("n")
    ok = (n >= 2) & (F.col("sd") > 0)
    se = F.when(n >= 2, F.col("sd") / F.sqrt(n))
    t = F.when(ok, (F.col("mean") - F.lit(mu)) / se)
    dof = F.when(n >= 2, n - 1).cast("double")
    agg = inference.with_k2(agg, "n", "b1", "b2", "_k2", "_k2p")
    k2p = F.col("_k2p")
    stats = agg.select(
        n.cast("double").alias("n"), "mean", F.when(n >= 2, F.col("sd")).alias("sd"), se.alias("se"),
        t.alias("t"), dof.alias("dof"),
        F.when((n >= 8) & (F.col("m2") > 0), k2p).alias("k2_p"),
        F.when(F.col("sd") > 0, (F.col("mean") - F.lit(mu)) / F.col("sd")).alias("d"))
    stats = (stats.withColumn("p", F.when(F.col("t").isNotNull(), t_two_sided_p("t", "dof")))
             .withColumn("q", F.when(F.col("dof") >= 1, t_quantile(F.lit(0.975), F.col("dof")))))
    entries = [
        ("Drug group", None, group_label), ("Variable", None, col), ("Reference mean", F.lit(float(mu)), None),
        ("Sample size", F.col("n"), None), ("Sample mean", F.col("mean"), None),
        ("Standard deviation", F.col("sd"), None), ("Standard error", F.col("se"), None),
        ("t-statistic", F.col("t"), None), ("Degrees of freedom", F.col("dof"), None),
        ("p-value", F.col("p"), None),
        ("95% CI lower", F.col("mean") - F.col("q") * F.col("se"), None),
        ("95% CI upper", F.col("mean") + F.col("q") * F.col("se"), None),
        ("Cohen's d", F.col("d"), None), ("Normality test p-value", F.col("k2_p"), None),
    ]
    rows = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("statistic"),
                 (num if num is not None else F.lit(None)).cast("double").alias("value_num"),
                 F.lit(text).cast("string").alias("value_text"))
        for i, (name, num, text) in enumerate(entries)]))
    return stats.select(rows.alias("r")).select("r.*")


def ozempic_age_report(spark: SparkSession, folder: str) -> DataFrame:
    return one_sample_report(_drug(spark, folder, "OZEMPIC"), "age_years", REFERENCE_AGE, "Ozempic")


def age_shapiro_wilk_by_drug(spark: SparkSession, folder: str) -> DataFrame:
    src = _drug(spark, folder, "OZEMPIC", "TRULICITY")
    return inference.shapiro_wilk(src, "age_years", ["drugname"], "primaryid", 5000)


def age_levene_ozempic_trulicity(spark: SparkSession, folder: str) -> DataFrame:
    two = F.col("drugname").isin("OZEMPIC", "TRULICITY")
    return inference.levene(shared_cohort(spark, folder).where(two), "age_years", ["drugname"], shared_values(spark, folder, "age_years").where(two))


def age_welch_ozempic_trulicity(spark: SparkSession, folder: str) -> DataFrame:
    w = inference.ttest_welch(shared_cohort(spark, folder), "age_years", "drugname", "OZEMPIC", "TRULICITY")
    return w.select(F.col("n_a").alias("n_oz"), F.col("mean_a").alias("mean_oz"), F.col("n_b").alias("n_tru"),
                    F.col("mean_b").alias("mean_tru"), "t", "df", "p")


def age_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return charts.histogram(_drug(spark, folder, "OZEMPIC"), "age_years", 30, REFERENCE_AGE)


def age_qq_points(spark: SparkSession, folder: str) -> DataFrame:
    ages = shared_values(spark, folder, "age_years").where("drugname = 'OZEMPIC'")
    return qq_points(_drug(spark, folder, "OZEMPIC"), "age_years", "value", ages)


def age_boxplot_by_drug(spark: SparkSession, folder: str) -> DataFrame:
    return boxplot_stats(shared_values(spark, folder, "age_years"), ["drugname"], "age_years", "cnt")


# ---------------------------------------------------------------- nausea (questions 3 and 4)


def nausea_expected_counts(spark: SparkSession, folder: str) -> DataFrame:
    return inference.expected_counts(_drug(spark, folder, "OZEMPIC"), "nausea_binary", NAUSEA_P0)


def ozempic_nausea_prop_test(spark: SparkSession, folder: str) -> DataFrame:
    return inference.prop_test_one(_drug(spark, folder, "OZEMPIC"), "nausea_binary", NAUSEA_P0)


def nausea_two_prop_test(spark: SparkSession, folder: str) -> DataFrame:
    return inference.prop_test_two(shared_cohort(spark, folder), "nausea_binary", "drugname", "OZEMPIC", "TRULICITY")


# ---------------------------------------------------------------- weight (question 6)


def _weights(spark, folder) -> DataFrame:
    return shared_cohort(spark, folder).where(F.col("weight_kg").isNotNull())


def weight_mean_ci_by_drug(spark: SparkSession, folder: str) -> DataFrame:
    return inference.mean_ci(_weights(spark, folder), "weight_kg", ["drugname"])


def weight_anova_one_way(spark: SparkSession, folder: str) -> DataFrame:
    return models.anova_one_way(_weights(spark, folder), "weight_kg", "drugname")


def weight_tukey_hsd(spark: SparkSession, folder: str) -> DataFrame:
    return models.tukey_hsd(_weights(spark, folder), "weight_kg", "drugname")


def weight_anova_assumptions(spark: SparkSession, folder: str) -> DataFrame:
    return models.anova_assumptions(_weights(spark, folder), "weight_kg", ["drugname"], shared_values(spark, folder, "weight_kg"))


def weight_residuals_vs_fitted(spark: SparkSession, folder: str) -> DataFrame:
    return charts.residuals_vs_fitted(models.with_cell_fit(_weights(spark, folder), "weight_kg", ["drugname"]))


def weight_residual_qq(spark: SparkSession, folder: str) -> DataFrame:
    res = models.with_cell_fit(_weights(spark, folder), "weight_kg", ["drugname"])
    return qq_points(res, "residual", "residual")


def weight_boxplot_by_drug(spark: SparkSession, folder: str) -> DataFrame:
    return boxplot_stats(shared_values(spark, folder, "weight_kg"), ["drugname"], "weight_kg", "cnt")


# ---------------------------------------------------------------- reactions (question 7)


def reactions_anova_type1(spark: SparkSession, folder: str) -> DataFrame:
    return models.anova_two_way(shared_cohort(spark, folder), "num_reactions", "drugname", "sex", typ=1)


def reactions_anova_type2(spark: SparkSession, folder: str) -> DataFrame:
    return models.anova_two_way(shared_cohort(spark, folder), "num_reactions", "drugname", "sex", typ=2)


def reactions_tukey_by_drug(spark: SparkSession, folder: str) -> DataFrame:
    return models.tukey_hsd(shared_cohort(spark, folder), "num_reactions", "drugname")


def reactions_anova_assumptions(spark: SparkSession, folder: str) -> DataFrame:
    return models.anova_assumptions(shared_cohort(spark, folder), "num_reactions", ["drugname", "sex"],
                                    shared_values(spark, folder, "num_reactions"))


def reactions_residuals_vs_fitted(spark: SparkSession, folder: str) -> DataFrame:
    res = models.with_cell_fit(shared_cohort(spark, folder), "num_reactions", ["drugname", "sex"])
    return charts.residuals_vs_fitted(res.withColumn("residual", F.col("residual").cast("double")))


def reactions_residual_qq(spark: SparkSession, folder: str) -> DataFrame:
    res = models.with_cell_fit(shared_cohort(spark, folder), "num_reactions", ["drugname", "sex"])
    return qq_points(res.withColumn("residual", F.col("residual").cast("double")), "residual", "residual")


def reactions_boxplot_by_drug_sex(spark: SparkSession, folder: str) -> DataFrame:
    c = shared_values(spark, folder, "num_reactions").withColumn("grp", F.concat_ws("_", "drugname", "sex"))
    return boxplot_stats(c.withColumn("num_reactions", F.col("num_reactions").cast("double")), ["grp"], "num_reactions", "cnt")


def rank_tests_by_drug(spark: SparkSession, folder: str) -> DataFrame:
    """Do age, weight and reaction count differ by drug?  Tests on ranks, which need no normal data."""
    measures = ["age_years", "weight_kg", "num_reactions"]
    values = [shared_values(spark, folder, c).select(F.lit(c).alias("measure"), "drugname", F.col(c).cast("double").alias("value"), "cnt")
              for c in measures]
    counted = reduce(DataFrame.unionByName, values).groupBy("measure", "drugname", "value").agg(F.sum("cnt").alias("cnt"))
    tests = rank_tests(counted, "measure", "drugname")
    every = spark.createDataFrame([(m, "all") for m in measures], "measure string, comparison string")  # also without any value
    return (tests.join(F.broadcast(every), ["measure", "comparison"], "full")
            .select("measure", "comparison", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "statistic", "p"))


# ---------------------------------------------------------------- regression (question 5)

REGRESSION_COLUMNS = ["num_reactions", "drugname", "age_years", "weight_kg", "num_concomitant_drugs"]


def regression_design(levels=DEFAULT_SPEC.targets, baseline: str = BASELINE_DRUG) -> dict:
    design = models.treatment_columns("drugname", sorted(levels), baseline, "drug")
    design.update({c: F.col(c).cast("double") for c in ("age_years", "weight_kg", "num_concomitant_drugs")})
    return design


def fit_reaction_regression(spark: SparkSession, folder: str, log_outcome: bool = False) -> tuple[DataFrame, models.OlsFit]:
    """The complete cohort rows and the regression of their reaction count (or its logarithm)."""
    rows = models.complete_rows(shared_cohort(spark, folder), REGRESSION_COLUMNS)
    if log_outcome:
        rows = rows.withColumn("num_reactions", F.log(F.col("num_reactions").cast("double")))
    return rows, models.ols_fit(rows, "num_reactions", regression_design())


def reaction_count_regression(spark: SparkSession, folder: str) -> DataFrame:
    _, fit = fit_reaction_regression(spark, folder)
    return models.ols_coefficients(spark, fit)


def reaction_count_log_regression(spark: SparkSession, folder: str) -> DataFrame:
    """The same model with ln(num_reactions) as outcome (counts are at least 1)."""
    _, fit = fit_reaction_regression(spark, folder, log_outcome=True)
    return models.ols_coefficients(spark, fit)


def reaction_regression_all_cases(spark: SparkSession, folder: str) -> DataFrame:
    """The regression with the cases that have no weight, next to the estimates from complete cases."""
    design = {name: c for name, c in regression_design().items() if name != "weight_kg"}
    rows = models.complete_rows(shared_cohort(spark, folder), [c for c in REGRESSION_COLUMNS if c != "weight_kg"])
    complete = reaction_count_regression(spark, folder).select("term", F.col("estimate").alias("complete_estimate"))
    return regression_with_missing(rows, "num_reactions", design, "weight_kg").join(complete, "term")


def reaction_regression_fit_summary(spark: SparkSession, folder: str) -> DataFrame:
    rows, fit = fit_reaction_regression(spark, folder)
    return models.ols_summary(rows, fit, "primaryid")


def reaction_regression_residuals(spark: SparkSession, folder: str) -> DataFrame:
    rows, fit = fit_reaction_regression(spark, folder)
    return models.ols_residuals(rows, fit, ["primaryid"])


def regression_residual_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The regression's cloud of fitted values and residuals, as counts on a grid of 30 by 30 bins."""
    return charts.density_grid(reaction_regression_residuals(spark, folder), "fitted", "residual", 30)


def coefficient_forest(spark: SparkSession, folder: str) -> DataFrame:
    return charts.coefficient_forest(reaction_count_regression(spark, folder), COEFFICIENT_LABELS)


# ---------------------------------------------------------------- reference SQL

# DuckDB SQL over the raw tables and the tables of the cohort steps (demographics, exposures,
# reactions, reaction_counts, cohort), stating what the jobs return.

OZEMPIC_AGE_COHENS_D_SQL = """
SELECT CASE WHEN stddev_samp(age_years) > 0
            THEN (avg(age_years) - 60.0::DOUBLE) / stddev_samp(age_years) END AS cohens_d
FROM cohort WHERE drugname = 'OZEMPIC' AND age_years IS NOT NULL"""

NAUSEA_EXPECTED_COUNTS_SQL = """
SELECT count(*) AS n, count(*) FILTER (WHERE nausea_binary = 1) AS x,
       count(*) * 0.2::DOUBLE AS expected_successes, count(*) * 0.8::DOUBLE AS expected_failures
FROM cohort WHERE drugname = 'OZEMPIC'"""

AGE_HISTOGRAM_SQL = """
WITH v AS (SELECT age_years AS x FROM cohort WHERE drugname = 'OZEMPIC' AND age_years IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi, avg(x) AS mean_age, (max(x) - min(x)) / 30 AS width
      FROM v HAVING count(*) > 0),
b AS (SELECT CAST(k AS INTEGER) AS bin FROM range(1, 31) t(k)),
c AS (SELECT CASE WHEN r.hi > r.lo THEN least(CAST(floor((x - r.lo) / r.width) AS INTEGER) + 1, 30)
                  ELSE 1 END AS bin, count(*) AS n
      FROM v, r GROUP BY 1)
SELECT b.bin, r.lo + (b.bin - 1) * r.width AS lower,
       CASE WHEN b.bin = 30 THEN r.hi ELSE r.lo + b.bin * r.width END AS upper,
       coalesce(c.n, 0) AS n, r.mean_age, 60.0::DOUBLE AS reference
FROM r CROSS JOIN b LEFT JOIN c ON c.bin = b.bin"""


def _boxplot_sql(group: str, group_expr: str, value_expr: str, where: str) -> str:
    """Box-plot statistics per group: linear-interpolation quartiles, Tukey whiskers and
    the outliers in ascending order."""
    return f"""
WITH v AS (SELECT {group_expr} AS g, {value_expr} AS x FROM cohort WHERE {where}),
q AS (SELECT g, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3
      FROM v GROUP BY g),
w AS (SELECT q.g, q.n, q.q1, q.median, q.q3,
             min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
             max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
      FROM q JOIN v ON v.g = q.g GROUP BY q.g, q.n, q.q1, q.median, q.q3)
SELECT w.g AS {group}, w.n, w.q1, w.median, w.q3, w.whisker_low, w.whisker_high,
       count(v.x) AS n_outliers, coalesce(list(v.x ORDER BY v.x) FILTER (WHERE v.x IS NOT NULL), []) AS outliers
FROM w LEFT JOIN v ON v.g = w.g AND (v.x < w.whisker_low OR v.x > w.whisker_high)
GROUP BY w.g, w.n, w.q1, w.median, w.q3, w.whisker_low, w.whisker_high"""


AGE_BOXPLOT_BY_DRUG_SQL = _boxplot_sql("drugname", "drugname", "age_years", "age_years IS NOT NULL")
WEIGHT_BOXPLOT_BY_DRUG_SQL = _boxplot_sql("drugname", "drugname", "weight_kg", "weight_kg IS NOT NULL")
REACTIONS_BOXPLOT_BY_DRUG_SEX_SQL = _boxplot_sql(
    "grp", "drugname || '_' || sex", "CAST(num_reactions AS DOUBLE)", "num_reactions IS NOT NULL")


def _cell_residuals_sql(value: str, factors: str) -> str:
    """Distinct (cell mean, value - cell mean) points with their number of rows."""
    nonnull = " AND ".join(f"{c} IS NOT NULL" for c in [value, *factors.split(", ")])
    return f"""
WITH v AS (SELECT CAST({value} AS DOUBLE) AS y, avg(CAST({value} AS DOUBLE)) OVER (PARTITION BY {factors}) AS fitted
      FROM cohort WHERE {nonnull})
SELECT fitted, y - fitted AS residual, count(*) AS n FROM v GROUP BY 1, 2"""


WEIGHT_RESIDUALS_VS_FITTED_SQL = _cell_residuals_sql("weight_kg", "drugname")
REACTIONS_RESIDUALS_VS_FITTED_SQL = _cell_residuals_sql("num_reactions", "drugname, sex")
