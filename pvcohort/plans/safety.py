"""Safety questions beyond the cohort's own studies: signals, adjusted odds, duplicate cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvcohort.operators import signals
from pvcohort.operators.cohort import clean_demographics, normalized_drug_lines
from pvcohort.operators.logistic import logistic_coefficients
from pvcohort.operators.models import anova_additive, complete_rows, treatment_columns
from pvcohort.operators.sparse_models import SparseRows, numbered_names
from pvcohort.plans.analyses import BASELINE_DRUG
from pvcohort.plans.build import shared_cohort
from pvcohort.session import cut_lineage
from pvcohort.sources.tables import read_report_tables, read_table
from pvcohort.spec import DEFAULT_SPEC


def reaction_disproportionality(spark: SparkSession, folder: str) -> DataFrame:
    """Reaction terms reported unusually often with a suspect drug, against all other reports."""
    return signals.disproportionality(read_table(spark, folder, "report_drug"), read_table(spark, folder, "report_reac"),
                                      DEFAULT_SPEC.suspect_role)


def drug_interaction_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Other drugs that, taken with a target drug, come with a reaction more often than either alone explains."""
    return signals.interactions(read_table(spark, folder, "report_drug"), read_table(spark, folder, "report_reac"), DEFAULT_SPEC.targets)


def new_signals_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Drug and reaction pairs that became a signal, and when, with every case counted in its newest version."""
    raw = read_report_tables(spark, folder)
    return signals.signals_by_quarter(raw.demo, raw.drug, raw.reac, DEFAULT_SPEC.suspect_role)


def suspected_duplicate_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Different cases that seem to describe the same patient and event."""
    raw = read_report_tables(spark, folder)
    same = ["event_dt", "age_years", "sex", "country"]
    people = clean_demographics(raw.demo, keep=["event_dt"]).select("primaryid", "caseid", *same)
    return signals.matching_cases(people, raw.drug, raw.reac, same, DEFAULT_SPEC.suspect_role)


def nausea_adjusted_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Odds of nausea by drug, adjusted for sex, age and the number of other drugs."""
    numbers = ["age_years", "num_concomitant_drugs"]
    design = (treatment_columns("drugname", sorted(DEFAULT_SPEC.targets), BASELINE_DRUG, "drug")
              | treatment_columns("sex", DEFAULT_SPEC.sexes, "F", "sex") | {c: F.col(c).cast("double") for c in numbers})
    rows = complete_rows(shared_cohort(spark, folder), ["nausea_binary", "drugname", "sex", *numbers])
    return logistic_coefficients(rows, "nausea_binary", design)


def reactions_anova_all_drugs(spark: SparkSession, folder: str) -> DataFrame:
    """How much the reaction count varies with the suspect drug and with the country, over all drugs and reports."""
    raw = read_report_tables(spark, folder)
    counts = (signals.single_drug_terms(raw.drug, raw.reac, DEFAULT_SPEC.suspect_role).groupBy("primaryid", "drugname")
              .agg(F.count("pt").cast("double").alias("n_terms")))
    people = clean_demographics(raw.demo).where(F.col("country").isNotNull()).select("primaryid", "country")
    return anova_additive(people.join(counts, "primaryid"), "n_terms", "drugname", "country")


def comedication_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Which co-medications go with more reactions per report, all of them considered together.

    A linear model of the reaction count on drug, sex, age and one indicator for each co-medication, whose
    coefficients carry a ridge penalty of 1, so that rare and always joint ones have an effect too.
    """
    cohort = shared_cohort(spark, folder)
    lines = normalized_drug_lines(read_table(spark, folder, "report_drug"))
    taken = (lines.where((F.col("role") != DEFAULT_SPEC.suspect_role) & (F.col("drugname") != ""))
             .select("primaryid", F.col("drugname").alias("comedication")).distinct())
    reports = cohort.groupBy("primaryid", "drugname").agg(F.count(F.lit(1)).alias("n"))
    pairs = cut_lineage(taken.join(reports, "primaryid").where(F.col("comedication") != F.col("drugname")).select("primaryid", "comedication", "n"))
    names = cut_lineage(numbered_names(pairs, "comedication"))
    columns = pairs.join(names, "comedication").groupBy("primaryid").agg(F.collect_list("column").alias("columns"))
    dense = [F.lit(1), F.col("drugname") == "OZEMPIC", F.col("drugname") == "TRULICITY", F.col("sex") == "M", F.col("age_years")]
    rows = cohort.join(columns, "primaryid", "left").select(
        F.col("num_reactions").alias("y"), F.lit(1).alias("weight"), F.array(*[c.cast("double") for c in dense]).alias("dense"),
        F.coalesce("columns", F.array().cast("array<int>")).alias("columns"))
    effects = SparseRows(rows, len(dense), names.count()).fit(penalty=1.0)[len(dense):]
    found = spark.createDataFrame(list(enumerate(effects.tolist())), "column int, effect double")
    return (pairs.groupBy("comedication").agg(F.sum("n").alias("n_cases")).join(names, "comedication").join(found, "column")
            .select("comedication", "n_cases", "effect"))
