"""Rebuild every curated table from the raw tables in one run.

Tables are written in dependency order and each later table is built from the written
copies of the earlier ones, so no step is computed twice.  Every table is replaced whole
(see ``pvcohort.sources.sinks``): rerunning, or rerunning after a stop, leaves the same five
tables with no duplicates and nothing half written.  All are clustered by report, so joining any
two of them on ``primaryid`` needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvcohort.operators import cohort as C
from pvcohort.plans.reports import curated_path
from pvcohort.sources.sinks import materialize_clustered
from pvcohort.sources.tables import ReportTables, read_report_tables
from pvcohort.spec import DEFAULT_SPEC


def write_curated_tables(spark: SparkSession, raw: ReportTables, folder: str) -> dict[str, DataFrame]:
    """Write the five curated tables of ``raw``, filed under ``folder``; returns the written copies.

    ``pvcohort.curated.buckets`` sets the number of buckets; by default it is that of shuffle partitions.
    Tables written with different numbers still join, with a shuffle.
    """
    buckets = int(spark.conf.get("pvcohort.curated.buckets", None) or spark.conf.get("spark.sql.shuffle.partitions"))

    def write(df: DataFrame, table: str) -> DataFrame:
        return materialize_clustered(df, curated_path(spark, folder, table), "primaryid", buckets)

    demographics = write(C.clean_demographics(raw.demo, DEFAULT_SPEC), "demographics")
    exposures = write(C.single_suspect_exposures(raw.drug, DEFAULT_SPEC), "exposures")
    reactions = write(C.exposure_reactions(raw.reac, exposures), "reactions")
    return {
        "demographics": demographics, "exposures": exposures, "reactions": reactions,
        "reaction_counts": write(C.reaction_counts(reactions), "reaction_counts"),
        "cohort": write(C.build_case_cohort_from_terms(demographics, exposures, reactions, DEFAULT_SPEC), "cohort"),
    }


def curate_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write demographics, exposures, reactions, reaction counts and the cohort; return
    one row per table with its row count."""
    out = None
    for name, df in write_curated_tables(spark, read_report_tables(spark, folder), folder).items():
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out
