"""Loading of the raw report tables.

The three report tables hold one line per report version (demographics), per drug on a
report and per reaction term on a report.  Every column is nullable text.  Readers select
only the columns a job uses so the Parquet scan prunes the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

DEMO_COLUMNS = ("primaryid", "caseid", "age", "age_cod", "wt", "wt_cod", "sex",
                "occr_country", "reporter_country")
DRUG_COLUMNS = ("primaryid", "role_cod", "drugname", "dose_amt", "dose_unit")
REAC_COLUMNS = ("primaryid", "pt")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Load a curated or raw Parquet table."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class ReportTables:
    demo: DataFrame
    drug: DataFrame
    reac: DataFrame


def read_report_tables(spark: SparkSession, folder: str) -> ReportTables:
    """The three raw report tables of an extract folder."""
    return ReportTables(
        demo=read_table(spark, folder, "report_demo"),
        drug=read_table(spark, folder, "report_drug"),
        reac=read_table(spark, folder, "report_reac"),
    )
