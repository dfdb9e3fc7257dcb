"""Jobs over raw extracts, as a table of lines or as text files: parse, quarantine, build the cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvcohort.plans.curate import write_curated_tables
from pvcohort.plans.reports import curated_path
from pvcohort.sources import extract as X
from pvcohort.sources.sinks import materialize_table, sink_parquet
from pvcohort.sources.tables import DEMO_COLUMNS, DRUG_COLUMNS, REAC_COLUMNS, ReportTables, read_table

#: The columns that each entity's table has even when no header names them.
ENTITIES = {"DEMO": DEMO_COLUMNS, "DRUG": DRUG_COLUMNS, "REAC": REAC_COLUMNS}


def _parse(spark: SparkSession, lines: DataFrame, folder: str) -> tuple[DataFrame, ReportTables]:
    """The parsed rows of ``lines`` and the string table of each entity, both written.

    The split lines are written once, in a folder for each entity and verdict; from that copy come
    the entity tables (columns matched by header name), the quarantine of malformed lines and the
    parsed rows, each reading its own folders only.  Raw text is kept for malformed lines alone.
    """
    split = materialize_table(X.split_lines(lines).withColumn("line", F.when(~F.col("ok"), F.col("line"))),
                              curated_path(spark, folder, "extract/split_lines"), partition_by=("entity", "ok"))
    parsed = (split.where("ok")
              .select("entity", "file_name", F.col("line_no").cast("bigint").alias("line_no"),
                      F.map_from_arrays("header", "values").alias("fields")))
    names = X.header_columns(split).collect()
    tables = []
    for entity, required in ENTITIES.items():
        cols = sorted({r["c"] for r in names if r["entity"] == entity} | set(required))
        tables.append(materialize_table(X.entity_table(parsed, entity, cols),
                                        curated_path(spark, folder, f"extract/{entity.lower()}")))
    sink_parquet(split.where(~F.col("ok")).select("file_name", "line_no", "reason", "line"),
                 curated_path(spark, folder, "extract/quarantine"))
    return parsed, ReportTables(*tables)


def parse_extract_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every extract file of every quarter in one job, from the table of their lines."""
    return _parse(spark, read_table(spark, folder, "extract_lines"), folder)[0]


def parse_extract_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw text files in ``folder``: the rows of ``parse_extract_lines``, from the files themselves."""
    return _parse(spark, X.scan_delimited(spark, folder, curated_path(spark, folder, "extract/lines")), folder)[0]


def cohort_from_extract_files(spark: SparkSession, folder: str) -> DataFrame:
    """From the raw text files in ``folder`` to the analysis table, with every curated table written."""
    lines = X.scan_delimited(spark, folder, curated_path(spark, folder, "extract/lines"))
    return write_curated_tables(spark, _parse(spark, lines, folder)[1], folder)["cohort"]


def quarantine_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Extract lines that cannot be parsed, with the reason, for review."""
    return X.quarantine_malformed_lines(read_table(spark, folder, "extract_lines"))
