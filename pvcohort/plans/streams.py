"""Streaming jobs over an extract folder: each processes every line available now, keeps
its progress in the shared checkpoint folder and returns the current result.  Calling a
job again resumes where the previous run stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvcohort.operators import summaries as S
from pvcohort.session import checkpoint_dir, output_dir, source_tag
from pvcohort.streaming.cohort_stream import CohortState, current_rows, latest_snapshot, run_stream
from pvcohort.streaming.extract_stream import parsed_so_far, run_extract_stream


def _locations(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    tag = source_tag(folder)
    return (output_dir(spark, "streams", tag, name),
            f"{checkpoint_dir(spark)}/pvcohort-streams/{tag}/{name}")


def _running_totals(state: CohortState, name: str, batch_id: int, new: DataFrame, old: DataFrame | None,
                    by: str, sums: dict[str, F.Column]) -> DataFrame:
    """Write and return the previous batch's totals plus ``new`` rows minus ``old`` rows; groups
    whose first total is 0 are dropped."""
    def counted(rows: DataFrame, sign: int) -> DataFrame:
        return rows.groupBy(by).agg(*[(F.sum(e) * sign).cast("bigint").alias(n) for n, e in sums.items()])

    parts, first = counted(new, 1), next(iter(sums))
    if old is not None:
        before = state.spark.read.parquet(f"{state.root}/{name}/batch={batch_id - 1}")
        parts = parts.unionByName(counted(old, -1)).unionByName(before)
    totals = parts.groupBy(by).agg(*[F.sum(n).cast("bigint").alias(n) for n in sums]).where(F.col(first) > 0)
    totals.write.mode("overwrite").parquet(f"{state.root}/{name}/batch={batch_id}")
    return state.spark.read.parquet(f"{state.root}/{name}/batch={batch_id}")


def _publish(state: CohortState, batch_id: int) -> None:
    """Per batch: the cohort's changes, its nausea rates and the top target-drug terms.

    Reports the batch touched are re-derived as of this batch and as of the one before;
    their difference updates running per-drug case counts and per-term report counts, and
    their new rows are the cohort's changes.
    """
    spark, root, keys = state.spark, state.root, state.touched_keys(batch_id)
    state.cohort(batch_id, keys).write.mode("overwrite").parquet(f"{root}/cohort_changes/batch={batch_id}")
    cohort = spark.read.parquet(f"{root}/cohort_changes/batch={batch_id}")
    before, old_terms = ((state.cohort(batch_id - 1, keys), state.reactions(batch_id - 1, keys))
                         if batch_id > 0 else (None, None))
    counts = _running_totals(state, "nausea_counts", batch_id, cohort, before, "drugname",
                             {"total_cases": F.lit(1), "nausea_cases": F.col("nausea_binary")})
    counts.withColumn("nausea_rate", F.try_divide(F.col("nausea_cases").cast("double"), F.col("total_cases"))) \
        .write.mode("overwrite").parquet(f"{root}/nausea_rates/batch={batch_id}")
    terms = _running_totals(state, "term_counts", batch_id, state.reactions(batch_id, keys), old_terms, "pt", {"n": F.lit(1)})
    S.top_k_of_counts(terms, "pt", 20, "n").write.mode("overwrite").parquet(f"{root}/top_terms/batch={batch_id}")


def _run_report_stream(spark: SparkSession, folder: str, files_per_trigger: int | None) -> str:
    """One streaming pipeline over the three report streams serves the cohort, nausea-rate
    and top-term jobs: they share its state, checkpoint and per-batch snapshots."""
    root, ck = _locations(spark, folder, "reports")
    run_stream(spark, folder, ["demo", "drug", "reac"], root, ck, _publish, files_per_trigger)
    return root


def stream_case_cohort(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """The cohort kept current from the demographics, drug and reaction streams."""
    root = _run_report_stream(spark, folder, files_per_trigger)
    return current_rows(spark, root, "cohort")


def stream_nausea_rate_by_drug(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Per-drug nausea rates kept current; a report leaves when a later line disqualifies it."""
    root = _run_report_stream(spark, folder, files_per_trigger)
    return latest_snapshot(spark, root, "nausea_rates")


def stream_target_top_reaction_terms(spark: SparkSession, folder: str,
                                     files_per_trigger: int | None = None) -> DataFrame:
    """The twenty most reported target-drug terms kept current from drug and reaction lines."""
    root = _run_report_stream(spark, folder, files_per_trigger)
    return latest_snapshot(spark, root, "top_terms")


def stream_parse_extract_lines(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Extract lines parsed as they land, headers possibly arriving after their lines."""
    root, ck = _locations(spark, folder, "extract")
    run_extract_stream(spark, folder, root, ck, files_per_trigger)
    return parsed_so_far(spark, root)
