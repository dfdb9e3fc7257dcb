"""pvcohort: adverse-event report cleaning, cohort assembly and classical statistics on Spark.

The library turns raw spontaneous-report extracts (demographics, drug and reaction lines)
into one analysis table per report and computes descriptive summaries, hypothesis tests,
linear models and chart data from it.  Every operator is a plain function from DataFrames
to a DataFrame; row-level work stays in Spark's JVM expressions, and only model-sized
results (a handful of group moments) ever reach the driver.
"""

from pvcohort.spec import CohortSpec, DEFAULT_SPEC

__all__ = ["CohortSpec", "DEFAULT_SPEC"]
