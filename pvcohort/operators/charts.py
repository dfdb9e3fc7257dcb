"""The data behind the study's charts, as DataFrames: histogram bins, box-plot
statistics, Q-Q points, residual clouds and the coefficient forest."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pvcohort.functions.text import recode
from pvcohort.operators.order_stats import boxplot_stats, qq_points

__all__ = ["histogram", "residuals_vs_fitted", "density_grid", "coefficient_forest", "boxplot_stats", "qq_points"]


def histogram(df: DataFrame, col: str, bins: int = 30, reference: float | None = None) -> DataFrame:
    """Equal-width bins over [min, max]: bin k spans [lower, upper), the last bin also
    holds the maximum; empty bins are kept.  Adds the mean and a reference marker.

    Min, max and mean are one aggregated row, used as literals; the bin counts are one
    keyed aggregate over at most ``bins`` keys.
    """
    src = df.where(F.col(col).isNotNull() & ~F.isnan(col))
    spark = df.sparkSession
    m = src.agg(F.min(col).alias("lo"), F.max(col).alias("hi"), F.avg(col).alias("mean")).first()
    schema = T.StructType([T.StructField("bin", T.IntegerType()), T.StructField("lower", T.DoubleType()),
                           T.StructField("upper", T.DoubleType()), T.StructField("n", T.LongType()),
                           T.StructField("mean_age", T.DoubleType()), T.StructField("reference", T.DoubleType())])
    if m["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(m["lo"]), float(m["hi"])
    width = (hi - lo) / bins
    if hi > lo:
        x = F.col(col)
        k = F.least(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
        # Rounding can put a value next to its bin; the stated edges decide.
        k = (F.when((k > 1) & (x < F.lit(lo) + (k - 1) * F.lit(width)), k - 1)
             .when((k < bins) & (x >= F.lit(lo) + k * F.lit(width)), k + 1).otherwise(k))
    else:
        k = F.lit(1)
    counts = src.groupBy(k.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    edges = spark.createDataFrame(
        [(b, lo + (b - 1) * width, lo + b * width if b < bins else hi) for b in range(1, bins + 1)],
        "bin int, lower double, upper double")
    ref = F.lit(reference).cast("double")
    return (F.broadcast(edges).join(counts, "bin", "left")
            .select("bin", "lower", "upper", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    F.lit(float(m["mean"])).alias("mean_age"), ref.alias("reference"))
            .orderBy("bin"))


def residuals_vs_fitted(residuals: DataFrame) -> DataFrame:
    """Distinct (fitted, residual) points with their number of rows."""
    return residuals.groupBy("fitted", "residual").agg(F.count(F.lit(1)).alias("n"))


def density_grid(df: DataFrame, x: str, y: str, bins: int = 30) -> DataFrame:
    """A point cloud as counts on a grid: ``x`` and ``y`` each cut into ``bins`` of equal width.

    Bins run from a column's minimum to its maximum and are numbered from 1.  A bin includes its lower
    edge, the last one its upper edge too; equal values are all in bin 1.  Returns the bins of both
    columns, their middles and the number of rows, for pairs of bins that hold any, so the result is
    at most ``bins`` squared rows for any number of points.  Rows with a NULL are left out.
    """
    points = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    edges = points.agg(*[f(c).alias(f"{name}_{c}") for c in "xy" for name, f in (("min", F.min), ("max", F.max))]).first()
    if edges["min_x"] is None:
        edges = dict.fromkeys(("min_x", "max_x", "min_y", "max_y"), 0.0)

    def cut(c: str) -> Column:
        low, width = F.lit(edges[f"min_{c}"]), (edges[f"max_{c}"] - edges[f"min_{c}"]) / bins
        return F.least(F.floor((F.col(c) - low) / width) + 1, F.lit(bins)).cast("int") if width > 0 else F.lit(1)

    def middle(c: str) -> Column:
        low, width = edges[f"min_{c}"], (edges[f"max_{c}"] - edges[f"min_{c}"]) / bins
        return F.lit(low) + (F.col(f"{c}_bin") - 0.5) * F.lit(width)

    counts = points.groupBy(cut("x").alias("x_bin"), cut("y").alias("y_bin")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("x_bin").alias(f"{x}_bin"), F.col("y_bin").alias(f"{y}_bin"),
                         middle("x").alias(f"{x}_mid"), middle("y").alias(f"{y}_mid"), "n")


def coefficient_forest(coefficients: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Coefficients without the intercept, relabelled, with error-bar widths and their
    1-based position by estimate."""
    c = coefficients.where(F.col("term") != "Intercept")
    w = Window.orderBy("estimate", "term")
    return c.select(recode("term", labels).alias("label"), "estimate", "ci_low", "ci_high",
                    (F.col("estimate") - F.col("ci_low")).alias("err"),
                    F.row_number().over(w).cast("int").alias("position"))


def empty_like(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)
