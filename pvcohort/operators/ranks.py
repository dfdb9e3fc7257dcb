"""Tests on ranks, which don't assume normal data, from counted values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvcohort.functions.distributions import chi2_sf, normal_sf
from pvcohort.operators.order_stats import ranked_values


def rank_tests(values: DataFrame, measure: str, group: str, value: str = "value", count: str = "cnt") -> DataFrame:
    """Kruskal-Wallis test of all groups and Dunn's test of each pair, for each ``measure``.

    ``values`` has one row per measure, group and distinct value, with its number of rows.  Values are
    ranked within their measure, equal ones sharing the mean rank.  Returns measure, comparison ('all' or
    both groups' names), n, statistic (chi-squared, or z of the later name less the earlier) and p, which
    for pairs is multiplied by their number.  Where all values are equal or there is one group, both are NULL.
    """
    ranked = ranked_values(values, [measure], value, count=count).select(
        measure, value, "n", (F.col("start") + (F.col("cnt") + 1) / 2).alias("rank"), F.col("cnt").alias("ties"))
    # The ranks' sample variance, from the sum of squares over distinct values.
    spread = F.sum(F.col("ties") * (F.col("rank") - (F.col("n") + 1) / 2) ** 2)
    overall = ranked.groupBy(measure).agg(F.first("n").alias("n"), F.when(F.first("n") > 1, spread / (F.first("n") - 1)).alias("v"))
    groups = (values.join(ranked.select(measure, value, "rank"), [measure, value]).groupBy(measure, group)
              .agg(F.sum(count).alias("n_i"), (F.sum(F.col(count) * F.col("rank")) / F.sum(count)).alias("r_i")))
    between = F.sum(F.col("n_i") * (F.col("r_i") - (F.col("n") + 1) / 2) ** 2)
    tests = (groups.join(overall, measure).groupBy(measure)
             .agg(F.first("n").alias("n"), F.first("v").alias("v"), between.alias("b"), F.count(F.lit(1)).cast("double").alias("g"),
                  F.array_sort(F.collect_list(F.struct(F.col(group).alias("name"), "n_i", "r_i"))).alias("of")))
    defined = (F.col("v") > 0) & (F.col("g") > 1)
    both = tests.select(measure, F.lit("all").alias("comparison"), "n", F.when(defined, F.col("b") / F.col("v")).alias("statistic"), "g")
    both = both.withColumn("p", F.when(F.col("statistic").isNotNull(), chi2_sf("statistic", F.col("g") - 1))).drop("g")
    later = F.explode(F.expr("flatten(transform(of, (x, i) -> transform(slice(of, i + 2, size(of)), y -> struct(x, y))))")).alias("pair")
    pairs = tests.select(measure, "v", "g", later).select(measure, "v", "g", F.col("pair.x").alias("a"), F.col("pair.y").alias("b"))
    z = F.when(F.col("v") > 0, (F.col("b.r_i") - F.col("a.r_i")) / F.sqrt(F.col("v") * (1 / F.col("a.n_i") + 1 / F.col("b.n_i"))))
    pairs = pairs.select(measure, F.concat_ws("-", "a.name", "b.name").alias("comparison"), (F.col("a.n_i") + F.col("b.n_i")).alias("n"),
                         z.alias("statistic"), (F.col("g") * (F.col("g") - 1) / 2).alias("pairs"))
    p = F.when(F.col("statistic").isNotNull(), F.least(F.lit(1.0), 2 * normal_sf(F.abs("statistic")) * F.col("pairs")))
    return both.unionByName(pairs.withColumn("p", p).drop("pairs"))
