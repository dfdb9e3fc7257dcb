"""Exact order statistics computed in a distributed way.

Quantiles, medians, whiskers and Q-Q positions all need the rank of a value within its
group.  Rather than sorting rows, ``ranked_values`` works on distinct values:

1. count rows per (group, value) -- a keyed aggregate whose map-side partial results fold
   repeated values, so a value held by a third of all rows is one row after the shuffle;
2. cut each group's distinct values into ranges at approximate quantiles (a bounded sketch
   per group), total the counts per range and turn them into range offsets (a handful of
   rows per group);
3. inside each range, a running sum over the distinct values gives each value's exact
   start position.

No task ever holds a whole group: the largest window is one range of distinct values.
Exact quantiles then pick the values whose position span covers the needed positions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvcohort.functions.distributions import normal_quantile

_ALL = "_all_rows"


def _groups(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if by:
        return df, list(by)
    return df.withColumn(_ALL, F.lit(0)), [_ALL]


# Largest number of distinct values of one group that is ranked in a single window
# partition; wider groups are cut into ranges first.
MAX_VALUES_PER_TASK = 2_000_000

# Per-group tables (cut points, range offsets, quantiles) are broadcast while they hold at
# most this many entries (rows, or rows times cut points); larger ones are joined by a
# shuffle on the group keys.
MAX_BROADCAST_ENTRIES = 2_000_000


def per_group_table(table: DataFrame, entries: int) -> DataFrame:
    """``table`` marked for broadcast when its known size is within the limit."""
    return F.broadcast(table) if entries <= MAX_BROADCAST_ENTRIES else table


def count_values(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """The distinct non-NULL values of each group with their number of rows, ``cnt``.

    The functions of this module take such a table in place of the rows when ``count`` names its
    column, also with fewer ``by`` columns, so that a column is aggregated once for all its statistics.
    """
    return df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("cnt"))


def ranked_values(
    df: DataFrame, by: Sequence[str], value: str, max_values_per_task: int = MAX_VALUES_PER_TASK, count: str | None = None
) -> DataFrame:
    """One row per distinct non-NULL (group, value): ``cnt`` rows, ``start`` the number of
    smaller values in the group (0-based position of its first copy) and ``n`` the group's
    number of values.  With no ``by`` the whole input is one group (column ``_all_rows``).

    One small aggregate checks the widest group's number of distinct values.  Groups under
    ``max_values_per_task`` are ranked by one window per group; otherwise every group's
    distinct values are first cut into ranges so that each window partition stays under
    the limit.
    """
    return ranked_values_and_groups(df, by, value, max_values_per_task, count)[0]


def ranked_values_and_groups(
    df: DataFrame, by: Sequence[str], value: str, max_values_per_task: int = MAX_VALUES_PER_TASK, count: str | None = None
) -> tuple[DataFrame, int]:
    """``ranked_values`` and the number of groups, both from the same check aggregate."""
    src, keys = _groups(df.where(F.col(value).isNotNull()), by)
    vc = src.groupBy(*keys, value).agg((F.sum(count) if count else F.count(F.lit(1))).alias("cnt"))
    check = vc.groupBy(*keys).agg(F.count(F.lit(1)).alias("d")).agg(
        F.max("d").alias("widest"), F.count(F.lit(1)).alias("groups")).first()
    widest, groups = check["widest"] or 0, check["groups"]
    if widest <= max_values_per_task:
        running = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        whole = Window.partitionBy(*keys)
        return vc.select(*keys, value, "cnt", (F.sum("cnt").over(running) - F.col("cnt")).alias("start"),
                         F.sum("cnt").over(whole).alias("n")), groups
    ranges = min(10_000, 4 * -(-widest // max_values_per_task))
    return _ranked_in_ranges(vc, keys, value, ranges, groups), groups


def _ranked_in_ranges(vc: DataFrame, keys: list[str], value: str, ranges: int, groups: int) -> DataFrame:
    probs = [i / ranges for i in range(1, ranges)]
    cuts = vc.groupBy(*keys).agg(
        F.percentile_approx(value, probs, max(10000, 10 * ranges)).alias("cuts"),
        F.sum("cnt").alias("n"))
    x = vc.join(per_group_table(cuts, groups * ranges), keys)
    x = x.withColumn("range_id", F.size(F.filter("cuts", lambda c: c < F.col(value))))
    totals = x.groupBy(*keys, "range_id").agg(F.sum("cnt").alias("range_n"))
    offsets = totals.withColumn(
        "range_start",
        F.sum("range_n").over(Window.partitionBy(*keys).orderBy("range_id")) - F.col("range_n"))
    x = x.join(per_group_table(offsets.select(*keys, "range_id", "range_start"), groups * ranges),
               [*keys, "range_id"])
    within = Window.partitionBy(*keys, "range_id").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    x = x.withColumn("start", F.col("range_start") + F.sum("cnt").over(within) - F.col("cnt"))
    return x.select(*keys, value, "cnt", "start", "n")


def _value_at(pos: F.Column, value: str) -> F.Column:
    """Aggregate picking the value whose position span [start, start + cnt) holds ``pos``."""
    return F.max(F.when((F.col("start") <= pos) & (pos < F.col("start") + F.col("cnt")), F.col(value)))


def quantiles_of_ranked(rv: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float]) -> DataFrame:
    """Linearly interpolated quantiles per group from ``ranked_values`` output: quantile p
    sits at 0-based position p (n - 1) of the sorted values.  Returns ``keys``, ``n`` and
    one column per entry of ``probs`` (output name -> p)."""
    n = F.col("n")
    aggs = [F.first("n").alias("n")]
    for name, p in probs.items():
        h = F.lit(float(p)) * (n - 1)
        lo = F.floor(h)
        hi = F.least(lo + 1, n - 1)
        aggs += [_value_at(lo, value).alias(f"{name}__lo"), _value_at(hi, value).alias(f"{name}__hi"),
                 F.first(h - lo).alias(f"{name}__frac")]
    agg = rv.groupBy(*keys).agg(*aggs)
    out_cols = [
        (F.col(f"{name}__lo") + F.col(f"{name}__frac") * (F.col(f"{name}__hi") - F.col(f"{name}__lo"))).alias(name)
        for name in probs
    ]
    return agg.select(*keys, F.col("n").cast("bigint").alias("n"), *out_cols)


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value: str, probs: Mapping[str, float], count: str | None = None
) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per ``by`` group."""
    return exact_quantiles_and_groups(df, by, value, probs, count)[0]


def exact_quantiles_and_groups(
    df: DataFrame, by: Sequence[str], value: str, probs: Mapping[str, float], count: str | None = None
) -> tuple[DataFrame, int]:
    """``exact_quantiles`` and its number of groups (rows), known before it runs."""
    keys = list(by) if by else [_ALL]
    rv, groups = ranked_values_and_groups(df, by, value, count=count)
    q = quantiles_of_ranked(rv, keys, value, probs)
    return (q if by else q.drop(_ALL)), groups


def exact_median(df: DataFrame, by: Sequence[str], value: str, name: str = "median", count: str | None = None) -> DataFrame:
    return exact_quantiles(df, by, value, {name: 0.5}, count)


def boxplot_stats(df: DataFrame, by: Sequence[str], value: str, count: str | None = None) -> DataFrame:
    """Quartiles, whiskers (most extreme values within 1.5 IQR of the box) and the values
    outside the whiskers in ascending order, repeats kept.

    A value lies outside the whiskers exactly when it lies outside the 1.5 IQR fences, so
    whiskers and outliers come from one aggregate over the distinct values joined to their
    group's quartiles.  The outlier list is built from distinct (value, count) pairs and
    expanded only in the final one-row-per-group result.
    """
    keys = list(by) if by else [_ALL]
    rv, groups = ranked_values_and_groups(df, by, value, count=count)
    q = quantiles_of_ranked(rv, keys, value, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    x = rv.drop("n").join(per_group_table(q, groups), keys)
    iqr = F.col("q3") - F.col("q1")
    inside = (F.col(value) >= F.col("q1") - 1.5 * iqr) & (F.col(value) <= F.col("q3") + 1.5 * iqr)
    out = x.groupBy(*keys).agg(
        F.first("n").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col(value) >= F.col("q1") - 1.5 * iqr, F.col(value))).cast("double").alias("whisker_low"),
        F.max(F.when(F.col(value) <= F.col("q3") + 1.5 * iqr, F.col(value))).cast("double").alias("whisker_high"),
        F.sum(F.when(~inside, F.col("cnt")).otherwise(F.lit(0))).cast("bigint").alias("n_outliers"),
        F.array_sort(F.collect_list(F.when(~inside, F.struct(F.col(value).alias("v"), F.col("cnt").alias("c")))))
        .alias("_out"))
    outliers = F.flatten(F.transform("_out", lambda s: F.array_repeat(s["v"].cast("double"), s["c"].cast("int"))))
    return out.select(*(by or []), "n", "q1", "median", "q3", "whisker_low", "whisker_high",
                      "n_outliers", outliers.alias("outliers"))


def positions(df: DataFrame, value: str, chunk: int = 1 << 16, count: str | None = None) -> DataFrame:
    """Every non-NULL value with its 1-based position ``i`` in ascending order (equal values
    take consecutive positions).  Values repeated more than ``chunk`` times are expanded
    in chunks spread over tasks, so no task builds one huge array."""
    rv = ranked_values(df, [], value, count=count)
    chunks = rv.select(value, "cnt", "start",
                       F.explode(F.sequence(F.lit(0), F.floor((F.col("cnt") - 1) / chunk).cast("bigint"))).alias("chunk"))
    chunks = chunks.repartition(value, "chunk")
    first = F.col("start") + F.col("chunk") * chunk + 1
    last = F.least(F.col("start") + F.col("cnt"), F.col("start") + (F.col("chunk") + 1) * chunk)
    return chunks.select(F.explode(F.sequence(first, last)).alias("i"), value)


def qq_points(df: DataFrame, value: str, name: str = "value", counts: DataFrame | None = None) -> DataFrame:
    """Normal Q-Q points: position ``i``, the value, the normal quantile of i/(n + 1) and
    the reference line mean + population SD * quantile.

    The three moments are one aggregated row, read once and used as literals.  ``counts`` may hold the
    same values counted (see ``count_values``).
    """
    src = df.where(F.col(value).isNotNull())
    m = src.agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"),
                F.stddev_pop(value).alias("sd")).first()
    n, mean, sd = int(m["n"]), m["mean"], m["sd"]
    theo = normal_quantile(F.col("i") / F.lit(float(n + 1)))
    ranked = positions(src, value) if counts is None else positions(counts, value, count="cnt")
    pts = ranked.select(F.col("i").cast("bigint").alias("i"),
                                       F.col(value).cast("double").alias(name),
                                       theo.alias("theoretical"))
    line = (F.lit(mean) + F.lit(sd) * F.col("theoretical")) if n else F.lit(None).cast("double")
    return pts.withColumn("line", line.cast("double"))
