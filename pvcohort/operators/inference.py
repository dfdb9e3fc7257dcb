"""Hypothesis tests and intervals as one distributed aggregate plus arithmetic.

Each test reduces its input to a few moments per group with native aggregates (count,
mean, variance, central moments); the statistic and its tail probability are Column
expressions on that one aggregated row per group.  Degenerate inputs (too few rows, no
spread) give NULL statistics instead of errors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvcohort.functions.distributions import (
    chi2_sf,
    f_sf,
    normal_cdf,
    normal_quantile,
    normal_sf,
    t_quantile,
    t_two_sided_p,
)
from pvcohort.operators.order_stats import exact_quantiles_and_groups, per_group_table
from pvcohort.operators.selection import first_rows

Z975 = 1.959963984540054  # 0.975 quantile of the standard normal


def _nonnull(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNotNull() & ~F.isnan(F.col(col).cast("double")))


def ttest_one_sample(df: DataFrame, col: str, mu: float) -> DataFrame:
    """Two-sided one-sample t-test: n, mean, sd, se, t, df, p."""
    agg = _nonnull(df, col).agg(F.count(F.lit(1)).alias("n"), F.avg(col).alias("mean"),
                                F.stddev_samp(col).alias("sd"))
    valid = (F.col("n") >= 2) & (F.col("sd") > 0)
    se = F.when(F.col("n") >= 2, F.col("sd") / F.sqrt(F.col("n")))
    t = F.when(valid, (F.col("mean") - F.lit(mu)) / se)
    return (agg.select("n", "mean", F.when(F.col("n") >= 2, F.col("sd")).alias("sd"), se.alias("se"), t.alias("t"),
                       F.when(F.col("n") >= 2, F.col("n") - 1).cast("bigint").alias("df"))
            .withColumn("p", F.when(valid, t_two_sided_p("t", "df"))))


def mean_ci(df: DataFrame, col: str, by: Sequence[str] = (), level: float = 0.95) -> DataFrame:
    """Student-t interval of the mean per group: n, mean, sd, se, ci_low, ci_high."""
    agg = _nonnull(df, col).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(col).alias("mean"), F.stddev_samp(col).alias("sd"))
    ok = F.col("n") >= 2
    q = t_quantile(F.lit(0.5 + level / 2.0), (F.col("n") - 1).cast("double"))
    se = F.when(ok, F.col("sd") / F.sqrt(F.col("n")))
    out = agg.select(*by, "n", "mean", F.when(ok, F.col("sd")).alias("sd"), se.alias("se"),
                     F.when(ok, q).alias("_q"))
    return out.select(*by, "n", "mean", "sd", "se",
                      (F.col("mean") - F.col("_q") * F.col("se")).alias("ci_low"),
                      (F.col("mean") + F.col("_q") * F.col("se")).alias("ci_high"))


def cohens_d(df: DataFrame, col: str, mu: float) -> DataFrame:
    """Effect size (mean - mu) / sample SD; NULL when the SD is NULL or 0."""
    agg = _nonnull(df, col).agg(F.avg(col).alias("mean"), F.stddev_samp(col).alias("sd"))
    return agg.select(F.when(F.col("sd") > 0, (F.col("mean") - F.lit(mu)) / F.col("sd")).alias("cohens_d"))


def with_k2(df: DataFrame, n: str, b1: str, b2: str, k2: str = "k2", p: str = "k2_p") -> DataFrame:
    """Adds the D'Agostino-Pearson omnibus statistic and its p-value computed from the
    columns ``n``, skewness ``b1`` = m3/m2^1.5 and kurtosis ``b2`` = m4/m2^2 (D'Agostino,
    Belanger and D'Agostino 1990).  Intermediate terms are staged as columns so every
    projection stays small enough for whole-stage code generation."""
    # The formulas hold from 8 values on; below, everything derived from the count is NULL.
    df = df.withColumn("_k_n", F.when(F.col(n) >= 8, F.col(n).cast("double")))
    n = F.col("_k_n")
    df = df.withColumns({
        "_k_y": F.col(b1) * F.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2))),
        "_k_beta2": 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9)),
        "_k_x": (F.col(b2) - 3.0 * (n - 1) / (n + 1))
        / F.sqrt(24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))),
        "_k_sb1": 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
        * F.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))),
    })
    df = df.withColumn("_k_w2", F.sqrt(2.0 * (F.col("_k_beta2") - 1)) - 1)
    sb1 = F.col("_k_sb1")
    df = df.withColumns({
        "_k_yy": F.col("_k_y") / F.sqrt(2.0 / (F.col("_k_w2") - 1)),
        "_k_delta": 1.0 / F.sqrt(F.log(F.sqrt(F.col("_k_w2")))),
        "_k_a": 6.0 + 8.0 / sb1 * (2.0 / sb1 + F.sqrt(1 + 4.0 / (sb1 * sb1))),
    })
    a = F.col("_k_a")
    df = df.withColumn("_k_ratio", (1 - 2.0 / a) / (1 + F.col("_k_x") * F.sqrt(2.0 / (a - 4.0))))
    ratio = F.col("_k_ratio")
    yy = F.col("_k_yy")
    df = df.withColumns({
        "_k_z1": F.col("_k_delta") * F.log(yy + F.sqrt(yy * yy + 1)),
        "_k_z2": (1 - 2.0 / (9.0 * a) - F.signum(ratio) * F.pow(F.abs(ratio), 1.0 / 3.0)) / F.sqrt(2.0 / (9.0 * a)),
    })
    df = df.withColumn(k2, F.col("_k_z1") * F.col("_k_z1") + F.col("_k_z2") * F.col("_k_z2"))
    df = df.withColumn(p, F.exp(-F.col(k2) / 2.0))
    return df.drop(*[c for c in df.columns if c.startswith("_k_")])


def central_moments(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """n, b1 = m3/m2^1.5 and b2 = m4/m2^2 of ``col`` per group (population moments)."""
    return _nonnull(df, col).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.skewness(col).alias("b1"),
        (F.kurtosis(col) + F.lit(3.0)).alias("b2"), F.var_pop(col).alias("_m2"))


def normality_k2(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """D'Agostino-Pearson test: n, b1, b2, k2, p; all but n NULL below 8 values or no spread."""
    m = with_k2(central_moments(df, col, by), "n", "b1", "b2", "_k2", "_p")
    ok = (F.col("n") >= 8) & (F.col("_m2") > 0)
    return m.select(*by, "n", F.when(ok, F.col("b1")).alias("b1"), F.when(ok, F.col("b2")).alias("b2"),
                    F.when(ok, F.col("_k2")).alias("k2"), F.when(ok, F.col("_p")).alias("p"))


def ttest_welch(df: DataFrame, col: str, group: str, a: str, b: str) -> DataFrame:
    """Welch's unequal-variance t-test of mean(a) - mean(b), with unrounded df."""
    src = _nonnull(df, col).where(F.col(group).isin(a, b))
    is_a, is_b = F.col(group) == a, F.col(group) == b
    agg = src.agg(
        F.count_if(is_a).alias("n_a"), F.avg(F.when(is_a, F.col(col))).alias("mean_a"),
        F.var_samp(F.when(is_a, F.col(col))).alias("s2_a"),
        F.count_if(is_b).alias("n_b"), F.avg(F.when(is_b, F.col(col))).alias("mean_b"),
        F.var_samp(F.when(is_b, F.col(col))).alias("s2_b"))
    va = F.col("s2_a") / F.col("n_a")
    vb = F.col("s2_b") / F.col("n_b")
    ok = (F.col("n_a") >= 2) & (F.col("n_b") >= 2) & ((F.col("s2_a") > 0) | (F.col("s2_b") > 0))
    t = F.when(ok, (F.col("mean_a") - F.col("mean_b")) / F.sqrt(va + vb))
    dof = F.when(ok, (va + vb) * (va + vb) / (va * va / (F.col("n_a") - 1) + vb * vb / (F.col("n_b") - 1)))
    return (agg.select("n_a", "mean_a", "n_b", "mean_b", t.alias("t"), dof.alias("df"))
            .withColumn("p", t_two_sided_p("t", "df")))


def one_way_f(df: DataFrame, y: str, group: str) -> DataFrame:
    """One-way ANOVA F of ``y`` across groups: g, N, ss_between, ss_within, F, df1, df2, p.

    Group moments come from one keyed aggregate; the between and within sums of squares
    are combined from the group rows (count-weighted), so no row-level pass is repeated.
    """
    gm = _nonnull(df, y).groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.avg(y).alias("mean"), F.var_pop(y).alias("vp"))
    tot = gm.agg(
        F.count(F.lit(1)).alias("g"), F.sum("n").alias("N"),
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("grand"),
        F.sum(F.col("n") * F.col("vp")).alias("ss_within"),
        F.collect_list(F.struct("n", "mean")).alias("_gm"))
    between = F.aggregate(
        "_gm", F.lit(0.0),
        lambda acc, s: acc + s["n"] * (s["mean"] - F.col("grand")) * (s["mean"] - F.col("grand")))
    out = tot.select("g", "N", between.alias("ss_between"), "ss_within")
    df1 = F.col("g") - 1
    df2 = F.col("N") - F.col("g")
    ok = (F.col("g") >= 2) & (df2 > 0) & (F.col("ss_within") > 0)
    f = F.when(ok, (F.col("ss_between") / df1) / (F.col("ss_within") / df2))
    return out.select("g", "N", "ss_between", "ss_within", f.alias("f"),
                      F.when(F.col("g") >= 2, df1).cast("bigint").alias("df1"),
                      F.when(df2 > 0, df2).cast("bigint").alias("df2")).withColumn("p", f_sf("f", "df1", "df2"))


def levene(df: DataFrame, y: str, groups: Sequence[str], counts: DataFrame | None = None) -> DataFrame:
    """Median-centred Levene (Brown-Forsythe) test: the one-way F of |y - group median|.

    Exact group medians are joined back (one row per group) and the deviations go through
    ``one_way_f``.  ``counts`` may hold the same values counted by group (see ``count_values``), which
    saves the medians a pass over the rows.  Returns w, df1, df2, p.
    """
    src = _nonnull(df, y)
    key = "_cell"
    cell = F.to_json(F.struct(*groups))
    src = src.withColumn(key, cell)
    med, cells = exact_quantiles_and_groups(src if counts is None else counts.withColumn(key, cell), [key], y, {"_median": 0.5},
                                            None if counts is None else "cnt")
    dev = src.join(per_group_table(med.select(key, "_median"), cells), key) \
        .withColumn("_z", F.abs(F.col(y) - F.col("_median")))
    r = one_way_f(dev, "_z", key)
    return r.select(F.col("f").alias("w"), "df1", "df2", "p")


def expected_counts(df: DataFrame, flag: str, p0: float) -> DataFrame:
    """n, successes x, and the expected successes n p0 and failures n (1 - p0)."""
    agg = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(flag) == 1).alias("x"))
    return agg.select("n", "x", (F.col("n") * F.lit(p0)).alias("expected_successes"),
                      (F.col("n") * F.lit(1.0 - p0)).alias("expected_failures"))


def _wilson(q: Column, n: Column, sign: float) -> Column:
    z2 = Z975 * Z975
    centre = q + z2 / (2 * n)
    half = Z975 * F.sqrt(q * (1 - q) / n + z2 / (4 * n * n))
    return (centre + F.lit(sign) * half) / (1 + z2 / n)


def prop_test_one(df: DataFrame, flag: str, p0: float) -> DataFrame:
    """Continuity-corrected one-sample proportion test with Wilson's interval."""
    agg = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(flag) == 1).alias("x"))
    n = F.col("n").cast("double")
    x = F.col("x").cast("double")
    dev = F.abs(x - n * p0)
    c = F.least(F.lit(0.5), dev)
    ok = F.col("n") > 0
    chi2 = F.when(ok, (dev - c) * (dev - c) / (n * p0 * (1 - p0)))
    q_lo = (x - c) / n
    q_hi = (x + c) / n
    lo = F.when(q_lo <= 0, F.lit(0.0)).otherwise(_wilson(q_lo, n, -1.0))
    hi = F.when(q_hi >= 1, F.lit(1.0)).otherwise(_wilson(q_hi, n, 1.0))
    return agg.select("n", "x", F.when(ok, x / n).alias("estimate"), chi2.alias("chi2"),
                      F.when(ok, chi2_sf(chi2, F.lit(1.0))).alias("p"),
                      F.when(ok, lo).alias("ci_low"), F.when(ok, hi).alias("ci_high"))


def prop_test_two(df: DataFrame, flag: str, group: str, a: str, b: str) -> DataFrame:
    """Continuity-corrected two-sample proportion test (a against b) with the interval of
    the difference p_a - p_b."""
    is_a, is_b = F.col(group) == a, F.col(group) == b
    succ = F.col(flag) == 1
    agg = df.where(F.col(group).isin(a, b)).agg(
        F.count_if(is_a & succ).alias("x_a"), F.count_if(is_a).alias("n_a"),
        F.count_if(is_b & succ).alias("x_b"), F.count_if(is_b).alias("n_b"))
    # An empty group has no proportion: its count becomes NULL and so does all that follows.
    xa, na, xb, nb = (F.nullif(F.col(c).cast("double"), F.lit(0.0)) if c[0] == "n" else F.col(c).cast("double")
                      for c in ("x_a", "n_a", "x_b", "n_b"))
    pa, pb = xa / na, xb / nb
    d = pa - pb
    h = 1 / na + 1 / nb
    c = F.least(F.lit(0.5), F.abs(d) / h)
    pool = (xa + xb) / (na + nb)
    cells = [(xa, na * pool), (na - xa, na * (1 - pool)), (xb, nb * pool), (nb - xb, nb * (1 - pool))]
    chi2 = None
    for o, e in cells:
        term = F.try_divide((F.abs(o - e) - c) * (F.abs(o - e) - c), e)
        chi2 = term if chi2 is None else chi2 + term
    exp_ok = None
    for _, e in cells:
        exp_ok = (e > 0) if exp_ok is None else exp_ok & (e > 0)
    ok = (F.col("n_a") > 0) & (F.col("n_b") > 0) & exp_ok
    width = Z975 * F.sqrt(pa * (1 - pa) / na + pb * (1 - pb) / nb) + c * h
    return agg.select(
        "x_a", "n_a", "x_b", "n_b",
        F.when(F.col("n_a") > 0, pa).alias("p_a"), F.when(F.col("n_b") > 0, pb).alias("p_b"),
        F.when(ok, chi2).alias("chi2"), F.when(ok, chi2_sf(chi2, F.lit(1.0))).alias("p"),
        F.when(ok, F.greatest(F.lit(-1.0), d - width)).alias("ci_low"),
        F.when(ok, F.least(F.lit(1.0), d + width)).alias("ci_high"))


# ---------------------------------------------------------------- Shapiro-Wilk

# Royston (1992, 1995) polynomial coefficients, lowest order first: corrections of the two
# extreme coefficients (in 1/sqrt(n)), small-sample (n <= 11) gamma, mean and log-sd of the
# transformed statistic, and the large-sample mean and log-sd in log(n).
_SW_C1 = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_SW_C2 = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_SW_G = (-2.273, 0.459)
_SW_C3 = (0.5440, -0.39978, 0.025054, -6.714e-4)
_SW_C4 = (1.3822, -0.77857, 0.062767, -0.0020322)
_SW_C5 = (-1.5861, -0.31082, -0.083751, 0.0038915)
_SW_C6 = (-0.4803, -0.082676, 0.0030302)



def _poly(coefs, x: Column) -> Column:
    acc = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def shapiro_wilk(
    df: DataFrame, col: str, by: Sequence[str], order_by: str, max_n: int = 5000
) -> DataFrame:
    """Shapiro-Wilk W and p per group on the first ``max_n`` rows in ``order_by`` order.

    Rows tying on ``order_by`` are taken in ascending value order, so the sample does not
    depend on how ties happen to be stored.

    The sample is selected task by task (see ``first_rows``), so no task sorts a whole group; the
    normal scores and coefficients are then window aggregates over groups of at most ``max_n`` rows.
    """
    sample = first_rows(_nonnull(df, col).select(*by, order_by, col), by, [order_by, col], max_n)
    g = Window.partitionBy(*by)
    ranked = (sample.withColumn("i", F.row_number().over(Window.partitionBy(*by).orderBy(col)))
              .withColumn("n", F.count(F.lit(1)).over(g)))
    n = F.col("n").cast("double")
    m = normal_quantile((F.col("i") - 0.375) / (n + 0.25))
    ranked = ranked.withColumn("m", m)
    # Below 3 values there is no statistic, and a sum of NULL keeps its terms from being computed.
    ranked = (ranked.withColumn("S", F.when(F.col("n") >= 3, F.sum(F.col("m") * F.col("m")).over(g)))
              .withColumn("m_n", F.max(F.when(F.col("i") == F.col("n"), F.col("m"))).over(g))
              .withColumn("m_n1", F.max(F.when(F.col("i") == F.col("n") - 1, F.col("m"))).over(g)))
    u = 1.0 / F.sqrt(n)
    a_n = F.col("m_n") / F.sqrt("S") + _poly(_SW_C1, u)
    a_n1 = F.col("m_n1") / F.sqrt("S") + _poly(_SW_C2, u)
    big = n > 5
    phi = F.when(big, (F.col("S") - 2 * F.col("m_n") ** 2 - 2 * F.col("m_n1") ** 2) / (1 - 2 * a_n ** 2 - 2 * a_n1 ** 2)) \
        .otherwise((F.col("S") - 2 * F.col("m_n") ** 2) / (1 - 2 * a_n ** 2))
    i, nn = F.col("i"), F.col("n")
    coef = (F.when(nn == 3, F.when(i == 1, -math.sqrt(0.5)).when(i == 3, math.sqrt(0.5)).otherwise(0.0))
            .when(i == nn, a_n).when(i == 1, -a_n)
            .when(big & (i == nn - 1), a_n1).when(big & (i == 2), -a_n1)
            .otherwise(F.col("m") / F.sqrt(phi)))
    agg = ranked.groupBy(*by).agg(
        F.first("n").alias("n"), F.sum(coef * F.col(col)).alias("_num"),
        (F.var_pop(col) * F.count(F.lit(1))).alias("_ssq"))
    ok = (F.col("n") >= 3) & (F.col("_ssq") > 0)
    w = F.least(F.lit(1.0), F.col("_num") * F.col("_num") / F.col("_ssq"))
    nd = F.col("n").cast("double")
    y = F.log(1 - F.col("w"))
    gamma = _poly(_SW_G, nd)
    small_z = (-F.log(gamma - y) - _poly(_SW_C3, nd)) / F.exp(_poly(_SW_C4, nd))
    ln = F.log(nd)
    large_z = (y - _poly(_SW_C5, ln)) / F.exp(_poly(_SW_C6, ln))
    p3 = F.greatest(F.lit(0.0), F.lit(6.0 / math.pi) * (F.asin(F.sqrt("w")) - F.lit(math.asin(math.sqrt(0.75)))))
    p = (F.when(F.col("n") == 3, p3)
         .when(F.col("n") <= 11, F.when(y >= gamma, F.lit(1e-99)).otherwise(normal_sf(small_z)))
         .otherwise(normal_sf(large_z)))
    return (agg.select(*by, F.col("n").cast("bigint").alias("n"), F.when(ok, w).alias("w"))
            .withColumn("p", F.when(F.col("w").isNotNull(), F.least(F.lit(1.0), p))))


__all__ = [
    "ttest_one_sample", "mean_ci", "cohens_d", "normality_k2", "ttest_welch", "one_way_f", "levene",
    "expected_counts", "prop_test_one", "prop_test_two", "shapiro_wilk", "with_k2",
    "central_moments", "normal_cdf",
]
