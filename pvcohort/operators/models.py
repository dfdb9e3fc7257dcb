"""Linear models from distributed moments.

* ANOVA: one keyed aggregate gives each factor cell's count, mean and within-cell sum of
  squares.  Every nested model's residual sum of squares is the within-cell SS plus the
  count-weighted residual SS of the cell means under that model, so the nested fits run
  on the cell table (one row per cell) and need no second pass over the data.  Degrees of
  freedom come from matrix rank, so empty cells are allowed.
* OLS: one aggregate of means and population covariances of the design columns; the
  k x k normal equations are solved on the driver, the only data to reach it.
* Residual diagnostics are a second pass with the coefficients as literals.

Tables of up to ``LOCAL_CELLS`` factor cells are fitted on the driver; the nested fits of larger ones,
with 100,000 levels and more, run as tasks over the cell table (``sparse_models``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pvcohort.functions.distributions import f_sf, studentized_range_quantile, studentized_range_sf, t_quantile, t_two_sided_p
from pvcohort.operators.inference import levene, normality_k2, with_k2
from pvcohort.operators.order_stats import per_group_table
from pvcohort.operators.sparse_models import additive_fit
from pvcohort.session import cut_lineage

LOCAL_CELLS = 10_000

ANOVA_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("df", T.DoubleType()),
    T.StructField("sum_sq", T.DoubleType()), T.StructField("mean_sq", T.DoubleType()),
    T.StructField("f", T.DoubleType()), T.StructField("p", T.DoubleType()),
])


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Listwise deletion: rows where every listed column is non-NULL (and not NaN)."""
    cond = None
    for c in cols:
        ok = F.col(c).isNotNull()
        if dict(df.dtypes).get(c) in ("double", "float"):
            ok = ok & ~F.isnan(c)
        cond = ok if cond is None else cond & ok
    return df.where(cond)


def cell_moments(df: DataFrame, y: str, factors: Sequence[str]) -> DataFrame:
    """Count, mean and within-cell sum of squares of ``y`` per factor cell."""
    return df.groupBy(*factors).agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("mean"),
                                    (F.var_pop(y) * F.count(F.lit(1))).alias("ss"))


def _design(cells: pd.DataFrame, terms: Sequence[tuple[str, ...]], levels: dict[str, list]) -> np.ndarray:
    """Treatment-coded design over the cells: intercept, then indicator products per term."""
    cols = [np.ones(len(cells))]
    for term in terms:
        combos = [[]]
        for f in term:
            combos = [c + [(f, lv)] for c in combos for lv in levels[f][1:]]
        for combo in combos:
            v = np.ones(len(cells))
            for f, lv in combo:
                v = v * (cells[f].to_numpy() == lv)
            cols.append(v)
    return np.column_stack(cols)


def _weighted_fit(cells: pd.DataFrame, X: np.ndarray) -> tuple[float, int]:
    """Count-weighted residual SS of the cell means and the rank of the design."""
    w = np.sqrt(cells["n"].to_numpy(float))
    Xw = X * w[:, None]
    yw = cells["mean"].to_numpy(float) * w
    rank = int(np.linalg.matrix_rank(Xw)) if len(cells) else 0
    if len(cells) == 0:
        return 0.0, 0
    beta, *_ = np.linalg.lstsq(Xw, yw, rcond=None)
    resid = yw - Xw @ beta
    return float(resid @ resid), rank


def _rss(cells, terms, levels):
    fit, rank = _weighted_fit(cells, _design(cells, terms, levels))
    return float(cells["ss"].sum()) + fit, rank


def _two_way_fits(df: DataFrame, y: str, a: str, b: str) -> dict[str, tuple[float, int]]:
    """Residual sum of squares and rank of the models with no factor, ``a``, ``b``, both (``a+b``) and all cells,
    and the number of rows (``n``)."""
    table = cut_lineage(cell_moments(df, y, [a, b]))
    if table.count() <= LOCAL_CELLS:
        cells = table.toPandas().sort_values([a, b]).reset_index(drop=True)
        levels = {f: sorted(cells[f].unique().tolist()) for f in (a, b)}
        terms = {"none": [], "a": [(a,)], "b": [(b,)], "a+b": [(a,), (b,)], "cells": [(a,), (b,), (a, b)]}
        noise = 1e-24 * float((cells["n"] * cells["mean"] ** 2).sum())  # what rounding leaves of an exact fit
        fits = {name: _rss(cells, t, levels) for name, t in terms.items()}
        return {name: (rss if rss > noise else 0.0, rank) for name, (rss, rank) in fits.items()} | {"n": (float(cells["n"].sum()), 0)}
    total = table.agg(F.sum("n").alias("n"), F.sum("ss").alias("ss"), F.count(F.lit(1)).alias("cells"),
                      (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean")).first()
    shifted = table.withColumn("mean", F.col("mean") - total["mean"])  # keeps the squares small

    def around_means(*by: str) -> tuple[float, int]:
        groups = shifted.groupBy(*by).agg(F.sum(F.col("n") * F.col("mean") ** 2).alias("squares"),
                                          F.sum(F.col("n") * F.col("mean")).alias("sum"), F.sum("n").alias("n"))
        r = groups.agg(F.sum(F.col("squares") - F.col("sum") ** 2 / F.col("n")).alias("ss"), F.count(F.lit(1)).alias("k")).first()
        return total["ss"] + r["ss"], r["k"]

    both, rank = additive_fit(table, a, b)
    return {"none": around_means(), "a": around_means(a), "b": around_means(b), "a+b": (total["ss"] + both, rank),
            "cells": (total["ss"], total["cells"]), "n": (float(total["n"]), 0)}


def _anova_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows (term, df, ss) -> the ANOVA table with mean squares, F against the last
    (residual) row and its upper-tail p."""
    res_df, res_ss = rows[-1][1], rows[-1][2]
    res_ms = res_ss / res_df if res_df > 0 else None
    out = []
    for term, dof, ss in rows[:-1]:
        ms = ss / dof if dof > 0 else None
        f = ms / res_ms if (ms is not None and res_ms) else None
        out.append((term, float(dof), float(ss), ms, f, None))
    out.append((rows[-1][0], float(res_df), float(res_ss), res_ms, None, None))
    frame = spark.createDataFrame(out, ANOVA_SCHEMA)
    dfr = float(res_df)
    return frame.withColumn(
        "p", F.when(F.col("f").isNotNull(), f_sf("f", "df", F.lit(dfr))).cast("double"))


def anova_one_way(df: DataFrame, y: str, factor: str) -> DataFrame:
    """One-way ANOVA table: the factor row and the Residual row."""
    src = complete_rows(df, [y, factor])
    grand = F.lit(src.agg(F.avg(y)).first()[0])
    r = cell_moments(src, y, [factor]).agg(F.count(F.lit(1)).alias("g"), F.sum("n").alias("n"), F.sum("ss").alias("within"),
                                           F.sum(F.col("n") * (F.col("mean") - grand) ** 2).alias("between")).first()
    n, within, between = (float(r[c] or 0) for c in ("n", "within", "between"))
    return _anova_frame(df.sparkSession, [(factor, r["g"] - 1, between), ("Residual", n - r["g"], within)])


def anova_two_way(df: DataFrame, y: str, a: str, b: str, typ: int = 1) -> DataFrame:
    """Two-way ANOVA with interaction: sequential (type 1, ``a`` first) or each main effect
    adjusted for the other (type 2).  Rows a, b, a:b and Residual."""
    if typ not in (1, 2):
        raise ValueError("typ must be 1 or 2")
    fits = _two_way_fits(complete_rows(df, [y, a, b]), y, a, b)
    r0, k0 = fits["none"] if typ == 1 else fits["b"]
    r1, k1 = fits["a"] if typ == 1 else fits["a+b"]
    (ra, ka), (rab, kab), (rfull, kfull) = fits["a"], fits["a+b"], fits["cells"]
    return _anova_frame(df.sparkSession, [(a, k1 - k0, r0 - r1), (b, kab - ka, ra - rab), (f"{a}:{b}", kfull - kab, rab - rfull),
                                          ("Residual", fits["n"][0] - kfull, rfull)])


def anova_additive(df: DataFrame, y: str, a: str, b: str) -> DataFrame:
    """Two factors without interaction, each adjusted for the other, with any number of levels.

    Rows a, b and Residual.  Levels that no chain of shared rows connects count as the data have them: the
    model's rank is the number of levels less the number of such parts.
    """
    fits = _two_way_fits(complete_rows(df, [y, a, b]), y, a, b)
    (ra, ka), (rb, kb), (rab, kab) = fits["a"], fits["b"], fits["a+b"]
    return _anova_frame(df.sparkSession, [(a, kab - kb, rb - rab), (b, kab - ka, ra - rab), ("Residual", fits["n"][0] - kab, rab)])


def with_cell_fit(df: DataFrame, y: str, factors: Sequence[str]) -> DataFrame:
    """Adds ``fitted`` (the factor cell's mean) and ``residual`` = y - fitted.

    Cell means are one row per cell; they are broadcast when the counted number of cells is
    within the limit and joined by a shuffle on the factors otherwise.
    """
    src = complete_rows(df, [y, *factors])
    means = src.groupBy(*factors).agg(F.avg(y).alias("fitted"))
    return (src.join(per_group_table(means, means.count()), list(factors))
            .withColumn("residual", F.col(y) - F.col("fitted")))


def anova_assumptions(df: DataFrame, y: str, factors: Sequence[str], counts: DataFrame | None = None) -> DataFrame:
    """Two rows: median-centred Levene over the factor cells and D'Agostino-Pearson K2 of
    the cell-mean residuals.  ``counts`` as in ``levene``."""
    src = complete_rows(df, [y, *factors])
    lev = levene(src, y, factors, counts).select(F.lit("levene").alias("test"), F.col("w").alias("statistic"), "p")
    res = with_cell_fit(src, y, factors)
    k2 = normality_k2(res, "residual").select(F.lit("normality").alias("test"), F.col("k2").alias("statistic"), "p")
    return lev.unionByName(k2)


def tukey_hsd(df: DataFrame, y: str, factor: str, alpha: float = 0.05) -> DataFrame:
    """Tukey-Kramer pairwise comparisons with the one-way error term of ``factor``.

    Levels are sorted; meandiff = mean(group2) - mean(group1); p_adj is the studentized
    range tail of |meandiff| / se on (g, N - g); the interval uses its 1 - alpha quantile.
    """
    cells = cut_lineage(cell_moments(complete_rows(df, [y, factor]), y, [factor])
                        .select(F.col(factor).cast("string").alias("level"), "n", "mean", "ss",
                                F.row_number().over(Window.orderBy(factor)).alias("i")))
    r = cells.agg(F.count(F.lit(1)).alias("g"), F.sum("n").alias("n"), F.sum("ss").alias("ss")).first()
    g, dfe = r["g"], float((r["n"] or 0) - r["g"])
    mse = F.lit(r["ss"] / dfe if dfe > 0 else None).cast("double")
    first = cells.where(F.col("i") < g).select(F.col("level").alias("group1"), F.col("n").alias("n1"), F.col("mean").alias("mean1"),
                                               F.explode(F.sequence(F.col("i") + 1, F.lit(g).cast("int"))).alias("i"))
    frame = (first.join(cells.select("i", F.col("level").alias("group2"), F.col("n").alias("n2"), F.col("mean").alias("mean2")), "i")
             .select("group1", "group2", (F.col("mean2") - F.col("mean1")).alias("meandiff"),
                     F.sqrt(mse / 2.0 * (1.0 / F.col("n1") + 1.0 / F.col("n2"))).alias("se"))
             .withColumn("k", F.lit(float(g))).withColumn("dfe", F.lit(dfe)))
    q = F.try_divide(F.abs(F.col("meandiff")), F.col("se"))  # NULL when no group varies
    frame = (frame.withColumn("p_adj", F.when(q.isNotNull(), F.least(F.lit(1.0), studentized_range_sf(q, F.col("k"), F.col("dfe")))))
             .withColumn("_qcrit", studentized_range_quantile(F.lit(1.0 - alpha), F.col("k"), F.col("dfe"))))
    return frame.select(
        "group1", "group2", "meandiff", "p_adj",
        (F.col("meandiff") - F.col("_qcrit") * F.col("se")).alias("lower"),
        (F.col("meandiff") + F.col("_qcrit") * F.col("se")).alias("upper"),
        (F.col("p_adj") < alpha).alias("reject"))


# ---------------------------------------------------------------- OLS


class UndefinedModel(ValueError):
    """The rows do not determine the model: too few of them, or constant or collinear predictors."""


@dataclass
class OlsFit:
    terms: list[str]
    beta: np.ndarray
    cov: np.ndarray
    n: int
    k: int
    rss: float
    tss: float
    xtx: np.ndarray
    design: dict[str, F.Column]
    y: str


def treatment_columns(factor: str, levels: Sequence[str], baseline: str, prefix: str) -> dict[str, F.Column]:
    """0/1 indicator columns against a baseline level, named ``<prefix>_<level>``."""
    return {f"{prefix}_{lv}": (F.col(factor) == lv).cast("double") for lv in levels if lv != baseline}


def ols_fit(df: DataFrame, y: str, design: dict[str, F.Column]) -> OlsFit:
    """Least squares of ``y`` on an intercept and the ``design`` columns.

    One aggregate gives n, the means and the population covariances of all columns; the
    coefficients solve the centred normal equations, and the uncentred X'X is rebuilt from
    the same moments for the standard errors.  Collinear or constant predictors raise.
    """
    names = list(design)
    src = df.select(F.col(y).cast("double").alias("_y"), *[c.alias(n) for n, c in design.items()])
    cols = ["_y", *names]
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m_{c}") for c in cols]
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(F.covar_pop(a, b).alias(f"c_{a}__{b}"))
    r = src.agg(*aggs).first()
    n = int(r["n"])
    k = len(names) + 1
    if n <= k:
        raise UndefinedModel(f"regression needs more than {k} complete rows, got {n}")
    m = np.array([r[f"m_{c}"] for c in cols], dtype=float)
    C = np.zeros((len(cols), len(cols)))
    for i, a in enumerate(cols):
        for j, b in enumerate(cols[i:], start=i):
            C[i, j] = C[j, i] = r[f"c_{a}__{b}"]
    cxx, cxy, vy = C[1:, 1:], C[1:, 0], C[0, 0]
    sd = np.sqrt(np.diag(cxx))
    if np.any(sd <= 0):
        bad = [names[i] for i in np.where(sd <= 0)[0]]
        raise UndefinedModel(f"regression is undefined: constant predictor(s) {bad} (a level may be absent)")
    corr = cxx / np.outer(sd, sd)
    if np.linalg.eigvalsh(corr).min() < 1e-10:
        raise UndefinedModel("regression is undefined: the predictors are collinear")
    slopes = np.linalg.solve(cxx, cxy)
    intercept = m[0] - slopes @ m[1:]
    beta = np.concatenate([[intercept], slopes])
    rss = max(float(n * (vy - slopes @ cxy)), 0.0)
    xtx = np.empty((k, k))
    xtx[0, 0] = n
    xtx[0, 1:] = xtx[1:, 0] = n * m[1:]
    xtx[1:, 1:] = n * (cxx + np.outer(m[1:], m[1:]))
    cov = rss / (n - k) * np.linalg.inv(xtx)
    return OlsFit(["Intercept", *names], beta, cov, n, k, rss, float(n * vy), xtx, design, y)


def ols_coefficients(spark: SparkSession, fit: OlsFit, level: float = 0.95) -> DataFrame:
    """term, estimate, std_error, t, p (two-sided, n - k df), ci_low, ci_high."""
    dof = fit.n - fit.k
    se = np.sqrt(np.diag(fit.cov))
    rows = [(t, float(b), float(s), float(b / s) if s > 0 else None) for t, b, s in zip(fit.terms, fit.beta, se)]
    half = t_quantile(F.lit(0.5 + level / 2.0), F.lit(float(dof))) * F.col("std_error")
    return (spark.createDataFrame(rows, "term string, estimate double, std_error double, t double")
            .select("term", "estimate", "std_error", "t", t_two_sided_p("t", F.lit(float(dof))).alias("p"),
                    (F.col("estimate") - half).alias("ci_low"), (F.col("estimate") + half).alias("ci_high")))


def ols_fitted(fit: OlsFit) -> F.Column:
    expr = F.lit(float(fit.beta[0]))
    for name, b in zip(fit.terms[1:], fit.beta[1:]):
        expr = expr + F.lit(float(b)) * fit.design[name]
    return expr


def ols_residuals(df: DataFrame, fit: OlsFit, keep: Sequence[str] = ("primaryid",)) -> DataFrame:
    """Fitted value and residual of every row, with the coefficients as literals."""
    fitted = ols_fitted(fit)
    return df.select(*keep, fitted.alias("fitted"), (F.col(fit.y).cast("double") - fitted).alias("residual"))


def _durbin_watson_parts(batches):
    prev = None
    for pdf in batches:
        if len(pdf) == 0:
            continue
        e = pdf["residual"].to_numpy(float)
        ssd = float(np.sum(np.diff(e) ** 2))
        if prev is None:
            first_key, first_e = pdf["_key"].iloc[0], e[0]
            total, last_e = ssd, e[-1]
        else:
            total += ssd + (e[0] - last_e) ** 2
            last_e = e[-1]
        prev = True
    if prev is not None:
        yield pd.DataFrame({"first_key": [first_key], "first_e": [first_e], "last_e": [last_e], "ssd": [total]})


def durbin_watson(residuals: DataFrame, order_by: str, partitions: int | None = None) -> float:
    """Sum of squared successive residual differences in ``order_by`` order, over RSS.

    Rows tying on the order key are taken in ascending residual order, so the statistic
    does not depend on how ties happen to be stored.  Equal (key, residual) rows add
    nothing to the sum, so they are first collapsed into one row by an aggregate with
    map-side combining; a key repeated on a third of all rows then costs one row.  The
    distinct pairs are range-partitioned and sorted; each partition returns its own sum
    and its first and last residual, and the driver adds the differences across the (few)
    partition boundaries.
    """
    spark = residuals.sparkSession
    p = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    src = residuals.select(F.col(order_by).alias("_key"), "residual").distinct()
    parts = (src.repartitionByRange(p, "_key", "residual").sortWithinPartitions("_key", "residual")
             .mapInPandas(_durbin_watson_parts, "first_key string, first_e double, last_e double, ssd double")
             .collect())
    parts = sorted(parts, key=lambda r: (r["first_key"], r["first_e"]))
    total = sum(r["ssd"] for r in parts)
    for a, b in zip(parts, parts[1:]):
        total += (b["first_e"] - a["last_e"]) ** 2
    rss = residuals.agg(F.sum(F.col("residual") * F.col("residual"))).first()[0]
    return total / rss if rss else float("nan")


def ols_summary(df: DataFrame, fit: OlsFit, order_by: str = "primaryid") -> DataFrame:
    """Goodness of fit and residual diagnostics: R2, adjusted R2, F and p, log-likelihood,
    AIC, BIC, residual skew and kurtosis, omnibus K2, Jarque-Bera, Durbin-Watson (residuals
    in ``order_by`` order) and the condition number of the uncentred X'X.

    Where the outcome is constant or fitted exactly, what divides by its variance or by the
    residuals' is NULL.
    """
    spark = df.sparkSession
    n, k, rss, tss = fit.n, fit.k, fit.rss, fit.tss
    res = ols_residuals(df, fit, keep=[order_by])
    mom = res.agg(F.skewness("residual").alias("skew"), (F.kurtosis("residual") + 3.0).alias("kurt")).first()
    eig = np.linalg.eigvalsh(fit.xtx)
    r2 = adj = fstat = ll = jb = skew = kurt = dw = None
    if tss > 0:
        r2 = 1.0 - rss / tss
        adj = 1.0 - (n - 1) / (n - k) * (1.0 - r2)
    if rss > 0 and mom["skew"] is not None:
        fstat = ((tss - rss) / (k - 1)) / (rss / (n - k))
        ll = -(n / 2.0) * (math.log(2 * math.pi * rss / n) + 1.0)
        skew, kurt = float(mom["skew"]), float(mom["kurt"])
        jb = n / 6.0 * (skew ** 2 + (kurt - 3.0) ** 2 / 4.0)
        dw = durbin_watson(res, order_by)
    row = (n, r2, adj, fstat, ll, None if ll is None else 2 * k - 2 * ll, None if ll is None else k * math.log(n) - 2 * ll,
           skew, kurt, jb, dw, float(math.sqrt(eig.max() / eig.min())))
    frame = spark.createDataFrame([row], "n bigint, r2 double, adj_r2 double, f double, log_lik double, "
                                         "aic double, bic double, skew double, kurtosis double, jb double, "
                                         "durbin_watson double, cond_no double")
    frame = with_k2(frame, "n", "skew", "kurtosis", "omnibus", "omnibus_p")
    return frame.select(
        "n", "r2", "adj_r2", "f", f_sf("f", F.lit(float(k - 1)), F.lit(float(n - k))).alias("f_p"),
        "log_lik", "aic", "bic", "skew", "kurtosis", "omnibus", "omnibus_p",
        "jb", F.exp(-F.col("jb") / 2.0).alias("jb_p"), "durbin_watson", "cond_no")
