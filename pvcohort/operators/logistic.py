"""Logistic regression by Newton's method over distributed sums.

Rows with equal predictors are counted together first.  Each step is then one aggregate over
those counts, and only the gradient and the information matrix reach the driver.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvcohort.functions.distributions import normal_sf
from pvcohort.operators.models import UndefinedModel, ols_fit
from pvcohort.session import cut_lineage

MAX_STEPS = 40
TOLERANCE = 1e-12


def logistic_coefficients(df: DataFrame, y: str, design: dict[str, Column]) -> DataFrame:
    """Maximum-likelihood log-odds of the 0/1 column ``y`` on an intercept and ``design``.

    One row per term: estimate, std_error, z, two-sided p, odds_ratio and its 95 % interval.
    Constant or collinear predictors raise, and so does a likelihood without a finite maximum,
    which happens when the predictors separate the outcomes.
    """
    names = list(design)
    moments = ols_fit(df, y, design)  # also refuses constant and collinear predictors
    mean = moments.xtx[0, 1:] / moments.n
    scale = np.sqrt(np.diag(moments.xtx)[1:] / moments.n - mean ** 2)
    counts = cut_lineage(df.select(F.col(y).cast("double").alias("_y"), *[c.cast("double").alias(n) for n, c in design.items()])
                         .groupBy(*names).agg(F.count(F.lit(1)).cast("double").alias("_n"), F.sum("_y").alias("_y")))
    x = [F.lit(1.0), *[(F.col(n) - float(m)) / float(s) for n, m, s in zip(names, mean, scale)]]
    k = len(x)
    rows = counts.select("_n", "_y", *[c.alias(f"_x{i}") for i, c in enumerate(x)])
    upper = [(i, j) for i in range(k) for j in range(i, k)]

    def sums(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Log-likelihood, gradient and information matrix at ``beta``."""
        eta = sum((F.lit(float(b)) * F.col(f"_x{i}") for i, b in enumerate(beta)), F.lit(0.0))
        fitted = rows.withColumn("_eta", eta).withColumn("_p", 1 / (1 + F.exp(-F.col("_eta"))))
        fitted = fitted.withColumn("_w", F.col("_n") * F.col("_p") * (1 - F.col("_p")))
        e = F.col("_eta")
        r = fitted.agg(
            F.sum(F.col("_y") * e - F.col("_n") * (F.greatest(e, F.lit(0.0)) + F.log1p(F.exp(-F.abs(e))))),
            *[F.sum((F.col("_y") - F.col("_n") * F.col("_p")) * F.col(f"_x{i}")) for i in range(k)],
            *[F.sum(F.col("_w") * F.col(f"_x{i}") * F.col(f"_x{j}")) for i, j in upper]).first()
        information = np.empty((k, k))
        for (i, j), v in zip(upper, r[1 + k:]):
            information[i, j] = information[j, i] = v
        return r[0], np.array(r[1: 1 + k], float), information

    beta = np.zeros(k)
    likelihood, gradient, information = sums(beta)
    for _ in range(MAX_STEPS):
        if np.linalg.cond(information) > 1e14:
            break
        step = np.linalg.solve(information, gradient)
        done = np.max(np.abs(step)) <= TOLERANCE * (1 + np.max(np.abs(beta)))
        while True:
            found = sums(beta + step)
            if done or found[0] >= likelihood - 1e-9 * abs(likelihood):
                break
            step = step / 2
        beta, (likelihood, gradient, information) = beta + step, found
        if done:
            return _table(df, ["Intercept", *names], beta, information, mean, scale)
    raise UndefinedModel("the likelihood has no finite maximum: the predictors separate the outcomes")


def _table(df, terms, beta, information, mean, scale) -> DataFrame:
    """The coefficients on the scale of the data, with errors and intervals."""
    back = np.diag(np.concatenate([[1.0], 1 / scale]))
    back[0, 1:] = -mean / scale
    estimate, error = back @ beta, np.sqrt(np.diag(back @ np.linalg.inv(information) @ back.T))
    q = NormalDist().inv_cdf(0.975)
    rows = [(t, float(b), float(s), float(b / s)) for t, b, s in zip(terms, estimate, error)]
    b, s = F.col("estimate"), F.col("std_error")
    return (df.sparkSession.createDataFrame(rows, "term string, estimate double, std_error double, z double")
            .select("*", (2 * normal_sf(F.abs("z"))).alias("p"), F.exp(b).alias("odds_ratio"),
                    F.exp(b - q * s).alias("ci_low"), F.exp(b + q * s).alias("ci_high")))
