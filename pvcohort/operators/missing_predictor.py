"""Regression with a predictor that some rows miss, by maximum likelihood over all rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvcohort.functions.distributions import normal_sf
from pvcohort.operators.models import UndefinedModel, ols_fit


def regression_with_missing(df: DataFrame, y: str, design: dict[str, Column], partial: str) -> DataFrame:
    """Coefficients of ``y`` on an intercept, ``design`` and the column ``partial``, which may be NULL.

    ``partial`` is taken as normal with a mean linear in the design, and ``y`` as normal given both.  The
    likelihood of all observed values splits into that of ``y`` given the design (all rows) and of ``partial``
    given the design and ``y`` (complete rows).  Both are least-squares fits, and the coefficients asked for,
    with their standard errors, are functions of theirs.  So two aggregates replace an iteration.

    Returns term, estimate, std_error, z and p (two-sided).  Raises ``UndefinedModel`` where the maximum isn't
    finite and unique.
    """
    outcome = ols_fit(df, y, design)
    given = ols_fit(df.where(F.col(partial).isNotNull()), partial, design | {y: F.col(y).cast("double")})
    k, s1, s2 = outcome.k, outcome.rss / outcome.n, given.rss / given.n
    if min(s1, s2) <= 1e-12 * max(outcome.tss / outcome.n, given.tss / given.n):
        raise UndefinedModel("the likelihood has no finite maximum: a fit leaves no residual")
    a, b, c = outcome.beta, given.beta[:k], given.beta[k]
    total = s2 + c * c * s1  # variance of the partial predictor given the design
    slope = c * s1 / total
    beta = np.append(a - slope * (b + c * a), slope)
    # Derivatives of beta by a, b, c, s1 and s2, for the covariance of a function of estimates.
    by = np.array([s1 * (s2 - c * c * s1), c * s2, -c * s1]) / total ** 2
    rows = np.hstack([(1 - slope * c) * np.eye(k), -slope * np.eye(k), -np.outer(b + c * a, by)])
    rows[:, 2 * k] -= slope * a
    jacobian = np.vstack([rows, np.concatenate([np.zeros(2 * k), by])])
    cov = np.zeros((2 * k + 3, 2 * k + 3))
    cov[:k, :k] = s1 * np.linalg.inv(outcome.xtx)
    cov[k:2 * k + 1, k:2 * k + 1] = s2 * np.linalg.inv(given.xtx)
    cov[2 * k + 1, 2 * k + 1], cov[2 * k + 2, 2 * k + 2] = 2 * s1 ** 2 / outcome.n, 2 * s2 ** 2 / given.n
    error = np.sqrt(np.diag(jacobian @ cov @ jacobian.T))
    found = [(t, float(e), float(s), float(e / s)) for t, e, s in zip([*outcome.terms, partial], beta, error)]
    frame = df.sparkSession.createDataFrame(found, "term string, estimate double, std_error double, z double")
    return frame.withColumn("p", 2 * normal_sf(F.abs("z")))
