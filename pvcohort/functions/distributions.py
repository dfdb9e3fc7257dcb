"""Probability functions as Spark Column expressions.

* Tail probabilities of t, F and chi-square call the regularised beta and gamma functions
  of Apache Commons Math, which ships with Spark, through ``try_reflect``: they run in the
  JVM on aggregated rows (one per test).
* The normal quantile is Wichura's algorithm AS 241 (1988) written as a Column expression,
  so it can run on every data row (Q-Q points, Shapiro-Wilk scores) inside codegen.
* Student's t quantile is found from its tail probability with Newton's method, in the JVM too.
* The studentized range needs quadrature; it is an Arrow-batched pandas UDF over the aggregated rows.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pvcohort.functions import numeric

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"
_ERF = "org.apache.commons.math3.special.Erf"
#: Far more than any quantile needs: the slowest case, df = 1, doubles t in each step at first.
NEWTON_STEPS = 50


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def _jvm(cls: str, method: str, *args: Column) -> Column:
    call = F.try_reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")
    ok = None
    for a in args:
        cond = a.isNotNull() & ~F.isnan(a.cast("double"))
        ok = cond if ok is None else ok & cond
    return F.when(ok, call)


def regularized_beta(x, a, b) -> Column:
    """I_x(a, b)."""
    return _jvm(_BETA, "regularizedBeta", _c(x), _c(a), _c(b))


def regularized_gamma_q(a, x) -> Column:
    """Upper regularised incomplete gamma Q(a, x)."""
    return _jvm(_GAMMA, "regularizedGammaQ", _c(a), _c(x))


def normal_sf(z) -> Column:
    """Upper tail 1 - Phi(z), computed without cancellation."""
    return F.lit(0.5) * _jvm(_ERF, "erfc", _c(z) / F.lit(math.sqrt(2.0)))


def normal_cdf(z) -> Column:
    return F.lit(0.5) * _jvm(_ERF, "erfc", -_c(z) / F.lit(math.sqrt(2.0)))


def t_two_sided_p(t, df) -> Column:
    """Two-sided tail probability of Student's t: I(df/(df+t^2); df/2, 1/2)."""
    t, df = _c(t), _c(df).cast("double")
    return regularized_beta(df / (df + t * t), df / 2.0, F.lit(0.5))


def f_sf(f, d1, d2) -> Column:
    """Upper tail of the F distribution: I(d2/(d2+d1 f); d2/2, d1/2)."""
    f, d1, d2 = _c(f), _c(d1).cast("double"), _c(d2).cast("double")
    return regularized_beta(d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0)


def chi2_sf(x, df) -> Column:
    """Upper tail of the chi-square distribution: Q(df/2, x/2)."""
    return regularized_gamma_q(_c(df).cast("double") / 2.0, _c(x) / 2.0)


# Coefficients of Wichura's AS 241 (PPND16), in the published order: numerator a0..a7 and
# denominator 1, b1..b7 for the central region; c/d for the near tail; e/f for the far tail.
_AS241_A = (3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3,
            1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4,
            3.3430575583588128105e4, 2.5090809287301226727e3)
_AS241_B = (1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
            2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4,
            5.2264952788528545610e3)
_AS241_C = (1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
            3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
            2.27238449892691845833e-2, 7.74545014278341407640e-4)
_AS241_D = (1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
            1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
            1.05075007164441684324e-9)
_AS241_E = (6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
            2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
            2.71155556874348757815e-5, 2.01033439929228813265e-7)
_AS241_F = (1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
            7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
            2.04426310338993978564e-15)


def _poly(coefs, x: Column) -> Column:
    """Horner evaluation of sum(coefs[i] * x**i)."""
    acc = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def normal_quantile(p) -> Column:
    """Standard normal quantile Phi^-1(p) (AS 241, about 1e-16 relative accuracy)."""
    p = _c(p).cast("double")
    q = p - F.lit(0.5)
    r_c = F.lit(0.180625) - q * q
    central = q * _poly(_AS241_A, r_c) / _poly(_AS241_B, r_c)
    r = F.sqrt(-F.log(F.least(p, F.lit(1.0) - p)))
    near = _poly(_AS241_C, r - 1.6) / _poly(_AS241_D, r - 1.6)
    far = _poly(_AS241_E, r - 5.0) / _poly(_AS241_F, r - 5.0)
    tail = F.when(r <= 5.0, near).otherwise(far)
    tail = F.when(q < 0, -tail).otherwise(tail)
    return (F.when((p <= 0) | (p >= 1) | p.isNull(), F.lit(None).cast("double"))
            .when(F.abs(q) <= 0.425, central)
            .otherwise(tail))


def t_quantile(p, df) -> Column:
    """Student's t quantile, for aggregated rows; NULL unless 0 < p < 1 and df > 0.

    Beyond zero the tail probability is convex and falls, and the normal quantile lies short of the
    root.  Newton's method therefore approaches from one side and never overshoots.
    """
    p, df = _c(p).cast("double"), _c(df).cast("double")
    tail = F.lit(2.0) * F.least(p, F.lit(1.0) - p)
    log_beta = _jvm(_BETA, "logBeta", df / 2.0, F.lit(0.5))

    def newton(t: Column, _: Column) -> Column:
        both_sides = F.lit(2.0) * F.exp(-(df + 1.0) / 2.0 * F.log1p(t * t / df) - log_beta) / F.sqrt(df)
        return t + (t_two_sided_p(t, df) - tail) / both_sides

    root = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), -normal_quantile(tail / 2.0), newton)
    return F.when((p > 0) & (p < 1) & (df > 0) & ~F.isnan(df), F.signum(p - 0.5) * root)


@F.pandas_udf(T.DoubleType())
def studentized_range_sf(q: pd.Series, k: pd.Series, df: pd.Series) -> pd.Series:
    """Upper tail of the studentized range, for aggregated rows."""
    return pd.Series(numeric.studentized_range_sf(q.to_numpy(float), k.to_numpy(float), df.to_numpy(float)))


@F.pandas_udf(T.DoubleType())
def studentized_range_quantile(p: pd.Series, k: pd.Series, df: pd.Series) -> pd.Series:
    """Quantile of the studentized range, for aggregated rows."""
    return pd.Series(numeric.studentized_range_quantile(p.to_numpy(float), k.to_numpy(float), df.to_numpy(float)))
