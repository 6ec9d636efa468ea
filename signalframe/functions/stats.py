"""Tail probabilities of the F and chi-square distributions for test p-values.

They turn a handful of aggregated numbers (group sizes, means, variances, a contingency table) into
a p-value on the driver; the data itself is summarised by Spark.  The special functions are the
standard continued-fraction / series forms of the regularised incomplete beta and gamma functions.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _betacf(a: float, b: float, x: float) -> float:
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def gammaincc(a: float, x: float) -> float:
    """Regularised upper incomplete gamma function Q(a, x)."""
    if x <= 0.0:
        return 1.0
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(1000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-15:
                break
        return 1.0 - total * math.exp(-x + a * math.log(x) - math.lgamma(a))
    tiny = 1e-300
    b = x + 1.0 - a
    c, d = 1.0 / tiny, 1.0 / b
    h = d
    for i in range(1, 1000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = b + an / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def f_sf(f: float, d1: float, d2: float) -> float:
    """P(F > f) for an F(d1, d2) variable."""
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def chi2_sf(x: float, df: float) -> float:
    """P(X > x) for a chi-square variable with ``df`` degrees of freedom."""
    return gammaincc(df / 2.0, x / 2.0)


def anova_two_groups_p(n1, m1, v1, n0, m0, v0) -> float | None:
    """One-way ANOVA p-value of two groups from their sizes, means and sample variances."""
    if not n1 or not n0 or n1 + n0 < 3:
        return None
    n = n1 + n0
    grand = (n1 * m1 + n0 * m0) / n
    between = n1 * (m1 - grand) ** 2 + n0 * (m0 - grand) ** 2
    # a single row has no variance and adds nothing
    within = (n1 - 1) * (v1 or 0.0) + (n0 - 1) * (v0 or 0.0)
    if within <= 0:
        return None
    return f_sf(between / (within / (n - 2)), 1.0, n - 2.0)


def chi_square_p(stat: float | None, levels: int, classes: int = 2) -> float | None:
    """Pearson chi-square test of independence p-value, None with a single level or class."""
    return None if stat is None or levels < 2 or classes < 2 else chi2_sf(stat, (levels - 1) * (classes - 1))


def two_sided_p(z: Column) -> Column:
    """Probability that a standard normal value lies at least as far from zero as ``z``."""
    @F.pandas_udf("double")
    def p(values: pd.Series) -> pd.Series:
        return values.map(lambda v: math.erfc(abs(v) / math.sqrt(2)), na_action="ignore")

    return F.when(z.isNotNull(), p(z))
