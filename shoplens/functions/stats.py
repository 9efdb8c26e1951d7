"""Distribution functions needed by drift tests, as vectorised helpers.

Spark SQL has no chi-squared distribution, so its survival function is a pandas UDF
applied to the few rows of test statistics (one per feature), never to table rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def _gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x) by series or continued fraction."""
    if x <= 0:
        return 1.0
    if math.isinf(x):
        return 0.0
    log_front = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1:
        term = 1.0 / a
        total = term
        ap = a
        for _ in range(10_000):
            ap += 1
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-15:
                break
        return max(0.0, 1.0 - total * math.exp(log_front))
    tiny = 1e-300
    b = x + 1 - a
    c = 1 / tiny
    d = 1 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-15:
            break
    return math.exp(log_front) * h


def chi2_sf(stat: float, dof: float) -> float:
    """P(X > stat) for X chi-squared with ``dof`` degrees of freedom."""
    if stat is None or dof is None or np.isnan(stat) or dof <= 0:
        return float("nan")
    return _gamma_q(dof / 2.0, stat / 2.0)


@pandas_udf(DoubleType())
def chi2_pvalue(stat: pd.Series, dof: pd.Series) -> pd.Series:
    """Vectorised :func:`chi2_sf` over columns of statistics and degrees of freedom."""
    return pd.Series([chi2_sf(s, d) for s, d in zip(stat.astype(float), dof.astype(float))])
