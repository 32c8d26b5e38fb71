"""Statistical column expressions: normal CDF, service-level z, safe division."""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# Abramowitz and Stegun 26.2.17 coefficients for the normal CDF
# (absolute error below 7.5e-8): p, then b1..b5.
_AS_P = 0.2316419
_AS_B = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def normal_cdf(x) -> Column:
    """Standard normal CDF as a column expression (Spark has no erf)."""
    x = _c(x)
    ax = F.abs(x)
    t = 1.0 / (1.0 + _AS_P * ax)
    poly = t * (_AS_B[0] + t * (_AS_B[1] + t * (_AS_B[2] + t * (_AS_B[3] + t * _AS_B[4]))))
    pdf = F.exp(-ax * ax / 2.0) / math.sqrt(2 * math.pi)
    upper = 1.0 - pdf * poly
    return F.when(x.isNull(), None).when(x >= 0, upper).otherwise(1.0 - upper)


def service_z(level: float) -> float:
    """z for a service level (inverse normal CDF), computed once on the driver."""
    return NormalDist().inv_cdf(level)


# Service-level z used by the stock policies (95 %), as the policy states it.
Z_95 = 1.6448536


def safe_div(num, den) -> Column:
    """num / den, null when den is 0 or null (never raises under ANSI)."""
    return F.try_divide(_c(num), _c(den))


def finite(x) -> Column:
    """The value as double; NaN and infinities count as missing."""
    v = _c(x).cast("double")
    return F.when(F.abs(v) < float("inf"), v)


def clamp(x, lo: float, hi: float) -> Column:
    return F.least(F.greatest(_c(x), F.lit(lo)), F.lit(hi))


def pct_change(cur, prev) -> Column:
    """(cur - prev) / prev * 100, and 0 when prev is 0 or null."""
    return F.coalesce(F.try_divide(_c(cur) - _c(prev), _c(prev)) * 100.0, F.lit(0.0))


def rate(cond: Column) -> Column:
    """Share of rows where cond holds; a null condition counts as false."""
    return F.avg(F.coalesce(cond, F.lit(False)).cast("double"))


def count_if(cond: Column) -> Column:
    return F.sum(F.coalesce(cond, F.lit(False)).cast("long"))


def pearson(x, y) -> Column:
    """Pearson correlation; null (not NaN) when a side has zero variance or n < 2."""
    x, y = _c(x).cast("double"), _c(y).cast("double")
    # ``corr`` divides by the deviations, which ANSI mode refuses when one is 0.
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(F.when(y.isNotNull(), x)) * F.stddev_pop(F.when(x.isNotNull(), y)))
    return F.when(~F.isnan(r), r)
