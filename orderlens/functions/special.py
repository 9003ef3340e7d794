"""Special functions as JVM-side column expressions.

Spark SQL has no erf, incomplete gamma or incomplete beta.  The Commons Math
library shipped with Spark has them, and ``reflect`` reaches its static
methods without a Python round trip.  ``reflect`` returns a string and may not
sit directly inside an aggregate, so these helpers are meant for projections:
per-row probabilities before an aggregate, or p-values on reduced result rows.

Every helper guards null and out-of-domain arguments so that the Java method
never receives a null primitive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_GAMMA = "org.apache.commons.math3.special.Gamma"
_BETA = "org.apache.commons.math3.special.Beta"

SQRT2 = math.sqrt(2.0)
LOG_SQRT_2PI = 0.5 * math.log(2.0 * math.pi)


def _d(c) -> Column:
    if isinstance(c, Column):
        return c.cast("double")
    if isinstance(c, str):
        return F.col(c).cast("double")
    return F.lit(float(c))


def _call(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *args).cast("double")


def erfc(x) -> Column:
    x = _d(x)
    return F.when(x.isNotNull() & ~F.isnan(x), _call(_ERF, "erfc", x))


def erf_inv(x) -> Column:
    x = _d(x)
    return F.when(x.isNotNull() & (x > -1.0) & (x < 1.0), _call(_ERF, "erfInv", x))


def norm_cdf(z) -> Column:
    """Standard normal CDF, accurate in both tails."""
    return 0.5 * erfc(-_d(z) / SQRT2)


def norm_sf(z) -> Column:
    """Standard normal upper tail 1 - Phi(z)."""
    return 0.5 * erfc(_d(z) / SQRT2)


def norm_logcdf(z) -> Column:
    """ln Phi(z) without underflow: an asymptotic series far in the lower tail."""
    z = _d(z)
    direct = F.log(norm_cdf(z))
    zz = z * z
    asym = (-zz / 2.0) - F.log(-z) - LOG_SQRT_2PI + F.log(1.0 - 1.0 / zz + 3.0 / (zz * zz) - 15.0 / (zz * zz * zz))
    return F.when(z.isNull(), None).when(z < -30.0, asym).otherwise(direct)


def norm_logsf(z) -> Column:
    """ln(1 - Phi(z)) without underflow."""
    return norm_logcdf(-_d(z))


def norm_ppf(p) -> Column:
    """Standard normal quantile."""
    return SQRT2 * erf_inv(2.0 * _d(p) - 1.0)


def norm_pdf(z) -> Column:
    z = _d(z)
    return F.exp(-0.5 * z * z - LOG_SQRT_2PI)


def gamma_q(a, x) -> Column:
    """Regularised upper incomplete gamma Q(a, x)."""
    a, x = _d(a), _d(x)
    return F.when(a.isNotNull() & x.isNotNull() & (a > 0) & (x >= 0), _call(_GAMMA, "regularizedGammaQ", a, x))


def gamma_p(a, x) -> Column:
    """Regularised lower incomplete gamma P(a, x)."""
    a, x = _d(a), _d(x)
    return F.when(a.isNotNull() & x.isNotNull() & (a > 0) & (x >= 0), _call(_GAMMA, "regularizedGammaP", a, x))


def beta_i(x, a, b) -> Column:
    """Regularised incomplete beta I_x(a, b)."""
    x, a, b = _d(x), _d(a), _d(b)
    ok = x.isNotNull() & a.isNotNull() & b.isNotNull() & (a > 0) & (b > 0) & (x >= 0) & (x <= 1)
    return F.when(ok, _call(_BETA, "regularizedBeta", x, a, b))


def log_gamma(x) -> Column:
    x = _d(x)
    return F.when(x.isNotNull() & (x > 0), _call(_GAMMA, "logGamma", x))


def digamma(x) -> Column:
    x = _d(x)
    return F.when(x.isNotNull() & (x > 0), _call(_GAMMA, "digamma", x))


def trigamma(x) -> Column:
    x = _d(x)
    return F.when(x.isNotNull() & (x > 0), _call(_GAMMA, "trigamma", x))


def chi2_sf(stat, dof) -> Column:
    """Upper chi-square tail."""
    return gamma_q(_d(dof) / 2.0, _d(stat) / 2.0)


def t_two_sided(t, dof) -> Column:
    """Two-sided Student t tail probability."""
    t, dof = _d(t), _d(dof)
    return beta_i(dof / (dof + t * t), dof / 2.0, F.lit(0.5))


def f_sf(f, d1, d2) -> Column:
    """Upper tail of the F distribution."""
    f, d1, d2 = _d(f), _d(d1), _d(d2)
    return beta_i(d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0)


def two_sided_normal(z) -> Column:
    """min(1, 2 (1 - Phi(z))) for a non-negative z."""
    return F.least(F.lit(1.0), 2.0 * norm_sf(z))


def kolmogorov_p(lam) -> Column:
    """Asymptotic Kolmogorov tail 2 sum (-1)^(j-1) exp(-2 j^2 lam^2); 1 for lam < 0.2."""
    lam = _d(lam)
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(100)),
        F.lit(0.0),
        lambda acc, j: acc + F.pow(F.lit(-1.0), j - 1) * F.exp(-2.0 * j * j * lam * lam),
    )
    return F.when(lam.isNull(), None).when(lam < 0.2, 1.0).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), 2.0 * series)))
