"""Statistics as Spark column expressions.

Everything here is built from native functions so it stays inside the JVM:
no Python UDF is involved.  Degenerate inputs give NULL, never NaN or
infinity (an empty arm, a pooled rate of 0 or 1, more conversions than
visitors).

Formulas, with ``k`` conversions, ``n`` visitors, ``r = k / n``:

* Wilson (1927) score interval:
  ``(r + c^2/(2n) -/+ c*sqrt(r(1-r)/n + c^2/(4n^2))) / (1 + c^2/n)``,
  clamped to [0, 1].
* Pooled two-proportion z: ``(rA - rB) / sqrt(q(1-q)(1/nA + 1/nB))`` with
  ``q = (kA + kB) / (nA + nB)``; two-sided ``p = erfc(|z| / sqrt(2))``.
* ``erfc`` from Abramowitz and Stegun: the power series 7.1.6 below 2 and
  the continued fraction 7.1.14 from 2 up, each folded over 60 terms.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of terms folded in the erfc series and continued fraction.
ERFC_TERMS = 60


def critical_value(alpha: float = 0.05) -> float:
    """Two-sided standard normal quantile, 1.959963984540054 for alpha 0.05."""
    if not 0.0 < alpha < 1.0:
        raise ValueError("alpha must lie in (0, 1)")
    return NormalDist().inv_cdf(1.0 - alpha / 2.0)


def _dbl(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def erfc_sql(x: str) -> str:
    """Spark SQL text of erfc for a non-negative double SQL expression ``x``."""
    terms = f"sequence({ERFC_TERMS}, 1, -1)"
    series = f"aggregate({terms}, 1.0D, (a, k) -> 1.0D + a * (2.0D * ({x} * {x})) / (2.0D * k + 1.0D))"
    fraction = f"aggregate({terms}, CAST({x} AS DOUBLE), (a, k) -> ({x}) + (k / 2.0D) / a)"
    return (
        f"CASE WHEN ({x}) IS NULL THEN CAST(NULL AS DOUBLE) WHEN ({x}) < 2.0D "
        f"THEN 1.0D - 2.0D * ({x}) * exp(-(({x}) * ({x}))) * {series} / {math.sqrt(math.pi)!r}D "
        f"ELSE exp(-(({x}) * ({x}))) / ({fraction} * {math.sqrt(math.pi)!r}D) END"
    )


def erfc(x: Column | str) -> Column:
    """Complementary error function of a non-negative double column.

    Given a column name or SQL expression text, the whole series is one SQL
    expression; given a Column, it is built from column functions.
    """
    if isinstance(x, str):
        return F.expr(erfc_sql(f"CAST({x} AS DOUBLE)"))
    x = _dbl(x)
    terms = F.sequence(F.lit(ERFC_TERMS), F.lit(1), F.lit(-1))
    x2 = x * x
    series = F.aggregate(
        terms, F.lit(1.0), lambda acc, k: F.lit(1.0) + acc * (2.0 * x2) / (2.0 * k + 1.0)
    )
    below_two = F.lit(1.0) - 2.0 * x * F.exp(-x2) * series / F.lit(math.sqrt(math.pi))
    fraction = F.aggregate(terms, x, lambda acc, k: x + (k / 2.0) / acc)
    from_two = F.exp(-x2) / (fraction * F.lit(math.sqrt(math.pi)))
    return F.when(x.isNull(), F.lit(None).cast("double")).when(x < 2.0, below_two).otherwise(from_two)


def two_sided_p(z: Column | str) -> Column:
    """Two-sided normal tail probability of a z statistic (a Column or a column name)."""
    if isinstance(z, str):
        return erfc(f"abs(CAST(`{z}` AS DOUBLE)) / {math.sqrt(2.0)!r}D")
    return erfc(F.abs(_dbl(z)) / F.lit(math.sqrt(2.0)))


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_dbl(num), _dbl(den))


def wilson_bounds(k: Column | str, n: Column | str, alpha: float = 0.05) -> tuple[Column, Column]:
    """Lower and upper Wilson score bounds; NULL when n <= 0, k < 0 or k > n.

    The bounds always contain ``k / n``.
    """
    kd, nd = _dbl(k), _dbl(n)
    c = critical_value(alpha)
    c2 = c * c
    r = kd / nd
    center = r + F.lit(c2) / (2.0 * nd)
    half = F.lit(c) * F.sqrt(r * (1.0 - r) / nd + F.lit(c2) / (4.0 * nd * nd))
    denom = 1.0 + F.lit(c2) / nd
    valid = (nd > 0) & (kd >= 0) & (kd <= nd)
    # Clamped to [0, 1] and, against rounding at k = 0 or k = n, to contain r.
    low = F.when(valid, F.greatest(F.lit(0.0), F.least(r, (center - half) / denom)))
    high = F.when(valid, F.least(F.lit(1.0), F.greatest(r, (center + half) / denom)))
    return low, high


def pooled_z(k_a: Column, n_a: Column, k_b: Column, n_b: Column) -> Column:
    """Pooled two-proportion z of A minus B; NULL unless 0 < q < 1."""
    ka, na, kb, nb = _dbl(k_a), _dbl(n_a), _dbl(k_b), _dbl(n_b)
    r_a, r_b = ratio(ka, na), ratio(kb, nb)
    q = ratio(ka + kb, na + nb)
    se = F.sqrt(q * (1.0 - q) * (1.0 / na + 1.0 / nb))
    return F.when((q > 0.0) & (q < 1.0) & (na > 0) & (nb > 0), (r_a - r_b) / se)


def welch_t(mean_a: Column, var_a: Column, n_a: Column, mean_b: Column, var_b: Column, n_b: Column) -> Column:
    """Large-sample statistic of ``mean_b - mean_a``; NULL for a zero or undefined error."""
    se2 = _dbl(var_a) / _dbl(n_a) + _dbl(var_b) / _dbl(n_b)
    return F.when(se2 > 0.0, (_dbl(mean_b) - _dbl(mean_a)) / F.sqrt(se2))


def chi_square_tail_1df(chi_square: Column | str) -> Column:
    """Upper tail of a one-degree-of-freedom chi-square: ``erfc(sqrt(x / 2))``."""
    if isinstance(chi_square, str):
        return erfc(f"sqrt(CAST(`{chi_square}` AS DOUBLE) / 2.0D)")
    return erfc(F.sqrt(_dbl(chi_square) / 2.0))
