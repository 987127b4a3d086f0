"""Distribution functions for the two-sample tests.

The continuous ones call Apache Commons Math, which ships with Spark, through
``try_reflect``; they run on the JVM over one-row results.  The exact
Mann-Whitney distribution is a small pandas UDF over ``(n1, n0, u)``.
"""

from __future__ import annotations

from functools import cache
from itertools import product
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def _finite(x: Column) -> Column:
    """NULL for NaN and infinities, so undefined statistics come out as NULL."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """Regularised incomplete beta function ``I_x(a, b)``; NULL on bad input."""
    call = F.call_function("try_reflect", F.lit(_BETA), F.lit("regularizedBeta"),
                           x.cast("double"), a.cast("double"), b.cast("double"))
    return _finite(call.cast("double"))


def erfc(x: Column) -> Column:
    """Complementary error function."""
    call = F.call_function("try_reflect", F.lit(_ERF), F.lit("erfc"), x.cast("double"))
    return _finite(call.cast("double"))


def student_t_two_sided(t: Column, dof: Column) -> Column:
    """Two-sided p-value of Student's t: ``I_{dof/(dof+t^2)}(dof/2, 1/2)``."""
    x = dof / (dof + t * t)
    return F.when(t.isNotNull() & (dof > 0), regularized_beta(x, dof / 2.0, F.lit(0.5)))


def normal_two_sided(z: Column) -> Column:
    """``min(1, 2 * (1 - Phi(z)))`` for a z that is already an absolute deviation."""
    return F.least(F.lit(1.0), erfc(z / F.lit(np.sqrt(2.0))))


# All of 1 to 8 divide it, so partitions into parts up to 8 repeat their pattern at this step.
PERIOD = 840


@cache
def _partition_pattern(m: int) -> list[int]:
    """Coefficients of ``(1 - q^840)^(m+1) / ((1 - q) (1 - q) (1 - q^2) ... (1 - q^m))``, a polynomial."""
    out = [1] + [0] * (PERIOD * (m + 1) - 1)
    for part in (1, *range(1, m + 1)):
        for k in range(part, len(out)):  # divided by 1 - q^part
            out[k] += out[k - part]
        for k in range(len(out) - 1, PERIOD - 1, -1):  # times 1 - q^840
            out[k] -= out[k - PERIOD]
    return out


def _partitions_up_to(total: int, m: int) -> int:
    """In how many ways parts of 1 to ``m`` sum to at most ``total``."""
    pattern = _partition_pattern(m)
    return sum(pattern[k] * comb((total - k) // PERIOD + m, m)
               for k in range(total % PERIOD, min(total + 1, len(pattern)), PERIOD))


def mann_whitney_tail(m: int, n: int, u: int) -> int:
    """How many of the ``comb(m + n, m)`` orders of samples of sizes m (up to 8) and n give at most ``u``.

    These are the partitions of at most ``u`` into up to m parts of at most n.
    The bound on the parts is taken out by inclusion and exclusion, so time and
    memory don't grow with the sample sizes.
    """
    count = 0
    for chosen in product((0, 1), repeat=m):
        rest = u - sum(chosen) * n - sum(k for k, used in enumerate(chosen, 1) if used)
        if rest >= 0:
            count += (-1) ** sum(chosen) * _partitions_up_to(rest, m)
    return count


def mann_whitney_exact_p_value(n1: int, n0: int, u: float) -> float | None:
    """Two-sided exact p-value: twice the smaller tail of U, capped at 1; one sample has at most 8 values."""
    if n1 <= 0 or n0 <= 0 or u is None or np.isnan(u):
        return None
    m, n = sorted((n1, n0))
    tail = mann_whitney_tail(m, n, int(np.floor(min(u, n1 * n0 - u) + 1e-9)))
    return min(1.0, 2 * tail / comb(m + n, m))


@F.pandas_udf(DoubleType())
def mann_whitney_exact_p(n1: pd.Series, n0: pd.Series, u: pd.Series) -> pd.Series:
    """Vectorised wrapper of :func:`mann_whitney_exact_p_value` for one-row results."""
    out = []
    for a, b, c in zip(n1, n0, u):
        if pd.isna(a) or pd.isna(b) or pd.isna(c) or min(a, b) > 8:
            out.append(None)
        else:
            out.append(mann_whitney_exact_p_value(int(a), int(b), float(c)))
    return pd.Series(out, dtype="float64")
