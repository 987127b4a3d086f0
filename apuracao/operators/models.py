"""Models fitted from DataFrame aggregates, of which only a few sums reach the driver.

The one-feature logistic regression uses Newton's method.  Each iteration is one aggregate over the training rows (gradient and the
2x2 Hessian); only those five sums reach the driver, which solves the 2x2
system.  With a single feature the maximum-likelihood fit fails to exist
exactly when the two labels' feature ranges do not overlap (complete or
quasi-complete separation); that is checked first, with one aggregate.

``share_table`` solves a small least-squares problem whose sums the caller has.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apuracao.operators.reuse import reused


def _log1p_exp(z: Column) -> Column:
    """``log(1 + exp(z))`` without overflow."""
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


def logistic_fit(df: DataFrame, label: str, feature: str, max_iter: int = 100,
                 tol: float = 1e-10) -> DataFrame:
    """One row ``n, intercepto, coeficiente, log_verossimilhanca`` (fit values NULL when no MLE exists).

    Raises ``ArithmeticError`` if ``max_iter`` steps don't reach the tolerance.
    """
    spark = df.sparkSession
    # Every Newton step reads the rows again, so they are materialised once.
    rows = reused(df.where(F.col(label).isNotNull() & F.col(feature).isNotNull()).select(
        F.col(label).cast("double").alias("_y"), F.col(feature).cast("double").alias("_x")))
    y, x = F.col("_y"), F.col("_x")
    ranges = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(y == 1, x)).alias("min1"), F.max(F.when(y == 1, x)).alias("max1"),
        F.min(F.when(y == 0, x)).alias("min0"), F.max(F.when(y == 0, x)).alias("max0")).first()
    n = int(ranges["n"])
    schema = "n bigint, intercepto double, coeficiente double, log_verossimilhanca double"
    empty = spark.createDataFrame([(n, None, None, None)], schema)
    if n == 0 or ranges["min1"] is None or ranges["min0"] is None:
        return empty
    if ranges["max0"] <= ranges["min1"] or ranges["max1"] <= ranges["min0"]:
        return empty
    b0, b1 = 0.0, 0.0
    for _ in range(max_iter):
        z = F.lit(b0) + F.lit(b1) * x
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
        w = p * (F.lit(1.0) - p)
        s = rows.agg(F.sum(y - p).alias("g0"), F.sum((y - p) * x).alias("g1"),
                     F.sum(w).alias("h00"), F.sum(w * x).alias("h01"),
                     F.sum(w * x * x).alias("h11")).first()
        det = s["h00"] * s["h11"] - s["h01"] ** 2
        if det <= 0 or not math.isfinite(det):
            return empty
        d0 = (s["h11"] * s["g0"] - s["h01"] * s["g1"]) / det
        d1 = (s["h00"] * s["g1"] - s["h01"] * s["g0"]) / det
        b0, b1 = b0 + d0, b1 + d1
        if max(abs(d0), abs(d1)) < tol * (1 + max(abs(b0), abs(b1))):
            break
    else:
        raise ArithmeticError(f"the logistic fit did not converge in {max_iter} steps")
    z = F.lit(b0) + F.lit(b1) * x
    loglik = rows.agg(F.sum(y * z - _log1p_exp(z)).alias("ll")).first()["ll"]
    return spark.createDataFrame([(n, b0, b1, float(loglik))], schema)


def _solved(rows: list[list[Fraction]]) -> list[Fraction] | None:
    """Solution of a square linear system, whose last column is the right side; None if it has none or several."""
    for at in range(len(rows)):
        pivot = next((r for r in range(at, len(rows)) if rows[r][at]), None)
        if pivot is None:
            return None
        rows[at], rows[pivot] = rows[pivot], rows[at]
        rows[at] = [value / rows[at][at] for value in rows[at]]
        for r, row in enumerate(rows):
            if r != at and row[at]:
                rows[r] = [value - row[at] * top for value, top in zip(row, rows[at], strict=True)]
    return [row[-1] for row in rows]


def share_table(xx: list[list[int]], xy: list[list[int]]) -> list[list[Fraction]] | None:
    """Shares ``b[j][k]`` that best explain parts ``y[k]`` as ``sum of b[j][k] * x[j]``; None unless they are unique.

    No share is negative, and those of each ``j`` add up to 1.  ``xx`` and
    ``xy`` hold the sums of ``x[i] * x[j]`` and ``x[j] * y[k]``.  For every
    choice of shares that may differ from 0, the best ones solve a linear
    system, here in exact fractions; the best of these solutions is the answer.
    The choices double with each share, so this is for a handful of parts.
    """
    n, m = len(xx), len(xy[0])
    some = [s for size in range(m, 0, -1) for s in combinations(range(m), size)]
    best, answers = None, []
    for choice in product(some, repeat=n):
        free = [(j, k) for j, ks in enumerate(choice) for k in ks]
        system = [[Fraction(xx[j][i] if k == l else 0) for i, l in free]
                  + [Fraction(j == i) for i in range(n)] + [Fraction(xy[j][k])] for j, k in free]
        system += [[Fraction(i == j) for i, _ in free] + [Fraction(0)] * n + [Fraction(1)] for j in range(n)]
        found = _solved(system)
        if found is None or min(found[:len(free)]) < 0:
            continue
        b = [[Fraction(0)] * m for _ in range(n)]
        for (j, k), share in zip(free, found, strict=False):
            b[j][k] = share
        if len(free) == n * m:
            return b  # the best without the bounds, so no other can match it
        error = sum(b[j][k] * (sum(xx[j][i] * b[i][k] for i in range(n)) - 2 * xy[j][k])
                    for j in range(n) for k in range(m))
        if best is None or error < best:
            best, answers = error, [b]
        elif error == best and b not in answers:
            answers.append(b)
    return answers[0] if len(answers) == 1 else None
