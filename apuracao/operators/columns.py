"""Column-level operators for tables whose columns vary: defaults and pivots.

Names are resolved against ``df.columns`` in Python (exactly, case included),
so the choice is made once per table layout and the plan itself stays a
plain projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_missing_columns(df: DataFrame, defaults: dict) -> DataFrame:
    """Adds each absent column of ``defaults`` as its constant value."""
    missing = {c: F.lit(v) for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def pivot_sum(df: DataFrame, index: list[str], column: str, value: str,
              values: list | None = None, prefix: str = "") -> DataFrame:
    """One column of totals per value of ``column`` (0 where a key has none).

    Without ``values`` the distinct values are found first (one small job);
    pass them when they are known to keep the plan to a single aggregate.
    """
    grouped = df.groupBy(*index)
    pivoted = (grouped.pivot(column, values) if values is not None else grouped.pivot(column)) \
        .agg(F.sum(value))
    new_cols = [c for c in pivoted.columns if c not in index]
    out = pivoted.fillna(0, subset=new_cols)
    if prefix:
        out = out.withColumnsRenamed({c: f"{prefix}{c}" for c in new_cols})
    return out


def pivot_mean(df: DataFrame, index: list[str], column: str, value: str,
               values: list | None = None) -> DataFrame:
    """Like :func:`pivot_sum`, but repeated cells are averaged (0.0 where absent)."""
    grouped = df.groupBy(*index)
    pivoted = (grouped.pivot(column, values) if values is not None else grouped.pivot(column)) \
        .agg(F.avg(value))
    return pivoted.fillna(0.0, subset=[c for c in pivoted.columns if c not in index])


def distinct_values(df: DataFrame, column: str, order: str | None = None) -> DataFrame:
    """Distinct values of ``column``: sorted, or in first-seen order of ``order``."""
    if order is None:
        return df.select(column).distinct().orderBy(column)
    return df.groupBy(column).agg(F.min(order).alias("_first")).orderBy("_first").select(column)


def where_equal(df: DataFrame, required: dict, optional: dict | None = None) -> DataFrame:
    """Keeps rows equal to every ``required`` value, and to each ``optional`` value
    whose column exists (a registry without a round column keeps all rounds)."""
    cond = F.lit(True)
    for name, value in required.items():
        cond = cond & (F.col(name) == F.lit(value))
    for name, value in (optional or {}).items():
        if name in df.columns:
            cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def cast_if_present(df: DataFrame, column: str, kind: str = "string") -> DataFrame:
    """Casts ``column`` when the table has it; otherwise returns the table unchanged."""
    return df.withColumn(column, F.col(column).cast(kind)) if column in df.columns else df
