"""Exact group statistics over one observation per row.

Means, deviations and extremes are ordinary two-stage aggregates.  The exact
median and the mode need the distribution of values, so the rows are first
reduced to one row per distinct value and group (a map-side combined
aggregate); the median is then read off running counts that are computed
across tasks (:func:`apuracao.operators.ordering.running_totals`), so no task
ever holds a whole group.

These are for values without a small fixed set of possible values.  Where
the set is small (shares rounded to hundredths, say), Spark's own exact
``percentile`` and ``mode`` aggregates are cheaper: their buffers hold one
count per distinct value, so they stay bounded there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apuracao.operators.ordering import running_totals


def value_counts(df: DataFrame, group_cols: list[str], value: str) -> DataFrame:
    """``(group..., value, _c)``: how often each non-null value occurs per group."""
    return (df.where(F.col(value).isNotNull())
            .groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_c")))


def exact_medians(df: DataFrame, group_cols: list[str], value: str, name: str) -> DataFrame:
    """Median of ``value`` per group; the midpoint of the two middle values for an even count."""
    counts = running_totals(value_counts(df, group_cols, value), group_cols,
                            [F.col(value)], {"_cum": "_c"})
    sizes = counts.groupBy(*group_cols).agg(F.max("_cum").alias("_n"))
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    start = F.col("_cum") - F.col("_c")
    covers = lambda k: (start < k) & (F.col("_cum") >= k)
    return (counts.join(sizes, group_cols)
            .where(covers(lo) | covers(hi))
            .groupBy(*group_cols)
            .agg(((F.max(F.when(covers(lo), F.col(value))) +
                   F.max(F.when(covers(hi), F.col(value)))) / 2.0).alias(name)))


def modes(df: DataFrame, group_cols: list[str], value: str, name: str) -> DataFrame:
    """Most frequent value per group, the smallest one on a tie."""
    counts = value_counts(df, group_cols, value)
    best = F.max(F.struct(F.col("_c"), (-F.col(value)).alias("_neg")))
    return counts.groupBy(*group_cols).agg((-best["_neg"]).alias(name))


def with_labels(stats: DataFrame, labels: DataFrame, on: list[str]) -> DataFrame:
    """Keeps one row per expected label, with null statistics for an absent one."""
    return labels.join(stats, on, "left")
