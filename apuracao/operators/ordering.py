"""Running totals and positions over a global order, without a single-task window.

A window with an ``orderBy`` but no small partition key sends a whole group
to one task.  Here the rows are range-sorted across all tasks instead; each
task's share of a group is summed (a table with one row per task and group),
those partial sums are turned into offsets, and every row adds its offset to
a running total inside its own task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apuracao.operators.lookup import sized_broadcast


def running_totals(df: DataFrame, group_cols: list[str], order_cols: list[Column | str],
                   sums: dict[str, Column | str], position: str | None = None) -> DataFrame:
    """Adds, per row, inclusive running sums of ``sums`` within ``group_cols``.

    ``order_cols`` must order the rows of a group completely (ties would make
    the running sums depend on the task split).  ``position`` names an extra
    1-based row position within the group.  The sorted rows are checkpointed
    to the session's checkpoint folder so that the task ids used for offsets
    and for the running sums come from one and the same sort.
    """
    values = dict(sums)
    if position:
        values[position] = F.lit(1).cast("bigint")
    tmp = {name: f"_v_{i}" for i, name in enumerate(values)}
    staged = df.select("*", *[(F.col(v) if isinstance(v, str) else v).alias(tmp[k])
                              for k, v in values.items()])
    ordered = staged.orderBy(*[F.col(g) for g in group_cols], *order_cols)
    ordered = ordered.select("*", F.spark_partition_id().alias("_task"),
                             F.monotonically_increasing_id().alias("_seq"))
    ordered = ordered.checkpoint(eager=True)

    # Offsets: totals of the same group in earlier tasks.
    per_task = ordered.groupBy("_task", *group_cols).agg(
        *[F.sum(t).alias(t) for t in tmp.values()])
    earlier = Window.partitionBy(*group_cols).orderBy("_task") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select("_task", *group_cols, *[
        F.coalesce(F.sum(t).over(earlier), F.lit(0)).alias(t + "_off") for t in tmp.values()])

    # Within one task a group's rows are contiguous and in order.
    within = Window.partitionBy("_task", *group_cols).orderBy("_seq") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ordered.select("*", *[F.sum(t).over(within).alias(t + "_run") for t in tmp.values()])
    joined = local.join(sized_broadcast(offsets), ["_task", *group_cols], "left")
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(t + "_off") + F.col(t + "_run")).alias(k) for k, t in tmp.items()])
    return out
