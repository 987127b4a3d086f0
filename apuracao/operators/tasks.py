"""How many rows a task reads and groups.

A vote row takes a few bytes in Parquet, but some two hundred in memory.  Tasks
cut by the size of the files would hold gigabytes, so these are cut by rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import SparkSession

# Rows that one task holds in memory.
TASK_ROWS = 1_000_000
# The least number of tasks that a scan is split into; by default, Spark's parallelism.
SCAN_TASKS = "spark.sql.files.minPartitionNum"


@contextmanager
def small_scans(spark: SparkSession, rows: int) -> Iterator[int]:
    """While the block runs, a task that scans a table of ``rows`` rows reads about ``TASK_ROWS`` of them.

    For shuffles into more than 200 tasks: before those, a task holds all the
    rows it has read, and spills what doesn't fit.  Parquet row groups stay
    whole, so a task reads at least one.  Gives the number of tasks that so
    many rows need.
    """
    tasks = max(1, ceil(rows / TASK_ROWS))
    before = spark.conf.get(SCAN_TASKS, None)
    least = int(before or spark.sparkContext.defaultParallelism)
    spark.conf.set(SCAN_TASKS, str(max(least, tasks)))
    try:
        yield tasks
    finally:
        if before is None:
            spark.conf.unset(SCAN_TASKS)
        else:
            spark.conf.set(SCAN_TASKS, before)
