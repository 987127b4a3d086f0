"""Dimension lookups whose broadcast is guarded by a measured size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# Largest dimension shipped to every task, in rows and in bytes.  A registry
# lookup row is a few dozen bytes, so the row bound alone keeps those far
# below executor memory; the byte bound catches wide rows (long names, paths).
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 256 * 1024 * 1024


def _row_bytes(dim: DataFrame) -> Column:
    """Approximate bytes of one row: text lengths, 8 bytes per fixed-width value."""
    sizes = []
    for field in dim.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (StringType, BinaryType)):
            sizes.append(F.coalesce(F.octet_length(c), F.lit(0)))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            sizes.append(F.coalesce(F.octet_length(F.to_json(c)), F.lit(0)))
        else:
            sizes.append(F.lit(8))
    total = F.lit(0)
    for size in sizes:
        total = total + size.cast("bigint")
    return total


def sized_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                    max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Marks ``dim`` for broadcast only after measuring it.

    One aggregate over the (already reduced) dimension, not over the facts,
    gives its rows and approximate bytes.  Beyond either bound the dimension
    is returned unmarked and the join falls back to a shuffle join, which
    adaptive execution may still convert.
    """
    size = dim.agg(F.count(F.lit(1)).alias("rows"), F.sum(_row_bytes(dim)).alias("bytes")).first()
    if size["rows"] <= max_rows and (size["bytes"] or 0) <= max_bytes:
        return F.broadcast(dim)
    return dim


def keep_last(df: DataFrame, keys: list[str], order: str, values: list[str],
              count_as: str | None = None) -> DataFrame:
    """One row per key carrying ``values`` of the row that is last by ``order``.

    ``max_by`` is a two-stage aggregate, so a hot key is combined map-side
    instead of being gathered into one task.
    """
    packed = F.struct(*[F.col(v).alias(v) for v in values])
    aggs = [F.max_by(packed, F.col(order)).alias("_last")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col("_last")[v].alias(v) for v in values]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)
