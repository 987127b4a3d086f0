"""Bounded samples of labelled documents to fit a classifier on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def doc_remainder(divisor: int) -> Column:
    """Remainder of the CRC-32 of ``doc_id`` as text, a fixed way to hold documents back; null counts as ''."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % divisor


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Up to ``per_class`` documents with label 1 and as many with label 0: ``text``, ``label``, ``weight``.

    ``labels`` has ``doc_id`` and the 0/1 column ``label``.  The documents are
    those whose ids have the smallest hashes, so the sample doesn't depend on
    partitions.  ``weight`` restores the shares that both classes have among all
    labels.  Null labels are left out; of contradictory ones the 1 counts.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)) \
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    totals = dict(map(tuple, known.groupBy("label").count().collect()))
    chosen = [known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
              .withColumn("weight", F.lit(count / min(count, per_class))) for value, count in totals.items()]
    if not chosen:
        return documents.select("text", F.lit(0).alias("label"), F.lit(1.0).alias("weight")).limit(0)
    # At most 2 * per_class rows of three numbers each.
    return documents.select("doc_id", "text").join(F.broadcast(reduce(DataFrame.union, chosen)), "doc_id") \
        .select("text", "label", "weight")
