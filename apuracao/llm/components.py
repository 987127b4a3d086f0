"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apuracao.llm.shared import Scratch


def connected_components(links: DataFrame, results: Scratch) -> DataFrame:
    """Smallest reachable node of every linked node: ``(node, component)``.

    ``links`` has two long columns, ``a`` and ``b``, in either order.  Each
    pass points the larger neighbours of a node at its smallest neighbour
    (large star), then a node's smaller neighbours at the smallest of them
    (small star), until the links form stars.  Passes grow with the logarithm
    of the longest path.  Only minima are gathered per node, so a hub's links
    are never in one group; the links of every pass are written to the shared
    checkpoint folder, those of earlier passes deleted.  The result is written
    to ``results``.
    """
    with Scratch(links.sparkSession) as scratch:
        edges = scratch.written(links.where("a <> b").select(F.greatest("a", "b").alias("node"),
                                                             F.least("a", "b").alias("parent")).distinct())
        state = None
        while True:
            both = edges.union(edges.select("parent", "node"))
            low = both.groupBy("node").agg(F.min("parent").alias("low")) \
                .select("node", F.least("node", "low").alias("low"))
            large = both.join(low, "node").where("parent > node") \
                .select(F.col("parent").alias("node"), F.col("low").alias("parent")).distinct()
            low = large.groupBy("node").agg(F.min("parent").alias("low"))
            ends = F.explode(F.array(F.struct("node", F.col("low").alias("parent")),
                                     F.struct(F.col("parent").alias("node"), F.col("low").alias("parent"))))
            edges = scratch.written(large.join(low, "node").select(ends.alias("edge")).select("edge.*")
                                    .where("node <> parent").distinct())
            now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
            if now == state:
                return results.written(edges.union(edges.select("parent", "parent").distinct()).toDF("node", "component"))
            state = now
