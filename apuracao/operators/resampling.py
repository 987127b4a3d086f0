"""Permutation and bootstrap distributions of a difference in group means, computed exactly by block.

A resample of the whole table is split over fixed blocks of rows (a hash of
each row's key): first, how many rows each block contributes to a resample
is drawn from the block sizes alone (multivariate hypergeometric for a
relabelling that keeps group sizes, multinomial for a bootstrap), then each
block draws that many of its own values and returns only their sum.  The
result is the same distribution as resampling the whole table at once, but
no task ever holds more than one block, and the data crossing the shuffle
is one partial sum per replicate and block.

The replicates of a block are split over tasks too, so a table of one block
is resampled in parallel.  Every replicate has a random generator of its own
and draws from sorted values: one seed gives one answer, however the rows
and replicates are partitioned.

The driver only sees the block sizes (one number per block) and a handful of
scalars; values never leave the executors.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apuracao.operators.reuse import reused

# Rows per block: large enough that per-block work dominates task overhead,
# small enough that a block's values fit easily in one task's memory.
ROWS_PER_BLOCK = 50_000
# Replicates that one task draws from a block.
REPLICATES_PER_TASK = 250


def _blocks(df: DataFrame, keys: list[str], n_rows: int) -> DataFrame:
    k = max(1, math.ceil(n_rows / ROWS_PER_BLOCK))
    return df.withColumn("_block", F.pmod(F.xxhash64(*keys), F.lit(k)).cast("int"))


def _draw_plan(spark, n_reps: int, seed: int, sizes: dict, scheme: str, totals: dict) -> DataFrame:
    """Rows ``(_rep, _stratum, _block, _k)``: how many values each block gives each replicate.

    ``sizes`` maps ``(stratum, block)`` to a row count.  For ``'permutation'``
    the single stratum 1 takes ``totals[1]`` rows without replacement out of
    all blocks; for ``'bootstrap'`` each stratum draws ``totals[s]`` rows with
    replacement from its own blocks.
    """
    cells = sorted(sizes)
    n_parts = max(1, min(64, n_reps // 500))
    reps = spark.range(n_reps).repartition(n_parts)

    def plan(batches):
        for pdf in batches:
            out = []
            for rep in pdf["id"].to_numpy():
                rng = np.random.default_rng([seed, int(rep)])
                if scheme == "permutation":
                    counts = np.array([sizes[c] for c in cells], dtype=np.int64)
                    ks = rng.multivariate_hypergeometric(counts, totals[1])
                    out.extend((int(rep), c[0], c[1], int(k)) for c, k in zip(cells, ks) if k)
                else:
                    for s in sorted({c[0] for c in cells}):
                        own = [c for c in cells if c[0] == s]
                        weights = np.array([sizes[c] for c in own], dtype=np.float64)
                        ks = rng.multinomial(totals[s], weights / weights.sum())
                        out.extend((int(rep), c[0], c[1], int(k)) for c, k in zip(own, ks) if k)
            yield pd.DataFrame(out, columns=["_rep", "_stratum", "_block", "_k"])

    return reps.mapInPandas(plan, "_rep long, _stratum int, _block int, _k long")


def _block_sums(values: DataFrame, plan: DataFrame, n_reps: int, seed: int, replace: bool) -> DataFrame:
    """Per replicate and stratum, the sum of the values drawn from every block."""

    def draw(key, vals: pd.DataFrame, wants: pd.DataFrame) -> pd.DataFrame:
        x = np.sort(vals["_x"].to_numpy(dtype=np.float64))
        stratum, block = int(key[0]), int(key[1])
        sums = np.empty(len(wants))
        for i, (rep, k) in enumerate(zip(wants["_rep"], wants["_k"])):
            rng = np.random.default_rng([seed, 7919, stratum, block, int(rep)])
            picked = rng.integers(0, len(x), int(k)) if replace else rng.choice(len(x), int(k), replace=False)
            sums[i] = x[picked].sum()
        return pd.DataFrame({"_rep": wants["_rep"], "_stratum": stratum, "_sum": sums})

    keys = ["_stratum", "_block", "_range"]
    ranges = math.ceil(n_reps / REPLICATES_PER_TASK)
    # A stated number of partitions, as adaptive execution would merge small ones into one task.
    tasks = max(ranges, int(values.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    values = values.withColumn("_range", F.explode(F.sequence(F.lit(0), F.lit(ranges - 1))))
    plan = plan.withColumn("_range", F.floor(F.col("_rep") / REPLICATES_PER_TASK).cast("int"))
    grouped = values.repartition(tasks, *keys).groupBy(*keys).cogroup(plan.repartition(tasks, *keys).groupBy(*keys))
    parts = grouped.applyInPandas(draw, "_rep long, _stratum int, _sum double")
    return parts.groupBy("_rep", "_stratum").agg(F.sum("_sum").alias("_sum"))


def _prepared(table: DataFrame, keys: list[str], group: str, value: str):
    rows = reused(table.where(F.col(value).isNotNull() & F.col(group).isin(0, 1))
                  .select(*keys, F.col(group).cast("int").alias("_g"),
                          F.col(value).cast("double").alias("_x")))
    stats = rows.agg(
        F.count(F.when(F.col("_g") == 1, 1)).alias("n1"), F.count(F.when(F.col("_g") == 0, 1)).alias("n0"),
        F.sum(F.when(F.col("_g") == 1, F.col("_x"))).alias("s1"),
        F.sum(F.when(F.col("_g") == 0, F.col("_x"))).alias("s0")).first()
    return rows, stats


def permutation_test(table: DataFrame, keys: list[str], group: str, value: str,
                     n_permutations: int = 10_000, seed: int = 20221030) -> DataFrame:
    """Two-sided permutation p-value of ``mean(group 1) - mean(group 0)``.

    One row: ``diferenca_observada``, ``n_permutacoes``, ``p_valor`` =
    (1 + #relabellings with |difference| >= |observed|) / (n + 1).
    """
    spark = table.sparkSession
    rows, st = _prepared(table, keys, group, value)
    n1, n0 = int(st["n1"]), int(st["n0"])
    schema = "diferenca_observada double, n_permutacoes bigint, p_valor double"
    if n1 == 0 or n0 == 0:
        return spark.createDataFrame([(None, n_permutations, None)], schema)
    total = float(st["s1"]) + float(st["s0"])
    observed = float(st["s1"]) / n1 - float(st["s0"]) / n0
    pooled = _blocks(rows.withColumn("_stratum", F.lit(1)), keys, n1 + n0)
    sizes = {(1, int(r["_block"])): int(r["count"])
             for r in pooled.groupBy("_block").count().collect()}
    plan = _draw_plan(spark, n_permutations, seed, sizes, "permutation", {1: n1})
    sums = _block_sums(pooled.select("_stratum", "_block", "_x"), plan, n_permutations, seed, replace=False)
    diff = F.col("_sum") / n1 - (F.lit(total) - F.col("_sum")) / n0
    # A relative tolerance keeps relabellings equal to the observed split from
    # being lost to rounding in the sums.
    extreme = F.abs(diff) >= F.lit(abs(observed)) * (1 - 1e-12)
    counted = sums.agg(F.count(F.when(extreme, 1)).alias("_hits"))
    return counted.select(F.lit(observed).alias("diferenca_observada"),
                          F.lit(n_permutations).cast("bigint").alias("n_permutacoes"),
                          ((F.col("_hits") + 1) / F.lit(n_permutations + 1)).alias("p_valor"))


def bootstrap_difference(table: DataFrame, keys: list[str], group: str, value: str,
                         n_resamples: int = 2_000, level: float = 0.95,
                         seed: int = 20221030) -> DataFrame:
    """Percentile bootstrap interval of ``mean(group 1) - mean(group 0)``, groups resampled apart.

    One row: observed difference, resamples, interval bounds at ``level``,
    and the bootstrap standard error.
    """
    spark = table.sparkSession
    rows, st = _prepared(table, keys, group, value)
    n1, n0 = int(st["n1"]), int(st["n0"])
    schema = ("diferenca_observada double, n_reamostras bigint, nivel double, ic_inferior double, "
              "ic_superior double, erro_padrao double")
    if n1 == 0 or n0 == 0:
        return spark.createDataFrame([(None, n_resamples, level, None, None, None)], schema)
    observed = float(st["s1"]) / n1 - float(st["s0"]) / n0
    strat = _blocks(rows.withColumn("_stratum", F.col("_g")), keys, n1 + n0)
    sizes = {(int(r["_stratum"]), int(r["_block"])): int(r["count"])
             for r in strat.groupBy("_stratum", "_block").count().collect()}
    plan = _draw_plan(spark, n_resamples, seed, sizes, "bootstrap", {1: n1, 0: n0})
    sums = _block_sums(strat.select("_stratum", "_block", "_x"), plan, n_resamples, seed, replace=True)
    per_rep = sums.groupBy("_rep").agg(
        (F.sum(F.when(F.col("_stratum") == 1, F.col("_sum"))) / n1
         - F.sum(F.when(F.col("_stratum") == 0, F.col("_sum"))) / n0).alias("_d"))
    alpha = (1 - level) / 2
    return per_rep.agg(
        F.lit(observed).alias("diferenca_observada"),
        F.lit(n_resamples).cast("bigint").alias("n_reamostras"), F.lit(level).alias("nivel"),
        F.percentile("_d", alpha).alias("ic_inferior"),
        F.percentile("_d", 1 - alpha).alias("ic_superior"),
        F.stddev_samp("_d").alias("erro_padrao"))
