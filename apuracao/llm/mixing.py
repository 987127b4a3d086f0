"""Mixing of sources at weights between their natural shares and equal shares.

A source with the token share ``p`` gets a weight in proportion to
``p ** exponent``.  An exponent of 1 keeps the natural mix; smaller ones
raise small sources, whose documents then repeat more often.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apuracao.operators.lookup import sized_broadcast
from apuracao.operators.reuse import reused

# A document's place in its source's order is a 63-bit hash; the leading bits
# number its block, and only one block of a source is ever put in order.
_PLACES = float(1 << 63)
_BLOCK_BITS = 14


def word_count(text: Column) -> Column:
    """Words of a text and one more for its end, so that no document is free."""
    return F.coalesce(F.regexp_count(text, F.lit("\\S+")), F.lit(0)).cast("long") + 1


def _entropy(share: Column, exponent: float) -> Column:
    power = F.pow(share, F.lit(exponent))
    total = F.sum(power)
    return F.log(total) - exponent * F.sum(power * F.log(share)) / total


def _repetition(share: Column, exponent: float) -> Column:
    passes = F.pow(share, F.lit(exponent - 1))
    return F.max(passes) / F.min(passes)


def find_exponent(shares: DataFrame, target_entropy: float | None = None,
                  repetition_limit: float | None = None) -> float:
    """The exponent from 0 to 1 at which the mix has the given entropy, or just keeps the limit.

    Both measures fall as the exponent rises.  Each pass over ``shares`` (one
    row per source) tries 15 exponents and leaves a sixteenth of the interval.
    """
    if (target_entropy is None) == (repetition_limit is None):
        raise ValueError("give either target_entropy or repetition_limit")
    measure = _repetition if target_entropy is None else _entropy
    target = repetition_limit if target_entropy is None else target_entropy
    low, high = 0.0, 1.0
    if (shares.agg(measure(F.col("share"), high)).first()[0] or 0.0) >= target:
        return high
    for _ in range(6):
        tried = [low + (high - low) * k / 16 for k in range(17)]
        found = shares.agg(*[measure(F.col("share"), x).alias(f"at{k}") for k, x in enumerate(tried)]).first()
        above = sum(1 for value in found if value is not None and value > target)
        if not above:
            return 0.0
        low, high = tried[above - 1], tried[min(above, 16)]
    return high


def mix_sources(documents: DataFrame, target_entropy: float | None = None, repetition_limit: float | None = None,
                budget_tokens: int | None = None, seed: int = 0) -> DataFrame:
    """Repeats documents so that their sources have the tempered weights.

    Every source is put into a fixed random order, cut into blocks.  It is
    passed through as often as its part of the budget allows; the last pass
    ends at the document with which the part is spent.  Without
    ``budget_tokens`` the budget is the smallest that keeps every document.

    Returns all columns of ``documents`` (of which ``doc_id``, ``text`` and
    ``source`` are read) and ``n_tokens``, ``copy`` (from 1) and ``position``
    (0 to 1), which replace columns of these names.  In the order of ``position``, every stretch has the sources at
    their weights.  Rows with a null source form a source of their own; null
    and empty texts count one token; equal rows are taken together.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)
    sized = documents.select("source", word_count(F.col("text")).alias("n_tokens"), place.alias("place"))
    block = F.shiftright("place", 63 - _BLOCK_BITS)
    blocks = reused(sized.groupBy("source", block.alias("block"))
                   .agg(F.sum("n_tokens").alias("tokens")))
    totals = reused(blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")))
    shares = totals.withColumn("share", F.col("tokens") / F.lit(totals.agg(F.sum("tokens")).first()[0]))
    exponent = find_exponent(shares, target_entropy, repetition_limit)
    raised = shares.withColumn("weight", F.pow("share", F.lit(exponent)))
    spent = raised.agg(F.sum("weight"), F.max(F.col("tokens") / F.col("weight"))).first()
    budget = budget_tokens / spent[0] if budget_tokens is not None and spent[0] else spent[1] or 0.0
    plan = raised.select("source", "tokens", (F.lit(budget) * F.col("weight") / F.col("tokens")).alias("passes")) \
        .withColumn("passes", F.when(F.abs(F.col("passes") - F.round("passes")) < 1e-9, F.round("passes"))
                    .otherwise(F.col("passes"))) \
        .withColumn("left", (F.col("passes") - F.floor("passes")) * F.col("tokens"))

    # The block in which a source's last pass ends, then the document in it.
    order = Window.partitionBy("source").orderBy("block")
    ends = blocks.withColumn("before", F.sum("tokens").over(order) - F.col("tokens")).alias("b") \
        .join(plan.alias("p"), F.expr("b.source <=> p.source and b.before < p.left and b.before + b.tokens >= p.left")) \
        .selectExpr("b.source", "block", "left - before as left")
    inner = Window.partitionBy("s.source").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    cuts = sized.alias("s").join(sized_broadcast(reused(ends)).alias("e"), 
        F.expr("s.source <=> e.source") & (block == F.col("block"))) \
        .withColumn("before", F.coalesce(F.sum("n_tokens").over(inner), F.lit(0))).where("before < left") \
        .groupBy("s.source").agg(F.max("place").alias("cut"))
    plan = plan.alias("p").join(cuts.alias("c"), F.expr("p.source <=> c.source"), "left") \
        .selectExpr("p.source as _source", "passes as _passes", "coalesce(cut, -1) as _cut")
    copies = (F.floor("_passes") + (F.col("_place") <= F.col("_cut")).cast("long")).cast("int")
    return documents.withColumns({"n_tokens": word_count(F.col("text")), "_place": place}) \
        .join(sized_broadcast(reused(plan)), F.col("source").eqNullSafe(F.col("_source"))) \
        .withColumn("copy", F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies)))) \
        .withColumn("position", (F.col("copy") - 1 + F.col("_place") / _PLACES) / F.col("_passes")) \
        .drop("_source", "_passes", "_cut", "_place")
