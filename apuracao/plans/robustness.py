"""The group comparison under every combination of choices on which the analyses differ."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apuracao.functions.expressions import percent_or_zero, threshold_flag
from apuracao.operators.lookup import sized_broadcast
from apuracao.operators.twosample import cohens_d, moments, t_p_value, t_statistic
from apuracao.plans.breakdowns import candidacies
from apuracao.plans.deliveries import current_votes, delivered_votes
from apuracao.plans.inferential import ballot_totals, registry_fanout
from apuracao.plans.selection import FEDERAL_DEPUTY, FINALIST_A, FINALIST_B

# Vote rows as delivered, or without copies and superseded rows.
ROWS = ("entregues", "corrigidas")
# A vote counts once per registry row of its number, or once with the last row's gender.
GENDER = ("todas", "ultima")
# Municipalities are told apart by code and name, or by code alone.
MATCH = ("nome", "codigo")


def comparison_robustness(votes_df: DataFrame, cands: DataFrame, cands_in_order: DataFrame) -> DataFrame:
    """One row per combination: both groups' sizes, the difference of their means, t with its p-value, and d.

    The vote rows are summed up per municipality and ballot number, once as
    delivered and once corrected; all eight tables follow from those sums.
    """
    corrected = current_votes(delivered_votes(votes_df)).withColumn("cd_cargo_pergunta", F.col("CD_CARGO"))
    delivered, corrected = (ballot_totals(rows).withColumn("linhas", F.lit(name))
                            for name, rows in zip(ROWS, (votes_df, corrected), strict=True))
    last = candidacies(cands_in_order).where(F.col("CD_CARGO") == FEDERAL_DEPUTY) \
        .select(F.col("SG_UF").alias("_uf"), F.col("NR_CANDIDATO").alias("_number"), "eh_mulher")
    registry = sized_broadcast(registry_fanout(cands).join(last, ["_uf", "_number"]))
    votes = delivered.unionByName(corrected).join(
        registry, F.expr("not is_runoff and SG_UF = _uf and NR_VOTAVEL = _number"), "left")

    sums = {"runoff_rows": "int(is_runoff)", "deputy_rows": "int(not is_runoff)",
            "a": f"if(is_runoff and NR_VOTAVEL = {FINALIST_A}, QT_VOTOS, 0)",
            "b": f"if(is_runoff and NR_VOTAVEL = {FINALIST_B}, QT_VOTOS, 0)",
            "total_todas": "if(is_runoff, 0, QT_VOTOS * coalesce(_rows, 1))",
            "women_todas": "if(is_runoff, 0, QT_VOTOS * coalesce(_women, 0))",
            "total_ultima": "if(is_runoff, 0, QT_VOTOS)",
            "women_ultima": "if(is_runoff, 0, QT_VOTOS * coalesce(eh_mulher, 0))"}
    named = votes.groupBy("linhas", "SG_UF", "CD_MUNICIPIO", "NM_MUNICIPIO").agg(
        *[F.sum(F.expr(value)).alias(name) for name, value in sums.items()])
    key = F.explode(F.array(F.struct(F.lit(MATCH[0]).alias("chave"), F.col("NM_MUNICIPIO").alias("name")),
                            F.struct(F.lit(MATCH[1]).alias("chave"), F.lit("").alias("name"))))
    towns = named.withColumn("key", key).groupBy("linhas", "key", "SG_UF", "CD_MUNICIPIO").agg(
        *[F.sum(name).alias(name) for name in sums]).where("runoff_rows > 0 and deputy_rows > 0")
    rule = F.explode(F.array(*[F.struct(F.lit(g).alias("genero"), F.col(f"total_{g}").alias("total"),
                                        F.col(f"women_{g}").alias("women")) for g in GENDER]))
    table = towns.withColumn("rule", rule).select(
        "linhas", "rule.genero", "key.chave", percent_or_zero("rule.women", "rule.total").alias("share"),
        threshold_flag(percent_or_zero("a", F.col("a") + F.col("b")), 50.0).alias("grupo"))

    keys = ["linhas", "genero", "chave"]
    every = votes_df.sparkSession.createDataFrame(list(product(ROWS, GENDER, MATCH)), ", ".join(f"{k} string" for k in keys))
    return every.join(moments(table, keys, "grupo", "share"), keys, "left").na.fill(0, ["n1", "n0"]) \
        .withColumn("t", t_statistic()).select(
            *keys, "n1", "n0", F.expr("m1 - m0").alias("diferenca"), "t", t_p_value(F.col("t")).alias("p_t"),
            cohens_d().alias("d"))
