"""How votes for women and for single candidacies relate to the presidential vote around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apuracao.functions.expressions import office, percent, sum_votes
from apuracao.plans.breakdowns import SECTION, candidacies, section_runoff_share, section_women_share
from apuracao.plans.inferential import comparison_table, runoff_share
from apuracao.plans.selection import (DEPUTY_OFFICES, FEDERAL_DEPUTY, MUNICIPALITY, municipality_cols, state_rows)


def candidate_electorate_profile(votes_df: DataFrame, cands_in_order: DataFrame) -> DataFrame:
    """Per deputy candidacy with votes: how its municipalities voted for president, and how spread its votes are.

    ``municipios_efetivos`` is 1 when all votes come from one municipality and
    n when n give equally many.
    """
    keys = ["CD_CARGO", "SG_UF", "NR_CANDIDATO"]
    towns = runoff_share(votes_df).groupBy("SG_UF", "CD_MUNICIPIO").agg(
        F.sum("votos_lula").alias("a"), F.sum("votos_bolsonaro").alias("b")) \
        .select("SG_UF", "CD_MUNICIPIO", percent("a", F.col("a") + F.col("b")).alias("p"))
    votes = state_rows(votes_df, DEPUTY_OFFICES).groupBy(
        office().alias("CD_CARGO"), F.col("sg_uf").alias("SG_UF"), F.col("nr_votavel").alias("NR_CANDIDATO"),
        F.col("cd_municipio").alias("CD_MUNICIPIO")).agg(sum_votes().alias("v"))
    v, known = F.col("v").cast("double"), F.when(F.col("p").isNotNull(), F.col("v"))
    profile = votes.join(towns, ["SG_UF", "CD_MUNICIPIO"], "left").groupBy(*keys).agg(
        F.sum("v").alias("qt_votos"), F.try_divide(F.sum(v * F.col("p")), F.sum(known)).alias("perc_lula_eleitorado"),
        percent(F.sum(F.when(F.col("p") > 50, F.col("v")).when(F.col("p").isNotNull(), 0)), F.sum(known))
        .alias("perc_votos_maioria_lula"),
        F.try_divide(F.sum(v) * F.sum(v), F.sum(v * v)).alias("municipios_efetivos"))
    return candidacies(cands_in_order).join(profile.where("qt_votos > 0"), keys).select(
        *keys, "eh_mulher", "qt_votos", "perc_lula_eleitorado", "perc_votos_maioria_lula", "municipios_efetivos")


def section_women_slope(votes_df: DataFrame, cands_in_order: DataFrame) -> DataFrame:
    """Slope of sections' federal women's share on their share of 13: overall, within states, within municipalities.

    Sections are reduced to moments per municipality first.  Each kind of
    group is made of whole municipalities, so slopes and errors clustered by
    municipality follow from those.
    """
    x = section_runoff_share(votes_df).select(*SECTION, F.col("perc_lula").alias("x"))
    y = section_women_share(votes_df, cands_in_order).where(F.col("CD_CARGO") == FEDERAL_DEPUTY) \
        .select(*SECTION, F.col("perc_votos_mulheres").alias("y"))
    towns = x.join(y, SECTION).where("x is not null and y is not null").groupBy("SG_UF", "CD_MUNICIPIO").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mx"), F.avg("y").alias("my"), F.min("x").alias("low"),
        F.max("x").alias("high"), F.var_pop("x").alias("xx"), F.covar_pop("x", "y").alias("xy"))
    kinds = {"nenhum": F.lit(""), "estado": F.col("SG_UF"), "municipio": F.concat_ws("/", "SG_UF", "CD_MUNICIPIO")}
    towns = towns.select("*", F.explode(F.array(*[
        F.struct(F.lit(k).alias("efeitos"), g.alias("grupo")) for k, g in kinds.items()])).alias("_g")) \
        .select("*", "_g.*")
    means = towns.groupBy("efeitos", "grupo").agg(
        (F.sum(F.col("n") * F.col("mx")) / F.sum("n")).alias("gx"),
        (F.sum(F.col("n") * F.col("my")) / F.sum("n")).alias("gy"), (F.min("low") < F.max("high")).alias("varies"))
    dx, dy = F.col("mx") - F.col("gx"), F.col("my") - F.col("gy")
    sums = towns.join(means, ["efeitos", "grupo"]).select(
        "efeitos", "grupo", "n", "varies", F.when(F.col("varies"), F.col("n") * (F.col("xx") + dx * dx)).otherwise(0.0).alias("uu"),
        F.when(F.col("varies"), F.col("n") * (F.col("xy") + dx * dy)).otherwise(0.0).alias("uv"))
    slopes = sums.groupBy("efeitos").agg(
        F.sum("n").alias("n_secoes"), F.countDistinct("grupo").alias("n_grupos"), F.count(F.lit(1)).alias("towns"),
        F.sum("uu").alias("all_uu"), F.try_divide(F.sum("uv"), F.sum("uu")).alias("coeficiente"))
    spread = sums.join(slopes, "efeitos").groupBy("efeitos").agg(
        F.sum(F.pow(F.col("uv") - F.col("coeficiente") * F.col("uu"), F.lit(2))).alias("squares"))
    error = F.sqrt(F.try_divide(F.col("towns"), F.col("towns") - 1) * F.col("squares"))
    every = votes_df.sparkSession.createDataFrame([(k,) for k in kinds], "efeitos string")
    return every.join(slopes.join(spread, "efeitos"), "efeitos", "left").select(
        "efeitos", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_secoes", "n_grupos")],
        "coeficiente", F.try_divide(error, F.col("all_uu")).alias("erro_padrao"))


def women_share_gap_by_party(votes_df: DataFrame, cands_in_order: DataFrame, cands: DataFrame) -> DataFrame:
    """Splits the gap in women's federal share between runoff groups into party mix and preference within parties.

    Summed over the parties, both effects give the whole gap in points.
    """
    towns = comparison_table(votes_df, cands).select(*MUNICIPALITY, "grupo_lula")
    votes = state_rows(votes_df, (FEDERAL_DEPUTY,)).groupBy(
        *municipality_cols(), F.col("nr_votavel").alias("NR_CANDIDATO")).agg(sum_votes().alias("v"))
    registry = candidacies(cands_in_order).where(F.col("CD_CARGO") == FEDERAL_DEPUTY).drop("CD_CARGO")
    rows = votes.join(towns, MUNICIPALITY).join(registry, ["SG_UF", "NR_CANDIDATO"])

    def total(group: int, women: bool = False):
        counted = (F.col("grupo_lula") == group) & (F.col("eh_mulher") == 1 if women else F.lit(True))
        return F.sum(F.when(counted, F.col("v")).otherwise(0)).cast("bigint")

    parties = rows.groupBy("NR_PARTIDO").agg(
        total(1).alias("votos_1"), total(0).alias("votos_0"), total(1, True).alias("m1"), total(0, True).alias("m0")) \
        .where("votos_1 > 0 or votos_0 > 0")
    everyone = Window.partitionBy(F.lit(1))  # one row per party
    p1, p0 = percent("m1", "votos_1"), percent("m0", "votos_0")
    w1, w0 = (F.try_divide(F.col(c), F.sum(c).over(everyone)) for c in ("votos_1", "votos_0"))
    s1, s0 = F.coalesce(p1, p0), F.coalesce(p0, p1)
    return parties.select(
        "NR_PARTIDO", "votos_1", "votos_0", p1.alias("perc_mulheres_1"), p0.alias("perc_mulheres_0"),
        ((w1 - w0) * (s1 + s0) / 2).alias("efeito_composicao"), ((s1 - s0) * (w1 + w0) / 2).alias("efeito_preferencia"))
