"""Finer and coarser cuts of the same measures: sections, states, parties, bands.

Each job reuses a rule of the descriptive or inferential analysis (named in
its docstring) and only changes the grouping, so its figures add up to the
analyses' own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apuracao.functions.expressions import (flag_equals_stripped, office, percent,
                                            percent_or_zero, sum_votes, sum_votes_where,
                                            threshold_flag)
from apuracao.operators.lookup import keep_last
from apuracao.plans import inferential
from apuracao.plans.descriptive import flagged_deputy_rows
from apuracao.plans.selection import (DEPUTY_OFFICES, FEDERAL_DEPUTY, FINALIST_A, FINALIST_B, MUNICIPALITY,
                                      WOMAN, drop_null_keys, first_round_deputies,
                                      municipality_cols, presidential_rows, state_rows)

SECTION = ["SG_UF", "CD_MUNICIPIO", "NR_ZONA", "NR_SECAO"]


def _section_cols():
    return [F.col("sg_uf").alias("SG_UF"), F.col("cd_municipio").alias("CD_MUNICIPIO"),
            F.col("nr_zona").alias("NR_ZONA"), F.col("nr_secao").alias("NR_SECAO")]


def section_women_share(votes_df: DataFrame, cands_in_order: DataFrame) -> DataFrame:
    """Per polling section and deputy office: votes, votes for women, unrounded share.

    Gender as in the descriptive analysis (last registry row, stripped match).
    """
    keys = SECTION + ["CD_CARGO"]
    rows = drop_null_keys(flagged_deputy_rows(votes_df, cands_in_order).select(
        *_section_cols(), "CD_CARGO", "qt_votos", "_woman"), keys)
    agg = rows.groupBy(*keys).agg(sum_votes().alias("total_votos"),
                                  sum_votes_where(F.col("_woman") == 1).alias("votos_mulheres"))
    return agg.withColumn("perc_votos_mulheres", percent("votos_mulheres", "total_votos"))


def section_runoff_share(votes_df: DataFrame) -> DataFrame:
    """Per polling section: runoff votes for 13 and 22 and the unrounded share of 13."""
    rows = drop_null_keys(presidential_rows(votes_df).select(
        *_section_cols(), "nr_votavel", "qt_votos"), SECTION)
    agg = rows.groupBy(*SECTION).agg(
        sum_votes_where(F.col("nr_votavel") == FINALIST_A).alias("votos_lula"),
        sum_votes_where(F.col("nr_votavel") == FINALIST_B).alias("votos_bolsonaro"))
    return agg.withColumn("perc_lula", percent("votos_lula",
                                               F.col("votos_lula") + F.col("votos_bolsonaro")))


def section_mean_votes_pivot(votes_df: DataFrame) -> DataFrame:
    """Per municipality: mean runoff votes per section row for 13 and for 22."""
    rows = drop_null_keys(presidential_rows(votes_df).select(
        *municipality_cols(), "nr_votavel", "qt_votos"), MUNICIPALITY)
    mean = lambda n: F.coalesce(F.avg(F.when(F.col("nr_votavel") == n, F.col("qt_votos"))),
                                F.lit(0.0))
    return rows.groupBy(*MUNICIPALITY).agg(mean(FINALIST_A).alias("media_13"),
                                           mean(FINALIST_B).alias("media_22"))


def runoff_share_by_zone(votes_df: DataFrame) -> DataFrame:
    """Per electoral zone: runoff votes for 13 and 22, the share of 13 and its group,
    beside the whole municipality's share and group (inferential rule: unrounded,
    0/1 flag strictly above 50).

    One scan and one aggregation per (municipality, zone).  Rows without a
    zone are kept in that aggregation under a null zone, so the municipal
    totals, summed over a municipality's zones with a window keyed by the
    municipality (a few dozen zones at most), equal :func:`inferential.runoff_share`;
    only the zone rows with a zone are returned.  ``diverge`` marks zones on
    the other side of 50% from their municipality.
    """
    rows = drop_null_keys(presidential_rows(votes_df).select(
        *municipality_cols(), F.col("nr_zona").alias("NR_ZONA"), "nr_votavel", "qt_votos"),
        MUNICIPALITY)
    zones = rows.groupBy(*MUNICIPALITY, "NR_ZONA").agg(
        sum_votes_where(F.col("nr_votavel") == FINALIST_A).alias("votos_lula"),
        sum_votes_where(F.col("nr_votavel") == FINALIST_B).alias("votos_bolsonaro"))
    town = Window.partitionBy(*MUNICIPALITY)
    town_a = F.sum("votos_lula").over(town)
    town_b = F.sum("votos_bolsonaro").over(town)
    out = zones.select(
        *MUNICIPALITY, "NR_ZONA", "votos_lula", "votos_bolsonaro",
        (F.col("votos_lula") + F.col("votos_bolsonaro")).alias("votos_validos"),
        percent_or_zero("votos_lula", F.col("votos_lula") + F.col("votos_bolsonaro"))
        .alias("perc_lula"),
        percent_or_zero(town_a, town_a + town_b).alias("perc_lula_municipio"))
    out = out.where(F.col("NR_ZONA").isNotNull())
    out = out.withColumn("grupo_lula", threshold_flag("perc_lula", 50.0)) \
        .withColumn("grupo_lula_municipio", threshold_flag("perc_lula_municipio", 50.0))
    return out.withColumn("diverge", F.col("grupo_lula") != F.col("grupo_lula_municipio"))


def women_share_by_zone(votes_df: DataFrame, cands: DataFrame) -> DataFrame:
    """Per electoral zone: the zone's runoff share and group beside the women's share of its
    first-round federal deputy votes (inferential rules: every registry row holding a
    number counts, exact gender match).

    Zones are matched on state, municipality code, name and zone number, as the
    municipal comparison matches municipalities, so the relation between the
    runoff group and the women's share can be looked at inside large
    municipalities.
    """
    keys = MUNICIPALITY + ["NR_ZONA"]
    women = inferential.women_share_for_office(votes_df, cands, FEDERAL_DEPUTY, by_zone=True)
    runoff = runoff_share_by_zone(votes_df).select(*keys, "votos_validos", "perc_lula",
                                                   "grupo_lula")
    return runoff.join(women, keys, "inner")


def runoff_round_swing(votes_df: DataFrame) -> DataFrame:
    """Per municipality: share of 13 among 13 and 22 in each presidential round, and the change."""
    rows = drop_null_keys(presidential_rows(votes_df, (1, 2)).select(
        *municipality_cols(), "nr_turno", "nr_votavel", "qt_votos"), MUNICIPALITY)
    s = lambda r, n: sum_votes_where((F.col("nr_turno") == r) & (F.col("nr_votavel") == n))
    agg = rows.groupBy(*MUNICIPALITY).agg(s(1, FINALIST_A).alias("a1"), s(1, FINALIST_B).alias("b1"),
                                          s(2, FINALIST_A).alias("a2"), s(2, FINALIST_B).alias("b2"))
    out = agg.select(*MUNICIPALITY,
                     percent("a1", F.col("a1") + F.col("b1")).alias("perc_lula_t1"),
                     percent("a2", F.col("a2") + F.col("b2")).alias("perc_lula_t2"))
    return out.withColumn("variacao", F.col("perc_lula_t2") - F.col("perc_lula_t1"))


def runoff_share_by_state(runoff: DataFrame) -> DataFrame:
    """Per state, from the inferential municipal runoff table: votes, share, majorities."""
    agg = runoff.groupBy("SG_UF").agg(
        F.sum("votos_lula").cast("bigint").alias("votos_lula"),
        F.sum("votos_bolsonaro").cast("bigint").alias("votos_bolsonaro"),
        F.count(F.lit(1)).alias("n_municipios"),
        F.count(F.when(F.col("grupo_lula") == 1, F.lit(1))).alias("n_municipios_lula"))
    return agg.select("SG_UF", "votos_lula", "votos_bolsonaro",
                      percent("votos_lula", F.col("votos_lula") + F.col("votos_bolsonaro"))
                      .alias("perc_lula"), "n_municipios", "n_municipios_lula")


def women_share_by_state(by_office: DataFrame) -> DataFrame:
    """Per state and deputy office, from the descriptive municipal table: unrounded share."""
    agg = by_office.groupBy("SG_UF", "CD_CARGO").agg(
        F.sum("total_votos").cast("bigint").alias("total_votos"),
        F.sum("votos_mulheres").cast("bigint").alias("votos_mulheres"))
    return agg.withColumn("perc_votos_mulheres", percent("votos_mulheres", "total_votos"))


def candidacies(cands_in_order: DataFrame, *more: str) -> DataFrame:
    """First-round deputy candidacy keys with the woman flag, party and columns ``more`` of their last registry row."""
    rows = first_round_deputies(cands_in_order).select(
        F.col("cd_cargo").alias("CD_CARGO"), F.col("sg_uf").alias("SG_UF"),
        F.col("nr_candidato").alias("NR_CANDIDATO"), F.col("nr_partido").alias("NR_PARTIDO"),
        flag_equals_stripped("ds_genero", WOMAN).alias("eh_mulher"), *more, "src_order")
    return keep_last(rows, ["CD_CARGO", "SG_UF", "NR_CANDIDATO"], "src_order",
                     ["eh_mulher", "NR_PARTIDO", *more])


def deputy_candidate_totals(votes_df: DataFrame, cands_in_order: DataFrame,
                            with_party: bool = False) -> DataFrame:
    """Per first-round deputy candidacy key: votes in the state files and municipalities reached."""
    keys = ["CD_CARGO", "SG_UF", "NR_CANDIDATO"]
    rows = state_rows(votes_df, DEPUTY_OFFICES).select(
        office().alias("CD_CARGO"), F.col("sg_uf").alias("SG_UF"),
        F.col("nr_votavel").alias("NR_CANDIDATO"), "cd_municipio", "qt_votos")
    totals = rows.groupBy(*keys).agg(
        sum_votes().alias("qt_votos"),
        F.countDistinct(F.when(F.col("qt_votos") > 0, F.col("cd_municipio"))).alias("n_municipios"))
    lookup = candidacies(cands_in_order)
    out = lookup.join(totals, keys, "left").select(
        *keys, F.coalesce("qt_votos", F.lit(0)).cast("bigint").alias("qt_votos"),
        F.coalesce("n_municipios", F.lit(0)).cast("bigint").alias("n_municipios"),
        "eh_mulher", *(["NR_PARTIDO"] if with_party else []))
    return out


def party_women_share(votes_df: DataFrame, cands_in_order: DataFrame) -> DataFrame:
    """Per state, office and party: nominal votes of its candidacies and the women's share."""
    totals = deputy_candidate_totals(votes_df, cands_in_order, with_party=True)
    agg = totals.groupBy("SG_UF", "CD_CARGO", "NR_PARTIDO").agg(
        F.sum("qt_votos").cast("bigint").alias("votos_nominais"),
        F.sum(F.when(F.col("eh_mulher") == 1, F.col("qt_votos")).otherwise(F.lit(0)))
        .cast("bigint").alias("votos_mulheres"),
        F.count(F.lit(1)).alias("n_candidaturas"),
        F.count(F.when(F.col("eh_mulher") == 1, F.lit(1))).alias("n_mulheres"))
    return agg.select("SG_UF", "CD_CARGO", "NR_PARTIDO", "votos_nominais", "votos_mulheres",
                      percent("votos_mulheres", "votos_nominais").alias("perc_mulheres"),
                      "n_candidaturas", "n_mulheres")


def women_share_by_runoff_decile(table: DataFrame) -> DataFrame:
    """Women's federal share per ten-point band of the share of 13 (inferential table)."""
    band = F.least(F.floor(F.col("perc_lula") / 10), F.lit(9)).cast("int")
    agg = table.groupBy(band.alias("faixa")).agg(
        F.count(F.lit(1)).alias("n_municipios"),
        F.avg("perc_votos_mulheres").alias("media_perc_mulheres"),
        F.sum("votos_em_mulheres").alias("_w"), F.sum("total_votos_dep").alias("_t"))
    return agg.select("faixa", "n_municipios", "media_perc_mulheres",
                      percent("_w", "_t").alias("perc_mulheres_agregado"))


def runoff_women_correlation(table: DataFrame) -> DataFrame:
    """Pearson's r and the least-squares line of the women's share on the share of 13."""
    x, y = F.col("perc_lula"), F.col("perc_votos_mulheres")
    agg = table.agg(F.count(F.lit(1)).alias("n"), F.covar_samp(x, y).alias("_sxy"),
                    F.var_samp(x).alias("_sxx"), F.var_samp(y).alias("_syy"),
                    F.avg(x).alias("_mx"), F.avg(y).alias("_my"))
    ok_line = (F.col("n") >= 2) & (F.col("_sxx") > 0)
    ok_r = ok_line & (F.col("_syy") > 0)
    slope = F.when(ok_line, F.col("_sxy") / F.col("_sxx"))
    return agg.select(
        "n", F.when(ok_r, F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy"))).alias("r"),
        slope.alias("inclinacao"),
        F.when(ok_line, F.col("_my") - slope * F.col("_mx")).alias("intercepto"))


QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def approx_women_share_quantiles(table: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Deciles and quartiles of the women's federal share per group (Greenwald-Khanna sketch).

    ``percentile_approx`` merges per-task sketches, and its rank error is at
    most ``1 / accuracy`` of the group size.
    """
    agg = table.where(F.col("perc_votos_mulheres").isNotNull()).groupBy("grupo_lula").agg(
        F.percentile_approx("perc_votos_mulheres", QUANTILES, accuracy).alias("_v"))
    q = F.array(*[F.lit(v) for v in QUANTILES])
    return agg.select("grupo_lula", F.explode(F.arrays_zip(q.alias("quantil"),
                                                            F.col("_v").alias("valor"))).alias("z")) \
        .select("grupo_lula", F.col("z.quantil").alias("quantil"), F.col("z.valor").alias("valor"))




def women_share_rule_gap(votes_df: DataFrame, cands_in_order: DataFrame,
                         cands: DataFrame) -> DataFrame:
    """Per municipality, the federal women's share under each analysis' gender rule.

    ``perc_regra_descritiva`` uses the last registry row per key and the
    stripped match, counting each vote row once; ``perc_regra_inferencial``
    uses every registry row (duplicates repeat the votes) and the exact match.
    Both are unrounded, 0.0 without votes, and grouped by state, code and name
    as in the inferential analysis.  ``diferenca`` is inferential minus
    descriptive, in points.
    """
    rows = drop_null_keys(flagged_deputy_rows(votes_df, cands_in_order)
                          .where(F.col("CD_CARGO") == FEDERAL_DEPUTY)
                          .select(*municipality_cols(), "qt_votos", "_woman"), MUNICIPALITY)
    desc = rows.groupBy(*MUNICIPALITY).agg(
        sum_votes().alias("_t"), sum_votes_where(F.col("_woman") == 1).alias("_w"))
    desc = desc.select(*MUNICIPALITY, percent_or_zero("_w", "_t").alias("perc_regra_descritiva"))
    inf = inferential.women_share_federal(votes_df, cands).select(
        *MUNICIPALITY, F.col("perc_votos_mulheres").alias("perc_regra_inferencial"))
    out = desc.join(inf, MUNICIPALITY, "inner")
    return out.withColumn("diferenca",
                          F.col("perc_regra_inferencial") - F.col("perc_regra_descritiva"))


def weighted_women_share_by_group(table: DataFrame) -> DataFrame:
    """Per 0/1 presidential group of the inferential table: the unweighted mean of the
    municipal women's federal shares beside the share of all the group's votes
    (a ratio of sums, so large municipalities weigh more)."""
    agg = table.groupBy("grupo_lula").agg(
        F.count(F.lit(1)).alias("n_municipios"),
        F.avg("perc_votos_mulheres").alias("media_simples"),
        F.sum("votos_em_mulheres").alias("_w"), F.sum("total_votos_dep").alias("_t"))
    return agg.select("grupo_lula", "n_municipios", "media_simples",
                      percent("_w", "_t").alias("perc_ponderada"))
