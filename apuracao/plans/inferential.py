"""Inferential analysis: do municipalities won by 13 give women a larger federal share?

Per municipality, the unrounded share of 13 in the presidential runoff and
the 0/1 group (share strictly above 50) are matched with the share of
first-round federal deputy votes that went to women.  The two groups are then
compared with a summary, Student's t-test, the Mann-Whitney U test and
Cohen's d.

Rules of this analysis (they differ from the descriptive one on purpose):

* shares stay unrounded; no votes for either finalist gives share 0.0;
* the registry is not deduplicated: a vote row is counted once per registry
  row holding its (state, number), and once with flag 0 when none does;
* the gender must equal ``FEMININO`` exactly, without trimming;
* municipalities are matched on state, code *and* name, so a municipality
  spelled differently in its state file, or without deputy rows, drops out.

Plan shape: the registry is reduced to one row per (state, number) with its
row count and women count, so the fan-out becomes a multiplication instead
of a row explosion; that reduced table is broadcast behind a size check.
The comparison table reads the national and the state rows in one scan and
one aggregation keyed by (state, code, name); a municipality is matched when
both kinds of rows reached its key, so the inner match needs no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apuracao.functions.expressions import (flag_equals, office, percent_or_zero, sum_votes,
                                            sum_votes_where, threshold_flag, votes)
from apuracao.operators.lookup import sized_broadcast
from apuracao.operators.reuse import reused
from apuracao.operators.summary import exact_medians
from apuracao.operators.twosample import comparison, comparison_rows, moments
from apuracao.plans.selection import (FEDERAL_DEPUTY, FINALIST_A, FINALIST_B, MUNICIPALITY,
                                      STATE_DEPUTY, WOMAN, drop_null_keys, first_round_deputies,
                                      municipality_cols, presidential_rows,
                                      presidential_rows_condition, state_rows, state_rows_condition)
from apuracao.sources.tables import NATIONAL_FILE

GROUP_LABELS = {1: "Municípios Lula >50%", 0: "Municípios Lula <=50%"}


def runoff_share(votes_df: DataFrame) -> DataFrame:
    """Per municipality: finalists' runoff votes, unrounded share of 13, 0/1 group."""
    return runoff_share_of(drop_null_keys(presidential_rows(votes_df).select(
        *municipality_cols(), "nr_votavel", "qt_votos"), MUNICIPALITY))


def runoff_share_of(rows: DataFrame) -> DataFrame:
    """:func:`runoff_share` from runoff votes (``nr_votavel``, ``qt_votos``) by municipality, summed up or not."""
    agg = rows.groupBy(*MUNICIPALITY).agg(
        sum_votes_where(F.col("nr_votavel") == FINALIST_A).alias("votos_lula"),
        sum_votes_where(F.col("nr_votavel") == FINALIST_B).alias("votos_bolsonaro"))
    valid = F.col("votos_lula") + F.col("votos_bolsonaro")
    out = agg.select(*MUNICIPALITY, "votos_lula", "votos_bolsonaro", valid.alias("votos_validos"))
    out = out.withColumn("perc_lula", percent_or_zero("votos_lula", "votos_validos"))
    return out.withColumn("grupo_lula", threshold_flag("perc_lula", 50.0))


def registry_fanout(cands: DataFrame, office_code: int = FEDERAL_DEPUTY) -> DataFrame:
    """Per (state, number) of one office: how many registry rows hold it and how many are women."""
    rows = first_round_deputies(cands, (office_code,))
    return rows.groupBy(F.col("sg_uf").alias("_uf"), F.col("nr_candidato").alias("_number")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(flag_equals("ds_genero", WOMAN)).cast("bigint").alias("_women"))


def women_share_for_office(votes_df: DataFrame, cands: DataFrame, office_code: int,
                           by_zone: bool = False) -> DataFrame:
    """Per municipality (and electoral zone with ``by_zone``): deputy votes of one office
    and votes for women, with registry fan-out."""
    keys = MUNICIPALITY + (["NR_ZONA"] if by_zone else [])
    zone = [F.col("nr_zona").alias("NR_ZONA")] if by_zone else []
    rows = drop_null_keys(state_rows(votes_df, (office_code,)).select(
        *municipality_cols(), *zone, "nr_votavel", "qt_votos"), keys)
    fan = sized_broadcast(registry_fanout(cands, office_code))
    j = rows.join(fan, (rows.SG_UF == fan._uf) & (rows.nr_votavel == fan._number), "left")
    weight = F.coalesce(F.col("_rows"), F.lit(1)).cast("bigint")
    women = F.coalesce(F.col("_women"), F.lit(0)).cast("bigint")
    agg = j.groupBy(*keys).agg(
        sum_votes(votes() * weight).alias("total_votos_dep"),
        sum_votes(votes() * women).alias("votos_em_mulheres"))
    return agg.withColumn("perc_votos_mulheres",
                          percent_or_zero("votos_em_mulheres", "total_votos_dep"))


def women_share_federal(votes_df: DataFrame, cands: DataFrame) -> DataFrame:
    """Per municipality: first-round federal deputy votes, votes for women and their share."""
    return women_share_for_office(votes_df, cands, FEDERAL_DEPUTY)


COMPARISON_COLUMNS = ["SG_UF", "CD_MUNICIPIO", "NM_MUNICIPIO", "votos_lula", "votos_bolsonaro",
                      "votos_validos", "perc_lula", "grupo_lula", "total_votos_dep",
                      "votos_em_mulheres", "perc_votos_mulheres"]


def comparison_table_from(runoff: DataFrame, women: DataFrame) -> DataFrame:
    """Inner match on state, code and name (all three exact)."""
    return runoff.join(women, MUNICIPALITY, "inner").select(*COMPARISON_COLUMNS)


def municipal_totals(votes_df: DataFrame, cands: DataFrame,
                     office_code: int = FEDERAL_DEPUTY) -> DataFrame:
    """Per (state, code, name): runoff totals and deputy totals of one office, from one scan.

    National second-round presidential rows and first-round state-file rows
    of ``office_code`` are read together; the registry fan-out table (sized
    broadcast) is attached to the deputy rows only, and a single aggregation
    gives both sides with their row counts (``n_pres``, ``n_dep``), so the
    inner match needs no join.  Works on a batch or a streaming DataFrame.
    """
    pres = presidential_rows_condition()
    dep = (F.col("source_file") != F.lit(NATIONAL_FILE)) & (F.col("nr_turno") == 1) \
        & (office() == office_code)
    rows = drop_null_keys(votes_df.where(pres | dep).select(
        *municipality_cols(), "nr_votavel", "qt_votos", pres.alias("_pres")), MUNICIPALITY)
    fan = sized_broadcast(registry_fanout(cands, office_code))
    j = rows.join(fan, (rows.SG_UF == fan._uf) & (rows.nr_votavel == fan._number) & ~rows._pres,
                  "left")
    weight = F.coalesce(F.col("_rows"), F.lit(1)).cast("bigint")
    women = F.coalesce(F.col("_women"), F.lit(0)).cast("bigint")
    is_pres, is_dep = F.col("_pres"), ~F.col("_pres")
    return j.groupBy(*MUNICIPALITY).agg(
        F.count(F.when(is_pres, F.lit(1))).alias("n_pres"),
        sum_votes_where(is_pres & (F.col("nr_votavel") == FINALIST_A)).alias("votos_lula"),
        sum_votes_where(is_pres & (F.col("nr_votavel") == FINALIST_B)).alias("votos_bolsonaro"),
        F.count(F.when(is_dep, F.lit(1))).alias("n_dep"),
        sum_votes(F.when(is_dep, votes() * weight)).alias("total_votos_dep"),
        sum_votes(F.when(is_dep, votes() * women)).alias("votos_em_mulheres"))


def comparison_from_totals(totals: DataFrame) -> DataFrame:
    """The comparison table from :func:`municipal_totals`: municipalities present on both sides."""
    both = totals.where((F.col("n_pres") > 0) & (F.col("n_dep") > 0))
    valid = F.col("votos_lula") + F.col("votos_bolsonaro")
    out = both.select(*MUNICIPALITY, "votos_lula", "votos_bolsonaro", valid.alias("votos_validos"),
                      "total_votos_dep", "votos_em_mulheres")
    out = out.withColumn("perc_lula", percent_or_zero("votos_lula", "votos_validos")) \
        .withColumn("grupo_lula", threshold_flag("perc_lula", 50.0)) \
        .withColumn("perc_votos_mulheres", percent_or_zero("votos_em_mulheres", "total_votos_dep"))
    return out.select(*COMPARISON_COLUMNS)


def comparison_table(votes_df: DataFrame, cands: DataFrame,
                     office_code: int = FEDERAL_DEPUTY) -> DataFrame:
    """Presidential result beside women's deputy share (federal by default), matched municipalities.

    Equal to the inner match of :func:`runoff_share` and
    :func:`women_share_for_office` on state, code and name, computed in one
    scan and one shuffle.
    """
    return comparison_from_totals(municipal_totals(votes_df, cands, office_code))


def _labels(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(GROUP_LABELS.items()), "grupo_lula int, Grupo string")


def comparison_summary(table: DataFrame) -> DataFrame:
    """Two rows: count, mean, median, deviation, minimum and maximum per 0/1 group."""
    x = "perc_votos_mulheres"
    table = reused(table)
    base = table.groupBy("grupo_lula").agg(
        F.count(x).alias("N"), F.avg(x).alias("Media"), F.stddev_samp(x).alias("Desvio_Padrao"),
        F.min(x).alias("Minimo"), F.max(x).alias("Maximo"))
    med = exact_medians(table, ["grupo_lula"], x, "Mediana")
    out = _labels(table.sparkSession).join(base, "grupo_lula", "left") \
        .join(med, "grupo_lula", "left")
    return out.select("Grupo", F.coalesce("N", F.lit(0)).cast("bigint").alias("N"),
                      "Media", "Mediana", "Desvio_Padrao", "Minimo", "Maximo")


def comparison_tests(table: DataFrame) -> DataFrame:
    """Rows for the t-test, the U test and Cohen's d on the women's federal share."""
    return comparison_rows(table, "grupo_lula", "perc_votos_mulheres")


def comparison_tests_by_state(table: DataFrame) -> DataFrame:
    """The t, U and d comparison repeated within each state."""
    return comparison(table, ["SG_UF"], "grupo_lula", "perc_votos_mulheres",
                      zero_needs_both=True)


def comparison_tests_state_deputies(votes_df: DataFrame, cands: DataFrame) -> DataFrame:
    """The comparison for the women's share of state deputy votes (office 7)."""
    return comparison_tests(comparison_table(votes_df, cands, STATE_DEPUTY))


def group_mean_difference(table: DataFrame) -> DataFrame:
    """Mean women's federal share of group 1 minus that of group 0, in points."""
    mom = moments(table, [], "grupo_lula", "perc_votos_mulheres")
    return mom.select(F.col("m1").alias("media_grupo_1"), F.col("m0").alias("media_grupo_0"),
                      (F.col("m1") - F.col("m0")).alias("diferenca"))


def ballot_totals(votes_df: DataFrame) -> DataFrame:
    """Votes per municipality and ballot number, for the runoff (``is_runoff``) and for federal deputies.

    One scan of the vote rows gives all that the whole analysis needs of them.
    A missing ballot number has a total of its own.
    """
    runoff = presidential_rows_condition()
    rows = votes_df.where(runoff | state_rows_condition((FEDERAL_DEPUTY,))).select(
        *municipality_cols(), F.col("nr_votavel").alias("NR_VOTAVEL"), "qt_votos", runoff.alias("is_runoff"))
    return drop_null_keys(rows, MUNICIPALITY).groupBy(*MUNICIPALITY, "NR_VOTAVEL", "is_runoff") \
        .agg(sum_votes().alias("QT_VOTOS"))


def deputy_votes_by_number(votes_df: DataFrame, states: list[str] | None = None) -> DataFrame:
    """First-round federal deputy votes per municipality and ballot number (one state or all)."""
    rows = state_rows(votes_df, (FEDERAL_DEPUTY,))
    if states is not None:
        rows = rows.where(F.col("sg_uf").isin(*states))
    keys = MUNICIPALITY + ["NR_VOTAVEL"]
    rows = drop_null_keys(rows.select(*municipality_cols(), F.col("nr_votavel").alias("NR_VOTAVEL"),
                                      "qt_votos"), keys)
    return rows.groupBy(*keys).agg(sum_votes().alias("QT_VOTOS"))


__all__ = ["runoff_share", "women_share_federal", "comparison_table", "comparison_summary",
           "comparison_tests", "comparison_tests_by_state", "comparison_tests_state_deputies",
           "group_mean_difference", "deputy_votes_by_number", "office"]
