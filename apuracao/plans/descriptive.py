"""Descriptive analysis: presidential share beside women's deputy vote shares.

Per municipality, the rounded share of finalist 13 in the presidential
runoff is put beside the share of federal, state and combined deputy votes
that went to women candidates.  Municipalities are split at 50% for 13,
ranked by the combined women's share, and summarised per group.

Rules of this analysis (they differ from the inferential one on purpose):

* shares are rounded to 2 places, half to even, before any statistic;
* the presidential group is ``share < 50`` on the rounded share, so 50.00
  and a municipality without votes for either finalist go to the upper group;
* the gender of a ballot number comes from the last registry row of its
  (state, office, number) key, after stripping outer white space;
* deputy denominators count every ballot number, matched or not;
* every presidential municipality is kept, with zeros when it has no deputy
  rows; it is matched to the deputy totals on state and code only.

Plan shape: one scan of the state rows feeds both offices; the registry
lookup (a reduced table whose size is checked) is broadcast into that scan,
and a single aggregation per output shuffles one partial row per task and
key, so a municipality holding a large share of all rows costs no more than
any other.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apuracao.functions.expressions import (flag_equals, flag_equals_stripped, office,
                                            percent, percent_or_zero, round_half_even,
                                            sum_votes, sum_votes_where, threshold_label)
from apuracao.operators.lookup import keep_last, sized_broadcast
from apuracao.operators.ordering import running_totals
from apuracao.plans.selection import (DEPUTY_OFFICES, FEDERAL_DEPUTY, FINALIST_A, FINALIST_B,
                                      MUNICIPALITY, STATE_DEPUTY, WOMAN, drop_null_keys,
                                      first_round_deputies, municipality_cols,
                                      presidential_rows, presidential_rows_condition,
                                      state_rows_condition)

log = logging.getLogger(__name__)

LOW_GROUP = "menos_50_lula"
HIGH_GROUP = "mais_50_lula"
GROUP_NAMES = {LOW_GROUP: "Menos_50%_Lula", HIGH_GROUP: "Mais_50%_Lula"}


class EmptyRegistryError(ValueError):
    """The registry has no first-round candidacy for any deputy office."""


def runoff_share_rounded(votes_df: DataFrame) -> DataFrame:
    """Per municipality: both finalists' runoff votes, rounded share of 13, group label."""
    rows = drop_null_keys(presidential_rows(votes_df).select(
        *municipality_cols(), "nr_votavel", "qt_votos"), MUNICIPALITY)
    agg = rows.groupBy(*MUNICIPALITY).agg(
        sum_votes_where(F.col("nr_votavel") == FINALIST_A).alias("votos_lula"),
        sum_votes_where(F.col("nr_votavel") == FINALIST_B).alias("votos_bolsonaro"))
    total = F.col("votos_lula") + F.col("votos_bolsonaro")
    share = round_half_even(percent("votos_lula", total))
    return agg.select(*MUNICIPALITY, "votos_lula", "votos_bolsonaro",
                      total.alias("total_validos_pres"), share.alias("perc_lula")) \
        .withColumn("grupo_lula", threshold_label("perc_lula", 50.0, LOW_GROUP, HIGH_GROUP))


def candidate_gender_table(cands: DataFrame) -> DataFrame:
    """First-round deputy candidacies with the padded and the exact woman flag."""
    return first_round_deputies(cands).select(
        "sq_candidato", F.col("sg_uf").alias("SG_UF"), F.col("cd_cargo").alias("CD_CARGO"),
        F.col("nr_candidato").alias("NR_CANDIDATO"), F.col("ds_genero").alias("DS_GENERO"),
        flag_equals_stripped("ds_genero", WOMAN).alias("eh_mulher"),
        flag_equals("ds_genero", WOMAN).alias("eh_mulher_exato"))


def candidate_gender_lookup(cands_in_order: DataFrame) -> DataFrame:
    """One woman flag per (office, state, number): the last registry row in file order decides.

    ``cands_in_order`` carries ``src_order`` (see ``sources.tables.candidates_in_order``).
    """
    rows = first_round_deputies(cands_in_order).select(
        F.col("cd_cargo").alias("CD_CARGO"), F.col("sg_uf").alias("SG_UF"),
        F.col("nr_candidato").alias("NR_CANDIDATO"),
        flag_equals_stripped("ds_genero", WOMAN).alias("eh_mulher"), "src_order")
    return keep_last(rows, ["CD_CARGO", "SG_UF", "NR_CANDIDATO"], "src_order",
                     ["eh_mulher"], count_as="n_linhas")


def candidate_gender_counts(cands: DataFrame) -> DataFrame:
    """Total, women and other first-round candidacies for offices 6 and 7.

    Raises :class:`EmptyRegistryError` when neither office has a candidacy,
    and logs a warning when only one is empty.
    """
    spark = cands.sparkSession
    offices = spark.createDataFrame([(o,) for o in DEPUTY_OFFICES], "CD_CARGO tinyint")
    counts = first_round_deputies(cands).groupBy(F.col("cd_cargo").alias("CD_CARGO")).agg(
        F.count(F.lit(1)).alias("n_total"),
        F.sum(flag_equals_stripped("ds_genero", WOMAN)).cast("bigint").alias("n_mulheres"),
        F.sum(flag_equals("ds_genero", WOMAN)).cast("bigint").alias("n_mulheres_exato"))
    out = offices.join(counts, "CD_CARGO", "left").select(
        "CD_CARGO", F.coalesce("n_total", F.lit(0)).cast("bigint").alias("n_total"),
        F.coalesce("n_mulheres", F.lit(0)).cast("bigint").alias("n_mulheres"),
        (F.coalesce("n_total", F.lit(0)) - F.coalesce("n_mulheres", F.lit(0)))
        .cast("bigint").alias("n_outros"),
        F.coalesce("n_mulheres_exato", F.lit(0)).cast("bigint").alias("n_mulheres_exato"))
    return out


def validate_registry(counts: DataFrame) -> list:
    """Checks the two-row tally of :func:`candidate_gender_counts` and returns it."""
    rows = counts.collect()  # always exactly two rows
    empty = [r["CD_CARGO"] for r in rows if r["n_total"] == 0]
    if len(empty) == len(rows):
        raise EmptyRegistryError("the registry has no first-round deputy candidacy")
    for code in empty:
        log.warning("no first-round candidacy for office %s; its measures are 0", code)
    return rows


def _women_lookup(cands_in_order: DataFrame) -> DataFrame:
    """Keys whose deciding registry row is a woman, ready to broadcast into the vote scan."""
    women = candidate_gender_lookup(cands_in_order).where(F.col("eh_mulher") == 1).select(
        F.col("SG_UF").alias("_uf"), F.col("CD_CARGO").alias("_office"),
        F.col("NR_CANDIDATO").alias("_number"), F.lit(1).alias("_woman"))
    return sized_broadcast(women)


def flagged_deputy_rows(votes_df: DataFrame, cands_in_order: DataFrame,
                        extra=None) -> DataFrame:
    """First-round state-file deputy rows with ``CD_CARGO`` and a 0/1 ``_woman`` flag.

    ``extra`` is a condition for more rows read in the same scan (they carry
    ``_pres`` true and never match the deputy lookup).
    """
    wanted = state_rows_condition(DEPUTY_OFFICES)
    cols = ["sg_uf", "cd_municipio", "nm_municipio", "nr_zona", "nr_secao",
            office().alias("CD_CARGO"), "nr_votavel", "qt_votos"]
    if extra is not None:
        rows = votes_df.where(wanted | extra).select(*cols, extra.alias("_pres"))
    else:
        rows = votes_df.where(wanted).select(*cols)
    lookup = _women_lookup(cands_in_order)
    joined = rows.join(lookup, (rows.sg_uf == lookup._uf) & (rows.CD_CARGO == lookup._office)
                       & (rows.nr_votavel == lookup._number), "left")
    return joined.withColumn("_woman", F.coalesce("_woman", F.lit(0))) \
        .drop("_uf", "_office", "_number")


def women_share_by_office(votes_df: DataFrame, cands_in_order: DataFrame) -> DataFrame:
    """Per municipality and deputy office: votes, votes for women and rounded share."""
    keys = ["SG_UF", "CD_MUNICIPIO", "CD_CARGO"]
    rows = flagged_deputy_rows(votes_df, cands_in_order).select(
        F.col("sg_uf").alias("SG_UF"), F.col("cd_municipio").alias("CD_MUNICIPIO"),
        "CD_CARGO", "qt_votos", "_woman")
    agg = drop_null_keys(rows, keys).groupBy(*keys).agg(
        sum_votes().alias("total_votos"),
        sum_votes_where(F.col("_woman") == 1).alias("votos_mulheres"))
    return agg.withColumn("perc_votos_mulheres",
                          round_half_even(percent_or_zero("votos_mulheres", "total_votos")))


def deputy_totals_by_municipality(votes_df: DataFrame, cands_in_order: DataFrame) -> DataFrame:
    """Per (state, municipality code): total and women's votes of both offices, one pass."""
    keys = ["SG_UF", "CD_MUNICIPIO"]
    rows = drop_null_keys(flagged_deputy_rows(votes_df, cands_in_order).select(
        F.col("sg_uf").alias("SG_UF"), F.col("cd_municipio").alias("CD_MUNICIPIO"),
        "CD_CARGO", "qt_votos", "_woman"), keys + ["CD_CARGO"])
    fed = F.col("CD_CARGO") == FEDERAL_DEPUTY
    est = F.col("CD_CARGO") == STATE_DEPUTY
    woman = F.col("_woman") == 1
    return rows.groupBy(*keys).agg(
        sum_votes_where(fed).alias("total_fed"), sum_votes_where(fed & woman).alias("mulheres_fed"),
        sum_votes_where(est).alias("total_est"), sum_votes_where(est & woman).alias("mulheres_est"))


def municipal_totals(votes_df: DataFrame, cands_in_order: DataFrame) -> DataFrame:
    """Per (state, code, name): runoff totals and both offices' deputy totals, from one scan.

    National runoff rows and first-round state-file deputy rows are read
    together; the women lookup (sized broadcast) can only match deputy rows,
    whose offices are 6 and 7.  ``n_pres`` counts the national rows of a key.
    """
    pres = presidential_rows_condition()
    rows = drop_null_keys(flagged_deputy_rows(votes_df, cands_in_order, extra=pres).select(
        *municipality_cols(), "CD_CARGO", "nr_votavel", "qt_votos", "_woman", "_pres"),
        MUNICIPALITY)
    is_pres = F.col("_pres")
    fed = ~is_pres & (F.col("CD_CARGO") == FEDERAL_DEPUTY)
    est = ~is_pres & (F.col("CD_CARGO") == STATE_DEPUTY)
    woman = F.col("_woman") == 1
    return rows.groupBy(*MUNICIPALITY).agg(
        F.count(F.when(is_pres, F.lit(1))).alias("n_pres"),
        sum_votes_where(is_pres & (F.col("nr_votavel") == FINALIST_A)).alias("votos_lula"),
        sum_votes_where(is_pres & (F.col("nr_votavel") == FINALIST_B)).alias("votos_bolsonaro"),
        sum_votes_where(fed).alias("total_fed"), sum_votes_where(fed & woman).alias("mulheres_fed"),
        sum_votes_where(est).alias("total_est"), sum_votes_where(est & woman).alias("mulheres_est"))


def municipality_table(votes_df: DataFrame, cands_in_order: DataFrame) -> DataFrame:
    """Presidential share beside federal, state and combined women's shares, zero-filled.

    One scan and one aggregation by (state, code, name) give both sides; the
    deputy side is then summed over the names of each (state, code), since the
    match ignores spelling, with a window over the small municipal table.
    """
    totals = municipal_totals(votes_df, cands_in_order)
    # Deputy totals of every spelling of a (state, code), beside each spelling:
    # a window over the small municipal table keeps it to one branch, so the
    # vote table is scanned once.
    same_code = Window.partitionBy("SG_UF", "CD_MUNICIPIO")
    measures = ("total_fed", "mulheres_fed", "total_est", "mulheres_est")
    j = totals.select(*MUNICIPALITY, "n_pres", "votos_lula", "votos_bolsonaro",
                      *[F.sum(c).over(same_code).alias(c) for c in measures]) \
        .where(F.col("n_pres") > 0)
    total = F.col("votos_lula") + F.col("votos_bolsonaro")
    j = j.withColumn("perc_lula", round_half_even(percent("votos_lula", total)))
    j = j.withColumn("grupo_lula", threshold_label("perc_lula", 50.0, LOW_GROUP, HIGH_GROUP))
    voters = F.col("total_fed") + F.col("total_est")
    women = F.col("mulheres_fed") + F.col("mulheres_est")
    return j.select(
        *MUNICIPALITY, voters.cast("bigint").alias("num_eleitores"), "perc_lula",
        round_half_even(percent_or_zero("mulheres_fed", "total_fed")).alias("perc_votos_mulheres_fed"),
        round_half_even(percent_or_zero("mulheres_est", "total_est")).alias("perc_votos_mulheres_est"),
        round_half_even(percent_or_zero(women, voters)).alias("perc_votos_mulheres_total"),
        "grupo_lula")


RANKING_COLUMNS = ["grupo_lula", "posicao", "SG_UF", "CD_MUNICIPIO", "NM_MUNICIPIO",
                   "num_eleitores", "perc_lula", "perc_votos_mulheres_fed",
                   "perc_votos_mulheres_est", "perc_votos_mulheres_total"]
RANKING_SCHEMA = ("grupo_lula string, posicao int, SG_UF string, CD_MUNICIPIO bigint, NM_MUNICIPIO string, "
                  "num_eleitores bigint, perc_lula double, perc_votos_mulheres_fed double, "
                  "perc_votos_mulheres_est double, perc_votos_mulheres_total double")


def rank_order() -> list:
    """Combined women's share descending; ties by state, code, then name (byte order)."""
    return [F.col("perc_votos_mulheres_total").desc_nulls_last(), F.col("SG_UF").asc(),
            F.col("CD_MUNICIPIO").asc(), F.col("NM_MUNICIPIO").asc()]


def municipality_rankings(table: DataFrame) -> DataFrame:
    """Each group's municipalities ranked 1..n by combined women's share, descending."""
    ranked = running_totals(table, ["grupo_lula"], rank_order(), {}, position="posicao")
    return ranked.select(*[F.col(c).cast("int") if c == "posicao" else F.col(c)
                           for c in RANKING_COLUMNS])


SHARES = ["perc_votos_mulheres_fed", "perc_votos_mulheres_est", "perc_votos_mulheres_total"]


def _hundredths(c: str):
    """A share rounded to 2 places as an exact whole number of hundredths."""
    return F.rint(F.col(c) * 100.0)


def _suffix(share: str) -> str:
    return share.rsplit("_", 1)[1]


def _group_statistics(table: DataFrame, group_cols: list[str]) -> DataFrame:
    """Count, means, medians, mode and deviation per group (groups with rows only).

    The shares are already rounded, so means and medians are taken over whole
    hundredths: the sums are exact and only the final division rounds, which
    keeps a mean that falls on a half hundredth on the half-to-even side.
    Means and medians come out in hundredths; the mode and deviation in points.

    Everything is one aggregation.  A rounded share takes at most 10 001
    values (0.00 to 100.00), and Spark's exact ``percentile`` and ``mode``
    keep one count per distinct value, merged from per-task partial buffers.
    So no task holds more than that many counts per group, however many
    municipalities a group has.  The median interpolates halfway between the
    two middle values for an even count; the mode takes the lowest value on a
    tie.
    """
    return table.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_municipios"),
        *[F.avg(_hundredths(s)).alias("media_perc_mulheres_" + _suffix(s)) for s in SHARES],
        *[F.percentile(_hundredths(s), 0.5).alias("mediana_perc_mulheres_" + _suffix(s))
          for s in SHARES],
        F.mode("perc_votos_mulheres_total", deterministic=True).alias("moda_perc_mulheres_total"),
        F.stddev_samp("perc_votos_mulheres_total").alias("desvio_padrao_total"))


STATS_COLUMNS = ["n_municipios", "media_perc_mulheres_fed", "mediana_perc_mulheres_fed",
                 "media_perc_mulheres_est", "mediana_perc_mulheres_est",
                 "media_perc_mulheres_total", "mediana_perc_mulheres_total",
                 "moda_perc_mulheres_total", "desvio_padrao_total"]


def _rounded(col_name: str):
    """Final rounding to 2 places half to even (means and medians arrive in hundredths)."""
    if col_name == "n_municipios":
        return F.col(col_name)
    if col_name.startswith(("media_", "mediana_")):
        return (F.rint(F.col(col_name)) / 100.0).alias(col_name)
    return round_half_even(col_name).alias(col_name)


def _labels(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(GROUP_NAMES.items()), "grupo_lula string, grupo string")


def descriptive_stats(table: DataFrame) -> DataFrame:
    """Two rows, one per presidential group, of rounded statistics of the shares."""
    stats = _group_statistics(table, ["grupo_lula"])
    out = _labels(table.sparkSession).join(stats, "grupo_lula", "left")
    return out.select(
        "grupo", F.coalesce("n_municipios", F.lit(0)).cast("bigint").alias("n_municipios"),
        *[_rounded(c) for c in STATS_COLUMNS[1:]])


def descriptive_stats_by_state(table: DataFrame) -> DataFrame:
    """The group statistics within each state; a group absent in a state gets 0 and nulls."""
    stats = _group_statistics(table, ["SG_UF", "grupo_lula"])
    # Every state with a municipality has a statistics row, so the grid comes
    # from the small statistics table rather than a second read of ``table``.
    grid = stats.select("SG_UF").distinct().select(
        "SG_UF", F.explode(F.array(*[F.lit(g) for g in GROUP_NAMES])).alias("grupo_lula"))
    out = grid.join(stats, ["SG_UF", "grupo_lula"], "left")
    return out.select(
        "SG_UF", "grupo_lula",
        F.coalesce("n_municipios", F.lit(0)).cast("bigint").alias("n_municipios"),
        *[_rounded(c) for c in ["media_perc_mulheres_fed", "media_perc_mulheres_est",
                                "media_perc_mulheres_total", "mediana_perc_mulheres_total",
                                "moda_perc_mulheres_total", "desvio_padrao_total"]])

