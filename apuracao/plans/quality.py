"""Checks of what the delivered vote rows and the registry contain.

These jobs explain where the analyses' numbers come from: rows failing basic
checks, repeated or re-sent rows, files whose state column disagrees with
the file name, registry keys held by several candidacies, ballot numbers
with no candidacy and municipality names spelled differently between files.
All are grouped aggregates or joins against reduced tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apuracao.functions.expressions import (file_name_token, office, percent_or_zero, sum_votes,
                                            threshold_flag)
from apuracao.operators.lookup import keep_last, sized_broadcast
from apuracao.operators.reuse import reused
from apuracao.operators.tasks import small_scans
from apuracao.plans.inferential import runoff_share
from apuracao.plans.selection import (DEPUTY_OFFICES, FINALIST_A, FINALIST_B, MUNICIPALITY,
                                      PRESIDENT, drop_null_keys, first_round_deputies,
                                      municipality_cols, presidential_rows, state_rows)
from apuracao.sources.tables import is_national

# ---------------------------------------------------------------- vote rows


def _check_flags(votes_df: DataFrame) -> dict:
    both = F.col("cd_cargo").isNotNull() & F.col("cd_cargo_pergunta").isNotNull()
    off = office()
    wrong_office = F.when(is_national(), off.isNull() | (off != PRESIDENT)) \
        .otherwise(off.isNotNull() & (off == PRESIDENT))
    return {
        "n_sem_votos": F.col("qt_votos").isNull(),
        "n_sem_cargo": F.col("cd_cargo").isNull() & F.col("cd_cargo_pergunta").isNull(),
        "n_cargo_divergente": both & (F.col("cd_cargo") != F.col("cd_cargo_pergunta")),
        "n_cargo_fora": F.coalesce(wrong_office, F.lit(False)),
    }


def invalid_rows(votes_df: DataFrame) -> DataFrame:
    """Rows failing any of the four row checks (missing votes, missing, disagreeing
    or unexpected office), each with the names of the checks it fails."""
    flags = _check_flags(votes_df)
    failed = F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in flags.items()]),
                      lambda x: x.isNotNull())
    out = votes_df.withColumn("falhas", failed)
    return out.where(F.size("falhas") > 0)


def section_votes_validation(votes_df: DataFrame) -> DataFrame:
    """Per source file: row count, counts of each failed check, exact repeats, invalid rows."""
    flags = _check_flags(votes_df)
    any_fail = F.lit(False)
    for c in flags.values():
        any_fail = any_fail | c
    counts = votes_df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_linhas"),
        *[F.count(F.when(c, F.lit(1))).alias(name) for name, c in flags.items()],
        F.count(F.when(any_fail, F.lit(1))).alias("n_invalidas"))
    copies = exact_copies(votes_df)
    out = counts.join(copies, "source_file", "left")
    return out.select("source_file", "n_linhas", "n_sem_votos", "n_sem_cargo",
                      "n_cargo_divergente", "n_cargo_fora",
                      F.coalesce("n_repetidas", F.lit(0)).cast("bigint").alias("n_repetidas"),
                      "n_invalidas")


def repeated_row_groups(votes_df: DataFrame) -> DataFrame:
    """Every row content held by more than one row, with how many rows hold it (``_n``).

    Only one hash per row crosses the first shuffle; the few groups whose
    hashes repeat are then checked on every column, so a hash collision can
    never count a row as a copy.  As hashes seldom repeat, they are counted
    only after the shuffle: before it, a task would keep a counter for nearly
    every row.
    """
    cols = votes_df.columns
    hashed = votes_df.withColumn("_h", F.xxhash64(*cols))
    with small_scans(votes_df.sparkSession, votes_df.count()) as tasks:
        # Materialised once: its size check and the semi-join then read the copy.
        repeated = reused(hashed.select("_h").repartition(tasks, "_h").groupBy("_h")
                          .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_h"))
    candidates = hashed.join(sized_broadcast(repeated), "_h", "left_semi").select(*cols)
    return candidates.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)


def exact_copies(votes_df: DataFrame) -> DataFrame:
    """Per source file, rows that repeat an earlier row exactly (rows minus distinct rows)."""
    return repeated_row_groups(votes_df) \
        .groupBy("source_file").agg(F.sum(F.col("_n") - 1).alias("n_repetidas"))


def section_repeat_effect(votes_df: DataFrame) -> DataFrame:
    """Per municipality, the runoff share as delivered beside the share with exact copies removed.

    The delivered figures count every row, as the analyses do.  The second
    set counts each exact copy of a row once: the votes of the extra copies
    are found through :func:`repeated_row_groups` (usually a tiny table) and
    subtracted, so the vote rows are never made distinct as a whole.
    ``muda_grupo`` marks municipalities whose above/below 50% group the
    copies decide.
    """
    delivered = runoff_share(votes_df)
    copies = drop_null_keys(repeated_row_groups(presidential_rows(votes_df)).select(
        *municipality_cols(), "nr_votavel", "qt_votos", "_n"), MUNICIPALITY)
    extra = F.coalesce(F.col("qt_votos"), F.lit(0)).cast("bigint") * (F.col("_n") - 1)
    excess = copies.groupBy(*MUNICIPALITY).agg(
        F.sum(F.col("_n") - 1).alias("linhas_repetidas"),
        F.sum(F.when(F.col("nr_votavel") == FINALIST_A, extra)).alias("_extra_a"),
        F.sum(F.when(F.col("nr_votavel") == FINALIST_B, extra)).alias("_extra_b"))
    j = delivered.join(excess, MUNICIPALITY, "left")
    zero = F.lit(0).cast("bigint")
    out = j.select(
        *MUNICIPALITY, "votos_lula", "votos_bolsonaro", "perc_lula", "grupo_lula",
        F.coalesce("linhas_repetidas", zero).cast("bigint").alias("linhas_repetidas"),
        (F.col("votos_lula") - F.coalesce("_extra_a", zero)).alias("votos_lula_unicos"),
        (F.col("votos_bolsonaro") - F.coalesce("_extra_b", zero)).alias("votos_bolsonaro_unicos"))
    out = out.withColumn("perc_lula_unicos", percent_or_zero(
        "votos_lula_unicos", F.col("votos_lula_unicos") + F.col("votos_bolsonaro_unicos")))
    out = out.withColumn("grupo_lula_unicos", threshold_flag("perc_lula_unicos", 50.0))
    return out.withColumn("muda_grupo", F.col("grupo_lula") != F.col("grupo_lula_unicos"))


def write_quarantine(votes_df: DataFrame, path: str) -> int:
    """Writes the rows failing any row check to ``path`` (Parquet) and returns how many.

    The vote table itself is only read.
    """
    bad = invalid_rows(votes_df)
    bad.write.mode("overwrite").partitionBy("source_file").parquet(path)
    return bad.sparkSession.read.parquet(path).count()


def vote_row_counts(votes_df: DataFrame) -> DataFrame:
    """Rows, vote total and rows without votes per source file, round and office."""
    return votes_df.groupBy("source_file", F.col("nr_turno").alias("NR_TURNO"),
                            office().alias("CD_CARGO")).agg(
        F.count(F.lit(1)).alias("n_linhas"), sum_votes().alias("qt_votos_total"),
        F.count(F.when(F.col("qt_votos").isNull(), F.lit(1))).alias("n_votos_nulos"))


def file_state_consistency(votes_df: DataFrame) -> DataFrame:
    """Per state file: state code from the file name and rows whose state disagrees."""
    rows = votes_df.where(~is_national()).select("source_file", "sg_uf")
    # Rows are counted per (file, state) first, so the comparison needs no join.
    per_state = rows.groupBy("source_file", "sg_uf").agg(F.count(F.lit(1)).alias("_n"))
    per_state = per_state.withColumn("uf_arquivo", file_name_token("source_file"))
    out = per_state.groupBy("source_file", "uf_arquivo").agg(
        F.sum("_n").alias("n_linhas"),
        F.sum(F.when(~F.col("sg_uf").eqNullSafe(F.col("uf_arquivo")), F.col("_n"))
              .otherwise(F.lit(0))).alias("n_divergentes"))
    return out.select("source_file", "uf_arquivo", F.col("n_linhas").cast("bigint"),
                      F.col("n_divergentes").cast("bigint"))


def repeated_section_rows(votes_df: DataFrame) -> DataFrame:
    """Identities (file, round, office, section, number) held by more than one row.

    Counting a hash of the identity finds the few rows that may repeat; only
    those are grouped by the identity itself, so a hash collision changes
    nothing.  The latest generation time's values are read from maxima of
    (time, value) structs.  A null office is a group of its own, as in any
    grouping.
    """
    ident = ["source_file", "NR_TURNO", "CD_CARGO", "SG_UF", "CD_MUNICIPIO", "NR_ZONA",
             "NR_SECAO", "NR_VOTAVEL"]
    rows = votes_df.select(
        "source_file", F.col("nr_turno").alias("NR_TURNO"), office().alias("CD_CARGO"),
        F.col("sg_uf").alias("SG_UF"), F.col("cd_municipio").alias("CD_MUNICIPIO"),
        F.col("nr_zona").alias("NR_ZONA"), F.col("nr_secao").alias("NR_SECAO"),
        F.col("nr_votavel").alias("NR_VOTAVEL"), "dt_geracao", "qt_votos")
    hashed = rows.withColumn("_h", F.xxhash64(*ident))
    held_twice = reused(hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_h"))
    t, q = F.col("dt_geracao"), F.col("qt_votos")
    agg = hashed.join(sized_broadcast(held_twice), "_h", "left_semi").groupBy(*ident).agg(
        F.count(F.lit(1)).alias("n_linhas"),
        F.countDistinct(q).alias("n_valores"),
        sum_votes().alias("qt_soma"),
        F.max(F.struct(t.alias("t"), q.alias("v"))).alias("_hi"),
        F.max(F.struct(t.alias("t"), (-q).alias("v"))).alias("_lo"),
        F.max(F.struct(t.alias("t"), q.isNull().alias("v"))).alias("_null"))
    same = (F.col("_hi.v") == -F.col("_lo.v")) & ~F.col("_null.v")
    return agg.where(F.col("n_linhas") > 1).select(
        *ident, "n_linhas", "n_valores", "qt_soma",
        F.when(same, F.col("_hi.v")).cast("int").alias("qt_ultimo"))


def municipality_name_mismatch(votes_df: DataFrame) -> DataFrame:
    """(state, code) pairs whose national name differs from a state-file name."""
    names = votes_df.select("sg_uf", "cd_municipio", "nm_municipio", is_national().alias("_nat")) \
        .distinct()
    nat = names.where("_nat").select(F.col("sg_uf").alias("SG_UF"),
                                     F.col("cd_municipio").alias("CD_MUNICIPIO"),
                                     F.col("nm_municipio").alias("nm_nacional"))
    est = names.where(~F.col("_nat")).select(F.col("sg_uf").alias("SG_UF"),
                                             F.col("cd_municipio").alias("CD_MUNICIPIO"),
                                             F.col("nm_municipio").alias("nm_estadual"))
    return nat.join(est, ["SG_UF", "CD_MUNICIPIO"]) \
        .where(F.col("nm_nacional") != F.col("nm_estadual"))


def unmatched_ballot_numbers(votes_df: DataFrame, cands: DataFrame) -> DataFrame:
    """First-round deputy numbers with votes but no candidacy of that state and office."""
    rows = state_rows(votes_df, DEPUTY_OFFICES).select(
        F.col("sg_uf").alias("SG_UF"), office().alias("CD_CARGO"),
        F.col("nr_votavel").alias("NR_VOTAVEL"), "qt_votos")
    keys = cands.where(F.col("nr_turno") == 1).select(
        F.col("sg_uf").alias("SG_UF"), F.col("cd_cargo").alias("CD_CARGO"),
        F.col("nr_candidato").alias("NR_VOTAVEL")).distinct()
    # Votes are reduced to one row per number before the anti-join.
    agg = rows.groupBy("SG_UF", "CD_CARGO", "NR_VOTAVEL").agg(
        F.count(F.lit(1)).alias("n_linhas"), sum_votes().alias("qt_votos"))
    return agg.join(sized_broadcast(keys), ["SG_UF", "CD_CARGO", "NR_VOTAVEL"], "left_anti")


def approx_section_count(votes_df: DataFrame, log_entries: int = 14) -> DataFrame:
    """Distinct polling sections per state, from one theta sketch each.

    A sketch keeps up to ``2 ** log_entries`` hashes and is exact until it is
    full.  Beyond that its relative standard error is ``2 ** (-log_entries / 2)``:
    0.8 % by default.
    """
    section = F.array(*[F.coalesce(F.col(c).cast("bigint"), F.lit(-1))
                        for c in ("cd_municipio", "nr_zona", "nr_secao")])
    return votes_df.groupBy(F.col("sg_uf").alias("SG_UF")).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(section, log_entries)).cast("bigint").alias("n_secoes"))


# ----------------------------------------------------------------- registry


def office_catalog(cands: DataFrame) -> DataFrame:
    """Distinct (office code, office name) pairs with their row counts, ascending."""
    return cands.groupBy(F.col("cd_cargo").alias("CD_CARGO"), F.col("ds_cargo").alias("DS_CARGO")) \
        .agg(F.count(F.lit(1)).alias("n_linhas")).orderBy("CD_CARGO", "DS_CARGO")


def registry_states(cands: DataFrame) -> DataFrame:
    """Registry states, ascending, with all rows and first-round deputy rows."""
    deputy = (F.col("nr_turno") == 1) & F.col("cd_cargo").isin(*DEPUTY_OFFICES)
    return cands.groupBy(F.col("sg_uf").alias("SG_UF")).agg(
        F.count(F.lit(1)).alias("n_linhas"),
        F.count(F.when(deputy, F.lit(1))).alias("n_deputados")).orderBy("SG_UF")


def candidates_preview(cands_in_order: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` registry rows in stored order (a per-task top-n, then a merge)."""
    cols = [c for c in cands_in_order.columns if c != "src_order"]
    return cands_in_order.orderBy("src_order").limit(n).select(*cols)


def duplicate_candidate_keys(cands_in_order: DataFrame) -> DataFrame:
    """(state, office, round, number) keys of more than one registry row."""
    rows = cands_in_order.select(
        F.col("sg_uf").alias("SG_UF"), F.col("cd_cargo").alias("CD_CARGO"),
        F.col("nr_turno").alias("NR_TURNO"), F.col("nr_candidato").alias("NR_CANDIDATO"),
        "ds_genero", "src_order")
    keys = ["SG_UF", "CD_CARGO", "NR_TURNO", "NR_CANDIDATO"]
    last = keep_last(rows, keys, "src_order", ["ds_genero"], count_as="n_linhas")
    genders = rows.groupBy(*keys).agg(F.countDistinct("ds_genero").alias("n_generos"))
    return last.where(F.col("n_linhas") > 1).join(genders, keys).select(
        *keys, "n_linhas", "n_generos", F.col("ds_genero").alias("genero_ultimo"))


def women_candidate_share_by_state(cands: DataFrame) -> DataFrame:
    """Per state and deputy office: first-round candidacies and the share of women."""
    from apuracao.functions.expressions import flag_equals_stripped, percent
    from apuracao.plans.selection import WOMAN
    agg = first_round_deputies(cands).groupBy(
        F.col("sg_uf").alias("SG_UF"), F.col("cd_cargo").alias("CD_CARGO")).agg(
        F.count(F.lit(1)).alias("n_candidaturas"),
        F.sum(flag_equals_stripped("ds_genero", WOMAN)).cast("bigint").alias("n_mulheres"))
    return agg.withColumn("perc_mulheres", percent("n_mulheres", "n_candidaturas"))

