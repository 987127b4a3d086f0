"""Whole jobs that write their result files, and the restartable deputy staging.

* :func:`descriptive_report` validates the registry, writes the two ranked
  municipality files and the statistics file, and returns the rankings.
* :func:`inferential_report` writes the comparison table, the group summary
  and the test results (with byte-order marks) and returns the table.
* :func:`stage_deputy_votes` writes first-round federal deputy totals one
  state at a time into a run folder; a run restarted with the same run id
  skips the states already committed and rewrites any half-written one, so no
  state is lost or counted twice.  A fresh run has its own folder, so nothing
  an earlier run left is read.

Shared intermediate tables are checkpointed to the session's checkpoint
folder, which cuts their lineage and lets several outputs reuse them.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apuracao.functions.expressions import percent_or_zero
from apuracao.operators.columns import pivot_sum
from apuracao.operators.lookup import sized_broadcast
from apuracao.operators.reuse import reused
from apuracao.plans import descriptive, inferential
from apuracao.plans.selection import FINALIST_A, FINALIST_B, MUNICIPALITY
from apuracao.sources.sinks import (BYTE_ORDER_MARK, committed, first_line, input_key, list_dirs,
                                    path_exists, write_csv)
from apuracao.sources.tables import STATES

log = logging.getLogger(__name__)

RANKED_FILE_COLUMNS = ["SG_UF", "NM_MUNICIPIO", "num_eleitores", "perc_lula",
                       "perc_votos_mulheres_fed", "perc_votos_mulheres_est",
                       "perc_votos_mulheres_total"]
LOW_FILE = "municipios_menos_50_lula.csv"
HIGH_FILE = "municipios_mais_50_lula.csv"
STATS_FILE = "estatisticas_descritivas.csv"
COMPARISON_FILE = "analise_municipal_lula_deputadas_2022.csv"
SUMMARY_FILE = "resumo_estatistico.csv"
TESTS_FILE = "resultados_testes.csv"
STATUS_FILE = "situacao_por_estado.csv"
SUMMARY_HEADERS = ["Grupo", "N", "Média", "Mediana", "Desvio_Padrão", "Mínimo", "Máximo"]
TESTS_HEADERS = ["Teste", "Estatística", "P-valor"]


def write_rankings(rankings: DataFrame, out_dir: str) -> None:
    """The two ranked files, each in rank order, without group column or position."""
    for group, name in ((descriptive.LOW_GROUP, LOW_FILE), (descriptive.HIGH_GROUP, HIGH_FILE)):
        part = rankings.where(F.col("grupo_lula") == group).orderBy("posicao")
        write_csv(part.select(*RANKED_FILE_COLUMNS), f"{out_dir}/{name}")


def descriptive_report(votes_df: DataFrame, cands_in_order: DataFrame, out_dir: str) -> DataFrame:
    """Runs the descriptive job end to end and returns the ranked municipality rows.

    Fails with :class:`descriptive.EmptyRegistryError` before writing anything
    when the registry has no first-round deputy candidacy.
    """
    tally = descriptive.validate_registry(descriptive.candidate_gender_counts(cands_in_order))
    for row in tally:
        log.info("office %s: %s candidacies, %s women, %s others", row["CD_CARGO"],
                 row["n_total"], row["n_mulheres"], row["n_outros"])
    table = descriptive.municipality_table(votes_df, cands_in_order).checkpoint(eager=True)
    rankings = descriptive.municipality_rankings(table).checkpoint(eager=True)
    write_rankings(rankings, out_dir)
    stats = descriptive.descriptive_stats(table)
    write_csv(stats, f"{out_dir}/{STATS_FILE}")
    log.info("municipalities: %s", table.count())
    return rankings


def comparison_file_rows(table: DataFrame, ballots: DataFrame) -> DataFrame:
    """The comparison table in the layout of its CSV file.

    After the municipality keys, one column of runoff votes per ballot number
    (in text order, 13 and 22 named ``votos_lula`` and ``votos_bolsonaro``),
    then the shares, the group and the deputy measures.  ``ballots`` are the
    totals of :func:`inferential.ballot_totals`, a few rows per municipality;
    the few ballot numbers and the pivot both come from them.
    """
    runoff = ballots.where("is_runoff")
    numbers = sorted((r[0] for r in runoff.select("NR_VOTAVEL").distinct().collect()
                      if r[0] is not None), key=str)
    per_number = pivot_sum(runoff, MUNICIPALITY, "NR_VOTAVEL", "QT_VOTOS", numbers)
    names = {str(n): ("votos_lula" if n == FINALIST_A else "votos_bolsonaro" if n == FINALIST_B
                      else str(n)) for n in numbers}
    per_number = per_number.select(*MUNICIPALITY, *[F.col(f"`{c}`").cast("bigint").alias(names[c])
                                                     for c in names if names[c] not in
                                                     ("votos_lula", "votos_bolsonaro")])
    ordered = [names[str(n)] for n in numbers]
    for finalist in ("votos_lula", "votos_bolsonaro"):
        if finalist not in ordered:
            ordered.append(finalist)
    joined = table.join(per_number, MUNICIPALITY, "left")
    tail = ["votos_validos", "perc_lula", "grupo_lula", "total_votos_dep", "votos_em_mulheres",
            "perc_votos_mulheres"]
    return joined.select(*MUNICIPALITY, *[F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("bigint")
                                          .alias(c) for c in ordered], *tail)


def write_inferential_files(table: DataFrame, out_dir: str, ballots: DataFrame | None = None) -> None:
    """The comparison file (one column per runoff ballot number when ``ballots`` are given),
    the group summary and the test results, all with a byte-order mark."""
    rows = comparison_file_rows(table, ballots) if ballots is not None else table
    ordered = rows.orderBy("SG_UF", "CD_MUNICIPIO", "NM_MUNICIPIO")
    write_csv(ordered, f"{out_dir}/{COMPARISON_FILE}", bom=True)
    write_csv(inferential.comparison_summary(table), f"{out_dir}/{SUMMARY_FILE}", bom=True,
              headers=SUMMARY_HEADERS)
    write_csv(inferential.comparison_tests(table), f"{out_dir}/{TESTS_FILE}", bom=True,
              headers=TESTS_HEADERS)


def write_state_status(status: DataFrame, out_dir: str) -> None:
    """Which states gave federal deputy totals, and how many rows: a file beside the results, and the log."""
    status = reused(status)
    write_csv(status.orderBy(*status.columns), f"{out_dir}/{STATUS_FILE}")
    for row in status.where("status <> 'ok'").toLocalIterator():
        log.warning("no federal deputy totals: %s", ", ".join(map(str, row)))


def staged_status(staged: DataFrame) -> DataFrame:
    """Status and row count of each of the 27 states in the staging area."""
    states = staged.sparkSession.createDataFrame([(uf,) for uf in STATES], "SG_UF string")
    counts = staged.groupBy("SG_UF").agg(F.count(F.lit(1)).alias("n"))
    return states.join(counts, "SG_UF", "left").select(
        "SG_UF", F.when(F.col("n") > 0, "ok").otherwise("no data").alias("status"),
        F.coalesce("n", F.lit(0)).alias("n_linhas_agregadas"))


def published_results(votes_df: DataFrame, cands: DataFrame, cands_in_order: DataFrame, out_dir: str) -> DataFrame:
    """Runs both analyses, publishes their six result files in ``out_dir`` and lists them.

    One row per file, read back from what was written: ``arquivo``,
    ``com_bom`` (whether it begins with a byte-order mark), ``cabecalho`` (its
    header line) and ``n_linhas`` (its records).  Nothing is written if the
    registry holds no deputy candidacy.
    """
    spark = votes_df.sparkSession
    descriptive_report(votes_df, cands_in_order, out_dir)
    ballots = reused(inferential.ballot_totals(votes_df))
    staged = stage_totals(deputy_totals(ballots), f"{out_dir}/staging")
    write_state_status(staged_status(staged), out_dir)
    write_inferential_files(reused(comparison_from_ballots(ballots, staged, cands)), out_dir)
    listed = []
    for name in (LOW_FILE, HIGH_FILE, STATS_FILE, COMPARISON_FILE, SUMMARY_FILE, TESTS_FILE):
        path = f"{out_dir}/{name}"
        header = first_line(spark, path)
        # Names hold no line breaks, so each record is one line.
        records = spark.read.text(path).count() - 1
        listed.append((name, header.startswith(BYTE_ORDER_MARK), header.lstrip(BYTE_ORDER_MARK), records))
    return spark.createDataFrame(listed, "arquivo string, com_bom boolean, cabecalho string, n_linhas bigint")


def inferential_report(votes_df: DataFrame, cands: DataFrame, out_dir: str,
                       staging_dir: str | None = None) -> DataFrame:
    """Runs the inferential job end to end and returns the comparison table.

    The vote rows are read once, into totals per municipality and ballot
    number.  With ``staging_dir`` those of federal deputies also go through the
    per-state staging area.
    """
    ballots = reused(inferential.ballot_totals(votes_df))
    deputies = deputy_totals(ballots)
    if staging_dir:
        deputies = stage_totals(deputies, staging_dir)
    write_state_status(staged_status(deputies), out_dir)
    table = reused(comparison_from_ballots(ballots, deputies, cands))
    write_inferential_files(table, out_dir, ballots)
    return table


def deputy_totals(ballots: DataFrame) -> DataFrame:
    """The federal deputies' part of :func:`inferential.ballot_totals`, in the staging area's columns."""
    return ballots.where("not is_runoff").select(*MUNICIPALITY, "NR_VOTAVEL", "QT_VOTOS")


def comparison_from_ballots(ballots: DataFrame, deputies: DataFrame, cands: DataFrame) -> DataFrame:
    """The comparison table from totals per ballot number instead of vote rows."""
    runoff = inferential.runoff_share_of(ballots.where("is_runoff"))
    return inferential.comparison_table_from(runoff, women_share_from_staging(deputies, cands))


def stage_deputy_votes(votes_df: DataFrame, staging_dir: str, run_id: str | None = None,
                       states: list[str] | None = None) -> DataFrame:
    """:func:`stage_totals` of the vote rows' federal deputy totals, which are only computed if they aren't there yet."""
    return stage_totals(inferential.deputy_votes_by_number(votes_df), staging_dir, run_id, states)


def stage_totals(rows: DataFrame, staging_dir: str, run_id: str | None = None,
                 states: list[str] | None = None) -> DataFrame:
    """Writes each state's federal deputy totals under ``staging_dir/<run_id>/SG_UF=<uf>``.

    All totals (``rows``) are computed once, into ``_totals`` inside
    the run's folder (partitioned by state); the states found there are then
    written one at a time from that much smaller table, each read pruned to its
    own partition.  Called again with the ``run_id`` of a stopped run, it skips
    the committed pieces (``_SUCCESS`` present) and writes the others.  Without
    a ``run_id`` a fresh run starts, which reads nothing that earlier ones left.
    ``states`` limits a call to some states.  Returns the staging area read back
    as one table.
    """
    spark = rows.sparkSession
    root = f"{staging_dir.rstrip('/')}/{run_id or uuid.uuid4().hex}"
    totals_path = f"{root}/_totals"
    if not committed(spark, totals_path):
        rows.repartition("SG_UF", F.pmod(F.hash("CD_MUNICIPIO"), F.lit(8))) \
            .write.mode("overwrite").partitionBy("SG_UF").parquet(totals_path)
    totals = spark.read.schema(STAGING_SCHEMA + ", SG_UF string").parquet(totals_path)
    counts = dict(map(tuple, totals.groupBy("SG_UF").count().collect()))
    for uf in sorted(counts.keys() & set(states or counts)):
        path = f"{root}/SG_UF={uf}"
        if not committed(spark, path):
            totals.where(F.col("SG_UF") == uf).drop("SG_UF").write.mode("overwrite").parquet(path)
        log.info("state %s: ok (%s rows)", uf, counts[uf])
    for uf in sorted(set(states or STATES) - counts.keys()):
        log.info("state %s: no data", uf)
    return read_staging(spark, root)


def resumed_staging(votes_df: DataFrame, staging_dir: str) -> DataFrame:
    """:func:`stage_deputy_votes` which goes on with the last run over the same input files if it was stopped.

    Each input has its own folder with numbered runs.  A run that ended is
    marked, so the next call starts a new one.
    """
    root = f"{staging_dir.rstrip('/')}/{input_key(votes_df)}"
    spark, runs = votes_df.sparkSession, list_dirs(votes_df.sparkSession, root)
    last = max(map(int, runs), default=0)
    done = last == 0 or path_exists(spark, f"{root}/{last}/_complete")
    run = str(last + 1 if done else last)
    staged = stage_deputy_votes(votes_df, root, run_id=run)
    spark.range(1).write.mode("overwrite").parquet(f"{root}/{run}/_complete")
    return staged


STAGING_SCHEMA = "CD_MUNICIPIO bigint, NM_MUNICIPIO string, NR_VOTAVEL int, QT_VOTOS bigint"


def read_staging(spark: SparkSession, run_dir: str) -> DataFrame:
    """The committed state folders of one staging run as one table with ``SG_UF``."""
    root = run_dir.rstrip("/")
    paths = [f"{root}/{name}" for name in list_dirs(spark, root)
             if name.startswith("SG_UF=") and committed(spark, f"{root}/{name}")]
    if not paths:
        return spark.createDataFrame([], "SG_UF string, " + STAGING_SCHEMA)
    df = spark.read.schema(STAGING_SCHEMA + ", SG_UF string").option("basePath", root).parquet(*paths)
    return df.select("SG_UF", "CD_MUNICIPIO", "NM_MUNICIPIO", "NR_VOTAVEL", "QT_VOTOS")


def women_share_from_staging(staged: DataFrame, cands: DataFrame) -> DataFrame:
    """The federal women's share from staged totals (registry fan-out as in the inferential job)."""
    fan = sized_broadcast(inferential.registry_fanout(cands))
    j = staged.join(fan,
                    (staged.SG_UF == fan._uf) & (staged.NR_VOTAVEL == fan._number), "left")
    weight = F.coalesce(F.col("_rows"), F.lit(1)).cast("bigint")
    women = F.coalesce(F.col("_women"), F.lit(0)).cast("bigint")
    agg = j.groupBy("SG_UF", "CD_MUNICIPIO", "NM_MUNICIPIO").agg(
        F.coalesce(F.sum(F.col("QT_VOTOS") * weight), F.lit(0)).cast("bigint").alias("total_votos_dep"),
        F.coalesce(F.sum(F.col("QT_VOTOS") * women), F.lit(0)).cast("bigint").alias("votos_em_mulheres"))
    return agg.withColumn("perc_votos_mulheres",
                          percent_or_zero("votos_em_mulheres", "total_votos_dep"))
