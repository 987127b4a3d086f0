"""Jobs over delivered vote files instead of typed rows.

The tolerant reading (:func:`vote_files_ingest`) maps header spellings by
name and drops bad files whole, as the inferential analysis needs; the strict
reading (:func:`descriptive_report_from_files`) leaves out every folder that
holds a file the descriptive analysis could not read.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apuracao.operators.lookup import sized_broadcast
from apuracao.operators.reuse import reused
from apuracao.plans import descriptive, inferential, reports
from apuracao.plans.deliveries import strict_read_violations
from apuracao.sources import delivered
from apuracao.sources.tables import STATES

log = logging.getLogger(__name__)


def vote_files_ingest(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Typed rows of every kept delivered file; with ``out_path`` also written as Parquet by state.

    The files dropped whole are logged and listed in ``<out_path>-dropped``.
    """
    rows, dropped = delivered.ingest(spark, root)
    for row in dropped.orderBy("source_file").toLocalIterator():
        log.warning("%s dropped: a number in it does not parse", row["source_file"])
    if out_path:
        delivered.write_typed(rows, out_path)
        dropped.write.mode("overwrite").parquet(out_path.rstrip("/") + "-dropped")
        return spark.read.schema(rows.schema).parquet(out_path).select(rows.columns)
    return rows


def dropped_files(spark: SparkSession, root: str) -> DataFrame:
    """Delivered files dropped whole because an integer field does not parse."""
    return delivered.ingest(spark, root)[1]


def vote_file_status(spark: SparkSession, root: str) -> DataFrame:
    """Per batch and state: 'ok', 'no data', 'error' or 'not found', with the aggregated row count."""
    rows, dropped = delivered.ingest(spark, root)
    return _status(spark, root, rows, dropped)


def _status(spark: SparkSession, root: str, rows: DataFrame, dropped: DataFrame) -> DataFrame:
    present = {tuple(p.rstrip("/").split("/")[-2:]) for p in delivered.delivered_paths(spark, root, STATES)}
    grid_rows = [(b, uf, (b, delivered.file_name(uf)) in present)
                 for b in delivered.batches(spark, root) for uf in STATES]
    grid = spark.createDataFrame(grid_rows, "lote string, SG_UF string, _found boolean") \
        .withColumn("source_file", F.concat_ws("/", "lote", F.concat(
            F.lit(delivered.FILE_PREFIX), "SG_UF", F.lit(".csv"))))
    fed = rows.where((F.col("NR_TURNO") == 1) & (F.col("CD_CARGO") == inferential.FEDERAL_DEPUTY))
    counts = fed.select("source_file", "SG_UF", "CD_MUNICIPIO", "NM_MUNICIPIO", "NR_VOTAVEL") \
        .distinct().groupBy("source_file").agg(F.count(F.lit(1)).alias("_n"))
    bad = dropped.withColumn("_bad", F.lit(True))
    j = grid.join(sized_broadcast(bad), "source_file", "left") \
        .join(counts, "source_file", "left")
    status = (F.when(~F.col("_found"), F.lit("not found"))
              .when(F.col("_bad"), F.lit("error"))
              .when(F.col("_n").isNull(), F.lit("no data"))
              .otherwise(F.lit("ok")))
    return j.select("lote", "SG_UF", status.alias("status"),
                    F.when(status == "ok", F.col("_n")).otherwise(F.lit(0)).cast("bigint")
                    .alias("n_linhas_agregadas"))


def votes_from_files(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Section-vote rows from the national files and the state files whose status is 'ok', and every file's status."""
    rows, dropped = delivered.ingest(spark, root)
    status = _status(spark, root, rows, dropped).checkpoint(eager=True)
    ok = status.where(F.col("status") == "ok").select(
        F.concat_ws("/", "lote", F.concat(F.lit(delivered.FILE_PREFIX), "SG_UF", F.lit(".csv"))).alias("source_file"))
    national = rows.where(F.col("source_file").endswith("/" + delivered.file_name("BR")))
    states = rows.join(sized_broadcast(ok), "source_file", "left_semi")
    return delivered.as_section_votes(national.unionByName(states)), status


def inferential_report_from_files(spark: SparkSession, root: str, cands: DataFrame, out_dir: str) -> DataFrame:
    """The inferential comparison table over delivered files, tolerating missing and bad states.

    Its files are written to ``out_dir``, with the status of every state's file.
    """
    votes, status = votes_from_files(spark, root)
    reports.write_state_status(status, out_dir)
    ballots = reused(inferential.ballot_totals(votes))
    table = reused(reports.comparison_from_ballots(ballots, reports.deputy_totals(ballots), cands))
    reports.write_inferential_files(table, out_dir, ballots)
    return table


def rejected_folders(lines: DataFrame, paths: list[str]) -> DataFrame:
    """Delivery folders that the strict reading refuses, each with its first reason: ``lote``, ``motivo``.

    A folder needs a national file, and none of its files may be empty, lack a
    standard header or hold a value that is no integer where one is needed.
    ``lines`` are those of the files ``paths``.
    """
    spark = lines.sparkSession
    breaches = strict_read_violations(lines)
    faults = breaches.select("source_file", F.concat_ws(
        "", F.lit("line "), "line_no", F.lit(": "), "coluna",
        F.when((F.col("line_no") == 1) & F.col("valor").isNull(), F.lit(" is missing"))
        .otherwise(F.concat(F.lit(" is no integer: "), F.coalesce("valor", F.lit("(none)"))))).alias("fault"), "line_no")
    files = spark.createDataFrame([("/".join(p.split("/")[-2:]),) for p in paths], "source_file string")
    empty = files.join(lines.select("source_file").distinct(), "source_file", "left_anti") \
        .select("source_file", F.lit("the file is empty").alias("fault"), F.lit(0).cast("bigint").alias("line_no"))
    folder = F.substring_index("source_file", "/", 1).alias("lote")
    first = faults.union(empty).groupBy(folder).agg(F.min(F.struct("source_file", "line_no", "fault")).alias("first")) \
        .select("lote", F.concat_ws(": ", "first.source_file", "first.fault").alias("motivo"))
    national = files.where(F.col("source_file").endswith("/" + delivered.file_name("BR"))).select(folder)
    headless = files.select(folder).distinct().join(national, "lote", "left_anti") \
        .select("lote", F.lit("there is no national file").alias("motivo"))
    return first.union(headless).groupBy("lote").agg(F.min("motivo").alias("motivo"))


def descriptive_report_from_files(spark: SparkSession, root: str, cands_in_order: DataFrame,
                                  out_dir: str) -> DataFrame:
    """The descriptive job on delivered files, read strictly and folder by folder.

    A folder with any fault is left out whole and logged with its reason (see
    :func:`rejected_folders`).  Without any accepted folder no file is written
    and there are no rows.
    """
    paths = delivered.pattern_paths(spark, root)
    lines, heads = delivered.read_delivery(spark, paths)
    rejected = rejected_folders(lines, paths).checkpoint(eager=True)
    reasons = {row["lote"]: row["motivo"] for row in rejected.toLocalIterator()}
    for lote, reason in sorted(reasons.items()):
        log.warning("%s rejected: %s", lote, reason)
    if not {p.split("/")[-2] for p in paths} - reasons.keys():
        return spark.createDataFrame([], descriptive.RANKING_SCHEMA)
    folder = F.substring_index("source_file", "/", 1)
    refused = sized_broadcast(rejected.select("lote"))
    accepted = lines.join(refused, folder == refused["lote"], "left_anti")
    votes = delivered.copied(delivered.strict_rows(accepted, heads), "strict-rows")
    return reports.descriptive_report(votes, cands_in_order, out_dir)
