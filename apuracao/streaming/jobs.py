"""The municipal totals kept current while vote rows stream in.

Vote rows arrive as files in a folder (any order, any split into files).
Each job is a Structured Streaming aggregation without a watermark, so no
row is ever dropped as late; its state lives in the checkpoint folder, which
makes a stopped query resume without losing or counting any row twice.

Every micro-batch's changed keys are written by ``foreachBatch`` into the
result folder under ``batch=<id>``, overwriting that batch's folder when a
batch is replayed after a failure; the current result is the latest row per
key across batches (:func:`current_rows`).  Every few batches that result is
written as ``snapshot=<id>``, and batches up to it are not read again.  A job
run with
``trigger(availableNow=True)`` consumes everything present and stops, and its
result then equals the batch job on the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from apuracao.functions.expressions import (office, percent_or_zero, round_half_even, sum_votes,
                                            sum_votes_where, threshold_flag)
from apuracao.plans import descriptive, inferential
from apuracao.plans.selection import (FINALIST_A, FINALIST_B, MUNICIPALITY, PRESIDENT,
                                      municipality_cols)
from apuracao.session import ensure_checkpoint_dir
from apuracao.sources.tables import NATIONAL_FILE


# Batches between two snapshots of the current rows.
BATCHES_PER_SNAPSHOT = 10


def stream_files(spark: SparkSession, path: str, schema: StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files under ``path`` (a folder, or one file).

    A micro-batch takes all new files, or at most ``files_per_batch``.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if path.rstrip("/").endswith(".parquet") and not _is_dir(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def new_run(spark: SparkSession, label: str) -> tuple[str, str]:
    """Fresh (checkpoint, result) folders for one streaming query in the checkpoint area."""
    base = f"{ensure_checkpoint_dir(spark).rstrip('/')}/streams/{label}-{uuid.uuid4().hex[:12]}"
    return f"{base}/checkpoint", f"{base}/result"


def _batch_writer(result_dir: str, keys: list[str], after=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{result_dir}/batch={batch_id}")
        if batch_id % BATCHES_PER_SNAPSHOT == BATCHES_PER_SNAPSHOT - 1:
            # Built on earlier snapshots only, so a replayed batch can write its own anew.
            current_rows(spark, result_dir, keys, batch.schema, upto=batch_id) \
                .write.mode("overwrite").parquet(f"{result_dir}/snapshot={batch_id}")
        if after is not None:
            after(spark, batch_id)
    return write


def run_update_query(agg: DataFrame, checkpoint: str, result_dir: str, keys: list[str], after=None,
                     available_now: bool = True):
    """Starts ``agg`` in update mode into ``result_dir``; waits for it when ``available_now``."""
    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_writer(result_dir, keys, after)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _complete(spark: SparkSession, result_dir: str, kind: str) -> list[int]:
    """Numbers of the batches or snapshots that were written to the end."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{result_dir}/{kind}=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return [int(f.getPath().getParent().getName().split("=")[1]) for f in found or ()]


def current_rows(spark: SparkSession, result_dir: str, keys: list[str], schema: str | StructType,
                 upto: int | None = None) -> DataFrame:
    """Latest row per key over all written batches (empty when nothing arrived yet).

    Reads the last snapshot and the batches after it.  With ``upto``, the
    state after that batch, from snapshots older than it.
    """
    base = max((n for n in _complete(spark, result_dir, "snapshot") if upto is None or n < upto), default=-1)
    later = [n for n in _complete(spark, result_dir, "batch") if n > base and (upto is None or n <= upto)]
    parts = [spark.read.parquet(f"{result_dir}/snapshot={base}").withColumn("batch", F.lit(base))] if base >= 0 else []
    if later:
        parts.append(spark.read.option("basePath", result_dir)
                     .parquet(*[f"{result_dir}/batch={n}" for n in later]))
    if not parts:
        return spark.createDataFrame([], schema)
    written = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    cols = [c for c in written.columns if c not in keys and c != "batch"]
    latest = F.max_by(F.struct(*cols), F.col("batch"))
    return written.groupBy(*keys).agg(latest.alias("_r")).select(*keys, "_r.*")


# ---------------------------------------------------------------- runoff share

RUNOFF_SCHEMA = ("SG_UF string, CD_MUNICIPIO bigint, NM_MUNICIPIO string, votos_lula bigint, "
                 "votos_bolsonaro bigint")


def runoff_totals(stream: DataFrame) -> DataFrame:
    rows = stream.where((F.col("source_file") == NATIONAL_FILE) & (F.col("nr_turno") == 2)
                        & (office() == PRESIDENT)).select(*municipality_cols(), "nr_votavel",
                                                          "qt_votos").dropna(subset=MUNICIPALITY)
    return rows.groupBy(*MUNICIPALITY).agg(
        sum_votes_where(F.col("nr_votavel") == FINALIST_A).alias("votos_lula"),
        sum_votes_where(F.col("nr_votavel") == FINALIST_B).alias("votos_bolsonaro"))


def runoff_share_result(totals: DataFrame) -> DataFrame:
    valid = F.col("votos_lula") + F.col("votos_bolsonaro")
    out = totals.select(*MUNICIPALITY, "votos_lula", "votos_bolsonaro", valid.alias("votos_validos"))
    out = out.withColumn("perc_lula", percent_or_zero("votos_lula", "votos_validos"))
    return out.withColumn("grupo_lula", threshold_flag("perc_lula", 50.0))


def streaming_runoff_share(spark: SparkSession, votes_path: str, schema: StructType,
                           checkpoint: str, result_dir: str,
    files_per_batch: int | None = None) -> DataFrame:
    totals = runoff_totals(stream_files(spark, votes_path, schema, files_per_batch))
    run_update_query(totals, checkpoint, result_dir, MUNICIPALITY)
    return runoff_share_result(current_rows(spark, result_dir, MUNICIPALITY, RUNOFF_SCHEMA))


# ------------------------------------------------------ women's share by office

OFFICE_KEYS = ["SG_UF", "CD_MUNICIPIO", "CD_CARGO"]
OFFICE_SCHEMA = "SG_UF string, CD_MUNICIPIO bigint, CD_CARGO tinyint, total_votos bigint, " \
                "votos_mulheres bigint"


def women_by_office_totals(stream: DataFrame, cands_in_order: DataFrame) -> DataFrame:
    rows = descriptive.flagged_deputy_rows(stream, cands_in_order).select(
        F.col("sg_uf").alias("SG_UF"), F.col("cd_municipio").alias("CD_MUNICIPIO"),
        "CD_CARGO", "qt_votos", "_woman").dropna(subset=OFFICE_KEYS)
    return rows.groupBy(*OFFICE_KEYS).agg(
        sum_votes().alias("total_votos"),
        sum_votes_where(F.col("_woman") == 1).alias("votos_mulheres"))


def streaming_women_share_by_office(spark: SparkSession, votes_path: str, schema: StructType,
                                    cands_in_order: DataFrame, checkpoint: str,
                                    result_dir: str,
    files_per_batch: int | None = None) -> DataFrame:
    agg = women_by_office_totals(stream_files(spark, votes_path, schema, files_per_batch), cands_in_order)
    run_update_query(agg, checkpoint, result_dir, OFFICE_KEYS)
    cur = current_rows(spark, result_dir, OFFICE_KEYS, OFFICE_SCHEMA)
    return cur.withColumn("perc_votos_mulheres",
                          round_half_even(percent_or_zero("votos_mulheres", "total_votos")))


# ------------------------------------------------------------ file progress

PROGRESS_KEYS = ["source_file", "inicio_janela"]


def file_progress_totals(stream: DataFrame) -> DataFrame:
    hour = F.window("dt_geracao", "1 hour")
    return stream.groupBy("source_file", hour.alias("_w")).agg(
        F.count(F.lit(1)).alias("n_linhas"), sum_votes().alias("qt_votos")) \
        .select("source_file", F.col("_w.start").alias("inicio_janela"), "n_linhas", "qt_votos")


def streaming_file_progress(spark: SparkSession, votes_path: str, schema: StructType,
                            checkpoint: str, result_dir: str,
    files_per_batch: int | None = None) -> DataFrame:
    totals = file_progress_totals(stream_files(spark, votes_path, schema, files_per_batch))
    run_update_query(totals, checkpoint, result_dir, PROGRESS_KEYS)
    return current_rows(spark, result_dir, PROGRESS_KEYS,
                        "source_file string, inicio_janela timestamp, n_linhas bigint, "
                        "qt_votos bigint")


# ------------------------------------------------------- comparison tests

COMPARISON_SCHEMA = ("SG_UF string, CD_MUNICIPIO bigint, NM_MUNICIPIO string, n_pres bigint, "
                     "votos_lula bigint, votos_bolsonaro bigint, n_dep bigint, "
                     "total_votos_dep bigint, votos_em_mulheres bigint")


def streaming_comparison_tests(spark: SparkSession, votes_path: str, schema: StructType,
                               cands: DataFrame, checkpoint: str, result_dir: str,
    files_per_batch: int | None = None) -> DataFrame:
    """Keeps the t, U and d rows current: after every batch they are recomputed and written."""
    tests_dir = result_dir.rstrip("/") + "-tests"

    def refresh(session: SparkSession, batch_id: int) -> None:
        cur = current_rows(session, result_dir, MUNICIPALITY, COMPARISON_SCHEMA)
        tests = inferential.comparison_tests(inferential.comparison_from_totals(cur))
        tests.write.mode("overwrite").parquet(f"{tests_dir}/batch={batch_id}")

    agg = inferential.municipal_totals(stream_files(spark, votes_path, schema, files_per_batch), cands)
    run_update_query(agg, checkpoint, result_dir, MUNICIPALITY, after=refresh)
    cur = current_rows(spark, result_dir, MUNICIPALITY, COMPARISON_SCHEMA)
    return inferential.comparison_tests(inferential.comparison_from_totals(cur))

