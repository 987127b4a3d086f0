"""How often the jobs on deliveries parse lines and move vote rows."""

from __future__ import annotations

import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from apuracao import jobs
from apuracao.operators import tasks
from apuracao.plans import deliveries
from apuracao.sources import column_types, delivered

HEADER = ";".join(f'"{c}"' for c in delivered.STANDARD_COLUMNS)
# Made-up vote rows.
LINES = [";".join(f'"{v}"' for v in ("03/10/2022", "10:00:00", 2022, 1, "AC", 1, "Vila", 1, k, 6, -1, "Dep", "", 1300, "X", k))
         for k in range(1, 6)]


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def votes(spark, sections, count, day):
    rows = [("f.csv", 1, 6, "AC", 1, "Vila", 1, k, 1300, count, datetime.datetime(2022, 10, day)) for k in sections]
    return spark.createDataFrame(rows, "source_file string, NR_TURNO tinyint, CD_CARGO tinyint, SG_UF string, "
                                 "CD_MUNICIPIO bigint, NM_MUNICIPIO string, NR_ZONA int, NR_SECAO int, NR_VOTAVEL int, "
                                 "QT_VOTOS int, DT_GERACAO timestamp")


def test_a_merge_regroups_only_what_was_delivered(spark, scratch_dir, monkeypatch):
    votes(spark, range(100), 5, 3).write.parquet(f"{scratch_dir}/before")
    regrouped, group = [], deliveries.current_votes
    monkeypatch.setattr(deliveries, "current_votes", lambda rows: regrouped.append(rows.count()) or group(rows))
    merged = deliveries.merge_delivery(f"{scratch_dir}/before", votes(spark, [7, 200], 9, 4), f"{scratch_dir}/after")
    assert {r["NR_SECAO"]: r["QT_VOTOS"] for r in merged.collect()} == {**dict.fromkeys(range(100), 5), 7: 9, 200: 9}
    assert merged.count() == 101 and max(regrouped) <= 3


def test_a_large_delivery_regroups_the_whole_table(spark, scratch_dir, monkeypatch):
    votes(spark, range(100), 5, 3).write.parquet(f"{scratch_dir}/before")
    monkeypatch.setattr(deliveries, "sized_broadcast", lambda rows: rows)
    merged = deliveries.merge_delivery(f"{scratch_dir}/before", votes(spark, [7, 200], 9, 4), f"{scratch_dir}/after")
    assert {r["NR_SECAO"]: r["QT_VOTOS"] for r in merged.collect()} == {**dict.fromkeys(range(100), 5), 7: 9, 200: 9}


def test_votes_are_regrouped_from_scans_of_few_rows(spark, scratch_dir, monkeypatch):
    rows = votes(spark, range(160), 5, 3).unionByName(votes(spark, [7], 9, 4)).withColumn("cd_cargo_pergunta", F.lit(None).cast("tinyint"))
    rows.repartition(16).write.parquet(f"{scratch_dir}/votes")
    table = spark.read.parquet(f"{scratch_dir}/votes")
    scans, group = [], deliveries.current_votes
    monkeypatch.setattr(tasks, "TASK_ROWS", 10)
    monkeypatch.setattr(deliveries, "current_votes", lambda rows: scans.append(rows.rdd.getNumPartitions()) or group(rows))
    merged = deliveries.merged_vote_table(table, scratch_dir)
    assert {r["NR_SECAO"]: r["QT_VOTOS"] for r in merged.collect()} == {**dict.fromkeys(range(160), 5), 7: 9}
    assert scans[0] >= 16 > table.rdd.getNumPartitions()


def test_scans_are_split_as_before_after_the_block(spark):
    for setting in (None, "7"):
        if setting:
            spark.conf.set(tasks.SCAN_TASKS, setting)
        with pytest.raises(ZeroDivisionError), tasks.small_scans(spark, 3):
            assert int(spark.conf.get(tasks.SCAN_TASKS)) >= 4
            raise ZeroDivisionError
        assert spark.conf.get(tasks.SCAN_TASKS, None) == setting
    spark.conf.unset(tasks.SCAN_TASKS)


def test_gaps_shuffle_the_votes_once(spark):
    rows = votes(spark, range(3), 5, 3).withColumn("cd_cargo_pergunta", F.lit(None).cast("tinyint"))
    gaps = deliveries.section_delivery_gaps(rows)
    assert {r["NR_SECAO"]: (r["dep_federal"], r["presidente"]) for r in gaps.collect()} == dict.fromkeys(range(3), (5, None))
    gaps = deliveries.section_delivery_gaps(rows)
    assert gaps._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_gaps_are_found_from_scans_of_few_rows(spark, scratch_dir, monkeypatch):
    rows = votes(spark, range(160), 5, 3).withColumn("cd_cargo_pergunta", F.lit(None).cast("tinyint"))
    rows.repartition(16).write.parquet(f"{scratch_dir}/section_votes.parquet")
    scans, group = [], deliveries.current_votes
    monkeypatch.setattr(tasks, "TASK_ROWS", 10)
    monkeypatch.setattr(deliveries, "current_votes", lambda rows: scans.append(rows.rdd.getNumPartitions()) or group(rows))
    gaps = jobs.section_delivery_gaps(spark, scratch_dir)
    assert {r["NR_SECAO"]: (r["dep_federal"], r["presidente"]) for r in gaps.collect()} == dict.fromkeys(range(160), (5, None))
    assert scans[0] >= 16
    # The scan ran inside the job, so what reads the result later doesn't start it again.
    assert "parquet" not in gaps._jdf.queryExecution().executedPlan().toString().lower()


def test_types_are_found_from_lines_split_once(spark):
    lines = spark.createDataFrame([("a/f.csv", k, line) for k, line in enumerate([HEADER, *LINES], 1)],
                                  "source_file string, line_no bigint, line string")
    types = column_types.column_types(lines)
    assert {r["coluna"]: (r["tipo"], r["n_valores"]) for r in types.collect()}["QT_VOTOS"] == ("bigint", 5)
    assert plan_of(types).count("split(") <= 3  # twice for the headers


def test_delivered_lines_are_parsed_once(spark, scratch_dir):
    (folder := Path(scratch_dir, "lote")).mkdir()
    (folder / delivered.file_name("AC")).write_text("\n".join([HEADER, *LINES]) + "\n", encoding="latin-1")
    rows, dropped = delivered.ingest(spark, scratch_dir)
    assert rows.count() == 5 and dropped.count() == 0
    assert "split(" not in plan_of(rows)


def test_file_names_are_cut_out_once_per_split(spark, scratch_dir):
    (folder := Path(scratch_dir, "lote")).mkdir()
    (folder / delivered.file_name("AC")).write_text("\n".join([HEADER, *LINES]) + "\n", encoding="latin-1")
    lines = delivered.read_lines(spark, delivered.delivered_paths(spark, scratch_dir))
    assert {r["source_file"] for r in lines.collect()} == {f"lote/{delivered.file_name('AC')}"}
    assert "regexp_extract" not in plan_of(lines)
