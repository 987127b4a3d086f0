"""The inferential report's comparison file, read back and checked against DuckDB sums."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from apuracao import jobs
from apuracao.plans import descriptive, inferential, reports
from apuracao.sources.sinks import write_csv
from apuracao.sources.tables import candidates, candidates_in_order, section_votes
from helpers import duckdb_rows

RUNOFF_TOTALS = """
SELECT sg_uf, cd_municipio, nm_municipio, nr_votavel, SUM(COALESCE(qt_votos, 0))
FROM section_votes
WHERE source_file = 'votacao_secao_2022_BR.csv' AND nr_turno = 2
  AND COALESCE(cd_cargo_pergunta, cd_cargo) = 1 AND nr_votavel IS NOT NULL
GROUP BY ALL
"""


def test_comparison_file_has_one_column_per_runoff_number(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "inferential")
    table = reports.inferential_report(section_votes(spark, sf001), candidates(spark, sf001), out)
    written = spark.read.option("header", True).csv(os.path.join(out, reports.COMPARISON_FILE))
    written = written.toDF(*[c.lstrip("\ufeff") for c in written.columns])

    _, sums = duckdb_rows(sf001, RUNOFF_TOTALS)
    totals = {(uf, mun, name, num): qt for uf, mun, name, num, qt in sums}
    numbers = sorted({num for _, _, _, num in totals}, key=str)
    names = {13: "votos_lula", 22: "votos_bolsonaro"}
    number_cols = [names.get(n, str(n)) for n in numbers]
    assert written.columns[3:3 + len(number_cols)] == number_cols

    rows = written.collect()
    assert len(rows) == table.count()
    for r in rows:
        key = (r["SG_UF"], int(r["CD_MUNICIPIO"]), r["NM_MUNICIPIO"])
        for n, c in zip(numbers, number_cols):
            assert r[c] == str(totals.get((*key, n), 0)), (key, c)


def test_report_reads_the_votes_once(spark, sf0001, scratch_dir):
    """Every read of a vote row is counted, for all of the report's files together."""
    votes, read = section_votes(spark, sf0001), spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch
    table = reports.inferential_report(votes.mapInArrow(count, votes.schema), candidates(spark, sf0001), scratch_dir,
                                       staging_dir=f"{scratch_dir}/staging")
    assert read.value == votes.count()
    assert sorted(table.collect()) == sorted(jobs.comparison_table(spark, sf0001).collect())


def test_votes_without_a_ballot_number_count(spark, sf0001, scratch_dir):
    votes = section_votes(spark, sf0001).withColumn("nr_votavel", F.when(F.col("nr_secao") % 5 > 0, F.col("nr_votavel")))
    registry = candidates(spark, sf0001)
    table = reports.inferential_report(votes, registry, scratch_dir, staging_dir=f"{scratch_dir}/staging")
    assert sorted(table.collect()) == sorted(inferential.comparison_table(votes, registry).collect())


def test_a_sorted_table_becomes_one_file(spark, scratch_dir):
    path = os.path.join(scratch_dir, "out.csv")
    for count in (3000, 0):
        rows = spark.range(count).select("id", F.concat(F.lit('say "á", '), "id").alias("texto")).repartition(7)
        write_csv(rows.orderBy(F.desc("id")), path, bom=True, headers=["n", "o, p"])
        with open(path, encoding="utf-8", newline="") as f:
            lines = f.read().split("\n")
        assert lines == ['\ufeffn,"o, p"', *[f'{k},"say ""á"", {k}"' for k in range(count - 1, -1, -1)], ""]
    assert [name for name in os.listdir(scratch_dir) if not name.startswith(".")] == ["out.csv"]


def test_published_files_hold_the_results(spark, sf001, scratch_dir):
    votes, registry = section_votes(spark, sf001), candidates_in_order(spark, sf001)
    listed = {r["arquivo"]: r for r in reports.published_results(
        votes, candidates(spark, sf001), registry, scratch_dir).collect()}
    table, rankings = jobs.comparison_table(spark, sf001), jobs.municipality_rankings(spark, sf001).collect()
    assert len(listed) == 6 and [r["com_bom"] for _, r in sorted(listed.items())] == [True, False, False, False, True, True]
    assert listed[reports.COMPARISON_FILE]["cabecalho"] == ",".join(table.columns)
    assert listed[reports.COMPARISON_FILE]["n_linhas"] == table.count()
    assert listed[reports.TESTS_FILE]["n_linhas"] == 3 and listed[reports.SUMMARY_FILE]["n_linhas"] == 2
    for name, group in ((reports.LOW_FILE, descriptive.LOW_GROUP), (reports.HIGH_FILE, descriptive.HIGH_GROUP)):
        with open(os.path.join(scratch_dir, name), encoding="utf-8") as f:
            names = [line.split(",")[1] for line in f.read().splitlines()[1:]]
        assert names == [r["NM_MUNICIPIO"] for r in sorted(rankings, key=lambda r: r["posicao"]) if r["grupo_lula"] == group]
    with open(os.path.join(scratch_dir, reports.STATUS_FILE), encoding="utf-8") as f:
        assert len(f.read().splitlines()) == 28


def test_nothing_is_published_without_deputy_candidacies(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "none")
    registry = candidates_in_order(spark, sf0001).limit(0)
    with pytest.raises(descriptive.EmptyRegistryError):
        reports.published_results(section_votes(spark, sf0001), registry, registry, out)
    assert not os.path.exists(out)
