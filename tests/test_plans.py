"""Physical plans: no row-at-a-time Python, broadcast lookups, one scan of the state rows."""

from __future__ import annotations

import re

import pytest

from apuracao import jobs


def plan_text(df) -> str:
    """The formatted physical plan, as ``DataFrame.explain("formatted")`` prints it."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("name", ["municipality_table", "women_share_by_office", "comparison_table",
                                  "section_women_share", "repeated_section_rows",
                                  "section_repeat_effect", "runoff_share_by_zone",
                                  "women_share_by_zone"])
def test_no_python_in_plan(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_registry_lookup_is_broadcast(spark, sf0001):
    text = plan_text(jobs.women_share_by_office(spark, sf0001))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


@pytest.mark.parametrize("name", ["municipality_table", "comparison_table"])
def test_vote_table_scanned_once(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    df.collect()
    text = plan_text(df)
    # national and state rows come from one scan feeding one aggregation
    assert len(re.findall(r"Location: .*section_votes\.parquet", text)) == 1


def test_zone_and_municipal_totals_from_one_scan(spark, sf0001):
    df = jobs.runoff_share_by_zone(spark, sf0001)
    df.collect()
    text = plan_text(df)
    # municipal totals are summed from the zone totals, not read again
    assert len(re.findall(r"Location: .*section_votes\.parquet", text)) == 1
    assert "EqualTo(nr_turno,2)" in text


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    scan = plan_text(jobs.runoff_share(spark, sf0001))
    assert "EqualTo(source_file,votacao_secao_2022_BR.csv)" in scan
    assert "EqualTo(nr_turno,2)" in scan
    # columns the job does not use are never read
    assert "nm_votavel" not in scan and "dt_geracao" not in scan


def test_broadcast_guard_measures_rows_and_bytes(spark):
    from apuracao.operators.lookup import sized_broadcast

    # three rows of a 50-byte name and an integer: 3 * (50 + 8) = 174 bytes
    dim = spark.createDataFrame([(i, "x" * 50) for i in range(3)], "k int, name string")
    assert sized_broadcast(dim, max_bytes=174) is not dim
    assert sized_broadcast(dim, max_bytes=173) is dim
    assert sized_broadcast(dim, max_rows=2) is dim
    empty = spark.createDataFrame([], "k int, name string")
    assert sized_broadcast(empty) is not empty
