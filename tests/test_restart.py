"""Streams and staging resume after a stop without losing or double counting rows."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from apuracao.plans import descriptive, inferential, reports
from apuracao.sources.tables import candidates, candidates_in_order, section_votes
from apuracao.streaming import jobs as streams
from helpers import rows_of


def _copy_parquet_files(spark, df, target, label):
    """Writes ``df`` and places its part files directly in ``target`` under ``label``."""
    tmp = target + f"-{label}-tmp"
    df.coalesce(2).write.parquet(tmp)
    os.makedirs(target, exist_ok=True)
    for i, name in enumerate(sorted(n for n in os.listdir(tmp) if n.endswith(".parquet"))):
        shutil.copy(os.path.join(tmp, name), os.path.join(target, f"{label}-{i}.parquet"))


def test_stream_resumes_from_checkpoint(spark, sf0001, scratch_dir):
    votes = section_votes(spark, sf0001)
    incoming = os.path.join(scratch_dir, "incoming")
    half = F.pmod(F.xxhash64(*votes.columns), F.lit(2)) == 0
    # First delivery: about half of the rows, in no particular order.
    _copy_parquet_files(spark, votes.where(half), incoming, "a")
    ckpt, out = os.path.join(scratch_dir, "ckpt"), os.path.join(scratch_dir, "result")
    partial = streams.streaming_runoff_share(spark, incoming, votes.schema, ckpt, out)
    assert partial.count() > 0
    # The rest arrives later; the query restarts from its checkpoint.
    _copy_parquet_files(spark, votes.where(~half), incoming, "b")
    resumed = streams.streaming_runoff_share(spark, incoming, votes.schema, ckpt, out)
    assert rows_of(resumed) == rows_of(inferential.runoff_share(votes))


def test_every_stream_resumes_and_reads_merged_batches_once(spark, sf0001, scratch_dir):
    votes, cands = section_votes(spark, sf0001), candidates(spark, sf0001)
    ordered = candidates_in_order(spark, sf0001)
    jobs = {
        "women": (streams.streaming_women_share_by_office, [ordered], descriptive.women_share_by_office(votes, ordered)),
        "files": (streams.streaming_file_progress, [], streams.file_progress_totals(votes)),
        "tests": (streams.streaming_comparison_tests, [cands],
                  inferential.comparison_tests(inferential.comparison_table(votes, cands))),
    }
    incoming = os.path.join(scratch_dir, "incoming")
    half = F.pmod(F.xxhash64(*votes.columns), F.lit(2)) == 0
    for label, part in (("a", votes.where(half)), ("b", votes.where(~half))):
        _copy_parquet_files(spark, part, incoming, label)
        found = {name: run(spark, incoming, votes.schema, *lookup, f"{scratch_dir}/{name}-ckpt", f"{scratch_dir}/{name}", 1)
                 for name, (run, lookup, _) in jobs.items()}
    for name, (_, _, expected) in jobs.items():
        assert rows_of(found[name].select(*expected.columns)) == rows_of(expected), name


def test_batches_before_a_snapshot_are_not_read_again(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(streams, "BATCHES_PER_SNAPSHOT", 3)
    result = os.path.join(scratch_dir, "result")
    write = streams._batch_writer(result, ["k"])
    assert streams.current_rows(spark, result, ["k"], "k long, n long").count() == 0
    for batch in (0, 1, 2, 2, 3, 4, 5, 6):  # the third one is replayed
        write(spark.createDataFrame([(batch % 4, batch), (9, batch)], "k long, n long"), batch)
    rows = streams.current_rows(spark, result, ["k"], "k long, n long")
    assert sorted(map(tuple, rows.collect())) == [(0, 4), (1, 5), (2, 6), (3, 3), (9, 6)]
    assert {f.split("/")[-2] for f in rows.inputFiles()} == {"snapshot=5", "batch=6"}


def test_staging_restart_skips_committed_states(spark, sf0001, scratch_dir):
    votes = section_votes(spark, sf0001)
    staging = os.path.join(scratch_dir, "staging")
    reports.stage_deputy_votes(votes, staging, "monday", states=["AC", "SP"])
    done = os.path.getmtime(os.path.join(staging, "monday", "SG_UF=SP", "_SUCCESS"))
    full = reports.stage_deputy_votes(votes, staging, "monday")
    assert os.path.getmtime(os.path.join(staging, "monday", "SG_UF=SP", "_SUCCESS")) == done
    assert rows_of(full) == rows_of(inferential.deputy_votes_by_number(votes))


def test_fresh_staging_reads_the_votes_anew_and_keeps_every_state(spark, sf0001, scratch_dir):
    votes = section_votes(spark, sf0001)
    reports.stage_deputy_votes(votes, scratch_dir)
    abroad = F.when(F.col("sg_uf") == "AC", "ZZ").otherwise(F.col("sg_uf"))
    changed = votes.withColumns({"qt_votos": F.col("qt_votos") + 1, "sg_uf": abroad})
    again = reports.stage_deputy_votes(changed, scratch_dir)
    assert again.where("SG_UF = 'ZZ'").count() > 0
    assert rows_of(again) == rows_of(inferential.deputy_votes_by_number(changed))


def test_staging_continues_its_own_run_over_the_same_files(spark, sf0001, scratch_dir, monkeypatch):
    votes = section_votes(spark, sf0001)
    expected, whole = rows_of(inferential.deputy_votes_by_number(votes)), reports.stage_deputy_votes

    def stopped(votes_df, staging_dir, run_id):
        whole(votes_df, staging_dir, run_id, states=["AC", "SP"])
        raise KeyboardInterrupt

    monkeypatch.setattr(reports, "stage_deputy_votes", stopped)
    with pytest.raises(KeyboardInterrupt):
        reports.resumed_staging(votes, scratch_dir)
    monkeypatch.setattr(reports, "stage_deputy_votes", whole)
    [run] = [os.path.join(scratch_dir, key, "1") for key in os.listdir(scratch_dir)]
    before = os.stat(os.path.join(run, "SG_UF=AC", "_SUCCESS")).st_mtime_ns
    staged = reports.resumed_staging(votes, scratch_dir)
    assert rows_of(staged, ["SG_UF", "CD_MUNICIPIO", "NM_MUNICIPIO", "NR_VOTAVEL", "QT_VOTOS"]) == expected
    assert os.stat(os.path.join(run, "SG_UF=AC", "_SUCCESS")).st_mtime_ns == before
    assert os.listdir(os.path.dirname(run)) == ["1"]
    reports.resumed_staging(votes, scratch_dir)
    assert sorted(os.listdir(os.path.dirname(run))) == ["1", "2"]  # the first run had ended
