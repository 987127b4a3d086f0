"""Jobs over sections' first-round ballots, seats and the comparison's other readings, against direct computations.

Vote and registry rows written here are made up for the test.
"""

from __future__ import annotations

import datetime
from fractions import Fraction
from itertools import product

import numpy as np
import pandas as pd
import pytest

from apuracao import jobs
from apuracao.operators.models import share_table
from apuracao.plans import ballots, inferential, seats
from apuracao.plans.deliveries import current_votes, delivered_votes

VOTES = ("source_file string, nr_turno int, cd_cargo int, cd_cargo_pergunta int, sg_uf string, cd_municipio int, "
         "nm_municipio string, nr_zona int, nr_secao int, nr_votavel int, qt_votos int, dt_geracao timestamp")
REGISTRY = ("nr_turno int, cd_cargo int, sg_uf string, nr_candidato int, nr_partido int, ds_genero string, "
            "ds_situacao_candidatura string, src_order long")


def vote_rows(spark, rows):
    """Vote rows from (office, state, section, number, votes)."""
    day = datetime.datetime(2022, 10, 3)
    return spark.createDataFrame([("votes.csv", 1, office, None, state, 1, "TOWN", 1, section, number, votes, day)
                                  for office, state, section, number, votes in rows], VOTES)


def registry_rows(spark, rows):
    """Registry rows of federal deputies from (state, number, gender, situation), in file order."""
    return spark.createDataFrame([(1, 6, state, number, number // 100, gender, situation, at)
                                  for at, (state, number, gender, situation) in enumerate(rows)], REGISTRY)


def test_seats_go_one_by_one_to_the_highest_average(spark):
    rng = np.random.default_rng(5)
    numbers = [100 * party + k for party in range(10, 18) for k in range(4)]
    votes = {n: int(v) for n, v in zip(numbers, rng.integers(0, 6, len(numbers)), strict=True)}  # many ties
    votes |= {17: 9, 95: 40, 1099: 3, 1103: None}  # party votes, blank ones, an unregistered number, a missing count
    situation = {n: "INAPTO" if n % 7 == 0 else "APTO" for n in numbers}
    registry = [("AC", n, "FEMININO" if n % 2 else "MASCULINO", situation[n]) for n in numbers]
    registry.insert(0, ("AC", 1401, "FEMININO", "APTO"))  # superseded by the later row of the same number
    got = {r["NR_CANDIDATO"]: r for r in seats.elected_federal_deputies(
        vote_rows(spark, [(6, "AC", 1, n, v) for n, v in votes.items()]), registry_rows(spark, registry)).collect()}

    party_votes, waiting = {}, {}
    for n, v in votes.items():
        party = int(str(n)[:2])
        party_votes[party] = party_votes.get(party, 0) + (v or 0)
    for n in sorted((n for n in numbers if situation[n] == "APTO"), key=lambda n: (-(votes[n] or 0), n)):
        waiting.setdefault(n // 100, []).append(n)
    won, elected = dict.fromkeys(waiting, 0), []
    for _ in range(8):
        party = max((p for p in waiting if waiting[p] and party_votes[p]),
                    key=lambda p: (Fraction(party_votes[p], won[p] + 1), party_votes[p], -p))
        won[party] += 1
        elected.append(waiting[party].pop(0))
    assert sorted(got) == sorted(elected)
    assert all(r["qt_votos"] == (votes[n] or 0) and r["eh_mulher"] == n % 2 for n, r in got.items())


def test_bounds_hold_for_every_way_to_cast_both_ballots(spark):
    # Two sections: 10 voters who all chose 13, 7 of them a woman; then 6 voters, 4 for 13, 5 for a woman.
    votes = vote_rows(spark, [(1, "AC", 1, 13, 10), (6, "AC", 1, 1001, 7), (6, "AC", 1, 1002, 3),
                              (1, "AC", 2, 13, 4), (1, "AC", 2, 22, 2), (6, "AC", 2, 1001, 5), (6, "AC", 2, 95, 1),
                              (1, "AC", 3, 13, 50)])  # no deputy ballots: doesn't count
    registry = registry_rows(spark, [("AC", 1001, "FEMININO", "APTO"), ("AC", 1002, "MASCULINO", "APTO")])
    got = {r["NR_PRESIDENTE"]: tuple(r)[2:5] for r in ballots.women_vote_bounds(votes, registry).collect()}
    assert got == {13: (14, 7 + 3, 7 + 4), 22: (2, 0 + 1, 0 + 2)}


def test_flow_is_recovered_from_section_totals(spark):
    true = [[0.5, 0.5, 0.0], [0.2, 0.7, 0.1], [0.0, 0.0, 1.0]]
    rows = []
    for section, x in enumerate([(10, 20, 30), (40, 10, 10), (20, 50, 10), (30, 30, 20)]):
        y = [round(sum(x[j] * true[j][k] for j in range(3))) for k in range(3)]
        rows += [(1, "AC", section, n, v) for n, v in zip((13, 22, 30), x, strict=True)]
        rows += [(6, "AC", section, n, v) for n, v in zip((1001, 1002, 95), y, strict=True)]
    registry = registry_rows(spark, [("AC", 1001, "FEMININO", "APTO"), ("AC", 1002, "MASCULINO", "APTO")])
    flow = ballots.president_to_deputy_flow(vote_rows(spark, rows), registry).collect()
    assert [r["percentual"] for r in flow] == [100 * share for shares in true for share in shares]
    # One section alone allows many tables, and no section none.
    for few in (rows[:6], []):
        flow = ballots.president_to_deputy_flow(vote_rows(spark, few), registry).collect()
        assert len(flow) == 9 and all(r["percentual"] is None for r in flow)


@pytest.mark.parametrize("seed", range(6))
def test_share_table_matches_a_descent_within_the_bounds(seed):
    rng = np.random.default_rng(seed)
    x, y = rng.integers(0, 30, (12, 3)), rng.integers(0, 30, (12, 3))  # unrelated, so several shares end at 0
    got = np.array(share_table((x.T @ x).tolist(), (x.T @ y).tolist()), float)
    b, step = np.full((3, 3), 1 / 3), 1 / np.linalg.eigvalsh(x.T @ x)[-1]
    for _ in range(20_000):
        b = b - step * (x.T @ (x @ b - y))
        # Nearest table whose rows are shares.
        down = np.sort(b, axis=1)[:, ::-1]
        over = (down.cumsum(axis=1) - 1) / np.arange(1, 4)
        last = (down > over).sum(axis=1) - 1
        b = np.maximum(b - over[np.arange(3), last][:, None], 0)
    assert got == pytest.approx(b, abs=1e-6)


def test_shares_on_a_bound_can_be_unique_without_full_rank():
    # The first two parts always come together; only all-or-nothing shares reach these totals.
    assert share_table([[1, 1], [1, 1]], [[2, 0], [2, 0]]) == [[1, 0], [1, 0]]
    assert share_table([[1, 1], [1, 1]], [[1, 1], [1, 1]]) is None


def read(path: str) -> pd.DataFrame:
    table = pd.read_parquet(path)
    return table.astype({c: object for c in table.select_dtypes("category")})


def pandas_comparison(votes: pd.DataFrame, registry: pd.DataFrame, all_rows: bool, by_name: bool):
    """Women's share of both groups' municipalities, computed row by row as the plain rules say."""
    town = ["sg_uf", "cd_municipio"] + ["nm_municipio"] * by_name
    national = votes.source_file == "votacao_secao_2022_BR.csv"
    runoff = votes[national & (votes.nr_turno == 2) & (votes.office == 1)]
    a, b = (runoff.qt_votos.where(runoff.nr_votavel == n, 0).groupby([runoff[c] for c in town]).sum() for n in (13, 22))
    deputy = votes[~national & (votes.nr_turno == 1) & (votes.office == 6)]
    registry = registry[(registry.nr_turno == 1) & (registry.cd_cargo == 6)]
    if not all_rows:
        registry = registry.drop_duplicates(["sg_uf", "nr_candidato"], keep="last")
    gender = registry.ds_genero if all_rows else registry.ds_genero.str.strip()
    registry = registry.assign(woman=gender == "FEMININO")[["sg_uf", "nr_candidato", "woman"]]
    deputy = deputy.merge(registry, "left", left_on=["sg_uf", "nr_votavel"], right_on=["sg_uf", "nr_candidato"])
    total = deputy.groupby(town).qt_votos.sum()
    women = deputy.qt_votos.where(deputy.woman.eq(True), 0).groupby([deputy[c] for c in town]).sum()
    table = pd.DataFrame({"a": a, "b": b}).join(pd.DataFrame({"total": total, "women": women}), how="inner")
    share = (100 * table.women / table.total).where(table.total > 0, 0)
    won = 2 * table.a > table.a + table.b
    return share[won], share[~won]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_comparison_under_all_readings(spark, request, folder):
    folder = request.getfixturevalue(folder)
    got = {(r["linhas"], r["genero"], r["chave"]): r for r in jobs.comparison_robustness(spark, folder).collect()}
    assert len(got) == 8
    delivered = read(f"{folder}/section_votes.parquet")
    delivered["office"] = delivered.cd_cargo_pergunta.fillna(delivered.cd_cargo)
    merged = current_votes(delivered_votes(jobs.section_votes(spark, folder))).toPandas().rename(columns=str.lower)
    rows = {"entregues": delivered, "corrigidas": merged.rename(columns={"cd_cargo": "office"})}
    registry = read(f"{folder}/candidates.parquet")
    for linhas, genero, chave in product(rows, ("todas", "ultima"), ("nome", "codigo")):
        one, zero = pandas_comparison(rows[linhas].fillna({"qt_votos": 0}), registry, genero == "todas", chave == "nome")
        r = got[linhas, genero, chave]
        assert (r["n1"], r["n0"]) == (len(one), len(zero))
        if len(one) and len(zero):
            assert r["diferenca"] == pytest.approx(one.mean() - zero.mean())
        if len(one) > 1 and len(zero) > 1:
            assert r["d"] == pytest.approx((one.mean() - zero.mean()) / np.sqrt((one.var() + zero.var()) / 2))
    tests = {r["Teste"]: r for r in inferential.comparison_tests(jobs.comparison_table(spark, folder)).collect()}
    plain = got["entregues", "todas", "nome"]
    assert plain["t"] == pytest.approx(tests["Teste t de Student"]["Estatistica"])
    assert plain["p_t"] == pytest.approx(tests["Teste t de Student"]["P_valor"])
    assert plain["d"] == pytest.approx(tests["Cohen's d"]["Estatistica"])
