"""Small hand-built tables that pin the rules where the two analyses differ.

All rows are made up for the test: a few municipalities placed on the 50%
boundary, without votes, with duplicate registry keys, padded genders and
null vote counts.
"""

from __future__ import annotations

import datetime as dt

import pytest

from apuracao.operators import tasks
from apuracao.plans import descriptive, inferential, quality

VOTE_SCHEMA = ("source_file string, dt_geracao timestamp, ano_eleicao int, nr_turno tinyint, "
               "cd_cargo tinyint, cd_cargo_pergunta tinyint, sg_uf string, cd_municipio bigint, "
               "nm_municipio string, nr_zona int, nr_secao int, nr_votavel int, nm_votavel string, "
               "qt_votos int")
CAND_SCHEMA = ("sq_candidato bigint, ano_eleicao int, nr_turno tinyint, sg_uf string, "
               "cd_cargo tinyint, ds_cargo string, nr_candidato int, nm_candidato string, "
               "nm_urna_candidato string, nr_partido int, sg_partido string, ds_genero string, "
               "ds_situacao_candidatura string")
T0 = dt.datetime(2022, 10, 30, 12, 0, 0)
BR = "votacao_secao_2022_BR.csv"


def vote(file, turno, cargo, uf, mun, name, number, qt, pergunta=None, secao=1, when=T0):
    return (file, when, 2022, turno, cargo, pergunta, uf, mun, name, 1, secao, number, "X", qt)


def cand(sq, uf, cargo, number, genero, turno=1, partido=10):
    return (sq, 2022, turno, uf, cargo, "DEPUTADO", number, "N", "U", partido, "P", genero, "APTO")


@pytest.fixture()
def tables(spark):
    sp = "votacao_secao_2022_SP.csv"
    votes = [
        # municipality 1: exactly 50% for 13 -> upper group (descriptive), lower (inferential)
        vote(BR, 2, 1, "SP", 1, "Alfa", 13, 50), vote(BR, 2, 1, "SP", 1, "Alfa", 22, 50),
        # municipality 2: no votes for either finalist, only blank votes
        vote(BR, 2, 1, "SP", 2, "Beta", 95, 7),
        # municipality 3: a null count, a repeated row, a newer office column
        vote(BR, 2, None, "SP", 3, "Gama", 13, 10, pergunta=1),
        vote(BR, 2, None, "SP", 3, "Gama", 13, 10, pergunta=1),
        vote(BR, 2, 1, "SP", 3, "Gama", 22, None),
        # deputy rows, state file
        vote(sp, 1, 6, "SP", 1, "Alfa", 1111, 30), vote(sp, 1, 6, "SP", 1, "Alfa", 2222, 10),
        vote(sp, 1, 6, "SP", 1, "Alfa", 95, 60),
        vote(sp, 1, 7, "SP", 1, "Alfa", 33333, 5), vote(sp, 1, 7, "SP", 1, "Alfa", 44444, 15),
        # municipality 3 spelled differently in the state file
        vote(sp, 1, 6, "SP", 3, "GAMA", 1111, 8),
    ]
    cands = [
        cand(1, "SP", 6, 1111, " FEMININO "),   # padded: woman only after stripping
        cand(2, "SP", 6, 2222, "MASCULINO"),
        cand(3, "SP", 6, 2222, "FEMININO"),     # duplicate key, stored last: a woman
        cand(4, "SP", 7, 33333, "feminino"),    # other case: not a woman
        cand(5, "SP", 7, 44444, None),
    ]
    v = spark.createDataFrame(votes, VOTE_SCHEMA)
    c = spark.createDataFrame(cands, CAND_SCHEMA).coalesce(1)
    from pyspark.sql import functions as F
    c_ordered = c.withColumn("src_order", F.monotonically_increasing_id())
    return v, c, c_ordered


def by_key(df, key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_runoff_boundaries(tables):
    v, _, _ = tables
    rounded = by_key(descriptive.runoff_share_rounded(v), ["CD_MUNICIPIO"])
    assert rounded[(1,)]["perc_lula"] == 50.0 and rounded[(1,)]["grupo_lula"] == "mais_50_lula"
    assert rounded[(2,)]["perc_lula"] is None and rounded[(2,)]["grupo_lula"] == "mais_50_lula"
    assert rounded[(3,)]["votos_lula"] == 20 and rounded[(3,)]["votos_bolsonaro"] == 0
    exact = by_key(inferential.runoff_share(v), ["CD_MUNICIPIO"])
    assert exact[(1,)]["grupo_lula"] == 0
    assert exact[(2,)]["perc_lula"] == 0.0 and exact[(2,)]["grupo_lula"] == 0
    assert exact[(3,)]["perc_lula"] == 100.0 and exact[(3,)]["grupo_lula"] == 1


def test_gender_rules(tables):
    v, c, co = tables
    lookup = by_key(descriptive.candidate_gender_lookup(co), ["CD_CARGO", "NR_CANDIDATO"])
    assert lookup[(6, 1111)]["eh_mulher"] == 1           # stripped
    assert lookup[(6, 2222)]["eh_mulher"] == 1           # last row wins
    assert lookup[(6, 2222)]["n_linhas"] == 2
    assert lookup[(7, 33333)]["eh_mulher"] == 0          # case matters
    table = by_key(descriptive.candidate_gender_table(c), ["sq_candidato"])
    assert table[(1,)]["eh_mulher"] == 1 and table[(1,)]["eh_mulher_exato"] == 0
    counts = by_key(descriptive.candidate_gender_counts(c), ["CD_CARGO"])
    assert (counts[(6,)]["n_total"], counts[(6,)]["n_mulheres"], counts[(6,)]["n_outros"]) == (3, 2, 1)
    assert counts[(7,)]["n_mulheres"] == 0 and counts[(7,)]["n_outros"] == 2


def test_descriptive_shares(tables):
    v, _, co = tables
    mt = by_key(descriptive.municipality_table(v, co), ["CD_MUNICIPIO"])
    alfa = mt[(1,)]
    # federal: women 1111 (30) + 2222 (10, last row a woman) over 100 votes incl. blank
    assert alfa["perc_votos_mulheres_fed"] == 40.0
    assert alfa["perc_votos_mulheres_est"] == 0.0
    assert alfa["num_eleitores"] == 120
    assert alfa["perc_votos_mulheres_total"] == round(100 * 40 / 120, 2)
    beta = mt[(2,)]
    assert beta["num_eleitores"] == 0 and beta["perc_votos_mulheres_total"] == 0.0
    # matched on state and code only, so the differently spelled state name still counts
    assert mt[(3,)]["perc_votos_mulheres_fed"] == 100.0


def test_inferential_fanout_and_name_match(tables):
    v, c, _ = tables
    ws = by_key(inferential.women_share_federal(v, c), ["CD_MUNICIPIO", "NM_MUNICIPIO"])
    alfa = ws[(1, "Alfa")]
    # exact gender: ' FEMININO ' is not a woman; key 2222 counted twice (two registry rows)
    assert alfa["total_votos_dep"] == 30 + 2 * 10 + 60
    assert alfa["votos_em_mulheres"] == 10
    table = inferential.comparison_table(v, c)
    assert {r["CD_MUNICIPIO"] for r in table.collect()} == {1}


def test_rankings_and_stats(tables):
    v, _, co = tables
    mt = descriptive.municipality_table(v, co)
    ranks = descriptive.municipality_rankings(mt).collect()
    upper = sorted((r["posicao"], r["CD_MUNICIPIO"]) for r in ranks if r["grupo_lula"] == "mais_50_lula")
    assert [p for p, _ in upper] == list(range(1, len(upper) + 1))
    stats = by_key(descriptive.descriptive_stats(mt), ["grupo"])
    assert stats[("Menos_50%_Lula",)]["n_municipios"] == 0
    assert stats[("Menos_50%_Lula",)]["media_perc_mulheres_total"] is None
    assert stats[("Mais_50%_Lula",)]["n_municipios"] == 3


def test_empty_registry_fails(spark):
    empty = spark.createDataFrame([], CAND_SCHEMA)
    with pytest.raises(descriptive.EmptyRegistryError):
        descriptive.validate_registry(descriptive.candidate_gender_counts(empty))


def test_validation_counts(tables):
    v, _, _ = tables
    checks = by_key(quality.section_votes_validation(v), ["source_file"])
    br = checks[(BR,)]
    assert br["n_sem_votos"] == 1 and br["n_repetidas"] == 1 and br["n_sem_cargo"] == 0


def test_repeat_effect_counts_each_exact_copy_once(spark):
    """Exact copies are removed; rows differing in any column, even only the time, are kept."""
    later = T0 + dt.timedelta(minutes=5)
    votes = [
        # municipality 1: 13 leads only because one row was delivered three times
        vote(BR, 2, 1, "SP", 1, "Alfa", 13, 40), vote(BR, 2, 1, "SP", 1, "Alfa", 13, 40),
        vote(BR, 2, 1, "SP", 1, "Alfa", 13, 40), vote(BR, 2, 1, "SP", 1, "Alfa", 22, 90),
        # municipality 2: same values re-sent later (not an exact copy) and a copied null count
        vote(BR, 2, 1, "SP", 2, "Beta", 13, 30), vote(BR, 2, 1, "SP", 2, "Beta", 13, 30, when=later),
        vote(BR, 2, 1, "SP", 2, "Beta", 22, None), vote(BR, 2, 1, "SP", 2, "Beta", 22, None),
        vote(BR, 2, 1, "SP", 2, "Beta", 22, 10, secao=2),
        # first-round and state-file copies are outside the runoff rows
        vote(BR, 1, 1, "SP", 1, "Alfa", 22, 5), vote(BR, 1, 1, "SP", 1, "Alfa", 22, 5),
        vote("votacao_secao_2022_SP.csv", 1, 6, "SP", 1, "Alfa", 1111, 3),
        vote("votacao_secao_2022_SP.csv", 1, 6, "SP", 1, "Alfa", 1111, 3),
    ]
    v = spark.createDataFrame(votes, VOTE_SCHEMA).repartition(3)
    got = by_key(quality.section_repeat_effect(v), ["CD_MUNICIPIO"])
    alfa, beta = got[(1,)], got[(2,)]
    assert (alfa["votos_lula"], alfa["votos_lula_unicos"], alfa["linhas_repetidas"]) == (120, 40, 2)
    assert alfa["grupo_lula"] == 1 and alfa["grupo_lula_unicos"] == 0 and alfa["muda_grupo"]
    assert (beta["votos_lula"], beta["votos_lula_unicos"]) == (60, 60)
    assert (beta["votos_bolsonaro"], beta["votos_bolsonaro_unicos"], beta["linhas_repetidas"]) == (10, 10, 1)
    assert beta["perc_lula_unicos"] == pytest.approx(100 * 60 / 70) and not beta["muda_grupo"]
    assert quality.exact_copies(v).count() == 2


def test_copies_are_found_from_few_hashes_per_task(spark, monkeypatch):
    """Rows with the same values in other columns share a hash, but are no copies."""
    rows = [vote(BR, 1, 1, "SP", 1, "Alfa", 13, 7, secao=900), vote(BR, 1, None, "SP", 1, "Alfa", 13, 7, pergunta=1, secao=900)]
    rows += [vote(BR, 1, 1, "SP", 1, "Alfa", 13, None, secao=k) for k in [*range(100), 5, 5, 6]]
    materialised, keep = [], quality.reused
    monkeypatch.setattr(tasks, "TASK_ROWS", 10)
    monkeypatch.setattr(quality, "reused", lambda df: materialised.append((df.columns, df.rdd.getNumPartitions())) or keep(df))
    copies = quality.exact_copies(spark.createDataFrame(rows, VOTE_SCHEMA))
    assert [tuple(r) for r in copies.collect()] == [(BR, 3)]
    assert materialised == [(["_h"], 11)]


def test_zone_shares_and_rows_without_zone(spark):
    """A row without a zone counts for its municipality but yields no zone row."""
    from apuracao.plans import breakdowns

    def zoned(zone, number, qt):
        row = list(vote(BR, 2, 1, "SP", 1, "Alfa", number, qt))
        row[9] = zone
        return tuple(row)

    votes = [zoned(1, 13, 60), zoned(1, 22, 40), zoned(2, 13, 10), zoned(2, 22, 30),
             zoned(None, 22, 50), zoned(3, 95, 4)]
    v = spark.createDataFrame(votes, VOTE_SCHEMA).repartition(3)
    got = by_key(breakdowns.runoff_share_by_zone(v), ["NR_ZONA"])
    assert set(got) == {(1,), (2,), (3,)}
    # municipality: 70 for 13 out of 190 valid votes, the zone-less row included
    for r in got.values():
        assert r["perc_lula_municipio"] == pytest.approx(100 * 70 / 190)
        assert r["grupo_lula_municipio"] == 0
    assert got[(1,)]["grupo_lula"] == 1 and got[(1,)]["diverge"]
    assert got[(2,)]["perc_lula"] == pytest.approx(25.0) and not got[(2,)]["diverge"]
    assert got[(3,)]["votos_validos"] == 0 and got[(3,)]["perc_lula"] == 0.0


def test_women_share_by_zone_uses_fanout_and_matches_zones(spark):
    """Deputy votes per zone with the registry fan-out, matched to the zone's runoff row."""
    from apuracao.plans import breakdowns

    sp = "votacao_secao_2022_SP.csv"

    def zoned(file, turno, cargo, zone, number, qt):
        row = list(vote(file, turno, cargo, "SP", 1, "Alfa", number, qt))
        row[9] = zone
        return tuple(row)

    votes = [zoned(BR, 2, 1, 1, 13, 70), zoned(BR, 2, 1, 1, 22, 30),
             zoned(BR, 2, 1, 2, 22, 10),
             zoned(sp, 1, 6, 1, 1111, 10), zoned(sp, 1, 6, 1, 2222, 5),
             zoned(sp, 1, 6, 3, 1111, 4),   # zone 3 has no runoff row: not matched
             zoned(sp, 1, 6, None, 1111, 9)]
    cands = [cand(1, "SP", 6, 1111, "FEMININO"),
             cand(2, "SP", 6, 2222, "MASCULINO"), cand(3, "SP", 6, 2222, "FEMININO")]
    v = spark.createDataFrame(votes, VOTE_SCHEMA)
    c = spark.createDataFrame(cands, CAND_SCHEMA)
    got = by_key(breakdowns.women_share_by_zone(v, c), ["NR_ZONA"])
    assert set(got) == {(1,)}
    z = got[(1,)]
    # 2222 is held by two registry rows, one a woman: its 5 votes count twice in the total
    assert (z["total_votos_dep"], z["votos_em_mulheres"]) == (20, 15)
    assert z["grupo_lula"] == 1 and z["perc_lula"] == pytest.approx(70.0)
