"""Property tests on random samples (Hypothesis): U against pairwise counting, shares in range."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from apuracao.operators.twosample import comparison
from apuracao.plans import descriptive

SMALL = settings(max_examples=6, deadline=None,
                 suppress_health_check=[HealthCheck.function_scoped_fixture])


def pairwise_u(a, b):
    return sum(1.0 if x > y else 0.5 if x == y else 0.0 for x in a for y in b)


@SMALL
@given(st.lists(st.integers(0, 6), min_size=1, max_size=25),
       st.lists(st.integers(0, 6), min_size=1, max_size=25))
def test_u_matches_pairwise_count(spark, a, b):
    rows = [(float(v), 1) for v in a] + [(float(v), 0) for v in b]
    df = spark.createDataFrame(rows, "x double, g int").repartition(3)
    r = comparison(df, [], "g", "x").first()
    assert r["u"] == pairwise_u(a, b)
    assert r["p_u"] is None or 0.0 <= r["p_u"] <= 1.0


@SMALL
@given(st.lists(st.tuples(st.sampled_from([13, 22, 95, 96]), st.integers(0, 500)),
                min_size=1, max_size=30))
def test_runoff_share_in_range(spark, votes):
    rows = [("votacao_secao_2022_BR.csv", None, 2022, 2, 1, None, "SP", 1 + i % 3, f"M{i % 3}",
             1, 1, n, "X", q) for i, (n, q) in enumerate(votes)]
    schema = ("source_file string, dt_geracao timestamp, ano_eleicao int, nr_turno tinyint, "
              "cd_cargo tinyint, cd_cargo_pergunta tinyint, sg_uf string, cd_municipio bigint, "
              "nm_municipio string, nr_zona int, nr_secao int, nr_votavel int, nm_votavel string, "
              "qt_votos int")
    out = descriptive.runoff_share_rounded(spark.createDataFrame(rows, schema)).collect()
    for r in out:
        assert r["total_validos_pres"] == r["votos_lula"] + r["votos_bolsonaro"]
        if r["perc_lula"] is None:
            assert r["total_validos_pres"] == 0 and r["grupo_lula"] == "mais_50_lula"
        else:
            assert 0.0 <= r["perc_lula"] <= 100.0
    assert sum(r["votos_lula"] for r in out) == sum(q for n, q in votes if n == 13)


@SMALL
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(1, 2), st.sampled_from([13, 22, 95]),
                          st.one_of(st.none(), st.integers(0, 40)), st.integers(1, 3)),
                min_size=1, max_size=25))
def test_copy_free_totals_match_distinct_rows(spark, picks):
    """Random rows, each delivered 1 to 3 times; removing copies equals summing the distinct rows."""
    from apuracao.plans import quality

    schema = ("source_file string, dt_geracao timestamp, ano_eleicao int, nr_turno tinyint, "
              "cd_cargo tinyint, cd_cargo_pergunta tinyint, sg_uf string, cd_municipio bigint, "
              "nm_municipio string, nr_zona int, nr_secao int, nr_votavel int, nm_votavel string, "
              "qt_votos int")
    rows = []
    for mun, secao, number, qt, times in picks:
        row = ("votacao_secao_2022_BR.csv", None, 2022, 2, 1, None, "SP", mun, f"M{mun}",
               1, secao, number, "X", qt)
        rows.extend([row] * times)
    out = quality.section_repeat_effect(spark.createDataFrame(rows, schema).repartition(4)).collect()
    distinct = set(rows)
    for r in out:
        mine = [x for x in distinct if x[7] == r["CD_MUNICIPIO"]]
        for number, col in ((13, "votos_lula_unicos"), (22, "votos_bolsonaro_unicos")):
            assert r[col] == sum(x[13] or 0 for x in mine if x[11] == number)
        assert r["linhas_repetidas"] == sum(1 for x in rows if x[7] == r["CD_MUNICIPIO"]) - len(mine)
        assert 0.0 <= r["perc_lula_unicos"] <= 100.0
    assert {r["CD_MUNICIPIO"] for r in out} == {x[7] for x in rows}
