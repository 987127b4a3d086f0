"""Column operators and the generic delimited-file reader. Rows are made up for the test."""

from __future__ import annotations

import os

import pytest

from apuracao.operators.columns import add_missing_columns, distinct_values, pivot_mean, pivot_sum
from apuracao.sources.csv_files import scan_csv, scan_csv_glob


def test_missing_columns_get_their_default(spark):
    df = spark.createDataFrame([(1,)], "NR_TURNO int")
    assert add_missing_columns(df, {"votos_lula": 0}).first()["votos_lula"] == 0


def test_pivots_and_distinct(spark):
    df = spark.createDataFrame([("a", 13, 5), ("a", 13, 7), ("a", 22, 1), ("b", 22, 4)],
                               "k string, n int, v int")
    s = {r["k"]: r for r in pivot_sum(df, ["k"], "n", "v").collect()}
    assert (s["a"]["13"], s["a"]["22"], s["b"]["13"]) == (12, 1, 0)
    m = {r["k"]: r for r in pivot_mean(df, ["k"], "n", "v", [13, 22]).collect()}
    assert m["a"]["13"] == 6.0 and m["b"]["13"] == 0.0
    order = spark.createDataFrame([("z", 1), ("a", 2), ("z", 3)], "c string, o int")
    assert [r[0] for r in distinct_values(order, "c", "o").collect()] == ["z", "a"]
    assert [r[0] for r in distinct_values(order, "c").collect()] == ["a", "z"]


def test_scan_csv_by_name(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "files")
    os.makedirs(folder)
    with open(os.path.join(folder, "votacao_secao_2022_AC.csv"), "w", encoding="latin-1") as f:
        f.write('"QTVOTOS";"SGUF";"NMMUNICIPIO"\n"5";"AC";"Água"\n"x";"AC";"Beta"\n')
    with open(os.path.join(folder, "votacao_secao_2022_BR.csv"), "w", encoding="latin-1") as f:
        f.write('"QT_VOTOS";"SG_UF";"NM_MUNICIPIO"\n"1";"SP";"Gama"\n')
    df = scan_csv_glob(spark, folder, "votacao_secao_2022_*.csv", exclude_suffix="BR.csv",
                       columns=["SG_UF", "NM_MUNICIPIO", "QT_VOTOS"])
    rows = sorted((r["NM_MUNICIPIO"], r["QT_VOTOS"]) for r in df.collect())
    assert rows == [("Beta", "x"), ("Água", "5")]
    typed = {"types": {"QT_VOTOS": "int"}}
    assert scan_csv(spark, os.path.join(folder, "votacao_secao_2022_BR.csv"), **typed).first()["QT_VOTOS"] == 1
    with pytest.raises(Exception, match="QT_VOTOS is not of type int: x"):
        scan_csv(spark, os.path.join(folder, "votacao_secao_2022_AC.csv"), **typed).collect()
    with pytest.raises(KeyError):
        scan_csv(spark, os.path.join(folder, "votacao_secao_2022_AC.csv"), columns=["NR_TURNO"])


def test_optional_filter_and_cast(spark):
    from apuracao.operators.columns import cast_if_present, where_equal
    with_round = spark.createDataFrame([(6, 1), (6, 2), (7, 1)], "cd_cargo int, nr_turno int")
    without = spark.createDataFrame([(6,), (7,)], "cd_cargo int")
    assert where_equal(with_round, {"cd_cargo": 6}, {"nr_turno": 1}).count() == 1
    assert where_equal(without, {"cd_cargo": 6}, {"nr_turno": 1}).count() == 1
    assert dict(cast_if_present(without, "cd_cargo").dtypes)["cd_cargo"] == "string"
    assert cast_if_present(without, "nr_turno").columns == ["cd_cargo"]
