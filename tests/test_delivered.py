"""Reading delivered vote files: header spellings, column order, bad and missing files.

The files are written by the test itself; every value in them is made up.
"""

from __future__ import annotations

import os

import pytest

from apuracao.plans import files
from apuracao.sources import column_types, delivered

STD = ["NR_TURNO", "SG_UF", "CD_MUNICIPIO", "NM_MUNICIPIO", "NR_ZONA", "NR_SECAO", "CD_CARGO",
       "NR_VOTAVEL", "QT_VOTOS"]


def write(root, batch, code, header, rows):
    folder = os.path.join(root, batch)
    os.makedirs(folder, exist_ok=True)
    lines = [";".join(f'"{h}"' for h in header)] + [";".join(f'"{v}"' for v in r) for r in rows]
    with open(os.path.join(folder, f"votacao_secao_2022_{code}.csv"), "w", encoding="latin-1") as f:
        f.write("\n".join(lines) + "\n")


@pytest.fixture()
def delivery(scratch_dir):
    root = os.path.join(scratch_dir, "entregas")
    write(root, "b1", "BR", STD, [[2, "AC", 10, "Água", 1, 1, 1, 13, 5],
                                 [2, "AC", 10, "Água", 1, 1, 1, 22, 7]])
    # names without underscores and another order
    write(root, "b1", "AC", ["QTVOTOS", "NRVOTAVEL", "CDCARGO", "NRSECAO", "NRZONA", "NMMUNICIPIO",
                             "CDMUNICIPIO", "SGUF", "NRTURNO"],
          [[4, 1111, 6, 1, 1, "Água", 10, "AC", 1], [6, 95, 6, 1, 1, "Água", 10, "AC", 1]])
    # the newer office column wins over a disagreeing CD_CARGO
    write(root, "b1", "AL", STD + ["CD_CARGO_PERGUNTA"],
          [[1, "AL", 20, "Beta", 1, 1, 3, 2222, 9, 6]])
    # a vote count that is not an integer: the whole file is dropped
    write(root, "b1", "AM", STD, [[1, "AM", 30, "Gama", 1, 1, 6, 3333, 4],
                                 [1, "AM", 30, "Gama", 1, 1, 6, 3334, "1.5"]])
    # header only
    write(root, "b1", "AP", STD, [])
    return root


def test_ingest_maps_headers_and_drops_bad_files(spark, delivery):
    rows = files.vote_files_ingest(spark, delivery).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["source_file"], []).append(r)
    assert set(by_file) == {"b1/votacao_secao_2022_BR.csv", "b1/votacao_secao_2022_AC.csv",
                            "b1/votacao_secao_2022_AL.csv"}
    ac = sorted(by_file["b1/votacao_secao_2022_AC.csv"], key=lambda r: r["line_no"])
    assert [r["line_no"] for r in ac] == [2, 3]
    assert ac[0]["QT_VOTOS"] == 4 and ac[0]["NR_VOTAVEL"] == 1111 and ac[0]["NM_MUNICIPIO"] == "Água"
    assert by_file["b1/votacao_secao_2022_AL.csv"][0]["CD_CARGO"] == 6
    dropped = [r[0] for r in files.dropped_files(spark, delivery).collect()]
    assert dropped == ["b1/votacao_secao_2022_AM.csv"]


def test_file_status(spark, delivery):
    status = {r["SG_UF"]: (r["status"], r["n_linhas_agregadas"])
              for r in files.vote_file_status(spark, delivery).collect()}
    assert status["AC"] == ("ok", 2)
    assert status["AL"] == ("ok", 1)
    assert status["AM"] == ("error", 0)
    assert status["AP"] == ("no data", 0)
    assert status["TO"] == ("not found", 0)
    assert len(status) == 27


def test_line_numbers_survive_many_splits(spark, scratch_dir):
    root = os.path.join(scratch_dir, "big")
    rows = [[1, "SP", 9000, "Delta", 1, i, 6, 1000 + i, i] for i in range(20000)]
    write(root, "b1", "SP", STD, rows)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        lines = delivered.read_lines(spark, delivered.delivered_paths(spark, root))
        got = {r["line_no"]: r["line"] for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(got) == list(range(1, 20002))
    assert got[2].split(";")[5] == '"0"' and got[20001].split(";")[5] == '"19999"'


def test_no_line_is_lost_when_the_number_of_cores_changes(spark, scratch_dir):
    root = os.path.join(scratch_dir, "grown")
    write(root, "b1", "SP", STD, [[1, "SP", 9000, "Delta", 1, i, 6, 1000 + i, i] for i in range(50000)])
    spark.conf.set("spark.sql.files.minPartitionNum", "4")
    try:
        rows = files.vote_files_ingest(spark, root)
        spark.conf.set("spark.sql.files.minPartitionNum", "7")
        got = sorted((r["line_no"], r["QT_VOTOS"]) for r in rows.collect())
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert got == [(i + 2, i) for i in range(50000)]


def test_typed_rows_are_written_by_state_with_a_list_of_dropped_files(spark, delivery, scratch_dir):
    out = os.path.join(scratch_dir, "typed")
    rows = files.vote_files_ingest(spark, delivery, out)
    assert rows.count() == 5 and os.path.isdir(os.path.join(out, "SG_UF=AL"))
    assert [r[0] for r in spark.read.parquet(out + "-dropped").collect()] == ["b1/votacao_secao_2022_AM.csv"]


def test_a_blank_line_drops_the_whole_file(spark, scratch_dir):
    root = os.path.join(scratch_dir, "blank")
    row = [1, "AC", 10, "Água", 1, 1, 6, 1111, 4]
    write(root, "b1", "AC", STD, [row, row])
    write(root, "b1", "AL", STD, [row])
    path = os.path.join(root, "b1", "votacao_secao_2022_AC.csv")
    with open(path, encoding="latin-1") as f:
        lines = f.read().split("\n")
    with open(path, "w", encoding="latin-1") as f:
        f.write("\n".join([*lines[:2], "", *lines[2:]]))
    found = {(r["source_file"][-6:-4], r["line_no"]): r["line"]
             for r in delivered.read_lines(spark, delivered.delivered_paths(spark, root)).collect()}
    assert found["AC", 3] == "" and found["AC", 4] == found["AC", 2] and len(found) == 6
    assert [r["source_file"][-6:-4] for r in files.vote_files_ingest(spark, root).collect()] == ["AL"]
    assert [r[0][-6:-4] for r in files.dropped_files(spark, root).collect()] == ["AC"]


REGISTRY = "nr_turno int, sg_uf string, cd_cargo int, nr_candidato int, ds_genero string, src_order bigint"


def test_strict_reading_takes_or_leaves_whole_folders(spark, scratch_dir, caplog):
    root, out = os.path.join(scratch_dir, "strict"), os.path.join(scratch_dir, "out")
    national, state = [2, "AC", 10, "Água", 1, 1, 1, 13, 5], [1, "AC", 10, "Água", 1, 1, 6, 1111, 4]
    for batch in ("good", "bad", "misnamed"):
        write(root, batch, "BR", STD, [national])
        write(root, batch, "AC", STD, [state, state])
    write(root, "bad", "AL", STD, [[*state[:-1], "1.5"]])
    write(root, "misnamed", "AL", ["NRTURNO", *STD[1:]], [state])
    write(root, "incomplete", "AC", STD, [state])
    write(root, "hollow", "BR", STD, [national])
    open(os.path.join(root, "hollow", "votacao_secao_2022_AC.csv"), "w").close()
    registry = spark.createDataFrame([(1, "AC", 6, 1111, "FEMININO", 1)], REGISTRY)
    rows = files.descriptive_report_from_files(spark, root, registry, out).collect()
    assert [(r["SG_UF"], r["num_eleitores"], r["perc_votos_mulheres_fed"]) for r in rows] == [("AC", 8, 100.0)]
    reasons = dict(r.getMessage().split(" rejected: ") for r in caplog.records if " rejected: " in r.getMessage())
    assert reasons == {
        "bad": "bad/votacao_secao_2022_AL.csv: line 2: QT_VOTOS is no integer: 1.5",
        "misnamed": "misnamed/votacao_secao_2022_AL.csv: line 1: NR_TURNO is missing",
        "incomplete": "there is no national file", "hollow": "hollow/votacao_secao_2022_AC.csv: the file is empty"}


def test_no_accepted_folder_writes_nothing(spark, delivery, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    found = files.descriptive_report_from_files(spark, delivery, spark.createDataFrame([], REGISTRY), out)
    assert found.count() == 0 and not os.path.exists(out)


def test_types_come_from_all_values(spark, scratch_dir):
    values = {"whole": ["1", "-2", "NA", "9223372036854775807"], "large": ["1", "9223372036854775808", "", "2"],
              "number": ["1.", "2e3", "nan", "-.5"], "text": ["1", "2", "3", "x"], "none": ["", "NULL", "n/a", "NaN"]}
    rows = [("b/f.csv", 1, ";".join(f'"{c}"' for c in values)), ("b/f.csv", 7, ""), ("b/headless.csv", 2, '"1"')]
    rows += [("b/f.csv", k + 2, ";".join(f'"{v[k]}"' for v in values.values())) for k in range(4)]
    rows += [("b/f.csv", 8, '"5"'), ("b/empty.csv", 1, '"a";"a"')]
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    expected = [("b/empty.csv", 1, "a", None, 0, 0), ("b/empty.csv", 2, "a", None, 0, 0),
                ("b/f.csv", 1, "whole", "bigint", 4, 1), ("b/f.csv", 2, "large", "double", 3, 2),
                ("b/f.csv", 3, "number", "double", 3, 2), ("b/f.csv", 4, "text", "string", 4, 1),
                ("b/f.csv", 5, "none", None, 0, 5)]
    for parts in (1, 5):
        types = column_types.column_types(lines.repartition(parts))
        assert sorted(map(tuple, types.collect())) == expected
    tables = [spark.read.parquet(p) for p in column_types.write_typed_tables(lines, types, f"{scratch_dir}/typed")]
    table = next(t for t in tables if "whole" in t.columns)
    assert [tuple(r)[1:] for r in table.orderBy("line_no").collect()] == [
        (2, 1, 1.0, 1.0, "1", None), (3, -2, 2.0 ** 63, 2000.0, "2", None), (4, None, None, None, "3", None),
        (5, 2 ** 63 - 1, 2.0, -0.5, "x", None), (8, 5, None, None, None, None)]
