"""Delivered vote files: ``;``-separated, double-quoted, Latin-1 text with a header.

Layout: ``<root>/<batch>/votacao_secao_2022_<UF or BR>.csv``.  Header layouts
differ between files (standard names, names without underscores, an added
``CD_CARGO_PERGUNTA``, another column order), so columns are resolved by
header name per file, never by position.

Reading plan: one scan of the text, whatever the number of files.

1. every file is read as lines, blank ones included, and written to Parquet with
   its file, split and order.  Spark chooses splits anew whenever it reads the
   text, by the cores it has at that time, so everything else comes from this
   one copy.  An aggregate gives one row per file split: its line count, first
   row id and first line.  It numbers every line, and the first line of each
   file's first split is the file's header;
2. the headers become one row per file with the position of every standard
   column (broadcast after a size check); each data line picks its fields by
   those positions, and all lines are parsed once, into a typed copy;
3. files where a required integer field does not parse are listed from the typed
   copy, and whatever uses the other files' rows reads them there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apuracao.operators.lookup import sized_broadcast
from apuracao.sources.sinks import list_dirs, new_output_dir, path_exists
from apuracao.sources.tables import STATES

FILE_PREFIX = "votacao_secao_2022_"
NATIONAL_CODE = "BR"

# Standard header names of a vote file, in their usual order.
STANDARD_COLUMNS = ["DT_GERACAO", "HH_GERACAO", "ANO_ELEICAO", "NR_TURNO", "SG_UF",
                    "CD_MUNICIPIO", "NM_MUNICIPIO", "NR_ZONA", "NR_SECAO", "CD_CARGO",
                    "CD_CARGO_PERGUNTA", "DS_CARGO", "DS_CARGO_PERGUNTA", "NR_VOTAVEL",
                    "NM_VOTAVEL", "QT_VOTOS"]

# Columns every kept row carries, with their types; the integer ones must parse.
TYPED_COLUMNS = {"NR_TURNO": "int", "CD_CARGO": "int", "SG_UF": "string",
                 "CD_MUNICIPIO": "bigint", "NM_MUNICIPIO": "string", "NR_ZONA": "int",
                 "NR_SECAO": "int", "NR_VOTAVEL": "int", "QT_VOTOS": "int"}
INTEGER_COLUMNS = [c for c, t in TYPED_COLUMNS.items() if t != "string"]


def file_name(code: str) -> str:
    return f"{FILE_PREFIX}{code}.csv"


def delivered_paths(spark: SparkSession, root: str, codes: list[str] | None = None) -> list[str]:
    """Existing ``<root>/<batch>/votacao_secao_2022_<code>.csv`` paths (BR and states)."""
    codes = codes or [NATIONAL_CODE] + STATES
    root = root.rstrip("/")
    out = []
    for batch in list_dirs(spark, root):
        for code in codes:
            p = f"{root}/{batch}/{file_name(code)}"
            if path_exists(spark, p):
                out.append(p)
    return out


def batches(spark: SparkSession, root: str) -> list[str]:
    return list_dirs(spark, root.rstrip("/"))


def read_delivery(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, DataFrame]:
    """Lines of the given Latin-1 text files, and each file's header line.

    Returns ``(lines, heads)``: ``lines`` is ``(source_file, line_no, line)``
    for every line, ``heads`` is ``(source_file, line)`` for line 1 of every
    file that has one.  ``source_file`` is ``<batch>/<file name>``.  The text is read
    once, into a Parquet copy in the checkpoint folder; line numbers and headers
    come from that copy, so they agree with the lines whatever happens to the
    cluster in between.
    """
    if not paths:
        empty_lines = spark.createDataFrame([], "source_file string, line_no bigint, line string")
        return empty_lines, spark.createDataFrame([], "source_file string, line string")
    # The text reader keeps every physical line and its bytes as they are.
    rows = spark.read.text(paths).select(
        F.decode(F.col("value").cast("binary"), "ISO-8859-1").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_seq"))
    rows = copied(rows, "delivered-lines")
    # Lines of one file split are contiguous within one task, in order.
    splits = rows.groupBy("_path", "_split").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"),
        F.min_by("line", "_seq").alias("_head"))
    earlier = Window.partitionBy("_path").orderBy("_split") \
        .rowsBetween(Window.unboundedPreceding, -1)
    # Names are cut out of the paths here, once per split and not once per line.
    splits = splits.select(F.regexp_extract("_path", r"([^/]+/[^/]+)$", 1).alias("source_file"),
                           "_path", "_split", "_first", "_head",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")) \
        .checkpoint(eager=True)
    heads = splits.where(F.col("_offset") == 0).select("source_file", F.col("_head").alias("line"))
    numbered = rows.join(sized_broadcast(splits.drop("_head")), ["_path", "_split"])
    lines = numbered.select(
        "source_file", (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).alias("line_no"), "line")
    return lines, heads


def copied(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written once as Parquet in the checkpoint folder, for several reads."""
    spark = rows.sparkSession
    folder = new_output_dir(spark, label)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``(source_file, line_no, line)`` for every line of the given Latin-1 text files."""
    return read_delivery(spark, paths)[0]


def split_fields(line: Column) -> Column:
    """Fields of a ``"a";"b";...`` line, taken verbatim between the quotes."""
    inner = F.regexp_replace(line, r'^"|"$', "")
    return F.split(inner, '";"', -1)


# Every accepted spelling of a header: the standard name, with or without underscores.
HEADER_NAMES = {spelling: c for c in STANDARD_COLUMNS for spelling in (c, c.replace("_", ""))}


def _canonical_names() -> Column:
    return F.create_map(*[F.lit(text) for pair in HEADER_NAMES.items() for text in pair])


def header_positions(heads: DataFrame) -> DataFrame:
    """One row per file: ``source_file`` and the 1-based position of each standard column (0 if absent).

    ``heads`` holds ``(source_file, line)`` with each file's header line.
    """
    names = F.transform(split_fields(F.col("line")),
                        lambda x: F.coalesce(F.try_element_at(_canonical_names(), x), x))
    heads = heads.select("source_file", names.alias("_names"))
    return heads.select("source_file", *[F.array_position("_names", F.lit(c)).cast("int").alias(c)
                                         for c in STANDARD_COLUMNS])


def _field(fields: Column, position: Column) -> Column:
    return F.when(position > 0, F.try_element_at(fields, position))


def _split_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their fields in a column of its own, so that each line is split once and not once per field."""
    return lines.where(F.col("line_no") > 1).select("source_file", "line_no", split_fields(F.col("line")).alias("_fields"))


def parse_lines(lines: DataFrame, heads: DataFrame) -> DataFrame:
    """Data lines as text fields by standard name, ``CD_CARGO`` taken from the newer column when present.

    Adds ``_ok``: true when every integer field of the line parses.
    """
    pos = header_positions(heads)
    pos = pos.select("source_file", *[F.col(c).alias("_p_" + c) for c in STANDARD_COLUMNS])
    data, fields = _split_lines(lines).join(sized_broadcast(pos), "source_file"), F.col("_fields")
    text = {c: _field(fields, F.col("_p_" + c)) for c in STANDARD_COLUMNS}
    office = F.when(F.col("_p_CD_CARGO_PERGUNTA") > 0, text["CD_CARGO_PERGUNTA"]) \
        .otherwise(text["CD_CARGO"])
    text["CD_CARGO"] = office
    out = data.select("source_file", "line_no", *[text[c].alias(c) for c in TYPED_COLUMNS])
    ok = F.lit(True)
    for c in INTEGER_COLUMNS:
        ok = ok & F.expr(f"try_cast({c} AS {TYPED_COLUMNS[c]})").isNotNull()
    return out.withColumn("_ok", ok)


def typed(parsed: DataFrame) -> DataFrame:
    return parsed.select("source_file", "line_no", *[
        F.col(c) if t == "string" else F.expr(f"try_cast({c} AS {t})").alias(c)
        for c, t in TYPED_COLUMNS.items()], "_ok")


def bad_files(parsed: DataFrame) -> DataFrame:
    """Files with at least one line whose integer fields do not all parse."""
    return parsed.where(~F.col("_ok")).select("source_file").distinct()


def ingest(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Typed rows of every kept file, and the list of files dropped whole."""
    lines, heads = read_delivery(spark, delivered_paths(spark, root))
    # Parsing a line takes far longer than reading its few typed values again.
    rows = copied(typed(parse_lines(lines, heads)), "parsed-rows")
    dropped = bad_files(rows).checkpoint(eager=True)
    return rows.drop("_ok").join(sized_broadcast(dropped), "source_file", "left_anti"), dropped


def write_typed(rows: DataFrame, path: str) -> None:
    """Writes the typed rows as Parquet partitioned by state."""
    rows.write.mode("overwrite").partitionBy("SG_UF").parquet(path)


def as_section_votes(rows: DataFrame) -> DataFrame:
    """Typed file rows in the column layout of the ``section_votes`` table.

    ``source_file`` becomes the bare file name, so the national file keeps its
    name; the office is already resolved into ``cd_cargo``.
    """
    return rows.select(
        F.regexp_extract("source_file", r"([^/]+)$", 1).alias("source_file"),
        F.col("NR_TURNO").cast("tinyint").alias("nr_turno"),
        F.col("CD_CARGO").cast("tinyint").alias("cd_cargo"),
        F.lit(None).cast("tinyint").alias("cd_cargo_pergunta"),
        F.col("SG_UF").alias("sg_uf"), F.col("CD_MUNICIPIO").alias("cd_municipio"),
        F.col("NM_MUNICIPIO").alias("nm_municipio"), F.col("NR_ZONA").alias("nr_zona"),
        F.col("NR_SECAO").alias("nr_secao"), F.col("NR_VOTAVEL").alias("nr_votavel"),
        F.col("QT_VOTOS").alias("qt_votos"))


def pattern_paths(spark: SparkSession, root: str) -> list[str]:
    """Every ``<root>/<batch>/votacao_secao_2022_*.csv``, whatever its code."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/*/{FILE_PREFIX}*.csv")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(str(s.getPath().toString()) for s in found)


def strict_rows(lines: DataFrame, heads: DataFrame) -> DataFrame:
    """Data lines of files with the exact standard names, in the column layout of ``section_votes``.

    The office is ``CD_CARGO``, also where a file has ``CD_CARGO_PERGUNTA``.
    """
    names = ["NR_TURNO", "CD_CARGO", "SG_UF", "CD_MUNICIPIO", "NM_MUNICIPIO", "NR_VOTAVEL", "QT_VOTOS"]
    heads = heads.select("source_file", split_fields(F.col("line")).alias("_names"))
    positions = heads.select("source_file", *[
        F.array_position("_names", F.lit(c)).cast("int").alias("_p_" + c) for c in names])
    data, fields = _split_lines(lines).join(sized_broadcast(positions), "source_file"), F.col("_fields")
    text = {c: _field(fields, F.col("_p_" + c)) for c in names}
    return data.select(
        F.regexp_extract("source_file", r"([^/]+)$", 1).alias("source_file"),
        text["NR_TURNO"].try_cast("tinyint").alias("nr_turno"),
        text["CD_CARGO"].try_cast("tinyint").alias("cd_cargo"),
        F.lit(None).cast("tinyint").alias("cd_cargo_pergunta"),
        text["SG_UF"].alias("sg_uf"), text["CD_MUNICIPIO"].try_cast("bigint").alias("cd_municipio"),
        text["NM_MUNICIPIO"].alias("nm_municipio"),
        F.lit(None).cast("int").alias("nr_zona"), F.lit(None).cast("int").alias("nr_secao"),
        text["NR_VOTAVEL"].try_cast("int").alias("nr_votavel"), text["QT_VOTOS"].try_cast("int").alias("qt_votos"))
