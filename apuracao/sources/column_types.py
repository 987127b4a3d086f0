"""Types of delivered columns, found from all their values.

Each value is an integer, another number or text.  A column's type is the widest
of its values, a maximum, so one pass types every column of every file and the
result doesn't depend on how the files are split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apuracao.operators.lookup import sized_broadcast
from apuracao.sources.delivered import split_fields

# Values that mean "missing", besides an empty field.
MISSING = ["#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
           "NULL", "NaN", "None", "n/a", "nan", "null"]
TYPES = ["bigint", "double", "string"]
INTEGER = r"\A[+-]?[0-9]+\z"
NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def present(value: Column) -> Column:
    """``value``, or null where it means "missing"."""
    return F.when(~value.isin("", *MISSING), value)


def _width(value: Column) -> Column:
    """Place in ``TYPES`` of the narrowest type that holds ``value``; null for a missing one."""
    return F.when(value.isNull(), F.lit(None)) \
        .when(value.rlike(INTEGER) & value.try_cast("bigint").isNotNull(), 1) \
        .when(value.rlike(NUMBER), 2).otherwise(3)


def _headers(lines: DataFrame) -> DataFrame:
    return lines.where("line_no = 1").select("source_file", split_fields(F.col("line")).alias("names")) \
        .dropDuplicates(["source_file"])


def column_types(lines: DataFrame) -> DataFrame:
    """Type and number of values of every column of every file.

    ``lines`` has ``source_file``, ``line_no`` (1 is the header) and ``line``,
    with double-quoted fields between semicolons.  Returns ``source_file``,
    ``posicao`` (from 1), ``coluna``, ``tipo`` (bigint, double, string, or null
    without any value), ``n_valores`` and ``n_ausentes``.  A field is missing
    if it is empty, says so (``MISSING``) or isn't there.  Empty lines don't
    count; a file without a header has no columns.
    """
    headers = _headers(lines)
    # Lines of a file differ little in their values' kinds, so they are counted by those first.
    values = lines.where("line_no > 1 and line <> ''").select("source_file", split_fields(F.col("line")).alias("fields")) \
        .join(sized_broadcast(headers.select("source_file", F.size("names").alias("size"))), "source_file") \
        .select("source_file", F.transform(F.transform(
            F.sequence(F.lit(0), F.col("size") - 1), lambda k: present(F.get("fields", k))), _width).alias("widths")) \
        .groupBy("source_file", "widths").agg(F.count(F.lit(1)).alias("lines")) \
        .select("source_file", "lines", F.posexplode("widths").alias("at", "width"))
    found = values.groupBy("source_file", "at").agg(
        F.max("width").alias("width"), F.sum(F.when(F.col("width").isNotNull(), F.col("lines"))).alias("n_valores"),
        F.sum(F.when(F.col("width").isNull(), F.col("lines"))).alias("n_ausentes"))
    columns = headers.select("source_file", F.posexplode("names").alias("at", "coluna"))
    return columns.join(found, ["source_file", "at"], "left").select(
        "source_file", (F.col("at") + 1).alias("posicao"), "coluna",
        F.get(F.array(*map(F.lit, TYPES)), F.col("width") - 1).alias("tipo"),
        F.coalesce("n_valores", F.lit(0)).alias("n_valores"), F.coalesce("n_ausentes", F.lit(0)).alias("n_ausentes"))


def write_typed_tables(lines: DataFrame, types: DataFrame, folder: str) -> list[str]:
    """Writes the files' rows with the types found, one Parquet table for all files of one layout.

    A layout is a header with its types.  Missing values become null; a column
    without values is text, and so is every column after the first of its name,
    which gets its position as a suffix.  Returns the tables' paths.
    """
    layouts = types.groupBy("source_file").agg(F.array_sort(F.collect_list(F.struct("posicao", "coluna", "tipo"))).alias("layout"))
    layouts = layouts.withColumn("layout_id", F.sha2(F.to_json("layout"), 256))
    # The lines are read once, apart by layout.
    lines.where("line_no > 1 and line <> ''").join(
        sized_broadcast(layouts.select("source_file", "layout_id")), "source_file") \
        .select("source_file", "line_no", "line", "layout_id").write.partitionBy("layout_id").parquet(f"{folder}/lines")
    data = lines.sparkSession.read.schema("source_file string, line_no bigint, line string, layout_id string") \
        .parquet(f"{folder}/lines")
    # A column of its own, so that each line is split once and not once per column.
    data, paths = data.select("source_file", "line_no", "layout_id", split_fields(F.col("line")).alias("_fields")), []
    for row in layouts.groupBy("layout_id").agg(F.any_value("layout").alias("layout")).toLocalIterator():
        taken, columns = {"source_file", "line_no"}, []
        for position, name, kind in row["layout"]:
            name = name if name.lower() not in taken else f"{name}_{position}"
            taken.add(name.lower())
            columns.append(present(F.get("_fields", F.lit(position - 1))).cast(kind or "string").alias(name))
        paths.append(f"{folder}/{row['layout_id'][:16]}")
        data.where(F.col("layout_id") == row["layout_id"]).select("source_file", "line_no", *columns) \
            .write.parquet(paths[-1])
    return paths
