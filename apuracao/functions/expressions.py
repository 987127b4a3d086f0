"""Column expressions shared by the analyses.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's ``str.strip()`` removes: Unicode white space plus the
# information separators U+001C..U+001F, which Java's ``\s`` does not cover.
_STRIP_CLASS = r"[\s\x1c-\x1f]"
_STRIP_PATTERN = r"(?U)^" + _STRIP_CLASS + r"+|" + _STRIP_CLASS + r"+$"


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def office(question: str = "cd_cargo_pergunta", code: str = "cd_cargo") -> Column:
    """Office of a vote row: the newer question column when present, else the office code."""
    return F.coalesce(F.col(question), F.col(code))


def votes(c: str = "qt_votos") -> Column:
    """Vote count where a missing count adds nothing."""
    return F.coalesce(F.col(c), F.lit(0))


def sum_votes(c: str | Column = "qt_votos") -> Column:
    """Sum of votes as ``bigint``; an all-missing or empty group sums to 0."""
    return F.coalesce(F.sum(col_or(c)).cast("bigint"), F.lit(0).cast("bigint"))


def sum_votes_where(predicate: Column, c: str | Column = "qt_votos") -> Column:
    """Votes of the rows matching ``predicate``, 0 when none."""
    return sum_votes(F.when(predicate, col_or(c)))


def percent(part: str | Column, total: str | Column) -> Column:
    """``100 * part / total``; NULL when the total is 0."""
    return F.try_divide(F.lit(100.0) * col_or(part).cast("double"), col_or(total).cast("double"))


def percent_or_zero(part: str | Column, total: str | Column) -> Column:
    """Like :func:`percent`, but 0.0 unless the total is positive."""
    total_c = col_or(total)
    return F.when(total_c > 0, F.lit(100.0) * col_or(part).cast("double") / total_c.cast("double")) \
        .otherwise(F.lit(0.0))


def round_half_even(x: str | Column, places: int = 2) -> Column:
    """Scale, round half to even, unscale: the rounding NumPy applies to floats."""
    scale = float(10 ** places)
    return F.rint(col_or(x) * F.lit(scale)) / F.lit(scale)


def threshold_label(x: str | Column, cut: float, low: str, high: str) -> Column:
    """``low`` strictly below ``cut``; ``high`` otherwise, including NULL."""
    return F.when(col_or(x) < F.lit(cut), F.lit(low)).otherwise(F.lit(high))


def threshold_flag(x: str | Column, cut: float) -> Column:
    """1 strictly above ``cut``, otherwise 0 (NULL gives 0)."""
    return F.when(col_or(x) > F.lit(cut), F.lit(1)).otherwise(F.lit(0))


def python_strip(x: str | Column) -> Column:
    """Removes outer white space exactly as Python's ``str.strip()`` does."""
    return F.regexp_replace(col_or(x), F.lit(_STRIP_PATTERN), F.lit(""))


def flag_equals(x: str | Column, value: str) -> Column:
    """1 when the text equals ``value`` exactly (case-sensitive), else 0; NULL gives 0."""
    return col_or(x).eqNullSafe(F.lit(value)).cast("int")


def flag_equals_stripped(x: str | Column, value: str) -> Column:
    """1 when the text, stripped of outer white space, equals ``value``; else 0."""
    return python_strip(x).eqNullSafe(F.lit(value)).cast("int")


def file_name_token(path: str | Column) -> Column:
    """Text after the last ``_`` of a file name, without a final ``.csv``."""
    name = F.regexp_extract(col_or(path), r"([^/]*)$", 1)
    token = F.regexp_extract(name, r"([^_]*)$", 1)
    return F.regexp_replace(token, r"\.csv$", "")


def stored_order() -> Column:
    """Position of a row in its Parquet table as written: file path, then row index."""
    return F.struct(F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.row_index").alias("row"))
