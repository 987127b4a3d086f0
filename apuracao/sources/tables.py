"""Typed Parquet tables of vote rows and the candidate registry.

``section_votes`` holds one row per ballot number per polling section per
office and round; ``candidates`` is the registry; ``vote_file_lines`` the raw
lines of delivered vote files.  Paths are always arguments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apuracao.functions.expressions import stored_order

SECTION_VOTES = "section_votes"
CANDIDATES = "candidates"
VOTE_FILE_LINES = "vote_file_lines"

# Name of the national file: it carries the presidential race; every other
# file is a state file carrying the other offices.
NATIONAL_FILE = "votacao_secao_2022_BR.csv"

# The 27 federative units that deliver a state vote file, in alphabetical order.
STATES = ["AC", "AL", "AM", "AP", "BA", "CE", "DF", "ES", "GO", "MA", "MG", "MS", "MT", "PA",
          "PB", "PE", "PI", "PR", "RJ", "RN", "RO", "RR", "RS", "SC", "SE", "SP", "TO"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


def section_votes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SECTION_VOTES)


def candidates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CANDIDATES)


def candidates_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """The registry with ``src_order``, its position in the table as written.

    Parquet keeps the written row order, and ``_metadata.row_index`` gives a
    row's position in its file, so the order survives any split of the scan.
    """
    df = read_table(spark, folder, CANDIDATES)
    return df.select("*", stored_order().alias("src_order"))


def vote_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, VOTE_FILE_LINES)


def is_national(source_file: str | Column = "source_file") -> Column:
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return c == F.lit(NATIONAL_FILE)
