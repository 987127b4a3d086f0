"""Which vote rows and registry rows each analysis reads.

The election codes live here and nowhere else: office 1 is the president,
6 the federal deputy, 7 the state deputy; ballot numbers 13 and 22 are the
two second-round finalists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apuracao.functions.expressions import office
from apuracao.sources.tables import NATIONAL_FILE

PRESIDENT = 1
FEDERAL_DEPUTY = 6
STATE_DEPUTY = 7
DEPUTY_OFFICES = (FEDERAL_DEPUTY, STATE_DEPUTY)
FINALIST_A = 13
FINALIST_B = 22
WOMAN = "FEMININO"

MUNICIPALITY = ["SG_UF", "CD_MUNICIPIO", "NM_MUNICIPIO"]


def presidential_rows_condition(rounds: tuple[int, ...] = (2,)) -> Column:
    """True for national-file rows of the presidential race in the given rounds."""
    return ((F.col("source_file") == F.lit(NATIONAL_FILE)) & F.col("nr_turno").isin(*rounds)
            & (office() == PRESIDENT))


def presidential_rows(votes: DataFrame, rounds: tuple[int, ...] = (2,)) -> DataFrame:
    """National-file rows of the presidential race in the given rounds."""
    return votes.where(presidential_rows_condition(rounds))


def state_rows_condition(offices: tuple[int, ...], round_: int = 1) -> Column:
    """True for state-file rows (every file but the national one) of the given offices."""
    return ((F.col("source_file") != F.lit(NATIONAL_FILE)) & (F.col("nr_turno") == round_)
            & office().isin(*offices))


def state_rows(votes: DataFrame, offices: tuple[int, ...], round_: int = 1) -> DataFrame:
    """State-file rows (every file but the national one) of the given offices."""
    return votes.where(state_rows_condition(offices, round_))


def first_round_deputies(cands: DataFrame, offices: tuple[int, ...] = DEPUTY_OFFICES) -> DataFrame:
    """Registry rows of first-round deputy candidacies."""
    return cands.where((F.col("nr_turno") == 1) & F.col("cd_cargo").isin(*offices))


def municipality_cols() -> list[Column]:
    return [F.col("sg_uf").alias("SG_UF"), F.col("cd_municipio").alias("CD_MUNICIPIO"),
            F.col("nm_municipio").alias("NM_MUNICIPIO")]


def drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Grouping drops rows whose key has a missing part."""
    return df.dropna(subset=keys)
