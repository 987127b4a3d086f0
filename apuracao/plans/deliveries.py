"""Vote rows across deliveries: the current table, gaps between offices and values a strict read refuses.

Corrected files are delivered beside the rows they replace, so the delivered
rows hold superseded values and copies.  ``current_votes`` keeps one row per
section, office and ballot number; the other jobs look for what is missing or
malformed.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apuracao.functions.expressions import office
from apuracao.operators.lookup import sized_broadcast
from apuracao.operators.reuse import reused
from apuracao.operators.tasks import TASK_ROWS, small_scans
from apuracao.plans.selection import PRESIDENT

VOTE_IDENTITY = ["source_file", "NR_TURNO", "CD_CARGO", "SG_UF", "CD_MUNICIPIO", "NR_ZONA", "NR_SECAO", "NR_VOTAVEL"]
SECTION = ["SG_UF", "CD_MUNICIPIO", "NR_ZONA", "NR_SECAO"]
# Abroad, only the president is elected.
ABROAD = "ZZ"
# Office codes per column; the Federal District elects district deputies (8) instead of state deputies (7).
OFFICES = {"presidente": [PRESIDENT], "governador": [3], "senador": [5], "dep_federal": [6], "dep_estadual": [7, 8]}

INTEGER_HEADERS = ["NR_TURNO", "CD_CARGO", "CD_MUNICIPIO", "NR_VOTAVEL", "QT_VOTOS"]
STRICT_HEADERS = [*INTEGER_HEADERS, "SG_UF", "NM_MUNICIPIO"]


def delivered_votes(votes_df: DataFrame) -> DataFrame:
    """Delivered rows with the columns of the current table."""
    return votes_df.select(
        "source_file", F.col("nr_turno").cast("tinyint").alias("NR_TURNO"),
        office().cast("tinyint").alias("CD_CARGO"), F.col("sg_uf").alias("SG_UF"),
        F.col("cd_municipio").cast("bigint").alias("CD_MUNICIPIO"), F.col("nm_municipio").alias("NM_MUNICIPIO"),
        F.col("nr_zona").cast("int").alias("NR_ZONA"), F.col("nr_secao").cast("int").alias("NR_SECAO"),
        F.col("nr_votavel").cast("int").alias("NR_VOTAVEL"), F.col("qt_votos").cast("int").alias("QT_VOTOS"),
        F.col("dt_geracao").cast("timestamp").alias("DT_GERACAO"))


def by_section(rows: DataFrame) -> DataFrame:
    """``rows`` with those of a section in one task, in as many tasks as their number needs.

    Whatever is grouped by section, and by more columns, then needs no other
    shuffle.  Rows of a section are delivered together and stay so, which
    compresses them well.
    """
    return rows.repartition(max(1, ceil(rows.count() / TASK_ROWS)), *SECTION)


def current_votes(rows: DataFrame) -> DataFrame:
    """One row per identity: a counted one before a missing count, then the latest, then the greatest count.

    ``rows`` has the columns of :func:`delivered_votes`; ``NM_MUNICIPIO``, which
    only decides between equal counts, may be left out.  The choice is a
    minimum, so merging in any order, in steps or with repeats gives the same
    table.
    """
    names = [c for c in ("NM_MUNICIPIO", "QT_VOTOS", "DT_GERACAO") if c in rows.columns]
    first = F.min(F.struct(
        F.col("QT_VOTOS").isNull().alias("uncounted"), (-F.unix_micros("DT_GERACAO")).alias("age"),
        (-F.col("QT_VOTOS").cast("bigint")).alias("fewest"), *names))
    return by_section(rows).groupBy(*VOTE_IDENTITY).agg(first.alias("_row")).select(
        *[F.col(f"_row.{c}").alias(c) if c not in VOTE_IDENTITY else F.col(c) for c in rows.columns])


def merge_delivery(current_path: str, delivery: DataFrame, merged_path: str) -> DataFrame:
    """Merges newly delivered rows into the table at ``current_path`` and writes the result to ``merged_path``.

    The old table, which has one row per identity, stays as it is, so readers
    and a restarted merge still find it whole.  Its rows that the delivery
    doesn't touch are copied without a shuffle, unless the delivery is large.
    """
    current = delivery.sparkSession.read.schema(delivery.schema).parquet(current_path)
    delivery = reused(current_votes(reused(delivery)))
    touched = delivery.select(*[F.col(c).alias(f"_{c}") for c in VOTE_IDENTITY])
    small = sized_broadcast(touched)
    if small is touched:
        with small_scans(current.sparkSession, current.count()):
            current_votes(current.unionByName(delivery)).write.parquet(merged_path)
    else:
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in VOTE_IDENTITY]
        again = current_votes(reused(current.join(small, same, "left_semi")).unionByName(delivery))
        current.join(small, same, "left_anti").unionByName(again).write.parquet(merged_path)
    return delivery.sparkSession.read.schema(delivery.schema).parquet(merged_path)


def merged_vote_table(votes_df: DataFrame, folder: str) -> DataFrame:
    """Writes the current table as of the day before the last delivery, then merges that delivery into it."""
    rows = delivered_votes(votes_df)
    last, count = rows.agg(F.max("DT_GERACAO"), F.count(F.lit(1))).first()
    last_day = F.to_date(F.lit(last).cast("timestamp"))
    is_last = F.coalesce(F.to_date("DT_GERACAO") == last_day, F.lit(False))
    with small_scans(votes_df.sparkSession, count):
        current_votes(rows.where(~is_last)).write.parquet(f"{folder}/before")
    return merge_delivery(f"{folder}/before", rows.where(is_last), f"{folder}/merged")


def section_delivery_gaps(votes_df: DataFrame) -> DataFrame:
    """Sections whose first-round ballots are missing for an office or differ between offices.

    Every voter votes for every office, so a difference points at an incomplete file.
    """
    rows = delivered_votes(votes_df).drop("NM_MUNICIPIO").where((F.col("NR_TURNO") == 1) & (F.col("SG_UF") != ABROAD))
    rows = current_votes(rows)
    ballots = F.coalesce("QT_VOTOS", F.lit(0)).cast("bigint")
    sections = rows.groupBy(*SECTION).agg(
        *[F.sum(F.when(F.col("CD_CARGO").isin(codes), ballots)).alias(name) for name, codes in OFFICES.items()])
    difference = F.greatest(*OFFICES) - F.least(*OFFICES)
    missing = F.array_contains(F.array(*[F.col(c).isNull() for c in OFFICES]), True)
    return sections.withColumn("diferenca", difference).where(F.col("diferenca").isNotNull()
                                                              & (missing | (F.col("diferenca") > 0)))


def strict_read_violations(lines: DataFrame) -> DataFrame:
    """Headers that delivered files lack and values that are no integers, by file, line and column.

    ``lines`` has ``source_file``, ``line_no`` (1 is the header) and ``line``,
    with double-quoted fields between semicolons.  Headers are one small row
    per file; the lines are read in place.
    """
    lines = lines.select("source_file", F.col("line_no").cast("bigint").alias("line_no"),
                         F.split(F.regexp_replace("line", r'\A"|"\z', ""), '";"', -1).alias("fields"))
    headers = lines.select("source_file").distinct().join(
        lines.where("line_no = 1").select("source_file", F.col("fields").alias("names")), "source_file", "left") \
        .withColumn("names", F.coalesce("names", F.array().cast("array<string>")))
    absent = headers.select("source_file", F.lit(1).cast("bigint").alias("line_no"), F.explode(F.array_except(
        F.array(*map(F.lit, STRICT_HEADERS)), "names")).alias("coluna"), F.lit(None).cast("string").alias("valor"))

    def wrong(value: Column) -> Column:
        text = value["valor"]
        return (value["at"] > 0) & (text.isNull() | ~text.rlike(r"\A-?[0-9]+\z"))

    values = lines.where("line_no > 1").join(sized_broadcast(headers), "source_file").select(
        "source_file", "line_no", F.explode(F.filter(F.array(*[
            F.struct(F.lit(name).alias("coluna"), F.array_position("names", F.lit(name)).cast("int").alias("at"),
                     F.get("fields", F.array_position("names", F.lit(name)).cast("int") - 1).alias("valor"))
            for name in INTEGER_HEADERS]), wrong)).alias("value")).select("source_file", "line_no", "value.coluna", "value.valor")
    return absent.union(values).distinct()
