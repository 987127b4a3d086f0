"""From first-round votes to seats in the federal chamber."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apuracao.functions.expressions import sum_votes
from apuracao.plans.breakdowns import candidacies
from apuracao.plans.deliveries import current_votes, delivered_votes
from apuracao.plans.selection import FEDERAL_DEPUTY

# Federal deputies per state; every state not listed elects the fewest, 8.
SEATS = {"SP": 70, "MG": 53, "RJ": 46, "BA": 39, "RS": 31, "PR": 30, "PE": 25, "CE": 22, "MA": 18, "GO": 17, "PA": 17,
         "SC": 16, "PB": 12, "ES": 10, "PI": 10, "AL": 9}
FEWEST_SEATS = 8
ELIGIBLE = "APTO"


def _party(number: str) -> Column:
    """The party is the first two digits of a ballot number."""
    return F.substring(F.col(number).cast("string"), 1, 2).cast("int")


def elected_federal_deputies(votes_df: DataFrame, cands_in_order: DataFrame) -> DataFrame:
    """Candidates who win a seat when each state's seats go to parties by highest averages.

    A party's next seat costs its votes divided by the seats it would then
    have, and goes to its candidate with the most votes.  So the candidate in
    place ``k`` of a party stands for the average ``votes / k``, and a state
    elects those with the highest ones.  Votes for a party's unregistered or
    ineligible numbers still count for the party.
    """
    rows = delivered_votes(votes_df).where((F.col("NR_TURNO") == 1) & (F.col("CD_CARGO") == FEDERAL_DEPUTY))
    votes = current_votes(rows).groupBy("SG_UF", F.col("NR_VOTAVEL").alias("NR_CANDIDATO")) \
        .agg(sum_votes("QT_VOTOS").alias("qt_votos"))
    parties = votes.groupBy("SG_UF", _party("NR_CANDIDATO").alias("NR_PARTIDO")) \
        .agg(F.sum("qt_votos").alias("party_votes")).where("party_votes > 0")
    eligible = candidacies(cands_in_order, "ds_situacao_candidatura") \
        .where((F.col("CD_CARGO") == FEDERAL_DEPUTY) & (F.col("ds_situacao_candidatura") == ELIGIBLE)) \
        .select("SG_UF", "NR_CANDIDATO", _party("NR_CANDIDATO").alias("NR_PARTIDO"), "eh_mulher")

    by_state = F.create_map(*[F.lit(part) for pair in SEATS.items() for part in pair])
    seats = F.coalesce(F.try_element_at(by_state, F.col("SG_UF")), F.lit(FEWEST_SEATS))
    within = Window.partitionBy("SG_UF", "NR_PARTIDO").orderBy(F.desc("qt_votos"), "NR_CANDIDATO")
    # Averages of votes over places up to 70 differ by far more than a double's precision, or not at all.
    among = Window.partitionBy("SG_UF").orderBy(F.desc(F.col("party_votes") / F.col("place")), F.desc("party_votes"),
                                                "NR_PARTIDO")
    return eligible.join(votes, ["SG_UF", "NR_CANDIDATO"], "left") \
        .withColumn("qt_votos", F.coalesce("qt_votos", F.lit(0)).cast("bigint")) \
        .withColumn("place", F.row_number().over(within)).where(F.col("place") <= seats) \
        .join(parties, ["SG_UF", "NR_PARTIDO"]) \
        .withColumn("turn", F.row_number().over(among)).where(F.col("turn") <= seats) \
        .select("SG_UF", "NR_CANDIDATO", "NR_PARTIDO", "qt_votos", "eh_mulher")
