"""What the totals of polling sections tell about voters who cast two ballots.

In the first round every voter chooses a president and a federal deputy.  The
ballots are secret, but a section's totals limit how many voters of a
finalist can have chosen a woman, and over many sections they allow an
estimate of who chose whom.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apuracao.functions.expressions import percent
from apuracao.operators.lookup import sized_broadcast
from apuracao.operators.models import share_table
from apuracao.plans.breakdowns import SECTION, candidacies
from apuracao.plans.deliveries import current_votes, delivered_votes
from apuracao.plans.selection import FEDERAL_DEPUTY, FINALIST_A, FINALIST_B, PRESIDENT


def section_ballots(votes_df: DataFrame, cands_in_order: DataFrame) -> DataFrame:
    """Per polling section with ballots of both kinds, how many went where in the first round.

    ``president`` and ``deputy`` are all ballots of an office, blank and null
    ones included; ``a`` and ``b`` those for the finalists; ``women`` and
    ``others`` those for registered deputy candidacies.
    """
    offices = (PRESIDENT, FEDERAL_DEPUTY)
    rows = current_votes(delivered_votes(votes_df).where((F.col("NR_TURNO") == 1) & F.col("CD_CARGO").isin(*offices)))
    registry = candidacies(cands_in_order).where(F.col("CD_CARGO") == FEDERAL_DEPUTY) \
        .select("SG_UF", F.col("NR_CANDIDATO").alias("NR_VOTAVEL"), "eh_mulher")
    president, deputy = (F.col("CD_CARGO") == code for code in offices)
    counted = {"president": president, "a": president & (F.col("NR_VOTAVEL") == FINALIST_A),
               "b": president & (F.col("NR_VOTAVEL") == FINALIST_B), "deputy": deputy,
               "women": deputy & (F.col("eh_mulher") == 1), "others": deputy & (F.col("eh_mulher") == 0)}
    votes = F.coalesce("QT_VOTOS", F.lit(0)).cast("bigint")
    sums = rows.join(sized_broadcast(registry), ["SG_UF", "NR_VOTAVEL"], "left").groupBy(*SECTION).agg(
        *[F.sum(F.when(which, votes)).alias(name) for name, which in counted.items()])
    return sums.where("president is not null and deputy is not null").na.fill(0, list(counted))


def women_vote_bounds(votes_df: DataFrame, cands_in_order: DataFrame) -> DataFrame:
    """Per state and finalist: how many of the voters must, and how many can, have chosen a woman as federal deputy."""
    sections = section_ballots(votes_df, cands_in_order).select(
        "SG_UF", "women", F.greatest("president", "deputy").alias("voters"), F.explode(F.array(*[
            F.struct(F.lit(number).alias("NR_PRESIDENTE"), F.col(name).alias("votes"))
            for name, number in (("a", FINALIST_A), ("b", FINALIST_B))])).alias("of")).select("*", "of.*")
    sums = sections.groupBy("SG_UF", "NR_PRESIDENTE").agg(
        F.sum("votes").alias("votos"),
        F.sum(F.greatest(F.lit(0), F.expr("votes + women - voters"))).cast("bigint").alias("mulheres_min"),
        F.sum(F.least("votes", "women")).alias("mulheres_max"))
    return sums.select("*", percent("mulheres_min", "votos").alias("perc_min"),
                       percent("mulheres_max", "votos").alias("perc_max"))


def president_to_deputy_flow(votes_df: DataFrame, cands_in_order: DataFrame) -> DataFrame:
    """Estimated share of each presidential choice's voters who chose a woman, another candidacy or none.

    A least-squares fit over all sections, each weighted by its presidential
    ballots.  Fifteen sums hold all that the fit needs, so the sections are
    read once.  The shares are null where the sections don't determine them.
    """
    presidents = {str(FINALIST_A): "a", str(FINALIST_B): "b", "outros": "president - a - b"}
    deputies = {"mulher": "women", "outra_candidatura": "others", "sem_candidatura": "deputy - women - others"}
    exact = "decimal(12,0)"  # products of three stay within Spark's 38 digits
    sections = section_ballots(votes_df, cands_in_order).where("president > 0 and deputy > 0").select(
        F.col("president").cast(exact).alias("weight"),
        *[F.expr(part).cast(exact).alias(f"x{j}") for j, part in enumerate(presidents.values())],
        *[F.expr(part).cast(exact).alias(f"y{k}") for k, part in enumerate(deputies.values())])
    pairs = [(f"x{j}", f"{side}{k}") for side in "xy" for j in range(3) for k in range(3) if side == "y" or j <= k]
    sums = sections.agg(*[F.sum(F.col("weight") * F.col(p) * F.col(q)).alias(p + q) for p, q in pairs]).first()
    xx = [[int(sums[f"x{min(j, k)}x{max(j, k)}"] or 0) for k in range(3)] for j in range(3)]
    xy = [[int(sums[f"x{j}y{k}"] or 0) for k in range(3)] for j in range(3)]
    shares = share_table(xx, xy)
    rows = [(president, deputy, None if shares is None else round(100 * float(shares[j][k]), 2))
            for j, president in enumerate(presidents) for k, deputy in enumerate(deputies)]
    return votes_df.sparkSession.createDataFrame(rows, "voto_presidente string, voto_deputado string, percentual double")
