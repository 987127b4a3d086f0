"""Two-sample comparisons of one measure between groups 1 and 0.

Student's t-test (equal variances), the Mann-Whitney U test and Cohen's d,
optionally repeated within strata (for example per state).  Each reduces an
input of any size to one row per stratum through aggregates; the rank sum of
the U test comes from running counts over the distinct values, computed
across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apuracao.functions import pvalues
from apuracao.operators.ordering import running_totals
from apuracao.operators.reuse import reused


def moments(df: DataFrame, strata: list[str], group: str, value: str) -> DataFrame:
    """Sizes, means and sample variances of both samples, per stratum."""
    x = F.col(value)
    g1 = (F.col(group) == 1) & x.isNotNull()
    g0 = (F.col(group) == 0) & x.isNotNull()
    return df.groupBy(*strata).agg(
        F.count(F.when(g1, x)).alias("n1"), F.count(F.when(g0, x)).alias("n0"),
        F.avg(F.when(g1, x)).alias("m1"), F.avg(F.when(g0, x)).alias("m0"),
        F.var_samp(F.when(g1, x)).alias("v1"), F.var_samp(F.when(g0, x)).alias("v0"))


def _finite(c: Column) -> Column:
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def t_statistic() -> Column:
    """Equal-variance t from the columns of :func:`moments`; NULL when undefined."""
    n1, n0 = F.col("n1").cast("double"), F.col("n0").cast("double")
    dof = n1 + n0 - 2
    # A sample of one value has no variance, so the pooled variance and t are NULL.
    pooled = (n1 - 1) * F.col("v1") + (n0 - 1) * F.col("v0")
    sp2 = F.when(dof > 0, pooled / dof)
    se = F.sqrt(sp2 * (F.lit(1.0) / n1 + F.lit(1.0) / n0))
    return _finite(F.when((F.col("n1") > 0) & (F.col("n0") > 0) & (se > 0),
                          (F.col("m1") - F.col("m0")) / se))


def t_p_value(t: Column) -> Column:
    dof = F.col("n1") + F.col("n0") - 2
    return pvalues.student_t_two_sided(t, dof.cast("double"))


def cohens_d(zero_needs_both: bool = False) -> Column:
    """``(m1 - m0) / sqrt((v1 + v0) / 2)``; 0 when that deviation is 0 or undefined.

    With ``zero_needs_both`` an empty sample gives NULL instead of 0.
    """
    sd = F.sqrt((F.col("v1") + F.col("v0")) / 2.0)
    d = F.when(sd.isNotNull() & (sd > 0), (F.col("m1") - F.col("m0")) / sd).otherwise(F.lit(0.0))
    if zero_needs_both:
        d = F.when((F.col("n1") > 0) & (F.col("n0") > 0), d)
    return _finite(d)


def rank_sums(df: DataFrame, strata: list[str], group: str, value: str) -> DataFrame:
    """Per stratum: ``n1, n0, r1`` (rank sum of sample 1, ties averaged) and ``ties``.

    ``ties`` is the sum of ``c**3 - c`` over tie sizes ``c``, as a double so
    large ties do not overflow.
    """
    x = F.col(value)
    base = df.where(x.isNotNull() & F.col(group).isin(0, 1))
    counts = base.groupBy(*strata, value).agg(
        F.count(F.when(F.col(group) == 1, F.lit(1))).alias("_c1"),
        F.count(F.when(F.col(group) == 0, F.lit(1))).alias("_c0"))
    counts = counts.withColumn("_c", F.col("_c1") + F.col("_c0"))
    ranked = running_totals(counts, strata, [x], {"_cum": "_c"})
    avg_rank = F.col("_cum") - F.col("_c") + (F.col("_c") + 1) / 2.0
    c = F.col("_c").cast("double")
    return ranked.groupBy(*strata).agg(
        F.sum("_c1").alias("n1"), F.sum("_c0").alias("n0"),
        F.sum(F.col("_c1") * avg_rank).alias("r1"),
        F.sum(c * c * c - c).alias("ties"))


def mann_whitney(df: DataFrame, strata: list[str], group: str, value: str) -> DataFrame:
    """Per stratum: ``u`` (U of sample 1) and its two-sided ``p_u``.

    The p-value is exact (twice the smaller tail) when a sample has at most
    8 values and there are no ties, otherwise the normal approximation with
    tie correction and continuity correction.
    """
    sums = rank_sums(df, strata, group, value)
    n1, n0 = F.col("n1").cast("double"), F.col("n0").cast("double")
    big_n = n1 + n0
    u = F.when((F.col("n1") > 0) & (F.col("n0") > 0), F.col("r1") - n1 * (n1 + 1) / 2.0)
    sigma2 = n1 * n0 / 12.0 * (big_n + 1 - F.col("ties") / (big_n * (big_n - 1)))
    z = (F.abs(F.col("u") - n1 * n0 / 2.0) - 0.5) / F.sqrt(sigma2)
    normal_p = F.when(sigma2 > 0, pvalues.normal_two_sided(_finite(z)))
    exact = (F.least("n1", "n0") <= 8) & (F.col("ties") == 0)
    out = sums.withColumn("u", _finite(u))
    return out.withColumn("p_u", F.when(
        F.col("u").isNotNull(),
        F.when(exact, pvalues.mann_whitney_exact_p(F.col("n1"), F.col("n0"), F.col("u")))
        .otherwise(normal_p)))


def comparison(df: DataFrame, strata: list[str], group: str, value: str,
               zero_needs_both: bool = True) -> DataFrame:
    """Per stratum: ``n1, n0, t, p_t, u, p_u, d``."""
    df = reused(df.select(*strata, group, value))
    mom = moments(df, strata, group, value)
    mom = mom.withColumn("t", t_statistic()).withColumn("d", cohens_d(zero_needs_both))
    mom = mom.withColumn("p_t", t_p_value(F.col("t")))
    mw = mann_whitney(df, strata, group, value).select(*strata, "u", "p_u")
    if strata:
        joined = mom.join(mw, strata, "left")
    else:
        # Both sides are single global aggregates; a constant key pairs them.
        joined = mom.withColumn("_k", F.lit(0)).join(mw.withColumn("_k", F.lit(0)), "_k", "left")
    return joined.select(*strata, "n1", "n0", "t", "p_t", "u", "p_u", "d")


T_TEST = "Teste t de Student"
U_TEST = "Mann-Whitney U"
D_EFFECT = "Cohen's d"


def comparison_rows(df: DataFrame, group: str, value: str) -> DataFrame:
    """The three result rows ``Teste, Estatistica, P_valor`` of one comparison."""
    one = comparison(df, [], group, value, zero_needs_both=False)
    stacked = one.select(F.explode(F.array(
        F.struct(F.lit(T_TEST).alias("Teste"), F.col("t").alias("Estatistica"),
                 F.col("p_t").alias("P_valor")),
        F.struct(F.lit(U_TEST).alias("Teste"), F.col("u").alias("Estatistica"),
                 F.col("p_u").alias("P_valor")),
        F.struct(F.lit(D_EFFECT).alias("Teste"), F.col("d").alias("Estatistica"),
                 F.lit(None).cast("double").alias("P_valor")))).alias("r"))
    return stacked.select("r.Teste", "r.Estatistica", "r.P_valor")

