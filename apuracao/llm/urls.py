"""Host rules and host reputation for filtering web pages by their address."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apuracao.operators.lookup import sized_broadcast
from apuracao.operators.reuse import reused

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else ''."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; '' without one."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest of ``rules`` that fits, else null.

    A rule is written like ``example.org/news/``: it fits that host and all its
    subdomains where the path starts with the rest.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, rest = rule.partition("/")
        of_host = (host == domain) | host.endswith("." + domain)
        fits.append(F.when(of_host & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _domain(host: Column, suffixes: tuple[str, ...]) -> tuple[Column, Column]:
    """Public suffix (the last label, or one of the longer ``suffixes``) and registered domain."""
    labels = F.lit(1)
    for suffix in sorted(suffixes, key=lambda s: s.count(".")):
        labels = F.when(host.endswith("." + suffix), F.lit(suffix.count(".") + 1)).otherwise(labels)
    return tuple(F.call_function("substring_index", host, F.lit("."), -count) for count in (labels, labels + 1))


def _shrunk(children: DataFrame, prior: str) -> DataFrame:
    """Adds ``strength``, ``share`` and ``spread``: the posterior of each row's share of bad pages.

    The prior is a beta distribution around the column ``prior``.  Its strength
    comes from the data: the more the children of one parent differ beyond
    chance, the less the parent says about them.
    """
    noise = F.col(prior) * (1 - F.col(prior))
    beyond = F.sum(F.pow(F.col("bad") - F.col("pages") * F.col(prior), 2) - F.col("pages") * noise) \
        / F.sum(F.col("pages") * (F.col("pages") - 1) * noise)
    found = children.agg(F.when(F.sum(F.col("pages") * (F.col("pages") - 1) * noise) > 0, beyond)).first()[0]
    alike = min(max(found if found is not None else 0.5, 0.01), 0.99)
    strength = 1 / alike - 1
    total = F.col("pages") + strength
    share = (F.col("bad") + strength * F.col(prior)) / total
    return children.withColumn("share", share) \
        .withColumn("spread", F.sqrt(F.col("share") * (1 - F.col("share")) / (total + 1)))


def host_reputation(outcomes: DataFrame, suffixes: tuple[str, ...] = ()) -> DataFrame:
    """Posterior share of bad pages per host: ``host``, ``pages``, ``bad``, ``share``, ``spread``.

    ``outcomes`` has a ``host`` and ``bad`` (0 or 1) for each judged page; rows
    with a null in either are left out.  A host is shrunk towards its registered
    domain, that towards its public suffix, and that towards all pages, so a
    host with few pages is judged by its neighbours.
    """
    hosts = reused(outcomes.where("host is not null and bad is not null").groupBy("host")
                   .agg(F.count(F.lit(1)).alias("pages"), F.sum(F.col("bad").cast("long")).alias("bad")))
    suffix, domain = _domain(F.col("host"), suffixes)
    hosts = hosts.withColumns({"suffix": suffix, "domain": domain})
    # A host counts once for its domain, and a domain once for its suffix, so
    # that one large host doesn't speak for all its neighbours.
    once = [F.count(F.lit(1)).alias("pages"), F.sum(F.col("bad") / F.col("pages")).alias("bad")]
    domains = hosts.groupBy("suffix", "domain").agg(*once)
    suffixes = domains.groupBy("suffix").agg(*once)
    overall = suffixes.agg(F.avg(F.col("bad") / F.col("pages"))).first()[0] or 0.0
    parents = _shrunk(suffixes.withColumn("prior", F.lit(overall)), "prior")
    domains = domains \
        .join(parents.select("suffix", F.col("share").alias("prior")), "suffix")
    domains = _shrunk(domains, "prior").select("domain", F.col("share").alias("prior"))
    return _shrunk(hosts.join(domains, "domain"), "prior").select("host", "pages", "bad", "share", "spread")


def judge_urls(pages: DataFrame, rules: Mapping[str, str], suffixes: tuple[str, ...] = (),
               bound: float = 0.5, deviations: float = 1.645) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    ``rules`` maps host rules to verdicts.  Every page is an outcome: bad if a
    rule blocks it.  Pages without a rule are blocked if their host's share of
    bad pages is above ``bound`` beyond doubt, that is, by its posterior mean
    less ``deviations`` posterior standard deviations.

    A null ``url``, or one without ``://``, has an empty host and path and is
    judged with its like.  Columns of the same names are replaced.
    """
    named = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    named = named.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    given = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        given = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(given)
    reputation = host_reputation(named.select("host", F.coalesce(given == "block", F.lit(False)).cast("int").alias("bad")),
                                 suffixes)
    bad = reputation.select(F.col("host").alias("_host"),
                            (F.col("share") - deviations * F.col("spread") > bound).alias("_bad"))
    return named.join(sized_broadcast(reused(bad)), F.col("host") == F.col("_host"), "left") \
        .withColumn("verdict", F.coalesce(given, F.when(F.col("_bad"), F.lit("block")), F.lit("allow"))) \
        .drop("_host", "_bad")
