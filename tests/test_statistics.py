"""Group statistics and two-sample tests against brute-force computations.

Samples are made up for the test, with ties and groups of one value.
"""

from __future__ import annotations

import itertools
import math
import statistics
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from apuracao.functions import pvalues
from apuracao.operators.models import logistic_fit
from apuracao.operators.ordering import running_totals
from apuracao.operators.resampling import bootstrap_difference, permutation_test
from apuracao.operators.summary import exact_medians, modes
from apuracao.operators.twosample import comparison
from apuracao.plans import inferential


def make(spark, values, groups, parts=3):
    rows = [(i, float(v), int(g)) for i, (v, g) in enumerate(zip(values, groups))]
    return spark.createDataFrame(rows, "k long, x double, g int").repartition(parts)


def brute_u(a, b):
    return sum(1.0 if x > y else 0.5 if x == y else 0.0 for x in a for y in b)


def exact_p(a, b):
    pooled = np.concatenate([a, b])
    n1, total = len(a), len(pooled)
    u_obs = brute_u(a, b)
    us = []
    for idx in itertools.combinations(range(total), n1):
        rest = [i for i in range(total) if i not in idx]
        us.append(brute_u(pooled[list(idx)], pooled[rest]))
    us = np.array(us)
    hi = max(u_obs, n1 * (total - n1) - u_obs)
    return min(1.0, 2 * np.mean(us >= hi))


def test_u_statistic_with_ties(spark):
    rng = np.random.default_rng(3)
    a = rng.integers(0, 20, 40).astype(float)
    b = rng.integers(0, 20, 55).astype(float)
    df = make(spark, np.concatenate([a, b]), [1] * 40 + [0] * 55, parts=7)
    r = comparison(df, [], "g", "x").first()
    assert r["u"] == pytest.approx(brute_u(a, b))
    # t against the textbook formula
    sp2 = ((40 - 1) * a.var(ddof=1) + (55 - 1) * b.var(ddof=1)) / (40 + 55 - 2)
    t = (a.mean() - b.mean()) / math.sqrt(sp2 * (1 / 40 + 1 / 55))
    assert r["t"] == pytest.approx(t)
    d = (a.mean() - b.mean()) / math.sqrt((a.var(ddof=1) + b.var(ddof=1)) / 2)
    assert r["d"] == pytest.approx(d)
    assert 0.0 <= r["p_t"] <= 1.0 and 0.0 <= r["p_u"] <= 1.0


def test_exact_u_p_value_small_sample(spark):
    a = np.array([1.5, 3.2, 7.7, 9.1])
    b = np.array([0.4, 2.2, 2.9, 5.0, 6.1, 8.8])
    df = make(spark, np.concatenate([a, b]), [1] * 4 + [0] * 6)
    r = comparison(df, [], "g", "x").first()
    assert r["p_u"] == pytest.approx(exact_p(a, b))


def test_swapping_samples(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=30)
    g = [1] * 12 + [0] * 18
    one = comparison(make(spark, x, g), [], "g", "x").first()
    two = comparison(make(spark, x, [1 - v for v in g]), [], "g", "x").first()
    assert one["t"] == pytest.approx(-two["t"]) and one["d"] == pytest.approx(-two["d"])
    assert one["p_t"] == pytest.approx(two["p_t"]) and one["p_u"] == pytest.approx(two["p_u"])
    assert one["u"] + two["u"] == pytest.approx(12 * 18)


def test_undefined_statistics_are_null(spark):
    df = make(spark, [1.0, 2.0, 3.0], [1, 1, 1])
    r = comparison(df, [], "g", "x").first()
    assert r["t"] is None and r["u"] is None and r["p_u"] is None
    single = comparison(make(spark, [1.0, 2.0, 3.0], [1, 1, 0]), [], "g", "x").first()
    assert single["t"] is None and single["d"] == 0.0


def test_median_mode_and_partitioning(spark):
    rng = np.random.default_rng(11)
    x = np.round(rng.normal(50, 10, 501), 1)
    g = rng.integers(0, 2, 501)
    for parts in (1, 5, 13):
        df = make(spark, x, g, parts)
        med = {r["g"]: r["m"] for r in exact_medians(df, ["g"], "x", "m").collect()}
        mo = {r["g"]: r["mo"] for r in modes(df, ["g"], "x", "mo").collect()}
        for grp in (0, 1):
            vals = x[g == grp]
            assert med[grp] == pytest.approx(float(np.median(vals)))
            uniq, cnt = np.unique(vals, return_counts=True)
            assert mo[grp] == uniq[cnt == cnt.max()].min()


def test_running_totals_across_tasks(spark):
    rows = [(i % 3, i, 1.0 * i) for i in range(200)]
    df = spark.createDataFrame(rows, "grp int, o int, v double").repartition(9)
    out = running_totals(df, ["grp"], [F.col("o")], {"cum": "v"}, position="pos").collect()
    for r in out:
        earlier = [o for o in range(200) if o % 3 == r["grp"] and o <= r["o"]]
        assert r["pos"] == len(earlier)
        assert r["cum"] == pytest.approx(float(sum(earlier)))


def test_permutation_p_value_near_exact(spark):
    a = np.array([3.0, 5.5, 6.1, 7.2, 9.9, 4.4])
    b = np.array([1.0, 2.5, 3.3, 4.1, 5.0, 2.2])
    df = make(spark, np.concatenate([a, b]), [1] * 6 + [0] * 6)
    r = permutation_test(df, ["k"], "g", "x", n_permutations=10_000).first()
    pooled = np.concatenate([a, b])
    obs = a.mean() - b.mean()
    diffs = []
    for idx in itertools.combinations(range(12), 6):
        mask = np.zeros(12, bool)
        mask[list(idx)] = True
        diffs.append(pooled[mask].mean() - pooled[~mask].mean())
    exact = np.mean(np.abs(diffs) >= abs(obs) * (1 - 1e-12))
    assert r["diferenca_observada"] == pytest.approx(obs)
    assert abs(r["p_valor"] - exact) < 0.02


def test_bootstrap_interval_covers_observed(spark):
    rng = np.random.default_rng(2)
    x = np.concatenate([rng.normal(5, 1, 80), rng.normal(4, 1, 90)])
    df = make(spark, x, [1] * 80 + [0] * 90)
    r = bootstrap_difference(df, ["k"], "g", "x", n_resamples=500).first()
    assert r["ic_inferior"] < r["diferenca_observada"] < r["ic_superior"]
    assert r["erro_padrao"] == pytest.approx(math.sqrt(1 / 80 + 1 / 90), rel=0.3)


def test_logistic_against_newton_in_numpy(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(40, 15, 300)
    y = (rng.random(300) < 1 / (1 + np.exp(-(x - 40) / 10))).astype(int)
    df = make(spark, x, y)
    r = logistic_fit(df, "g", "x").first()
    beta = np.zeros(2)
    design = np.column_stack([np.ones_like(x), x])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        beta += np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]), design.T @ (y - p))
    assert r["intercepto"] == pytest.approx(beta[0], rel=1e-6)
    assert r["coeficiente"] == pytest.approx(beta[1], rel=1e-6)
    separated = logistic_fit(make(spark, [1.0, 2.0, 3.0, 4.0], [0, 0, 1, 1]), "g", "x").first()
    assert separated["coeficiente"] is None and separated["n"] == 4


def test_group_statistics_against_brute_force(spark):
    """Rounded shares with many ties, even group sizes and nulls, over several tasks."""
    import random
    import statistics
    from fractions import Fraction

    from apuracao.plans import descriptive

    rng = random.Random(7)
    shares = descriptive.SHARES
    rows = []
    for i in range(401):
        group = descriptive.LOW_GROUP if i % 3 else descriptive.HIGH_GROUP
        values = [rng.choice([None, 0.0, 12.5, 12.51, 33.33, 50.0, 99.99, 100.0])
                  if k < 2 else round(rng.randrange(0, 60) / 4, 2) for k in range(3)]
        rows.append((f"S{i % 4}", group, *values))
    table = spark.createDataFrame(
        rows, "SG_UF string, grupo_lula string, " + ", ".join(f"{s} double" for s in shares)
    ).repartition(5)

    def expected(subset):
        out = {"n_municipios": len(subset)}
        for k, s in enumerate(shares):
            h = [round(r[2 + k] * 100) for r in subset if r[2 + k] is not None]
            suffix = s.rsplit("_", 1)[1]
            out["media_perc_mulheres_" + suffix] = round(Fraction(sum(h), len(h))) / 100 if h else None
            out["mediana_perc_mulheres_" + suffix] = round(statistics.median(h)) / 100 if h else None
        totals = [r[4] for r in subset if r[4] is not None]
        counts = {v: totals.count(v) for v in totals}
        top = max(counts.values())
        out["moda_perc_mulheres_total"] = min(v for v, c in counts.items() if c == top)
        out["desvio_padrao_total"] = statistics.stdev(totals)
        return out

    got = {r["grupo"]: r.asDict() for r in descriptive.descriptive_stats(table).collect()}
    for group, label in descriptive.GROUP_NAMES.items():
        want = expected([r for r in rows if r[1] == group])
        have = got[label]
        for key, value in want.items():
            if key == "desvio_padrao_total":
                assert have[key] == pytest.approx(value, abs=0.0051)
            else:
                assert have[key] == value, (label, key)

    by_state = descriptive.descriptive_stats_by_state(table).collect()
    assert len(by_state) == 4 * 2
    for r in by_state:
        subset = [x for x in rows if x[0] == r["SG_UF"] and x[1] == r["grupo_lula"]]
        want = expected(subset)
        assert r["n_municipios"] == want["n_municipios"]
        assert r["mediana_perc_mulheres_total"] == want["mediana_perc_mulheres_total"]
        assert r["moda_perc_mulheres_total"] == want["moda_perc_mulheres_total"]


def test_u_tail_counts_equal_enumeration():
    for m, n in ((1, 1), (2, 5), (3, 4), (5, 6), (8, 3)):
        small, large = sorted((m, n))
        sums = [sum(c) - small * (small - 1) // 2 for c in itertools.combinations(range(m + n), small)]
        for u in range(m * n + 1):
            assert pvalues.mann_whitney_tail(small, large, u) == sum(s <= u for s in sums)


def test_u_tail_of_huge_samples_is_exact_and_small():
    m, n = 8, 100_000_000
    tracemalloc.start()
    tails = [pvalues.mann_whitney_tail(m, n, u) for u in (0, 1, m * n // 3, m * n)]
    assert tracemalloc.get_traced_memory()[1] < 20_000_000
    tracemalloc.stop()
    assert tails[:2] == [1, 2] and tails[3] == math.comb(m + n, m)
    # U is nearly normal here.
    z = (m * n / 3 - m * n / 2) / math.sqrt(m * n * (m + n + 1) / 12)
    assert tails[2] / tails[3] == pytest.approx(0.5 * math.erfc(-z / math.sqrt(2)), abs=0.01)


def test_known_p_values(spark):
    """Two samples of ten with ties, against values from published tables of t and a hand-computed normal U."""
    a = [3.0, 4.0, 4.0, 5.0, 6.0, 7.0, 7.0, 8.0, 9.0, 10.0]
    b = [1.0, 2.0, 3.0, 3.0, 4.0, 4.0, 5.0, 5.0, 6.0, 7.0]
    rows = [(1, x) for x in a] + [(0, x) for x in b]
    table = spark.createDataFrame(rows, "grupo_lula int, perc_votos_mulheres double")
    found = {r["Teste"]: r for r in inferential.comparison_tests(table).collect()}
    t = (6.3 - 4.0) / math.sqrt((statistics.variance(a) + statistics.variance(b)) / 10)
    assert found["Teste t de Student"]["Estatistica"] == pytest.approx(t)
    # Student's density with 18 degrees of freedom, summed over the tail.
    step = 1e-3
    c = math.gamma(9.5) / (math.sqrt(18 * math.pi) * math.gamma(9))
    tail = sum(c * (1 + (t + (k + 0.5) * step) ** 2 / 18) ** -9.5 for k in range(100_000)) * step
    assert found["Teste t de Student"]["P_valor"] == pytest.approx(2 * tail, rel=1e-5)
    u = sum((x > y) + 0.5 * (x == y) for x in a for y in b)
    ties = sum(k ** 3 - k for k in Counter(a + b).values())
    z = (abs(u - 50) - 0.5) / math.sqrt(100 / 12 * (21 - ties / (20 * 19)))
    assert found["Mann-Whitney U"]["P_valor"] == pytest.approx(math.erfc(z / math.sqrt(2)))
