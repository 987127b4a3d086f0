"""Results do not depend on how the vote rows are split into tasks."""

from __future__ import annotations

import pytest

from apuracao.plans import descriptive, inferential, quality
from apuracao.sources.tables import candidates, candidates_in_order, section_votes
from helpers import rows_of


@pytest.mark.parametrize("parts", [1, 7, 23])
def test_municipal_tables_ignore_partitioning(spark, sf0001, parts):
    votes = section_votes(spark, sf0001)
    split = votes.repartition(parts)
    cands = candidates_in_order(spark, sf0001)
    assert rows_of(descriptive.municipality_table(split, cands)) == \
        rows_of(descriptive.municipality_table(votes, cands))
    plain = candidates(spark, sf0001)
    assert rows_of(inferential.comparison_table(split, plain)) == \
        rows_of(inferential.comparison_table(votes, plain))
    assert rows_of(quality.repeated_section_rows(split)) == \
        rows_of(quality.repeated_section_rows(votes))


def test_rankings_and_statistics_ignore_partitioning(spark, sf0001):
    votes = section_votes(spark, sf0001)
    cands = candidates_in_order(spark, sf0001)
    table = descriptive.municipality_table(votes, cands)
    spread = table.repartition(11)
    assert rows_of(descriptive.municipality_rankings(spread)) == \
        rows_of(descriptive.municipality_rankings(table.coalesce(1)))
    assert rows_of(descriptive.descriptive_stats(spread)) == \
        rows_of(descriptive.descriptive_stats(table.coalesce(1)))


def test_registry_order_survives_splitting(spark, sf0001):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        many = rows_of(descriptive.candidate_gender_lookup(candidates_in_order(spark, sf0001)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert many == rows_of(descriptive.candidate_gender_lookup(candidates_in_order(spark, sf0001)))


@pytest.mark.parametrize("parts", [1, 9])
def test_copy_effect_and_zones_ignore_partitioning(spark, odd, parts):
    from apuracao.plans import breakdowns

    votes = section_votes(spark, odd)
    split = votes.repartition(parts)
    assert rows_of(quality.section_repeat_effect(split)) == \
        rows_of(quality.section_repeat_effect(votes))
    assert rows_of(breakdowns.runoff_share_by_zone(split)) == \
        rows_of(breakdowns.runoff_share_by_zone(votes))


def test_zone_women_share_ignores_partitioning(spark, odd):
    from apuracao.plans import breakdowns

    votes, cands = section_votes(spark, odd), candidates(spark, odd)
    assert rows_of(breakdowns.women_share_by_zone(votes.repartition(9), cands)) == \
        rows_of(breakdowns.women_share_by_zone(votes, cands))
