"""Entry points: each job reads the tables of a data folder and returns its result.

Every function takes ``(spark, folder)``, where ``folder`` holds
``section_votes.parquet``, ``candidates.parquet`` and
``vote_file_lines.parquet``, and returns a DataFrame (nothing is collected).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apuracao.operators.reuse import reused
from apuracao.operators.tasks import small_scans
from apuracao.plans import (
    ballots, breakdowns, deliveries, descriptive, electorate, inferential, quality, reports, robustness, seats)
from apuracao.session import ensure_checkpoint_dir
from apuracao.sources import column_types
from apuracao.sources.sinks import new_output_dir, write_csv
from apuracao.sources.tables import candidates, candidates_in_order, read_table, section_votes, vote_file_lines


def _votes_and_registry(spark: SparkSession, folder: str):
    return section_votes(spark, folder), candidates_in_order(spark, folder)


# ---- descriptive analysis

def runoff_share_rounded(spark: SparkSession, folder: str) -> DataFrame:
    return descriptive.runoff_share_rounded(section_votes(spark, folder))


def candidate_gender_table(spark: SparkSession, folder: str) -> DataFrame:
    return descriptive.candidate_gender_table(candidates(spark, folder))


def candidate_gender_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return descriptive.candidate_gender_lookup(candidates_in_order(spark, folder))


def candidate_gender_counts(spark: SparkSession, folder: str) -> DataFrame:
    counts = descriptive.candidate_gender_counts(candidates(spark, folder))
    descriptive.validate_registry(counts)
    return counts


def women_share_by_office(spark: SparkSession, folder: str) -> DataFrame:
    return descriptive.women_share_by_office(*_votes_and_registry(spark, folder))


def municipality_table(spark: SparkSession, folder: str) -> DataFrame:
    return descriptive.municipality_table(*_votes_and_registry(spark, folder))


def municipality_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked municipalities, also written as one file per group."""
    rankings = reused(descriptive.municipality_rankings(municipality_table(spark, folder)))
    reports.write_rankings(rankings, new_output_dir(spark, "rankings"))
    return rankings


def descriptive_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics per presidential group, also written as a file."""
    stats = reused(descriptive.descriptive_stats(municipality_table(spark, folder)))
    write_csv(stats, f"{new_output_dir(spark, 'statistics')}/{reports.STATS_FILE}")
    return stats


def descriptive_stats_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return descriptive.descriptive_stats_by_state(municipality_table(spark, folder))


# ---- inferential analysis

def runoff_share(spark: SparkSession, folder: str) -> DataFrame:
    return inferential.runoff_share(section_votes(spark, folder))


def women_share_federal(spark: SparkSession, folder: str) -> DataFrame:
    return inferential.women_share_federal(section_votes(spark, folder), candidates(spark, folder))


def comparison_table(spark: SparkSession, folder: str) -> DataFrame:
    return inferential.comparison_table(section_votes(spark, folder), candidates(spark, folder))


def comparison_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary per runoff group, also written as a file."""
    summary = reused(inferential.comparison_summary(comparison_table(spark, folder)))
    write_csv(summary, f"{new_output_dir(spark, 'summary')}/{reports.SUMMARY_FILE}", bom=True,
              headers=reports.SUMMARY_HEADERS)
    return summary


def comparison_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Tests between the runoff groups, also written as a file."""
    tests = reused(inferential.comparison_tests(comparison_table(spark, folder)))
    write_csv(tests, f"{new_output_dir(spark, 'tests')}/{reports.TESTS_FILE}", bom=True,
              headers=reports.TESTS_HEADERS)
    return tests


def zone_comparison_tests(spark: SparkSession, folder: str) -> DataFrame:
    """The same tests over electoral zones, each with its own runoff group."""
    return inferential.comparison_tests(women_share_by_zone(spark, folder))


def comparison_tests_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return inferential.comparison_tests_by_state(comparison_table(spark, folder))


def comparison_tests_state_deputies(spark: SparkSession, folder: str) -> DataFrame:
    return inferential.comparison_tests_state_deputies(section_votes(spark, folder),
                                                       candidates(spark, folder))


def group_mean_difference(spark: SparkSession, folder: str) -> DataFrame:
    return inferential.group_mean_difference(comparison_table(spark, folder))


# ---- checks of the delivered rows and the registry

def section_votes_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Failed checks per file; the rows that fail one are also written to a quarantine table."""
    votes = section_votes(spark, folder)
    quality.write_quarantine(votes, new_output_dir(spark, "quarantine"))
    return quality.section_votes_validation(votes)


def vote_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.vote_row_counts(section_votes(spark, folder))


def file_state_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return quality.file_state_consistency(section_votes(spark, folder))


def repeated_section_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_section_rows(section_votes(spark, folder))


def section_repeat_effect(spark: SparkSession, folder: str) -> DataFrame:
    return quality.section_repeat_effect(section_votes(spark, folder))


def municipality_name_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.municipality_name_mismatch(section_votes(spark, folder))


def unmatched_ballot_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unmatched_ballot_numbers(section_votes(spark, folder), candidates(spark, folder))


def approx_section_count(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_section_count(section_votes(spark, folder))


def office_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return quality.office_catalog(candidates(spark, folder))


def registry_states(spark: SparkSession, folder: str) -> DataFrame:
    return quality.registry_states(candidates(spark, folder))


def candidates_preview(spark: SparkSession, folder: str) -> DataFrame:
    return quality.candidates_preview(candidates_in_order(spark, folder))


def duplicate_candidate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_candidate_keys(candidates_in_order(spark, folder))


def women_candidate_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return quality.women_candidate_share_by_state(candidates(spark, folder))


# ---- breakdowns

def section_women_share(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.section_women_share(*_votes_and_registry(spark, folder))


def section_runoff_share(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.section_runoff_share(section_votes(spark, folder))


def section_mean_votes_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.section_mean_votes_pivot(section_votes(spark, folder))


def runoff_share_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.runoff_share_by_zone(section_votes(spark, folder))


def women_share_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.women_share_by_zone(section_votes(spark, folder), candidates(spark, folder))


def runoff_round_swing(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.runoff_round_swing(section_votes(spark, folder))


def runoff_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.runoff_share_by_state(runoff_share(spark, folder))


def women_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.women_share_by_state(women_share_by_office(spark, folder))


def deputy_candidate_totals(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.deputy_candidate_totals(*_votes_and_registry(spark, folder))


def party_women_share(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.party_women_share(*_votes_and_registry(spark, folder))


def women_share_by_runoff_decile(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.women_share_by_runoff_decile(comparison_table(spark, folder))


def runoff_women_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.runoff_women_correlation(comparison_table(spark, folder))


def approx_women_share_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.approx_women_share_quantiles(comparison_table(spark, folder))


# ---- whole jobs writing their files (into a fresh folder of the checkpoint area)

def descriptive_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.descriptive_report(*_votes_and_registry(spark, folder),
                                      new_output_dir(spark, "descriptive"))


def inferential_report(spark: SparkSession, folder: str) -> DataFrame:
    out = new_output_dir(spark, "inferential")
    return reports.inferential_report(section_votes(spark, folder), candidates(spark, folder),
                                      out, staging_dir=f"{out}/staging")


def deputy_votes_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Federal deputy totals, staged state by state; a stopped run over the same files is continued."""
    return reports.resumed_staging(section_votes(spark, folder), f"{ensure_checkpoint_dir(spark)}/staging")


def published_results(spark: SparkSession, folder: str) -> DataFrame:
    """Both analyses' result files, each one CSV file, and what they hold."""
    return reports.published_results(section_votes(spark, folder), candidates(spark, folder),
                                     candidates_in_order(spark, folder), new_output_dir(spark, "published"))


# ---- streaming jobs: the vote table's files are consumed as a stream until none is left

def _stream_args(spark: SparkSession, folder: str, label: str):
    from apuracao.sources.tables import SECTION_VOTES, table_path
    from apuracao.streaming.jobs import new_run
    path = table_path(folder, SECTION_VOTES)
    return path, spark.read.parquet(path).schema, *new_run(spark, label)


def streaming_runoff_share(spark: SparkSession, folder: str) -> DataFrame:
    from apuracao.streaming import jobs as streams
    path, schema, ckpt, out = _stream_args(spark, folder, "runoff")
    return streams.streaming_runoff_share(spark, path, schema, ckpt, out)


def streaming_women_share_by_office(spark: SparkSession, folder: str) -> DataFrame:
    from apuracao.streaming import jobs as streams
    path, schema, ckpt, out = _stream_args(spark, folder, "women-office")
    return streams.streaming_women_share_by_office(spark, path, schema,
                                                   candidates_in_order(spark, folder), ckpt, out)


def streaming_file_progress(spark: SparkSession, folder: str) -> DataFrame:
    from apuracao.streaming import jobs as streams
    path, schema, ckpt, out = _stream_args(spark, folder, "file-progress")
    return streams.streaming_file_progress(spark, path, schema, ckpt, out)


def streaming_comparison_tests(spark: SparkSession, folder: str) -> DataFrame:
    from apuracao.streaming import jobs as streams
    path, schema, ckpt, out = _stream_args(spark, folder, "comparison")
    return streams.streaming_comparison_tests(spark, path, schema, candidates(spark, folder),
                                              ckpt, out)


# ---- resampling tests and a model over the inferential table

_TABLE_KEYS = ["SG_UF", "CD_MUNICIPIO", "NM_MUNICIPIO"]


def permutation_test_women_share(spark: SparkSession, folder: str) -> DataFrame:
    from apuracao.operators.resampling import permutation_test
    return permutation_test(comparison_table(spark, folder), _TABLE_KEYS, "grupo_lula",
                            "perc_votos_mulheres")


def bootstrap_mean_difference_ci(spark: SparkSession, folder: str) -> DataFrame:
    from apuracao.operators.resampling import bootstrap_difference
    return bootstrap_difference(comparison_table(spark, folder), _TABLE_KEYS, "grupo_lula",
                                "perc_votos_mulheres")


def runoff_majority_logistic(spark: SparkSession, folder: str) -> DataFrame:
    from apuracao.operators.models import logistic_fit
    return logistic_fit(comparison_table(spark, folder), "grupo_lula", "perc_votos_mulheres")


# ---- further cuts of the same measures

def women_share_rule_gap(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.women_share_rule_gap(section_votes(spark, folder),
                                           candidates_in_order(spark, folder),
                                           candidates(spark, folder))


def weighted_women_share_by_group(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.weighted_women_share_by_group(comparison_table(spark, folder))


def candidate_electorate_profile(spark: SparkSession, folder: str) -> DataFrame:
    return electorate.candidate_electorate_profile(*_votes_and_registry(spark, folder))


def section_women_slope(spark: SparkSession, folder: str) -> DataFrame:
    return electorate.section_women_slope(*_votes_and_registry(spark, folder))


def women_share_gap_by_party(spark: SparkSession, folder: str) -> DataFrame:
    return electorate.women_share_gap_by_party(*_votes_and_registry(spark, folder), candidates(spark, folder))


def women_vote_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return ballots.women_vote_bounds(*_votes_and_registry(spark, folder))


def president_to_deputy_flow(spark: SparkSession, folder: str) -> DataFrame:
    return ballots.president_to_deputy_flow(*_votes_and_registry(spark, folder))


def elected_federal_deputies(spark: SparkSession, folder: str) -> DataFrame:
    return seats.elected_federal_deputies(*_votes_and_registry(spark, folder))


def comparison_robustness(spark: SparkSession, folder: str) -> DataFrame:
    """The comparison of the runoff groups under other readings of the same data."""
    return robustness.comparison_robustness(section_votes(spark, folder), candidates(spark, folder),
                                            candidates_in_order(spark, folder))


# ---- deliveries

def merged_vote_table(spark: SparkSession, folder: str) -> DataFrame:
    """The current vote table, written and then merged with the last delivery."""
    return deliveries.merged_vote_table(section_votes(spark, folder), new_output_dir(spark, "current-votes"))


def section_delivery_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Sections with missing or differing ballots, found from scans of few rows per task."""
    votes = section_votes(spark, folder)
    with small_scans(spark, votes.count()):
        return reused(deliveries.section_delivery_gaps(votes))


def strict_read_violations(spark: SparkSession, folder: str) -> DataFrame:
    """What makes a strict typed reading of the delivered files fail."""
    return deliveries.strict_read_violations(_delivered_lines(spark, folder))


def _delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    return vote_file_lines(spark, folder).unionByName(read_table(spark, folder, "standard_file_lines"))


def delivered_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Type of every column of the delivered files, which are also written as typed tables."""
    lines = _delivered_lines(spark, folder)
    types = reused(column_types.column_types(lines))
    column_types.write_typed_tables(lines, types, new_output_dir(spark, "typed-files"))
    return types
