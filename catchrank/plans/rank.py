"""Ranking jobs: weights, metric values, scores, ranks, leaderboards and the
reports behind the per-stock charts.

The summary table is stock-sized; each job materializes it once in the
shared checkpoint folder, so the scoring plan reads a small table instead
of re-deriving it from the ledger in every branch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catchrank import config, schemas
from catchrank.operators import scoring
from catchrank.plans.common import output_path, summary_of, tables
from catchrank.sources.files import cut_lineage, partitioned_sink, read_table, write_and_read

K3 = list(config.STOCK)


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cut_lineage(summary_of(tables(spark, tables_dir)))


def _rankings(spark: SparkSession, tables_dir: str, nulls: str = "first") -> DataFrame:
    t = tables(spark, tables_dir)
    return scoring.priority_rankings(_summary(spark, tables_dir), t.weights(), nulls=nulls)


def _weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.weighted_metric_values(_summary(spark, tables_dir), tables(spark, tables_dir).weights())


def active_metric_weights(spark: SparkSession, tables_dir: str, kind: str = config.QUANTITATIVE) -> DataFrame:
    """Switched-on weight rows of one kind (quantitative by default)."""
    return scoring.active_weights(tables(spark, tables_dir).weights(), kind)


def weights_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active metric weights with one row per metric and scenario."""
    return scoring.weights_long(tables(spark, tables_dir).weights())


def scaled_quantitative_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantitative metrics per stock code in long form, scaled for scoring."""
    return scoring.scaled_quantitative_metrics(_summary(spark, tables_dir))


def qualitative_metrics_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten yes/no attributes per summary row in long form."""
    return scoring.qualitative_metrics_long(_summary(spark, tables_dir))


def encoded_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active yes/no attributes turned into numbers."""
    return scoring.encoded_flags(_summary(spark, tables_dir), tables(spark, tables_dir).weights())


def weighted_metric_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every active metric value per stock code and scenario, with its weight."""
    return _weighted(spark, tables_dir)


def scenario_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total weighted score per stock and scenario."""
    return scoring.scenario_scores(_weighted(spark, tables_dir))


def scenario_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank per scenario, a missing score first."""
    return scoring.scenario_ranks(scoring.scenario_scores(_weighted(spark, tables_dir)))


def scenario_ranks_nulls_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank per scenario, a missing score last."""
    return scoring.scenario_ranks(scoring.scenario_scores(_weighted(spark, tables_dir)), nulls="last")


def priority_rankings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scores, ranks and top-ten flags of every stock under every scenario,
    written as the rankings table (overwriting)."""
    return write_and_read(_rankings(spark, tables_dir), output_path(spark, tables_dir, "priority_rankings", "rankings", out_dir))


def top_k_stocks(spark: SparkSession, tables_dir: str, k: int = config.TOP_K) -> DataFrame:
    """The ``k`` best-ranked stocks of each scenario."""
    return scoring.top_k(_rankings(spark, tables_dir), k).select(
        *K3, "scenario", "tot_score", "final_ranks")


def top10_leaderboard(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rank-by-scenario grid of the ten best stock labels, written (overwriting)."""
    board = scoring.leaderboard(_rankings(spark, tables_dir))
    return write_and_read(board, output_path(spark, tables_dir, "top10_leaderboard", "leaderboard", out_dir)) \
        .orderBy("final_ranks")


def scenario_score_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stock with its score under each scenario."""
    return scoring.scenario_score_matrix(scoring.scenario_scores(_weighted(spark, tables_dir)))


def score_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each active metric's part of every stock's score."""
    return scoring.score_contributions(_weighted(spark, tables_dir))


def scenario_rank_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spearman agreement and top-ten overlap of every scenario pair."""
    return scoring.scenario_rank_agreement(_rankings(spark, tables_dir))


def scenario_tie_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stocks whose score ties another's in the same scenario."""
    return scoring.scenario_tie_report(scoring.scenario_scores(_weighted(spark, tables_dir)))


def consensus_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One priority list agreed over the weighting scenarios: each stock's
    mean, best and worst rank, and its consensus rank by mean rank."""
    return scoring.consensus_priority(_rankings(spark, tables_dir))


def top10_membership_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stock: scenarios with it in the top ten, and its best rank."""
    return scoring.top10_membership_count(_rankings(spark, tables_dir))


def stock_scenario_profile(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score and rank per scenario for each stock in long form, written as one
    partition per area and species (the table behind per-species charts)."""
    profile = scoring.stock_scenario_profile(_rankings(spark, tables_dir))
    path = output_path(spark, tables_dir, "stock_scenario_profile", "profile", out_dir)
    partitioned_sink(profile, path, ["fmp_area", "species_name"])
    return read_table(spark, path, profile.schema).select(*profile.columns)


def ranking_report_partitions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The rankings written with one folder per area and species name, as
    read back."""
    rankings = _rankings(spark, tables_dir).select(*K3, "scenario", "tot_score", "final_ranks")
    path = output_path(spark, tables_dir, "ranking_report_partitions", "rankings", out_dir)
    partitioned_sink(rankings, path, ["fmp_area", "species_name"])
    schema = schemas.RANKINGS
    back = read_table(spark, path, type(schema)([f for f in schema.fields if f.name != "top_stocks"]))
    return back.select(*rankings.columns)
