"""How stable priorities are: over assessments, without the latest years, and under other weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catchrank import config
from catchrank.operators import metrics, robustness, scoring, sensitivity
from catchrank.operators.extract import catch_exclusion
from catchrank.operators.relational import null_safe_join, project_columns, union_by_name
from catchrank.plans.common import catch_of, summary_of, tables
from catchrank.sources.files import cut_lineage

K3 = list(config.STOCK)


def _weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return scoring.weighted_metric_values(cut_lineage(summary_of(t)), t.weights())


def top10_probability(spark: SparkSession, tables_dir: str, seed: int = 1) -> DataFrame:
    """How likely each stock is among the ten highest priorities when all weights vary at random."""
    return robustness.top_k_probability(cut_lineage(robustness.stock_metric_values(_weighted(spark, tables_dir))), seed)


def undominated_stocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stocks that no other stock beats in all active metrics, whatever the weights."""
    return robustness.undominated_stocks(cut_lineage(robustness.stock_metric_values(_weighted(spark, tables_dir))))


def weight_breakpoints(spark: SparkSession, tables_dir: str, k: int = config.TOP_K) -> DataFrame:
    """The weights of each metric between which a stock is among the top ``k``."""
    return robustness.weight_breakpoints(cut_lineage(sensitivity.baseline_values(_weighted(spark, tables_dir))), k)


def stock_rank_history(spark: SparkSession, tables_dir: str, scenario: str = config.ACTIVE_SCENARIO) -> DataFrame:
    """Rank of each stock in each saved summary table, and its change since the table saved before."""
    if scenario not in config.SCENARIOS:
        raise ValueError(f"scenario must be one of {', '.join(config.SCENARIOS)}")
    t = tables(spark, tables_dir)
    versions = t.summary_versions().distinct()
    ranks = cut_lineage(scoring.priority_rankings(versions, t.weights(), within=("saved_at",)).where(F.col("scenario") == scenario)
                        .select("saved_at", *K3, "tot_score", "final_ranks"))
    # One row for each saved table.
    before = ranks.select("saved_at").distinct().withColumn("_before", F.lag("saved_at").over(Window.orderBy("saved_at")))
    earlier = project_columns(ranks, drop=["tot_score"], rename={"saved_at": "_before", "final_ranks": "prev_rank"})
    return null_safe_join(ranks.join(before, "saved_at"), earlier, ["_before", *K3], "left").select(
        "saved_at", *K3, "tot_score", "final_ranks", "prev_rank", (F.col("final_ranks") - F.col("prev_rank")).alias("rank_change"))


def retrospective_rankings(spark: SparkSession, tables_dir: str, most_left_out: int = 5) -> DataFrame:
    """Priority rankings without the latest years of catch and limits, one more year left out at a time.

    The ledger is read once: yearly sums are written, and each peel takes the years that it keeps.
    """
    t = tables(spark, tables_dir)
    cells = cut_lineage(metrics.stock_year_cells(catch_exclusion(catch_of(t))))
    summaries = []
    for peel in range(most_left_out + 1):
        kept = F.col("year") <= config.EXTRACT_YEARS[1] - peel
        summary = metrics.summary_of_cells(cells.where(kept), t.limits().where(kept), t.register())
        summaries.append(cut_lineage(summary.select(F.lit(peel).cast("bigint").alias("peel"), *summary.columns)))
    ranks = cut_lineage(scoring.priority_rankings(union_by_name(*summaries), t.weights(), within=("peel",)))
    whole = ranks.where("peel = 0").select(*K3, "scenario", F.col("final_ranks").alias("_whole"))
    return null_safe_join(ranks, whole, [*K3, "scenario"], "left").select(
        "peel", *K3, "scenario", "tot_score", "final_ranks", (F.col("final_ranks") - F.col("_whole")).alias("rank_diff"))
