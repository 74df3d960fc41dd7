"""Rank sensitivity: how each stock's rank moves as one weight is varied.

Every sweep scenario is a weight vector over the active metrics.  All
scenarios are scored in one join of the per-stock base values with the sweep
table in long form (configuration-sized; Spark broadcasts it by its measured
size) and one aggregation, so
the plan does not grow with the number of scenarios.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchrank import config
from catchrank.functions import stock_label, strict_avg, strict_sum
from catchrank.operators.relational import unique_names
from catchrank.operators.scoring import tie_groups


def baseline_values(weighted: DataFrame, scenario: str = config.ACTIVE_SCENARIO) -> DataFrame:
    """Unweighted value of each active metric per stock label, averaged over
    the label's codes; NULL if any value is."""
    return (weighted.where(F.col("scenario") == scenario)
            .withColumn("name", stock_label(*config.STOCK))
            .groupBy("name", "metric").agg(strict_avg("value").alias("base_val")))


def sweep_long(sweep: DataFrame) -> DataFrame:
    """Sweep weight vectors with one row per scenario and metric."""
    metrics = [c for c in sweep.columns if c != "scenario"]
    return sweep.unpivot("scenario", metrics, "metric", "weighting")


def sweep_scores(baseline: DataFrame, sweep: DataFrame) -> DataFrame:
    """Score of every stock label under every sweep vector.

    NULL if a term is NULL or a swept metric has no base value for the label
    (fewer matched terms than the vector has metrics).
    """
    metrics = [c for c in sweep.columns if c != "scenario"]
    # One sweep row per scenario, held as one array: every label meets every
    # scenario, also a label without any of the swept metrics.
    vectors = sweep.agg(F.collect_list(F.struct("scenario", *metrics)).alias("v")).scalar()
    terms = baseline.where(F.col("metric").isNotNull()).withColumn("_vectors", vectors) \
        .select("name", "metric", "base_val", F.explode("_vectors").alias("_v"))
    swept = F.col("metric").isin(*metrics)
    weight = F.coalesce(*[F.when(F.col("metric") == m, F.col("_v")[m]) for m in metrics])
    return (terms.select("name", F.col("_v.scenario").alias("scenario"), swept.alias("_swept"),
                         F.when(swept, F.col("base_val") * weight).otherwise(0.0).alias("_term"))
            .groupBy("name", "scenario").agg(strict_sum("_term").alias("_sum"), F.count_if("_swept").alias("_matched"))
            .select("name", "scenario", F.when(F.col("_matched") == len(metrics), F.col("_sum")).alias("scen_value")))


def sweep_ranks(scores: DataFrame) -> DataFrame:
    """Rank 1..N per sweep scenario: higher first, NULL last, ties (scores within
    ``TIE_GAP`` of the next one) to the label earlier in byte order."""
    window = Window.partitionBy("scenario").orderBy(F.col("_tie").asc_nulls_last(), F.col("name").asc())
    return tie_groups(scores, "scen_value").select("name", "scenario", "scen_value",
                                                   F.row_number().over(window).cast("bigint").alias("rank"))


def rank_shift(ranks: DataFrame, lookup: DataFrame, base: str = config.BASE_SCENARIO) -> DataFrame:
    """Each label's rank change against its rank under the base vector, with
    the varied metric and its weight; base rows are dropped."""
    base_ranks = ranks.where(F.col("scenario") == base).select("name", F.col("rank").alias("base_rank"))
    lookup = lookup.select("scenario", "varied_metric", "xval").distinct()
    shifted = (ranks.where(F.col("scenario") != base)
               .join(base_ranks, "name", "left")
               .join(lookup, "scenario", "left"))
    return shifted.select("name", "scenario", "scen_value", "rank", "base_rank",
                          (F.col("rank") - F.col("base_rank")).alias("rank_diff"), "varied_metric", "xval")


def sensitivity_runs(baseline: DataFrame, sweep: DataFrame, lookup: DataFrame,
                     base: str = config.BASE_SCENARIO) -> DataFrame:
    """Score, rank and rank change of every label under every sweep vector."""
    shifted = rank_shift(sweep_ranks(sweep_scores(baseline, sweep)), lookup, base)
    return shifted.select("name", "scenario", "scen_value", "rank", "varied_metric", "base_rank",
                          "rank_diff", "xval")


def sensitivity_by_metric(shifts: DataFrame) -> DataFrame:
    """Rank change against the weight of the varied metric, all labels."""
    return shifts.select("varied_metric", "xval", "name", "rank_diff")


def sensitivity_by_stock(shifts: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """The rank-change series per label, optionally for some labels only."""
    out = shifts.select("name", "varied_metric", "xval", "rank_diff")
    if labels is not None:
        out = out.where(F.col("name").isin(*labels))
    return out


def max_rank_shift_per_stock(shifts: DataFrame) -> DataFrame:
    """Largest absolute rank change per label and the metric that caused it
    (the smallest in byte order when several did)."""
    moved = F.abs("rank_diff")
    worst = F.min(F.when(moved.isNotNull(), F.struct((-moved).alias("shift"), F.col("varied_metric").isNull().alias("none"),
                                                     F.col("varied_metric").alias("metric"))))
    return shifts.groupBy("name").agg(F.max(moved).cast("bigint").alias("max_abs_shift"), worst.alias("_worst")) \
        .select("name", "max_abs_shift", F.col("_worst.metric").alias("worst_metric"))


def sweep_rank_stability(shifts: DataFrame) -> DataFrame:
    """Per varied metric and weight: mean and largest absolute rank change,
    and how many labels moved."""
    return shifts.groupBy("varied_metric", "xval").agg(
        F.avg(F.abs("rank_diff")).alias("mean_abs_shift"),
        F.max(F.abs("rank_diff")).cast("bigint").alias("max_abs_shift"),
        F.count(F.when(F.col("rank_diff") != 0, F.lit(1))).alias("n_moved"),
    )


def metric_matrix(baseline: DataFrame) -> DataFrame:
    """Report: one row per metric, one column per stock label of base values.

    The labels become the column names, so they are collected; there is one for each listed
    or caught stock.  Spark compares column names without case, so a label that another
    one equals but for case gets a number.
    """
    labels = sorted(r["name"] for r in baseline.select("name").distinct().collect())
    cols = [F.max(F.when(F.col("name") == label, F.col("base_val"))).alias(column)
            for label, column in zip(labels, unique_names(["metric", *labels])[1:])]
    return baseline.groupBy("metric").agg(*cols) if cols else baseline.select("metric").distinct()
