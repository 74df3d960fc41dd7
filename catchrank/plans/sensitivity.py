"""Sensitivity jobs: base values, sweep scores and ranks, rank shifts and the
reports behind the sensitivity charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catchrank.operators import scoring, sensitivity
from catchrank.plans.common import output_path, summary_of, tables
from catchrank.sources.files import cut_lineage, partitioned_sink, read_table, write_and_read


def _baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    summary = cut_lineage(summary_of(t))
    return sensitivity.baseline_values(scoring.weighted_metric_values(summary, t.weights()))


def _checked_sweep(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    t = tables(spark, tables_dir)
    sweep, lookup = t.sweep(), t.sweep_lookup()
    scoring.check_sweep(t.weights(), sweep, lookup)
    return sweep, lookup


def _shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    sweep, lookup = _checked_sweep(spark, tables_dir)
    baseline = cut_lineage(_baseline(spark, tables_dir))
    return sensitivity.rank_shift(sensitivity.sweep_ranks(sensitivity.sweep_scores(baseline, sweep)), lookup)


def baseline_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted value of each active metric per stock label."""
    return _baseline(spark, tables_dir)


def sweep_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sweep weight vectors with one row per scenario and metric."""
    return sensitivity.sweep_long(tables(spark, tables_dir).sweep())


def sweep_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every stock label under every sweep vector."""
    sweep, _ = _checked_sweep(spark, tables_dir)
    return sensitivity.sweep_scores(_baseline(spark, tables_dir), sweep)


def sweep_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of each stock label within each sweep scenario."""
    return sensitivity.sweep_ranks(sweep_scores(spark, tables_dir))


def rank_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank change of each label against the base vector."""
    return _shifts(spark, tables_dir).select("name", "scenario", "rank", "base_rank", "rank_diff",
                                             "varied_metric", "xval")


def sensitivity_runs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score, rank and rank change under every sweep vector, written as the
    sensitivity table (overwriting); unknown sweep metrics are rejected."""
    runs = _shifts(spark, tables_dir).select("name", "scenario", "scen_value", "rank", "varied_metric",
                                             "base_rank", "rank_diff", "xval")
    return write_and_read(runs, output_path(spark, tables_dir, "sensitivity_runs", "sensitivity", out_dir))


def sensitivity_by_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank change against the varied weight, all labels."""
    return sensitivity.sensitivity_by_metric(_shifts(spark, tables_dir))


def sensitivity_by_stock(spark: SparkSession, tables_dir: str, labels: list[str] | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """The rank-change series per label, written as one partition per label."""
    series = sensitivity.sensitivity_by_stock(_shifts(spark, tables_dir), labels)
    path = output_path(spark, tables_dir, "sensitivity_by_stock", "series", out_dir)
    partitioned_sink(series, path, ["name"])
    return read_table(spark, path, series.schema).select(*series.columns)


def max_rank_shift_per_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest absolute rank change per label and the metric behind it."""
    return sensitivity.max_rank_shift_per_stock(_shifts(spark, tables_dir))


def sweep_rank_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far ranks move per varied metric and weight."""
    return sensitivity.sweep_rank_stability(_shifts(spark, tables_dir))


def metric_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per metric, one column per stock label of base values."""
    return sensitivity.metric_matrix(_baseline(spark, tables_dir))
