"""Ranking jobs that start from tables saved earlier or kept outside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catchrank import schemas
from catchrank.operators import metrics, scoring, sensitivity
from catchrank.plans.common import catch_of, output_path, summary_of, tables
from catchrank.sources.files import cut_lineage, read_table, write_and_read
from catchrank.sources.tables import Tables


def ranking_from_saved_tables(spark: SparkSession, tables_dir: str, catch_path: str | None = None,
                              summary_path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Rank stocks without reading the ledger again.

    With a saved summary, only that and the weights are read.  With a saved
    catch table, the summary is measured from it, the register and the limits as they are
    now.  With neither, both tables are first saved and then used.
    """
    t = tables(spark, tables_dir)
    if summary_path is None:
        if catch_path is None:
            catch = write_and_read(catch_of(t), output_path(spark, tables_dir, "ranking_from_saved_tables", "catch", out_dir))
        else:
            catch = read_table(spark, catch_path, schemas.CATCH)
        summary = write_and_read(metrics.summary_metrics(catch, t.limits(), t.register()),
                                 output_path(spark, tables_dir, "ranking_from_saved_tables", "summary", out_dir))
    else:
        summary = read_table(spark, summary_path, schemas.SUMMARY)
    return scoring.priority_rankings(summary, t.weights())


def ranking_from_exports(spark: SparkSession, tables_dir: str, exports_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rank stocks and run the weight sweep with the side tables read from CSV exports.

    Writes the rankings, which are returned, and the sensitivity table.
    """
    t = Tables(spark, tables_dir, exports_dir)
    weights, sweep, lookup = t.weights(), t.sweep(), t.sweep_lookup()
    scoring.check_sweep(weights, sweep, lookup)
    summary = cut_lineage(summary_of(t))
    job = "ranking_from_exports"
    baseline = cut_lineage(sensitivity.baseline_values(scoring.weighted_metric_values(summary, weights)))
    write_and_read(sensitivity.sensitivity_runs(baseline, sweep, lookup), output_path(spark, tables_dir, job, "sensitivity", out_dir))
    return write_and_read(scoring.priority_rankings(summary, weights), output_path(spark, tables_dir, job, "rankings", out_dir))
