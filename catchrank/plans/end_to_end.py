"""The whole analysis in order: extract, measure, rank.

Each stage writes its table (overwriting) and the next stage reads that
table back, so every stage starts from committed files.  A rerun after a
stop at any stage recomputes from the inputs and overwrites each table, so
no stage's rows are ever doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catchrank import config
from catchrank.operators import extract, metrics, scoring
from catchrank.plans.common import output_path, tables
from catchrank.sources.files import write_and_read


def prioritization_end_to_end(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              k: int = config.TOP_K) -> DataFrame:
    """Run extract, measure and rank; returns the rankings as written.

    Writes ``catch``, ``summary``, ``rankings`` and ``leaderboard`` under the
    job's output folder.
    """
    t = tables(spark, tables_dir)
    job = "prioritization_end_to_end"
    catch = write_and_read(extract.extract_catch(t.ledger(), t.register()),
                           output_path(spark, tables_dir, job, "catch", out_dir))
    summary = write_and_read(metrics.summary_metrics(catch, t.limits(), t.register()),
                             output_path(spark, tables_dir, job, "summary", out_dir))
    rankings = write_and_read(scoring.priority_rankings(summary, t.weights(), k),
                              output_path(spark, tables_dir, job, "rankings", out_dir))
    write_and_read(scoring.leaderboard(rankings, k=k), output_path(spark, tables_dir, job, "leaderboard", out_dir))
    return rankings
