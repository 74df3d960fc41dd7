"""Building blocks shared by the jobs: the derived tables each stage needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catchrank.operators import extract, metrics
from catchrank.sources.files import job_dir
from catchrank.sources.tables import Tables


def tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def catch_of(t: Tables) -> DataFrame:
    """The catch table, computed from the ledger and the register."""
    return extract.extract_catch(t.ledger(), t.register())


def summary_of(t: Tables) -> DataFrame:
    """The per-stock summary table, computed from the inputs."""
    return metrics.summary_metrics(catch_of(t), t.limits(), t.register())


def output_path(spark: SparkSession, tables_dir: str, job: str, table: str, out_dir: str | None = None) -> str:
    """Where a job writes a table: in ``out_dir``, or in a folder kept for this job and its input folder."""
    return f"{job_dir(spark, job, tables_dir, out_dir)}/{table}"
