"""Extract jobs: the catch table, its exclusion, peak catch, and the catch
table kept current by merging later postings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchrank.operators import extract
from catchrank.plans.common import catch_of, output_path, tables
from catchrank.plans.incremental import build_catch, merge_postings, read_catch
from catchrank.sources.files import write_and_read


def extract_catch(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the catch table from the ledger (read with its declared schema)
    and write it, overwriting; returns the table as written."""
    catch = catch_of(tables(spark, tables_dir))
    return write_and_read(catch, output_path(spark, tables_dir, "extract_catch", "catch", out_dir))


def catch_exclusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch rows left after removing species code 145 booked in DEM1."""
    return extract.catch_exclusion(catch_of(tables(spark, tables_dir)))


def peak_catch_outside_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest yearly catch of each listed GOA OROX species outside DEM1."""
    t = tables(spark, tables_dir)
    return extract.peak_catch(t.ledger(), t.register(), within_group=False)


def peak_catch_within_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest yearly catch of each listed GOA OROX species inside DEM1."""
    t = tables(spark, tables_dir)
    return extract.peak_catch(t.ledger(), t.register(), within_group=True)


DEFAULT_CUTOFF = "2023-01-01 00:00:00"


def catch_incremental_merge(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF,
                            out_dir: str | None = None) -> DataFrame:
    """Build the catch table from rows posted up to ``cutoff``, then merge the
    rows posted after it.

    The result equals the catch table of the whole ledger.  Each call keeps
    its table in a folder of its own.
    """
    t = tables(spark, tables_dir)
    path = output_path(spark, tables_dir, "catch_incremental_merge", f"catch-{uuid.uuid4().hex}", out_dir)
    at = F.to_timestamp_ntz(F.lit(cutoff))
    build_catch(path, t.ledger().where(F.col("posted_at") <= at), t.register())
    merge_postings(path, t.ledger().where(F.col("posted_at") > at), t.ledger(), t.register())
    return read_catch(spark, path)
