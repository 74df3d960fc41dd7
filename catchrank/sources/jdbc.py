"""Ledger reads from a relational database.

The ledger usually lives in a database.  The read is split into parallel
range scans on a numeric column, only the needed columns are fetched, and
the year and area filters travel into the database's WHERE clause, where
Spark's JDBC source pushes them.  The species allow-list is a bounded list
of codes, so it is passed as an ``IN`` filter that the source pushes too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    columns: list[str] | tuple[str, ...],
    predicate: Column | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``columns`` of ``table`` with ``predicate`` applied at the source.

    With ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries in parallel; the bounds only spread the ranges, no row is
    left out.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    frame = reader.load().select(*columns)
    return frame.where(predicate) if predicate is not None else frame


def allowed_codes_predicate(area_column: str, code_column: str, allowed: dict[str, list[int]]) -> Column:
    """``(area = a AND code IN (...)) OR ...`` for a bounded allow-list."""
    terms = [(F.col(area_column) == area) & F.col(code_column).isin(codes)
             for area, codes in sorted(allowed.items()) if codes]
    if not terms:
        return F.lit(False)
    out = terms[0]
    for term in terms[1:]:
        out = out | term
    return out
