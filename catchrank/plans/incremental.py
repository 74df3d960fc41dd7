"""The catch table kept current as the ledger grows.

The table is partitioned by landing year and area.  Newly posted rows touch the
years and areas of their records' versions, new and earlier ones.  Only these
partitions are computed anew, from the ledger as it stands, and replaced by
dynamic partition overwrite.  So a revision takes back what its record added
before, and merging the same rows again writes the same partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchrank import config, schemas
from catchrank.operators.extract import extract_catch
from catchrank.sources.files import read_table

CELL = ["year", "fmp_area"]


def merge_postings(path: str, posted: DataFrame, ledger: DataFrame, register: DataFrame,
                   years: tuple[int, int] = config.EXTRACT_YEARS, areas: tuple[str, ...] = config.EXTRACT_AREAS) -> None:
    """Bring the catch table at ``path`` up to date with rows newly ``posted`` to the ledger.

    ``ledger`` holds these rows too.  The table is made by its first merge.
    """
    records = posted.select("record_id").distinct()
    versions = ledger.select("record_id", *CELL).where(F.col("year").between(*years) & F.col("fmp_area").isin(*areas))
    # At most one row for each year and area of the extract.
    touched = [tuple(r) for r in versions.join(records, "record_id", "left_semi").select(*CELL).distinct().collect()]
    if touched:
        replace_cells(path, touched, ledger, register)


def replace_cells(path: str, cells: list[tuple[int, str]], ledger: DataFrame, register: DataFrame) -> None:
    """Compute the catch of the given years and areas anew and replace their partitions."""
    spark = ledger.sparkSession
    inside = reduce(lambda a, b: a | b, [(F.col("year") == year) & (F.col("fmp_area") == area) for year, area in cells])
    catch = extract_catch(ledger, register, (min(y for y, _ in cells), max(y for y, _ in cells)), tuple({a for _, a in cells}), inside)
    # A row without a species replaces a partition that has no catch any more; readers leave it out.
    marks = spark.createDataFrame(cells, "year bigint, fmp_area string")
    (catch.unionByName(marks, allowMissingColumns=True).hint("rebalance", *CELL)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*CELL).parquet(path))


def build_catch(path: str, ledger: DataFrame, register: DataFrame,
                years: tuple[int, int] = config.EXTRACT_YEARS, areas: tuple[str, ...] = config.EXTRACT_AREAS) -> None:
    """Make the whole table from a ledger."""
    replace_cells(path, [(year, area) for year in range(years[0], years[1] + 1) for area in areas], ledger, register)


def read_catch(spark: SparkSession, path: str) -> DataFrame:
    """The catch table as last merged."""
    return read_table(spark, path, schemas.CATCH).where(F.col("agency_species_code").isNotNull()).select(*schemas.CATCH.names)
