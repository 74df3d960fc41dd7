"""Which register name a stock's spelling stands for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchrank import config
from catchrank.operators.relational import null_safe_join, union_by_name

K3 = list(config.STOCK)


def plain_name(name: Column) -> Column:
    """Lower case, no blanks, tabs or line breaks at the ends, and one blank for each run of them inside."""
    return F.lower(F.btrim(F.regexp_replace(name, "[ \\t\\r\\n]+", " ")))


def name_crosswalk(register: DataFrame, **sources: DataFrame) -> DataFrame:
    """Every stock spelling of each source with its number of rows and the
    register name that it matches.

    Candidates have the same area and group; a missing group has none.  A
    name written exactly as a candidate is ``exact``.  Otherwise it is
    ``alike`` when one candidate differs only in case and spacing,
    ``ambiguous`` when several do, and ``none`` without any.
    """
    spellings = union_by_name(*[rows.groupBy(*K3).agg(F.count(F.lit(1)).alias("n_rows")).withColumn("source", F.lit(source))
                                for source, rows in sources.items()])
    listed = register.where(F.col("species_group_code").isNotNull()).select(*K3).distinct()
    alike = listed.groupBy("fmp_area", "species_group_code", plain_name(F.col("species_name")).alias("_plain")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("species_name").alias("_name"))
    found = null_safe_join(spellings.withColumn("_plain", plain_name(F.col("species_name"))), alike,
                           ["fmp_area", "species_group_code", "_plain"], "left")
    found = null_safe_join(found, listed.withColumn("_listed", F.lit(True)), K3, "left")
    match = F.when(F.col("_listed"), "exact").when(F.col("_n") == 1, "alike").when(F.col("_n") > 1, "ambiguous").otherwise("none")
    return found.withColumn("match", match).select("source", *K3, "n_rows", "match", F.when(F.col("match") == "exact", F.col("species_name"))
                                                   .when(F.col("match") == "alike", F.col("_name")).alias("listed_name"))
