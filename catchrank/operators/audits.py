"""Consistency checks between the catch table and the hand-kept side tables.

These find the quiet mismatches that change results without an error: a
species name spelled differently in the ledger and the register, stocks
listed but never caught, limits for stocks nobody lists, complex limits that
disagree with their parts, and flag text that is not exactly ``yes``/``no``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchrank import config
from catchrank.operators.metrics import distinct_limits
from catchrank.operators.relational import null_safe_join

K3 = list(config.STOCK)
K4 = list(config.STOCK_CODE)


def listed_stocks(register: DataFrame) -> DataFrame:
    return register.select(*K4).distinct()


def listed_stocks_without_catch(register: DataFrame, catch: DataFrame) -> DataFrame:
    """Register stock codes with no catch row."""
    return null_safe_join(listed_stocks(register), catch.select(*K4).distinct(), K4, "left_anti").select(*K4)


def caught_stocks_not_listed(catch: DataFrame, register: DataFrame) -> DataFrame:
    """Caught stock codes that the register does not list exactly."""
    caught = catch.groupBy(*K4).agg(F.count(F.lit(1)).alias("n_rows"))
    return null_safe_join(caught, listed_stocks(register), K4, "left_anti").select(*K4, "n_rows")


def orphan_limit_stocks(limits: DataFrame, register: DataFrame) -> DataFrame:
    """Stocks of the limits table that match no register stock."""
    stocks = limits.groupBy(*K3).agg(F.count_distinct("year").alias("n_years"))
    return null_safe_join(stocks, register.select(*K3).distinct(), K3, "left_anti").select(*K3, "n_years")


def ofl_consistency_check(limits: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Complex-years whose stated limit is missing or differs from the sum of
    its species limits by more than ``tolerance`` (relative)."""
    keys = ["fmp_area", "species_group_code", "year"]
    rows = distinct_limits(limits)
    sums = rows.groupBy(*keys).agg(F.sum("sub_ofl").alias("sum_sub_ofl"))
    stated = rows.select(*keys, "ofl").distinct()
    joined = null_safe_join(stated, sums, keys, "left")
    off = F.abs(F.col("ofl") - F.col("sum_sub_ofl")) > tolerance * F.abs(F.col("sum_sub_ofl"))
    return (joined.where(F.col("ofl").isNull() | F.coalesce(off, F.lit(False)))
            .select(*keys, "ofl", "sum_sub_ofl"))


def register_flag_audit(register: DataFrame) -> DataFrame:
    """Flag values that are NULL or not exactly ``yes`` or ``no``."""
    long = register.select("fmp_area", "agency_species_code", "species_group_code", *config.FLAGS).unpivot(
        ["fmp_area", "agency_species_code", "species_group_code"], list(config.FLAGS), "flag", "value")
    odd = F.col("value").isNull() | ~F.col("value").isin(config.FLAG_YES, config.FLAG_NO)
    return long.where(odd).distinct()


def register_duplicate_stocks(register: DataFrame) -> DataFrame:
    """Stock codes on two or more register rows, with row and distinct-row counts."""
    whole = F.struct(*[F.col(c) for c in register.columns])
    return (register.groupBy(*K4)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(whole).alias("n_distinct"))
            .where(F.col("n_rows") >= 2))
