"""Audit jobs over the register, the limits and the catch table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catchrank.operators import audits, scoring
from catchrank.plans.common import catch_of, tables


def listed_stocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stock codes listed in the register."""
    return audits.listed_stocks(tables(spark, tables_dir).register())


def listed_stocks_without_catch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register stock codes with no row in the catch table."""
    t = tables(spark, tables_dir)
    return audits.listed_stocks_without_catch(t.register(), catch_of(t))


def caught_stocks_not_listed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Caught stock codes the register does not list under that exact name and group."""
    t = tables(spark, tables_dir)
    return audits.caught_stocks_not_listed(catch_of(t), t.register())


def orphan_limit_stocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stocks of the limits table matching no register stock."""
    t = tables(spark, tables_dir)
    return audits.orphan_limit_stocks(t.limits(), t.register())


def ofl_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complex-years whose stated limit differs from the sum of species limits."""
    return audits.ofl_consistency_check(tables(spark, tables_dir).limits())


def register_flag_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register flag values that are not exactly 'yes' or 'no'."""
    return audits.register_flag_audit(tables(spark, tables_dir).register())


def register_duplicate_stocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock codes on more than one register row."""
    return audits.register_duplicate_stocks(tables(spark, tables_dir).register())


def stock_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display label of each listed stock."""
    return scoring.stock_labels(tables(spark, tables_dir).register())


def weight_config_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric names of the weight and sweep tables that match no known metric,
    and sweep metrics that are not switched on."""
    t = tables(spark, tables_dir)
    return scoring.weight_problems(t.weights(), t.sweep(), t.sweep_lookup())
