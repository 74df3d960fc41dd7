"""Measure jobs: yearly tables and per-stock indicators from the catch table,
and the summary table with its CSV report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catchrank import config, schemas
from catchrank.operators import extract, metrics
from catchrank.plans.common import catch_of, output_path, summary_of, tables
from catchrank.sources.files import csv_scan, csv_sink, write_and_read

K3 = list(config.STOCK)
K4 = list(config.STOCK_CODE)


def _cells(spark: SparkSession, tables_dir: str, excluded: bool) -> DataFrame:
    catch = catch_of(tables(spark, tables_dir))
    return metrics.stock_year_cells(extract.catch_exclusion(catch) if excluded else catch)


def annual_stock_catch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total catch per stock code and year."""
    return metrics.annual_stock_catch(_cells(spark, tables_dir, excluded=False)).select(*K4, "year", "c_mt")


def catch_trend_per_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly catch trend per stock code over the extract years, on the same
    catch the summary indicators use (excluded combination removed): a
    data-limited indicator of whether removals are rising or falling."""
    return metrics.catch_trend(metrics.annual_stock_catch(_cells(spark, tables_dir, excluded=True)))


def pivot_disposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly discarded and retained catch per stock code side by side."""
    return metrics.pivot_disposition(_cells(spark, tables_dir, excluded=False)).select(*K4, "year", "d", "r")


def annual_discard_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly discard rate per stock code."""
    return metrics.annual_discard_rate(metrics.pivot_disposition(_cells(spark, tables_dir, excluded=False)))


def discard_rate_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and CV of yearly discard rates per stock code."""
    return metrics.discard_rate_stats(_cells(spark, tables_dir, excluded=True)).select(
        *K4, "mean_drate", "cv_drate")


def discard_rate_stats_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As the discard-rate statistics, with a discard-only year at rate 1."""
    return metrics.discard_rate_stats(_cells(spark, tables_dir, excluded=True), fill_retained=True).select(
        *K4, "mean_drate", "cv_drate")


def record_count_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, CV, maximum and minimum of yearly catch-row counts per stock code."""
    return metrics.record_count_stats(_cells(spark, tables_dir, excluded=True)).select(
        *K4, "mean_ntrip", "cv_ntrip", "max_ntrip", "min_ntrip")


def pivot_monitoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly catch per stock in one column per known monitoring status."""
    return metrics.pivot_monitoring(_cells(spark, tables_dir, excluded=False)).select(
        *K3, "year", *metrics.STATUS_COLUMNS)


def annual_observed_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly monitored share of each stock's catch."""
    return metrics.annual_observed_share(metrics.pivot_monitoring(_cells(spark, tables_dir, excluded=False)))


def observed_share_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and CV of the yearly monitored share per stock."""
    return metrics.observed_share_stats(_cells(spark, tables_dir, excluded=True)).select(
        *K3, "mean_pobs_c", "cv_pobs_c")


def limit_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean share of the complex limit per stock."""
    return metrics.limit_share(tables(spark, tables_dir).limits()).select(*K3, "mean_p_ofl")


def _annual_limit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    annual = metrics.annual_stock_catch(metrics.stock_year_cells(extract.catch_exclusion(catch_of(t))))
    return metrics.annual_limit_utilization(t.limits(), annual)


def annual_limit_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch against the species limit per stock and limit year, uncapped."""
    return _annual_limit_rows(spark, tables_dir).select(*K3, "year", "c_mt", "sub_ofl", "cp_ofl")


def limit_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean catch over the species limit per stock, capped at 1 after averaging."""
    t = tables(spark, tables_dir)
    annual = metrics.annual_stock_catch(metrics.stock_year_cells(extract.catch_exclusion(catch_of(t))))
    return metrics.limit_utilization(t.limits(), annual).select(*K3, "mean_cp_ofl")


def catch_over_limit_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock-years whose catch exceeded the species limit."""
    return metrics.catch_over_limit_years(annual_limit_utilization(spark, tables_dir))


def stock_year_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, catch, discard rate and monitored share per stock code and year."""
    return metrics.stock_year_panel(_cells(spark, tables_dir, excluded=False))


def catch_by_gear_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly catch per stock code split by gear and harvest sector."""
    return metrics.catch_by_gear_sector(catch_of(tables(spark, tables_dir))).select(
        *K4, "year", "agency_gear_code", "gf_harvest_sector", "catch_mt")


def discard_rate_by_gear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly discard rate per stock code and gear."""
    return metrics.discard_rate_by_gear(catch_of(tables(spark, tables_dir))).select(
        *K4, "year", "agency_gear_code", "d_rate")


def coverage_by_area_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitored share of all allow-listed catch per area and year."""
    return metrics.coverage_by_area_year(catch_of(tables(spark, tables_dir)))


def summary_metrics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The per-stock summary table, written (overwriting) and read back."""
    summary = summary_of(tables(spark, tables_dir))
    return write_and_read(summary, output_path(spark, tables_dir, "summary_metrics", "summary", out_dir))


def summary_csv_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the summary as one headed CSV file and read it back with the
    declared schema."""
    path = output_path(spark, tables_dir, "summary_csv_report", "summary_csv", out_dir)
    csv_sink(summary_of(tables(spark, tables_dir)), path, order_by=K4)
    back = csv_scan(spark, path, schemas.SUMMARY)
    return back.select(*K4, "mean_drate", "mean_cp_ofl")
