"""Per-stock indicators from the catch table and the limits table.

The catch table is aggregated once to *cells*: one row per year, stock code,
disposition and monitoring status, carrying the weight sum, the row count
and the count of known weights.  Every catch indicator (yearly catch, record
counts, discard rates, monitored shares) is derived from the cells, so the
catch table is scanned and shuffled once per job however many indicators
are asked for; the cells are tiny (stocks x years x 2 x statuses) and all
later joins are stock-sized.  The counts keep the rule that a total with an
unknown term is unknown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchrank import config
from catchrank.functions import (
    cap_value,
    coefficient_of_variation,
    ratio,
    row_sum,
    strict_avg,
    strict_sum,
)
from catchrank.operators.extract import catch_exclusion
from catchrank.operators.relational import natural_full_join, natural_left_join, null_safe_join
from catchrank.sources.files import cut_lineage

K3 = list(config.STOCK)
K4 = list(config.STOCK_CODE)

STATUS_COLUMNS = tuple(status.lower() for status in config.KNOWN_STATUSES)


def stock_year_cells(catch: DataFrame) -> DataFrame:
    """Weight sum, row count and known-weight count per year, stock code,
    disposition and monitoring status."""
    return catch.groupBy("year", *K4, "retained_or_discarded", "monitoring_status").agg(
        F.sum("catch_mt").alias("_sum"),
        F.count(F.lit(1)).alias("_n"),
        F.count("catch_mt").alias("_known"),
    )


def cell_total(where: Column | None = None) -> Column:
    """Strict total of the cells in a group (NULL when a weight is unknown,
    or when no cell meets ``where``)."""
    if where is None:
        return F.when(F.sum("_n") == F.sum("_known"), F.sum("_sum"))
    n = F.sum(F.when(where, F.col("_n")))
    known = F.sum(F.when(where, F.col("_known")))
    return F.when(n == known, F.sum(F.when(where, F.col("_sum"))))


def _disposition_is(value: str) -> Column:
    return F.col("retained_or_discarded") == value


def discard_rate(d: Column, r: Column, fill_retained: bool = False) -> Column:
    """``D / (D + R)`` with a missing ``D`` as 0; a missing ``R`` makes the
    rate missing unless ``fill_retained``; a zero total is missing."""
    d0 = F.coalesce(d, F.lit(0.0))
    r = F.coalesce(r, F.lit(0.0)) if fill_retained else r
    total = d0 + r
    return F.when(total != 0, d0 / total)


# Yearly tables -------------------------------------------------------------


def annual_stock_catch(cells: DataFrame) -> DataFrame:
    """``c_mt`` per stock code and year."""
    return cells.groupBy(*K4, "year").agg(cell_total().alias("c_mt"))


def pivot_disposition(cells: DataFrame) -> DataFrame:
    """Discarded (``d``) and retained (``r``) weight per stock code and year."""
    return cells.groupBy(*K4, "year").agg(
        cell_total(_disposition_is(config.DISCARDED)).alias("d"),
        cell_total(_disposition_is(config.RETAINED)).alias("r"),
    )


def annual_discard_rate(disposition: DataFrame, fill_retained: bool = False) -> DataFrame:
    return disposition.select(*K4, "year", discard_rate(F.col("d"), F.col("r"), fill_retained).alias("d_rate"))


def pivot_monitoring(cells: DataFrame) -> DataFrame:
    """Weight per stock and year in one column per known monitoring status."""
    return cells.groupBy(*K3, "year").agg(*[
        cell_total(F.col("monitoring_status") == status).alias(name)
        for status, name in zip(config.KNOWN_STATUSES, STATUS_COLUMNS)
    ])


def observed_share(observed: Column, unobserved: Column) -> Column:
    total = observed + F.coalesce(unobserved, F.lit(0.0))
    return F.when(total != 0, observed / total)


def annual_observed_share(monitoring: DataFrame) -> DataFrame:
    """Monitored share of each stock's yearly catch (other statuses ignored)."""
    observed = row_sum([status.lower() for status in config.OBSERVED_STATUSES])
    unobserved = F.col(config.UNOBSERVED_STATUS.lower())
    return monitoring.select(*K3, "year", observed_share(observed, unobserved).alias("pobs_c"))


# Per-stock statistics ------------------------------------------------------


def mean_cv(df: DataFrame, keys: list[str], value: str, prefix: str) -> DataFrame:
    """Mean and CV of the non-missing values across years."""
    return df.groupBy(*keys).agg(
        F.avg(value).alias(f"mean_{prefix}"),
        coefficient_of_variation(value).alias(f"cv_{prefix}"),
    )


def discard_rate_stats(cells: DataFrame, fill_retained: bool = False) -> DataFrame:
    """Unweighted mean and CV of the yearly discard rates per stock code."""
    rates = annual_discard_rate(pivot_disposition(cells), fill_retained)
    return mean_cv(rates, K4, "d_rate", "drate")


def record_count_stats(cells: DataFrame) -> DataFrame:
    """Mean, CV, maximum and minimum of the yearly catch-row counts.

    Years without rows are absent, not zero.
    """
    counts = cells.groupBy(*K4, "year").agg(F.sum("_n").alias("n_trip"))
    return counts.groupBy(*K4).agg(
        F.avg("n_trip").alias("mean_ntrip"),
        coefficient_of_variation("n_trip").alias("cv_ntrip"),
        F.max("n_trip").cast("bigint").alias("max_ntrip"),
        F.min("n_trip").cast("bigint").alias("min_ntrip"),
    )


def observed_share_stats(cells: DataFrame) -> DataFrame:
    """Mean and CV of the yearly monitored share per stock."""
    return mean_cv(annual_observed_share(pivot_monitoring(cells)), K3, "pobs_c", "pobs_c")


def distinct_limits(limits: DataFrame) -> DataFrame:
    """Identical repeated limit rows count once."""
    return limits.distinct()


def limit_share(limits: DataFrame) -> DataFrame:
    """Mean over limit years of the species' share of its complex limit."""
    return (distinct_limits(limits)
            .groupBy(*K3).agg(strict_avg(ratio("sub_ofl", "ofl")).alias("mean_p_ofl")))


def annual_limit_utilization(limits: DataFrame, annual_catch: DataFrame) -> DataFrame:
    """Each limit row against the catch of its stock and year, one row per
    stock code caught that year, or one with ``c_mt = 0`` when none was."""
    caught = annual_catch.select(*K3, "year", "c_mt", F.lit(True).alias("_caught"))
    paired = null_safe_join(distinct_limits(limits), caught, [*K3, "year"], "left")
    c_mt = F.when(F.col("_caught"), F.col("c_mt")).otherwise(F.lit(0.0))
    return paired.select(*K3, "year", c_mt.alias("c_mt"), "sub_ofl",
                         ratio(c_mt, F.col("sub_ofl")).alias("cp_ofl"))


def limit_utilization(limits: DataFrame, annual_catch: DataFrame, cap: float = 1.0) -> DataFrame:
    """Mean over limit years of catch over the species limit, capped after
    averaging; NULL if any year's ratio is.  A missing catch total counts as 0."""
    yearly = annual_limit_utilization(limits, annual_catch)
    yearly = yearly.withColumn("cp_ofl", ratio(F.coalesce("c_mt", F.lit(0.0)), F.col("sub_ofl")))
    return (yearly.groupBy(*K3).agg(strict_avg("cp_ofl").alias("_mean"))
            .select(*K3, cap_value("_mean", cap).alias("mean_cp_ofl")))


def catch_over_limit_years(yearly_utilization: DataFrame) -> DataFrame:
    return yearly_utilization.where(F.col("cp_ofl") > 1)


# Panels and splits ---------------------------------------------------------


def stock_year_panel(cells: DataFrame) -> DataFrame:
    """Per stock code and year: rows, catch, discard rate and monitored share."""
    per_code = cells.groupBy(*K4, "year").agg(
        F.sum("_n").alias("n_rows"),
        cell_total().alias("c_mt"),
        discard_rate(cell_total(_disposition_is(config.DISCARDED)),
                     cell_total(_disposition_is(config.RETAINED))).alias("d_rate"),
    )
    share = annual_observed_share(pivot_monitoring(cells))
    joined = null_safe_join(per_code, share, [*K3, "year"], "left")
    return joined.select(*K4, "year", F.col("n_rows").cast("bigint"), "c_mt", "d_rate", "pobs_c")


def catch_by_gear_sector(catch: DataFrame) -> DataFrame:
    """Yearly catch per stock code, gear and harvest sector."""
    return catch.groupBy(*K4, "year", "agency_gear_code", "gf_harvest_sector").agg(
        strict_sum("catch_mt").alias("catch_mt"))


def discard_rate_by_gear(catch: DataFrame) -> DataFrame:
    """Yearly discard rate per stock code and gear."""
    return catch.groupBy(*K4, "year", "agency_gear_code").agg(
        discard_rate(strict_sum("catch_mt", _disposition_is(config.DISCARDED)),
                     strict_sum("catch_mt", _disposition_is(config.RETAINED))).alias("d_rate"))


def coverage_by_area_year(catch: DataFrame) -> DataFrame:
    """Monitored share of all catch per area and year (NULL weights skipped)."""
    status = F.col("monitoring_status")
    observed = F.coalesce(F.sum(F.when(status.isin(*config.OBSERVED_STATUSES), F.col("catch_mt"))), F.lit(0.0))
    unobserved = F.sum(F.when(status == config.UNOBSERVED_STATUS, F.col("catch_mt")))
    return catch.groupBy("fmp_area", "year").agg(observed_share(observed, unobserved).alias("pobs_c"))



def catch_trend(annual_catch: DataFrame) -> DataFrame:
    """Least-squares trend of yearly catch per stock code.

    Only years with catch enter (a year without catch rows is absent, not
    0); a year whose total is unknown is left out of the fit.  The slope is
    in tonnes per year, ``rel_slope`` divides it by the mean yearly catch,
    so stocks of different size compare.  Both are NULL with fewer than two
    fitted years; ``rel_slope`` also when the mean is 0.
    """
    year = F.col("year").cast("double")
    fitted = annual_catch.where(F.col("c_mt").isNotNull())
    trend = fitted.groupBy(*K4).agg(
        F.count(F.lit(1)).alias("n_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.avg("c_mt").alias("mean_c_mt"),
        F.regr_slope("c_mt", year).alias("slope_mt_per_year"),
    )
    rel = F.when(F.col("mean_c_mt") != 0, F.col("slope_mt_per_year") / F.col("mean_c_mt"))
    return trend.select(*K4, F.col("n_years").cast("bigint"), F.col("first_year").cast("bigint"),
                        F.col("last_year").cast("bigint"), "mean_c_mt", "slope_mt_per_year",
                        rel.alias("rel_slope"))

# The summary table ---------------------------------------------------------

REGISTER_ATTRIBUTES = ("cycle_yrs", "psa_new", *config.FLAGS)


def code_year_table(cells: DataFrame) -> DataFrame:
    """Per stock code and year: catch rows, catch, discarded and retained catch."""
    return cells.groupBy(*K4, "year").agg(
        F.sum("_n").alias("n_trip"),
        cell_total().alias("c_mt"),
        cell_total(_disposition_is(config.DISCARDED)).alias("d"),
        cell_total(_disposition_is(config.RETAINED)).alias("r"),
    )


def code_stats(yearly: DataFrame) -> DataFrame:
    """Discard-rate and record-count statistics per stock code in one pass."""
    rate = discard_rate(F.col("d"), F.col("r"))
    return yearly.groupBy(*K4).agg(
        F.avg(rate).alias("mean_drate"),
        coefficient_of_variation(rate).alias("cv_drate"),
        F.avg("n_trip").alias("mean_ntrip"),
        coefficient_of_variation("n_trip").alias("cv_ntrip"),
        F.max("n_trip").cast("bigint").alias("max_ntrip"),
        F.min("n_trip").cast("bigint").alias("min_ntrip"),
    )


def summary_metrics(catch: DataFrame, limits: DataFrame, register: DataFrame) -> DataFrame:
    """One row per stock code: discard, record-count, limit and monitoring
    indicators, full-joined with the register attributes.

    Indicators come from catch without the excluded code; stock-level ones
    are copied to every code of the stock.  A code only in the register has
    missing indicators, one only in the catch has missing attributes.
    """
    # Every indicator reads the cells; they are stock-sized, so they are
    # written once to the shared folder instead of letting each branch
    # re-derive them from the catch table.
    return summary_of_cells(cut_lineage(stock_year_cells(catch_exclusion(catch))), limits, register)


def summary_of_cells(cells: DataFrame, limits: DataFrame, register: DataFrame) -> DataFrame:
    """The summary table from cells of the catch without the excluded code."""
    yearly = code_year_table(cells)
    annual = yearly.select(*K4, "year", "c_mt")
    measures = code_stats(yearly)
    measures = natural_left_join(measures, limit_share(limits), K3)
    measures = natural_left_join(measures, limit_utilization(limits, annual), K3)
    measures = natural_left_join(measures, observed_share_stats(cells), K3)
    attributes = register.distinct().select(*K4, *REGISTER_ATTRIBUTES)
    out = natural_full_join(measures, attributes, K4)
    return out.select(
        *K4, "mean_drate", "cv_drate", "mean_ntrip", "cv_ntrip", "max_ntrip", "min_ntrip",
        "mean_p_ofl", "mean_cp_ofl", "mean_pobs_c", "cv_pobs_c",
        "cycle_yrs", "dominance", "hcr_data", "psa_new", "edge_dist", "marketable", "tier_jump",
        "complex", "multi_tier", "complex_lrg", "inflat_spec", "teleost",
    )
