"""From the ledger to the catch table, and peak annual catch.

The catch table has one row per distinct record description (every ledger
column except the record's id, posting time and weight) with the summed
weight.  Plan: the year and area filters go into the Parquet scan, the
allow-list (one row per listed area and species code) is a semi join that
Spark broadcasts because its measured size is under the broadcast threshold,
the latest-version step drops copies map-side and joins on the record and
its posting time (see ``ledger``), and the roll-up aggregates map-side before
its shuffle, so a hot species is pre-summed in every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchrank import config
from catchrank.functions import strict_max, strict_sum
from catchrank.operators.ledger import current_versions
from catchrank.operators.relational import distinct_keys, exclude_combination, filter_equality, filter_period_area


def allowlist_pairs(register: DataFrame) -> DataFrame:
    """Distinct listed (area, species code) pairs."""
    return distinct_keys(register, ["fmp_area", "agency_species_code"])


def allowlist_semi_join(ledger: DataFrame, register: DataFrame) -> DataFrame:
    """Ledger rows whose area and code are listed; plain equality, so a NULL
    never matches, and a pair listed twice does not repeat a row."""
    pairs = allowlist_pairs(register).where(F.col("fmp_area").isNotNull() & F.col("agency_species_code").isNotNull())
    return ledger.join(pairs, ["fmp_area", "agency_species_code"], "left_semi").select(*ledger.columns)


def catch_rollup(rows: DataFrame, keys: tuple[str, ...] = config.RECORD_DESCRIPTION) -> DataFrame:
    """``catch_mt`` per distinct record description; NULL if any weight is."""
    return rows.groupBy(*keys).agg(strict_sum("weight_posted").alias("catch_mt")).select(*keys, "catch_mt")


def extract_catch(ledger: DataFrame, register: DataFrame,
                  years: tuple[int, int] = config.EXTRACT_YEARS,
                  areas: tuple[str, ...] = config.EXTRACT_AREAS, where: Column | None = None) -> DataFrame:
    """The catch table: current, allow-listed records of the given years and
    areas, rolled up to record descriptions.  ``where`` narrows them further
    by columns of the record description."""
    needed = ["record_id", "posted_at", *config.RECORD_DESCRIPTION, "weight_posted"]
    rows = filter_period_area(ledger.select(*needed), years[0], years[1], areas)
    scoped = allowlist_semi_join(rows if where is None else rows.where(where), register)
    return catch_rollup(current_versions(ledger.select(*needed), scoped))


def catch_exclusion(catch: DataFrame, group: str = config.EXCLUDED_GROUP,
                    code: int = config.EXCLUDED_CODE) -> DataFrame:
    """Catch rows without the excluded code booked in the excluded group."""
    return exclude_combination(catch, group, code)


def peak_catch(ledger: DataFrame, register: DataFrame, within_group: bool,
               years: tuple[int, int] = config.PEAK_YEARS, area: str = config.PEAK_AREA,
               unit: str = config.PEAK_STOCK_UNIT, group: str = config.PEAK_GROUP) -> DataFrame:
    """Largest yearly catch per species name of one assessment unit's species,
    inside or outside one group.

    Catch is summed per year, area, name and group, so two groups of one
    species and year are never added together.  NULL if any kept sum is.
    """
    codes = (register.where((F.col("fmp_area") == area) & (F.col("stock") == unit)
                            & F.col("agency_species_code").isNotNull())
             .select("agency_species_code").distinct())
    needed = ["record_id", "posted_at", "year", "fmp_area", "agency_species_code", "species_name",
              "species_group_code", "weight_posted"]
    scoped = filter_period_area(ledger.select(*needed), years[0], years[1], area).join(
        codes, "agency_species_code", "left_semi")
    current = current_versions(ledger.select(*needed), scoped)
    yearly = current.groupBy("year", "fmp_area", "species_name", "species_group_code").agg(
        strict_sum("weight_posted").alias("catch_mt"))
    kept = filter_equality(yearly, "species_group_code", group, negate=not within_group)
    return kept.groupBy("species_name").agg(strict_max("catch_mt").alias("max_catch"))
