"""Jobs over the raw ledger: versions, copies, validation, spelling and
booking variants, totals, late postings and revisions.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; jobs that
keep a table also write it under the shared output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catchrank import config
from catchrank.operators import extract, ledger
from catchrank.operators.names import name_crosswalk
from catchrank.operators.relational import filter_period_area
from catchrank.plans.common import output_path, tables
from catchrank.sources.files import write_and_read

LEDGER_VIEW = ["record_id", "posted_at", "year", "fmp_area", "agency_species_code", "weight_posted"]


def _current(spark: SparkSession, tables_dir: str, cols: list[str]) -> DataFrame:
    return ledger.latest_rows(tables(spark, tables_dir).ledger(), cols)


def ledger_latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of every record, with its number of distinct versions."""
    return ledger.ledger_latest_versions(tables(spark, tables_dir).ledger())


def ledger_duplicate_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions delivered more than once as identical rows."""
    return ledger.ledger_duplicate_copies(tables(spark, tables_dir).ledger())


def ledger_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ledger versions failing basic checks, one row per failed check, written
    as a quarantine table to hold back before extraction."""
    failures = ledger.validation_failures(tables(spark, tables_dir).ledger())
    return write_and_read(failures, output_path(spark, tables_dir, "ledger_validation", "quarantine", out_dir))


def species_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Species codes written with more than one spelling in the ledger."""
    return ledger.species_name_variants(tables(spark, tables_dir).ledger())


def species_group_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area and species codes booked under more than one group."""
    current = _current(spark, tables_dir, ["fmp_area", "agency_species_code", "species_group_code",
                                           "weight_posted"])
    return ledger.species_group_variants(current)


def area_year_catch_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current records and retained and discarded weight per area and year."""
    current = _current(spark, tables_dir, ["fmp_area", "year", "retained_or_discarded", "weight_posted"])
    return ledger.area_year_catch_totals(current)


def late_posting_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records by landing year and the later year they were posted in."""
    return ledger.late_posting_summary(_current(spark, tables_dir, ["fmp_area", "year", "weight_posted"]))


def monitoring_status_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and weight per area, year and monitoring status as stored."""
    current = _current(spark, tables_dir, ["fmp_area", "year", "monitoring_status", "weight_posted"])
    return ledger.monitoring_status_mix(current)


def revision_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-posted against current catch of revised records per stock-year."""
    return ledger.revision_impact(tables(spark, tables_dir).ledger()).select(
        *config.STOCK_CODE, "year", "first_mt", "current_mt")


def allowlist_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed (area, species code) pairs that select ledger records."""
    return extract.allowlist_pairs(tables(spark, tables_dir).register())


def allowlisted_ledger_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows (repeats kept) whose area and species code are listed."""
    t = tables(spark, tables_dir)
    return extract.allowlist_semi_join(t.ledger().select(*LEDGER_VIEW), t.register())


def catch_in_period_area(spark: SparkSession, tables_dir: str,
                         first: int = config.EXTRACT_YEARS[0], last: int = config.EXTRACT_YEARS[1],
                         area: str = "GOA") -> DataFrame:
    """Ledger rows (repeats kept) of one area within an inclusive year range."""
    frame = tables(spark, tables_dir).ledger().select(*LEDGER_VIEW)
    return filter_period_area(frame, first, last, area)


def suspect_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose weight is far from the usual for their species and gear."""
    return ledger.suspect_weights(tables(spark, tables_dir).ledger())


def stock_name_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The register name that every stock spelling in the ledger and limits tables stands for."""
    t = tables(spark, tables_dir)
    return name_crosswalk(t.register(), catch_ledger=t.ledger(), catch_limits=t.limits())
