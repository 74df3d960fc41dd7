"""Declared schemas of the input tables and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from catchrank import config


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


S, L, D = StringType(), LongType(), DoubleType()

LEDGER = _struct(
    ("record_id", L),
    ("posted_at", TimestampNTZType()),
    ("year", L),
    ("fmp_area", S),
    ("fmp_subarea", S),
    ("reporting_area_code", L),
    ("agency_gear_code", S),
    ("agency_species_code", L),
    ("species_name", S),
    ("species_group_code", S),
    ("retained_or_discarded", S),
    ("weight_posted", D),
    ("gf_harvest_sector", S),
    ("deployment_trip_pk", L),
    ("monitoring_status", S),
    ("sampling_strata_deployment_category", S),
)

REGISTER = _struct(
    ("fmp_area", S),
    ("agency_species_code", L),
    ("species_name", S),
    ("species_group_code", S),
    ("stock", S),
    ("cycle_yrs", L),
    ("psa_new", D),
    *[(flag, S) for flag in config.FLAGS],
)

LIMITS = _struct(
    ("fmp_area", S),
    ("species_name", S),
    ("species_group_code", S),
    ("year", L),
    ("sub_ofl", D),
    ("ofl", D),
)

WEIGHTS = _struct(
    ("metric", S),
    ("description", S),
    ("type", S),
    ("yes_value", D),
    *[(scenario, D) for scenario in config.SCENARIOS],
)

SWEEP_LOOKUP = _struct(("scenario", S), ("varied_metric", S), ("xval", D))

_LEDGER_TYPES = {field.name: field.dataType for field in LEDGER.fields}

# The catch table: the record description, then the summed weight.
CATCH = _struct(*[(name, _LEDGER_TYPES[name]) for name in config.RECORD_DESCRIPTION], ("catch_mt", D))

SUMMARY = _struct(
    ("fmp_area", S),
    ("agency_species_code", L),
    ("species_name", S),
    ("species_group_code", S),
    ("mean_drate", D),
    ("cv_drate", D),
    ("mean_ntrip", D),
    ("cv_ntrip", D),
    ("max_ntrip", L),
    ("min_ntrip", L),
    ("mean_p_ofl", D),
    ("mean_cp_ofl", D),
    ("mean_pobs_c", D),
    ("cv_pobs_c", D),
    ("cycle_yrs", L),
    ("dominance", S),
    ("hcr_data", S),
    ("psa_new", D),
    ("edge_dist", S),
    ("marketable", S),
    ("tier_jump", S),
    ("complex", S),
    ("multi_tier", S),
    ("complex_lrg", S),
    ("inflat_spec", S),
    ("teleost", S),
)

# Summary tables saved at successive times, one under the other.
SUMMARY_VERSIONS = StructType([StructField("saved_at", TimestampNTZType(), True), *SUMMARY.fields])

RANKINGS = _struct(
    ("fmp_area", S),
    ("species_name", S),
    ("species_group_code", S),
    ("scenario", S),
    ("tot_score", D),
    ("final_ranks", L),
    ("top_stocks", S),
)

def sweep_weights(metrics: list[str] | tuple[str, ...]) -> StructType:
    """Schema of a sweep weight table with the given metric columns."""
    return _struct(("scenario", S), *[(metric, D) for metric in metrics])
