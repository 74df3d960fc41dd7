"""Domain constants used as defaults throughout the library.

Every value here is a default argument of some operator, so callers can run
the same jobs over other areas, years, statuses or weighting schemes.
"""

from __future__ import annotations

# Stock keys.  A stock is (area, name, group); the finer stock key adds the
# species code.
STOCK = ("fmp_area", "species_name", "species_group_code")
STOCK_CODE = ("fmp_area", "agency_species_code", "species_name", "species_group_code")

# Every ledger column describing a posted record, except its weight: the
# grain of the catch table.
RECORD_DESCRIPTION = (
    "year",
    "fmp_area",
    "fmp_subarea",
    "reporting_area_code",
    "agency_gear_code",
    "agency_species_code",
    "species_name",
    "species_group_code",
    "retained_or_discarded",
    "gf_harvest_sector",
    "deployment_trip_pk",
    "monitoring_status",
    "sampling_strata_deployment_category",
)

# Main extract: landing years (inclusive) and management areas.
EXTRACT_YEARS = (2014, 2023)
EXTRACT_AREAS = ("BSAI", "GOA")

# Peak-catch extract: one area, its own year span, the assessment unit whose
# species are read, and the group it is split on.
PEAK_YEARS = (2013, 2022)
PEAK_AREA = "GOA"
PEAK_STOCK_UNIT = "OROX"
PEAK_GROUP = "DEM1"

# Species code 145 booked in group DEM1 is removed before any metric.
EXCLUDED_GROUP = "DEM1"
EXCLUDED_CODE = 145

# Dispositions: discarded and retained.
DISCARDED = "D"
RETAINED = "R"

# Monitoring statuses counted as observed, and the one counted as unobserved.
OBSERVED_STATUSES = (
    "AT_SEA",
    "AT_SEA_WITH_SALMON_CENSUS",
    "FIXED_GEAR_EM",
    "TRAWL_EM_WITH_SHORESIDE",
    "TRAWL_EM",
)
UNOBSERVED_STATUS = "NO_MONITORING"
KNOWN_STATUSES = OBSERVED_STATUSES + (UNOBSERVED_STATUS,)

# The ten yes/no attributes of the species register, in register order.
FLAGS = (
    "dominance",
    "hcr_data",
    "edge_dist",
    "marketable",
    "tier_jump",
    "complex",
    "multi_tier",
    "complex_lrg",
    "inflat_spec",
    "teleost",
)
FLAG_YES = "yes"
FLAG_NO = "no"

# Quantitative metrics of the summary table that can be scored.
QUANTITATIVE_METRICS = (
    "mean_drate",
    "mean_p_ofl",
    "mean_cp_ofl",
    "mean_pobs_c",
    "cycle_yrs",
    "psa_new",
)
# Fixed divisors applied before scoring.
METRIC_DIVISORS = {"cycle_yrs": 4.0, "psa_new": 2.8}
# Metric divided by its own largest value over all stocks before scoring.
MAX_SCALED_METRIC = "mean_cp_ofl"
KNOWN_METRICS = QUANTITATIVE_METRICS + FLAGS

QUANTITATIVE = "quantitative"
QUALITATIVE = "qualitative"

# Weighting scenarios of the metric weight table; the last one switches
# metrics on or off.
SCENARIOS = ("wt_1", "wt_2", "wt_3", "wt_4", "wt_5", "wt_equal")
ACTIVE_SCENARIO = "wt_equal"

# Sweep scenario every other sweep scenario is compared with.
BASE_SCENARIO = "base"

TOP_K = 10
TOP_YES = "Yes"
TOP_NO = "No"

# Scores that differ by no more than this are tied, so that summation order
# cannot swap ranks.
TIE_GAP = 1e-9
