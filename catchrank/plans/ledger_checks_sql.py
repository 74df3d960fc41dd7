"""Reference SQL (DuckDB) for the ledger jobs."""

from catchrank.plans.common_sql import K4

_CURRENT = """
latest AS (SELECT record_id, max(posted_at) AS latest_at FROM catch_ledger GROUP BY record_id),
current_rows AS (
    SELECT DISTINCT l.* FROM catch_ledger l
    JOIN latest m ON l.record_id = m.record_id AND l.posted_at = m.latest_at
)"""

LEDGER_LATEST_VERSIONS_SQL = f"""
WITH {_CURRENT},
versions AS (SELECT record_id, count(DISTINCT posted_at) AS n_versions FROM catch_ledger GROUP BY record_id)
SELECT c.record_id, c.posted_at, v.n_versions, c.weight_posted, c.retained_or_discarded
FROM (SELECT DISTINCT record_id, posted_at, weight_posted, retained_or_discarded FROM current_rows) c
JOIN versions v ON c.record_id = v.record_id
"""

LEDGER_DUPLICATE_COPIES_SQL = """
SELECT record_id, posted_at, count(*) AS n_copies FROM catch_ledger
GROUP BY record_id, posted_at HAVING count(*) >= 2
"""

LEDGER_VALIDATION_SQL = """
SELECT DISTINCT record_id, posted_at, reason FROM (
    SELECT record_id, posted_at, 'null_weight' AS reason FROM catch_ledger WHERE weight_posted IS NULL
    UNION ALL SELECT record_id, posted_at, 'negative_weight' FROM catch_ledger WHERE weight_posted < 0
    UNION ALL SELECT record_id, posted_at, 'bad_disposition' FROM catch_ledger
        WHERE NOT coalesce(retained_or_discarded IN ('R', 'D'), false)
    UNION ALL SELECT record_id, posted_at, 'unknown_status' FROM catch_ledger
        WHERE NOT coalesce(monitoring_status IN ('AT_SEA', 'AT_SEA_WITH_SALMON_CENSUS', 'FIXED_GEAR_EM',
                                                 'TRAWL_EM_WITH_SHORESIDE', 'TRAWL_EM', 'NO_MONITORING'), false)
    UNION ALL SELECT record_id, posted_at, 'null_group' FROM catch_ledger WHERE species_group_code IS NULL
)
"""

SPECIES_NAME_VARIANTS_SQL = """
WITH spellings AS (
    SELECT agency_species_code, species_name, count(*) AS n_rows FROM catch_ledger
    GROUP BY agency_species_code, species_name
)
SELECT * FROM spellings WHERE agency_species_code IN (
    SELECT agency_species_code FROM spellings GROUP BY agency_species_code HAVING count(*) >= 2)
"""

SPECIES_GROUP_VARIANTS_SQL = f"""
WITH {_CURRENT},
per_group AS (
    SELECT fmp_area, agency_species_code, species_group_code, count(*) AS n_rows,
           coalesce(sum(weight_posted), 0) AS weight
    FROM current_rows GROUP BY fmp_area, agency_species_code, species_group_code
)
SELECT p.* FROM per_group p
JOIN (SELECT fmp_area, agency_species_code FROM per_group GROUP BY fmp_area, agency_species_code
      HAVING count(*) >= 2) m
  ON p.fmp_area IS NOT DISTINCT FROM m.fmp_area AND p.agency_species_code IS NOT DISTINCT FROM m.agency_species_code
"""

AREA_YEAR_CATCH_TOTALS_SQL = f"""
WITH {_CURRENT}
SELECT fmp_area, year, count(*) AS n_records,
       coalesce(sum(weight_posted) FILTER (WHERE retained_or_discarded = 'R'), 0) AS retained_mt,
       coalesce(sum(weight_posted) FILTER (WHERE retained_or_discarded = 'D'), 0) AS discarded_mt
FROM current_rows GROUP BY fmp_area, year
"""

LATE_POSTING_SUMMARY_SQL = f"""
WITH {_CURRENT}
SELECT fmp_area, year, year(posted_at) AS posted_year, count(*) AS n_records,
       coalesce(sum(weight_posted), 0) AS weight
FROM current_rows WHERE year(posted_at) > year
GROUP BY fmp_area, year, year(posted_at)
"""

MONITORING_STATUS_MIX_SQL = f"""
WITH {_CURRENT}
SELECT fmp_area, year, monitoring_status, count(*) AS n_records, coalesce(sum(weight_posted), 0) AS weight
FROM current_rows GROUP BY fmp_area, year, monitoring_status
"""

REVISION_IMPACT_SQL = f"""
WITH span AS (
    SELECT record_id, min(posted_at) AS first_at, max(posted_at) AS last_at FROM catch_ledger
    GROUP BY record_id HAVING count(DISTINCT posted_at) >= 2
),
ends AS (
    SELECT DISTINCT l.record_id, l.posted_at, l.weight_posted, l.year, l.fmp_area, l.agency_species_code,
           l.species_name, l.species_group_code, l.posted_at = s.first_at AS is_first
    FROM catch_ledger l JOIN span s ON l.record_id = s.record_id
    WHERE l.posted_at = s.first_at OR l.posted_at = s.last_at
)
SELECT {K4}, year,
       coalesce(sum(weight_posted) FILTER (WHERE is_first), 0) AS first_mt,
       coalesce(sum(weight_posted) FILTER (WHERE NOT is_first), 0) AS current_mt
FROM ends GROUP BY {K4}, year
"""

ALLOWLIST_PAIRS_SQL = "SELECT DISTINCT fmp_area, agency_species_code FROM species_register"

ALLOWLISTED_LEDGER_RECORDS_SQL = """
SELECT record_id, posted_at, year, fmp_area, agency_species_code, weight_posted FROM catch_ledger l
WHERE EXISTS (SELECT 1 FROM species_register r
              WHERE r.fmp_area = l.fmp_area AND r.agency_species_code = l.agency_species_code)
"""

CATCH_IN_PERIOD_AREA_SQL = """
SELECT record_id, posted_at, year, fmp_area, agency_species_code, weight_posted FROM catch_ledger
WHERE year BETWEEN 2014 AND 2023 AND fmp_area = 'GOA'
"""

REFERENCE = {
    "ledger_latest_versions": LEDGER_LATEST_VERSIONS_SQL,
    "ledger_duplicate_copies": LEDGER_DUPLICATE_COPIES_SQL,
    "ledger_validation": LEDGER_VALIDATION_SQL,
    "species_name_variants": SPECIES_NAME_VARIANTS_SQL,
    "species_group_variants": SPECIES_GROUP_VARIANTS_SQL,
    "area_year_catch_totals": AREA_YEAR_CATCH_TOTALS_SQL,
    "late_posting_summary": LATE_POSTING_SUMMARY_SQL,
    "monitoring_status_mix": MONITORING_STATUS_MIX_SQL,
    "revision_impact": REVISION_IMPACT_SQL,
    "allowlist_pairs": ALLOWLIST_PAIRS_SQL,
    "allowlisted_ledger_records": ALLOWLISTED_LEDGER_RECORDS_SQL,
    "catch_in_period_area": CATCH_IN_PERIOD_AREA_SQL,
}

