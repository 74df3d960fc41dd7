"""Reference SQL (DuckDB) for the extract jobs."""

from catchrank.plans.common_sql import CATCH, strict_sum

EXTRACT_CATCH_SQL = f"WITH {CATCH} SELECT * FROM catch"

CATCH_EXCLUSION_SQL = f"WITH {CATCH} SELECT * FROM catch_x"


def _peak(kept: str) -> str:
    return f"""
WITH latest AS (SELECT record_id, max(posted_at) AS latest_at FROM catch_ledger GROUP BY record_id),
current_rows AS (
    SELECT DISTINCT l.* FROM catch_ledger l
    JOIN latest m ON l.record_id = m.record_id AND l.posted_at = m.latest_at
),
yearly AS (
    SELECT year, fmp_area, species_name, species_group_code, {strict_sum('weight_posted')} AS catch_mt
    FROM current_rows
    WHERE fmp_area = 'GOA' AND year BETWEEN 2013 AND 2022
      AND agency_species_code IN (SELECT agency_species_code FROM species_register
                                  WHERE fmp_area = 'GOA' AND stock = 'OROX')
    GROUP BY year, fmp_area, species_name, species_group_code
)
SELECT species_name, CASE WHEN count(catch_mt) = count(*) THEN max(catch_mt) END AS max_catch
FROM yearly WHERE {kept} GROUP BY species_name
"""


PEAK_CATCH_OUTSIDE_GROUP_SQL = _peak("species_group_code <> 'DEM1'")
PEAK_CATCH_WITHIN_GROUP_SQL = _peak("species_group_code = 'DEM1'")

REFERENCE = {
    "extract_catch": EXTRACT_CATCH_SQL,
    "catch_exclusion": CATCH_EXCLUSION_SQL,
    "catch_incremental_merge": EXTRACT_CATCH_SQL,
    "peak_catch_outside_group": PEAK_CATCH_OUTSIDE_GROUP_SQL,
    "peak_catch_within_group": PEAK_CATCH_WITHIN_GROUP_SQL,
}
