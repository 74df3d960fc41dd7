"""Reference SQL (DuckDB) for the measure jobs."""

from catchrank.plans.common_sql import (
    CATCH,
    K3,
    K4,
    OBSERVED,
    SUMMARY,
    cv,
    discard_rate,
    monitoring,
    observed_share,
    ratio,
    strict_sum,
    yearly,
)

ANNUAL_STOCK_CATCH_SQL = f"WITH {CATCH}, y AS ({yearly('catch')}) SELECT {K4}, year, c_mt FROM y"

CATCH_TREND_SQL = f"""
WITH {CATCH}, y AS ({yearly('catch_x')}), fit AS (SELECT * FROM y WHERE c_mt IS NOT NULL)
SELECT {K4}, count(*) AS n_years, min(year) AS first_year, max(year) AS last_year, avg(c_mt) AS mean_c_mt,
       regr_slope(c_mt, year) AS slope_mt_per_year,
       CASE WHEN avg(c_mt) <> 0 THEN regr_slope(c_mt, year) / avg(c_mt) END AS rel_slope
FROM fit GROUP BY {K4}
"""

PIVOT_DISPOSITION_SQL = f"WITH {CATCH}, y AS ({yearly('catch')}) SELECT {K4}, year, d, r FROM y"

ANNUAL_DISCARD_RATE_SQL = (f"WITH {CATCH}, y AS ({yearly('catch')}) "
                           f"SELECT {K4}, year, {discard_rate()} AS d_rate FROM y")

DISCARD_RATE_STATS_SQL = f"""
WITH {CATCH}, y AS ({yearly('catch_x')}), rates AS (SELECT {K4}, {discard_rate()} AS d_rate FROM y)
SELECT {K4}, avg(d_rate) AS mean_drate, {cv('d_rate')} AS cv_drate FROM rates GROUP BY {K4}
"""

_FILLED = "CASE WHEN coalesce(d, 0) + coalesce(r, 0) <> 0 THEN coalesce(d, 0) / (coalesce(d, 0) + coalesce(r, 0)) END"

DISCARD_RATE_STATS_FILLED_SQL = f"""
WITH {CATCH}, y AS ({yearly('catch_x')}), rates AS (SELECT {K4}, {_FILLED} AS d_rate FROM y)
SELECT {K4}, avg(d_rate) AS mean_drate, {cv('d_rate')} AS cv_drate FROM rates GROUP BY {K4}
"""

RECORD_COUNT_STATS_SQL = f"""
WITH {CATCH}, y AS ({yearly('catch_x')})
SELECT {K4}, avg(n_rows) AS mean_ntrip, {cv('n_rows')} AS cv_ntrip, max(n_rows) AS max_ntrip,
       min(n_rows) AS min_ntrip
FROM y GROUP BY {K4}
"""

PIVOT_MONITORING_SQL = f"WITH {CATCH}, mon AS ({monitoring('catch')}) SELECT * FROM mon"

ANNUAL_OBSERVED_SHARE_SQL = (f"WITH {CATCH}, mon AS ({monitoring('catch')}) "
                             f"SELECT {K3}, year, {observed_share()} AS pobs_c FROM mon")

OBSERVED_SHARE_STATS_SQL = f"""
WITH {CATCH}, mon AS ({monitoring('catch_x')}), p AS (SELECT {K3}, year, {observed_share()} AS pobs_c FROM mon)
SELECT {K3}, avg(pobs_c) AS mean_pobs_c, {cv('pobs_c')} AS cv_pobs_c FROM p GROUP BY {K3}
"""

LIMIT_SHARE_SQL = f"""
SELECT {K3}, CASE WHEN count({ratio('sub_ofl', 'ofl')}) = count(*) THEN avg({ratio('sub_ofl', 'ofl')}) END
       AS mean_p_ofl
FROM (SELECT DISTINCT * FROM catch_limits) GROUP BY {K3}
"""

ANNUAL_LIMIT_UTILIZATION_SQL = (f"WITH {CATCH}, {SUMMARY} "
                                f"SELECT {K3}, year, c_mt, sub_ofl, {ratio('c_mt', 'sub_ofl')} AS cp_ofl "
                                f"FROM util_rows")

LIMIT_UTILIZATION_SQL = f"WITH {CATCH}, {SUMMARY} SELECT * FROM cpofl"

CATCH_OVER_LIMIT_YEARS_SQL = (f"SELECT * FROM ({ANNUAL_LIMIT_UTILIZATION_SQL}) WHERE cp_ofl > 1")

SUMMARY_METRICS_SQL = f"WITH {CATCH}, {SUMMARY} SELECT * FROM summary"

SUMMARY_CSV_REPORT_SQL = (f"WITH {CATCH}, {SUMMARY} "
                          f"SELECT {K4}, mean_drate, mean_cp_ofl FROM summary")

STOCK_YEAR_PANEL_SQL = f"""
WITH {CATCH}, y AS ({yearly('catch')}), mon AS ({monitoring('catch')}),
p AS (SELECT {K3}, year, {observed_share()} AS pobs_c FROM mon)
SELECT y.fmp_area, y.agency_species_code, y.species_name, y.species_group_code, y.year, y.n_rows, y.c_mt,
       {discard_rate('y.d', 'y.r')} AS d_rate, p.pobs_c
FROM y LEFT JOIN p ON y.fmp_area IS NOT DISTINCT FROM p.fmp_area
   AND y.species_name IS NOT DISTINCT FROM p.species_name
   AND y.species_group_code IS NOT DISTINCT FROM p.species_group_code AND y.year = p.year
"""

CATCH_BY_GEAR_SECTOR_SQL = f"""
WITH {CATCH}
SELECT {K4}, year, agency_gear_code, gf_harvest_sector, {strict_sum('catch_mt')} AS catch_mt
FROM catch GROUP BY {K4}, year, agency_gear_code, gf_harvest_sector
"""

DISCARD_RATE_BY_GEAR_SQL = f"""
WITH {CATCH},
g AS (
    SELECT {K4}, year, agency_gear_code,
           {strict_sum('catch_mt', "retained_or_discarded = 'D'")} AS d,
           {strict_sum('catch_mt', "retained_or_discarded = 'R'")} AS r
    FROM catch GROUP BY {K4}, year, agency_gear_code
)
SELECT {K4}, year, agency_gear_code, {discard_rate()} AS d_rate FROM g
"""

_OBS_LIST = ", ".join(f"'{s}'" for s in OBSERVED)

COVERAGE_BY_AREA_YEAR_SQL = f"""
WITH {CATCH},
a AS (
    SELECT fmp_area, year,
           coalesce(sum(catch_mt) FILTER (WHERE monitoring_status IN ({_OBS_LIST})), 0) AS obs,
           sum(catch_mt) FILTER (WHERE monitoring_status = 'NO_MONITORING') AS unobs
    FROM catch GROUP BY fmp_area, year
)
SELECT fmp_area, year, CASE WHEN obs + coalesce(unobs, 0) <> 0 THEN obs / (obs + coalesce(unobs, 0)) END AS pobs_c
FROM a
"""

REFERENCE = {
    "annual_stock_catch": ANNUAL_STOCK_CATCH_SQL,
    "catch_trend_per_stock": CATCH_TREND_SQL,
    "pivot_disposition": PIVOT_DISPOSITION_SQL,
    "annual_discard_rate": ANNUAL_DISCARD_RATE_SQL,
    "discard_rate_stats": DISCARD_RATE_STATS_SQL,
    "discard_rate_stats_filled": DISCARD_RATE_STATS_FILLED_SQL,
    "record_count_stats": RECORD_COUNT_STATS_SQL,
    "pivot_monitoring": PIVOT_MONITORING_SQL,
    "annual_observed_share": ANNUAL_OBSERVED_SHARE_SQL,
    "observed_share_stats": OBSERVED_SHARE_STATS_SQL,
    "limit_share": LIMIT_SHARE_SQL,
    "annual_limit_utilization": ANNUAL_LIMIT_UTILIZATION_SQL,
    "limit_utilization": LIMIT_UTILIZATION_SQL,
    "catch_over_limit_years": CATCH_OVER_LIMIT_YEARS_SQL,
    "summary_metrics": SUMMARY_METRICS_SQL,
    "summary_csv_report": SUMMARY_CSV_REPORT_SQL,
    "stock_year_panel": STOCK_YEAR_PANEL_SQL,
    "catch_by_gear_sector": CATCH_BY_GEAR_SECTOR_SQL,
    "discard_rate_by_gear": DISCARD_RATE_BY_GEAR_SQL,
    "coverage_by_area_year": COVERAGE_BY_AREA_YEAR_SQL,
}
