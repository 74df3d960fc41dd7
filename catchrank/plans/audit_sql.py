"""Reference SQL (DuckDB) for the audit jobs."""

from catchrank.plans.common_sql import CATCH, FLAGS, K3, K4, LABEL, same

LISTED_STOCKS_SQL = f"SELECT DISTINCT {K4} FROM species_register"

LISTED_STOCKS_WITHOUT_CATCH_SQL = f"""
WITH {CATCH}
SELECT DISTINCT {K4} FROM species_register r
WHERE NOT EXISTS (SELECT 1 FROM catch c WHERE {same(K4, 'r', 'c')})
"""

CAUGHT_STOCKS_NOT_LISTED_SQL = f"""
WITH {CATCH}
SELECT {K4}, count(*) AS n_rows FROM catch c
WHERE NOT EXISTS (SELECT 1 FROM species_register r WHERE {same(K4, 'r', 'c')})
GROUP BY {K4}
"""

ORPHAN_LIMIT_STOCKS_SQL = f"""
SELECT {K3}, count(DISTINCT year) AS n_years FROM catch_limits l
WHERE NOT EXISTS (SELECT 1 FROM species_register r WHERE {same(K3, 'r', 'l')})
GROUP BY {K3}
"""

OFL_CONSISTENCY_CHECK_SQL = """
WITH lim AS (SELECT DISTINCT * FROM catch_limits),
sums AS (SELECT fmp_area, species_group_code, year, sum(sub_ofl) AS sum_sub_ofl FROM lim
         GROUP BY fmp_area, species_group_code, year),
stated AS (SELECT DISTINCT fmp_area, species_group_code, year, ofl FROM lim)
SELECT s.fmp_area, s.species_group_code, s.year, s.ofl, m.sum_sub_ofl
FROM stated s JOIN sums m ON s.fmp_area IS NOT DISTINCT FROM m.fmp_area
  AND s.species_group_code IS NOT DISTINCT FROM m.species_group_code AND s.year IS NOT DISTINCT FROM m.year
WHERE s.ofl IS NULL OR coalesce(abs(s.ofl - m.sum_sub_ofl) > 1e-6 * abs(m.sum_sub_ofl), false)
"""

REGISTER_FLAG_AUDIT_SQL = f"""
SELECT DISTINCT fmp_area, agency_species_code, species_group_code, flag, value
FROM (SELECT fmp_area, agency_species_code, species_group_code, {FLAGS} FROM species_register)
UNPIVOT INCLUDE NULLS (value FOR flag IN ({FLAGS}))
WHERE value IS NULL OR value NOT IN ('yes', 'no')
"""

REGISTER_DUPLICATE_STOCKS_SQL = f"""
SELECT {K4}, count(*) AS n_rows, count(DISTINCT r) AS n_distinct
FROM species_register r GROUP BY {K4} HAVING count(*) >= 2
"""

STOCK_LABELS_SQL = f"SELECT {K3}, {LABEL} AS label FROM (SELECT DISTINCT {K3} FROM species_register)"

WEIGHT_CONFIG_CHECK_SQL = """
WITH known(metric) AS (VALUES ('mean_drate'), ('mean_p_ofl'), ('mean_cp_ofl'), ('mean_pobs_c'), ('cycle_yrs'),
    ('psa_new'), ('dominance'), ('hcr_data'), ('edge_dist'), ('marketable'), ('tier_jump'), ('complex'),
    ('multi_tier'), ('complex_lrg'), ('inflat_spec'), ('teleost')),
swept AS (
    SELECT DISTINCT metric FROM (SELECT scenario, metric, weighting FROM sweep_weights UNPIVOT INCLUDE NULLS (weighting FOR metric IN (COLUMNS(* EXCLUDE (scenario)))))
),
named AS (
    SELECT DISTINCT 'metric_weights' AS source, metric FROM metric_weights
    UNION SELECT 'sweep_weights', metric FROM swept
    UNION SELECT DISTINCT 'sweep_lookup', varied_metric FROM sweep_lookup WHERE varied_metric IS NOT NULL
)
SELECT source, metric, 'unknown' AS problem FROM named WHERE metric NOT IN (SELECT metric FROM known)
UNION ALL
SELECT source, metric, 'not_swept' FROM named
WHERE source = 'sweep_weights' AND metric IN (SELECT metric FROM known)
  AND metric NOT IN (SELECT metric FROM metric_weights WHERE wt_equal = 1)
"""

REFERENCE = {
    "listed_stocks": LISTED_STOCKS_SQL,
    "listed_stocks_without_catch": LISTED_STOCKS_WITHOUT_CATCH_SQL,
    "caught_stocks_not_listed": CAUGHT_STOCKS_NOT_LISTED_SQL,
    "orphan_limit_stocks": ORPHAN_LIMIT_STOCKS_SQL,
    "ofl_consistency_check": OFL_CONSISTENCY_CHECK_SQL,
    "register_flag_audit": REGISTER_FLAG_AUDIT_SQL,
    "register_duplicate_stocks": REGISTER_DUPLICATE_STOCKS_SQL,
    "stock_labels": STOCK_LABELS_SQL,
    "weight_config_check": WEIGHT_CONFIG_CHECK_SQL,
}
