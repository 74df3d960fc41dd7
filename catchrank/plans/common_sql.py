"""Shared pieces of the reference SQL: common table expressions that restate
the catch table, the summary table and the weighted values in DuckDB.

Each piece is a comma-separated list of ``name AS (...)`` definitions meant
to follow ``WITH``; the input tables are views named after them.
"""

K3 = "fmp_area, species_name, species_group_code"
K4 = "fmp_area, agency_species_code, species_name, species_group_code"
K13 = ("year, fmp_area, fmp_subarea, reporting_area_code, agency_gear_code, agency_species_code, "
       "species_name, species_group_code, retained_or_discarded, gf_harvest_sector, deployment_trip_pk, "
       "monitoring_status, sampling_strata_deployment_category")


def same(cols: str, left: str, right: str) -> str:
    """Null-safe equality of the listed columns between two aliases."""
    return " AND ".join(f"{left}.{c.strip()} IS NOT DISTINCT FROM {right}.{c.strip()}" for c in cols.split(","))


def strict_sum(value: str, where: str | None = None) -> str:
    """Sum that is NULL when a summed value is NULL (or no row qualifies)."""
    if where is None:
        return f"CASE WHEN count({value}) = count(*) THEN sum({value}) END"
    return (f"CASE WHEN count({value}) FILTER (WHERE {where}) = count(*) FILTER (WHERE {where}) "
            f"THEN sum({value}) FILTER (WHERE {where}) END")


def cv(value: str) -> str:
    """Sample CV over the non-missing values; 0 when undefined or not finite."""
    return (f"coalesce(CASE WHEN isfinite(stddev_samp({value}) / nullif(avg({value}), 0)) "
            f"THEN stddev_samp({value}) / nullif(avg({value}), 0) END, 0)")


def ratio(num: str, den: str) -> str:
    """Division that never fails: x/0 is +-inf for x != 0, 0/0 is NULL."""
    return (f"CASE WHEN {den} = 0 THEN (CASE WHEN {num} > 0 THEN CAST('inf' AS DOUBLE) "
            f"WHEN {num} < 0 THEN CAST('-inf' AS DOUBLE) END) ELSE CAST({num} AS DOUBLE) / {den} END")


# Current versions of the ledger, and the catch table with and without the
# excluded code.
CATCH = f"""
latest AS (
    SELECT record_id, max(posted_at) AS latest_at FROM catch_ledger GROUP BY record_id
),
current_rows AS (
    SELECT DISTINCT l.* FROM catch_ledger l
    JOIN latest m ON l.record_id = m.record_id AND l.posted_at = m.latest_at
),
catch AS (
    SELECT {K13}, {strict_sum('weight_posted')} AS catch_mt
    FROM current_rows c
    WHERE year BETWEEN 2014 AND 2023 AND fmp_area IN ('BSAI', 'GOA')
      AND EXISTS (SELECT 1 FROM species_register r
                  WHERE r.fmp_area = c.fmp_area AND r.agency_species_code = c.agency_species_code)
    GROUP BY {K13}
),
catch_x AS (
    SELECT * FROM catch
    WHERE NOT coalesce(agency_species_code = 145 AND coalesce(species_group_code = 'DEM1', true), false)
)"""

OBSERVED = ["AT_SEA", "AT_SEA_WITH_SALMON_CENSUS", "FIXED_GEAR_EM", "TRAWL_EM_WITH_SHORESIDE", "TRAWL_EM"]
STATUSES = OBSERVED + ["NO_MONITORING"]


def yearly(source: str) -> str:
    """Per stock code and year: rows, catch, discarded and retained catch."""
    return f"""
    SELECT {K4}, year, count(*) AS n_rows, {strict_sum('catch_mt')} AS c_mt,
           {strict_sum('catch_mt', "retained_or_discarded = 'D'")} AS d,
           {strict_sum('catch_mt', "retained_or_discarded = 'R'")} AS r
    FROM {source} GROUP BY {K4}, year"""


def discard_rate(d: str = "d", r: str = "r") -> str:
    return f"CASE WHEN coalesce({d}, 0) + {r} <> 0 THEN coalesce({d}, 0) / (coalesce({d}, 0) + {r}) END"


def monitoring(source: str) -> str:
    """Per stock and year: catch under each known status, one column each."""
    cols = ", ".join(f"{strict_sum('catch_mt', f'monitoring_status = {chr(39)}{s}{chr(39)}')} AS {s.lower()}"
                     for s in STATUSES)
    return f"SELECT {K3}, year, {cols} FROM {source} GROUP BY {K3}, year"


def observed_share() -> str:
    observed = " + ".join(f"coalesce({s.lower()}, 0)" for s in OBSERVED)
    total = f"({observed}) + coalesce(no_monitoring, 0)"
    return f"CASE WHEN {total} <> 0 THEN ({observed}) / ({total}) END"


FLAGS = ("dominance, hcr_data, edge_dist, marketable, tier_jump, complex, multi_tier, complex_lrg, "
         "inflat_spec, teleost")

# The summary table (needs CATCH first).
SUMMARY = f"""
yearly AS ({yearly('catch_x')}),
drate AS (
    SELECT {K4}, avg({discard_rate()}) AS mean_drate, {cv(discard_rate())} AS cv_drate
    FROM yearly GROUP BY {K4}
),
ntrip AS (
    SELECT {K4}, avg(n_rows) AS mean_ntrip, {cv('n_rows')} AS cv_ntrip,
           max(n_rows) AS max_ntrip, min(n_rows) AS min_ntrip
    FROM yearly GROUP BY {K4}
),
lim AS (SELECT DISTINCT * FROM catch_limits),
pofl AS (
    SELECT {K3}, CASE WHEN count({ratio('sub_ofl', 'ofl')}) = count(*) THEN avg({ratio('sub_ofl', 'ofl')}) END
           AS mean_p_ofl
    FROM lim GROUP BY {K3}
),
util_rows AS (
    SELECT l.fmp_area, l.species_name, l.species_group_code, l.year,
           CASE WHEN y.hit IS NULL THEN 0.0 ELSE y.c_mt END AS c_mt, l.sub_ofl
    FROM lim l LEFT JOIN (SELECT *, 1 AS hit FROM yearly) y
      ON {same(K3 + ', year', 'l', 'y')}
),
util AS (
    SELECT {K3}, {ratio('coalesce(c_mt, 0)', 'sub_ofl')} AS cp_ofl FROM util_rows
),
cpofl AS (
    SELECT {K3}, CASE WHEN m > 1 THEN 1.0 ELSE m END AS mean_cp_ofl
    FROM (SELECT {K3}, CASE WHEN count(cp_ofl) = count(*) THEN avg(cp_ofl) END AS m FROM util GROUP BY {K3})
),
mon AS ({monitoring('catch_x')}),
pobs AS (SELECT {K3}, year, {observed_share()} AS pobs_c FROM mon),
obs AS (
    SELECT {K3}, avg(pobs_c) AS mean_pobs_c, {cv('pobs_c')} AS cv_pobs_c FROM pobs GROUP BY {K3}
),
measures AS (
    SELECT d.*, n.mean_ntrip, n.cv_ntrip, n.max_ntrip, n.min_ntrip, p.mean_p_ofl, c.mean_cp_ofl,
           o.mean_pobs_c, o.cv_pobs_c
    FROM drate d
    LEFT JOIN ntrip n ON {same(K4, 'd', 'n')}
    LEFT JOIN pofl p ON {same(K3, 'd', 'p')}
    LEFT JOIN cpofl c ON {same(K3, 'd', 'c')}
    LEFT JOIN obs o ON {same(K3, 'd', 'o')}
),
attrs AS (SELECT {K4}, cycle_yrs, psa_new, {FLAGS} FROM (SELECT DISTINCT * FROM species_register)),
summary AS (
    SELECT coalesce(m.fmp_area, a.fmp_area) AS fmp_area,
           coalesce(m.agency_species_code, a.agency_species_code) AS agency_species_code,
           coalesce(m.species_name, a.species_name) AS species_name,
           coalesce(m.species_group_code, a.species_group_code) AS species_group_code,
           m.mean_drate, m.cv_drate, m.mean_ntrip, m.cv_ntrip, m.max_ntrip, m.min_ntrip,
           m.mean_p_ofl, m.mean_cp_ofl, m.mean_pobs_c, m.cv_pobs_c,
           a.cycle_yrs, a.dominance, a.hcr_data, a.psa_new, a.edge_dist, a.marketable, a.tier_jump,
           a.complex, a.multi_tier, a.complex_lrg, a.inflat_spec, a.teleost
    FROM measures m FULL JOIN attrs a ON {same(K4, 'm', 'a')}
)"""


def _fill(expr: str) -> str:
    return f"coalesce(CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END, 0)"


# Metric values, weights, scores and ranks (needs CATCH and SUMMARY first).
SCORING = f"""
wts AS (SELECT * FROM metric_weights WHERE wt_equal = 1),
maxcp AS (SELECT max(mean_cp_ofl) AS mx FROM summary),
scaled AS (
    SELECT {K3}, agency_species_code,
           {_fill('CAST(mean_drate AS DOUBLE)')} AS mean_drate,
           {_fill('CAST(mean_p_ofl AS DOUBLE)')} AS mean_p_ofl,
           {_fill(ratio('mean_cp_ofl', '(SELECT mx FROM maxcp)'))} AS mean_cp_ofl,
           {_fill('CAST(mean_pobs_c AS DOUBLE)')} AS mean_pobs_c,
           {_fill('cycle_yrs / 4.0')} AS cycle_yrs,
           {_fill('psa_new / 2.8')} AS psa_new
    FROM summary
),
quant AS (
    SELECT {K3}, agency_species_code, metric, value FROM scaled
    UNPIVOT INCLUDE NULLS (value FOR metric IN (mean_drate, mean_p_ofl, mean_cp_ofl, mean_pobs_c, cycle_yrs,
                                                psa_new))
),
qual AS (
    SELECT {K3}, agency_species_code, metric, flag_value
    FROM (SELECT {K3}, agency_species_code, {FLAGS} FROM summary)
    UNPIVOT INCLUDE NULLS (flag_value FOR metric IN ({FLAGS}))
),
flags AS (
    SELECT q.fmp_area, q.species_name, q.species_group_code, q.agency_species_code, q.metric,
           CASE WHEN q.flag_value = 'yes' THEN w.yes_value WHEN q.flag_value IS NOT NULL THEN 0.0 END AS value
    FROM qual q JOIN wts w ON q.metric = w.metric AND w.type = 'qualitative'
),
wlong AS (
    SELECT metric, scenario, weighting, type, yes_value
    FROM (SELECT metric, type, yes_value, wt_1, wt_2, wt_3, wt_4, wt_5, wt_equal FROM wts)
    UNPIVOT INCLUDE NULLS (weighting FOR scenario IN (wt_1, wt_2, wt_3, wt_4, wt_5, wt_equal))
),
weighted AS (
    SELECT v.fmp_area, v.species_name, v.species_group_code, v.agency_species_code, v.metric, w.scenario,
           v.value, w.weighting, v.value * w.weighting AS weighted
    FROM (SELECT * FROM quant UNION ALL SELECT * FROM flags) v JOIN wlong w ON v.metric = w.metric
),
scores AS (
    SELECT {K3}, scenario, {strict_sum('weighted')} AS tot_score FROM weighted GROUP BY {K3}, scenario
),
ranks AS (
    SELECT *, row_number() OVER (PARTITION BY scenario ORDER BY round(tot_score, 9) DESC NULLS FIRST,
           fmp_area DESC NULLS FIRST, species_name DESC NULLS FIRST, species_group_code DESC NULLS FIRST)
           AS final_ranks
    FROM scores
),
rankings AS (
    SELECT {K3}, scenario, tot_score, final_ranks,
           CASE WHEN final_ranks <= 10 THEN 'Yes' ELSE 'No' END AS top_stocks
    FROM ranks
)"""

LABEL = "coalesce(fmp_area, 'NA') || coalesce(species_name, 'NA') || coalesce(species_group_code, 'NA')"

# Sweep scores, ranks and rank shifts (needs CATCH, SUMMARY and SCORING first).
SWEEP = f"""
baseline AS (
    SELECT name, metric, CASE WHEN count(value) = count(*) THEN avg(value) END AS base_val
    FROM (SELECT {LABEL} AS name, metric, value FROM weighted WHERE scenario = 'wt_equal')
    GROUP BY name, metric
),
slong AS (
    SELECT scenario, metric, weighting FROM sweep_weights UNPIVOT INCLUDE NULLS (weighting FOR metric IN (COLUMNS(* EXCLUDE (scenario))))
),
n_swept AS (SELECT count(DISTINCT metric) AS n FROM slong),
sscores AS (
    SELECT b.name, s.scenario,
           CASE WHEN count(*) = (SELECT n FROM n_swept) AND count(b.base_val * s.weighting) = count(*)
                THEN sum(b.base_val * s.weighting) END AS scen_value
    FROM baseline b JOIN slong s ON b.metric = s.metric
    GROUP BY b.name, s.scenario
),
sranks AS (
    SELECT *, row_number() OVER (PARTITION BY scenario ORDER BY round(scen_value, 9) DESC NULLS LAST, name ASC)
           AS rank
    FROM sscores
),
shift AS (
    SELECT r.name, r.scenario, r.scen_value, r.rank, b.rank AS base_rank, r.rank - b.rank AS rank_diff,
           l.varied_metric, l.xval
    FROM sranks r
    LEFT JOIN (SELECT name, rank FROM sranks WHERE scenario = 'base') b ON r.name = b.name
    LEFT JOIN (SELECT DISTINCT scenario, varied_metric, xval FROM sweep_lookup) l ON r.scenario = l.scenario
    WHERE r.scenario <> 'base'
)"""
