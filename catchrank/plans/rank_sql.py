"""Reference SQL (DuckDB) for the ranking jobs."""

from catchrank.plans.common_sql import CATCH, K3, LABEL, SCORING, SUMMARY

_ALL = f"WITH {CATCH}, {SUMMARY}, {SCORING}"

ACTIVE_METRIC_WEIGHTS_SQL = """
SELECT metric, type, yes_value, wt_1, wt_2, wt_3, wt_4, wt_5, wt_equal FROM metric_weights
WHERE wt_equal = 1 AND type = 'quantitative'
"""

WEIGHTS_LONG_SQL = f"{_ALL} SELECT * FROM wlong"
SCALED_QUANTITATIVE_METRICS_SQL = f"{_ALL} SELECT * FROM quant"
QUALITATIVE_METRICS_LONG_SQL = f"{_ALL} SELECT * FROM qual"
ENCODED_FLAGS_SQL = f"{_ALL} SELECT * FROM flags"
WEIGHTED_METRIC_VALUES_SQL = f"{_ALL} SELECT * FROM weighted"
SCENARIO_SCORES_SQL = f"{_ALL} SELECT * FROM scores"
SCENARIO_RANKS_SQL = f"{_ALL} SELECT {K3}, scenario, tot_score, final_ranks FROM ranks"
PRIORITY_RANKINGS_SQL = f"{_ALL} SELECT * FROM rankings"

SCENARIO_RANKS_NULLS_LAST_SQL = f"""{_ALL}
SELECT {K3}, scenario, tot_score,
       row_number() OVER (PARTITION BY scenario ORDER BY round(tot_score, 9) DESC NULLS LAST,
           fmp_area DESC NULLS FIRST, species_name DESC NULLS FIRST, species_group_code DESC NULLS FIRST)
       AS final_ranks
FROM scores
"""

TOP_K_STOCKS_SQL = f"{_ALL} SELECT {K3}, scenario, tot_score, final_ranks FROM rankings WHERE final_ranks <= 10"

TOP10_LEADERBOARD_SQL = f"""{_ALL}
SELECT final_ranks,
       max({LABEL}) FILTER (WHERE scenario = 'wt_1') AS wt_1,
       max({LABEL}) FILTER (WHERE scenario = 'wt_2') AS wt_2,
       max({LABEL}) FILTER (WHERE scenario = 'wt_3') AS wt_3,
       max({LABEL}) FILTER (WHERE scenario = 'wt_4') AS wt_4,
       max({LABEL}) FILTER (WHERE scenario = 'wt_5') AS wt_5,
       max({LABEL}) FILTER (WHERE scenario = 'wt_equal') AS wt_equal
FROM rankings WHERE final_ranks <= 10 GROUP BY final_ranks ORDER BY final_ranks
"""

SCENARIO_SCORE_MATRIX_SQL = f"""{_ALL}
SELECT {K3},
       max(tot_score) FILTER (WHERE scenario = 'wt_1') AS wt_1,
       max(tot_score) FILTER (WHERE scenario = 'wt_2') AS wt_2,
       max(tot_score) FILTER (WHERE scenario = 'wt_3') AS wt_3,
       max(tot_score) FILTER (WHERE scenario = 'wt_4') AS wt_4,
       max(tot_score) FILTER (WHERE scenario = 'wt_5') AS wt_5,
       max(tot_score) FILTER (WHERE scenario = 'wt_equal') AS wt_equal
FROM scores GROUP BY {K3}
"""

SCORE_CONTRIBUTIONS_SQL = f"""{_ALL},
parts AS (
    SELECT {K3}, scenario, metric,
           CASE WHEN count(weighted) = count(*) THEN sum(weighted) END AS contribution
    FROM weighted GROUP BY {K3}, scenario, metric
)
SELECT p.fmp_area, p.species_name, p.species_group_code, p.scenario, p.metric, p.contribution,
       CASE WHEN s.tot_score <> 0 THEN p.contribution / s.tot_score END AS share
FROM parts p JOIN scores s ON p.fmp_area IS NOT DISTINCT FROM s.fmp_area
  AND p.species_name IS NOT DISTINCT FROM s.species_name
  AND p.species_group_code IS NOT DISTINCT FROM s.species_group_code AND p.scenario = s.scenario
"""

SCENARIO_RANK_AGREEMENT_SQL = f"""{_ALL},
n AS (SELECT scenario, count(*) AS n FROM rankings GROUP BY scenario)
SELECT a.scenario AS scenario_a, b.scenario AS scenario_b,
       CASE WHEN any_value(n.n) >= 2 THEN 1 - 6 * sum((a.final_ranks - b.final_ranks) ^ 2)
            / (any_value(n.n) * (any_value(n.n) ^ 2 - 1)) END AS spearman,
       count(*) FILTER (WHERE a.top_stocks = 'Yes' AND b.top_stocks = 'Yes') AS top10_overlap
FROM rankings a JOIN rankings b ON a.fmp_area IS NOT DISTINCT FROM b.fmp_area
  AND a.species_name IS NOT DISTINCT FROM b.species_name
  AND a.species_group_code IS NOT DISTINCT FROM b.species_group_code AND a.scenario <> b.scenario
JOIN n ON n.scenario = a.scenario
GROUP BY a.scenario, b.scenario
"""

SCENARIO_TIE_REPORT_SQL = f"""{_ALL},
t AS (SELECT *, round(tot_score, 9) AS tie FROM scores WHERE tot_score IS NOT NULL),
g AS (SELECT scenario, tie, count(*) AS n_tied FROM t GROUP BY scenario, tie HAVING count(*) >= 2)
SELECT t.fmp_area, t.species_name, t.species_group_code, t.scenario, t.tot_score, g.n_tied
FROM t JOIN g ON t.scenario = g.scenario AND t.tie = g.tie
"""

TOP10_MEMBERSHIP_COUNT_SQL = f"""{_ALL}
SELECT {K3}, count(*) FILTER (WHERE top_stocks = 'Yes') AS n_top, min(final_ranks) AS best_rank
FROM rankings GROUP BY {K3}
"""

CONSENSUS_PRIORITY_SQL = f"""{_ALL},
per_stock AS (
    SELECT {K3}, count(*) AS n_scenarios, avg(final_ranks) AS mean_rank, min(final_ranks) AS best_rank,
           max(final_ranks) AS worst_rank
    FROM rankings GROUP BY {K3}
)
SELECT {K3}, n_scenarios, mean_rank, best_rank, worst_rank,
       row_number() OVER (ORDER BY mean_rank, fmp_area ASC NULLS FIRST, species_name ASC NULLS FIRST,
                          species_group_code ASC NULLS FIRST) AS consensus_rank
FROM per_stock
"""

STOCK_SCENARIO_PROFILE_SQL = f"""{_ALL}
SELECT {K3}, scenario, measure, value
FROM (SELECT {K3}, scenario, CAST(tot_score AS DOUBLE) AS tot_score, CAST(final_ranks AS DOUBLE) AS final_ranks
      FROM rankings)
UNPIVOT INCLUDE NULLS (value FOR measure IN (tot_score, final_ranks))
"""

RANKING_REPORT_PARTITIONS_SQL = f"{_ALL} SELECT {K3}, scenario, tot_score, final_ranks FROM rankings"

REFERENCE = {
    "active_metric_weights": ACTIVE_METRIC_WEIGHTS_SQL,
    "weights_long": WEIGHTS_LONG_SQL,
    "scaled_quantitative_metrics": SCALED_QUANTITATIVE_METRICS_SQL,
    "qualitative_metrics_long": QUALITATIVE_METRICS_LONG_SQL,
    "encoded_flags": ENCODED_FLAGS_SQL,
    "weighted_metric_values": WEIGHTED_METRIC_VALUES_SQL,
    "scenario_scores": SCENARIO_SCORES_SQL,
    "scenario_ranks": SCENARIO_RANKS_SQL,
    "scenario_ranks_nulls_last": SCENARIO_RANKS_NULLS_LAST_SQL,
    "priority_rankings": PRIORITY_RANKINGS_SQL,
    "prioritization_end_to_end": PRIORITY_RANKINGS_SQL,
    "top_k_stocks": TOP_K_STOCKS_SQL,
    "top10_leaderboard": TOP10_LEADERBOARD_SQL,
    "scenario_score_matrix": SCENARIO_SCORE_MATRIX_SQL,
    "score_contributions": SCORE_CONTRIBUTIONS_SQL,
    "scenario_rank_agreement": SCENARIO_RANK_AGREEMENT_SQL,
    "scenario_tie_report": SCENARIO_TIE_REPORT_SQL,
    "top10_membership_count": TOP10_MEMBERSHIP_COUNT_SQL,
    "consensus_priority": CONSENSUS_PRIORITY_SQL,
    "stock_scenario_profile": STOCK_SCENARIO_PROFILE_SQL,
    "ranking_report_partitions": RANKING_REPORT_PARTITIONS_SQL,
}
