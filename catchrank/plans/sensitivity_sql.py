"""Reference SQL (DuckDB) for the sensitivity jobs."""

from catchrank.plans.common_sql import CATCH, SCORING, SUMMARY, SWEEP

_ALL = f"WITH {CATCH}, {SUMMARY}, {SCORING}, {SWEEP}"

BASELINE_VALUES_SQL = f"{_ALL} SELECT * FROM baseline"

SWEEP_LONG_SQL = ("SELECT scenario, metric, weighting FROM sweep_weights "
                  "UNPIVOT INCLUDE NULLS (weighting FOR metric IN (COLUMNS(* EXCLUDE (scenario))))")

SWEEP_SCORES_SQL = f"{_ALL} SELECT * FROM sscores"
SWEEP_RANKS_SQL = f"{_ALL} SELECT * FROM sranks"
RANK_SHIFT_SQL = f"{_ALL} SELECT name, scenario, rank, base_rank, rank_diff, varied_metric, xval FROM shift"
SENSITIVITY_RUNS_SQL = (f"{_ALL} SELECT name, scenario, scen_value, rank, varied_metric, base_rank, rank_diff, xval "
                        f"FROM shift")
SENSITIVITY_BY_METRIC_SQL = f"{_ALL} SELECT varied_metric, xval, name, rank_diff FROM shift"
SENSITIVITY_BY_STOCK_SQL = f"{_ALL} SELECT name, varied_metric, xval, rank_diff FROM shift"

MAX_RANK_SHIFT_PER_STOCK_SQL = f"""{_ALL},
m AS (SELECT name, max(abs(rank_diff)) AS max_abs_shift FROM shift GROUP BY name)
SELECT m.name, m.max_abs_shift,
       (SELECT min(varied_metric) FROM shift s WHERE s.name = m.name AND abs(s.rank_diff) = m.max_abs_shift)
       AS worst_metric
FROM m
"""

SWEEP_RANK_STABILITY_SQL = f"""{_ALL}
SELECT varied_metric, xval, avg(abs(rank_diff)) AS mean_abs_shift, max(abs(rank_diff)) AS max_abs_shift,
       count(*) FILTER (WHERE rank_diff <> 0) AS n_moved
FROM shift GROUP BY varied_metric, xval
"""

REFERENCE = {
    "baseline_values": BASELINE_VALUES_SQL,
    "sweep_long": SWEEP_LONG_SQL,
    "sweep_scores": SWEEP_SCORES_SQL,
    "sweep_ranks": SWEEP_RANKS_SQL,
    "rank_shift": RANK_SHIFT_SQL,
    "sensitivity_runs": SENSITIVITY_RUNS_SQL,
    "sensitivity_by_metric": SENSITIVITY_BY_METRIC_SQL,
    "sensitivity_by_stock": SENSITIVITY_BY_STOCK_SQL,
    "max_rank_shift_per_stock": MAX_RANK_SHIFT_PER_STOCK_SQL,
    "sweep_rank_stability": SWEEP_RANK_STABILITY_SQL,
}
