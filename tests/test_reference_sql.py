"""Every job with a fixed answer against its DuckDB reference SQL."""

from __future__ import annotations

import pytest

from catchrank.plans import (
    audit,
    end_to_end,
    extract,
    ledger_checks,
    measure,
    rank,
    reference_sql,
    sensitivity,
)
from tests.compare import diff, duckdb_rows

JOBS = {}
for module in (audit, end_to_end, extract, ledger_checks, measure, rank, sensitivity):
    for name in reference_sql.all_sql():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)

NAMES = sorted(reference_sql.all_sql())

# Jobs exercising every rule, rerun on the table copy with nulls, repeated
# rows and repeated keys.
ODD = ["extract_catch", "summary_metrics", "priority_rankings", "sensitivity_runs", "ledger_latest_versions",
       "ledger_validation", "revision_impact", "species_group_variants", "limit_utilization",
       "annual_limit_utilization", "ofl_consistency_check", "register_flag_audit", "register_duplicate_stocks",
       "caught_stocks_not_listed", "listed_stocks_without_catch", "orphan_limit_stocks", "summary_csv_report",
       "top10_leaderboard", "peak_catch_outside_group", "peak_catch_within_group", "stock_year_panel",
       "coverage_by_area_year", "late_posting_summary", "catch_incremental_merge", "scenario_tie_report",
       "catch_trend_per_stock", "consensus_priority"]


def test_every_reference_query_has_a_job():
    assert set(NAMES) <= set(JOBS)


def _check(spark, folder, name):
    frame = JOBS[name](spark, folder)
    cols, expected = duckdb_rows(folder, reference_sql.load(name))
    assert list(frame.columns) == cols
    problems = diff(frame.collect(), expected)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, small, name):
    _check(spark, small, name)


@pytest.mark.parametrize("name", ODD)
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    _check(spark, odd, name)
