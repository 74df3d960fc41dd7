"""Plan shape: filters and columns reach the scan, no Python in the plan,
the top-k is cut inside the window, and the sweep plan does not grow with
the number of scenarios."""

from __future__ import annotations

import re

import pytest

from catchrank.operators import extract, ledger, scoring, sensitivity
from catchrank.plans import ledger_checks
from catchrank.plans.common import tables


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_extract_pushes_filters_and_prunes_columns(spark, small):
    t = tables(spark, small)
    plan = _plan(extract.extract_catch(t.ledger(), t.register()))
    assert "PushedFilters: [IsNotNull(year), GreaterThanOrEqual(year,2014), LessThanOrEqual(year,2023)" in plan
    # The latest-version pass reads only the record id and posting time.
    assert "ReadSchema: struct<record_id:bigint,posted_at:timestamp_ntz>" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_latest_version_drops_copies_before_moving_rows(spark, small):
    """With the per-record table too large to broadcast (the shape for a very
    large ledger; the allow-list is still broadcast by its size), copies are
    collapsed map-side before the wide rows are shuffled, the rows move once,
    on the record and its posting time, and the join to the latest posting
    reuses that partitioning.  Neither a hot record nor a hot group of copies
    lands in one task."""
    t = tables(spark, small)

    def size(frame):
        return frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()

    threshold = 2 * size(extract.allowlist_pairs(t.register()))
    assert size(ledger.latest_posting(t.ledger())) > threshold
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(threshold))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plans = [_plan(extract.extract_catch(t.ledger(), t.register()))]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    version_key = r"record_id#\d+L, posted_at#\d+"
    for plan in plans:
        assert re.search(rf"SortMergeJoin \[{version_key}\], \[_rid#\d+L, _latest_at#\d+\], (LeftSemi|Inner)", plan)
        lines = plan.splitlines()
        on_version = [i for i, line in enumerate(lines)
                      if re.search(rf"Exchange hashpartitioning\({version_key}, \d+\)", line)]
        # The wide rows move once, as one partial row per version and task
        # (a second, two-column exchange may count the versions).
        wide = [i for i in on_version if "partial_first" in lines[i + 1]]
        assert len(wide) == 1, plan
        assert re.search(rf"Aggregate\(keys?=\[{version_key}\], functions=\[partial_first", lines[wide[0] + 1]), plan
        for i, line in enumerate(lines):
            if "Exchange hashpartitioning" in line:
                # Every shuffle moves aggregated rows: one row per version, or
                # one partial maximum (and count) per record and task.
                assert re.search(r"Aggregate|Filter isnotnull\(_latest_at", lines[i + 1]), plan


def test_peak_catch_reads_only_needed_columns(spark, small):
    t = tables(spark, small)
    plan = _plan(extract.peak_catch(t.ledger(), t.register(), within_group=True))
    assert "monitoring_status" not in plan
    assert "EqualTo(fmp_area,GOA)" in plan


def test_top_k_is_limited_inside_the_window(spark):
    scores = spark.createDataFrame([("GOA", f"s{i}", "G", "wt_1", float(i)) for i in range(50)],
                                   "fmp_area string, species_name string, species_group_code string, "
                                   "scenario string, tot_score double")
    plan = _plan(scoring.top_k(scoring.scenario_ranks(scores), 10))
    assert "WindowGroupLimit" in plan


def test_sweep_plan_size_does_not_grow_with_scenarios(spark):
    base = spark.createDataFrame([("A", "m1", 1.0), ("A", "m2", 2.0), ("B", "m1", 3.0), ("B", "m2", 4.0)],
                                 "name string, metric string, base_val double")

    def sweep(n):
        return spark.createDataFrame([(f"s{i}", float(i), 1.0) for i in range(n)],
                                     "scenario string, m1 double, m2 double")

    small_plan = _plan(sensitivity.sweep_scores(base, sweep(3)))
    large_plan = _plan(sensitivity.sweep_scores(base, sweep(300)))
    assert small_plan.count("\n") == large_plan.count("\n")
    rows = sensitivity.sweep_scores(base, sweep(300)).collect()
    assert len(rows) == 600


@pytest.mark.parametrize("job", ["species_name_variants", "species_group_variants", "area_year_catch_totals", "late_posting_summary",
                                 "monitoring_status_mix", "ledger_latest_versions", "revision_impact"])
def test_whole_ledger_jobs_read_the_ledger_once(spark, small, job):
    assert _plan(getattr(ledger_checks, job)(spark, small)).count("FileScan parquet") == 1


def test_revisions_are_found_with_one_shuffle_by_record(spark, small):
    plan = _plan(ledger_checks.revision_impact(spark, small))
    assert plan.count("Exchange hashpartitioning(record_id") == 1
