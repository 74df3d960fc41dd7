"""Small cases worked out by hand, independent of the reference SQL."""

from __future__ import annotations

import datetime

import pytest

from catchrank.operators import audits, ledger, metrics, relational, scoring, sensitivity
from catchrank.plans import saved
from catchrank.sources import files
from tests import builders

DAY = [datetime.datetime(2020, 1, d) for d in range(1, 9)]
SCORES = "fmp_area string, species_name string, species_group_code string, scenario string, tot_score double"


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_revised_record(spark):
    """Record 1 is posted at 5 t, delivered again, and revised to 2 t; record 2 is never revised."""
    posted = builders.ledger(spark, [
        {"record_id": 1, "posted_at": DAY[0], "weight_posted": 5.0}, {"record_id": 1, "posted_at": DAY[0], "weight_posted": 5.0},
        {"record_id": 1, "posted_at": DAY[1], "weight_posted": 2.0, "retained_or_discarded": "D"},
        {"record_id": 2, "posted_at": DAY[2], "weight_posted": 7.0}])
    assert rows(ledger.ledger_latest_versions(posted)) == [(1, DAY[1], 2, 2.0, "D"), (2, DAY[2], 1, 7.0, "R")]
    assert [r.asDict() for r in ledger.revision_impact(posted).select("year", "first_mt", "current_mt").collect()] == [
        {"year": 2020, "first_mt": 5.0, "current_mt": 2.0}]


def test_validation_names_each_failed_check(spark):
    posted = builders.ledger(spark, [{"record_id": 1, "weight_posted": -1.0, "retained_or_discarded": "X"}, {"record_id": 2}])
    assert rows(ledger.validation_failures(posted).select("record_id", "reason")) == [(1, "bad_disposition"), (1, "negative_weight")]


def test_close_scores_tie_across_a_rounding_border(spark):
    scores = spark.createDataFrame([("GOA", "a", "G", "wt_1", 1.0000000006), ("GOA", "b", "G", "wt_1", 1.0000000004),
                                    ("GOA", "c", "G", "wt_1", 0.5), ("GOA", "d", "G", "wt_1", None)], SCORES)
    assert [r[1] for r in scoring.scenario_ranks(scores).orderBy("final_ranks").collect()] == ["d", "b", "a", "c"]
    assert rows(scoring.scenario_tie_report(scores).select("species_name", "n_tied")) == [("a", 2), ("b", 2)]


def test_rank_shift_and_labels_without_swept_metrics(spark):
    base = spark.createDataFrame([("A", "m1", 1.0), ("A", "m2", 3.0), ("B", "m1", 2.0), ("B", "m2", 1.0), ("C", "other", 9.0)],
                                 "name string, metric string, base_val double")
    sweep = spark.createDataFrame([("base", 1.0, 1.0), ("low", 1.0, 0.0)], "scenario string, m1 double, m2 double")
    scores = sensitivity.sweep_scores(base, sweep)
    assert rows(scores) == [("A", "base", 4.0), ("A", "low", 1.0), ("B", "base", 3.0), ("B", "low", 2.0), ("C", "base", None), ("C", "low", None)]
    lookup = spark.createDataFrame([("base", None, 1.0), ("low", "m2", 0.0)], "scenario string, varied_metric string, xval double")
    shifts = sensitivity.rank_shift(sensitivity.sweep_ranks(scores), lookup)
    assert rows(shifts.select("name", "rank", "base_rank", "rank_diff")) == [("A", 2, 1, 1), ("B", 1, 2, -1), ("C", 3, 3, 0)]
    assert rows(sensitivity.max_rank_shift_per_stock(shifts)) == [("A", 1, "m2"), ("B", 1, "m2"), ("C", 0, "m2")]


def test_register_rows_that_differ_only_in_stock_stay_apart(spark):
    register = builders.register(spark, [{"stock": "OTHER"}, {"stock": "OTHER"}, {"stock": "SHARK"}])
    catch = spark.createDataFrame([], builders.schemas.CATCH)
    assert metrics.summary_metrics(catch, builders.limits(spark, []), register).count() == 2


def test_metric_matrix_tells_labels_apart_that_differ_in_case(spark, scratch):
    base = spark.createDataFrame([("GOAcod", "m", 1.0), ("GOACod", "m", 2.0)], "name string, metric string, base_val double")
    matrix = sensitivity.metric_matrix(base)
    matrix.write.mode("overwrite").parquet(f"{scratch}/matrix")
    assert matrix.columns == ["metric", "GOACod", "GOAcod_2"] and rows(matrix) == [("m", 2.0, 1.0)]


def test_clean_names_are_unique(spark):
    frame = spark.createDataFrame([(1, 2, 3)], ["metric", "metric_2", "Metric "])
    assert relational.clean_names(frame).columns == ["metric", "metric_2", "metric_3"]


def test_input_folders_never_share_an_output_folder(spark):
    assert files.job_dir(spark, "job", "/a/tables") != files.job_dir(spark, "job", "/b/tables")
    assert files.job_dir(spark, "job", "/a/tables", "/mine") == "/mine"


def test_saved_tables_give_the_same_ranking(spark, scratch, small):
    first = rows(saved.ranking_from_saved_tables(spark, small, out_dir=f"{scratch}/saved"))
    assert first and first == rows(saved.ranking_from_saved_tables(spark, small, summary_path=f"{scratch}/saved/summary"))
    plan = saved.ranking_from_saved_tables(spark, small, catch_path=f"{scratch}/saved/catch", out_dir=f"{scratch}/again")
    assert first == rows(plan) and "catch_ledger" not in plan._jdf.queryExecution().toString()


def test_hand_kept_csv_is_trimmed(spark, scratch):
    path = f"{scratch}/hand-kept.csv"
    with open(path, "w") as f:  # made up for the test
        f.write('b,a\n" yes\t","x, ""y"""\nNA, \n')
    assert [r.asDict() for r in files.csv_text(spark, path).collect()] == [{"b": "yes", "a": 'x, "y"'}, {"b": None, "a": None}]


def test_inactive_sweep_metric_is_rejected(spark, small):
    from catchrank.sources.tables import Tables
    t = Tables(spark, small)
    idle = t.weights().where("wt_equal <> 1").first()["metric"]
    with pytest.raises(scoring.WeightConfigError, match="not_swept"):
        scoring.check_sweep(t.weights(), t.sweep().selectExpr("*", f"1.0D as `{idle}`"))


def test_listed_stocks_once(spark):
    assert audits.listed_stocks(builders.register(spark, [{}, {}, {"fmp_area": "BSAI"}])).count() == 2
