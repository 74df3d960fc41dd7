"""The missing-value, tie and grouping rules of the catch metrics and the
rankings, each on a few hand-built rows (odd rows included)."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from catchrank import schemas
from catchrank.operators import extract, metrics, relational, scoring, sensitivity
from tests import builders


def _by(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_rollup_null_weight_makes_group_null(spark):
    led = builders.ledger(spark, [{"weight_posted": 1.0}, {"weight_posted": None}])
    reg = builders.register(spark, [{}])
    got = extract.extract_catch(led, reg).collect()
    assert len(got) == 1 and got[0]["catch_mt"] is None


def test_latest_version_and_copies(spark):
    t0, t1 = datetime.datetime(2020, 1, 1), datetime.datetime(2021, 6, 1)
    led = builders.ledger(spark, [
        {"record_id": 1, "posted_at": t0, "weight_posted": 5.0},
        {"record_id": 1, "posted_at": t1, "weight_posted": 7.0},   # revision wins
        {"record_id": 1, "posted_at": t1, "weight_posted": 7.0},   # copy of it
        {"record_id": 2, "posted_at": t0, "weight_posted": 2.0},
        {"record_id": 2, "posted_at": t0, "weight_posted": 2.0},   # copy
        {"record_id": 3, "posted_at": t0, "weight_posted": 4.0},
        {"record_id": 3, "posted_at": t1, "weight_posted": 4.0, "year": 2010},  # revised out of range
    ])
    reg = builders.register(spark, [{}])
    got = extract.extract_catch(led, reg).collect()
    assert len(got) == 1 and got[0]["catch_mt"] == 9.0


def test_hot_record_and_hot_copies_match_a_direct_computation(spark):
    # Record 1: one version delivered 400 times.  Record 2: 60 revisions, the
    # latest moving it to another gear.  Record 3: revised out of the years,
    # with copies of both versions.  Records 4..53: one version each, some
    # discarded, one with an unknown weight.
    t0 = datetime.datetime(2020, 1, 1)
    rows = [{"record_id": 1, "weight_posted": 2.5}] * 400
    rows += [{"record_id": 2, "posted_at": t0 + datetime.timedelta(days=i), "weight_posted": float(i),
              "agency_gear_code": "HAL" if i == 59 else "TRW"} for i in range(60)]
    rows += [{"record_id": 3, "weight_posted": 9.0}] * 3
    rows += [{"record_id": 3, "posted_at": t0 + datetime.timedelta(days=1), "year": 2010}] * 3
    rows += [{"record_id": 4 + i, "weight_posted": float(i), "retained_or_discarded": "D" if i % 3 else "R"}
             for i in range(49)]
    rows += [{"record_id": 53, "weight_posted": None, "agency_gear_code": "POT"}]
    led = builders.ledger(spark, rows)
    got = {(r["agency_gear_code"], r["retained_or_discarded"]): r["catch_mt"]
           for r in extract.extract_catch(led, builders.register(spark, [{}])).collect()}

    full = [{**builders.LEDGER_DEFAULTS, **r} for r in rows]
    latest = {}
    for r in full:
        latest[r["record_id"]] = max(latest.get(r["record_id"], r["posted_at"]), r["posted_at"])
    versions = {(r["record_id"], r["posted_at"]): r for r in full if r["posted_at"] == latest[r["record_id"]]}
    weights = {}
    for r in versions.values():
        if 2014 <= r["year"] <= 2023:
            weights.setdefault((r["agency_gear_code"], r["retained_or_discarded"]), []).append(r["weight_posted"])
    want = {k: None if None in w else sum(w) for k, w in weights.items()}
    assert got == want
    assert want[("HAL", "R")] == 59.0 and want[("TRW", "R")] == 2.5 + sum(i for i in range(49) if i % 3 == 0)


def test_allowlist_is_per_area_and_plain_equality(spark):
    led = builders.ledger(spark, [{"fmp_area": "GOA"}, {"fmp_area": "BSAI"}, {"agency_species_code": 999}])
    reg = builders.register(spark, [{"fmp_area": "GOA"}, {"fmp_area": "GOA"}])  # pair listed twice
    got = extract.allowlist_semi_join(led, reg).collect()
    assert [r["fmp_area"] for r in got] == ["GOA"]


def test_discard_rate_rules(spark):
    # Years D=1,R=3; only R=2; only D=5 give 0.25, 0, NULL; mean 0.125.
    rows = [{"year": 2015, "retained_or_discarded": "D", "catch_mt": 1.0},
            {"year": 2015, "retained_or_discarded": "R", "catch_mt": 3.0},
            {"year": 2016, "retained_or_discarded": "R", "catch_mt": 2.0},
            {"year": 2017, "retained_or_discarded": "D", "catch_mt": 5.0}]
    cells = metrics.stock_year_cells(builders.catch(spark, rows))
    rates = {r["year"]: r["d_rate"] for r in metrics.annual_discard_rate(metrics.pivot_disposition(cells)).collect()}
    assert rates == {2015: 0.25, 2016: 0.0, 2017: None}
    stats = metrics.discard_rate_stats(cells).collect()[0]
    assert stats["mean_drate"] == pytest.approx(0.125)
    filled = metrics.discard_rate_stats(cells, fill_retained=True).collect()[0]
    assert filled["mean_drate"] == pytest.approx(1.25 / 3)


def test_rates_are_per_year_not_pooled(spark):
    rows = [{"year": 2015, "retained_or_discarded": "D", "catch_mt": 1.0},
            {"year": 2015, "retained_or_discarded": "R", "catch_mt": 1.0},
            {"year": 2016, "retained_or_discarded": "D", "catch_mt": 1.0},
            {"year": 2016, "retained_or_discarded": "R", "catch_mt": 3.0}]
    cells = metrics.stock_year_cells(builders.catch(spark, rows))
    rates = sorted(r["d_rate"] for r in metrics.annual_discard_rate(metrics.pivot_disposition(cells)).collect())
    assert rates == [0.25, 0.5]


def test_record_counts_count_rows_and_skip_absent_years(spark):
    rows = [{"year": 2015, "deployment_trip_pk": 7, "retained_or_discarded": "D"},
            {"year": 2015, "deployment_trip_pk": 7, "retained_or_discarded": "R"}]
    rows += [{"year": 2018, "deployment_trip_pk": i} for i in range(3)]
    got = metrics.record_count_stats(metrics.stock_year_cells(builders.catch(spark, rows))).collect()[0]
    assert (got["max_ntrip"], got["min_ntrip"], got["mean_ntrip"]) == (3, 2, 2.5)


def test_catch_trend_matches_a_direct_fit(spark):
    # Stock 100: catch in four years, one of them unknown and left out of the fit.
    rows = [{"year": 2014, "catch_mt": 2.0}, {"year": 2016, "catch_mt": 5.0}, {"year": 2016, "catch_mt": 1.0},
            {"year": 2019, "catch_mt": 3.0}, {"year": 2020, "catch_mt": None}]
    # Stock 101: a single year, so no slope.  Stock 102: catch that averages to 0.
    rows += [{"agency_species_code": 101, "year": 2015, "catch_mt": 4.0}]
    rows += [{"agency_species_code": 102, "year": y, "catch_mt": c} for y, c in [(2014, -1.0), (2015, 1.0)]]
    annual = metrics.annual_stock_catch(metrics.stock_year_cells(builders.catch(spark, rows)))
    got = _by(metrics.catch_trend(annual).collect(), "agency_species_code")
    xs, ys = [2014.0, 2016.0, 2019.0], [2.0, 6.0, 3.0]
    mx, my = sum(xs) / 3, sum(ys) / 3
    slope = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sum((x - mx) ** 2 for x in xs)
    first = got[(100,)]
    assert (first["n_years"], first["first_year"], first["last_year"]) == (3, 2014, 2019)
    assert math.isclose(first["slope_mt_per_year"], slope) and math.isclose(first["rel_slope"], slope / my)
    single = got[(101,)]
    assert single["n_years"] == 1 and single["slope_mt_per_year"] is None and single["rel_slope"] is None
    flat = got[(102,)]
    assert math.isclose(flat["slope_mt_per_year"], 2.0) and flat["rel_slope"] is None


def test_observed_share_ignores_other_statuses(spark):
    rows = [{"monitoring_status": "AT_SEA", "catch_mt": 2.0},
            {"monitoring_status": "NO_MONITORING", "catch_mt": 6.0},
            {"monitoring_status": "EM_REVIEW_PENDING", "catch_mt": 100.0},
            {"monitoring_status": None, "catch_mt": 50.0}]
    cells = metrics.stock_year_cells(builders.catch(spark, rows))
    got = metrics.annual_observed_share(metrics.pivot_monitoring(cells)).collect()[0]
    assert got["pobs_c"] == 0.25


def test_limit_utilization_is_capped_after_averaging(spark):
    lim = builders.limits(spark, [("GOA", "octopus, giant", "OCTP", 2015, 10.0, 10.0),
                                  ("GOA", "octopus, giant", "OCTP", 2016, 10.0, 10.0),
                                  ("GOA", "octopus, giant", "OCTP", 2016, 10.0, 10.0)])  # repeated line
    cells = metrics.stock_year_cells(builders.catch(spark, [{"year": 2015, "catch_mt": 15.0},
                                                             {"year": 2019, "catch_mt": 99.0}]))
    got = metrics.limit_utilization(lim, metrics.annual_stock_catch(cells)).collect()[0]
    assert got["mean_cp_ofl"] == pytest.approx(0.75)


def test_zero_limit_caps_to_one_and_zero_over_zero_is_missing(spark):
    lim = builders.limits(spark, [("GOA", "a", "G", 2015, 0.0, 1.0), ("GOA", "b", "G", 2015, 0.0, 1.0)])
    cells = metrics.stock_year_cells(builders.catch(spark, [{"species_name": "a", "species_group_code": "G",
                                                             "year": 2015, "catch_mt": 5.0}]))
    got = {r["species_name"]: r["mean_cp_ofl"]
           for r in metrics.limit_utilization(lim, metrics.annual_stock_catch(cells)).collect()}
    assert got == {"a": 1.0, "b": None}


def test_exclusion_uses_three_valued_logic(spark):
    rows = [{"agency_species_code": 145, "species_group_code": "DEM1"},
            {"agency_species_code": 145, "species_group_code": "ROCK"},
            {"agency_species_code": 145, "species_group_code": None},
            {"agency_species_code": 146, "species_group_code": None}]
    got = sorted((r["agency_species_code"], r["species_group_code"] or "")
                 for r in extract.catch_exclusion(builders.catch(spark, rows)).collect())
    assert got == [(145, "ROCK"), (146, "")]


def test_peak_catch_does_not_merge_groups(spark):
    led = builders.ledger(spark, [
        {"species_group_code": "ROCK", "weight_posted": 4.0},
        {"species_group_code": "USRK", "weight_posted": 3.0},
        {"species_group_code": "DEM1", "weight_posted": 9.0},
    ])
    reg = builders.register(spark, [{"stock": "OROX"}])
    outside = extract.peak_catch(led, reg, within_group=False).collect()[0]["max_catch"]
    within = extract.peak_catch(led, reg, within_group=True).collect()[0]["max_catch"]
    assert (outside, within) == (4.0, 9.0)


def test_null_keys_match_in_summary_joins(spark):
    catch = builders.catch(spark, [{"species_group_code": None, "retained_or_discarded": "R"}])
    reg = builders.register(spark, [{"species_group_code": None}])
    lim = builders.limits(spark, [("GOA", "octopus, giant", None, 2020, 2.0, 4.0)])
    rows = metrics.summary_metrics(catch, lim, reg).collect()
    assert len(rows) == 1
    assert rows[0]["mean_drate"] == 0.0 and rows[0]["cycle_yrs"] == 2 and rows[0]["mean_p_ofl"] == 0.5


def test_summary_full_join_keeps_both_sides(spark):
    catch = builders.catch(spark, [{"agency_species_code": 100}])
    reg = builders.register(spark, [{"agency_species_code": 200, "species_name": "skate"},
                                    {"agency_species_code": 200, "species_name": "skate"}])  # copied line
    lim = builders.limits(spark, [("GOA", "x", "OCTP", 2020, 1.0, 1.0)])
    rows = _by(metrics.summary_metrics(catch, lim, reg).collect(), "agency_species_code")
    assert set(rows) == {(100,), (200,)}
    assert rows[(100,)]["cycle_yrs"] is None and rows[(200,)]["mean_drate"] is None
    assert rows[(200,)]["cv_drate"] is None


def _scores(spark, rows):
    return spark.createDataFrame(rows, "fmp_area string, species_name string, species_group_code string, "
                                       "scenario string, tot_score double")


def test_scenario_ranks_ties_and_nulls(spark):
    scores = _scores(spark, [("GOA", "A", "G", "wt_1", 2.0), ("GOA", "B", "G", "wt_1", 2.0 + 1e-12),
                             ("GOA", "C", "G", "wt_1", None)])
    first = {r["species_name"]: r["final_ranks"] for r in scoring.scenario_ranks(scores).collect()}
    assert first == {"C": 1, "B": 2, "A": 3}
    last = {r["species_name"]: r["final_ranks"] for r in scoring.scenario_ranks(scores, nulls="last").collect()}
    assert last == {"B": 1, "A": 2, "C": 3}


def test_byte_order_puts_upper_case_first(spark):
    scores = _scores(spark, [("GOA", "octopus", "OCTP", "wt_1", 1.0), ("GOA", "Pacific", "OCTP", "wt_1", 1.0)])
    got = {r["species_name"]: r["final_ranks"] for r in scoring.scenario_ranks(scores).collect()}
    assert got == {"octopus": 1, "Pacific": 2}


def test_sweep_ranks_ties_to_earlier_label(spark):
    scores = spark.createDataFrame([("A", "s", 2.0), ("B", "s", 2.0), ("C", "s", None)],
                                   "name string, scenario string, scen_value double")
    got = {r["name"]: r["rank"] for r in sensitivity.sweep_ranks(scores).collect()}
    assert got == {"A": 1, "B": 2, "C": 3}


def test_ranks_are_a_permutation_for_any_count(spark):
    rows = [("GOA", f"s{i:03d}", "G", sc, float(i % 7)) for i in range(37) for sc in ("wt_1", "wt_2")]
    ranks = scoring.scenario_ranks(_scores(spark, rows))
    per = ranks.groupBy("scenario").agg(F.min("final_ranks"), F.max("final_ranks"),
                                        F.count_distinct("final_ranks")).collect()
    assert all(tuple(r)[1:] == (1, 37, 37) for r in per)


def test_weights_for_unknown_metrics_are_rejected(spark):
    weights = spark.createDataFrame(
        [("not_a_metric", "d", "quantitative", None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)], schemas.WEIGHTS)
    summary = spark.createDataFrame([], schemas.SUMMARY)
    with pytest.raises(scoring.WeightConfigError):
        scoring.weighted_metric_values(summary, weights)


def test_scaling_by_largest_limit_use(spark):
    summary = spark.createDataFrame(
        [("GOA", i, f"s{i}", "G", None, None, None, None, None, None, None, v, None, None, 4, *["no"] * 2, 2.8,
          *["no"] * 8) for i, v in enumerate([0.2, 0.4, None])], schemas.SUMMARY)
    long = scoring.scaled_quantitative_metrics(summary)
    got = sorted(r["value"] for r in long.where(F.col("metric") == "mean_cp_ofl").collect())
    assert got == [0.0, 0.5, 1.0]
    assert {r["value"] for r in long.where(F.col("metric") == "psa_new").collect()} == {1.0}
    assert {r["value"] for r in long.where(F.col("metric") == "cycle_yrs").collect()} == {1.0}


def test_published_scoring_example(spark):
    # Three stocks with the effective weights inferred for the published
    # rankings; a fourth stock carries the largest limit use (1).
    def row(code, name, area, drate, pofl, cpofl, psa, dom, infl, tel):
        flags = {"dominance": dom, "inflat_spec": infl, "teleost": tel}
        return (area, code, name, "OCTP", drate, None, None, None, None, None, pofl, cpofl, None, None, 2,
                flags["dominance"], "no", psa, "no", "no", "no", "no", "no", "no", flags["inflat_spec"],
                flags["teleost"])
    summary = spark.createDataFrame([
        row(870, "octopus", "BSAI", 0.7006056451365574, 1.0, 0.08652034714606649, 1.06, "yes", "no", "yes"),
        row(870, "octopus", "GOA", 0.48305147846030894, 1.0, 0.19868484004829326, 1.06, "yes", "no", "yes"),
        row(1, "shortbelly", "GOA", None, None, None, 1.32, "no", "no", "no"),
        row(2, "zz", "GOA", 0.0, 0.0, 1.0, 0.0, "no", "no", "no"),
    ], schemas.SUMMARY)
    w = [("psa_new", "quantitative", None, 1, 1, 1, 1, 1, 1), ("mean_p_ofl", "quantitative", None, 1, .5, .5, .75, .25, 1),
         ("mean_cp_ofl", "quantitative", None, 0, .5, .5, .25, .75, 1),
         ("mean_drate", "quantitative", None, 0, 0, .25, .25, .25, 1),
         ("inflat_spec", "qualitative", 1.0, 1, 1, 1, .5, 1, 1), ("dominance", "qualitative", 1.0, .5, .5, .5, .5, 1, 1),
         ("teleost", "qualitative", 1.0, 1, 1, 1, .5, 0, 1), ("complex", "qualitative", 1.0, 0, 0, 0, 0, 0, 0)]
    weights = spark.createDataFrame([(m, "d", t, y, *map(float, ws)) for m, t, y, *ws in w], schemas.WEIGHTS)
    ranks = _by(scoring.priority_rankings(summary, weights).collect(), "fmp_area", "species_name", "scenario")
    assert math.isclose(ranks[("BSAI", "octopus", "wt_1")]["tot_score"], 2.8785714285714286, rel_tol=1e-12)
    assert math.isclose(ranks[("GOA", "octopus", "wt_equal")]["tot_score"], 4.060307747080031, rel_tol=1e-12)
    assert math.isclose(ranks[("BSAI", "octopus", "wt_equal")]["tot_score"], 4.165697420854053, rel_tol=1e-12)
    assert math.isclose(ranks[("GOA", "shortbelly", "wt_1")]["tot_score"], 0.4714285714285715, rel_tol=1e-12)
    # The tie goes to the later stock key: GOA ranks above BSAI.
    assert ranks[("GOA", "octopus", "wt_1")]["final_ranks"] < ranks[("BSAI", "octopus", "wt_1")]["final_ranks"]


def test_clean_names_makes_unique_snake_case(spark):
    from catchrank.operators.relational import clean_names
    frame = spark.createDataFrame([(1, 2, 3, 4)], "`Metric` int, `metric` int, `T6 HCR-data` int, `meancpOFL` int")
    assert clean_names(frame).columns == ["metric", "metric_2", "t6_hcr_data", "meancp_ofl"]


def test_project_columns(spark):
    from catchrank.operators.relational import project_columns
    frame = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert project_columns(frame, keep=["a", "b"], drop=["b"], rename={"a": "z"}).columns == ["z"]


def test_scale_by_max_keeps_missing(spark):
    frame = spark.createDataFrame([(0.2,), (0.4,), (None,)], "v double")
    assert [r[0] for r in scoring.scale_by_max(frame, "v").collect()] == [0.5, 1.0, None]


def test_right_join_invents_a_null_keyed_row_for_an_unknown_metric(spark):
    values = spark.createDataFrame([("GOA", "m1", 2.0)], "fmp_area string, metric string, value double")
    weights = spark.createDataFrame([("m1", "wt_1", 1.0), ("unknown", "wt_1", 1.0)],
                                    "metric string, scenario string, weighting double")
    rows = {r["metric"]: r for r in scoring.scenario_right_join(values, weights).collect()}
    assert rows["m1"]["fmp_area"] == "GOA"
    assert rows["unknown"]["fmp_area"] is None and rows["unknown"]["value"] is None


def test_natural_joins_use_shared_columns_and_match_missing_keys(spark):
    left = spark.createDataFrame([("GOA", None, 1.0), ("BSAI", "sole", 2.0), ("GOA", "skate", 3.0)],
                                 "area string, name string, x double")
    right = spark.createDataFrame([("GOA", None, 10.0), ("BSAI", "sole", 20.0), ("AI", "cod", 30.0)],
                                  "area string, name string, y double")
    got = relational.natural_left_join(left, right)
    assert got.columns == ["area", "name", "x", "y"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [("GOA", None, 1.0, 10.0), ("BSAI", "sole", 2.0, 20.0), ("GOA", "skate", 3.0, None)], key=str)
    full = relational.natural_full_join(left, right)
    assert sorted(map(tuple, full.collect()), key=str) == sorted(
        [("GOA", None, 1.0, 10.0), ("BSAI", "sole", 2.0, 20.0), ("GOA", "skate", 3.0, None),
         ("AI", "cod", None, 30.0)], key=str)
    on_area = relational.natural_left_join(left.drop("name"), right.drop("name"), on=["area"])
    assert on_area.where("area = 'GOA'").count() == 2
    with pytest.raises(ValueError):
        relational.natural_left_join(left.select("x"), right.select("y"))


def test_consensus_priority_orders_by_mean_rank_with_key_ties(spark):
    # Two stocks named B tie on mean rank 2.5; the one with a missing group
    # comes first.  A leads on mean rank, C trails.
    rows = [("GOA", "A", "G", "wt_1", 1), ("GOA", "A", "G", "wt_2", 1),
            ("GOA", "B", "G", "wt_1", 2), ("GOA", "B", "G", "wt_2", 3),
            ("GOA", "B", None, "wt_1", 3), ("GOA", "B", None, "wt_2", 2),
            ("GOA", "C", "G", "wt_1", 4), ("GOA", "C", "G", "wt_2", 4)]
    rankings = spark.createDataFrame(
        [(*r[:4], None, r[4], "No") for r in rows],
        "fmp_area string, species_name string, species_group_code string, scenario string, tot_score double, "
        "final_ranks bigint, top_stocks string")
    got = sorted(scoring.consensus_priority(rankings).collect(), key=lambda r: r["consensus_rank"])
    assert [(r["species_name"], r["species_group_code"], r["consensus_rank"]) for r in got] == [
        ("A", "G", 1), ("B", None, 2), ("B", "G", 3), ("C", "G", 4)]
    b = got[2]
    assert (b["n_scenarios"], b["mean_rank"], b["best_rank"], b["worst_rank"]) == (2, 2.5, 2, 3)


def test_rank_agreement_matches_a_direct_pairing(spark):
    # Four stocks under three scenarios; stock D is not ranked under wt_3,
    # and one stock has a missing group.
    ranks = {"wt_1": {"A": 1, "B": 2, "C": 3, "D": 4},
             "wt_2": {"A": 2, "B": 1, "C": 4, "D": 3},
             "wt_3": {"A": 3, "B": 1, "C": 2}}
    top = {"A", "B"}
    rows = [("GOA", name, None if name == "C" else "G", sc, None, r, "Yes" if name in top and r <= 2 else "No")
            for sc, by in ranks.items() for name, r in by.items()]
    rankings = spark.createDataFrame(rows, "fmp_area string, species_name string, species_group_code string, "
                                           "scenario string, tot_score double, final_ranks bigint, top_stocks string")
    got = {(r["scenario_a"], r["scenario_b"]): r
           for r in scoring.scenario_rank_agreement(rankings, ("wt_1", "wt_2", "wt_3", "wt_4")).collect()}
    assert set(got) == {(a, b) for a in ranks for b in ranks if a != b}
    for (a, b), row in got.items():
        shared = set(ranks[a]) & set(ranks[b])
        n = len(ranks[a])
        d2 = sum((ranks[a][s] - ranks[b][s]) ** 2 for s in shared)
        assert math.isclose(row["spearman"], 1 - 6 * d2 / (n * (n * n - 1)))
        both_top = {s for s in shared if s in top and ranks[a][s] <= 2 and ranks[b][s] <= 2}
        assert row["top10_overlap"] == len(both_top)


def test_filters_projection_order_and_append(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("c", None)], "g string, n int")
    values = lambda df: [tuple(r) for r in df.collect()]
    assert values(relational.filter_equality(rows, "g", "a")) == [("a", 1)]
    assert values(relational.filter_equality(rows, "g", "a", negate=True)) == [("b", 2), ("c", None)]
    assert values(relational.filter_membership(rows, g=("a", "b"), n=(2, 3))) == [("b", 2)]
    assert relational.filter_membership(rows).count() == 4
    assert relational.project_columns(rows.withColumn("x", F.lit(0)), keep=["g", "x", "n"], drop=["x"], rename={"n": "m"}).columns == ["g", "m"]
    assert values(relational.sort_rows(rows, ["n"])) == [("a", 1), ("b", 2), (None, 3), ("c", None)]
    assert values(relational.sort_rows(rows, ["g"], descending=True)) == [("c", None), ("b", 2), ("a", 1), (None, 3)]
    both = relational.union_by_name(rows, rows.select("n"))
    assert both.columns == ["g", "n"] and both.count() == 8 and both.where("g is null").count() == 5
