"""In-season control, release, past catch and rank stability against direct computations on the test tables."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime
from itertools import combinations
from statistics import median

import numpy as np
import pytest

from catchrank.operators import ordering, robustness, season, trips
from catchrank.operators.ordering import group_medians, number_rows
from catchrank.plans import ledger_checks, rank, sensitivity, stability
from catchrank.plans.extract import catch_exclusion, extract_catch
from tests import builders

STOCK = ("fmp_area", "species_name", "species_group_code")
CODE = ("fmp_area", "agency_species_code", "species_name", "species_group_code")


def key(row, columns=STOCK):
    return tuple(row[c] for c in columns)


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def catch(spark, folder):
    return extract_catch(spark, folder).collect()


@pytest.fixture(scope="module")
def kept_catch(spark, folder):
    return catch_exclusion(spark, folder).collect()


@pytest.fixture(scope="module")
def ledger(spark, folder):
    return spark.read.parquet(f"{folder}/catch_ledger.parquet").collect()


@pytest.fixture(scope="module")
def limits(spark, folder):
    rows = spark.read.parquet(f"{folder}/catch_limits.parquet").collect()
    return {(*key(r), r["year"], r["sub_ofl"]) for r in rows if r["sub_ofl"] is not None}


def counts(row):
    return row["weight_posted"] is not None and not (row["agency_species_code"] == 145 and row["species_group_code"] == "DEM1")


def test_limit_crossings_of_odd_rows(spark):
    """A record moves to a stock without a limit; copies, missing keys and weights, and repeated limits change nothing."""
    on = lambda month: datetime(2020, month, 1)
    ledger = builders.ledger(spark, [
        {"record_id": 1, "posted_at": on(1), "weight_posted": 6.0},
        *[{"record_id": 2, "posted_at": on(2), "weight_posted": 6.0}] * 2,
        {"record_id": 1, "posted_at": on(3), "weight_posted": 6.0, "species_name": "squid"},
        {"record_id": 3, "posted_at": on(1), "weight_posted": 50.0, "species_group_code": None},
        {"record_id": 4, "posted_at": on(1), "weight_posted": None},
        {"record_id": 5, "posted_at": on(1), "weight_posted": 50.0, "agency_species_code": 145, "species_group_code": "DEM1"}])
    stock = ("GOA", "octopus, giant", "OCTP", 2020)
    limits = builders.limits(spark, [(*stock, 10.0, 1.0), (*stock, 10.0, 2.0), (*stock, 5.0, None), (*stock, 12.0, None), (*stock, None, None),
                                     ("GOA", "octopus, giant", None, 2020, 1.0, None), ("GOA", "octopus, giant", "DEM1", 2020, 1.0, None)])
    found = season.limit_crossings(ledger, limits)
    assert sorted(map(tuple, found.collect())) == [(*stock, 5.0, on(1), 6.0, 6.0), (*stock, 10.0, on(2), 12.0, 6.0)]
    assert season.limit_crossings(ledger.limit(0), limits).count() == season.limit_crossings(ledger, limits.limit(0)).count() == 0


def series_of(rows, columns):
    out = defaultdict(lambda: [0.0] * 10)
    for r in rows:
        out[key(r, columns)][r["year"] - 2014] += r["catch_mt"] or 0.0
    return out


def best_split(series, least, price):
    """All splits, the cheapest, and of equal ones that with fewer, then earlier shifts."""
    splits = [s for n in range(len(series) // least) for s in combinations(range(least, len(series) - least + 1), n)
              if all(b - a >= least for a, b in zip((0, *s), (*s, len(series))))]
    misfit = lambda s: sum(((part - part.mean()) ** 2).sum() for part in np.split(np.array(series), s))
    cost = {s: misfit(s) + len(s) * price * misfit(()) for s in splits}
    return next(list(s) for s in splits if cost[s] <= min(cost.values()) * (1 + 1e-9))


def test_suspect_weights(spark, folder, ledger):
    latest = {}
    for r in ledger:
        if r["record_id"] not in latest or latest[r["record_id"]]["posted_at"] < r["posted_at"]:
            latest[r["record_id"]] = r
    groups, years = defaultdict(list), defaultdict(float)
    for r in latest.values():
        years[(*key(r, CODE), r["year"])] += r["weight_posted"] or 0.0
        if (r["weight_posted"] or 0) > 0:
            groups[key(r, ("agency_species_code", "agency_gear_code", "retained_or_discarded"))].append(r)
    want = {}
    for own in groups.values():
        logs = [math.log(r["weight_posted"]) for r in own]
        m = median(logs)
        s = median(abs(x - m) for x in logs)
        want |= {r["record_id"]: (math.exp(m), (x - m) / s, r["weight_posted"] / years[(*key(r, CODE), r["year"])])
                 for r, x in zip(own, logs) if s > 0 and abs(x - m) > 5 * s}
    found = {r["record_id"]: r for r in ledger_checks.suspect_weights(spark, folder).collect()}
    assert found.keys() == want.keys() and found
    for record, r in found.items():
        assert (r["typical_mt"], r["deviation"], r["year_share"]) == pytest.approx(want[record])


def test_stock_name_crosswalk(spark, folder):
    plain = lambda name: " ".join(name.replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ")).lower()
    plain = lambda name, plain=plain: " ".join(w for w in plain(name).split(" ") if w)
    listed = {key(r) for r in spark.read.parquet(f"{folder}/species_register.parquet").collect()}
    rows = defaultdict(int)
    for source in ("catch_ledger", "catch_limits"):
        for r in spark.read.parquet(f"{folder}/{source}.parquet").select(*STOCK).collect():
            rows[(source, *key(r))] += 1
    found = ledger_checks.stock_name_crosswalk(spark, folder).collect()
    assert len(found) == len(rows)
    for r in found:
        area, name, group = key(r)
        alike = [n for a, n, g in listed if (a, g) == (area, group) and group is not None and plain(n) == plain(name)]
        want = ("exact", name) if name in alike else ("alike", alike[0]) if len(alike) == 1 else ("ambiguous" if alike else "none", None)
        assert (r["match"], r["listed_name"]) == want and r["n_rows"] == rows[(r["source"], *key(r))]


def test_name_crosswalk_tells_alike_and_ambiguous_apart(spark):
    from catchrank.operators.names import name_crosswalk
    frame = lambda names: spark.createDataFrame([("GOA", n, g) for n, g in names], "fmp_area string, species_name string, species_group_code string")
    register = frame([("Névé sole", "F"), ("rock sole", "F"), ("Rock sole", "F")])
    found = name_crosswalk(register, ledger=frame([("NÉVÉ \t sole ", "F"), ("ROCK sole", "F"), ("rock sole", "F"), ("Neve sole", "F"), ("rock sole", None)]))
    assert {(r["species_name"], r["species_group_code"]): (r["match"], r["listed_name"]) for r in found.collect()} == {
        ("NÉVÉ \t sole ", "F"): ("alike", "Névé sole"), ("ROCK sole", "F"): ("ambiguous", None), ("rock sole", "F"): ("exact", "rock sole"),
        ("Neve sole", "F"): ("none", None), ("rock sole", None): ("none", None)}


def test_numbering_and_medians_of_large_groups(spark):
    rows = [(None if i % 5 else "a", float(i * 7919 % 1000)) for i in range(999)] + [("b", 3.0), ("b", 4.0), ("c", None)]
    frame = spark.createDataFrame(rows, "g string, x double").repartition(7)
    groups = defaultdict(list)
    for g, x in rows:
        groups[g].append(x)
    for r in number_rows(frame, ["g"], ["x"]).collect():
        own = sorted(groups[r["g"]], key=lambda x: -1 if x is None else x)
        assert r["total"] == len(own) and own[r["place"]] == r["x"]
    assert {r["g"]: r["m"] for r in group_medians(frame, ["g"], "x", "m").collect()} == {g: median(x) for g, x in groups.items() if g != "c"}


def test_medians_sort_only_values_near_the_middle(spark, monkeypatch):
    sorted_rows = []
    monkeypatch.setattr(ordering, "number_rows", lambda rows, *by: sorted_rows.append(rows.count()) or number_rows(rows, *by))
    groups = {"wide": [i * 7919 % 5000 / 500 for i in range(5000)], None: [-0.04, 0.04, -0.0, 0.0, -7.0, 9.0], "far apart": [-1e300, 2.0, 8.0, math.inf],
              "equal": [1.5] * 40, "one": [3.0], "not numbers": [1.0, math.nan, math.nan]}
    frame = spark.createDataFrame([(g, x) for g, own in groups.items() for x in [*own, None]], "g string, x double").repartition(5)
    found = {r["g"]: r["m"] for r in group_medians(frame, ["g"], "x", "m").collect()}
    assert math.isnan(found.pop("not numbers"))
    assert found == {g: median(x) for g, x in groups.items() if g != "not numbers"}
    assert len(sorted_rows) == 1 and sorted_rows[0] < 200


# Weights -------------------------------------------------------------------


@pytest.fixture(scope="module")
def values(spark, folder):
    """Each stock's values of the active metrics; None with a missing one."""
    out = defaultdict(lambda: defaultdict(float))
    for r in rank.weighted_metric_values(spark, folder).where("scenario = 'wt_equal'").collect():
        own = out[key(r)]
        own[r["metric"]] = None if r["value"] is None or own[r["metric"]] is None else own[r["metric"]] + r["value"]
    return {stock: None if None in v.values() else [v[m] for m in sorted(v)] for stock, v in out.items()}


def test_top10_probability(spark, folder, values):
    found = {key(r): r for r in stability.top10_probability(spark, folder).collect()}
    assert found.keys() == values.keys() and sum(r["p_top10"] for r in found.values()) == pytest.approx(min(10, len(values)))
    assert found == {key(r): r for r in stability.top10_probability(spark, folder).collect()}
    known = [s for s, v in values.items() if v is not None]
    scores = np.random.default_rng(7).random((20_000, 7)) @ np.array([values[s] for s in known]).T
    ranks = (-scores).argsort(axis=1).argsort(axis=1) + 1
    tied = {s for s in known if sum(np.allclose(values[s], values[o]) for o in known) > 1}
    for i, stock in enumerate(known):
        if stock not in tied:
            assert found[stock]["p_top10"] == pytest.approx(np.mean(ranks[:, i] <= 10), abs=0.02)
            assert found[stock]["mean_rank"] == pytest.approx(ranks[:, i].mean(), abs=0.01 * len(values))


def test_undominated_stocks(spark, folder, values):
    known = {s: np.round(v, 9) for s, v in values.items() if v is not None}
    beats = lambda a, b: (a >= b).all() and (a > b).any()
    want = {s: sum(beats(v, o) for o in known.values()) for s, v in known.items() if not any(beats(o, v) for o in known.values())}
    assert {key(r): r["n_beaten"] for r in stability.undominated_stocks(spark, folder).collect()} == want


def test_weight_breakpoints(spark, folder):
    base = defaultdict(dict)
    for r in sensitivity.baseline_values(spark, folder).collect():
        base[r["name"]][r["metric"]] = r["base_val"]
    found = stability.weight_breakpoints(spark, folder).collect()
    ranges = defaultdict(list)
    for r in sorted(found, key=lambda r: r["span"]):
        ranges[r["varied_metric"], r["name"]].append((r["from_weight"], math.inf if r["to_weight"] is None else r["to_weight"]))
        assert len(ranges[r["varied_metric"], r["name"]]) == r["span"]
    for metric in next(iter(base.values())):
        ends = sorted({e for (m, _), own in ranges.items() if m == metric for pair in own for e in pair if e < math.inf})
        for w in [(a + b) / 2 for a, b in zip(ends, ends[1:]) if b - a > 1e-5] + [ends[-1] + 1, 1000.0]:
            def place(name):
                v = base[name]
                score = None if None in v.values() else sum(x * (w if m == metric else 1) for m, x in v.items())
                return (score is None, -round(score or 0, 9), name)
            assert {n for (m, n), own in ranges.items() if m == metric and any(a < w < b for a, b in own)} == set(sorted(base, key=place)[:10])


def test_top_ranges_with_ties_missing_and_infinite_values():
    slope, rest = np.array([1.0, 1.0, 0.0, np.nan, 0.0, np.inf]), np.array([0.0, 0.0, 2.0, 1.0, 5.0, 0.0])
    assert robustness._top_ranges(slope, rest, 2, 1e-6) == [(0, 1, 5.0, math.inf), (4, 1, 0.0, 5.0), (5, 1, 0.0, math.inf)]
    assert [r[0] for r in robustness._top_ranges(slope, rest, 9, 1e-6)] == [0, 1, 2, 3, 4, 5]


def test_stock_rank_history(spark, folder):
    found = stability.stock_rank_history(spark, folder).collect()
    ranks = {(r["saved_at"], *key(r)): r["final_ranks"] for r in found}
    times = sorted({r["saved_at"] for r in found})
    for r in found:
        before = [t for t in times if t < r["saved_at"]]
        prev = ranks.get((before[-1], *key(r))) if before else None
        assert r["prev_rank"] == prev and r["rank_change"] == (None if prev is None else r["final_ranks"] - prev)
    from catchrank.operators.scoring import priority_rankings
    versions = spark.read.parquet(f"{folder}/summary_versions.parquet")
    weights = spark.read.parquet(f"{folder}/metric_weights.parquet")
    for time in times[-2:]:
        alone = priority_rankings(versions.distinct().where(versions["saved_at"] == time).drop("saved_at"), weights).where("scenario = 'wt_equal'").collect()
        assert {key(r): (r["final_ranks"], r["tot_score"]) for r in alone} == {
            key(r): (r["final_ranks"], None if r["tot_score"] is None else pytest.approx(r["tot_score"])) for r in found if r["saved_at"] == time}


def test_retrospective_rankings(spark, folder):
    from catchrank.operators import metrics, scoring
    from catchrank.plans.common import catch_of, tables
    found = stability.retrospective_rankings(spark, folder, 2).collect()
    ranks = {(r["peel"], *key(r), r["scenario"]): r["final_ranks"] for r in found}
    assert len(ranks) == len(found) and {r["peel"] for r in found} == {0, 1, 2}
    assert all(r["rank_diff"] == r["final_ranks"] - ranks[(0, *key(r), r["scenario"])] for r in found)
    t = tables(spark, folder)
    summary = metrics.summary_metrics(catch_of(t).where("year <= 2021"), t.limits().where("year <= 2021"), t.register())
    alone = scoring.priority_rankings(summary, t.weights()).collect()
    assert {(2, *key(r), r["scenario"]): r["final_ranks"] for r in alone} == {k: v for k, v in ranks.items() if k[0] == 2}


def test_poisson_counts_have_mean_and_spread_one():
    draws = trips._trip_counts(np.arange(2000, dtype=np.int64), 1000, 3)
    assert (draws[:, 0] == 1).all() and draws[:, 1:].mean() == pytest.approx(1, abs=0.01) and draws[:, 1:].var() == pytest.approx(1, abs=0.02)
    assert abs(np.corrcoef(draws[:100, 1:]) - np.eye(100)).max() < 0.2
