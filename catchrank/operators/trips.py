"""What the trips behind the catch table show: species caught together, what
may be published, and how sure discard rates are."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchrank import config
from catchrank.operators.relational import null_safe_join

K3 = list(config.STOCK)
K4 = list(config.STOCK_CODE)
TRIP = "deployment_trip_pk"


def species_caught_together(catch: DataFrame) -> DataFrame:
    """For each area and pair of species: trips with both, with each, and the shared share of all these trips.

    A trip becomes one row with its set of species, at most as many as the
    register lists.  Trips with equal sets are added up before their pairs are made.
    """
    hauls = catch.where(F.col(TRIP).isNotNull()).groupBy("fmp_area", TRIP).agg(F.sort_array(F.collect_set("agency_species_code")).alias("codes"))
    sets = hauls.groupBy("fmp_area", "codes").agg(F.count(F.lit(1)).alias("n"))
    pairs = sets.select("fmp_area", "n", "codes", F.explode("codes").alias("code_a"))
    alone = pairs.groupBy("fmp_area", F.col("code_a").alias("code")).agg(F.sum("n").alias("n_alone"))
    both = (pairs.select("fmp_area", "n", "code_a", F.explode(F.filter("codes", lambda c: c > F.col("code_a"))).alias("code_b"))
            .groupBy("fmp_area", "code_a", "code_b").agg(F.sum("n").alias("n_both")))
    for side in "ab":
        both = both.join(alone.select("fmp_area", F.col("code").alias(f"code_{side}"), F.col("n_alone").alias(f"n_{side}")), ["fmp_area", f"code_{side}"])
    return both.select("fmp_area", "code_a", "code_b", "n_both", "n_a", "n_b",
                       (F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))).alias("overlap"))


def publishable_catch(catch: DataFrame, least_trips: int = 3) -> DataFrame:
    """Yearly catch per stock and gear, and over all gears, without any figure that rests on few trips.

    A figure with fewer than ``least_trips`` trips is withheld.  Where the
    total is shown and the withheld gears have fewer trips than that
    together, their catch could be worked out from the total.  Then the shown gear with the fewest
    trips is withheld as well; it has enough trips, so one is always enough.
    """
    year, gear = [*K3, "year"], "agency_gear_code"
    few = F.col("n_trips") < least_trips
    weight = F.coalesce(F.sum("catch_mt"), F.lit(0.0))
    trips = catch.groupBy(*year, gear, TRIP).agg(weight.alias("catch_mt"))
    cells = trips.groupBy(*year, gear).agg(F.count(TRIP).alias("n_trips"), F.sum("catch_mt").alias("catch_mt"))
    # A trip with several gears counts once in a total, and once among its withheld gears.
    marked = null_safe_join(trips, cells.select(*year, gear, few.alias("_few")), [*year, gear], "inner")
    per_trip = marked.groupBy(*year, TRIP).agg(F.sum("catch_mt").alias("catch_mt"), F.max("_few").alias("_few"))
    totals = per_trip.groupBy(*year).agg(F.count(TRIP).alias("n_trips"), F.sum("catch_mt").alias("catch_mt"),
                                         F.count(F.when(F.col("_few"), F.col(TRIP))).alias("_hidden"), F.max("_few").alias("_any"))
    exposed = totals.select(*year, (~few & F.col("_any") & (F.col("_hidden") < least_trips)).alias("_exposed"))
    fewest = Window.partitionBy(*year).orderBy(few, "n_trips", F.col(gear).asc_nulls_first())
    cells = null_safe_join(cells.withColumn("_place", F.row_number().over(fewest)), exposed, year, "inner").select(
        *year, F.lit("gear").alias("level"), gear, (few | F.col("_exposed") & (F.col("_place") == 1)).alias("withheld"), "catch_mt")
    totals = totals.select(*year, F.lit("total").alias("level"), F.lit(None).cast("string").alias(gear), few.alias("withheld"), "catch_mt")
    return cells.unionByName(totals).withColumn("catch_mt", F.when(~F.col("withheld"), F.col("catch_mt")))


# Discard rates from redrawn trips ------------------------------------------

#: Tasks among which one stock and year is dealt.
DEAL = 32
_CHUNK = 512


def _poisson_table() -> np.ndarray:
    """How often a trip counts, for each 16-bit random number: Poisson with mean 1."""
    shares = np.exp(-1) / np.cumprod([1, *range(1, 10)])
    return np.searchsorted(np.cumsum(shares), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.float32)


def _trip_counts(trips: np.ndarray, draws: int, seed: int) -> np.ndarray:
    """A row for each trip: 1, then how often it counts in each draw."""
    steps = np.arange(1, -(-draws // 4) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = trips.view(np.uint64)[:, None] + steps + np.uint64(seed) * np.uint64(0xD1B54A32D192ED03)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    counts = _poisson_table()[(x ^ (x >> np.uint64(31))).view(np.uint16)][:, :draws]
    return np.hstack([np.ones((len(trips), 1), np.float32), counts])


def _redrawn(draws: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Discarded and retained weight and retained rows of each stock and year, in every draw."""
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in [*K4, "year"])))
            trips = batch.column("trip").to_numpy()
            values = np.stack([batch.column(c).to_numpy() for c in ("discarded", "retained", "n_retained")])
            for i in range(0, len(keys), _CHUNK):
                counts = _trip_counts(trips[i:i + _CHUNK], draws, seed)
                rows: dict[tuple, list[int]] = {}
                for at, key in enumerate(keys[i:i + _CHUNK]):
                    rows.setdefault(key, []).append(at)
                for key, at in rows.items():
                    sums[key] = sums.get(key, 0) + values[:, i:i + _CHUNK][:, at] @ counts[at].astype(np.float64)
        for key, found in sums.items():
            yield pa.RecordBatch.from_pylist([{**dict(zip([*K4, "year"], key)), "sums": found.tobytes()}], schema=_SUMS)
    return run


_SUMS = pa.schema([("fmp_area", pa.string()), ("agency_species_code", pa.int64()), ("species_name", pa.string()),
                   ("species_group_code", pa.string()), ("year", pa.int64()), ("sums", pa.binary())])


def _interval(share: float):
    def run(stock: pa.Table) -> pa.Table:
        years: dict[int, np.ndarray] = {}
        for year, sums in zip(stock.column("year").to_pylist(), stock.column("sums").to_pylist()):
            years[year] = years.get(year, 0) + np.frombuffer(sums).reshape(3, -1)
        discarded, retained, rows = np.stack([years[y] for y in sorted(years)], axis=1)
        total = discarded + retained
        valid = (rows > 0) & (total != 0)
        rates = np.divide(discarded, total, out=np.zeros_like(total), where=valid).sum(axis=0)
        n = valid.sum(axis=0)
        own = stock.select(K4).slice(0, int(n[0] > 0))
        drawn = (rates[1:] / np.maximum(n[1:], 1))[n[1:] > 0]
        ends = np.quantile(drawn, [(1 - share) / 2, (1 + share) / 2], method="inverted_cdf") if len(drawn) else [None, None]
        for name, value in zip(("mean_drate", "low", "high"), (rates[0] / max(n[0], 1), *ends)):
            own = own.append_column(name, pa.array([value] * len(own), pa.float64()))
        return own
    return run


def discard_rate_intervals(catch: DataFrame, seed: int, draws: int = 2000, share: float = 0.95) -> DataFrame:
    """Mean yearly discard rate per stock code, and the range that holds the
    middle ``share`` of the means from redrawn trips.

    In a draw every trip counts as often as a Poisson number with mean 1 says,
    which follows from the seed, the trip and the draw.  So the catch is read once for
    all draws, tasks add up their own rows, and the same seed gives the same range.  A row
    without a trip is a trip of its own.  ``catch`` is the catch table without the excluded code.
    """
    own = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in config.RECORD_DESCRIPTION])
    trip = F.when(F.col(TRIP).isNull(), own).otherwise(F.xxhash64(TRIP))
    is_discarded, is_retained = (F.col("retained_or_discarded") == d for d in (config.DISCARDED, config.RETAINED))
    weight = lambda where: F.coalesce(F.sum(F.when(where, F.col("catch_mt"))), F.lit(0.0))
    units = (catch.where(F.col("catch_mt").isNotNull()).groupBy(*K4, "year", trip.alias("trip"))
             .agg(weight(is_discarded).alias("discarded"), weight(is_retained).alias("retained"),
                  F.count_if(is_retained).cast("double").alias("n_retained")))
    schema = "fmp_area string, agency_species_code long, species_name string, species_group_code string"
    return (units.repartition(*K4, "year", F.pmod("trip", F.lit(DEAL))).mapInArrow(_redrawn(draws, seed), f"{schema}, year long, sums binary")
            .groupBy(*K4).applyInArrow(_interval(share), f"{schema}, mean_drate double, low double, high double"))
