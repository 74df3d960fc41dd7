"""How far priorities rest on the metric weights.

All tables here have one row for each stock and metric.  The number of stocks
is bounded by the register and by the names and groups used in the ledger.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchrank import config
from catchrank.functions import strict_sum
from catchrank.operators.scoring import scenario_ranks

K3 = list(config.STOCK)


def stock_metric_values(weighted: DataFrame) -> DataFrame:
    """Unweighted value of each active metric per stock, added up over its codes; NULL if any value is."""
    return (weighted.where(F.col("scenario") == config.ACTIVE_SCENARIO)
            .groupBy(*K3, "metric").agg(strict_sum("value").alias("value")))


def top_k_probability(values: DataFrame, seed: int, draws: int = 20_000, k: int = config.TOP_K) -> DataFrame:
    """How likely each stock is among the ``k`` best when every metric's weight
    is drawn evenly between 0 and 1, and the rank to expect.

    The error of a probability falls with the root of ``draws``: 20,000 give a
    standard deviation of at most 0.0035.  A weight follows from the seed, the draw
    and the metric, so the same seed gives the same rows however tasks are dealt.
    """
    stocks = (values.groupBy(*K3).agg(F.sort_array(F.collect_list(F.struct("metric", "value"))).alias("terms"))
              .agg(F.collect_list(F.struct(*K3, "terms"))).scalar())

    def drawn(metric):
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("scenario"), metric), 11) * 2.0 ** -53

    score = F.aggregate("_s.terms", F.lit(0.0), lambda total, term: total + term["value"] * drawn(term["metric"]))
    scores = (values.sparkSession.range(draws).select(F.col("id").alias("scenario"), stocks.alias("_stocks"))
              .select("scenario", F.explode("_stocks").alias("_s"))
              .select(*[F.col(f"_s.{key}").alias(key) for key in K3], "scenario", score.alias("tot_score")))
    return scenario_ranks(scores, nulls="last").groupBy(*K3).agg(
        (F.count_if(F.col("final_ranks") <= k) / draws).alias("p_top10"), F.avg("final_ranks").alias("mean_rank"))


def undominated_stocks(values: DataFrame, digits: int = 9) -> DataFrame:
    """Stocks that no other stock beats, and how many each of them beats.

    One stock beats another if it is as high in every metric and higher in
    one.  Stocks with a missing value can't be compared and are left out.  Each
    different set of values is compared with all others once, inside its row.
    """
    vectors = (values.groupBy(*K3).agg(strict_sum("value").alias("_known"),
                                       F.sort_array(F.collect_list(F.struct("metric", F.round("value", digits).alias("value")))).alias("_pairs"))
               .where(F.col("_known").isNotNull()).select(*K3, F.col("_pairs.value").alias("v")))
    distinct = vectors.groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    others = distinct.agg(F.collect_list(F.struct("v", "n"))).scalar()

    def beats(a, b):
        return F.forall(F.zip_with(a, b, lambda x, y: x >= y), lambda x: x) & (a != b)

    best = (distinct.select("v").withColumn("_others", others)
            .where(~F.exists("_others", lambda o: beats(o["v"], F.col("v"))))
            .select("v", F.aggregate(F.filter("_others", lambda o: beats(F.col("v"), o["v"])), F.lit(0).cast("bigint"),
                                     lambda n, o: n + o["n"]).alias("n_beaten")))
    return vectors.join(best, "v").select(*K3, "n_beaten")


def _top_ranges(slope: np.ndarray, rest: np.ndarray, k: int, narrow: float) -> list[tuple[int, int, float, float]]:
    """``(name, span, from, to)`` where each line ``rest + w * slope`` is among the ``k`` highest for w from 0.

    Lines come in the order that ties follow.  For each line, the points where
    others cross it are sorted, and the number of lines above it is counted along the way.
    """
    with np.errstate(invalid="ignore"):
        top = np.isinf(slope + rest) & (slope + rest > 0)
        lowest = np.isnan(slope + rest)
    level = np.where(lowest, 0, np.where(top, 2, 1))
    out = []
    for i in range(len(slope)):
        same = (level == level[i]) & (np.arange(len(slope)) != i)
        fixed = np.count_nonzero(level > level[i])
        if level[i] != 1:
            fixed += np.count_nonzero(same[:i])
            same[:] = False
        tilt, lead = slope[same] - slope[i], rest[same] - rest[i]
        tied = (np.abs(tilt) <= 1e-9) & (np.abs(lead) <= 1e-9)
        fixed += np.count_nonzero(tied & (np.flatnonzero(same) < i))
        tilt, lead = np.where(np.abs(tilt) <= 1e-12, 0, tilt)[~tied], lead[~tied]
        above = (lead > 0) | (lead == 0) & (tilt > 0)
        crosses = lead * tilt < 0
        at = -lead[crosses] / tilt[crosses]
        order = np.argsort(at)
        count = fixed + np.count_nonzero(above) + np.concatenate([[0], np.cumsum(np.where(above[crosses], -1, 1)[order])])
        begins, ends = np.concatenate([[0], at[order]]), np.concatenate([at[order], [np.inf]])
        spans: list[list[float]] = []
        for begin, end in zip(begins[count < k], ends[count < k]):
            if spans and begin - spans[-1][1] < narrow:
                spans[-1][1] = end
            else:
                spans.append([begin, end])
        out += [(i, n, *span) for n, span in enumerate((s for s in spans if s[1] - s[0] >= narrow), 1)]
    return out


def weight_breakpoints(baseline: DataFrame, k: int = config.TOP_K, narrow: float = 1e-6) -> DataFrame:
    """The ranges of each metric's weight in which a stock label is among the
    ``k`` best, all other weights being 1.

    A label's score is a straight line over the varied weight, so the ends
    are the points where two lines cross.  Each metric is worked out in one
    task over one row per label.  Ranges and gaps below ``narrow`` don't count.
    """
    totals = baseline.groupBy("name").agg(strict_sum("base_val").alias("total"), F.sort_array(F.collect_list(
        F.struct("metric", "base_val"))).alias("parts"))
    # The others are added up without the varied one, which may be infinite.
    lines = totals.select("name", F.explode("parts").alias("own"), "total", "parts").select(
        F.col("own.metric").alias("varied_metric"), "name", F.when(F.col("total").isNotNull(), F.col("own.base_val")).alias("slope"),
        F.aggregate(F.filter("parts", lambda p: p["metric"] != F.col("own.metric")), F.lit(0.0), lambda s, p: s + p["base_val"]).alias("rest"))

    def ranges(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("name", ignore_index=True)
        found = pd.DataFrame(_top_ranges(group["slope"].to_numpy(float), group["rest"].to_numpy(float), k, narrow),
                             columns=["i", "span", "from_weight", "to_weight"])
        names = group["name"].to_numpy()[found["i"].to_numpy(int)]
        return pd.DataFrame({"varied_metric": group["varied_metric"].iloc[0], "name": names, "span": found["span"],
                             "from_weight": found["from_weight"], "to_weight": found["to_weight"].replace(np.inf, np.nan)})

    schema = "varied_metric string, name string, span bigint, from_weight double, to_weight double"
    found = lines.groupBy("varied_metric").applyInPandas(ranges, schema)
    return found.withColumn("to_weight", F.when(~F.isnan("to_weight"), F.col("to_weight")))
