"""Weighting scenarios, scores, ranks and leaderboards.

Everything here is stock-sized: one row per stock code and metric, times a
handful of scenarios.  The weight table is configuration (one row per
metric), so it is checked on the driver, and Spark broadcasts it to the
stock-sized side by its measured size; metric names it
carries must be known, because a weight for a metric without values would
otherwise silently corrupt every score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchrank import config
from catchrank.functions import encode_flag, fill_missing, ratio, stock_label, strict_sum
from catchrank.functions.expressions import scale_by_constant
from catchrank.operators.relational import null_safe_join, sort_rows

K3 = list(config.STOCK)
K4 = list(config.STOCK_CODE)
Keys = tuple[str, ...]


class WeightConfigError(ValueError):
    """The weight or sweep tables name metrics the scoring cannot use."""


# Weights -------------------------------------------------------------------


def active_weights(weights: DataFrame, kind: str | None = None) -> DataFrame:
    """Metrics switched on (``wt_equal == 1``), optionally of one type."""
    cond = F.col(config.ACTIVE_SCENARIO) == 1
    if kind is not None:
        cond = cond & (F.col("type") == kind)
    return weights.where(cond).select("metric", "type", "yes_value", *config.SCENARIOS)


def weights_long(weights: DataFrame) -> DataFrame:
    """Active weights with one row per metric and scenario."""
    return (active_weights(weights)
            .unpivot(["metric", "type", "yes_value"], list(config.SCENARIOS), "scenario", "weighting")
            .select("metric", "scenario", "weighting", "type", "yes_value"))


def weight_problems(weights: DataFrame, sweep: DataFrame | None = None,
                    lookup: DataFrame | None = None) -> DataFrame:
    """Metric names in the weight and sweep tables that match no known metric;
    a sweep metric that is known but not switched on is ``not_swept``."""
    spark = weights.sparkSession
    known = spark.createDataFrame([(m,) for m in config.KNOWN_METRICS], "metric string")
    frames = [weights.select(F.lit("metric_weights").alias("source"), "metric")]
    if sweep is not None:
        metric_cols = [c for c in sweep.columns if c != "scenario"]
        frames.append(spark.createDataFrame([("sweep_weights", m) for m in metric_cols],
                                            "source string, metric string"))
    if lookup is not None:
        frames.append(lookup.where(F.col("varied_metric").isNotNull())
                      .select(F.lit("sweep_lookup").alias("source"), F.col("varied_metric").alias("metric")))
    named = frames[0]
    for frame in frames[1:]:
        named = named.unionByName(frame)
    named = named.distinct()
    unknown = (named.join(F.broadcast(known), "metric", "left_anti")
               .select("source", "metric", F.lit("unknown").alias("problem")))
    if sweep is None:
        return unknown
    active = active_weights(weights).select("metric")
    not_swept = (named.where(F.col("source") == "sweep_weights")
                 .join(F.broadcast(known), "metric", "left_semi")
                 .join(active, "metric", "left_anti")
                 .select("source", "metric", F.lit("not_swept").alias("problem")))
    return unknown.unionByName(not_swept)


def check_weights(weights: DataFrame) -> None:
    """Reject a weight table the scoring cannot use.

    Every metric must be known; an active quantitative weight must name a
    quantitative metric and an active qualitative weight a yes/no attribute.
    """
    _reject(weight_problems(weights))
    metric, kind = F.col("metric"), F.col("type")
    usable = ((kind == config.QUANTITATIVE) & metric.isin(*config.QUANTITATIVE_METRICS)
              | (kind == config.QUALITATIVE) & metric.isin(*config.FLAGS))
    _reject(active_weights(weights).where(~F.coalesce(usable, F.lit(False)))
            .select(F.lit("metric_weights").alias("source"), "metric", F.lit("no values").alias("problem")))


def check_sweep(weights: DataFrame, sweep: DataFrame, lookup: DataFrame | None = None) -> None:
    """Reject sweep tables with metrics that are unknown or not switched on."""
    _reject(weight_problems(weights, sweep, lookup))


def _reject(problems: DataFrame) -> None:
    """Fail with the first few problems, if there are any."""
    found = problems.orderBy("source", "metric").limit(20).collect()
    if found:
        raise WeightConfigError("; ".join(f"{r['source']}: {r['metric']} ({r['problem']})" for r in found))


# Metric values -------------------------------------------------------------


def scale_by_max(df: DataFrame, column: str, within: Keys = ()) -> DataFrame:
    """Divide ``column`` by its largest non-missing value over all rows, or
    over those equal in ``within``.

    The maximum over all rows is read through a scalar subquery (no cross
    join, no global window); missing values stay missing.
    """
    largest = F.max(column).over(Window.partitionBy(*within)) if within else df.agg(F.max(column)).scalar()
    return df.withColumn(column, ratio(F.col(column), largest))


def scenario_right_join(values: DataFrame, weights_long_table: DataFrame) -> DataFrame:
    """Plain right join of metric values with weights on ``metric``.

    Repeats each value once per scenario and drops metrics without a weight.
    A weight whose metric has no values survives as one row with missing
    stock keys, which is why the scoring jobs check the weight table first
    and then use an inner join.
    """
    return values.join(weights_long_table, "metric", "right")


def scaled_quantitative_metrics(summary: DataFrame, within: Keys = ()) -> DataFrame:
    """The quantitative metrics in long form, scaled for scoring, NULL and
    NaN as 0.  ``mean_cp_ofl`` is divided by its largest value over all
    stocks, read through a scalar subquery (no cross join, no global window).
    """
    summary = scale_by_max(summary, config.MAX_SCALED_METRIC, within)
    scaled = {m: F.col(m).cast("double") for m in config.QUANTITATIVE_METRICS}
    for metric, divisor in config.METRIC_DIVISORS.items():
        scaled[metric] = scale_by_constant(metric, divisor)
    wide = summary.select(*within, *K3, "agency_species_code",
                          *[fill_missing(expr).alias(m) for m, expr in scaled.items()])
    return wide.unpivot([*within, *K3, "agency_species_code"], list(config.QUANTITATIVE_METRICS), "metric", "value")


def qualitative_metrics_long(summary: DataFrame, within: Keys = ()) -> DataFrame:
    """The yes/no attributes in long form, text unchanged."""
    return summary.select(*within, *K3, "agency_species_code", *config.FLAGS).unpivot(
        [*within, *K3, "agency_species_code"], list(config.FLAGS), "metric", "flag_value")


def encoded_flags(summary: DataFrame, weights: DataFrame, within: Keys = ()) -> DataFrame:
    """Active attributes as numbers: ``yes_value`` for exactly ``yes``, 0 for
    other text, NULL for NULL."""
    active = active_weights(weights, config.QUALITATIVE).select("metric", "yes_value")
    return (qualitative_metrics_long(summary, within).join(active, "metric")
            .select(*within, *K3, "agency_species_code", "metric",
                    encode_flag("flag_value", "yes_value").alias("value")))


def weighted_metric_values(summary: DataFrame, weights: DataFrame, within: Keys = ()) -> DataFrame:
    """Every active metric value of every stock code, once per scenario, with
    its weight and product.  Inactive metrics are absent."""
    check_weights(weights)
    quantitative = scaled_quantitative_metrics(summary, within)
    qualitative = encoded_flags(summary, weights, within)
    values = quantitative.unionByName(qualitative)
    long = weights_long(weights).select("metric", "scenario", "weighting")
    return (values.join(long, "metric")
            .select(*within, *K3, "agency_species_code", "metric", "scenario", "value", "weighting",
                    (F.col("value") * F.col("weighting")).alias("weighted")))


# Scores and ranks ----------------------------------------------------------


def scenario_scores(weighted: DataFrame, within: Keys = ()) -> DataFrame:
    """Total weighted score per stock and scenario; NULL if any term is."""
    return weighted.groupBy(*within, *K3, "scenario").agg(strict_sum("weighted").alias("tot_score"))


def tie_groups(scores: DataFrame, column: str = "tot_score", within: Keys = ()) -> DataFrame:
    """Add ``_tie``: the number of the score's tie group in its scenario, 0 for the highest.

    A new group begins where a score lies more than ``TIE_GAP`` below the one
    before it.  Missing scores have no group.
    """
    score = F.col(column)
    order = Window.partitionBy(*within, "scenario").orderBy(score.desc_nulls_last())
    before = F.lag(score).over(order)
    opens = F.coalesce((before != score) & (before - score > config.TIE_GAP), F.lit(False)).cast("long")
    marked = scores.withColumn("_opens", opens)
    group = F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return marked.withColumn("_tie", F.when(score.isNotNull(), group)).drop("_opens")


def scenario_ranks(scores: DataFrame, nulls: str = "first", within: Keys = ()) -> DataFrame:
    """Rank 1..N per scenario, highest score first.

    Scores within ``TIE_GAP`` of the next one tie, and of tied stocks the later
    in ascending byte order of the stock key ranks higher.  A missing score
    ranks first (``nulls='first'``) or last (``nulls='last'``).  Each
    scenario is ranked in one task over one row per stock.
    """
    if nulls not in ("first", "last"):
        raise ValueError("nulls must be 'first' or 'last'")
    tie = F.col("_tie")
    order = [tie.asc_nulls_first() if nulls == "first" else tie.asc_nulls_last()]
    order += [F.col(k).desc_nulls_first() for k in K3]
    window = Window.partitionBy(*within, "scenario").orderBy(*order)
    return tie_groups(scores, within=within).select(*within, *K3, "scenario", "tot_score",
                         F.row_number().over(window).cast("bigint").alias("final_ranks"))


def top_flag(ranks: DataFrame, k: int = config.TOP_K) -> DataFrame:
    """Flag stocks ranked in the top ``k`` with ``Yes``, others ``No``."""
    flag = F.when(F.col("final_ranks") <= k, F.lit(config.TOP_YES)).otherwise(F.lit(config.TOP_NO))
    return ranks.withColumn("top_stocks", flag)


def priority_rankings(summary: DataFrame, weights: DataFrame, k: int = config.TOP_K,
                      nulls: str = "first", within: Keys = ()) -> DataFrame:
    """Score every stock under each scenario, rank, and flag the top ``k``.

    ``within`` names columns that tell several summary tables apart which
    stand under each other in ``summary``; each is scored and ranked on its own.
    """
    ranks = scenario_ranks(scenario_scores(weighted_metric_values(summary, weights, within), within), nulls, within)
    return top_flag(ranks, k).select(*within, *K3, "scenario", "tot_score", "final_ranks", "top_stocks")


def top_k(ranks: DataFrame, k: int = config.TOP_K) -> DataFrame:
    """Ranking rows with rank at most ``k``."""
    if k < 1:
        raise ValueError("k must be at least 1")
    return ranks.where(F.col("final_ranks") <= k)


def leaderboard(rankings: DataFrame, scenarios: tuple[str, ...] = config.SCENARIOS,
                k: int = config.TOP_K) -> DataFrame:
    """One row per rank 1..k, one column per scenario holding the label of
    the stock at that rank."""
    labelled = top_k(rankings, k).withColumn("_label", stock_label(*K3))
    cols = [F.max(F.when(F.col("scenario") == s, F.col("_label"))).alias(s) for s in scenarios]
    return sort_rows(labelled.groupBy("final_ranks").agg(*cols), ["final_ranks"])


def scenario_score_matrix(scores: DataFrame, scenarios: tuple[str, ...] = config.SCENARIOS) -> DataFrame:
    """One row per stock with its score under each scenario side by side."""
    cols = [F.max(F.when(F.col("scenario") == s, F.col("tot_score"))).alias(s) for s in scenarios]
    return scores.groupBy(*K3).agg(*cols)


def score_contributions(weighted: DataFrame) -> DataFrame:
    """Each active metric's part of a stock's score, and its share."""
    parts = weighted.groupBy(*K3, "scenario", "metric").agg(strict_sum("weighted").alias("contribution"))
    totals = scenario_scores(weighted)
    joined = null_safe_join(parts, totals, [*K3, "scenario"], "left")
    share = F.when(F.col("tot_score") != 0, F.col("contribution") / F.col("tot_score"))
    return joined.select(*K3, "scenario", "metric", "contribution", share.alias("share"))


def scenario_tie_report(scores: DataFrame) -> DataFrame:
    """Stocks whose score ties another's in the same scenario."""
    tied = tie_groups(scores.where(F.col("tot_score").isNotNull()))
    groups = (tied.groupBy("scenario", "_tie").agg(F.count(F.lit(1)).alias("n_tied"))
              .where(F.col("n_tied") >= 2))
    return (tied.join(groups, ["scenario", "_tie"])
            .select(*K3, "scenario", "tot_score", "n_tied"))


def top10_membership_count(rankings: DataFrame) -> DataFrame:
    """Per stock: scenarios where it is in the top list, and its best rank."""
    return rankings.groupBy(*K3).agg(
        F.count(F.when(F.col("top_stocks") == config.TOP_YES, F.lit(1))).alias("n_top"),
        F.min("final_ranks").alias("best_rank"),
    )


def consensus_priority(rankings: DataFrame) -> DataFrame:
    """One priority order agreed over all weighting scenarios (a Borda count).

    Per stock: the number of scenarios, the mean, best and worst rank, and
    ``consensus_rank``, 1 for the lowest mean rank, ties to the earlier stock
    key in byte order, a missing key first.  The spread between best and
    worst rank shows how much a stock's priority rests on the weights chosen.
    The ordering window spans all stocks; its input has one row per stock, so
    it is register-sized, like the per-scenario ranking windows.
    """
    per_stock = rankings.groupBy(*K3).agg(
        F.count(F.lit(1)).alias("n_scenarios"),
        F.avg("final_ranks").alias("mean_rank"),
        F.min("final_ranks").alias("best_rank"),
        F.max("final_ranks").alias("worst_rank"),
    )
    order = Window.orderBy(F.col("mean_rank").asc(), *[F.col(k).asc_nulls_first() for k in K3])
    return per_stock.select(*K3, "n_scenarios", "mean_rank", F.col("best_rank").cast("bigint"),
                            F.col("worst_rank").cast("bigint"),
                            F.row_number().over(order).cast("bigint").alias("consensus_rank"))


def scenario_rank_agreement(rankings: DataFrame, scenarios: tuple[str, ...] = config.SCENARIOS) -> DataFrame:
    """Spearman agreement and top-list overlap of every ordered scenario pair.

    No join: each stock becomes one row holding its rank and top-list flag
    under every scenario (the scenarios are configuration), and one global
    aggregate sums, for every ordered pair, the squared rank differences and
    the stocks in both top lists.  A pair appears when some stock is ranked
    under both scenarios; ``spearman`` uses the number of stocks ranked under
    the first one.
    """
    wide = rankings.groupBy(*K3).agg(
        *[F.max(F.when(F.col("scenario") == sc, F.col("final_ranks"))).alias(f"_r{i}")
          for i, sc in enumerate(scenarios)],
        *[F.max(F.when(F.col("scenario") == sc, F.col("top_stocks") == config.TOP_YES)).alias(f"_t{i}")
          for i, sc in enumerate(scenarios)],
    )
    pairs = [(i, j) for i in range(len(scenarios)) for j in range(len(scenarios)) if i != j]
    sums = []
    for i, j in pairs:
        diff = F.col(f"_r{i}") - F.col(f"_r{j}")
        sums += [F.sum(diff * diff).alias(f"_d{i}_{j}"),
                 F.count(diff).alias(f"_b{i}_{j}"),
                 F.count(F.when(F.col(f"_t{i}") & F.col(f"_t{j}"), F.lit(1))).alias(f"_o{i}_{j}")]
    totals = wide.agg(*sums, *[F.count(f"_r{i}").alias(f"_n{i}") for i in range(len(scenarios))])
    rows = F.array(*[F.struct(F.lit(scenarios[i]).alias("scenario_a"), F.lit(scenarios[j]).alias("scenario_b"),
                              F.col(f"_d{i}_{j}").alias("d2"), F.col(f"_b{i}_{j}").alias("both"),
                              F.col(f"_o{i}_{j}").alias("top10_overlap"), F.col(f"_n{i}").alias("n"))
                     for i, j in pairs])
    long = totals.select(F.explode(rows).alias("p")).select("p.*").where(F.col("both") > 0)
    nn = F.col("n").cast("double")
    spearman = F.when(F.col("n") >= 2, 1 - 6 * F.col("d2") / (nn * (nn * nn - 1)))
    return long.select("scenario_a", "scenario_b", spearman.alias("spearman"),
                       F.col("top10_overlap").cast("bigint"))


def stock_scenario_profile(rankings: DataFrame) -> DataFrame:
    """Score and rank per scenario for each stock in long form."""
    return (rankings.select(*K3, "scenario", F.col("tot_score").cast("double"),
                            F.col("final_ranks").cast("double"))
            .unpivot([*K3, "scenario"], ["tot_score", "final_ranks"], "measure", "value"))


def stock_labels(register: DataFrame) -> DataFrame:
    """Display label of each listed stock: area, name and group, no separator."""
    return register.select(*K3).distinct().withColumn("label", stock_label(*K3))
