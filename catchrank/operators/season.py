"""Catch as it was known at some moment, for control during the season.

A ledger version counts from its posting until its record is posted again.
Catch known at a moment is the weight of the versions that count then, and a
running total over posting time adds each version once and takes it back once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catchrank import config
from catchrank.operators.ledger import one_row_per_version
from catchrank.sources.files import cut_lineage

STOCK_YEAR = [*config.STOCK, "year"]
#: A total passes a limit when it is larger by more than this.
OVER = 1e-9


def version_spans(ledger: DataFrame, columns: list[str] = STOCK_YEAR) -> DataFrame:
    """Given columns and weight of each version, with ``until``: when its record
    was posted again, NULL for the current version.

    Copies collapse before rows are gathered by record.  Versions without a
    weight and the excluded code in its group are left out at the end, so
    that they still end the version before.
    """
    excluded = (F.col("agency_species_code") == config.EXCLUDED_CODE) & F.col("species_group_code").eqNullSafe(config.EXCLUDED_GROUP)
    weight = F.when(~excluded, F.col("weight_posted")).alias("weight_posted")
    by_record = Window.partitionBy("record_id").orderBy("posted_at")
    spans = one_row_per_version(ledger.select("record_id", "posted_at", *columns, weight)).withColumn("until", F.lead("posted_at").over(by_record))
    return spans.where(F.col("weight_posted").isNotNull())


def species_limits(limits: DataFrame) -> DataFrame:
    return limits.where(F.col("sub_ofl").isNotNull()).select(*STOCK_YEAR, "sub_ofl").distinct()


def limit_crossings(ledger: DataFrame, limits: DataFrame) -> DataFrame:
    """When the known catch of each stock and year first passed its species
    limit, the catch at that moment, and the catch known in the end.

    The running total is summed in two steps, by day and within each day, so
    a very common stock is dealt to many tasks.  A number stands for each stock
    and year with a limit, so that ledger rows move without their names.
    """
    limits = species_limits(limits)
    numbers = cut_lineage(limits.select(*STOCK_YEAR).distinct().withColumn("stock_year", F.monotonically_increasing_id()))
    # Versions without a limit only end the version before, so their weight stays behind.
    weight = F.when(F.col("stock_year").isNotNull(), F.col("weight_posted"))
    numbered = ledger.join(numbers, STOCK_YEAR, "left").withColumn("weight_posted", weight)
    spans = version_spans(numbered, ["stock_year"]).where(F.col("stock_year").isNotNull())
    change = F.explode(F.array(F.struct(F.col("posted_at").alias("at"), F.col("weight_posted").alias("mt")),
                               F.struct(F.col("until").alias("at"), (-F.col("weight_posted")).alias("mt"))))
    day = F.to_date("at")
    # Joining by day asks for a day on one side only; asked for here, both sides are alike and Spark sums the moments once.
    changes = spans.select("stock_year", change.alias("_change")).select("stock_year", "_change.*").where(day.isNotNull())
    moments = changes.groupBy("stock_year", "at").agg(F.sum("mt").alias("mt")).withColumn("day", day)
    earlier = Window.partitionBy("stock_year").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("stock_year", "day").agg(F.sum("mt").alias("mt")).select(
        "stock_year", "day", F.coalesce(F.sum("mt").over(earlier), F.lit(0.0)).alias("before"))
    today = Window.partitionBy("stock_year", "day").orderBy("at")
    totals = moments.join(days, ["stock_year", "day"]).select("stock_year", "at", (F.col("before") + F.sum("mt").over(today)).alias("total"))
    state = F.struct("at", "total")
    return (totals.join(numbers, "stock_year").join(limits, STOCK_YEAR).groupBy(*STOCK_YEAR, "sub_ofl")
            .agg(F.min(F.when(F.col("total") > F.col("sub_ofl") + OVER, state)).alias("crossed"), F.max(state).alias("final"))
            .where(F.col("crossed").isNotNull())
            .select(*STOCK_YEAR, "sub_ofl", F.col("crossed.at").alias("crossed_at"), F.col("crossed.total").alias("crossed_mt"),
                    F.col("final.total").alias("final_mt")))


def season_projection(ledger: DataFrame, limits: DataFrame, as_of: datetime, past_years: int = 5) -> DataFrame:
    """Catch of the running year carried on to its end, against the species limit.

    ``done_share`` is the share of the past years' catch that was known on the
    same day of those years.  Rows posted after ``as_of`` are never read.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    ago = F.lit(as_of.year) - F.col("year")
    # 29 February moves to 28 February in years without one.
    then = now - F.make_ym_interval(ago.cast("int"), F.lit(0))

    def known(at: Column, years: Column) -> Column:
        counts = (F.col("posted_at") <= at) & (F.col("until").isNull() | (F.col("until") > at))
        return F.coalesce(F.sum(F.when(years & counts, F.col("weight_posted"))), F.lit(0.0))

    spans = version_spans(ledger.where(F.col("posted_at") <= now)).where(ago.between(0, past_years))
    totals = spans.groupBy(*config.STOCK).agg(known(now, ago == 0).alias("posted_mt"), known(then, ago > 0).alias("_then"),
                                              known(now, ago > 0).alias("_now"))
    wanted = species_limits(limits.where(F.col("year") == as_of.year)).drop("year")
    done = F.when(F.col("_now") != 0, F.col("_then") / F.col("_now"))
    return (wanted.join(totals, list(config.STOCK), "left")
            .select(*config.STOCK, "sub_ofl", F.coalesce("posted_mt", F.lit(0.0)).alias("posted_mt"), done.alias("done_share"))
            .withColumn("projected_mt", F.when(F.col("done_share") != 0, F.col("posted_mt") / F.col("done_share")))
            .withColumn("over_limit", F.col("projected_mt") > F.col("sub_ofl")))
