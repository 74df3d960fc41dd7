"""Places and medians in large groups.

A window over a group sends all its rows to one task.  Here rows are sorted
over all tasks instead, and a row's place follows from how many rows of its
group the tasks before hold, so a group may be as large as the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchrank.operators.relational import null_safe_join
from catchrank.sources.files import cut_lineage


def number_rows(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add each row's ``place`` in its group by ``order``, from 0, and the group's ``total``.

    Missing keys are equal to each other, and missing values come first.
    """
    # The id holds the task's number above bit 33 and counts up inside the task.
    rows = cut_lineage(rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
                       .withColumn("_at", F.monotonically_increasing_id())).withColumn("_task", F.shiftright("_at", 33))
    whole = Window.partitionBy(*group)
    spans = rows.groupBy(*group, "_task").agg(F.min("_at").alias("_start"), F.count(F.lit(1)).alias("_size")).select(
        *group, "_task", F.sum("_size").over(whole).alias("total"),
        (F.sum("_size").over(whole.orderBy("_task")) - F.col("_size") - F.col("_start")).alias("_shift"))
    return (null_safe_join(rows, spans, [*group, "_task"], "inner")
            .withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_task", "_shift"))


def group_medians(rows: DataFrame, group: list[str], value: str, name: str, step: float = 0.1) -> DataFrame:
    """The exact median of each group's non-missing values; the mean of the middle two when their number is even.

    Values are first counted in steps of about ``step``, and only those in the
    steps that hold the middle are sorted.  The width changes the cost, never
    the result.  The medians are written, so that joins to them know their size.
    """
    values = rows.where(F.col(value).isNotNull()).select(*group, F.rint(F.col(value) / step).alias("_step"), value)
    whole = Window.partitionBy(*group)
    steps = values.groupBy(*group, "_step").agg(F.count(F.lit(1)).alias("_size")).select(
        *group, "_step", "_size", F.sum("_size").over(whole).alias("_all"),
        (F.sum("_size").over(whole.orderBy("_step")) - F.col("_size")).alias("_before"))
    middle = cut_lineage(steps.where("_before <= _all div 2 and _before + _size > (_all - 1) div 2").drop("_size"))
    near = cut_lineage(null_safe_join(values, middle, [*group, "_step"], "inner"))
    placed = number_rows(near, [*group, "_step"], [value]).where("_before + place in ((_all - 1) div 2, _all div 2)")
    return cut_lineage(placed.groupBy(*group).agg(F.avg(value).alias(name)))
