"""Missing-value rules of the column helpers, on small hand-built rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from catchrank.functions import (
    cap_value,
    coefficient_of_variation,
    encode_flag,
    fill_missing,
    ratio,
    stock_label,
    strict_avg,
    strict_max,
    strict_sum,
)


def test_ratio_never_raises(spark):
    rows = spark.createDataFrame([(5.0, 0.0), (0.0, 0.0), (-2.0, 0.0), (None, 1.0), (3.0, None), (1.0, 4.0)],
                                 "n double, d double")
    got = [r[0] for r in rows.select(ratio("n", "d")).collect()]
    assert got[0] == math.inf and got[2] == -math.inf
    assert got[1] is None and got[3] is None and got[4] is None
    assert got[5] == 0.25


def test_fill_missing_replaces_null_and_nan(spark):
    rows = spark.createDataFrame([(None,), (float("nan"),), (2.5,)], "v double")
    assert [r[0] for r in rows.select(fill_missing("v")).collect()] == [0.0, 0.0, 2.5]


def test_cap_keeps_missing(spark):
    rows = spark.createDataFrame([(0.5,), (math.inf,), (None,)], "v double")
    assert [r[0] for r in rows.select(cap_value("v")).collect()] == [0.5, 1.0, None]


def test_strict_aggregates_propagate_null(spark):
    rows = spark.createDataFrame([("a", 1.0), ("a", None), ("b", 2.0), ("b", 3.0)], "k string, v double")
    got = {r["k"]: (r["s"], r["m"], r["x"]) for r in rows.groupBy("k").agg(
        strict_sum("v").alias("s"), strict_avg("v").alias("m"), strict_max("v").alias("x")).collect()}
    assert got["a"] == (None, None, None)
    assert got["b"] == (5.0, 2.5, 3.0)


def test_conditional_strict_sum_is_null_without_rows(spark):
    rows = spark.createDataFrame([("a", "R", 1.0), ("a", "R", 2.0)], "k string, rod string, v double")
    got = rows.groupBy("k").agg(strict_sum("v", F.col("rod") == "D").alias("d"),
                                strict_sum("v", F.col("rod") == "R").alias("r")).collect()[0]
    assert got["d"] is None and got["r"] == 3.0


def test_cv_of_counts_1_and_55(spark):
    rows = spark.createDataFrame([(1,), (55,)], "n long")
    got = rows.agg(F.avg("n"), coefficient_of_variation("n")).collect()[0]
    assert got[0] == 28
    assert math.isclose(got[1], 1.3637059351454845, rel_tol=1e-12)


def test_cv_undefined_is_zero(spark):
    one = spark.createDataFrame([(0.4,)], "v double")
    zeros = spark.createDataFrame([(0.0,), (0.0,)], "v double")
    empty = spark.createDataFrame([(None,)], "v double")
    for frame in (one, zeros, empty):
        assert frame.agg(coefficient_of_variation("v")).collect()[0][0] == 0.0


def test_encode_flag_exact_yes(spark):
    rows = spark.createDataFrame([("yes",), ("no",), ("Yes",), ("yes ",), (None,)], "f string")
    got = [r[0] for r in rows.select(encode_flag("f", F.lit(-1.0))).collect()]
    assert got == [-1.0, 0.0, 0.0, 0.0, None]


def test_stock_label_writes_missing_as_na(spark):
    rows = spark.createDataFrame([("GOA", "octopus, giant", None)], "a string, n string, g string")
    assert rows.select(stock_label("a", "n", "g")).collect()[0][0] == "GOAoctopus, giantNA"
