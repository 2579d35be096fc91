"""Operators on small hand-built rows, checked against brute force or NumPy."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tiffin.functions.labels import (RATING_TIER_EDGES, RATING_TIER_LABELS, cut_right_closed,
                                     value_segment)
from tiffin.functions.numeric import round_half_even, round_half_up
from tiffin.functions.time import order_hour
from tiffin.operators.cleaning import impute_median
from tiffin.operators.ranking import add_rank, add_row_number
from tiffin.operators.scaling import min_max_scale
from tiffin.operators.stats import histogram, linear_trend

D = decimal.Decimal


def test_round_half_up_on_exact_decimals(spark):
    df = spark.createDataFrame([(D("1.005"),), (D("2.675"),), (D("-1.005"),), (None,)], "x decimal(10,3)")
    got = [r.r for r in df.select(round_half_up("x", 2).alias("r")).collect()]
    assert got == [1.01, 2.68, -1.01, None]


def test_round_half_even_on_doubles(spark):
    df = spark.createDataFrame([(0.125,), (0.375,), (2.5,)], "x double")
    got = [r.r for r in df.select(round_half_even("x", 2).alias("r")).collect()]
    assert got == [float(np.round(v, 2)) for v in (0.125, 0.375, 2.5)]


def test_order_hour_accepts_only_strict_times(spark):
    # Made-up times, some deliberately malformed.
    times = ["00:00:00", "23:59:59", "12:30:00", "24:10:00", "7:05:3", "noon", "", None, "12:60:00", "19:30"]
    df = spark.createDataFrame([(t,) for t in times], "order_time string")
    got = [r.h for r in df.select(order_hour().alias("h")).collect()]
    assert got == [0, 23, 12, None, None, None, None, None, None, None]


def test_rating_tiers_are_right_closed(spark):
    vals = ["0.0", "0.1", "3.0", "3.1", "3.7", "3.8", "4.3", "4.4", "5.0", None]
    df = spark.createDataFrame([(None if v is None else D(v),) for v in vals], "r decimal(3,1)")
    got = [r.t for r in df.select(cut_right_closed("r", RATING_TIER_EDGES, RATING_TIER_LABELS)
                                  .alias("t")).collect()]
    assert got == [None, "Poor", "Poor", "Average", "Average", "Good", "Good", "Excellent", "Excellent", None]


def test_value_segment_boundaries(spark):
    rows = [(10, D("3000")), (10, D("2999.99")), (5, D("1500")), (4, D("9999")), (2, None), (1, D("5000")),
            (None, None)]
    df = spark.createDataFrame(rows, "f bigint, m decimal(12,2)")
    got = [r.s for r in df.select(value_segment(F.col("f"), F.col("m")).alias("s")).collect()]
    assert got == ["High Value", "Regular", "Regular", "Occasional", "Occasional", "At Risk", "At Risk"]


def test_impute_median_even_count_ends_in_half_tenth(spark):
    df = spark.createDataFrame([("a", D("10.1")), ("b", D("10.2")), ("c", None), ("d", D("30.0")),
                                ("e", D("5.0"))], "id string, m decimal(5,1)")
    out = {r.id: r.m for r in impute_median(df, "m", widen_to="decimal(6,2)").collect()}
    assert out["c"] == D("10.15")
    assert out["a"] == D("10.10")


def test_min_max_scale_constant_null_and_invert(spark):
    df = spark.createDataFrame([("a", 1.0, 5), ("b", 3.0, 5), ("c", None, 5), ("d", 2.0, 5)],
                               "id string, x double, c int")
    out = {r.id: r for r in min_max_scale(df, ["x", "c"], invert=["c"]).collect()}
    assert out["a"].x_n == 0.0 and out["b"].x_n == 1.0 and out["d"].x_n == 0.5
    assert out["c"].x_n is None
    assert all(out[k].c_n == 1.0 for k in out)


def test_linear_trend_matches_numpy(spark):
    rng = np.random.default_rng(7)
    x = np.round(rng.uniform(0.5, 15, 500), 2)
    y = np.round(10 + 3 * x + rng.normal(0, 4, 500), 1)
    rows = [(D(f"{a:.2f}"), D(f"{b:.1f}")) for a, b in zip(x, y)] + [(None, D("5.0")), (D("1.00"), None)]
    df = spark.createDataFrame(rows, "x decimal(5,2), y decimal(6,1)")
    fit = linear_trend(df, "x", "y").first()
    slope, icpt = np.polyfit(x, y, 1)
    assert fit.n_points == 500
    assert math.isclose(fit.slope, slope, rel_tol=1e-9)
    assert math.isclose(fit.intercept, icpt, rel_tol=1e-9)


def test_linear_trend_needs_two_distinct_x(spark):
    df = spark.createDataFrame([(D("2.00"), D("1.0")), (D("2.00"), D("3.0"))], "x decimal(5,2), y decimal(6,1)")
    fit = linear_trend(df, "x", "y").first()
    assert fit.slope is None and fit.intercept is None and fit.n_points == 2


def test_histogram_edges_and_counts(spark):
    vals = ["0.50", "1.00", "1.95", "2.00", "15.00", "15.00", None]
    df = spark.createDataFrame([(None if v is None else D(v),) for v in vals], "v decimal(5,2)")
    rows = histogram(df, "v", 10).collect()
    assert [r.bin for r in rows] == list(range(10))
    assert sum(r["count"] for r in rows) == 6
    assert rows[9]["count"] == 2          # the maximum lands in the last bin
    assert rows[0]["count"] == 2 and rows[1]["count"] == 2  # 1.95 is the start of bin 1
    expected = np.histogram([0.5, 1.0, 1.95, 2.0, 15.0, 15.0], bins=10)[0]
    assert [r["count"] for r in rows] == list(expected)


def test_histogram_constant_column_widens(spark):
    df = spark.createDataFrame([(D("3.00"),), (D("3.00"),)], "v decimal(5,2)")
    rows = histogram(df, "v", 4).collect()
    assert rows[0].bin_start == 2.5 and rows[-1].bin_end == 3.5
    assert sum(r["count"] for r in rows) == 2


def test_row_number_and_rank_match_brute_force(spark):
    vals = [5, 3, None, 5, 7, 3, 3, None, 1]
    df = spark.createDataFrame([(f"k{i}", v) for i, v in enumerate(vals)], "k string, v int").repartition(3)
    order = [F.col("v").desc_nulls_last(), F.col("k")]
    numbered = {r.k: r.rn for r in add_row_number(df, order, "rn").collect()}
    expected = sorted(range(len(vals)), key=lambda i: (vals[i] is None, -(vals[i] or 0), f"k{i}"))
    assert numbered == {f"k{i}": pos + 1 for pos, i in enumerate(expected)}
    ranked = {r.k: r.rank for r in add_rank(df, "v", ["k"]).collect()}
    for i, v in enumerate(vals):
        better = sum(1 for w in vals if w is not None and (v is None or w > v))
        assert ranked[f"k{i}"] == 1 + better


def test_dates_stay_dates(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29),)], "d date")
    assert df.select(F.dayofmonth(F.last_day("d")).alias("n")).first().n == 29


def test_histogram_of_floating_point_values(spark):
    values = [0.0, 0.1, 0.25, 0.5, 0.99, 1.0, 1.0]
    df = spark.createDataFrame([(v,) for v in [*values, None, float("nan")]], "v double")
    assert [r["count"] for r in histogram(df, "v", 4).collect()] == list(np.histogram(values, bins=4)[0])


def test_money_labels(spark):
    from tiffin.functions.numeric import money_label
    df = spark.createDataFrame([(D("1420000.00"),), (D("27500000.00"),), (None,)], "x decimal(12,2)")
    got = [(r.l, r.c) for r in df.select(money_label("x", "lakh").alias("l"),
                                           money_label("x", "crore", 2).alias("c")).collect()]
    assert got == [("14.2 L", "0.14 Cr"), ("275.0 L", "2.75 Cr"), (None, None)]
