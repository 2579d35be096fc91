"""Properties that must hold for any input, checked with Hypothesis."""

from __future__ import annotations

import decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tiffin.operators.ranking import add_row_number
from tiffin.operators.scaling import min_max_scale
from tiffin.operators.stats import histogram, share_of_total

SETTINGS = settings(max_examples=6, deadline=None)
cents = st.integers(min_value=0, max_value=150_000).map(lambda c: decimal.Decimal(c) / 100)


@SETTINGS
@given(st.lists(st.integers(min_value=1, max_value=10_000), min_size=1, max_size=12))
def test_shares_sum_to_100(spark, counts):
    df = spark.createDataFrame([(f"g{i}", c) for i, c in enumerate(counts)], "g string, n bigint")
    total = sum(r.pct for r in share_of_total(df, "n").collect())
    assert abs(total - 100.0) < 1e-9


@SETTINGS
@given(st.lists(st.one_of(st.none(), cents), min_size=1, max_size=40), st.integers(min_value=1, max_value=12))
def test_histogram_counts_every_value_once(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values], "v decimal(10,2)")
    rows = histogram(df, "v", bins).collect()
    present = [v for v in values if v is not None]
    assert sum(r["count"] for r in rows) == len(present)
    assert len(rows) == (bins if present else 0)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6)), min_size=1, max_size=30))
def test_scaled_values_lie_in_unit_interval(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    for r in min_max_scale(df, ["x"]).collect():
        assert (r.x_n is None) == (r.x is None)
        if r.x_n is not None:
            assert 0.0 <= r.x_n <= 1.0


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=5), min_size=1, max_size=30), st.integers(1, 5))
def test_numbering_ignores_partitioning(spark, values, parts):
    df = spark.createDataFrame([(f"k{i:03d}", v) for i, v in enumerate(values)], "k string, v int")
    order = [F.col("v").desc(), F.col("k")]
    a = {r.k: r.n for r in add_row_number(df, order, "n").collect()}
    b = {r.k: r.n for r in add_row_number(df.repartition(parts), order, "n").collect()}
    assert a == b and sorted(a.values()) == list(range(1, len(values) + 1))
