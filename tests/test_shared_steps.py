"""Steps that large tables pass once, in tasks of bounded size."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tiffin.operators.cleaning import distinct_by_key, distinct_columns, keep_once
from tiffin.plans import affinity, forecasts, service


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_kept_once_are_not_shuffled_again(spark):
    rows = [("a", 1), ("a", 1), ("b", None), (None, 2), (None, 2), (None, 3)]
    once = keep_once(spark.createDataFrame(rows, "id string, n int"), "id")
    assert sorted(map(tuple, once.collect()), key=str) == sorted(set(rows), key=str)
    for df in (distinct_by_key(once, "id"), distinct_columns(once.where("n > 0"), "id", ["n"])):
        assert "Exchange" not in _plan(df)


def test_more_pairs_make_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(affinity, "_PAIRS", 1)
    orders = spark.createDataFrame([("c", r, "Delivered") for r in "abc"], "customer_id string, restaurant_id string, order_status string")
    similar = affinity.similar_restaurants(orders)
    assert similar.count() == 6 and ", 4), REPARTITION_BY_NUM" in _plan(similar)


def test_features_are_computed_once_for_learning_and_predicting(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def minutes(km):
        seen.add(1)
        return 10 + 2 * km

    rows = [(str(i), str(i), dt.date(2025, 1 + i % 2, 1), float(i % 7), float(i % 5), float(i % 3), 0.0, float(i % 2), 0.0) for i in range(40)]
    names = "distance_km double, prep_minutes double, experience_years double, scooter double, peak double, rain double"
    features = spark.createDataFrame(rows, f"delivery_id string, order_id string, order_date date, {names}") \
        .withColumn("actual_minutes", F.udf(minutes, "double")("distance_km"))
    assert forecasts.predict_later_deliveries(features, dt.date(2025, 2, 1), f"{scratch}/model").count() == 20
    assert seen.value == 40


def test_more_deliveries_make_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(service, "_JOINED", 1)
    deliveries = spark.createDataFrame([(d, "p", None) for d in "abc"], "delivery_id string, partner_id string, distance_km decimal(5,2)")
    times = deliveries.select("delivery_id", F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz").alias("delivered_at"))
    shifts = service.partner_shifts(deliveries, times)
    assert shifts.first().deliveries == 3 and ", 4), REPARTITION_BY_NUM" in _plan(shifts)
