"""Forecasts, models, marts and sequences: what SQL cannot state, on built or altered rows."""

from __future__ import annotations

import datetime as dt
import decimal
import itertools
import os
import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck
from tiffin import jobs
from tiffin.plans import affinity, forecasts, mart, service
from tiffin.sources.tables import DELIVERIES, DELIVERY_TIMES, FOOD_ORDERS, SCHEMAS, MarketTables, conform
from tiffin.streaming.undelivered import undelivered_orders_stream

CUTOFF = dt.date(2025, 10, 1)
D = decimal.Decimal


def _orders(spark, rows):
    """Made-up orders from (order_id, customer_id, restaurant_id, date)."""
    return spark.createDataFrame([(o, c, r, d, "12:00:00", D("10.00"), "UPI", "Delivered") for o, c, r, d in rows], FOOD_ORDERS)


def test_delivery_times_are_predicted_from_the_past_alone(spark, odd, scratch):
    t = MarketTables(spark, odd)
    features = forecasts.delivery_features(t.deliveries, t.orders, t.restaurants, t.partners, t.rainy_days).cache()
    found = forecasts.predict_later_deliveries(features, CUTOFF, os.path.join(scratch, "model")).toPandas()
    altered = features.withColumn("actual_minutes", F.when(F.col("order_date") >= CUTOFF, 1.0).otherwise(F.col("actual_minutes")))
    again = forecasts.predict_later_deliveries(altered, CUTOFF, os.path.join(scratch, "again")).toPandas()
    assert found.set_index("delivery_id").predicted_minutes.round(6).to_dict() == \
        again.set_index("delivery_id").predicted_minutes.round(6).to_dict()
    assert found.delivery_id.is_unique and found.predicted_minutes.notna().all()
    assert len(found) == features.where(F.col("order_date") >= CUTOFF).count()

    known = features.where("distance_km is not null").toPandas()
    past, later = known[known.order_date < CUTOFF], known[known.order_date >= CUTOFF]
    slope = past.distance_km.cov(past.actual_minutes) / past.distance_km.var()
    line = past.actual_minutes.mean() + slope * (later.distance_km - past.distance_km.mean())
    own = found[found.delivery_id.isin(later.delivery_id)]
    assert (own.predicted_minutes - own.actual_minutes).abs().mean() <= 0.75 * (line - later.actual_minutes).abs().mean()


def test_demand_forecast_beats_last_week_and_ignores_the_future(spark, odd):
    t = MarketTables(spark, odd)
    found = forecasts.demand_forecast(t.orders, t.customers, t.event_calendar, CUTOFF).toPandas()
    past = t.orders.where(F.col("order_date") < CUTOFF)
    blind = forecasts.demand_forecast(past, t.customers, t.event_calendar, CUTOFF).toPandas()
    keyed = [{(r.city, r.order_date): round(r.forecast_orders, 9) for r in x.itertuples()} for x in (found, blind)]
    assert keyed[0] == keyed[1] and (blind.actual_orders == 0).all()
    actual = {(city, day): n for city, day, n in duck(odd).execute("""
        SELECT city, order_date, count(DISTINCT order_id) FROM food_orders JOIN customers USING (customer_id)
        WHERE city IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL""").fetchall()}
    assert {key[0] for key in keyed[0]} == {city for city, day in actual if day < CUTOFF}
    ours = last_week = 0.0
    for r in found.itertuples():
        ahead = (r.order_date - CUTOFF).days
        assert r.forecast_orders >= 0 and r.actual_orders == actual.get((r.city, r.order_date), 0)
        ours += (r.forecast_orders - r.actual_orders) ** 2
        last_week += (actual.get((r.city, CUTOFF + dt.timedelta(ahead % 7 - 7)), 0) - r.actual_orders) ** 2
    assert len(found) == 28 * len({key[0] for key in keyed[0]}) and ours <= 0.81 * last_week


def test_cube_tells_missing_values_from_subtotals(spark):
    orders = _orders(spark, [("o1", "c1", "r1", dt.date(2025, 1, 2)), ("o2", "c1", None, None), ("o3", None, "r1", dt.date(2025, 1, 3)),
                             ("o3", None, "r1", dt.date(2025, 1, 3))])
    customers = spark.createDataFrame([("c1", None)], "customer_id string, city string")
    restaurants = spark.createDataFrame([("r1", "Wok")], "restaurant_id string, cuisine string")
    rows = {tuple(r)[:6]: tuple(r)[6:] for r in mart.sales_cube(orders, customers, restaurants).collect()}
    assert rows[False, False, False, None, None, None] == (3, 30.0, 1)
    assert rows[True, False, False, None, None, None] == (1, 10.0, 1)
    assert rows[False, True, False, None, None, None] == (3, 30.0, 1)
    assert rows[False, False, True, None, None, "Wok"] == (2, 20.0, 1)
    assert len({key[:3] for key in rows}) == 8


def test_order_mart_is_replaced_and_read_by_month(spark, scratch):
    def write(rows):
        table = _orders(spark, rows).withColumn("order_month", F.date_format("order_date", "yyyy-MM"))
        mart.write_order_mart(table.select("order_id", "order_date", "order_month", "order_value"), scratch)

    write([("old", "c", "r", dt.date(2025, 1, 2))])
    write([("a", "c", "r", dt.date(2025, 1, 2)), ("b", "c", "r", dt.date(2025, 2, 2)), ("c", "c", "r", None)])
    table = mart.read_order_mart(spark, scratch)
    assert {(r.order_id, r.order_month) for r in table.collect()} == {("a", "2025-01"), ("b", "2025-02"), ("c", None)}
    january = table.where("order_month = '2025-01'")
    assert [r.order_id for r in january.collect()] == ["a"]
    assert "PartitionFilters: [isnotnull(order_month" in january._jdf.queryExecution().toString()


def test_order_mart_shuffles_only_ids_for_customers_and_no_orders_for_partners(spark):
    """No table is small enough to broadcast. The made-up orders and deliveries hold copies, and one order has several deliveries."""
    def table(name, *rows):
        columns = SCHEMAS[name].names
        return conform(spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ", ".join(f"{c} string" for c in columns)), name)

    orders = table("food_orders", *[{"order_id": "o1", "customer_id": "c1", "restaurant_id": "r1", "order_value": "5.00"}] * 2,
                   {"order_id": "o2", "customer_id": "c2"}, {"order_id": "o3"})
    deliveries = table("deliveries", *[{"delivery_id": "d2", "order_id": "o1", "partner_id": "p2"}] * 3, {"delivery_id": "d1", "order_id": "o1", "partner_id": "p1"},
                       *[{"delivery_id": "d3", "order_id": "o2"}] * 2, {"delivery_id": "d4", "partner_id": "p1"})
    found = mart.order_mart(orders, deliveries, table("customers", {"customer_id": "c1", "city": "Riverton"}),
                            table("restaurants", {"restaurant_id": "r1", "cuisine": "Wok"}),
                            table("delivery_partners", {"partner_id": "p1", "vehicle_type": "Bike"}, {"partner_id": "p2", "vehicle_type": "Car"}))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = spark._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "formatted")
        rows = found.select("order_id", "customer_city", "cuisine", "delivery_count", "delivery_id", "vehicle_type").collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(map(tuple, rows)) == [("o1", "Riverton", "Wok", 2, "d1", "Bike"), ("o2", None, None, 1, "d3", None), ("o3", None, None, 0, None, None)]
    shuffled = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((\w+)#", plan)
    assert {"customer_id", "partner_id"} <= {key for _, key in shuffled}
    assert not [key for columns, key in shuffled if key in ("customer_id", "partner_id") and "order_value" in columns]


def test_clock_times_do_not_depend_on_the_session_zone(spark):
    """Around a change to summer time in Berlin, the local hour 02:30 does not exist."""
    rows = [("d1", dt.datetime(2025, 3, 30, 1, 50), dt.datetime(2025, 3, 30, 3, 20, 30)), ("d2", dt.datetime(2025, 3, 30, 2, 30), None)]
    times = spark.createDataFrame(rows, "delivery_id string, promised_at timestamp_ntz, delivered_at timestamp_ntz")
    found = []
    for zone in ("UTC", "Europe/Berlin", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            found.append([tuple(r) for r in service.promised_time_lateness(times).collect()])
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == [[(1, 1, 1, 1, 100.0, 90.5), (2, 1, 0, 0, None, None)]] * 3


@pytest.mark.parametrize("min_share", [0.1, 0.5])
def test_cuisine_sequences_match_a_full_search(spark, min_share):
    kinds = ["Wok", "Chaat", "Salads"]
    restaurants = spark.createDataFrame([*zip("abc", kinds, strict=True), ("d", None)], "restaurant_id string, cuisine string")
    visits = {f"c{i}": [(k * k * (i + 3) % 7, "abcd"[(i * k + k // 2) % 4]) for k in range(1, 5)] for i in range(10)}
    rows = [(f"{c}-{k}", c, r, dt.date(2025, 1, 1 + day)) for c, seen in visits.items() for k, (day, r) in enumerate(seen)]
    orders = _orders(spark, rows + rows[:5]).unionByName(_orders(spark, [("x", None, "a", dt.date(2025, 1, 1)), ("y", "z", "a", None)]))
    known = {c: [(day, kinds["abc".index(r)]) for day, r in seen if r != "d"] for c, seen in visits.items()}
    known = {c: seen for c, seen in known.items() if seen}

    def follows(seen, wanted):
        day = -1
        for cuisine in wanted:
            day = min((d for d, k in seen if k == cuisine and d > day), default=None)
            if day is None:
                return False
        return True

    want = {}
    for wanted in itertools.chain.from_iterable(itertools.product(kinds, repeat=n) for n in range(1, 5)):
        n = sum(follows(seen, wanted) for seen in known.values())
        if n and n >= min_share * len(known):
            want[wanted] = (n, n / len(known))
    found = affinity.cuisine_sequences(orders, restaurants, min_share).collect()
    assert {tuple(r.sequence): (r.customers, r.customer_share) for r in found} == want and len(found) == len(want)


def test_a_late_arrival_withdraws_its_report(spark, scratch):
    """Deliveries and their times arrive after the orders, some twice, and the stream is started three times."""
    def add(name, schema, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(os.path.join(scratch, name))

    def report():
        paths = [os.path.join(scratch, name) for name in ("orders", "deliveries", "times", "out", "checkpoint")]
        return {r.order_id: r.delivered_at for r in undelivered_orders_stream(spark, *paths, max_files_per_trigger=1).collect()}

    def order(name, time, status="Delivered"):
        return (name, "c", "r", dt.date(2025, 1, 1), time, None, None, status)

    def delivery(name, of):
        return (name, of, "p", None, None, None, None)

    times, noon = "delivery_id string, promised_at timestamp_ntz, delivered_at timestamp_ntz", dt.datetime(2025, 1, 1, 12)
    add("orders", FOOD_ORDERS, [order("a", "12:00:00"), order("b", "12:00:00", None), order("c", "12:00:00", "Cancelled"),
                                order("late", "12:30:00"), order("odd", "24:00:00")])
    add("deliveries", DELIVERIES, [delivery("d1", "a"), delivery("d1", "a")])
    add("times", times, [("d9", None, noon)])
    assert report() == {}  # nothing is due before an order an hour later
    add("orders", FOOD_ORDERS, [order("new", "13:00:00"), order("a", "12:00:00")])
    assert report() == {"a": None, "b": None}
    add("deliveries", DELIVERIES, [delivery("d2", "b"), delivery("d3", "b")])
    add("times", times, [("d1", None, noon + dt.timedelta(minutes=60)), ("d2", None, noon + dt.timedelta(minutes=61)), ("d3", None, None)] * 2)
    assert report() == {"b": noon + dt.timedelta(minutes=61)}


def test_watching_orders_keeps_nothing_in_stream_state(spark, scratch):
    """State grows with every order ever seen; what is known must lie in stored rows instead."""
    paths = [os.path.join(scratch, name) for name in ("orders", "deliveries", "times", "out", "checkpoint")]
    row = ("a", "c", "r", dt.date(2025, 1, 1), "12:00:00", None, None, "Delivered")
    spark.createDataFrame([row, ("b", *row[1:4], "13:00:00", *row[5:])], FOOD_ORDERS).write.parquet(paths[0])
    spark.createDataFrame([("d", "a", "p", None, None, None, None)], DELIVERIES).write.parquet(paths[1])
    spark.createDataFrame([("d", None, None)], DELIVERY_TIMES).write.parquet(paths[2])
    assert [r.order_id for r in undelivered_orders_stream(spark, *paths).collect()] == ["a"]
    assert not [folder for folder, _, _ in os.walk(paths[4]) if os.path.basename(folder) == "state"]
