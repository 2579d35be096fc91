"""Key checks, quarantine, reconciliation and name operators on built rows."""

from __future__ import annotations

import datetime as dt
import decimal
from tiffin.operators.quality import (city_name_variants, classify_rows, foreign_key_violations,
                                      order_delivery_reconciliation, primary_key_violations)
from tiffin.sources.tables import CUSTOMERS, DELIVERIES, DELIVERY_PARTNERS, FOOD_ORDERS, RESTAURANTS

D = decimal.Decimal
DAY = dt.date(2024, 5, 1)


def _tables(spark):
    # Made-up marketplace rows with repeated rows, a shared key, a NULL key,
    # orphans and a malformed time.
    customers = spark.createDataFrame([
        ("C1", "Ann", "Northport", DAY, "Gold", D("100.00"), "UPI"),
        ("C2", "Bo", "NORTHPORT", DAY, "Gold", D("100.00"), "UPI"),
        ("C2", "Bo", "NORTHPORT", DAY, "Gold", D("100.00"), "UPI"),
        ("C3", "Cy", "Eastvale", DAY, "Gold", D("100.00"), "UPI")], CUSTOMERS)
    restaurants = spark.createDataFrame([
        ("R1", "Blue Pot", "Northport ", "Wok", 10, D("4.0"), "Budget"),
        ("R2", "Blue Pot", "Eastvale", "Wok", 10, D("4.0"), "Budget"),
        ("R3", "Blue Pot", None, "Wok", 10, D("4.0"), "Budget"),
        ("R4", "Blue Pot", "Eastvale", "Grill", 10, D("4.0"), "Budget")], RESTAURANTS)
    partners = spark.createDataFrame([("P1", "Dee", "Eastvale", D("1.0"), "Bike", DAY, D("4.0"))],
                                     DELIVERY_PARTNERS)
    orders = spark.createDataFrame([
        ("O1", "C1", "R1", DAY, "12:00:00", D("10.00"), "UPI", "Delivered"),
        ("O1", "C1", "R1", DAY, "12:00:00", D("10.00"), "UPI", "Delivered"),
        ("O2", "C9", "R1", DAY, "12:00:00", D("10.00"), "UPI", "Delivered"),
        ("O3", "C1", "R1", DAY, "noon", D("10.00"), "UPI", "Cancelled"),
        ("O4", "C1", None, DAY, "12:00:00", D("10.00"), "UPI", "Delivered"),
        ("O5", None, "R2", DAY, "13:00:00", D("10.00"), "UPI", None),
        ("O5", "C2", "R2", DAY, "13:00:00", D("10.00"), "UPI", None)], FOOD_ORDERS)
    deliveries = spark.createDataFrame([
        ("D1", "O1", "P1", D("1.00"), D("20.0"), D("4.0"), D("4.0")),
        ("D2", "O1", "P1", D("1.00"), D("20.0"), None, None),
        ("D3", "O3", "P1", D("1.00"), D("20.0"), D("3.0"), None),
        ("D4", "O9", "P9", D("1.00"), D("20.0"), None, None),
        ("D5", None, "P1", D("1.00"), D("20.0"), None, None),
        ("D5", None, "P1", D("1.00"), D("20.0"), None, None)], DELIVERIES)
    return {"customers": customers, "restaurants": restaurants, "delivery_partners": partners,
            "food_orders": orders, "deliveries": deliveries}


def test_primary_key_violations(spark):
    got = {(r.table_name, r.key_value): (r.row_count, r.distinct_rows)
           for r in primary_key_violations(_tables(spark)).collect()}
    assert got == {("customers", "C2"): (2, 1), ("food_orders", "O1"): (2, 1),
                   ("food_orders", "O5"): (2, 2), ("deliveries", "D5"): (2, 1)}


def test_foreign_key_violations_skip_nulls(spark):
    got = {(r.relation, r.missing_value): r.child_rows for r in foreign_key_violations(_tables(spark)).collect()}
    assert got == {("food_orders.customer_id", "C9"): 1, ("deliveries.order_id", "O9"): 1,
                   ("deliveries.partner_id", "P9"): 1}


def test_quarantine_reasons_in_order_and_complete(spark):
    t = _tables(spark)
    orders = {}
    for r in classify_rows("food_orders", t).collect():
        orders.setdefault(r.order_id, []).append(r.outcome)
    assert sorted(orders["O1"]) == ["accepted", "duplicate_row"]
    assert orders["O2"] == ["orphan"] and orders["O3"] == ["bad_time"] and orders["O4"] == ["accepted"]
    assert orders["O5"] == ["duplicate_key", "duplicate_key"]
    assert classify_rows("deliveries", t).count() == t["deliveries"].count()


def test_rows_are_classified_without_shuffling_them_whole(spark):
    plan = classify_rows("food_orders", _tables(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_reconciliation_counts(spark):
    t = _tables(spark)
    got = {r.issue: r.rows for r in order_delivery_reconciliation(t["food_orders"], t["deliveries"]).collect()}
    assert got == {"order_without_delivery": 3, "delivery_without_order": 1,
                   "order_with_several_deliveries": 1, "rating_on_undelivered": 1,
                   "delivered_without_rating": 1, "null_order_id": 1}


def test_city_name_variants(spark):
    t = _tables(spark)
    got = {r.city: (r.canonical_city, r.customer_rows, r.restaurant_rows, r.partner_rows)
           for r in city_name_variants(t["customers"], t["restaurants"], t["delivery_partners"]).collect()}
    assert got == {"Northport": ("northport", 1, 0, 0), "NORTHPORT": ("northport", 2, 0, 0),
                   "Northport ": ("northport", 0, 1, 0)}
    none, cities = spark.createDataFrame([], "city string"), ["Gießen", "GIESSEN", "Πάτρας", "ΠΆΤΡΑΣ", "Bonn"]
    found = city_name_variants(spark.createDataFrame([(c,) for c in cities], "city string"), none, none)
    assert {r.city: r.canonical_city for r in found.collect()} == dict(zip(cities[:4], ["giessen"] * 2 + ["πάτρασ"] * 2, strict=True))
