"""Round trips, registration, keyed merges and streams on small built tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from tiffin.operators.merge import committed_batches, merge_batch, merge_in_batches, read_target
from tiffin.sources.catalog import register_tables, scan_registered
from tiffin.sources.tables import FOOD_ORDERS, conform
from tiffin.streaming.running_tables import (daily_delivered, daily_delivered_output,
                                              delivered_orders_stream)

D = decimal.Decimal

# Made-up customers whose names stress CSV quoting: blanks, quotes, commas,
# a line break, non-ASCII letters, an empty string and a very long value.
ODD_CUSTOMERS = [
    ("CUST1", "  Léa Núñez ", "Northport ", dt.date(2023, 1, 5), "Gold", D("150.00"), "UPI"),
    ("CUST2", 'Sam "Ace", Jr', "NORTHPORT", None, None, D("1200.10"), "Cash on Delivery"),
    ("CUST3", "Line\nBreak", None, dt.date(2024, 2, 29), "Bronze", None, ""),
    ("CUST4", "x" * 5000, "Eastvale", dt.date(2022, 12, 31), "Silver", D("0.05"), None),
    ("CUST4", "x" * 5000, "Eastvale", dt.date(2022, 12, 31), "Silver", D("0.05"), None),
]


def _orders(spark, rows):
    return spark.createDataFrame(rows, FOOD_ORDERS)


def _order(i, date, status="Delivered", value="100.00"):
    return (f"ORD{i:05d}", f"CUST{i % 3}", "REST1", date, "12:00:00", D(value), "UPI", status)


def test_register_tables_twice_and_scan(spark, sf001, scratch):
    for _ in range(2):
        register_tables(spark, sf001, "tiffin_test_ns", os.path.join(scratch, "ns.db"))
    counts = {r.table_name: r.row_count for r in scan_registered(spark, "tiffin_test_ns").collect()}
    assert counts["food_orders"] == spark.read.parquet(f"{sf001}/food_orders.parquet").count()
    assert set(counts) == {"customers", "restaurants", "delivery_partners", "food_orders", "deliveries"}


def test_conform_casts_and_fills_missing_columns(spark):
    raw = spark.createDataFrame([("ORD1", "12.34", "2024-01-01"), ("ORD2", "12.345", None)],
                                "order_id string, order_value string, order_date string")
    out = conform(raw, "food_orders")
    assert out.columns == [f.name for f in FOOD_ORDERS.fields]
    r, inexact = out.orderBy("order_id").collect()
    assert inexact.order_value is None
    assert r.order_value == D("12.34") and r.order_date == dt.date(2024, 1, 1) and r.customer_id is None


def test_merge_in_batches_equals_distinct_rows_and_replays(spark, scratch):
    rows = [_order(i, dt.date(2024, 1, 1 + i % 20)) for i in range(40)]
    rows += rows[:5] + [rows[7]]           # repeated copies arrive later
    src = _orders(spark, rows).repartition(6)
    target = os.path.join(scratch, "orders")
    out = merge_in_batches(spark, src, target, "order_id", batches=6)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, src.distinct().collect()))
    assert len(committed_batches(spark, target)) == 6
    again = merge_in_batches(spark, src, target, "order_id", batches=6)
    assert again.count() == 40
    merge_batch(spark, src.limit(10), target, "order_id")   # replaying a batch changes nothing
    final = read_target(spark, target)
    assert sorted(map(tuple, final.select(*src.columns).collect())) == sorted(map(tuple, src.distinct().collect()))


def test_merge_resumes_after_a_stop_with_other_partitions(spark, scratch, monkeypatch):
    from tiffin.operators import merge
    rows = [_order(i, dt.date(2024, 1, 1 + i % 20)) for i in range(80)]
    target, merged, real = os.path.join(scratch, "orders"), [], merge.merge_batch

    def stops(*args, **kwargs):
        if len(merged) == 2:
            raise RuntimeError("stopped for the test")
        merged.append(args[4])
        real(*args, **kwargs)

    monkeypatch.setattr(merge, "merge_batch", stops)
    with pytest.raises(RuntimeError):
        merge_in_batches(spark, _orders(spark, rows).repartition(5), target, "order_id", batches=8)
    monkeypatch.undo()
    out = merge_in_batches(spark, _orders(spark, rows).repartition(2), target, "order_id", batches=8)
    assert sorted(r.order_id for r in out.collect()) == sorted(r[0] for r in rows)
    assert committed_batches(spark, target) == set(range(8))


def test_merge_keeps_the_later_version_of_a_row(spark, scratch):
    first, later = _order(1, dt.date(2024, 1, 1)), _order(1, dt.date(2024, 1, 9))
    for batches in (1, 2):
        out = merge_in_batches(spark, _orders(spark, [first, later]).coalesce(1), os.path.join(scratch, f"v{batches}"), "order_id", batches)
        assert [r.order_date for r in out.collect()] == [dt.date(2024, 1, 9)]


def test_register_tables_leaves_foreign_tables_alone(spark, sf001, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS tiffin_owned LOCATION '{scratch}/owned.db'")
    spark.range(3).write.saveAsTable("tiffin_owned.customers")
    with pytest.raises(ValueError):
        register_tables(spark, sf001, "tiffin_owned")
    assert spark.table("tiffin_owned.customers").count() == 3


def test_a_time_followed_by_a_line_feed_is_malformed(spark):
    from tiffin.functions.time import order_hour
    times = spark.createDataFrame([("12:30:00",), ("12:30:00\n",)], "order_time string")
    assert [r[0] for r in times.select(order_hour()).collect()] == [12, None]


def test_stream_counts_late_and_repeated_rows_once_across_restart(spark, scratch):
    source = os.path.join(scratch, "source")
    first = [_order(i, dt.date(2024, 3, 1 + i % 5)) for i in range(30)] + [_order(31, None)]
    late = [_order(i, dt.date(2024, 1, 2)) for i in range(100, 110)]
    late += first[:6] + [_order(200, dt.date(2024, 3, 2), status="Cancelled")]
    _orders(spark, first).coalesce(1).write.mode("append").parquet(source)
    out, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    delivered_orders_stream(spark, source, out, ckpt, max_files_per_trigger=1)
    _orders(spark, late).coalesce(1).write.mode("append").parquet(source)
    result = delivered_orders_stream(spark, source, out, ckpt, max_files_per_trigger=1)
    batch = daily_delivered_output(daily_delivered(_orders(spark, first + late)))
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, batch.collect()))
    jan2 = result.filter(F.col("order_date") == dt.date(2024, 1, 2)).first()
    assert jan2.delivered_orders == 10


def test_partner_stream_counts_repeats_once_across_restart(spark, scratch):
    from tiffin.sources.tables import DELIVERIES
    from tiffin.streaming.running_tables import (partner_rating_stream, partner_ratings,
                                                  partner_ratings_output)

    def _delivery(i, partner, rating):
        return (f"DEL{i:05d}", f"ORD{i:05d}", partner, D("2.00"), D("30.0"),
                None if rating is None else D(rating), None)

    first = [_delivery(i, f"P{i % 3}", "4.0" if i % 2 else None) for i in range(20)] + [_delivery(99, None, "5.0")]
    second = first[:5] + [_delivery(i, "P7", "2.5") for i in range(100, 104)]
    source = os.path.join(scratch, "source")
    spark.createDataFrame(first, DELIVERIES).coalesce(1).write.mode("append").parquet(source)
    out, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    partner_rating_stream(spark, source, out, ckpt, max_files_per_trigger=1)
    spark.createDataFrame(second, DELIVERIES).coalesce(1).write.mode("append").parquet(source)
    result = partner_rating_stream(spark, source, out, ckpt, max_files_per_trigger=1)
    batch = partner_ratings_output(partner_ratings(spark.createDataFrame(first + second, DELIVERIES)))
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, batch.collect()))
    p7 = result.filter(F.col("partner_id") == "P7").first()
    assert (p7.deliveries, p7.rated, p7.avg_rating) == (4, 4, 2.5)
