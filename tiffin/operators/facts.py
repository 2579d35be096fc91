"""The delivered-order fact: delivered orders beside their delivery rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELIVERED = "Delivered"

FACT_DELIVERY_COLUMNS = ("delivery_time_minutes", "delivery_rating", "distance_km")


def delivered(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly 'Delivered' (case and blanks count)."""
    return orders.filter(F.col("order_status") == F.lit(DELIVERED))


def delivered_fact(orders: DataFrame, deliveries: DataFrame,
                   delivery_columns: Sequence[str] = FACT_DELIVERY_COLUMNS) -> DataFrame:
    """Delivered orders left-joined to deliveries on ``order_id``.

    An order without a delivery keeps one row with NULL delivery columns; an
    order with k delivery rows gives k rows. NULL ids never match. The filter
    sits on a stored column, so it is pushed into the orders scan.
    """
    d = deliveries.select("order_id", *delivery_columns)
    return delivered(orders).join(d, "order_id", "left").select(
        *orders.columns, *delivery_columns)


# DuckDB SQL stating the raw delivered-order fact.
DELIVERED_FACT_SQL = """
SELECT o.order_id, o.customer_id, o.restaurant_id, o.order_date, o.order_time, o.order_value, o.payment_method,
       o.order_status, d.delivery_time_minutes, d.delivery_rating, d.distance_km
FROM food_orders o LEFT JOIN deliveries d ON o.order_id = d.order_id WHERE o.order_status = 'Delivered'
"""
