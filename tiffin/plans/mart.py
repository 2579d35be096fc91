"""Tables that other reports read: the wide order table and the sales cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.time import month_key
from tiffin.operators.cleaning import distinct_by_key, distinct_columns
from tiffin.operators.facts import delivered
from tiffin.sources.runs import latest_run, new_run_id, record_run, run_path

_DELIVERY = ("partner_id", "distance_km", "delivery_time_minutes", "delivery_rating", "restaurant_rating")


def order_mart(orders: DataFrame, deliveries: DataFrame, customers: DataFrame, restaurants: DataFrame,
               partners: DataFrame) -> DataFrame:
    """Every order once, with its customer, restaurant and delivery; what has no match is NULL.

    Of several deliveries of an order, the one with the least delivery_id is
    shown. They are reduced to one row per order before the join, so no order
    is doubled. Partners are joined to the deliveries alone, and customers to
    the ids of orders, so that whole rows of the wide table are not shuffled
    for them.
    """
    o = distinct_by_key(orders, "order_id")
    c = customers.select("customer_id", F.col("city").alias("customer_city"), "loyalty_tier")
    c = distinct_by_key(orders.select("order_id", "customer_id").join(c, "customer_id").drop("customer_id"), "order_id")
    r = restaurants.select("restaurant_id", "restaurant_name", F.col("city").alias("restaurant_city"), "cuisine")
    wide = o.join(_first_deliveries(deliveries, partners), "order_id", "left").join(c, "order_id", "left").join(r, "restaurant_id", "left")
    return wide.select(
        "order_id", "order_date", month_key().alias("order_month"), "order_time", "order_status", "order_value", "payment_method",
        "customer_id", "customer_city", "loyalty_tier", "restaurant_id", "restaurant_name", "restaurant_city", "cuisine",
        F.coalesce("delivery_count", F.lit(0)).cast("long").alias("delivery_count"), "delivery_id", "partner_id", "vehicle_type",
        *_DELIVERY[1:])


def _first_deliveries(deliveries: DataFrame, partners: DataFrame) -> DataFrame:
    """For each order its number of deliveries, and the one with the least delivery_id with its partner's vehicle.

    Copies of a delivery do not change which one is least, so they are only
    left out of the count, which needs no more than the ids.
    """
    d = deliveries.where(F.col("order_id").isNotNull())
    copies = d.groupBy("order_id", "delivery_id").agg((F.count("*") - 1).alias("n")).where("n > 0") \
        .groupBy("order_id").agg(F.sum("n").alias("copies"))
    first = d.join(partners.select("partner_id", "vehicle_type"), "partner_id", "left").groupBy("order_id").agg(
        F.count("*").alias("n"), F.min(F.struct("delivery_id", *_DELIVERY, "vehicle_type")).alias("d"))
    return first.join(copies, "order_id", "left").select("order_id", (F.col("n") - F.coalesce("copies", F.lit(0))).alias("delivery_count"), "d.*")


def write_order_mart(mart: DataFrame, folder: str) -> None:
    """Write ``mart`` under ``folder``, divided by order month. It takes the place of the
    last one once it is complete. Rows are dealt so that a busy month gets
    several files and a quiet one a single file."""
    run = new_run_id()
    mart.hint("rebalance", "order_month").write.partitionBy("order_month").parquet(run_path(folder, run))
    record_run(mart.sparkSession, folder, run)


def read_order_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The mart written last. A filter on order_month reads only those months."""
    run = latest_run(spark, folder)
    if run is None:
        raise FileNotFoundError(f"no order mart under {folder}")
    path = run_path(folder, run)
    stored = spark.read.parquet(path)
    # The month is declared, as its folder name could pass for a number or a date.
    schema = stored.drop("order_month").schema.add("order_month", "string")
    table = spark.read.schema(schema).parquet(path)
    columns = table.columns[:-1]
    return table.select(*columns[:2], "order_month", *columns[2:])


ORDER_MART_SQL = """
WITH o AS (SELECT DISTINCT * FROM food_orders), d AS (SELECT DISTINCT * FROM deliveries WHERE order_id IS NOT NULL),
f AS (SELECT *, count(*) OVER (PARTITION BY order_id) AS n, row_number() OVER (PARTITION BY order_id ORDER BY delivery_id) AS k FROM d)
SELECT o.order_id, o.order_date, strftime(o.order_date, '%Y-%m') AS order_month, o.order_time, o.order_status, o.order_value,
       o.payment_method, o.customer_id, c.city AS customer_city, c.loyalty_tier, o.restaurant_id, r.restaurant_name,
       r.city AS restaurant_city, r.cuisine, coalesce(f.n, 0) AS delivery_count, f.delivery_id, f.partner_id, p.vehicle_type,
       f.distance_km, f.delivery_time_minutes, f.delivery_rating, f.restaurant_rating
FROM o LEFT JOIN (SELECT * FROM f WHERE k = 1) f USING (order_id) LEFT JOIN customers c ON o.customer_id = c.customer_id
     LEFT JOIN restaurants r ON o.restaurant_id = r.restaurant_id LEFT JOIN delivery_partners p ON f.partner_id = p.partner_id
"""


def sales_cube(orders: DataFrame, customers: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Delivered orders, revenue and distinct customers for every combination of
    month, customer city and cuisine, with all subtotals and the grand total.

    by_month, by_city and by_cuisine tell a subtotal from a group of missing
    values. Orders are summed by customer, month and cuisine before the cube
    multiplies rows; customers are counted anew at each level.
    """
    o = distinct_columns(delivered(orders), "order_id", ["customer_id", "restaurant_id", "order_date", "order_value"])
    sales = o.join(restaurants.select("restaurant_id", "cuisine"), "restaurant_id", "left") \
        .groupBy("customer_id", month_key().alias("month"), "cuisine").agg(F.count("*").alias("n"), F.sum("order_value").alias("value"))
    placed = sales.join(customers.select("customer_id", "city"), "customer_id", "left")
    levels = ("month", "city", "cuisine")
    cube = placed.cube(*levels).agg(
        *[(F.grouping(level) == 0).alias(f"by_{level}") for level in levels], F.sum("n").alias("total_orders"),
        F.sum("value").cast("double").alias("total_revenue"), F.count_distinct("customer_id").alias("customers"))
    return cube.select(*[f"by_{level}" for level in levels], *levels, "total_orders", "total_revenue", "customers")


SALES_CUBE_SQL = """
WITH s AS (SELECT strftime(o.order_date, '%Y-%m') AS month, c.city, r.cuisine, o.order_value, o.customer_id
           FROM (SELECT DISTINCT * FROM food_orders WHERE order_status = 'Delivered') o
                LEFT JOIN customers c ON o.customer_id = c.customer_id LEFT JOIN restaurants r ON o.restaurant_id = r.restaurant_id)
SELECT grouping(month) = 0 AS by_month, grouping(city) = 0 AS by_city, grouping(cuisine) = 0 AS by_cuisine, month, city, cuisine,
       count(*) AS total_orders, CAST(sum(order_value) AS DOUBLE) AS total_revenue, count(DISTINCT customer_id) AS customers
FROM s GROUP BY CUBE (month, city, cuisine)
"""
