"""How reliably orders arrive: kept promises, partners' shifts and recent ratings.

Times at the door are local clock times without a zone, so they are compared as
they are and never shifted into the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tiffin.functions.numeric import double_mean, share_pct
from tiffin.functions.time import clock_micros
from tiffin.operators.cleaning import distinct_columns, distinct_deliveries_by_order, distinct_orders_by_id, keep_once

MINUTE = 60_000_000  # microseconds
ROLLING_DAYS = 30
# Deliveries that a task joins to their times, on average.
_JOINED = 1 << 20


def promised_time_lateness(delivery_times: DataFrame) -> DataFrame:
    """Per hour promised to the customer: deliveries promised, arrived and late, the
    share of arrivals that were late and by how many minutes on average."""
    t = distinct_columns(delivery_times.where(F.col("promised_at").isNotNull()), "delivery_id", ["promised_at", "delivered_at"])
    late_by = clock_micros("delivered_at") - clock_micros("promised_at")
    g = t.select(F.hour("promised_at").alias("promised_hour"), "delivered_at", late_by.alias("late_by")) \
        .groupBy("promised_hour").agg(
            F.count("*").alias("promised"), F.count("delivered_at").alias("arrived"), F.count_if(F.col("late_by") > 0).alias("late"),
            F.sum(F.when(F.col("late_by") > 0, F.col("late_by"))).alias("total"))
    return g.select("promised_hour", "promised", "arrived", "late", share_pct("late", "arrived").alias("late_pct"),
                    (double_mean("total", "late") / MINUTE).alias("avg_minutes_late")).orderBy("promised_hour")


PROMISED_TIME_LATENESS_SQL = """
WITH t AS (SELECT DISTINCT * FROM delivery_times WHERE promised_at IS NOT NULL)
SELECT CAST(hour(promised_at) AS INTEGER) AS promised_hour, count(*) AS promised, count(delivered_at) AS arrived,
       count(*) FILTER (WHERE delivered_at > promised_at) AS late,
       100.0 * count(*) FILTER (WHERE delivered_at > promised_at) / nullif(count(delivered_at), 0) AS late_pct,
       avg(epoch_us(delivered_at) - epoch_us(promised_at)) FILTER (WHERE delivered_at > promised_at) / 60000000 AS avg_minutes_late
FROM t GROUP BY ALL
"""


def _by_breaks(rows: DataFrame, keys: list[str], gap_minutes: int) -> DataFrame:
    """Join rows (begin, end, deliveries, km) of equal ``keys`` that follow each other
    within ``gap_minutes``."""
    order = Window.partitionBy(*keys).orderBy("begin", "end")
    pause = clock_micros("begin") - clock_micros("last_end")
    marked = rows.withColumn("last_end", F.lag("end").over(order)) \
        .withColumn("new", F.coalesce(pause > gap_minutes * MINUTE, F.lit(True)).cast("int"))
    return marked.withColumn("shift", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy(*keys, "shift").agg(F.min("begin").alias("begin"), F.max("end").alias("end"),
                                     F.sum("deliveries").alias("deliveries"), F.sum("km").alias("km")).drop("shift")


def partner_shifts(deliveries: DataFrame, delivery_times: DataFrame, gap_minutes: int = 480) -> DataFrame:
    """Each partner's deliveries grouped into shifts that are more than ``gap_minutes``
    apart, with first and last arrival, number of deliveries and kilometres.

    Deliveries are joined within each day first, and then what is left across
    days, midnight included. So a partner's whole history is sorted only as a
    few rows for each day, however many deliveries it has. More deliveries make
    more tasks, not larger ones.
    """
    d = keep_once(deliveries.where(F.col("partner_id").isNotNull()).select("delivery_id", "partner_id", "distance_km"), "delivery_id")
    t = keep_once(delivery_times.where(F.col("delivered_at").isNotNull()).select("delivery_id", "delivered_at"), "delivery_id")
    tasks = 1 + max(d.count(), t.count()) // _JOINED
    d, t = (x.repartition(tasks, "delivery_id") for x in (d, t))
    moments = d.join(t, "delivery_id").groupBy("partner_id", F.col("delivered_at").alias("begin")).agg(
        F.count("*").alias("deliveries"), F.sum("distance_km").alias("km"))
    days = _by_breaks(moments.withColumn("end", F.col("begin")).withColumn("day", F.to_date("begin")), ["partner_id", "day"], gap_minutes)
    shifts = _by_breaks(days, ["partner_id"], gap_minutes)
    return shifts.select("partner_id", F.col("begin").alias("shift_start"), F.col("end").alias("shift_end"), "deliveries",
                         F.col("km").cast("double").alias("total_km"))


PARTNER_SHIFTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM deliveries WHERE partner_id IS NOT NULL),
t AS (SELECT DISTINCT * FROM delivery_times WHERE delivered_at IS NOT NULL),
j AS (SELECT partner_id, delivered_at, distance_km, delivery_id FROM d JOIN t USING (delivery_id)),
b AS (SELECT *, lag(delivered_at) OVER (PARTITION BY partner_id ORDER BY delivered_at, delivery_id) AS before FROM j),
s AS (SELECT *, sum(CASE WHEN before IS NULL OR delivered_at - before > INTERVAL 480 MINUTE THEN 1 ELSE 0 END)
             OVER (PARTITION BY partner_id ORDER BY delivered_at, delivery_id) AS shift FROM b)
SELECT partner_id, min(delivered_at) AS shift_start, max(delivered_at) AS shift_end, count(*) AS deliveries,
       CAST(sum(distance_km) AS DOUBLE) AS total_km
FROM s GROUP BY partner_id, shift
"""


def rolling_restaurant_rating(deliveries: DataFrame, orders: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Per restaurant and day with a rating: number and mean of the restaurant ratings
    of the last ``days`` calendar days, that one included.

    Ratings are summed by restaurant and day before the window, which therefore
    holds at most one row a day for even the busiest restaurant.
    """
    d = distinct_deliveries_by_order(deliveries.where(F.col("restaurant_rating").isNotNull()), ["restaurant_rating"])
    o = distinct_orders_by_id(orders.where(F.col("restaurant_id").isNotNull() & F.col("order_date").isNotNull()),
                              ["restaurant_id", "order_date"])
    daily = d.join(o, "order_id").groupBy("restaurant_id", "order_date").agg(
        F.count("*").alias("n"), F.sum("restaurant_rating").alias("total"))
    last = Window.partitionBy("restaurant_id").orderBy(F.unix_date("order_date")).rangeBetween(1 - days, 0)
    return daily.select("restaurant_id", "order_date", F.sum("n").over(last).alias(f"ratings_{days}d"),
                        double_mean(F.sum("total").over(last), F.sum("n").over(last)).alias(f"avg_rating_{days}d"))


ROLLING_RESTAURANT_RATING_SQL = """
WITH r AS (SELECT o.restaurant_id, o.order_date, d.restaurant_rating
           FROM (SELECT DISTINCT * FROM deliveries) d JOIN (SELECT DISTINCT * FROM food_orders) o USING (order_id)
           WHERE d.restaurant_rating IS NOT NULL AND o.restaurant_id IS NOT NULL AND o.order_date IS NOT NULL),
k AS (SELECT DISTINCT restaurant_id, order_date FROM r)
SELECT k.restaurant_id, k.order_date, count(*) AS ratings_30d,
       CAST(sum(r.restaurant_rating) AS DOUBLE) / count(*) AS avg_rating_30d
FROM k JOIN r ON r.restaurant_id = k.restaurant_id AND r.order_date BETWEEN k.order_date - 29 AND k.order_date
GROUP BY ALL
"""
