"""Advanced analyses over the raw tables (no de-duplication, no imputation).

Repeated rows count every time here, as they do in the four result tables of
the advanced report: restaurant scores, customer segments, partner efficiency
tiers and city hotspots, plus the chart data built from them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tiffin.functions.labels import RATING_TIER_EDGES, RATING_TIER_LABELS, value_segment
from tiffin.functions.numeric import double_mean, round_half_even
from tiffin.functions.time import WEEKDAYS_MONDAY_FIRST, month_key, order_hour, weekday_index
from tiffin.operators.facts import delivered_fact
from tiffin.operators.ranking import add_row_number
from tiffin.operators.scaling import min_max_scale, weighted_score
from tiffin.operators.stats import share_of_total

# Weights of the restaurant performance score, in the order they are summed.
SCORE_WEIGHTS = {"rating_n": 0.4, "orders_n": 0.3, "revenue_n": 0.2, "speed_n": 0.1}


def order_counts(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Stored order rows and rows of the raw delivered-order fact."""
    n_orders = orders.agg(F.count(F.lit(1)).alias("orders"))
    fact_rows = delivered_fact(orders, deliveries, ()).agg(F.count(F.lit(1)).alias("fact_rows"))
    return n_orders.crossJoin(fact_rows)


def _restaurant_metrics(orders: DataFrame, deliveries: DataFrame, restaurants: DataFrame) -> DataFrame:
    fact = delivered_fact(orders, deliveries, ("delivery_time_minutes",)) \
        .filter(F.col("restaurant_id").isNotNull())
    per = fact.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(F.sum("order_value"), F.lit(0)).alias("revenue_exact"),
        double_mean(F.sum("delivery_time_minutes"), F.count("delivery_time_minutes"))
        .alias("avg_delivery_time"))
    r = restaurants.select("restaurant_id", "restaurant_name", "cuisine", "city", "rating")
    return per.join(r, "restaurant_id")


def _scored(orders, deliveries, restaurants, weights: Mapping[str, float]) -> DataFrame:
    m = _restaurant_metrics(orders, deliveries, restaurants)
    scaled = min_max_scale(m, ["rating", "total_orders", "revenue_exact", "avg_delivery_time"],
                           invert=["avg_delivery_time"])
    scaled = scaled.withColumnsRenamed({"total_orders_n": "orders_n",
                                        "revenue_exact_n": "revenue_n", "avg_delivery_time_n": "speed_n"})
    return scaled.withColumn("performance_score", weighted_score(weights, 4))


_SCORE_COLUMNS = ["restaurant_id", "total_orders", "total_revenue", "avg_delivery_time",
                  "restaurant_name", "cuisine", "city", "rating", "rating_n", "orders_n",
                  "revenue_n", "speed_n", "performance_score"]


def _score_order():
    return [F.col("performance_score").desc_nulls_last(), F.col("restaurant_id").asc()]


def restaurant_scores(orders: DataFrame, deliveries: DataFrame, restaurants: DataFrame,
                      weights: Mapping[str, float] = SCORE_WEIGHTS) -> DataFrame:
    """Score restaurants by weighted min-max scaled rating, orders, revenue and speed."""
    s = _scored(orders, deliveries, restaurants, weights).select(
        *[c for c in _SCORE_COLUMNS if c not in ("total_revenue", "rating")],
        F.col("revenue_exact").cast("double").alias("total_revenue"),
        F.col("rating").cast("double").alias("rating"))
    ranked = add_row_number(s.select(*_SCORE_COLUMNS), _score_order(), "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int")).orderBy("rank")


def top_scored_restaurants(orders: DataFrame, deliveries: DataFrame, restaurants: DataFrame,
                           n: int = 15, weights: Mapping[str, float] = SCORE_WEIGHTS) -> DataFrame:
    """The n best-scored restaurants, listed from n-th to first, labelled 'name (city)'.

    A top-n of the scores (Spark's take-ordered), numbered within those n
    rows, so the window only ever sees n rows.
    """
    s = _scored(orders, deliveries, restaurants, weights)
    top = s.orderBy(*_score_order()).limit(n)
    numbered = top.withColumn("rank", F.row_number().over(Window.orderBy(*_score_order())))
    return numbered.select(
        "rank", "restaurant_id",
        F.concat(F.col("restaurant_name"), F.lit(" ("), F.col("city"), F.lit(")")).alias("label"),
        "performance_score",
    ).orderBy(F.col("rank").desc())


def customer_segments(orders: DataFrame, deliveries: DataFrame, customers: DataFrame) -> DataFrame:
    """Recency (from the latest fact date plus one day), frequency, monetary, segment."""
    fact = delivered_fact(orders, deliveries, ())
    snapshot = fact.agg(F.date_add(F.max("order_date"), 1).alias("__snapshot"))
    per = fact.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("order_date").alias("last_date"), F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("order_value"), F.lit(0)).alias("m"))
    c = customers.select("customer_id", "customer_name", "city")
    return per.crossJoin(F.broadcast(snapshot)).join(c, "customer_id").select(
        "customer_id", F.datediff("__snapshot", "last_date").alias("recency"), "frequency",
        F.col("m").cast("double").alias("monetary"),
        value_segment(F.col("frequency"), F.col("m")).alias("segment"),
        "customer_name", "city")


def segment_distribution(orders: DataFrame, deliveries: DataFrame, customers: DataFrame) -> DataFrame:
    """Number and share of customers per value segment, largest first."""
    seg = customer_segments(orders, deliveries, customers)
    g = seg.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
    return share_of_total(g, "customers", "pct").orderBy(F.col("customers").desc(), "segment")


def demand_heatmap(orders: DataFrame) -> DataFrame:
    """Weekday × hour order counts of every status, Monday first, zero-filled."""
    o = orders.select(weekday_index().alias("wd"), order_hour().alias("hour")) \
        .filter(F.col("wd").isNotNull() & F.col("hour").isNotNull())
    hours = list(range(24))
    wide = o.groupBy("wd").pivot("hour", hours).count()
    spine = orders.sparkSession.createDataFrame(
        list(enumerate(WEEKDAYS_MONDAY_FIRST)), "wd int, day_of_week string")
    joined = spine.join(F.broadcast(wide), "wd", "left")
    cells = [F.coalesce(F.col(str(h)), F.lit(0)).cast("bigint").alias(f"h{h:02d}") for h in hours]
    return joined.orderBy("wd").select("day_of_week", *cells)


def monthly_order_volume(orders: DataFrame) -> DataFrame:
    """Stored order rows of every status per month."""
    o = orders.filter(F.col("order_date").isNotNull())
    return o.groupBy(month_key().alias("month")).agg(F.count(F.lit(1)).alias("orders")).orderBy("month")


def _tier_from_sum(total, count):
    """Right-closed rating tier of the exact mean total/count, compared as
    lo·count < total ≤ hi·count so no rounded quotient decides a boundary."""
    expr = None
    for lo, hi, label in zip(RATING_TIER_EDGES[:-1], RATING_TIER_EDGES[1:], RATING_TIER_LABELS):
        n = count.cast("decimal(20,0)")
        cond = (total > F.lit(str(lo)).cast("decimal(4,1)") * n) & \
               (total <= F.lit(str(hi)).cast("decimal(4,1)") * n)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def partner_tiers(deliveries: DataFrame, partners: DataFrame) -> DataFrame:
    """Per-partner efficiency over raw deliveries, deliveries per hour and rating tier."""
    d = deliveries.filter(F.col("partner_id").isNotNull())
    per = d.groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("delivery_time_minutes").alias("s_time"), F.count("delivery_time_minutes").alias("n_time"),
        F.sum("distance_km").alias("s_dist"), F.count("distance_km").alias("n_dist"),
        F.sum("delivery_rating").alias("s_rating"), F.count("delivery_rating").alias("n_rating"))
    p = partners.select("partner_id", "partner_name", "experience_years", "vehicle_type") \
        .filter(F.col("partner_name").isNotNull() & F.col("experience_years").isNotNull()
                & F.col("vehicle_type").isNotNull())
    avg_time = double_mean("s_time", "n_time")
    return per.join(p, "partner_id").select(
        "partner_id", "partner_name", F.col("experience_years").cast("double").alias("experience_years"),
        "vehicle_type", "deliveries",
        avg_time.alias("avg_time"), double_mean("s_dist", "n_dist").alias("avg_distance"),
        F.coalesce(F.col("s_dist"), F.lit(0)).cast("double").alias("total_distance"),
        double_mean("s_rating", "n_rating").alias("avg_rating"),
        round_half_even(F.try_divide(F.lit(60.0), avg_time), 2).alias("del_per_hour"),
        _tier_from_sum(F.col("s_rating"), F.col("n_rating")).alias("tier"),
    ).orderBy(F.col("avg_rating").desc_nulls_last(), "partner_id")


def city_hotspots(orders: DataFrame, deliveries: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer city: fact orders, revenue and order value, mean delivery
    time over all deliveries, and a min-max scaled demand score."""
    cities = customers.select("customer_id", "city").filter(F.col("city").isNotNull())
    fact = delivered_fact(orders, deliveries, ()).filter(F.col("customer_id").isNotNull())
    a = (fact.groupBy("customer_id")
         .agg(F.count(F.lit(1)).alias("n"), F.sum("order_value").alias("s"),
              F.count("order_value").alias("nv"))
         .join(cities, "customer_id").groupBy("city")
         .agg(F.sum("n").cast("bigint").alias("total_orders"), F.sum("s").alias("s"),
              F.sum("nv").alias("nv")))
    o = orders.select("order_id", "customer_id").filter(F.col("customer_id").isNotNull())
    b = (deliveries.select("order_id", "delivery_time_minutes").join(o, "order_id")
         .groupBy("customer_id").agg(F.sum("delivery_time_minutes").alias("sm"),
                                     F.count("delivery_time_minutes").alias("nm"))
         .join(cities, "customer_id").groupBy("city")
         .agg(F.sum("sm").alias("sm"), F.sum("nm").alias("nm")))
    both = a.join(b, "city").select(
        "city", "total_orders",
        F.coalesce(F.col("s"), F.lit(0)).cast("double").alias("total_revenue"),
        double_mean("s", "nv").alias("avg_order_value"),
        double_mean("sm", "nm").alias("avg_del_time"))
    # One row per city: the bounds come from a window over those few rows, so
    # the city aggregate is not planned a second time for a bounds branch.
    every_city = Window.partitionBy()
    lo, hi = F.min("total_orders").over(every_city), F.max("total_orders").over(every_city)
    score = F.when(hi == lo, F.lit(0.0)).otherwise((F.col("total_orders") - lo).cast("double")
                                                    / (hi - lo).cast("double"))
    return both.withColumn("demand_score", score).orderBy(F.col("total_orders").desc(), "city")


# DuckDB SQL stating what each advanced analysis returns, over the raw tables.
RAW_FACT_CTE = """
WITH f AS (SELECT o.*, d.delivery_time_minutes, d.delivery_rating, d.distance_km
           FROM food_orders o LEFT JOIN deliveries d ON o.order_id = d.order_id
           WHERE o.order_status = 'Delivered')
"""

ORDER_COUNTS_SQL = RAW_FACT_CTE + """
SELECT (SELECT count(*) FROM food_orders) AS orders, (SELECT count(*) FROM f) AS fact_rows
"""

RESTAURANT_SCORES_SQL = RAW_FACT_CTE + """
, m AS (SELECT f.restaurant_id, count(*) AS total_orders, COALESCE(sum(f.order_value), 0) AS rev,
               CAST(sum(f.delivery_time_minutes) AS DOUBLE) / CAST(NULLIF(count(f.delivery_time_minutes), 0) AS DOUBLE)
               AS avg_delivery_time
        FROM f WHERE f.restaurant_id IS NOT NULL GROUP BY f.restaurant_id),
j AS (SELECT m.*, r.restaurant_name, r.cuisine, r.city, r.rating FROM m JOIN restaurants r USING (restaurant_id)),
b AS (SELECT min(rating) AS r0, max(rating) AS r1, min(total_orders) AS o0, max(total_orders) AS o1,
             min(rev) AS v0, max(rev) AS v1, min(avg_delivery_time) AS t0, max(avg_delivery_time) AS t1 FROM j),
s AS (SELECT j.*,
        CASE WHEN rating IS NULL THEN NULL WHEN r1 = r0 THEN 0.0 ELSE CAST(rating - r0 AS DOUBLE) / CAST(r1 - r0 AS DOUBLE) END AS rating_n,
        CASE WHEN o1 = o0 THEN 0.0 ELSE CAST(total_orders - o0 AS DOUBLE) / CAST(o1 - o0 AS DOUBLE) END AS orders_n,
        CASE WHEN v1 = v0 THEN 0.0 ELSE CAST(rev - v0 AS DOUBLE) / CAST(v1 - v0 AS DOUBLE) END AS revenue_n,
        1.0 - CASE WHEN avg_delivery_time IS NULL THEN NULL WHEN t1 = t0 THEN 0.0
                   ELSE (avg_delivery_time - t0) / (t1 - t0) END AS speed_n
      FROM j, b),
sc AS (SELECT *, round_even((0.4 * rating_n + 0.3 * orders_n + 0.2 * revenue_n + 0.1 * speed_n) * 10000, 0) / 10000
                 AS performance_score FROM s)
SELECT restaurant_id, total_orders, CAST(rev AS DOUBLE) AS total_revenue, avg_delivery_time, restaurant_name, cuisine,
       city, CAST(rating AS DOUBLE) AS rating, rating_n, orders_n, revenue_n, speed_n, performance_score,
       CAST(row_number() OVER (ORDER BY performance_score DESC NULLS LAST, restaurant_id) AS INTEGER) AS rank
FROM sc ORDER BY rank
"""

CUSTOMER_SEGMENTS_SQL = RAW_FACT_CTE + """
, g AS (SELECT customer_id, max(order_date) AS l, count(*) AS frequency, COALESCE(sum(order_value), 0) AS m
        FROM f WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT g.customer_id, CAST((SELECT max(order_date) FROM f) + 1 - g.l AS INTEGER) AS recency, g.frequency,
       CAST(g.m AS DOUBLE) AS monetary,
       CASE WHEN frequency >= 10 AND m >= 3000 THEN 'High Value' WHEN frequency >= 5 AND m >= 1500 THEN 'Regular'
            WHEN frequency >= 2 THEN 'Occasional' ELSE 'At Risk' END AS segment,
       c.customer_name, c.city
FROM g JOIN customers c USING (customer_id)
"""

SEGMENT_DISTRIBUTION_SQL = RAW_FACT_CTE + """
, g AS (SELECT customer_id, count(*) AS frequency, COALESCE(sum(order_value), 0) AS m
        FROM f WHERE customer_id IS NOT NULL GROUP BY customer_id),
s AS (SELECT CASE WHEN frequency >= 10 AND m >= 3000 THEN 'High Value' WHEN frequency >= 5 AND m >= 1500 THEN 'Regular'
                  WHEN frequency >= 2 THEN 'Occasional' ELSE 'At Risk' END AS segment
      FROM g JOIN customers c USING (customer_id)),
t AS (SELECT segment, count(*) AS customers FROM s GROUP BY segment)
SELECT segment, customers, CAST(customers AS DOUBLE) * 100.0 / CAST((SELECT sum(customers) FROM t) AS DOUBLE) AS pct
FROM t ORDER BY customers DESC
"""

DEMAND_HEATMAP_SQL = """
WITH o AS (SELECT isodow(order_date) AS wd, CAST(substr(order_time, 1, 2) AS INTEGER) AS h FROM food_orders
           WHERE order_date IS NOT NULL
             AND regexp_full_match(order_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')),
s AS (SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'), (5, 'Friday'),
                            (6, 'Saturday'), (7, 'Sunday')) t(wd, day_of_week))
SELECT s.day_of_week,
  count(o.h) FILTER (WHERE o.h = 0) AS h00, count(o.h) FILTER (WHERE o.h = 1) AS h01,
  count(o.h) FILTER (WHERE o.h = 2) AS h02, count(o.h) FILTER (WHERE o.h = 3) AS h03,
  count(o.h) FILTER (WHERE o.h = 4) AS h04, count(o.h) FILTER (WHERE o.h = 5) AS h05,
  count(o.h) FILTER (WHERE o.h = 6) AS h06, count(o.h) FILTER (WHERE o.h = 7) AS h07,
  count(o.h) FILTER (WHERE o.h = 8) AS h08, count(o.h) FILTER (WHERE o.h = 9) AS h09,
  count(o.h) FILTER (WHERE o.h = 10) AS h10, count(o.h) FILTER (WHERE o.h = 11) AS h11,
  count(o.h) FILTER (WHERE o.h = 12) AS h12, count(o.h) FILTER (WHERE o.h = 13) AS h13,
  count(o.h) FILTER (WHERE o.h = 14) AS h14, count(o.h) FILTER (WHERE o.h = 15) AS h15,
  count(o.h) FILTER (WHERE o.h = 16) AS h16, count(o.h) FILTER (WHERE o.h = 17) AS h17,
  count(o.h) FILTER (WHERE o.h = 18) AS h18, count(o.h) FILTER (WHERE o.h = 19) AS h19,
  count(o.h) FILTER (WHERE o.h = 20) AS h20, count(o.h) FILTER (WHERE o.h = 21) AS h21,
  count(o.h) FILTER (WHERE o.h = 22) AS h22, count(o.h) FILTER (WHERE o.h = 23) AS h23
FROM s LEFT JOIN o USING (wd) GROUP BY s.wd, s.day_of_week ORDER BY s.wd
"""

MONTHLY_ORDER_VOLUME_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS orders FROM food_orders
WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""

PARTNER_TIERS_SQL = """
WITH g AS (SELECT d.partner_id, any_value(p.partner_name) AS partner_name, any_value(p.experience_years) AS ey,
                  any_value(p.vehicle_type) AS vehicle_type, count(*) AS deliveries,
                  sum(d.delivery_time_minutes) AS st, count(d.delivery_time_minutes) AS nt,
                  sum(d.distance_km) AS sd, count(d.distance_km) AS nd,
                  sum(d.delivery_rating) AS sr, count(d.delivery_rating) AS nr
           FROM deliveries d JOIN delivery_partners p ON d.partner_id = p.partner_id
           WHERE p.partner_name IS NOT NULL AND p.experience_years IS NOT NULL AND p.vehicle_type IS NOT NULL
           GROUP BY d.partner_id),
m AS (SELECT *, CAST(st AS DOUBLE) / CAST(NULLIF(nt, 0) AS DOUBLE) AS avg_time FROM g)
SELECT partner_id, partner_name, CAST(ey AS DOUBLE) AS experience_years, vehicle_type, deliveries, avg_time,
       CAST(sd AS DOUBLE) / CAST(NULLIF(nd, 0) AS DOUBLE) AS avg_distance,
       CAST(COALESCE(sd, 0) AS DOUBLE) AS total_distance,
       CAST(sr AS DOUBLE) / CAST(NULLIF(nr, 0) AS DOUBLE) AS avg_rating,
       round_even(60.0 / NULLIF(avg_time, 0) * 100, 0) / 100 AS del_per_hour,
       CASE WHEN sr > 0 AND sr <= 3.0 * nr THEN 'Poor' WHEN sr > 3.0 * nr AND sr <= 3.7 * nr THEN 'Average'
            WHEN sr > 3.7 * nr AND sr <= 4.3 * nr THEN 'Good' WHEN sr > 4.3 * nr AND sr <= 5.0 * nr THEN 'Excellent'
       END AS tier
FROM m ORDER BY avg_rating DESC NULLS LAST
"""

CITY_HOTSPOTS_SQL = RAW_FACT_CTE + """
, a AS (SELECT c.city, count(*) AS total_orders, COALESCE(sum(f.order_value), 0) AS s,
               CAST(sum(f.order_value) AS DOUBLE) / CAST(NULLIF(count(f.order_value), 0) AS DOUBLE) AS avg_order_value
        FROM f JOIN customers c ON f.customer_id = c.customer_id WHERE c.city IS NOT NULL GROUP BY c.city),
b AS (SELECT c.city, CAST(sum(d.delivery_time_minutes) AS DOUBLE) / CAST(NULLIF(count(d.delivery_time_minutes), 0) AS DOUBLE)
             AS avg_del_time
      FROM deliveries d JOIN food_orders o ON d.order_id = o.order_id JOIN customers c ON o.customer_id = c.customer_id
      WHERE c.city IS NOT NULL GROUP BY c.city),
j AS (SELECT a.city, a.total_orders, CAST(a.s AS DOUBLE) AS total_revenue, a.avg_order_value, b.avg_del_time
      FROM a JOIN b USING (city))
SELECT j.*, CASE WHEN (SELECT max(total_orders) - min(total_orders) FROM j) = 0 THEN 0.0
                 ELSE CAST(total_orders - (SELECT min(total_orders) FROM j) AS DOUBLE)
                      / CAST((SELECT max(total_orders) - min(total_orders) FROM j) AS DOUBLE) END AS demand_score
FROM j ORDER BY total_orders DESC
"""

TOP_SCORED_RESTAURANTS_SQL = """
SELECT rank, restaurant_id, restaurant_name || ' (' || city || ')' AS label, performance_score
FROM (""" + RESTAURANT_SCORES_SQL + """) WHERE rank <= 15 ORDER BY rank DESC
"""
