"""The seventeen marketplace SQL analyses.

Inputs are taken as their distinct rows. Money and means are rounded half away
from zero from exact decimal sums and quotients, then returned as doubles.
Aggregates run by id before any dimension join (each dimension key is unique),
so the large fact is reduced map-side before it is shuffled, and a hot
restaurant or customer costs one partial-aggregate row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tiffin.functions.labels import value_segment
from tiffin.functions.numeric import exact_mean, round_half_up, rounded_mean
from tiffin.functions.time import month_key, order_hour, sunday_first_index, weekday_name
from tiffin.operators.cleaning import distinct_columns, distinct_deliveries_by_order, distinct_orders_by_id
from tiffin.operators.facts import delivered
from tiffin.operators.ranking import add_rank


def _orders(orders: DataFrame, *columns: str) -> DataFrame:
    return distinct_columns(orders, "order_id", columns)


def _deliveries(deliveries: DataFrame, *columns: str) -> DataFrame:
    return distinct_columns(deliveries, "delivery_id", columns)


def _delivered_orders(orders: DataFrame, *columns: str) -> DataFrame:
    # Filter before de-duplicating (copies share their status), so the status
    # predicate is pushed into the Parquet scan.
    return distinct_columns(delivered(orders), "order_id", columns)


def _deliveries_by_order(deliveries: DataFrame, *columns: str) -> DataFrame:
    return distinct_deliveries_by_order(deliveries, columns)


def _delivered_orders_by_id(orders: DataFrame, *columns: str) -> DataFrame:
    # Delivered orders clustered by order_id, ready for the join to deliveries.
    return distinct_orders_by_id(delivered(orders), columns)


def _money_aggs(value: str = "order_value"):
    return [F.count(F.lit(1)).alias("n_rows"), F.sum(value).alias("s_value"),
            F.count(value).alias("n_value")]


def business_overview(orders: DataFrame) -> DataFrame:
    """One row over all orders of every status: counts, revenue, cancellations."""
    o = _orders(orders, "order_value", "order_status")
    agg = o.agg(F.count(F.lit(1)).alias("total_orders"), F.sum("order_value").alias("s"),
                F.count("order_value").alias("n"),
                F.count_if(F.col("order_status") == "Cancelled").alias("cancelled_orders"))
    return agg.select(
        F.col("total_orders"),
        round_half_up("s", 2).alias("total_revenue"),
        rounded_mean("s", "n", 2).alias("avg_order_value"),
        F.col("cancelled_orders"),
        round_half_up(exact_mean(F.col("cancelled_orders") * 100, "total_orders"), 2)
        .alias("cancellation_rate_pct"))


def avg_delivery_time(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Mean delivery minutes over delivered orders paired with their delivery rows."""
    ids = _delivered_orders_by_id(orders)
    pairs = _deliveries_by_order(deliveries, "delivery_time_minutes").join(ids, "order_id", "left_semi")
    return pairs.agg(
        rounded_mean(F.sum("delivery_time_minutes"), F.count("delivery_time_minutes"), 1)
        .alias("avg_delivery_time_mins"))


def payment_breakdown(orders: DataFrame) -> DataFrame:
    """Orders, revenue and share of orders per payment method, every status."""
    g = _orders(orders, "payment_method", "order_value").groupBy("payment_method").agg(*_money_aggs())
    # One row per payment method: a global window over a handful of rows.
    total = F.sum("n_rows").over(Window.partitionBy())
    return g.select(
        "payment_method", F.col("n_rows").alias("total_orders"),
        round_half_up("s_value", 2).alias("total_revenue"),
        round_half_up(exact_mean(F.col("n_rows") * 100, total), 2).alias("pct_of_orders"),
    ).orderBy(F.col("total_orders").desc(), F.col("payment_method").asc_nulls_last())


def _by_restaurant(o: DataFrame) -> DataFrame:
    return o.filter(F.col("restaurant_id").isNotNull()).groupBy("restaurant_id").agg(*_money_aggs())


def top_restaurants_by_revenue(orders: DataFrame, restaurants: DataFrame, n: int = 10) -> DataFrame:
    """The n restaurants with the most delivered revenue."""
    per = _by_restaurant(_delivered_orders(orders, "restaurant_id", "order_value"))
    r = restaurants.select("restaurant_id", "restaurant_name", "city", "cuisine")
    joined = per.join(r, "restaurant_id")
    top = joined.orderBy(F.col("s_value").desc_nulls_last(), F.col("restaurant_id")).limit(n)
    return top.select(
        "restaurant_id", "restaurant_name", "city", "cuisine",
        F.col("n_rows").alias("total_orders"),
        round_half_up("s_value", 2).alias("total_revenue"),
        rounded_mean("s_value", "n_value", 2).alias("avg_order_value"),
    ).orderBy(F.col("total_revenue").desc_nulls_last(), F.col("restaurant_id"))


def cuisine_performance(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Delivered orders, revenue and mean order value per cuisine."""
    per = _by_restaurant(_delivered_orders(orders, "restaurant_id", "order_value"))
    joined = per.join(restaurants.select("restaurant_id", "cuisine"), "restaurant_id")
    g = joined.groupBy("cuisine").agg(F.sum("n_rows").alias("n"), F.sum("s_value").alias("s"),
                                      F.sum("n_value").alias("nv"))
    return g.select(
        "cuisine", F.col("n").cast("bigint").alias("total_orders"),
        round_half_up("s", 2).alias("total_revenue"),
        rounded_mean("s", "nv", 2).alias("avg_order_value"),
    ).orderBy(F.col("total_orders").desc(), F.col("cuisine").asc_nulls_last())


def restaurant_ranking(orders: DataFrame, restaurants: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Rank restaurants by delivered revenue and order count (ties share a rank)."""
    o = _delivered_orders_by_id(orders, "restaurant_id", "order_value")
    d = _deliveries_by_order(deliveries, "delivery_time_minutes").select("order_id", "delivery_time_minutes")
    pairs = o.join(d, "order_id").filter(F.col("restaurant_id").isNotNull())
    per = pairs.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("order_value").alias("s_value"),
        F.sum("delivery_time_minutes").alias("s_min"),
        F.count("delivery_time_minutes").alias("n_min"))
    r = restaurants.select("restaurant_id", "restaurant_name", "cuisine", "city", "rating")
    joined = per.join(r, "restaurant_id")
    ranked = add_rank(joined, "s_value", ["restaurant_id"], name="revenue_rank")
    ranked = add_rank(ranked, "total_orders", ["restaurant_id"], name="order_rank")
    return ranked.select(
        "restaurant_name", "cuisine", "city", F.col("rating").cast("double").alias("rating"),
        "total_orders", round_half_up("s_value", 2).alias("total_revenue"),
        rounded_mean("s_min", "n_min", 1).alias("avg_delivery_mins"),
        "revenue_rank", "order_rank",
    ).orderBy("revenue_rank", "order_rank", "restaurant_name")


def _by_customer(o: DataFrame) -> DataFrame:
    return o.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        *_money_aggs(), F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"))


def most_active_customers(orders: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The n customers with the most delivered orders."""
    per = _by_customer(_delivered_orders(orders, "customer_id", "order_value", "order_date"))
    c = customers.select("customer_id", "customer_name", "city", "loyalty_tier")
    top = per.join(c, "customer_id").orderBy(F.col("n_rows").desc(), "customer_id").limit(n)
    return top.select(
        "customer_id", "customer_name", "city", "loyalty_tier",
        F.col("n_rows").alias("total_orders"), round_half_up("s_value", 2).alias("total_spent"),
        rounded_mean("s_value", "n_value", 2).alias("avg_order_value"),
    ).orderBy(F.col("total_orders").desc(), "customer_id")


def customer_lifetime_value(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per-customer delivered count, spend, first and last dates, span and segment."""
    per = _by_customer(_delivered_orders(orders, "customer_id", "order_value", "order_date"))
    c = customers.select("customer_id", "customer_name", "city", "loyalty_tier")
    return per.join(c, "customer_id").select(
        "customer_id", "customer_name", "city", "loyalty_tier",
        F.col("n_rows").alias("order_count"), round_half_up("s_value", 2).alias("total_spent"),
        F.col("first_date").alias("first_order_date"), F.col("last_date").alias("last_order_date"),
        F.datediff("last_date", "first_date").alias("active_days"),
        value_segment(F.col("n_rows"), F.col("s_value")).alias("customer_segment"),
    ).orderBy(F.col("total_spent").desc_nulls_last(), "customer_id")


def customer_rfm(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Recency (from the latest delivered date overall), frequency and monetary."""
    per = _by_customer(_delivered_orders(orders, "customer_id", "order_value", "order_date"))
    c = customers.select("customer_id", "customer_name", "city")
    joined = per.join(c, "customer_id")
    # The latest date is a one-row aggregate, broadcast to every row.
    latest = joined.agg(F.max("last_date").alias("__latest"))
    return joined.crossJoin(F.broadcast(latest)).select(
        "customer_id", "customer_name", "city",
        F.datediff("__latest", "last_date").alias("recency_days"),
        F.col("n_rows").alias("frequency"), round_half_up("s_value", 2).alias("monetary"),
        F.col("last_date").alias("last_order_date"),
    ).orderBy(F.col("monetary").desc_nulls_last(), "customer_id")


def churn_risk(orders: DataFrame, customers: DataFrame, as_of: dt.date | str | None = None,
               days: int = 60) -> DataFrame:
    """Customers whose last delivered order is more than ``days`` before ``as_of``."""
    as_of_col = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    per = _by_customer(_delivered_orders(orders, "customer_id", "order_value", "order_date")).filter(F.col("last_date").isNotNull())
    c = customers.select("customer_id", "customer_name", "city", "loyalty_tier")
    out = per.join(c, "customer_id").select(
        "customer_id", "customer_name", "city", "loyalty_tier",
        F.col("last_date").alias("last_order_date"),
        F.datediff(as_of_col, "last_date").alias("days_since_last_order"))
    return (out.filter(F.col("days_since_last_order") > days)
            .orderBy(F.col("days_since_last_order").desc(), "customer_id"))


def _partner_aggs():
    return [F.count(F.lit(1)).alias("total_deliveries"),
            F.sum("delivery_time_minutes").alias("s_time"),
            F.count("delivery_time_minutes").alias("n_time"),
            F.sum("distance_km").alias("s_dist"), F.count("distance_km").alias("n_dist"),
            F.sum("delivery_rating").alias("s_rating"), F.count("delivery_rating").alias("n_rating")]


def partner_efficiency(deliveries: DataFrame, partners: DataFrame) -> DataFrame:
    """Per-partner counts and means over all deliveries, with minutes per km."""
    d = _deliveries(deliveries, "partner_id", "distance_km", "delivery_time_minutes", "delivery_rating") \
        .filter(F.col("partner_id").isNotNull())
    per = d.groupBy("partner_id").agg(*_partner_aggs())
    p = partners.select("partner_id", "partner_name", "city", "vehicle_type", "experience_years")
    joined = per.join(p, "partner_id")
    mean_time = exact_mean("s_time", "n_time")
    mean_dist = exact_mean("s_dist", "n_dist")
    return joined.select(
        "partner_name", "city", "vehicle_type",
        F.col("experience_years").cast("double").alias("experience_years"),
        "total_deliveries",
        round_half_up(mean_time, 1).alias("avg_delivery_time_mins"),
        round_half_up(mean_dist, 1).alias("avg_distance_km"),
        round_half_up("s_dist", 1).alias("total_distance_km"),
        round_half_up(exact_mean("s_rating", "n_rating"), 2).alias("avg_rating"),
        round_half_up(F.try_divide(F.col("s_time") * F.col("n_dist"),
                                   F.col("s_dist") * F.col("n_time")), 2).alias("mins_per_km"),
        "partner_id",
    ).orderBy(F.col("mins_per_km").asc_nulls_last(), "partner_id").drop("partner_id")


def vehicle_performance(deliveries: DataFrame, partners: DataFrame) -> DataFrame:
    """Delivery count and means per vehicle type over all deliveries."""
    d = _deliveries(deliveries, "partner_id", "distance_km", "delivery_time_minutes", "delivery_rating") \
        .filter(F.col("partner_id").isNotNull())
    per = d.groupBy("partner_id").agg(*_partner_aggs())
    joined = per.join(partners.select("partner_id", "vehicle_type"), "partner_id")
    g = joined.groupBy("vehicle_type").agg(*[F.sum(c).alias(c) for c in (
        "total_deliveries", "s_time", "n_time", "s_dist", "n_dist", "s_rating", "n_rating")])
    return g.select(
        "vehicle_type", F.col("total_deliveries").cast("bigint").alias("total_deliveries"),
        rounded_mean("s_time", "n_time", 1).alias("avg_delivery_time_mins"),
        rounded_mean("s_dist", "n_dist", 1).alias("avg_distance_km"),
        rounded_mean("s_rating", "n_rating", 2).alias("avg_rating"))


def city_performance(orders: DataFrame, customers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered orders, revenue, order value and delivery time per customer city."""
    o = _delivered_orders_by_id(orders, "customer_id", "order_value")
    d = _deliveries_by_order(deliveries, "delivery_time_minutes").select("order_id", "delivery_time_minutes")
    pairs = o.join(d, "order_id").filter(F.col("customer_id").isNotNull())
    per = pairs.groupBy("customer_id").agg(
        *_money_aggs(), F.sum("delivery_time_minutes").alias("s_min"),
        F.count("delivery_time_minutes").alias("n_min"))
    joined = per.join(customers.select("customer_id", "city"), "customer_id")
    g = joined.groupBy("city").agg(*[F.sum(c).alias(c) for c in (
        "n_rows", "s_value", "n_value", "s_min", "n_min")])
    return g.select(
        "city", F.col("n_rows").cast("bigint").alias("total_orders"),
        round_half_up("s_value", 2).alias("total_revenue"),
        rounded_mean("s_value", "n_value", 2).alias("avg_order_value"),
        rounded_mean("s_min", "n_min", 1).alias("avg_delivery_time_mins"),
    ).orderBy(F.col("total_revenue").desc_nulls_last(), F.col("city").asc_nulls_last())


def busiest_hours(orders: DataFrame) -> DataFrame:
    """Delivered orders and revenue per hour of day (bad or NULL times left out)."""
    o = _delivered_orders(orders, "order_time", "order_value").select(
        order_hour().alias("order_hour"), "order_value")
    g = o.filter(F.col("order_hour").isNotNull()).groupBy("order_hour").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("order_value").alias("s"))
    return g.select("order_hour", "total_orders", round_half_up("s", 2).alias("revenue")) \
        .orderBy(F.col("total_orders").desc(), "order_hour")


def weekday_revenue(orders: DataFrame) -> DataFrame:
    """Delivered orders and revenue per weekday, Sunday first."""
    o = _delivered_orders(orders, "order_date", "order_value").filter(F.col("order_date").isNotNull())
    g = o.groupBy(sunday_first_index().alias("dow"), weekday_name().alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("order_value").alias("s"))
    return g.orderBy("dow").select("day_of_week", "total_orders",
                                   round_half_up("s", 2).alias("total_revenue"))


def _monthly_delivered(orders: DataFrame) -> DataFrame:
    o = _delivered_orders(orders, "order_date", "order_value").filter(F.col("order_date").isNotNull())
    return o.groupBy(month_key().alias("month")).agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("order_value").alias("s"))


def monthly_revenue_growth(orders: DataFrame) -> DataFrame:
    """Delivered revenue per month with the previous row's revenue and growth %."""
    g = _monthly_delivered(orders).select("month", F.round("s", 2).alias("rev"))
    # One row per month: a global window over at most a few hundred rows.
    prev = F.lag("rev").over(Window.orderBy("month"))
    g = g.withColumn("prev", prev)
    growth = F.when(F.col("prev") != 0, F.round(
        F.try_divide((F.col("rev") - F.col("prev")) * 100, F.col("prev")), 2))
    return g.select("month", F.col("rev").cast("double").alias("revenue"),
                    F.col("prev").cast("double").alias("prev_month_revenue"),
                    growth.cast("double").alias("mom_growth_pct")).orderBy("month")


def peak_months(orders: DataFrame) -> DataFrame:
    """Delivered orders and revenue per month, ranked by unrounded revenue."""
    g = _monthly_delivered(orders)
    rank = F.rank().over(Window.orderBy(F.col("s").desc_nulls_last()))
    return g.select("month", "total_orders", round_half_up("s", 2).alias("total_revenue"),
                    rank.alias("revenue_rank")).orderBy("revenue_rank", "month")


# DuckDB SQL stating what each analysis returns, over views named after the
# tables. Rounded means use integer arithmetic on exact sums so half-way cases
# round away from zero exactly: round(s / n, k) = (2·s·10^k + n) div (2·n) / 10^k.

BUSINESS_OVERVIEW_SQL = """
WITH o AS (SELECT DISTINCT * FROM food_orders),
a AS (SELECT count(*) AS t, sum(order_value) AS s, count(order_value) AS n,
             count(*) FILTER (WHERE order_status = 'Cancelled') AS c FROM o)
SELECT t AS total_orders, CAST(s AS DOUBLE) AS total_revenue,
       CAST((CAST(s * 100 AS HUGEINT) * 2 + n) // NULLIF(2 * n, 0) AS DOUBLE) / 100 AS avg_order_value,
       c AS cancelled_orders,
       CAST((CAST(c AS HUGEINT) * 20000 + t) // NULLIF(2 * t, 0) AS DOUBLE) / 100 AS cancellation_rate_pct
FROM a
"""

AVG_DELIVERY_TIME_SQL = """
WITH o AS (SELECT DISTINCT * FROM food_orders), d AS (SELECT DISTINCT * FROM deliveries),
p AS (SELECT d.delivery_time_minutes AS m FROM o JOIN d USING (order_id) WHERE o.order_status = 'Delivered')
SELECT CAST((CAST(sum(m) * 10 AS HUGEINT) * 2 + count(m)) // NULLIF(2 * count(m), 0) AS DOUBLE) / 10
       AS avg_delivery_time_mins FROM p
"""

PAYMENT_BREAKDOWN_SQL = """
WITH o AS (SELECT DISTINCT * FROM food_orders),
g AS (SELECT payment_method, count(*) AS n, sum(order_value) AS s FROM o GROUP BY payment_method)
SELECT payment_method, n AS total_orders, CAST(s AS DOUBLE) AS total_revenue,
       CAST((CAST(n AS HUGEINT) * 20000 + (SELECT sum(n) FROM g)) // (2 * (SELECT sum(n) FROM g)) AS DOUBLE) / 100
       AS pct_of_orders
FROM g ORDER BY total_orders DESC
"""

TOP_RESTAURANTS_BY_REVENUE_SQL = """
WITH o AS (SELECT DISTINCT * FROM food_orders WHERE order_status = 'Delivered'),
r AS (SELECT DISTINCT * FROM restaurants),
g AS (SELECT r.restaurant_id, r.restaurant_name, r.city, r.cuisine, count(*) AS n,
             sum(o.order_value) AS s, count(o.order_value) AS nv
      FROM o JOIN r USING (restaurant_id) GROUP BY ALL)
SELECT restaurant_id, restaurant_name, city, cuisine, n AS total_orders, CAST(s AS DOUBLE) AS total_revenue,
       CAST((CAST(s * 100 AS HUGEINT) * 2 + nv) // NULLIF(2 * nv, 0) AS DOUBLE) / 100 AS avg_order_value
FROM g ORDER BY s DESC NULLS LAST, restaurant_id LIMIT 10
"""

CUISINE_PERFORMANCE_SQL = """
WITH o AS (SELECT DISTINCT * FROM food_orders WHERE order_status = 'Delivered'),
r AS (SELECT DISTINCT * FROM restaurants),
g AS (SELECT r.cuisine, count(*) AS n, sum(o.order_value) AS s, count(o.order_value) AS nv
      FROM o JOIN r USING (restaurant_id) GROUP BY r.cuisine)
SELECT cuisine, n AS total_orders, CAST(s AS DOUBLE) AS total_revenue,
       CAST((CAST(s * 100 AS HUGEINT) * 2 + nv) // NULLIF(2 * nv, 0) AS DOUBLE) / 100 AS avg_order_value
FROM g ORDER BY total_orders DESC
"""

RESTAURANT_RANKING_SQL = """
WITH o AS (SELECT DISTINCT * FROM food_orders WHERE order_status = 'Delivered'),
d AS (SELECT DISTINCT * FROM deliveries), r AS (SELECT DISTINCT * FROM restaurants),
g AS (SELECT r.restaurant_id, any_value(r.restaurant_name) AS restaurant_name, any_value(r.cuisine) AS cuisine,
             any_value(r.city) AS city, any_value(r.rating) AS rating, count(*) AS n, sum(o.order_value) AS s,
             sum(d.delivery_time_minutes) AS sm, count(d.delivery_time_minutes) AS nm
      FROM o JOIN r USING (restaurant_id) JOIN d USING (order_id) GROUP BY r.restaurant_id)
SELECT restaurant_name, cuisine, city, CAST(rating AS DOUBLE) AS rating, n AS total_orders,
       CAST(s AS DOUBLE) AS total_revenue,
       CAST((CAST(sm * 10 AS HUGEINT) * 2 + nm) // NULLIF(2 * nm, 0) AS DOUBLE) / 10 AS avg_delivery_mins,
       CAST(rank() OVER (ORDER BY s DESC NULLS LAST) AS INTEGER) AS revenue_rank,
       CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS order_rank
FROM g ORDER BY revenue_rank
"""

MOST_ACTIVE_CUSTOMERS_SQL = """
WITH o AS (SELECT DISTINCT * FROM food_orders WHERE order_status = 'Delivered'),
c AS (SELECT DISTINCT * FROM customers),
g AS (SELECT c.customer_id, c.customer_name, c.city, c.loyalty_tier, count(*) AS n,
             sum(o.order_value) AS s, count(o.order_value) AS nv
      FROM o JOIN c USING (customer_id) GROUP BY ALL)
SELECT customer_id, customer_name, city, loyalty_tier, n AS total_orders, CAST(s AS DOUBLE) AS total_spent,
       CAST((CAST(s * 100 AS HUGEINT) * 2 + nv) // NULLIF(2 * nv, 0) AS DOUBLE) / 100 AS avg_order_value
FROM g ORDER BY n DESC, customer_id LIMIT 10
"""

CUSTOMER_LIFETIME_VALUE_SQL = """
WITH o AS (SELECT DISTINCT * FROM food_orders WHERE order_status = 'Delivered'),
c AS (SELECT DISTINCT * FROM customers),
g AS (SELECT c.customer_id, c.customer_name, c.city, c.loyalty_tier, count(*) AS n, sum(o.order_value) AS s,
             min(o.order_date) AS f, max(o.order_date) AS l
      FROM o JOIN c USING (customer_id) GROUP BY ALL)
SELECT customer_id, customer_name, city, loyalty_tier, n AS order_count, CAST(s AS DOUBLE) AS total_spent,
       f AS first_order_date, l AS last_order_date, CAST(l - f AS INTEGER) AS active_days,
       CASE WHEN n >= 10 AND s >= 3000 THEN 'High Value'
            WHEN n >= 5 AND s >= 1500 THEN 'Regular'
            WHEN n >= 2 THEN 'Occasional' ELSE 'At Risk' END AS customer_segment
FROM g ORDER BY s DESC NULLS LAST
"""

CUSTOMER_RFM_SQL = """
WITH o AS (SELECT DISTINCT * FROM food_orders WHERE order_status = 'Delivered'),
c AS (SELECT DISTINCT * FROM customers),
g AS (SELECT c.customer_id, c.customer_name, c.city, count(*) AS n, sum(o.order_value) AS s,
             max(o.order_date) AS l
      FROM o JOIN c USING (customer_id) GROUP BY ALL)
SELECT customer_id, customer_name, city, CAST((SELECT max(l) FROM g) - l AS INTEGER) AS recency_days,
       n AS frequency, CAST(s AS DOUBLE) AS monetary, l AS last_order_date
FROM g ORDER BY s DESC NULLS LAST
"""

CHURN_RISK_SQL = """
WITH o AS (SELECT DISTINCT * FROM food_orders WHERE order_status = 'Delivered'),
c AS (SELECT DISTINCT * FROM customers),
g AS (SELECT c.customer_id, c.customer_name, c.city, c.loyalty_tier, max(o.order_date) AS l
      FROM o JOIN c USING (customer_id) GROUP BY ALL)
SELECT customer_id, customer_name, city, loyalty_tier, l AS last_order_date,
       CAST(DATE '2026-03-01' - l AS INTEGER) AS days_since_last_order
FROM g WHERE DATE '2026-03-01' - l > 60 ORDER BY days_since_last_order DESC
"""

PARTNER_EFFICIENCY_SQL = """
WITH d AS (SELECT DISTINCT * FROM deliveries), p AS (SELECT DISTINCT * FROM delivery_partners),
g AS (SELECT p.partner_id, any_value(p.partner_name) AS partner_name, any_value(p.city) AS city,
             any_value(p.vehicle_type) AS vehicle_type, any_value(p.experience_years) AS experience_years,
             count(*) AS n, sum(d.delivery_time_minutes) AS st, count(d.delivery_time_minutes) AS nt,
             sum(d.distance_km) AS sd, count(d.distance_km) AS nd,
             sum(d.delivery_rating) AS sr, count(d.delivery_rating) AS nr
      FROM d JOIN p USING (partner_id) GROUP BY p.partner_id)
SELECT partner_name, city, vehicle_type, CAST(experience_years AS DOUBLE) AS experience_years,
       n AS total_deliveries,
       CAST((CAST(st * 10 AS HUGEINT) * 2 + nt) // NULLIF(2 * nt, 0) AS DOUBLE) / 10 AS avg_delivery_time_mins,
       CAST((CAST(sd * 100 AS HUGEINT) * 2 + 10 * nd) // NULLIF(20 * nd, 0) AS DOUBLE) / 10 AS avg_distance_km,
       CAST(round(sd, 1) AS DOUBLE) AS total_distance_km,
       CAST((CAST(sr * 10 AS HUGEINT) * 20 + nr) // NULLIF(2 * nr, 0) AS DOUBLE) / 100 AS avg_rating,
       CAST((CAST(st * 10 AS HUGEINT) * nd * 2000 + CAST(sd * 100 AS HUGEINT) * nt)
            // NULLIF(2 * CAST(sd * 100 AS HUGEINT) * nt, 0) AS DOUBLE) / 100 AS mins_per_km
FROM g ORDER BY mins_per_km NULLS LAST
"""

VEHICLE_PERFORMANCE_SQL = """
WITH d AS (SELECT DISTINCT * FROM deliveries), p AS (SELECT DISTINCT * FROM delivery_partners),
g AS (SELECT p.vehicle_type, count(*) AS n, sum(d.delivery_time_minutes) AS st, count(d.delivery_time_minutes) AS nt,
             sum(d.distance_km) AS sd, count(d.distance_km) AS nd,
             sum(d.delivery_rating) AS sr, count(d.delivery_rating) AS nr
      FROM d JOIN p USING (partner_id) GROUP BY p.vehicle_type)
SELECT vehicle_type, n AS total_deliveries,
       CAST((CAST(st * 10 AS HUGEINT) * 2 + nt) // NULLIF(2 * nt, 0) AS DOUBLE) / 10 AS avg_delivery_time_mins,
       CAST((CAST(sd * 100 AS HUGEINT) * 2 + 10 * nd) // NULLIF(20 * nd, 0) AS DOUBLE) / 10 AS avg_distance_km,
       CAST((CAST(sr * 10 AS HUGEINT) * 20 + nr) // NULLIF(2 * nr, 0) AS DOUBLE) / 100 AS avg_rating
FROM g
"""

CITY_PERFORMANCE_SQL = """
WITH o AS (SELECT DISTINCT * FROM food_orders WHERE order_status = 'Delivered'),
d AS (SELECT DISTINCT * FROM deliveries), c AS (SELECT DISTINCT * FROM customers),
g AS (SELECT c.city, count(*) AS n, sum(o.order_value) AS s, count(o.order_value) AS nv,
             sum(d.delivery_time_minutes) AS sm, count(d.delivery_time_minutes) AS nm
      FROM o JOIN c USING (customer_id) JOIN d USING (order_id) GROUP BY c.city)
SELECT city, n AS total_orders, CAST(s AS DOUBLE) AS total_revenue,
       CAST((CAST(s * 100 AS HUGEINT) * 2 + nv) // NULLIF(2 * nv, 0) AS DOUBLE) / 100 AS avg_order_value,
       CAST((CAST(sm * 10 AS HUGEINT) * 2 + nm) // NULLIF(2 * nm, 0) AS DOUBLE) / 10 AS avg_delivery_time_mins
FROM g ORDER BY s DESC NULLS LAST
"""

BUSIEST_HOURS_SQL = """
WITH o AS (SELECT DISTINCT * FROM food_orders WHERE order_status = 'Delivered'),
h AS (SELECT CAST(substr(order_time, 1, 2) AS INTEGER) AS order_hour, order_value FROM o
      WHERE regexp_full_match(order_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'))
SELECT order_hour, count(*) AS total_orders, CAST(sum(order_value) AS DOUBLE) AS revenue
FROM h GROUP BY order_hour ORDER BY total_orders DESC
"""

WEEKDAY_REVENUE_SQL = """
WITH o AS (SELECT DISTINCT * FROM food_orders WHERE order_status = 'Delivered' AND order_date IS NOT NULL)
SELECT dayname(order_date) AS day_of_week, count(*) AS total_orders,
       CAST(sum(order_value) AS DOUBLE) AS total_revenue
FROM o GROUP BY dayname(order_date), dayofweek(order_date) ORDER BY dayofweek(order_date)
"""

MONTHLY_REVENUE_GROWTH_SQL = """
WITH o AS (SELECT DISTINCT * FROM food_orders WHERE order_status = 'Delivered' AND order_date IS NOT NULL),
g AS (SELECT strftime(order_date, '%Y-%m') AS month, sum(order_value) AS rev FROM o GROUP BY 1),
l AS (SELECT month, rev, lag(rev) OVER (ORDER BY month) AS prev FROM g)
SELECT month, CAST(rev AS DOUBLE) AS revenue, CAST(prev AS DOUBLE) AS prev_month_revenue,
       CAST(sign(rev - prev) * ((abs(CAST((rev - prev) * 100 AS HUGEINT)) * 20000 + abs(CAST(prev * 100 AS HUGEINT)))
            // NULLIF(2 * abs(CAST(prev * 100 AS HUGEINT)), 0)) * sign(prev) AS DOUBLE) / 100 AS mom_growth_pct
FROM l ORDER BY month
"""

PEAK_MONTHS_SQL = """
WITH o AS (SELECT DISTINCT * FROM food_orders WHERE order_status = 'Delivered' AND order_date IS NOT NULL),
g AS (SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS n, sum(order_value) AS s FROM o GROUP BY 1)
SELECT month, n AS total_orders, CAST(s AS DOUBLE) AS total_revenue,
       CAST(rank() OVER (ORDER BY s DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM g ORDER BY revenue_rank
"""
