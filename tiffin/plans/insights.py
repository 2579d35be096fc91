"""Marketplace insights beyond the SQL and chart analyses: loyalty tiers,
stored ratings, city revenue concentration, cohort retention, one-row-per-
customer profiles, and sketch-based quantiles and distinct counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tiffin.functions.labels import value_segment
from tiffin.functions.numeric import exact_mean, round_half_up, rounded_mean
from tiffin.functions.time import month_key, order_hour
from tiffin.operators.cleaning import distinct_columns, distinct_deliveries_by_order, distinct_orders_by_id
from tiffin.operators.facts import delivered

# Sketch accuracy for approximate percentiles: rank error ≤ n / accuracy.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct-count sketch.
DISTINCT_RSD = 0.01


def loyalty_tier_order_value(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order count and mean order value per loyalty tier, every status."""
    o = distinct_columns(orders.filter(F.col("customer_id").isNotNull()), "order_id",
                         ["customer_id", "order_value"])
    per = o.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.sum("order_value").alias("s"),
                                       F.count("order_value").alias("nv"))
    g = per.join(customers.select("customer_id", "loyalty_tier"), "customer_id").groupBy("loyalty_tier") \
        .agg(F.sum("n").cast("bigint").alias("total_orders"), F.sum("s").alias("s"), F.sum("nv").alias("nv"))
    return g.select("loyalty_tier", "total_orders", rounded_mean("s", "nv", 2).alias("avg_order_value")) \
        .orderBy(F.col("loyalty_tier").asc_nulls_last())


def rating_comparison(partners: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Mean stored partner rating beside mean stored restaurant rating, and the gap."""
    p = partners.agg(exact_mean(F.sum("avg_rating"), F.count("avg_rating")).alias("mp"))
    r = restaurants.agg(exact_mean(F.sum("rating"), F.count("rating")).alias("mr"))
    return p.crossJoin(r).select(
        round_half_up("mp", 2).alias("avg_partner_rating"),
        round_half_up("mr", 2).alias("avg_restaurant_rating"),
        round_half_up(F.col("mr") - F.col("mp"), 2).alias("rating_gap"))


def city_revenue_share(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each customer city's share of delivered revenue and the running share
    from the largest city down (one row per city, so the ordered window over
    cities is small)."""
    o = distinct_columns(delivered(orders).filter(F.col("customer_id").isNotNull()), "order_id",
                         ["customer_id", "order_value"])
    per = o.groupBy("customer_id").agg(F.sum("order_value").alias("s"))
    g = per.join(customers.select("customer_id", "city"), "customer_id").groupBy("city") \
        .agg(F.sum("s").alias("s"))
    total = g.agg(F.sum("s").alias("__total"))
    order = Window.orderBy(F.col("s").desc_nulls_last(), F.col("city").asc_nulls_last())
    running = F.sum("s").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = g.crossJoin(F.broadcast(total)).select(
        "city", F.col("s").cast("double").alias("revenue"),
        F.try_divide(F.col("s").cast("double") * 100.0, F.col("__total").cast("double")).alias("revenue_share_pct"),
        F.row_number().over(order).alias("position"),
        F.try_divide(running.cast("double") * 100.0, F.col("__total").cast("double")).alias("cumulative_share_pct"))
    return out.orderBy("position")


def _month_index(month: str):
    return F.substring(F.col(month), 1, 4).cast("int") * 12 + F.substring(F.col(month), 6, 2).cast("int") - 1


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers by month of first delivered order: size and share active in
    each later month, up to the last month in the data.

    Activity is reduced to distinct (customer, month) pairs by a partial
    aggregate first, so a customer's window holds at most one row per month.
    """
    o = distinct_columns(delivered(orders).filter(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()), "order_id",
        ["customer_id", "order_date"])
    activity = o.select("customer_id", month_key().alias("month")).distinct()
    activity = activity.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    activity = activity.withColumn("month_offset", _month_index("month") - _month_index("cohort_month"))
    counts = activity.groupBy("cohort_month", "month_offset").agg(
        F.count(F.lit(1)).alias("active_customers"))
    sizes = counts.filter(F.col("month_offset") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size"))
    last = activity.agg(F.max("month").alias("__last"))
    grid = sizes.crossJoin(F.broadcast(last)).select(
        "cohort_month", "cohort_size",
        F.explode(F.sequence(F.lit(0), _month_index("__last") - _month_index("cohort_month")))
        .alias("month_offset"))
    return grid.join(counts, ["cohort_month", "month_offset"], "left").select(
        "cohort_month", F.col("month_offset").cast("int").alias("month_offset"), "cohort_size",
        F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
        (F.coalesce("active_customers", F.lit(0)).cast("double") * 100.0
         / F.col("cohort_size").cast("double")).alias("retention_pct"),
    ).orderBy("cohort_month", "month_offset")


def customer_360(customers: DataFrame, orders: DataFrame, as_of: dt.date | str | None = None,
                 churn_days: int = 60) -> DataFrame:
    """One profile row per customer: delivered orders, spend, last order,
    segment and churn flag (customers without orders included)."""
    o = distinct_columns(delivered(orders).filter(F.col("customer_id").isNotNull()), "order_id",
                         ["customer_id", "order_value", "order_date"])
    per = o.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.sum("order_value").alias("s"),
                                       F.max("order_date").alias("last_order_date"))
    c = customers.select("customer_id", "city", "loyalty_tier")
    j = c.join(per, "customer_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    spent = F.coalesce(F.col("s"), F.lit(0).cast("decimal(20,2)"))
    today = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    gap = F.datediff(today, F.col("last_order_date"))
    return j.select("customer_id", "city", "loyalty_tier", n.alias("delivered_orders"),
                    spent.cast("double").alias("total_spent"), "last_order_date",
                    value_segment(n, spent).alias("segment"), (gap > churn_days).alias("churn_risk"))


def delivery_time_quantiles_approx(deliveries: DataFrame, partners: DataFrame,
                                   accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 95th percentile of delivery minutes per
    partner city, from a mergeable quantile sketch (rank error ≤ n / accuracy)."""
    d = distinct_columns(deliveries.filter(
        F.col("delivery_time_minutes").isNotNull() & F.col("partner_id").isNotNull()), "delivery_id",
        ["partner_id", "delivery_time_minutes"]) \
        .select("partner_id", F.col("delivery_time_minutes").cast("double").alias("m"))
    j = d.join(partners.select("partner_id", "city"), "partner_id")
    q = F.percentile_approx("m", [0.5, 0.9, 0.95], accuracy)
    g = j.groupBy("city").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("city", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p95"))


def active_customers_approx(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact delivered orders and a sketch estimate of distinct customers per month.

    The two are aggregated apart: together, Spark would group by order first and
    carry a sketch for each.
    """
    o = delivered(orders).filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    exact = o.groupBy(month_key().alias("month")).agg(F.count_distinct("order_id").alias("delivered_orders"))
    sketch = o.groupBy(month_key().alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_customers_est"))
    return exact.join(sketch, "month").orderBy("month")


def repeat_rate_by_city(orders: DataFrame, customers: DataFrame, within_days: int = 30) -> DataFrame:
    """Per customer city: customers with a delivered order, and the share of
    them whose next delivered order came within ``within_days`` of their first.

    A customer's first date is a grouped minimum; orders are then counted per
    customer up to first + within_days (a second grouped pass after a join on
    customer_id), so no customer's orders are gathered into one window.
    """
    o = distinct_columns(delivered(orders).filter(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()), "order_id",
        ["customer_id", "order_date"]).select("customer_id", "order_date")
    first = o.groupBy("customer_id").agg(F.min("order_date").alias("first_date"))
    early = (o.join(first, "customer_id")
             .filter(F.col("order_date") <= F.date_add("first_date", within_days))
             .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_early")))
    per = early.join(customers.select("customer_id", "city"), "customer_id")
    g = per.groupBy("city").agg(F.count(F.lit(1)).alias("customers"),
                                F.count_if(F.col("n_early") >= 2).alias("repeat_customers"))
    return g.select("city", "customers", "repeat_customers",
                    (F.col("repeat_customers").cast("double") * 100.0 / F.col("customers").cast("double"))
                    .alias("repeat_rate_pct")).orderBy(F.col("city").asc_nulls_last())


def partner_utilization(deliveries: DataFrame, orders: DataFrame, partners: DataFrame) -> DataFrame:
    """Per partner city and order date: deliveries, active partners and
    deliveries per active partner (distinct rows; deliveries matched to their
    order for the date and to their partner for the city)."""
    d = distinct_deliveries_by_order(deliveries.filter(F.col("partner_id").isNotNull()), ["partner_id"]) \
        .select("order_id", "partner_id")
    o = distinct_orders_by_id(orders.filter(F.col("order_date").isNotNull()), ["order_date"])
    per_partner_day = (d.join(o, "order_id").groupBy("partner_id", "order_date")
                       .agg(F.count(F.lit(1)).alias("n")))
    j = per_partner_day.join(partners.select("partner_id", "city"), "partner_id")
    g = j.groupBy("city", "order_date").agg(F.sum("n").cast("bigint").alias("deliveries"),
                                            F.count(F.lit(1)).alias("active_partners"))
    return g.select("city", "order_date", "deliveries", "active_partners",
                    (F.col("deliveries").cast("double") / F.col("active_partners").cast("double"))
                    .alias("deliveries_per_partner")).orderBy("order_date", F.col("city").asc_nulls_last())


def late_delivery_hotspots(deliveries: DataFrame, orders: DataFrame, customers: DataFrame,
                           late_minutes: int = 45, very_late_minutes: int = 60) -> DataFrame:
    """Per customer city and order hour: timed deliveries and the share over
    ``late_minutes`` and over ``very_late_minutes`` (distinct rows; orders with
    a malformed time are left out). Counts are pre-aggregated per customer
    before the city is looked up."""
    d = distinct_deliveries_by_order(deliveries.filter(F.col("delivery_time_minutes").isNotNull()),
                                     ["delivery_time_minutes"]).select("order_id", "delivery_time_minutes")
    o = distinct_orders_by_id(orders.filter(F.col("customer_id").isNotNull()), ["customer_id", "order_time"]) \
        .select("order_id", "customer_id", order_hour().alias("order_hour")) \
        .filter(F.col("order_hour").isNotNull())
    m = F.col("delivery_time_minutes")
    per = d.join(o, "order_id").groupBy("customer_id", "order_hour").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(m > late_minutes).alias("late"),
        F.count_if(m > very_late_minutes).alias("very_late"))
    g = per.join(customers.select("customer_id", "city"), "customer_id").groupBy("city", "order_hour").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("n", "late", "very_late")])
    return g.select("city", "order_hour", F.col("n").alias("deliveries"),
                    (F.col("late").cast("double") * 100.0 / F.col("n").cast("double")).alias("late_pct"),
                    (F.col("very_late").cast("double") * 100.0 / F.col("n").cast("double")).alias("very_late_pct")) \
        .orderBy(F.col("city").asc_nulls_last(), "order_hour")


LATE_DELIVERY_HOTSPOTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM deliveries WHERE order_id IS NOT NULL AND delivery_time_minutes IS NOT NULL),
o AS (SELECT DISTINCT * FROM food_orders WHERE customer_id IS NOT NULL
        AND regexp_full_match(order_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')),
j AS (SELECT c.city, CAST(substr(o.order_time, 1, 2) AS INTEGER) AS order_hour, d.delivery_time_minutes AS m
      FROM d JOIN o USING (order_id) JOIN customers c ON o.customer_id = c.customer_id)
SELECT city, order_hour, count(*) AS deliveries,
       CAST(count(*) FILTER (WHERE m > 45) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) AS late_pct,
       CAST(count(*) FILTER (WHERE m > 60) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) AS very_late_pct
FROM j GROUP BY city, order_hour
"""


REPEAT_RATE_BY_CITY_SQL = """
WITH o AS (SELECT DISTINCT * FROM food_orders
           WHERE order_status = 'Delivered' AND customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, min(order_date) AS fd FROM o GROUP BY customer_id),
e AS (SELECT o.customer_id, count(*) AS n FROM o JOIN f USING (customer_id)
      WHERE o.order_date <= f.fd + 30 GROUP BY o.customer_id),
g AS (SELECT c.city, count(*) AS customers, count(*) FILTER (WHERE e.n >= 2) AS repeat_customers
      FROM e JOIN customers c USING (customer_id) GROUP BY c.city)
SELECT city, customers, repeat_customers,
       CAST(repeat_customers AS DOUBLE) * 100.0 / CAST(customers AS DOUBLE) AS repeat_rate_pct
FROM g
"""

PARTNER_UTILIZATION_SQL = """
WITH d AS (SELECT DISTINCT * FROM deliveries WHERE order_id IS NOT NULL AND partner_id IS NOT NULL),
o AS (SELECT DISTINCT * FROM food_orders WHERE order_date IS NOT NULL),
j AS (SELECT p.city, o.order_date, d.partner_id FROM d JOIN o USING (order_id)
      JOIN delivery_partners p ON d.partner_id = p.partner_id)
SELECT city, order_date, count(*) AS deliveries, count(DISTINCT partner_id) AS active_partners,
       CAST(count(*) AS DOUBLE) / CAST(count(DISTINCT partner_id) AS DOUBLE) AS deliveries_per_partner
FROM j GROUP BY city, order_date
"""


def payment_method_trend(orders: DataFrame) -> DataFrame:
    """Orders of every status by month and payment method, as a share of the month.

    Every method found in any month has a row in each month, 0 where it was not
    used; a missing method is one of its own.
    """
    o = distinct_columns(orders.filter(F.col("order_date").isNotNull()), "order_id", ["payment_method", "order_date"])
    counts = o.groupBy(month_key().alias("month"), "payment_method").agg(F.count(F.lit(1)).alias("n"))
    months = counts.groupBy("month").agg(F.sum("n").alias("all_orders"))
    grid = months.crossJoin(counts.select(F.col("payment_method").alias("method")).distinct())  # months by methods: small
    same = (F.col("m") == F.col("month")) & F.col("payment_method").eqNullSafe(F.col("method"))
    n = F.coalesce("n", F.lit(0))
    return grid.join(counts.withColumnRenamed("month", "m"), same, "left").select(
        "month", F.col("method").alias("payment_method"), n.alias("total_orders"),
        round_half_up(exact_mean((100 * n).cast("decimal(20,0)"), "all_orders"), 2).alias("pct_of_orders")).orderBy("month")


def restaurant_rating_drift(restaurants: DataFrame, orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each restaurant's stored rating beside the mean rating given on its
    deliveries, by month of the order."""
    o = distinct_columns(orders.filter(F.col("order_date").isNotNull() & F.col("restaurant_id").isNotNull()), "order_id",
                         ["restaurant_id", "order_date"])
    d = distinct_columns(deliveries.filter(F.col("restaurant_rating").isNotNull()), "delivery_id", ["order_id", "restaurant_rating"])
    given = d.join(o, "order_id").groupBy("restaurant_id", month_key().alias("month")).agg(
        F.count(F.lit(1)).alias("rated_deliveries"), F.sum("restaurant_rating").alias("total"))
    mean = exact_mean("total", "rated_deliveries")
    return given.join(restaurants.select("restaurant_id", "restaurant_name", "rating").distinct(), "restaurant_id").select(
        "restaurant_id", "month", "restaurant_name", F.col("rating").cast("double").alias("stored_rating"), "rated_deliveries",
        round_half_up(mean, 2).alias("avg_given_rating"), round_half_up(mean - F.col("rating"), 2).alias("rating_drift"))


LOYALTY_TIER_ORDER_VALUE_SQL = """
WITH o AS (SELECT DISTINCT * FROM food_orders),
g AS (SELECT c.loyalty_tier, count(*) AS n, sum(o.order_value) AS s, count(o.order_value) AS nv
      FROM o JOIN customers c USING (customer_id) GROUP BY c.loyalty_tier)
SELECT loyalty_tier, n AS total_orders,
       CAST((CAST(s * 100 AS HUGEINT) * 2 + nv) // NULLIF(2 * nv, 0) AS DOUBLE) / 100 AS avg_order_value
FROM g
"""

RATING_COMPARISON_SQL = """
WITH p AS (SELECT CAST(sum(avg_rating) * 10 AS HUGEINT) AS sp, count(avg_rating) AS np FROM (SELECT DISTINCT * FROM delivery_partners)),
r AS (SELECT CAST(sum(rating) * 10 AS HUGEINT) AS sr, count(rating) AS nr FROM (SELECT DISTINCT * FROM restaurants))
SELECT CAST((sp * 20 + np) // NULLIF(2 * np, 0) AS DOUBLE) / 100 AS avg_partner_rating,
       CAST((sr * 20 + nr) // NULLIF(2 * nr, 0) AS DOUBLE) / 100 AS avg_restaurant_rating,
       CAST(sign(sr * np - sp * nr) * ((abs(sr * np - sp * nr) * 20 + nr * np) // NULLIF(2 * nr * np, 0)) AS DOUBLE) / 100
       AS rating_gap
FROM p, r
"""

CITY_REVENUE_SHARE_SQL = """
WITH o AS (SELECT DISTINCT * FROM food_orders WHERE order_status = 'Delivered'),
g AS (SELECT c.city, sum(o.order_value) AS s FROM o JOIN customers c USING (customer_id) GROUP BY c.city),
t AS (SELECT sum(s) AS total FROM g)
SELECT city, CAST(s AS DOUBLE) AS revenue, CAST(s AS DOUBLE) * 100.0 / CAST(total AS DOUBLE) AS revenue_share_pct,
       CAST(row_number() OVER (ORDER BY s DESC NULLS LAST, city NULLS LAST) AS INTEGER) AS position,
       CAST(sum(s) OVER (ORDER BY s DESC NULLS LAST, city NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         * 100.0 / CAST(total AS DOUBLE) AS cumulative_share_pct
FROM g, t ORDER BY position
"""

COHORT_RETENTION_SQL = """
WITH o AS (SELECT DISTINCT * FROM food_orders
           WHERE order_status = 'Delivered' AND customer_id IS NOT NULL AND order_date IS NOT NULL),
a AS (SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) - 1 AS mi FROM o),
c AS (SELECT customer_id, min(mi) AS ci FROM a GROUP BY customer_id),
k AS (SELECT c.ci, a.mi - c.ci AS off, count(*) AS act FROM a JOIN c USING (customer_id) GROUP BY 1, 2),
s AS (SELECT ci, act AS size FROM k WHERE off = 0),
g AS (SELECT s.ci, s.size, r.off FROM s, LATERAL (SELECT unnest(range(0, (SELECT max(mi) FROM a) - s.ci + 1)) AS off) r)
SELECT printf('%04d-%02d', g.ci // 12, g.ci % 12 + 1) AS cohort_month, CAST(g.off AS INTEGER) AS month_offset,
       g.size AS cohort_size, COALESCE(k.act, 0) AS active_customers,
       CAST(COALESCE(k.act, 0) AS DOUBLE) * 100.0 / CAST(g.size AS DOUBLE) AS retention_pct
FROM g LEFT JOIN k ON k.ci = g.ci AND k.off = g.off ORDER BY 1, 2
"""

CUSTOMER_360_SQL = """
WITH o AS (SELECT DISTINCT * FROM food_orders WHERE order_status = 'Delivered'),
g AS (SELECT customer_id, count(*) AS n, sum(order_value) AS s, max(order_date) AS l FROM o GROUP BY customer_id),
j AS (SELECT c.customer_id, c.city, c.loyalty_tier, COALESCE(g.n, 0) AS n, COALESCE(g.s, 0) AS s, g.l
      FROM (SELECT DISTINCT * FROM customers) c LEFT JOIN g USING (customer_id))
SELECT customer_id, city, loyalty_tier, n AS delivered_orders, CAST(s AS DOUBLE) AS total_spent, l AS last_order_date,
       CASE WHEN n >= 10 AND s >= 3000 THEN 'High Value' WHEN n >= 5 AND s >= 1500 THEN 'Regular'
            WHEN n >= 2 THEN 'Occasional' ELSE 'At Risk' END AS segment,
       DATE '2026-03-01' - l > 60 AS churn_risk
FROM j
"""

# Shares and means are rounded half away from zero in whole numbers.
PAYMENT_METHOD_TREND_SQL = """
WITH o AS (SELECT strftime(order_date, '%Y-%m') AS month, payment_method
           FROM (SELECT DISTINCT * FROM food_orders WHERE order_date IS NOT NULL)),
     m AS (SELECT month, count(*) AS total FROM o GROUP BY month),
     p AS (SELECT DISTINCT payment_method FROM o),
     c AS (SELECT month, payment_method, count(*) AS n FROM o GROUP BY month, payment_method)
SELECT m.month, p.payment_method, coalesce(c.n, 0) AS total_orders,
       ((20000 * coalesce(c.n, 0) + m.total) // (2 * m.total)) / 100 AS pct_of_orders
FROM m CROSS JOIN p LEFT JOIN c ON c.month = m.month AND c.payment_method IS NOT DISTINCT FROM p.payment_method
"""

RESTAURANT_RATING_DRIFT_SQL = """
WITH o AS (SELECT DISTINCT * FROM food_orders WHERE order_date IS NOT NULL),
     d AS (SELECT DISTINCT * FROM deliveries WHERE restaurant_rating IS NOT NULL),
     r AS (SELECT DISTINCT * FROM restaurants),
     g AS (SELECT r.restaurant_id, strftime(o.order_date, '%Y-%m') AS month, any_value(r.restaurant_name) AS restaurant_name,
                  any_value(r.rating) AS rating, count(*) AS n, CAST(sum(d.restaurant_rating) * 10 AS BIGINT) AS tenths
           FROM d JOIN o USING (order_id) JOIN r ON r.restaurant_id = o.restaurant_id GROUP BY ALL),
     h AS (SELECT *, 10 * tenths - CAST(rating * 100 AS BIGINT) * n AS gap FROM g)
SELECT restaurant_id, month, restaurant_name, CAST(rating AS DOUBLE) AS stored_rating, n AS rated_deliveries,
       ((20 * tenths + n) // (2 * n)) / 100 AS avg_given_rating,
       sign(gap) * ((2 * abs(gap) + n) // (2 * n)) / 100 AS rating_drift
FROM h
"""


def rating_weighted_demand(orders: DataFrame, customers: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Actual orders per restaurant beside those it would have if each city's orders
    were shared among its restaurants in proportion to their ratings.

    A city's orders are those of its customers, of every status. A restaurant without
    a city or rating has a share of 0.
    """
    o = distinct_columns(orders, "order_id", ["customer_id", "restaurant_id"])
    of_city = o.groupBy("customer_id").agg(F.count("*").alias("n")).join(customers.select("customer_id", "city"), "customer_id") \
        .groupBy("city").agg(F.sum("n").alias("city_orders"))
    ratings = restaurants.groupBy("city").agg(F.sum("rating").cast("double").alias("city_rating"))
    actual = o.groupBy("restaurant_id").agg(F.count("*").alias("actual_orders"))
    rating = F.col("rating").cast("double")
    return restaurants.select("restaurant_id", "city", rating.alias("rating")).join(actual, "restaurant_id", "left") \
        .join(ratings.join(of_city, "city"), "city", "left").select(
            "restaurant_id", "city", "rating", F.coalesce("actual_orders", F.lit(0)).alias("actual_orders"),
            F.coalesce(F.try_divide(F.col("city_orders") * F.col("rating"), "city_rating"), F.lit(0.0)).alias("rating_share_orders"))


RATING_WEIGHTED_DEMAND_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, restaurant_id FROM food_orders),
c AS (SELECT city, count(*) AS city_orders FROM o JOIN customers USING (customer_id) GROUP BY city),
a AS (SELECT restaurant_id, count(*) AS actual_orders FROM o GROUP BY restaurant_id),
r AS (SELECT *, sum(rating) OVER (PARTITION BY city) AS city_rating FROM restaurants)
SELECT restaurant_id, city, CAST(rating AS DOUBLE) AS rating, coalesce(actual_orders, 0) AS actual_orders,
       coalesce(CAST(city_orders AS DOUBLE) * CAST(rating AS DOUBLE) / nullif(CAST(city_rating AS DOUBLE), 0), 0) AS rating_share_orders
FROM r LEFT JOIN a USING (restaurant_id) LEFT JOIN c USING (city)
"""
