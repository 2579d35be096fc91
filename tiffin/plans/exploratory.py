"""Exploratory analyses over the cleaned tables.

Cleaning keeps one copy of each repeated order and delivery row and fills
missing delivery minutes with the exact median of the known ones. The fact is
the delivered orders left-joined to their (cleaned) delivery rows. These
figures feed the headline numbers and the charts of the exploratory report;
values are unrounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.numeric import double_mean, share_pct
from tiffin.functions.time import WEEKDAYS_MONDAY_FIRST, month_key, order_hour, weekday_index
from tiffin.operators.cleaning import deduplicate, distinct_by_key, distinct_columns, impute_median
from tiffin.operators.facts import FACT_DELIVERY_COLUMNS, delivered, delivered_fact
from tiffin.operators.stats import histogram, linear_trend, share_of_total, trend_points

# Imputed minutes are widened by one decimal place: a median of an even count
# of tenths can end in .x5.
IMPUTED_MINUTES_TYPE = "decimal(6,2)"


def clean_orders(orders: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Orders with identical repeated rows kept once.

    Rows sharing an order_id are identical copies, so keeping one row per
    order_id is the same as keeping one of each repeated row. With
    ``columns``, only order_id and those columns are kept, which lets the
    de-duplication group on the columns themselves and read only them.
    """
    if columns is None:
        return distinct_by_key(orders, "order_id")
    return distinct_columns(orders, "order_id", columns)


def clean_deliveries(deliveries: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Deliveries with repeats kept once and NULL minutes set to the exact median.

    With ``columns`` only delivery_id, delivery_time_minutes and those columns
    are kept; the median is the same, since each delivery keeps one row.
    """
    if columns is None:
        base = deduplicate(deliveries)
    else:
        base = distinct_columns(deliveries, "delivery_id", ["delivery_time_minutes", *columns])
    return impute_median(base, "delivery_time_minutes", widen_to=IMPUTED_MINUTES_TYPE)


def clean_fact(orders: DataFrame, deliveries: DataFrame, order_columns: Sequence[str] | None = None,
               delivery_columns: Sequence[str] = FACT_DELIVERY_COLUMNS) -> DataFrame:
    """Cleaned delivered orders left-joined to cleaned deliveries.

    The status filter is applied before de-duplicating (copies share their
    status), so it is pushed into the Parquet scan. ``order_columns`` narrows
    the orders kept (order_id and order_status are always kept).
    """
    cols = None if order_columns is None else ["order_status", *order_columns]
    d_cols = [c for c in delivery_columns if c != "delivery_time_minutes"]
    return delivered_fact(clean_orders(delivered(orders), cols),
                          clean_deliveries(deliveries, ["order_id", *d_cols]), delivery_columns)


def _fact(fact: DataFrame | None, orders: DataFrame, deliveries: DataFrame, order_columns: Sequence[str],
          delivery_columns: Sequence[str]) -> DataFrame:
    """The given fact, if there is one, or :func:`clean_fact` of the tables."""
    return clean_fact(orders, deliveries, order_columns, delivery_columns) if fact is None else fact


def table_profile(tables: dict[str, DataFrame], cleaned: dict[str, DataFrame] | None = None) -> DataFrame:
    """Rows, columns, and (for orders and deliveries) identical repeats removed:
    those missing from the ``cleaned`` table, if that is known."""
    parts = []
    for name, df in tables.items():
        agg = [F.count(F.lit(1)).alias("row_count")]
        prof = df.agg(*agg).select(F.lit(name).alias("table_name"), "row_count",
                                   F.lit(len(df.columns)).alias("column_count"))
        if name in (cleaned or {}):
            kept = cleaned[name].agg(F.count(F.lit(1)).alias("kept"))
            prof = prof.crossJoin(kept).withColumn("duplicates_removed", F.col("row_count") - F.col("kept")).drop("kept")
        elif name in ("food_orders", "deliveries"):
            dupes = df.groupBy(*df.columns).count().agg(
                F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("duplicates_removed"))
            prof = prof.crossJoin(dupes)
        else:
            prof = prof.withColumn("duplicates_removed", F.lit(None).cast("bigint"))
        parts.append(prof)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def headline_kpis(orders: DataFrame, deliveries: DataFrame, fact: DataFrame | None = None) -> DataFrame:
    """One row: order count and cancel rate over all cleaned orders; revenue,
    mean delivery time and active customers over the cleaned fact."""
    o = clean_orders(orders, ["order_status"])
    overall = o.agg(F.count(F.lit(1)).alias("total_orders"),
                    F.count_if(F.col("order_status") == "Cancelled").alias("c"))
    overall = overall.select("total_orders", share_pct("c", "total_orders").alias("cancel_rate"))
    fact = _fact(fact, orders, deliveries, ["customer_id", "order_value"], ["delivery_time_minutes"])
    fk = fact.agg(
        F.coalesce(F.sum("order_value"), F.lit(0)).cast("double").alias("total_revenue"),
        double_mean(F.sum("delivery_time_minutes"), F.count("delivery_time_minutes"))
        .alias("avg_delivery_time"),
        F.count_distinct("customer_id").alias("active_customers"))
    return overall.crossJoin(fk)


def monthly_revenue_normalized(orders: DataFrame, deliveries: DataFrame, fact: DataFrame | None = None) -> DataFrame:
    """Delivered revenue per month, and scaled to a 30-day month."""
    fact = _fact(fact, orders, deliveries, ["order_date", "order_value"], ["delivery_time_minutes"]) \
        .filter(F.col("order_date").isNotNull())
    g = fact.groupBy(month_key().alias("order_month_str")).agg(
        F.coalesce(F.sum("order_value"), F.lit(0)).cast("double").alias("revenue"),
        F.min("order_date").alias("d"))
    days = F.dayofmonth(F.last_day("d"))
    return g.select(
        "order_month_str", "revenue", F.year("d").alias("year"), F.month("d").alias("month"),
        days.alias("days_in_month"),
        (F.col("revenue") / days * F.lit(30.0)).alias("revenue_normalized"),
    ).orderBy("order_month_str")


def hourly_volume(orders: DataFrame, peak_ratio: float = 0.8) -> DataFrame:
    """Orders of every status per hour, flagging hours within peak_ratio of the busiest."""
    o = clean_orders(orders, ["order_time"]).select(order_hour().alias("order_hour"))
    g = o.filter(F.col("order_hour").isNotNull()).groupBy("order_hour").agg(
        F.count(F.lit(1)).alias("orders"))
    busiest = g.agg(F.max("orders").alias("__max"))
    ratio = F.lit(str(peak_ratio)).cast("decimal(20,10)")
    return (g.crossJoin(F.broadcast(busiest))
            .select("order_hour", "orders",
                    (F.col("orders").cast("decimal(20,0)") >= ratio * F.col("__max")).alias("is_peak"))
            .orderBy("order_hour"))


def city_revenue(orders: DataFrame, deliveries: DataFrame, customers: DataFrame, fact: DataFrame | None = None) -> DataFrame:
    """Delivered revenue per customer city from the cleaned fact, smallest first."""
    fact = _fact(fact, orders, deliveries, ["customer_id", "order_value"], ["delivery_time_minutes"]) \
        .filter(F.col("customer_id").isNotNull())
    per = fact.groupBy("customer_id").agg(F.sum("order_value").alias("s"))
    cities = customers.select("customer_id", "city").filter(F.col("city").isNotNull())
    g = per.join(cities, "customer_id").groupBy("city").agg(F.sum("s").alias("s"))
    return g.select("city", F.coalesce(F.col("s"), F.lit(0)).cast("double").alias("revenue")) \
        .orderBy("revenue", "city")


def cuisine_popularity(orders: DataFrame, deliveries: DataFrame, restaurants: DataFrame, fact: DataFrame | None = None) -> DataFrame:
    """Delivered order count per cuisine from the cleaned fact, with its share."""
    fact = _fact(fact, orders, deliveries, ["restaurant_id"], ["delivery_time_minutes"]) \
        .filter(F.col("restaurant_id").isNotNull())
    per = fact.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("n"))
    r = restaurants.select("restaurant_id", "cuisine").filter(F.col("cuisine").isNotNull())
    g = per.join(r, "restaurant_id").groupBy("cuisine").agg(F.sum("n").cast("bigint").alias("orders"))
    return share_of_total(g, "orders", "pct").orderBy("orders", "cuisine")


def delivery_time_distribution(orders: DataFrame, deliveries: DataFrame, bins: int = 30, fact: DataFrame | None = None) -> DataFrame:
    """Equal-width histogram of the fact's delivery minutes, with mean and median."""
    mins = _fact(fact, orders, deliveries, [], ["delivery_time_minutes"]).select("delivery_time_minutes")
    stats = [double_mean(F.sum("v"), F.count("v")).alias("mean_minutes"),
             F.median(F.col("v").cast("double")).alias("median_minutes")]
    return histogram(mins, "delivery_time_minutes", bins, extra_aggs=stats)


def top_restaurants_labeled(orders: DataFrame, deliveries: DataFrame, restaurants: DataFrame,
                            n: int = 10, fact: DataFrame | None = None) -> DataFrame:
    """The n largest restaurants by delivered revenue, smallest first, labelled."""
    fact = _fact(fact, orders, deliveries, ["restaurant_id", "order_value"], ["delivery_time_minutes"]) \
        .filter(F.col("restaurant_id").isNotNull())
    per = fact.groupBy("restaurant_id").agg(
        F.coalesce(F.sum("order_value"), F.lit(0)).alias("s"))
    r = restaurants.select("restaurant_id", "restaurant_name", "cuisine") \
        .filter(F.col("restaurant_name").isNotNull() & F.col("cuisine").isNotNull())
    top = per.join(r, "restaurant_id").orderBy(F.col("s").desc(), "restaurant_id").limit(n)
    return top.select(
        "restaurant_id", "restaurant_name", "cuisine", F.col("s").cast("double").alias("revenue"),
        F.concat(F.col("restaurant_name"), F.lit("\n("), F.col("cuisine"), F.lit(")")).alias("label"),
    ).orderBy(F.col("revenue").asc(), F.col("restaurant_id").desc())


def weekday_volume(orders: DataFrame) -> DataFrame:
    """Orders of every status per weekday, Monday first, always seven rows."""
    o = clean_orders(orders, ["order_date"]).filter(F.col("order_date").isNotNull())
    g = o.groupBy(weekday_index().alias("wd")).agg(F.count(F.lit(1)).alias("orders"))
    spine = orders.sparkSession.createDataFrame(
        list(enumerate(WEEKDAYS_MONDAY_FIRST)), "wd int, day_of_week string")
    return (spine.join(F.broadcast(g), "wd", "left").orderBy("wd")
            .select("day_of_week", "orders"))


def partner_performance(deliveries: DataFrame, partners: DataFrame) -> DataFrame:
    """Per-partner delivery count, mean minutes and mean rating over cleaned deliveries."""
    d = clean_deliveries(deliveries, ["partner_id", "delivery_rating"]).filter(F.col("partner_id").isNotNull())
    per = d.groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("total_deliveries"),
        double_mean(F.sum("delivery_time_minutes"), F.count("delivery_time_minutes"))
        .alias("avg_delivery_time"),
        double_mean(F.sum("delivery_rating"), F.count("delivery_rating")).alias("avg_rating"))
    p = partners.select("partner_id", "partner_name", "experience_years") \
        .filter(F.col("partner_name").isNotNull() & F.col("experience_years").isNotNull())
    return per.join(p, "partner_id").select(
        "partner_id", "partner_name", F.col("experience_years").cast("double").alias("experience_years"),
        "total_deliveries", "avg_delivery_time", "avg_rating")


def distance_time_trend(deliveries: DataFrame, points: int = 100) -> DataFrame:
    """Least-squares line of minutes on distance over cleaned deliveries, at even steps."""
    d = clean_deliveries(deliveries, ["distance_km"]).filter(F.col("distance_km").isNotNull())
    return trend_points(linear_trend(d, "distance_km", "delivery_time_minutes"), points)


def payment_method_counts(orders: DataFrame) -> DataFrame:
    """Order count of every status per non-null payment method, largest first."""
    o = clean_orders(orders, ["payment_method"]).filter(F.col("payment_method").isNotNull())
    return o.groupBy("payment_method").agg(F.count(F.lit(1)).alias("orders")) \
        .orderBy(F.col("orders").desc(), "payment_method")


# DuckDB SQL stating what each exploratory analysis returns. All share the
# cleaning steps and the delivered-order fact below.
CLEAN_FACT_CTES = """
WITH o AS (SELECT DISTINCT * FROM food_orders),
d0 AS (SELECT DISTINCT * FROM deliveries),
med AS (SELECT median(CAST(delivery_time_minutes AS DOUBLE)) AS m FROM d0),
d AS (SELECT delivery_id, order_id, partner_id, distance_km,
             COALESCE(CAST(delivery_time_minutes AS DECIMAL(6,2)), CAST((SELECT m FROM med) AS DECIMAL(6,2)))
             AS delivery_time_minutes, delivery_rating, restaurant_rating FROM d0),
f AS (SELECT o.order_id, o.customer_id, o.restaurant_id, o.order_date, o.order_time, o.order_value,
             o.payment_method, o.order_status, d.delivery_time_minutes, d.delivery_rating, d.distance_km
      FROM o LEFT JOIN d ON o.order_id = d.order_id WHERE o.order_status = 'Delivered')
"""

TABLE_PROFILE_SQL = """
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS row_count, 7 AS column_count,
       CAST(NULL AS BIGINT) AS duplicates_removed
UNION ALL SELECT 'restaurants', (SELECT count(*) FROM restaurants), 7, NULL
UNION ALL SELECT 'delivery_partners', (SELECT count(*) FROM delivery_partners), 7, NULL
UNION ALL SELECT 'food_orders', (SELECT count(*) FROM food_orders), 8,
       (SELECT count(*) FROM food_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM food_orders))
UNION ALL SELECT 'deliveries', (SELECT count(*) FROM deliveries), 7,
       (SELECT count(*) FROM deliveries) - (SELECT count(*) FROM (SELECT DISTINCT * FROM deliveries))
"""

HEADLINE_KPIS_SQL = CLEAN_FACT_CTES + """
SELECT (SELECT count(*) FROM o) AS total_orders,
       CAST((SELECT count(*) FROM o WHERE order_status = 'Cancelled') AS DOUBLE) * 100.0
         / CAST((SELECT count(*) FROM o) AS DOUBLE) AS cancel_rate,
       CAST(COALESCE(sum(order_value), 0) AS DOUBLE) AS total_revenue,
       CAST(sum(delivery_time_minutes) AS DOUBLE) / CAST(count(delivery_time_minutes) AS DOUBLE) AS avg_delivery_time,
       count(DISTINCT customer_id) AS active_customers
FROM f
"""

MONTHLY_REVENUE_NORMALIZED_SQL = CLEAN_FACT_CTES + """
, g AS (SELECT strftime(order_date, '%Y-%m') AS order_month_str, CAST(COALESCE(sum(order_value), 0) AS DOUBLE) AS revenue,
               min(order_date) AS dd FROM f WHERE order_date IS NOT NULL GROUP BY 1)
SELECT order_month_str, revenue, CAST(year(dd) AS INTEGER) AS year, CAST(month(dd) AS INTEGER) AS month,
       CAST(day(last_day(dd)) AS INTEGER) AS days_in_month,
       revenue / CAST(day(last_day(dd)) AS DOUBLE) * 30.0 AS revenue_normalized
FROM g ORDER BY order_month_str
"""

HOURLY_VOLUME_SQL = """
WITH o AS (SELECT DISTINCT * FROM food_orders),
g AS (SELECT CAST(substr(order_time, 1, 2) AS INTEGER) AS order_hour, count(*) AS orders FROM o
      WHERE regexp_full_match(order_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') GROUP BY 1)
SELECT order_hour, orders, orders * 10 >= 8 * (SELECT max(orders) FROM g) AS is_peak FROM g ORDER BY order_hour
"""

CITY_REVENUE_SQL = CLEAN_FACT_CTES + """
SELECT c.city, CAST(COALESCE(sum(f.order_value), 0) AS DOUBLE) AS revenue
FROM f JOIN (SELECT DISTINCT customer_id, city FROM customers) c ON f.customer_id = c.customer_id
WHERE c.city IS NOT NULL GROUP BY c.city ORDER BY revenue
"""

CUISINE_POPULARITY_SQL = CLEAN_FACT_CTES + """
, g AS (SELECT r.cuisine, count(*) AS orders FROM f JOIN restaurants r ON f.restaurant_id = r.restaurant_id
        WHERE r.cuisine IS NOT NULL GROUP BY r.cuisine)
SELECT cuisine, orders, CAST(orders AS DOUBLE) * 100.0 / CAST((SELECT sum(orders) FROM g) AS DOUBLE) AS pct
FROM g ORDER BY orders
"""

DELIVERY_TIME_DISTRIBUTION_SQL = CLEAN_FACT_CTES + """
, v AS (SELECT delivery_time_minutes AS v FROM f WHERE delivery_time_minutes IS NOT NULL),
r0 AS (SELECT min(v) AS mn, max(v) AS mx, count(*) AS n,
              CAST(sum(v) AS DOUBLE) / CAST(count(v) AS DOUBLE) AS mean_minutes,
              median(CAST(v AS DOUBLE)) AS median_minutes FROM v),
r AS (SELECT CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo, CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi,
             mean_minutes, median_minutes FROM r0 WHERE n > 0),
b AS (SELECT least(CAST(CAST((v.v - r.lo) * 100 AS BIGINT) * 30 // CAST((r.hi - r.lo) * 100 AS BIGINT) AS INTEGER), 29)
             AS bin FROM v, r),
c AS (SELECT bin, count(*) AS cnt FROM b GROUP BY bin)
SELECT CAST(s.i AS INTEGER) AS bin,
       CAST(r.lo AS DOUBLE) + s.i * ((CAST(r.hi AS DOUBLE) - CAST(r.lo AS DOUBLE)) / 30.0) AS bin_start,
       CAST(r.lo AS DOUBLE) + (s.i + 1) * ((CAST(r.hi AS DOUBLE) - CAST(r.lo AS DOUBLE)) / 30.0) AS bin_end,
       COALESCE(c.cnt, 0) AS count, r.mean_minutes, r.median_minutes
FROM range(30) s(i) CROSS JOIN r LEFT JOIN c ON c.bin = s.i ORDER BY bin
"""

TOP_RESTAURANTS_LABELED_SQL = CLEAN_FACT_CTES + """
, g AS (SELECT f.restaurant_id, any_value(r.restaurant_name) AS restaurant_name, any_value(r.cuisine) AS cuisine,
               COALESCE(sum(f.order_value), 0) AS s
        FROM f JOIN restaurants r ON f.restaurant_id = r.restaurant_id
        WHERE r.restaurant_name IS NOT NULL AND r.cuisine IS NOT NULL GROUP BY f.restaurant_id),
t AS (SELECT * FROM g ORDER BY s DESC, restaurant_id LIMIT 10)
SELECT restaurant_id, restaurant_name, cuisine, CAST(s AS DOUBLE) AS revenue,
       restaurant_name || chr(10) || '(' || cuisine || ')' AS label
FROM t ORDER BY s, restaurant_id DESC
"""

WEEKDAY_VOLUME_SQL = """
WITH o AS (SELECT DISTINCT * FROM food_orders WHERE order_date IS NOT NULL),
g AS (SELECT isodow(order_date) AS wd, count(*) AS orders FROM o GROUP BY 1),
s AS (SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'), (5, 'Friday'),
                            (6, 'Saturday'), (7, 'Sunday')) t(wd, day_of_week))
SELECT s.day_of_week, g.orders FROM s LEFT JOIN g USING (wd) ORDER BY s.wd
"""

PARTNER_PERFORMANCE_SQL = CLEAN_FACT_CTES + """
SELECT d.partner_id, any_value(p.partner_name) AS partner_name,
       CAST(any_value(p.experience_years) AS DOUBLE) AS experience_years, count(*) AS total_deliveries,
       CAST(sum(d.delivery_time_minutes) AS DOUBLE) / CAST(count(d.delivery_time_minutes) AS DOUBLE) AS avg_delivery_time,
       CAST(sum(d.delivery_rating) AS DOUBLE) / CAST(NULLIF(count(d.delivery_rating), 0) AS DOUBLE) AS avg_rating
FROM d JOIN delivery_partners p ON d.partner_id = p.partner_id
WHERE p.partner_name IS NOT NULL AND p.experience_years IS NOT NULL
GROUP BY d.partner_id
"""

DISTANCE_TIME_TREND_SQL = CLEAN_FACT_CTES + """
, pts AS (SELECT distance_km AS x, delivery_time_minutes AS y FROM d
          WHERE distance_km IS NOT NULL AND delivery_time_minutes IS NOT NULL),
s AS (SELECT CAST(count(*) AS HUGEINT) AS n, CAST(sum(x) * 100 AS HUGEINT) AS sx, CAST(sum(y) * 100 AS HUGEINT) AS sy,
             CAST(sum(x * y) * 10000 AS HUGEINT) AS sxy, CAST(sum(x * x) * 10000 AS HUGEINT) AS sxx,
             CAST(min(x) AS DOUBLE) AS lo, CAST(max(x) AS DOUBLE) AS hi FROM pts),
fit AS (SELECT CAST(n * sxy - sx * sy AS DOUBLE) / CAST(n * sxx - sx * sx AS DOUBLE) AS slope,
               CAST(sy * sxx - sx * sxy AS DOUBLE) / CAST(n * sxx - sx * sx AS DOUBLE) / 100.0 AS intercept, lo, hi
        FROM s WHERE n * sxx - sx * sx <> 0)
SELECT CAST(i AS INTEGER) AS point, lo + i * ((hi - lo) / 99.0) AS distance_km,
       slope * (lo + i * ((hi - lo) / 99.0)) + intercept AS fitted_minutes, slope, intercept
FROM range(100) r(i) CROSS JOIN fit ORDER BY point
"""

PAYMENT_METHOD_COUNTS_SQL = """
SELECT payment_method, count(*) AS orders FROM (SELECT DISTINCT * FROM food_orders)
WHERE payment_method IS NOT NULL GROUP BY payment_method ORDER BY orders DESC
"""
