"""Calendar, peak-period and delivery-time models applied to stored orders.

These are deterministic versions of the demand rules of a marketplace: event
multipliers from a calendar of date ranges, weekday and growth weights, rain,
peak-hour traffic and vehicle speeds. Small date-keyed tables (the calendar
expanded to one row per date, rainy days, the day spine) are bounded by the
number of calendar days, which is checked before they are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.labels import cut_left_closed
from tiffin.functions.numeric import double_mean
from tiffin.functions.time import month_key, order_hour, weekday_index, weekday_name
from tiffin.operators.cleaning import distinct_columns, distinct_deliveries_by_order, distinct_orders_by_id

# Demand weight of each weekday, Monday first.
WEEKDAY_WEIGHTS = (0.10, 0.11, 0.12, 0.12, 0.16, 0.20, 0.19)
# Growth over the covered days: 1 + GROWTH_SPAN × position / number of days.
GROWTH_SPAN = 0.4
RAIN_DEMAND_FACTOR = 1.1

# Peak hours: lunch 12-14 and dinner 19-22, both inclusive.
PEAK_HOUR_RANGES = ((12, 14), (19, 22))
# Weekend days by weekday index (Monday = 0): Friday, Saturday, Sunday.
WEEKEND_FROM_INDEX = 4

# Delivery-time model constants.
PREP_FACTOR = 1.05
HANDOVER_MINUTES = 2.5
BIKE_SPEED_KMH = 25.0
OTHER_SPEED_KMH = 28.0
SPEED_PER_EXPERIENCE_YEAR = 0.3
PEAK_TRAFFIC = 1.3
OFF_PEAK_TRAFFIC = 1.05
RAIN_TRAFFIC = 1.1
MIN_MINUTES, MAX_MINUTES = 10.0, 90.0

# Distance bands (km, left-closed, the last closed) and lateness thresholds (minutes).
DISTANCE_EDGES = (0.5, 2, 5, 8, 12, 15)
DISTANCE_LABELS = ("0.5-2", "2-5", "5-8", "8-12", "12-15")
ON_TIME_MINUTES, LATE_MINUTES = 45, 60


def is_peak_hour(hour: Column) -> Column:
    cond = None
    for lo, hi in PEAK_HOUR_RANGES:
        c = hour.between(lo, hi)
        cond = c if cond is None else (cond | c)
    return F.when(hour.isNotNull(), cond)


def order_time_features(orders: DataFrame) -> DataFrame:
    """Hour, month number, month key and weekday name of every distinct order."""
    o = distinct_columns(orders, "order_id", ["order_time", "order_date"])
    return o.select("order_id", order_hour().alias("order_hour"),
                    F.month("order_date").alias("month"), month_key().alias("order_month_str"),
                    weekday_name().alias("day_of_week"))


def peak_period_flags(orders: DataFrame) -> DataFrame:
    """Peak-hour and weekend flags of every distinct order."""
    o = distinct_columns(orders, "order_id", ["order_time", "order_date"]) \
        .select("order_id", order_hour().alias("order_hour"), "order_date")
    return o.select(
        "order_id", "order_hour", is_peak_hour(F.col("order_hour")).alias("is_peak_hour"),
        (weekday_index() >= WEEKEND_FROM_INDEX).alias("is_weekend"))


def calendar_by_date(calendar: DataFrame) -> DataFrame:
    """One row per covered date with the event of the largest entry_no covering it."""
    days = calendar.select(
        F.explode(F.sequence("start_date", "end_date")).alias("event_date"),
        F.struct("entry_no", "event_name", "multiplier").alias("e"))
    return days.groupBy("event_date").agg(F.max_by("e", F.col("e.entry_no")).alias("e")) \
        .select("event_date", F.col("e.event_name").alias("event_name"),
                F.col("e.multiplier").alias("event_multiplier"))


def event_calendar_enrich(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each distinct order with the name and multiplier of its covering event.

    No covering event gives NULL name and multiplier 1.0; a NULL date gives
    NULL for both.
    """
    o = distinct_columns(orders, "order_id", ["order_date"])
    by_date = calendar_by_date(calendar)
    j = o.join(by_date, o["order_date"] == by_date["event_date"], "left")
    return j.select(
        "order_id", "order_date", "event_name",
        F.when(F.col("order_date").isNotNull(), F.coalesce(F.col("event_multiplier"), F.lit(1.0)))
        .alias("event_multiplier"))


def _weekday_weight(date: Column) -> Column:
    expr = None
    for i, w in enumerate(WEEKDAY_WEIGHTS):
        c = F.weekday(date) == i
        expr = F.when(c, F.lit(w)) if expr is None else expr.when(c, F.lit(w))
    return expr


def expected_demand(orders: DataFrame, calendar: DataFrame, rainy_days: DataFrame) -> DataFrame:
    """Daily actual orders beside a demand weight and the expected count it implies."""
    o = distinct_columns(orders.filter(F.col("order_date").isNotNull()), "order_id", ["order_date"])
    daily = o.groupBy("order_date").agg(F.count(F.lit(1)).alias("actual_orders"))
    span = daily.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    spine = span.select(F.posexplode(F.sequence("lo", "hi")).alias("i", "order_date"),
                        (F.datediff("hi", "lo") + 1).alias("n_days"))
    by_date = calendar_by_date(calendar)
    rain = rainy_days.select(F.col("rain_date").alias("order_date"), F.lit(True).alias("rainy"))
    days = (spine.join(daily, "order_date", "left")
            .join(by_date, spine["order_date"] == by_date["event_date"], "left")
            .join(rain, "order_date", "left"))
    days = days.select(
        "order_date", F.coalesce("actual_orders", F.lit(0)).cast("bigint").alias("actual_orders"),
        _weekday_weight(F.col("order_date")).alias("weekday_weight"),
        F.coalesce("event_multiplier", F.lit(1.0)).alias("event_multiplier"),
        (F.lit(1.0) + F.lit(GROWTH_SPAN) * F.col("i") / F.col("n_days")).alias("growth"),
        F.when(F.col("rainy"), F.lit(RAIN_DEMAND_FACTOR)).otherwise(F.lit(1.0)).alias("rain_factor"))
    days = days.withColumn("demand_weight", F.col("weekday_weight") * F.col("event_multiplier")
                           * F.col("growth") * F.col("rain_factor"))
    totals = days.agg(F.sum("actual_orders").alias("__orders"), F.sum("demand_weight").alias("__weight"))
    return (days.crossJoin(F.broadcast(totals))
            .withColumn("expected_orders",
                        F.col("__orders") * F.col("demand_weight") / F.col("__weight"))
            .drop("__orders", "__weight").orderBy("order_date"))


def expected_delivery_time(deliveries: DataFrame, orders: DataFrame, restaurants: DataFrame,
                           partners: DataFrame, rainy_days: DataFrame) -> DataFrame:
    """Expected delivery minutes from preparation, distance, speed, traffic and rain.

    Any NULL input gives NULL (never a clamp bound); gap = actual − expected.
    """
    d = distinct_deliveries_by_order(deliveries, ["partner_id", "distance_km", "delivery_time_minutes"])
    o = distinct_orders_by_id(orders, ["restaurant_id", "order_date", "order_time"]) \
        .select("order_id", "restaurant_id", "order_date", order_hour().alias("hour"))
    r = restaurants.select("restaurant_id", "avg_prep_time_minutes")
    p = partners.select("partner_id", "vehicle_type", "experience_years")
    rain = rainy_days.select(F.col("rain_date").alias("order_date"), F.lit(True).alias("rainy"))
    j = (d.join(o, "order_id").join(r, "restaurant_id").join(p, "partner_id")
         .join(rain, "order_date", "left"))
    base_speed = F.when(F.col("vehicle_type") == "Bike", F.lit(BIKE_SPEED_KMH)) \
        .when(F.col("vehicle_type").isNotNull(), F.lit(OTHER_SPEED_KMH))
    speed = base_speed + F.lit(SPEED_PER_EXPERIENCE_YEAR) * F.col("experience_years").cast("double")
    traffic = (F.when(is_peak_hour(F.col("hour")), F.lit(PEAK_TRAFFIC))
               .when(F.col("hour").isNotNull(), F.lit(OFF_PEAK_TRAFFIC))) * \
        F.when(F.col("order_date").isNull(), F.lit(None).cast("double")) \
        .when(F.col("rainy"), F.lit(RAIN_TRAFFIC)).otherwise(F.lit(1.0))
    raw = (F.lit(PREP_FACTOR) * F.col("avg_prep_time_minutes").cast("double")
           + F.lit(60.0) * F.col("distance_km").cast("double") / speed * traffic
           + F.lit(HANDOVER_MINUTES))
    expected = F.when(raw.isNotNull(), F.least(F.greatest(raw, F.lit(MIN_MINUTES)), F.lit(MAX_MINUTES)))
    actual = F.col("delivery_time_minutes").cast("double")
    return j.select("delivery_id", "order_id", expected.alias("expected_minutes"),
                    actual.alias("actual_minutes")) \
        .withColumn("gap_minutes", F.col("actual_minutes") - F.col("expected_minutes"))


def delivery_band_summary(deliveries: DataFrame) -> DataFrame:
    """Delivery count and mean rating per distance band and lateness class."""
    d = distinct_columns(deliveries, "delivery_id", ["distance_km", "delivery_time_minutes", "delivery_rating"])
    m = F.col("delivery_time_minutes")
    lateness = (F.when(m <= ON_TIME_MINUTES, "on time").when(m <= LATE_MINUTES, "late")
                .when(m.isNotNull(), "very late"))
    banded = d.select(cut_left_closed("distance_km", DISTANCE_EDGES, DISTANCE_LABELS).alias("distance_band"),
                      lateness.alias("lateness"), "delivery_rating")
    return banded.groupBy("distance_band", "lateness").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count("delivery_rating").alias("rated"),
        double_mean(F.sum("delivery_rating"), F.count("delivery_rating")).alias("avg_rating"))


# DuckDB SQL stating what each demand and delivery-time model returns.
ORDER_TIME_FEATURES_SQL = """
SELECT order_id,
       CASE WHEN regexp_full_match(order_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN CAST(substr(order_time, 1, 2) AS INTEGER) END AS order_hour,
       CAST(month(order_date) AS INTEGER) AS month, strftime(order_date, '%Y-%m') AS order_month_str,
       dayname(order_date) AS day_of_week
FROM (SELECT DISTINCT * FROM food_orders)
"""

PEAK_PERIOD_FLAGS_SQL = """
WITH o AS (SELECT order_id, order_date,
                  CASE WHEN regexp_full_match(order_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                       THEN CAST(substr(order_time, 1, 2) AS INTEGER) END AS order_hour
           FROM (SELECT DISTINCT * FROM food_orders))
SELECT order_id, order_hour, (order_hour BETWEEN 12 AND 14) OR (order_hour BETWEEN 19 AND 22) AS is_peak_hour,
       isodow(order_date) >= 5 AS is_weekend
FROM o
"""

CALENDAR_BY_DATE_SQL = """
cal AS (SELECT DISTINCT ON (event_date) event_date, event_name, multiplier FROM (
          SELECT CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS event_date,
                 entry_no, event_name, multiplier FROM event_calendar)
        ORDER BY event_date, entry_no DESC)
"""

EVENT_CALENDAR_ENRICH_SQL = "WITH " + CALENDAR_BY_DATE_SQL + """
SELECT o.order_id, o.order_date, cal.event_name,
       CASE WHEN o.order_date IS NOT NULL THEN COALESCE(cal.multiplier, 1.0) END AS event_multiplier
FROM (SELECT DISTINCT * FROM food_orders) o LEFT JOIN cal ON o.order_date = cal.event_date
"""

EXPECTED_DEMAND_SQL = "WITH " + CALENDAR_BY_DATE_SQL + """,
o AS (SELECT DISTINCT * FROM food_orders WHERE order_date IS NOT NULL),
daily AS (SELECT order_date, count(*) AS n FROM o GROUP BY 1),
span AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM daily),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS order_date FROM span),
w AS (SELECT days.order_date, COALESCE(daily.n, 0) AS actual_orders,
             [0.10, 0.11, 0.12, 0.12, 0.16, 0.20, 0.19][isodow(days.order_date)] AS weekday_weight,
             COALESCE(cal.multiplier, 1.0) AS event_multiplier,
             1.0 + 0.4 * CAST(days.order_date - span.lo AS DOUBLE) / CAST(span.hi - span.lo + 1 AS DOUBLE) AS growth,
             CASE WHEN r.rain_date IS NOT NULL THEN 1.1 ELSE 1.0 END AS rain_factor
      FROM days CROSS JOIN span LEFT JOIN daily USING (order_date)
      LEFT JOIN cal ON cal.event_date = days.order_date LEFT JOIN rainy_days r ON r.rain_date = days.order_date),
x AS (SELECT *, CAST(weekday_weight AS DOUBLE) * event_multiplier * growth * CAST(rain_factor AS DOUBLE) AS demand_weight FROM w)
SELECT order_date, actual_orders, CAST(weekday_weight AS DOUBLE) AS weekday_weight, event_multiplier, growth,
       CAST(rain_factor AS DOUBLE) AS rain_factor, demand_weight,
       CAST((SELECT sum(actual_orders) FROM x) AS DOUBLE) * demand_weight / (SELECT sum(demand_weight) FROM x)
       AS expected_orders
FROM x ORDER BY order_date
"""

EXPECTED_DELIVERY_TIME_SQL = """
WITH d AS (SELECT DISTINCT * FROM deliveries), o AS (SELECT DISTINCT * FROM food_orders),
j AS (SELECT d.delivery_id, d.order_id, d.distance_km, d.delivery_time_minutes, o.order_date,
             CASE WHEN regexp_full_match(o.order_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                  THEN CAST(substr(o.order_time, 1, 2) AS INTEGER) END AS h,
             r.avg_prep_time_minutes AS prep, p.vehicle_type, p.experience_years,
             rd.rain_date IS NOT NULL AS rainy
      FROM d JOIN o ON d.order_id = o.order_id JOIN restaurants r ON o.restaurant_id = r.restaurant_id
      JOIN delivery_partners p ON d.partner_id = p.partner_id LEFT JOIN rainy_days rd ON rd.rain_date = o.order_date),
k AS (SELECT *,
        (CASE WHEN vehicle_type = 'Bike' THEN 25.0::DOUBLE WHEN vehicle_type IS NOT NULL THEN 28.0::DOUBLE END)
          + 0.3::DOUBLE * CAST(experience_years AS DOUBLE) AS speed,
        (CASE WHEN (h BETWEEN 12 AND 14) OR (h BETWEEN 19 AND 22) THEN 1.3::DOUBLE WHEN h IS NOT NULL THEN 1.05::DOUBLE END)
          * (CASE WHEN order_date IS NULL THEN NULL WHEN rainy THEN 1.1::DOUBLE ELSE 1.0::DOUBLE END) AS traffic FROM j),
e AS (SELECT *, 1.05::DOUBLE * CAST(prep AS DOUBLE) + 60.0::DOUBLE * CAST(distance_km AS DOUBLE) / speed * traffic
                + 2.5::DOUBLE AS raw FROM k)
SELECT delivery_id, order_id, CASE WHEN raw IS NOT NULL THEN least(greatest(raw, 10.0), 90.0) END AS expected_minutes,
       CAST(delivery_time_minutes AS DOUBLE) AS actual_minutes,
       CAST(delivery_time_minutes AS DOUBLE) - CASE WHEN raw IS NOT NULL THEN least(greatest(raw, 10.0), 90.0) END
       AS gap_minutes
FROM e
"""

DELIVERY_BAND_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM deliveries),
b AS (SELECT CASE WHEN distance_km >= 0.5 AND distance_km < 2 THEN '0.5-2' WHEN distance_km >= 2 AND distance_km < 5 THEN '2-5'
                  WHEN distance_km >= 5 AND distance_km < 8 THEN '5-8' WHEN distance_km >= 8 AND distance_km < 12 THEN '8-12'
                  WHEN distance_km >= 12 AND distance_km <= 15 THEN '12-15' END AS distance_band,
             CASE WHEN delivery_time_minutes <= 45 THEN 'on time' WHEN delivery_time_minutes <= 60 THEN 'late'
                  WHEN delivery_time_minutes IS NOT NULL THEN 'very late' END AS lateness, delivery_rating FROM d)
SELECT distance_band, lateness, count(*) AS deliveries, count(delivery_rating) AS rated,
       CAST(sum(delivery_rating) AS DOUBLE) / CAST(NULLIF(count(delivery_rating), 0) AS DOUBLE) AS avg_rating
FROM b GROUP BY ALL
"""
