"""Models learnt from past orders and deliveries, judged by what came later."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.time import order_hour
from tiffin.operators.cleaning import distinct_columns, distinct_deliveries_by_order, distinct_orders_by_id
from tiffin.plans.demand import calendar_by_date, is_peak_hour
from tiffin.session import shared_dir, stored

# Whole weeks, so that every weekday weighs the same.
LEVEL_DAYS = 8 * 7
WEEKDAY_DAYS = 52 * 7
FORECAST_DAYS = 4 * 7

_MEASURED = ["distance_km", "prep_minutes", "experience_years"]
_FACTORS = ["scooter", "peak", "rain"]


def delivery_features(deliveries: DataFrame, orders: DataFrame, restaurants: DataFrame, partners: DataFrame,
                      rainy_days: DataFrame) -> DataFrame:
    """One row per delivery with known minutes whose order has a date: what was known
    when it set out (missing measures stay NULL), and the minutes it took."""
    d = distinct_deliveries_by_order(deliveries.where(F.col("delivery_time_minutes").isNotNull()),
                                     ["partner_id", "distance_km", "delivery_time_minutes"])
    o = distinct_orders_by_id(orders.where(F.col("order_date").isNotNull()), ["restaurant_id", "order_date", "order_time"])
    r = restaurants.select("restaurant_id", F.col("avg_prep_time_minutes").cast("double").alias("prep_minutes"))
    p = partners.select("partner_id", "vehicle_type", F.col("experience_years").cast("double").alias("experience_years"))
    rain = rainy_days.select(F.col("rain_date").alias("order_date"), F.lit(1.0).alias("rain"))
    j = d.join(o, "order_id").join(r, "restaurant_id", "left").join(p, "partner_id", "left").join(rain, "order_date", "left")
    return j.select("delivery_id", "order_id", "order_date", F.col("distance_km").cast("double").alias("distance_km"), "prep_minutes",
                    "experience_years", F.coalesce((F.col("vehicle_type") == "Scooter").cast("double"), F.lit(0.5)).alias("scooter"),
                    F.coalesce(is_peak_hour(order_hour()).cast("double"), F.lit(0.5)).alias("peak"),
                    F.coalesce("rain", F.lit(0.0)).alias("rain"), F.col("delivery_time_minutes").cast("double").alias("actual_minutes"))


def fit_delivery_time(past: DataFrame) -> PipelineModel:
    """Learn minutes from :func:`delivery_features`: a line in distance whose slope
    depends on vehicle, traffic, rain and experience, besides preparation. A
    missing measure counts as the mean of the known ones."""
    products = [(f"km_{name}", f"distance_km * {name}") for name in (*_FACTORS, "experience_years")]
    stages = [Imputer(inputCols=_MEASURED, outputCols=[f"{c}_known" for c in _MEASURED]),
              SQLTransformer(statement="SELECT * EXCEPT (" + ", ".join([*_MEASURED, *(f"{c}_known" for c in _MEASURED)]) + "), "
                             + ", ".join(f"{c}_known AS {c}" for c in _MEASURED) + " FROM __THIS__"),
              SQLTransformer(statement="SELECT *, " + ", ".join(f"{formula} AS {name}" for name, formula in products) + " FROM __THIS__"),
              VectorAssembler(inputCols=[*_MEASURED, *_FACTORS, *(name for name, _ in products)], outputCol="features"),
              LinearRegression(labelCol="actual_minutes", predictionCol="predicted_minutes")]
    return Pipeline(stages=stages).fit(past)


def predict_later_deliveries(features: DataFrame, cutoff: dt.date, model_path: str) -> DataFrame:
    """Learn from deliveries of orders before ``cutoff``, save the model to the new
    folder ``model_path``, and predict those from ``cutoff`` on with the saved model.
    Learning reads the features several times, so they are stored first."""
    features = stored(features)
    fit_delivery_time(features.where(F.col("order_date") < F.lit(cutoff))).save(model_path)
    later = features.where(F.col("order_date") >= F.lit(cutoff))
    return PipelineModel.load(model_path).transform(later).select("delivery_id", "order_id", "predicted_minutes", "actual_minutes")


def demand_forecast(orders: DataFrame, customers: DataFrame, calendar: DataFrame, cutoff: dt.date,
                    days: int = FORECAST_DAYS) -> DataFrame:
    """Each city's orders a day for ``days`` days from ``cutoff`` on, as forecast from
    earlier orders and the event calendar, beside what then happened.

    A city's level is its mean of the last eight weeks, each day divided by its
    event's multiplier. The forecast is that level times the weekday's share in
    the last year, over all cities, and the multiplier of the date's own event.
    """
    o = distinct_columns(orders.where(F.col("customer_id").isNotNull() & (F.col("order_date") < F.date_add(F.lit(cutoff), days))),
                         "order_id", ["customer_id", "order_date"])
    shared_dir(orders.sparkSession)
    # One row per city and day: small however many orders there are.
    daily = o.groupBy("customer_id", "order_date").agg(F.count("*").alias("n")) \
        .join(customers.where(F.col("city").isNotNull()).select("customer_id", "city"), "customer_id") \
        .groupBy("city", "order_date").agg(F.sum("n").alias("n")).checkpoint()

    events = calendar_by_date(calendar).select(F.col("event_date").alias("order_date"), "event_multiplier")
    multiplier = F.coalesce("event_multiplier", F.lit(1.0))
    past = daily.where(F.col("order_date") < F.lit(cutoff)).join(events, "order_date", "left") \
        .select("city", "order_date", (F.col("n") / multiplier).alias("usual"), F.datediff(F.lit(cutoff), "order_date").alias("ago"))
    span = past.agg(F.least(F.max("ago"), F.lit(LEVEL_DAYS)).alias("span"))
    levels = past.groupBy("city").agg(F.sum(F.when(F.col("ago") <= LEVEL_DAYS, F.col("usual")).otherwise(0.0)).alias("recent"))
    weekdays = past.where(F.col("ago") <= WEEKDAY_DAYS).groupBy(F.weekday("order_date").alias("weekday")).agg(F.sum("usual").alias("share"))
    total = weekdays.agg((F.sum("share") / 7).alias("mean_share"))
    dates = F.explode(F.sequence(F.lit(cutoff), F.date_add(F.lit(cutoff), days - 1)))
    grid = levels.crossJoin(span).crossJoin(total).select("*", dates.alias("order_date")) \
        .withColumn("weekday", F.weekday("order_date")).join(weekdays, "weekday", "left").join(events, "order_date", "left")
    forecast = F.col("recent") / F.col("span") * F.coalesce(F.col("share") / F.col("mean_share"), F.lit(1.0)) * multiplier
    return grid.join(daily, ["city", "order_date"], "left").select(
        "city", "order_date", F.coalesce(forecast, F.lit(0.0)).alias("forecast_orders"), F.coalesce("n", F.lit(0)).cast("long").alias("actual_orders"))
