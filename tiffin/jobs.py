"""Runnable jobs: each takes a SparkSession and a folder of Parquet tables.

A job reads the tables it needs from ``folder`` (one ``<table>.parquet`` per
table), runs one analysis and returns its DataFrame without collecting it.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import functools
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions import labels
from tiffin.operators import assignment, cleaning, facts, merge, quality, scaling, stats
from tiffin.plans import advanced as adv
from tiffin.plans import affinity
from tiffin.plans import demand as dm
from tiffin.plans import exploratory as ex
from tiffin.plans import forecasts
from tiffin.plans import insights as ins
from tiffin.plans import mart, reports, service
from tiffin.plans import sql_analyses as sq
from tiffin.session import shared_dir, stored
from tiffin.sources import catalog, csv_io, loading, runs
from tiffin.sources.tables import CORE_TABLES, MarketTables, conform
from tiffin.streaming import running_tables, undelivered


def _t(spark: SparkSession, folder: str) -> MarketTables:
    return MarketTables(spark, folder)


def business_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One row over all orders of every status: counts, revenue, cancellations."""
    return sq.business_overview(_t(spark, folder).orders)


def avg_delivery_time(spark: SparkSession, folder: str) -> DataFrame:
    """Mean delivery minutes over delivered orders paired with their delivery rows."""
    t = _t(spark, folder)
    return sq.avg_delivery_time(t.orders, t.deliveries)


def payment_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and share of orders per payment method, every status."""
    return sq.payment_breakdown(_t(spark, folder).orders)


def top_restaurants_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The n restaurants with the most delivered revenue."""
    t = _t(spark, folder)
    return sq.top_restaurants_by_revenue(t.orders, t.restaurants)


def cuisine_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders, revenue and mean order value per cuisine."""
    t = _t(spark, folder)
    return sq.cuisine_performance(t.orders, t.restaurants)


def restaurant_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank restaurants by delivered revenue and order count (ties share a rank)."""
    t = _t(spark, folder)
    return sq.restaurant_ranking(t.orders, t.restaurants, t.deliveries)


def most_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The n customers with the most delivered orders."""
    t = _t(spark, folder)
    return sq.most_active_customers(t.orders, t.customers)


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer delivered count, spend, first and last dates, span and segment."""
    t = _t(spark, folder)
    return sq.customer_lifetime_value(t.orders, t.customers)


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Recency (from the latest delivered date overall), frequency and monetary."""
    t = _t(spark, folder)
    return sq.customer_rfm(t.orders, t.customers)


def churn_risk(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """Customers whose last delivered order is more than 60 days before ``as_of``, by default today."""
    t = _t(spark, folder)
    return sq.churn_risk(t.orders, t.customers, as_of=as_of)


def partner_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Per-partner counts and means over all deliveries, with minutes per km."""
    t = _t(spark, folder)
    return sq.partner_efficiency(t.deliveries, t.partners)


def vehicle_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery count and means per vehicle type over all deliveries."""
    t = _t(spark, folder)
    return sq.vehicle_performance(t.deliveries, t.partners)


def city_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders, revenue, order value and delivery time per customer city."""
    t = _t(spark, folder)
    return sq.city_performance(t.orders, t.customers, t.deliveries)


def busiest_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders and revenue per hour of day (bad or NULL times left out)."""
    return sq.busiest_hours(_t(spark, folder).orders)


def weekday_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders and revenue per weekday, Sunday first."""
    return sq.weekday_revenue(_t(spark, folder).orders)


def monthly_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered revenue per month with the previous row's revenue and growth %."""
    return sq.monthly_revenue_growth(_t(spark, folder).orders)


def peak_months(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders and revenue per month, ranked by unrounded revenue."""
    return sq.peak_months(_t(spark, folder).orders)


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns, and (for orders and deliveries) identical repeats removed."""
    return ex.table_profile({name: spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet") for name in CORE_TABLES})


def headline_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """One row: order count and cancel rate over all cleaned orders; revenue, mean delivery time
    and active customers over the cleaned fact.
    """
    t = _t(spark, folder)
    return ex.headline_kpis(t.orders, t.deliveries)


def monthly_revenue_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered revenue per month, and scaled to a 30-day month."""
    t = _t(spark, folder)
    return ex.monthly_revenue_normalized(t.orders, t.deliveries)


def hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of every status per hour, flagging hours within peak_ratio of the busiest."""
    return ex.hourly_volume(_t(spark, folder).orders)


def city_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered revenue per customer city from the cleaned fact, smallest first."""
    t = _t(spark, folder)
    return ex.city_revenue(t.orders, t.deliveries, t.customers)


def cuisine_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered order count per cuisine from the cleaned fact, with its share."""
    t = _t(spark, folder)
    return ex.cuisine_popularity(t.orders, t.deliveries, t.restaurants)


def delivery_time_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-width histogram of the fact's delivery minutes, with mean and median."""
    t = _t(spark, folder)
    return ex.delivery_time_distribution(t.orders, t.deliveries)


def top_restaurants_labeled(spark: SparkSession, folder: str) -> DataFrame:
    """The n largest restaurants by delivered revenue, smallest first, labelled."""
    t = _t(spark, folder)
    return ex.top_restaurants_labeled(t.orders, t.deliveries, t.restaurants)


def weekday_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of every status per weekday, Monday first, always seven rows."""
    return ex.weekday_volume(_t(spark, folder).orders)


def partner_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per-partner delivery count, mean minutes and mean rating over cleaned deliveries."""
    t = _t(spark, folder)
    return ex.partner_performance(t.deliveries, t.partners)


def distance_time_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of minutes on distance over cleaned deliveries, at even steps."""
    return ex.distance_time_trend(_t(spark, folder).deliveries)


def payment_method_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Order count of every status per non-null payment method, largest first."""
    return ex.payment_method_counts(_t(spark, folder).orders)


def order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored order rows and rows of the raw delivered-order fact."""
    t = _t(spark, folder)
    return adv.order_counts(t.orders, t.deliveries)


def restaurant_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score restaurants by weighted min-max scaled rating, orders, revenue and speed."""
    t = _t(spark, folder)
    return adv.restaurant_scores(t.orders, t.deliveries, t.restaurants)


def top_scored_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """The n best-scored restaurants, listed from n-th to first, labelled 'name (city)'."""
    t = _t(spark, folder)
    return adv.top_scored_restaurants(t.orders, t.deliveries, t.restaurants)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Recency (from the latest fact date plus one day), frequency, monetary, segment."""
    t = _t(spark, folder)
    return adv.customer_segments(t.orders, t.deliveries, t.customers)


def segment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Number and share of customers per value segment, largest first."""
    t = _t(spark, folder)
    return adv.segment_distribution(t.orders, t.deliveries, t.customers)


def demand_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday × hour order counts of every status, Monday first, zero-filled."""
    return adv.demand_heatmap(_t(spark, folder).orders)


def monthly_order_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Stored order rows of every status per month."""
    return adv.monthly_order_volume(_t(spark, folder).orders)


def partner_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Per-partner efficiency over raw deliveries, deliveries per hour and rating tier."""
    t = _t(spark, folder)
    return adv.partner_tiers(t.deliveries, t.partners)


def city_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer city: fact orders, revenue and order value, mean delivery time over all
    deliveries, and a min-max scaled demand score.
    """
    t = _t(spark, folder)
    return adv.city_hotspots(t.orders, t.deliveries, t.customers)


# ---------------------------------------------------------------------------
# Operators, quality checks, demand models, sources, streams and reports.
# Jobs that write put their output under the session's shared folder
# (spark.checkpoint.dir), in a subfolder named after the job and input folder.

def _out(spark: SparkSession, job: str, folder: str) -> str:
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/tiffin/{job}/{tag}"


def _core(t: MarketTables) -> dict[str, DataFrame]:
    return {name: t[name] for name in CORE_TABLES}


def deduplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Keep one row of each group of rows identical in every column."""
    return cleaning.deduplicate(_t(spark, folder).orders)


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries with repeats kept once and NULL minutes set to the exact median."""
    return ex.clean_deliveries(_t(spark, folder).deliveries)


def order_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Hour, month number, month key and weekday name of every distinct order."""
    return dm.order_time_features(_t(spark, folder).orders)


def delivered_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders left-joined to deliveries on ``order_id``."""
    t = _t(spark, folder)
    return facts.delivered_fact(t.orders, t.deliveries)


def min_max_scale(spark: SparkSession, folder: str) -> DataFrame:
    r = _t(spark, folder).restaurants
    scaled = scaling.min_max_scale(r, ["rating", "avg_prep_time_minutes"], invert=["avg_prep_time_minutes"])
    return scaled.select("restaurant_id", "rating_n", F.col("avg_prep_time_minutes_n").alias("prep_n"))


def linear_trend(spark: SparkSession, folder: str) -> DataFrame:
    """One row: n_points, slope, intercept, x_min, x_max of y = slope·x + intercept."""
    return stats.linear_trend(_t(spark, folder).deliveries, "distance_km", "delivery_time_minutes")


def histogram(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of the non-null values of ``column``, empty bins kept."""
    return stats.histogram(_t(spark, folder).deliveries, "distance_km", bins)


def cut_bins(spark: SparkSession, folder: str) -> DataFrame:
    p = _t(spark, folder).partners
    return p.select("partner_id", F.col("avg_rating").cast("double").alias("avg_rating"),
                    labels.cut_right_closed("avg_rating", labels.RATING_TIER_EDGES,
                                            labels.RATING_TIER_LABELS).alias("tier"))


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """One row per table and key value that is NULL or held by two or more rows."""
    return quality.primary_key_violations(_core(_t(spark, folder)))


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """One row per relation and non-null child value that names no parent row."""
    return quality.foreign_key_violations(_core(_t(spark, folder)))


def quarantine_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write accepted and rejected rows per table, then count outcomes."""
    t = _t(spark, folder)
    run = runs.new_run_id()
    out = runs.run_path(_out(spark, "quarantine", folder), run)
    core = _core(t)
    for name in CORE_TABLES:
        rows = quality.classify_rows(name, core)
        rows.filter(F.col("outcome") == "accepted").drop("outcome") \
            .write.mode("errorifexists").parquet(f"{out}/accepted/{name}")
        rows.filter(F.col("outcome") != "accepted").withColumnRenamed("outcome", "reason") \
            .write.mode("errorifexists").parquet(f"{out}/quarantine/{name}")
    runs.record_run(spark, _out(spark, "quarantine", folder), run)
    parts = []
    for name in CORE_TABLES:
        acc = spark.read.parquet(f"{out}/accepted/{name}").agg(F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(name).alias("table_name"), F.lit("accepted").alias("outcome"), "row_count")
        rej = spark.read.parquet(f"{out}/quarantine/{name}").groupBy(F.col("reason").alias("outcome")) \
            .agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "outcome", "row_count")
        parts += [acc.filter(F.col("row_count") > 0), rej]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def order_delivery_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of six mismatches between distinct orders and distinct deliveries."""
    t = _t(spark, folder)
    return quality.order_delivery_reconciliation(t.orders, t.deliveries)


def city_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Stored city values that differ from another stored value only in case or surrounding white
    space, with the rows of each dimension table using each.
    """
    t = _t(spark, folder)
    return quality.city_name_variants(t.customers, t.restaurants, t.partners)


def loyalty_tier_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Order count and mean order value per loyalty tier, every status."""
    t = _t(spark, folder)
    return ins.loyalty_tier_order_value(t.orders, t.customers)


def rating_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Mean stored partner rating beside mean stored restaurant rating, and the gap."""
    t = _t(spark, folder)
    return ins.rating_comparison(t.partners, t.restaurants)


def city_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer city's share of delivered revenue and the running share from the largest city
    down (one row per city, so the ordered window over cities is small).
    """
    t = _t(spark, folder)
    return ins.city_revenue_share(t.orders, t.customers)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Customers by month of first delivered order: size and share active in each later month, up
    to the last month in the data.
    """
    return ins.cohort_retention(_t(spark, folder).orders)


def payment_method_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly share of orders per payment method."""
    return ins.payment_method_trend(_t(spark, folder).orders)


def restaurant_rating_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Each restaurant's stored rating beside the mean rating given on its deliveries, by month."""
    t = _t(spark, folder)
    return ins.restaurant_rating_drift(t.restaurants, t.orders, t.deliveries)


def customer_360(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """One profile row per customer: delivered orders, spend, last order, segment and churn flag
    (customers without orders included).
    """
    t = _t(spark, folder)
    return ins.customer_360(t.customers, t.orders, as_of)


def repeat_rate_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer city: customers with a delivered order, and the share of them whose next
    delivered order came within ``within_days`` of their first.
    """
    t = _t(spark, folder)
    return ins.repeat_rate_by_city(t.orders, t.customers)


def partner_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Per partner city and order date: deliveries, active partners and deliveries per active
    partner (distinct rows; deliveries matched to their order for the date and to their partner
    for the city).
    """
    t = _t(spark, folder)
    return ins.partner_utilization(t.deliveries, t.orders, t.partners)


def late_delivery_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer city and order hour: timed deliveries and the share over ``late_minutes`` and
    over ``very_late_minutes`` (distinct rows; orders with a malformed time are left out).
    Counts are pre-aggregated per customer before the city is looked up.
    """
    t = _t(spark, folder)
    return ins.late_delivery_hotspots(t.deliveries, t.orders, t.customers)


def delivery_time_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 95th percentile of delivery minutes per partner city, from a
    mergeable quantile sketch (rank error ≤ n / accuracy).
    """
    t = _t(spark, folder)
    return ins.delivery_time_quantiles_approx(t.deliveries, t.partners)


def active_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Exact delivered orders and a sketch estimate of distinct customers per month."""
    return ins.active_customers_approx(_t(spark, folder).orders)


def event_calendar_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct order with the name and multiplier of its covering event."""
    t = _t(spark, folder)
    return dm.event_calendar_enrich(t.orders, t.event_calendar)


def expected_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Daily actual orders beside a demand weight and the expected count it implies."""
    t = _t(spark, folder)
    return dm.expected_demand(t.orders, t.event_calendar, t.rainy_days)


def peak_period_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Peak-hour and weekend flags of every distinct order."""
    return dm.peak_period_flags(_t(spark, folder).orders)


def expected_delivery_time(spark: SparkSession, folder: str) -> DataFrame:
    """Expected delivery minutes from preparation, distance, speed, traffic and rain."""
    t = _t(spark, folder)
    return dm.expected_delivery_time(t.deliveries, t.orders, t.restaurants, t.partners, t.rainy_days)


def delivery_band_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery count and mean rating per distance band and lateness class."""
    return dm.delivery_band_summary(_t(spark, folder).deliveries)


def disambiguate_names(spark: SparkSession, folder: str) -> DataFrame:
    """Append the city to every holder of a (cuisine, name) pair but the first by id."""
    return assignment.disambiguate_names(_t(spark, folder).restaurants)


def allocate_quota(spark: SparkSession, folder: str, total: int | None = None) -> DataFrame:
    """Split ``total`` orders (default: twice the number of customers) across
    customers in proportion to their past orders."""
    t = _t(spark, folder)
    counts = cleaning.deduplicate(t.orders).filter(F.col("customer_id").isNotNull()) \
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    weights = t.customers.select("customer_id").join(counts, "customer_id", "left") \
        .select("customer_id", F.coalesce("orders", F.lit(0)).alias("orders"))
    if total is None:
        total = 2 * t.customers.count()
    return assignment.allocate_quota(weights, "customer_id", "orders", total)


def assign_partner(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    o = cleaning.distinct_by_key(t.orders, "order_id").filter(F.col("customer_id").isNotNull()) \
        .select("order_id", "customer_id")
    requests = o.join(t.customers.select("customer_id", "city"), "customer_id").select("order_id", "city")
    picked = assignment.assign_evenly(requests, "order_id", t.partners.select("partner_id", "city"),
                                      "partner_id", "city")
    return picked.select("order_id", "city", "partner_id")


def format_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Add ``name`` = prefix + key zero-padded to ``width`` digits."""
    cal = _t(spark, folder).event_calendar.select("entry_no")
    return assignment.format_ids(cal, "entry_no", "EVT", 6, "event_id")


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Column name, position and type of each conformed table, taken from the
    conformed DataFrames themselves."""
    t = _t(spark, folder)
    rows = [(name, f.name, i + 1, f.dataType.simpleString())
            for name in CORE_TABLES for i, f in enumerate(t[name].schema.fields)]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string")


def csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write each table as headed CSV into a new run folder under ``folder`` (logged as the latest
    run, which replaces earlier output without deleting it) and read it back.
    """
    t = _t(spark, folder)
    names = list(CORE_TABLES) + ["event_calendar", "rainy_days"]
    return csv_io.csv_roundtrip(spark, {n: t[n] for n in names}, _out(spark, "csv", folder))


def register_tables(spark: SparkSession, folder: str, namespace: str = "food_delivery") -> DataFrame:
    """Row count of each registered table, read back by its qualified name."""
    catalog.register_tables(spark, folder, namespace, _out(spark, "catalog", folder) + f"/{namespace}.db")
    return catalog.scan_registered(spark, namespace)


def load_marketplace_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write each table's distinct rows into a new run folder under ``out_folder`` (parents first;
    the run is logged as latest once all five are written, which replaces earlier output without
    deleting it) and report what the load found.
    """
    t = _t(spark, folder)
    return loading.load_summary(spark, _core(t), _out(spark, "marketplace", folder))


def orders_upsert_merge(spark: SparkSession, folder: str, batches: int = 4, target: str | None = None) -> DataFrame:
    """Merge the stored orders in ``batches`` stored-order batches into ``target``, by default
    a new one. After a stop, a rerun with the same target goes on from its last committed batch.
    """
    target = target or _out(spark, "orders_merge", folder) + f"/{uuid.uuid4().hex}"
    return merge.merge_in_batches(spark, _t(spark, folder).orders, target, "order_id", batches)


def deliveries_upsert_merge(spark: SparkSession, folder: str, batches: int = 4, target: str | None = None) -> DataFrame:
    """Merge the stored deliveries in ``batches`` stored-order batches into ``target``, by default
    a new one. After a stop, a rerun with the same target goes on from its last committed batch.
    """
    target = target or _out(spark, "deliveries_merge", folder) + f"/{uuid.uuid4().hex}"
    return merge.merge_in_batches(spark, _t(spark, folder).deliveries, target, "delivery_id", batches)


def delivered_orders_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the stored orders into a new daily table of delivered orders.

    A file stream takes no single file, but a pattern that matches it, or the
    part files of a folder of that name.
    """
    out = _out(spark, "delivered_orders_stream", folder) + f"/{uuid.uuid4().hex}"
    return running_tables.delivered_orders_stream(spark, f"{folder.rstrip('/')}/food_orders.parque[t]", f"{out}/table", f"{out}/checkpoint")


def partner_rating_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the stored deliveries into a new table of each partner's ratings."""
    out = _out(spark, "partner_rating_stream", folder) + f"/{uuid.uuid4().hex}"
    return running_tables.partner_rating_stream(spark, f"{folder.rstrip('/')}/deliveries.parque[t]", f"{out}/table", f"{out}/checkpoint")


EXPLORATORY_OUTPUTS = ("headline_kpis", "monthly_revenue_normalized", "hourly_volume", "city_revenue",
                       "cuisine_popularity", "delivery_time_distribution", "top_restaurants_labeled",
                       "weekday_volume", "partner_performance", "distance_time_trend",
                       "payment_method_counts")


def exploratory_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the eleven exploratory outputs and the table profile. The tables are
    cleaned and joined once for all of them."""
    t = _t(spark, folder)
    orders, deliveries = cleaning.keep_once(t.orders, "order_id"), cleaning.keep_once(t.deliveries, "delivery_id")
    fact = stored(ex.clean_fact(orders, deliveries, ["customer_id", "restaurant_id", "order_date", "order_value"],
                                ["delivery_time_minutes"]))
    out = {"headline_kpis": lambda: ex.headline_kpis(orders, deliveries, fact),
           "monthly_revenue_normalized": lambda: ex.monthly_revenue_normalized(orders, deliveries, fact),
           "hourly_volume": lambda: ex.hourly_volume(orders),
           "city_revenue": lambda: ex.city_revenue(orders, deliveries, t.customers, fact),
           "cuisine_popularity": lambda: ex.cuisine_popularity(orders, deliveries, t.restaurants, fact),
           "delivery_time_distribution": lambda: ex.delivery_time_distribution(orders, deliveries, fact=fact),
           "top_restaurants_labeled": lambda: ex.top_restaurants_labeled(orders, deliveries, t.restaurants, fact=fact),
           "weekday_volume": lambda: ex.weekday_volume(orders),
           "partner_performance": lambda: ex.partner_performance(deliveries, t.partners),
           "distance_time_trend": lambda: ex.distance_time_trend(deliveries),
           "payment_method_counts": lambda: ex.payment_method_counts(orders),
           "table_profile": lambda: ex.table_profile(_core(t), {"food_orders": orders, "deliveries": deliveries})}
    counts = reports.write_run(spark, _out(spark, "exploratory_report", folder), out, "output_name")
    return counts.filter(F.col("output_name") != "table_profile")


def advanced_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four advanced result tables and their chart data."""
    result_tables = {"restaurant_scores": lambda: restaurant_scores(spark, folder),
                     "customer_segments": lambda: customer_segments(spark, folder),
                     "partner_efficiency": lambda: partner_tiers(spark, folder),
                     "city_hotspots": lambda: city_hotspots(spark, folder)}
    charts = {name: functools.partial(job, spark, folder) for name, job in (
        ("segment_distribution", segment_distribution), ("demand_heatmap", demand_heatmap),
        ("monthly_order_volume", monthly_order_volume), ("top_scored_restaurants", top_scored_restaurants),
        ("order_counts", order_counts))}
    base = _out(spark, "advanced_report", folder)
    reports.write_run(spark, base + "/charts", charts)
    return reports.write_run(spark, base, result_tables)


SQL_ANALYSES = ("business_overview", "avg_delivery_time", "payment_breakdown", "top_restaurants_by_revenue",
                "cuisine_performance", "restaurant_ranking", "most_active_customers",
                "customer_lifetime_value", "customer_rfm", "churn_risk", "partner_efficiency",
                "vehicle_performance", "city_performance", "busiest_hours", "weekday_revenue",
                "monthly_revenue_growth", "peak_months")


def sql_analysis_report(spark: SparkSession, folder: str, as_of: dt.date | None = None,
                        namespace: str = "food_delivery") -> DataFrame:
    """Register the tables by name, run the seventeen SQL analyses over the
    registered tables and write each result. Repeated rows are dropped once for all."""
    catalog.register_tables(spark, folder, namespace, _out(spark, "catalog", folder) + f"/{namespace}.db")
    reg = RegisteredTables(spark, namespace)
    inputs = {"orders": cleaning.keep_once(reg.orders, "order_id"), "deliveries": cleaning.keep_once(reg.deliveries, "delivery_id"),
              "customers": reg.customers, "restaurants": reg.restaurants, "partners": reg.partners}
    fns = {name: getattr(sq, name) for name in SQL_ANALYSES}
    args = {"business_overview": ("orders",), "avg_delivery_time": ("orders", "deliveries"),
            "payment_breakdown": ("orders",), "top_restaurants_by_revenue": ("orders", "restaurants"),
            "cuisine_performance": ("orders", "restaurants"),
            "restaurant_ranking": ("orders", "restaurants", "deliveries"),
            "most_active_customers": ("orders", "customers"), "customer_lifetime_value": ("orders", "customers"),
            "customer_rfm": ("orders", "customers"), "churn_risk": ("orders", "customers"),
            "partner_efficiency": ("deliveries", "partners"), "vehicle_performance": ("deliveries", "partners"),
            "city_performance": ("orders", "customers", "deliveries"), "busiest_hours": ("orders",),
            "weekday_revenue": ("orders",), "monthly_revenue_growth": ("orders",), "peak_months": ("orders",)}
    outputs = {}
    for name in SQL_ANALYSES:
        def build(name=name):
            tables = [inputs[a] for a in args[name]]
            return fns[name](*tables, as_of=as_of) if name == "churn_risk" else fns[name](*tables)
        outputs[name] = build
    return reports.write_run(spark, _out(spark, "sql_analysis_report", folder), outputs)


@dataclasses.dataclass
class RegisteredTables:
    """The five tables read by qualified name from a catalog namespace."""

    spark: SparkSession
    namespace: str

    def _read(self, table: str) -> DataFrame:
        return conform(self.spark.table(f"`{self.namespace}`.`{table}`"), table)

    @property
    def orders(self) -> DataFrame:
        return self._read("food_orders")

    @property
    def deliveries(self) -> DataFrame:
        return self._read("deliveries")

    @property
    def customers(self) -> DataFrame:
        return self._read("customers")

    @property
    def restaurants(self) -> DataFrame:
        return self._read("restaurants")

    @property
    def partners(self) -> DataFrame:
        return self._read("delivery_partners")


# DuckDB SQL stating the row counts each report writes.
EXPLORATORY_REPORT_SQL = reports.row_count_sql(
    {name: getattr(ex, name.upper() + "_SQL") for name in EXPLORATORY_OUTPUTS}, "output_name")

ADVANCED_REPORT_SQL = reports.row_count_sql(
    {"restaurant_scores": adv.RESTAURANT_SCORES_SQL, "customer_segments": adv.CUSTOMER_SEGMENTS_SQL,
     "partner_efficiency": adv.PARTNER_TIERS_SQL, "city_hotspots": adv.CITY_HOTSPOTS_SQL}, "table_name")

SQL_ANALYSIS_REPORT_SQL = reports.row_count_sql(
    {name: getattr(sq, name.upper() + "_SQL") for name in SQL_ANALYSES}, "table_name")


def rating_weighted_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Actual orders per restaurant beside its share, by rating, of the orders of its city's customers."""
    t = _t(spark, folder)
    return ins.rating_weighted_demand(t.orders, t.customers, t.restaurants)


def similar_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """For each restaurant, the five others that share most customers with it."""
    return affinity.similar_restaurants(_t(spark, folder).orders)


def undelivered_orders_stream(spark: SparkSession, folder: str, limit_minutes: int = 60) -> DataFrame:
    """Stream the stored orders and deliveries into a new table of orders that did not arrive in time."""
    out, source = _out(spark, "undelivered_orders_stream", folder) + f"/{uuid.uuid4().hex}", folder.rstrip("/")
    return undelivered.undelivered_orders_stream(
        spark, f"{source}/food_orders.parque[t]", f"{source}/deliveries.parque[t]", f"{source}/delivery_times.parque[t]",
        out, f"{out}/checkpoint", limit_minutes)


def cuisine_sequences(spark: SparkSession, folder: str, min_share: float = 0.1) -> DataFrame:
    """Cuisines that at least ``min_share`` of all customers ordered one after another."""
    t = _t(spark, folder)
    return affinity.cuisine_sequences(t.orders, t.restaurants, min_share)


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders, revenue and customers by month, city and cuisine, with all subtotals."""
    t = _t(spark, folder)
    return mart.sales_cube(t.orders, t.customers, t.restaurants)


def order_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Write the wide order table, divided by order month, in place of the last one, and read it."""
    t = _t(spark, folder)
    out = _out(spark, "order_mart", folder)
    mart.write_order_mart(mart.order_mart(t.orders, t.deliveries, t.customers, t.restaurants, t.partners), out)
    return mart.read_order_mart(spark, out)


def promised_time_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour promised: how many deliveries came late, and by how much."""
    return service.promised_time_lateness(_t(spark, folder).delivery_times)


def partner_shifts(spark: SparkSession, folder: str, gap_minutes: int = 480) -> DataFrame:
    """Each partner's deliveries grouped into shifts, parted by breaks of over ``gap_minutes``."""
    t = _t(spark, folder)
    return service.partner_shifts(t.deliveries, t.delivery_times, gap_minutes)


def rolling_restaurant_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Per restaurant and day: the mean restaurant rating of the last 30 days."""
    t = _t(spark, folder)
    return service.rolling_restaurant_rating(t.deliveries, t.orders)


def delivery_time_model(spark: SparkSession, folder: str, cutoff: dt.date) -> DataFrame:
    """Predicted and actual minutes of deliveries from ``cutoff`` on, by a model of those
    before it that is saved to a new folder."""
    t = _t(spark, folder)
    features = forecasts.delivery_features(t.deliveries, t.orders, t.restaurants, t.partners, t.rainy_days)
    return forecasts.predict_later_deliveries(features, cutoff, f"{_out(spark, 'delivery_time_model', folder)}/{runs.new_run_id()}")


def demand_forecast(spark: SparkSession, folder: str, cutoff: dt.date) -> DataFrame:
    """Each city's daily orders in the four weeks from ``cutoff`` on, forecast and actual."""
    t = _t(spark, folder)
    return forecasts.demand_forecast(t.orders, t.customers, t.event_calendar, cutoff)
