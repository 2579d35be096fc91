"""Physical-plan checks: native expressions only, no Cartesian products, and
the delivered-status filter pushed into the Parquet scan."""

from __future__ import annotations

import pytest

from tiffin import jobs

ALL = list(jobs.SQL_ANALYSES) + list(jobs.EXPLORATORY_OUTPUTS) + [
    "restaurant_scores", "customer_segments", "segment_distribution", "demand_heatmap",
    "monthly_order_volume", "partner_tiers", "city_hotspots", "cohort_retention", "customer_360",
    "expected_delivery_time", "event_calendar_enrich", "delivery_time_quantiles_approx",
    "active_customers_approx", "primary_key_violations", "foreign_key_violations"]

DELIVERED_ONLY = ["avg_delivery_time", "top_restaurants_by_revenue", "cuisine_performance",
                  "most_active_customers", "customer_lifetime_value", "customer_rfm", "churn_risk",
                  "city_performance", "busiest_hours", "weekday_revenue", "monthly_revenue_growth",
                  "peak_months", "cohort_retention", "customer_360", "active_customers_approx"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ALL)
def test_plan_is_native_and_has_no_cartesian_product(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert bad not in plan


@pytest.mark.parametrize("name", DELIVERED_ONLY)
def test_status_filter_reaches_the_scan(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "EqualTo(order_status,Delivered)" in plan


@pytest.mark.parametrize("name,exchanges", [("avg_delivery_time", 3), ("restaurant_ranking", 5),
                                             ("city_performance", 6)])
def test_order_delivery_join_shuffles_each_side_at_most_twice(spark, sf001, name, exchanges):
    """Without broadcasts (as for large tables): orders are de-duplicated by
    order_id after a map-side partial aggregate, and that exchange also serves
    the join; deliveries are de-duplicated map-side first and shuffled once
    more, as distinct rows, for the join. Then one exchange per grouping."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(getattr(jobs, name)(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert plan.count("Exchange hashpartitioning") == exchanges
