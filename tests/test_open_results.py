"""Queries whose exact output is open, checked against brute force in pandas."""

from __future__ import annotations

import math

import pandas as pd

from tiffin import jobs


def _pdf(odd: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(f"{odd}/{table}.parquet")


def test_quantiles_are_values_within_rank_error(spark, odd):
    got = jobs.delivery_time_quantiles_approx(spark, odd).toPandas()
    d = _pdf(odd, "deliveries").drop_duplicates()
    p = _pdf(odd, "delivery_partners")
    j = d.merge(p[["partner_id", "city"]], on="partner_id")
    j = j[j.delivery_time_minutes.notna()]
    for _, row in got.iterrows():
        grp = j[j.city.isna()] if row.city is None else j[j.city == row.city]
        vals = sorted(float(v) for v in grp.delivery_time_minutes)
        n = len(vals)
        assert row.n == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.95, "p95")):
            v = row[col]
            assert v in vals
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_distinct_customer_estimate_within_five_percent(spark, odd):
    got = jobs.active_customers_approx(spark, odd).toPandas()
    o = _pdf(odd, "food_orders")
    o = o[(o.order_status == "Delivered") & o.customer_id.notna() & o.order_date.notna()]
    o = o.assign(month=pd.to_datetime(o.order_date).dt.strftime("%Y-%m"))
    exact = o.groupby("month").agg(c=("customer_id", "nunique"), n=("order_id", "nunique"))
    for _, row in got.iterrows():
        assert row.delivered_orders == exact.loc[row.month, "n"]
        assert abs(row.active_customers_est - exact.loc[row.month, "c"]) <= 0.05 * exact.loc[row.month, "c"]


def test_quota_job_sums_to_twice_the_customers(spark, odd):
    rows = jobs.allocate_quota(spark, odd).collect()
    n_customers = len(_pdf(odd, "customers"))
    assert len(rows) == n_customers
    assert sum(r.quota for r in rows) == 2 * n_customers


def test_partner_job_picks_home_city_evenly(spark, odd):
    got = jobs.assign_partner(spark, odd).toPandas()
    p = _pdf(odd, "delivery_partners")
    home = dict(zip(p.partner_id, p.city))
    cities = set(p.city.dropna())
    for city, grp in got.groupby("city", dropna=False):
        if isinstance(city, str) and city in cities:
            assert all(home[x] == city for x in grp.partner_id)
            n = int((p.city == city).sum())
            m = len(grp)
            counts = grp.partner_id.value_counts().reindex(p.partner_id[p.city == city], fill_value=0)
            assert (abs(counts - m / n) <= 4 * math.sqrt(m / n) + 1).all()
    assert got.order_id.is_unique


def test_conform_schema_lists_declared_types(spark, odd):
    rows = {(r.table_name, r.column_name): r.data_type for r in jobs.conform_schema(spark, odd).collect()}
    assert len(rows) == 36
    assert rows[("food_orders", "order_value")] == "decimal(10,2)"
    assert rows[("deliveries", "delivery_time_minutes")] == "decimal(5,1)"
    assert rows[("food_orders", "order_time")] == "string"
    assert rows[("restaurants", "avg_prep_time_minutes")] == "int"
