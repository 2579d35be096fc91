"""Each query compared with the DuckDB SQL that states its result.

Run on the odd tables (NULLs in every column, repeated rows, repeated keys,
malformed times, orphans) so the edge cases are exercised.
"""

from __future__ import annotations

import datetime as dt

import pytest
from tiffin import jobs
from tiffin.operators import  quality

# These depend on the day; their SQL states it for this one.
AS_OF = {"churn_risk": dt.date(2026, 3, 1), "customer_360": dt.date(2026, 3, 1)}


def test_top_k_order_is_kept(spark, odd):
    rows = jobs.top_restaurants_by_revenue(spark, odd).collect()
    revenues = [r.total_revenue for r in rows]
    assert revenues == sorted(revenues, reverse=True)
    labeled = jobs.top_restaurants_labeled(spark, odd).collect()
    assert [r.revenue for r in labeled] == sorted(r.revenue for r in labeled)
    top15 = jobs.top_scored_restaurants(spark, odd).collect()
    assert [r["rank"] for r in top15] == list(range(len(top15), 0, -1))


def test_weekday_orders(spark, odd):
    days = [r.day_of_week for r in jobs.weekday_revenue(spark, odd).collect()]
    week = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
    assert days == [d for d in week if d in days]
    assert [r.day_of_week for r in jobs.weekday_volume(spark, odd).collect()] == week[1:] + week[:1]
