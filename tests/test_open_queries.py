"""Queries without a fixed expected result: churn flags and the revenue forecast against brute force."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np

from tallyhouse.functions.tiers import TIER_LIMITS
from tallyhouse.plans.marts import (
    CHURN_DAYS, FORECAST_FROM, FORECAST_TO, RFM_AS_OF, customer_churn_flags, customer_rfm_scores, monthly_sales_stats, revenue_forecast,
)
from tallyhouse.sources.tables import Sources

from conftest import data_root


def _src(spark):
    return Sources(spark, os.path.join(data_root(), "sf0.01"))


def test_churn_flags_follow_the_rule(spark):
    src = _src(spark)
    rfm = customer_rfm_scores(src["raw_customer"], src["raw_orders"], as_of=RFM_AS_OF)
    rows = customer_churn_flags(rfm).collect()
    assert len(rows) == rfm.count()
    for r in rows:
        tier = next((name for name, limit in TIER_LIMITS if r["monetary"] >= limit), "STANDARD")
        expect = ("no_orders" if r["frequency"] == 0 else "churned" if r["recency_days"] > CHURN_DAYS
                  else "loyal" if tier == "VIP" else "active")
        assert (r["member_tier"], r["churn_status"]) == (tier, expect)


def _months(monthly_rows):
    return [r for r in monthly_rows if r["month"] is not None and FORECAST_FROM <= r["month"].isoformat() <= FORECAST_TO]


def test_forecast_equals_least_squares(spark):
    monthly = monthly_sales_stats(_src(spark)["raw_orders"])
    months = monthly.collect()
    train = _months(months)
    x = np.array([r["month"].year * 12 + r["month"].month - 1 for r in train], dtype=float)
    y = np.array([float(r["total_revenue"]) for r in train])
    slope, intercept = np.polyfit(x, y, 1)
    out = revenue_forecast(monthly, horizon=6).collect()
    future = sorted((r for r in out if r["kind"] == "forecast"), key=lambda r: r["month"])
    assert len(future) == 6
    last = dt.date(int(x.max()) // 12, int(x.max()) % 12 + 1, 1)
    for step, r in enumerate(future, start=1):
        m = last.month - 1 + step
        assert r["month"] == dt.date(last.year + m // 12, m % 12 + 1, 1)
        expect = intercept + slope * (x.max() + step)
        assert abs(float(r["trend_revenue"]) - expect) <= 0.01 + 1e-9 * abs(expect)
    actual = [r for r in out if r["kind"] == "actual"]
    assert {r["month"] for r in actual} == {r["month"] for r in months} - {None}
    assert len(actual) > len(train)


def test_forecast_on_held_out_months(spark):
    """Fit on all but the last six months; the trend is within 20% on the held-out total."""
    monthly = monthly_sales_stats(_src(spark)["raw_orders"])
    train = _months(monthly.collect())
    before, cutoff = sorted(r["month"] for r in train)[-7:-5]
    fitted = revenue_forecast(monthly, last=before.isoformat(), horizon=6).collect()
    predicted = sum(float(r["trend_revenue"]) for r in fitted if r["kind"] == "forecast")
    held_out = sum(float(r["total_revenue"]) for r in train if r["month"] >= cutoff)
    assert abs(predicted - held_out) <= 0.2 * held_out
