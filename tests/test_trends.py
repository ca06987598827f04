"""Cohorts and seasons on small tables, including customers with very many orders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tallyhouse.plans.trends import customer_cohort_retention, revenue_seasonality

ORDERS = "o_orderkey long, o_custkey long, o_orderdate date, o_totalprice decimal(12,2)"


def test_customers_are_followed_from_their_first_month(spark):
    rows = [(i, 1, dt.date(1995, 1 + i % 3, 1 + i % 28), Decimal(2)) for i in range(1200)]
    rows += [(2000, 2, dt.date(1995, 1, 31), None), (2001, 2, dt.date(1996, 2, 1), None), (2001, 2, dt.date(1996, 2, 1), None),
             (2002, None, dt.date(1990, 1, 1), Decimal(1)), (2003, 3, None, Decimal(1)), (2004, 4, dt.date(1995, 3, 1), Decimal(5))]
    found = sorted(map(tuple, customer_cohort_retention(spark.createDataFrame(rows, ORDERS)).collect()))
    january = dt.date(1995, 1, 1)
    assert found == [(january, 0, 2, 2, 401, Decimal(800), 1.0), (january, 1, 2, 1, 400, Decimal(800), 0.5), (january, 2, 2, 1, 400, Decimal(800), 0.5),
                     (january, 13, 2, 1, 1, None, 0.5), (dt.date(1995, 3, 1), 0, 1, 1, 1, Decimal(5), 1.0)]


def test_months_without_orders_count_as_zero_and_years_weigh_the_same(spark):
    rows = [(1, 1, dt.date(1992, 1, 5), Decimal(12)), (2, 1, dt.date(1993, 1, 5), Decimal(500)), (3, 1, dt.date(1993, 2, 5), Decimal(500)),
            (4, 1, dt.date(1994, 2, 5), None), (5, 1, dt.date(1999, 2, 5), Decimal(7)), (6, 1, None, Decimal(7))]
    found = {r.month_number: tuple(r)[1:] for r in revenue_seasonality(spark.createDataFrame(rows, ORDERS)).collect()}
    assert sorted(found) == [*range(1, 13)]
    assert found[1] == pytest.approx((9, 6, 12)) and found[2] == pytest.approx((3, 0, 6)) and found[3] == (0, 0, 0)
    assert revenue_seasonality(spark.createDataFrame([], ORDERS)).collect() == []
