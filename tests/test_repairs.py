"""Erasure, backlog and repurchase scores on small tables whose results are known."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tallyhouse.plans.backlog import order_backlog_monthly
from tallyhouse.plans.repairs import erase_deleted_customers
from tallyhouse.plans.repurchase import repurchase_scores
from tallyhouse.sources.schemas import RAW_SCHEMAS, landing_schema
from tallyhouse.sources.tables import Sources

DAY = dt.datetime(2026, 6, 1)


def _row(schema, **values):
    return tuple(values.get(f.name) for f in schema.fields)


def _tables(spark):
    customer, orders = RAW_SCHEMAS["raw_customer"], RAW_SCHEMAS["raw_orders"]
    changes, order_changes = landing_schema("customer"), landing_schema("orders")

    def change(key, day, action):
        return _row(changes, c_custkey=key, ingestion_time=DAY + dt.timedelta(days=day), file_name="f", action=action)

    # 1 was deleted, 2 was deleted and added again, 3 is known to the feed only.
    return {
        "raw_customer": spark.createDataFrame([_row(customer, c_custkey=k) for k in (1, 1, 2, None)], customer),
        "landing_customer": spark.createDataFrame(
            [change(1, 1, "INSERT"), change(1, 2, "DELETE"), change(2, 1, "DELETE"), change(2, 2, "INSERT"), change(3, 1, "DELETE"), change(None, 1, "DELETE")], changes),
        "raw_orders": spark.createDataFrame(
            [_row(orders, o_orderkey=i, o_custkey=1 if i < 500 else None if i == 500 else 2, o_comment="c") for i in range(502)], orders),
        "landing_orders": spark.createDataFrame([_row(order_changes, o_orderkey=9, o_custkey=3, o_comment="c", file_name="f", action="INSERT")], order_changes),
    }


def test_deleted_customers_leave_all_tables_and_their_orders_stay(spark):
    report = erase_deleted_customers(Sources(spark, None, _tables(spark)))
    assert sorted(map(tuple, report.collect())) == [(1, 2, 2, 500, 0), (3, 0, 1, 0, 1)]
    clean = {name: spark.table(f"erased.{name}") for name in ("raw_customer", "landing_customer", "raw_orders", "landing_orders")}
    assert sorted((r.c_custkey for r in clean["raw_customer"].collect()), key=repr) == [2, None]
    orders = clean["raw_orders"].collect()
    assert len(orders) == 502 and [(r.o_custkey, r.o_comment) for r in orders if r.o_orderkey >= 500] == [(None, "c"), (2, "c")]
    assert all(r.o_custkey is None and r.o_comment is None for r in orders if r.o_orderkey < 500)
    assert erase_deleted_customers(Sources(spark, None, clean)).collect() == []


def test_a_line_is_open_until_the_day_before_it_ships(spark):
    orders = spark.createDataFrame([(1, dt.date(1992, 1, 31)), (1, dt.date(1992, 1, 31)), (2, dt.date(1990, 5, 1)), (3, None)], "o_orderkey long, o_orderdate date")
    line = "l_orderkey long, l_shipdate date, l_commitdate date, l_extendedprice decimal(12,2), l_discount decimal(12,2)"
    lines = spark.createDataFrame([
        (1, dt.date(1992, 2, 29), dt.date(1992, 1, 31), Decimal(10), Decimal("0.1")), (1, dt.date(1992, 3, 1), None, None, Decimal(0)),
        (2, dt.date(1992, 2, 1), dt.date(1991, 1, 1), Decimal(5), Decimal(0)), (2, None, None, Decimal(5), Decimal(0)),
        (3, dt.date(1992, 3, 1), None, Decimal(5), Decimal(0)), (4, dt.date(1992, 3, 1), None, Decimal(5), Decimal(0))], line)
    found = sorted(map(tuple, order_backlog_monthly(orders, lines, months=3).collect()))
    assert found == [(dt.date(1992, 1, 31), 3, 2, 2, Decimal(14), dt.date(1990, 5, 1)), (dt.date(1992, 2, 29), 1, 1, 0, Decimal(0), dt.date(1992, 1, 31)),
                     (dt.date(1992, 3, 31), 0, 0, 0, Decimal(0), None)]


def test_chances_follow_habits_and_ignore_later_orders(spark):
    rng = random.Random(5)
    schema, first = "o_orderkey long, o_custkey long, o_orderdate date", dt.date(1993, 1, 1)
    # Customers below 100 order about every month, the others about every four years.
    rows = [(c * 10_000 + i, c, first + dt.timedelta(days=rng.randrange(1880))) for c in range(300) for i in range(60 if c < 100 else 2)]
    rows += [(1, None, first), (2, 5, None)]
    found = {r.o_custkey: r for r in repurchase_scores(spark.createDataFrame(rows * 2, schema)).collect()}
    assert all(found[c].past_orders == sum(r[1] == c and r[2] is not None and r[2] < dt.date(1997, 9, 1) for r in rows) for c in (0, 5, 200) if c in found)
    assert min(found[c].probability for c in range(100)) > 0.8
    assert max(found[c].probability for c in found if c >= 100) < 0.6
    past = [r for r in rows if r[2] is None or r[2] < dt.date(1997, 9, 1)]
    again = {r.o_custkey: r for r in repurchase_scores(spark.createDataFrame(past, schema)).collect()}
    assert again.keys() == found.keys() and not any(r.ordered_again for r in again.values())
    assert all(again[c].probability == pytest.approx(found[c].probability, abs=1e-6) for c in found)
    assert repurchase_scores(spark.createDataFrame([], schema)).collect() == []


def test_chances_are_planned_without_subqueries(spark):
    orders = spark.createDataFrame([(k, k % 7, dt.date(1995 + k % 3, 1 + k % 12, 1)) for k in range(200)], "o_orderkey long, o_custkey long, o_orderdate date")
    assert "subquery" not in repurchase_scores(orders)._jdf.queryExecution().toString()


def test_chances_are_found_after_a_query_was_observed(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    orders = spark.createDataFrame([(k, k % 7, dt.date(1995 + k % 3, 1 + k % 12, 1)) for k in range(200)], "o_orderkey long, o_custkey long, o_orderdate date")
    found = repurchase_scores(orders).collect()
    assert seen.get == {"n": 3} and len(found) == 7 and all(0 <= r.probability <= 1 for r in found)
