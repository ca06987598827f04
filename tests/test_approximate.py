"""Approximate aggregates against exact brute-force answers, within their stated error bounds."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest

from tallyhouse.plans import profiling
from tallyhouse.plans.marts import order_values
from tallyhouse.plans.star import star_frames
from tallyhouse.sources.tables import Sources

from conftest import data_root


@pytest.fixture(scope="module")
def fact(spark):
    return star_frames(Sources(spark, os.path.join(data_root(), "sf0.01")))["fact_order_line_item"]


def test_daily_distinct_customers_within_five_percent(spark, fact):
    exact = defaultdict(set)
    lines = Counter()
    for r in fact.select("order_date", "customer_key").collect():
        if r["order_date"] is None:
            continue
        lines[r["order_date"]] += 1
        if r["customer_key"] is not None:
            exact[r["order_date"]].add(r["customer_key"])
    got = {r["order_date"]: r for r in profiling.daily_distinct_customers_approx(fact).collect()}
    assert set(got) == set(lines)
    for day, row in got.items():
        true = len(exact[day])
        assert row["lines"] == lines[day]
        assert abs(row["approx_customers"] - true) <= 0.05 * true


def test_monthly_quantiles_within_rank_tolerance(spark, fact):
    ov = order_values(fact)
    values = defaultdict(list)
    for r in ov.collect():
        if r["order_value"] is not None and r["order_date"] is not None:
            values[r["order_date"].replace(day=1)].append(r["order_value"])
    got = {r["order_month"]: r for r in profiling.order_value_quantiles_monthly(ov).collect()}
    assert set(got) == set(values)
    for month, row in got.items():
        xs = sorted(values[month])
        n = len(xs)
        assert row["orders"] == n
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_frequent_products_exact_support(spark):
    li = Sources(spark, os.path.join(data_root(), "sf0.01"))["raw_lineitem"]
    counts = Counter(r[0] for r in li.select("l_partkey").collect() if r[0] is not None)
    n = sum(counts.values())
    got = {r["l_partkey"]: r["approx_lines"] for r in profiling.frequent_products(li).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.005 * n for k in got)
    assert all(abs(v - counts[k]) <= 0.001 * n for k, v in got.items())


def test_large_and_small_days_within_bound(spark):
    from pyspark.sql import functions as F

    big = spark.range(0, 60000).select(
        F.lit("2020-01-01").cast("date").alias("order_date"), (F.col("id") % 50000).alias("customer_key"))
    small = spark.createDataFrame([("2020-01-02", 7), ("2020-01-02", 7), ("2020-01-02", None)],
                                  "order_date string, customer_key long").select(
        F.col("order_date").cast("date"), "customer_key")
    got = {r["order_date"].isoformat(): (r["lines"], r["approx_customers"])
           for r in profiling.daily_distinct_customers_approx(big.unionByName(small)).collect()}
    lines, approx = got["2020-01-01"]
    assert lines == 60000 and abs(approx - 50000) <= 0.05 * 50000
    assert got["2020-01-02"] == (3, 1)


def test_heavy_hitter_sketch_bounds(spark):
    from pyspark.sql import functions as F

    from tallyhouse.operators.sketches import heavy_hitters

    li = Sources(spark, os.path.join(data_root(), "sf0.01"))["raw_lineitem"]
    for df in (li, li.repartition(16)):
        counts = Counter(r[0] for r in df.select("l_partkey").collect() if r[0] is not None)
        n = sum(counts.values())
        got = {r["l_partkey"]: r["approx_lines"] for r in heavy_hitters(df, "l_partkey", 0.01).collect()}
        assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
        assert all(counts[k] >= 0.005 * n for k in got)
        assert all(0 <= counts[k] - v <= 0.001 * n for k, v in got.items())
    # Made-up skewed keys: one key on a third of the rows, a few mid-size keys, a long tail.
    skewed = spark.range(0, 90000).select(
        F.when(F.col("id") % 3 == 0, F.lit(-1)).when(F.col("id") % 50 == 1, F.col("id") % 7)
        .otherwise(F.col("id")).alias("k")).repartition(7)
    counts = Counter(r[0] for r in skewed.collect())
    n = sum(counts.values())
    got = {r["k"]: r["approx_lines"] for r in heavy_hitters(skewed, "k", 0.01, k=50).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(0 <= counts[k] - v <= n / 51 for k, v in got.items())
