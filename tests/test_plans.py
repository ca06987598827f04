"""Plan shape: no Python UDFs, no Cartesian products, filters and pruning reach the scans."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.quality import check_unique
from tallyhouse.plans import marts, profiling, quality, staging, star
from tallyhouse.plans.cdc import merge_feed
from tallyhouse.plans.refresh import CLUSTER_BY
from tallyhouse.sources.schemas import ENTITY_TABLES, RAW_SCHEMAS
from tallyhouse.sources.tables import Sources

from conftest import data_root
from test_expected_sql import JOBS

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_udf_or_cartesian_product(spark, name):
    df = JOBS[name](spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan(df)
    for marker in FORBIDDEN:
        assert marker not in plan, (name, marker)


def test_frequent_products_ships_summaries_not_keys(spark):
    df = profiling.frequent_products_approx_job(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan(df)
    assert "MapInPandas" in plan
    assert "BatchEvalPython" not in plan


def test_monthly_revenue_filter_reaches_orders_scan(spark):
    src = Sources(spark, os.path.join(data_root(), "sf0.001"))
    frames = star.star_frames(src)
    df = profiling.monthly_revenue_by_status(
        frames["fact_order_line_item"], frames["dim_date"], frames["dim_order_attribute"], since="1997-01-01")
    plan = df._jdf.queryExecution().optimizedPlan().toString() + _plan(df)
    assert "o_orderdate" in plan and ">= 1997-01-01" in plan.replace("GreaterThanOrEqual(o_orderdate,1997-01-01)", ">= 1997-01-01")


def test_lifetime_value_scans_only_needed_line_columns(spark):
    src = Sources(spark, os.path.join(data_root(), "sf0.001"))
    frames = star.star_frames(src)
    plan = _plan(marts.mart_customer_ltv(frames["fact_order_line_item"], frames["dim_customer"]))
    line_scan = [part for part in plan.split("Scan parquet") if "raw_lineitem" in part][0]
    assert "l_comment" not in line_scan and "l_shipmode" not in line_scan


COST_FREE = [
    marts.order_values_job, profiling.orders_by_status_job, profiling.top_products_job,
    profiling.monthly_revenue_by_status_job, profiling.revenue_by_region_month_job, profiling.returns_by_month_job,
    profiling.ship_delay_by_mode_job, profiling.daily_distinct_customers_approx_job,
    profiling.order_value_quantiles_monthly_job, marts.customer_tier_by_region_job, quality.unique_failures_job,
    quality.relationship_failures_job,
]


@pytest.mark.parametrize("job", COST_FREE, ids=lambda job: job.__name__)
def test_supply_records_are_read_only_for_their_cost(spark, job):
    assert "raw_partsupp" not in _plan(job(spark, os.path.join(data_root(), "sf0.001")))


def test_relationships_read_the_lines_once_for_all_keys(spark):
    plan = _plan(quality.relationship_failures_job(spark, os.path.join(data_root(), "sf0.001")))
    scans = [part.split("\n")[0] for part in plan.split("FileScan parquet")[1:] if "raw_lineitem" in part.split("\n")[0]]
    # The second scan lists the codes of the fulfilment dimension.
    assert len(scans) == 2


def test_the_change_log_reads_each_table_once(spark, sf0001):
    from tallyhouse.plans.cdc import customer_change_log_job

    plan = customer_change_log_job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    # An adaptive plan may be printed before and after a change.
    assert plan.split("Initial Plan")[0].count("FileScan parquet") == 2


def test_a_rebuilt_table_is_replaced_in_one_step(spark):
    from tallyhouse.workspace import save_table

    first = save_table(spark.range(3), "rebuilt_numbers")
    second = save_table(spark.range(5), "rebuilt_numbers")
    assert (first.count(), second.count(), spark.table("analytics.rebuilt_numbers").count()) == (3, 5, 5)
    assert save_table(spark.range(2).selectExpr("id", "'x' as t"), "rebuilt_numbers").columns == ["id", "t"]


def test_lines_are_shuffled_once_for_orders_and_costs(spark):
    src = Sources(spark, os.path.join(data_root(), "sf0.001"))
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        formatted = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        plan = staging.staging_views(src)["stg_order_line_item"]._jdf.queryExecution().explainString(formatted)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    exchanges = [part for part in plan.split("\n\n") if ") Exchange\n" in part]
    assert len([part for part in exchanges if "order_line_item_comment" in part]) == 1


def test_hashed_keys_are_shuffled_as_bytes_and_other_text_stays_itself(spark):
    repeated = ["0a" * 16, "0A" * 16, "abc", "ab", "ab\n", "", "\u00ab", "'"]
    rows = spark.createDataFrame([(v,) for v in repeated * 2 + ["0b" * 16, "\n", "27", None, None]], "k string")
    found = check_unique(rows, "k")
    assert sorted(tuple(r) for r in found.collect()) == sorted((v, 2) for v in repeated)
    assert "unhex" in found._jdf.queryExecution().executedPlan().toString()
    numbers = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k long")
    assert [tuple(r) for r in check_unique(numbers, "k").collect()] == [(1, 2)]


def test_each_line_gets_the_cost_of_its_own_product_and_supplier(spark):
    lines = spark.createDataFrame(
        [(1, 7, 3, 1), (1, 7, 3, 2), (1, 7, 4, 3), (1, 8, 3, 4), (1, None, 3, 5), (1, 7, None, 6), (2, 7, 3, 1), (2, 7, 3, 1), (9, 7, 4, 1)],
        "l_orderkey long, l_partkey long, l_suppkey long, l_linenumber long")
    other = [f.name for f in RAW_SCHEMAS["raw_lineitem"] if f.name not in lines.columns]
    lines = lines.select("*", *[F.lit(None).cast(RAW_SCHEMAS["raw_lineitem"][c].dataType).alias(c) for c in other])
    # Order 2 was loaded twice, so each of its lines appears twice as often.
    orders = spark.createDataFrame([(1, 5), (2, 6), (2, 6)], "o_orderkey long, o_custkey long")
    other = [f.name for f in RAW_SCHEMAS["raw_orders"] if f.name not in orders.columns]
    orders = orders.select("*", *[F.lit(None).cast(RAW_SCHEMAS["raw_orders"][c].dataType).alias(c) for c in other])
    supply = spark.createDataFrame([(7, 3, 10, 1, ""), (7, 4, 20, 1, ""), (5, 5, 30, 1, "")],
                                   "ps_partkey long, ps_suppkey long, ps_supplycost int, ps_availqty int, ps_comment string")
    got = staging.stg_order_line_item(lines, orders, supply).select(
        "order_key", "line_number", "customer_key", F.col("supply_cost").cast("int")).collect()
    assert sorted((tuple(r) for r in got), key=repr) == sorted(
        [(1, 1, 5, 10), (1, 2, 5, 10), (1, 3, 5, 20), (1, 4, 5, None), (1, 5, 5, None), (1, 6, 5, None), (9, 1, None, 20)]
        + [(2, 1, 6, 10)] * 4, key=repr)


def test_merged_lines_reach_their_orders_without_another_shuffle(spark):
    src = Sources(spark, os.path.join(data_root(), "sf0.001"))
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    merged = {ENTITY_TABLES[e]: merge_feed(spark, e, src[ENTITY_TABLES[e]], src[f"landing_{e}"], f"{run}/{e}", CLUSTER_BY[e])
              for e in ("orders", "lineitem")}
    plain = {name: spark.createDataFrame(rows.collect(), rows.schema) for name, rows in merged.items()}
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        formatted = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        lines = staging.staging_views(src.with_tables(**merged))["stg_order_line_item"]
        plan = lines._jdf.queryExecution().explainString(formatted)
        expected = staging.staging_views(src.with_tables(**plain))["stg_order_line_item"]
        assert sorted(map(tuple, lines.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    exchanges = [part for part in plan.split("\n\n") if ") Exchange\n" in part]
    assert exchanges and not [part for part in exchanges if "l_comment" in part or "order_line_item_comment" in part or "o_orderdate" in part]
