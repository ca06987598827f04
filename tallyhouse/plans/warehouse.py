"""Building the whole warehouse, in dependency order.

Staging objects are session views; dimensions, the fact and the marts are
catalog tables in the analytics namespace, replaced on every build. Each
stored table is read back from storage by the steps after it, so the fact is
computed once per build.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans import marts, quality, staging, star
from tallyhouse.plans.profiling import table_row_counts
from tallyhouse.sources.tables import Sources
from tallyhouse.workspace import ANALYTICS, ensure_namespace, save_table

STAR_TABLES = [
    "dim_customer", "dim_supplier", "dim_product", "dim_date", "dim_order_attribute",
    "dim_order_line_fulfillment", "fact_order_line_item",
]
MART_TABLES = ["mart_customer_ltv", "mart_daily_sales_summary"]


PARALLEL_WRITES = 4


def save_tables(frames: dict[str, DataFrame], parallel: int = PARALLEL_WRITES) -> dict[str, DataFrame]:
    """Replace independent tables concurrently; Spark runs jobs from several threads side by side."""
    if not frames:
        return {}
    ensure_namespace(next(iter(frames.values())).sparkSession, ANALYTICS)
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = {name: pool.submit(save_table, df, name) for name, df in frames.items()}
        return {name: f.result() for name, f in futures.items()}


def build_star(src: Sources) -> dict[str, DataFrame]:
    """Replace the six dimensions and the fact; return readers of the stored tables."""
    frames = star.star_frames(src)
    frames["fact_order_line_item"] = star.fact_for_storage(frames["fact_order_line_item"])
    return save_tables({name: frames[name] for name in STAR_TABLES})


def build_marts(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    fact = tables["fact_order_line_item"]
    return save_tables({
        "mart_customer_ltv": marts.mart_customer_ltv(fact, tables["dim_customer"]),
        "mart_daily_sales_summary": marts.mart_daily_sales_summary(fact),
    })


def build_warehouse(src: Sources, run_tests: bool = True) -> DataFrame:
    """Views, then star tables, then marts, then the data tests; one row count per object.

    The fact has exactly one row per staged line and each of the customer,
    supplier and product dimensions one row per staged row, so those four view
    counts are read from the stored tables instead of re-running the joins.
    """
    views = staging.publish_staging(src)
    tables = build_star(src)
    tables.update(build_marts(tables))
    if run_tests:
        save_table(quality.run_data_tests(tables), "data_test_report")
    same_as = {
        "stg_customer": "dim_customer", "stg_supplier": "dim_supplier",
        "stg_product": "dim_product", "stg_order_line_item": "fact_order_line_item",
    }
    counted = {name: (tables[same_as[name]] if name in same_as else df) for name, df in views.items()}
    view_counts = table_row_counts(counted).withColumn("kind", F.lit("view"))
    table_counts = table_row_counts(tables).withColumn("kind", F.lit("table"))
    return view_counts.unionByName(table_counts).select(
        F.col("table_name").alias("object_name"), "kind", F.col("row_count").cast("bigint")
    )


def build_warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse from the raw tables in ``root`` and report row counts."""
    return build_warehouse(Sources(spark, root))
