"""Refresh cycles: staged files to landing feeds, feeds to source tables, then the star.

``end_to_end_refresh`` runs the whole cycle and returns the data-test report;
``incremental_daily_sales_refresh`` merges the order and line feeds and
rebuilds the line fact and the daily sales mart. Every merged table is a
published version under the run's folder; the star tables are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans import marts, quality, staging, star
from tallyhouse.plans.cdc import ENTITIES, merge_feed
from tallyhouse.plans.warehouse import build_marts, build_star
from tallyhouse.sources.schemas import ENTITY_TABLES, landing_schema
from tallyhouse.sources.tables import Sources
from tallyhouse.streaming.ingest import ingest_files
from tallyhouse.workspace import new_run_dir, save_table


# Orders and lines meet by order key, so their merged tables are laid out by it and shuffled once.
CLUSTER_BY = {"orders": "o_orderkey", "lineitem": "l_orderkey"}


def staged_feed(spark: SparkSession, src: Sources, entity: str, stage_dir: str, run_dir: str) -> DataFrame:
    """The entity's landing feed plus its newly staged files, loaded as INSERTs after every existing row."""
    feed = src[f"landing_{entity}"]
    latest = feed.agg(F.max("ingestion_time")).first()[0]
    loaded = ingest_files(
        spark, stage_dir, entity, f"{run_dir}/landing_{entity}", f"{run_dir}/quarantine_{entity}",
        f"{run_dir}/checkpoints/ingest_{entity}", action="INSERT", not_before=latest, stagger_files=True,
    )
    names = landing_schema(entity).fieldNames()
    return feed.select(*names).unionByName(loaded.select(*names))


def end_to_end_refresh(spark: SparkSession, root: str, stage_dir: str, run_dir: str) -> DataFrame:
    """Load staged files, merge all feeds, rebuild views, star and marts, and test the star."""
    src = Sources(spark, root)
    merged = {}
    for entity in ENTITIES:
        feed = staged_feed(spark, src, entity, stage_dir, run_dir)
        table = ENTITY_TABLES[entity]
        merged[table] = merge_feed(spark, entity, src[table], feed, f"{run_dir}/{table}", CLUSTER_BY.get(entity))
    refreshed = src.with_tables(**merged)
    staging.publish_staging(refreshed)
    tables = build_star(refreshed)
    tables.update(build_marts(tables))
    return save_table(quality.run_data_tests(tables), "data_test_report")


def incremental_daily_sales_refresh(spark: SparkSession, root: str, run_dir: str) -> DataFrame:
    """Merge the order and line feeds, rebuild the line fact, replace the daily sales mart."""
    src = Sources(spark, root)
    merged = {
        ENTITY_TABLES[e]: merge_feed(spark, e, src[ENTITY_TABLES[e]], src[f"landing_{e}"],
                                     f"{run_dir}/{ENTITY_TABLES[e]}", CLUSTER_BY[e])
        for e in ("orders", "lineitem")
    }
    refreshed = src.with_tables(**merged)
    stg = staging.stg_order_line_item(refreshed["raw_lineitem"], refreshed["raw_orders"], refreshed["raw_partsupp"])
    fact = save_table(star.fact_for_storage(star.fact_order_line_item(stg)), "fact_order_line_item")
    return save_table(marts.mart_daily_sales_summary(fact), "mart_daily_sales_summary")


def incremental_daily_sales_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    return incremental_daily_sales_refresh(spark, root, new_run_dir(spark, "daily_sales_refresh"))
