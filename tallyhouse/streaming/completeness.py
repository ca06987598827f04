"""Matching new orders with their lines while both feeds arrive.

Each micro-batch is reduced to one row per order and line number, with the
earliest load time in either feed, and stored as a folder of its own. Earliest
times and sets of line numbers do not depend on order or repetition, so the
stream needs no state and no limit on how late a row may come; the report
combines the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.changes import INSERT
from tallyhouse.streaming.continuous_merge import ONCE, change_stream
from tallyhouse.workspace import commit_folder

SEEN = "order_key long, line_number long, header_at timestamp_ntz, lines_at timestamp_ntz, has_header boolean, has_lines boolean"

STREAM_ORDER_COMPLETENESS = """
with h as (select o_orderkey as k, min(ingestion_time) as t from landing_orders where action = 'INSERT' and o_orderkey is not null group by 1),
l as (select l_orderkey as k, min(ingestion_time) as t, count(distinct l_linenumber) as n from landing_lineitem
      where action = 'INSERT' and l_orderkey is not null group by 1)
select coalesce(h.k, l.k) as order_key, h.t as header_at, l.t as lines_at, coalesce(n, 0) as line_count,
  abs(epoch_us(l.t) - epoch_us(h.t)) // 60000000 as wait_minutes,
  case when l.k is null then 'no_lines' when h.k is null then 'no_header' else 'complete' end as state
from h full join l on h.k = l.k
where coalesce(h.k, l.k) not in (select o_orderkey from raw_orders where o_orderkey is not null)
"""


def _arrivals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    none = F.lit(None)
    return (orders.filter((F.col("action") == INSERT) & F.col("o_orderkey").isNotNull())
            .select(F.col("o_orderkey").alias("order_key"), none.cast("long").alias("line_number"), F.col("ingestion_time").alias("header_at"),
                    none.cast("timestamp_ntz").alias("lines_at"), F.lit(True).alias("has_header"), F.lit(False).alias("has_lines"))
            .union(lines.filter((F.col("action") == INSERT) & F.col("l_orderkey").isNotNull())
                   .select("l_orderkey", "l_linenumber", none.cast("timestamp_ntz"), "ingestion_time", F.lit(False), F.lit(True))))


def start_matching(spark: SparkSession, orders_dir: str, lines_dir: str, seen_dir: str, checkpoint: str,
                   trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Start reading both landing feeds as one stream into ``seen_dir``; a batch that was stored before is skipped."""
    stream = _arrivals(change_stream(spark, "orders", orders_dir, max_files_per_trigger),
                       change_stream(spark, "lineitem", lines_dir, max_files_per_trigger))

    def store(batch: DataFrame, number: int) -> None:
        reduced = batch.groupBy("order_key", "line_number").agg(
            F.min("header_at").alias("header_at"), F.min("lines_at").alias("lines_at"),
            F.max("has_header").alias("has_header"), F.max("has_lines").alias("has_lines"))
        commit_folder(spark, f"{seen_dir}/batch={number:09d}", reduced.write.parquet)

    return (stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or ONCE)).start())


def order_completeness(seen: DataFrame, known_orders: DataFrame) -> DataFrame:
    """Per order that ``known_orders`` lacks: when its header and its lines came, how many lines, and what is missing."""
    per_line = seen.groupBy("order_key", "line_number").agg(
        F.min("header_at").alias("header_at"), F.min("lines_at").alias("lines_at"),
        F.max("has_header").alias("has_header"), F.max("has_lines").alias("has_lines"))
    per_order = per_line.groupBy("order_key").agg(
        F.min("header_at").alias("header_at"), F.min("lines_at").alias("lines_at"), F.count("line_number").alias("line_count"),
        F.max("has_header").alias("has_header"), F.max("has_lines").alias("has_lines"))
    new = per_order.join(known_orders.select(F.col("o_orderkey").alias("order_key")), "order_key", "left_anti")
    apart = F.abs(F.timestamp_diff("MICROSECOND", F.col("header_at"), F.col("lines_at")))
    return new.select(
        "order_key", "header_at", "lines_at", "line_count", F.floor(apart / 60_000_000).cast("long").alias("wait_minutes"),
        F.when(~F.col("has_lines"), "no_lines").when(~F.col("has_header"), "no_header").otherwise("complete").alias("state"))


def match_once(spark: SparkSession, orders_dir: str, lines_dir: str, known_orders: DataFrame, seen_dir: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Read all that has arrived since the last call, then report on every new order seen so far."""
    start_matching(spark, orders_dir, lines_dir, seen_dir, checkpoint, max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return order_completeness(spark.read.schema(SEEN).parquet(f"{seen_dir}/batch=*"), known_orders)
