"""Repairs of stored tables: rows loaded twice, and personal data of customers who were deleted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.changes import DELETE, latest_per_key
from tallyhouse.plans import expected_sql, marts, star
from tallyhouse.sources.tables import Sources
from tallyhouse.workspace import save_table

REPAIRED = "repaired"
ERASED = "erased"

_AFTER = expected_sql.ORDER_VALUES.replace("raw_orders", "one_orders").replace("raw_lineitem", "one_lineitem")

REPAIR_DOUBLE_LOADS = f"""
with one_orders as (select distinct * from raw_orders), one_lineitem as (select distinct * from raw_lineitem),
b as ({expected_sql.ORDER_VALUES}), a as ({_AFTER})
select cast(date_trunc('month', b.order_date) as date) as order_month,
  count(distinct b.order_key) filter (a.order_value is distinct from b.order_value) as orders_corrected,
  cast(sum(b.order_value) as decimal(38,6)) as revenue_before, cast(sum(a.order_value) as decimal(38,6)) as revenue_after
from b join a on a.order_key is not distinct from b.order_key and a.customer_key is not distinct from b.customer_key
  and a.order_date is not distinct from b.order_date
group by 1
"""

ERASE_DELETED_CUSTOMERS = """
with won as (
  select c_custkey, action from landing_customer where c_custkey is not null
  qualify row_number() over (partition by c_custkey order by ingestion_time desc nulls last, action desc, file_name desc) = 1)
select c_custkey,
  (select count(*) from raw_customer r where r.c_custkey = won.c_custkey) as customer_rows,
  (select count(*) from landing_customer r where r.c_custkey = won.c_custkey) as customer_changes,
  (select count(*) from raw_orders where o_custkey = won.c_custkey) as order_rows,
  (select count(*) from landing_orders where o_custkey = won.c_custkey) as order_changes
from won where action = 'DELETE'
"""


def overstated_sales(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per month of order: how many orders' values differ between two sets of order values, and both sums.

    Both come from ``marts.order_values``. Orders without a date form one row
    with a NULL month.
    """
    key = ["order_key", "customer_key", "order_date"]
    none = F.lit(None).cast("decimal(38,6)")
    both = before.select(*key, F.col("order_value").alias("was"), none.alias("now")).union(
        after.select(*key, none, "order_value"))
    # Each side has at most one row per key, so the largest value is the only one.
    orders = both.groupBy(*key).agg(F.max("was").alias("was"), F.max("now").alias("now"))
    per_order = orders.groupBy(F.trunc("order_date", "month").alias("order_month"), "order_key").agg(
        F.max(~F.col("was").eqNullSafe(F.col("now"))).alias("differs"), F.sum("was").alias("was"), F.sum("now").alias("now"))
    return per_order.groupBy("order_month").agg(
        F.count_if("differs").alias("orders_corrected"), F.sum("was").cast("decimal(38,6)").alias("revenue_before"),
        F.sum("now").cast("decimal(38,6)").alias("revenue_after"))


def repair_double_loads(src: Sources) -> DataFrame:
    """Store orders and lines without exact copies, rebuild the line fact and the daily sales mart, and report the change.

    Rows that differ in any column all stay. The tables are stored in the
    namespace ``repaired``; the loaded ones are not changed.
    """
    repaired = src.with_tables(**{
        name: save_table(src[name].distinct(), name, REPAIRED) for name in ("raw_orders", "raw_lineitem")})
    fact = save_table(star.fact_for_storage(star.star_frames(repaired)["fact_order_line_item"]), "fact_order_line_item", REPAIRED)
    save_table(marts.mart_daily_sales_summary(fact), "mart_daily_sales_summary", REPAIRED)
    loaded = star.star_frames(src, supply_cost=False)["fact_order_line_item"]
    return overstated_sales(marts.order_values(loaded), marts.order_values(fact))


def repair_double_loads_job(spark: SparkSession, root: str) -> DataFrame:
    return repair_double_loads(Sources(spark, root))


CUSTOMER_KEYS = {"raw_customer": "c_custkey", "landing_customer": "c_custkey", "raw_orders": "o_custkey", "landing_orders": "o_custkey"}
REMOVED = {"raw_customer": "customer_rows", "landing_customer": "customer_changes", "raw_orders": "order_rows", "landing_orders": "order_changes"}


def deleted_customers(changes: DataFrame) -> DataFrame:
    """Keys of the customers whose winning change, by the merge rules, is a DELETE."""
    won = latest_per_key(changes.filter("c_custkey is not null"), ["c_custkey"])
    return won.filter(F.col("action") == DELETE).select("c_custkey")


def without_customers(tables: dict[str, DataFrame], erased: DataFrame) -> dict[str, DataFrame]:
    """``tables`` without the rows of ``erased`` customers; their orders stay, without customer key and comment."""
    clean = {}
    for name, key in CUSTOMER_KEYS.items():
        df, gone = tables[name], erased.select(F.col("c_custkey").alias("_gone"))
        if key == "c_custkey":
            clean[name] = df.join(gone, F.col(key) == F.col("_gone"), "left_anti")
        else:
            kept = F.col("_gone").isNull()
            clean[name] = df.join(gone, F.col(key) == F.col("_gone"), "left").select(
                *[F.when(kept, F.col(c)).alias(c) if c in (key, "o_comment") else c for c in df.columns])
    return clean


def rows_of_customers(tables: dict[str, DataFrame], customers: DataFrame) -> DataFrame:
    """Per key in ``customers`` its number of rows in each table, 0 included. Rows are counted per key before tables meet."""
    counts = [tables[name].groupBy(F.col(key).alias("c_custkey")).agg(F.count("*").alias("n")).withColumn("name", F.lit(name))
              for name, key in CUSTOMER_KEYS.items()]
    by_table = reduce(DataFrame.union, counts).groupBy("c_custkey").agg(
        *[F.sum(F.when(F.col("name") == name, F.col("n")).otherwise(0)).alias(c) for name, c in REMOVED.items()])
    return customers.join(by_table, "c_custkey", "left").select(
        "c_custkey", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in REMOVED.values()])


def erase_deleted_customers(src: Sources) -> DataFrame:
    """Store customers, orders and their feeds without the data of deleted customers; report what was removed per customer.

    The cleaned tables are stored in the namespace ``erased``. Raises if one of
    them still holds an erased key. Merging the cleaned feeds brings no erased
    customer back, and erasing again finds none.
    """
    tables = {name: src[name] for name in CUSTOMER_KEYS}
    report = save_table(rows_of_customers(tables, deleted_customers(src["landing_customer"])), "erasure_report", ERASED)
    stored = {name: save_table(df, name, ERASED) for name, df in without_customers(tables, report).items()}
    left = rows_of_customers(stored, report.select("c_custkey")).filter(" + ".join(REMOVED.values()) + " > 0").count()
    if left:
        raise RuntimeError(f"{left} deleted customers still have rows in the cleaned tables")
    return report


def erase_deleted_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return erase_deleted_customers(Sources(spark, root))
