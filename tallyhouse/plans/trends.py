"""How long customers stay, and which months sell well."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.sources.tables import Sources

CUSTOMER_COHORT_RETENTION = """
with o as (select distinct o_orderkey, o_custkey, date_trunc('month', o_orderdate) as m, o_totalprice from raw_orders
           where o_custkey is not null and o_orderdate is not null),
f as (select *, min(m) over (partition by o_custkey) as c from o),
g as (select c, date_diff('month', c, m) as n, count(distinct o_custkey) as active, count(*) as orders, sum(o_totalprice) as revenue from f group by all)
select cast(c as date) as cohort_month, cast(n as integer) as months_since, max(active) filter (n = 0) over (partition by c) as cohort_size,
  active as active_customers, orders, cast(revenue as decimal(22,2)) as revenue,
  active / cast(max(active) filter (n = 0) over (partition by c) as double) as retention
from g
"""


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Per month of first order and months since then: customers who ordered, their orders and what they spent.

    Orders without customer or date are left out, repeated rows count once.
    Orders are reduced to one row per customer and month before customers are
    looked at as a whole.
    """
    once = orders.filter("o_custkey is not null and o_orderdate is not null").groupBy("o_orderkey").agg(
        *(F.min(c).alias(c) for c in ("o_custkey", "o_orderdate", "o_totalprice")))
    monthly = once.groupBy("o_custkey", F.trunc("o_orderdate", "month").alias("month")).agg(
        F.count("*").alias("orders"), F.sum("o_totalprice").alias("revenue"))
    months = F.year("month") * 12 + F.month("month")
    first = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("o_custkey")))
    since = (months - F.year("cohort_month") * 12 - F.month("cohort_month")).cast("int")
    grouped = first.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count("*").alias("active_customers"), F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return (grouped.withColumn("cohort_size", size)
            .select("cohort_month", "months_since", "cohort_size", "active_customers", "orders", "revenue",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


def customer_cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_cohort_retention(Sources(spark, root)["raw_orders"])


YEARS = (1992, 1997)

REVENUE_SEASONALITY = """
with month as (select y, m, coalesce(sum(o_totalprice), 0) as revenue from range(1992, 1998) a(y), range(1, 13) b(m)
               left join raw_orders on year(o_orderdate) = y and month(o_orderdate) = m group by y, m),
ratio as (select m, cast(revenue as double) / (sum(revenue) over (partition by y) / 12.0) as i, sum(revenue) over (partition by y) as total from month)
select cast(m as integer) as month_number, avg(i) as seasonal_index, min(i) as lowest_index, max(i) as highest_index from ratio where total > 0 group by m
"""


def revenue_seasonality(orders: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """Per calendar month its revenue against the mean month of the same year: the mean, lowest and highest of the years.

    A month without orders counts as 0. Years without revenue are left out.
    """
    spark = orders.sparkSession
    year, month = F.year("o_orderdate").alias("year"), F.month("o_orderdate").alias("month_number")
    sums = orders.filter(F.year("o_orderdate").between(*years)).groupBy(year, month).agg(F.sum("o_totalprice").alias("revenue"))
    grid = spark.range(years[0], years[1] + 1).select(F.col("id").cast("int").alias("year"), F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_number"))
    full = grid.join(sums, ["year", "month_number"], "left").withColumn("revenue", F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)))
    mean = F.avg("revenue").over(Window.partitionBy("year"))
    index = full.withColumn("mean", mean).filter("mean > 0").withColumn("index", F.col("revenue") / F.col("mean"))
    return index.groupBy("month_number").agg(
        F.avg("index").alias("seasonal_index"), F.min("index").alias("lowest_index"), F.max("index").alias("highest_index"))


def revenue_seasonality_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_seasonality(Sources(spark, root)["raw_orders"])
