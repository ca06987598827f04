"""What was ordered but not yet shipped at each month's end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.tables import Sources

FIRST_MONTH = "1992-01-01"
MONTHS = 79

ORDER_BACKLOG_MONTHLY = """
with o as (select distinct o_orderkey, o_orderdate from raw_orders where o_orderdate is not null),
ends as (select last_day(date '1992-01-01' + to_months(cast(i as integer))) as month_end from range(79) t(i)),
line as (select * from raw_lineitem join o on l_orderkey = o_orderkey where l_shipdate is not null)
select month_end, count(l_orderkey) as open_lines, count(distinct l_orderkey) as open_orders,
  count(*) filter (l_commitdate <= month_end) as overdue_lines,
  cast(coalesce(sum(l_extendedprice * (1 - l_discount)), 0) as decimal(36,4)) as open_value, min(o_orderdate) as oldest_order_date
from ends left join line on o_orderdate <= month_end and month_end < l_shipdate
group by month_end
"""


def order_backlog_monthly(orders: DataFrame, lines: DataFrame, first_month: str = FIRST_MONTH, months: int = MONTHS) -> DataFrame:
    """Per month end: open lines and orders, lines past their commit date, open value and the oldest open order's date.

    A line is open from its order's date until the day before it ships. Orders
    loaded twice count once, repeated lines each time; lines without an order,
    an order date or a ship date are left out. Each line is reported only for
    the months in which it is open, and lines are summed per order before
    orders are counted. Months without open lines are part of the result.
    """
    first = F.lit(first_month).cast("date")

    def number(day: Column) -> Column:
        return (F.year(day) - F.year(first)) * 12 + F.month(day) - F.month(first)

    dated = orders.filter("o_orderdate is not null").groupBy("o_orderkey").agg(F.min("o_orderdate").alias("o_orderdate"))
    begin = F.greatest(number(F.col("o_orderdate")), F.lit(0))
    # The month in which a line ships ends on the ship date or later, so the one before is its last open one.
    end = F.least(number(F.col("l_shipdate")) - 1, F.lit(months - 1))
    value = F.col("l_extendedprice") * (F.lit(1) - F.col("l_discount"))
    month_end = F.last_day(F.add_months(first, F.col("month")))
    open_lines = (lines.filter("l_shipdate is not null").join(dated, lines["l_orderkey"] == dated["o_orderkey"])
                  .select("o_orderkey", "o_orderdate", "l_commitdate", value.alias("value"), begin.alias("begin"), end.alias("end"))
                  .filter("begin <= end").withColumn("month", F.explode(F.sequence("begin", "end"))))
    per_order = open_lines.groupBy("o_orderkey", "month").agg(
        F.count("*").alias("lines"), F.count_if(F.col("l_commitdate") <= month_end).alias("overdue"),
        F.sum("value").alias("value"), F.min("o_orderdate").alias("o_orderdate"))
    per_month = per_order.groupBy("month").agg(
        F.sum("lines").alias("open_lines"), F.count("*").alias("open_orders"), F.sum("overdue").alias("overdue_lines"),
        F.sum("value").cast("decimal(36,4)").alias("open_value"), F.min("o_orderdate").alias("oldest_order_date"))
    every = orders.sparkSession.range(months).select(F.col("id").cast("int").alias("month"))
    zero = {c: F.coalesce(c, F.lit(0)).cast(t) for c, t in
            [("open_lines", "long"), ("open_orders", "long"), ("overdue_lines", "long"), ("open_value", "decimal(36,4)")]}
    return every.join(per_month, "month", "left").withColumns(zero).select(month_end.alias("month_end"), *zero, "oldest_order_date")


def order_backlog_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return order_backlog_monthly(src["raw_orders"], src["raw_lineitem"])
