"""Profiling and star analytics: counts, distributions and monthly views of the star.

Where a large dimension is joined only to label an aggregate, the fact is
aggregated to the dimension's key first, so the join sees one row per key and
a hot key is reduced map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.sketches import heavy_hitters
from tallyhouse.plans import star
from tallyhouse.plans.marts import order_values
from tallyhouse.sources.tables import Sources

MONTHLY_SINCE = "1995-01-01"


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each named table, as one union of counts."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def customers_by_nation(dim_customer: DataFrame) -> DataFrame:
    return (
        dim_customer.groupBy("nation_name")
        .agg(F.countDistinct("customer_key").alias("customer_count"))
        .orderBy(F.col("customer_count").desc(), F.col("nation_name").asc_nulls_last())
    )


def orders_by_status(fact: DataFrame, dim_order_attribute: DataFrame) -> DataFrame:
    """Distinct orders per status, reached through the order-attribute key."""
    dim = dim_order_attribute.select(F.col("order_attribute_key").alias("_k"), "order_status")
    joined = fact.select("order_key", "order_attribute_key").join(
        dim, F.col("order_attribute_key") == F.col("_k"), "left"
    )
    return (
        joined.groupBy("order_status")
        .agg(F.countDistinct("order_key").alias("order_count"))
        .orderBy(F.col("order_count").desc(), F.col("order_status").asc_nulls_last())
    )


def top_products(fact: DataFrame, dim_product: DataFrame, n: int = 10) -> DataFrame:
    """Product names on the most fact rows; names shared by products merge."""
    per_key = fact.groupBy("product_key").agg(F.count(F.lit(1)).alias("_lines"))
    dim = dim_product.select(F.col("product_key").alias("_pk"), "product_name")
    named = per_key.join(dim, per_key["product_key"] == dim["_pk"], "left")
    counts = named.groupBy("product_name").agg(F.sum("_lines").cast("bigint").alias("product_count"))
    order = [F.col("product_count").desc(), F.col("product_name").asc_nulls_last()]
    top = counts.orderBy(*order).limit(n)
    # The window runs over at most n rows.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank_no"), "product_name", "product_count"
    )


def monthly_revenue_by_status(fact: DataFrame, dim_date: DataFrame, dim_order_attribute: DataFrame,
                              since: str = MONTHLY_SINCE) -> DataFrame:
    """Gross line revenue per (year, month, status) since ``since``, through the star joins.

    ``dim_date`` has one row per calendar day of its fixed range, so it is
    broadcast; the date filter is inferred onto the fact's order date.
    """
    dates = F.broadcast(dim_date.select("date_iso", "year_number", "month_number")).filter(
        F.col("date_iso") >= F.lit(since).cast("date")
    )
    attrs = dim_order_attribute.select(F.col("order_attribute_key").alias("_k"), "order_status")
    joined = (
        fact.select("order_key", "customer_key", "order_date", "order_attribute_key", "extended_price")
        .join(dates, F.col("order_date") == F.col("date_iso"), "inner")
        .join(attrs, F.col("order_attribute_key") == F.col("_k"), "inner")
    )
    return (
        joined.groupBy(
            F.col("year_number").alias("order_year"), F.col("month_number").alias("order_month"),
            "order_status",
        )
        .agg(
            F.countDistinct("order_key").alias("total_orders"),
            F.sum("extended_price").cast("decimal(22,2)").alias("total_revenue"),
            F.avg("extended_price").cast("decimal(16,6)").alias("avg_order_value"),
            F.countDistinct("customer_key").alias("unique_customers"),
        )
        .orderBy("order_year", "order_month", F.col("order_status").asc_nulls_last())
    )


def revenue_by_region_month(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Net sales (final price) per customer region and order month."""
    month = F.trunc("order_date", "month")
    per_order = fact.groupBy("customer_key", month.alias("order_month"), "order_key").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("final_price").alias("_revenue")
    )
    dims = dim_customer.select(F.col("customer_key").alias("_ck"), "region_name")
    joined = per_order.join(dims, per_order["customer_key"] == dims["_ck"], "left")
    return joined.groupBy("region_name", "order_month").agg(
        F.countDistinct("order_key").alias("orders"),
        F.sum("_lines").cast("bigint").alias("lines"),
        F.sum("_revenue").cast("decimal(38,6)").alias("revenue"),
    )


def returns_by_month(lines: DataFrame) -> DataFrame:
    """Line volume per (receipt month, return flag); ``lines`` carries the fact's codes."""
    return lines.groupBy(
        F.trunc("receipt_date", "month").alias("receipt_month"), "return_flag"
    ).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("decimal(22,2)").alias("total_quantity"),
        F.sum("net_price").cast("decimal(36,4)").alias("net_revenue"),
    )


def ship_delay_by_mode(lines: DataFrame) -> DataFrame:
    """Mean commit-to-receipt delay and late share per (ship mode, ship year)."""
    timed = lines.filter(F.col("ship_delay_days").isNotNull())
    return (
        timed.groupBy("ship_mode", F.year("ship_date").alias("ship_year"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg(F.col("ship_delay_days").cast("double")).alias("avg_delay_days"),
            F.count_if(F.col("ship_delay_days") > 0).alias("late_lines"),
        )
        .withColumn("late_share", F.col("late_lines") / F.col("lines"))
    )


def supplier_margin_by_year(fact: DataFrame) -> DataFrame:
    """Net revenue against supply cost x quantity per (supplier, order year), exact."""
    priced = fact.filter(
        F.col("net_price").isNotNull() & F.col("supply_cost").isNotNull() & F.col("quantity").isNotNull()
    )
    out = priced.groupBy("supplier_key", F.year("order_date").alias("order_year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("net_price").cast("decimal(36,4)").alias("revenue"),
        F.sum(F.col("supply_cost") * F.col("quantity")).cast("decimal(35,4)").alias("cost"),
    )
    return out.withColumn("margin", (F.col("revenue") - F.col("cost")).cast("decimal(37,4)"))


def unsupplied_line_pairs(lineitem: DataFrame, partsupp: DataFrame) -> DataFrame:
    """(product, supplier) pairs on lines with no supply record.

    Lines are aggregated per pair first; the anti join then runs on the
    aggregate's own partitioning.
    """
    pairs = (
        lineitem.filter(F.col("l_partkey").isNotNull() & F.col("l_suppkey").isNotNull())
        .groupBy("l_partkey", "l_suppkey")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("l_orderkey").alias("orders"),
            F.min("l_shipdate").alias("first_ship_date"),
            F.max("l_shipdate").alias("last_ship_date"),
        )
    )
    supplied = partsupp.select(F.col("ps_partkey").alias("l_partkey"), F.col("ps_suppkey").alias("l_suppkey"))
    return pairs.join(supplied, ["l_partkey", "l_suppkey"], "left_anti")


# Approximate aggregates for dashboards at scale.

# Theta sketches keep 2**13 hashes: exact up to that many customers, 1.1% standard error beyond.
SKETCH_LOG_SIZE = 13


def daily_distinct_customers_approx(fact: DataFrame, log_size: int = SKETCH_LOG_SIZE) -> DataFrame:
    """Exact lines and approximate distinct customers per order date.

    Every day's customers go into one theta sketch of bounded size, built
    map-side and merged. A day without a known customer has 0.
    """
    days = fact.filter(F.col("order_date").isNotNull()).groupBy("order_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.theta_sketch_agg("customer_key", log_size).alias("_sketch"),
    )
    return days.select(
        "order_date", "lines",
        F.coalesce(F.theta_sketch_estimate("_sketch"), F.lit(0)).cast("bigint").alias("approx_customers"),
    )


def order_value_quantiles_monthly(ov: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of order value per month.

    ``percentile_approx`` returns input values whose rank is within
    ``n / accuracy`` of the exact one.
    """
    valued = ov.filter(F.col("order_value").isNotNull() & F.col("order_date").isNotNull())
    q = F.percentile_approx("order_value", [0.5, 0.9], accuracy)
    return (
        valued.groupBy(F.trunc("order_date", "month").alias("order_month"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select(
            "order_month", "orders",
            F.col("_q")[0].cast("decimal(38,6)").alias("p50"),
            F.col("_q")[1].cast("decimal(38,6)").alias("p90"),
        )
    )


def frequent_products(lineitem: DataFrame, support: float = 0.01) -> DataFrame:
    """Products on at least ``support`` of all lines with a product, with their line counts.

    Counts are exact: one scan with map-side partial counts per product. The
    total N is the sum of the same per-product counts, taken as a scalar
    subquery over the shared aggregate, so the lines are read once.
    """
    counts = (
        lineitem.filter(F.col("l_partkey").isNotNull())
        .groupBy("l_partkey")
        .agg(F.count(F.lit(1)).alias("approx_lines"))
    )
    total = counts.agg(F.sum("approx_lines")).scalar()
    return counts.filter(F.col("approx_lines") >= F.lit(support) * total)


# Jobs over the raw tables in ``root``.

def _frames(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The star without supply costs, which only the supplier margin needs."""
    return star.star_frames(Sources(spark, root), supply_cost=False)


def customers_by_nation_job(spark: SparkSession, root: str) -> DataFrame:
    return customers_by_nation(_frames(spark, root)["dim_customer"])


def orders_by_status_job(spark: SparkSession, root: str) -> DataFrame:
    f = _frames(spark, root)
    return orders_by_status(f["fact_order_line_item"], f["dim_order_attribute"])


def top_products_job(spark: SparkSession, root: str) -> DataFrame:
    f = _frames(spark, root)
    return top_products(f["fact_order_line_item"], f["dim_product"])


def monthly_revenue_by_status_job(spark: SparkSession, root: str) -> DataFrame:
    f = _frames(spark, root)
    return monthly_revenue_by_status(f["fact_order_line_item"], f["dim_date"], f["dim_order_attribute"])


def revenue_by_region_month_job(spark: SparkSession, root: str) -> DataFrame:
    f = _frames(spark, root)
    return revenue_by_region_month(f["fact_order_line_item"], f["dim_customer"])


def _lines(spark: SparkSession, root: str) -> DataFrame:
    from tallyhouse.plans import staging

    src = Sources(spark, root)
    stg = staging.stg_order_line_item(src["raw_lineitem"], src["raw_orders"], None)
    return star.fact_columns(stg)


def returns_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return returns_by_month(_lines(spark, root))


def ship_delay_by_mode_job(spark: SparkSession, root: str) -> DataFrame:
    return ship_delay_by_mode(_lines(spark, root))


def supplier_margin_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return supplier_margin_by_year(star.star_frames(Sources(spark, root))["fact_order_line_item"])


def unsupplied_line_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return unsupplied_line_pairs(src["raw_lineitem"], src["raw_partsupp"])


def daily_distinct_customers_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_distinct_customers_approx(_frames(spark, root)["fact_order_line_item"])


def order_value_quantiles_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    return order_value_quantiles_monthly(order_values(_frames(spark, root)["fact_order_line_item"]))


def frequent_products_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Products on at least 1% of all lines, from one pass of per-partition frequency summaries."""
    return heavy_hitters(Sources(spark, root)["raw_lineitem"], "l_partkey", 0.01)
