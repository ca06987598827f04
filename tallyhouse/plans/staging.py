"""Staging views: the raw tables renamed and typed, with lookup names flattened in.

Each function renames the raw columns to warehouse names and casts them to the
warehouse types. None filters or deduplicates; unmatched lookups keep the row.
Nation and region are fixed-size lookup tables, so their joins broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.sources.tables import Sources
from tallyhouse.workspace import save_view

NA = "N/A"


def _na(col: str) -> F.Column:
    return F.coalesce(F.col(col), F.lit(NA))


def stg_region(region: DataFrame) -> DataFrame:
    return region.select(
        F.col("r_regionkey").cast("bigint").alias("region_key"),
        F.col("r_name").cast("string").alias("region_name"),
        F.col("r_comment").cast("string").alias("region_comment"),
    )


def stg_nation(nation: DataFrame, region: DataFrame) -> DataFrame:
    """Nations with their region's name and comment, ``N/A`` when NULL or unknown."""
    r = stg_region(region).withColumnRenamed("region_key", "_rk")
    n = nation.select(
        F.col("n_nationkey").cast("bigint").alias("nation_key"),
        F.col("n_name").cast("string").alias("nation_name"),
        F.col("n_regionkey").cast("bigint").alias("region_key"),
        F.col("n_comment").cast("string").alias("nation_comment"),
    )
    joined = n.join(F.broadcast(r), n["region_key"] == r["_rk"], "left")
    return joined.select(
        "nation_key", "nation_name", "region_key", "nation_comment",
        _na("region_name").alias("region_name"), _na("region_comment").alias("region_comment"),
    )


def _with_nation(party: DataFrame, key: str, nations: DataFrame) -> DataFrame:
    """Left join on the nation key; nation text defaults to ``N/A``, region text stays as given."""
    n = nations.select(
        F.col("nation_key").alias("_nk"), "nation_name", "nation_comment", "region_name", "region_comment"
    )
    joined = party.join(F.broadcast(n), party[key] == n["_nk"], "left").drop("_nk")
    return joined.withColumns(
        {"nation_name": _na("nation_name"), "nation_comment": _na("nation_comment")}
    )


def stg_customer(customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    c = customer.select(
        F.col("c_custkey").cast("bigint").alias("customer_key"),
        F.col("c_name").cast("string").alias("customer_name"),
        F.col("c_address").cast("string").alias("customer_address"),
        F.col("c_phone").cast("string").alias("customer_phone"),
        F.col("c_nationkey").cast("bigint").alias("nation_key"),
        F.col("c_acctbal").cast("decimal(12,2)").alias("customer_acctbal"),
        F.col("c_mktsegment").cast("string").alias("customer_mktsegment"),
        F.col("c_comment").cast("string").alias("customer_comment"),
    )
    return _with_nation(c, "nation_key", stg_nation(nation, region))


def stg_supplier(supplier: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    s = supplier.select(
        F.col("s_suppkey").cast("bigint").alias("supplier_key"),
        F.col("s_name").cast("string").alias("supplier_name"),
        F.col("s_address").cast("string").alias("supplier_address"),
        F.col("s_phone").cast("string").alias("supplier_phone"),
        F.col("s_nationkey").cast("bigint").alias("nation_key"),
        F.col("s_acctbal").cast("decimal(12,2)").alias("supplier_acctbal"),
        F.col("s_comment").cast("string").alias("supplier_comment"),
    )
    return _with_nation(s, "nation_key", stg_nation(nation, region))


def stg_product(part: DataFrame) -> DataFrame:
    return part.select(
        F.col("p_partkey").cast("bigint").alias("product_key"),
        F.col("p_name").cast("string").alias("product_name"),
        F.col("p_mfgr").cast("string").alias("mfgr"),
        F.col("p_brand").cast("string").alias("brand"),
        F.col("p_type").cast("string").alias("product_type"),
        F.col("p_size").cast("bigint").alias("product_size"),
        F.col("p_container").cast("string").alias("container"),
        F.col("p_retailprice").cast("decimal(12,2)").alias("retail_price"),
        F.col("p_comment").cast("string").alias("product_comment"),
    )


def stg_product_supplier(partsupp: DataFrame) -> DataFrame:
    return partsupp.select(
        F.col("ps_partkey").cast("bigint").alias("product_key"),
        F.col("ps_suppkey").cast("bigint").alias("supplier_key"),
        F.col("ps_availqty").cast("bigint").alias("availqty"),
        F.col("ps_supplycost").cast("decimal(12,2)").alias("supply_cost"),
        F.col("ps_comment").cast("string").alias("product_supplier_comment"),
    )


def stg_order(orders: DataFrame) -> DataFrame:
    """Orders with ``o_clerk_id``, the text between the first and second ``#`` of the clerk."""
    return orders.select(
        F.col("o_orderkey").cast("bigint").alias("order_key"),
        F.col("o_custkey").cast("bigint").alias("customer_key"),
        F.col("o_orderstatus").cast("string").alias("order_status"),
        F.col("o_totalprice").cast("decimal(12,2)").alias("total_price"),
        F.col("o_orderdate").cast("date").alias("order_date"),
        F.col("o_orderpriority").cast("string").alias("order_priority"),
        F.col("o_clerk").cast("string").alias("clerk"),
        F.split_part(F.col("o_clerk"), F.lit("#"), F.lit(2)).alias("o_clerk_id"),
        F.col("o_shippriority").cast("bigint").alias("ship_priority"),
        F.col("o_comment").cast("string").alias("order_comment"),
    )


LINE_COLUMNS = [
    "order_key", "product_key", "supplier_key", "line_number", "quantity", "extended_price",
    "discount", "tax", "return_flag", "order_line_status", "ship_date", "commit_date",
    "receipt_date", "ship_instruct", "ship_mode", "order_line_item_comment",
]


def stg_order_line_item(lineitem: DataFrame, orders: DataFrame, partsupp: DataFrame | None) -> DataFrame:
    """Lines with their order's customer, date, status and priority, and the supply cost.

    Without ``partsupp`` the supply cost is left out, and with it the way of the
    keys to the supply records. A (product, supplier) pair has one supply record
    at most, so the rows are the same. Only keys go to the supply records, and
    their costs come back by order, so the lines themselves are shuffled once,
    and the result lies by order key. No side is broadcast by hint.
    """
    li = lineitem.select(
        F.col("l_orderkey").cast("bigint").alias("order_key"),
        F.col("l_partkey").cast("bigint").alias("product_key"),
        F.col("l_suppkey").cast("bigint").alias("supplier_key"),
        F.col("l_linenumber").cast("bigint").alias("line_number"),
        F.col("l_quantity").cast("decimal(12,2)").alias("quantity"),
        F.col("l_extendedprice").cast("decimal(12,2)").alias("extended_price"),
        F.col("l_discount").cast("decimal(12,2)").alias("discount"),
        F.col("l_tax").cast("decimal(12,2)").alias("tax"),
        F.col("l_returnflag").cast("string").alias("return_flag"),
        F.col("l_linestatus").cast("string").alias("order_line_status"),
        F.col("l_shipdate").cast("date").alias("ship_date"),
        F.col("l_commitdate").cast("date").alias("commit_date"),
        F.col("l_receiptdate").cast("date").alias("receipt_date"),
        F.col("l_shipinstruct").cast("string").alias("ship_instruct"),
        F.col("l_shipmode").cast("string").alias("ship_mode"),
        F.col("l_comment").cast("string").alias("order_line_item_comment"),
    )
    o = stg_order(orders).select(
        F.col("order_key").alias("_ok"), "customer_key", "order_date", "order_status", "order_priority"
    )
    columns = [*LINE_COLUMNS, "customer_key", "order_date", "order_status", "order_priority"]
    if partsupp is not None:
        ps = stg_product_supplier(partsupp).select(
            F.col("product_key").alias("_pk"), F.col("supplier_key").alias("_sk"), "supply_cost"
        )
        key = ["order_key", "product_key", "supplier_key"]
        costs = li.select(*key).join(ps, (F.col("product_key") == ps["_pk"]) & (F.col("supplier_key") == ps["_sk"])).select(
            *key, "supply_cost")
        # Costs meet their lines where the order's rows lie, so the join with the orders and order-level aggregates need no further shuffle.
        # Spark leaves out the lines' own shuffle if they are stored in buckets of the order key.
        rows = li.withColumn("_line", F.lit(True)).repartition("order_key").unionByName(
            costs.repartition("order_key").withColumn("_line", F.lit(False)), allowMissingColumns=True)
        li = rows.withColumn("supply_cost", F.max("supply_cost").over(Window.partitionBy(*key))).filter("_line")
        columns.append("supply_cost")
    return li.join(o, F.col("order_key") == o["_ok"], "left").select(*columns)


def staging_views(src: Sources, supply_cost: bool = True) -> dict[str, DataFrame]:
    """All eight staging frames, keyed by view name, built from one set of sources.

    ``supply_cost=False`` stages the lines without their supply cost.
    """
    return {
        "stg_region": stg_region(src["raw_region"]),
        "stg_nation": stg_nation(src["raw_nation"], src["raw_region"]),
        "stg_customer": stg_customer(src["raw_customer"], src["raw_nation"], src["raw_region"]),
        "stg_supplier": stg_supplier(src["raw_supplier"], src["raw_nation"], src["raw_region"]),
        "stg_product": stg_product(src["raw_part"]),
        "stg_product_supplier": stg_product_supplier(src["raw_partsupp"]),
        "stg_order": stg_order(src["raw_orders"]),
        "stg_order_line_item": stg_order_line_item(
            src["raw_lineitem"], src["raw_orders"], src["raw_partsupp"] if supply_cost else None
        ),
    }


def publish_staging(src: Sources) -> dict[str, DataFrame]:
    """Publish the staging frames as session views; no rows are stored."""
    return {name: save_view(df, name) for name, df in staging_views(src).items()}


# Jobs: each publishes one staging view over the tables in ``root`` and returns it.

def _view_job(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return save_view(staging_views(Sources(spark, root))[name], name)

    job.__name__ = name
    job.__doc__ = f"Publish the ``{name}`` staging view over the raw tables in ``root``."
    return job


stg_region_job = _view_job("stg_region")
stg_nation_job = _view_job("stg_nation")
stg_customer_job = _view_job("stg_customer")
stg_supplier_job = _view_job("stg_supplier")
stg_product_job = _view_job("stg_product")
stg_product_supplier_job = _view_job("stg_product_supplier")
stg_order_job = _view_job("stg_order")
stg_order_line_item_job = _view_job("stg_order_line_item")
