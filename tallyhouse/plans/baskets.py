"""Which products are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.tables import Sources

MIN_ORDERS = 2
# Products of one order that one task pairs with the rest of it.
BLOCK = 500

PRODUCTS_BOUGHT_TOGETHER = """
with item as (select distinct l_orderkey as o, l_partkey as p from raw_lineitem where l_partkey is not null),
held as (select p, count(*) as n from item group by p)
select a.p as product_a, b.p as product_b, count(*) as orders_together, any_value(x.n) as orders_a, any_value(y.n) as orders_b,
  count(*) * cast((select count(distinct o) from item) as double) / (any_value(x.n) * any_value(y.n)) as lift
from item a join item b on a.o = b.o and a.p < b.p join held x on x.p = a.p join held y on y.p = b.p
group by a.p, b.p having count(*) >= 2
"""


def products_bought_together(lines: DataFrame, min_orders: int = MIN_ORDERS, block: int = BLOCK) -> DataFrame:
    """Pairs of products that share at least ``min_orders`` orders, and how that compares with chance (``lift``).

    Products on fewer orders can't be in such a pair and are dropped before
    pairs are formed. An order with many products is cut into blocks of about
    ``block``, each paired with the whole order in a place of its own, so that
    its pairs spread over the cluster.
    """
    items = lines.filter("l_partkey is not null").select(F.col("l_orderkey").alias("order"), F.col("l_partkey").alias("product")).distinct()
    held = items.groupBy("product").agg(F.count("*").alias("orders")).filter(F.col("orders") >= min_orders)
    kept = items.join(held, "product")
    sizes = kept.groupBy("order").agg(F.count("*").alias("size")).filter("size > 1")
    kept = kept.join(sizes, "order").withColumn("blocks", F.ceil(F.col("size") / block).cast("int"))
    left = kept.select("order", F.pmod(F.xxhash64("product"), "blocks").cast("int").alias("block"),
                       F.col("product").alias("product_a"), F.col("orders").alias("orders_a"))
    right = kept.select("order", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                        F.col("product").alias("product_b"), F.col("orders").alias("orders_b"))
    pairs = left.join(right, ["order", "block"]).filter("product_a < product_b")
    total = items.agg(F.count_distinct("order")).scalar()
    return (pairs.groupBy("product_a", "product_b")
            .agg(F.count("*").alias("orders_together"), F.min("orders_a").alias("orders_a"), F.min("orders_b").alias("orders_b"))
            .filter(F.col("orders_together") >= min_orders)
            .withColumn("lift", F.col("orders_together") * total.cast("double") / (F.col("orders_a") * F.col("orders_b"))))


def products_bought_together_job(spark: SparkSession, root: str) -> DataFrame:
    return products_bought_together(Sources(spark, root)["raw_lineitem"])
