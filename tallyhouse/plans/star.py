"""The star schema: six dimensions and the order-line fact.

The fact's grain is one staged order line. Its order-attribute and
line-fulfilment keys are recomputed from the line's own codes rather than
looked up, so the fact needs no join with the junk dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.keys import surrogate_key
from tallyhouse.operators.dimensional import date_spine, junk_dimension
from tallyhouse.plans import staging
from tallyhouse.sources.tables import Sources
from tallyhouse.workspace import save_table

DATE_START = "1990-01-01"
DATE_END = "2025-12-31"

CUSTOMER_COLUMNS = [
    "customer_key", "customer_name", "customer_address", "customer_phone", "nation_key",
    "customer_acctbal", "customer_mktsegment", "customer_comment", "nation_name",
    "nation_comment", "region_name", "region_comment",
]
SUPPLIER_COLUMNS = [
    "supplier_key", "supplier_name", "supplier_address", "supplier_phone", "nation_key",
    "supplier_acctbal", "supplier_comment", "nation_name", "nation_comment", "region_name",
    "region_comment",
]
PRODUCT_COLUMNS = [
    "product_key", "product_name", "mfgr", "brand", "product_type", "product_size",
    "container", "retail_price", "product_comment",
]


def dim_customer(stg_customer: DataFrame) -> DataFrame:
    return stg_customer.select(*CUSTOMER_COLUMNS)


def dim_supplier(stg_supplier: DataFrame) -> DataFrame:
    return stg_supplier.select(*SUPPLIER_COLUMNS)


def dim_product(stg_product: DataFrame) -> DataFrame:
    return stg_product.select(*PRODUCT_COLUMNS)


def dim_date(spark: SparkSession, start: str = DATE_START, end: str = DATE_END) -> DataFrame:
    """Calendar from ``start`` up to, excluding, ``end``; period starts are dates."""
    d = F.col("date_day")
    return date_spine(spark, start, end).select(
        d.alias("date_iso"),
        F.date_format(d, "yyyy-MM-dd").alias("date_string"),
        F.date_format(d, "EEE").alias("day_of_week_short"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        # Spark numbers Sunday 1 and Saturday 7.
        F.when(F.dayofweek(d).isin(1, 7), F.lit("Weekend")).otherwise(F.lit("Weekday")).alias(
            "is_weekday_or_weekend"
        ),
        F.trunc(d, "month").alias("year_month"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.trunc(d, "year").alias("year"),
        F.year(d).alias("year_number"),
        F.trunc(d, "quarter").alias("quarter"),
        F.quarter(d).alias("quarter_number"),
    )


# Order status codes and their descriptions.
ORDER_STATUS_DESC = {"O": "Open", "F": "Filled", "P": "Partial"}
# Order priorities and their ranks.
ORDER_PRIORITY_RANK = {"1-URGENT": 1, "2-HIGH": 2, "3-MEDIUM": 3, "4-NOT SPECIFIED": 4, "5-LOW": 5}
# Return flags and line statuses with their descriptions.
RETURN_FLAG_DESC = {"R": "Returned", "A": "Accepted", "N": "No Return"}
LINE_STATUS_DESC = {"O": "Open", "F": "Fulfilled"}


def _decode(col: str, mapping: dict, default) -> F.Column:
    expr = None
    for code, value in mapping.items():
        cond = F.col(col) == F.lit(code)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default))


def order_attribute_key() -> F.Column:
    return surrogate_key("order_status", "order_priority")


def order_line_fulfillment_key() -> F.Column:
    return surrogate_key("return_flag", "order_line_status", "ship_mode", "ship_instruct")


def dim_order_attribute(stg_order: DataFrame) -> DataFrame:
    """Status x priority x ship priority; the key hashes status and priority only."""
    codes = junk_dimension(stg_order, ["order_status", "order_priority", "ship_priority"])
    return codes.select(
        order_attribute_key().alias("order_attribute_key"),
        "order_status",
        _decode("order_status", ORDER_STATUS_DESC, "N/A").alias("order_status_desc"),
        "order_priority",
        _decode("order_priority", ORDER_PRIORITY_RANK, -1).cast("int").alias("order_priority_rank"),
        "ship_priority",
    )


def dim_order_line_fulfillment(stg_order_line_item: DataFrame) -> DataFrame:
    """Return flag x line status x ship mode x ship instruction, keyed on all four."""
    codes = junk_dimension(
        stg_order_line_item, ["return_flag", "order_line_status", "ship_mode", "ship_instruct"]
    )
    return codes.select(
        order_line_fulfillment_key().alias("order_line_fulfillment_key"),
        "return_flag",
        _decode("return_flag", RETURN_FLAG_DESC, "N/A").alias("return_flag_desc"),
        "order_line_status",
        _decode("order_line_status", LINE_STATUS_DESC, "N/A").alias("order_line_status_desc"),
        "ship_mode",
        "ship_instruct",
    )


FACT_COLUMNS = [
    "order_line_item_key", "order_key", "product_key", "customer_key", "supplier_key",
    "order_line_fulfillment_key", "order_attribute_key", "line_number", "quantity",
    "extended_price", "discount", "tax", "supply_cost", "net_price", "final_price",
    "ship_date", "commit_date", "receipt_date", "order_date", "ship_delay_days",
    "order_line_item_comment",
]


def fact_columns(stg_order_line_item: DataFrame) -> DataFrame:
    """The fact's derived columns added to the staged lines, all staged columns kept.

    Net and final price are exact decimals: (12,2) x (13,2) gives (26,4) and a
    second factor (38,6), so no scale is lost.
    """
    net = F.col("extended_price") * (F.lit(1) - F.col("discount"))
    return stg_order_line_item.withColumns(
        {
            "order_line_item_key": surrogate_key("order_key", "line_number"),
            "order_attribute_key": order_attribute_key(),
            "order_line_fulfillment_key": order_line_fulfillment_key(),
            "net_price": net.cast("decimal(26,4)"),
            "ship_delay_days": F.datediff(F.col("receipt_date"), F.col("commit_date")),
        }
    ).withColumn("final_price", (F.col("net_price") * (F.lit(1) + F.col("tax"))).cast("decimal(38,6)"))


def fact_order_line_item(stg_order_line_item: DataFrame) -> DataFrame:
    """The fact; it has a supply cost if the staged lines have one."""
    lines = fact_columns(stg_order_line_item)
    return lines.select(*[c for c in FACT_COLUMNS if c != "supply_cost" or c in lines.columns])


def fact_for_storage(fact: DataFrame) -> DataFrame:
    """The fact ordered by order date inside each task before it is written.

    Parquet keeps min/max statistics per row group, so date filters on the
    stored fact skip row groups outside their range. An order's lines stay
    together, which keeps the files small. The sort is per task; nothing is shuffled.
    """
    return fact.sortWithinPartitions("order_date", "order_key")


def star_frames(src: Sources, supply_cost: bool = True) -> dict[str, DataFrame]:
    """The six dimensions and the fact, unsaved, from one set of sources.

    Queries that need no supply cost pass ``supply_cost=False`` and save the
    join that brings it.
    """
    stg = staging.staging_views(src, supply_cost)
    return {
        "dim_customer": dim_customer(stg["stg_customer"]),
        "dim_supplier": dim_supplier(stg["stg_supplier"]),
        "dim_product": dim_product(stg["stg_product"]),
        "dim_date": dim_date(src.spark),
        "dim_order_attribute": dim_order_attribute(stg["stg_order"]),
        "dim_order_line_fulfillment": dim_order_line_fulfillment(src["raw_lineitem"].select(
            F.col("l_returnflag").alias("return_flag"),
            F.col("l_linestatus").alias("order_line_status"),
            F.col("l_shipmode").alias("ship_mode"),
            F.col("l_shipinstruct").alias("ship_instruct"),
        )),
        "fact_order_line_item": fact_order_line_item(stg["stg_order_line_item"]),
    }


def _table_job(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        frame = star_frames(Sources(spark, root))[name]
        if name == "fact_order_line_item":
            frame = fact_for_storage(frame)
        return save_table(frame, name)

    job.__name__ = name
    job.__doc__ = f"Build ``{name}`` from the raw tables in ``root`` and replace its table."
    return job


dim_customer_job = _table_job("dim_customer")
dim_supplier_job = _table_job("dim_supplier")
dim_product_job = _table_job("dim_product")
dim_order_attribute_job = _table_job("dim_order_attribute")
dim_order_line_fulfillment_job = _table_job("dim_order_line_fulfillment")
fact_order_line_item_job = _table_job("fact_order_line_item")
