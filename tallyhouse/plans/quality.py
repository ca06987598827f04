"""The warehouse's declared data tests and quality reports over the star tables.

51 tests are declared: 33 not-null, 6 unique, 6 accepted-values and 6
relationships. Every test is evaluated even when others fail; failing tests
report, they never stop the build.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import quality as q
from tallyhouse.plans import star
from tallyhouse.sources.tables import Sources
from tallyhouse.workspace import save_table

# Accepted region names.
REGIONS = ["AFRICA", "AMERICA", "ASIA", "EUROPE", "MIDDLE EAST"]

# Table -> key column, the not-null columns and the columns of its NULL-row check.
TABLE_RULES: dict[str, dict] = {
    "dim_customer": {
        "key": "customer_key",
        "not_null": ["customer_key", "customer_name", "nation_name", "region_name"],
        "null_row": ["customer_key", "customer_name", "nation_key"],
    },
    "dim_supplier": {
        "key": "supplier_key",
        "not_null": ["supplier_key", "supplier_name", "nation_name", "region_name"],
        "null_row": ["supplier_key", "supplier_name", "nation_key"],
    },
    "dim_product": {
        "key": "product_key",
        "not_null": ["product_key", "product_name", "mfgr", "brand", "product_type", "product_size"],
        "null_row": ["product_key", "product_name"],
    },
    "dim_order_attribute": {
        "key": "order_attribute_key",
        "not_null": ["order_attribute_key", "order_status", "order_priority", "ship_priority"],
        "null_row": ["order_attribute_key", "order_status"],
    },
    "dim_order_line_fulfillment": {
        "key": "order_line_fulfillment_key",
        "not_null": ["order_line_fulfillment_key", "return_flag", "order_line_status", "ship_mode"],
        "null_row": ["order_line_fulfillment_key"],
    },
    "fact_order_line_item": {
        "key": "order_line_item_key",
        "not_null": [
            "order_line_item_key", "customer_key", "product_key", "supplier_key",
            "order_attribute_key", "order_line_fulfillment_key", "order_date", "quantity",
            "extended_price", "discount", "supply_cost",
        ],
        "null_row": [
            "order_line_item_key", "order_key", "product_key", "customer_key",
            "order_attribute_key", "order_line_fulfillment_key",
        ],
    },
}

# (table, column) -> accepted values.
ACCEPTED_VALUES: list[tuple[str, str, list[str]]] = [
    ("dim_customer", "region_name", REGIONS),
    ("dim_supplier", "region_name", REGIONS),
    ("dim_order_attribute", "order_status", ["F", "O", "P"]),
    ("dim_order_attribute", "order_priority", ["1-URGENT", "2-HIGH", "3-MEDIUM", "4-NOT SPECIFIED", "5-LOW"]),
    ("dim_order_line_fulfillment", "return_flag", ["R", "A", "N"]),
    ("dim_order_line_fulfillment", "order_line_status", ["O", "F"]),
]

# Fact column -> (parent table, parent column).
RELATIONSHIPS: list[tuple[str, str, str]] = [
    ("customer_key", "dim_customer", "customer_key"),
    ("product_key", "dim_product", "product_key"),
    ("supplier_key", "dim_supplier", "supplier_key"),
    ("order_attribute_key", "dim_order_attribute", "order_attribute_key"),
    ("order_line_fulfillment_key", "dim_order_line_fulfillment", "order_line_fulfillment_key"),
    ("order_date", "dim_date", "date_iso"),
]

FACT = "fact_order_line_item"


@dataclass(frozen=True)
class Test:
    test_type: str
    table_name: str
    column_name: str


def declared_tests() -> list[Test]:
    """All 51 declared tests, in declaration order."""
    tests = [Test("not_null", t, c) for t, r in TABLE_RULES.items() for c in r["not_null"]]
    tests += [Test("unique", t, r["key"]) for t, r in TABLE_RULES.items()]
    tests += [Test("accepted_values", t, c) for t, c, _ in ACCEPTED_VALUES]
    tests += [Test("relationships", FACT, c) for c, _, _ in RELATIONSHIPS]
    return tests


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([
        q.null_row_count(tables[t], r["null_row"]).select(F.lit(t).alias("table_name"), "null_rows")
        for t, r in TABLE_RULES.items()
    ])


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for t, r in TABLE_RULES.items():
        key = r["key"]
        parts.append(q.duplicate_keys(tables[t], [key]).select(
            F.lit(t).alias("table_name"), F.col(key).cast("string").alias("key_value"), "dup_count"
        ))
    return _union(parts)


def not_null_failures(tables: dict[str, DataFrame]) -> DataFrame:
    """Every (rule, row) with a NULL, one pass per table; row_key is the first column as text."""
    parts = []
    for t, r in TABLE_RULES.items():
        df = tables[t]
        parts.append(q.null_failures(df, r["not_null"], df.columns[0]).select(
            F.lit(t).alias("table_name"), "column_name", "row_key"
        ))
    return _union(parts)


def unique_failures(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for t, r in TABLE_RULES.items():
        key = r["key"]
        parts.append(q.check_unique(tables[t], key).select(
            F.lit(t).alias("table_name"), F.lit(key).alias("column_name"),
            F.col(key).cast("string").alias("value"), "occurrences",
        ))
    return _union(parts)


def accepted_value_failures(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([
        q.check_accepted_values(tables[t], c, values).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
            F.col(c).cast("string").alias("value"), "n_records",
        )
        for t, c, values in ACCEPTED_VALUES
    ])


def relationship_failures(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact keys without a parent row, with their number of rows; the fact is read once for all its keys."""
    keys = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c, _, _ in RELATIONSHIPS])
    values = (tables[FACT].select(F.inline(keys)).filter(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("child_rows")))
    parents = _union([
        tables[t].select(F.lit(c).alias("column_name"), F.col(key).cast("string").alias("value")) for c, t, key in RELATIONSHIPS
    ])
    return values.join(parents, ["column_name", "value"], "left_anti")


def _status(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    )


def run_data_tests(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared test: failures and pass or fail.

    Not-null failures are counted for all of a table's columns in one pass;
    the other kinds aggregate their failing values and count them.
    """
    parts = []
    for t, r in TABLE_RULES.items():
        parts.append(q.null_counts(tables[t], r["not_null"]).select(
            F.lit("not_null").alias("test_type"), F.lit(t).alias("table_name"), "column_name", "failures"
        ))
    for t, r in TABLE_RULES.items():
        parts.append(q.check_unique(tables[t], r["key"]).agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit("unique").alias("test_type"), F.lit(t).alias("table_name"),
            F.lit(r["key"]).alias("column_name"), "failures",
        ))
    for t, c, values in ACCEPTED_VALUES:
        parts.append(q.check_accepted_values(tables[t], c, values).agg(
            F.count(F.lit(1)).alias("failures")
        ).select(
            F.lit("accepted_values").alias("test_type"), F.lit(t).alias("table_name"),
            F.lit(c).alias("column_name"), "failures",
        ))
    for c, pt, pc in RELATIONSHIPS:
        parts.append(q.check_relationship(tables[FACT], c, tables[pt], pc).agg(
            F.coalesce(F.sum("child_rows"), F.lit(0)).cast("bigint").alias("failures")
        ).select(
            F.lit("relationships").alias("test_type"), F.lit(FACT).alias("table_name"),
            F.lit(c).alias("column_name"), "failures",
        ))
    return _status(_union(parts))


# Jobs: build the star from the raw tables in ``root`` and check it.

def _tables(spark: SparkSession, root: str, supply_cost: bool = False) -> dict[str, DataFrame]:
    return star.star_frames(Sources(spark, root), supply_cost)


def null_row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return null_row_counts(_tables(spark, root))


def duplicate_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_keys(_tables(spark, root))


def not_null_failures_job(spark: SparkSession, root: str) -> DataFrame:
    return not_null_failures(_tables(spark, root, supply_cost=True))


def unique_failures_job(spark: SparkSession, root: str) -> DataFrame:
    return unique_failures(_tables(spark, root))


def accepted_value_failures_job(spark: SparkSession, root: str) -> DataFrame:
    return accepted_value_failures(_tables(spark, root))


def relationship_failures_job(spark: SparkSession, root: str) -> DataFrame:
    return relationship_failures(_tables(spark, root))


def run_data_tests_job(spark: SparkSession, root: str) -> DataFrame:
    """Build and save the star tables, run the 51 tests over them and save the report."""
    from tallyhouse.plans.warehouse import build_star

    tables = build_star(Sources(spark, root))
    return save_table(run_data_tests(tables), "data_test_report")
