"""Reading the warehouse's source tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.sources.schemas import RAW_SCHEMAS, landing_schema


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: declared columns in order, cast to their types.

    Casts to a column's existing type are removed by the optimizer, so a
    conforming Parquet table is scanned as is, with its filters pushed down.
    """
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table by name (``root/name.parquet``), conformed when its schema is declared."""
    df = spark.read.parquet(table_path(root, name))
    if name in RAW_SCHEMAS:
        return conform(df, RAW_SCHEMAS[name])
    if name.startswith("landing_"):
        return conform(df, landing_schema(name[len("landing_"):]))
    return df


def scan_source(spark: SparkSession, root: str, name: str, limit: int | None = None) -> DataFrame:
    """One of the named sources, optionally only a preview of ``limit`` rows."""
    df = read_table(spark, root, name)
    return df.limit(limit) if limit is not None else df


class Sources:
    """The source tables of one warehouse, read lazily from a folder of Parquet tables.

    Tables can be overridden, e.g. by merged versions of the raw tables::

        src = Sources(spark, root).with_tables(raw_orders=merged_orders)
    """

    def __init__(self, spark: SparkSession, root: str | None, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._tables: dict[str, DataFrame] = dict(tables or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.root is None:
                raise KeyError(name)
            self._tables[name] = read_table(self.spark, self.root, name)
        return self._tables[name]

    def with_tables(self, **tables: DataFrame) -> "Sources":
        merged = dict(self._tables)
        merged.update(tables)
        return Sources(self.spark, self.root, merged)
