"""What each column of the raw tables holds, from one pass over each table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.sources.schemas import RAW_SCHEMAS
from tallyhouse.sources.tables import Sources

# Distinct counts use 2**14 registers, for a relative standard error of about 0.8 percent.
REGISTERS_LOG2 = 14


def profile_columns(table: DataFrame, name: str) -> DataFrame:
    """Per column of ``table``: rows, NULLs, about how many different values, the smallest, largest and longest.

    Values are given as text; they are compared by value, text by its bytes.
    ``max_length`` counts characters and is NULL for columns that hold no text.
    All columns are read in one pass, each with a distinct count of fixed size
    (at most 16 kB) that tasks merge.
    """
    def measures(field: T.StructField) -> F.Column:
        c = F.col(field.name)
        length = F.max(F.char_length(c)) if isinstance(field.dataType, T.StringType) else F.lit(None)
        return F.struct(
            F.lit(field.name).alias("column_name"), F.count("*").alias("row_count"), F.count_if(c.isNull()).alias("null_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg(c.cast("string"), REGISTERS_LOG2)).alias("approx_distinct"), F.min(c).cast("string").alias("min_value"),
            F.max(c).cast("string").alias("max_value"), length.cast("int").alias("max_length"))

    row = table.agg(F.array(*map(measures, table.schema.fields)).alias("columns"))
    return row.select(F.lit(name).alias("table_name"), F.inline("columns"))


def profile_raw_columns_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return reduce(DataFrame.union, [profile_columns(src[name], name) for name in RAW_SCHEMAS])
