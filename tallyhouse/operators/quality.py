"""Declarative data checks. Each returns a DataFrame of violations or counts.

NULL handling follows the usual generic tests: a NULL fails not-null, passes
unique, accepted-values and relationship checks, and forms one group when
duplicate keys are listed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _any_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def null_row_count(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row: ``null_rows``, the rows where any listed column is NULL."""
    return df.agg(F.count_if(_any_null(cols)).alias("null_rows"))


def null_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, failures) per column, from a single pass over ``df``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("failures"))
                      for i, c in enumerate(cols)])
    return counts.select(F.inline(pairs))


def null_failures(df: DataFrame, cols: list[str], row_key: str) -> DataFrame:
    """(column_name, row_key) for every (column, row) where the column is NULL, in one pass."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    return (
        df.filter(_any_null(cols))
        .select(F.col(row_key).cast("string").alias("row_key"),
                F.explode(F.filter(names, lambda x: x.isNotNull())).alias("column_name"))
        .select("column_name", "row_key")
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.filter(F.col(col).isNull())


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row, with ``dup_count``; NULL is a group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("dup_count")).filter(F.col("dup_count") > 1)


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Repeated non-NULL values of ``col`` with their ``occurrences``.

    Hashed keys are grouped as bytes, which shuffles half as much as their hex text.
    """
    rows = df.filter(F.col(col).isNotNull())
    if df.schema[col].dataType != T.StringType():
        return rows.groupBy(col).agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)
    # Text that its bytes do not give back exactly is grouped as it is.
    is_hex = F.col(col).rlike("^([0-9a-f]{2})+\\z")
    packed = F.when(is_hex, F.unhex(col)).otherwise(F.col(col).cast("binary"))
    groups = rows.groupBy(is_hex.alias("_hex"), packed.alias("_value")).agg(F.count(F.lit(1)).alias("occurrences"))
    value = F.when(F.col("_hex"), F.lower(F.hex("_value"))).otherwise(F.col("_value").cast("string"))
    return groups.filter(F.col("occurrences") > 1).select(value.alias(col), "occurrences")


def check_accepted_values(df: DataFrame, col: str, values: list[str]) -> DataFrame:
    """Distinct non-NULL values of ``col`` outside ``values``, with ``n_records``."""
    return (
        df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-NULL child values of ``col`` with no equal ``parent.field``, with ``child_rows``.

    The child is reduced to one row per value before the anti join, so the
    join shuffles distinct values rather than child rows.
    """
    values = (
        child.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    parents = parent.select(F.col(field).alias("_parent")).filter(F.col("_parent").isNotNull())
    return values.join(parents, values[col] == parents["_parent"], "left_anti")
