"""Dimensional-modelling operators: date spines and junk dimensions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def date_spine(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day from ``start`` up to, but excluding, ``end``: column ``date_day``.

    The number of rows is fixed by the bounds, not by any data.
    """
    d0 = _dt.date.fromisoformat(start)
    days = (_dt.date.fromisoformat(end) - d0).days
    return spark.range(0, max(days, 0)).select(
        F.date_add(F.lit(d0), F.col("id").cast("int")).alias("date_day")
    )


def junk_dimension(df: DataFrame, columns: list[str]) -> DataFrame:
    """Every combination of the distinct values of ``columns``, unseen ones included.

    NULL counts as a value. The input is read once: its distinct combinations
    are found with a map-side partial aggregate, then each column's distinct
    values are gathered (their number is bounded by the code domain, not by the
    data) and exploded one after another to form the full product.
    """
    combos = df.select(*columns).distinct()
    sets = combos.agg(*[F.collect_set(F.struct(F.col(c).alias("v"))).alias(c) for c in columns])
    out = sets
    for i, c in enumerate(columns):
        out = out.withColumn(c, F.explode(F.col(c)))
        if i == 0 and len(columns) > 1:
            # Spread the product over tasks: each first-column value expands on its own.
            out = out.repartition(F.col(c))
    return out.select(*[F.col(c).getField("v").alias(c) for c in columns])
