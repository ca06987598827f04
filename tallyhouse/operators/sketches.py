"""Heavy hitters in one pass: mergeable frequency summaries per partition.

Each task keeps at most ``k`` counters over its rows (the Misra-Gries
summary, updated one Arrow batch at a time) and emits them with its row
count, so the shuffle carries at most ``k`` rows per task instead of one row
per distinct key. Summing the partition summaries gives, for every key, a
count that is never above the true count and at most N / (k + 1) below it,
N being the number of rows. Reporting every key whose estimate reaches
``support * N - N / (k + 1)`` therefore reports every key with true count
of at least ``support * N``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_SIZE = 2000


def partition_summaries(col: str, k: int):
    """A ``mapInPandas`` function emitting (key, count, rows) summaries of one partition.

    Everything the tasks run is defined here, so the function is shipped by
    value and needs only numpy and pandas on the executors.
    """

    def prune(keys, counts):
        # Keep at most k counters: subtract the (k+1)-th largest count from all, drop non-positive.
        if len(keys) <= k:
            return keys, counts
        cut = np.partition(counts, len(counts) - k - 1)[len(counts) - k - 1]
        counts = counts - cut
        keep = counts > 0
        return keys[keep], counts[keep]

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = np.empty(0, dtype=np.int64)
        counts = np.empty(0, dtype=np.int64)
        rows = 0
        for batch in batches:
            values = batch[col].to_numpy(dtype=np.int64)
            rows += len(values)
            if not len(values):
                continue
            merged_keys, inverse = np.unique(np.concatenate([keys, values]), return_inverse=True)
            weights = np.concatenate([counts, np.ones(len(values), dtype=np.int64)])
            merged_counts = np.bincount(inverse, weights=weights).astype(np.int64)
            keys, counts = prune(merged_keys, merged_counts)
        yield pd.DataFrame({"key": keys, "count": counts, "rows": np.zeros(len(keys), dtype=np.int64)})
        yield pd.DataFrame({"key": pd.array([None], dtype="Int64"), "count": [0], "rows": [rows]})

    return summarize


def heavy_hitters(df: DataFrame, col: str, support: float, k: int = SUMMARY_SIZE) -> DataFrame:
    """Keys of integer column ``col`` on at least ``support`` of the non-NULL rows, with estimates.

    Estimates are below the true counts by at most N / (k + 1); a key below
    ``support * N - N / (k + 1)`` is never reported, so with ``k`` of 2000 no
    key under half the support appears.
    """
    summaries = (
        df.select(F.col(col).cast("bigint").alias(col)).filter(F.col(col).isNotNull())
        .mapInPandas(partition_summaries(col, k), "key bigint, count bigint, rows bigint")
    )
    per_key = summaries.groupBy("key").agg(F.sum("count").alias("count"), F.sum("rows").alias("rows"))
    total = per_key.agg(F.sum("rows")).scalar()
    threshold = F.lit(support) * total - total / F.lit(k + 1)
    return per_key.filter(F.col("key").isNotNull() & (F.col("count") >= threshold)).select(
        F.col("key").alias(col), F.col("count").alias("approx_lines")
    )
