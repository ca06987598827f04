"""Passes over sorted rows that need the rows before and after, without gathering any group in one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.components import checkpointed


def sort_in_parts(df: DataFrame, order: list[str | Column]) -> DataFrame:
    """``df`` sorted over all its partitions, stored, with ``part``, the number of each row's partition.

    ``order`` should tell rows apart, as only rows that are equal in all of it
    must share a partition; a group of equal first keys is spread.
    """
    return checkpointed(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id().cast("long")))


def with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch | None]]:
    """Each batch that has rows, with the one after it."""
    held = None
    for batch in batches:
        if len(batch):
            if held is not None:
                yield held, batch
            held = batch
    if held is not None:
        yield held, None


def column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """A column without nulls as an array."""
    return batch.column(name).to_numpy(zero_copy_only=False)


def changes(*keys: np.ndarray) -> np.ndarray:
    """Where each run of rows with equal keys begins."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new)
