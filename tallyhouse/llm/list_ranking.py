"""Prefix sums along a linked list whose elements are spread over many tasks.

Each task joins the elements that follow each other within it, and the list of
the joined runs is ranked in turn. The first round keeps neighbours of a given
order together. Later rounds deal elements by coins: one that throws heads goes
where its successor is stored if that throws tails, so on average a quarter
of all elements disappears, whatever the list looks like. Once the list fits
one task, it is ranked there, and the sums are carried back round by round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.components import checkpointed

# Elements that one task joins at a time.
SIZE = 1 << 20
JOINED = "id long, head long, a long, b long, before_a long, before_b long, out long"


def join_runs(ids: np.ndarray, after: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For elements and their successors: each one's first element here, the weights between, and where runs end."""
    order = np.argsort(ids)
    at = order[np.minimum(np.searchsorted(ids, after, sorter=order), len(ids) - 1)]
    here = ids[at] == after
    back = np.arange(len(ids))
    back[at[here]] = np.flatnonzero(here)
    # ``sums`` holds the weights from ``back`` on up to the element before each; first elements point to themselves.
    sums = np.where((back == np.arange(len(ids)))[:, None], 0, weights[back])
    while True:
        further = back[back]
        if (further == back).all():
            return back, sums, ~here
        sums = sums + sums[back]
        back = further


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [b for b in batches if len(b)]
    if rows:
        table = pa.Table.from_batches(rows)
        ids, after, a, b = (table.column(c).to_numpy() for c in ("id", "after", "a", "b"))
        head, sums, ends = join_runs(ids, after, np.stack([a, b], 1))
        yield pa.RecordBatch.from_arrays([*map(pa.array, (ids, ids[head], a, b, sums[:, 0], sums[:, 1])), pa.array(after, mask=~ends)],
                                         names=["id", "head", "a", "b", "before_a", "before_b", "out"])


def sums_before(elements: DataFrame, near: list[str | Column], size: int = SIZE) -> DataFrame:
    """For each element of a list (id, after, a, b) the sums of ``a`` and ``b`` over all elements before it.

    ``after`` is the next element's id, or one that no element has at the end.
    Elements with close values of ``near`` should mostly follow each other;
    this only saves work. Several lists may be ranked at once; ids are unique.
    """
    elements = checkpointed(elements)
    rounds = []
    while True:
        count = elements.count()
        if count <= size:
            solved = checkpointed(elements.repartition(1).mapInArrow(_join, JOINED)).select("id", "before_a", "before_b")
            break
        parts = -(-count // size)
        if not rounds:
            dealt = elements.repartitionByRange(parts, *near)
        else:
            heads = F.xxhash64("id", F.lit(len(rounds))) % 2 == 0
            dealt = elements.repartition(parts, F.when(heads, F.col("after")).otherwise(F.col("id")))
        joined = checkpointed(dealt.select("id", "after", "a", "b").mapInArrow(_join, JOINED))
        rounds.append(joined)
        elements = joined.filter("out is not null").select(
            F.col("head").alias("id"), F.col("out").alias("after"),
            (F.col("before_a") + F.col("a")).alias("a"), (F.col("before_b") + F.col("b")).alias("b"))
    for joined in reversed(rounds):
        start = solved.select(F.col("id").alias("head"), F.col("before_a").alias("start_a"), F.col("before_b").alias("start_b"))
        solved = joined.join(start, "head").select("id", (F.col("before_a") + F.col("start_a")).alias("before_a"),
                                                   (F.col("before_b") + F.col("start_b")).alias("before_b"))
    return solved
