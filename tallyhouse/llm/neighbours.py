"""Approximate nearest neighbours by a forest of hash prefixes.

Every vector gets one long bit string per tree: the sides of random
hyperplanes it lies on. A tree is the sorted array of these strings. A query
descends each tree to the vectors that share its longest prefix, and then
ascends all trees together, one bit at a time, which lets more vectors in,
until enough are found. How deep a query goes thus follows how crowded its
surroundings are, and equal vectors do not end the search before there are
enough others. Candidates are scored exactly, in double precision.

The index is dealt out in blocks of bounded size, each a forest of its own.
Queries come in blocks too, meet every block of the index, and their nearest
of each are merged. Vectors that share a prefix are taken all or not at all,
so thousands of equal vectors are no obstacle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NEAREST = 20
TREES = 48
BITS = 32
# Vectors in a block of the index, and queries in a block of queries, on average.
BLOCK = 4096
# A query ascends until its matches in all trees together are this share of the block.
ENOUGH = 1.0


def _planes(dimensions: int, trees: int) -> np.ndarray:
    """Hyperplanes, at right angles to each other as far as there is room, which spreads vectors more evenly."""
    rng = np.random.default_rng(2024)
    parts = [np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0] for _ in range(-(-trees * BITS // dimensions))]
    return np.concatenate(parts, axis=1)[:, : trees * BITS].astype(np.float32)


def _hashes(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """One bit string per vector and tree, as a number."""
    sides = (vectors.astype(np.float32) @ planes > 0).reshape(len(vectors), -1, BITS)
    return np.packbits(sides, axis=2).view(">u4")[..., 0].astype(np.int64)


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int = NEAREST, trees: int = TREES, enough: float = ENOUGH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query its ``k`` nearest of one block: number of the query, id, inner product."""
    planes = _planes(vectors.shape[1], trees)
    hashes, asked = _hashes(vectors, planes), _hashes(queries, planes)
    order = np.argsort(hashes, axis=0, kind="stable")
    trees_sorted = np.take_along_axis(hashes, order, axis=0)
    begin = np.zeros((len(queries), trees), np.int64)
    end = np.zeros_like(begin)
    waiting = np.arange(len(queries))
    # A tree lists each vector once, so this many matches in one tree hold k others besides the query's own.
    in_order = np.sort(ids)
    needed = k + np.searchsorted(in_order, query_ids, "right") - np.searchsorted(in_order, query_ids)
    for bits in range(BITS, -1, -1):
        low = (asked[waiting] >> (BITS - bits)) << (BITS - bits)
        for t in range(trees):
            begin[waiting, t] = np.searchsorted(trees_sorted[:, t], low[:, t])
            end[waiting, t] = np.searchsorted(trees_sorted[:, t], low[:, t] + (1 << (BITS - bits)))
        matches = (end - begin)[waiting]
        waiting = waiting[(matches.sum(1) < max(enough * len(ids), k * trees / 4)) | (matches.max(1) < needed[waiting])]
        if not len(waiting):
            break
    found = []
    for q in range(len(queries)):
        near = np.zeros(len(ids), bool)
        for t in range(trees):
            near[order[begin[q, t]:end[q, t], t]] = True
        near &= ids != query_ids[q]
        at = np.flatnonzero(near)
        scores = vectors[at] @ queries[q]
        if len(at) > k:
            keep = scores >= np.partition(scores, len(at) - k)[len(at) - k]
            at, scores = at[keep], scores[keep]
        best = np.lexsort((ids[at], -scores))[:k]
        found.append((np.full(len(best), q), ids[at][best], scores[best]))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEAREST, block: int = BLOCK) -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``vectors`` with the largest inner product, nearest first.

    Both have vec_id and embedding (an array of numbers). Returns query_id,
    rank (from 1), vec_id and score; ties go to the smaller vec_id, and a
    query's own id is never among its neighbours. Vectors that are null,
    empty, zero, hold nulls or numbers that are not finite, and those without
    an id take no part. Only vectors as long as the query's are compared.
    Rows that repeat an id and vector count once.
    """
    def usable(df: DataFrame) -> DataFrame:
        values = F.col("embedding").cast("array<double>")
        sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
        return (df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
                .filter(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False))).dropDuplicates())

    def dealt(df: DataFrame, blocks: int) -> DataFrame:
        return df.withColumn("part", F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(blocks)).cast("int"))

    vectors, queries = usable(vectors), usable(queries)
    index_blocks, query_blocks = (max(1, -(-df.count() // block)) for df in (vectors, queries))
    size = F.size("embedding").alias("size")
    # Each block of one side is sent to all blocks of the other.
    index = dealt(vectors, index_blocks).select("*", size, F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("other"))
    asked = dealt(queries, query_blocks).select("*", size, F.explode(F.sequence(F.lit(0), F.lit(index_blocks - 1))).alias("other"))

    def search(own: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(other):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        asking = other["vec_id"].to_numpy()
        q, ids, scores = search_block(own["vec_id"].to_numpy(), np.stack(own["embedding"]), asking, np.stack(other["embedding"]), k)
        return pd.DataFrame({"query_id": asking[q], "vec_id": ids, "score": scores})

    found = (index.groupBy("part", "other", "size").cogroup(asked.groupBy(F.col("other").alias("part"), F.col("part").alias("other"), "size"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)
