"""Connected components of links between ids, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a few numbers each that one task handles at least, if there are that many.
ROWS_IN_TASK = 20_000


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the cluster's checkpoint folder, so that lost executors cost no recomputation.

    The folder is the one ``spark.checkpoint.dir`` names; where none is set,
    a folder beside the session's warehouse is used.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(df.sparkSession.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")
    return df.checkpoint()


def gathered(df: DataFrame, rows: int) -> DataFrame:
    """``df``, of about so many ``rows``, in no more partitions than they need.

    Searches in many rounds shuffle small tables again and again; without
    this, each of these shuffles would write files for every partition.
    """
    return df.coalesce(max(1, -(-rows // ROWS_IN_TASK)))


def stored(df: DataFrame) -> DataFrame:
    """A table of ids and numbers, checkpointed, in as many partitions as its rows need."""
    saved = checkpointed(df)
    return gathered(saved, saved.count())


def _to_smallest(pairs: DataFrame, rows: int) -> DataFrame:
    """Link every neighbour ``b`` of ``a`` to the smallest id around ``a``; ``a`` itself stands among them.

    The smallest id is found by aggregation and joined back, so that the many
    neighbours of one id need not meet in one task.
    """
    smallest = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return gathered(pairs.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                    .union(smallest.select("a", F.col("low").alias("b"))).filter("a <> b"), rows)


def components(links: DataFrame) -> DataFrame:
    """For links (a, b): every id that has a link to another, with the smallest id it is connected to.

    Links may come in either direction, repeated, or from an id to itself;
    those with a null are ignored. An empty table gives an empty result.
    """
    edges = checkpointed(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        before, rows = state, 2 * state[0]
        edges = gathered(edges, rows)
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = gathered(both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")), rows).distinct()
        edges = checkpointed(_to_smallest(gathered(large, rows), rows).distinct())
