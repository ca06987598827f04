"""A training corpus from raw documents: five stages, each written as Parquet and read by the next.

Every stage takes (spark, docs, root): the documents that the stage before it
kept, with the columns of ``<root>/documents.parquet``, and the folder of the
other tables. All but the last return documents with the same columns; the
last returns the packed training windows, piece by piece.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import mixing, near_duplicates, packing, passages, toxicity
from tallyhouse.llm.jobs import DOMAIN_WEIGHTS, read
from tallyhouse.workspace import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a classifier trained on the labels does not reject."""
    return toxicity.remove_toxic(docs, read(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_duplicates.keep_one_per_class(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without passages that stand in an earlier one."""
    kept = passages.remove_repeated_passages(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents taken as often as it needs for each language to reach its share of all tokens."""
    rated = mixing.rates(docs, docs.select("doc_id", F.col("lang").alias("domain")), DOMAIN_WEIGHTS)
    return mixing.take(docs, rated)


def pack_windows(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids in windows of 1,024."""
    return packing.pack(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("mixing", mix_languages),
    ("packing", pack_windows),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``; each result is kept in the cluster's shared folder."""
    folder = new_run_dir(spark, "corpus")
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
