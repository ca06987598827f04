"""Continuous merges: a landing feed consumed as a stream and merged batch by batch.

Each non-empty micro-batch is merged into the latest committed version of the
target and published as the next version: only the hash
buckets holding the batch's keys are rewritten, and the manifest records the
merge counts, the bucket layout and, beside it, the batch's source files
(which marks them consumed). A replayed batch is known by its stream and number and is skipped, and
the stream's checkpoint resumes after a stop without losing or re-merging
changes. A micro-batch holds whole files, since each landing load is its own
folder of files.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.versioned import BucketedVersionedTable
from tallyhouse.plans.cdc import apply_batch, entity_table
from tallyhouse.sources.schemas import ENTITY_TABLES, landing_schema
from tallyhouse.workspace import read_text

FIVE_MINUTES = {"processingTime": "5 minutes"}
ONCE = {"availableNow": True}


def change_stream(spark: SparkSession, entity: str, landing_dir: str,
                  max_files_per_trigger: int | None = None, initial_rows: bool = True) -> DataFrame:
    """The entity's landing feed as a stream of change rows, oldest files first.

    Each load folder's files arrive whole; the consuming query's checkpoint
    records how far the stream has been read. With ``initial_rows=False``
    the rows of files already present when the stream is created are hidden,
    by their files' modification time.
    """
    reader = spark.readStream.schema(landing_schema(entity))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(landing_dir)
    if not initial_rows:
        created = _dt.datetime.now(_dt.timezone.utc)
        stream = stream.filter(F.col("_metadata.file_modification_time") > F.lit(created))
    return stream.select(*landing_schema(entity).fieldNames())


def start_continuous_merge(spark: SparkSession, entity: str, landing_dir: str, table: BucketedVersionedTable,
                           checkpoint: str, trigger: dict | None = None,
                           max_files_per_trigger: int | None = None):
    """Start merging the landing stream into ``table``; every five minutes by default."""
    stream = change_stream(spark, entity, landing_dir, max_files_per_trigger)
    view = ENTITY_TABLES[entity]

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # A new checkpoint numbers its batches from 0 again, under an id of its own.
        stream_id = json.loads(read_text(spark, f"{checkpoint}/metadata"))["id"]
        apply_batch(entity, table, batch, batch_id, source=stream_id, view=view)

    return (
        stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or FIVE_MINUTES))
        .start()
    )


def merge_stream_once(spark: SparkSession, entity: str, landing_dir: str, target: DataFrame, store: str,
                      checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge every landing file not yet merged (trigger once), then return the target's latest version."""
    table = entity_table(spark, entity, store, target)
    query = start_continuous_merge(spark, entity, landing_dir, table, checkpoint, trigger=ONCE,
                                   max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return table.read()
