"""Continuous loading of newly staged CSV files into an entity's landing table.

The entity's stage folder is watched as a file stream; the stream's checkpoint
records which files were loaded, so a restart loads no file twice. Each
micro-batch parses whole files (see ``sources.stage``), stamps the rows with
their file name and one load time, appends good rows to the landing table as
a new ``load_id=<batch>`` folder and writes rejected rows, with file name,
line number and reason, to a quarantine folder. Each folder is written hidden
and renamed into place, so a load folder that exists is complete and a
replayed batch whose folder exists is skipped: replays add nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.sources.schemas import ENTITY_TABLES, RAW_SCHEMAS, WIDE_MONEY, MONEY
from tallyhouse.sources.stage import parse_staged, qualified
from tallyhouse.workspace import commit_folder, path_exists


def staged_schema(entity: str) -> T.StructType:
    """The entity's raw columns with money widened to decimal(15,2), as in landing feeds."""
    return T.StructType([
        T.StructField(f.name, WIDE_MONEY if f.dataType == MONEY else f.dataType, True)
        for f in RAW_SCHEMAS[ENTITY_TABLES[entity]].fields
    ])


def load_batch(files: DataFrame, stage_uri: str, entity: str, landing_dir: str, quarantine_dir: str,
               load_id: str, loaded_at: _dt.datetime, action: str | None = None,
               stagger_files: bool = False) -> bool:
    """Parse one batch of whole files and append it to landing and quarantine; False if already loaded.

    All rows of the batch share the load time ``loaded_at``, unless
    ``stagger_files``: then the files, in file-name order, are stamped one
    millisecond apart from ``loaded_at`` on, so each file is later than the one
    before it.
    """
    spark = files.sparkSession
    folder = f"{landing_dir.rstrip('/')}/load_id={load_id}"
    if path_exists(spark, folder):
        return False
    schema = staged_schema(entity)
    parsed = parse_staged(files, stage_uri, schema).persist()
    try:
        at = F.lit(loaded_at).cast("timestamp_ntz")
        if stagger_files:
            # One row per file of the batch: the window orders file names only.
            order = parsed.select("file_name").distinct().withColumn(
                "_file_seq", F.row_number().over(Window.orderBy("file_name")) - 1
            )
            parsed = parsed.join(F.broadcast(order), "file_name")
            at = F.timestamp_add("MILLISECOND", F.col("_file_seq"), at)
        good = parsed.filter(F.col("reject_reason").isNull()).select(
            *schema.fieldNames(), "file_name", "line_no", at.alias("ingestion_time"),
            *([F.lit(action).alias("action")] if action else []),
        )
        bad = parsed.filter(F.col("reject_reason").isNotNull()).select(
            "file_name", "line_no", "reject_reason", at.alias("ingestion_time")
        )
        commit_folder(spark, f"{quarantine_dir.rstrip('/')}/load_id={load_id}",
                      lambda staging: bad.write.parquet(staging))
        commit_folder(spark, folder, lambda staging: good.write.parquet(staging))
    finally:
        parsed.unpersist()
    return True


def start_ingest(spark: SparkSession, stage_dir: str, entity: str, landing_dir: str, quarantine_dir: str,
                 checkpoint: str, trigger: dict | None = None, action: str | None = None,
                 not_before: _dt.datetime | None = None, stagger_files: bool = False):
    """Start the file stream of ``stage_dir/<entity>`` into the landing table; returns the query.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; the default runs
    once over every file not yet loaded (``availableNow``).
    """
    stage_uri = qualified(spark, stage_dir)
    files = (
        spark.readStream.option("recursiveFileLookup", "true")
        .text(f"{stage_dir.rstrip('/')}/{entity}", wholetext=True)
        .select("value", F.col("_metadata.file_path").alias("file_path"))
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        loaded_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        if not_before is not None and loaded_at <= not_before:
            loaded_at = not_before + _dt.timedelta(milliseconds=1)
        load_batch(batch, stage_uri, entity, landing_dir, quarantine_dir, f"ingest-{batch_id:06d}",
                   loaded_at, action, stagger_files)

    return (
        files.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def ingest_files(spark: SparkSession, stage_dir: str, entity: str, landing_dir: str, quarantine_dir: str,
                 checkpoint: str, action: str | None = None, not_before: _dt.datetime | None = None,
                 stagger_files: bool = False) -> DataFrame:
    """Load every staged file not yet loaded, wait for it, and return the landing table.

    ``not_before`` keeps load times after existing landing rows.
    """
    query = start_ingest(spark, stage_dir, entity, landing_dir, quarantine_dir, checkpoint, action=action,
                         not_before=not_before, stagger_files=stagger_files)
    query.awaitTermination()
    return read_landing(spark, landing_dir, entity, action=action is not None)


def read_landing(spark: SparkSession, landing_dir: str, entity: str, action: bool = False) -> DataFrame:
    cols = staged_schema(entity).fieldNames() + ["file_name", "line_no", "ingestion_time"]
    if action:
        cols.append("action")
    if not path_exists(spark, landing_dir):
        schema = T.StructType(staged_schema(entity).fields + [
            T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
            T.StructField("ingestion_time", T.TimestampNTZType()),
        ] + ([T.StructField("action", T.StringType())] if action else []))
        return spark.createDataFrame([], schema)
    return spark.read.parquet(landing_dir).select(*cols)
