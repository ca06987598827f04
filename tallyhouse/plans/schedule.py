"""Merges that run by the clock: every five minutes each entity takes what arrived since the last run.

One run merges one batch into the table that the runs before it left; runs that
are due together share one pass over the table. The log is read from the
table's versions, so it holds exactly what was published, also after a stop.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.versioned import BucketedVersionedTable
from tallyhouse.plans.cdc import ENTITIES, apply_batch, entity_table
from tallyhouse.sources.schemas import ENTITY_TABLES
from tallyhouse.sources.tables import Sources
from tallyhouse.workspace import new_run_dir, save_table

MINUTES = 5
SOURCE = "schedule"
START = _dt.datetime(1970, 1, 1)
LOG = ("entity string, run_time timestamp_ntz, changes_consumed bigint, rows_inserted bigint, rows_updated bigint, "
       "rows_deleted bigint, target_rows bigint")


def mark_of(time: Column, minutes: int = MINUTES) -> Column:
    """The number of the first clock mark at or after ``time``, counted from 1970."""
    step = minutes * 60_000_000
    micros = F.timestamp_diff("MICROSECOND", F.lit(START).cast("timestamp_ntz"), time)
    return F.floor((micros + F.lit(step - 1)) / F.lit(step)).cast("bigint")


def time_of(mark: int, minutes: int = MINUTES) -> _dt.datetime:
    return START + mark * _dt.timedelta(minutes=minutes)


def run_merges(entity: str, table: BucketedVersionedTable, feed: DataFrame, minutes: int = MINUTES) -> None:
    """Merge ``feed`` into ``table``, one run per clock mark that has changes, oldest first.

    All runs that are due are merged in one pass over the table, with the rows
    and counts of merging one after another. Runs that were finished before are
    skipped. Changes without a load time belong to no run.
    """
    latest = table.latest_version()
    done = table.manifest(latest)["batches"].get(SOURCE, [-1])[0] if latest is not None else -1
    due = feed.withColumn("_run", mark_of(F.col("ingestion_time"), minutes)).filter(F.col("_run") > done)
    last = due.agg(F.max("_run")).first()[0]
    if last is not None:
        apply_batch(entity, table, due, last, SOURCE, run_col="_run")


def run_log(entity: str, table: BucketedVersionedTable, minutes: int = MINUTES) -> list[tuple]:
    """One row per finished run: what it consumed and changed, and how many rows it left."""
    rows, size = [], table.base.count()
    for version in table.versions():
        made = table.manifest(version)
        mark, latest = made["batches"].get(SOURCE, (None, None))
        # A version without a list of runs was made by one.
        only = [mark, made["changes_consumed"], made["rows_inserted"], made["rows_updated"], made["rows_deleted"]]
        for run, consumed, inserted, updated, deleted in made.get("runs", [only]):
            size += inserted - deleted
            if latest == version:
                rows.append((entity, time_of(run, minutes), consumed, inserted, updated, deleted, size))
    return rows


def scheduled_merge_runs(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Run all due merges of the three feeds into the tables under ``store``; the log of all runs so far.

    The merged tables are at ``<store>/<table>`` and in the session's views of
    these names; the log is stored as table ``merge_runs``.
    """
    src = Sources(spark, root)
    rows = []
    for entity in ENTITIES:
        name = ENTITY_TABLES[entity]
        table = entity_table(spark, entity, f"{store}/{name}", src[name])
        run_merges(entity, table, src[f"landing_{entity}"])
        table.repoint(name)
        rows += run_log(entity, table)
    return save_table(spark.createDataFrame(rows, LOG), "merge_runs")


def scheduled_merge_runs_job(spark: SparkSession, root: str) -> DataFrame:
    return scheduled_merge_runs(spark, root, new_run_dir(spark, "scheduled_merges"))
