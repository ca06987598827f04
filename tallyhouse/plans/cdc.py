"""Change data capture for orders, customers and line items.

Each landing feed holds one row per change (INSERT or DELETE) with its load
time and source file. A merge deduplicates the batch to one winner per key and
applies it to the entity's current table, then publishes the result as a new
table version. The target keeps no timestamps, so a later batch always wins,
even when it carries an older change.

* orders: INSERT only, deletes are ignored;
* customer: newest change per customer key, deletes remove;
* lineitem: as customer, on (order key, line number).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.changes import (
    DELETE, INSERT, MergeOutcome, latest_per_key, merge_changes, merge_message, run_counts, summarize_counts,
)
from tallyhouse.operators.versioned import BucketedVersionedTable
from tallyhouse.sources.schemas import ENTITY_KEYS, ENTITY_TABLES, RAW_SCHEMAS
from tallyhouse.sources.tables import Sources, conform
from tallyhouse.workspace import commit_folder, new_run_dir, run_id

ENTITIES = ["orders", "customer", "lineitem"]
DELETES = {"orders": False, "customer": True, "lineitem": True}
NO_CHANGES = "No changes detected in stream."


def merge_entity(entity: str, target: DataFrame, changes: DataFrame, **kwargs) -> MergeOutcome:
    """Merge a batch of an entity's changes into its current table by the entity's rule."""
    return merge_changes(target, changes, ENTITY_KEYS[entity], deletes=DELETES[entity], **kwargs)


def merge_orders(target: DataFrame, changes: DataFrame) -> MergeOutcome:
    return merge_entity("orders", target, changes)


def merge_customer(target: DataFrame, changes: DataFrame) -> MergeOutcome:
    return merge_entity("customer", target, changes)


def merge_lineitem(target: DataFrame, changes: DataFrame) -> MergeOutcome:
    return merge_entity("lineitem", target, changes)


def run_list(entity: str, target: DataFrame, changes: DataFrame, winners: DataFrame, run_col: str) -> list[list[int]]:
    """Per run, in order: its number, the changes it consumes and the target rows it inserts, updates and deletes."""
    consumed = changes.groupBy(run_col).agg(F.count("*").alias("consumed"))
    counts = run_counts(target, winners, ENTITY_KEYS[entity], run_col)
    # One row per run, however many changes there are.
    return sorted([int(n or 0) for n in row] for row in consumed.join(counts, run_col, "left").select(
        run_col, "consumed", "rows_inserted", "rows_updated", "rows_deleted").collect())


def apply_batch(entity: str, table: BucketedVersionedTable, changes: DataFrame, batch_id: int, source: str = "feed",
                view: str | None = None, run_col: str | None = None) -> tuple[DataFrame, str]:
    """Merge ``changes`` into the table's latest version and publish the result as the next one.

    A batch is known by its ``source`` and its number there, which rises from
    batch to batch. One that was merged before (a replay) is skipped; sources
    number their batches independently, so feeds and restarted streams can
    merge into one store. Only the hash buckets holding the batch's keys are
    read and rewritten (all of them for the first version, built from the base
    table). The manifest records the merge counts, gathered while the rows are
    written, and the last batch of each source; the batch's files are listed
    inside the version, marking those changes consumed in the same commit.
    With ``run_col`` the batch holds successive runs, numbered there, that are
    merged in one pass; the manifest then lists each run's counts as ``runs``.
    Returns the current table and the merge message, and points ``view`` at
    the table. Raises if another merge published the same version meanwhile.
    """
    latest = table.latest_version()
    done = table.manifest(latest).get("batches", {}) if latest is not None else {}

    def current(message: str) -> tuple[DataFrame, str]:
        rows = table.read()
        if view:
            rows.createOrReplaceTempView(view)
        return rows, message

    if source in done and done[source][0] >= batch_id:
        return current(table.manifest(done[source][1]).get("message", ""))
    version = 0 if latest is None else latest + 1
    changes = changes.persist()
    summary: dict = {}
    try:
        consumed = changes.count()
        if consumed == 0:
            return current(NO_CHANGES)
        if latest is None:
            touched = list(range(table.buckets))
        else:
            # At most ``table.buckets`` small integers reach the driver.
            touched = [r[0] for r in changes.select(table.bucket_of().alias("b")).distinct().collect()]
        target = table.read_buckets(touched)
        outcome = merge_entity(entity, target, changes, persist_winners=table.cluster_by is None, run_col=run_col,
                               place=table.cluster_by or table.bucket_of())
        runs = {} if run_col is None else {"runs": run_list(entity, target, changes, outcome.winners, run_col)}

        def manifest() -> dict:
            counts = outcome.observed_counts()
            summary["message"] = f"Merged {counts['rows_merged']} rows."
            return {"entity": entity, "version": version, "changes_consumed": consumed, "bucket_count": table.buckets,
                    "cluster_by": table.cluster_by, "message": summary["message"], **counts, **runs,
                    "batches": {**done, source: [batch_id, version]}}

        published = table.publish_buckets(outcome.merged, version, touched, manifest,
                                          extras={"consumed_files": changes.select("file_name").distinct()})
        outcome.winners.unpersist()
    finally:
        changes.unpersist()
    if not published:
        raise RuntimeError(f"another merge published version {version} of {table.root}; merge this batch again")
    return current(summary["message"])


# Rows of a merge target per hash bucket, and the most buckets a table is cut into.
BUCKET_ROWS = 1_000_000
MOST_BUCKETS = 1 << 14


def entity_table(spark: SparkSession, entity: str, store: str, target: DataFrame,
                 buckets: int | None = None, cluster_by: str | None = None) -> BucketedVersionedTable:
    """The entity's merge target under ``store``, starting from ``target``.

    A new table gets as many buckets as its rows need, so that a batch of
    scattered keys rewrites a small part of a large table and a small table
    stays in few files. With ``cluster_by`` it gets one for each shuffle
    partition, so that joins by that key read it without a shuffle. An existing
    table keeps its number and its clustering.
    """
    base = conform(target, RAW_SCHEMAS[ENTITY_TABLES[entity]])
    table = BucketedVersionedTable(spark, store, ENTITY_KEYS[entity], base=base)
    latest = table.latest_version()
    if latest is None:
        table.cluster_by = cluster_by
        known = buckets or (int(spark.conf.get("spark.sql.shuffle.partitions")) if cluster_by else None)
    else:
        manifest = table.manifest(latest)
        table.cluster_by, known = manifest.get("cluster_by"), manifest.get("bucket_count")
    table.buckets = known or min(MOST_BUCKETS, 1 + base.count() // BUCKET_ROWS)
    return table


def not_merged(table: BucketedVersionedTable, feed: DataFrame) -> DataFrame:
    """The changes of files that no earlier merge into ``table`` has consumed."""
    merged = [table.consumed_path(v) for v in table.versions()]
    if not merged:
        return feed
    done = table.spark.read.parquet(*merged).select(F.col("file_name").alias("_done")).distinct()
    return feed.join(done, F.col("file_name").eqNullSafe(F.col("_done")), "left_anti")


def merge_feed(spark: SparkSession, entity: str, target: DataFrame, feed: DataFrame,
               store: str, cluster_by: str | None = None) -> DataFrame:
    """Merge a feed's new files as one batch into what ``store`` holds, at first ``target``.

    Files merged into the store before are left out, so merging a feed again
    changes nothing, its NULL keys included. A new store is laid out by
    ``cluster_by``, if given (see ``entity_table``).
    """
    table = entity_table(spark, entity, store, target, cluster_by=cluster_by)
    merged, _ = apply_batch(entity, table, not_merged(table, feed), batch_id=0, source=run_id(), view=ENTITY_TABLES[entity])
    return merged


def merge_summary(entity: str, target: DataFrame, feed: DataFrame) -> DataFrame:
    """Counts of one whole-feed merge: consumed, winners, inserted, updated, deleted, merged."""
    outcome = merge_entity(entity, target, feed)
    counts = summarize_counts(outcome.counts)
    consumed = feed.agg(F.count(F.lit(1))).scalar()
    winners = outcome.winners.agg(F.count(F.lit(1))).scalar()
    return counts.select(
        F.lit(entity).alias("entity"), consumed.alias("changes_consumed"), winners.alias("winners"),
        "rows_inserted", "rows_updated", "rows_deleted", "rows_merged",
        merge_message(consumed, F.col("rows_merged")).alias("message"),
    )


def feed_key_null(entity: str) -> F.Column:
    keys = ENTITY_KEYS[entity]
    cond = F.col(keys[0]).isNull()
    for k in keys[1:]:
        cond = cond | F.col(k).isNull()
    return cond


def pending_changes(feeds: dict[str, DataFrame], consumed_through: str | None = None,
                    consumed_files: DataFrame | None = None) -> DataFrame:
    """Unconsumed changes per feed, without consuming them.

    A change is consumed when its load time is before ``consumed_through``, or
    when its file is listed in ``consumed_files`` (column ``file_name``), as
    written beside each published merge version.
    """
    parts = []
    for feed, df in feeds.items():
        pending = df
        if consumed_through is not None:
            at = _dt.datetime.fromisoformat(consumed_through)
            pending = pending.filter(F.col("ingestion_time") >= F.lit(at).cast("timestamp_ntz"))
        if consumed_files is not None:
            pending = pending.join(consumed_files.select("file_name").distinct(), "file_name", "left_anti")
        parts.append(pending.agg(
            F.count(F.lit(1)).alias("pending_rows"),
            F.countDistinct("file_name").alias("pending_files"),
            F.min("ingestion_time").alias("oldest_pending"),
            F.max("ingestion_time").alias("newest_pending"),
        ).select(F.lit(feed).alias("feed"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LATE_MINUTES = 1440


def produced_at(entity: str) -> F.Column:
    """The production time written in a landing file name after ``<entity>_``."""
    text = F.regexp_extract(F.col("file_name"), rf"(?:^|/){entity}_([0-9]{{8}}T[0-9]{{6}})", 1)
    return F.when(text != "", F.try_to_timestamp(text, F.lit("yyyyMMdd'T'HHmmss"))).cast("timestamp_ntz")


def landing_load_audit(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per loaded file: rows by action, NULL keys, load time and delay from production."""
    parts = []
    for feed, df in feeds.items():
        per_file = df.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("action") == "INSERT").alias("insert_rows"),
            F.count_if(F.col("action") == "DELETE").alias("delete_rows"),
            F.count_if(feed_key_null(feed)).alias("null_key_rows"),
            F.max("ingestion_time").alias("ingestion_time"),
        ).withColumn("produced_at", produced_at(feed))
        micros = F.timestamp_diff("MICROSECOND", F.col("produced_at"), F.col("ingestion_time"))
        delay = F.floor(micros / F.lit(60_000_000)).cast("bigint")
        parts.append(per_file.select(
            F.lit(feed).alias("feed"), "file_name", "rows", "insert_rows", "delete_rows",
            "null_key_rows", "ingestion_time", "produced_at", delay.alias("delay_minutes"),
            (delay > LATE_MINUTES).alias("is_late"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def landing_replayed_rows(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per file, rows delivered more than once: distinct repeated rows and surplus rows."""
    parts = []
    for feed, df in feeds.items():
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
        parts.append(copies.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("distinct_rows"),
            F.sum(F.col("_n") - 1).cast("bigint").alias("extra_rows"),
        ).select(F.lit(feed).alias("feed"), "file_name", "distinct_rows", "extra_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_change_log(entity: str, target: DataFrame, feed: DataFrame) -> DataFrame:
    """The effect of merging ``feed`` into ``target`` as DELETE and INSERT rows.

    Every row that a change replaces or removes counts -1, every row it writes
    +1. What is left per distinct row is the difference of the two tables, so
    both inputs are read once and rows that keep their values cancel out.
    """
    keys, cols = ENTITY_KEYS[entity], target.columns
    changes = feed if DELETES[entity] else feed.filter(F.col("action") == INSERT)
    won = latest_per_key(changes, keys)
    new = F.struct(*[F.col(c).cast(target.schema[c].dataType).alias(c) for c in cols])
    winners = won.select(*[F.col(k).alias(f"_{k}") for k in keys], new.alias("_new"), F.col("action").alias("_action"))
    old = target.select(*keys, F.struct(*cols).alias("_old"))
    joined = old.join(winners, [old[k] == winners[f"_{k}"] for k in keys], "right")
    counted = joined.select(F.explode(F.array(
        F.struct(F.col("_old").alias("row"), F.when(F.col("_old").isNotNull(), -1).otherwise(0).alias("n")),
        F.struct(F.col("_new").alias("row"), F.when(F.col("_action") == INSERT, 1).otherwise(0).alias("n")))).alias("c")).filter("c.n <> 0")
    left = counted.groupBy("c.row").agg(F.sum("c.n").alias("n")).filter("n <> 0")
    return left.select("row", F.when(F.col("n") < 0, DELETE).otherwise(INSERT).alias("action"),
                       F.explode(F.sequence(F.lit(1), F.abs("n")))).select("row.*", "action")


LABEL = "manual_test_batch_"
BACKFILL_AT = "2026-07-01 00:00:00"


def append_batch(df: DataFrame, landing_root: str, label: str = LABEL, at: str = BACKFILL_AT,
                 limit: int | None = None) -> DataFrame:
    """Append ``df``'s rows to a landing table as one labelled INSERT batch loaded at ``at``.

    The batch is its own load folder, ``load_id=<label><time>``, beside earlier
    loads, so a change stream sees each row once; a batch already written for
    the same label and time is not written again. Returns the batch's rows.
    """
    spark = df.sparkSession
    t = _dt.datetime.fromisoformat(at)
    stamp = t.strftime("%Y-%m-%d %H:%M:%S.") + f"{t.microsecond // 1000:03d}"
    folder = f"{landing_root.rstrip('/')}/load_id={label}{t.strftime('%Y%m%dT%H%M%S%f')}"
    rows = df.limit(limit) if limit is not None else df
    batch = rows.select(
        *[F.col(c).cast("decimal(15,2)").alias(c) if str(rows.schema[c].dataType) == "DecimalType(12,2)" else F.col(c)
          for c in rows.columns],
        F.lit(t).cast("timestamp_ntz").alias("ingestion_time"),
        F.lit(label + stamp).alias("file_name"),
        F.lit("INSERT").alias("action"),
    )
    commit_folder(spark, folder, lambda staging: batch.write.parquet(staging))
    return spark.read.parquet(folder)


# Jobs over the tables in ``root``. Merges publish their versions in a fresh run folder.

def _feed(src: Sources, entity: str) -> DataFrame:
    return src[f"landing_{entity}"]


def _merge_job(entity: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        src = Sources(spark, root)
        store = new_run_dir(spark, f"merge_{entity}") + "/" + ENTITY_TABLES[entity]
        return merge_feed(spark, entity, src[ENTITY_TABLES[entity]], _feed(src, entity), store)

    job.__name__ = f"merge_{entity}_changes"
    job.__doc__ = f"Merge the whole {entity} landing feed into its raw table as one batch."
    return job


merge_orders_changes_job = _merge_job("orders")
merge_customer_changes_job = _merge_job("customer")
merge_lineitem_changes_job = _merge_job("lineitem")


def merge_summary_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    parts = [merge_summary(e, src[ENTITY_TABLES[e]], _feed(src, e)) for e in ENTITIES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def latest_change_per_key_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_per_key(Sources(spark, root)["landing_customer"], ENTITY_KEYS["customer"])


def customer_change_log_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return merge_change_log("customer", src["raw_customer"], src["landing_customer"])


PENDING_CONSUMED_THROUGH = "2026-06-08 00:00:00"


def pending_changes_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return pending_changes({e: _feed(src, e) for e in ENTITIES}, consumed_through=PENDING_CONSUMED_THROUGH)


def landing_load_audit_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return landing_load_audit({e: _feed(src, e) for e in ENTITIES})


def landing_replayed_rows_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return landing_replayed_rows({e: _feed(src, e) for e in ENTITIES})


def backfill_landing_batch_job(spark: SparkSession, root: str) -> DataFrame:
    """Append all of raw_orders to a fresh orders landing folder as one backfill batch."""
    landing = new_run_dir(spark, "backfill") + "/landing_orders"
    return append_batch(Sources(spark, root)["raw_orders"], landing)
