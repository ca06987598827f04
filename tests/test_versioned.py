"""Bucketed table versions: a batch rewrites only its buckets, and reads equal a full merge."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tallyhouse.operators.changes import merge_changes
from tallyhouse.operators.versioned import BucketedVersionedTable, VersionedTable
from tallyhouse.plans.cdc import apply_batch, merge_feed
from tallyhouse.streaming.continuous_merge import merge_stream_once

T1 = dt.datetime(2026, 6, 1, 10, 0, 0)
T2 = dt.datetime(2026, 6, 2, 10, 0, 0)
SCHEMA = "c_custkey long, c_name string, c_address string, c_nationkey long, c_phone string, " \
         "c_acctbal decimal(12,2), c_mktsegment string, c_comment string"
CHANGES = SCHEMA.replace("decimal(12,2)", "decimal(15,2)") + \
    ", ingestion_time timestamp_ntz, file_name string, action string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _change(k, name, t, f, action):
    return (k, name, "a", 1, "p", None, "s", "c", t, f, action)


def test_second_batch_rewrites_only_its_buckets(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    target = spark.createDataFrame([(k, f"n{k}", "a", 1, "p", None, "s", "c") for k in range(200)], SCHEMA)
    table = BucketedVersionedTable(spark, os.path.join(root, "t"), ["c_custkey"], buckets=16, base=target)
    first = spark.createDataFrame([_change(1, "one", T1, "f1", "INSERT"), _change(500, "new", T1, "f1", "INSERT")], CHANGES)
    apply_batch("customer", table, first, batch_id=0)
    assert set(table.layout().values()) == {0}
    keys_in_bucket_3 = [r[0] for r in target.filter(table.bucket_of() == 3).select("c_custkey").collect()]
    deletes = [_change(k, None, T2, "f2", "DELETE") for k in keys_in_bucket_3]
    second = spark.createDataFrame([_change(7, "seven", T2, "f2", "INSERT")] + deletes, CHANGES)
    _, message = apply_batch("customer", table, second, batch_id=1)
    layout = table.layout()
    rewritten = {b for b, v in layout.items() if v == 1}
    bucket_of_7 = target.filter("c_custkey = 7").select(table.bucket_of()).first()[0]
    assert rewritten == {bucket_of_7} - {3}
    assert 3 not in layout or bucket_of_7 == 3
    expected = merge_changes(merge_changes(target, first, ["c_custkey"]).merged, second, ["c_custkey"]).merged
    assert _rows(table.read()) == _rows(expected)
    assert message == f"Merged {1 + len(keys_in_bucket_3)} rows."
    # A replay of a committed batch changes nothing.
    apply_batch("customer", table, second, batch_id=1)
    assert table.layout() == layout


def test_later_feeds_and_restarted_streams_merge_into_the_same_store(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    target = spark.createDataFrame([(1, "old", "a", 1, "p", None, "s", "c")], SCHEMA)
    names = lambda df: {r.c_custkey: r.c_name for r in df.collect()}
    first = spark.createDataFrame([_change(1, "first", T1, "f1", "INSERT")], CHANGES)
    second = spark.createDataFrame([_change(1, "second", T2, "f2", "INSERT"), _change(2, "new", T2, "f2", "INSERT")], CHANGES)
    assert names(merge_feed(spark, "customer", target, first, f"{root}/t")) == {1: "first"}
    assert names(merge_feed(spark, "customer", target, second, f"{root}/t")) == {1: "second", 2: "new"}
    assert names(spark.table("raw_customer")) == {1: "second", 2: "new"}
    for n, name in enumerate(["third", "fourth"]):
        change = spark.createDataFrame([_change(3 + n, name, T2, f"f{3 + n}", "INSERT")], CHANGES)
        change.coalesce(1).write.parquet(f"{root}/landing{n}")
        merged = merge_stream_once(spark, "customer", f"{root}/landing{n}", target, f"{root}/t", f"{root}/checkpoint{n}")
    assert names(merged) == {1: "second", 2: "new", 3: "third", 4: "fourth"}


def test_plain_versions_publish_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = VersionedTable(spark, os.path.join(root, "t"))
    df = spark.range(5).withColumn("x", F.col("id") * 2)
    assert table.publish(df, 0, {"n": 5})
    assert not table.publish(spark.range(1), 0)
    assert table.read().count() == 5 and table.manifest(0) == {"n": 5}


def test_consumed_files_clear_pending_changes(spark):
    from tallyhouse.plans.cdc import pending_changes

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    target = spark.createDataFrame([(1, "a", "a", 1, "p", None, "s", "c")], SCHEMA)
    table = BucketedVersionedTable(spark, os.path.join(root, "t"), ["c_custkey"], buckets=4, base=target)
    batch = spark.createDataFrame([_change(1, "x", T1, "f1", "INSERT"), _change(2, "y", T1, "f1", "INSERT")], CHANGES)
    later = spark.createDataFrame([_change(3, "z", T2, "f2", "INSERT")], CHANGES)
    apply_batch("customer", table, batch, batch_id=0)
    feed = batch.unionByName(later)
    consumed = spark.read.parquet(table.consumed_path(0))
    row = pending_changes({"customer": feed}, consumed_files=consumed).first()
    assert (row["pending_rows"], row["pending_files"], row["oldest_pending"]) == (1, 1, T2)


def test_a_clustered_store_is_not_shuffled_by_its_key_and_takes_later_batches(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    target = spark.createDataFrame([(k, f"n{k}", "a", 1, "p", None, "s", "c") for k in [*range(200), 7, None]], SCHEMA)
    first = spark.createDataFrame([_change(1, "one", T1, "f1", "INSERT"), _change(1, "late", T2, "f1", "INSERT"), _change(2, None, T1, "f1", "DELETE"),
                                   _change(None, "none", T1, "f1", "INSERT"), _change(500, "new", T1, "f1", "INSERT")], CHANGES)
    second = spark.createDataFrame([_change(7, "seven", T2, "f2", "INSERT")], CHANGES)
    names = spark.catalog.listTables("staging") if spark.catalog.databaseExists("staging") else []
    merged = merge_feed(spark, "customer", target, first, f"{root}/t", "c_custkey")
    once = merge_changes(target, first, ["c_custkey"]).merged
    assert _rows(merged) == _rows(once)
    per_key = merged.groupBy("c_custkey").count()
    assert "Exchange" not in per_key._jdf.queryExecution().executedPlan().toString()
    assert _rows(per_key) == _rows(once.groupBy("c_custkey").count())
    # A later batch rewrites the bucket of its key only.
    again = merge_feed(spark, "customer", target, second, f"{root}/t", "c_custkey")
    assert _rows(again) == _rows(merge_changes(once, second, ["c_custkey"]).merged)
    table = BucketedVersionedTable(spark, f"{root}/t", ["c_custkey"])
    assert sorted(table.layout().values()).count(1) == 1
    assert [t.name for t in spark.catalog.listTables("staging") if not t.isTemporary] == [t.name for t in names if not t.isTemporary]
