"""Merges by the clock, against merging batch after batch by hand."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from tallyhouse.operators.changes import merge_changes, summarize_counts
from tallyhouse.plans.cdc import entity_table, merge_feed
from tallyhouse.plans.schedule import run_log, run_merges

SCHEMA = ("c_custkey long, c_name string, c_address string, c_nationkey long, c_phone string, c_acctbal decimal(12,2), "
          "c_mktsegment string, c_comment string")
CHANGES = SCHEMA.replace("(12,2)", "(15,2)") + ", ingestion_time timestamp_ntz, file_name string, action string"


def _row(key, name):
    return (key, name, None, None, None, None, None, None)


def _change(key, name, minute, action="INSERT", second=0):
    return (*_row(key, name), dt.datetime(2026, 6, 1, 10, minute, second), f"f{minute}.{second}", action)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_each_run_continues_from_the_last_and_repeats_nothing(spark):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    target = spark.createDataFrame([_row(k, "old") for k in (1, 1, 2, 3)], SCHEMA)
    runs = {  # by clock mark
        (10, 5): [_change(1, "a", 0, second=1), _change(None, "null key", 3), _change(9, "new", 5)],
        (10, 10): [_change(2, None, 5, "DELETE", second=1), _change(9, None, 10, "DELETE")],
        (10, 25): [_change(2, "back", 21), _change(None, "null key", 22), _change(8, None, 22, "DELETE")],
    }
    feed = spark.createDataFrame([c for batch in runs.values() for c in batch], CHANGES)
    expected, log = target, []
    for (hour, minute), batch in runs.items():
        merged = merge_changes(expected, spark.createDataFrame(batch, CHANGES), ["c_custkey"])
        counts = summarize_counts(merged.counts).first()
        expected = merged.merged
        log.append(("customer", dt.datetime(2026, 6, 1, hour, minute), len(batch), *counts[:3], expected.count()))
    # A first session stops after the second run; another goes on, and a third finds nothing to do.
    for part in (feed.filter("ingestion_time <= '2026-06-01 10:10:00'"), feed, feed):
        table = entity_table(spark, "customer", os.path.join(store, "t"), target)
        run_merges("customer", table, part)
    assert run_log("customer", table) == log
    assert _rows(table.read()) == _rows(expected)


def test_a_feed_merged_again_changes_nothing(spark):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    target = spark.createDataFrame([_row(1, "old"), _row(None, "x")], SCHEMA)
    feed = spark.createDataFrame([_change(1, "a", 1), _change(None, "null key", 2)], CHANGES)
    later = feed.union(spark.createDataFrame([_change(None, "another", 3)], CHANGES))
    sizes = [merge_feed(spark, "customer", target, f, f"{store}/t").count() for f in (feed, feed, feed, later, later)]
    assert sizes == [3, 3, 3, 4, 4]


def test_runs_that_are_due_together_make_one_version(spark):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rng = random.Random(3)
    target = spark.createDataFrame([_row(k, "old") for k in (0, 0, 1, 1, 2, 3, None)], SCHEMA)
    runs = {minute: [_change(rng.choice([None, *range(6)]), f"n{minute}.{s}", minute, rng.choice(["INSERT", "DELETE"]), s) for s in range(1, 5)]
            for minute in (0, 5, 10, 15)}
    expected, log = target, []
    for minute, batch in runs.items():
        merged = merge_changes(expected, spark.createDataFrame(batch, CHANGES), ["c_custkey"])
        counts = summarize_counts(merged.counts).first()
        expected = spark.createDataFrame(merged.merged.collect(), SCHEMA)
        log.append(("customer", dt.datetime(2026, 6, 1, 10, minute + 5), len(batch), *counts[:3], expected.count()))
    table = entity_table(spark, "customer", os.path.join(store, "t"), target)
    run_merges("customer", table, spark.createDataFrame([c for batch in runs.values() for c in batch], CHANGES))
    assert table.versions() == [0]
    assert run_log("customer", table) == log
    assert _rows(table.read()) == _rows(expected)
