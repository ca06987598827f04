"""Merges on hand-built targets and change batches, covering every case of the merge rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.changes import latest_per_key, merge_changes, summarize_counts, table_changes

T1 = dt.datetime(2026, 6, 1, 10, 0, 0)
T2 = dt.datetime(2026, 6, 2, 10, 0, 0)

TARGET_SCHEMA = "k long, v string"
CHANGE_SCHEMA = "k long, v string, ingestion_time timestamp_ntz, file_name string, action string"


def _target(spark, rows):
    return spark.createDataFrame(rows, TARGET_SCHEMA)


def _changes(spark, rows):
    return spark.createDataFrame(rows, CHANGE_SCHEMA)


CASES = [
    # name, target rows, changes, expected with deletes, expected without deletes
    ("untouched", [(1, "x")], [], [(1, "x")], [(1, "x")]),
    ("insert new", [], [(2, "a", T1, "f1", "INSERT")], [(2, "a")], [(2, "a")]),
    ("newest wins", [(1, "x")], [(1, "a", T1, "f1", "INSERT"), (1, "b", T2, "f2", "INSERT")], [(1, "b")], [(1, "b")]),
    ("null field", [(1, "x")], [(1, None, T1, "f1", "INSERT")], [(1, None)], [(1, None)]),
    ("delete", [(1, "x")], [(1, None, T1, "f1", "DELETE")], [], [(1, "x")]),
    ("delete unknown", [], [(5, None, T1, "f1", "DELETE")], [], []),
    ("insert then delete", [(1, "x")], [(1, "a", T1, "f1", "INSERT"), (1, None, T2, "f2", "DELETE")], [], [(1, "a")]),
    ("tie insert first", [(1, "x")], [(1, None, T1, "f1", "DELETE"), (1, "a", T1, "f1", "INSERT")], [(1, "a")], [(1, "a")]),
    ("tie file name", [(1, "x")], [(1, "a", T1, "f1", "INSERT"), (1, "b", T1, "f2", "INSERT")], [(1, "b")], [(1, "b")]),
    ("repeated target key", [(1, "x"), (1, "y")], [(1, "a", T1, "f1", "INSERT")], [(1, "a"), (1, "a")], [(1, "a"), (1, "a")]),
    ("null key inserted once", [(None, "t")], [(None, "a", T1, "f1", "INSERT"), (None, "b", T2, "f1", "INSERT")],
     [(None, "t"), (None, "b")], [(None, "t"), (None, "b")]),
    ("exact replay", [(1, "x")], [(1, "a", T1, "f1", "INSERT"), (1, "a", T1, "f1", "INSERT")], [(1, "a")], [(1, "a")]),
]


@pytest.mark.parametrize("broadcast", [True, False])
@pytest.mark.parametrize("name,target,changes,with_deletes,without_deletes", CASES, ids=[c[0] for c in CASES])
def test_merge_cases(spark, broadcast, name, target, changes, with_deletes, without_deletes):
    limit = 1 << 40 if broadcast else None
    for deletes, expected in ((True, with_deletes), (False, without_deletes)):
        out = merge_changes(_target(spark, target), _changes(spark, changes), ["k"], deletes=deletes,
                            broadcast_limit_bytes=limit)
        got = sorted((tuple(r) for r in out.merged.collect()), key=repr)
        assert got == sorted(expected, key=repr), (name, deletes)


@pytest.mark.parametrize("name,target,changes,with_deletes,without_deletes", CASES, ids=[c[0] for c in CASES])
def test_merge_cases_in_place(spark, name, target, changes, with_deletes, without_deletes):
    for deletes, expected in ((True, with_deletes), (False, without_deletes)):
        args = _target(spark, target), _changes(spark, changes), ["k"], deletes
        out = merge_changes(*args, place=F.pmod(F.xxhash64("k"), F.lit(4)))
        assert sorted((tuple(r) for r in out.merged.collect()), key=repr) == sorted(expected, key=repr), (name, deletes)
        assert summarize_counts(out.counts).first() == summarize_counts(merge_changes(*args).counts).first()


def test_merge_replay_changes_nothing(spark):
    target = _target(spark, [(1, "x"), (2, "y"), (3, "z")])
    changes = _changes(spark, [(1, "a", T1, "f1", "INSERT"), (2, None, T1, "f1", "DELETE"), (4, "d", T2, "f2", "INSERT")])
    once = merge_changes(target, changes, ["k"]).merged
    twice = merge_changes(once, changes, ["k"]).merged
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_merge_counts(spark):
    target = _target(spark, [(1, "x"), (1, "x2"), (2, "y"), (3, "z")])
    changes = _changes(spark, [(1, "a", T1, "f1", "INSERT"), (2, None, T1, "f1", "DELETE"),
                                (4, "d", T2, "f2", "INSERT"), (5, None, T2, "f2", "DELETE")])
    counts = summarize_counts(merge_changes(target, changes, ["k"]).counts).first().asDict()
    assert counts == {"rows_inserted": 1, "rows_updated": 2, "rows_deleted": 1, "rows_merged": 4}


def test_merge_composite_key_and_types(spark):
    target = spark.createDataFrame([(1, 1, 1.5), (1, 2, 2.5)], "a long, b long, m double").select(
        "a", "b", F.col("m").cast("decimal(12,2)").alias("m"))
    changes = spark.createDataFrame([(1, 2, 9.25, T1, "f", "INSERT"), (1, None, 1.0, T1, "f", "INSERT")],
                                    "a long, b long, m double, ingestion_time timestamp_ntz, file_name string, action string"
                                    ).withColumn("m", F.col("m").cast("decimal(15,2)"))
    out = merge_changes(target, changes, ["a", "b"])
    assert dict(out.merged.dtypes)["m"] == "decimal(12,2)"
    got = sorted(((r["a"], r["b"], str(r["m"])) for r in out.merged.collect()), key=repr)
    assert got == sorted([(1, 1, "1.50"), (1, 2, "9.25"), (1, None, "1.00")], key=repr)


def test_latest_per_key_hot_key_is_combined_map_side(spark):
    rows = [(1, str(i), T1 + dt.timedelta(seconds=i), "f", "INSERT") for i in range(2000)] + [(2, "q", T1, "f", "DELETE")]
    df = _changes(spark, rows).repartition(8)
    won = {r["k"]: r["v"] for r in latest_per_key(df, ["k"]).collect()}
    assert won == {1: "1999", 2: "q"}
    plan = latest_per_key(df, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan


def test_table_changes_bags(spark):
    before = _target(spark, [(1, "x"), (2, "y"), (2, "y"), (None, None)])
    after = _target(spark, [(1, "x2"), (2, "y"), (None, None), (3, "w")])
    got = sorted((tuple(r) for r in table_changes(before, after).collect()), key=repr)
    assert got == sorted([(1, "x", "DELETE"), (2, "y", "DELETE"), (1, "x2", "INSERT"), (3, "w", "INSERT")], key=repr)


def test_a_merge_in_place_shuffles_the_table_once(spark):
    target, changes = _target(spark, [(k, "x") for k in range(9)]), _changes(spark, [(1, "a", T1, "f1", "INSERT")])
    plan = merge_changes(target, changes, ["k"], place=F.pmod("k", F.lit(4))).merged._jdf.queryExecution().executedPlan().toString()
    # One exchange finds the winners, the other deals rows and winners.
    assert plan.count("Exchange") == 2 and "Join" not in plan
