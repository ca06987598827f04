"""Change streams over landing loads: whole loads per batch, hidden initial rows, checkpointed progress."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

from tallyhouse.sources.schemas import landing_schema
from tallyhouse.streaming.continuous_merge import change_stream


def _load(spark, landing, load_id, keys, at):
    schema = landing_schema("customer")
    rows = [(k, f"n{k}", None, None, None, None, None, None, at, f"customer/{load_id}.csv", "INSERT") for k in keys]
    path = os.path.join(landing, f"load_id={load_id}")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)
    return path


def _drain(spark, stream, checkpoint):
    seen = []

    def collect(batch, batch_id):
        seen.append(sorted(r["c_custkey"] for r in batch.select("c_custkey").collect()))

    q = stream.writeStream.foreachBatch(collect).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return seen


def test_stream_reads_each_load_once_and_resumes(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(d, "landing")
    _load(spark, landing, "a", [1, 2], dt.datetime(2026, 6, 1))
    first = _drain(spark, change_stream(spark, "customer", landing, max_files_per_trigger=1), f"{d}/ck")
    assert first == [[1, 2]]
    _load(spark, landing, "b", [3], dt.datetime(2026, 6, 2))
    second = _drain(spark, change_stream(spark, "customer", landing, max_files_per_trigger=1), f"{d}/ck")
    assert second == [[3]]


def test_stream_can_hide_initial_rows(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(d, "landing")
    _load(spark, landing, "a", [1, 2], dt.datetime(2026, 6, 1))
    time.sleep(1.1)
    stream = change_stream(spark, "customer", landing, initial_rows=False)
    time.sleep(1.1)
    _load(spark, landing, "b", [3, 4], dt.datetime(2026, 6, 2))
    seen = _drain(spark, stream, f"{d}/ck")
    assert [k for batch in seen for k in batch] == [3, 4]
