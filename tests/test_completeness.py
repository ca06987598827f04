"""New orders matched with their lines: any order of arrival, replays and restarts give one result."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from tallyhouse.sources.schemas import landing_schema
from tallyhouse.streaming.completeness import match_once

START = dt.datetime(2026, 6, 1)


def _load(spark, folder, entity, number, rows):
    schema = landing_schema(entity)
    full = [tuple({"file_name": "f", "action": "INSERT", **r}.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(full, schema).coalesce(1).write.parquet(os.path.join(folder, entity, f"load_id={number}"))


def _order(key, minute, **more):
    return {"o_orderkey": key, "ingestion_time": START + dt.timedelta(minutes=minute), **more}


def _line(key, number, minute, **more):
    return {"l_orderkey": key, "l_linenumber": number, "ingestion_time": START + dt.timedelta(minutes=minute), **more}


def test_orders_are_matched_across_restarts_and_late_rows(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    known = spark.createDataFrame([(7,), (None,)], "o_orderkey long")

    def run():
        found = match_once(spark, f"{folder}/orders", f"{folder}/lineitem", known, f"{folder}/seen", f"{folder}/checkpoint", max_files_per_trigger=1)
        return {r.order_key: (r.line_count, r.wait_minutes, r.state) for r in found.collect()}

    _load(spark, folder, "orders", 1, [_order(1, 10), _order(2, 10), _order(7, 10), _order(None, 10), _order(8, 1, action="DELETE")])
    _load(spark, folder, "lineitem", 1, [_line(3, 1, 5), _line(3, None, 5), _line(7, 1, 5), _line(5, None, 5)])
    assert run() == {1: (0, None, "no_lines"), 2: (0, None, "no_lines"), 3: (1, None, "no_header"), 5: (0, None, "no_header")}
    # Lines that came before the header, a replay, and a row that is days late.
    _load(spark, folder, "lineitem", 2, [_line(1, 1, 2), _line(1, 2, 14), _line(1, 2, 14)] + [_line(2, i, 5010) for i in range(2000)])
    _load(spark, folder, "orders", 2, [_order(1, 10), _order(3, 9000)])
    assert run() == {1: (2, 8, "complete"), 2: (2000, 5000, "complete"), 3: (1, 8995, "complete"), 5: (0, None, "no_header")}
    assert run()[1] == (2, 8, "complete")
