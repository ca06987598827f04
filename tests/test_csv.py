"""CSV loading: strict and lenient readers, gzip, quoting, load metadata, round trips."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import tempfile
from decimal import Decimal

from pyspark.sql import types as T

from tallyhouse.sources.csv_files import load_csv, load_csv_lenient, write_csv
from tallyhouse.sources.schemas import RAW_SCHEMAS

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("name", T.StringType()),
                       T.StructField("amount", T.DecimalType(12, 2))])


def _write(folder, name, text, gz=False):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    opener = gzip.open if gz else open
    with opener(path, "wt", encoding="utf-8") as f:
        f.write(text)
    return path


def test_strict_load_rejects_short_long_and_bad_rows(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(f"{d}/good", "t.csv", 'k,name,amount\n1,"a, b",1.50\n2,"say ""hi""",\n3,,2\n')
    good = load_csv(spark, "good", f"{d}/good", SCHEMA, f"{d}/work", lengths={"name": 10})
    assert good.report.first().asDict() == {"table_name": "good", "source_rows": 3, "rejected_rows": 0, "loaded_rows": 3}
    assert sorted(tuple(r) for r in good.rows.collect()) == [
        (1, "a, b", Decimal("1.50")), (2, 'say "hi"', None), (3, None, Decimal("2.00"))]
    _write(f"{d}/bad", "t.csv.gz", "k,name,amount\n1,a\n2,b,3,extra\nx,c,1\n4,much too long,1\n5,ok,1\n", gz=True)
    bad = load_csv(spark, "bad", f"{d}/bad", SCHEMA, f"{d}/work", lengths={"name": 10})
    assert bad.report.first().asDict() == {"table_name": "bad", "source_rows": 5, "rejected_rows": 4, "loaded_rows": 0}
    assert bad.rows.count() == 0


def test_lenient_load_pads_and_drops(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(f"{d}/in", "t.csv", "k,name,amount\n1,a\n2,b,3.25,extra\n")
    rows = sorted(tuple(r) for r in load_csv_lenient(spark, f"{d}/in", SCHEMA).collect())
    assert rows == [(1, "a", None), (2, "b", Decimal("3.25"))]


def test_raw_table_round_trip_keeps_values(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up comments with commas, quotes, line breaks, padding and Unicode.
    rows = [(1, 2, "F", Decimal("10.50"), dt.date(1995, 1, 1), "1-URGENT", "Clerk#000000001", 0, 'a, "b"\nc'),
            (2, None, " O", None, None, "", "  padded  ", None, "üñí"), (3, 4, None, Decimal("0.00"), None, None, None, 1, "")]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["raw_orders"])
    write_csv(df, f"{d}/orders", gzip=True)
    loaded = load_csv(spark, "raw_orders", f"{d}/orders", RAW_SCHEMAS["raw_orders"], f"{d}/work",
                      lengths={"o_comment": 79})
    assert loaded.report.first()["rejected_rows"] == 0
    got = sorted((tuple(r) for r in loaded.rows.collect()), key=repr)
    assert got == sorted((tuple(r) for r in df.collect()), key=repr)
    assert any(f.endswith(".gz") for f in os.listdir(f"{d}/orders"))


def test_a_large_table_is_written_in_several_files(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.range(0, 1000, 1, 2).selectExpr("id k", "concat('line', chr(10), id) name", "cast(id as decimal(12,2)) amount")
    write_csv(df, f"{d}/t", gzip=True, file_rows=200)
    assert len([f for f in os.listdir(f"{d}/t") if f.endswith(".gz")]) == 6
    loaded = load_csv(spark, "t", f"{d}/t", SCHEMA, f"{d}/work")
    assert loaded.report.first()["loaded_rows"] == 1000
    assert sorted(map(tuple, loaded.rows.collect())) == sorted(map(tuple, df.collect()))
