"""Column functions and small models on hand-built rows, including odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse.functions.keys import surrogate_key
from tallyhouse.functions.masking import apply_masking, mask_balance, mask_email, mask_phone, mask_ssn
from tallyhouse.functions.sql import register_masking_functions, register_sql_functions
from tallyhouse.functions.tiers import customer_tier
from tallyhouse.functions.validators import validate_email, validate_phone
from tallyhouse.operators.dimensional import junk_dimension
from tallyhouse.plans import governance, staging, star


def test_validators(spark):
    # Contacts made up for this test.
    rows = [("0312345670", "ana.li@example.org"), ("77", "no at sign"), ("031234567089", "sales@shop.example"),
            ("29-101-107-1013", "user@localhost"), (None, None), ("0901234567\n", "a@b.co\n"),
            ("+84 901 234 567", "x.y%z+w-1@sub.domain.org")]
    df = spark.createDataFrame(rows, "phone string, email string")
    got = [(r[0], r[1]) for r in df.select(validate_phone("phone"), validate_email("email")).collect()]
    assert got == [(True, True), (False, False), (True, True), (False, False), (None, None), (False, False),
                   (False, True)]
    register_sql_functions(spark)
    sql = [(r[0], r[1]) for r in df.select(F.expr("udf_validate_phone(phone)"), F.expr("udf_validate_email(email)")).collect()]
    assert sql == got


def test_tiers_inclusive_and_strict(spark):
    values = ["500000.00", "500000.01", "200000.00", "100000.00", "50000.00", "49999.99", None]
    df = spark.createDataFrame([(None if v is None else Decimal(v),) for v in values], "v decimal(38,2)")
    inclusive = [r[0] for r in df.select(customer_tier("v")).collect()]
    strict = [r[0] for r in df.select(customer_tier("v", inclusive=False)).collect()]
    assert inclusive == ["VIP", "VIP", "GOLD", "SILVER", "BRONZE", "STANDARD", "STANDARD"]
    assert strict == ["GOLD", "VIP", "SILVER", "BRONZE", "STANDARD", "STANDARD", "STANDARD"]
    register_sql_functions(spark)
    assert [r[0] for r in df.select(F.expr("udf_customer_tier(v)")).collect()] == inclusive


def test_surrogate_key_tokens(spark):
    df = spark.createDataFrame([("O", "1-URGENT"), (None, "5-LOW"), ("", "5-LOW")], "s string, p string")
    keys = [r[0] for r in df.select(surrogate_key("s", "p")).collect()]
    assert keys[:2] == ["e9725476d7906896c7dc1d81d353d8a6", "f55d54e93f372d55d55b2b33208c8c20"]
    assert keys[2] != keys[1]


def test_masks_by_role(spark):
    # Made-up contact values for the test.
    rows = [("customer_7@company.com", "29-101-107-1013", "123456789", Decimal("-994.28")),
            ("ab@x.io", "123", "000000000", Decimal("999.99")),
            (None, None, None, None),
            ("a@b.c", "12345", "111111101", Decimal("1999.99")),
            ("xy@z.io", "1", "1", Decimal("2000.00"))]
    df = spark.createDataFrame(rows, "email string, c_phone string, ssn_last_9 string, c_acctbal decimal(12,2)")
    analyst = df.select(mask_email("email", "TPCH_ANALYST"), mask_phone("c_phone", "TPCH_ANALYST"),
                        mask_ssn("ssn_last_9", "TPCH_ANALYST"), mask_balance("c_acctbal", "TPCH_ANALYST")).collect()
    assert [tuple(r) for r in analyst] == [
        ("cu***@company.com", "XXX-XXX-1013", "***-**-****", Decimal("1000.00")),
        ("ab@x.io", "XXX-XXX-123", "***-**-****", Decimal("1000.00")),
        (None, None, "***-**-****", None),
        ("a@b.c", "XXX-XXX-2345", "***-**-****", Decimal("1000.00")),
        ("xy@z.io", "XXX-XXX-1", "***-**-****", Decimal("2000.00")),
    ]
    for admin in ("ACCOUNTADMIN", "TPCH_ADMIN"):
        assert [tuple(r) for r in apply_masking(df, admin).collect()] == [tuple(r) for r in df.collect()]
    for other in ("TPCH_VIEWER", "TPCH_DEVELOPER", "tpch_admin", ""):
        masked = apply_masking(df, other).collect()
        assert {r["email"] for r in masked} == {"***@company.com"}
        assert {r["c_phone"] for r in masked} == {"XX-XXX-XXX-XXXX"}
        assert {r["ssn_last_9"] for r in masked} == {"***-**-****"}
        assert {r["c_acctbal"] for r in masked} == {None}


def test_sql_masks_equal_column_masks(spark):
    register_masking_functions(spark)
    rows = [("customer_7@company.com", "29-101-107-1013", "123456789", Decimal("-994.28")),
            (None, None, None, None), ("ab@x.io", "12", "9", Decimal("12345.67"))]
    df = spark.createDataFrame(rows, "email string, c_phone string, ssn_last_9 string, c_acctbal decimal(12,2)")
    for role in ("TPCH_ADMIN", "TPCH_ANALYST", "TPCH_VIEWER"):
        by_column = [tuple(r) for r in apply_masking(df, role).collect()]
        by_sql = [tuple(r) for r in df.select(
            F.expr(f"mask_email(email, '{role}')"), F.expr(f"mask_phone(c_phone, '{role}')"),
            F.expr(f"mask_ssn(ssn_last_9, '{role}')"), F.expr(f"mask_balance(c_acctbal, '{role}')"),
        ).collect()]
        assert by_column == by_sql


def test_masked_view_follows_session_role(spark):
    from tallyhouse.functions.sql import set_role

    customer = spark.createDataFrame([(0, "n0", "a", 1, "13-000-000-0000", Decimal("5.00"), "X", "c"),
                                      (9, "n9", "b", 1, None, Decimal("1500.00"), "Y", "c")],
                                     "c_custkey long, c_name string, c_address string, c_nationkey long, "
                                     "c_phone string, c_acctbal decimal(12,2), c_mktsegment string, c_comment string")
    nation = spark.createDataFrame([(1, "N", 2, "x")], "n_nationkey long, n_name string, n_regionkey long, n_comment string")
    region = spark.createDataFrame([(2, "ASIA", "y")], "r_regionkey long, r_name string, r_comment string")
    sensitive = governance.customer_sensitive(customer, nation, region)
    assert [r["ssn_last_9"] for r in sensitive.orderBy("c_custkey").collect()] == ["000000000", "111111101"]
    view = governance.bind_masked_view(sensitive, "masked_probe")
    set_role(spark, "TPCH_ADMIN")
    assert spark.table(view).orderBy("c_custkey").first()["email"] == "customer_0@company.com"
    set_role(spark, "TPCH_ANALYST")
    assert spark.table(view).orderBy("c_custkey").first()["email"] == "cu***@company.com"
    set_role(spark, "SOMEONE_ELSE")
    assert spark.table(view).orderBy("c_custkey").first()["email"] == "***@company.com"


def test_ssn_without_overflow(spark):
    df = spark.createDataFrame([(0,), (1,), (9,), (9223372036854775807,), (824634198558,)], "k long")
    got = [r[0] for r in df.select(governance.ssn_last_9(F.col("k"))).collect()]
    expect = [str(abs(k * 123456789) % 10 ** 9).zfill(9) for k in [0, 1, 9, 9223372036854775807, 824634198558]]
    assert got == expect


def test_clerk_id(spark):
    df = spark.createDataFrame([("Clerk#000000002",), ("Clerk#000000002#B",), ("Clerk",), (None,)], "o_clerk string")
    orders = df.select(*[F.lit(None).cast(t).alias(c) for c, t in [
        ("o_orderkey", "long"), ("o_custkey", "long"), ("o_orderstatus", "string"), ("o_totalprice", "decimal(12,2)"),
        ("o_orderdate", "date"), ("o_orderpriority", "string")]], "o_clerk",
        F.lit(0).cast("long").alias("o_shippriority"), F.lit(None).cast("string").alias("o_comment"))
    assert [r["o_clerk_id"] for r in staging.stg_order(orders).collect()] == ["000000002", "000000002", "", None]


def test_nation_defaults(spark):
    region = spark.createDataFrame([(0, "AFRICA", "r")], "r_regionkey long, r_name string, r_comment string")
    nation = spark.createDataFrame([(1, "KNOWN", 0, "n"), (2, "LOST", 99, "n")],
                                   "n_nationkey long, n_name string, n_regionkey long, n_comment string")
    customer = spark.createDataFrame([(10, 1), (11, 2), (12, 77), (13, None)], "c_custkey long, c_nationkey long")
    customer = customer.select("c_custkey", *[F.lit(None).cast(t).alias(c) for c, t in [
        ("c_name", "string"), ("c_address", "string")]], "c_nationkey",
        F.lit(None).cast("string").alias("c_phone"), F.lit(None).cast("decimal(12,2)").alias("c_acctbal"),
        F.lit(None).cast("string").alias("c_mktsegment"), F.lit(None).cast("string").alias("c_comment"))
    got = {r["customer_key"]: (r["nation_name"], r["region_name"])
           for r in staging.stg_customer(customer, nation, region).collect()}
    assert got == {10: ("KNOWN", "AFRICA"), 11: ("LOST", "N/A"), 12: ("N/A", None), 13: ("N/A", None)}


def test_dim_date_calendar(spark):
    d = star.dim_date(spark)
    assert d.count() == 13148
    row = d.filter(F.col("date_iso") == dt.date(2024, 9, 1)).first()
    assert (row["day_of_week_short"], row["day_of_week"], row["is_weekday_or_weekend"], row["month_name"],
            row["quarter"]) == ("Sun", "Sunday", "Weekend", "September", dt.date(2024, 7, 1))
    assert d.agg(F.max("date_iso")).first()[0] == dt.date(2025, 12, 30)


def test_junk_dimension_counts_null_and_unseen(spark):
    df = spark.createDataFrame([("O", "1-URGENT", 0), ("F", "5-LOW", 1), (None, "5-LOW", 0)],
                               "order_status string, order_priority string, ship_priority long")
    out = junk_dimension(df, ["order_status", "order_priority", "ship_priority"])
    assert out.count() == 3 * 2 * 2
    dim = star.dim_order_attribute(df)
    assert dim.select("order_attribute_key").distinct().count() == 6
    assert dim.filter(F.col("order_status").isNull()).count() == 4


def test_fact_prices_exact(spark):
    rows = [(1, 1, 1, 1, Decimal("1"), Decimal("10.01"), Decimal("0.05"), Decimal("0.03"), "R", "O",
             dt.date(1995, 1, 1), dt.date(1995, 1, 10), dt.date(1995, 1, 5), "NONE", "AIR", "c")]
    li = spark.createDataFrame(rows, "l_orderkey long, l_partkey long, l_suppkey long, l_linenumber long, "
                                     "l_quantity decimal(12,2), l_extendedprice decimal(12,2), l_discount decimal(12,2), "
                                     "l_tax decimal(12,2), l_returnflag string, l_linestatus string, l_shipdate date, "
                                     "l_commitdate date, l_receiptdate date, l_shipinstruct string, l_shipmode string, "
                                     "l_comment string")
    orders = spark.createDataFrame([], "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice decimal(12,2), "
                                       "o_orderdate date, o_orderpriority string, o_clerk string, o_shippriority long, "
                                       "o_comment string")
    ps = spark.createDataFrame([], "ps_partkey long, ps_suppkey long, ps_availqty long, ps_supplycost decimal(12,2), "
                                   "ps_comment string")
    fact = star.fact_order_line_item(staging.stg_order_line_item(li, orders, ps)).first()
    assert fact["net_price"] == Decimal("9.5095")
    assert fact["final_price"] == Decimal("9.794785")
    assert fact["ship_delay_days"] == -5
