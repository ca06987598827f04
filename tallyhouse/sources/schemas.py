"""Declared schemas of the source tables and landing feeds.

Schemas are fixed and declared, never inferred. Keys and counts are 64-bit
integers, money and rates ``decimal(12,2)`` (``decimal(15,2)`` in landing
feeds), dates ``date`` and load times ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
TEXT = T.StringType()
MONEY = T.DecimalType(12, 2)
WIDE_MONEY = T.DecimalType(15, 2)
DATE = T.DateType()
LOAD_TIME = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_region": _schema(("r_regionkey", LONG), ("r_name", TEXT), ("r_comment", TEXT)),
    "raw_nation": _schema(
        ("n_nationkey", LONG), ("n_name", TEXT), ("n_regionkey", LONG), ("n_comment", TEXT)
    ),
    "raw_customer": _schema(
        ("c_custkey", LONG), ("c_name", TEXT), ("c_address", TEXT), ("c_nationkey", LONG),
        ("c_phone", TEXT), ("c_acctbal", MONEY), ("c_mktsegment", TEXT), ("c_comment", TEXT),
    ),
    "raw_supplier": _schema(
        ("s_suppkey", LONG), ("s_name", TEXT), ("s_address", TEXT), ("s_nationkey", LONG),
        ("s_phone", TEXT), ("s_acctbal", MONEY), ("s_comment", TEXT),
    ),
    "raw_part": _schema(
        ("p_partkey", LONG), ("p_name", TEXT), ("p_mfgr", TEXT), ("p_brand", TEXT),
        ("p_type", TEXT), ("p_size", LONG), ("p_container", TEXT), ("p_retailprice", MONEY),
        ("p_comment", TEXT),
    ),
    "raw_partsupp": _schema(
        ("ps_partkey", LONG), ("ps_suppkey", LONG), ("ps_availqty", LONG),
        ("ps_supplycost", MONEY), ("ps_comment", TEXT),
    ),
    "raw_orders": _schema(
        ("o_orderkey", LONG), ("o_custkey", LONG), ("o_orderstatus", TEXT),
        ("o_totalprice", MONEY), ("o_orderdate", DATE), ("o_orderpriority", TEXT),
        ("o_clerk", TEXT), ("o_shippriority", LONG), ("o_comment", TEXT),
    ),
    "raw_lineitem": _schema(
        ("l_orderkey", LONG), ("l_partkey", LONG), ("l_suppkey", LONG), ("l_linenumber", LONG),
        ("l_quantity", MONEY), ("l_extendedprice", MONEY), ("l_discount", MONEY),
        ("l_tax", MONEY), ("l_returnflag", TEXT), ("l_linestatus", TEXT),
        ("l_shipdate", DATE), ("l_commitdate", DATE), ("l_receiptdate", DATE),
        ("l_shipinstruct", TEXT), ("l_shipmode", TEXT), ("l_comment", TEXT),
    ),
}

# Declared maximum text lengths, in characters, of the source tables' VARCHAR columns.
TEXT_LENGTHS: dict[str, int] = {
    "r_name": 25, "r_comment": 152,
    "n_name": 25, "n_comment": 152,
    "c_name": 25, "c_address": 40, "c_phone": 15, "c_mktsegment": 10, "c_comment": 117,
    "s_name": 25, "s_address": 40, "s_phone": 15, "s_comment": 101,
    "p_name": 55, "p_mfgr": 25, "p_brand": 10, "p_type": 25, "p_container": 10, "p_comment": 23,
    "ps_comment": 199,
    "o_orderstatus": 1, "o_orderpriority": 15, "o_clerk": 15, "o_comment": 79,
    "l_returnflag": 1, "l_linestatus": 1, "l_shipinstruct": 25, "l_shipmode": 10, "l_comment": 44,
}

# Entities fed by continuous loading, with their merge keys.
ENTITY_TABLES: dict[str, str] = {
    "orders": "raw_orders",
    "customer": "raw_customer",
    "lineitem": "raw_lineitem",
}
ENTITY_KEYS: dict[str, list[str]] = {
    "orders": ["o_orderkey"],
    "customer": ["c_custkey"],
    "lineitem": ["l_orderkey", "l_linenumber"],
}

LANDING_METADATA = [("ingestion_time", LOAD_TIME), ("file_name", TEXT)]


def landing_schema(entity: str, with_action: bool = True) -> T.StructType:
    """Raw columns of an entity with money widened to decimal(15,2), then load metadata."""
    raw = RAW_SCHEMAS[ENTITY_TABLES[entity]]
    fields = [
        T.StructField(f.name, WIDE_MONEY if f.dataType == MONEY else f.dataType, True)
        for f in raw.fields
    ]
    fields += [T.StructField(n, t, True) for n, t in LANDING_METADATA]
    if with_action:
        fields.append(T.StructField("action", TEXT, True))
    return T.StructType(fields)
