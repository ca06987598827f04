"""What a merge forgets: every version of each customer, and newer data overwritten by files that came late."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.changes import DELETE, INSERT, latest_per_key
from tallyhouse.plans.cdc import DELETES, ENTITIES, produced_at
from tallyhouse.sources.schemas import ENTITY_KEYS
from tallyhouse.sources.tables import Sources
from tallyhouse.workspace import save_table

CUSTOMER_HISTORY = """
with one as (
  select * from landing_customer where c_custkey is not null
  qualify row_number() over (partition by c_custkey, ingestion_time order by action desc, file_name desc,
    c_name desc nulls last, c_address desc nulls last, c_nationkey desc nulls last, c_phone desc nulls last,
    c_acctbal desc nulls last, c_mktsegment desc nulls last, c_comment desc nulls last) = 1
), event as (
  select c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment, null as since, 'INSERT' as action from raw_customer
  union all
  select c_custkey, c_name, c_address, c_nationkey, c_phone, cast(c_acctbal as decimal(12,2)), c_mktsegment, c_comment, ingestion_time, action from one
), state as (
  select *, case when action = 'INSERT' then row(c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment) end as held from event
), step as (
  select * from (select *, lag(held) over w as was, lag(action) over w as did from state window w as (partition by c_custkey order by since nulls first))
  where action is distinct from did or (action = 'INSERT' and held is distinct from was)
), span as (
  select *, lead(since) over w as until, count(*) filter (where action = 'INSERT') over w as n from step
  window w as (partition by c_custkey order by since nulls first)
)
select c_custkey, cast(n as integer) as version_no, c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment,
  since as valid_from, until as valid_to, until is null as is_current
from span where action = 'INSERT'
"""


def customer_history(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each customer with the time from which and until which it was valid.

    ``customers`` are open versions from an unknown time on. At each load time
    one change per customer counts, by the merge rules. A change to equal
    values opens no version; a DELETE only closes the open one. Changes with a
    NULL key are left out. A customer's changes are reduced to one per load
    time before they meet; they are then read in order, not held in memory.
    """
    key, values = customers.columns[0], customers.columns[1:]
    one = latest_per_key(changes.filter(F.col(key).isNotNull()), [key, "ingestion_time"])
    types = {f.name: f.dataType for f in customers.schema.fields}
    events = customers.select("*", F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.lit(INSERT).alias("action")).union(
        one.select(key, *[F.col(c).cast(types[c]).alias(c) for c in values], "ingestion_time", "action"))
    in_time = Window.partitionBy(key).orderBy(F.col("valid_from").asc_nulls_first())
    # NULL while no version is open.
    held = F.when(F.col("action") == INSERT, F.struct(*values))
    steps = (events.withColumn("held", held).withColumn("was", F.lag("held").over(in_time))
             .filter(~F.col("held").eqNullSafe(F.col("was"))))
    opened = F.col("held").isNotNull()
    spans = steps.select(
        key, F.count_if(opened).over(in_time).cast("int").alias("version_no"), *values, "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"), opened.alias("opened"))
    return spans.filter("opened").drop("opened").withColumn("is_current", F.col("valid_to").isNull())


def customer_history_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return save_table(customer_history(src["raw_customer"], src["landing_customer"]), "customer_history")


def late_change_overwrites(entity: str, changes: DataFrame) -> DataFrame:
    """Keys of one feed whose winning change is older, by production, than one that had been loaded before it.

    Production times are read from file names. A winner without one gives no
    row; other changes without one are passed over. Keys with a NULL part are
    left out, and so are DELETEs where the entity's merge ignores them.
    """
    keys = ENTITY_KEYS[entity]
    known = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    if not DELETES[entity]:
        known = known & (F.col("action") == INSERT)
    rank = F.when(F.col("action") == INSERT, 1).when(F.col("action") == DELETE, 0).otherwise(-1)
    # One row per key and load time; rows of one file are equal in all that counts here.
    loads = changes.filter(known).groupBy(*keys, "ingestion_time").agg(
        F.max(F.struct(rank.alias("rank"), "file_name", "action")).alias("top"), F.max(produced_at(entity)).alias("produced"))
    in_time = Window.partitionBy(*keys).orderBy("ingestion_time")
    last = (loads.withColumn("newest", F.max("produced").over(in_time.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("later", F.lead("ingestion_time").over(in_time)).filter("later is null")
            .withColumn("file_name", F.col("top.file_name")).withColumn("won", produced_at(entity)))
    return last.filter(F.col("newest") > F.col("won")).select(
        F.lit(entity).alias("entity"), F.col(keys[0]).alias("entity_key"),
        (F.col(keys[1]) if len(keys) > 1 else F.lit(None)).cast("bigint").alias("line_number"),
        F.col("top.action").alias("winner_action"), F.col("ingestion_time").alias("winner_ingested_at"),
        F.col("won").alias("winner_produced_at"), F.col("newest").alias("newest_produced_at"))


def late_change_overwrites_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return reduce(DataFrame.union, [late_change_overwrites(e, src[f"landing_{e}"]) for e in ENTITIES])


LATE_CHANGE_OVERWRITES = " union all ".join(f"""
select '{entity}' as entity, {key} as entity_key, {line} as line_number, action as winner_action, ingestion_time as winner_ingested_at,
  produced as winner_produced_at, newest as newest_produced_at
from (
  select w.*, (select max(c.produced) from c_{entity} c where c.{key} = w.{key} {same_line} and c.ingestion_time < w.ingestion_time) as newest
  from (select * from c_{entity} qualify row_number() over (partition by {key}, {line} order by ingestion_time desc, action desc, file_name desc) = 1) w)
where newest > produced""".replace(f"c_{entity}", f"""(select *,
    try_strptime(nullif(regexp_extract(file_name, '(?:^|/){entity}_([0-9]{{8}}T[0-9]{{6}})', 1), ''), '%Y%m%dT%H%M%S') as produced
    from landing_{entity} where {key} is not null {only})""")
    for entity, key, line, same_line, only in [
        ("orders", "o_orderkey", "cast(null as bigint)", "", "and action = 'INSERT'"),
        ("customer", "c_custkey", "cast(null as bigint)", "", ""),
        ("lineitem", "l_orderkey", "l_linenumber", "and c.l_linenumber = w.l_linenumber", "and l_linenumber is not null")])
