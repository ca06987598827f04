"""Expected results as SQL for DuckDB, one statement per query, over the tables registered as views.

Each constant states in plain SQL what the job of the same name returns, and
the tests compare the two. Decimal averages are computed with integer
arithmetic (DuckDB's decimal average is a double), rounding half away from
zero as Spark does.
"""

from __future__ import annotations

NULL_TOKEN = "'_dbt_utils_surrogate_key_null_'"


def _key(*cols: str) -> str:
    parts = ", ".join(f"coalesce(cast({c} as varchar), {NULL_TOKEN})" for c in cols)
    return f"md5(concat_ws('-', {parts}))"


def _avg(x: str, scale: int, out_scale: int) -> str:
    """Half-up mean of decimal ``x`` (scale ``scale``) at ``out_scale`` decimals, as decimal(38, out_scale)."""
    s = f"cast(sum({x}) * {10 ** scale} as hugeint)"
    n = f"cast(count({x}) as hugeint)"
    shift = out_scale - scale
    if shift >= 0:
        num, den = f"2 * abs({s}) * {10 ** shift}", f"2 * {n}"
        add = n
    else:
        num, den = f"2 * abs({s})", f"2 * {n} * {10 ** (-shift)}"
        add = f"{n} * {10 ** (-shift)}"
    q = f"(({num} + {add}) // nullif({den}, 0))"
    signed = f"(case when {s} < 0 then -{q} else {q} end)"
    return f"cast(cast({signed} as decimal(38,0)) / {10 ** out_scale} as decimal(38,{out_scale}))"


def _round2(x: str) -> str:
    return f"cast(round({x}, 2) as decimal(38,2))"


STG_REGION = """
select cast(r_regionkey as bigint) as region_key, r_name as region_name, r_comment as region_comment
from raw_region
"""

STG_NATION = """
select cast(n.n_nationkey as bigint) as nation_key, n.n_name as nation_name,
       cast(n.n_regionkey as bigint) as region_key, n.n_comment as nation_comment,
       coalesce(r.r_name, 'N/A') as region_name, coalesce(r.r_comment, 'N/A') as region_comment
from raw_nation n left join raw_region r on n.n_regionkey = r.r_regionkey
"""

STG_CUSTOMER = f"""
with stg_nation as ({STG_NATION})
select c.c_custkey as customer_key, c.c_name as customer_name, c.c_address as customer_address,
       c.c_phone as customer_phone, c.c_nationkey as nation_key,
       cast(c.c_acctbal as decimal(12,2)) as customer_acctbal, c.c_mktsegment as customer_mktsegment,
       c.c_comment as customer_comment, coalesce(n.nation_name, 'N/A') as nation_name,
       coalesce(n.nation_comment, 'N/A') as nation_comment, n.region_name, n.region_comment
from raw_customer c left join stg_nation n on c.c_nationkey = n.nation_key
"""

STG_SUPPLIER = f"""
with stg_nation as ({STG_NATION})
select s.s_suppkey as supplier_key, s.s_name as supplier_name, s.s_address as supplier_address,
       s.s_phone as supplier_phone, s.s_nationkey as nation_key,
       cast(s.s_acctbal as decimal(12,2)) as supplier_acctbal, s.s_comment as supplier_comment,
       coalesce(n.nation_name, 'N/A') as nation_name, coalesce(n.nation_comment, 'N/A') as nation_comment,
       n.region_name, n.region_comment
from raw_supplier s left join stg_nation n on s.s_nationkey = n.nation_key
"""

STG_PRODUCT = """
select p_partkey as product_key, p_name as product_name, p_mfgr as mfgr, p_brand as brand,
       p_type as product_type, p_size as product_size, p_container as container,
       cast(p_retailprice as decimal(12,2)) as retail_price, p_comment as product_comment
from raw_part
"""

STG_PRODUCT_SUPPLIER = """
select ps_partkey as product_key, ps_suppkey as supplier_key, ps_availqty as availqty,
       cast(ps_supplycost as decimal(12,2)) as supply_cost, ps_comment as product_supplier_comment
from raw_partsupp
"""

STG_ORDER = """
select o_orderkey as order_key, o_custkey as customer_key, o_orderstatus as order_status,
       cast(o_totalprice as decimal(12,2)) as total_price, o_orderdate as order_date,
       o_orderpriority as order_priority, o_clerk as clerk, split_part(o_clerk, '#', 2) as o_clerk_id,
       o_shippriority as ship_priority, o_comment as order_comment
from raw_orders
"""

STG_ORDER_LINE_ITEM = """
select l.l_orderkey as order_key, l.l_partkey as product_key, l.l_suppkey as supplier_key,
       l.l_linenumber as line_number, cast(l.l_quantity as decimal(12,2)) as quantity,
       cast(l.l_extendedprice as decimal(12,2)) as extended_price,
       cast(l.l_discount as decimal(12,2)) as discount, cast(l.l_tax as decimal(12,2)) as tax,
       l.l_returnflag as return_flag, l.l_linestatus as order_line_status, l.l_shipdate as ship_date,
       l.l_commitdate as commit_date, l.l_receiptdate as receipt_date, l.l_shipinstruct as ship_instruct,
       l.l_shipmode as ship_mode, l.l_comment as order_line_item_comment,
       o.o_custkey as customer_key, o.o_orderdate as order_date, o.o_orderstatus as order_status,
       o.o_orderpriority as order_priority, cast(ps.ps_supplycost as decimal(12,2)) as supply_cost
from raw_lineitem l
left join raw_orders o on l.l_orderkey = o.o_orderkey
left join raw_partsupp ps on l.l_partkey = ps.ps_partkey and l.l_suppkey = ps.ps_suppkey
"""

DIM_CUSTOMER = STG_CUSTOMER
DIM_SUPPLIER = STG_SUPPLIER
DIM_PRODUCT = STG_PRODUCT

DIM_ORDER_ATTRIBUTE = f"""
with s as (select distinct o_orderstatus as order_status from raw_orders),
     p as (select distinct o_orderpriority as order_priority from raw_orders),
     sp as (select distinct o_shippriority as ship_priority from raw_orders)
select {_key('order_status', 'order_priority')} as order_attribute_key, order_status,
       case order_status when 'O' then 'Open' when 'F' then 'Filled' when 'P' then 'Partial' else 'N/A' end
         as order_status_desc,
       order_priority,
       cast(case order_priority when '1-URGENT' then 1 when '2-HIGH' then 2 when '3-MEDIUM' then 3
            when '4-NOT SPECIFIED' then 4 when '5-LOW' then 5 else -1 end as integer) as order_priority_rank,
       ship_priority
from s cross join p cross join sp
"""

DIM_ORDER_LINE_FULFILLMENT = f"""
with rf as (select distinct l_returnflag as return_flag from raw_lineitem),
     ls as (select distinct l_linestatus as order_line_status from raw_lineitem),
     sm as (select distinct l_shipmode as ship_mode from raw_lineitem),
     si as (select distinct l_shipinstruct as ship_instruct from raw_lineitem)
select {_key('return_flag', 'order_line_status', 'ship_mode', 'ship_instruct')} as order_line_fulfillment_key,
       return_flag,
       case return_flag when 'R' then 'Returned' when 'A' then 'Accepted' when 'N' then 'No Return' else 'N/A' end
         as return_flag_desc,
       order_line_status,
       case order_line_status when 'O' then 'Open' when 'F' then 'Fulfilled' else 'N/A' end
         as order_line_status_desc,
       ship_mode, ship_instruct
from rf cross join ls cross join sm cross join si
"""

DIM_DATE = """
select cast(d as date) as date_iso, strftime(d, '%Y-%m-%d') as date_string
from range(date '1990-01-01', date '2025-12-31', interval 1 day) t(d)
"""


def _fact(stg: str) -> str:
    return f"""
select {_key('order_key', 'line_number')} as order_line_item_key, order_key, product_key, customer_key,
       supplier_key,
       {_key('return_flag', 'order_line_status', 'ship_mode', 'ship_instruct')} as order_line_fulfillment_key,
       {_key('order_status', 'order_priority')} as order_attribute_key,
       line_number, quantity, extended_price, discount, tax, supply_cost,
       cast(extended_price * (1 - discount) as decimal(26,4)) as net_price,
       cast(cast(extended_price * (1 - discount) as decimal(26,4)) * (1 + tax) as decimal(38,6)) as final_price,
       ship_date, commit_date, receipt_date, order_date,
       cast(date_diff('day', commit_date, receipt_date) as integer) as ship_delay_days,
       order_line_item_comment,
       return_flag, order_line_status, ship_mode, ship_instruct
from ({stg})
"""


FACT_WITH_CODES = _fact(STG_ORDER_LINE_ITEM)

FACT_ORDER_LINE_ITEM = f"""
select order_line_item_key, order_key, product_key, customer_key, supplier_key, order_line_fulfillment_key,
       order_attribute_key, line_number, quantity, extended_price, discount, tax, supply_cost, net_price,
       final_price, ship_date, commit_date, receipt_date, order_date, ship_delay_days, order_line_item_comment
from ({FACT_WITH_CODES})
"""


def _order_values(fact: str) -> str:
    return f"""
select order_key, customer_key, order_date, cast(sum(final_price) as decimal(38,6)) as order_value
from ({fact}) group by order_key, customer_key, order_date
"""


ORDER_VALUES = _order_values(FACT_ORDER_LINE_ITEM)

MART_CUSTOMER_LTV = f"""
with ov as ({ORDER_VALUES}),
     latest as (select max(order_date) as d from ov),
     per as (
       select customer_key, count(distinct order_key) as total_order,
              {_round2('sum(order_value)')} as total_spent,
              {_avg('order_value', 6, 2)} as avg_order_value,
              min(order_date) as first_order_date, max(order_date) as last_order_date
       from ov group by customer_key),
     dc as ({DIM_CUSTOMER})
select per.customer_key, dc.customer_name, dc.nation_name, dc.region_name, dc.customer_mktsegment,
       per.total_order, per.total_spent, per.avg_order_value, per.first_order_date, per.last_order_date,
       cast(date_diff('day', per.first_order_date, per.last_order_date) as integer) as customer_tenure_days,
       case when per.total_spent > 500000 then 'VIP' when per.total_spent > 200000 then 'GOLD'
            when per.total_spent > 100000 then 'SILVER' when per.total_spent > 50000 then 'BRONZE'
            else 'STANDARD' end as customer_tier,
       per.last_order_date >= (select d from latest) - interval 90 day as is_active
from per left join dc on per.customer_key = dc.customer_key
"""


def _daily(ov: str) -> str:
    return f"""
select order_date as summary_date, cast(year(order_date) as integer) as order_year,
       cast(month(order_date) as integer) as order_month, cast(quarter(order_date) as integer) as order_quarter,
       count(distinct order_key) as total_order, count(distinct customer_key) as total_customer,
       {_round2('sum(order_value)')} as total_revenue, {_avg('order_value', 6, 2)} as avg_order_value,
       {_round2('min(order_value)')} as min_order_value, {_round2('max(order_value)')} as max_order_value
from ({ov}) group by order_date
"""


MART_DAILY_SALES_SUMMARY = _daily(ORDER_VALUES)

CUSTOMER_RFM_SCORES = f"""
select c.c_custkey, c.c_name, max(o.o_orderdate) as last_order_date, count(o.o_orderkey) as frequency,
       coalesce(cast(sum(o.o_totalprice) as decimal(22,2)), cast(0 as decimal(22,2))) as monetary,
       coalesce(cast(date_diff('day', max(o.o_orderdate), date '1998-08-02') as integer), 0) as recency_days
from raw_customer c left join raw_orders o on c.c_custkey = o.o_custkey
group by c.c_custkey, c.c_name
"""

MONTHLY_SALES_STATS = f"""
select cast(date_trunc('month', o_orderdate) as date) as month, count(o_orderkey) as order_count,
       cast(sum(o_totalprice) as decimal(22,2)) as total_revenue,
       cast({_avg('o_totalprice', 2, 6)} as decimal(16,6)) as avg_order_value
from raw_orders group by 1 order by 1
"""

RFM_MEMBER_TIERS = f"""
select c_custkey, c_name, monetary,
       case when monetary >= 500000 then 'VIP' when monetary >= 200000 then 'GOLD'
            when monetary >= 100000 then 'SILVER' when monetary >= 50000 then 'BRONZE' else 'STANDARD' end
         as member_tier
from ({CUSTOMER_RFM_SCORES}) where monetary is not null
"""

CUSTOMER_TIER_BY_REGION = f"""
select region_name, customer_tier, count(*) as customers, count(*) filter (where is_active) as active_customers,
       cast(sum(total_spent) as decimal(38,2)) as total_spent
from ({MART_CUSTOMER_LTV}) group by region_name, customer_tier
"""

TOP_CUSTOMERS_BY_SPEND = f"""
select cast(row_number() over (order by total_spent desc, customer_key asc) as integer) as rank_no,
       customer_key, customer_name, customer_tier, total_spent
from ({MART_CUSTOMER_LTV}) where customer_key is not null and total_spent is not null
order by rank_no limit 100
"""

ORDER_TOTAL_RECONCILIATION = """
with h as (select distinct o_orderkey, cast(o_totalprice as decimal(12,2)) as header_total
           from raw_orders where o_orderkey is not null),
     l as (select l_orderkey, count(*) as n,
                  sum(cast(l_extendedprice * (1 - l_discount) * (1 + l_tax) as decimal(38,6))) as s
           from raw_lineitem group by l_orderkey)
select h.o_orderkey, h.header_total, cast(round(l.s, 2) as decimal(38,2)) as line_total,
       cast(h.header_total - cast(round(l.s, 2) as decimal(38,2)) as decimal(38,2)) as difference,
       case when l.n is null then 'no_lines'
            when h.header_total - cast(round(l.s, 2) as decimal(38,2)) = 0 then 'match'
            else 'mismatch' end as status
from h left join l on h.o_orderkey = l.l_orderkey
"""

CUSTOMERS_BY_NATION = f"""
select nation_name, count(distinct customer_key) as customer_count
from ({DIM_CUSTOMER}) group by nation_name order by customer_count desc
"""

ORDERS_BY_STATUS = f"""
select d.order_status, count(distinct f.order_key) as order_count
from ({FACT_ORDER_LINE_ITEM}) f left join ({DIM_ORDER_ATTRIBUTE}) d on f.order_attribute_key = d.order_attribute_key
group by d.order_status order by order_count desc
"""

TOP_PRODUCTS = f"""
with c as (select p.product_name, count(*) as product_count
           from ({FACT_ORDER_LINE_ITEM}) f left join ({DIM_PRODUCT}) p on f.product_key = p.product_key
           group by p.product_name)
select cast(row_number() over (order by product_count desc, product_name asc nulls last) as integer) as rank_no,
       product_name, product_count
from c order by rank_no limit 10
"""

MONTHLY_REVENUE_BY_STATUS = f"""
with j as (
  select f.order_key, f.customer_key, f.extended_price, d.date_iso, a.order_status
  from ({FACT_ORDER_LINE_ITEM}) f
  join ({DIM_DATE}) d on f.order_date = d.date_iso
  join ({DIM_ORDER_ATTRIBUTE}) a on f.order_attribute_key = a.order_attribute_key
  where d.date_iso >= date '1995-01-01')
select cast(year(date_iso) as integer) as order_year, cast(month(date_iso) as integer) as order_month,
       order_status, count(distinct order_key) as total_orders,
       cast(sum(extended_price) as decimal(22,2)) as total_revenue,
       cast({_avg('extended_price', 2, 6)} as decimal(16,6)) as avg_order_value,
       count(distinct customer_key) as unique_customers
from j group by 1, 2, 3 order by 1, 2
"""

REVENUE_BY_REGION_MONTH = f"""
select c.region_name, cast(date_trunc('month', f.order_date) as date) as order_month,
       count(distinct f.order_key) as orders, count(*) as lines,
       cast(sum(f.final_price) as decimal(38,6)) as revenue
from ({FACT_ORDER_LINE_ITEM}) f left join ({DIM_CUSTOMER}) c on f.customer_key = c.customer_key
group by 1, 2
"""

RETURNS_BY_MONTH = f"""
select cast(date_trunc('month', receipt_date) as date) as receipt_month, return_flag, count(*) as line_count,
       cast(sum(quantity) as decimal(22,2)) as total_quantity, cast(sum(net_price) as decimal(36,4)) as net_revenue
from ({FACT_WITH_CODES}) group by 1, 2
"""

SHIP_DELAY_BY_MODE = f"""
select ship_mode, cast(year(ship_date) as integer) as ship_year, count(*) as lines,
       avg(cast(ship_delay_days as double)) as avg_delay_days,
       count(*) filter (where ship_delay_days > 0) as late_lines,
       cast(count(*) filter (where ship_delay_days > 0) as double) / count(*) as late_share
from ({FACT_WITH_CODES}) where ship_delay_days is not null group by 1, 2
"""

SUPPLIER_MARGIN_BY_YEAR = f"""
select supplier_key, cast(year(order_date) as integer) as order_year, count(*) as lines,
       cast(sum(net_price) as decimal(36,4)) as revenue,
       cast(sum(supply_cost * quantity) as decimal(35,4)) as cost,
       cast(cast(sum(net_price) as decimal(36,4)) - cast(sum(supply_cost * quantity) as decimal(35,4))
            as decimal(37,4)) as margin
from ({FACT_ORDER_LINE_ITEM})
where net_price is not null and supply_cost is not null and quantity is not null
group by 1, 2
"""

UNSUPPLIED_LINE_PAIRS = """
select l.l_partkey, l.l_suppkey, count(*) as lines, count(distinct l.l_orderkey) as orders,
       min(l.l_shipdate) as first_ship_date, max(l.l_shipdate) as last_ship_date
from raw_lineitem l
where l.l_partkey is not null and l.l_suppkey is not null
  and not exists (select 1 from raw_partsupp ps where ps.ps_partkey = l.l_partkey and ps.ps_suppkey = l.l_suppkey)
group by 1, 2
"""

# Star tables as named CTEs, shared by the quality reports.
STAR_CTES = f"""
dim_customer as ({DIM_CUSTOMER}),
dim_supplier as ({DIM_SUPPLIER}),
dim_product as ({DIM_PRODUCT}),
dim_order_attribute as ({DIM_ORDER_ATTRIBUTE}),
dim_order_line_fulfillment as ({DIM_ORDER_LINE_FULFILLMENT}),
dim_date as ({DIM_DATE}),
fact_order_line_item as ({FACT_ORDER_LINE_ITEM})
"""

_TABLE_RULES = [
    ("dim_customer", "customer_key", ["customer_key", "customer_name", "nation_name", "region_name"],
     ["customer_key", "customer_name", "nation_key"]),
    ("dim_supplier", "supplier_key", ["supplier_key", "supplier_name", "nation_name", "region_name"],
     ["supplier_key", "supplier_name", "nation_key"]),
    ("dim_product", "product_key", ["product_key", "product_name", "mfgr", "brand", "product_type", "product_size"],
     ["product_key", "product_name"]),
    ("dim_order_attribute", "order_attribute_key",
     ["order_attribute_key", "order_status", "order_priority", "ship_priority"],
     ["order_attribute_key", "order_status"]),
    ("dim_order_line_fulfillment", "order_line_fulfillment_key",
     ["order_line_fulfillment_key", "return_flag", "order_line_status", "ship_mode"],
     ["order_line_fulfillment_key"]),
    ("fact_order_line_item", "order_line_item_key",
     ["order_line_item_key", "customer_key", "product_key", "supplier_key", "order_attribute_key",
      "order_line_fulfillment_key", "order_date", "quantity", "extended_price", "discount", "supply_cost"],
     ["order_line_item_key", "order_key", "product_key", "customer_key", "order_attribute_key",
      "order_line_fulfillment_key"]),
]
_FIRST_COLUMN = {
    "dim_customer": "customer_key", "dim_supplier": "supplier_key", "dim_product": "product_key",
    "dim_order_attribute": "order_attribute_key", "dim_order_line_fulfillment": "order_line_fulfillment_key",
    "fact_order_line_item": "order_line_item_key",
}
_REGIONS = "('AFRICA', 'AMERICA', 'ASIA', 'EUROPE', 'MIDDLE EAST')"
_ACCEPTED = [
    ("dim_customer", "region_name", _REGIONS),
    ("dim_supplier", "region_name", _REGIONS),
    ("dim_order_attribute", "order_status", "('F', 'O', 'P')"),
    ("dim_order_attribute", "order_priority", "('1-URGENT', '2-HIGH', '3-MEDIUM', '4-NOT SPECIFIED', '5-LOW')"),
    ("dim_order_line_fulfillment", "return_flag", "('R', 'A', 'N')"),
    ("dim_order_line_fulfillment", "order_line_status", "('O', 'F')"),
]
_RELATIONSHIPS = [
    ("customer_key", "dim_customer", "customer_key"),
    ("product_key", "dim_product", "product_key"),
    ("supplier_key", "dim_supplier", "supplier_key"),
    ("order_attribute_key", "dim_order_attribute", "order_attribute_key"),
    ("order_line_fulfillment_key", "dim_order_line_fulfillment", "order_line_fulfillment_key"),
    ("order_date", "dim_date", "date_iso"),
]


def _with_star(body: str) -> str:
    return f"with {STAR_CTES} {body}"


NULL_ROW_COUNTS = _with_star(" union all ".join(
    f"select '{t}' as table_name, count(*) filter (where {' or '.join(c + ' is null' for c in nr)}) as null_rows from {t}"
    for t, _, _, nr in _TABLE_RULES
))

DUPLICATE_KEYS = _with_star(" union all ".join(
    f"select '{t}' as table_name, cast({k} as varchar) as key_value, count(*) as dup_count from {t} "
    f"group by {k} having count(*) > 1"
    for t, k, _, _ in _TABLE_RULES
))

NOT_NULL_FAILURES = _with_star(" union all ".join(
    f"select '{t}' as table_name, '{c}' as column_name, cast({_FIRST_COLUMN[t]} as varchar) as row_key "
    f"from {t} where {c} is null"
    for t, _, nn, _ in _TABLE_RULES for c in nn
))

UNIQUE_FAILURES = _with_star(" union all ".join(
    f"select '{t}' as table_name, '{k}' as column_name, cast({k} as varchar) as value, count(*) as occurrences "
    f"from {t} where {k} is not null group by {k} having count(*) > 1"
    for t, k, _, _ in _TABLE_RULES
))

ACCEPTED_VALUE_FAILURES = _with_star(" union all ".join(
    f"select '{t}' as table_name, '{c}' as column_name, cast({c} as varchar) as value, count(*) as n_records "
    f"from {t} where {c} is not null and {c} not in {vals} group by {c}"
    for t, c, vals in _ACCEPTED
))

RELATIONSHIP_FAILURES = _with_star(" union all ".join(
    f"select '{c}' as column_name, cast(f.{c} as varchar) as value, count(*) as child_rows "
    f"from fact_order_line_item f where f.{c} is not null "
    f"and not exists (select 1 from {pt} p where p.{pc} = f.{c}) group by f.{c}"
    for c, pt, pc in _RELATIONSHIPS
))


def _status(expr: str) -> str:
    return f"{expr} as failures, case when {expr} = 0 then 'pass' else 'fail' end as status"


RUN_DATA_TESTS = _with_star(" union all ".join(
    [f"select 'not_null' as test_type, '{t}' as table_name, '{c}' as column_name, "
     f"{_status(f'(select count(*) from {t} where {c} is null)')}"
     for t, _, nn, _ in _TABLE_RULES for c in nn]
    + [f"select 'unique', '{t}', '{k}', "
       f"{_status(f'(select count(*) from (select {k} from {t} where {k} is not null group by {k} having count(*) > 1))')}"
       for t, k, _, _ in _TABLE_RULES]
    + [f"select 'accepted_values', '{t}', '{c}', "
       f"{_status(f'(select count(distinct {c}) from {t} where {c} is not null and {c} not in {vals})')}"
       for t, c, vals in _ACCEPTED]
    + [f"select 'relationships', 'fact_order_line_item', '{c}', "
       f"{_status(f'(select count(*) from fact_order_line_item f where f.{c} is not null and not exists (select 1 from {pt} p where p.{pc} = f.{c}))')}"
       for c, pt, pc in _RELATIONSHIPS]
))

BUILD_WAREHOUSE = f"""
with {STAR_CTES},
mart_customer_ltv as ({MART_CUSTOMER_LTV}),
mart_daily_sales_summary as ({MART_DAILY_SALES_SUMMARY})
select 'stg_region' as object_name, 'view' as kind, (select count(*) from ({STG_REGION})) as row_count
union all select 'stg_nation', 'view', (select count(*) from ({STG_NATION}))
union all select 'stg_customer', 'view', (select count(*) from ({STG_CUSTOMER}))
union all select 'stg_supplier', 'view', (select count(*) from ({STG_SUPPLIER}))
union all select 'stg_product', 'view', (select count(*) from ({STG_PRODUCT}))
union all select 'stg_product_supplier', 'view', (select count(*) from ({STG_PRODUCT_SUPPLIER}))
union all select 'stg_order', 'view', (select count(*) from ({STG_ORDER}))
union all select 'stg_order_line_item', 'view', (select count(*) from ({STG_ORDER_LINE_ITEM}))
union all select 'dim_customer', 'table', (select count(*) from dim_customer)
union all select 'dim_supplier', 'table', (select count(*) from dim_supplier)
union all select 'dim_product', 'table', (select count(*) from dim_product)
union all select 'dim_date', 'table', (select count(*) from dim_date)
union all select 'dim_order_attribute', 'table', (select count(*) from dim_order_attribute)
union all select 'dim_order_line_fulfillment', 'table', (select count(*) from dim_order_line_fulfillment)
union all select 'fact_order_line_item', 'table', (select count(*) from fact_order_line_item)
union all select 'mart_customer_ltv', 'table', (select count(*) from mart_customer_ltv)
union all select 'mart_daily_sales_summary', 'table', (select count(*) from mart_daily_sales_summary)
"""

CUSTOMER_SENSITIVE = """
select c.c_custkey, c.c_name, c.c_address, c.c_phone, cast(c.c_acctbal as decimal(12,2)) as c_acctbal,
       n.n_name as nation, r.r_name as region, c.c_mktsegment,
       'customer_' || cast(c.c_custkey as varchar) || '@company.com' as email,
       lpad(cast(abs(((c.c_custkey % 1000000000) * 123456789) % 1000000000) as varchar), 9, '0') as ssn_last_9
from raw_customer c
join raw_nation n on c.c_nationkey = n.n_nationkey
join raw_region r on n.n_regionkey = r.r_regionkey
"""

CUSTOMER_PUBLIC = f"""
select c_custkey, c_name, c_address, nation, region, c_mktsegment from ({CUSTOMER_SENSITIVE})
"""

_ROLES = "(values ('TPCH_ADMIN'), ('TPCH_ANALYST'), ('TPCH_VIEWER')) as roles(role)"
_MASKED_BALANCE = """cast(case when role in ('ACCOUNTADMIN', 'TPCH_ADMIN') then c_acctbal
                 when role = 'TPCH_ANALYST' then case when c_acctbal is null then null
                      when c_acctbal < 1000 then 1000 else floor(c_acctbal / 1000) * 1000 end
                 else null end as decimal(12,2))"""

MASKED_CUSTOMERS = f"""
select role, c_custkey, c_name, nation,
       case when role in ('ACCOUNTADMIN', 'TPCH_ADMIN') then email
            when role = 'TPCH_ANALYST' then regexp_replace(email, '^([^@]{{2}})[^@]+', '\\1***')
            else '***@company.com' end as email,
       case when role in ('ACCOUNTADMIN', 'TPCH_ADMIN') then c_phone
            when role = 'TPCH_ANALYST' then 'XXX-XXX-' || right(c_phone, 4)
            else 'XX-XXX-XXX-XXXX' end as c_phone,
       case when role in ('ACCOUNTADMIN', 'TPCH_ADMIN') then ssn_last_9 else '***-**-****' end as ssn_last_9,
       {_MASKED_BALANCE} as c_acctbal
from ({CUSTOMER_SENSITIVE}) s cross join {_ROLES}
"""

CUSTOMER_SUMMARY_BY_ROLE = f"""
with m as (select role, nation, {_MASKED_BALANCE} as bal from ({CUSTOMER_SENSITIVE}) s cross join {_ROLES})
select role, nation, count(*) as total_customers, cast({_avg('bal', 2, 6)} as decimal(16,6)) as avg_acctbal_range
from m group by role, nation
"""

SECURE_SHARE_EXPORT = f"""
select 'customer_public' as dataset_name, (select count(*) from ({CUSTOMER_PUBLIC})) as row_count,
       'c_custkey,c_name,c_address,nation,region,c_mktsegment' as column_list
union all
select 'customer_summary', (select count(*) from ({CUSTOMER_SUMMARY_BY_ROLE}) where role = 'TPCH_VIEWER'),
       'nation,total_customers,avg_acctbal_range'
"""

_PHONE_OK = "regexp_full_match({p}, '[0-9]{{10,15}}')"
_EMAIL_OK = "regexp_full_match({e}, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{{2,}}')"

VALIDATE_CONTACTS = f"""
with parties as (
  select 'customer' as party, c_custkey as party_key, c_phone as phone,
         'customer_' || cast(c_custkey as varchar) || '@company.com' as email from raw_customer
  union all
  select 'supplier', s_suppkey, s_phone, cast(null as varchar) from raw_supplier)
select party, party_key, phone, email, {_PHONE_OK.format(p='phone')} as is_phone_valid,
       {_EMAIL_OK.format(e='email')} as is_email_valid
from parties
"""

CONTACT_QUALITY_BY_NATION = f"""
select nation_name, count(*) as customers,
       count(*) filter (where customer_phone is not null and {_PHONE_OK.format(p='customer_phone')}) as valid_phones,
       count(*) filter (where customer_phone is not null and not {_PHONE_OK.format(p='customer_phone')}) as invalid_phones,
       count(*) filter (where customer_phone is null) as missing_phones,
       cast(count(*) filter (where customer_phone is not null and {_PHONE_OK.format(p='customer_phone')}) as double)
         / count(*) as valid_share
from ({DIM_CUSTOMER}) group by nation_name
"""

# Change feeds.
_ENTITY = {
    "orders": ("raw_orders", "landing_orders", ["o_orderkey"],
               ["o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority", "o_clerk",
                "o_shippriority", "o_comment"], ["o_totalprice"]),
    "customer": ("raw_customer", "landing_customer", ["c_custkey"],
                 ["c_name", "c_address", "c_nationkey", "c_phone", "c_acctbal", "c_mktsegment", "c_comment"],
                 ["c_acctbal"]),
    "lineitem": ("raw_lineitem", "landing_lineitem", ["l_orderkey", "l_linenumber"],
                 ["l_partkey", "l_suppkey", "l_quantity", "l_extendedprice", "l_discount", "l_tax",
                  "l_returnflag", "l_linestatus", "l_shipdate", "l_commitdate", "l_receiptdate",
                  "l_shipinstruct", "l_shipmode", "l_comment"],
                 ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]),
}
_RAW_ORDER = {
    "orders": ["o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority",
               "o_clerk", "o_shippriority", "o_comment"],
    "customer": ["c_custkey", "c_name", "c_address", "c_nationkey", "c_phone", "c_acctbal", "c_mktsegment",
                 "c_comment"],
    "lineitem": ["l_orderkey", "l_partkey", "l_suppkey", "l_linenumber", "l_quantity", "l_extendedprice",
                 "l_discount", "l_tax", "l_returnflag", "l_linestatus", "l_shipdate", "l_commitdate",
                 "l_receiptdate", "l_shipinstruct", "l_shipmode", "l_comment"],
}


def _winners(entity: str, feed: str | None = None) -> str:
    """Newest change per key: time desc, INSERT before DELETE, file desc, then the row's values desc."""
    _, landing, keys, others, _ = _ENTITY[entity]
    source = feed or landing
    if entity == "orders":
        source = f"(select * from {source} where action = 'INSERT')"
    payload = [c for c in others] + ["ingestion_time", "file_name", "action"]
    order = ", ".join(
        ["ingestion_time desc nulls last",
         "case action when 'INSERT' then 1 when 'DELETE' then 0 else -1 end desc",
         "file_name desc nulls last"]
        + [f"{c} desc nulls last" for c in payload]
    )
    return f"""
select * exclude (_rn) from (
  select *, row_number() over (partition by {', '.join(keys)} order by {order}) as _rn from {source})
where _rn = 1
"""


def _merge(entity: str, target: str | None = None, feed: str | None = None) -> str:
    raw, _, keys, others, money = _ENTITY[entity]
    target = target or raw
    on = " and ".join(f"t.{k} = w.{k}" for k in keys)
    cols = _RAW_ORDER[entity]
    w_cols = ", ".join(
        f"cast(w.{c} as decimal(12,2)) as {c}" if c in money else f"w.{c}" for c in cols
    )
    upd_cols = ", ".join(
        f"t.{c}" if c in keys else (f"cast(w.{c} as decimal(12,2)) as {c}" if c in money else f"w.{c}")
        for c in cols
    )
    t_cols = ", ".join(f"t.{c}" for c in cols)
    return f"""
with w as ({_winners(entity, feed)}), t as (select {', '.join(cols)} from {target})
select {t_cols} from t where not exists (select 1 from w where {on})
union all
select {upd_cols} from t join w on {on} where w.action = 'INSERT'
union all
select {w_cols} from w where w.action = 'INSERT' and not exists (select 1 from t where {on})
"""


MERGE_ORDERS_CHANGES = _merge("orders")
MERGE_CUSTOMER_CHANGES = _merge("customer")
MERGE_LINEITEM_CHANGES = _merge("lineitem")

LATEST_CHANGE_PER_KEY = f"""
select c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment,
       ingestion_time, file_name, action
from ({_winners('customer')})
"""


def _summary(entity: str) -> str:
    raw, landing, keys, _, _ = _ENTITY[entity]
    on = " and ".join(f"t.{k} = w.{k}" for k in keys)
    return f"""
select '{entity}' as entity,
  (select count(*) from {landing}) as changes_consumed,
  (select count(*) from w_{entity}) as winners,
  (select count(*) from w_{entity} w where action = 'INSERT' and not exists (select 1 from {raw} t where {on})) as rows_inserted,
  (select count(*) from {raw} t join w_{entity} w on {on} where w.action = 'INSERT') as rows_updated,
  (select count(*) from {raw} t join w_{entity} w on {on} where w.action = 'DELETE') as rows_deleted
"""


MERGE_SUMMARY = f"""
with w_orders as ({_winners('orders')}), w_customer as ({_winners('customer')}),
     w_lineitem as ({_winners('lineitem')}),
     s as ({_summary('orders')} union all {_summary('customer')} union all {_summary('lineitem')})
select entity, changes_consumed, winners, rows_inserted, rows_updated, rows_deleted,
       rows_inserted + rows_updated + rows_deleted as rows_merged,
       case when changes_consumed = 0 then 'No changes detected in stream.'
            else 'Merged ' || cast(rows_inserted + rows_updated + rows_deleted as varchar) || ' rows.' end as message
from s
"""

CUSTOMER_CHANGE_LOG = f"""
with before as (select {', '.join(_RAW_ORDER['customer'])} from raw_customer),
     after as ({MERGE_CUSTOMER_CHANGES})
(select *, 'DELETE' as action from (select * from before except all select * from after))
union all
(select *, 'INSERT' as action from (select * from after except all select * from before))
"""

PENDING_CHANGES = " union all ".join(
    f"""select '{e}' as feed, count(*) as pending_rows, count(distinct file_name) as pending_files,
       min(ingestion_time) as oldest_pending, max(ingestion_time) as newest_pending
from landing_{e} where ingestion_time >= timestamp '2026-06-08 00:00:00'"""
    for e in ("orders", "customer", "lineitem")
)

_NULL_KEY = {"orders": "o_orderkey is null", "customer": "c_custkey is null",
             "lineitem": "l_orderkey is null or l_linenumber is null"}

LANDING_LOAD_AUDIT = " union all ".join(
    f"""select '{e}' as feed, file_name, count(*) as rows,
       count(*) filter (where action = 'INSERT') as insert_rows,
       count(*) filter (where action = 'DELETE') as delete_rows,
       count(*) filter (where {_NULL_KEY[e]}) as null_key_rows,
       max(ingestion_time) as ingestion_time,
       try_strptime(nullif(regexp_extract(file_name, '(?:^|/){e}_([0-9]{{8}}T[0-9]{{6}})', 1), ''), '%Y%m%dT%H%M%S')
         as produced_at,
       cast(floor(date_diff('microsecond',
         try_strptime(nullif(regexp_extract(file_name, '(?:^|/){e}_([0-9]{{8}}T[0-9]{{6}})', 1), ''), '%Y%m%dT%H%M%S'),
         max(ingestion_time)) / 60000000.0) as bigint) as delay_minutes,
       floor(date_diff('microsecond',
         try_strptime(nullif(regexp_extract(file_name, '(?:^|/){e}_([0-9]{{8}}T[0-9]{{6}})', 1), ''), '%Y%m%dT%H%M%S'),
         max(ingestion_time)) / 60000000.0) > 1440 as is_late
from landing_{e} group by file_name"""
    for e in ("orders", "customer", "lineitem")
)

LANDING_REPLAYED_ROWS = " union all ".join(
    f"""select '{e}' as feed, file_name, count(*) as distinct_rows, cast(sum(n - 1) as bigint) as extra_rows
from (select file_name, count(*) as n from landing_{e} group by all_columns_{e} having count(*) > 1)
group by file_name"""
    for e in ("orders", "customer", "lineitem")
)
for _e, (_r, _l, _k, _o, _m) in _ENTITY.items():
    _all = ", ".join(_RAW_ORDER[_e] + ["ingestion_time", "file_name", "action"])
    LANDING_REPLAYED_ROWS = LANDING_REPLAYED_ROWS.replace(
        f"select file_name, count(*) as n from landing_{_e} group by all_columns_{_e}",
        f"select file_name, count(*) as n from landing_{_e} group by {_all}",
    )

BACKFILL_LANDING_BATCH = """
select o_orderkey, o_custkey, o_orderstatus, cast(o_totalprice as decimal(15,2)) as o_totalprice, o_orderdate,
       o_orderpriority, o_clerk, o_shippriority, o_comment,
       timestamp '2026-07-01 00:00:00' as ingestion_time,
       'manual_test_batch_2026-07-01 00:00:00.000' as file_name, 'INSERT' as action
from raw_orders
"""

_MERGED_FACT = _fact(STG_ORDER_LINE_ITEM.replace("from raw_lineitem l", "from merged_lineitem l").replace(
    "left join raw_orders o", "left join merged_orders o"))

INCREMENTAL_DAILY_SALES_REFRESH = f"""
with merged_orders as ({MERGE_ORDERS_CHANGES}),
     merged_lineitem as ({MERGE_LINEITEM_CHANGES})
{_daily(_order_values(_MERGED_FACT))}
"""

EXPECTED = {
    "stg_region": STG_REGION,
    "stg_nation": STG_NATION,
    "stg_customer": STG_CUSTOMER,
    "stg_supplier": STG_SUPPLIER,
    "stg_product": STG_PRODUCT,
    "stg_product_supplier": STG_PRODUCT_SUPPLIER,
    "stg_order": STG_ORDER,
    "stg_order_line_item": STG_ORDER_LINE_ITEM,
    "dim_customer": DIM_CUSTOMER,
    "dim_supplier": DIM_SUPPLIER,
    "dim_product": DIM_PRODUCT,
    "dim_order_attribute": DIM_ORDER_ATTRIBUTE,
    "dim_order_line_fulfillment": DIM_ORDER_LINE_FULFILLMENT,
    "fact_order_line_item": FACT_ORDER_LINE_ITEM,
    "build_warehouse": BUILD_WAREHOUSE,
    "order_values": ORDER_VALUES,
    "mart_customer_ltv": MART_CUSTOMER_LTV,
    "mart_daily_sales_summary": MART_DAILY_SALES_SUMMARY,
    "customer_rfm_scores": CUSTOMER_RFM_SCORES,
    "monthly_sales_stats": MONTHLY_SALES_STATS,
    "rfm_member_tiers": RFM_MEMBER_TIERS,
    "customer_tier_by_region": CUSTOMER_TIER_BY_REGION,
    "top_customers_by_spend": TOP_CUSTOMERS_BY_SPEND,
    "order_total_reconciliation": ORDER_TOTAL_RECONCILIATION,
    "customers_by_nation": CUSTOMERS_BY_NATION,
    "orders_by_status": ORDERS_BY_STATUS,
    "top_products": TOP_PRODUCTS,
    "monthly_revenue_by_status": MONTHLY_REVENUE_BY_STATUS,
    "revenue_by_region_month": REVENUE_BY_REGION_MONTH,
    "returns_by_month": RETURNS_BY_MONTH,
    "ship_delay_by_mode": SHIP_DELAY_BY_MODE,
    "supplier_margin_by_year": SUPPLIER_MARGIN_BY_YEAR,
    "unsupplied_line_pairs": UNSUPPLIED_LINE_PAIRS,
    "null_row_counts": NULL_ROW_COUNTS,
    "duplicate_keys": DUPLICATE_KEYS,
    "not_null_failures": NOT_NULL_FAILURES,
    "unique_failures": UNIQUE_FAILURES,
    "accepted_value_failures": ACCEPTED_VALUE_FAILURES,
    "relationship_failures": RELATIONSHIP_FAILURES,
    "run_data_tests": RUN_DATA_TESTS,
    "customer_sensitive": CUSTOMER_SENSITIVE,
    "masked_customers": MASKED_CUSTOMERS,
    "customer_public": CUSTOMER_PUBLIC,
    "customer_summary_by_role": CUSTOMER_SUMMARY_BY_ROLE,
    "secure_share_export": SECURE_SHARE_EXPORT,
    "validate_contacts": VALIDATE_CONTACTS,
    "contact_quality_by_nation": CONTACT_QUALITY_BY_NATION,
    "merge_orders_changes": MERGE_ORDERS_CHANGES,
    "merge_customer_changes": MERGE_CUSTOMER_CHANGES,
    "merge_lineitem_changes": MERGE_LINEITEM_CHANGES,
    "merge_summary": MERGE_SUMMARY,
    "latest_change_per_key": LATEST_CHANGE_PER_KEY,
    "customer_change_log": CUSTOMER_CHANGE_LOG,
    "pending_changes": PENDING_CHANGES,
    "landing_load_audit": LANDING_LOAD_AUDIT,
    "landing_replayed_rows": LANDING_REPLAYED_ROWS,
    "backfill_landing_batch": BACKFILL_LANDING_BATCH,
    "incremental_daily_sales_refresh": INCREMENTAL_DAILY_SALES_REFRESH,
}
