"""Sales marts and customer analytics over the star and the order headers.

Three notions of revenue coexist and do not reconcile: the fact's discounted
and taxed line prices (``order_values`` and the marts built on it), the order
headers' total price (RFM and the monthly trend) and gross line price
(monthly revenue by status).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.sql import register_sql_functions
from tallyhouse.functions.tiers import customer_tier
from tallyhouse.plans import star
from tallyhouse.sources.tables import Sources
from tallyhouse.workspace import save_table, save_view

ACTIVE_DAYS = 90
RFM_AS_OF = "1998-08-02"


def _round2(c: Column) -> Column:
    return F.round(c, 2).cast("decimal(38,2)")


def order_values(fact: DataFrame) -> DataFrame:
    """Sum of final prices per (order, customer, order date), NULL a value in each."""
    return fact.groupBy("order_key", "customer_key", "order_date").agg(
        F.sum("final_price").cast("decimal(38,6)").alias("order_value")
    )


def mart_customer_ltv(fact: DataFrame, dim_customer: DataFrame, active_days: int = ACTIVE_DAYS) -> DataFrame:
    """Lifetime value per customer with order lines.

    Activity compares each customer's last order with the latest order date of
    the whole fact, computed once as a scalar subquery. Tiers use strict limits.
    """
    ov = order_values(fact)
    latest = ov.agg(F.max("order_date")).scalar()
    per_customer = ov.groupBy("customer_key").agg(
        F.countDistinct("order_key").alias("total_order"),
        _round2(F.sum("order_value")).alias("total_spent"),
        _round2(F.avg("order_value")).alias("avg_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    dims = dim_customer.select(
        F.col("customer_key").alias("_ck"), "customer_name", "nation_name", "region_name",
        "customer_mktsegment",
    )
    joined = per_customer.join(dims, per_customer["customer_key"] == dims["_ck"], "left")
    return joined.select(
        "customer_key", "customer_name", "nation_name", "region_name", "customer_mktsegment",
        "total_order", "total_spent", "avg_order_value", "first_order_date", "last_order_date",
        F.datediff("last_order_date", "first_order_date").alias("customer_tenure_days"),
        customer_tier("total_spent", inclusive=False).alias("customer_tier"),
        (F.col("last_order_date") >= F.date_sub(latest, active_days)).alias("is_active"),
    )


def mart_daily_sales_summary(fact: DataFrame) -> DataFrame:
    """Per order date: distinct orders and customers and order-value statistics, by date."""
    ov = order_values(fact)
    d = F.col("order_date")
    return (
        ov.groupBy(d.alias("summary_date"))
        .agg(
            F.countDistinct("order_key").alias("total_order"),
            F.countDistinct("customer_key").alias("total_customer"),
            _round2(F.sum("order_value")).alias("total_revenue"),
            _round2(F.avg("order_value")).alias("avg_order_value"),
            _round2(F.min("order_value")).alias("min_order_value"),
            _round2(F.max("order_value")).alias("max_order_value"),
        )
        .select(
            "summary_date",
            F.year("summary_date").alias("order_year"),
            F.month("summary_date").alias("order_month"),
            F.quarter("summary_date").alias("order_quarter"),
            "total_order", "total_customer", "total_revenue", "avg_order_value",
            "min_order_value", "max_order_value",
        )
        .orderBy("summary_date")
    )


def customer_rfm_scores(customer: DataFrame, orders: DataFrame, as_of: str | None = None) -> DataFrame:
    """Raw recency, frequency and monetary values for every customer.

    Orders are aggregated per customer key before the join, so a customer
    holding a large share of all orders is reduced map-side and the join sees
    one row per customer. ``as_of`` defaults to today.
    """
    as_of_col = F.current_date() if as_of is None else F.lit(_dt.date.fromisoformat(as_of))
    per_key = orders.groupBy(F.col("o_custkey").alias("_ck")).agg(
        F.max("o_orderdate").alias("_last"),
        F.count("o_orderkey").alias("_freq"),
        F.sum("o_totalprice").alias("_money"),
    )
    joined = customer.select("c_custkey", "c_name").join(
        per_key, F.col("c_custkey") == F.col("_ck"), "left"
    )
    grouped = joined.groupBy("c_custkey", "c_name").agg(
        F.max("_last").alias("last_order_date"),
        F.coalesce(F.sum("_freq"), F.lit(0)).cast("bigint").alias("frequency"),
        F.sum("_money").cast("decimal(22,2)").alias("monetary"),
    )
    return grouped.select(
        "c_custkey", "c_name", "last_order_date", "frequency",
        F.coalesce(F.col("monetary"), F.lit(0).cast("decimal(22,2)")).alias("monetary"),
        F.coalesce(F.datediff(as_of_col, F.col("last_order_date")), F.lit(0)).alias("recency_days"),
    )


def rfm_preview(rfm: DataFrame, n: int = 10) -> DataFrame:
    """The customers who ordered, as previewed after saving the RFM table."""
    return rfm.filter(F.col("frequency") > 0).orderBy("c_custkey").limit(n)


def monthly_sales_stats(orders: DataFrame) -> DataFrame:
    """Per first-of-month date: order count, total and unrounded mean total price."""
    return (
        orders.groupBy(F.trunc("o_orderdate", "month").alias("month"))
        .agg(
            F.count("o_orderkey").alias("order_count"),
            F.sum("o_totalprice").cast("decimal(22,2)").alias("total_revenue"),
            F.avg("o_totalprice").cast("decimal(16,6)").alias("avg_order_value"),
        )
        .orderBy("month")
    )


def rfm_member_tiers(rfm: DataFrame) -> DataFrame:
    """Inclusive-limit tier of each customer's order-header spend, via the SQL tier function."""
    register_sql_functions(rfm.sparkSession)
    return rfm.filter(F.col("monetary").isNotNull()).select(
        "c_custkey", "c_name", "monetary",
        F.call_function("udf_customer_tier", F.col("monetary")).alias("member_tier"),
    )


def customer_tier_by_region(ltv: DataFrame) -> DataFrame:
    return ltv.groupBy("region_name", "customer_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("is_active")).alias("active_customers"),
        F.sum("total_spent").cast("decimal(38,2)").alias("total_spent"),
    )


def top_customers_by_spend(ltv: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest spenders, ranked by spend then key; the top-k is the feature."""
    ranked = ltv.filter(F.col("customer_key").isNotNull() & F.col("total_spent").isNotNull())
    top = ranked.orderBy(F.col("total_spent").desc(), F.col("customer_key").asc()).limit(k)
    # The window runs over at most k rows.
    w = Window.orderBy(F.col("total_spent").desc(), F.col("customer_key").asc())
    return top.select(
        F.row_number().over(w).alias("rank_no"),
        "customer_key", "customer_name", "customer_tier", "total_spent",
    )


CHURN_DAYS = 365


def customer_churn_flags(rfm: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Loyal or churned, from recency as of the RFM date and the inclusive spend tier.

    ``no_orders``: never ordered. ``churned``: last order more than
    ``churn_days`` before the as-of date. ``loyal``: not churned and in the VIP
    tier. ``active``: everyone else.
    """
    tier = customer_tier("monetary", inclusive=True)
    status = (
        F.when(F.col("frequency") == 0, F.lit("no_orders"))
        .when(F.col("recency_days") > churn_days, F.lit("churned"))
        .when(tier == F.lit("VIP"), F.lit("loyal"))
        .otherwise(F.lit("active"))
    )
    return rfm.select(
        "c_custkey", "c_name", "last_order_date", "frequency", "monetary", "recency_days",
        tier.alias("member_tier"), status.alias("churn_status"),
    )


QUINTILES = [0.2, 0.4, 0.6, 0.8]


def _score(value: Column, cuts: Column, higher_is_better: bool = True) -> Column:
    """1 to 5: one more than the number of cut points below ``value`` (reversed for recency)."""
    above = sum((F.when(value > cuts[i], 1).otherwise(0) for i in range(len(QUINTILES))), F.lit(0))
    score = F.lit(1) + above
    return (score if higher_is_better else F.lit(6) - score).cast("int")


def rfm_segments(rfm: DataFrame, accuracy: int = 10000) -> DataFrame:
    """RFM scores 1-5 and a segment for every customer who ordered.

    Cut points are approximate quintiles over the customers who ordered,
    computed once as scalar subqueries, so scoring is a plain projection with
    no global sort or window. Recent, frequent and high-spending customers
    score 5. Segments: ``champions`` (R, F and M at least 4), ``loyal`` (R and F
    at least 3), ``new_or_promising`` (R at least 4, F at most 2), ``at_risk``
    (R at most 2, F at least 3), ``hibernating`` (R and F at most 2), else
    ``needs_attention``.
    """
    ordered = rfm.filter(F.col("frequency") > 0)
    cuts = ordered.agg(
        F.percentile_approx("recency_days", QUINTILES, accuracy).alias("r"),
        F.percentile_approx("frequency", QUINTILES, accuracy).alias("f"),
        F.percentile_approx("monetary", QUINTILES, accuracy).alias("m"),
    )
    r = _score(F.col("recency_days"), cuts.select("r").scalar(), higher_is_better=False)
    f = _score(F.col("frequency"), cuts.select("f").scalar())
    m = _score(F.col("monetary"), cuts.select("m").scalar())
    scored = ordered.select(
        "c_custkey", "c_name", "recency_days", "frequency", "monetary",
        r.alias("r_score"), f.alias("f_score"), m.alias("m_score"),
    )
    rs, fs, ms = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = (
        F.when((rs >= 4) & (fs >= 4) & (ms >= 4), F.lit("champions"))
        .when((rs >= 3) & (fs >= 3), F.lit("loyal"))
        .when((rs >= 4) & (fs <= 2), F.lit("new_or_promising"))
        .when((rs <= 2) & (fs >= 3), F.lit("at_risk"))
        .when((rs <= 2) & (fs <= 2), F.lit("hibernating"))
        .otherwise(F.lit("needs_attention"))
    )
    return scored.withColumns({
        "rfm_score": F.concat(rs.cast("string"), fs.cast("string"), ms.cast("string")),
        "segment": segment,
    })


FORECAST_HORIZON = 12
# First and last whole month of regular trade.
FORECAST_FROM, FORECAST_TO = "1992-01-01", "1998-02-01"


def revenue_forecast(monthly: DataFrame, first: str = FORECAST_FROM, last: str = FORECAST_TO,
                     horizon: int = FORECAST_HORIZON) -> DataFrame:
    """Linear-trend forecast of monthly revenue for the ``horizon`` months after ``last``.

    The trend is a least-squares line of total revenue over the month index,
    fitted with Spark's regression aggregates on the months from ``first`` to
    ``last`` (dates of their first days), so that neither a month still under
    way nor stray dates tilt it. Output: every month with orders, inside that
    range or not, with its actual and trend revenue (kind ``actual``), and the
    forecast months (kind ``forecast``, actual NULL). Without two months to fit
    on, the trend is NULL.
    """
    idx = (F.year("month") * 12 + F.month("month") - 1).cast("double")
    months = monthly.filter(F.col("month").isNotNull()).withColumn("_x", idx)
    train = months.filter(F.col("month").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    y = F.col("total_revenue").cast("double")
    fit = train.agg(
        F.regr_slope(y, F.col("_x")).alias("slope"),
        F.regr_intercept(y, F.col("_x")).alias("intercept"),
    )
    slope = fit.select("slope").scalar()
    intercept = fit.select("intercept").scalar()
    actual = months.select(
        "month", F.lit("actual").alias("kind"),
        F.col("total_revenue").cast("decimal(22,2)").alias("actual_revenue"),
        (intercept + slope * F.col("_x")).cast("decimal(22,2)").alias("trend_revenue"),
    )
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    future = fit.select(
        "slope", "intercept", ahead.alias("_step")
    ).withColumn("month", F.add_months(F.lit(last).cast("date"), F.col("_step"))).select(
        "month",
        F.lit("forecast").alias("kind"),
        F.lit(None).cast("decimal(22,2)").alias("actual_revenue"),
        (F.col("intercept") + F.col("slope") * idx).cast(
            "decimal(22,2)").alias("trend_revenue"),
    )
    return actual.unionByName(future)


def order_total_reconciliation(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Header total against the rounded sum of its lines' final prices, classified.

    Lines are aggregated per order key before the join, so the join sees one
    row per order on each side.
    """
    heads = orders.filter(F.col("o_orderkey").isNotNull()).dropDuplicates(["o_orderkey"]).select(
        "o_orderkey", F.col("o_totalprice").alias("header_total")
    )
    line_value = (
        F.col("l_extendedprice") * (F.lit(1) - F.col("l_discount")) * (F.lit(1) + F.col("l_tax"))
    )
    lines = lineitem.groupBy(F.col("l_orderkey").alias("_ok")).agg(
        F.sum(line_value).alias("_sum"), F.count(F.lit(1)).alias("_lines")
    )
    joined = heads.join(lines, heads["o_orderkey"] == lines["_ok"], "left")
    line_total = _round2(F.col("_sum"))
    diff = (F.col("header_total") - line_total).cast("decimal(38,2)")
    return joined.select(
        "o_orderkey", "header_total", line_total.alias("line_total"), diff.alias("difference"),
        F.when(F.col("_lines").isNull(), F.lit("no_lines"))
        .when(diff == 0, F.lit("match"))
        .otherwise(F.lit("mismatch")).alias("status"),
    )


# Jobs over the raw tables in ``root``.

def _fact(src: Sources) -> DataFrame:
    return star.star_frames(src, supply_cost=False)["fact_order_line_item"]


def order_values_job(spark: SparkSession, root: str) -> DataFrame:
    """Order values from the line fact."""
    return order_values(_fact(Sources(spark, root)))


def ltv_frame(src: Sources) -> DataFrame:
    frames = star.star_frames(src, supply_cost=False)
    return mart_customer_ltv(frames["fact_order_line_item"], frames["dim_customer"])


def mart_customer_ltv_job(spark: SparkSession, root: str) -> DataFrame:
    """Build and replace the customer lifetime value mart."""
    return save_table(ltv_frame(Sources(spark, root)), "mart_customer_ltv")


def mart_daily_sales_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Build and replace the daily sales mart, saved in date order."""
    return save_table(mart_daily_sales_summary(_fact(Sources(spark, root))), "mart_daily_sales_summary")


def _rfm(src: Sources) -> DataFrame:
    return customer_rfm_scores(src["raw_customer"], src["raw_orders"], as_of=RFM_AS_OF)


def customer_rfm_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace the customer RFM table (as of the last order date of the data set).

    The session view ``customer_rfm_preview`` shows the first customers who ordered.
    """
    saved = save_table(_rfm(Sources(spark, root)), "customer_rfm_scores")
    save_view(rfm_preview(saved), "customer_rfm_preview")
    return saved


def monthly_sales_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace the monthly sales table and return it in month order."""
    saved = save_table(monthly_sales_stats(Sources(spark, root)["raw_orders"]), "monthly_sales_stats")
    return saved.orderBy("month")


def rfm_member_tiers_job(spark: SparkSession, root: str) -> DataFrame:
    return rfm_member_tiers(_rfm(Sources(spark, root)))


def customer_tier_by_region_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_tier_by_region(ltv_frame(Sources(spark, root)))


def top_customers_by_spend_job(spark: SparkSession, root: str) -> DataFrame:
    return top_customers_by_spend(ltv_frame(Sources(spark, root)))


def rfm_segments_job(spark: SparkSession, root: str) -> DataFrame:
    """RFM scores and segments of the customers who ordered (as of the data set's last order date)."""
    return rfm_segments(_rfm(Sources(spark, root)))


def customer_churn_flags_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_churn_flags(_rfm(Sources(spark, root)))


def revenue_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_forecast(monthly_sales_stats(Sources(spark, root)["raw_orders"]))


def order_total_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return order_total_reconciliation(src["raw_orders"], src["raw_lineitem"])
