"""How likely each customer is to order again, learned from what customers did a year earlier."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.tables import Sources

AS_OF = dt.date(1997, 9, 1)
HORIZON_MONTHS = 6
FEATURES = ["yearly_rate", "log_orders", "recent_orders", "years_since_last"]


def _habits(orders: DataFrame, as_of: dt.date, first_day: Column) -> DataFrame:
    """Per customer with an order before ``as_of``: what is known of it then, and whether it orders in the months after."""
    day = F.lit(as_of)
    before = F.col("o_orderdate") < day
    after = (F.col("o_orderdate") >= day) & (F.col("o_orderdate") < F.add_months(day, HORIZON_MONTHS))
    known = orders.groupBy("o_custkey").agg(
        F.count_if(before).alias("past_orders"), F.count_if(before & (F.col("o_orderdate") >= F.add_months(day, -12))).alias("recent"),
        F.max(F.when(before, F.col("o_orderdate"))).alias("last"), (F.count_if(after) > 0).alias("ordered_again")).filter("past_orders > 0")
    years = F.greatest(F.datediff(day, first_day) / 365.25, F.lit(1.0))
    return known.select(
        "o_custkey", "past_orders", "ordered_again", F.log1p(F.col("past_orders") / years).alias("yearly_rate"),
        F.log1p("past_orders").alias("log_orders"), F.log1p("recent").alias("recent_orders"),
        F.least(F.datediff(day, F.col("last")) / 365.25, F.lit(10.0)).alias("years_since_last"))


def repurchase_scores(orders: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per customer with an order before ``as_of``: its orders, whether it orders in the next half year, and the chance estimated for that.

    A logistic regression is fitted to the same half year one year earlier, so
    no order from ``as_of`` on has any influence on a chance. Orders loaded
    twice count once; those without customer or date are left out. Without
    any customer to learn from, every chance is one half.
    """
    once = orders.filter("o_custkey is not null and o_orderdate is not null").groupBy("o_orderkey").agg(
        F.min("o_custkey").alias("o_custkey"), F.min("o_orderdate").alias("o_orderdate"))
    # The day the order book begins, leaving out the one order in a hundred with the oldest dates, which may be typing errors.
    # One date is fetched, so that the regression's plans hold no subquery.
    first_day = F.lit(once.filter(F.col("o_orderdate") < F.lit(as_of)).agg(F.percentile_approx("o_orderdate", 0.01)).first()[0]).cast("date")
    earlier = as_of.replace(year=as_of.year - 1)
    learned = _habits(once.filter(F.col("o_orderdate") < F.lit(as_of)), earlier, first_day)
    now = _habits(once, as_of, first_day)
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    examples = assemble.transform(learned.withColumn("label", F.col("ordered_again").cast("double"))).select("features", "label")
    if examples.isEmpty():
        return now.select("o_custkey", "past_orders", "ordered_again", F.lit(0.5).alias("probability"))
    model = LogisticRegression(regParam=0.001).fit(examples)
    # Only the fitted numbers go to the tasks: the model also holds its session, which Spark cannot send once a query has been observed in it.
    score = sum(F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)) + float(model.intercept)
    return now.select("o_custkey", "past_orders", "ordered_again", (1 / (1 + F.exp(-score))).alias("probability"))


def repurchase_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return repurchase_scores(Sources(spark, root)["raw_orders"])
