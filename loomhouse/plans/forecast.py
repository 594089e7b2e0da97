"""Forecasts each craftsman's orders of the next month.

The forecast starts from the craftsman's orders in the three months before.
Earlier months tell how many orders followed for others with as many: the
median share of the mean, since few orders are often followed by none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomhouse.sources.tables import Tables

WINDOW_MONTHS = 3
CHECKED_MONTHS = 3  # forecast again, to compare with what came
# Counts up to this one are learned separately, larger ones together with those up to 1.4 times as large.
SINGLE_COUNTS = 12
LEAST_CASES = 20


def _group(recent: Column) -> Column:
    return F.when(recent <= SINGLE_COUNTS, recent).otherwise(SINGLE_COUNTS + F.ceil(2 * F.log2(recent / SINGLE_COUNTS))).cast("int")


def forecast_orders(fact: DataFrame) -> DataFrame:
    """(craftsman_id, report_period, forecast_orders, actual_orders) for the last ``CHECKED_MONTHS`` months with orders
    and the month after, learned each time from facts created before that month only.

    Orders count by creation date; those without are ignored. A craftsman is forecast from the month after the first order.
    """
    month = F.year("order_created_date") * 12 + F.month("order_created_date") - 1
    monthly = (fact.where("order_created_date is not null")
               .groupBy("craftsman_id", month.alias("month")).agg(F.count(F.lit(1)).alias("orders")))
    ends = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    first, last = ends.select("first").scalar(), ends.select("last").scalar()
    # Each month's orders count for itself and, as recent ones, for the next three.
    spread = monthly.select("craftsman_id", "orders", F.posexplode(F.sequence("month", F.col("month") + WINDOW_MONTHS)).alias("later", "month"))
    history = spread.groupBy("craftsman_id", "month").agg(
        F.sum(F.when(F.col("later") == 0, F.col("orders")).otherwise(0)).alias("actual"),
        F.sum(F.when(F.col("later") > 0, F.col("orders")).otherwise(0)).alias("recent"))

    targets = F.explode(F.sequence(last - (CHECKED_MONTHS - 1), last + 1))
    cases = (history.where((F.col("recent") > 0) & (F.col("month") >= first + WINDOW_MONTHS) & (F.col("month") <= last))
             .withColumn("target", targets).where("month < target"))
    learned = cases.groupBy("target", _group(F.col("recent")).alias("group")).agg(
        F.percentile(F.col("actual") * WINDOW_MONTHS / F.col("recent"), F.lit(0.5)).alias("share"), F.count(F.lit(1)).alias("cases"))
    learned = learned.select("target", "group", F.when(F.col("cases") >= LEAST_CASES, F.col("share")).alias("share"))

    known = (monthly.groupBy("craftsman_id").agg(F.min("month").alias("begun"))
             .withColumn("target", targets).where("begun < target"))
    now = history.withColumnRenamed("month", "target")
    expected = F.coalesce("recent", F.lit(0)) / WINDOW_MONTHS * F.coalesce("share", F.lit(1.0))
    return (known.join(now, ["craftsman_id", "target"], "left").withColumn("group", _group(F.col("recent")))
            .join(learned, ["target", "group"], "left")
            .select("craftsman_id", F.format_string("%04d-%02d", F.floor(F.col("target") / 12), F.col("target") % 12 + 1).alias("report_period"),
                    expected.cast("double").alias("forecast_orders"),
                    F.when(F.col("target") <= last, F.coalesce("actual", F.lit(0))).alias("actual_orders")))


def forecast_orders_job(spark: SparkSession, base: str) -> DataFrame:
    """Forecasts from the facts stored under ``base``."""
    return forecast_orders(Tables.at(spark, base)["f_orders"])
