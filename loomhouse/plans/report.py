"""The monthly craftsman report and its refresh into the stored datamart.

One row per craftsman and month of order creation: the craftsman's 90% and
the platform's 10% of done revenue, the done revenue itself (stored as
``avg_price_order``, a total), order counts by status, the mean customer age
per order, the median completion time and the craftsman's all-time top
product category.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomhouse.functions import (
    completed_years,
    days_between,
    is_done,
    report_period,
    run_clock,
    share,
)
from loomhouse.operators.rank import frequency, top_value
from loomhouse.operators.skew import salted_join
from loomhouse.schemas import REPORT_COLUMNS, REVENUE, SHARE, person_columns
from loomhouse.sources.tables import Tables

_STATUS_COUNTS = {
    "count_order_created": "created",
    "count_order_in_progress": "in progress",
    "count_order_delivery": "delivery",
    "count_order_done": "done",
}


def star(fact: DataFrame, craftsmen: DataFrame, customers: DataFrame,
         products: DataFrame) -> DataFrame:
    """Facts joined to all three dimensions by surrogate (inner joins); the
    craftsman join is salted because one craftsman may own many facts."""
    return (salted_join(fact, craftsmen.drop("load_dttm"), ["craftsman_id"], salt_by=["order_id"])
            .join(customers.drop("load_dttm"), "customer_id")
            .join(products.drop("load_dttm"), "product_id"))


def done_revenue(price: str = "product_price") -> F.Column:
    """Price of a done order, else 0: summing it gives done revenue."""
    return F.when(is_done(), F.col(price)).otherwise(F.lit(0))


def revenue_split_aggs() -> list[F.Column]:
    return [
        F.sum(F.when(is_done(), share(F.col("product_price"), "0.9")).otherwise(F.lit(0)))
        .cast(SHARE).alias("craftsman_money"),
        F.sum(F.when(is_done(), share(F.col("product_price"), "0.1")).otherwise(F.lit(0)))
        .cast(SHARE).alias("platform_money"),
    ]


def status_count_aggs() -> list[F.Column]:
    counts = [F.count_if(F.col("order_status") == F.lit(v)).alias(name)
              for name, v in _STATUS_COUNTS.items()]
    return counts + [F.count_if(F.col("order_status") != F.lit("done")).alias("count_order_not_done")]


def category_frequency(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Orders per craftsman (fact surrogate) and product type over all time;
    NULL is its own type."""
    return frequency(fact.select("craftsman_id", "product_id")
                     .join(products.select("product_id", "product_type"), "product_id"),
                     ["craftsman_id"], "product_type", "orders")


def top_category(fact: DataFrame, products: DataFrame, tied_col: str | None = None) -> DataFrame:
    """Each craftsman's most ordered type; ties go to the smallest type, NULL last."""
    return top_value(category_frequency(fact, products), ["craftsman_id"], "product_type",
                     "orders", tied_col)


def craftsman_monthly_report(fact: DataFrame, craftsmen: DataFrame, customers: DataFrame,
                             products: DataFrame, as_of: date) -> DataFrame:
    """The 18-column report, one row per craftsman and creation month.

    Facts are joined to customers and products and aggregated per craftsman
    id and month before the craftsman attributes are attached, so the
    widest join runs on the aggregated rows. Every aggregate has a partial
    (map-side) form, including the exact median, whose buffer holds one
    count per distinct day value; a craftsman with a large share of orders
    therefore adds no skew to the shuffle.
    """
    monthly = monthly_measures(fact, customers, products, as_of)
    return assemble_report(monthly, craftsmen, category_frequency(fact, products))


def monthly_measures(fact: DataFrame, customers: DataFrame, products: DataFrame,
                     as_of: date) -> DataFrame:
    """Every report measure but the top category, per craftsman id and month.

    ``fact`` may be a stream: all joins are with static dimensions and every
    aggregate keeps a bounded buffer per group.
    """
    rows = (fact.select("craftsman_id", "customer_id", "product_id", "order_id",
                        "order_created_date", "order_completion_date", "order_status")
            .join(customers.select("customer_id", "customer_birthday"), "customer_id")
            .join(products.select("product_id", "product_price"), "product_id"))
    return (rows.groupBy("craftsman_id", report_period("order_created_date").alias("report_period"))
            .agg(*revenue_split_aggs(),
                 F.count("order_id").alias("count_order"),
                 F.sum(done_revenue()).cast(REVENUE).alias("avg_price_order"),
                 F.avg(completed_years("customer_birthday", as_of)).cast("double")
                 .alias("avg_age_customer"),
                 F.percentile(days_between("order_completion_date", "order_created_date"),
                              F.lit(0.5)).cast("double").alias("median_time_order_completed"),
                 *status_count_aggs()))


def assemble_report(monthly: DataFrame, craftsmen: DataFrame, categories: DataFrame) -> DataFrame:
    """Report rows from monthly measures, craftsman attributes and the
    per-craftsman category counts (``craftsman_id, product_type, orders``)."""
    tops = top_value(categories, ["craftsman_id"], "product_type", "orders").select(
        "craftsman_id", F.col("product_type").alias("top_product_category"))
    people = craftsmen.select("craftsman_id", *person_columns("craftsman"))
    return (monthly.join(people, "craftsman_id")
            .join(tops, "craftsman_id", "left")
            .select(*REPORT_COLUMNS))


def refresh_datamart(stored: DataFrame, fresh: DataFrame, null_safe: bool = False) -> DataFrame:
    """Merge fresh report rows into the stored datamart.

    A stored row matches the fresh row with equal non-NULL craftsman id and
    period and takes all other columns from it, NULLs included; fresh rows
    without a match are inserted; stored rows without a fresh row (months
    whose orders disappeared) stay as they are. With ``null_safe`` a NULL
    period matches a NULL period.
    """
    keys = ["craftsman_id", "report_period"]
    s = stored.select(*REPORT_COLUMNS).withColumn("_stored", F.lit(True)).alias("s")
    f = fresh.select(*REPORT_COLUMNS).withColumn("_fresh", F.lit(True)).alias("f")
    s_period, f_period = F.col("s.report_period"), F.col("f.report_period")
    cond = (F.col("s.craftsman_id") == F.col("f.craftsman_id")) & \
           (s_period.eqNullSafe(f_period) if null_safe else s_period == f_period)
    joined = s.join(f, cond, "full_outer")
    return joined.select(*[
        F.when(F.col("f._fresh").isNotNull(), F.col(f"f.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
        for c in REPORT_COLUMNS])


def append_load_log(log: DataFrame, run_ts: datetime) -> DataFrame:
    """The load log with one more row stamped ``run_ts``."""
    spark = log.sparkSession
    row = spark.range(1).select(F.lit(run_ts).cast("timestamp").alias("load_dttm"))
    return log.select("load_dttm").unionByName(row)


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def craftsman_monthly_report_job(spark: SparkSession, base: str, as_of: date | None = None) -> DataFrame:
    """The monthly report over the warehouse tables stored under ``base``."""
    _, as_of = run_clock(spark, None, as_of)
    t = Tables.at(spark, base)
    return craftsman_monthly_report(t["f_orders"], t["d_craftsmans"], t["d_customers"],
                                    t["d_products"], as_of)
