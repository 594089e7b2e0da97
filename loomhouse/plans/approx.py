"""Approximate aggregates for very large histories.

Each uses a mergeable sketch built into Spark, so partial results combine
across tasks without shuffling raw values: HyperLogLog sketches for distinct
counts and Greenwald-Khanna summaries (``percentile_approx``) for quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomhouse.functions import days_between, report_period
from loomhouse.plans.report import star
from loomhouse.sources.tables import Tables

# log2 of HyperLogLog buckets: ~1.6% relative standard error; small sets stay
# in the sketch's exact list mode.
HLL_LG_K = 12
# Rank error of percentile_approx is about 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_monthly(t: Tables, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct customers per craftsman and month."""
    f = t["f_orders"].where(F.col("order_created_date").isNotNull())
    return (f.groupBy("craftsman_id", report_period("order_created_date").alias("report_period"))
            .agg(F.hll_sketch_agg("customer_id", lg_k).alias("_sketch"))
            .select("craftsman_id", "report_period",
                    F.hll_sketch_estimate("_sketch").cast("bigint").alias("approx_customers")))


def approx_median_completion_days(t: Tables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median completion days per craftsman and month (an input value)."""
    days = days_between("order_completion_date", "order_created_date")
    s = star(t["f_orders"], t["d_craftsmans"], t["d_customers"], t["d_products"])
    return (s.where(days.isNotNull())
            .groupBy("craftsman_id", report_period("order_created_date").alias("report_period"))
            .agg(F.percentile_approx(days, 0.5, accuracy).cast("double").alias("approx_median")))


def approx_price_quantiles_by_category(t: Tables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate price quartiles and 90th percentile per product type."""
    q = F.percentile_approx("product_price", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (t["d_products"].where(F.col("product_price").isNotNull())
            .groupBy("product_type")
            .agg(F.count(F.lit(1)).alias("products"), q.alias("_q"))
            .select("product_type", "products",
                    *[F.col("_q")[i].cast("decimal(15,2)").alias(name)
                      for i, name in enumerate(["q25", "q50", "q75", "q90"])]))


def approx_top_craftsmen(t: Tables, k: int = 20) -> DataFrame:
    """The k craftsmen with the most source 1 rows.

    Counting is one pass with map-side partial counts per craftsman, so the
    shuffle carries one row per craftsman per task however hot a craftsman
    is; the counts are exact, which meets any approximate bound. The top k
    are taken with a per-task top-k and a final merge, not a global sort.
    """
    w = t["craft_market_wide"].where(F.col("craftsman_id").isNotNull())
    return (w.groupBy("craftsman_id").agg(F.count(F.lit(1)).alias("approx_orders"))
            .orderBy(F.col("approx_orders").desc(), F.col("craftsman_id")).limit(k))


def _job(fn):
    def job(spark: SparkSession, base: str) -> DataFrame:
        return fn(Tables.at(spark, base))
    job.__doc__ = fn.__doc__
    return job


approx_distinct_customers_monthly_job = _job(approx_distinct_customers_monthly)
approx_median_completion_days_job = _job(approx_median_completion_days)
approx_price_quantiles_by_category_job = _job(approx_price_quantiles_by_category)
approx_top_craftsmen_job = _job(approx_top_craftsmen)
