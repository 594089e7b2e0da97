"""Follows the figures of the monthly report back to the source orders behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomhouse.functions import report_period
from loomhouse.plans.conform import conform_orders
from loomhouse.plans.dimensions import PRODUCT_KEYS, person_keys
from loomhouse.plans.report import star
from loomhouse.sources.tables import Tables

# What a fact and the source orders behind it share. Status, completion date, price, address and email change over time.
SAME = {c: c for c in ("order_created_date", *person_keys("craftsman"), *person_keys("customer"), *PRODUCT_KEYS)} | {
    "product_source": "source_no", "product_craftsmans": "craftsman_local_id"}


def trace_report(t: Tables) -> DataFrame:
    """One row for each fact that the report counts and source order behind it.

    NULL equals NULL. A fact that no source order explains has one row without one; repeated imports have a row each.
    """
    facts = star(t["f_orders"], t["d_craftsmans"], t["d_customers"], t["d_products"]).select("craftsman_id", "order_id", *SAME)
    orders = conform_orders(t).select("source_order_id", *[F.col(source).alias(f"_{c}") for c, source in SAME.items()])
    return (facts.join(orders, [facts[c].eqNullSafe(orders[f"_{c}"]) for c in SAME], "left")
            .select("craftsman_id", report_period("order_created_date").alias("report_period"), "order_id",
                    F.col("_product_source").alias("source_no"), "source_order_id"))


def trace_report_job(spark: SparkSession, base: str) -> DataFrame:
    """The source orders behind the facts stored under ``base``."""
    return trace_report(Tables.at(spark, base))
