"""What happened to the orders between two states of the sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomhouse.schemas import SOURCE_SCHEMAS

ORDER_TABLES = {1: "craft_market_wide", 2: "craft_market_orders_customers", 3: "craft_market_orders"}


def order_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """(order_id, change, changed_columns) of every order that differs.

    Values are compared exactly and NULL equals only NULL. ``changed_columns``
    is in ascending order, and empty for added and removed orders.
    """
    names = sorted(c for c in before.columns if c != "order_id")
    b, a = before.alias("b"), after.alias("a")
    both = F.col("b.order_id").isNotNull() & F.col("a.order_id").isNotNull()
    differing = F.filter(F.array(*[F.when(~F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}")), F.lit(c)) for c in names]),
                         lambda name: name.isNotNull())
    change = (F.when(F.col("b.order_id").isNull(), "added").when(F.col("a.order_id").isNull(), "removed")
              .otherwise("changed"))
    return (b.join(a, F.col("b.order_id") == F.col("a.order_id"), "full")
            .select(F.coalesce("b.order_id", "a.order_id").alias("order_id"), change.alias("change"),
                    F.when(both, differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
            .where((F.col("change") != "changed") | (F.size("changed_columns") > 0)))


def source_order_changes_job(spark: SparkSession, base: str) -> DataFrame:
    """Added, changed and removed orders of each source: the input of an incremental load."""
    def state(table: str, suffix: str) -> DataFrame:
        return spark.read.schema(SOURCE_SCHEMAS[table]).parquet(f"{base.rstrip('/')}/{table}{suffix}.parquet")

    found = [order_changes(state(table, ""), state(table, "_later"))
             .select(F.lit(number).alias("source_no"), "order_id", "change", "changed_columns")
             for number, table in ORDER_TABLES.items()]
    return reduce(DataFrame.unionByName, found)
