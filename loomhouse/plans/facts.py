"""Order fact staging and load.

Each source order is resolved to three surrogates by exact equality on the
person and product attributes (the sources' local ids mean nothing in the
warehouse), compared by keys of a few bytes. The three sources are tagged and unioned first, so one set of
three lookups serves all of them, and the staged candidates are
de-duplicated once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomhouse.functions import run_clock, values_key
from loomhouse.operators.lookup import lookup
from loomhouse.operators.merge import upsert
from loomhouse.plans.conform import COMPARED, keyed_orders
from loomhouse.schemas import ORDER_COLUMNS
from loomhouse.sources.store import intermediate_tables, materialize, version_id
from loomhouse.sources.tables import Tables

FACT_KEYS = ["craftsman_id", "customer_id", "order_created_date", "product_id"]
STAGED_COLUMNS = ["product_id", "craftsman_id", "customer_id", *ORDER_COLUMNS]

# Columns of keyed orders and of keyed dimensions that are equal where an order finds its member.
# Products belong to a source and its local craftsman.
LOOKUPS = {
    "craftsman": {"craftsman_key": "craftsman_key"},
    "customer": {"customer_key": "customer_key"},
    "product": {"source_no": "product_source", "craftsman_local_id": "product_craftsmans",
                "product_key": "product_key"},
}


def keyed_members(dim: DataFrame, kind: str, null_safe: bool = False) -> DataFrame:
    """A dimension with the key that :func:`keyed_orders` gives its members."""
    return dim.withColumn(f"{kind}_key", values_key(COMPARED[kind], null_safe))


def resolve_orders(keyed: DataFrame, craftsmen: DataFrame, customers: DataFrame,
                   products: DataFrame, how: str = "inner", null_safe: bool = False) -> DataFrame:
    """Attach ``sk_craftsman``, ``sk_customer`` and ``sk_product`` to keyed
    orders; every combination of matches yields a row. With ``null_safe`` (also
    for the orders' keys), persons and products with NULL columns are found too."""
    out = keyed
    for kind, dim in (("craftsman", craftsmen), ("customer", customers), ("product", products)):
        # One craftsman can own a large share of the orders: spread this lookup.
        out = lookup(out, keyed_members(dim, kind, null_safe), LOOKUPS[kind], f"{kind}_id", f"sk_{kind}", how=how,
                     salt_by=["source_no", "source_order_id"] if kind == "craftsman" else None, null_safe=null_safe)
    return out


def stage_orders(tables: Tables, sources: tuple[int, ...] = (1, 2, 3),
                 null_safe: bool = False) -> DataFrame:
    """Distinct fact candidates of the given sources over the dimensions in
    ``tables`` (NULLs equal for distinctness)."""
    resolved = resolve_orders(keyed_orders(tables, sources, null_safe), tables["d_craftsmans"],
                              tables["d_customers"], tables["d_products"], null_safe=null_safe)
    return resolved.select(
        F.col("sk_product").alias("product_id"), F.col("sk_craftsman").alias("craftsman_id"),
        F.col("sk_customer").alias("customer_id"), *ORDER_COLUMNS).distinct()


def load_orders(fact: DataFrame, candidates: DataFrame, run_ts: datetime, **options) -> DataFrame:
    """Upsert staged candidates into the fact: status and completion date
    follow the sources under the change rules. The candidates are written
    once to the shared folder, because the merge reads them in several
    branches and staging them reads every source."""
    candidates = materialize(candidates, "fact-candidates")
    return upsert(fact, candidates, keys=FACT_KEYS,
                  tracked=["order_completion_date", "order_status"], id_col="order_id",
                  run_ts=run_ts, what="f_orders", **options)


def stage_source1_orders_job(spark: SparkSession, base: str) -> DataFrame:
    """Fact candidates of source 1 over the stored dimensions."""
    return stage_orders(Tables.at(spark, base), (1,))


def stage_source2_orders_job(spark: SparkSession, base: str) -> DataFrame:
    """Fact candidates of source 2 over the stored dimensions."""
    return stage_orders(Tables.at(spark, base), (2,))


def stage_source3_orders_job(spark: SparkSession, base: str) -> DataFrame:
    """Fact candidates of source 3 over the stored dimensions."""
    return stage_orders(Tables.at(spark, base), (3,))


def load_orders_fact_job(spark: SparkSession, base: str,
                         run_ts: datetime | None = None) -> DataFrame:
    """Upsert all sources' resolved orders into ``f_orders`` and return the new version."""
    from loomhouse.plans.load import job_store, write_once

    run_ts, _ = run_clock(spark, run_ts)
    store = job_store(spark, base, "load_f_orders")
    version = version_id(run_ts)
    done = store.claim(version)
    if done:
        return Tables(spark, done)["f_orders"]
    tables = Tables.at(spark, base)
    with intermediate_tables(spark):
        path = write_once(store, "f_orders", version,
                          lambda: load_orders(tables["f_orders"], stage_orders(tables), run_ts),
                          record=False)
    store.commit(version, {"f_orders": path})
    return Tables(spark, {"f_orders": path})["f_orders"]
