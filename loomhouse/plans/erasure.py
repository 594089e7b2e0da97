"""Erasing the personal data of customers who have not ordered for long.

A customer may appear in several sources and in the warehouse, under different
ids and with small differences. Records with one email, or with one name and
birthday, belong to one person, directly or through others. All records of a
person are erased or none. Rows and ids stay, so orders keep counting.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomhouse.functions import run_clock
from loomhouse.operators.graph import linked_components
from loomhouse.schemas import ALL_SCHEMAS, person_columns
from loomhouse.sources.store import materialize, version_id, write_version
from loomhouse.sources.tables import Tables

CUTOFF = date(2024, 1, 1)
# Tables with customer records and their row ids. The last two have their orders in other tables.
RECORDS = {"craft_market_wide": "order_id", "craft_market_orders_customers": "order_id",
           "craft_market_customers": "customer_id", "d_customers": "customer_id"}
ORDERS_OF = {"craft_market_customers": "craft_market_orders", "d_customers": "f_orders"}
PERSONAL = person_columns("customer")


def customer_records(t: Tables, cutoff: date) -> DataFrame:
    """(table_name, row_id, by_email, by_name, filled, recent) for every record: its keys, whether it holds
    personal data, and whether it has an order since ``cutoff`` or one without a date."""
    recent = F.coalesce(F.col("order_created_date") >= F.lit(cutoff), F.lit(True))
    name, _, birthday, email = (F.col(c) for c in PERSONAL)
    parts = []
    for table, id_col in RECORDS.items():
        rows = t[table]
        if table in ORDERS_OF:
            buyers = t[ORDERS_OF[table]].where(recent).select("customer_id").distinct().withColumn("_recent", F.lit(True))
            rows, own = rows.join(buyers, "customer_id", "left"), F.coalesce("_recent", F.lit(False))
        else:
            own = recent
        parts.append(rows.select(
            F.lit(table).alias("table_name"), F.col(id_col).alias("row_id"),
            F.when(F.trim(email) != "", F.concat(F.lit("e|"), F.lower(F.trim(email)))).alias("by_email"),
            F.when(F.trim(name) != "", F.concat(F.lit("n|"), birthday.cast("string"), F.lit("|"), F.trim(name))).alias("by_name"),
            reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in PERSONAL]).alias("filled"), own.alias("recent")))
    return reduce(DataFrame.unionByName, parts)


def records_to_erase(t: Tables, cutoff: date = CUTOFF) -> DataFrame:
    """(table_name, row_id) of every record with personal data whose person has not ordered since ``cutoff``."""
    records = materialize(customer_records(t, cutoff), "customer-records")
    both = records.where("by_email is not null and by_name is not null").select("by_email", "by_name").distinct()
    persons = linked_components(both, "by_email", "by_name")
    key = F.coalesce("by_email", "by_name", F.concat_ws("|", F.lit("r"), "table_name", "row_id"))
    placed = materialize(records.withColumn("node", key).join(persons, "node", "left")
                         .select("table_name", "row_id", "filled", "recent", F.coalesce("component", "node").alias("person")),
                         "customer-persons")
    active = placed.where("recent").select("person").distinct()
    return placed.where("filled").join(active, "person", "left_anti").select("table_name", "row_id")


def without_personal_data(t: Tables, erased: DataFrame) -> dict[str, DataFrame]:
    """The tables of ``RECORDS`` with NULL in the personal columns of the rows that ``erased`` names."""
    out = {}
    for table, id_col in RECORDS.items():
        own = erased.where(F.col("table_name") == table).select(F.col("row_id").alias(id_col), F.lit(True).alias("_erased")).distinct()
        out[table] = (t[table].join(own, id_col, "left")
                      .withColumns({c: F.when(F.col("_erased").isNull(), F.col(c)) for c in PERSONAL})
                      .select(*ALL_SCHEMAS[table].fieldNames()))
    return out


def erase_inactive_customers_job(spark: SparkSession, base: str, cutoff: date = CUTOFF) -> DataFrame:
    """Write the four tables without the data of inactive customers as one version, and list the erased records."""
    from loomhouse.plans.load import job_store

    run_ts, _ = run_clock(spark)
    store, version, t = job_store(spark, base, "erase_inactive_customers"), version_id(run_ts), Tables.at(spark, base)
    log = "erased_records"
    paths = store.claim(version, cutoff=cutoff)
    if not paths:
        listed = store.write(records_to_erase(t, cutoff), log, version)
        paths = write_version(store, without_personal_data(t, spark.read.parquet(listed)), version, {log: listed})
    return spark.read.schema("table_name string, row_id long").parquet(paths[log])
