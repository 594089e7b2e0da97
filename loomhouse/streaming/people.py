"""Craftsmen and customers in the order stream that the dimensions do not hold.

The wide source is streamed, split into craftsman and customer records, and
anti-joined with the static dimensions on name and birthday (a NULL key never
matches, so such records are always new). A streaming aggregation keeps one
row per distinct record with the smallest order id that showed it; its state
lives in the checkpoint, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomhouse.operators.skew import salted_join
from loomhouse.plans.dimensions import DIMENSION_OF_ROLE
from loomhouse.schemas import CRAFT_MARKET_WIDE, person_columns
from loomhouse.sources.store import WarehouseStore
from loomhouse.sources.tables import Tables
from loomhouse.streaming.common import GroupedResult, exactly_once, read_stream, run_available

COLUMNS = ["role", "name", "address", "birthday", "email", "first_order_id"]


def new_people_stream(wide: DataFrame, tables: Tables) -> DataFrame:
    """A streaming aggregate of person records missing from the dimensions."""
    parts = []
    for role in ("craftsman", "customer"):
        name, address, birthday, email = person_columns(role)
        dim = tables[DIMENSION_OF_ROLE[role]].select(F.col(name).alias("_n"), F.col(birthday).alias("_b"))
        records = wide.select(F.lit(role).alias("role"), F.col(name).alias("name"),
                              F.col(address).alias("address"), F.col(birthday).alias("birthday"),
                              F.col(email).alias("email"), "order_id")
        # Adaptive execution does not run inside streaming queries, so the
        # hot craftsman's records are spread by an explicit salt.
        parts.append(salted_join(records, dim,
                                 {"name": "_n", "birthday": "_b"}, "left_anti", salt_by=["order_id"]))
    return (parts[0].unionByName(parts[1])
            .groupBy("role", "name", "address", "birthday", "email")
            .agg(F.min("order_id").alias("first_order_id")))


def stream_new_people(spark: SparkSession, tables: Tables, root: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    kept = GroupedResult(WarehouseStore(spark, root), COLUMNS[:-1])
    wide = read_stream(spark, tables.paths["craft_market_wide"], CRAFT_MARKET_WIDE, max_files_per_trigger)
    run_available(new_people_stream(wide, tables), exactly_once(kept.store, kept.add), f"{root}/_checkpoint",
                  output_mode="update")
    static = spark.read.schema(CRAFT_MARKET_WIDE).parquet(tables.paths["craft_market_wide"]).limit(0)
    return kept.read(new_people_stream(static, tables))


def stream_new_people_job(spark: SparkSession, base: str) -> DataFrame:
    """Stream the wide source under ``base`` and list people new to the dimensions."""
    from loomhouse.plans.load import job_store

    root = job_store(spark, base, "stream_new_people").root
    return stream_new_people(spark, Tables.at(spark, base), root)
