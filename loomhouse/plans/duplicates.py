"""Merging the copies of dimension members that repeated loads leave behind.

A member with a NULL in its key is inserted again by every load, and each
order of it then becomes one fact per copy. Merging the copies removes both.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomhouse.functions import run_clock
from loomhouse.operators.skew import salted_join
from loomhouse.sources.store import materialize, version_id, write_version
from loomhouse.sources.tables import Tables

DIMENSIONS = {"d_craftsmans": "craftsman_id", "d_customers": "customer_id", "d_products": "product_id"}


def extra_copies(members: DataFrame, id_col: str) -> DataFrame:
    """(id, kept id) of every member that equals one with a smaller id in all
    columns but the stamp; NULLs are equal."""
    columns = [c for c in members.columns if c not in (id_col, "load_dttm")]
    groups = (members.groupBy(*[F.col(c).alias(f"_{c}") for c in columns])
              .agg(F.min(id_col).alias("_kept"), F.count(F.lit(1)).alias("_copies")).where("_copies > 1"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])
    return members.join(groups, same & (F.col(id_col) > F.col("_kept"))).select(id_col, "_kept")


def merge_duplicate_members(t: Tables) -> dict[str, DataFrame]:
    """The dimensions with one member of each group of copies, and the fact over them.

    Facts of a copy go to the member that stays. Of facts that then agree in
    all columns but id and stamp, the one with the smallest id stays. Facts
    without a member keep their ids.
    """
    merged, fact = {}, t["f_orders"]
    columns = fact.columns
    for table, id_col in DIMENSIONS.items():
        copies = materialize(extra_copies(t[table], id_col), f"copies-{table}")
        merged[table] = t[table].join(copies, id_col, "left_anti")
        fact = (salted_join(fact, copies, [id_col], "left", salt_by=["order_id"])
                .withColumn(id_col, F.coalesce("_kept", id_col)).drop("_kept"))
    same = [c for c in columns if c not in ("order_id", "load_dttm")]
    first = fact.groupBy(*same).agg(F.min(F.struct("order_id", "load_dttm")).alias("_first"))
    merged["f_orders"] = first.select("*", "_first.*").select(*columns)
    return merged


def merge_duplicate_members_job(spark: SparkSession, base: str, run_ts: datetime | None = None) -> DataFrame:
    """Write the warehouse without copies as a new version and return its fact."""
    from loomhouse.plans.load import job_store

    run_ts, _ = run_clock(spark, run_ts)
    store, version = job_store(spark, base, "merge_duplicate_members"), version_id(run_ts)
    paths = store.claim(version)
    if not paths:
        previous = store.tables(before=version)
        paths = write_version(store, merge_duplicate_members(previous), version, previous.paths)
    return Tables(spark, paths)["f_orders"]
