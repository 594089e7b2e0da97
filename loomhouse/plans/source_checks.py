"""Checks and profiles of the raw sources, before anything is loaded.

They answer what the load will meet: rows that cannot become dimension
members or facts, broken references between a source's own tables, persons
seen in several sources, repeated imports and late arrivals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomhouse.functions import KNOWN_STATUSES, is_done, report_period
from loomhouse.operators.skew import salted_join
from loomhouse.plans.conform import conform_orders, person_records
from loomhouse.sources.store import materialize
from loomhouse.schemas import SOURCE_SCHEMAS, person_columns
from loomhouse.sources.tables import Tables

# Column groups each source table carries.
TABLE_GROUPS = {
    "craft_market_wide": ["craftsman", "customer", "product", "order"],
    "craft_market_masters_products": ["craftsman", "product"],
    "craft_market_orders_customers": ["customer", "order"],
    "craft_market_craftsmans": ["craftsman"],
    "craft_market_customers": ["customer"],
    "craft_market_orders": ["product", "order"],
}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def _any_null(cols: list[str]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def _group_checks(group: str) -> list[Column]:
    if group in ("craftsman", "customer"):
        key, lookup = [f"{group}_name", f"{group}_birthday"], [f"{group}_address", f"{group}_email"]
    else:
        key, lookup = ["product_name", "product_description", "product_type"], ["product_price"]
    return [F.when(_any_null(key), F.struct(F.lit("null_key").alias("check"), F.lit(group).alias("detail"))),
            F.when(_any_null(lookup), F.struct(F.lit("null_lookup").alias("check"), F.lit(group).alias("detail")))]


def _order_checks() -> list[Column]:
    status, done_at, created = F.col("order_status"), F.col("order_completion_date"), F.col("order_created_date")
    none = F.lit(None).cast("string")

    def item(name: str) -> Column:
        return F.struct(F.lit(name).alias("check"), none.alias("detail"))

    return [F.when(status.isNull() | ~status.isin(*KNOWN_STATUSES), item("unknown_status")),
            F.when(done_at < created, item("completion_before_creation")),
            F.when(is_done() & done_at.isNull(), item("done_without_completion")),
            F.when(status.isNotNull() & ~is_done() & done_at.isNotNull(), item("open_with_completion"))]


def validate_source_rows(t: Tables) -> DataFrame:
    """One row per (table, row id, failed check); one scan per source table."""
    parts = []
    for table, groups in TABLE_GROUPS.items():
        checks = []
        for g in groups:
            checks += _order_checks() if g == "order" else _group_checks(g)
        id_col = SOURCE_SCHEMAS[table].fieldNames()[0]
        parts.append(t[table].select(
            F.lit(table).alias("table_name"), F.col(id_col).alias("row_id"),
            F.explode(F.array_compact(F.array(*checks))).alias("c"))
            .select("table_name", "row_id", "c.check", "c.detail"))
    return _union(parts)


def orphan_source_references(t: Tables) -> DataFrame:
    """Source 2 and 3 orders whose local ids point nowhere in their own source."""
    o3 = t["craft_market_orders"]
    parts = []
    for ref, table, col in [("craftsman", "craft_market_craftsmans", "craftsman_id"),
                            ("customer", "craft_market_customers", "customer_id")]:
        known = t[table].select(F.col(col).alias("_known")).where(F.col("_known").isNotNull()).distinct()
        # One craftsman may own a large share of the orders, a customer can't.
        missing = (salted_join(o3, known, {col: "_known"}, "left_anti", salt_by=["order_id"]) if ref == "craftsman"
                   else o3.join(known, o3[col] == known["_known"], "left_anti"))
        parts.append(missing.select(
            F.lit(3).alias("source_no"), "order_id", F.lit(ref).alias("reference"),
            F.col(col).alias("missing_id")))
    o2 = t["craft_market_orders_customers"]
    cat = t["craft_market_masters_products"].select(F.col("craftsman_id").alias("_c"),
                                                    F.col("product_id").alias("_p")).distinct()
    parts.append(o2.join(cat, (o2["craftsman_id"] == cat["_c"]) & (o2["product_id"] == cat["_p"]),
                         "left_anti")
                 .select(F.lit(2).alias("source_no"), "order_id", F.lit("product").alias("reference"),
                         F.col("product_id").alias("missing_id")))
    return _union(parts)


def distinct_source_people(t: Tables, role: str) -> DataFrame:
    """Distinct person tuples (NULLs equal) with the sources and local ids behind each."""
    r = person_records(t, role)
    return (r.groupBy(*person_columns(role))
            .agg(*[F.bool_or(F.col("source_no") == n).alias(f"in_source{n}") for n in (1, 2, 3)],
                 F.collect_set("local_id").alias("local_ids")))


def source_load_statistics(t: Tables) -> DataFrame:
    """Rows, distinct rows without the id, NULL person keys and NULL statuses per table."""
    parts = []
    for table, groups in TABLE_GROUPS.items():
        df = t[table]
        body = SOURCE_SCHEMAS[table].fieldNames()[1:]
        person_keys = [c for g in groups if g in ("craftsman", "customer")
                       for c in (f"{g}_name", f"{g}_birthday")]
        null_person = F.count_if(_any_null(person_keys)) if person_keys else F.lit(0).cast("bigint")
        null_status = F.count_if(F.col("order_status").isNull()) if "order" in groups \
            else F.lit(0).cast("bigint")
        stats = df.agg(F.count(F.lit(1)).alias("rows"), null_person.alias("null_person_keys"),
                       null_status.alias("null_status"))
        distinct_rows = df.select(*body).distinct().agg(F.count(F.lit(1))).scalar()
        parts.append(stats.select(
            F.lit(table).alias("table_name"), "rows", distinct_rows.alias("distinct_rows"),
            "null_person_keys", "null_status"))
    return _union(parts)


def source2_craftsman_only_fanout(t: Tables) -> DataFrame:
    """Catalogue rows each source 2 order meets on craftsman alone, and on
    craftsman and product. Counted from aggregated catalogue keys, so the
    many-to-many join itself is never materialised."""
    o = t["craft_market_orders_customers"]
    cat = t["craft_market_masters_products"]
    by_c = cat.where(F.col("craftsman_id").isNotNull()).groupBy(F.col("craftsman_id").alias("_c")) \
        .agg(F.count(F.lit(1)).alias("catalogue_matches"))
    by_cp = cat.where(F.col("craftsman_id").isNotNull() & F.col("product_id").isNotNull()) \
        .groupBy(F.col("craftsman_id").alias("_c2"), F.col("product_id").alias("_p2")) \
        .agg(F.count(F.lit(1)).alias("product_matches"))
    return (salted_join(o, by_c, {"craftsman_id": "_c"}, "left", salt_by=["order_id"])
            .join(by_cp, (o["craftsman_id"] == by_cp["_c2"]) & (o["product_id"] == by_cp["_p2"]), "left")
            .select("order_id", "craftsman_id",
                    F.coalesce(F.col("catalogue_matches"), F.lit(0)).cast("bigint").alias("catalogue_matches"),
                    F.coalesce(F.col("product_matches"), F.lit(0)).cast("bigint").alias("product_matches")))


def catalogue_products_never_ordered(t: Tables) -> DataFrame:
    cat = t["craft_market_masters_products"]
    o = t["craft_market_orders_customers"].select(F.col("craftsman_id").alias("_c"),
                                                  F.col("product_id").alias("_p")).distinct()
    return (cat.join(o, (cat["craftsman_id"] == o["_c"]) & (cat["product_id"] == o["_p"]), "left_anti")
            .select("product_id", "craftsman_id", "product_name", "product_description",
                    "product_type", "product_price"))


def cross_source_people(t: Tables) -> DataFrame:
    """Persons (by exact name and birthday) seen in two or more sources."""
    parts = []
    for role in ("craftsman", "customer"):
        name, _, birthday, email = person_columns(role)
        parts.append(person_records(t, role).select(
            F.lit(role).alias("role"), F.col(name).alias("name"), F.col(birthday).alias("birthday"),
            F.col(email).alias("email"), "source_no", "local_id"))
    r = _union(parts).where(F.col("name").isNotNull() & F.col("birthday").isNotNull())
    return (r.groupBy("role", "name", "birthday")
            .agg(F.count_distinct("source_no").cast("int").alias("sources"),
                 F.array_sort(F.collect_set(
                     F.when(F.col("local_id").isNotNull(),
                            F.concat(F.col("source_no").cast("string"), F.lit(":"),
                                     F.col("local_id").cast("string")))))
                 .alias("local_ids"),
                 F.count_distinct("email").alias("emails"))
            .where(F.col("sources") >= 2))


def late_arriving_orders(t: Tables, lag_days: int = 30, blocks: int | None = None) -> DataFrame:
    """Orders created more than ``lag_days`` before the latest creation date
    among rows that arrived earlier (smaller order id) in the same table.

    The running maximum is computed in two levels so no task sees a whole
    table: rows are range-partitioned by (table, order id) into ``blocks``
    contiguous blocks of similar size (default: the shuffle partition count),
    each block's maximum is combined into a prefix over blocks (one row per
    block), and a window within each block finishes the job. The block
    assignment is written once, so both levels see the same blocks.
    """
    spark = t.spark
    blocks = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = _union([t[table].select(F.lit(no).alias("source_no"), "order_id", "order_created_date")
                   for no, table in [(1, "craft_market_wide"), (2, "craft_market_orders_customers"),
                                     (3, "craft_market_orders")]])
    rows = materialize(rows.repartitionByRange(blocks, "source_no", "order_id")
                       .withColumn("_blk", F.spark_partition_id()), "arrival-blocks")
    per_block = rows.groupBy("source_no", "_blk").agg(F.max("order_created_date").alias("_bmax"))
    # One row per block: the prefix window is small even for huge tables.
    earlier_blocks = Window.partitionBy("source_no").orderBy("_blk") \
        .rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_block.select("source_no", "_blk", F.max("_bmax").over(earlier_blocks).alias("_prefix"))
    within = Window.partitionBy("source_no", "_blk").orderBy("order_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    latest = F.greatest(F.col("_prefix"), F.max("order_created_date").over(within))
    scored = (rows.join(prefix, ["source_no", "_blk"], "left")
              .withColumn("_latest", latest))
    late = F.datediff(F.col("_latest"), F.col("order_created_date"))
    return (scored.where(F.col("order_created_date").isNotNull() & (late > lag_days))
            .select("source_no", "order_id", "order_created_date", late.cast("int").alias("days_late")))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def reconcile_sources_with_warehouse(tables: Tables) -> DataFrame:
    """Orders and done revenue per source and month, in the sources and in the stored fact.

    Repeated imports of an order count once. The gaps are source minus
    warehouse: positive where loading lost orders, negative where it multiplied them.
    """
    price = F.when(is_done(), F.col("product_price"))
    source = conform_orders(tables).drop("source_order_id").distinct().withColumn("side", F.lit("source"))
    stored = (tables["f_orders"].join(tables["d_products"].select("product_id", "product_source", "product_price"), "product_id")
              .withColumnRenamed("product_source", "source_no").withColumn("side", F.lit("warehouse")))
    rows = [side.select("source_no", report_period("order_created_date").alias("report_period"), "side",
                        price.alias("price")) for side in (source, stored)]

    def count(side: str) -> Column:
        return F.count(F.when(F.col("side") == side, 1)).alias(f"{side}_orders")

    def revenue(side: str) -> Column:
        total = F.sum(F.when(F.col("side") == side, F.col("price")))
        return F.coalesce(total, F.lit(0)).cast("decimal(25,2)").alias(f"{side}_revenue")

    return (_union(rows).groupBy("source_no", "report_period")
            .agg(count("source"), count("warehouse"), revenue("source"), revenue("warehouse"))
            .select("source_no", "report_period", "source_orders", "warehouse_orders",
                    (F.col("source_orders") - F.col("warehouse_orders")).alias("order_gap"),
                    "source_revenue", "warehouse_revenue",
                    (F.col("source_revenue") - F.col("warehouse_revenue")).alias("revenue_gap")))


def _job(fn, *args):
    def job(spark: SparkSession, base: str) -> DataFrame:
        return fn(Tables.at(spark, base), *args)
    job.__doc__ = fn.__doc__
    return job


conform_source_orders_job = _job(conform_orders)
validate_source_rows_job = _job(validate_source_rows)
orphan_source_references_job = _job(orphan_source_references)
distinct_source_craftsmen_job = _job(distinct_source_people, "craftsman")
distinct_source_customers_job = _job(distinct_source_people, "customer")
source_load_statistics_job = _job(source_load_statistics)
source2_craftsman_only_fanout_job = _job(source2_craftsman_only_fanout)
catalogue_products_never_ordered_job = _job(catalogue_products_never_ordered)
cross_source_people_job = _job(cross_source_people)
late_arriving_orders_job = _job(late_arriving_orders)
reconcile_sources_with_warehouse_job = _job(reconcile_sources_with_warehouse)
