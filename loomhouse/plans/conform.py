"""Bring the three differently shaped sources into common shapes.

* Source 1 (``craft_market_wide``) carries craftsman, product and customer
  columns on every order row.
* Source 2 lists craftsmen with their products in a catalogue and orders with
  customers inline; an order names its catalogue row by craftsman and product.
* Source 3 keeps craftsmen and customers in their own tables and orders carry
  their product inline.

Ids in the sources are local to each source. Values are copied unchanged: no
trimming, case folding or status cleaning happens here, because the merge
keys compare strings exactly.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomhouse.functions import values_key
from loomhouse.operators.skew import salted_join
from loomhouse.schemas import ORDER_COLUMNS, PRODUCT_COLUMNS, SOURCE_SCHEMAS, person_columns
from loomhouse.sources.tables import Tables

# What an order row shows of its craftsman, product and customer.
SHOWN = {"craftsman": person_columns("craftsman"), "product": PRODUCT_COLUMNS,
         "customer": person_columns("customer")}


def _conformed_columns(shown: Mapping[str, list[str]]) -> list[str]:
    return ["source_no", "source_order_id", "craftsman_local_id", *shown["craftsman"],
            "product_local_id", *shown["product"], "customer_local_id", *shown["customer"], *ORDER_COLUMNS]


CONFORMED_COLUMNS = _conformed_columns(SHOWN)

# The columns by which an order finds its dimension members (a product's type is not compared).
COMPARED = {"craftsman": person_columns("craftsman"), "customer": person_columns("customer"),
            "product": ["product_name", "product_description", "product_price"]}

# Source tables holding each role's person columns, with their source number.
PERSON_SOURCES = {
    "craftsman": [(1, "craft_market_wide"), (2, "craft_market_masters_products"),
                  (3, "craft_market_craftsmans")],
    "customer": [(1, "craft_market_wide"), (2, "craft_market_orders_customers"),
                 (3, "craft_market_customers")],
}

# Source tables listing products: the wide table, the catalogue, source 3 orders.
PRODUCT_SOURCES = [(1, "craft_market_wide"), (2, "craft_market_masters_products"),
                   (3, "craft_market_orders")]

ORDER_SOURCES = [(1, "craft_market_wide"), (2, "craft_market_orders_customers"),
                 (3, "craft_market_orders")]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def union_distinct(*frames: DataFrame) -> DataFrame:
    """SQL ``UNION``: rows of all inputs once, NULLs equal. Deduplicated once
    after the union, which costs one shuffle however many inputs there are."""
    return _union(list(frames)).distinct()


def tag_source(df: DataFrame, source_no: int, column: str = "product_source") -> DataFrame:
    """Add a constant provenance column."""
    return df.withColumn(column, F.lit(source_no).cast("int"))


def person_records(tables: Tables, role: str) -> DataFrame:
    """Every source row's person columns with ``source_no`` and ``local_id``."""
    cols = person_columns(role)
    return _union([
        tables[name].select(F.lit(no).alias("source_no"), F.col(f"{role}_id").alias("local_id"), *cols)
        for no, name in PERSON_SOURCES[role]])


def person_candidates(tables: Tables, role: str) -> DataFrame:
    """Distinct (name, address, birthday, email) over the three sources, NULLs
    equal. De-duplicated once after the union: one shuffle, with partial
    aggregation in every scan task, so a hot person costs one row per task."""
    return union_distinct(*[tables[name].select(*person_columns(role))
                            for _, name in PERSON_SOURCES[role]])


def product_records(tables: Tables) -> DataFrame:
    """Every source product row tagged with its source and local craftsman."""
    return _union([
        tag_source(tables[name], no).select(
            "product_source", *PRODUCT_COLUMNS, F.col("craftsman_id").alias("product_craftsmans"),
            F.lit(no != 2).alias("is_order_row"))
        for no, name in PRODUCT_SOURCES])


def product_candidates(tables: Tables) -> DataFrame:
    """Distinct (source, name, description, type, price, local craftsman)."""
    return product_records(tables).drop("is_order_row").distinct()


def conform_orders(tables: Tables, sources: tuple[int, ...] = (1, 2, 3),
                   source2_join: str = "craftsman_and_product",
                   shown: Mapping[str, list[str]] = SHOWN) -> DataFrame:
    """One row per source order row in the common order-level schema.

    Source 2 orders take craftsman and product columns from the catalogue row
    with the same craftsman and product id; source 3 orders take the person
    rows with their local ids. Missing partners leave NULL columns (left
    joins), several partners repeat the order once per match.

    ``source2_join="craftsman"`` matches source 2 orders to every catalogue
    row of their craftsman, an older matching rule that multiplies each
    order by the size of its craftsman's catalogue (see
    ``source2_craftsman_only_fanout``); it is kept only for comparison.

    ``shown`` names the columns to take of each craftsman, product and customer.
    """
    frames = []
    if 1 in sources:
        w = tables["craft_market_wide"]
        frames.append(w.select(
            F.lit(1).alias("source_no"), F.col("order_id").alias("source_order_id"),
            F.col("craftsman_id").alias("craftsman_local_id"), *shown["craftsman"],
            F.col("product_id").alias("product_local_id"), *shown["product"],
            F.col("customer_id").alias("customer_local_id"), *shown["customer"],
            *ORDER_COLUMNS))
    if 2 in sources:
        o = tables["craft_market_orders_customers"].alias("o")
        c = tables["craft_market_masters_products"].alias("c")
        on = F.col("o.craftsman_id") == F.col("c.craftsman_id")
        if source2_join == "craftsman_and_product":
            on = on & (F.col("o.product_id") == F.col("c.product_id"))
        elif source2_join != "craftsman":
            raise ValueError(f"unknown source2_join: {source2_join}")
        j = o.join(c, on, "left")
        frames.append(j.select(
            F.lit(2).alias("source_no"), F.col("o.order_id").alias("source_order_id"),
            F.col("o.craftsman_id").alias("craftsman_local_id"),
            *[F.col(f"c.{x}") for x in shown["craftsman"]],
            F.col("o.product_id").alias("product_local_id"),
            *[F.col(f"c.{x}") for x in shown["product"]],
            F.col("o.customer_id").alias("customer_local_id"),
            *[F.col(f"o.{x}") for x in shown["customer"]],
            *[F.col(f"o.{x}") for x in ORDER_COLUMNS]))
    if 3 in sources:
        o = tables["craft_market_orders"].alias("o")
        m = tables["craft_market_craftsmans"].alias("m")
        u = tables["craft_market_customers"].alias("u")
        # Salted: one craftsman may own a large share of the orders.
        j = (salted_join(o, m, {"craftsman_id": "craftsman_id"}, "left",
                         salt_by=["order_id"])
             .join(u, F.col("o.customer_id") == F.col("u.customer_id"), "left"))
        frames.append(j.select(
            F.lit(3).alias("source_no"), F.col("o.order_id").alias("source_order_id"),
            F.col("o.craftsman_id").alias("craftsman_local_id"),
            *[F.col(f"m.{x}") for x in shown["craftsman"]],
            F.col("o.product_id").alias("product_local_id"),
            *[F.col(f"o.{x}") for x in shown["product"]],
            F.col("o.customer_id").alias("customer_local_id"),
            *[F.col(f"u.{x}") for x in shown["customer"]],
            *[F.col(f"o.{x}") for x in ORDER_COLUMNS]))
    return _union(frames).select(*_conformed_columns(shown))


def keyed_orders(tables: Tables, sources: tuple[int, ...] = (1, 2, 3), null_safe: bool = False) -> DataFrame:
    """Conformed orders with ``craftsman_key``, ``product_key`` and ``customer_key``
    in place of the columns compared in lookups.

    The keys are made where the sources are read, so no join of order rows
    shuffles names, addresses and descriptions.
    """
    def keyed(df: DataFrame) -> DataFrame:
        return df.withColumns({f"{kind}_key": values_key(columns, null_safe) for kind, columns in COMPARED.items()
                               if set(columns) <= set(df.columns)})

    return conform_orders(tables.with_frames(**{name: keyed(tables[name]) for name in SOURCE_SCHEMAS}), sources,
                          shown={kind: [f"{kind}_key"] for kind in SHOWN})
