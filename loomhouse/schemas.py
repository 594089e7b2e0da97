"""Explicit schemas of the marketplace sources and the warehouse tables.

Every table is read with one of these schemas, never with inference, so a
source file that drifts in type fails at the scan instead of deep inside a
merge.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE = DecimalType(15, 2)
SHARE = DecimalType(27, 3)
REVENUE = DecimalType(25, 2)


def _fields(*pairs: tuple[str, object]) -> list[StructField]:
    return [StructField(name, dtype, True) for name, dtype in pairs]


def person_columns(role: str) -> list[str]:
    """The four attribute columns of a craftsman or customer."""
    return [f"{role}_name", f"{role}_address", f"{role}_birthday", f"{role}_email"]


def _person(role: str) -> list[StructField]:
    name, address, birthday, email = person_columns(role)
    return _fields((name, StringType()), (address, StringType()), (birthday, DateType()),
                   (email, StringType()))


PRODUCT_COLUMNS = ["product_name", "product_description", "product_type", "product_price"]
ORDER_COLUMNS = ["order_created_date", "order_completion_date", "order_status"]

_PRODUCT = _fields(("product_name", StringType()), ("product_description", StringType()),
                   ("product_type", StringType()), ("product_price", PRICE))
_ORDER = _fields(("order_created_date", DateType()), ("order_completion_date", DateType()),
                 ("order_status", StringType()))


def _id(name: str) -> StructField:
    return StructField(name, LongType(), True)


# Source 1: one wide row per imported order line.
CRAFT_MARKET_WIDE = StructType(
    [_id("order_id"), _id("craftsman_id"), *_person("craftsman"), _id("product_id"), *_PRODUCT,
     _id("customer_id"), *_person("customer"), *_ORDER])

# Source 2: a catalogue of craftsmen and their products, and orders with customers inline.
CRAFT_MARKET_MASTERS_PRODUCTS = StructType(
    [_id("product_id"), _id("craftsman_id"), *_person("craftsman"), *_PRODUCT])
CRAFT_MARKET_ORDERS_CUSTOMERS = StructType(
    [_id("order_id"), _id("product_id"), _id("craftsman_id"), _id("customer_id"),
     *_person("customer"), *_ORDER])

# Source 3: normalised persons and orders that carry their product inline.
CRAFT_MARKET_CRAFTSMANS = StructType([_id("craftsman_id"), *_person("craftsman")])
CRAFT_MARKET_CUSTOMERS = StructType([_id("customer_id"), *_person("customer")])
CRAFT_MARKET_ORDERS = StructType(
    [_id("order_id"), _id("product_id"), _id("craftsman_id"), _id("customer_id"), *_ORDER,
     *_PRODUCT])

_STAMP = StructField("load_dttm", TimestampType(), True)

D_CRAFTSMANS = StructType([_id("craftsman_id"), *_person("craftsman"), _STAMP])
D_CUSTOMERS = StructType([_id("customer_id"), *_person("customer"), _STAMP])
D_PRODUCTS = StructType(
    [_id("product_id"), StructField("product_source", IntegerType(), True), *_PRODUCT, _STAMP,
     _id("product_craftsmans")])
F_ORDERS = StructType(
    [_id("order_id"), _id("product_id"), _id("craftsman_id"), _id("customer_id"), *_ORDER, _STAMP])

CRAFTSMAN_REPORT_DATAMART = StructType(
    [_id("craftsman_id"), *_person("craftsman"),
     *_fields(("craftsman_money", SHARE), ("platform_money", SHARE), ("count_order", LongType()),
              ("avg_price_order", REVENUE), ("avg_age_customer", DoubleType()),
              ("median_time_order_completed", DoubleType()),
              ("top_product_category", StringType()), ("count_order_created", LongType()),
              ("count_order_in_progress", LongType()), ("count_order_delivery", LongType()),
              ("count_order_done", LongType()), ("count_order_not_done", LongType()),
              ("report_period", StringType()))])
LOAD_DATES_CRAFTSMAN_REPORT_DATAMART = StructType([_STAMP])

SOURCE_SCHEMAS: dict[str, StructType] = {
    "craft_market_wide": CRAFT_MARKET_WIDE,
    "craft_market_masters_products": CRAFT_MARKET_MASTERS_PRODUCTS,
    "craft_market_orders_customers": CRAFT_MARKET_ORDERS_CUSTOMERS,
    "craft_market_craftsmans": CRAFT_MARKET_CRAFTSMANS,
    "craft_market_customers": CRAFT_MARKET_CUSTOMERS,
    "craft_market_orders": CRAFT_MARKET_ORDERS,
}

WAREHOUSE_SCHEMAS: dict[str, StructType] = {
    "d_craftsmans": D_CRAFTSMANS,
    "d_customers": D_CUSTOMERS,
    "d_products": D_PRODUCTS,
    "f_orders": F_ORDERS,
    "craftsman_report_datamart": CRAFTSMAN_REPORT_DATAMART,
    "load_dates_craftsman_report_datamart": LOAD_DATES_CRAFTSMAN_REPORT_DATAMART,
}

ALL_SCHEMAS: dict[str, StructType] = {**SOURCE_SCHEMAS, **WAREHOUSE_SCHEMAS}

REPORT_COLUMNS = CRAFTSMAN_REPORT_DATAMART.fieldNames()
