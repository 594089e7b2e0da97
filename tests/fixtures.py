"""Small hand-built marketplace sources for end-to-end tests.

The persons, products and orders are made up for the tests. Ann and Bo are
craftsmen, Cy and Di customers; Ann appears in sources 1 and 3 under
different local ids, Di in sources 1 and 2.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import SparkSession

from loomhouse.schemas import ALL_SCHEMAS, SOURCE_SCHEMAS, WAREHOUSE_SCHEMAS

D = dt.date.fromisoformat

ANN = ("Ann", "1 Elm St", D("1980-01-10"), "ann@example.com")
BO = ("Bo", "2 Ash St", D("1975-05-05"), "bo@example.com")
CY = ("Cy", "3 Oak St", D("1990-06-15"), "cy@example.com")
DI = ("Di", "4 Fir St", D("2000-02-29"), "di@example.com")


def _wide(order_id, product, customer_id, customer, created, completed, status):
    name, desc, kind, price = product
    return (order_id, 123, *ANN, None, name, desc, kind, Decimal(price), customer_id, *customer,
            D(created), D(completed) if completed else None, status)


def worked_example_sources() -> dict[str, list[tuple]]:
    mug = ("mug", "blue mug", "kitchen", "100")
    bowl = ("bowl", "clay bowl", "kitchen", "50")
    return {
        "craft_market_wide": [
            _wide(1, mug, 1, CY, "2024-09-01", "2024-09-04", "done"),
            _wide(2, mug, 2, DI, "2024-09-10", "2024-09-16", "done"),
            _wide(3, bowl, 1, CY, "2024-09-20", None, "created"),
        ],
        "craft_market_masters_products": [
            (1, 7, *BO, "hat", "wool hat", "clothes", Decimal("30")),
            (2, 7, *BO, "ring", "tin ring", "jewelry", Decimal("80")),
        ],
        "craft_market_orders_customers": [
            (1, 1, 7, 5, *DI, D("2024-09-05"), D("2024-09-07"), "done"),
        ],
        "craft_market_craftsmans": [(999, *ANN)],
        "craft_market_customers": [(999, *CY)],
        "craft_market_orders": [
            (1, 1, 999, 999, D("2024-10-01"), None, "in progress", "scarf", "red scarf", "clothes",
             Decimal("40")),
        ],
    }


def write_tables(spark: SparkSession, base: str, rows: dict[str, list[tuple]]) -> str:
    """Write every known table under ``base``; tables not given are empty."""
    for name, schema in ALL_SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.parquet(
            os.path.join(base, f"{name}.parquet"))
    return base


def empty_warehouse() -> dict[str, list[tuple]]:
    return {name: [] for name in WAREHOUSE_SCHEMAS}


__all__ = ["SOURCE_SCHEMAS", "worked_example_sources", "write_tables", "empty_warehouse"]
