"""Craftsman, customer and product dimension loads (type 1: overwrite in place).

Persons are keyed by name and birthday; address and email are overwritten
when the source shows a different non-NULL value. Products are keyed by
source, name, description, type and the craftsman id local to that source;
their price is overwritten. Products are not unified across sources, persons
are.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loomhouse.functions import run_clock
from loomhouse.operators.merge import upsert
from loomhouse.plans.conform import person_candidates, product_candidates
from loomhouse.sources.store import intermediate_tables, materialize, version_id
from loomhouse.sources.tables import Tables

PRODUCT_KEYS = ["product_source", "product_name", "product_description", "product_type",
                "product_craftsmans"]

DIMENSION_OF_ROLE = {"craftsman": "d_craftsmans", "customer": "d_customers"}


def person_keys(role: str) -> list[str]:
    return [f"{role}_name", f"{role}_birthday"]


def person_tracked(role: str) -> list[str]:
    return [f"{role}_address", f"{role}_email"]


def load_person_dimension(dim: DataFrame, candidates: DataFrame, role: str,
                          run_ts: datetime, **options) -> DataFrame:
    """Upsert distinct person candidates into a person dimension
    (``options``: ``null_safe``, ``strict_new_keys`` of :func:`upsert`)."""
    return upsert(dim, candidates, keys=person_keys(role), tracked=person_tracked(role),
                  id_col=f"{role}_id", run_ts=run_ts, what=DIMENSION_OF_ROLE[role], **options)


def load_product_dimension(dim: DataFrame, candidates: DataFrame, run_ts: datetime,
                           **options) -> DataFrame:
    """Upsert distinct tagged products into the product dimension."""
    return upsert(dim, candidates, keys=PRODUCT_KEYS, tracked=["product_price"],
                  id_col="product_id", run_ts=run_ts, what="d_products", **options)


def load_craftsmen(tables: Tables, run_ts: datetime, **options) -> DataFrame:
    cands = materialize(person_candidates(tables, "craftsman"), "craftsman-candidates")
    return load_person_dimension(tables["d_craftsmans"], cands, "craftsman", run_ts, **options)


def load_customers(tables: Tables, run_ts: datetime, **options) -> DataFrame:
    cands = materialize(person_candidates(tables, "customer"), "customer-candidates")
    return load_person_dimension(tables["d_customers"], cands, "customer", run_ts, **options)


def load_products(tables: Tables, run_ts: datetime, **options) -> DataFrame:
    cands = materialize(product_candidates(tables), "product-candidates")
    return load_product_dimension(tables["d_products"], cands, run_ts, **options)


# ---------------------------------------------------------------------------
# Jobs: read the tables under ``base``, write the new dimension as a version.


def _dimension_job(spark: SparkSession, base: str, table: str, build, run_ts) -> DataFrame:
    from loomhouse.plans.load import job_store, write_once

    run_ts, _ = run_clock(spark, run_ts)
    store = job_store(spark, base, f"load_{table}")
    version = version_id(run_ts)
    done = store.claim(version)
    if done:
        return Tables(spark, done)[table]
    # One stage: the commit covers it, and a rerun after a stop recomputes the
    # same rows from the same stored tables.
    with intermediate_tables(spark):
        path = write_once(store, table, version, lambda: build(Tables.at(spark, base), run_ts),
                          record=False)
    store.commit(version, {table: path})
    return Tables(spark, {table: path})[table]


def load_craftsmen_dimension_job(spark: SparkSession, base: str,
                                 run_ts: datetime | None = None) -> DataFrame:
    """Upsert the sources' craftsmen into ``d_craftsmans`` and return the new version."""
    return _dimension_job(spark, base, "d_craftsmans", load_craftsmen, run_ts)


def load_customers_dimension_job(spark: SparkSession, base: str,
                                 run_ts: datetime | None = None) -> DataFrame:
    """Upsert the sources' customers into ``d_customers`` and return the new version."""
    return _dimension_job(spark, base, "d_customers", load_customers, run_ts)


def load_products_dimension_job(spark: SparkSession, base: str,
                                run_ts: datetime | None = None) -> DataFrame:
    """Upsert the sources' products into ``d_products`` and return the new version."""
    return _dimension_job(spark, base, "d_products", load_products, run_ts)
