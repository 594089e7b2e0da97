"""The whole warehouse load and its versioned persistence.

Order of a run: craftsman, customer and product dimensions from the sources;
the fact against the new dimensions; the report refresh over the new star;
the load-log row last. Each stage reads the previous complete warehouse
version (or earlier stages of the same run) and writes its table as a new
directory, so nothing is ever read and overwritten in one job and the plan
lineage is cut at every stage. A run becomes visible only when its final
manifest record is appended; restarting a stopped run with the same stamp
reuses the stages it already finished, so NULL-key members are not inserted
twice.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from loomhouse.functions import run_clock
from loomhouse.plans.dimensions import load_craftsmen, load_customers, load_products
from loomhouse.plans.facts import load_orders, stage_orders
from loomhouse.plans.incremental import refresh_changed_craftsmen
from loomhouse.plans.report import append_load_log, craftsman_monthly_report, refresh_datamart
from loomhouse.schemas import WAREHOUSE_SCHEMAS
from loomhouse.sources.store import WarehouseStore, intermediate_tables, row_counts, shared_root, version_id, write_version
from loomhouse.sources.tables import Tables, table_path

RUN_ORDER = ["d_craftsmans", "d_customers", "d_products", "f_orders",
             "craftsman_report_datamart", "load_dates_craftsman_report_datamart"]


def job_store(spark: SparkSession, base: str, job: str) -> WarehouseStore:
    """The version store of one job over the warehouse exported under ``base``.

    The tables under ``base`` are the version before the job's first run.
    """
    key = hashlib.sha1(os.path.abspath(base).encode()).hexdigest()[:16] if "://" not in base \
        else hashlib.sha1(base.encode()).hexdigest()[:16]
    initial = {name: table_path(base, name) for name in WAREHOUSE_SCHEMAS}
    return WarehouseStore(spark, f"{shared_root(spark)}/{job}/{key}", initial)


# Tables written with one directory per value of a column, for readers that
# filter on it (the datamart is read by month).
PARTITIONED_BY = {"craftsman_report_datamart": ["report_period"]}


def write_once(store: WarehouseStore, table: str, version: str,
               build: Callable[[], DataFrame], record: bool = True) -> str:
    """Write ``table`` for ``version`` unless an earlier attempt finished it.

    With ``record=False`` the table is not marked as a finished stage: used
    for the last stage of a run, which the run's commit covers at once and
    which is cheap and safe to recompute after a stop.
    """
    done = store.stage_paths(version).get(table)
    if done:
        return done
    df = build()
    columns = PARTITIONED_BY.get(table)
    if columns:
        # Few files per directory, and several tasks for a large month.
        df = df.hint("rebalance", *columns)
    if not record:
        return store.write(df, table, version, columns)
    return store.write_stage(df, table, version, columns)


def run_load(spark: SparkSession, sources: Tables, store: WarehouseStore,
             run_ts: datetime, as_of: date, reported_as_of: date | None = None,
             **options: bool) -> dict[str, str]:
    """Run every stage of one load into ``store``; return the new version's paths.

    ``options`` (``null_safe``, ``strict_new_keys``) go to every merge of the
    dimensions and the fact; ``null_safe`` also holds for the lookups and the
    datamart. Given the reference date of the previous datamart
    (``reported_as_of``), only craftsmen with changes get a new report, and the
    written datamart marks them (see :mod:`loomhouse.plans.incremental`).
    A version that is already complete is returned as it is.
    """
    version = version_id(run_ts)
    arguments = options if reported_as_of is None else options | {"reported_as_of": reported_as_of}
    done = store.claim(version, as_of=as_of, **arguments)
    if done:
        return done
    with intermediate_tables(spark):
        return _run_stages(spark, sources, store, run_ts, as_of, reported_as_of, **options)


def _run_stages(spark: SparkSession, sources: Tables, store: WarehouseStore, run_ts: datetime,
                as_of: date, reported_as_of: date | None, **options: bool) -> dict[str, str]:
    version, null_safe = version_id(run_ts), options.get("null_safe", False)
    previous = store.tables(before=version)
    src = sources.with_paths(**previous.paths)
    paths: dict[str, str] = {}

    def current() -> Tables:
        return src.with_paths(**paths)

    paths["d_craftsmans"] = write_once(store, "d_craftsmans", version,
                                       lambda: load_craftsmen(src, run_ts, **options))
    paths["d_customers"] = write_once(store, "d_customers", version,
                                      lambda: load_customers(src, run_ts, **options))
    paths["d_products"] = write_once(store, "d_products", version,
                                     lambda: load_products(src, run_ts, **options))
    paths["f_orders"] = write_once(store, "f_orders", version,
                                   lambda: load_orders(previous["f_orders"],
                                                       stage_orders(current(), null_safe=null_safe),
                                                       run_ts, **options))

    def report() -> DataFrame:
        t = current()
        if reported_as_of is not None:
            return refresh_changed_craftsmen(previous, t, reported_as_of, as_of, null_safe)
        fresh = craftsman_monthly_report(t["f_orders"], t["d_craftsmans"], t["d_customers"],
                                         t["d_products"], as_of)
        return refresh_datamart(previous["craftsman_report_datamart"], fresh, null_safe)

    paths["craftsman_report_datamart"] = write_once(store, "craftsman_report_datamart", version,
                                                    report)
    paths["load_dates_craftsman_report_datamart"] = write_once(
        store, "load_dates_craftsman_report_datamart", version,
        lambda: append_load_log(previous["load_dates_craftsman_report_datamart"], run_ts), record=False)
    store.commit(version, paths)
    return paths


def run_warehouse_load_job(spark: SparkSession, base: str, run_ts: datetime | None = None,
                           as_of: date | None = None, **options: bool) -> DataFrame:
    """Load the sources under ``base`` into the warehouse stored there and
    return the refreshed datamart."""
    run_ts, as_of = run_clock(spark, run_ts, as_of)
    store = job_store(spark, base, "run_warehouse_load")
    paths = run_load(spark, Tables.at(spark, base), store, run_ts, as_of, **options)
    return Tables(spark, paths)["craftsman_report_datamart"]


def refresh_report_datamart_job(spark: SparkSession, base: str, run_ts: datetime | None = None,
                                as_of: date | None = None) -> DataFrame:
    """Merge a fresh report into the newest datamart, then append the log row."""
    run_ts, as_of = run_clock(spark, run_ts, as_of)
    store = job_store(spark, base, "refresh_report_datamart")
    version = version_id(run_ts)
    done = store.claim(version, as_of=as_of)
    if done:
        return Tables(spark, done)["craftsman_report_datamart"]
    t = Tables.at(spark, base)
    previous = store.tables(before=version)
    fresh = craftsman_monthly_report(t["f_orders"], t["d_craftsmans"], t["d_customers"],
                                     t["d_products"], as_of)
    mart = write_once(store, "craftsman_report_datamart", version,
                      lambda: refresh_datamart(previous["craftsman_report_datamart"], fresh))
    log = write_once(store, "load_dates_craftsman_report_datamart", version,
                     lambda: append_load_log(previous["load_dates_craftsman_report_datamart"], run_ts),
                     record=False)
    store.commit(version, {"craftsman_report_datamart": mart,
                           "load_dates_craftsman_report_datamart": log})
    return Tables(spark, {"craftsman_report_datamart": mart})["craftsman_report_datamart"]


def log_report_load_job(spark: SparkSession, base: str,
                        run_ts: datetime | None = None) -> DataFrame:
    """Write the load log with one more row for this refresh and return it."""
    run_ts, _ = run_clock(spark, run_ts)
    table, version = "load_dates_craftsman_report_datamart", version_id(run_ts)
    store = job_store(spark, base, "log_report_load")
    paths = store.claim(version)
    if not paths:
        log = store.tables(before=version)[table]
        paths = {table: write_once(store, table, version, lambda: append_load_log(log, run_ts), record=False)}
        store.commit(version, paths)
    return Tables(spark, paths)[table]


def write_warehouse_version_job(spark: SparkSession, base: str,
                                run_ts: datetime | None = None) -> DataFrame:
    """Persist the six warehouse tables as one new version and count the rows
    of that version read back."""
    run_ts, _ = run_clock(spark, run_ts)
    store = job_store(spark, base, "write_warehouse_version")
    given = Tables.at(spark, base)
    version = version_id(run_ts)
    paths = store.claim(version) or write_version(store, {name: given[name] for name in RUN_ORDER}, version)
    return row_counts(Tables(spark, paths), RUN_ORDER)
