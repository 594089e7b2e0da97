"""The order fact kept upserted from streams of the three order sources.

The result after all rows equals the batch fact load over the whole sources:
the fact is the upsert of the initial fact with every distinct candidate
seen so far. Each micro-batch adds its new candidates and recomputes only
the fact keys they touch, from the initial rows of those keys and all
candidates of those keys, so a late row lands exactly as it would have in
order, and a key matched by several candidates fails the batch before
anything is committed.

State is kept per month of order creation (part of the fact key): a batch
reads and rewrites only the months its new candidates fall in, so the work
per batch follows the batch, not the size of the fact. Orders arrive roughly
by creation date, so a batch touches the current months and the few months
its late rows belong to.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomhouse.functions import report_period
from loomhouse.operators.merge import upsert
from loomhouse.plans.conform import keyed_orders
from loomhouse.plans.facts import FACT_KEYS, STAGED_COLUMNS, resolve_orders
from loomhouse.schemas import F_ORDERS, SOURCE_SCHEMAS
from loomhouse.sources.store import WarehouseStore, intermediate_tables, materialize
from loomhouse.sources.tables import Tables
from loomhouse.streaming.common import exactly_once, read_stream, run_available

ORDER_TABLES = ["craft_market_wide", "craft_market_orders_customers", "craft_market_orders"]
NO_MONTH = "none"
FACT, CANDS, MAX_ID = "fact/", "candidates/", "max_order_id"


def month_of(created: str = "order_created_date") -> Column:
    """The state partition of a row: its creation month, or 'none'."""
    return F.coalesce(report_period(created), F.lit(NO_MONTH))


def in_months(months: list[str], created: str = "order_created_date") -> Column:
    """Rows created in the given months, as date ranges the Parquet scan can
    use to skip row groups."""
    cond = F.lit(False)
    for m in months:
        if m == NO_MONTH:
            cond = cond | F.col(created).isNull()
            continue
        year, month = int(m[:4]), int(m[5:7])
        start = date(year, month, 1)
        end = date(year + month // 12, month % 12 + 1, 1)
        cond = cond | ((F.col(created) >= F.lit(start)) & (F.col(created) < F.lit(end)))
    return cond


def _null_safe_match(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def _key_match(left: DataFrame, keys: DataFrame) -> Column:
    """``left`` key columns equal (non-NULL) to the ``_k_``-prefixed ``keys``."""
    cond = None
    for c in FACT_KEYS:
        term = left[c] == keys["_k_" + c]
        cond = term if cond is None else cond & term
    return cond


def stage_batch(batch: DataFrame, tables: Tables) -> DataFrame:
    """Distinct fact candidates of a batch of keyed order rows."""
    resolved = resolve_orders(batch, tables["d_craftsmans"], tables["d_customers"], tables["d_products"])
    return resolved.select(F.col("sk_product").alias("product_id"),
                           F.col("sk_craftsman").alias("craftsman_id"),
                           F.col("sk_customer").alias("customer_id"),
                           "order_created_date", "order_completion_date", "order_status").distinct()


class MonthlyState:
    """The stream's fact and candidates, one directory per month, plus the
    largest order id handed out so far."""

    def __init__(self, spark: SparkSession, store: WarehouseStore, initial_fact: DataFrame):
        self.spark = spark
        self.store = store
        self.initial = initial_fact
        latest: dict[str, str] = {}
        for _, _, table, path in sorted(store.committed_records()):
            latest[table] = path
        self.paths = latest

    def _months(self, prefix: str) -> dict[str, str]:
        return {t[len(prefix):]: p for t, p in self.paths.items() if t.startswith(prefix)}

    def _read(self, paths: list[str], schema) -> DataFrame | None:
        return self.spark.read.schema(schema).parquet(*paths) if paths else None

    def fact(self, months: list[str] | None = None) -> DataFrame:
        """Current fact rows, of the given months only if given. Months the
        stream has not written yet are still those of the initial fact."""
        stored = self._months(FACT)
        chosen = [p for m, p in stored.items() if months is None or m in months]
        if months is None:
            base = self.initial.where(~month_of().isin(list(stored)))
        else:
            base = self.initial.where(in_months([m for m in months if m not in stored]))
        read = self._read(chosen, F_ORDERS)
        return base if read is None else base.unionByName(read)

    def candidates(self, months: list[str]) -> DataFrame:
        stored = self._months(CANDS)
        chosen = [p for m, p in stored.items() if m in months]
        schema = self.initial.select(*STAGED_COLUMNS).schema
        read = self._read(chosen, schema)
        return read if read is not None else self.spark.createDataFrame([], schema)

    def max_id(self) -> DataFrame:
        if MAX_ID in self.paths:
            return self.spark.read.parquet(self.paths[MAX_ID])
        return self.initial.agg(F.coalesce(F.max("order_id"), F.lit(0)).cast("bigint").alias("order_id"))


def _months_of(df: DataFrame) -> list[str]:
    # One row per calendar month present: a bounded list for the driver.
    return [r[0] for r in df.select(month_of().alias("m")).distinct().collect()]


def merge_batch(spark: SparkSession, state: MonthlyState, batch: DataFrame, tables: Tables,
                run_ts: datetime) -> tuple[DataFrame | None, DataFrame | None, list[str]]:
    """(fact rows, candidates, months) to write for one batch.

    What several later steps read is written once, so that the batch is
    staged and matched a single time.
    """
    cands = materialize(stage_batch(batch, tables), "batch-candidates")
    seen = state.candidates(_months_of(cands))
    fresh = materialize(cands.join(seen, _null_safe_match(cands, seen, STAGED_COLUMNS), "left_anti"), "new-candidates")
    months = _months_of(fresh)
    if not months:
        return None, None, []
    seen_months = state.candidates(months)
    all_seen = seen_months.unionByName(fresh)
    non_null = F.col(FACT_KEYS[0]).isNotNull()
    for k in FACT_KEYS[1:]:
        non_null = non_null & F.col(k).isNotNull()
    affected = fresh.where(non_null).select(*[F.col(k).alias("_k_" + k) for k in FACT_KEYS]).distinct()
    current = state.fact(months)
    keep = current.join(affected, _key_match(current, affected), "left_anti")
    initial = state.initial.where(in_months(months))
    target = initial.join(affected, _key_match(initial, affected), "left_semi")
    keyed = all_seen.join(affected, _key_match(all_seen, affected), "left_semi")
    redo = upsert(target, materialize(keyed.unionByName(fresh.where(~non_null)), "merged-candidates"), keys=FACT_KEYS,
                  tracked=["order_completion_date", "order_status"], id_col="order_id",
                  run_ts=run_ts, what="f_orders", existing_ids=state.max_id())
    return keep.unionByName(redo), all_seen, months


def _write_months(store: WarehouseStore, df: DataFrame, prefix: str, version: str,
                  months: list[str]) -> dict[str, str]:
    """Write rows into one directory per month and return the month paths."""
    path = store.write(df.withColumn("_month", month_of()), prefix.rstrip("/"), version,
                       partition_by=["_month"])
    return {prefix + m: f"{path}/_month={m}" for m in months}


def stream_orders_to_fact(spark: SparkSession, tables: Tables, root: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the order streams to the end of the available data and return the fact.

    ``tables`` gives the order tables to stream, the static person,
    catalogue and dimension tables, and the initial ``f_orders``.
    """
    store = WarehouseStore(spark, root)
    streams = {name: read_stream(spark, tables.paths[name], SOURCE_SCHEMAS[name], max_files_per_trigger)
               for name in ORDER_TABLES}
    orders = keyed_orders(tables.with_frames(**streams))

    def step(batch: DataFrame, version: str) -> None:
        with intermediate_tables(spark):
            merge(batch, version)

    def merge(batch: DataFrame, version: str) -> None:
        state = MonthlyState(spark, store, tables["f_orders"])
        fact, cands, months = merge_batch(spark, state, batch, tables, datetime.now(timezone.utc))
        if not months:
            return
        paths = {}
        paths.update(_write_months(store, cands, CANDS, version, months))
        fact_paths = _write_months(store, fact, FACT, version, months)
        paths.update(fact_paths)
        # The new ids are in the months just written; older ids are below the old maximum.
        written = spark.read.schema(F_ORDERS).parquet(*fact_paths.values()).select("order_id")
        new_max = written.unionByName(state.max_id()).agg(
            F.max("order_id").cast("bigint").alias("order_id"))
        paths[MAX_ID] = store.write(new_max, MAX_ID, version)
        store.commit(version, paths)

    run_available(orders, exactly_once(store, step), f"{root}/_checkpoint")
    fact = MonthlyState(spark, store, tables["f_orders"]).fact()
    return fact.select(*[c for c in F_ORDERS.fieldNames() if c != "load_dttm"])


def stream_orders_to_fact_job(spark: SparkSession, base: str) -> DataFrame:
    """Stream the order sources under ``base`` into its order fact."""
    from loomhouse.plans.load import job_store

    root = job_store(spark, base, "stream_orders_to_fact").root
    return stream_orders_to_fact(spark, Tables.at(spark, base), root)
