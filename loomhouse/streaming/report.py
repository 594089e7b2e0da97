"""The monthly craftsman report kept current from a stream of order facts.

Two stateful streaming aggregations run over the fact stream joined with
the static dimensions: the monthly measures per craftsman and month, and
order counts per craftsman and product type (the top category spans all
months). Their state holds one aggregation buffer per group, including the
exact median's per-day counts, so it grows with craftsmen and months, not
with orders. No watermark is set, so late facts are never dropped; they
update the groups they belong to. Each micro-batch writes the groups it
changed, and the report is assembled from the newest row of each group and
the craftsman attributes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loomhouse.functions import run_clock
from loomhouse.plans.report import assemble_report, category_frequency, monthly_measures
from loomhouse.schemas import F_ORDERS
from loomhouse.sources.store import WarehouseStore
from loomhouse.sources.tables import Tables
from loomhouse.streaming.common import GroupedResult, exactly_once, read_stream, run_available


def stream_monthly_report(spark: SparkSession, tables: Tables, root: str, as_of: date,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the fact stream to the end of the available data and return the report."""
    facts = read_stream(spark, tables.paths["f_orders"], F_ORDERS, max_files_per_trigger)
    monthly = monthly_measures(facts, tables["d_customers"], tables["d_products"], as_of)
    categories = category_frequency(facts, tables["d_products"])
    kept_monthly = GroupedResult(WarehouseStore(spark, f"{root}/monthly"), ["craftsman_id", "report_period"])
    kept_categories = GroupedResult(WarehouseStore(spark, f"{root}/categories"), ["craftsman_id", "product_type"])
    for updates, kept in ((monthly, kept_monthly), (categories, kept_categories)):
        run_available(updates, exactly_once(kept.store, kept.add), f"{kept.store.root}/_checkpoint", output_mode="update")
    static = spark.read.schema(F_ORDERS).parquet(tables.paths["f_orders"]).limit(0)
    return assemble_report(
        kept_monthly.read(monthly_measures(static, tables["d_customers"], tables["d_products"], as_of)),
        tables["d_craftsmans"], kept_categories.read(category_frequency(static, tables["d_products"])))


def stream_monthly_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Stream the order fact under ``base`` into the monthly report."""
    from loomhouse.plans.load import job_store

    _, as_of = run_clock(spark)
    root = job_store(spark, base, "stream_monthly_report").root + f"/{as_of.isoformat()}"
    return stream_monthly_report(spark, Tables.at(spark, base), root, as_of)
