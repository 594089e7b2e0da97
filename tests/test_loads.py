"""Dimension and fact loads: kept and updated rows exactly, inserted rows up to their new ids."""

import collections
import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from loomhouse.operators.graph import linked_components
from loomhouse.plans import dimensions, facts, load, previews
from loomhouse.plans.analytics import report_view_ordered
from loomhouse.plans.dimensions import load_craftsmen
from loomhouse.sources.store import WarehouseStore, version_id
from loomhouse.sources.tables import Tables
from tests.helpers import data_dir, rows_of_spark

LOADS = {
    "load_craftsmen_dimension": (dimensions.load_craftsmen_dimension_job, "d_craftsmans"),
    "load_customers_dimension": (dimensions.load_customers_dimension_job, "d_customers"),
    "load_products_dimension": (dimensions.load_products_dimension_job, "d_products"),
    "load_orders_fact": (facts.load_orders_fact_job, "f_orders"),
}


def table_id(table):
    return {"d_craftsmans": "craftsman_id", "d_customers": "customer_id", "d_products": "product_id",
            "f_orders": "order_id"}[table]


def test_conflicting_load_fails_and_publishes_nothing(spark):
    """The small odd copy has stored members matched by two candidates."""
    base = data_dir("odd")
    store = WarehouseStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"),
                           {"d_craftsmans": os.path.join(base, "d_craftsmans.parquet")})
    run_ts = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    with pytest.raises(PySparkException):
        store.write_stage(load_craftsmen(Tables.at(spark, base), run_ts), "d_craftsmans", version_id(run_ts))
    assert store.committed_versions() == []
    assert store.stage_paths(version_id(run_ts)) == {}
    assert store.latest_paths()["d_craftsmans"].endswith("d_craftsmans.parquet")


def test_rerun_with_the_same_stamp_returns_the_committed_version(spark):
    run_ts = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    base = data_dir("sf0.01")
    first = dimensions.load_customers_dimension_job(spark, base, run_ts=run_ts).collect()
    again = dimensions.load_customers_dimension_job(spark, base, run_ts=run_ts).collect()
    assert collections.Counter(map(tuple, first)) == collections.Counter(map(tuple, again))


def test_stamps_name_their_own_version(spark):
    """Each stamp returns the version made with it, and with the arguments it was made with."""
    base = data_dir("sf0.001")
    at = [dt.datetime(2031, m, 1, tzinfo=dt.timezone.utc) for m in (1, 2)]
    first, second = (rows_of_spark(dimensions.load_craftsmen_dimension_job(spark, base, run_ts=t)) for t in at)
    assert first != second
    assert rows_of_spark(dimensions.load_craftsmen_dimension_job(spark, base, run_ts=at[0])) == first
    logs = [load.log_report_load_job(spark, base, run_ts=t).count() for t in at]
    assert logs[1] == logs[0] + 1
    load.refresh_report_datamart_job(spark, base, at[0], dt.date(2025, 1, 1)).count()
    with pytest.raises(ValueError, match="was made with"):
        load.refresh_report_datamart_job(spark, base, at[0], dt.date(2045, 1, 1))


@pytest.mark.parametrize("column", ["count_order", "craftsman_name", "report_period"])
def test_positions_in_any_order(spark, column):
    view = report_view_ordered(Tables.at(spark, data_dir("sf0.1")), [F.col(column).asc_nulls_last()])
    rows = view.select("position", column).collect()
    assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))
    values = [r[1] for r in sorted(rows) if r[1] is not None]
    assert values == sorted(values)


def test_long_chain_is_one_component(spark):
    links = spark.range(1500).selectExpr("id as a", "id + 1 as b")
    assert {r.component for r in linked_components(links, "a", "b").collect()} == {0}


def test_lost_changes_have_unique_keys(spark):
    lost = previews.lost_null_changes_job(spark, data_dir("odd"))
    assert lost.groupBy("table_name", "row_id", "column_name").count().where("count > 1").count() == 0
