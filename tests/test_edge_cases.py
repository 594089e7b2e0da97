"""Single-rule cases of the load and the report, on small made-up rows."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from loomhouse.functions import completed_years
from loomhouse.plans.facts import stage_orders
from loomhouse.plans.load import run_load
from loomhouse.plans.previews import unresolved_orders
from loomhouse.schemas import WAREHOUSE_SCHEMAS
from loomhouse.sources.store import WarehouseStore
from loomhouse.sources.tables import Tables, table_path
from tests.fixtures import ANN, CY, DI, worked_example_sources, write_tables

UTC = dt.timezone.utc
RUN = dt.datetime(2024, 12, 31, tzinfo=UTC)
D = dt.date.fromisoformat


def _load(spark, rows):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    base = write_tables(spark, os.path.join(work, "src"), rows)
    store = WarehouseStore(spark, os.path.join(work, "wh"),
                           {n: table_path(base, n) for n in WAREHOUSE_SCHEMAS})
    return Tables.at(spark, base), Tables(spark, run_load(spark, Tables.at(spark, base), store, RUN, RUN.date()))


def _wide(order_id, product, customer, created, completed, status, customer_id=1):
    name, desc, kind, price = product
    return (order_id, 123, *ANN, None, name, desc, kind, Decimal(price), customer_id, *customer,
            D(created), D(completed) if completed else None, status)


def test_leap_day_birthday_is_reached_on_first_of_march(spark):
    df = spark.createDataFrame([(D("2000-02-29"),)], "b date")
    got = df.select(completed_years("b", D("2023-02-28")).alias("x"),
                    completed_years("b", D("2023-03-01")).alias("y")).first()
    assert (got.x, got.y) == (22, 23)


def test_customer_with_null_email_loads_but_its_order_is_dropped(spark):
    rows = worked_example_sources()
    cy_no_email = (*CY[:3], None)
    rows["craft_market_wide"] = [_wide(1, ("mug", "blue mug", "kitchen", "100"), cy_no_email,
                                       "2024-09-01", "2024-09-04", "done")]
    src, wh = _load(spark, rows)
    names = {r.customer_name for r in wh["d_customers"].collect()}
    assert "Cy" in names
    assert wh["f_orders"].count() == 2  # the source 2 and source 3 orders only
    missing = unresolved_orders(src.with_paths(**wh.paths)).where(F.col("source_no") == 1).collect()
    assert [(r.missing_craftsman, r.missing_customer, r.missing_product) for r in missing] == \
        [(False, True, False)]


def test_products_differing_only_in_type_double_the_order(spark):
    rows = worked_example_sources()
    rows["craft_market_wide"] = [
        _wide(1, ("mug", "blue mug", "kitchen", "100"), CY, "2024-09-01", "2024-09-04", "done"),
        _wide(2, ("mug", "blue mug", "Kitchen", "100"), DI, "2024-09-10", None, "created", 2),
    ]
    _, wh = _load(spark, rows)
    s1 = wh["f_orders"].join(wh["d_products"].where("product_source = 1").select("product_id"), "product_id")
    assert s1.count() == 4


def test_identical_same_day_orders_collapse_into_one_fact(spark):
    rows = worked_example_sources()
    mug = ("mug", "blue mug", "kitchen", "100")
    rows["craft_market_wide"] = [_wide(1, mug, CY, "2024-09-01", "2024-09-04", "done"),
                                 _wide(2, mug, CY, "2024-09-01", "2024-09-04", "done")]
    _, wh = _load(spark, rows)
    assert wh["f_orders"].count() == 3


def test_null_and_unknown_statuses_count_as_orders_only(spark):
    rows = worked_example_sources()
    mug = ("mug", "blue mug", "kitchen", "100")
    rows["craft_market_wide"] = [_wide(1, mug, CY, "2024-09-01", "2024-09-04", "done"),
                                 _wide(2, mug, CY, "2024-09-02", None, "cancelled"),
                                 _wide(3, mug, CY, "2024-09-03", None, None)]
    _, wh = _load(spark, rows)
    ann = wh["craftsman_report_datamart"].where("craftsman_name = 'Ann' AND report_period = '2024-09'").first()
    assert (ann.count_order, ann.count_order_done, ann.count_order_not_done) == (3, 1, 1)


def test_staging_ignores_source_order_ids(spark):
    rows = worked_example_sources()
    src, wh = _load(spark, rows)
    staged = stage_orders(src.with_paths(**wh.paths))
    assert staged.count() == 5


def test_removed_rows_stay_and_a_rename_adds_a_member_and_a_fact(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first_rows = worked_example_sources()
    base1 = write_tables(spark, os.path.join(work, "v1"), first_rows)
    store = WarehouseStore(spark, os.path.join(work, "wh"),
                           {n: table_path(base1, n) for n in WAREHOUSE_SCHEMAS})
    run_load(spark, Tables.at(spark, base1), store, RUN, RUN.date())
    second_rows = worked_example_sources()
    dee = ("Dee", *DI[1:])
    mug = ("mug", "blue mug", "kitchen", "100")
    # Order 3 is gone from source 1 and order 2's customer is renamed.
    second_rows["craft_market_wide"] = [
        _wide(1, mug, CY, "2024-09-01", "2024-09-04", "done"),
        _wide(2, mug, dee, "2024-09-10", "2024-09-16", "done", 2),
    ]
    base2 = write_tables(spark, os.path.join(work, "v2"), second_rows)
    later = dt.datetime(2025, 1, 1, tzinfo=UTC)
    wh = Tables(spark, run_load(spark, Tables.at(spark, base2), store, later, later.date()))
    assert sorted(r.customer_name for r in wh["d_customers"].collect()) == ["Cy", "Dee", "Di"]
    assert wh["f_orders"].count() == 6
    bowl = wh["d_products"].where("product_name = 'bowl'").select("product_id")
    assert wh["f_orders"].join(bowl, "product_id").count() == 1
