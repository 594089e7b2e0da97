"""The reconciliation of sources and warehouse equals its SQL."""

from loomhouse.plans.source_checks import reconcile_sources_with_warehouse_job
from loomhouse.sql import reference_sql
from tests.helpers import data_dir, diff, duck, rows_of_duck, rows_of_spark


def test_reconciliation(spark):
    base = data_dir("sf0.001")
    conformed = reference_sql("conform_source_orders").rstrip().rstrip(";")
    sql = reference_sql("reconcile_sources_with_warehouse").replace("{conformed}", conformed)
    got, want = rows_of_spark(reconcile_sources_with_warehouse_job(spark, base)), rows_of_duck(duck(base), sql)
    assert got == want, diff(got, want)
