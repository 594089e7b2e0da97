"""Physical plans stay on built-in operators: no Python evaluation, no
cartesian or nested-loop joins, and the scans are pruned."""

import collections
import contextlib
import datetime
import io
import re

import pytest

from loomhouse.plans import analytics, approx, facts, previews, report, source_checks
from tests.helpers import data_dir

READ_ONLY_JOBS = {
    "craftsman_monthly_report": report.craftsman_monthly_report_job,
    "enriched_orders": analytics.enriched_orders_job,
    "craftsman_revenue_trend": analytics.craftsman_revenue_trend_job,
    "top_craftsmen_per_month": analytics.top_craftsmen_per_month_job,
    "report_view_ordered": analytics.report_view_ordered_job,
    "stage_source2_orders": facts.stage_source2_orders_job,
    "new_facts": previews.new_facts_job,
    "dimension_change_summary": previews.dimension_change_summary_job,
    "unresolved_orders": previews.unresolved_orders_job,
    "source_load_statistics": source_checks.source_load_statistics_job,
    "late_arriving_orders": source_checks.late_arriving_orders_job,
    "approx_distinct_customers_monthly": approx.approx_distinct_customers_monthly_job,
}

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(READ_ONLY_JOBS))
def test_plan_uses_builtin_operators(spark, name):
    plan = _plan(READ_ONLY_JOBS[name](spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_report_scans_only_needed_columns(spark):
    plan = _plan(report.craftsman_monthly_report_job(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<product_id:bigint,product_price:decimal(15,2)>" in plan
    assert "ReadSchema: struct<customer_id:bigint,customer_birthday:date>" in plan


def test_craftsman_joins_are_salted(spark):
    plan = _plan(analytics.enriched_orders_job(spark, data_dir("sf0.001")))
    assert "Generate" in plan
    assert re.search(r"Left keys \[2\]: \[craftsman_id#\d+L, _salt#\d+\]", plan)


def test_report_does_not_depend_on_partitioning(spark):
    from loomhouse.sources.tables import Tables

    t = Tables.at(spark, data_dir("sf0.01"))
    as_of = datetime.date(2025, 1, 1)
    one = report.craftsman_monthly_report(t["f_orders"].coalesce(1), t["d_craftsmans"].coalesce(1),
                                          t["d_customers"], t["d_products"], as_of)
    many = report.craftsman_monthly_report(t["f_orders"].repartition(13, "order_id"),
                                           t["d_craftsmans"].repartition(5), t["d_customers"].repartition(7),
                                           t["d_products"].repartition(3), as_of)
    assert collections.Counter(map(tuple, one.collect())) == collections.Counter(map(tuple, many.collect()))
