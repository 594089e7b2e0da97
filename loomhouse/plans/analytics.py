"""Analyses of the stored star: revenue, status, age, completion time,
categories, customers and activity.

All read the fact and the dimensions and express their work as joins,
aggregations and windows; every window is partitioned by a craftsman,
customer or month key and runs on already aggregated rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomhouse.functions import completed_years, days_between, is_done, report_period, run_clock, share
from loomhouse.operators.skew import salted_join
from loomhouse.plans.report import (
    category_frequency,
    done_revenue,
    revenue_split_aggs,
    star,
    status_count_aggs,
    top_category,
)
from loomhouse.schemas import REPORT_COLUMNS, REVENUE, SHARE
from loomhouse.sources.store import materialize
from loomhouse.sources.tables import Tables

def _month() -> F.Column:
    return report_period("order_created_date").alias("report_period")


def _star(t: Tables) -> DataFrame:
    return star(t["f_orders"], t["d_craftsmans"], t["d_customers"], t["d_products"])


def enriched_orders(t: Tables) -> DataFrame:
    """Every fact with the attributes of its craftsman, customer and product."""
    return _star(t).select(
        "order_id", "craftsman_id", "craftsman_name", "craftsman_address", "craftsman_birthday",
        "craftsman_email", "customer_id", "customer_name", "customer_address", "customer_birthday",
        "customer_email", "product_id", "product_source", "product_name", "product_description",
        "product_type", "product_price", "order_created_date", "order_completion_date",
        "order_status")


def craftsman_revenue_split_monthly(t: Tables) -> DataFrame:
    """Per craftsman and month: 90% / 10% split and total of done revenue."""
    return (_star(t).groupBy("craftsman_id", _month())
            .agg(*revenue_split_aggs(), F.sum(done_revenue()).cast(REVENUE).alias("revenue")))


def order_status_counts_monthly(t: Tables) -> DataFrame:
    """Per craftsman and month: facts, and facts per exact status."""
    return (_star(t).groupBy("craftsman_id", _month())
            .agg(F.count(F.lit(1)).alias("count_order"), *status_count_aggs()))


def customer_age_monthly(t: Tables, as_of: date) -> DataFrame:
    """Per craftsman and month: mean completed age of the customer per order."""
    return (_star(t).groupBy("craftsman_id", _month())
            .agg(F.avg(completed_years("customer_birthday", as_of)).cast("double")
                 .alias("avg_age_customer")))


def median_completion_days_monthly(t: Tables) -> DataFrame:
    """Per craftsman and month: exact continuous median of completion days."""
    days = days_between("order_completion_date", "order_created_date")
    return (_star(t).groupBy("craftsman_id", _month())
            .agg(F.percentile(days, F.lit(0.5)).cast("double").alias("median_time_order_completed")))


def category_frequency_per_craftsman(t: Tables) -> DataFrame:
    return category_frequency(t["f_orders"], t["d_products"])


def top_category_per_craftsman(t: Tables) -> DataFrame:
    return (top_category(t["f_orders"], t["d_products"], tied_col="tied")
            .select("craftsman_id", F.col("product_type").alias("top_product_category"),
                    "orders", "tied"))


def platform_revenue_by_month(t: Tables) -> DataFrame:
    """Per calendar month across craftsmen: revenue, shares, facts, active craftsmen."""
    return (_star(t).groupBy(_month())
            .agg(F.sum(done_revenue()).cast(REVENUE).alias("revenue"),
                 F.sum(F.when(is_done(), share(F.col("product_price"), "0.1")).otherwise(F.lit(0)))
                 .cast(SHARE).alias("platform_money"),
                 F.sum(F.when(is_done(), share(F.col("product_price"), "0.9")).otherwise(F.lit(0)))
                 .cast(SHARE).alias("craftsman_money"),
                 F.count(F.lit(1)).alias("orders"),
                 F.count_distinct("craftsman_id").alias("active_craftsmen")))


def category_revenue_by_month(t: Tables) -> DataFrame:
    return (_star(t).groupBy("product_type", _month())
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(is_done()).alias("done_orders"),
                 F.sum(done_revenue()).cast(REVENUE).alias("revenue")))


def craftsman_lifetime_summary(t: Tables) -> DataFrame:
    """All-time totals per craftsman. Distinct customers are counted with a
    two-level aggregation (Spark expands the distinct count), so no single
    task holds a craftsman's customer set."""
    revenue = F.sum(done_revenue()).cast(REVENUE)
    return (_star(t).groupBy("craftsman_id", "craftsman_name")
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if(is_done()).alias("done_orders"),
                 revenue.alias("revenue"),
                 F.sum(F.when(is_done(), share(F.col("product_price"), "0.9")).otherwise(F.lit(0)))
                 .cast(SHARE).alias("craftsman_money"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.min("order_created_date").alias("first_order_date"),
                 F.max("order_created_date").alias("last_order_date")))


def customer_order_summary(t: Tables) -> DataFrame:
    return (_star(t).groupBy("customer_id", "customer_name")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum(done_revenue()).cast(REVENUE).alias("spend"),
                 F.count_distinct("craftsman_id").alias("craftsmen"),
                 F.min("order_created_date").alias("first_order_date"),
                 F.max("order_created_date").alias("last_order_date")))


def _monthly_revenue(t: Tables) -> DataFrame:
    return (_star(t).where(F.col("order_created_date").isNotNull())
            .groupBy("craftsman_id", _month())
            .agg(F.sum(done_revenue()).cast(REVENUE).alias("revenue")))


def craftsman_revenue_trend(t: Tables) -> DataFrame:
    """Done revenue per craftsman and month with the previous month that has a
    row, the change, and the running total. The windows are partitioned by
    craftsman over one row per active month."""
    by_month = Window.partitionBy("craftsman_id").orderBy("report_period")
    running = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    m = _monthly_revenue(t)
    return (m.withColumn("previous_revenue", F.lag("revenue").over(by_month))
            .withColumn("change", (F.col("revenue") - F.col("previous_revenue")).cast("decimal(26,2)"))
            .withColumn("running_revenue", F.sum("revenue").over(running).cast("decimal(35,2)"))
            .select("craftsman_id", "report_period", "revenue", "previous_revenue", "change",
                    "running_revenue"))


def top_craftsmen_per_month(t: Tables, k: int = 10) -> DataFrame:
    """The k craftsmen with the highest positive done revenue per month;
    ties broken by craftsman id. Planned as a per-month group limit."""
    w = Window.partitionBy("report_period").orderBy(F.col("revenue").desc(), F.col("craftsman_id"))
    return (_monthly_revenue(t).where(F.col("revenue") > 0)
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("report_period", F.col("rank").cast("int"), "craftsman_id", "revenue"))


def repeat_customer_share(t: Tables) -> DataFrame:
    """Per craftsman: customers, repeat customers (two or more facts) and the
    share of facts made by repeat customers."""
    pairs = t["f_orders"].groupBy("craftsman_id", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    return (pairs.groupBy("craftsman_id")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("n") >= 2).alias("repeat_customers"),
                 (F.sum(F.when(F.col("n") >= 2, F.col("n")).otherwise(F.lit(0)))
                  / F.sum("n")).cast("double").alias("repeat_order_share")))


def monthly_active_people(t: Tables) -> DataFrame:
    """Distinct active craftsmen and customers per month, and customers whose
    first fact falls in that month."""
    f = t["f_orders"].where(F.col("order_created_date").isNotNull())
    active = (f.groupBy(_month())
              .agg(F.count_distinct("craftsman_id").alias("craftsmen"),
                   F.count_distinct("customer_id").alias("customers")))
    first = (t["f_orders"].groupBy("customer_id").agg(F.min("order_created_date").alias("first"))
             .where(F.col("first").isNotNull())
             .groupBy(report_period("first").alias("report_period"))
             .agg(F.count(F.lit(1)).alias("new_customers")))
    return (active.join(first, "report_period", "left")
            .select("report_period", "craftsmen", "customers",
                    F.coalesce(F.col("new_customers"), F.lit(0)).cast("bigint").alias("new_customers")))


AGE_BANDS = [(25, "<25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64")]


def age_band(age: F.Column) -> F.Column:
    """'<25', '25-34', ..., '55-64', '65+', or 'unknown' for a NULL age."""
    expr = F.when(age.isNull(), F.lit("unknown"))
    for upper, label in AGE_BANDS:
        expr = expr.when(age < upper, F.lit(label))
    return expr.otherwise(F.lit("65+"))


def customer_age_bands_by_category(t: Tables, as_of: date) -> DataFrame:
    return (_star(t)
            .groupBy("product_type", age_band(completed_years("customer_birthday", as_of)).alias("age_band"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if(is_done()).alias("done_orders")))


def completion_days_histogram(t: Tables) -> DataFrame:
    """Facts per product type and week of completion time (floor(days / 7))."""
    days = days_between("order_completion_date", "order_created_date")
    return (t["f_orders"].join(t["d_products"].select("product_id", "product_type"), "product_id")
            .where(days.isNotNull())
            .groupBy("product_type", F.floor(days / 7).cast("int").alias("bin"))
            .agg(F.count(F.lit(1)).alias("facts")))


def status_date_inconsistencies(t: Tables) -> DataFrame:
    """Facts whose completion date contradicts their status."""
    f = t["f_orders"]
    st, done_at, created = F.col("order_status"), F.col("order_completion_date"), F.col("order_created_date")
    issues = F.array(
        F.when(is_done() & done_at.isNull(), F.lit("done_without_completion")),
        F.when(st.isNotNull() & ~is_done() & done_at.isNotNull(), F.lit("open_with_completion")),
        F.when(done_at < created, F.lit("completion_before_creation")))
    return (f.select("order_id", "order_status", "order_completion_date",
                     F.explode(F.array_compact(issues)).alias("issue"))
            .select("order_id", "issue", "order_status", "order_completion_date"))


def facts_missing_dimensions(t: Tables) -> DataFrame:
    """One row per fact and dimension it points to in vain."""
    f = t["f_orders"]
    parts = []
    for dim, key, label in [("d_craftsmans", "craftsman_id", "craftsman"),
                            ("d_customers", "customer_id", "customer"),
                            ("d_products", "product_id", "product")]:
        ids = t[dim].select(key)
        facts = f.select("order_id", key)
        found = (salted_join(facts, ids, [key], "left_anti", salt_by=["order_id"]) if label == "craftsman"
                 else facts.join(ids, key, "left_anti"))
        parts.append(found.select("order_id", F.lit(label).alias("missing")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_view_ordered(t: Tables, order: list[F.Column] | None = None) -> DataFrame:
    """The stored datamart with its 1-based position in a browsing order.

    The default order is newest period first, then craftsman money
    descending, then craftsman id, NULLs last. The position is a global rank,
    computed without a single-partition window: rows are range-partitioned
    by the sort key, numbered within each partition, and shifted by the
    sizes of the earlier partitions (a table with one row per partition).
    """
    order = order or [F.col("report_period").desc_nulls_last(),
                      F.col("craftsman_money").desc_nulls_last(),
                      F.col("craftsman_id").asc_nulls_last()]
    mart = t["craftsman_report_datamart"]
    # Rows equal in the chosen order are placed by their remaining columns,
    # so positions are reproducible.
    ties = [F.col(c).asc_nulls_last() for c in REPORT_COLUMNS
            if c not in ("report_period", "craftsman_money", "craftsman_id")]
    return global_position(mart, order + ties, "position").select(*REPORT_COLUMNS, "position")


def global_position(df: DataFrame, order: list[F.Column], name: str) -> DataFrame:
    """Attach the 1-based position of each row in ``order``, in parallel.

    The sort range-partitions the rows; a row's position is the number of
    rows in earlier partitions plus its index within its own partition. The
    index comes from ``monotonically_increasing_id``, whose upper bits hold
    the partition id and lower 33 bits the record number. The partition
    sizes form a table with one row per partition, so the running sum over
    it is cheap and the offsets are broadcast.
    """
    # Written once: a second sort could split the rows differently.
    sorted_df = materialize(df.sort(*order).withColumn("_part", F.spark_partition_id())
                            .withColumn("_seq", F.monotonically_increasing_id()), "sorted")
    sizes = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    index = F.col("_seq") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (sorted_df.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_off") + index + 1).cast("bigint"))
            .drop("_part", "_seq", "_off"))


def datamart_invariant_violations(t: Tables) -> DataFrame:
    """Stored report rows that break the report's own arithmetic."""
    m = t["craftsman_report_datamart"]
    money = ["craftsman_money", "platform_money", "avg_price_order"]
    counts = ["count_order", "count_order_created", "count_order_in_progress",
              "count_order_delivery", "count_order_done", "count_order_not_done"]
    negative = F.lit(False)
    for c in money + counts:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    rules = F.array(
        F.when(F.col("craftsman_money") + F.col("platform_money") != F.col("avg_price_order"),
               F.lit("split")),
        F.when(F.col("platform_money") != share(F.col("avg_price_order"), "0.1"), F.lit("share")),
        F.when(F.col("count_order_done") + F.col("count_order_not_done") > F.col("count_order"),
               F.lit("status_sum")),
        F.when(F.col("count_order_created") + F.col("count_order_in_progress")
               + F.col("count_order_delivery") > F.col("count_order_not_done"), F.lit("status_parts")),
        F.when(negative, F.lit("negative")),
        F.when(~F.col("report_period").rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$"), F.lit("period")))
    return m.select("craftsman_id", "report_period",
                    F.explode(F.array_compact(rules)).alias("rule"))


def report_changes_vs_stored(t: Tables, as_of: date) -> DataFrame:
    """Classify fresh and stored report rows as new, changed, unchanged or stale."""
    from loomhouse.plans.report import craftsman_monthly_report

    fresh = craftsman_monthly_report(t["f_orders"], t["d_craftsmans"], t["d_customers"],
                                     t["d_products"], as_of)
    keys = ["craftsman_id", "report_period"]
    compared = [c for c in REPORT_COLUMNS if c not in keys and c != "top_product_category"]
    f = fresh.select(*[F.col(c).alias("f_" + c) for c in REPORT_COLUMNS]).withColumn("_f", F.lit(True))
    s = t["craftsman_report_datamart"].select(*[F.col(c).alias("s_" + c) for c in REPORT_COLUMNS]) \
        .withColumn("_s", F.lit(True))
    joined = s.join(f, (F.col("s_craftsman_id") == F.col("f_craftsman_id"))
                    & (F.col("s_report_period") == F.col("f_report_period")), "full_outer")

    def differs(c: str) -> F.Column:
        a, b = F.col("s_" + c), F.col("f_" + c)
        if c in ("avg_age_customer", "median_time_order_completed"):
            close = F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b))
            return ~((a.isNull() & b.isNull()) | (a.isNotNull() & b.isNotNull() & close))
        return ~a.eqNullSafe(b)

    changed = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in sorted(compared)]))
    both = F.col("_s").isNotNull() & F.col("_f").isNotNull()
    return joined.select(
        F.coalesce(F.col("f_craftsman_id"), F.col("s_craftsman_id")).alias("craftsman_id"),
        F.when(F.col("_f").isNotNull(), F.col("f_report_period")).otherwise(F.col("s_report_period"))
        .alias("report_period"),
        F.when(~F.col("_s").isNotNull(), F.lit("new"))
        .when(~F.col("_f").isNotNull(), F.lit("stale"))
        .when(F.size(changed) > 0, F.lit("changed")).otherwise(F.lit("unchanged")).alias("status"),
        F.when(both, changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"))


def customer_cohort_retention(t: Tables) -> DataFrame:
    """Customers by month of first purchase (cohort) and how many of them buy
    in each later or equal month, with the share of the cohort.

    Two aggregations: first month per customer, then distinct customers per
    (cohort, month) over the facts joined to their customer's cohort. The
    join is on customer id, one row per customer on the small side.
    """
    f = t["f_orders"].where(F.col("order_created_date").isNotNull()).select(
        "customer_id", report_period("order_created_date").alias("report_period"))
    first = f.groupBy("customer_id").agg(F.min("report_period").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_customers"))
    active = (f.distinct().join(first, "customer_id")
              .groupBy("cohort", "report_period").agg(F.count(F.lit(1)).alias("active_customers")))
    return (active.join(sizes, "cohort")
            .withColumn("retention", (F.col("active_customers") / F.col("cohort_customers")).cast("double"))
            .select("cohort", "report_period", "cohort_customers", "active_customers", "retention"))


def duplicate_dimension_members(t: Tables) -> DataFrame:
    """Members sharing a business key (NULLs equal) with another member."""
    specs = [("d_craftsmans", "craftsman_id", ["craftsman_name", "craftsman_birthday"]),
             ("d_customers", "customer_id", ["customer_name", "customer_birthday"]),
             ("d_products", "product_id", ["product_source", "product_name", "product_description",
                                           "product_type", "product_craftsmans"])]
    parts = []
    for table, id_col, keys in specs:
        d = t[table].select(id_col, *keys)
        sizes = d.groupBy(*keys).agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") > 1)
        cond = None
        for k in keys:
            term = d[k].eqNullSafe(sizes[k])
            cond = term if cond is None else cond & term
        parts.append(d.join(sizes, cond).select(F.lit(table).alias("table_name"),
                                               F.col(id_col).alias("member_id"), "group_size"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def _job(fn, needs_as_of: bool = False):
    def job(spark: SparkSession, base: str) -> DataFrame:
        t = Tables.at(spark, base)
        if needs_as_of:
            return fn(t, run_clock(spark)[1])
        return fn(t)
    job.__name__ = fn.__name__ + "_job"
    job.__doc__ = fn.__doc__
    return job


enriched_orders_job = _job(enriched_orders)
craftsman_revenue_split_monthly_job = _job(craftsman_revenue_split_monthly)
order_status_counts_monthly_job = _job(order_status_counts_monthly)
customer_age_monthly_job = _job(customer_age_monthly, True)
median_completion_days_monthly_job = _job(median_completion_days_monthly)
category_frequency_per_craftsman_job = _job(category_frequency_per_craftsman)
top_category_per_craftsman_job = _job(top_category_per_craftsman)
platform_revenue_by_month_job = _job(platform_revenue_by_month)
category_revenue_by_month_job = _job(category_revenue_by_month)
craftsman_lifetime_summary_job = _job(craftsman_lifetime_summary)
customer_order_summary_job = _job(customer_order_summary)
craftsman_revenue_trend_job = _job(craftsman_revenue_trend)
top_craftsmen_per_month_job = _job(top_craftsmen_per_month)
repeat_customer_share_job = _job(repeat_customer_share)
monthly_active_people_job = _job(monthly_active_people)
customer_age_bands_by_category_job = _job(customer_age_bands_by_category, True)
completion_days_histogram_job = _job(completion_days_histogram)
status_date_inconsistencies_job = _job(status_date_inconsistencies)
facts_missing_dimensions_job = _job(facts_missing_dimensions)
report_view_ordered_job = _job(report_view_ordered)
datamart_invariant_violations_job = _job(datamart_invariant_violations)
report_changes_vs_stored_job = _job(report_changes_vs_stored, True)
duplicate_dimension_members_job = _job(duplicate_dimension_members)
customer_cohort_retention_job = _job(customer_cohort_retention)
