"""Queries whose output is not fixed exactly, checked against brute force or their laws."""

import collections
import math
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loomhouse.functions import run_clock
from loomhouse.plans import analytics, approx, identity, model
from loomhouse.plans.facts import load_orders, stage_orders
from loomhouse.plans.report import star
from loomhouse.sources.tables import Tables
from loomhouse.streaming.orders import stream_orders_to_fact
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def t(spark):
    return Tables.at(spark, data_dir("sf0.01"))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def t_any(spark, request):
    return Tables.at(spark, data_dir(request.param))


def test_approx_distinct_customers(t_any):
    t = t_any
    got = {(r.craftsman_id, r.report_period): r.approx_customers
           for r in approx.approx_distinct_customers_monthly(t).collect()}
    exact = {(r.craftsman_id, r.p): r.n for r in t["f_orders"].where(F.col("order_created_date").isNotNull())
             .groupBy("craftsman_id", F.date_format("order_created_date", "yyyy-MM").alias("p"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(got[k] == n for k, n in exact.items() if n <= 10)
    within = sum(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())
    assert within >= 0.95 * len(exact)


def _rank_ok(values, answer, q):
    values = sorted(values)
    n = len(values)
    slack = max(1, math.ceil(0.01 * n))
    target = q * n
    ranks = [i for i, v in enumerate(values) if v == answer]
    return bool(ranks) and any(abs(r - target) <= slack + 1 for r in ranks)


def test_approx_median_completion_days(t):
    days = F.datediff("order_completion_date", "order_created_date")
    s = star(t["f_orders"], t["d_craftsmans"], t["d_customers"], t["d_products"]).where(days.isNotNull())
    groups = collections.defaultdict(list)
    for r in s.select("craftsman_id", F.date_format("order_created_date", "yyyy-MM").alias("p"),
                      days.alias("d")).collect():
        groups[(r.craftsman_id, r.p)].append(r.d)
    got = {(r.craftsman_id, r.report_period): r.approx_median
           for r in approx.approx_median_completion_days(t).collect()}
    assert got.keys() == groups.keys()
    assert all(_rank_ok(groups[k], got[k], 0.5) for k in groups)


def test_approx_price_quantiles(t):
    groups = collections.defaultdict(list)
    for r in t["d_products"].where(F.col("product_price").isNotNull()).collect():
        groups[r.product_type].append(r.product_price)
    for r in approx.approx_price_quantiles_by_category(t).collect():
        values = groups[r.product_type]
        assert r.products == len(values)
        for q, v in [(0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.9, r.q90)]:
            assert _rank_ok(values, v, q)


def test_approx_top_craftsmen(t_any):
    t = t_any
    counts = collections.Counter(r.craftsman_id for r in t["craft_market_wide"].select("craftsman_id").collect()
                                 if r.craftsman_id is not None)
    got = {r.craftsman_id: r.approx_orders for r in approx.approx_top_craftsmen(t).collect()}
    assert len(got) == min(20, len(counts))
    total = sum(counts.values())
    assert all(counts[c] <= n <= counts[c] + 0.001 * total for c, n in got.items())
    heavy = [c for c, n in counts.items() if n > 0.01 * total]
    if len(heavy) < 20:
        assert set(heavy) <= set(got)


def test_identity_clusters_match_union_find(t_any):
    t = t_any
    got = identity.person_identity_clusters(t).collect()
    records = [(r.role, r.name, r.address, r.birthday, r.email) for r in got]
    assert len(records) == len(set(records))
    parent = list(range(len(records)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    first = {}
    for i, (role, name, _, birthday, email) in enumerate(records):
        keys = []
        if email is not None:
            keys.append(("e", role, email.strip().lower()))
        if name is not None and birthday is not None:
            keys.append(("p", role, name.strip(), birthday))
        for k in keys:
            if k in first:
                parent[find(i)] = find(first[k])
            else:
                first[k] = i
    smallest = {}
    for i, r in enumerate(got):
        root = find(i)
        smallest[root] = min(smallest.get(root, r.record_key), r.record_key)
    for i, r in enumerate(got):
        assert r.cluster_id == smallest[find(i)]


def test_completion_model_beats_type_median(t_any):
    t = t_any
    enriched = star(t["f_orders"], t["d_craftsmans"], t["d_customers"], t["d_products"])
    rows = model.training_rows(enriched)
    held = F.pmod(F.xxhash64("order_id"), F.lit(5)) == 0
    train, test = rows.where(~held), rows.where(held)
    fitted = model.fit(train)
    mae = model.mean_absolute_error(fitted.predict(test)).first()["mae"]
    baseline = model.MedianModel.fit(train, F.col("product_type"))
    base_mae = model.mean_absolute_error(baseline.predict(test)).first()["mae"]
    assert mae <= base_mae + 1e-12
    out = model.completion_days_model(t)
    assert out.where(F.col("predicted_days") < 0).count() == 0
    open_ids = enriched.where(~F.coalesce(F.col("order_status") == "done", F.lit(False))).count()
    assert out.count() == open_ids


def test_report_positions_are_a_permutation(t):
    rows = analytics.report_view_ordered(t).collect()
    assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))
    ordered = sorted(rows, key=lambda r: r.position)
    keys = [(r.report_period or "", r.craftsman_money) for r in ordered]
    for a, b in zip(keys, keys[1:]):
        assert a[0] >= b[0]


def test_streamed_fact_equals_batch_fact_with_late_files(spark, t):
    """The order sources split into several files, newest ids first, so
    later micro-batches carry older rows."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = {}
    for name in ["craft_market_wide", "craft_market_orders_customers", "craft_market_orders"]:
        folder = os.path.join(work, name)
        # A single-partition window is fine on this small test table.
        df = t[name].withColumn("_part", F.ntile(3).over(Window.orderBy(F.col("order_id").desc())))
        for part in (1, 2, 3):
            df.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(
                os.path.join(folder, f"part={part}"))
        paths[name] = folder
    streamed = stream_orders_to_fact(spark, t.with_paths(**{k: v + "/*" for k, v in paths.items()}),
                                     os.path.join(work, "state"), max_files_per_trigger=1)
    run_ts, _ = run_clock(spark)
    batch = load_orders(t["f_orders"], stage_orders(t), run_ts)
    cols = ["product_id", "craftsman_id", "customer_id", "order_created_date", "order_completion_date",
            "order_status"]
    old_ids = {r.order_id for r in t["f_orders"].select("order_id").collect()}

    def normal(df):
        return collections.Counter(
            (r.order_id if r.order_id in old_ids else None, *[r[c] for c in cols]) for r in df.collect())

    assert normal(streamed) == normal(batch)


def _split_newest_first(t, name, folder):
    # A single-partition window is fine on this small test table.
    key = "order_id"
    df = t[name].withColumn("_part", F.ntile(3).over(Window.orderBy(F.col(key).desc())))
    for part in (1, 2, 3):
        df.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"part={part}"))
    return folder + "/*"


def test_streamed_report_equals_batch_report_and_survives_restart(spark, t):
    from loomhouse.plans.report import craftsman_monthly_report
    from loomhouse.streaming.report import stream_monthly_report

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    facts = _split_newest_first(t, "f_orders", os.path.join(work, "f_orders"))
    _, as_of = run_clock(spark)
    tables = t.with_paths(f_orders=facts)
    state = os.path.join(work, "state")
    first = stream_monthly_report(spark, tables, state, as_of, max_files_per_trigger=1)
    want = craftsman_monthly_report(t["f_orders"], t["d_craftsmans"], t["d_customers"],
                                    t["d_products"], as_of)

    def rows(df):
        return collections.Counter(tuple(round(x, 6) if isinstance(x, float) else x for x in r)
                                   for r in df.collect())

    assert rows(first) == rows(want)
    again = stream_monthly_report(spark, tables, state, as_of, max_files_per_trigger=1)
    assert rows(again) == rows(want)


def test_late_arrivals_do_not_depend_on_block_count(t):
    from loomhouse.plans.source_checks import late_arriving_orders

    def rows(df):
        return collections.Counter(map(tuple, df.collect()))

    assert rows(late_arriving_orders(t, blocks=1)) == rows(late_arriving_orders(t, blocks=37))


def test_people_stream_over_late_files_equals_batch(spark, t):
    from loomhouse.streaming.people import new_people_stream, stream_new_people

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wide = _split_newest_first(t, "craft_market_wide", os.path.join(work, "wide"))
    got = stream_new_people(spark, t.with_paths(craft_market_wide=wide), os.path.join(work, "state"),
                            max_files_per_trigger=1)
    want = new_people_stream(t["craft_market_wide"], t)
    assert collections.Counter(map(tuple, got.collect())) == collections.Counter(map(tuple, want.collect()))


def test_fact_stream_resumes_after_a_stop(spark, t):
    """Stop after the first files, add the rest, restart on the same state."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = os.path.join(work, "state")
    names = ["craft_market_wide", "craft_market_orders_customers", "craft_market_orders"]
    staged = {}
    for name in names:
        df = t[name].withColumn("_part", F.ntile(2).over(Window.orderBy(F.col("order_id"))))
        staged[name] = df
        df.where(F.col("_part") == 1).drop("_part").coalesce(1).write.parquet(
            os.path.join(work, name, "part=1"))
    tables = t.with_paths(**{n: os.path.join(work, n) + "/*" for n in names})
    stream_orders_to_fact(spark, tables, state)
    for name in names:
        staged[name].where(F.col("_part") == 2).drop("_part").coalesce(1).write.parquet(
            os.path.join(work, name, "part=2"))
    resumed = stream_orders_to_fact(spark, tables, state)
    run_ts, _ = run_clock(spark)
    batch = load_orders(t["f_orders"], stage_orders(t), run_ts)
    cols = ["product_id", "craftsman_id", "customer_id", "order_created_date", "order_completion_date",
            "order_status"]
    old_ids = {r.order_id for r in t["f_orders"].select("order_id").collect()}

    def normal(df):
        return collections.Counter(
            (r.order_id if r.order_id in old_ids else None, *[r[c] for c in cols]) for r in df.collect())

    assert normal(resumed) == normal(batch)
