"""Orders find their dimension members by short keys, not by shuffled texts."""

import os
import re
from datetime import datetime, timezone
from decimal import Decimal

import pytest

from loomhouse.functions import values_key
from loomhouse.plans import previews
from loomhouse.plans.conform import keyed_orders
from loomhouse.plans.facts import stage_orders
from loomhouse.sources.store import WarehouseStore
from loomhouse.sources.tables import Tables
from loomhouse.streaming.orders import MonthlyState, merge_batch
from tests.fixtures import ANN, CY, DI, worked_example_sources, write_tables

STAMP = datetime(2024, 8, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def tables(spark, scratch):
    """The made-up sources with a warehouse that knows Ann, Cy, Di and the mug."""
    known = {
        "d_craftsmans": [(1, *ANN, STAMP)], "d_customers": [(1, *CY, STAMP), (2, *DI, STAMP)],
        "d_products": [{"product_id": 1, "product_source": 1, "product_name": "mug", "product_description": "blue mug",
                        "product_type": "kitchen", "product_price": Decimal(100), "load_dttm": STAMP, "product_craftsmans": 123}],
    }
    return Tables.at(spark, write_tables(spark, os.path.join(scratch, "lookup-keys"), worked_example_sources() | known))


def shuffled(df) -> set[str]:
    """The columns that the exchanges of a plan take in."""
    plan = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return {c for columns in re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan) for c in re.findall(r"([a-z_]+)#", columns)}


@pytest.mark.parametrize("preview", ["new_facts", "changed_facts", "fact_key_conflicts", "collapsed_same_day_orders",
                                     "unresolved_orders"])
def test_no_texts_are_shuffled(spark, tables, preview):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        columns = shuffled(getattr(previews, preview)(tables))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "craftsman_key" in columns
    assert not {c for c in columns if re.search("name|address|email|description", c)}


def test_keys_are_equal_where_all_values_are(spark):
    rows = [("a", "bc", 1), ("ab", "c", 1), ("a", "bc", 1), ("a", None, 1), (None, "a", 1), ("", "a", 1), (None, None, None), ("a", "1:b", 1)]
    df = spark.createDataFrame(rows, "x string, y string, z int")
    for null_safe in (False, True):
        keys = [r[0] for r in df.select(values_key(["x", "y", "z"], null_safe)).collect()]
        for a, k in zip(rows, keys):
            assert (k is None) == (all(v is None for v in a) if null_safe else None in a)
            for b, other in zip(rows, keys):
                if k is not None and other is not None:
                    assert (k == other) == (a == b)


def test_null_safe_lookup_finds_members_without_values(spark, tables):
    """An order without catalogue row belongs to the member without any value."""
    unknown = tables.with_frames(
        craft_market_masters_products=tables["craft_market_masters_products"].limit(0),
        d_craftsmans=spark.createDataFrame([(5, None, None, None, None, STAMP)], tables["d_craftsmans"].schema),
        d_products=spark.createDataFrame([{"product_id": 6, "product_source": 2, "product_craftsmans": 7, "load_dttm": STAMP}],
                                         tables["d_products"].schema))
    found = stage_orders(unknown, (2,), null_safe=True).select("product_id", "craftsman_id", "customer_id").collect()
    assert [tuple(r) for r in found] == [(6, 5, 2)]
    assert stage_orders(unknown, (2,)).count() == 0


def test_a_batch_is_staged_once(spark, scratch, tables):
    state = MonthlyState(spark, WarehouseStore(spark, os.path.join(scratch, "staged-once")), tables["f_orders"])
    fact, candidates, months = merge_batch(spark, state, keyed_orders(tables), tables, STAMP)
    assert months == ["2024-09"] and fact.count() == 2
    # What is written reads the candidates, not the sources and dimensions again.
    assert not [f for df in (fact, candidates) for f in df.inputFiles() if "/d_" in f or "/craft_market" in f]
