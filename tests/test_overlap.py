"""Craftsmen with common customers: tiles and their parts add up to the whole product."""

import pytest

from loomhouse.plans.overlap import craftsmen_sharing_customers, craftsmen_sharing_customers_job
from loomhouse.sources.tables import Tables
from loomhouse.sql import reference_sql
from tests.helpers import data_dir, diff, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder):
    got = rows_of_spark(craftsmen_sharing_customers_job(spark, data_dir(folder)))
    want = rows_of_duck(duck(data_dir(folder)), reference_sql("craftsmen_sharing_customers"))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("block_craftsmen, tasks", [(7, 1), (7, 200), (1, 8), (1000, 50)])
def test_blocks_and_parts_change_nothing(spark, block_craftsmen, tasks):
    """One task keeps every tile whole, many tasks cut them by customer."""
    fact = Tables.at(spark, data_dir("sf0.001"))["f_orders"]
    got = rows_of_spark(craftsmen_sharing_customers(fact, block_craftsmen, tasks))
    want = rows_of_duck(duck(data_dir("sf0.001")), reference_sql("craftsmen_sharing_customers"))
    assert want and got == want, diff(got, want)


def test_small_tables(spark):
    facts = [(1, 10), (1, 10), (1, 11), (1, 12), (2, 10), (2, 11), (3, 10), (None, 11), (2, None)]
    fact = spark.createDataFrame(facts, "craftsman_id long, customer_id long")
    # 1 and 2 share two customers of three and two; 3 shares only one with each.
    assert sorted(map(tuple, craftsmen_sharing_customers(fact).collect())) == [
        (1, 1, 2, 2, 4 / 6), (2, 1, 1, 2, 4 / 6)]
    assert craftsmen_sharing_customers(fact.limit(0)).count() == 0
