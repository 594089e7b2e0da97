"""File import and source conforming."""

import csv
import os
import random
import tempfile

from pyspark.sql import functions as F

from loomhouse.plans.conform import conform_orders
from loomhouse.plans.source_checks import source2_craftsman_only_fanout
from loomhouse.schemas import CRAFT_MARKET_CUSTOMERS
from loomhouse.sources.tables import Tables, import_files
from tests.helpers import data_dir
from tests.test_lookup_keys import shuffled


def _write_csv(path, lines):
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_import_keeps_or_regenerates_ids(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(work, "customers.csv")
    # Made-up customers for the test; the second line repeats the first person.
    _write_csv(path, ["customer_id,customer_name,customer_address,customer_birthday,customer_email",
                      "7,Åsa Öberg,1 Kyrkogatan,1985-03-01,asa@example.com",
                      "9,Åsa Öberg,1 Kyrkogatan,1985-03-01,asa@example.com",
                      "11,Bo,,,"])
    kept = import_files(spark, path, CRAFT_MARKET_CUSTOMERS)
    assert sorted(r.customer_id for r in kept.collect()) == [7, 9, 11]
    fresh = import_files(spark, path, CRAFT_MARKET_CUSTOMERS, keep_ids=False)
    again = import_files(spark, path, CRAFT_MARKET_CUSTOMERS, keep_ids=False).repartition(3)
    assert sorted(tuple(r) for r in fresh.collect()) == sorted(tuple(r) for r in again.collect())
    assert sorted(r.customer_id for r in fresh.collect()) == [1, 2, 3]
    assert fresh.schema == CRAFT_MARKET_CUSTOMERS


def test_craftsman_only_join_stages_the_measured_fanout(spark):
    t = Tables.at(spark, data_dir("sf0.01"))
    fanned = conform_orders(t, (2,), source2_join="craftsman").where(F.col("craftsman_name").isNotNull()
                                                                     | F.col("product_name").isNotNull())
    matched = conform_orders(t, (2,), source2_join="craftsman")
    total = source2_craftsman_only_fanout(t).agg(F.sum("catalogue_matches")).first()[0]
    unmatched = source2_craftsman_only_fanout(t).where(F.col("catalogue_matches") == 0).count()
    assert matched.count() == total + unmatched
    assert fanned.count() <= total


def test_one_file_with_line_breaks_is_read_by_many_tasks(spark):
    """Made-up rows whose values hold line breaks, quotes and separators, in one file and several."""
    draw = random.Random(5)
    parts = ["a", "Ö", ",", "\n", "\n\n", '"', '""', "\\", " ", ";", "\r", "word" * 9]
    rows = [[str(i), *("".join(draw.choices(parts, k=draw.choice([0, 1, 5, 40]))) for _ in range(2)), "", draw.choice(["", "x"])]
            for i in range(1500)]
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, own in (("one.csv", rows[:1300]), ("two.csv", rows[1300:]), ("none.csv", [])):
        with open(os.path.join(work, name), "w", encoding="utf-8", newline="") as file:
            writer = csv.writer(file, quoting=csv.QUOTE_ALL, lineterminator="\n")
            writer.writerow(CRAFT_MARKET_CUSTOMERS.fieldNames())
            for i, name, address, _, email in own:
                file.write(",".join([i, *('"' + v.replace('"', '""') + '"' for v in (name, address)), "", email]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        assert spark.read.text(work).rdd.getNumPartitions() > 30
        got = import_files(spark, work, CRAFT_MARKET_CUSTOMERS).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(tuple(r) for r in got if r.customer_email) == [(int(i), n, a, None, e) for i, n, a, _, e in rows if e]
    assert len(got) == 1500 and all(r.customer_name is not None for r in got)


def test_import_parses_a_record_once_and_shuffles_no_lines(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # A made-up customer for the test.
    _write_csv(os.path.join(work, "customers.csv"), [",".join(CRAFT_MARKET_CUSTOMERS.fieldNames()), "7,Bo,,,"])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = import_files(spark, work, CRAFT_MARKET_CUSTOMERS)
        columns, plan = shuffled(df), df._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "file" in columns and "text" not in columns
    assert plan.count("from_csv(") + plan.count("csvtostructs(") == 1
