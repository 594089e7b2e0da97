"""Versioned writes: readers see only complete versions; restarts reuse finished stages."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from loomhouse.plans.dimensions import load_craftsmen
from loomhouse.plans.load import run_load, write_once
from loomhouse.schemas import WAREHOUSE_SCHEMAS
from loomhouse.sources.store import WarehouseStore, materialize, shared_root, version_id, write_version
from loomhouse.sources.tables import Tables, table_path
from tests.fixtures import worked_example_sources, write_tables

UTC = dt.timezone.utc


def test_failed_multi_table_write_publishes_nothing(spark):
    store = WarehouseStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    good = spark.range(3).withColumnRenamed("id", "x")
    bad = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("stop here")))
                                .otherwise(F.col("id")).alias("x"))
    with pytest.raises(PySparkException):
        write_version(store, {"a": good, "b": bad}, "v1")
    assert store.committed_versions() == []
    write_version(store, {"a": good, "b": good}, "v2")
    assert store.committed_versions() == ["v2"]
    assert spark.read.parquet(store.latest_paths()["b"]).count() == 3


def test_restarted_load_reuses_finished_stages(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    base = write_tables(spark, os.path.join(work, "src"), worked_example_sources())
    store = WarehouseStore(spark, os.path.join(work, "wh"),
                           {n: table_path(base, n) for n in WAREHOUSE_SCHEMAS})
    run_ts = dt.datetime(2024, 12, 31, tzinfo=UTC)
    sources = Tables.at(spark, base)
    # An earlier attempt finished the craftsman stage, then stopped.
    first = write_once(store, "d_craftsmans", version_id(run_ts), lambda: load_craftsmen(sources, run_ts))
    assert store.committed_versions() == []
    kept = materialize(spark.range(3), "kept")
    work_folder = os.path.join(shared_root(spark), "_work")
    before = set(os.listdir(work_folder))
    paths = run_load(spark, sources, store, run_ts, run_ts.date())
    # The load removed its own intermediate tables, and no others.
    assert set(os.listdir(work_folder)) == before and kept.count() == 3
    assert paths["d_craftsmans"] == first
    assert store.committed_versions() == [version_id(run_ts)]
    assert Tables(spark, paths)["f_orders"].count() == 5


def test_own_records_are_known_without_reading_them_again(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store, reader = WarehouseStore(spark, root), WarehouseStore(spark, root)
    assert store.committed_versions() == reader.committed_versions() == []
    store.commit("v1", {"a": "somewhere"})
    store.commit("v2", {"a": "elsewhere"})
    store.spark = None  # it must not read
    assert store.committed_versions() == ["v1", "v2"] and store.latest_paths() == {"a": "elsewhere"}
    assert reader.committed_versions() == []
    reader.refresh()
    assert sorted(reader.committed_records()) == sorted(store.committed_records())
