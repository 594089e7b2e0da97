"""Versioned warehouse tables on plain Parquet.

Parquet tables cannot be updated in place, and overwriting a path that the
same job reads deletes its input first. Every write therefore goes to a new
directory, and a small append-only manifest says which directories form a
complete version::

    root/<table>/<version>-<attempt>/part-*.parquet   one table version
    root/_manifests/part-*.json                       one record per table and event

A ``stage`` record marks one table of a run as fully written; a ``run``
record, appended only after every table of the run is written, makes the
version visible to readers. A failed or stopped run leaves only unreferenced
directories behind, so the previous version stays intact, and a restart of
the same run finds its finished stages through their ``stage`` records.
No version is ever deleted or overwritten.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loomhouse.schemas import ALL_SCHEMAS
from loomhouse.sources.tables import Tables, read_table

MANIFEST_SCHEMA = StructType([
    StructField("version", StringType(), False),
    StructField("kind", StringType(), False),
    StructField("table", StringType(), False),
    StructField("path", StringType(), False),
])

ROOT_CONF = "loomhouse.warehouse.dir"

# Paths that ``materialize`` wrote inside the innermost ``intermediate_tables``.
_WRITTEN: ContextVar[list[str] | None] = ContextVar("written", default=None)


def version_id(run_ts: datetime) -> str:
    """A sortable version name for a run stamped ``run_ts``."""
    return run_ts.astimezone(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


def shared_root(spark: SparkSession) -> str:
    """The folder where jobs keep their versions and intermediate tables.

    ``loomhouse.warehouse.dir`` when set, else a folder inside the cluster's
    checkpoint directory (``spark.checkpoint.dir`` or the one set on the
    context). On a single machine without either, a temporary folder of this
    session; a cluster has no folder to fall back on that all executors share.
    """
    explicit = spark.conf.get(ROOT_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint:
        try:
            checkpoint = spark.sparkContext.getCheckpointDir()
        except Exception:
            checkpoint = None
    if checkpoint:
        return checkpoint.rstrip("/") + "/loomhouse"
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set spark.checkpoint.dir or {ROOT_CONF} to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="loomhouse-")
    spark.conf.set(ROOT_CONF, folder)
    return folder


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh path in the shared folder for an intermediate table of one job."""
    return f"{shared_root(spark)}/_work/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared folder and read it back.

    Used where a result feeds several branches of a later plan: the
    expensive lineage runs once, and the plan that follows starts from files
    that survive the loss of any executor.
    """
    path = scratch_path(df.sparkSession, purpose)
    written = _WRITTEN.get()
    if written is not None:
        written.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Removes the tables that :func:`materialize` writes inside, at the end.

    For jobs that write their result before they end; a lazy result would still read these tables.
    """
    token = _WRITTEN.set([])
    try:
        yield
    finally:
        for written in _WRITTEN.get():
            path = spark._jvm.org.apache.hadoop.fs.Path(written)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        _WRITTEN.reset(token)


class WarehouseStore:
    """Versioned copies of the warehouse tables under ``root``.

    ``initial`` gives the table paths that count as the version before the
    first run, such as a warehouse exported by an earlier system.
    """

    def __init__(self, spark: SparkSession, root: str, initial: Mapping[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.initial = dict(initial or {})
        self._cached: list[tuple[str, str, str, str]] | None = None

    # writing -----------------------------------------------------------
    def write(self, df: DataFrame, table: str, version: str,
              partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new directory for ``table`` and return its path."""
        path = f"{self.root}/{table}/{version}-{uuid.uuid4().hex[:12]}"
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def record(self, version: str, kind: str, paths: Mapping[str, str]) -> None:
        rows = [(version, kind, table, path) for table, path in paths.items()]
        (self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1)
         .write.mode("append").json(f"{self.root}/_manifests"))
        if self._cached is not None:
            self._cached += rows

    def write_stage(self, df: DataFrame, table: str, version: str,
                    partition_by: list[str] | None = None) -> str:
        path = self.write(df, table, version, partition_by)
        self.record(version, "stage", {table: path})
        return path

    def commit(self, version: str, paths: Mapping[str, str]) -> None:
        """Make ``version`` visible: every table path is recorded in one append."""
        self.record(version, "run", paths)

    def claim(self, version: str, **arguments) -> dict[str, str]:
        """The paths of ``version`` if it is complete, else none.

        Notes the arguments that the version is made with. A stamp that was
        already used with others is rejected.
        """
        text = json.dumps(arguments, sort_keys=True, default=str)
        known = [r[2] for r in self._records() if r[0] == version and r[1] == "arguments"]
        if known and known[0] != text:
            raise ValueError(f"version {version} was made with {known[0]}, not {text}")
        if not known:
            self.record(version, "arguments", {text: ""})
        return self.version_paths(version)

    # reading -----------------------------------------------------------
    def version_paths(self, version: str) -> dict[str, str]:
        """Table paths of exactly this complete version; none if there is no such version."""
        return {r[2]: r[3] for r in self._records() if r[0] == version and r[1] == "run"}

    def _records(self) -> list[tuple[str, str, str, str]]:
        """All manifest records, read once. Appends by this store are added as they
        are made; call :meth:`refresh` to see those by other writers."""
        if self._cached is None:
            try:
                df = self.spark.read.schema(MANIFEST_SCHEMA).json(f"{self.root}/_manifests")
                self._cached = [tuple(r) for r in df.collect()]
            except AnalysisException:
                self._cached = []
        return self._cached

    def refresh(self) -> None:
        self._cached = None

    def committed_records(self) -> list[tuple[str, str, str, str]]:
        """(version, kind, table, path) of every committed table version."""
        return [r for r in self._records() if r[1] == "run"]

    def committed_versions(self) -> list[str]:
        return sorted({r[0] for r in self._records() if r[1] == "run"})

    def latest_paths(self, before: str | None = None) -> dict[str, str]:
        """Table paths of the newest complete version, older than ``before`` if given."""
        records = self._records()
        versions = sorted({r[0] for r in records if r[1] == "run"
                           and (before is None or r[0] < before)})
        paths = dict(self.initial)
        if versions:
            newest = versions[-1]
            paths.update({r[2]: r[3] for r in records if r[0] == newest and r[1] == "run"})
        return paths

    def stage_paths(self, version: str) -> dict[str, str]:
        """Tables of ``version`` already written by an earlier attempt of the run."""
        return {r[2]: r[3] for r in self._records() if r[0] == version and r[1] == "stage"}

    def tables(self, before: str | None = None) -> Tables:
        return Tables(self.spark, self.latest_paths(before))

    def read(self, table: str, before: str | None = None) -> DataFrame:
        return read_table(self.spark, self.latest_paths(before)[table], ALL_SCHEMAS[table])


def write_version(store: WarehouseStore, frames: Mapping[str, DataFrame], version: str,
                  unchanged: Mapping[str, str] | None = None) -> dict[str, str]:
    """Write several tables and commit them together as one version, which
    also takes over the tables at the ``unchanged`` paths."""
    paths = {**(unchanged or {}), **{table: store.write(df, table, version) for table, df in frames.items()}}
    store.commit(version, paths)
    return paths


def row_counts(tables: Tables, names: list[str]) -> DataFrame:
    """One row per table with its row count, computed on the executors."""
    parts = [tables[name].agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name in names]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
