"""Stream sources and exactly-once batch bookkeeping."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loomhouse.sources.store import WarehouseStore


UPDATES, WHOLE = "updates", "whole"
_VERSION = "_version"


class GroupedResult:
    """The rows of a streaming aggregation, of which each batch brings the changed groups.

    A batch writes only its own rows; readers take the newest row of each group. After
    ``merge_every`` batches the rows so far are merged into one table, so the files to read stay few.
    """

    def __init__(self, store: WarehouseStore, keys: list[str], merge_every: int = 32):
        self.store, self.keys, self.merge_every = store, keys, merge_every

    def _paths(self) -> list[str]:
        """The last merged table and the batches after it."""
        paths: list[str] = []
        for _, _, table, path in sorted(self.store.committed_records()):
            paths = [path] if table == WHOLE else [*paths, path]
        return paths

    def _newest(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(F.max_by(F.struct(*rows.columns), _VERSION).alias("row")).select("row.*")

    def add(self, updates: DataFrame, version: str) -> None:
        """The step of a batch; wrap it in :func:`exactly_once`."""
        rows, table, earlier = updates.withColumn(_VERSION, F.lit(version)), UPDATES, self._paths()
        if len(earlier) >= self.merge_every:
            rows, table = self._newest(updates.sparkSession.read.schema(rows.schema).parquet(*earlier).unionByName(rows)), WHOLE
        self.store.commit(version, {table: self.store.write(rows, table, version)})

    def read(self, empty: DataFrame) -> DataFrame:
        """The current rows; ``empty`` if no batch has brought any."""
        paths = self._paths()
        if not paths:
            return empty
        schema = StructType([*empty.schema.fields, StructField(_VERSION, StringType())])
        return self._newest(empty.sparkSession.read.schema(schema).parquet(*paths)).drop(_VERSION)


def read_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a stream of its files.

    A table stored as a single file is read through its folder with a file
    name filter, since the file source watches folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        folder, name = os.path.split(local.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def batch_version(batch_id: int) -> str:
    return f"{batch_id:012d}"


def exactly_once(store: WarehouseStore, step: Callable[[DataFrame, str], None]):
    """Wrap a batch step so a batch whose version is committed is skipped."""
    def run(batch: DataFrame, batch_id: int) -> None:
        version = batch_version(batch_id)
        if version in store.committed_versions():
            return
        step(batch, version)
    return run


def run_available(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now, then stop."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
