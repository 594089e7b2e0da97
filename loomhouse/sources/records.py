"""Delimited files whose quoted values hold line breaks, read by many tasks each.

A task that starts in the middle of a file can't tell whether a line break
there ends a record: that depends on whether the quotes before it are paired.
So lines are read first, with the number of lines so far in their part of the
file that have an odd number of quotes. Such a line opens or closes a value
with line breaks. A sum over the parts of each file then numbers these lines
throughout the file. Between an even one and the next, lines belong together;
all others are records by themselves and need no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomhouse.sources.store import materialize

_LINES = "file string, part long, line long, turns long, turn boolean, text string"


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines arrive in their order, part by part. ``turns`` counts odd lines before this one in its part."""
    part, line, turns = None, 0, 0
    for batch in batches:
        turn = pc.count_substring(batch.column("text"), '"').to_numpy() % 2 == 1
        parts = list(zip(batch.column("file").to_pylist(), batch.column("part").to_pylist()))
        begin = 0
        while begin < len(parts):
            end = begin + 1
            while end < len(parts) and parts[end] == parts[begin]:
                end += 1
            if parts[begin] != part:
                part, line, turns = parts[begin], 0, 0
            own, rows = turn[begin:end], batch.slice(begin, end - begin)
            before = turns + np.cumsum(own) - own
            yield pa.record_batch({
                "file": rows.column("file"), "part": rows.column("part"), "line": pa.array(line + np.arange(len(own))),
                "turns": pa.array(before.astype(np.int64)), "turn": pa.array(own), "text": rows.column("text")})
            begin, line, turns = end, line + len(own), turns + int(own.sum())


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row, ``record``, for each record of the files at ``path``, without their headers and blank lines."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"), F.col("value").alias("text"))
    lines = materialize(lines.mapInArrow(_number_lines, _LINES), "lines")
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (lines.groupBy("file", "part").agg(F.count_if("turn").alias("own"))  # one row for each part of a file
             .select("file", "part", F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("before")))
    # Sent to every task: a join that deals lines out by file would shuffle all their texts.
    placed = (lines.join(F.broadcast(parts), ["file", "part"])
              .withColumns({"turns": F.col("turns") + F.col("before"),
                            "header": (F.col("part") == 0) & (F.col("line") == 0)}))
    alone = (F.col("turns") % 2 == 0) & ~F.col("turn")
    single = placed.where(alone & ~F.col("header") & (F.col("text") != "")).select(F.col("text").alias("record"))
    joined = (placed.where(~alone).groupBy("file", F.floor(F.col("turns") / 2))
              .agg(F.sort_array(F.collect_list(F.struct("part", "line", "text"))).alias("lines"), F.bool_or("header").alias("header"))
              .where(~F.col("header")).select(F.array_join("lines.text", "\n").alias("record")))
    return single.unionByName(joined)
