"""Craftsmen whose customers overlap, to recommend one to the buyers of another.

Shared customers are the product of the craftsman-customer table with itself.
Listing every pair of a customer's craftsmen would grow with the square of the
busiest customers, so the product is taken tile by tile: craftsmen are dealt to
blocks, a customer's craftsmen of two blocks meet in one row, and a task
multiplies all rows of a pair of blocks. It returns only the best pairs of each
craftsman. A pair of blocks that fills more than one task is cut by customer;
its partial counts are added up afterwards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomhouse.operators.skew import hot_key_splits, salted_join
from loomhouse.sources.tables import Tables

RECOMMENDED = 10
LEAST_COMMON = 2
BLOCK_CRAFTSMEN = 1024
_BATCH_CUSTOMERS = 4096

_PAIRS = "craftsman_id long, customers long, other_craftsman_id long, other_customers long, common_customers long"


def _members(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct craftsmen with their customers, and for each entry its row and craftsman."""
    lists = column.combine_chunks()
    entries = lists.flatten()
    ids, first, at = np.unique(entries.field(0).to_numpy(), return_index=True, return_inverse=True)
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    return ids, entries.field(1).to_numpy()[first], row, at


def _incidence(row: np.ndarray, at: np.ndarray, begin: int, width: int) -> np.ndarray:
    low, high = np.searchsorted(row, [begin, begin + _BATCH_CUSTOMERS])
    out = np.zeros((_BATCH_CUSTOMERS, width), np.float32)
    out[row[low:high] - begin, at[low:high]] = 1
    return out


def _multiply_tile(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Shared customers of the craftsmen of two blocks: the best of each if the tile is whole, else all."""
    block, other_block, splits, _ = (k.as_py() for k in key)
    left, left_size, left_row, left_at = _members(rows["craftsmen"])
    right, right_size, right_row, right_at = _members(rows["others"])
    common = np.zeros((len(left), len(right)), np.int64)
    for begin in range(0, len(rows), _BATCH_CUSTOMERS):
        common += (_incidence(left_row, left_at, begin, len(left)).T
                   @ _incidence(right_row, right_at, begin, len(right))).astype(np.int64)
    common[left[:, None] == right] = 0
    sides = [(left, left_size, right, right_size, common)]
    if block != other_block:
        sides.append((right, right_size, left, left_size, common.T))
    found = []
    for ids, size, others, other_size, counts in sides:
        a, b = np.nonzero(counts >= (LEAST_COMMON if splits == 1 else 1))
        n = counts[a, b]
        if splits == 1:
            order = np.lexsort((others[b], -(n * n / (size[a] * other_size[b])), a))
            a, b, n = a[order], b[order], n[order]
            best = np.arange(len(a)) - np.searchsorted(a, a) < RECOMMENDED
            a, b, n = a[best], b[best], n[best]
        found.append((ids[a], size[a], others[b], other_size[b], n))
    names = ["craftsman_id", "customers", "other_craftsman_id", "other_customers", "common_customers"]
    return pa.table({name: np.concatenate(parts) for name, parts in zip(names, zip(*found))})


def craftsmen_sharing_customers(fact: DataFrame, block_craftsmen: int = BLOCK_CRAFTSMEN, tasks: int | None = None) -> DataFrame:
    """The ten craftsmen whose customers overlap most with those of each craftsman.

    Similarity is the squared number of common customers over the product of both
    numbers of customers; pairs with one common customer are left out. Equal
    similarity: smaller id first. Facts without craftsman or customer count for nothing.
    ``tasks`` is what the work is spread over, by default the number of shuffle partitions.
    """
    tasks = tasks or int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = fact.select("craftsman_id", "customer_id").dropna().distinct()
    sizes = members.groupBy("craftsman_id").agg(F.count(F.lit(1)).alias("customers"))
    blocks = sizes.agg(F.greatest(F.ceil(F.count(F.lit(1)) / block_craftsmen), F.lit(1))).scalar()
    parts = (salted_join(members, sizes, ["craftsman_id"], salt_by=["customer_id"], tasks=tasks)
             .groupBy("customer_id", F.pmod(F.xxhash64("craftsman_id"), blocks).alias("block"))
             .agg(F.collect_list(F.struct("craftsman_id", "customers")).alias("craftsmen")))
    others = parts.select("customer_id", F.col("block").alias("other_block"), F.col("craftsmen").alias("others"))
    tiles = (parts.join(others, "customer_id")
             .where("block < other_block or (block = other_block and size(craftsmen) > 1)"))
    tile = F.xxhash64("block", "other_block")
    tiles = tiles.withColumn("splits", F.coalesce(hot_key_splits(tiles, tile, tasks)[tile], F.lit(1)))
    pairs = (tiles.groupBy("block", "other_block", "splits", F.pmod(F.xxhash64("customer_id"), "splits").alias("part"))
             .applyInArrow(_multiply_tile, _PAIRS))
    best = Window.partitionBy("craftsman_id").orderBy(F.desc("similarity"), "other_craftsman_id")
    return (pairs.groupBy("craftsman_id", "customers", "other_craftsman_id", "other_customers")
            .agg(F.sum("common_customers").alias("common_customers")).where(F.col("common_customers") >= LEAST_COMMON)
            .withColumn("similarity", F.col("common_customers") * F.col("common_customers")
                        / (F.col("customers") * F.col("other_customers")))
            .withColumn("position", F.row_number().over(best)).where(F.col("position") <= RECOMMENDED)
            .select("craftsman_id", "position", "other_craftsman_id", "common_customers", "similarity"))


def craftsmen_sharing_customers_job(spark: SparkSession, base: str) -> DataFrame:
    """Recommendations from the facts stored under ``base``."""
    return craftsmen_sharing_customers(Tables.at(spark, base)["f_orders"])
