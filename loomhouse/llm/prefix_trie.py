"""The trie of shared conversation beginnings, for caching them once.

Each distinct beginning (the first d turns of some conversation) is a node,
named by a digest that is chained from turn to turn. One aggregation finds the
distinct digests and counts their conversations. Numbers that sum up whole
subtrees come from node tables:

* A shard holds all nodes below one beginning, at most ``SHARD_NODES`` of them.
  A minimal perfect hash gives every digest in it a slot, numbers 0 to n - 1;
  the digest kept in the slot tells whether a looked-up one is really there.
* Counts are scattered into flat arrays by slot, and each depth, from the
  deepest up, is added to its parents' slots.
* Beginnings with more below them than a shard holds form a small tree on top.
  It takes in the shards' totals and is summed up in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomhouse.llm.text import mix
from loomhouse.sources.store import materialize

SHARD_NODES = 500_000
ROOT = bytes(16)
_ID_BLOCK_BITS = 12
_SUMS = ("n_children", "n_leaves", "saved_tokens")


class NodeTable:
    """A minimal perfect hash over distinct digests, given as pairs of 64-bit numbers.

    A digest that is alone at its place in a level takes it; the others go on to
    the next, smaller level. A slot is the number of places taken before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.slots = np.zeros(len(keys), np.int64)
        left, taken = np.arange(len(keys)), 0
        while len(left):
            place = self._places(keys[left], len(self.levels), 2 * len(left) + 1)
            alone = np.bincount(place, minlength=2 * len(left) + 1) == 1
            rank = np.cumsum(alone) - 1 + taken
            self.levels.append((alone, rank))
            fits = alone[place]
            self.slots[left[fits]] = rank[place[fits]]
            left, taken = left[~fits], taken + int(fits.sum())
        self.keys = np.empty_like(keys)
        self.keys[self.slots] = keys

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        salted = mix(keys[:, 1] + np.uint64((2 * level + 1) * 0x9E3779B97F4A7C15 % 2**64))
        return (mix(keys[:, 0] ^ salted) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those that are not in the table."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (alone, rank) in enumerate(self.levels):
            place = self._places(keys[left], level, len(alone))
            hit = alone[place]
            slot = rank[place[hit]]
            found[left[hit]] = np.where((self.keys[slot] == keys[left[hit]]).all(axis=1), slot, -1)
            left = left[~hit]
        return found


def _digests(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 2)


def sum_subtrees(nodes: pa.Table) -> pa.Table:
    """Adds what lies below each node to its own ``_SUMS``, which start with what other tables hold
    below it, and the parent's conv_id where the parent is in the table."""
    table, depth = NodeTable(_digests(nodes["node"])), nodes["depth"].to_numpy()
    parent, slots = table.find(_digests(nodes["parent"])), table.slots
    conv_id = np.zeros(len(slots), np.int64)
    conv_id[slots] = nodes["conv_id"].to_numpy()
    children, leaves, saved = (np.zeros(len(slots), np.int64) for _ in _SUMS)
    for sums, name in ((children, "n_children"), (leaves, "n_leaves"), (saved, "saved_tokens")):
        sums[slots] = nodes[name].to_numpy()
    np.add.at(children, parent[parent >= 0], 1)
    leaves += children == 0
    saved[slots] += (nodes["n_convs"].to_numpy() - 1) * nodes["size"].to_numpy()
    inner = np.flatnonzero(parent >= 0)
    inner = inner[np.argsort(-depth[inner], kind="stable")]
    for level in np.split(inner, np.flatnonzero(np.diff(depth[inner])) + 1):
        for sums in (leaves, saved):
            np.add.at(sums, parent[level], sums[slots[level]])
    return pa.table({
        "node": nodes["node"], "parent": nodes["parent"], "depth": nodes["depth"], "conv_id": nodes["conv_id"],
        "parent_conv_id": pa.array(conv_id[parent] if len(parent) else conv_id, pa.int64(), mask=parent < 0),
        "n_convs": nodes["n_convs"], "n_children": children[slots], "n_leaves": leaves[slots], "saved_tokens": saved[slots]})


_RESULT = ("node binary, parent binary, depth int, conv_id long, parent_conv_id long, n_convs long, "
           "n_children long, n_leaves long, saved_tokens long")


def _sum_shards(most: int):
    """Rows arrive sorted by shard; whole shards are summed up together until they hold ``most`` nodes."""
    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            waiting.append(batch)
            size += batch.num_rows
            if size < most:
                continue
            rows = pa.Table.from_batches(waiting)
            shard = _digests(rows["shard"])
            last = int(np.flatnonzero((shard != shard[-1]).any(axis=1)).max(initial=-1)) + 1
            if last:
                yield from sum_subtrees(rows.slice(0, last)).combine_chunks().to_batches(10_000)
            waiting, size = rows.slice(last).to_batches(), len(rows) - last
        if waiting:
            yield from sum_subtrees(pa.Table.from_batches(waiting)).combine_chunks().to_batches(10_000)
    return sum_up


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Names each beginning by the digest of its last turn and the beginning before it."""
    last = ROOT
    for batch in batches:
        nodes, parents = [], []
        for depth, turn in zip(batch.column("depth").to_pylist(), batch.column("turn_digest").to_pylist()):
            parents.append(ROOT if depth == 1 else last)
            last = hashlib.blake2b(parents[-1] + turn, digest_size=16).digest()
            nodes.append(last)
        yield pa.record_batch({**{c: batch.column(c) for c in ("conv_id", "depth", "n_turns", "size")},
                               "node": pa.array(nodes, pa.binary()), "parent": pa.array(parents, pa.binary())})


def beginnings(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, n_turns, size, node, parent) for every turn: the beginning that it ends."""
    role = F.coalesce(F.col("role"), F.lit(""))
    text = F.coalesce(F.col("text"), F.lit(""))
    whole = Window.partitionBy("conv_id")
    return (turns.where("conv_id is not null")
            .select("conv_id", "turn", role.alias("role"), F.octet_length(text).cast("long").alias("size"),
                    F.unhex(F.md5(F.concat(F.md5(role), text))).alias("turn_digest"))
            .withColumns({"depth": F.row_number().over(whole.orderBy(F.asc_nulls_first("turn"), "role", "turn_digest")),
                          "n_turns": F.count(F.lit(1)).over(whole)})
            .sortWithinPartitions("conv_id", "depth")
            .select("conv_id", "depth", "n_turns", "size", "turn_digest")
            .mapInArrow(_chain, "conv_id long, depth int, n_turns long, size long, node binary, parent binary"))


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's ids; rows arrive sorted by node, with its ids in ascending pieces."""
    node, digest = None, None
    for batch in batches:
        done: list[tuple[bytes, str]] = []
        for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if name == node:
                digest.update(b",")
            else:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = name, hashlib.sha256()
            digest.update(ids.encode())
        yield _named(done)
    if digest:
        yield _named([(node, digest.hexdigest())])


def _named(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.record_batch({"node": pa.array([r[0] for r in rows], pa.binary()),
                            "ends_sha256": pa.array([r[1] for r in rows], pa.string())})


def _ends(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256). Ids are joined in blocks first, so that a node where very many
    conversations end sends few rows to the task that digests them in order."""
    block = F.shiftright("conv_id", _ID_BLOCK_BITS)
    joined = ends.groupBy("node", block.alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return (joined.repartition("node").sortWithinPartitions("node", "block")
            .mapInArrow(_digest_ids, "node binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                shard_nodes: int = SHARD_NODES) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``, the empty one included.

    ``turns`` has conv_id (an integer), turn, role and text. Turns are ordered by ``turn``, null first;
    those with the same number by role and content. Null roles and texts are empty, turns without
    a conv_id are left out. ``conversations`` lists further conv_ids, which may have no turns.

    * conv_id: the smallest conversation with this beginning; with depth (number of turns) it is unique.
    * parent_conv_id: conv_id of the beginning with one turn less, null for the empty one.
    * n_convs, n_children, n_leaves: conversations, direct continuations, and beginnings without any, below it or itself.
    * saved_tokens: bytes of text that are stored once instead of once for each conversation, in the whole subtree.
    * ends_sha256: digest of the ascending conv_ids that end here, joined by commas.

    Without any conversation there are no rows.
    """
    rows = materialize(beginnings(turns), "beginnings")
    nodes = materialize(rows.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("size").alias("size"),
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.sum(F.col("n_turns") - F.col("depth") + 1).alias("_below")), "nodes")
    high = nodes.where(F.col("_below") > shard_nodes)
    # A conversation's shard is named by its first beginning that fits into one; so is that of all deeper ones.
    fits = rows.join(high.select("node", F.lit(True).alias("_high")), "node", "left").where("_high is null")
    shards = fits.groupBy("conv_id").agg(F.min_by("node", "depth").alias("shard"))
    none = {name: F.lit(0).cast("long") for name in _SUMS}
    low = materialize(
        nodes.where(F.col("_below") <= shard_nodes).join(shards, "conv_id").drop("_below").withColumns(none)
        .repartition("shard").sortWithinPartitions("shard").mapInArrow(_sum_shards(shard_nodes), _RESULT), "shards")

    everyone = rows.where("depth = 1").select("conv_id")
    turnless = None
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        turnless = ids.join(everyone, "conv_id", "left_anti")
        everyone = everyone.unionByName(turnless)
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        F.lit(ROOT).alias("node"), F.lit(b"-" * 16).alias("parent"), F.lit(0).alias("depth"),
        F.lit(0).cast("long").alias("size"), "conv_id", "n_convs")
    tops = low.where("parent_conv_id is null").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    # Only beginnings with more than ``shard_nodes`` turns below them get here.
    top = materialize(
        high.drop("_below").unionByName(root).join(tops, "node", "left").fillna(0, list(_SUMS))
        .withColumn("shard", F.lit(ROOT)).repartition(1).mapInArrow(_sum_shards(shard_nodes), _RESULT), "top")

    above = top.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above"))
    joined = (low.where("parent_conv_id is null").join(above, "parent")
              .withColumn("parent_conv_id", F.col("_above")).drop("_above"))
    ends = rows.where("depth = n_turns").select("node", "conv_id")
    if turnless is not None:
        ends = ends.unionByName(turnless.select(F.lit(ROOT).alias("node"), "conv_id"))
    nothing = hashlib.sha256().hexdigest()
    return (low.where("parent_conv_id is not null").unionByName(joined).unionByName(top).join(_ends(ends), "node", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256")))
