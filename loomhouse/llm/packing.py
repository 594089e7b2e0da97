"""Packs tokenised documents into training sequences of fixed size.

This is a cutting-stock problem: sequences are the stock, documents the
orders. Documents longer than a sequence are cut into full sequences and a
rest, all others stay whole.

* A histogram of piece lengths, in steps of ``STEP`` tokens, is all that the
  plan needs; its size does not depend on the number of documents.
* Column generation solves the linear program over patterns (how many pieces
  of each length share a sequence): the program's prices go into a knapsack
  solved by dynamic programming, which returns the next useful pattern.
* Pattern counts are rounded down and the few pieces left over packed first-fit.
* Pieces are ranked within their length, and the ranks say which pattern,
  sequence and place each piece takes.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomhouse.llm.text import Memo, read_documents
from loomhouse.sources.store import materialize

SEQUENCE_TOKENS = 2048
END_ID = 1
STEP = 16
RANK_BUCKETS = 256
# How byte-level BPE definitions split texts into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ENCODERS: dict[str, ByteEncoder] = {}


class ByteEncoder:
    """Ids of texts under a byte-level BPE definition (.json), as 32-bit little-endian numbers."""

    def __init__(self, definition: str):
        known = json.loads(definition)
        vocabulary = known["model"]["vocab"]
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as themselves
        others = [b for b in range(256) if b not in shown]
        letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {token["content"]: token["id"] for token in known["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in known["model"]["merges"]]
        if merged != sorted(merged) or known["pre_tokenizer"]["type"] != "ByteLevel" or known["normalizer"]:
            raise ValueError("the definition must be a plain byte-level BPE whose ids follow its merges")
        self.coder = tiktoken.Encoding("own", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        # Keys are words that stand behind a blank.
        self.words = Memo(lambda word: self.encode_part(" " + word), 800_000)

    def encode_part(self, text: str) -> bytes:
        return array("I", self.coder.encode(text, allowed_special="all")).tobytes()

    def encode(self, text: str) -> bytes:
        """A blank between two other characters always starts a token, so the words there are independent."""
        first, *rest = text.split(" ")
        out, start = [], 0
        for i, word in enumerate(rest):
            if not word or word[0].isspace() or word[-1].isspace():
                break
        else:
            if first and not first[-1].isspace():
                return self.encode_part(first) + b"".join(map(self.words.__getitem__, rest))
        parts = [first]
        for word in rest:
            if parts[-1] and not parts[-1][-1].isspace():
                parts.append(" " + word)
            else:
                parts[-1] += " " + word
        return b"".join(self.words[part[1:]] if part[:1] == " " and i else self.encode_part(part)
                        for i, part in enumerate(parts))


def _pieces(definition, size: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = definition.value
        encoder = _ENCODERS.get(text) or _ENCODERS.setdefault(text, ByteEncoder(text))
        end = array("I", [end_id]).tobytes()
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                row, start, total, ids = [], [], [], []
                for i, text in enumerate(part.column("text")):
                    encoded = encoder.encode(text.as_py() or "") + end
                    for at in range(0, len(encoded), 4 * size):
                        row.append(i)
                        start.append(at // 4)
                        total.append(len(encoded) // 4)
                        ids.append(encoded[at: at + 4 * size])
                yield pa.record_batch({
                    "doc_id": part.column("doc_id").take(pa.array(row)), "start": pa.array(start, pa.int64()),
                    "length": pa.array([len(x) // 4 for x in ids], pa.int64()),
                    "doc_tokens": pa.array(total, pa.int64()), "ids": pa.array(ids, pa.binary())})
    return cut


def cut_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pieces of at most ``size`` tokens: doc_id, start, length, doc_tokens and
    ids (32-bit little-endian).

    ``tokenizer`` is the path of a byte-level BPE definition; the driver reads
    it and sends it to the tasks. Every document ends with ``end_id``, so a null
    or empty text is one piece of one token. Repeated rows are documents of their own.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        _pieces(definition, size, end_id), f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary")


def _best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern: a knapsack by dynamic programming over the room used."""
    value, chosen = np.zeros(room + 1), np.full(room + 1, -1)
    for used in range(1, room + 1):
        fit = np.searchsorted(sizes, used, "right")
        value[used], chosen[used] = value[used - 1], -1
        if fit:
            with_one = value[used - sizes[:fit]] + prices[:fit]
            best = int(with_one.argmax())
            if with_one[best] > value[used] + 1e-12:
                value[used], chosen[used] = with_one[best], best
    pattern, used = np.zeros(len(sizes)), room
    while used > 0:
        if chosen[used] < 0:
            used -= 1
        else:
            pattern[chosen[used]] += 1
            used -= sizes[chosen[used]]
    return float(value[room]), pattern


def plan_patterns(sizes: np.ndarray, counts: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (pieces of each size in a sequence) and how often to use each,
    so that exactly ``counts`` pieces are placed. ``sizes`` ascend."""
    inverse = np.diag(1.0 / (room // sizes))  # start: each size by itself
    patterns = np.diag(room // sizes).astype(float)
    used = inverse @ counts
    while True:
        prices = inverse.sum(axis=0)
        value, column = _best_pattern(prices, sizes, room)
        if value <= 1 + 1e-7:
            break
        change = inverse @ column
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        pivot = inverse[out] / change[out]
        inverse -= np.outer(change, pivot)
        inverse[out] = pivot
        patterns[:, out] = column
        used = np.maximum(inverse @ counts, 0)
    times = np.floor(used + 1e-6).astype(np.int64)
    whole = patterns.T.round().astype(np.int64)
    left = counts - times @ whole
    while (left < 0).any():  # rounding noise: give one sequence back
        short = int(np.argmin(left))
        times[np.flatnonzero((whole[:, short] > 0) & (times > 0))[0]] -= 1
        left = counts - times @ whole
    rest = []
    while left.any():
        free, pattern = room, np.zeros(len(sizes), np.int64)
        for i in range(len(sizes) - 1, -1, -1):
            pattern[i] = min(left[i], free // sizes[i])
            free -= pattern[i] * sizes[i]
        times_fit = int(np.min(left[pattern > 0] // pattern[pattern > 0]))
        rest.append((pattern, times_fit))
        left = left - times_fit * pattern
    patterns = np.array([*whole[times > 0], *(p for p, _ in rest)]).reshape(-1, len(sizes))
    return patterns, np.array([*times[times > 0], *(n for _, n in rest)], np.int64)


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with sequence_id and offset: which sequence a piece lies in, and where.

    Needs a column ``length`` of 1 to ``size``; other columns are carried along.
    Sequences hold at most ``size`` tokens without gaps; what remains at the end
    is padding. Identical rows are placed separately. No rows give no sequences.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    names = pieces.columns
    # Everything after this reads the same written rows, so ranks stay valid if a task is repeated.
    written = materialize(pieces.withColumn("_class", F.ceil(F.col("length") / STEP).cast("int"))
                          .withColumn("_order", F.xxhash64(*names))
                          .withColumn("_bucket", F.pmod("_order", F.lit(RANK_BUCKETS)).cast("int")), "pieces")
    # One row for each length class and bucket: a fixed number.
    sizes = sorted(tuple(r) for r in written.groupBy("_class", "_bucket").count().collect())
    classes = np.array(sorted({c for c, _, _ in sizes}), np.int64)
    counts = np.array([sum(n for c, _, n in sizes if c == k) for k in classes], np.int64)
    patterns, times = plan_patterns(classes, counts, size // STEP) if len(classes) else (np.zeros((0, 0)), [])
    starts, seen = [], {}
    for c, bucket, n in sizes:
        starts.append((c, bucket, seen.get(c, 0)))
        seen[c] = seen.get(c, 0) + n
    # Ranks [first, last) of a class go to sequences from ``base`` on, ``each`` to a sequence.
    places, base, placed = [], 0, dict.fromkeys(classes.tolist(), 0)
    for pattern, n in zip(patterns.tolist(), np.asarray(times).tolist()):
        for c, each in zip(classes.tolist(), pattern):
            if each:
                places.append((c, placed[c], placed[c] + each * n, int(each), base))
                placed[c] += each * n
        base += n
    first = spark.createDataFrame(starts, "_class int, _bucket int, _first long")
    place = spark.createDataFrame(places, "_class int, _from long, _to long, _each long, _base long")
    nth = F.row_number().over(Window.partitionBy("_class", "_bucket").orderBy("_order")) - 1
    ranked = (written.withColumn("_nth", nth).join(F.broadcast(first), ["_class", "_bucket"])
              .withColumn("_rank", F.col("_nth") + F.col("_first")))
    within = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "_rank")
    return (ranked.join(F.broadcast(place), "_class").where("_rank >= _from and _rank < _to")
            .withColumn("sequence_id", F.expr("_base + (_rank - _from) div _each"))
            .withColumn("offset", F.sum("length").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length"))
            .select(*names, "sequence_id", "offset"))


def packed_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """All documents as pieces of packed sequences, with their ids."""
    return pack(cut_documents(docs, tokenizer, size), size)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packing_report(spark: SparkSession, base: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    pieces = cut_documents(read_documents(spark, base), default_tokenizer())
    return pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))
