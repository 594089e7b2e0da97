"""Scores texts with a language model of the corpus, smoothed by deleted interpolation.

A token's probability after the one before it mixes three estimates: how often
the pair follows its first token, how common the token is, and an even share
for every known token. The mixture depends on how often the first token was
seen. Its weights come from part of the training documents: counts without
that part predict it, and expectation-maximisation finds the weights that
predict it best.

Counts of pairs grow with the corpus and are never gathered in one place:

1. Documents are written in blocks of a few megabytes.
2. Each block asks for the counts of its distinct tokens and pairs, and says
   how often it has them. Requests meet by ranges of hashes, where they are
   added up and answered in the order in which they were asked.
3. Blocks and their answers meet, and every token is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomhouse.llm.text import lower_ascii, mix, read_documents, text_blocks, word_hashes
from loomhouse.sources.store import materialize

BLOCK_BYTES = 4 << 20
# Requests for about this many bytes of text meet in one group.
RANGE_BYTES = 8 << 20
FOLDS, HELD_OUT_FOLD, WEIGHTS_FOLD = 7, 2, 3
HELD_OUT, COUNTED, WEIGHTS = 0, 1, 2
ROUNDS = 60
STEPS = 4  # estimates are rounded to this many steps for each power of two while weights are learned

_START, _END = np.uint64(0x5851F42D4C957F2C), np.uint64(0x14057B7EF767814E)
_PAIR = np.uint64(1)  # the lowest bit tells pairs from tokens


def pack(values: np.ndarray) -> bytes:
    """Numbers, all first bytes before all second ones, since most high bytes are alike."""
    planes = np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes, "zstd", asbytes=True)


def unpack(packed: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * size, "zstd", asbytes=True), np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).reshape(-1).view(np.uint64)


def _blocks(most: int):
    """Documents with the same use, several in a row."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        waiting: dict[int, tuple[list, list[bytes]]] = {}
        size, id_type = dict.fromkeys((HELD_OUT, COUNTED, WEIGHTS), 0), None

        def block(use: int) -> pa.RecordBatch:
            nonlocal first
            ids, texts = waiting.pop(use)
            whole, first = b"".join(texts), first + 1
            return pa.record_batch({
                "block": pa.array([first], pa.int64()), "use": pa.array([use], pa.int32()), "ids": pa.array([ids], pa.list_(id_type)),
                "sizes": pa.array([pack(np.array([len(t) for t in texts]))], pa.binary()), "bytes": pa.array([len(whole)], pa.int64()),
                "texts": pa.array([pa.compress(whole, "zstd", asbytes=True)], pa.binary())})

        for batch in batches:
            id_type = batch.column("doc_id").type
            for doc_id, text, use in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "use"))):
                raw = (text or "").encode()
                ids, texts = waiting.setdefault(use, ([], []))
                ids.append(doc_id)
                texts.append(raw)
                size[use] += len(raw) + 8
                if size[use] >= most:
                    yield block(use)
                    size[use] = 0
        for use in list(waiting):
            yield block(use)
    return build


class Tokens:
    """The tokens of a block's documents: lower-cased words, then one end for each document."""

    def __init__(self, sizes: bytes, texts: bytes, n_docs: int, n_bytes: int):
        data = np.frombuffer(pa.decompress(texts, n_bytes, "zstd", asbytes=True), np.uint8)
        rows = np.r_[0, np.cumsum(unpack(sizes, n_docs).astype(np.int64))]
        column = pa.Array.from_buffers(pa.large_string(), n_docs, [None, pa.py_buffer(rows.astype(np.int64)), pa.py_buffer(data)])
        parts = [word_hashes(lower_ascii(part), own) for _, part, own in text_blocks(column)]
        words = np.concatenate([words for words, _ in parts])
        first = np.r_[0, np.cumsum(np.concatenate([np.diff(own) for _, own in parts]))]
        token = np.insert(words, first[1:], _END)
        self.first = first + np.arange(len(first))  # each document's first token
        self.before = np.r_[_START, token[:-1]]
        self.before[self.first[:-1]] = _START
        self.token = token & ~_PAIR
        self.pair = mix(self.before * np.uint64(0x9E3779B97F4A7C15) + token) | _PAIR

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct tokens and pairs in ascending order, and how often each occurs."""
        every = np.sort(np.r_[self.token, self.pair])
        new = np.flatnonzero(np.r_[True, every[1:] != every[:-1]])
        return every[new], np.diff(np.r_[new, len(every)])


def _tokens(row: dict) -> Tokens:
    return Tokens(row["sizes"], row["texts"], len(row["ids"]), row["bytes"])


_REQUEST = "range int, block long, use int, size int, keys binary, counts binary"


def _requests(bits: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, counts = _tokens(row).keys()
                cuts = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else []
                spans = [(i, a, b) for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(keys)])) if a < b]
                yield pa.record_batch({
                    "range": pa.array([i for i, _, _ in spans], pa.int32()), "block": pa.array([row["block"]] * len(spans), pa.int64()),
                    "use": pa.array([row["use"]] * len(spans), pa.int32()), "size": pa.array([int(b - a) for _, a, b in spans], pa.int32()),
                    "keys": pa.array([pack(keys[a:b]) for _, a, b in spans], pa.binary()),
                    "counts": pa.array([pack(counts[a:b]) for _, a, b in spans], pa.binary())})
    return ask


_ANSWER = ("block long, range int, size int, counts binary, rest binary, "
           "known long, tokens long, rest_tokens long")


def _answer(requests: pa.Table) -> pa.Table:
    """Counts over all training documents, and without those that set the weights (rest) for their own blocks.

    One more row, without a block, has the number of different tokens and of all tokens.
    """
    rows = requests.to_pylist()
    keys = np.concatenate([unpack(r["keys"], r["size"]) for r in rows])
    order = np.argsort(keys)
    new = np.r_[True, keys[order][1:] != keys[order][:-1]]
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    is_token = keys[order][new] & _PAIR == 0
    total, rest, at = np.zeros(len(is_token), np.int64), np.zeros(len(is_token), np.int64), 0
    for r in rows:
        if r["use"] != HELD_OUT:
            own, counts = place[at: at + r["size"]], unpack(r["counts"], r["size"]).astype(np.int64)
            total[own] += counts  # a request has each key once
            if r["use"] == COUNTED:
                rest[own] += counts
        at += r["size"]
    starts = np.cumsum([0] + [r["size"] for r in rows])
    told = [(r["block"], r["range"], r["size"], pack(total[place[a:b]]), pack(rest[place[a:b]]) if r["use"] == WEIGHTS else None, None, None, None)
            for r, a, b in zip(rows, starts, starts[1:])]
    told.append((None, rows[0]["range"], 0, None, None, int((total[is_token] > 0).sum()), int(total[is_token].sum()), int(rest[is_token].sum())))
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    columns = [c.split() for c in _ANSWER.split(", ")]
    return pa.table({name: pa.array(values, types[kind]) for (name, kind), values in zip(columns, zip(*told))})


def _estimates(tokens: Tokens, answers: pa.Table, column: str, total: int) -> tuple[np.ndarray, ...]:
    """For each token: its count, that of the one before it, and both estimates of its probability."""
    counts = np.concatenate([unpack(r[column], r["size"]) for r in answers.sort_by("range").to_pylist()]).astype(np.int64)
    keys = tokens.keys()[0]
    own = counts[np.searchsorted(keys, tokens.token)]
    # A document starts as often as one ends, and every other token is followed by one.
    before = np.r_[0, own[:-1]]
    before[tokens.first[:-1]] = own[tokens.first[1:] - 1]
    pair = counts[np.searchsorted(keys, tokens.pair)]
    return own, before, pair / np.maximum(before, 1), own / max(total, 1)


def _context(before: np.ndarray) -> np.ndarray:
    """The group of contexts seen about as often: never, once, 2 or 3 times, 4 to 7 times, and so on."""
    return np.frexp(before.astype(np.float64))[1]


def _rounded(estimate: np.ndarray) -> np.ndarray:
    return np.where(estimate > 0, 1 + np.round(-STEPS * np.log2(np.maximum(estimate, 2.0**-62))), 0).astype(np.int64)


def _weigh(total: int):
    """How many tokens have which context group and estimates."""
    def weigh(block: pa.Table, answers: pa.Table) -> pa.Table:
        _, before, pair, single = _estimates(_tokens(block.to_pylist()[0]), answers, "rest", total)
        cells, n = np.unique((_context(before) << 20) + (_rounded(pair) << 10) + _rounded(single), return_counts=True)
        return pa.table({"cell": cells, "n": n})
    return weigh


def learn_weights(cells: np.ndarray, n: np.ndarray, known: int) -> np.ndarray:
    """Weights of (pair, single, even share) for each context group, by expectation-maximisation.

    A group starts with the weights of all groups together, and keeps them if nothing was held out for it.
    """
    def estimate(steps: np.ndarray) -> np.ndarray:
        return np.where(steps > 0, 2.0 ** (-(steps - 1) / STEPS), 0)

    group = cells >> 20
    chances = np.stack([estimate(cells >> 10 & 1023), estimate(cells & 1023), np.full(len(cells), 1 / (known + 1))], axis=1)

    def fit(weights: np.ndarray, own: np.ndarray) -> np.ndarray:
        for _ in range(ROUNDS):
            share = chances[own] * weights
            # One more token for each estimate keeps all weights above zero.
            expected = n[own] @ (share / share.sum(axis=1, keepdims=True)) + 1
            weights = expected / expected.sum()
        return weights

    overall = fit(np.full(3, 1 / 3), np.arange(len(n)))
    return np.array([fit(overall, own) if len(own := np.flatnonzero(group == g)) else overall for g in range(65)])


def _score(weights: np.ndarray, known: int, total: int, id_type: pa.DataType):
    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        tokens = _tokens(row)
        own, before, pair, single = _estimates(tokens, answers, "counts", total)
        mixed = weights[_context(before)]
        chance = mixed[:, 0] * pair + mixed[:, 1] * single + mixed[:, 2] / (known + 1)
        begin = tokens.first[:-1]
        return pa.table({
            "doc_id": pa.array(row["ids"], id_type), "held_out": pa.array([row["use"] == HELD_OUT] * len(begin)),
            "n_tokens": np.diff(tokens.first), "n_known": np.add.reduceat((own > 0).astype(np.int64), begin),
            "base_score": np.add.reduceat(np.log10((own + 1) / (total + known + 1)), begin),
            "score": np.add.reduceat(np.log10(chance), begin)})
    return score


def fold(doc_id: Column | str) -> Column:
    """A document's number from 0 to FOLDS - 1, by a checksum of its id."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % FOLDS


def score_texts(docs: DataFrame, block_bytes: int = BLOCK_BYTES, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """How likely each text is, by a model of the others.

    Tokens are words (runs of characters other than ASCII blanks, A-Z as a-z) and one end for each text, so null
    and blank texts have one token. Returns one row for each row of ``docs``, repeated ones included: doc_id, held_out
    (documents of ``HELD_OUT_FOLD``, from which nothing is learned), n_tokens, n_known (those seen in training),
    train_tokens (all tokens in training), base_score (by single tokens with one added to each count) and score;
    both are log10 probabilities of the whole text. Without training documents all tokens are equally likely.
    """
    id_type = dict(docs.dtypes)["doc_id"]
    use = (F.when(fold("doc_id") == HELD_OUT_FOLD, HELD_OUT).when(fold("doc_id") == WEIGHTS_FOLD, WEIGHTS).otherwise(COUNTED))
    blocks = materialize(
        docs.select("doc_id", "text", use.alias("use")).mapInArrow(
            _blocks(block_bytes), f"block long, use int, ids array<{id_type}>, sizes binary, bytes long, texts binary"), "text-blocks")
    size = blocks.agg(F.sum("bytes")).first()[0] or 0
    bits = max(0, ceil(log2(max(1, size / range_bytes))))
    answers = materialize(blocks.mapInArrow(_requests(bits), _REQUEST).groupBy("range").applyInArrow(_answer, _ANSWER), "token-counts")
    known, total, rest = (x or 0 for x in answers.where("block is null").agg(*map(F.sum, ("known", "tokens", "rest_tokens"))).first())
    told = answers.where("block is not null").select("block", "range", "size", "counts", "rest")

    def meet(part: DataFrame, own: DataFrame, function, schema: str) -> DataFrame:
        return part.groupBy("block").cogroup(own.groupBy("block")).applyInArrow(function, schema)

    cells = meet(blocks.where(F.col("use") == WEIGHTS), told.where("rest is not null").drop("counts"), _weigh(rest), "cell long, n long")
    found = cells.groupBy("cell").agg(F.sum("n")).collect()  # rounded estimates: a bounded number of rows
    cell, n = np.array(sorted(map(tuple, found)), np.int64).reshape(-1, 2).T
    arrow_id = docs.select("doc_id").limit(0).toArrow().schema.field("doc_id").type
    scores = meet(blocks, told.drop("rest"), _score(learn_weights(cell, n, known), known, total, arrow_id),
                  f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def text_score_report(spark: SparkSession, base: str) -> DataFrame:
    """The log probability of every document, to find odd ones and those that repeat others."""
    return score_texts(read_documents(spark, base))
