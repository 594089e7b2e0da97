"""Scores documents for quality with random-indexing word vectors and a small network.

* Every term owns a sparse random index vector. A term's word vector is the sum
  of the index vectors of its neighbours, over the whole corpus. Words count
  twice: by themselves, and by their form (capitals, digits, punctuation), which
  carries over to words never seen before. Terms are hashed into a table of
  fixed size, so the vectors can be sent to every task.
* A document is the mean of its words' vectors, and how long that mean is: texts
  that repeat few words have long ones.
* A two-layer network learns the labels, and a temperature fitted on rows it has
  not seen turns its output into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomhouse.llm.text import byte_values, lower_ascii, read_documents, run_hashes, text_blocks, word_bounds

TERMS = 4096       # for words and for forms
DIMENSIONS = 64
# The network learns from at most this many labelled rows, those with the smallest hashed ids.
TRAINING_ROWS = 20_000
HIDDEN = 32
EPOCHS = 40
THRESHOLD = 0.3
HELD_OUT_OF = 5

_RANDOM = np.random.default_rng(5)
# An index vector has +1 at one place and -1 at another.
_PLUS = _RANDOM.integers(0, DIMENSIONS, 2 * TERMS)
_MINUS = (_PLUS + _RANDOM.integers(1, DIMENSIONS, 2 * TERMS)) % DIMENSIONS

_FORM = np.arange(256, dtype=np.uint8)
_FORM[65:91] = ord("A")
_FORM[97:123] = _FORM[128:] = ord("a")
_FORM[48:58] = ord("0")


def terms(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The word term and the form term of every word, and the rows' first words."""
    begins, ends, word = word_bounds(data, rows)
    words = run_hashes(byte_values(lower_ascii(data)), begins, ends, "byte") % np.uint64(TERMS)
    form = _FORM[data]
    new = np.r_[True, form[1:] != form[:-1]][: len(form)]
    new[begins] = True
    at = np.r_[0, np.cumsum(new)]
    forms = run_hashes(byte_values(form[new]), at[begins], at[ends], "byte") % np.uint64(TERMS)
    return words.astype(np.int64), forms.astype(np.int64) + TERMS, word


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(2 * TERMS * DIMENSIONS)
    for batch in batches:
        for _, data, rows in text_blocks(batch.column("text")):
            *kinds, word = terms(data, rows)
            pair = np.ones(max(len(kinds[0]) - 1, 0), bool)
            pair[word[1:-1][(word[1:-1] > 0) & (word[1:-1] < len(kinds[0]))] - 1] = False
            for kind in kinds:
                left, right = kind[:-1][pair], kind[1:][pair]
                for of, near in ((left, right), (right, left)):
                    np.add.at(total, of * DIMENSIONS + _PLUS[near], 1.0)
                    np.add.at(total, of * DIMENSIONS + _MINUS[near], -1.0)
    total = total.reshape(-1, DIMENSIONS)
    used = np.flatnonzero(total.any(axis=1))
    yield _rows(used, total[used])


def _rows(used: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
    flat = pa.array(vectors.ravel(), pa.float64())
    return pa.record_batch({"term": pa.array(used.astype(np.int32)),
                            "vector": pa.ListArray.from_arrays(np.arange(len(used) + 1, dtype=np.int32) * DIMENSIONS, flat)})


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((2 * TERMS, DIMENSIONS))
    for batch in batches:
        vectors = batch.column("vector").flatten().to_numpy().reshape(-1, DIMENSIONS)
        np.add.at(total, batch.column("term").to_numpy(), vectors)
    used = np.flatnonzero(total.any(axis=1))
    yield _rows(used, total[used])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """One unit vector for each term, from all documents; unused terms have zeros."""
    schema = "term int, vector array<double>"
    summed = docs.select("text").mapInArrow(_neighbours, schema).repartition("term").mapInArrow(_add_up, schema)
    vectors = np.zeros((2 * TERMS, DIMENSIONS), np.float32)
    for term, vector in summed.collect():  # at most one row for each term
        vectors[term] = vector
    vectors = np.sign(vectors) * np.log1p(np.abs(vectors))
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The pooled vectors of each text and their lengths; zeros for texts without words."""
    out = np.zeros((len(texts), 2 * DIMENSIONS + 2), np.float32)
    for row, data, rows in text_blocks(texts):
        *kinds, word = terms(data, rows)
        size = np.diff(word)
        filled = np.flatnonzero(size)
        if len(filled):
            for k, kind in enumerate(kinds):
                mean = np.add.reduceat(vectors[kind], word[:-1][filled], axis=0) / size[filled, None]
                out[row + filled, k * DIMENSIONS: (k + 1) * DIMENSIONS] = mean
                out[row + filled, 2 * DIMENSIONS + k] = np.linalg.norm(mean, axis=1)
    return out


class Network(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]  # hidden weights and bias, output weights and bias
    temperature: float

    def raw(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.maximum((x - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2

    def score(self, x: np.ndarray) -> np.ndarray:
        return _probability(self.raw(x) / self.temperature)


def _probability(raw: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def train(x: np.ndarray, y: np.ndarray, seed: int = 3) -> Network:
    """Fits the network on four fifths of the rows and its temperature on the rest."""
    random = np.random.default_rng(seed)
    order = random.permutation(len(x))
    rest, own = order[: len(x) // 5], order[len(x) // 5:]
    mean, scale = x[own].mean(axis=0), x[own].std(axis=0) + 1e-3
    weights = [random.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
               random.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(EPOCHS):
        for part in np.array_split(random.permutation(own), max(1, len(own) // 128)):
            w1, b1, w2, b2 = weights
            z = (x[part] - mean) / scale
            hidden = np.maximum(z @ w1 + b1, 0)
            error = (_probability(hidden @ w2 + b2) - y[part]) / len(part)
            back = np.outer(error, w2) * (hidden > 0)
            slopes = [z.T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ error + 1e-4 * w2, np.array([error.sum()])]
            step += 1
            for w, g, m, v in zip(weights, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.002 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    network = Network(mean, scale, weights, 1.0)
    if not len(rest):
        return network
    raw = network.raw(x[rest])

    def loss(temperature: float) -> float:
        p = np.clip(_probability(raw / temperature), 1e-7, 1 - 1e-7)
        return -float(np.mean(np.where(y[rest] > 0, np.log(p), np.log(1 - p))))

    return network._replace(temperature=min(np.geomspace(0.25, 16, 61), key=loss))


def held_out(doc_id: Column | str) -> Column:
    """Whether a document's label is kept from training: one in five, by a checksum of its id."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % HELD_OUT_OF == 0


def score_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``docs`` with held_out, score (0 to 1, higher is better) and predicted (1 from THRESHOLD on).

    ``labels`` has doc_id and quality (0 or 1); null ones and those of held-out
    documents are not used. Only the text decides a score, so equal texts have
    equal scores; texts without words are scored as an empty one. Without
    usable labels every score is 0.5. Input columns named like a result column
    are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("held_out", "score", "predicted")
    vectors = spark.sparkContext.broadcast(word_vectors(docs))

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"x": pa.array([r.tobytes() for r in features(batch.column("text"), vectors.value)], pa.binary()),
                                   "quality": batch.column("quality")})

    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
              .select("doc_id", F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows))
    known = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
             .mapInArrow(pooled, "x binary, quality int").collect())
    network = None
    if known:
        known.sort()  # the same network whatever the order of the rows
        network = train(np.array([np.frombuffer(bytes(r.x), np.float32) for r in known]), np.array([r.quality for r in known]))

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(network.score(features(batch, vectors.value)) if network else np.full(len(batch), 0.5), pa.float64())

    return (docs.withColumns({"held_out": held_out("doc_id"), "score": F.arrow_udf(score, "double")("text")})
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def quality_score_report(spark: SparkSession, base: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    labels = spark.read.parquet(f"{base.rstrip('/')}/labels.parquet")
    return score_quality(read_documents(spark, base).select("doc_id", "text"), labels)\
        .select("doc_id", "held_out", "score", "predicted")
