"""Exact lexical search: the documents that match a text's terms best.

A document's score is an inner product of whole numbers: how often the query
has each term, times what the term is worth in the document. The search runs
wherever documents lie, in groups of ``GROUP_DOCS``:

* Each group gets a ball tree. A ball has a centre and radii, which say how far
  its documents lie from there: no document scores more than the centre plus
  what the query makes of the radii. Bounds are rounded up.
* Balls are opened best first, until no bound reaches the worst result so far.
  Documents of opened leaves are scored exactly, in whole numbers.

A task carries its best results from group to group, so bounds soon exclude
most balls. Documents keep only counts of terms that queries use.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomhouse.llm.text import byte_values, lower_ascii, read_documents, run_hashes, text_blocks, word_bounds
from loomhouse.sources.store import materialize

TOP = 10
GROUP_DOCS = 1024
LEAF_DOCS = 16
# Queries are searched together until they have this many different terms.
BLOCK_TERMS = 8192

# Terms consist of ASCII letters and digits and of all characters beyond ASCII.
_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def term_hashes(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term, A-Z as a-z, and the index of each row's first term."""
    begins, ends, first = word_bounds(data, rows, _BETWEEN)
    return run_hashes(byte_values(lower_ascii(data)), begins, ends, "byte"), first


class Queries(NamedTuple):
    """Queries that are searched together."""

    ids: list
    terms: np.ndarray        # hashes of all their terms, ascending
    uses: list[np.ndarray]   # for each query: its terms' places in ``terms``
    counts: list[np.ndarray]  # and how often it has them


def query_blocks(queries: DataFrame, most: int) -> Iterator[Queries]:
    """Rows of (id, text) in blocks of up to ``most`` different terms, or one query with more."""
    def block(parts: list) -> Queries:
        terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *(p[1] for p in parts)]))
        return Queries([p[0] for p in parts], terms, [np.searchsorted(terms, p[1]) for p in parts], [p[2] for p in parts])

    parts, seen = [], set()
    for name, text in queries.toLocalIterator():
        data = np.frombuffer((text or "").encode(), np.uint8)
        own, counts = np.unique(term_hashes(data, np.array([0, len(data)]))[0], return_counts=True)
        if parts and len(seen.union(own.tolist())) > most:
            yield block(parts)
            parts, seen = [], set()
        parts.append((name, own, counts))
        seen.update(own.tolist())
    if parts:
        yield block(parts)


def _count_terms(known, id_name: str = "doc_id"):
    """n_terms of each document, and (place, count) of the terms that queries use."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = known.value.terms
        for batch in batches:
            for row, data, rows in text_blocks(batch.column("text")):
                hashes, first = term_hashes(data, rows)
                place = np.minimum(np.searchsorted(terms, hashes), max(len(terms) - 1, 0))
                used = np.flatnonzero(terms[place] == hashes) if len(terms) else np.zeros(0, np.int64)
                doc = np.searchsorted(first, used, "right") - 1
                pairs, counts = np.unique(doc * len(terms) + place[used], return_counts=True)
                doc, place = np.divmod(pairs, max(len(terms), 1))
                packed = np.stack([place, counts], axis=1).astype(np.int32)
                offsets = np.searchsorted(doc, np.arange(len(rows))).astype(np.int32) * 8
                yield pa.record_batch({
                    id_name: batch.column(id_name).slice(row, len(rows) - 1), "n_terms": pa.array(np.diff(first).astype(np.int64)),
                    "terms": pa.Array.from_buffers(pa.binary(), len(rows) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(packed)])})
    return count


def _unpack(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, place and count of every entry."""
    parts = batch.column("terms").to_pylist()
    entries = np.frombuffer(b"".join(parts), np.int32).reshape(-1, 2).astype(np.int64)
    return np.repeat(np.arange(len(parts)), [len(p) // 8 for p in parts]), entries[:, 0], entries[:, 1]


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        counts = np.bincount(_unpack(batch)[1], minlength=len(total))
        counts[: len(total)] += total
        total = counts
    used = np.flatnonzero(total)
    yield pa.record_batch({"place": pa.array(used.astype(np.int32)), "docs": pa.array(total[used])})


class Corpus(NamedTuple):
    docs: int            # documents with a term
    terms: int           # terms of all documents, with repeats
    weights: np.ndarray  # of the queries' terms

    def worth(self, place: np.ndarray, count: np.ndarray, n_terms: np.ndarray) -> np.ndarray:
        """What a term that occurs ``count`` times adds to the score of a document of ``n_terms`` terms."""
        if 75 * int(n_terms.max(initial=0)) * self.docs >= 2**63:
            n_terms = n_terms.astype(object)
        length = 25 + (75 * n_terms * self.docs // max(self.terms, 1)).astype(np.int64)
        return self.weights[place] * (1_000_000_000 * count // (1000 * count + 8 * length))


class BallTree:
    """Balls over the columns of ``worth`` (terms x documents), which it puts in order."""

    def __init__(self, worth: np.ndarray, leaf: int = LEAF_DOCS):
        points = worth.T.astype(np.float32, order="C")
        squares = np.einsum("ij,ij->i", points, points)
        self.order = np.arange(len(points))
        self.spans, self.below, centres, radii = [(0, len(points))], [], [], []
        for begin, end in self.spans:  # grows while it is read
            at = self.order[begin:end]
            own, square = points[at], squares[at]
            centre = own.mean(axis=0)
            away = square - 2 * (own @ centre) + centre @ centre
            centres.append(centre)
            # Single precision is off by a small part of the squares; the radius allows for more.
            radii.append((max(float(away.max()), 0.0) + 1e-3 * float(square.max())) ** 0.5)
            if end - begin <= leaf:
                self.below.append(())
                continue
            # Split halfway between the farthest document and the one farthest from that.
            one = own @ own[away.argmax()]
            other = own @ own[(square - 2 * one).argmax()]
            self.order[begin:end] = at[np.argsort(other - one, kind="stable")]
            middle = (begin + end) // 2
            self.below.append((len(self.spans), len(self.spans) + 1))
            self.spans += [(begin, middle), (middle, end)]
        self.centres, self.radii = np.array(centres, np.float64), np.array(radii)
        self.worth = np.ascontiguousarray(worth[:, self.order])
        self.leaves = np.array(sorted((i for i, below in enumerate(self.below) if not below), key=lambda i: self.spans[i]))
        # How far a leaf reaches beyond its centre along each term's axis.
        most = np.maximum.reduceat(self.worth, [self.spans[i][0] for i in self.leaves], axis=1).T
        self.reach = most - self.centres[self.leaves]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The most that a document in each ball can score for each column of ``queries``, rounded up.

        One radius for all directions is wide where documents have many terms that a query lacks, so
        leaves also have one for each term. The lower bound counts, and no ball exceeds those in it.
        """
        centre = self.centres @ queries
        bound = centre + np.outer(self.radii, np.sqrt((queries**2).sum(axis=0)))
        bound[self.leaves] = np.minimum(bound[self.leaves], centre[self.leaves] + self.reach @ queries)
        for ball in range(len(self.below) - 1, -1, -1):
            if self.below[ball]:
                bound[ball] = np.minimum(bound[ball], bound[list(self.below[ball])].max(axis=0))
        return bound * (1 + 1e-9) + 1

    def search(self, bounds: np.ndarray, places: np.ndarray, counts: np.ndarray, least) -> Iterator[tuple[int, int]]:
        """(score, document) for all that may reach ``least()``, which may rise meanwhile."""
        heap = [(-bounds[0], 0)]
        while heap and -heap[0][0] >= least():
            ball = heapq.heappop(heap)[1]
            for child in self.below[ball]:
                heapq.heappush(heap, (-bounds[child], child))
            if not self.below[ball]:
                begin, end = self.spans[ball]
                scores = counts @ self.worth[places, begin:end]
                for at in np.flatnonzero(scores >= least()):
                    yield int(scores[at]), int(self.order[begin + at])


def _search(known, corpus: Corpus, top: int, id_name: str = "doc_id"):
    """The best documents of each task for each query."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, id_type = known.value, None
        best: list[list] = [[] for _ in queries.ids]  # (-score, id is null, id), ascending
        dense = np.zeros((len(queries.terms), len(queries.ids)))
        for i, (places, counts) in enumerate(zip(queries.uses, queries.counts)):
            dense[places, i] = counts
        for batch in batches:
            id_type = batch.schema.field(id_name).type
            for begin in range(0, batch.num_rows, GROUP_DOCS):
                group = batch.slice(begin, GROUP_DOCS)
                doc, place, count = _unpack(group)
                if not len(doc):
                    continue
                worth = np.zeros((len(queries.terms), group.num_rows), np.int64)
                worth[place, doc] = corpus.worth(place, count, group.column("n_terms").to_numpy()[doc])
                tree, ids = BallTree(worth), group.column(id_name).to_pylist()
                bounds = tree.bounds(dense)
                for i, (places, counts) in enumerate(zip(queries.uses, queries.counts)):
                    own = best[i]
                    for score, at in tree.search(bounds[:, i], places, counts, lambda: -own[-1][0] if len(own) == top else 1):
                        own.append((-score, ids[at] is None, ids[at]))
                        own.sort(key=lambda r: r[:2] if r[1] else r)
                        del own[top:]
        found = [(i, -score, doc_id) for i, own in enumerate(best) for score, _, doc_id in own]
        if found:
            item, score, doc_id = zip(*found)
            yield pa.record_batch({"item": pa.array(item, pa.int32()), "score": pa.array(score, pa.int64()),
                                   id_name: pa.array(doc_id, id_type)})
    return search


def _search_block(docs: DataFrame, queries: Queries, id_type: str, doc_type: str, top: int) -> DataFrame:
    spark = docs.sparkSession
    known = spark.sparkContext.broadcast(queries)
    counted = materialize(docs.mapInArrow(_count_terms(known), f"doc_id {doc_type}, n_terms long, terms binary"), "term-counts")
    size = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(queries.terms), np.int64)
    found = counted.select("terms").mapInArrow(_document_counts, "place int, docs long").groupBy("place").agg(F.sum("docs"))
    for place, number in found.collect():  # at most one row for each term of the block
        holding[place] = number
    weights = np.array([floor(1000 * log((2 * size[0] + 2) / (2 * int(n) + 1))) for n in holding], np.int64)
    best = counted.mapInArrow(_search(known, Corpus(size[0], size[1], weights), top), f"item int, score long, doc_id {doc_type}")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ids = spark.createDataFrame(list(enumerate(queries.ids)), f"item int, item_id {id_type}")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score"))


def search_documents(docs: DataFrame, queries: DataFrame, top: int = TOP, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``top`` best documents for each row of ``queries``: item_id, rank (from 1), doc_id and score.

    ``docs`` has doc_id and text, ``queries`` item_id and text. Terms are runs of letters and digits, where
    only A-Z lose their case and every character beyond ASCII counts as a letter. Rare terms weigh more;
    further occurrences and those in long documents add less. Documents that score 0 are left out, so queries and
    documents without terms, null ones included, have no rows. Equal scores come by ascending doc_id, null last;
    repeated rows are ranked by themselves.
    """
    types = dict(docs.dtypes)["doc_id"], dict(queries.dtypes)["item_id"]
    docs = docs.select("doc_id", "text")
    found = [_search_block(docs, block, types[1], types[0], top)
             for block in query_blocks(queries.select("item_id", "text"), block_terms)]
    nothing = docs.sparkSession.createDataFrame([], f"item_id {types[1]}, rank int, doc_id {types[0]}, score long")
    return reduce(DataFrame.unionByName, found) if found else nothing


def search_report(spark: SparkSession, base: str) -> DataFrame:
    """The documents closest to each benchmark item, to find leaked ones."""
    return search_documents(read_documents(spark, base), spark.read.parquet(f"{base.rstrip('/')}/benchmark.parquet"))
