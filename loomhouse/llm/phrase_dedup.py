"""Removes passages that occur more than once, by parsing every document
against the rest of the corpus.

The parse is a relative Lempel-Ziv factoring in units of words. The corpus is
cut into reference blocks by content-defined anchors; a block's index holds
the phrases (runs of ``length`` words) that start in it, with their places. A
text is read phrase by phrase: one that the block also has elsewhere begins a
factor, which grows for as long as the text agrees with the reference around
that place. A phrase belongs to exactly one block, so phrases that cross the
boundary of two factors are looked up like all others, and factors that touch
are joined. Every factor has ``length`` words or more and is a duplicate passage.

Three passes over the documents, all keyed by hashes:

1. count the anchors and keep those seen twice, as a filter of fixed size;
2. send the phrases around these anchors to their reference blocks, where
   repeated ones come back as spans of words;
3. join the spans to the documents and cut them out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomhouse.llm.anchors import anchored_windows
from loomhouse.llm.text import KeyFilter, read_documents, run_hashes, text_blocks, text_key, word_bounds, word_hashes
from loomhouse.sources.store import materialize

PHRASE_WORDS = 35
# Anchors above this count are spread over the tasks by phrase.
COMMON_ANCHOR = 5_000


def _gram(length: int) -> int:
    return max(1, min(8, length // 2))


def _anchor_keys(length: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, rows in text_blocks(batch.column("text")):
                values, first = word_hashes(data, rows)
                keys = anchored_windows(values, first, length, _gram(length)).key
                yield pa.record_batch({"anchor": keys.view(np.int64)})
    return scan


def _phrases(length: int, repeated: KeyFilter, common: KeyFilter):
    """Phrases around repeated anchors: block, text, first word, and a hash for each phrase."""
    schema = pa.schema([("block", pa.int64()), ("text_key", pa.binary()), ("first", pa.int32()),
                        ("phrases", pa.binary())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text_key")
            for row, data, rows in text_blocks(batch.column("text")):
                values, word = word_hashes(data, rows)
                found = anchored_windows(values, word, length, _gram(length))
                keep = np.flatnonzero(repeated.may_hold(found.key.view(np.int64)))
                first, count, block = found.first[keep], found.count[keep], found.key[keep].view(np.int64)
                if not len(keep):
                    continue
                starts = np.repeat(first - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
                phrases = run_hashes(values, starts, starts + length, "text").view(np.int64)
                wide = np.repeat(common.may_hold(block), count)
                # A row starts with each run, and with each phrase of a common anchor.
                cut = wide.copy()
                cut[np.cumsum(count) - count] = True
                at = np.flatnonzero(cut)
                block = np.where(wide[at], phrases[at], np.repeat(block, count)[at])
                doc = np.searchsorted(word, starts[at], "right") - 1
                offsets = np.r_[at, len(phrases)].astype(np.int32) * 8
                yield pa.record_batch([
                    pa.array(block), texts.take(pa.array(row + doc)).cast(pa.binary()),
                    pa.array((starts[at] - word[doc]).astype(np.int32)),
                    pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(phrases)]),
                ], schema=schema)
    return scan


class Entries(NamedTuple):
    """Phrases in a reference block, in the order of their texts."""

    block: np.ndarray
    phrase: np.ndarray
    begin: np.ndarray  # the phrase's first word in its text
    row: np.ndarray    # which text
    told: np.ndarray   # whether it is known to be part of a factor

    def take(self, at: np.ndarray) -> Entries:
        return Entries(*(column[at] for column in self))


def parse_greedily(entries: Entries) -> tuple[list[tuple[int, int]], np.ndarray, np.ndarray]:
    """Factors as (first entry, number of phrases), which entries come first with their phrase, and which have copies.

    A factor begins at a phrase that the block also has elsewhere. It is compared with the text around that other
    place and ends where the two stop agreeing. The phrase behind it is looked up anew.
    """
    n = len(entries.phrase)
    at = np.arange(n)
    phrase, codes = entries.phrase, pd.factorize(entries.phrase)[0]
    first, last = np.empty(codes.max(initial=-1) + 1, np.int64), np.empty(codes.max(initial=-1) + 1, np.int64)
    first[codes[::-1]], last[codes] = at[::-1], at
    other = np.where(first[codes] != at, first[codes], last[codes])
    copied = other != at
    # The end of the stretch of one text, without gaps, that each entry lies in.
    cuts = np.flatnonzero((np.diff(entries.row) != 0) | (np.diff(entries.begin) != 1)) + 1
    ends = np.r_[cuts, n]
    end = ends[np.searchsorted(ends, at, "right")] if n else at
    starts = np.flatnonzero(copied & ~entries.told)
    factors, k = [], 0
    while k < len(starts):
        here, there = starts[k], other[starts[k]]
        most = min(end[here] - here, end[there] - there)
        unlike = phrase[here: here + most] != phrase[there: there + most]
        size = int(unlike.argmax()) if unlike.any() else int(most)
        factors.append((int(here), size))
        k = int(np.searchsorted(starts, here + size))
    return factors, first[codes] == at, copied


def _factors(length: int):
    """Spans of words that factors of each text cover.

    Rows arrive sorted by block. What is kept of a block that goes on in the
    next batch is one entry for each different phrase.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, names = None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes = np.diff(np.frombuffer(batch.column("phrases").buffers()[1], np.int32)
                            [batch.column("phrases").offset:][: batch.num_rows + 1]) // 8
            row = np.repeat(np.arange(batch.num_rows), sizes)
            begin = np.repeat(batch.column("first").to_numpy() - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(len(row))
            entries = Entries(batch.column("block").to_numpy()[row], np.frombuffer(b"".join(batch.column("phrases").to_pylist()), np.int64),
                              begin, row + len(names), np.zeros(len(row), bool))
            names = np.array([*names, *batch.column("text_key").to_pylist()], object)
            if kept is not None:
                entries = Entries(*map(np.concatenate, zip(kept, entries)))
            factors, new, copied = parse_greedily(entries)
            if factors:
                at, size = np.array(factors).T
                yield pa.record_batch({"text_key": pa.array(names[entries.row[at]], pa.binary()),
                                       "begin": pa.array(entries.begin[at].astype(np.int32)),
                                       "end": pa.array((entries.begin[at] + size - 1 + length).astype(np.int32))})
            open_block = np.flatnonzero(new & (entries.block == entries.block[-1]))
            kept = entries._replace(told=entries.told | copied).take(open_block)
            used, rows = np.unique(kept.row, return_inverse=True)
            kept, names = kept._replace(row=rows), names[used]
    return parse


def repeated_phrases(docs: DataFrame, length: int = PHRASE_WORDS) -> DataFrame:
    """(text_key, spans): for each text with repeated passages, the spans of
    word positions [begin, end) that runs of ``length`` repeated words cover."""
    texts = docs.select("text")
    anchors = materialize(texts.mapInArrow(_anchor_keys(length), "anchor long")
                          .groupBy("anchor").count().where("count > 1"), "phrase-anchors")
    repeated = KeyFilter(anchors, "anchor")
    common = KeyFilter(anchors.where(F.col("count") > COMMON_ANCHOR), "anchor")
    phrases = (docs.select(text_key("text").alias("text_key"), "text")
               .mapInArrow(_phrases(length, repeated, common),
                           "block long, text_key binary, first int, phrases binary"))
    spans = (phrases.repartition("block").sortWithinPartitions("block")
             .mapInArrow(_factors(length), "text_key binary, begin int, end int"))
    return spans.groupBy("text_key").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))


def _cut(text: str, spans) -> tuple[str, int, int]:
    raw = text.encode()
    if spans is None or not len(spans):
        return text, len(raw.split()), 0
    data = np.frombuffer(raw, np.uint8)
    begins, _, _ = word_bounds(data, np.array([0, len(data)]))
    change = np.zeros(len(begins) + 1, np.int64)
    np.add.at(change, [s["begin"] for s in spans], 1)
    np.add.at(change, [s["end"] for s in spans], -1)
    gone = np.cumsum(change[:-1]) > 0
    # A removed word goes with the blanks behind it.
    keep = np.r_[np.ones(begins[0], bool), np.repeat(~gone, np.diff(np.r_[begins, len(data)]))]
    return data[keep].tobytes().decode(), len(begins), int(gone.sum())


def _cut_spans(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_cut(t or "", s) for t, s in zip(texts, spans)],
                        columns=["kept_text", "n_words", "n_removed"])


def remove_repeated_phrases(docs: DataFrame, length: int = PHRASE_WORDS) -> DataFrame:
    """``docs`` with kept_text, n_words and n_removed.

    A word goes when a run of ``length`` words around it also starts anywhere
    else, in the same text or another; all occurrences go, the first included.
    Words are runs of characters other than ASCII blanks, compared as they
    are. Null and blank texts have no words and keep an empty or blank text;
    shorter texts lose nothing; repeated rows count as copies of each other.
    Input columns named like a result column are replaced.
    """
    docs = docs.drop("kept_text", "n_words", "n_removed")
    spans = repeated_phrases(docs, length).select(F.col("text_key").alias("_text_key"), F.col("spans").alias("_spans"))
    joined = docs.withColumn("_text_key", text_key("text")).join(spans, "_text_key", "left")
    cut = F.pandas_udf(_cut_spans, "kept_text string, n_words long, n_removed long")
    return (joined.withColumn("_cut", cut("text", "_spans"))
            .select(*docs.columns, "_cut.kept_text", "_cut.n_words", "_cut.n_removed"))


def repeated_phrase_report(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats elsewhere, with a digest of the words that stay."""
    cut = remove_repeated_phrases(read_documents(spark, base).select("doc_id", "text"))
    words = F.btrim(F.regexp_replace("kept_text", r"[ \t\n\x0B\f\r]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
