"""Removes byte strings that occur more than once, with a distributed suffix array.

Sorting the suffixes of a corpus brings equal strings next to each other. One
row per suffix would be hundreds of times the corpus, so suffixes travel in
groups: the ``length``-byte prefixes that share a content-defined anchor go
together, as one slice of text. Anchors seen only once cannot lie in a
repeated string and send nothing.

* Splitters sampled from the anchors' leading bytes divide the slices into
  ranges, one task each. Equal anchors always fall in the same range.
* A task first settles slices that are equal as a whole. It then sorts the
  suffixes of the remaining ones by multikey quicksort: eight bytes at a time,
  and only among suffixes that are equal so far.
* Suffixes still equal after ``length`` bytes are repeated strings. Slices
  that follow each other in a text may end up in different ranges; their
  spans are joined per text, across the boundaries of the ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomhouse.llm.anchors import Anchored, anchored_windows
from loomhouse.llm.text import KeyFilter, byte_values, read_documents, text_blocks, text_key
from loomhouse.sources.store import materialize

REPEATED_BYTES = 200


def _gram(length: int) -> int:
    return max(8, length // 10)


def _leading(data: np.ndarray) -> np.ndarray:
    """At each position the next eight bytes as a number that sorts like them; zeros follow the end."""
    padded = np.r_[data, np.zeros(8, np.uint8)]
    return np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(data)].copy().view(">u8").ravel().astype(np.uint64)


def _signed(keys: np.ndarray) -> np.ndarray:
    """Unsigned numbers as signed ones in the same order."""
    return (keys ^ np.uint64(1 << 63)).view(np.int64)


def _anchors(data: np.ndarray, rows: np.ndarray, length: int) -> tuple[Anchored, np.ndarray]:
    found = anchored_windows(byte_values(data), rows, length, _gram(length))
    at = found.anchor
    lead = np.zeros(len(at), np.uint64)
    for i in range(8):
        lead = (lead << np.uint64(8)) | data[at + i].astype(np.uint64)
    return found, _signed(lead)


def _anchor_rows(length: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, rows in text_blocks(batch.column("text")):
                found, lead = _anchors(data, rows, length)
                yield pa.record_batch({"anchor": found.key.view(np.int64), "lead": lead})
    return scan


def _slices(length: int, repeated: KeyFilter, splitters: np.ndarray):
    """The text around repeated anchors: all prefixes that chose the anchor, as one slice."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("text_key")
            for row, data, rows in text_blocks(batch.column("text")):
                found, lead = _anchors(data, rows, length)
                keep = np.flatnonzero(repeated.may_hold(found.key.view(np.int64)))
                first, count = found.first[keep], found.count[keep]
                doc = np.searchsorted(rows, first, "right") - 1
                raw = data.tobytes()
                yield pa.record_batch({
                    "range": pa.array(np.searchsorted(splitters, lead[keep], "right").astype(np.int32)),
                    "anchor": found.key[keep].view(np.int64),
                    "text_key": keys.take(pa.array(row + doc)).cast(pa.binary()),
                    "first": (first - rows[doc]).astype(np.int32),
                    "before": (found.anchor[keep] - first).astype(np.int32),
                    "slice": pa.array([raw[a: a + n + length - 1] for a, n in zip(first.tolist(), count.tolist())],
                                      pa.binary()),
                })
    return scan


def equal_prefixes(data: np.ndarray, starts: np.ndarray, classes: np.ndarray, length: int) -> np.ndarray:
    """Which of the suffixes at ``starts`` share their first ``length`` bytes with
    another of the same class. Multikey quicksort: suffixes are split by the
    next eight bytes as long as they are equal, and single ones are left out."""
    words = _leading(data)
    order = np.argsort(classes, kind="stable")
    known = classes[order]
    for depth in [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]:
        same = known[1:] == known[:-1]
        paired = np.r_[False, same] | np.r_[same, False]
        order, known = order[paired], known[paired]
        if not len(order):
            break
        known = np.cumsum(np.r_[0, known[1:] != known[:-1]])
        key = words[starts[order] + depth]
        differ = (known[1:] == known[:-1]) & (key[1:] != key[:-1])
        if differ.any():
            torn = np.zeros(known[-1] + 1, bool)
            torn[known[1:][differ]] = True
            at = np.flatnonzero(torn[known])
            sort = at[np.lexsort((key[at], known[at]))]
            order[at], key[at] = order[sort], key[sort]
            known = np.cumsum(np.r_[0, (known[1:] != known[:-1]) | (key[1:] != key[:-1])])
    same = known[1:] == known[:-1]
    out = np.zeros(len(starts), bool)
    if len(order):
        out[order[np.r_[False, same] | np.r_[same, False]]] = True
    return out


def _repeats(part: pd.DataFrame, length: int) -> pa.RecordBatch:
    """Spans of repeated bytes in slices whose anchors are all complete."""
    size = part["slice"].str.len().to_numpy(np.int64)
    count, first = size - length + 1, part["first"].to_numpy(np.int64)
    whole = part.duplicated(["anchor", "before", "slice"], keep=False).to_numpy()
    spans = [(np.flatnonzero(whole), first[whole], first[whole] + size[whole])]
    # One of each set of equal slices stands for them among the others.
    rest = part[~part.duplicated(["anchor", "before", "slice"]).to_numpy() & part.duplicated("anchor", keep=False).to_numpy()]
    if len(rest):
        at = rest.index.to_numpy()
        begin = np.r_[0, np.cumsum(size[at])[:-1]]
        row = np.repeat(np.arange(len(at)), count[at])
        step = np.arange(len(row)) - np.repeat(np.cumsum(count[at]) - count[at], count[at])
        # Equal prefixes have the anchor at the same distance.
        distance = rest["before"].to_numpy(np.int64)[row] - step + length
        classes = pd.factorize(rest["anchor"])[0][row] * (3 * length) + distance
        data = np.frombuffer(b"".join(rest["slice"]), np.uint8)
        found = np.flatnonzero(equal_prefixes(data, begin[row] + step, classes, length) & ~whole[at][row])
        if len(found):
            new = np.flatnonzero(np.r_[True, (np.diff(row[found]) != 0) | (np.diff(step[found]) != 1)])
            last = np.r_[new[1:], len(found)] - 1
            own = at[row[found[new]]]
            spans.append((own, first[own] + step[found[new]], first[own] + step[found[last]] + length))
    own, begin, end = (np.concatenate(x) for x in zip(*spans))
    return pa.record_batch({"text_key": pa.array(part["text_key"].to_numpy()[own], pa.binary()),
                            "begin": begin.astype(np.int32), "end": end.astype(np.int32)})


def _sorted_ranges(length: int):
    """Reads a range sorted by anchor and sorts the suffixes of whole anchors."""
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pd.DataFrame] = []
        for batch in batches:
            part = batch.to_pandas()
            if not len(part):
                continue
            last = int((part["anchor"] != part["anchor"].iloc[-1]).to_numpy()[::-1].argmax())
            cut = len(part) - last if part["anchor"].iloc[0] != part["anchor"].iloc[-1] else 0
            if cut or (kept and kept[-1]["anchor"].iloc[-1] != part["anchor"].iloc[0]):
                yield _repeats(pd.concat([*kept, part[:cut]], ignore_index=True), length)
                kept = []
            kept.append(part[cut:])
        if kept:
            yield _repeats(pd.concat(kept, ignore_index=True), length)
    return sort


def repeated_spans(docs: DataFrame, length: int = REPEATED_BYTES) -> DataFrame:
    """(text_key, spans): for each text with repeated strings, the byte spans
    [begin, end) that they cover."""
    spark = docs.sparkSession
    anchors = materialize(docs.select("text").mapInArrow(_anchor_rows(length), "anchor long, lead long")
                          .groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("lead").alias("lead"))
                          .where("n > 1"), "suffix-anchors")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [(i + 1) / ranges for i in range(ranges - 1)]
    sampled = anchors.agg(F.percentile_approx("lead", steps, 10_000)).first()[0] if steps else None
    splitters = np.unique(np.array(sampled or [], np.int64))
    slices = (docs.select(text_key("text").alias("text_key"), "text")
              .mapInArrow(_slices(length, KeyFilter(anchors, "anchor"), splitters),
                          "range int, anchor long, text_key binary, first int, before int, slice binary"))
    spans = (slices.repartitionById(ranges, F.col("range")).drop("range").sortWithinPartitions("anchor")
             .mapInArrow(_sorted_ranges(length), "text_key binary, begin int, end int"))
    return spans.groupBy("text_key").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))


def _cut(text: str, spans) -> tuple[bytes, int, int, int]:
    raw = text.encode()
    if spans is None or not len(spans):
        return raw, len(raw), 0, 0
    change = np.zeros(len(raw) + 1, np.int64)
    np.add.at(change, [s["begin"] for s in spans], 1)
    np.add.at(change, [s["end"] for s in spans], -1)
    gone = np.cumsum(change[:-1]) > 0
    runs = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
    return np.frombuffer(raw, np.uint8)[~gone].tobytes(), len(raw), int(gone.sum()), runs


def _cut_spans(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_cut(t or "", s) for t, s in zip(texts, spans)],
                        columns=["kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeated_bytes(docs: DataFrame, length: int = REPEATED_BYTES) -> DataFrame:
    """``docs`` with kept (the remaining bytes), n_bytes, n_removed and n_spans.

    A byte goes when a string of ``length`` bytes around it also starts anywhere
    else, in the same text or another; all occurrences go. ``n_spans`` counts
    the removed runs. Texts are UTF-8, a null text is empty, and a cut may split
    a character, so what remains is binary. Repeated rows are copies of each
    other. ``length`` is 16 or more. Input columns named like a result column
    are replaced.
    """
    if length < 16:
        raise ValueError("length must be 16 or more")
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    spans = repeated_spans(docs, length).select(F.col("text_key").alias("_text_key"), F.col("spans").alias("_spans"))
    cut = F.pandas_udf(_cut_spans, "kept binary, n_bytes long, n_removed long, n_spans long")
    return (docs.withColumn("_text_key", text_key("text")).join(spans, "_text_key", "left")
            .withColumn("_cut", cut("text", "_spans")).select(*docs.columns, "_cut.*"))


def repeated_bytes_report(spark: SparkSession, base: str) -> DataFrame:
    """How many bytes of every document repeat elsewhere, with a digest of the bytes that stay."""
    cut = remove_repeated_bytes(read_documents(spark, base).select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
