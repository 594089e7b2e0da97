"""Document fingerprints by consistent weighted sampling.

A document is a bag of word shingles weighted by their counts. For each of
``SAMPLES`` draws every weighted shingle gets a value from random numbers that
depend on the shingle only, and the smallest value is the sample.
Two documents draw the same sample with a probability equal to their
generalised Jaccard similarity (the sum of smaller weights over the sum of
larger ones), so the share of equal samples estimates it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomhouse.llm.text import mix, read_documents, shingle_rows, text_blocks, text_key

SAMPLES = 64
SHINGLE_WORDS = 5

_DRAWS = np.random.default_rng(11).integers(0, 2**63, SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)
_NAME = np.uint64((1 << 24) - 1)  # the low bits of a value name the sample, the others rank it


def _repeated(drawn: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Values of shingles that occur more than once, from those they have when they occur once.

    Consistent weighted sampling needs a rate and a size from gamma(2) and a
    uniform shift. Three independent exponential numbers give them so that a
    single occurrence has the first of these numbers as its value.
    """
    other = mix(drawn)
    once = -np.log1p((drawn >> np.uint64(11)) * -(2.0**-53))
    size = once - np.log(((other >> np.uint64(32)) + 0.5) * 2.0**-32)
    below = np.log(size / np.maximum(once, 2.0**-60))
    above = -np.log(((other & np.uint64(2**32 - 1)) + 0.5) * 2.0**-32)
    rate = below + above
    step = np.floor((weight + above) / rate)
    value = -np.expm1(-once * np.exp(-rate * step))
    ranked = (value * (2.0**64 - 2.0**11)).astype(np.uint64) & ~_NAME
    return np.where(step > 0, ranked | (mix(drawn + step.astype(np.uint64)) & _NAME), drawn)


def samples(texts: pa.Array, words: int = SHINGLE_WORDS) -> np.ndarray:
    """One row of SAMPLES 16-bit samples for each text; texts without words have zeros."""
    out = np.zeros((len(texts), SAMPLES), np.uint16)
    for row, data, rows in text_blocks(texts):
        shingles, counts, sets = shingle_rows(data, rows, words)
        filled = np.flatnonzero(np.diff(sets))
        if not len(filled):
            continue
        begin = sets[filled]
        often = np.flatnonzero(counts > 1)
        weight = np.log(counts[often])
        for k, draw in enumerate(_DRAWS):
            value = shingles * draw
            value[often] = _repeated(value[often], weight)
            least = np.minimum.reduceat(value, begin)
            out[row + filled, k] = (mix(least & _NAME) >> np.uint64(48)).astype(np.uint16) | 1
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a == b).mean(axis=1)


def _hex(rows: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in rows.astype(">u2")]


def _print(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array(_hex(samples(batch)), pa.string())


def fingerprint(docs: DataFrame) -> DataFrame:
    """``docs`` with fingerprint: 4 hexadecimal digits for each sample.

    Equal texts have equal fingerprints. Texts without words, null ones
    included, have zeros only. Texts of fewer than five words are one shingle.
    An input column named fingerprint is replaced.
    """
    return docs.drop("fingerprint").withColumn("fingerprint", F.arrow_udf(_print, "string")("text"))


def with_next(docs: DataFrame, parts: int) -> DataFrame:
    """Deals rows out by ranges of doc_id, so that each is followed by its next one.

    Adds _range, _order and _guest. Each range ends with a copy of the first
    row of the range below, marked as a guest; the lowest ends with the
    overall first. Null ids come last.
    """
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    docs = docs.withColumn("_order", order)
    # The upper ends of the ranges are ids that exist, so no range is empty. Their number is fixed by ``parts``.
    steps = [(i + 1) / parts for i in range(parts - 1)]
    found = docs.agg(F.percentile_approx("_order", steps or [1.0], 10_000), F.max("_order")).first()
    ends = sorted({*(found[0] or []), found[1]} - {None}) or [0]
    at = F.size(F.filter(F.lit(np.array(ends, np.int64)), lambda end: end < F.col("_order")))
    places = F.when(F.col("_order").isin(ends), F.array(
        F.struct(at.alias("r"), F.lit(False).alias("g")),
        F.struct(F.pmod(at + 1, F.lit(len(ends))).alias("r"), F.lit(True).alias("g"))))
    return (docs.withColumn("_place", F.explode(F.coalesce(places, F.array(F.struct(at.alias("r"), F.lit(False).alias("g"))))))
            .withColumns({"_range": F.col("_place.r").cast("int"), "_guest": F.col("_place.g")}).drop("_place"))


def _edit(text: str, following: str) -> str:
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive by range, descending; each one is compared with the row behind it."""
    waiting = None  # (doc_id, text, samples) of the last row so far
    for batch in batches:
        for begin in range(0, batch.num_rows, 1000):
            part = batch.slice(begin, 1000)
            ids, texts = part.column("doc_id").to_pylist(), [t or "" for t in part.column("text").to_pylist()]
            own = samples(pa.array(texts, pa.large_string()))
            guests, ranges = part.column("_guest").to_pylist(), part.column("_range").to_pylist()
            rows = ([waiting] if waiting else []) + list(zip(ids, texts, own, guests, ranges))
            pairs = [(a, b) for a, b in zip(rows, rows[1:]) if not a[3] and a[4] == b[4]]
            waiting = rows[-1]
            if not pairs:
                continue
            edited = [_edit(a[1], b[1]) for a, b in pairs]
            mine, theirs = np.array([a[2] for a, _ in pairs]), np.array([b[2] for _, b in pairs])
            changed = samples(pa.array(edited, pa.large_string()))
            yield pa.record_batch({
                "doc_id": pa.array([a[0] for a, _ in pairs], part.schema.field("doc_id").type),
                "n_chars": pa.array([len(a[1]) for a, _ in pairs], pa.int64()), "edited": pa.array(edited, pa.string()),
                "fingerprint": pa.array(_hex(mine)), "edited_fingerprint": pa.array(_hex(changed)),
                "near_edited": likeness(mine, changed), "near_next": likeness(mine, theirs)})


def compare_with_next(docs: DataFrame) -> DataFrame:
    """How fingerprints follow an edit: each document against a half-rewritten copy and the next document.

    The edited text has its last half replaced by the beginning of the next
    document, in descending order of doc_id; after the last one comes the first.
    Rows with one doc_id follow each other by their texts' digests. Returns one
    row per document: doc_id, n_chars, edited, fingerprint, edited_fingerprint,
    near_edited and near_next (share of equal samples).
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = with_next(docs.select("doc_id", "text"), parts)
    id_type = dict(docs.dtypes)["doc_id"]
    return (dealt.repartitionById(parts, F.col("_range"))
            .sortWithinPartitions("_range", "_guest", F.desc("_order"), text_key("text"))
            .select("doc_id", "text", "_guest", "_range")
            .mapInArrow(_compare, f"doc_id {id_type}, n_chars long, edited string, fingerprint string, "
                                  "edited_fingerprint string, near_edited double, near_next double"))


def fingerprint_report(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, and how alike they are."""
    compared = compare_with_next(read_documents(spark, base))
    return compared.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                           "edited_fingerprint", "near_edited", "near_next")
