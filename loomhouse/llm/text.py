"""Helpers shared by the text operators: reading documents, hashing words in
bulk, memoised word tables and a fixed-size membership filter.

Hashing works on whole Arrow batches at once. The hash of a run of units
(bytes of a word, words of a phrase) is a polynomial over random 64-bit
values modulo 2**64; an odd base has an inverse there, so the hash of any run
follows from two prefix sums, whatever the run's place in the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ASCII blanks: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = b" \t\n\x0b\x0c\r"
BLOCK_BYTES = 1 << 19
FILTER_BITS = 1 << 27
_PAGE_BITS = 1 << 15  # bits per row of Spark's bitmap aggregates

_IS_BLANK = np.isin(np.arange(256, dtype=np.uint8), np.frombuffer(BLANKS, np.uint8))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**64, 256, np.uint64)
_BASES = {"byte": 0x9E3779B97F4A7C15, "word": 0xD6E8FEB86659FD93, "text": 0xA0761D6478BD642F}
_POWERS: dict[str, tuple[np.ndarray, np.ndarray]] = {}


def read_documents(spark: SparkSession, base: str) -> DataFrame:
    """The ``documents`` table in the folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/documents.parquet")


def text_key(text: Column | str) -> Column:
    """A 16-byte digest that equal texts share; a null text counts as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.unhex(F.md5(F.coalesce(column, F.lit(""))))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(kind: str, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the kind's base and of its inverse."""
    if kind not in _POWERS or len(_POWERS[kind][0]) < n:
        base, size = _BASES[kind], max(n, 2 * BLOCK_BYTES)
        both = []
        for factor in (base, pow(base, -1, 2**64)):
            values = np.full(size, factor, np.uint64)
            values[0] = 1
            both.append(np.multiply.accumulate(values))
        if size > 8 * BLOCK_BYTES:  # one huge text: don't keep its tables
            return both[0], both[1]
        _POWERS[kind] = (both[0], both[1])
    return _POWERS[kind]


def run_hashes(values: np.ndarray, begins: np.ndarray, ends: np.ndarray, kind: str) -> np.ndarray:
    """Hash of ``values[b:e]`` for every pair of ``begins`` and ``ends``."""
    power, inverse = _powers(kind, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * inverse[begins])


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, UTF-8 bytes, row offsets) of consecutive rows, in blocks of
    about ``BLOCK_BYTES`` or one longer text. Null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        first = last


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def word_bounds(data: np.ndarray, rows: np.ndarray, between: np.ndarray = _IS_BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begins and ends of all words, and the index of each row's first word
    (one more entry than rows). A word is a run of characters of one row that
    are not marked in ``between``, a table of all bytes (ASCII blanks)."""
    inside = ~between[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[rows] = True
    begin = inside.copy()
    begin[1:] &= ~inside[:-1] | edge[1:-1]
    end = inside.copy()
    end[:-1] &= ~inside[1:] | edge[1:-1]
    begins = np.flatnonzero(begin)
    return begins, np.flatnonzero(end) + 1, np.searchsorted(begins, rows)


def word_hashes(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word and the index of each row's first word."""
    begins, ends, first = word_bounds(data, rows)
    return run_hashes(byte_values(data), begins, ends, "byte"), first


def shingle_rows(data: np.ndarray, rows: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's distinct shingles in order of their hashes, how often each occurs,
    and the rows' offsets. A-Z count as a-z. A row of fewer than ``words`` words is one shingle."""
    values, word = word_hashes(lower_ascii(data), rows)
    size = np.diff(word)
    count = np.where(size, np.maximum(size - words + 1, 1), 0)
    row = np.repeat(np.arange(len(size)), count)
    begin = word[:-1][row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    shingles = run_hashes(values, begin, np.minimum(begin + words, word[1:][row]), "word")
    order = np.lexsort((shingles, row))
    shingles, row = shingles[order], row[order]
    new = np.flatnonzero(np.r_[True, (shingles[1:] != shingles[:-1]) | (row[1:] != row[:-1])][: len(row)])
    return shingles[new], np.diff(np.r_[new, len(row)]), np.searchsorted(row[new], np.arange(len(size) + 1))


class Memo(dict):
    """Remembers ``make(key)`` for the first ``limit`` keys; later ones are made again each time."""

    def __init__(self, make, limit: int = 700_000):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        value = self.make(key)
        if len(self) < self.limit and len(key) < 256:
            self[key] = value
        return value


class KeyFilter:
    """Which 64-bit keys may be in a set: a bit array of fixed size.

    It answers "maybe" or "surely not". Its size does not follow the data, so
    it can always be broadcast; with very many keys it lets more rows pass,
    which costs time and never changes a result.
    """

    def __init__(self, keys: DataFrame, column: str):
        spark = keys.sparkSession
        bit = F.col(column).bitwiseAND(F.lit(FILTER_BITS - 1))
        pages = (keys.select(F.shiftright(bit, 15).alias("page"),
                             bit.bitwiseAND(F.lit(_PAGE_BITS - 1)).alias("bit"))
                 .groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bits")))
        bits = np.zeros(FILTER_BITS // 8, np.uint8)
        for page, row in pages.collect():  # one row per page: a fixed number
            at = page * (_PAGE_BITS // 8)
            bits[at: at + len(row)] = np.frombuffer(bytes(row), np.uint8)
        self.shared = spark.sparkContext.broadcast(bits)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        bit = keys.astype(np.int64) & (FILTER_BITS - 1)
        return (self.shared.value[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
