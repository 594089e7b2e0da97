"""Cleans documents line by line, then rejects those that lose too much.

Each line is judged by its own punctuation, navigation and boilerplate rules
and removed if it fails. A document whose lines mostly fail, or whose text is
too short or repeats itself, is rejected as a whole. All counts come from
prefix sums over blocks of many documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomhouse.llm.text import byte_values, mix, read_documents, run_hashes, text_blocks, word_bounds

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEATED_WORDS = 8
# A document goes when its failed lines hold more than this share of its word characters.
MAX_LOST_PERCENT = 50
# Longer lines fail for their notices only if these make up more than this share of the line.
NOTICE_WORDS = 30
MAX_NOTICE_PERCENT = 25

SYMBOLS = b"#*$%&|<>"
# Notices and page furniture that carry no content of their own.
BOILERPLATE = re.compile(
    rb"all rights reserved|cookie policy|privacy policy|terms of (?:use|service)|enable javascript|"
    rb"licensed under the|permission is hereby granted|click here|sign up for|subscribe to our", re.I)

_BYTES = np.arange(256, dtype=np.uint8)
_SYMBOL = np.isin(_BYTES, np.frombuffer(SYMBOLS, np.uint8))
_MARK = _SYMBOL | np.isin(_BYTES, np.frombuffer(b"!?", np.uint8))
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122))
_FIRST_BYTE = (_BYTES & 0xC0) != 0x80  # one for each character
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _sums(marks: np.ndarray) -> np.ndarray:
    return np.r_[0, np.cumsum(marks)]


def _again(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which of them are not the first."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = later[order[1:][same]] = True
    return twice, later


def measure(data: np.ndarray, rows: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Measures and verdict of each row, with the lines' begins and which of them fail."""
    n_rows, raw = len(rows) - 1, data.tobytes()
    begins, ends, word = word_bounds(data, rows)
    chars = _sums(_FIRST_BYTE[data])
    word_chars = _sums(chars[ends] - chars[begins])
    n_words = np.diff(word)

    # Runs of REPEATED_WORDS words that occur twice in their row.
    row_of_word = np.repeat(np.arange(n_rows), n_words)
    starts = np.flatnonzero(word[1:][row_of_word] - np.arange(len(begins)) >= REPEATED_WORDS)
    words = run_hashes(byte_values(data), begins, ends, "byte")
    row_salt = mix(np.arange(1, n_rows + 1, dtype=np.uint64))
    windows = run_hashes(words, starts, starts + REPEATED_WORDS, "word") ^ row_salt[row_of_word[starts]]
    twice = starts[_again(windows)[0]]
    cover = np.zeros(len(begins) + 1, np.int64)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + REPEATED_WORDS, -1)
    repeated = _sums(np.cumsum(cover[:-1]) > 0)

    # Lines end at a line feed or with their row.
    breaks = np.flatnonzero(data == 10)
    line = np.union1d(rows[:-1][np.diff(rows) > 0], breaks[~np.isin(breaks + 1, rows)] + 1).astype(np.int64)
    line_end = np.r_[line[1:], len(data)][: len(line)]
    content_end = np.where(data[line_end - 1] == 10, line_end - 1, line_end) if len(line) else line_end
    row_of_line = np.searchsorted(rows, line, "right") - 1
    first, last = np.searchsorted(begins, line), np.searchsorted(begins, line_end)
    size = last - first
    keys = run_hashes(byte_values(data), line, content_end, "text") ^ row_salt[row_of_line]
    later = _again(keys)[1] & (size > 0)

    def per_line(marks: np.ndarray) -> np.ndarray:
        sums = _sums(marks[data])
        return sums[line_end] - sums[line]

    marks, letters = per_line(_MARK), per_line(_LETTER)
    # Marked words consist mostly of marks or trail some; those that open with marks are headings and emphasis.
    mark = _sums(_MARK[data])
    mostly = 2 * (mark[ends] - mark[begins]) > chars[ends] - chars[begins]
    marked = _sums(mostly | (_MARK[data[ends - 1]] & ~_MARK[data[begins]]))
    bars = _sums(data == ord("|"))
    stutter = _sums(np.r_[False, words[1:] == words[:-1]][: len(words)])
    found = np.array([m.span() for m in BOILERPLATE.finditer(raw)], np.int64).reshape(-1, 2)
    notice = np.bincount(np.searchsorted(line, found[:, 0], "right") - 1, found[:, 1] - found[:, 0], len(line))
    notice = (notice > 0) & ((size <= NOTICE_WORDS) | (100 * notice > MAX_NOTICE_PERCENT * (content_end - line)))
    fails = (size > 0) & (
        (2 * (marked[last] - marked[first]) > size) & (marks > 3)      # punctuation: a mark at every other word
        | (2 * per_line(_UPPER) > letters) & (size >= 8)               # punctuation: shouted throughout
        | (3 * (bars[line_end] - bars[line]) >= size) & (size >= 6)    # navigation: short items between bars
        | (2 * (stutter[last] - stutter[first]) > size) & (size >= 8)  # boilerplate: the same word over and over
        | notice | later)                                              # boilerplate: notices and repeated lines
    line_chars = word_chars[last] - word_chars[first]
    lost = np.bincount(row_of_line, line_chars * fails, n_rows).astype(np.int64)

    symbols = _sums(_SYMBOL[data])
    out = {"n_words": n_words, "word_chars": word_chars[word[1:]] - word_chars[word[:-1]],
           "n_symbols": symbols[rows[1:]] - symbols[rows[:-1]],
           "n_dup_lines": np.bincount(row_of_line[later], minlength=n_rows),
           "n_repeat_words": repeated[word[1:]] - repeated[word[:-1]]}
    failed = (n_words < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words)
    out["base_failed"] = failed
    out["kept"] = ~failed & (100 * lost <= MAX_LOST_PERCENT * out["word_chars"])
    return out, line, line_end, fails


def _judge(with_text: bool):
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = []
            for _, data, rows in text_blocks(batch):
                out, line, line_end, fails = measure(data, rows)
                columns = {k: pa.array(v if v.dtype == bool else v.astype(np.int64)) for k, v in out.items()}
                if with_text:
                    keep = np.repeat(~fails, line_end - line)
                    left, offsets = data[keep], _sums(keep)[rows]
                    columns["clean_text"] = pa.Array.from_buffers(
                        pa.large_string(), len(rows) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(left)]
                    ).cast(pa.string())
                parts.append(pa.StructArray.from_arrays(list(columns.values()), list(columns)))
            if parts:
                yield pa.concat_arrays(parts)
            else:
                yield pa.array([], pa.struct([(k, pa.int64()) for k in MEASURES]))
    return judge


def judge_documents(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """``docs`` with the measures, base_failed, kept, and the text without failed lines (clean_text).

    Words are runs of characters other than ASCII blanks. n_dup_lines counts
    lines with a word that equal an earlier one, n_repeat_words the words in
    runs of eight that occur twice in the text. Null and blank texts have no
    words and are rejected. Rows are judged by themselves, so repeated ones get
    the same verdict. Input columns named like a result column are replaced.
    """
    fields = {m: "long" for m in MEASURES} | {"base_failed": "boolean", "kept": "boolean"}
    fields |= {"clean_text": "string"} if with_text else {}
    # Marked so that a filter on the verdict isn't pushed below the function, which would then run twice.
    judge = F.arrow_udf(_judge(with_text), ", ".join(f"{k} {v}" for k, v in fields.items())).asNondeterministic()
    docs = docs.drop(*fields)
    return docs.withColumn("_judged", judge("text")).select(*docs.columns, *(f"_judged.{k}" for k in fields))


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Measures and verdict for every document."""
    return judge_documents(read_documents(spark, base).select("doc_id", "text"), with_text=False)\
        .select("doc_id", *MEASURES, "base_failed", "kept")
