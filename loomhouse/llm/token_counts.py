"""Counts tokens of whole texts, with bounded memory for huge ones.

Huge texts are encoded in overlapping chunks with token offsets. Two
neighbouring chunks are spliced where both encodings start a token at the same
character and a blank stands before it: the tokenizers meant here drop blanks
and never join what they separate, so the text may be cut there without
changing a token. Where an overlap holds no such place it is widened, if need
be to the end of the text.

Other texts are encoded word by word, and the counts of frequent words are
remembered, for the same reason.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loomhouse.llm.text import BLANKS, Memo, read_documents

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 8
LIMIT = 2048
_BLANKS = frozenset(BLANKS.decode())
_COUNTERS: dict[str, TokenCounter] = {}


class TokenCounter:
    def __init__(self, definition: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.tokenizer, self.chunk, self.overlap = Tokenizer.from_str(definition), chunk, overlap
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self._ids(" a \n b ") != self._ids("a") + self._ids("b"):
            raise ValueError("the tokenizer must split at white space and drop it")
        self.words = Memo(lambda word: len(self._ids(word.decode())), 1_500_000)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def count(self, text: str) -> int:
        if len(text) > self.chunk + self.overlap:
            return self.count_chunks(text)
        return sum(map(self.words.__getitem__, text.encode().split()))

    def _starts(self, text: str, begin: int, end: int) -> list[int]:
        encoded = self.tokenizer.encode(text[begin:end], add_special_tokens=False)
        return [begin + a for a, _ in encoded.offsets]

    def count_chunks(self, text: str) -> int:
        """The number of tokens of ``text``, from overlapping chunks."""
        total, begin, end = 0, 0, self.chunk + self.overlap
        starts = self._starts(text, begin, end)
        while end < len(text):
            overlap = self.overlap
            while True:
                follow = max(end - overlap, begin)
                after = min(follow + self.chunk + overlap, len(text))
                following = self._starts(text, follow, after)
                known = set(following)
                common = next((s for s in starts if s > follow and s in known and text[s - 1] in _BLANKS), None)
                if common is not None:
                    break
                # No safe place: let the first chunk reach further, and look back as far.
                overlap *= 2
                end = min(end + overlap, len(text))
                starts = self._starts(text, begin, end)
                if end == len(text):
                    return total + len(starts)
            total += sum(s < common for s in starts)
            starts = [s for s in following if s >= common]
            begin, end = common, after
        return total + len(starts)


def _counts(definition):
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        text = definition.value
        counter = _COUNTERS.get(text) or _COUNTERS.setdefault(text, TokenCounter(text))
        for batch in batches:
            yield pa.array([counter.count(t.as_py() or "") for t in batch], pa.int64())
    return count


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = LIMIT) -> DataFrame:
    """``docs`` with n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    ``tokenizer`` is the path of a tokenizer definition (.json); the driver
    reads it and sends it to the tasks. No begin, end or other tokens are
    added; special tokens written out in a text count as the definition says.
    Null and blank texts have no tokens. Every row is counted by itself. Input
    columns named like a result column are replaced.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    count = F.arrow_udf(_counts(definition), "long")
    return (docs.drop("n_bytes", "n_tokens", "over_limit")
            .withColumns({"n_bytes": F.octet_length(F.coalesce("text", F.lit(""))).cast("long"), "n_tokens": count("text")})
            .withColumn("over_limit", F.col("n_tokens") > limit))


def token_count_report(spark: SparkSession, base: str) -> DataFrame:
    """The length of every document in bytes and tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_documents(spark, base).select("doc_id", "text"), tokenizer)\
        .select("doc_id", "n_bytes", "n_tokens", "over_limit")
