"""SentencePiece encoding and decoding of merge-type (BPE) models.

Merging symbols one by one is slow for long words, so the encoder searches for
the merge result directly. The pieces found by merging are the only sequence
in which every two neighbours stay apart when their joint text is merged
again. The search therefore takes the longest piece at each place
(Aho-Corasick finds them all in one pass), checks it against its left
neighbour by re-merging the two, and falls back to a shorter piece or the
previous place when it does not fit. A bit field of places that led nowhere
keeps the search linear.

No piece holds a blank behind another character, so blanks cut a text into
words that are encoded independently; frequent words are remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomhouse.llm.text import Memo, read_documents

BLANK = "▁"
_WORDS = re.compile(f"{BLANK}+[^{BLANK}]*")
_CODECS: dict[bytes, PieceCodec] = {}


class PieceCodec:
    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.end = library.eos_id()
        numbers = range(library.get_piece_size())
        self.bytes = {int(library.id_to_piece(i)[1:-1], 16): i for i in numbers if library.is_byte(i)}
        hidden = {i for i in numbers if library.is_control(i) or library.is_unknown(i) or library.is_unused(i)}
        self.pieces = {library.id_to_piece(i): i for i in numbers if i not in hidden and not library.is_byte(i)}
        self.rank = {piece: -library.get_score(i) for piece, i in self.pieces.items()}
        self.unknown = library.unk_id()
        # What each id, as a decimal number, stands for; high bytes are kept as lone surrogates until they are joined.
        self.shown = {str(i): "" for i in hidden} | {str(self.unknown): " ⁇ "}
        self.shown |= {str(i): piece.replace(BLANK, " ") for piece, i in self.pieces.items()}
        self.shown |= {str(i): bytes([b]).decode("utf-8", "surrogateescape") for b, i in self.bytes.items()}
        if library.encode("a") != library.encode("▁a"[1:]) or library.normalize(" a  b") != f"{BLANK * 2}a{BLANK * 2}b":
            raise ValueError("the model must keep texts as they are and put one blank in front")
        if any(BLANK in piece.lstrip(BLANK) for piece in self.pieces):
            raise ValueError("the model has pieces that reach across words")
        self.finder = ahocorasick.Automaton()
        self.formed = {piece for piece in self.pieces if len(self.merge(piece)) == 1}  # others never come out of merging
        for piece in self.formed:
            self.finder.add_word(piece, len(piece))
        self.finder.make_automaton()
        # Characters that stand side by side in some piece; between others a word can be cut.
        self.joined = {piece[i: i + 2] for piece in self.pieces for i in range(len(piece) - 1)}
        self.apart = Memo(lambda pair: self.merge(pair[0] + pair[1]) == list(pair), 1_000_000)
        self.shorter = Memo(self._shorter)
        self.words = Memo(lambda word: self._encode(BLANK + word), 1_200_000)
        self.tails = Memo(self._encode, 100_000)

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text, by merging the best-ranked neighbours first."""
        parts, never = list(text), float("inf")
        ranks = [self.rank.get(a + b, never) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) != never:
            i = ranks.index(best)
            parts[i: i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = self.rank.get(parts[i - 1] + parts[i], never)
            if i < len(ranks):
                ranks[i] = self.rank.get(parts[i] + parts[i + 1], never)
        return parts

    def _shorter(self, piece: str) -> str:
        """The next shorter piece at the same place; a single character always is one."""
        return next((piece[:n] for n in range(len(piece) - 1, 0, -1) if n == 1 or piece[:n] in self.formed), "")

    def _encode(self, word: str) -> str:
        for i in range(len(word) - 1, 1, -1):
            if word[i - 1: i + 1] not in self.joined:
                return f"{self.words[word[1:i]] if word[0] == BLANK else self.tails[word[:i]]} {self.tails[word[i:]]}" \
                    if len(word) < 256 else " ".join(map(str, self.encode_word(word)))
        return " ".join(map(str, self.encode_word(word)))

    def encode_word(self, word: str) -> list[int]:
        longest = {last - size + 1: size for last, size in self.finder.iter(word)}  # longer pieces come later
        failed = bytearray(len(word) + 1)
        found: list[str] = []
        at = 0
        while at < len(word):
            piece = word[at: at + longest.get(at, 1)]
            while failed[at + len(piece)] or (found and not self.apart[found[-1], piece]):
                piece = self.shorter[piece]
                while not piece:  # nothing fits here: try the place before
                    failed[at] = 1
                    last = found.pop()
                    at -= len(last)
                    piece = self.shorter[last]
            found.append(piece)
            at += len(piece)
        ids = []
        for piece in found:
            if piece in self.pieces:
                ids.append(self.pieces[piece])
            elif self.bytes:
                ids.extend(self.bytes[b] for b in piece.encode())
            else:
                ids.append(self.unknown)
        return ids

    def encode_words(self, text: str) -> list[str]:
        """The ids of each word as decimal numbers, without the end id."""
        if not text:
            return []
        if text[0] != " " and "  " not in text and BLANK not in text:
            return list(map(self.words.__getitem__, text.split(" ")))
        whole = BLANK + text.replace(" ", BLANK)
        return [self.words[word[1:]] for word in _WORDS.findall(whole)]

    def decode(self, ids: str) -> str:
        """The text of decimal ids joined by blanks; the blank in front of the first word is not part of it."""
        text = "".join(map(self.shown.__getitem__, ids.split()))
        try:
            text.encode()
        except UnicodeEncodeError:
            text = text.encode("utf-8", "surrogateescape").decode("utf-8", "replace")
        return text.removeprefix(" ")


def _coder(model):
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _CODECS.get(model.value) or _CODECS.setdefault(model.value, PieceCodec(model.value))
        for batch in batches:
            ids, texts = [], []
            for text in batch:
                ids.append(" ".join([*codec.encode_words(text.as_py() or ""), str(codec.end)]))
                texts.append(codec.decode(ids[-1]))
            yield pa.StructArray.from_arrays([pa.array(ids, pa.string()), pa.array(texts, pa.string())], ["ids", "decoded"])
    return code


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` with ids (decimal piece ids and the end id, joined by blanks) and decoded.

    ``model`` is the path of a merge-type SentencePiece model; the driver reads
    it and sends it to the tasks. Characters without a piece become byte
    pieces. A null text is empty and has the end id only. Every row is coded by
    itself. Input columns named ids or decoded are replaced.
    """
    with open(model, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    code = F.arrow_udf(_coder(shared), "ids string, decoded string")
    docs = docs.drop("ids", "decoded")
    return docs.withColumn("_coded", code("text")).select(*docs.columns, "_coded.ids", "_coded.decoded")


def piece_report(spark: SparkSession, base: str) -> DataFrame:
    """The number of pieces of every document, with digests of its ids and of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = encode_pieces(read_documents(spark, base).select("doc_id", "text"), model)
    blanks = F.length("ids") - F.length(F.translate("ids", " ", ""))
    return coded.select("doc_id", (blanks + 1).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
