"""Token counts, codec and packing, against the tokenizer libraries."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from loomhouse.llm.packing import ByteEncoder, packed_documents, plan_patterns
from loomhouse.llm.piece_codec import PieceCodec, encode_pieces
from loomhouse.llm.token_counts import TokenCounter, count_tokens

PARTS = ["a", "B", "é", "日本", " ", "  ", "\n", "\t", "\x00", "\x1c", "1", "'s", "<|endoftext|>", "</s>", "<0x0A>", "▁", ",",
         "thing", "xyzxyz", " ", "🙂", "---", " ", " ", " ", "ing"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts(count, seed=1):
    draw = random.Random(seed)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, 60))) for _ in range(count)]


@pytest.mark.parametrize("chunk", [40, 1000])
def test_chunked_counts(chunk):
    with open(path("word_bpe_49k.json"), encoding="utf-8") as file:
        counter = TokenCounter(file.read(), chunk, 4)
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    for text in [*texts(400), "x" * 3000]:
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_codec_equals_library():
    with open(path("piece_bpe_32k.model"), "rb") as file:
        codec = PieceCodec(file.read())
    library = sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    for text in [*texts(1500), "ab" * 2000 + " " * 50]:
        ids = " ".join(codec.encode_words(text))
        assert ids == " ".join(map(str, library.encode(text)))
        assert codec.decode(ids) == library.decode(library.encode(text))


def test_byte_ids_equal_library():
    with open(path("byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = ByteEncoder(file.read())
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    for text in texts(1500):
        assert np.frombuffer(encoder.encode(text), np.uint32).tolist() == library.encode(text, add_special_tokens=False).ids


def test_patterns_place_every_piece():
    sizes, counts = np.array([1, 3, 7, 11, 16]), np.array([5, 40, 31, 12, 9])
    patterns, times = plan_patterns(sizes, counts, 16)
    assert (times @ patterns == counts).all() and (patterns @ sizes <= 16).all()


def test_packed_pieces_restore_documents(make_docs, odd_rows):
    rows = [(i or 0, t) for i, t in odd_rows if i != 6] + [(20, "word " * 5000)]
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    found, sequences = defaultdict(list), defaultdict(list)
    for r in packed_documents(make_docs(rows), path("byte_bpe_50k.json")).collect():
        found[r.doc_id] += [(r.start, np.frombuffer(bytes(r.ids), np.uint32).tolist())]
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in rows:
        assert sum((ids for _, ids in sorted(found[i])), []) == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    for pieces in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(pieces)])]
        assert [at for at, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 2048


def test_odd_rows(make_docs, odd_rows):
    for rows in ([], odd_rows):
        assert count_tokens(make_docs(rows), path("word_bpe_49k.json")).count() == len(rows)
        assert encode_pieces(make_docs(rows), path("piece_bpe_32k.model")).count() == len(rows)
        assert (packed_documents(make_docs(rows), path("byte_bpe_50k.json")).count() > 0) == bool(rows)
