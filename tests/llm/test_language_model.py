"""Language-model scores, against counts and probabilities from plain dictionaries."""

import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest

from loomhouse.llm.language_model import learn_weights, pack, score_texts, unpack

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokens(text):
    return [*WORD.findall((text or "").translate(LOWER)), None]


def fold(doc_id):
    return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % 7


@pytest.fixture(scope="module")
def corpus(odd_rows):
    """Made-up texts in which each word tells which ones may follow."""
    random, rows = np.random.default_rng(6), []
    for doc_id in range(100, 500):
        word, text = random.integers(0, 90), []
        for _ in range(random.integers(0, 60)):
            word = (7 * word + random.integers(0, 3)) % 90
            text.append(f"W{word}")
        rows.append((doc_id, " ".join(text)))
    return odd_rows + rows


@pytest.mark.parametrize("sizes", [(4 << 20, 16 << 20), (2000, 3000)])
def test_counts_and_base_scores(make_docs, corpus, sizes):
    counts = Counter(t for i, text in corpus if fold(i) != 2 for t in tokens(text))
    total = sum(counts.values())
    want = sorted((repr(i), fold(i) == 2, len(t), sum(counts[x] > 0 for x in t), total,
                   round(sum(log10((counts[x] + 1) / (total + len(counts) + 1)) for x in t), 6))
                  for i, text in corpus for t in [tokens(text)])
    got = score_texts(make_docs(corpus), *sizes).collect()
    assert sorted((repr(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    # The word before tells much here: unseen texts must be far likelier than by single words.
    unseen = [r for r in got if r.held_out and r.doc_id and r.doc_id >= 100]
    assert sum(r.score for r in unseen) > 0.5 * sum(r.base_score for r in unseen)


def test_the_word_before_counts(make_docs):
    held_out = [i for i in range(500) if fold(i) == 2]
    training = [(i, f"a b{i % 5} c") for i in range(200) if fold(i) != 2]
    asked = list(zip(held_out, ["a b1 c", "a c c", "a unknown c", "a", "A"]))
    after = [r.score for r in sorted(score_texts(make_docs(training + asked)).collect(), key=lambda r: r.doc_id) if r.held_out]
    assert after[0] > after[1] > after[2] and after[3] == after[4]


def test_weights_follow_what_was_held_out():
    cells = np.array([(1 << 20) + (1 << 10) + 21, (5 << 20) + (41 << 10) + 9])
    weights = learn_weights(cells, np.array([5000, 5000]), 10**6)
    assert np.allclose(weights.sum(axis=1), 1) and (weights > 0).all()
    assert weights[1][0] > 0.9 and weights[5][1] > 0.9


def test_empty_table_and_no_training(make_docs):
    assert score_texts(make_docs([])).count() == 0
    only = next(i for i in range(100) if fold(i) == 2)
    row = score_texts(make_docs([(only, "two words")])).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)
    assert np.isfinite(row.score)


def test_packed_numbers_come_back():
    for values in (np.zeros(0, np.uint64), np.array([0, 1, 2**64 - 1, 77], np.uint64)):
        assert (unpack(pack(values), len(values)) == values).all()
