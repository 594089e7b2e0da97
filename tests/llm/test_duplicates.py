"""Duplicate passages and similar documents, against plain counting over all pairs and positions."""

import re
from collections import Counter

import numpy as np
import pytest

from loomhouse.llm.jaccard_join import keep_one_of_each, linked_sets, similar_documents
from loomhouse.llm.phrase_dedup import Entries, parse_greedily, remove_repeated_phrases
from loomhouse.llm.suffix_dedup import remove_repeated_bytes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def repeated(texts, length):
    """Positions of each text covered by a run of ``length`` units that starts twice."""
    seen = Counter(tuple(t[i: i + length]) for t in texts for i in range(len(t) - length + 1))
    return [{j for i in range(len(t) - length + 1) if seen[tuple(t[i: i + length])] > 1 for j in range(i, i + length)} for t in texts]


@pytest.mark.parametrize("length", [35, 5])
def test_repeated_phrases(make_docs, odd_rows, length):
    words = [WORD.findall(t or "") for _, t in odd_rows]
    want = Counter((i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
                   for (i, _), w, gone in zip(odd_rows, words, repeated(words, length)))
    got = remove_repeated_phrases(make_docs(odd_rows), length).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, " ".join(WORD.findall(r.kept_text))) for r in got) == want


def test_factors_are_as_long_as_the_texts_agree():
    texts = [[1, 2, 3, 4, 5, 9], [7, 2, 3, 4, 8], [4, 5, 9, 2, 3], [6, 6, 6]]
    phrase = np.concatenate(texts)
    entries = Entries(np.zeros(len(phrase), int), phrase, np.concatenate([np.arange(len(t)) for t in texts]),
                      np.repeat(np.arange(4), [len(t) for t in texts]), np.zeros(len(phrase), bool))
    factors, _, copied = parse_greedily(entries)
    assert factors == [(1, 2), (3, 3), (7, 3), (11, 3), (14, 2), (16, 1), (17, 2)]
    assert sorted(i for at, size in factors for i in range(at, at + size)) == np.flatnonzero(copied).tolist()


@pytest.mark.parametrize("length", [200, 21])
def test_repeated_bytes(make_docs, odd_rows, length):
    raw = [(t or "").encode() for _, t in odd_rows]
    want = Counter((i, len(b), len(gone), sum(j - 1 not in gone for j in gone), bytes(x for j, x in enumerate(b) if j not in gone))
                   for (i, _), b, gone in zip(odd_rows, raw, repeated(raw, length)))
    got = remove_repeated_bytes(make_docs(odd_rows), length).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == want


def test_similar_documents(make_docs, odd_rows):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(make_docs(odd_rows), 4, 85).collect()}
    assert [got[i] for i in (1, 2, 3)] == [(0, 1), (0, 2), (0, 3)]
    assert got[4] == (1, 4) and got[12] == (1, 4)      # equal but for capitals
    assert got[5] == got[6] == (157, 5) and got[7] == (157, 5)
    assert {got[i][1] for i in (8, 9, 10)} == {8} and got[11] == (37, 11)
    assert got[None] == (1, None)


def test_one_of_each_stays(make_docs, odd_rows):
    kept = keep_one_of_each(make_docs(odd_rows), 4, 85)
    assert kept.columns == ["doc_id", "text", "kept", "spans"]
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 8, 11, 13, 14]


def test_links_equal_all_pairs():
    random = np.random.default_rng(4)
    base = [random.choice(2**40, 60, replace=False) for _ in range(12)]
    sets = [np.unique(np.r_[random.choice(b, 60 - d, replace=False), random.choice(2**40, d)]).astype(np.uint64)
            for b in base for d in random.integers(0, 9, 15)]
    root = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            both = len(np.intersect1d(sets[i], sets[j]))
            if 100 * both >= 85 * (len(sets[i]) + len(sets[j]) - both) and root[i] != root[j]:
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    assert linked_sets(sets, 85).tolist() == root


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_components_equal_all_pairs(make_docs, words, percent):
    """Near copies at every distance around the threshold, and one passage that all texts share."""
    random = np.random.default_rng(words)
    passage, texts = [f"p{i}" for i in range(40)], []
    for size in (6, 12, 30, 90, 300, 700):
        base = [f"{size}-{i}" for i in range(size)]
        for edits in range(0, 1 + size // 20, 1 + size // 300):
            text = list(base)
            for at in random.integers(0, size, edits):
                text[at] = f"e{random.integers(10**9)}"
            texts.append(text[: size - random.integers(0, 1 + size // 12)] + passage)
    shingles = [{tuple(t[i: i + words]) for i in range(len(t) - words + 1)} for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(shingles[i] & shingles[j]) >= percent * len(shingles[i] | shingles[j]):
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    got = similar_documents(make_docs([(i, " ".join(t)) for i, t in enumerate(texts)]), words, percent)
    assert {r.doc_id: r.component_id for r in got.collect()} == dict(enumerate(root))
    assert 6 < len(set(root)) < len(texts)


def test_empty_table(make_docs):
    docs = make_docs([])
    for frame in (remove_repeated_phrases(docs), remove_repeated_bytes(docs), similar_documents(docs), keep_one_of_each(docs)):
        assert frame.count() == 0
