"""Ranked search, against scoring every document for every query."""

import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from loomhouse.llm.lexical_search import BallTree, search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_search(docs, queries, top=10):
    bags = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    filled = sum(bool(b) for _, b in bags)
    total = sum(sum(b.values()) for _, b in bags)
    holding = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in queries:
        scores = []
        for i, bag in bags:
            m = 25 + 75 * sum(bag.values()) * filled // max(total, 1)
            score = sum(floor(1000 * log((2 * filled + 2) / (2 * holding[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in TERM.findall((text or "").translate(LOWER)) if bag[t])
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        out += [(item, rank, r[3], -r[0]) for rank, r in enumerate(sorted(scores, key=lambda r: r[:3])[:top], 1)]
    return Counter(out)


@pytest.mark.parametrize("block_terms", [8192, 30])
def test_equals_scoring_everything(spark, make_docs, odd_rows, block_terms):
    random = np.random.default_rng(8)
    words = [f"t{i}" for i in range(60)] + ["É", "ÉA", "x-y", "日本"]
    texts = [" ".join(random.choice(words, random.integers(1, 50))) for _ in range(400)]
    docs = odd_rows + [(100 + i, t) for i, t in enumerate(texts)] + [(9000 - i, texts[0].upper()) for i in range(30)]
    queries = [(1, texts[0]), (2, "T1 t1,t2"), (3, None), (4, "nowhere"), (5, "w5 w5 W7 日本!"), (6, " ".join(texts[1:9])), (None, "t3")]
    got = search_documents(make_docs(docs), spark.createDataFrame(queries, "item_id int, text string"), 10, block_terms)
    assert Counter(map(tuple, got.collect())) == plain_search(docs, queries)


def test_empty_tables(spark, make_docs, odd_rows):
    queries = spark.createDataFrame([(1, "one")], "item_id int, text string")
    assert search_documents(make_docs([]), queries).count() == 0
    assert search_documents(make_docs(odd_rows), queries.limit(0)).count() == 0


def test_bounds_hold_and_exclude_balls():
    """Two groups of documents with terms of their own: a query for one needn't open the other."""
    random = np.random.default_rng(2)
    worth = np.zeros((40, 300), np.int64)
    worth[:20, :150], worth[20:, 150:] = (random.integers(0, 10**9, (20, 150)) for _ in range(2))
    tree, query = BallTree(worth), np.r_[np.ones(20), np.zeros(20)]
    bounds = tree.bounds(query[:, None])[:, 0]
    scores = query @ worth
    for (begin, end), bound in zip(tree.spans, bounds):
        assert scores[tree.order[begin:end]].max() <= bound
    least = np.sort(scores)[-10]
    found = list(tree.search(bounds, np.arange(20), np.ones(20, np.int64), lambda: least))
    assert sorted(s for s, _ in found) == sorted(scores[scores >= least].astype(int))
    assert sum(bound < least for bound, below in zip(bounds, tree.below) if not below) >= 5
