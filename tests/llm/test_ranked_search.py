"""Ranked search against scoring every document for every item; texts are made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np

from trailkit.llm import ranked_search
from trailkit.llm.ranked_search import DocumentTrie, Query, rank_documents


def terms_of(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda c: c.group().lower(), t) for t in found]


def brute_force(docs, items, most):
    counts = [(i, Counter(terms_of(t))) for i, t in docs]
    n_docs = sum(bool(c) for _, c in counts)
    n_terms = sum(c.total() for _, c in counts)
    having = Counter(t for _, c in counts for t in c)
    out = set()
    for item in {i for i, _ in items}:
        terms = {t for i, text in items if i == item for t in terms_of(text)}
        scores = []
        for doc, c in counts:
            m = 50 + 50 * c.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in terms
                if c[t]
            )
            scores.append((-score, math.inf if doc is None else doc, doc))
        for rank, (score, _, doc) in enumerate(sorted(scores, key=lambda s: s[:2])[:most], 1):
            if score < 0:
                out.add((item, rank, doc, -score))
    return out


def made_up_texts(rng, n):
    words = ["The", "of", "and", "été", "x1", *(f"w{i}" for i in range(60))]
    weights = [1 / (i + 1) for i in range(len(words))]
    return [", ".join(rng.choices(words, weights, k=rng.choice([0, 1, 5, 30, 200]))) for _ in range(n)]


def test_ranks_equal_scoring_everything(spark, monkeypatch):
    rng = random.Random(1)
    docs = list(enumerate(made_up_texts(rng, 700)))
    docs += [(1000 + i, docs[i][1]) for i in range(60)] + [(None, "w5 w6 w7"), (5000, None), (5001, "the w59 " * 30_000)]
    items = list(enumerate(made_up_texts(rng, 25))) + [(3, "w50 w51"), (None, "W7 été"), (90, None), (91, "nowhere"), (92, "")]
    left = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 n", "2 id", "3 score").repartition(3)
    right = spark.createDataFrame(items, "item_id int, text string").selectExpr("*", "1 number", "'x' pass")
    want = brute_force(docs, items, 10)
    assert {tuple(r) for r in rank_documents(left, right, most=10).collect()} == want
    # Several passes over the items, and several groups of terms within a pass.
    monkeypatch.setattr(ranked_search, "TERM_BYTES", 3000)
    monkeypatch.setattr(ranked_search, "TRIE_TERMS", 20)
    assert {tuple(r) for r in rank_documents(left, right, most=10).collect()} == want
    assert rank_documents(left.limit(0), right).count() == 0
    assert rank_documents(left, right.limit(0)).count() == 0


def test_trie_leaves_out_subtrees_and_finds_the_best():
    rng = np.random.default_rng(2)
    # Documents 0, 0-1, 0-1-2 and so on make a path as deep as there are terms.
    counts = np.tril(np.ones((1500, 1500), np.int32)) * rng.integers(1, 9, (1500, 1500), np.int32)
    lengths, ids = rng.integers(60, 900, 1500), np.arange(1500) * 7
    trie = DocumentTrie(ids, lengths, counts)
    query = Query(0, np.array([3, 700, 1400]), np.array([20, 900, 5000]))
    scores = ranked_search.term_score(counts[:, query.terms], lengths, query.weights).sum(axis=1)
    assert trie.search(query, [], 20) == sorted(zip(scores.tolist(), (-ids).tolist()), reverse=True)[:20]
    assert sum(not c for c in trie.children) > 10
