"""Copies, near copies and repeated passages against brute force, on texts made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from trailkit.llm.block_naming import exact_copies
from trailkit.llm.common import drop_rows, stored
from trailkit.llm.near_duplicates import _candidates, _signatures, near_duplicates
from trailkit.llm.repeated_passages import _repeating_pieces, remove_repeats
from trailkit.llm.suffix_order import previous_smaller


def test_exact_copies_with_colliding_keys_and_odd_rows(spark):
    rows = [(1, "abab"), (1, "abab"), (None, "ABAB"), (2, None), (3, ""), (4, "ababa"), (5, "x" * 100), (6, "x" * 99 + "É")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 id", "2 row", "3 kept", "4 text_a", "5 n", "'x' name")

    def weak(block, seed):
        return F.struct(F.pmod(F.xxhash64(F.lit(seed), block), F.lit(2 + 40 * seed)).alias("a"))

    got = exact_copies(docs, block_bytes=2, keys=weak).collect()
    assert sorted((r.group_size, r.keep_id, r.kept) for r in got) == [
        (1, 4, True), (1, 5, True), (1, 6, True), (2, 3, False), (2, 3, True), (3, 1, False), (3, 1, False), (3, 1, True),
    ]
    assert {r.text_sha256 for r in got if r.doc_id == 6} == {hashlib.sha256(("x" * 99 + "É").encode()).hexdigest()}
    kept = drop_rows(docs, exact_copies(docs), once=True)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5, 6]
    assert exact_copies(docs.limit(0)).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = rng.choices(words, k=120)
    texts: list[str | None] = [None, "", "one", "One", "two words", " \n "]
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randint(0, 7)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(rng.choices(words, k=rng.randint(3, 90))) for _ in range(60)] + texts[10:20]
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 3]) for i in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and root[i] != root[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in near_duplicates(docs, shingle=3, percent=85).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)
    }
    assert near_duplicates(docs.limit(0)).count() == 0


def test_texts_that_share_a_footer_are_no_candidates(spark):
    rng = random.Random(9)
    footer = " ".join(f"footer{i}" for i in range(40))
    texts = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(100, 300))) + " " + footer for _ in range(1500)]
    # Among them, a chain of more texts than a posting list is joined for, each like the next.
    chain = [" ".join(f"w{i + j}" for j in range(400)) for i in range(0, 600, 10)]
    docs = spark.createDataFrame(list(enumerate(texts + chain)), "class long, text string")
    signed = docs.mapInPandas(_signatures(5), "class long, n_shingles long, set_key binary, signature array<int>")
    links = _candidates(stored(signed, "signed"), 0.8).collect()
    assert len([1 for r in links if min(r.a, r.b) < 1500]) < 30
    assert {r.component_id for r in near_duplicates(docs.withColumnRenamed("class", "doc_id")).collect()} == {*range(1501)}


@pytest.mark.parametrize("keep_first,most_pieces", [(False, 2000), (True, 2000), (False, 3)])
def test_repeats_equal_brute_force(spark, keep_first, most_pieces):
    rng, length = random.Random(3), 40
    parts = ["".join(rng.choices("abcdé \n", k=60)) for _ in range(12)]
    texts = ["".join(rng.choice(parts)[: rng.randint(5, 60)] for _ in range(rng.randint(0, 8))) for _ in range(80)]
    texts = [t.encode() for t in [*texts, "a" * 1500, "xyz" * 200, texts[3], "", "a" * 39]]
    seen: dict[bytes, int] = {}
    for text in texts:
        for i in range(len(text) - length + 1):
            seen[text[i : i + length]] = seen.get(text[i : i + length], 0) + 1
    docs = spark.createDataFrame([(i, t.decode()) for i, t in enumerate(texts)] + [(99, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in remove_repeats(docs, length, keep_first, most_pieces=most_pieces).collect()}
    before: set[bytes] = set()
    for n, text in enumerate(texts):
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            own = text[i : i + length]
            if own in before if keep_first else seen[own] > 1:
                gone[i : i + length] = b"\1" * length
            before.add(own)
        assert bytes(got[n].kept) == bytes(c for c, g in zip(text, gone) if not g)
    assert got[99].n_bytes == 0
    assert remove_repeats(docs.limit(0)).count() == 0


def test_a_passage_shared_by_many_texts_crowds_no_key(spark):
    rng = random.Random(8)
    own = ["".join(rng.choices("abcdefgh", k=60)) for _ in range(121)]
    texts = [(i, 0, 0, (own[2 * i] + own[120] + own[2 * i + 1]).encode()) for i in range(60)]
    filed = _repeating_pieces(spark.createDataFrame(texts, "id long, a long, b long, text binary"), 40, 5)
    assert filed.groupBy("id").count().count() == 60
    different = filed.select("key", "print", "n").distinct().groupBy("key").count()
    assert different.agg(F.max("count")).first()[0] <= 5


def test_previous_smaller():
    import numpy as np

    values = np.random.default_rng(1).permutation(300)
    want = [max((j for j in range(i) if values[j] < values[i]), default=-1) for i in range(300)]
    assert previous_smaller(values).tolist() == want
