"""Contamination, personal data, URL rules and quality; all texts are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from trailkit.llm import queries, url_rules
from trailkit.llm.personal_data import _best_apart, find_personal_data, written_spans
from trailkit.llm.phrase_index import contamination
from trailkit.llm.quality_classifier import score_quality
from trailkit.llm.url_rules import cascade, is_in_any, is_listed, judge_urls, split_cascades


def test_contamination_with_short_items_and_odd_rows(spark):
    passage = "a b c d e f g h i j k l"
    tests = spark.createDataFrame([(1, passage), (2, "Short item"), (3, None), (4, "..."), (2, "short ITEM")], "item_id long, text string")
    texts = [(1, f"x {passage} y"), (1, f"x {passage} y"), (None, "a short, item"), (2, None), (3, "b a c d e f g h i j z"), (4, "a b c d e f g h i")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_words, r.n_hit, r["items"], r.n_near > 0) for r in contamination(docs, tests).collect()), key=str)
    assert got == sorted(
        [(1, 14, 12, ["1"], False), (1, 14, 12, ["1"], False), (None, 3, 2, ["2"], False), (2, 0, 0, [], False), (3, 11, 0, [], True), (4, 9, 0, [], False)],
        key=str,
    )
    assert contamination(docs, tests.limit(0)).where("n_hit > 0").count() == 0
    assert contamination(docs.limit(0), tests).count() == 0


# Addresses and numbers below belong to nobody.
PERSONAL = {
    "a@b.c_d@e.f 1.2.3.4.5.6.7.8 300.1.1.1": "email:0:5,email:5:11,ip:12:19,ip:20:27",
    "é😀 +1 (555) 555-5555": "phone:3:20",
    "4111 1111 1111 1111 x 4111 1111 1111 1112": "card:0:19",
    "9" * 20000: "",
    "a." * 20000 + "@b.c": "email:0:40004",
    "": "",
}


def test_personal_data_of_checked_shape(spark):
    docs = spark.createDataFrame([*((i, t) for i, t in enumerate(PERSONAL)), (99, None)], "doc_id long, text string")
    got = {r.doc_id: r.s for r in find_personal_data(docs).withColumn("s", written_spans(F.col("base"))).collect()}
    assert got == {**dict(enumerate(PERSONAL.values())), 99: ""}


def test_personal_data_learned_from_context(spark):
    texts = [f"please call me at +1 (555) 555-{1000 + i} now" for i in range(40)]
    texts += ["please call me at 555-2000 now", "part no 555-2000-1 now"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.s for r in find_personal_data(docs).withColumn("s", written_spans(F.col("spans"))).collect()}
    assert (got[40], got[41]) == ("phone:18:26", "")


def test_unseen_items_do_not_speak_against_their_context(spark):
    texts = [f"call me at 555-{2000 + i} now" for i in range(30)] + ["a room for 555-3000 now"]
    texts += [f"call me at +1 (555) 555-{1000 + i} now" for i in range(60)]
    texts += [f"a room for +1 (555) 556-{1000 + i} now" for i in range(60)] + ["a room for two now"] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.s for r in find_personal_data(docs).withColumn("s", written_spans(F.col("spans"))).collect()}
    assert [got[i] for i in range(31)] == ["phone:11:19"] * 30 + [""]


def test_words_after_an_item_confirm_it_too(spark):
    # Every text starts with its item or another word, so that only what follows can tell.
    texts = [f"+1 (555) 555-{1000 + i} is my number" for i in range(40)] + ["555-2000 is my number", "555-2000 is a part"]
    texts += [f"w{i} is a part" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.s for r in find_personal_data(docs).withColumn("s", written_spans(F.col("spans"))).collect()}
    assert (got[40], got[41]) == ("phone:0:8", "")


def test_masked_card_that_also_looks_like_a_phone_number(spark):
    def luhn(digits: str) -> bool:
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    # Made-up numbers that pass the check.
    cards = [f"4111 1111 1111 {n}" for n in range(1000, 1400) if luhn(f"411111111111{n}")]
    texts = ["my card is 4111 1111 1111 XXXX", *(f"my card is {c} now" for c in cards)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.s for r in find_personal_data(docs).withColumn("s", written_spans(F.col("spans"))).collect()}
    assert len(cards) == 40 and got[0] == "card:11:30"


def test_best_of_overlapping_items_stays(spark):
    rows = [(1, "phone", 0, 14, 0.95), (1, "card", 0, 19, 0.95), (1, "phone", 15, 25, 0.9), (1, "ip", 20, 30, 0.91), (2, "card", 0, 19, 0.9), (2, "phone", 0, 14, 1.0)]
    found = spark.createDataFrame(rows, "row long, kind string, start long, end long, score double")
    assert sorted(map(tuple, _best_apart(found).collect())) == [(1, "card", 0, 19), (1, "ip", 20, 30), (2, "phone", 0, 14)]


def test_cascade_is_exact_although_its_filters_are_not(spark):
    universe = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    listed = universe.where("key % 7 = 0")
    filters = cascade(listed, universe, rate=0.3)
    assert len(filters) > 2
    wrong = universe.where(is_listed(filters, F.col("key")) != (F.col("key") % 7 == 0))
    assert wrong.count() == 0


def test_many_keys_are_divided_among_cascades(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "MAX_BITS", 1 << 12)
    universe = spark.range(5000).select(F.col("id").cast("string").alias("key"))
    found = split_cascades(universe.where("key % 5 = 0"), universe, 5000, rate=0.1)
    assert len(found) > 1
    assert universe.where(is_in_any(found, F.col("key")) != (F.col("key") % 5 == 0)).count() == 0


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame([("net/", "block"), ("a.net/en/", "allow"), (None, "block")], "rule string, verdict string")
    urls = ["http://A.net/en/x?q", "http://b.a.net/en/", "http://a.net/de", "http://xa.net/en/", "http://a.net", "net/", None, "x://net.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit("clash"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {
        0: ("a.net", "/en/x", "a.net/en/", "allow"),
        1: ("b.a.net", "/en/", "a.net/en/", "allow"),
        2: ("a.net", "/de", "net/", "block"),
        3: ("xa.net", "/en/", "net/", "block"),
        4: ("a.net", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("net.org", "/", None, "allow"),
    }


def test_quality_on_held_out_labels(spark):
    folder = os.path.join(data_root(), "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scores = queries.quality_scores(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert (scores.predicted == scores.quality).mean() > 0.97
    good, bad = scores.score[scores.quality == 1], scores.score[scores.quality == 0]
    assert sum((good > b).sum() for b in bad) / (len(good) * len(bad)) > 0.98


@pytest.mark.parametrize("known,score", [([], 1.0), ([1], 1.0), ([0], 0.0)])
def test_quality_without_both_classes(spark, known, score):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, q) for q in known], "doc_id long, quality int")
    assert {r.score for r in score_quality(docs, labels).collect()} == {score}
