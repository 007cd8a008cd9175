"""Test passages found in training texts through a positional inverted index.

The index holds the postings (text, position) of the terms that are rarest in
some window of the test items, each with its neighbouring words. Every window
starts from the list of its rarest term: shifting a posting by the term's offset
gives the only place where the window can start, and the neighbours tell at once
whether the other terms stand at their offsets too, or at least close by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailkit.llm.common import ascii_lower, broadcast_if_small, stored, text_keys

#: Everything of ASCII but digits and letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words after lower-casing A-Z; null has none."""
    return F.array_remove(F.split(F.coalesce(ascii_lower(text), F.lit("")), SEPARATORS), "")


def _text_key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """Tells rows apart that repeat an id; equal rows share their hits."""
    return F.struct(
        F.col(id_col).cast("string").alias("id"),
        *(c.alias(n) for n, c in text_keys(F.col(text_col)).items()),
    )


def test_windows(tests: DataFrame, item_col: str, text_col: str, window: int) -> DataFrame:
    """``item, terms``: all runs of ``window`` words of each item, or all its words if fewer."""
    items = tests.select(F.col(item_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return items.where(F.size("words") > 0).select(
        "item", F.explode(F.transform(starts, lambda i: F.slice("words", i, window))).alias("terms")
    )


def find_windows(docs: DataFrame, windows: DataFrame, window: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where the ``terms`` of ``windows`` stand in ``docs``.

    Returns ``key, terms, start, exact``: ``start`` counts words from 0. Exact
    matches have all terms in order, side by side; the others have them all
    within ``window - 1`` words of the rarest one.
    """
    terms = stored(windows.select("terms").distinct(), "test-windows")
    vocabulary = broadcast_if_small(stored(terms.select(F.explode("terms").alias("term")).distinct(), "test-terms"))
    texts = docs.select(_text_key(docs, id_col, text_col).alias("key"), words_of(F.col(text_col)).alias("words"))
    counts = texts.select(F.explode("words").alias("term")).join(vocabulary, "term").groupBy("term").count()
    each = terms.select("terms", F.posexplode("terms").alias("offset", "term")).join(stored(counts, "term-counts"), "term")
    # A term that no text has leaves its window without a full set of counts, and thus without a match.
    rarest = each.groupBy("terms").agg(
        F.count(F.lit(1)).alias("found"), F.min(F.struct("count", "term", "offset")).alias("rarest")
    )
    rarest = rarest.where(F.col("found") == F.size("terms")).select("terms", "rarest.term", "rarest.offset")
    rarest = stored(rarest, "rarest-terms")

    index_terms = broadcast_if_small(stored(rarest.select("term").distinct(), "index-terms"))
    postings = texts.select("key", "words", F.posexplode("words").alias("pos", "term")).join(index_terms, "term")
    first = F.greatest(F.col("pos") - (window - 1), F.lit(0))
    postings = postings.select(
        "term", "key", "pos", first.alias("first"), F.slice("words", first + 1, F.col("pos") - first + window).alias("near")
    )
    postings = stored(postings, "postings")

    start = F.col("pos") - F.col("offset")
    at = start - F.col("first")
    exact = (at >= 0) & (F.slice("near", F.greatest(at, F.lit(0)) + 1, F.size("terms")) == F.col("terms"))
    matches = postings.join(broadcast_if_small(rarest), "term").withColumn("exact", exact)
    matches = matches.where(F.col("exact") | (F.size(F.array_except("terms", "near")) == 0))
    return matches.select("key", "terms", start.alias("start"), "exact").distinct()


def contamination(
    docs: DataFrame,
    tests: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
) -> DataFrame:
    """Every row with its share of test passages.

    Returns ``id_col, n_words, n_hit, items, n_near, text_a, text_b``: the words inside any exact
    match of a window, the items (as text, sorted) such windows come from, and the
    number of windows whose terms stand close together without matching. Texts
    and tests may be null, empty or repeated; items without an id count as hits
    but are not listed.
    """
    windows = stored(test_windows(tests, item_col, text_col, window), "item-windows")
    matches = stored(find_windows(docs, windows, window, id_col, text_col), "matches")
    exact = matches.where("exact")
    # Words covered by overlapping windows count once.
    end = F.col("start") + F.size("terms")
    before = Window.partitionBy("key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = exact.select("key", "start", end.alias("end")).distinct()
    seen = F.greatest(F.col("start"), F.coalesce(F.max("end").over(before), F.lit(0)))
    hits = spans.select("key", F.greatest(F.col("end") - seen, F.lit(0)).alias("n")).groupBy("key").agg(F.sum("n").alias("n_hit"))
    items = (
        exact.select("key", "terms")
        .distinct()
        .join(windows, "terms")
        .groupBy("key")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    near = matches.where(~F.col("exact")).groupBy("key").agg(F.count(F.lit(1)).alias("n_near"))
    found = stored(hits.join(items, "key", "full").join(near, "key", "full"), "contaminated")
    # Fields are compared one by one, as a null id equals itself here.
    found = found.select(F.col("key.id").alias("_id"), F.col("key.text_a").alias("_a"), F.col("key.text_b").alias("_b"), "n_hit", "items", "n_near")
    rows = docs.select(id_col, _text_key(docs, id_col, text_col).alias("key"), F.size(words_of(F.col(text_col))).cast("long").alias("n_words"))
    same = F.col("key.id").eqNullSafe(F.col("_id")) & (F.col("key.text_a") == F.col("_a")) & (F.col("key.text_b") == F.col("_b"))
    return rows.join(found, same, "left").select(
        id_col,
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        "key.text_a",
        "key.text_b",
    )
