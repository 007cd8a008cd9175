"""How text filters act together: what each removes in every order, and its fair share of the total.

A document matters to this question only by the set of filters that it fails.
Counting documents by that set therefore answers everything: the documents that
any coalition of filters removes together are a sum over at most 32 counts. One
filter's step after others is a difference of two coalitions, and its share (the
Shapley value) is the exact solution of a small weighted least-squares problem
whose shares must add up to what all filters remove.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from itertools import permutations
from math import comb
from operator import add

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailkit.llm.common import text_keys
from trailkit.operators.once import with_once

#: Filters in the order of their bits: few words, repeated words, capitals, symbols, copies.
FILTERS = "ABCDE"
COPY_BIT = 1 << FILTERS.index("E")
EVERY = (1 << len(FILTERS)) - 1
COUNTS = ["docs", "good", "toxic"]
STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: Column) -> Column:
    """Bits of the filters A to D that a text fails; it must not be null.

    A: under 100 words. B: fewer than 80 % of the words are distinct. C: over
    10 % of the characters are A-Z. D: it holds one of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    n_words, distinct = F.size(words), F.size(F.array_distinct(words))
    chars = F.char_length(text).cast("long")
    capitals = chars - F.char_length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    fails = [
        n_words < 100,
        distinct.cast("long") * 100 < n_words.cast("long") * 80,
        capitals * 100 > chars * 10,
        text.rlike(r"[#$%&*|]"),
    ]
    return reduce(add, (f.cast("int") * (1 << i) for i, f in enumerate(fails)))


def count_failures(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang"
) -> DataFrame:
    """``part, failed`` with the number of documents, and of those labelled good or toxic, per set of filters.

    Filter E is failed by every copy of a text but the row with the smallest id
    in the whole table. Rows without an id come last, and of rows that repeat id
    and text one counts as the first. Null texts count as empty, null parts as ''.
    A document with several labels is good, or toxic, if any of them says so.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # The text is measured before anything is shuffled; equal texts then meet by their hashes.
    measured = with_once(
        docs.select(
            F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), text.alias("text")
        ),
        facts=F.struct(text_failures(F.col("text")).alias("failed"), *(c.alias(n) for n, c in text_keys(F.col("text")).items())),
    ).select("id", "part", "facts.*")
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    texts = ["text_a", "text_b"]
    groups = (
        measured.join(marks, "id", "left")
        .groupBy(*texts, "part", "failed", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id"))
    )
    # All copies of a text are now a few rows, one for each part and label.
    first = Window.partitionBy(*texts).orderBy(F.col("id").asc_nulls_last(), "part", "good", "toxic")
    firsts = (F.row_number().over(first) == 1).cast("long")
    split = groups.withColumn("firsts", firsts).select(
        "part",
        "good",
        "toxic",
        F.explode(
            F.array(
                F.struct("failed", F.col("firsts").alias("n")),
                F.struct((F.col("failed") + COPY_BIT).alias("failed"), (F.col("n") - F.col("firsts")).alias("n")),
            )
        ).alias("c"),
    )
    return split.groupBy("part", "c.failed").agg(
        F.sum("c.n").alias("docs"),
        F.sum(F.when(F.col("good"), F.col("c.n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("c.n")).otherwise(0)).alias("toxic"),
    )


def removed_by_coalitions(counts: dict[int, int]) -> list[int]:
    """How many documents each coalition of filters removes, from the counts per set of failed filters."""
    return [sum(n for failed, n in counts.items() if failed & coalition) for coalition in range(EVERY + 1)]


def _solve(rows: list[list[Fraction]]) -> list[Fraction]:
    """The solution of linear equations, each given by its factors and its right side."""
    for i in range(len(rows)):
        pivot = next(r for r in range(i, len(rows)) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(len(rows)):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[-1] for row in rows]


def shapley_values(removed: list[int]) -> list[Fraction]:
    """Each filter's exact share of what all remove, from the removals of all coalitions.

    The shares minimise the weighted squared error of their sums against the
    removals of all other coalitions and add up to the removal of all filters. A
    coalition of s of n filters weighs (n - 1) / (comb(n, s) * s * (n - s)).
    """
    n = len(FILTERS)
    # Row and column n belong to the multiplier of the constraint.
    rows = [[Fraction(0)] * (n + 2) for _ in range(n + 1)]
    for coalition in range(1, EVERY):
        members = [i for i in range(n) if coalition >> i & 1]
        weight = Fraction(n - 1, comb(n, len(members)) * len(members) * (n - len(members)))
        for i in members:
            for j in members:
                rows[i][j] += weight
            rows[i][-1] += weight * removed[coalition]
    for i in range(n):
        rows[i][n] = rows[n][i] = Fraction(1)
    rows[n][-1] = Fraction(removed[EVERY])
    return _solve(rows)[:n]


def _steps_of_part(rows: pd.DataFrame) -> pd.DataFrame:
    """All orders of the filters for one part, from its counts per set of failed filters."""
    docs, good, toxic = (removed_by_coalitions(dict(zip(rows.failed, map(int, rows[c])))) for c in COUNTS)
    total = int(rows.docs.sum())
    orders = list(permutations(range(len(FILTERS))))
    shares = [int(v * len(orders)) for v in shapley_values(docs)]
    out = []
    for order in orders:
        name, before = "".join(FILTERS[i] for i in order), 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            gone = docs[after] - docs[before]
            out.append(
                (
                    rows.part.iloc[0], name, step, total - docs[after], gone, docs[1 << i] - gone,
                    docs[EVERY] - docs[EVERY ^ 1 << i], good[after] - good[before], toxic[after] - toxic[before], shares[i],
                )
            )
            before = after
    return pd.DataFrame(out, columns=[c.split()[0] for c in STEPS.split(", ")])


def audit_filters(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang"
) -> DataFrame:
    """What each filter does at each step of all 120 orders, per part of the table.

    ``kept`` is left after the step and ``removed`` went in it; ``redundant``
    documents fail its filter but went earlier; ``unique_fails`` fail no other
    one. ``shapley`` is the filter's removals summed over all orders. A table
    without rows gives none. See :func:`count_failures` for nulls and repeats.
    """
    counts = count_failures(docs, labels, id_col, text_col, part_col)
    return counts.groupBy("part").applyInPandas(_steps_of_part, STEPS)
