"""The documents that answer a query best, found in tries of documents that share terms.

Only the terms of the queries matter. Each document is the list of those that it
holds, the most frequent first, so documents of one kind share a path in a trie.
A subtree knows how often each term occurs at most in one of its documents and
how short the shortest is, which bounds every score inside it. A query walks the
trie depth first, the most promising branch first, and leaves out each subtree
that cannot beat the answers it already has.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailkit.llm.common import ascii_lower, stored

#: Everything of ASCII but digits and letters separates terms.
_TERMS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Documents of one trie, and of a subtree that is not divided further.
TRIE_DOCS = 4096
LEAF_DOCS = 64
#: Different terms of the queries that share a trie.
TRIE_TERMS = 4096
#: Bytes of query terms that are sent to the tasks at once; more queries take further passes.
TERM_BYTES = 32_000_000
_LAST_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Query:
    """A query's number and the weights of its terms, which are numbered from the most frequent one."""

    number: int
    terms: np.ndarray
    weights: np.ndarray


def term_score(counts: np.ndarray, lengths: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Whole-number scores by document and term; they grow with the count and fall with the length."""
    counts = counts.astype(np.int64)
    return weights * (1_000_000_000 * counts // (1000 * counts + 20 * lengths[:, None]))


class DocumentTrie:
    """Documents sorted along the paths of a trie, with bounds for every subtree.

    ``counts`` has a row per document and a column per term, ``lengths`` the
    documents' relative lengths. Small neighbouring branches form one leaf.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, counts: np.ndarray):
        paths = [np.flatnonzero(row).astype(">u2").tobytes() for row in counts]
        order = sorted(range(len(ids)), key=paths.__getitem__)
        self.paths = [paths[i] for i in order]
        self.ids, self.lengths, self.counts = ids[order], lengths[order], counts[order]
        self.spans, self.children = [(0, len(ids))], [[]]
        open_nodes = [0]
        while open_nodes:
            node = open_nodes.pop()
            for span in self._branches(*self.spans[node]):
                open_nodes.append(len(self.spans))
                self.children[node].append(len(self.spans))
                self.spans.append(span)
                self.children.append([])
        self.most = np.array([self.counts[a:b].max(axis=0) for a, b in self.spans])
        self.shortest = np.array([self.lengths[a:b].min() for a, b in self.spans])

    def _branches(self, lo: int, hi: int) -> Iterator[tuple[int, int]]:
        """The subtrees of documents lo to hi, none if they are few or all alike."""
        first, last = self.paths[lo], self.paths[hi - 1]
        if hi - lo <= LEAF_DOCS or first == last:
            return
        # The first and last of sorted paths part where all of them do.
        depth = next((i for i in range(0, len(first), 2) if first[i : i + 2] != last[i : i + 2]), len(first))
        while lo < hi:
            end = self._branch_end(lo, hi, depth)
            while end < hi and (more := self._branch_end(end, hi, depth)) - lo <= LEAF_DOCS:
                end = more
            yield lo, end
            lo = end

    def _branch_end(self, lo: int, hi: int, depth: int) -> int:
        """Where the documents end that go on with the same term as document ``lo``."""
        term = self.paths[lo][depth : depth + 2]
        while lo < hi:
            middle = (lo + hi) // 2
            if self.paths[middle][depth : depth + 2] == term:
                lo = middle + 1
            else:
                hi = middle
        return lo

    def search(self, query: Query, best: list[tuple[int, int]], most: int) -> list[tuple[int, int]]:
        """``best`` with this trie's documents added: up to ``most`` pairs of score and minus id, highest first."""
        bounds = term_score(self.most[:, query.terms], self.shortest, query.weights).sum(axis=1)
        open_nodes = [0]
        while open_nodes:
            node = open_nodes.pop()
            # An equal score can still win by its id.
            if bounds[node] <= 0 or len(best) == most and bounds[node] < best[-1][0]:
                continue
            if self.children[node]:
                open_nodes += sorted(self.children[node], key=bounds.__getitem__)
                continue
            a, b = self.spans[node]
            scores = term_score(self.counts[a:b, query.terms], self.lengths[a:b], query.weights).sum(axis=1)
            good = np.flatnonzero(scores >= (best[-1][0] if len(best) == most else 1))
            found = zip(scores[good].tolist(), (-self.ids[a:b][good]).tolist())
            best = sorted([*best, *found], reverse=True)[:most]
        return best


def _groups(queries: list[Query]) -> Iterator[tuple[np.ndarray, list[Query]]]:
    """Queries in groups with few different terms, numbered anew within each, still by frequency."""
    group, terms = [], set()
    for query in [*queries, None]:
        if query is None or group and len(terms | set(query.terms.tolist())) > TRIE_TERMS:
            if group:
                known = np.array(sorted(terms))
                yield known, [Query(q.number, np.searchsorted(known, q.terms), q.weights) for q in group]
            group, terms = [], set()
        if query is not None:
            group.append(query)
            terms.update(query.terms.tolist())


def restricted_vectors(docs: DataFrame, terms: list[str], id_col: str, text_col: str) -> DataFrame:
    """``id, n, terms, counts``: every document's number of terms, and how often it holds each of ``terms``."""
    known = docs.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(terms)})

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find, upper = re.compile(_TERMS).findall, {c: c + 32 for c in range(65, 91)}
        numbers = known.value
        for batch in batches:
            out = []
            for text in batch.text:
                counts, own = Counter(find(text)), Counter()
                for word, n in counts.items():
                    number = numbers.get(word.translate(upper))
                    if number is not None:
                        own[number] += n
                out.append((counts.total(), list(own), list(own.values())))
            rows = pd.DataFrame(out, columns=["n", "terms", "counts"])
            rows.insert(0, "id", batch.id.to_numpy())
            yield rows

    # A document without an id comes after all others of its score.
    ids = F.coalesce(F.col(id_col).cast("long"), F.lit(int(_LAST_ID)))
    texts = docs.select(ids.alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInPandas(count, "id long, n long, terms array<int>, counts array<long>")


def _best_documents(vectors: DataFrame, items: list[tuple[int, list[int]]], most: int) -> DataFrame:
    """``number, score, id``: each task's best documents for every item, given as number and terms."""
    totals = vectors.where("n > 0").agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("terms")).first()
    having = dict(vectors.select(F.explode("terms").alias("t")).groupBy("t").count().collect())
    by_frequency = sorted(having, key=lambda t: (-having[t], t))
    rank = {t: i for i, t in enumerate(by_frequency)}
    ranks = np.full(max(having, default=0) + 1, -1)
    ranks[by_frequency] = np.arange(len(by_frequency))
    n_docs, n_terms = totals.docs, totals.terms or 1

    def weight(t: int) -> int:
        return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1)))

    queries = []
    for number, terms in items:
        found = sorted((rank[t], weight(t)) for t in terms if t in having)
        if found:
            queries.append(Query(number, *np.array(found, np.int64).T))
    groups = vectors.sparkSession.sparkContext.broadcast((ranks, list(_groups(queries))))

    def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (ranks, grouped), best = groups.value, {}
        for batch in _in_blocks(batches, TRIE_DOCS):
            lengths = np.array([50 + 50 * n * n_docs // n_terms for n in batch.n.tolist()], np.int64)
            doc = np.repeat(np.arange(len(batch)), batch.terms.map(len))
            term = ranks[np.concatenate(batch.terms.to_numpy())]
            times = np.concatenate(batch.counts.to_numpy())
            for known, queries in grouped:
                column = np.minimum(np.searchsorted(known, term), len(known) - 1)
                own = known[column] == term
                counts = np.zeros((len(batch), len(known)), np.int32)
                counts[doc[own], column[own]] = times[own]
                trie = DocumentTrie(batch.id.to_numpy(), lengths, counts)
                for query in queries:
                    best[query.number] = trie.search(query, best.get(query.number, []), most)
        rows = [(number, score, -minus) for number, found in best.items() for score, minus in found]
        yield pd.DataFrame(rows, columns=["number", "score", "id"])

    return vectors.where(F.size("terms") > 0).mapInPandas(search, "number long, score long, id long")


def _in_blocks(batches: Iterable[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """The same rows in frames of ``size`` rows; the last may be shorter."""
    held, rows = [], 0
    for batch in batches:
        for at in range(0, len(batch), size):
            held.append(batch[at : at + size])
            rows += len(held[-1])
            if rows >= size:
                whole = pd.concat(held, ignore_index=True)
                yield whole[:size]
                held, rows = [whole[size:]], rows - size
    if rows:
        yield pd.concat(held, ignore_index=True)


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    most: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``item_col, rank, id_col, score``: the ``most`` documents with the highest score above 0 for each item.

    A term counts once per item and weighs more the fewer documents hold it; its
    share grows with its count in the document and falls with the document's
    length. Equal scores rank by ascending id, a whole number; documents without
    one come last. Rows that share an item id, null too, are one item with all their terms.
    Null and empty texts have no terms, and an item without terms in common with
    any document has no rows.
    """
    found = F.filter(F.split(F.coalesce(ascii_lower(F.col(item_text_col)), F.lit("")), _TERMS.replace("[^", "[", 1)), lambda t: t != "")
    terms = items.select(F.col(item_col).alias("item"), F.explode(found).alias("term")).distinct()
    passes = terms.agg(F.sum(F.octet_length("term") + 16)).first()[0] or 0
    passes = 1 + passes // TERM_BYTES
    # Numbers stand for the items, so that ids of any type can be told apart in the tasks.
    number = F.row_number().over(Window.partitionBy("pass").orderBy("item"))
    asked = terms.groupBy("item").agg(F.collect_list("term").alias("terms"))
    asked = stored(asked.withColumn("pass", F.pmod(F.xxhash64("item"), F.lit(passes))).withColumn("number", number), "search-items")
    parts = []
    for i in range(passes):
        rows = asked.where(F.col("pass") == i).select("number", "terms").collect()
        known = sorted({t for r in rows for t in r.terms})
        index = {t: n for n, t in enumerate(known)}
        vectors = stored(restricted_vectors(docs, known, id_col, text_col), "search-vectors")
        best = _best_documents(vectors, [(r.number, [index[t] for t in r.terms]) for r in rows], most)
        parts.append(best.withColumn("pass", F.lit(i).cast("long")))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    order = Window.partitionBy("pass", "number").orderBy(F.desc("score"), "id")
    top = every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    doc_id = F.when(F.col("id") != int(_LAST_ID), F.col("id")).alias(id_col)
    return top.join(asked.drop("terms"), ["pass", "number"]).select(F.col("item").alias(item_col), "rank", doc_id, "score")
