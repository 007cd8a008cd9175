"""Near-duplicate texts from an inverted join over MinHash signature coordinates.

Texts with the same set of word shingles form one class. Each class is posted
under its signature's (coordinate, value) pairs, the rarest first, and only as
many of them as two similar classes cannot all miss. Classes that meet under a
pair and agree in enough coordinates are candidates, so texts that only share a
footer are none. Their full sets are then compared, whole groups of candidates at
a time, so that a large group of copies costs a few links per text instead of one
per pair.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkit.llm.common import broadcast_if_small, stored, text_keys
from trailkit.llm.graph import components

#: Coordinates of a signature, and how many of them a text is posted under.
COORDINATES = 64
POSTED = 20
#: Chance that a pair exactly at the threshold agrees in too few coordinates, for each of the two counts.
MISS_RATE = 1e-6
#: Posting lists up to this length are joined pair by pair in Spark; longer ones are compared as arrays.
SHORT_LIST = 32
#: Texts, and shingles, compared at once; larger groups are compared block by block.
BLOCK = 1000
BLOCK_SHINGLES = 4_000_000

_RANDOM = np.random.default_rng(20_240_601)
_FACTORS = _RANDOM.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 1 << 63, 64, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_sets(texts: list[str], size: int) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct ``size``-word shingles.

    A-Z are lower-cased and words split at ASCII white space. A text of fewer
    words has one shingle, all of them; one without words has none.
    """
    split = [t.encode("utf-8", "replace").lower().split() for t in texts]
    flat = [w for words in split for w in words]
    if not flat:
        return [np.empty(0, np.uint64) for _ in texts]
    hashes = pd.util.hash_array(np.array(flat, dtype=object), categorize=True)
    out, at = [], 0
    for words in split:
        own = hashes[at : at + len(words)]
        at += len(words)
        n = max(len(own) - size + 1, min(len(own), 1))
        total = np.zeros(n, np.uint64)
        for k in range(min(size, len(own))):
            total = _mixed(total + own[k : k + n] + np.uint64(k + 1))
        out.append(np.unique(total))
    return out


def _matches_needed(similarity: float, coordinates: int) -> int:
    """The most of the ``coordinates`` that a pair at ``similarity`` agrees in but for ``MISS_RATE``."""
    below = 0.0
    for k in range(coordinates + 1):
        below += math.comb(coordinates, k) * similarity**k * (1 - similarity) ** (coordinates - k)
        if below > MISS_RATE:
            return max(k, 1)
    return coordinates


def _signatures(size: int):
    def sign(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.pop("text").fillna("").tolist()
            for i in range(0, len(texts), 500):
                sets = shingle_sets(texts[i : i + 500], size)
                part = batch.iloc[i : i + 500]
                yield part.assign(
                    n_shingles=[len(s) for s in sets],
                    set_key=[hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                    signature=[
                        [int((s * _FACTORS[k] + _OFFSETS[k]).min() >> np.uint64(33)) for k in range(COORDINATES)]
                        if len(s)
                        else []
                        for s in sets
                    ],
                )

    return sign


def _spanning_links(names: list[int], alike: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the same rows as the symmetric matrix ``alike``, at most one per row."""
    out, free = [], np.ones(len(names), bool)
    for i in range(len(names)):
        if free[i]:
            free[i], reached = False, np.array([i])
            while len(reached):
                reached = np.flatnonzero(alike[reached].any(axis=0) & free)
                free[reached] = False
                out += [(names[i], names[j]) for j in reached]
    return out


def _links_of_groups(group: str, value: str, links: Callable[[list[tuple]], list[tuple[int, int]]]):
    """Apply ``links`` to each run of rows with the same ``group``, as pairs of ``class`` and ``value``."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[tuple] = []
        current = None
        for batch in batches:
            found: list[tuple[int, int]] = []
            for key, name, content in zip(batch[group], batch["class"], batch[value]):
                if key != current:
                    found += links(rows) if len(rows) > 1 else []
                    rows, current = [], key
                rows.append((name, content))
            yield pd.DataFrame(found, columns=["a", "b"])
        yield pd.DataFrame(links(rows) if len(rows) > 1 else [], columns=["a", "b"])

    return run


def _in_blocks(rows: DataFrame, group: str, blocks: str, value: str) -> DataFrame:
    """``rows`` dealt so that every two of a group's ``blocks`` meet in one ``group``."""
    mine = F.pmod(F.xxhash64("class"), F.col(blocks)).cast("int")
    dealt = rows.withColumn("mine", mine).withColumn("other", F.explode(F.sequence(F.lit(0), F.col(blocks) - 1)))
    name = F.concat_ws("/", group, F.least("mine", "other"), F.greatest("mine", "other"))
    return dealt.select(name.alias("group"), "class", value)


def _agreeing(needed: int):
    """Links between the signatures of a list that agree in at least ``needed`` coordinates."""

    def links(rows: list[tuple]) -> list[tuple[int, int]]:
        signatures = np.stack([s for _, s in rows])
        out, free = [], np.arange(len(rows))
        while len(free) > 1:
            first, free = free[0], free[1:]
            reached = np.array([first])
            # Rows once reached are compared with the others only, so copies of each other cost little.
            while len(reached) and len(free):
                new = np.zeros(len(free), bool)
                for at in range(0, len(reached), 64):
                    rest = np.flatnonzero(~new)
                    same = signatures[reached[at : at + 64], None] == signatures[free[rest]]
                    new[rest] = (np.count_nonzero(same, axis=2) >= needed).any(axis=0)
                reached, free = free[new], free[~new]
                out += [(rows[first][0], rows[i][0]) for i in reached]
        return out

    return links


def _candidates(classes: DataFrame, similarity: float) -> DataFrame:
    """Links ``a, b`` that connect classes whose signatures agree as often as those of similar texts, directly or through others."""
    needed = _matches_needed(similarity, COORDINATES)
    posted = classes.select("class", F.posexplode(F.slice("signature", 1, POSTED)).alias("k", "value"))
    posted = posted.select("class", F.xxhash64("k", "value").alias("key"))
    common = posted.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Two similar classes miss fewer than `prefix` of their posted coordinates, so they share one of
    # any `prefix` of each, taken in one order for all. Keys of one class come first in that order and match nothing.
    prefix = POSTED - _matches_needed(similarity, POSTED) + 1
    own = F.array_sort(F.collect_list(F.struct("n", "key")))
    kept = posted.join(common, "key").groupBy("class").agg(own.alias("keys"))
    kept = kept.select(
        "class", F.explode(F.slice("keys", 1, F.greatest(F.lit(prefix - POSTED) + F.size("keys"), F.lit(0)))).alias("key")
    )
    kept = kept.select("class", "key.*").join(classes.select("class", "signature"), "class")
    kept = stored(kept, "postings")
    short = kept.where(F.col("n") <= SHORT_LIST).select("key", "class", "signature")
    a, b = short.alias("a"), short.alias("b")
    agreeing = F.size(F.filter(F.zip_with("a.signature", "b.signature", lambda x, y: x == y), lambda same: same))
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.class") < F.col("b.class")))
    pairs = pairs.where(agreeing >= needed).select(F.col("a.class").alias("a"), F.col("b.class").alias("b"))
    long = kept.where(F.col("n") > SHORT_LIST).withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    long = _in_blocks(long, "key", "blocks", "signature").repartition("group").sortWithinPartitions("group")
    return pairs.unionByName(long.mapInPandas(_links_of_groups("group", "signature", _agreeing(needed)), "a long, b long"))


def _compared(size: int, percent: int):
    """Links between the texts of each group whose sets are similar enough, at most one per text."""

    def links(group: list[tuple[int, str]]) -> list[tuple[int, int]]:
        names = [n for n, _ in group]
        sets = shingle_sets([t for _, t in group], size)
        sizes = np.array([len(s) for s in sets])
        values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        shared = count[column] > 1
        row, column = row[shared], column[shared]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        both = np.zeros((len(sets), len(sets)), np.float32)
        width = 4096
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            lo, hi = np.searchsorted(column, [start, start + width])
            if lo < hi:
                part = np.zeros((len(sets), width), np.float32)
                part[row[lo:hi], column[lo:hi] - start] = 1
                both += part @ part.T
        alike = 100 * both.astype(np.int64) >= percent * (sizes[:, None] + sizes[None, :] - both.astype(np.int64))
        return _spanning_links(names, alike)

    return links


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """Every row with the component of texts it is linked to.

    Two texts are linked if ``percent`` of the union of their shingle sets lies
    in both. Returns ``id_col, n_shingles, component_id, kept, text_a, text_b``: the component's
    smallest id (null being the largest), and whether the row stands for it; of
    rows that repeat this id, one does. Null texts and texts without words have
    no shingles and stand alone.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).cast("string").alias("id"),
        *(c.alias(n) for n, c in text_keys(text).items()),
        text.alias("text"),
    )
    rows = rows.mapInPandas(
        _signatures(shingle),
        "row long, id string, text_a long, text_b long, n_shingles long, set_key binary, signature array<int>",
    )
    rows = stored(rows, "signatures")
    id_type = docs.schema[id_col].dataType

    # Of each class the row with the smallest number stands for the others.
    classes = (
        rows.where("n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min(F.struct("row", "text_a", "text_b", "signature", "n_shingles")).alias("first"))
        .select("set_key", F.col("first.row").alias("class"), "first.text_a", "first.text_b", "first.signature", "first.n_shingles")
    )
    classes = stored(classes, "shingle-classes")

    groups = components(_candidates(classes, percent / 100)).withColumnRenamed("node", "class")
    groups = stored(groups.join(classes.drop("set_key", "signature"), "class"), "candidate-groups")
    n_blocks = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))
    sized = groups.groupBy("component").agg(n_blocks.cast("int").alias("blocks"))
    wanted = groups.join(sized, "component").select("component", "blocks", "class", "text_a", "text_b")
    wanted = broadcast_if_small(stored(wanted, "candidates"))
    texts = docs.select(text.alias("text"), *(c.alias(n) for n, c in text_keys(text).items()))
    # A text that several rows hold is compared once.
    texts = texts.join(wanted, ["text_a", "text_b"]).select("component", "blocks", "class", "text")
    texts = _in_blocks(texts, "component", "blocks", "text").dropDuplicates(["group", "class"])
    texts = texts.repartition("group").sortWithinPartitions("group")
    compared = _links_of_groups("group", "text", _compared(shingle, percent))
    linked = components(texts.mapInPandas(compared, "a long, b long"))

    members = classes.select("set_key", F.col("class").alias("node")).join(linked, "node", "left")
    members = members.select("set_key", F.coalesce("component", "node").alias("component"))
    rows = rows.select("row", F.col("id").cast(id_type).alias("id"), "text_a", "text_b", "n_shingles", "set_key")
    rows = rows.join(members, "set_key", "left").withColumn(
        "component", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("row"))
    )
    rows = stored(rows.drop("set_key"), "linked-rows")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row"))
    # Stored, so that Spark can split the rows of a hot component in the join.
    firsts = stored(rows.groupBy("component").agg(first.alias("first")), "first-rows")
    return rows.join(firsts, "component").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.col("first.id").alias("component_id"),
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_a",
        "text_b",
    )
