"""Passages that repeat within or across texts, removed by byte.

Every string of ``length`` bytes is filed under the smallest hash of the shorter
strings in it, so equal strings are filed alike wherever they start. Neighbouring
starts with the same such place form one piece of text. Pieces whose hash occurs once
have no match. Those that share a hash are put in suffix order together, where
the previous and next smaller positions show which strings started earlier.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailkit.llm.common import broadcast_if_small, stored
from trailkit.llm.suffix_order import repeated_starts

LENGTH = 400
#: Bytes hashed or put in suffix order at once.
PART_BYTES = 1 << 20
#: Different pieces under one hash; above this their strings are filed by longer parts of them.
MOST_PIECES = 2000
#: How often strings can be filed anew; the last time by all their bytes.
REFILINGS = 3
_PLACE = np.uint64((1 << 21) - 1)
_BASE = 0x9E3779B97F4A7C15 | 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, 2 * PART_BYTES)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), 2 * PART_BYTES)


def _mixed(x: np.ndarray, seed: int) -> np.ndarray:
    x = (x ^ np.uint64(seed * 0x632BE59BD9B4E019 % (1 << 64))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(29))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours."""
    n, span = len(values) - width + 1, 1
    while 2 * span <= width:
        values = np.minimum(values[: len(values) - span], values[span:])
        span *= 2
    return np.minimum(values[:n], values[width - span : width - span + n])


def _anchors(hashes: np.ndarray, seed: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each ``width`` neighbours their smallest hash, and whether its place is a new one.

    Places fill the low bits while hashes are compared, so the first of equal ones counts.
    """
    mixed = _mixed(hashes, seed)
    places = _smallest(mixed & ~_PLACE | np.arange(len(mixed), dtype=np.uint64), width) & _PLACE
    return mixed[places.astype(np.int64)], np.concatenate([[True], places[1:] != places[:-1]])


def pieces(data: np.ndarray, length: int, crowded: np.ndarray, refiled: int = 0) -> Iterator[tuple]:
    """``start, n, key, print`` of each piece: arrays, a part of the text at a time.

    A piece holds ``n`` starts of ``length`` bytes each, whose smallest hash
    stands at one place. Strings whose key is in ``crowded`` get a new one from the hashes of
    longer parts. Next to a passage that many texts share, these reach out of it sooner. At last
    a string is filed by itself, so that only equal ones are left under a key. Only strings filed
    anew ``refiled`` times are given.
    """
    width = length - length // 4 + 1
    for at in range(0, len(data) - length + 1, PART_BYTES):
        part = data[at : at + PART_BYTES + length - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * _UP[: len(part)], out=sums[1:])

        def filed(seed: int) -> tuple[np.ndarray, np.ndarray]:
            choices = round(width ** (1 - seed / REFILINGS))
            inner = length - choices + 1
            hashes = (sums[inner:] - sums[:-inner]) * _DOWN[: len(part) - inner + 1]
            return _anchors(hashes, seed, choices)

        keys, new = filed(0)
        again = np.ones(len(keys), bool)
        for seed in range(1, refiled + 1):
            again &= np.isin(keys, crowded)
            if not again.any():
                break
            more, cut = filed(seed)
            keys = np.where(again, _mixed(keys + more, seed), keys)
            new |= cut & again
            new[1:] |= again[1:] != again[:-1]
        first = np.flatnonzero(new)
        sizes = np.diff(np.append(first, len(keys)))[again[first]]
        first = first[again[first]]
        prints = _mixed((sums[first + sizes + length - 1] - sums[first]) * _DOWN[first], 9)
        yield first + at, sizes, keys[first].view(np.int64), prints.view(np.int64)


_PIECE = "id long, a long, b long, start long, n long, key long, print long"


def _file(length: int, refiled: int):
    """Lists the pieces of every text, which stays known by its id and two hashes."""

    def file(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out: list[tuple] = []
            held = 0
            for row in batch.itertuples(index=False):
                crowded = np.asarray(row.crowded, np.int64).view(np.uint64)
                for found in pieces(np.frombuffer(row.text, np.uint8), length, crowded, refiled):
                    n = len(found[0])
                    out.append((*(np.full(n, x) for x in (row.id, row.a, row.b)), *found))
                    held += n
                    if held > 100_000:
                        yield _frame(out)
                        out, held = [], 0
            if out:
                yield _frame(out)

    return file


def _frame(parts: list[tuple]) -> pd.DataFrame:
    names = [column.split()[0] for column in _PIECE.split(", ")]
    return pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*parts)))))


def _runs(flags: np.ndarray) -> list[list[int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges.reshape(-1, 2).tolist()


def _ordered(length: int):
    """Puts pieces in suffix order, all of one key together, and lists their repeated starts.

    The pieces of a key arrive in the order of their first places.
    """

    def solve(group: list) -> pd.DataFrame:
        data = np.frombuffer(b"".join(r.piece for r in group), np.uint8)
        sizes = np.array([len(r.piece) for r in group])
        counts = sizes - length + 1
        ends = np.cumsum(counts)
        inner = np.arange(ends[-1]) - np.repeat(ends - counts, counts)
        starts = np.repeat(np.cumsum(sizes) - sizes, counts) + inner
        earlier, beside = repeated_starts(data, starts, length)
        cut = ends[:-1]
        return pd.DataFrame(
            {
                "key": [r.key for r in group],
                "print": [r.print for r in group],
                "n": counts,
                "earlier": [_runs(x) for x in np.split(earlier, cut)],
                "beside": [_runs(x) for x in np.split(beside, cut)],
            }
        )

    def order(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group: list = []
        held = 0
        for batch in batches:
            for r in batch.itertuples():
                if held > PART_BYTES and r.key != group[-1].key:
                    yield solve(group)
                    group, held = [], 0
                group.append(r)
                held += len(r.piece)
        if group:
            yield solve(group)

    return order


def _repeating_pieces(texts: DataFrame, length: int, most_pieces: int) -> DataFrame:
    """All pieces whose key occurs more than once, at most ``most_pieces`` different ones under a key."""
    text = ["id", "a", "b"]

    def filed_anew(texts: DataFrame, refiled: int) -> DataFrame:
        found = stored(texts.select(*text, "text", "crowded").mapInPandas(_file(length, refiled), _PIECE), "pieces")
        shared = found.groupBy("key").count().where("count > 1").select("key")
        return stored(found.join(shared, "key", "left_semi"), "repeating-pieces")

    filed = filed_anew(texts.withColumn("crowded", F.array().cast("array<long>")), 0)
    crowded = None
    for refiled in range(1, REFILINGS + 1):
        full = filed.select("key", "print", "n").distinct().groupBy("key").count().where(F.col("count") > most_pieces)
        full = stored(full.select("key"), "crowded-keys")
        if full.isEmpty():
            break
        # Each text gets its own crowded keys, those of earlier filings too, which lead to the later ones.
        full = broadcast_if_small(full)
        own = filed.join(full, "key", "left_semi").select(*text, "key", F.lit(refiled).alias("filing")).distinct()
        crowded = stored(own if crowded is None else crowded.unionByName(own), "crowded-keys-of-texts")
        keys = crowded.groupBy(*text).agg(F.collect_list("key").alias("crowded"), F.max("filing").alias("filing"))
        keys = keys.where(F.col("filing") == refiled).drop("filing")
        found = filed_anew(texts.join(broadcast_if_small(keys, crowded.count()), text), refiled)
        filed = filed.join(full, "key", "left_anti").select(*found.columns).unionByName(found)
    return filed


def _repeats(texts: DataFrame, length: int, keep_first: bool, most_pieces: int) -> DataFrame:
    """``id, a, b, spans``: the maximal runs of bytes to remove from each text that has any."""
    filed = _repeating_pieces(texts, length, most_pieces)
    piece, place = ["key", "print", "n"], F.struct("id", "a", "b", "start")
    different = stored(filed.groupBy(*piece).agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("first")), "different-pieces")

    mixed = different.groupBy("key").count().where("count > 1").select("key")
    wanted = different.join(mixed, "key", "left_semi")
    wanted = wanted.groupBy("first.id", "first.a", "first.b").agg(
        F.collect_list(F.struct("key", "print", "n", F.col("first.start").alias("start"))).alias("wanted")
    )
    wanted = stored(wanted, "wanted-pieces")
    total = wanted.agg(F.coalesce(F.sum(F.size("wanted")), F.lit(0))).first()[0]
    found = texts.join(broadcast_if_small(wanted, total), ["id", "a", "b"])
    found = found.select("id", "a", "b", "text", F.explode("wanted").alias("w")).select(
        "w.key",
        "w.print",
        F.struct("id", "a", "b", "w.start").alias("first"),
        F.substring("text", (F.col("w.start") + 1).cast("int"), (F.col("w.n") + length - 1).cast("int")).alias("piece"),
    )
    # Rows that repeat both id and text bring the same piece again.
    found = found.dropDuplicates(["key", "print", "first"]).repartition("key").sortWithinPartitions("key", "first")
    order = found.select("key", "print", "piece").mapInPandas(
        _ordered(length),
        "key long, print long, n long, earlier array<array<long>>, beside array<array<long>>",
    )

    whole = F.array(F.array(F.lit(0).cast("long"), F.col("n")))
    none = F.array().cast("array<array<long>>")
    found = different.join(stored(order, "ordered-pieces"), piece, "left")
    if keep_first:
        found = found.select(*piece, "first", F.coalesce("earlier", none).alias("runs"))
        runs = F.when(place == F.col("first"), F.col("runs")).otherwise(whole)
    else:
        runs = F.when(F.col("copies") > 1, whole).otherwise(F.coalesce("beside", none))
        found = found.select(*piece, runs.alias("runs")).where(F.size("runs") > 0)
        runs = F.col("runs")
    spans = filed.join(found, piece).select("id", "a", "b", "start", F.explode(runs).alias("run"))
    spans = spans.select(
        "id", "a", "b", (F.col("start") + F.col("run")[0]).alias("from"), (F.col("start") + F.col("run")[1] + length - 1).alias("to")
    ).distinct()
    text = Window.partitionBy("id", "a", "b").orderBy("from", "to")
    reached = F.max("to").over(text.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("new", (F.col("from") > F.coalesce(reached, F.lit(-1))).cast("int"))
    spans = spans.withColumn("span", F.sum("new").over(text))
    spans = spans.groupBy("id", "a", "b", "span").agg(F.min("from").alias("from"), F.max("to").alias("to"))
    spans = spans.groupBy("id", "a", "b").agg(F.array_sort(F.collect_list(F.struct("from", "to"))).alias("spans"))
    return stored(spans, "repeated-spans")


def remove_repeats(
    docs: DataFrame,
    length: int = LENGTH,
    keep_first: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
    most_pieces: int = MOST_PIECES,
) -> DataFrame:
    """Every row with the bytes left once repeated strings of ``length`` bytes are cut out.

    With ``keep_first`` the first occurrence stays, in order of id (an integer;
    null is last); without, every occurrence goes. Strings are judged on the
    input, overlapping ones too, and never cross texts. Returns ``id_col,
    n_bytes, spans, kept``: ``spans`` are the maximal removed runs ``(from, to)``
    and ``kept`` the remaining bytes. Null texts count as empty. Rows that repeat
    both id and text are treated alike, so with ``keep_first`` they all stay.
    """
    text = F.encode(F.coalesce(F.col(text_col), F.lit("")), "utf-8")
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("id"), F.col(id_col).alias("own_id"), text.alias("text"))
    texts = texts.withColumns({"a": F.xxhash64(F.lit(0), "text"), "b": F.xxhash64(F.lit(1), "text")})
    spans = _repeats(texts.drop("own_id"), length, keep_first, most_pieces)
    total = spans.agg(F.coalesce(F.sum(F.size("spans")), F.lit(0))).first()[0]
    rows = texts.join(broadcast_if_small(spans, total), ["id", "a", "b"], "left").withColumn(
        "spans", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType))
    )
    size = F.octet_length("text").cast("long")
    begins = F.concat(F.array(F.lit(0).cast("long")), F.transform("spans", lambda s: s.to))
    ends = F.concat(F.transform("spans", lambda s: s["from"]), F.array(size))
    parts = F.zip_with(begins, ends, lambda b, e: F.substring("text", (b + 1).cast("int"), (e - b).cast("int")))
    kept = F.when(F.size("spans") == 0, F.col("text")).otherwise(F.aggregate(parts, F.lit(b""), lambda all_, x: F.concat(all_, x)))
    return rows.select(F.col("own_id").alias(id_col), size.alias("n_bytes"), "spans", kept.alias("kept"))
