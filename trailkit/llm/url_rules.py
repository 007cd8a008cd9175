"""URL rules answered by cascades of Bloom filters, without a join.

A rule is a host followed by the start of a path. It fits a URL whose host is
the rule's or a subdomain of it and whose path starts with the rule's. For each
list of rules a cascade is built against every key that the URLs at hand can
look up: its first filter holds the listed keys, the next one the other keys
that pass the first, the next one the listed keys that pass the second, and so
on until nothing passes wrongly. For those URLs its answers are exact. Keys too
many for one cascade are divided by hash among several.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkit.llm.common import ascii_lower, stored

FALSE_POSITIVE_RATE = 0.01
#: A filter is part of the query plan; about 2**27 bits are 16 MB and hold some 14 million keys.
MAX_BITS = 1 << 27


@dataclass(frozen=True)
class BloomFilter:
    words: np.ndarray
    hashes: int
    seed: int

    def contains(self, key: Column) -> Column:
        words = F.lit(self.words)
        tests = [
            F.getbit(F.get(words, F.shiftright(at, 6).cast("int")), at.bitwiseAND(63).cast("int")) == 1
            for at in _positions(key, 64 * len(self.words), self.hashes, self.seed)
        ]
        return reduce(Column.__and__, tests)


def _positions(key: Column, bits: int, hashes: int, seed: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(64 * seed + i), key), F.lit(bits)) for i in range(hashes)]


def _hashes(rate: float) -> int:
    return max(1, round(-math.log2(rate)))


def _bits(keys: float, rate: float) -> float:
    return keys * _hashes(rate) / math.log(2)


def bloom_filter(keys: DataFrame, seed: int, rate: float = FALSE_POSITIVE_RATE) -> BloomFilter:
    """A filter of the distinct ``key`` values; Spark sets the bits, 64 to a word."""
    hashes = _hashes(rate)
    words = math.ceil(_bits(max(1, keys.count()), rate) / 64)
    at = keys.select(F.explode(F.array(*_positions(F.col("key"), 64 * words, hashes, seed))).alias("at"))
    bit = F.expr("shiftleft(1L, cast(at & 63 as int))")
    found = at.groupBy(F.shiftright("at", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).collect()
    out = np.zeros(words, np.int64)
    for word, bits in found:
        out[word] = bits
    return BloomFilter(out, hashes, seed)


def cascade(listed: DataFrame, universe: DataFrame, rate: float = FALSE_POSITIVE_RATE) -> list[BloomFilter]:
    """Filters that together tell exactly which ``key`` of ``universe`` is in ``listed``."""
    filters = [bloom_filter(listed, 0, rate)]
    others = universe.where(filters[0].contains(F.col("key"))).distinct().join(listed, "key", "left_anti")
    inside, outside = listed, stored(others, "passing-keys")
    while not outside.isEmpty():
        filters.append(bloom_filter(outside, len(filters), rate))
        inside, outside = outside, inside.where(filters[-1].contains(F.col("key")))
    return filters


def is_listed(filters: list[BloomFilter], key: Column) -> Column:
    """The first filter a key fails decides: an even one means not listed, an odd one listed."""
    answer = F.lit(len(filters) % 2 == 1)
    for level in reversed(range(len(filters))):
        answer = F.when(~filters[level].contains(key), F.lit(level % 2 == 1)).otherwise(answer)
    return answer


def _part(key: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(-1), key), F.lit(parts))


def split_cascades(listed: DataFrame, universe: DataFrame, size: int, rate: float = FALSE_POSITIVE_RATE) -> list[list[BloomFilter]]:
    """As many cascades as keep each filter near ``MAX_BITS``; ``size`` is about that of ``universe``.

    The second filter of a cascade holds the share ``rate`` of the universe.
    """
    parts = math.ceil(_bits(max(1, listed.count(), rate * size), rate) / MAX_BITS)
    if parts == 1:
        return [cascade(listed, universe, rate)]
    mine = [_part(F.col("key"), parts) == i for i in range(parts)]
    return [cascade(listed.where(m), universe.where(m), rate) for m in mine]


def is_in_any(cascades: list[list[BloomFilter]], key: Column) -> Column:
    """Each key asks the one cascade that it belongs to."""
    answer = is_listed(cascades[0], key)
    for i, filters in enumerate(cascades[1:], start=1):
        answer = F.when(_part(key, len(cascades)) == i, is_listed(filters, key)).otherwise(answer)
    return answer


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    pattern = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return ascii_lower(host), path


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", rate: float = FALSE_POSITIVE_RATE) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict`` added, in place of columns of these names.

    ``rules`` has ``rule`` (such as ``example.com/de/``) and ``verdict`` (``block``
    or ``allow``). Of the rules that fit, the longest text decides, of equally
    long ones that with the longer host; a rule in both lists allows. A URL that
    no rule fits is not listed and thus allowed, with a null rule; so are null
    URLs. Repeated pages and null rules are fine.
    """
    rules = rules.where("rule is not null").select("verdict", F.col("rule").alias("key")).distinct()
    slash = F.instr("key", "/")
    rule_host = F.when(slash > 0, F.substring_index("key", "/", 1)).otherwise(F.col("key"))
    # Rules have few shapes: labels in the host and characters in the path.
    shapes = (
        rules.select(
            F.size(F.split(rule_host, r"\.")).alias("labels"),
            (F.char_length("key") - F.char_length(rule_host)).alias("chars"),
        )
        .distinct()
        .orderBy("labels", "chars")
        .collect()
    )
    host, path = url_parts(F.col(url_col))
    pages = pages.withColumns({"host": host, "path": path})
    labels = F.char_length("host") - F.char_length(F.replace("host", F.lit("."))) + 1
    keys = F.array_compact(
        F.array(
            F.lit(None).cast("string"),
            *(
                F.when(
                    (F.col("host") != "") & (labels >= n) & (F.char_length("path") >= chars),
                    F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, chars)),
                )
                for n, chars in shapes
            ),
        )
    )
    universe = pages.select(F.explode(keys).alias("key"))
    size = universe.agg(F.approx_count_distinct("key")).first()[0]
    lists = {
        verdict: split_cascades(rules.where(F.col("verdict") == verdict).select("key"), universe, size, rate)
        for verdict in ("block", "allow")
    }

    def fit(key: Column) -> Column:
        allowed, blocked = is_in_any(lists["allow"], key), is_in_any(lists["block"], key)
        verdict = F.when(allowed, F.lit("allow")).when(blocked, F.lit("block"))
        host_chars = F.char_length(F.substring_index(key, "/", 1))
        return F.struct(
            F.char_length(key).alias("chars"), host_chars.alias("host_chars"), key.alias("rule"), verdict.alias("verdict")
        )

    best = F.array_max(F.filter(F.transform(keys, fit), lambda x: x.verdict.isNotNull()))
    return pages.withColumn("rule", best).select(
        *[c for c in pages.columns if c not in ("rule", "verdict")],
        F.col("rule.rule").alias("rule"),
        F.coalesce("rule.verdict", F.lit("allow")).alias("verdict"),
    )
