"""Exact text identity by deterministic block naming.

Texts are cut into fixed-size blocks. The distinct blocks are sorted and get
integer names; then adjacent names are paired, and the distinct pairs named in
the same way, until each text has a single name. Equal texts get equal names and
different texts different ones, because a name stands for one spelling only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkit.llm.common import ascii_lower, stored, text_keys

BLOCK_BYTES = 8192
#: Names of each level start at a multiple of this, so that no two levels share a name.
_LEVEL = 1 << 57


def _named(distinct: DataFrame, order: list[str], level: int) -> DataFrame:
    """Integer names for distinct rows, sorted within their partitions."""
    return distinct.sortWithinPartitions(*order).withColumn(
        "name", F.monotonically_increasing_id() + F.lit(level * _LEVEL)
    )


def _keys(block: Column, seed: int) -> Column:
    """A 128-bit stand-in for a block, checked to be free of collisions before use."""
    return F.struct(
        F.xxhash64(F.lit(2 * seed), block).alias("a"), F.xxhash64(F.lit(2 * seed + 1), block).alias("b")
    )


def name_texts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
    keys=_keys,
) -> DataFrame:
    """``row, id_col, text_sha256, text_a, text_b, name`` of every row; equal names mean equal texts.

    Texts are compared after lower-casing A-Z; null counts as empty. ``row`` is
    a new unique number, so repeated and null ids keep their own rows.

    ``keys(block, seed)`` gives the short keys that rows carry in place of their
    blocks; if two different blocks share one, other keys are tried.
    """
    text = F.encode(F.coalesce(ascii_lower(F.col(text_col)), F.lit("")), "utf-8")
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length("text") - 1, F.lit(0)), F.lit(block_bytes))
    own_keys = text_keys(F.col(text_col))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), *(c.alias(n) for n, c in own_keys.items())).select(
        "id", "text", *own_keys, F.transform(starts, lambda i: F.substring("text", i + 1, F.lit(block_bytes))).alias("blocks")
    )

    seed = 0
    while True:
        spelled = texts.select(F.explode("blocks").alias("block"))
        spelled = spelled.select(keys(F.col("block"), seed).alias("key"), "block").distinct()
        names = stored(_named(spelled, ["block"], 0).select("key", "name"), "block-names")
        if names.groupBy("key").count().where("count > 1").isEmpty():
            break
        seed += 1

    rows = stored(
        texts.select(
            F.monotonically_increasing_id().alias("row"),
            "id",
            F.sha2("text", 256).alias("text_sha256"),
            *own_keys,
            F.transform("blocks", lambda b: keys(b, seed)).alias("keys"),
        ),
        "block-keys",
    )
    parts = rows.select("row", F.size("keys").alias("n"), F.posexplode("keys").alias("pos", "key"))
    parts = stored(parts.join(names, "key").select("row", "n", "pos", "name"), "named-blocks")
    longest = rows.agg(F.max(F.size("keys"))).first()[0] or 1
    finished = parts.where("n = 1").select("row", "name")
    level = 0
    while longest > 1:
        level += 1
        half = F.col("pos") % 2 == 0
        pairs = (
            parts.where("n > 1")
            .groupBy("row", F.ceil(F.col("n") / 2).cast("int").alias("n"), F.shiftright("pos", 1).alias("pos"))
            .agg(
                F.max(F.when(half, F.col("name"))).alias("left"),
                F.coalesce(F.max(F.when(~half, F.col("name"))), F.lit(-1)).alias("right"),
            )
        )
        pairs = stored(pairs, "pairs")
        names = stored(_named(pairs.select("left", "right").distinct(), ["left", "right"], level), "pair-names")
        parts = stored(pairs.join(names, ["left", "right"]).select("row", "n", "pos", "name"), "named-pairs")
        finished = finished.unionByName(parts.where("n = 1").select("row", "name"))
        longest = -(-longest // 2)
    return rows.select("row", F.col("id").alias(id_col), "text_sha256", *own_keys).join(finished, "row")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Every row with the group of equal texts it belongs to.

    Returns ``id_col, keep_id, group_size, kept, text_sha256, text_a, text_b``. One row of each
    group is kept: that with the largest id, null being the smallest; of rows
    that repeat this id, one.
    """
    named = stored(name_texts(docs, id_col, text_col, **options), "text-names")
    groups = named.groupBy("name").agg(
        F.max(F.struct(F.col(id_col).alias("id"), "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")
    )
    # Stored, so that Spark can split the rows of a hot group in the join.
    return named.join(stored(groups, "copy-groups"), "name").select(
        id_col,
        F.col("keep.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
        "text_a",
        "text_b",
    )
