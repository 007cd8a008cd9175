"""Helpers shared by the corpus operators: stored intermediates and ASCII lower-casing."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkit.session import work_path


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path in the session's shared work folder."""
    return work_path(spark, "corpus", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared work folder and read it back.

    The copy cuts the lineage, outlives lost executors, and fixes values, such
    as generated row ids, that a second evaluation could give differently.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as make it new to ``df``; case does not count."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


#: Rows of a few numbers or short words each; about 100 MB at most once broadcast.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(table: DataFrame, size: int | None = None) -> DataFrame:
    """A stored narrow table, marked for broadcast if it has at most ``BROADCAST_ROWS`` rows.

    ``size`` is its size where rows hold arrays: their entries in all. A larger
    table is joined by a shuffle. Without the mark, Spark would shuffle the texts
    on the other side before it learns that this side is small.
    """
    size = table.count() if size is None else size
    return F.broadcast(table) if size <= BROADCAST_ROWS else table


def text_keys(text: Column) -> dict[str, Column]:
    """Two hashes that tell texts apart; with an id they name a row. Null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return {"text_a": F.xxhash64(F.lit(0), text), "text_b": F.xxhash64(F.lit(1), text)}


def drop_rows(docs: DataFrame, judged: DataFrame, id_col: str = "doc_id", text_col: str = "text", once: bool = False) -> DataFrame:
    """``docs`` without the rows that ``judged`` marks as not ``kept``.

    ``judged`` has ``id_col, text_a, text_b, kept`` for every row. Of rows that
    repeat both id and text, ``once`` keeps one if any of them is kept. Columns
    stay as they are; only the marked rows are joined, not the whole table.
    """
    id_, a, b = "id", "text_a", "text_b"
    marks = judged.groupBy(F.col(id_col).alias(id_), a, b).agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n"))
    marks = stored(marks.where(~F.col("kept") | (F.lit(once) & (F.col("n") > 1))), "marked-rows")
    # The columns of the documents stay together in one, so that no name can clash.
    keys = F.struct(F.col(id_col).alias(id_), *(c.alias(n) for n, c in text_keys(F.col(text_col)).items()))
    rows = docs.select(F.struct("*").alias("row"), keys.alias("key"))
    same = F.col(f"key.{id_}").eqNullSafe(F.col(id_)) & (F.col(f"key.{a}") == F.col(a)) & (F.col(f"key.{b}") == F.col(b))
    met = rows.join(broadcast_if_small(marks), same, "left")
    left = met.where("kept is null")
    if once:
        left = left.unionByName(met.where("kept").dropDuplicates(["key"]))
    return left.select("row.*")
