"""Exact row numbering that never funnels one large group through one task.

``Window.partitionBy(key)`` sends every row of a key to a single task, so a key
holding a third of the data would run on one core. These helpers split the
work instead:

* :func:`number_within_groups` numbers rows inside each group. Rows are
  windowed per ``(group, slice)``, where the slice is a value that grows
  with the order (an hour of time, ``order div chunk`` for an integer
  order), and each slice then adds the sizes of the earlier slices of its
  group (one small row per slice).
* :func:`global_row_number` numbers all rows of a frame in a total order:
  range partitioning sorts the data across tasks, each task numbers its own
  rows, and a table of per-partition sizes (one row per partition, so its
  size is bounded by the partition count) gives the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailkit.session import work_dir

DEFAULT_CHUNK = 1 << 20


def number_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    chunk: Column,
    out: str = "seq",
    base: int = 1,
) -> DataFrame:
    """Add ``out`` = position (from ``base``) of each row within its group in the order ``order_cols``.

    ``chunk`` must be a value that never decreases along ``order_cols``
    (for example the hour of the first order column). Rows are numbered
    inside each ``(group, chunk)`` slice, and each slice adds the sizes of
    the earlier slices of its group, taken from a table with one row per
    slice. The order (ascending, nulls first) must be free of ties and every
    column orderable; the result is deterministic.

    The slice window orders by one struct of the order values followed by
    all other columns. Both the rows and the slice sizes come out of that
    window, and both need the whole struct, so Spark shuffles the input
    once and computes whatever produced ``df`` once, not once per branch.
    """
    row = "_row"
    orders = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    rest = [c for c in df.columns if c not in group_cols]
    packed = df.select(
        # Nulls inside a struct equal each other, so a plain join on it finds null groups too.
        F.struct(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(group_cols)], chunk.alias("_chunk")).alias("_slice"),
        F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(orders)], *rest).alias(row),
    )
    slice_window = Window.partitionBy("_slice")
    local = packed.withColumn(
        "_local", F.row_number().over(slice_window.orderBy(row)) - 1
    ).withColumn("_size", F.count(F.lit(1)).over(slice_window))
    before = Window.partitionBy(*[f"_slice._g{i}" for i in range(len(group_cols))]).orderBy("_slice._chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # There can be almost as many slices as rows; the rows lie sorted by slice already, so a merge join moves only the sizes.
    offsets = local.filter(F.col("_local") == 0).select(
        "_slice", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    ).hint("merge")
    joined = local.join(offsets, "_slice")
    groups = {c: F.col(f"_slice._g{i}").alias(c) for i, c in enumerate(group_cols)}
    return joined.select(
        *[groups[c] if c in groups else F.col(f"{row}.{c}").alias(c) for c in df.columns],
        (F.col("_offset") + F.col("_local") + F.lit(base)).alias(out),
    )


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    out: str = "rank0",
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Add ``out`` = 0-based position of each row within its group, ordered by ``order_col``.

    ``order_col`` must be a unique, non-null integer (such as a file-order
    column); slices of ``chunk`` consecutive order values hold at most
    ``chunk`` rows, so no window partition grows with the group.
    """
    return number_within_groups(
        df, group_cols, [order_col], F.floor(F.col(order_col) / F.lit(chunk)), out=out, base=0
    )


def global_row_number(
    df: DataFrame,
    order_cols: Sequence[Column | str],
    out: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = 1-based position of each row in the total order ``order_cols``.

    ``order_cols`` must break all ties. The per-partition size table has one
    row per range partition, so broadcasting it is bounded by ``partitions``.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions") or "200")
    work_dir(df.sparkSession)
    # Positions depend on the range bounds, which are sampled from the input;
    # the checkpoint fixes them once so the sizes and the rows agree, and it
    # survives lost executors.
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", 33))
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
        .checkpoint()
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    joined = ranged.join(F.broadcast(offsets), "_part")
    return joined.select(
        *df.columns, (F.col("_offset") + F.col("_pos") + 1).alias(out)
    )


def top_k(df: DataFrame, order_cols: Sequence[Column | str], k: int, out: str = "rank") -> DataFrame:
    """The first ``k`` rows in a total order with a 1-based rank.

    ``orderBy().limit()`` plans as TakeOrderedAndProject (each task keeps its
    own top k), so the final window sees at most ``k`` rows.
    """
    head = df.orderBy(*order_cols).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order_cols)).alias(out), *df.columns)
