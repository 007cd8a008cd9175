"""Token-id blocks with Elias-Fano document boundaries.

A store is a Parquet folder with one row per block of about a million ids. A
row holds the block's concatenated ids as one packed binary value, the ends of
its documents and their ids as Elias-Fano sequences, and its place in the
corpus order. A boundary costs about two bits plus the logarithm of the mean
document length instead of 64 bits, and ``EliasFano.select`` finds the offset of
any document without decoding the others.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailkit.llm.text_encoder import text_encoder

BLOCK_IDS = 1 << 20
_SAMPLE = 64
STORE_SCHEMA = (
    "shard int, block int, n_docs long, n_ids long, id_bytes int, ids binary, "
    "ends binary, n_null long, first_doc long, doc_ids binary"
)


class EliasFano:
    """A non-decreasing sequence of non-negative integers in near-minimal space.

    Each value's low bits are packed; its high bits are kept in unary in a bit
    array, where the position of the i-th one gives the i-th high part. The
    positions of every 64th one are kept so that ``select`` reads a short span.
    """

    _HEAD = struct.Struct("<QBQ")

    def __init__(self, data: bytes):
        self.n, self.low_bits, high_bytes = self._HEAD.unpack_from(data)
        at = self._HEAD.size
        low_bytes = (self.n * self.low_bits + 7) // 8
        self.low = np.frombuffer(data, np.uint8, low_bytes, at)
        self.high = np.frombuffer(data, np.uint8, high_bytes, at + low_bytes)
        self.samples = np.frombuffer(data, "<u4", -(-self.n // _SAMPLE), at + low_bytes + high_bytes)

    @classmethod
    def encode(cls, values: np.ndarray) -> bytes:
        values = np.asarray(values, np.uint64)
        n = len(values)
        top = int(values[-1]) if n else 0
        low_bits = max(0, ((top + 1) // max(n, 1)).bit_length() - 1)
        bits = np.empty((n, low_bits), np.uint8)
        for j in range(low_bits):
            bits[:, j] = (values >> np.uint64(j)) & np.uint64(1)
        low = np.packbits(bits, bitorder="little")
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        bits[ones] = 1
        high = np.packbits(bits, bitorder="little")
        head = cls._HEAD.pack(n, low_bits, len(high))
        return head + low.tobytes() + high.tobytes() + ones[::_SAMPLE].astype("<u4").tobytes()

    def _lows(self, start: int, count: int) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(count, np.int64)
        first, last = start * self.low_bits, (start + count) * self.low_bits
        bits = np.unpackbits(self.low[first // 8 : -(-last // 8)], bitorder="little")
        bits = bits[first % 8 : first % 8 + last - first].reshape(count, self.low_bits)
        return sum(bits[:, j].astype(np.int64) << j for j in range(self.low_bits))

    def select(self, i: int) -> int:
        """The i-th value, reading only the span between two kept positions."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        k = i // _SAMPLE
        start = int(self.samples[k])
        end = int(self.samples[k + 1]) + 1 if k + 1 < len(self.samples) else 8 * len(self.high)
        bits = np.unpackbits(self.high[start // 8 : -(-end // 8)], bitorder="little")[start % 8 :]
        one = start + int(np.flatnonzero(bits)[i - k * _SAMPLE])
        return (one - i) << self.low_bits | int(self._lows(i, 1)[0])

    def values(self) -> np.ndarray:
        """The whole sequence."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.n]
        return (ones - np.arange(self.n)) << self.low_bits | self._lows(0, self.n)


def _block(shard: int, number: int, ids: list[bytes], docs: list[int | None], width: int) -> dict:
    named = np.array([d for d in docs if d is not None], np.int64)
    first = int(named[0]) if len(named) else 0
    return {
        "shard": shard,
        "block": number,
        "n_docs": len(docs),
        "n_ids": sum(map(len, ids)) // width,
        "id_bytes": width,
        "ids": b"".join(ids),
        "ends": EliasFano.encode(np.cumsum([len(x) // width for x in ids])),
        "n_null": len(docs) - len(named),
        "first_doc": first,
        "doc_ids": EliasFano.encode(named.view(np.uint64) - np.uint64(first % (1 << 64))),
    }


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_ids: int = BLOCK_IDS,
) -> None:
    """Encode every document in ascending id order and write the ids to ``folder``.

    Each document's ids end with ``end_id``; a null text counts as empty. Rows
    with a null id come first; rows that repeat an id are all kept, in any
    order among themselves. A block closes once it holds ``block_ids`` ids, so
    memory is bounded by that and the longest document.
    """

    def encode(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(tokenizer)
        end, width = np.array([end_id], encoder.dtype).tobytes(), encoder.dtype.itemsize
        shard, number, size = TaskContext.get().partitionId(), 0, 0
        ids: list[bytes] = []
        names: list[int | None] = []
        for batch in batches:
            for missing, name, text in zip(batch["doc"].isna(), batch["doc"], batch["text"]):
                ids.append((encoder.encode(text) if text else b"") + end)
                names.append(None if missing else int(name))
                size += len(ids[-1]) // width
                if size >= block_ids:
                    yield pd.DataFrame([_block(shard, number, ids, names, width)])
                    ids, names, number, size = [], [], number + 1, 0
        if ids:
            yield pd.DataFrame([_block(shard, number, ids, names, width)])

    # A nullable id would reach pandas as a float, so it travels as text.
    (
        docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).alias("text"))
        .repartitionByRange("key")
        .sortWithinPartitions("key")
        .select(F.col("key").cast("string").alias("doc"), "text")
        .mapInPandas(encode, STORE_SCHEMA)
        .write.option("compression", "zstd")
        .parquet(folder)
    )


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a store: ``doc_id, start, n_tokens, ids_crc32, ids, id_bytes``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is taken
    over the ids as little-endian unsigned 32-bit integers; ``ids`` is their
    packed form of ``id_bytes`` each.
    """

    def decode(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ends = EliasFano(row.ends).values()
                starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                ids = np.frombuffer(row.ids, f"<u{row.id_bytes}")
                names = EliasFano(row.doc_ids).values() + row.first_doc
                yield pd.DataFrame(
                    {
                        "shard": row.shard,
                        "block": row.block,
                        "doc_id": pd.array([None] * row.n_null + names.tolist(), "Int64"),
                        "start": starts,
                        "n_tokens": ends - starts,
                        "ids_crc32": [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends)],
                        "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends)],
                        "id_bytes": row.id_bytes,
                    }
                )

    store = spark.read.schema(STORE_SCHEMA).parquet(folder)
    in_shard = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard: as many as the writing job had tasks.
    shards = store.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))
    bases = (
        store.select("shard", "block", F.coalesce(F.sum("n_ids").over(in_shard), F.lit(0)).alias("block_start"))
        .join(shards, "shard")
        .select("shard", "block", (F.col("shard_start") + F.col("block_start")).alias("base"))
    )
    rows = store.mapInPandas(
        decode,
        "shard int, block int, doc_id long, start long, n_tokens long, ids_crc32 long, ids binary, id_bytes int",
    )
    return rows.join(bases, ["shard", "block"]).select(
        "doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids_crc32", "ids", "id_bytes"
    )
