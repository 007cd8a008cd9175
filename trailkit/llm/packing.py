"""Packing documents into fixed-length training sequences with bounded memory.

Each task keeps a fixed number of open sequences. A document's whole windows
leave at once; its rest goes into the open sequence it fits best. Where none has
room, the fullest one is topped up with the head of the rest and leaves full.
What is open at a task's end is merged with the leftovers of other tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkit.llm.common import stored
from trailkit.llm.text_encoder import text_encoder

OPEN_SEQUENCES = 64
MERGED_TASKS = 256
_PIECES = (
    "doc_id string, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, ids binary, id_bytes int"
)
_COLUMNS = [c.split()[0] for c in _PIECES.split(", ")]


class _Packer:
    """Open sequences of one task; finished pieces collect in ``out``."""

    def __init__(self, length: int, open_sequences: int, first_id: int):
        self.length, self.most, self.next_id = length, open_sequences, first_id
        self.open: list[tuple[int, list[tuple]]] = []  # tokens held, pieces
        self.out: list[tuple] = []

    def emit(self, pieces: list[tuple]) -> None:
        at = 0
        for doc, start, ids, total in pieces:
            crc = zlib.crc32(ids.astype("<u4").tobytes())
            self.out.append(
                (doc, start, len(ids), crc, total, self.next_id, at, ids.tobytes(), ids.dtype.itemsize)
            )
            at += len(ids)
        self.next_id += 1

    def add(self, doc: str | None, start: int, ids: np.ndarray, total: int) -> None:
        """Place one document, or a piece of one that starts at its id number ``start``."""
        while len(ids) >= self.length:
            self.emit([(doc, start, ids[: self.length], total)])
            start, ids = start + self.length, ids[self.length :]
        if not len(ids):
            return
        fits = [i for i, (held, _) in enumerate(self.open) if held + len(ids) <= self.length]
        if fits:
            best = max(fits, key=lambda i: self.open[i][0])
        elif len(self.open) < self.most:
            self.open.append((0, []))
            best = len(self.open) - 1
        else:
            best = max(range(len(self.open)), key=lambda i: self.open[i][0])
            held, pieces = self.open.pop(best)
            room = self.length - held
            self.emit([*pieces, (doc, start, ids[:room], total)])
            self.open.append((0, []))
            start, ids, best = start + room, ids[room:], len(self.open) - 1
        held, pieces = self.open[best]
        pieces.append((doc, start, ids, total))
        if held + len(ids) == self.length:
            self.emit(self.open.pop(best)[1])
        else:
            self.open[best] = (held + len(ids), pieces)

    def merge_open(self) -> list[tuple]:
        """Pour the open sequences into full ones; return the pieces of the last, partial one."""
        pieces = [p for _, held in sorted(self.open, key=lambda x: -x[0]) for p in held]
        self.open = []
        row: list[tuple] = []
        room = self.length
        for doc, start, ids, total in pieces:
            while len(ids) >= room:
                self.emit([*row, (doc, start, ids[:room], total)])
                start, ids, row, room = start + room, ids[room:], [], self.length
            if len(ids):
                row.append((doc, start, ids, total))
                room -= len(ids)
        return row

    def emit_powers(self, pieces: list[tuple]) -> None:
        """Cut a partial sequence into lengths that are powers of two, which need no padding."""
        left = sum(len(p[2]) for p in pieces)
        row: list[tuple] = []
        room = 1 << left.bit_length() >> 1
        for doc, start, ids, total in pieces:
            while len(ids):
                part = ids[:room]
                row.append((doc, start, part, total))
                start, ids, room, left = start + len(part), ids[len(part) :], room - len(part), left - len(part)
                if not room:
                    self.emit(row)
                    row, room = [], 1 << left.bit_length() >> 1

    def take(self) -> pd.DataFrame:
        out, self.out = self.out, []
        return pd.DataFrame(out, columns=_COLUMNS)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    length: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
    open_sequences: int = OPEN_SEQUENCES,
) -> DataFrame:
    """Pieces of documents and their places in sequences of ``length`` ids.

    Every document's ids, ``end_id`` last, lie in exactly one piece each; a
    null text counts as empty and gives ``end_id`` alone. Sequences are full,
    but for a few whose length is a smaller power of two. Repeated and null ids
    are packed like others.

    Returns ``id_col, start, length, ids_crc32, doc_tokens, sequence_id,
    offset, ids, id_bytes``; ``ids`` holds the piece's packed ids.
    """

    def pack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(tokenizer)
        end = np.array([end_id], encoder.dtype).tobytes()
        packer = _Packer(length, open_sequences, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for doc, text in zip(batch["id"], batch["text"]):
                ids = np.frombuffer((encoder.encode(text) if text else b"") + end, encoder.dtype)
                packer.add(doc, 0, ids, len(ids))
                if len(packer.out) >= 2000:
                    yield packer.take()
        rest = packer.merge_open()
        yield packer.take()
        packer.next_id = -1 - TaskContext.get().partitionId()
        packer.emit(rest)
        yield packer.take()

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["sequence_id", "offset"], ascending=[False, True])
        packer = _Packer(length, open_sequences, (1 << 62) + (int(-group["sequence_id"].max() - 1) << 20))
        pieces = [
            (r.doc_id, r.start, np.frombuffer(r.ids, f"<u{r.id_bytes}"), r.doc_tokens) for r in group.itertuples()
        ]
        packer.open = [(0, pieces)]
        packer.emit_powers(packer.merge_open())
        return packer.take()

    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    packed = stored(rows.mapInPandas(pack, _PIECES), "packed")
    # Each task leaves at most one partial sequence, marked by a negative id; a group merges up to 256.
    left = packed.where("sequence_id < 0")
    merged = left.groupBy(F.floor((-F.col("sequence_id") - 1) / MERGED_TASKS)).applyInPandas(merge, _PIECES)
    pieces = packed.where("sequence_id >= 0").unionByName(merged)
    return pieces.select(F.col("doc_id").cast(docs.schema[id_col].dataType).alias(id_col), *_COLUMNS[1:])
