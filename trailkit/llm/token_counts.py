"""Token counts with a sentencepiece model, exact for documents of any length.

A long document is encoded in overlapping chunks. Two neighbouring chunks are
joined at a boundary that both of them have and that is proven stable: no piece
of the vocabulary holds the two characters at the boundary side by side, so no
merge can ever cross it, whatever stands further left or right.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 200


class TokenCounter:
    """Counts the tokens of texts; equal to encoding each of them whole."""

    def __init__(self, model: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.model = SentencePieceProcessor(model_file=model)
        self.chunk, self.overlap = chunk, overlap
        m = self.model
        pieces = (
            m.id_to_piece(i)
            for i in range(m.get_piece_size())
            if not (m.is_byte(i) or m.is_control(i) or m.is_unknown(i))
        )
        #: Pairs of characters that stand side by side in some piece.
        self.inner = {pair for piece in pieces for pair in zip(piece, piece[1:])}
        # Chunks can be cut by character only where the model keeps the text as it is.
        probe = "a  bﬁ é\n c "
        self.keeps_text = m.normalize(probe).lstrip("▁") == probe.replace(" ", "▁")

    def count(self, texts: list[str]) -> list[int]:
        short = [t if len(t) <= self.chunk or not self.keeps_text else "" for t in texts]
        counts = [len(x) for x in self.model.encode(short, num_threads=1)]
        return [n if s or not t else self._count_long(t) for n, s, t in zip(counts, short, texts)]

    def _starts(self, text: str) -> np.ndarray:
        """Where each token of ``text`` starts, in characters; the bytes of one character share its start."""
        found = np.array([p.begin for p in self.model.encode(text, return_type="proto").pieces])
        sizes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        width = 1 + (sizes > 0x7F) + (sizes > 0x7FF) + (sizes > 0xFFFF)
        return np.searchsorted(np.cumsum(width), found, side="right")

    def _stable(self, text: str, at: int) -> bool:
        a, b = ("▁" if c == " " else c for c in text[at - 1 : at + 1])
        return (a, b) not in self.inner

    def _count_long(self, text: str) -> int:
        """Tokens up to each splice come from the chunk on its left, the rest from the next."""
        total, begin, spliced = 0, 0, 0
        overlap = self.overlap
        while True:
            end = begin + self.chunk + overlap
            left = begin + self._starts(text[begin:end])
            if end >= len(text):
                return total + int(np.count_nonzero(left >= spliced))
            following = begin + self.chunk
            right = following + self._starts(text[following : end + self.chunk // 2])
            common = np.intersect1d(left, right)
            common = common[(common > following) & (common < end)]
            splice = next((int(p) for p in common if p > spliced and self._stable(text, int(p))), None)
            if splice is None:
                overlap *= 4
                continue
            total += int(np.count_nonzero((left >= spliced) & (left < splice)))
            begin, spliced, overlap = following, splice, self.overlap


@cache
def _counter(model: str, chunk: int, overlap: int) -> TokenCounter:
    return TokenCounter(model, chunk, overlap)


def count_tokens(
    docs: DataFrame,
    model: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk: int = CHUNK_CHARS,
    overlap: int = OVERLAP_CHARS,
) -> DataFrame:
    """``id_col, n_bytes, n_tokens`` of every row; a null text counts as empty.

    ``n_bytes`` is the UTF-8 length. Rows are independent, so repeated and null
    ids pass through; other columns are left out.
    """

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(model, chunk, overlap)
        for batch in batches:
            texts = batch.pop("text").fillna("").tolist()
            counts: list[int] = []
            for i in range(0, len(texts), 200):
                counts += counter.count(texts[i : i + 200])
            yield batch.assign(n_tokens=np.array(counts, np.int64))

    rows = docs.select(
        F.col(id_col).cast("string").alias("id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text_col).alias("text"),
    )
    counted = rows.mapInPandas(count, "id string, n_bytes long, n_tokens long")
    return counted.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "n_bytes", "n_tokens")
