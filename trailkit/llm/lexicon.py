"""Byte-level BPE with a lexicon of frequent words in a minimal transducer.

Spark counts the words of all texts. The most frequent ones are encoded once and
compiled into an acyclic automaton whose arcs carry token ids: words share their
beginnings and, since ids leave as early as they are certain, their endings too.
The automaton is one file that Spark sends to every node and workers map into
memory, so all of a node's workers share one copy. Words that it lacks are merged
by the tokenizer's own rules, so ids always equal the library's.
"""

from __future__ import annotations

import json
import mmap
import os
import re
import tempfile
import uuid
from array import array
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import cache, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trailkit.llm.common import stored

#: Words in the automaton; about 20 bytes each.
LEXICON_SIZE = 100_000
#: Frequent words are short; longer ones are left to the merge rules.
MAX_WORD_BYTES = 48
#: Different words that a task counts before it hands them on.
MAX_COUNTED = 100_000
#: Texts are cut into words in parts of about this many characters.
PART_CHARS = 1_000_000
#: Words outside the lexicon whose ids a worker keeps at once; about 150 bytes each.
MAX_RECENT = 50_000
#: Texts or id lists that a worker holds as Python objects at once.
SLICE_ROWS = 256

#: How byte-level models cut a text into words.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+").findall
#: The same for texts of Latin letters alone, whose characters can be listed; this is twice as fast.
_LETTERS, _DIGITS, _SPACES = "A-Za-zªµºÀ-ÖØ-öø-\u024F", "0-9²³¹¼½¾", r"\t-\r \x85\xA0"
_LATIN_WORDS = re.compile(
    f" ?[{_LETTERS}]+| ?[{_DIGITS}]+|'(?:[stmd]|re|ve|ll)| ?[^{_SPACES}{_LETTERS}{_DIGITS}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+"
).findall
_BEYOND_LATIN = re.compile("[^\u0000-\u024F\u2010-\u2027\u2030-\u205E\u20AC]").search
#: A single space between a word and a letter always begins the next word.
_CUT = re.compile(r"(?<=\S) (?=[A-Za-z])")
#: Scripts in which all libraries agree on what is a letter or a digit; others keep getting new ones.
_UNSETTLED = re.compile(
    "[^\u0000-\u052F\u0590-\u07FF\u0900-\u0BFF\u0E00-\u0E7F\u1E00-\u206F\u20A0-\u2FFF"
    "\u3000-\u312F\u4E00-\u9FA5\uAC00-\uD7A3\uFF00-\uFFEF\U0001F000-\U0001FAFF]"
).search


def _byte_symbols() -> dict[int, str]:
    """The symbol by which byte-level models write each byte: printable ones as themselves, others from 256 on."""
    others = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    return {b: chr(256 + others.index(b)) if b in others else chr(b) for b in range(256)}


def _slices(column: pa.Array) -> Iterator[list]:
    """The values of a column, a few at a time, so that a batch of long texts never stands in memory twice."""
    for at in range(0, len(column), SLICE_ROWS):
        yield column.slice(at, SLICE_ROWS).to_pylist()


def _converted(columns: Iterable[pa.Array], convert: Callable, kind: pa.DataType) -> Iterator[pa.Array]:
    """``convert`` of every value, handed on in short arrays."""
    for column in columns:
        for values in _slices(column):
            yield pa.array([convert(v) for v in values], kind)


def _parts(text: str) -> Iterator[str]:
    """The text in parts that end between words."""
    start = 0
    while len(text) - start > PART_CHARS:
        cut = _CUT.search(text, start + PART_CHARS)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


class WordModel:
    """The tokenizer file's rules for splitting texts and merging one word."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(self.tokenizer.to_str())
        pre = spec["pre_tokenizer"] or {}
        if pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or spec["normalizer"] or not pre.get("use_regex", True):
            raise ValueError(f"not a plain byte-level tokenizer: {path}")
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = re.compile("|".join(map(re.escape, self.added)) or r"(?!)").search
        self.symbols = _byte_symbols()

    def words(self, text: str) -> Iterator[list[str]] | None:
        """The words of a text in lists, or None where only the library can tell them."""
        if not text.isascii() and _UNSETTLED(text) or self.special(text):
            return None
        latin = text.isascii() or not _BEYOND_LATIN(text)
        return map(_LATIN_WORDS if latin else _WORDS, _parts(text))

    def merge(self, word: str) -> tuple[int, ...]:
        symbols = word.encode().decode("latin-1").translate(self.symbols)
        return tuple([t.id for t in self.tokenizer.model.tokenize(symbols)])

    def whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id stands for; an id in no word stands for its own text."""
        back = {ord(s): b for b, s in self.symbols.items()}
        size = self.tokenizer.get_vocab_size()
        tokens = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        return [t.encode() if t in self.added else t.translate(back).encode("latin-1") for t in tokens]


@cache
def word_model(path: str) -> WordModel:
    """The worker process's copy of the rules in ``path``."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordModel(path)


def compile_lexicon(ids_of: dict[bytes, tuple[int, ...]]) -> bytes:
    """The smallest acyclic transducer that maps each word's bytes to its ids, as one block of bytes.

    A state holds its arcs in a row; an arc has a byte, a target and the ids that
    are certain once it is taken. Ids left over at a word's end belong to its state.
    States that accept the same endings with the same ids are one state.
    """
    words = sorted(ids_of.items())
    states: dict[tuple, int] = {}

    def state(lo: int, hi: int, depth: int) -> tuple[int, tuple[int, ...]]:
        """The state after the ``depth`` bytes that words lo to hi share, and the ids they all begin with."""
        final = [words[lo][1]] if len(words[lo][0]) == depth else []
        at, arcs = lo + len(final), []
        while at < hi:
            byte, end = words[at][0][depth], at + 1
            while end < hi and words[end][0][depth] == byte:
                end += 1
            arcs.append((byte, *state(at, end, depth + 1)))
            at = end
        certain = os.path.commonprefix(final + [ids for *_, ids in arcs])
        n = len(certain)
        key = (final[0][n:] if final else None, tuple((byte, target, ids[n:]) for byte, target, ids in arcs))
        return states.setdefault(key, len(states)), certain

    # The word without bytes keeps the first state's ids empty, as nothing is certain there.
    words.insert(0, (b"", ()))
    start, _ = state(0, len(words), 0)
    arcs = [arc for _, row in states for arc in row]
    finals = [(-1, ()) if ids is None else (1, ids) for ids, _ in states]
    pool, offset = {}, 0
    for ids in [ids for *_, ids in arcs] + [ids for _, ids in finals]:
        if ids not in pool:
            pool[ids] = offset
            offset += len(ids)
    firsts = np.cumsum([0] + [len(row) for _, row in states])
    numbers = [
        [start, len(states), len(arcs), offset],
        firsts,
        [target for _, target, _ in arcs],
        [pool[ids] for *_, ids in arcs],
        [len(ids) for *_, ids in arcs],
        [pool[ids] for _, ids in finals],
        [known * (len(ids) + 1) for known, ids in finals],
        [i for ids in pool for i in ids],
    ]
    return b"".join(np.array(n, "<i4").tobytes() for n in numbers) + bytes(byte for byte, *_ in arcs)


class Lexicon:
    """Reads a compiled transducer from a file mapped into memory."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        numbers = memoryview(self.map)[: len(self.map) // 4 * 4].cast("i")
        self.start, states, arcs, pool = numbers[:4]
        at, parts = 4, []
        for size in (states + 1, arcs, arcs, arcs, states, states, pool):
            parts.append(numbers[at : at + size])
            at += size
        self.firsts, self.targets, self.outs, self.out_sizes, self.finals, self.final_sizes, self.pool = parts
        self.bytes_at = at * 4

    def get(self, word: bytes) -> bytes | None:
        """The word's ids as little-endian 32-bit numbers, or None if the lexicon lacks it."""
        state, out = self.start, b""
        for i in range(len(word)):
            arc = self.map.find(
                word[i : i + 1], self.bytes_at + self.firsts[state], self.bytes_at + self.firsts[state + 1]
            )
            if arc < 0:
                return None
            arc -= self.bytes_at
            if self.out_sizes[arc]:
                out += self.pool[self.outs[arc] : self.outs[arc] + self.out_sizes[arc]].tobytes()
            state = self.targets[arc]
        size = self.final_sizes[state]
        if size < 0:
            return None
        return out + self.pool[self.finals[state] : self.finals[state] + size - 1].tobytes()


class _Known(dict):
    """Ids of the words that a worker has met: all those of the lexicon, and the latest others."""

    def __init__(self, lexicon: Lexicon, model: WordModel):
        super().__init__()
        self.lexicon, self.model = lexicon, model
        self.others: list[str] = []

    def __missing__(self, word: str) -> bytes:
        ids = self.lexicon.get(word.encode())
        if ids is None:
            ids = array("I", self.model.merge(word)).tobytes()
            if len(word) > MAX_WORD_BYTES:
                return ids
            if len(self.others) >= MAX_RECENT:
                for other in self.others:
                    del self[other]
                self.others.clear()
            self.others.append(word)
        self[word] = ids
        return ids


@lru_cache(maxsize=1)
def _known_words(lexicon_path: str, tokenizer_path: str) -> _Known:
    """The worker's words of the lexicon in use; those of an earlier one are forgotten."""
    return _Known(Lexicon(lexicon_path), word_model(tokenizer_path))


def count_words(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """``word, n`` for every word of the texts; texts that the library splits itself are left out."""

    def counted(seen: Counter) -> pa.RecordBatch:
        return pa.record_batch({"word": pa.array(seen.keys(), pa.string()), "n": pa.array(seen.values(), pa.int64())})

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Words are counted for a new lexicon, so those of an earlier one need no more memory.
        _known_words.cache_clear()
        model, seen = word_model(tokenizer_path), Counter()
        for batch in batches:
            for text in chain.from_iterable(_slices(batch.column("text"))):
                for words in model.words(text) or ():
                    seen.update(words)
                if len(seen) > MAX_COUNTED:
                    yield counted(seen)
                    seen.clear()
        yield counted(seen)

    texts = docs.select(F.col(text_col).alias("text")).where("text != ''")
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, size: int) -> list[str]:
    """At most ``size`` of the most frequent words of ``word, n``; words of nearly equal counts come together or not at all.

    A few hundred classes of counts tell where to stop, so only the chosen words reach the driver.
    """
    short = counts.where(F.octet_length("word") <= MAX_WORD_BYTES)
    words = stored(short.select("word", F.floor(F.log2("n") * 8).alias("level")), "word-counts")
    lowest, total = None, 0
    for level, n in words.groupBy("level").count().orderBy(F.desc("level")).collect():
        total += n
        if total > size:
            break
        lowest = level
    return [] if lowest is None else [r.word for r in words.where(F.col("level") >= lowest).collect()]


def build_lexicon(docs: DataFrame, tokenizer_path: str, text_col: str = "text", size: int = LEXICON_SIZE) -> str:
    """Compile the most frequent words of ``docs``, at most ``size``, and send the file to all nodes; return its name."""
    words = frequent_words(count_words(docs, tokenizer_path, text_col), size)
    model = word_model(tokenizer_path)
    name = f"lexicon-{uuid.uuid4().hex}"
    # Spark copies the file from here to every node, and to those that join later.
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)
    with open(path, "wb") as file:
        file.write(compile_lexicon({w.encode(): model.merge(w) for w in words}))
    docs.sparkSession.sparkContext.addFile(path)
    return name


def encode_texts(docs: DataFrame, tokenizer_path: str, lexicon: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with ``ids_col`` added: each text's token ids as little-endian 32-bit numbers.

    Equal to the library's ``encode(text, add_special_tokens=False)`` without
    truncation or padding. Null and empty texts have no ids.
    """

    @F.arrow_udf("binary")
    def ids_of(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = word_model(tokenizer_path)
        known = _known_words(SparkFiles.get(lexicon), tokenizer_path).__getitem__

        def ids(text: str | None) -> bytes:
            words = model.words(text or "")
            if words is None:
                return model.whole(text).tobytes()
            return b"".join([b"".join(map(known, part)) for part in words])

        yield from _converted(columns, ids, pa.binary())

    return docs.withColumn(ids_col, ids_of(text_col))


def decode_ids(rows: DataFrame, tokenizer_path: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``rows`` with ``text_col`` added: the text of its ids, special tokens included.

    Bytes that are no UTF-8 become replacement characters; a null gives an empty text.
    """

    @F.arrow_udf("string")
    def text_of(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bytes_of = word_model(tokenizer_path).token_bytes().__getitem__

        def text(ids: bytes | None) -> str:
            return b"".join(map(bytes_of, memoryview(ids or b"").cast("I"))).decode("utf-8", "replace")

        yield from _converted(columns, text, pa.string())

    return rows.withColumn(text_col, text_of(ids_col))
