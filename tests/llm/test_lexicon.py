"""Token ids and texts of the lexicon encoder against the tokenizer library; texts are made up for the test."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trailkit.llm import lexicon
from trailkit.llm.lexicon import Lexicon, build_lexicon, compile_lexicon, decode_ids, encode_texts

TEXTS = [
    "", None, "walking talking, it's  the\n\n end \t", "Ünïcödé naïve été 日本語 ١٢٣ ½ 😀👩‍👩‍👧", "a<|endoftext|>b <|endoftext|>",
    "\x00\x1c\x85  x​", "'s 'sx can't WON'T", " " * 3000 + "x", "word " * 5000, "z" * 20_000, "\U00033400 Ᲊ new letters", "Ã©�",
]


@pytest.fixture
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_and_texts_equal_the_library(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(lexicon, "PART_CHARS", 1000)
    monkeypatch.setattr(lexicon, "MAX_RECENT", 5)
    docs = spark.createDataFrame(list(enumerate(TEXTS * 2)), "doc_id long, text string").repartition(3)
    docs = docs.withColumn("word", F.lit("kept"))
    library = Tokenizer.from_file(tokenizer)
    for size in (0, 30, 100_000):
        encoded = encode_texts(docs, tokenizer, build_lexicon(docs, tokenizer, size=size))
        rows = decode_ids(encoded, tokenizer, text_col="decoded").collect()
        assert len(rows) == 2 * len(TEXTS)
        for r in rows:
            want = library.encode(r.text or "", add_special_tokens=False).ids
            assert np.frombuffer(r.ids, "<u4").tolist() == want
            assert r.decoded == library.decode(want, skip_special_tokens=False) == (r.text or "")
            assert r.word == "kept"
    assert encode_texts(docs.limit(0), tokenizer, build_lexicon(docs.limit(0), tokenizer)).count() == 0


def test_a_worker_holds_few_texts_at_once():
    rows = pa.array([str(i) for i in range(2 * lexicon.SLICE_ROWS + 1)])
    taken = []
    lengths = [len(part) for part in lexicon._converted([rows], lambda v: taken.append(v) or v, pa.string())]
    assert taken == rows.to_pylist() and lengths == [lexicon.SLICE_ROWS, lexicon.SLICE_ROWS, 1]


def test_latin_texts_split_as_all_others():
    for c in map(chr, range(0x20D0)):
        if not lexicon._BEYOND_LATIN(c):
            for text in (f"a{c}a", f"1{c}1", f" {c} .{c}. {c}{c}", f"'{c}s", f"{c}'ll \n{c}", f"\n\n {c}"):
                assert lexicon._LATIN_WORDS(text) == lexicon._WORDS(text)


def test_ids_that_are_no_text(spark, tokenizer):
    ids = [[50256, 162, 245], [162], [162, 162, 64, 97], list(range(0, 50257, 7))]
    rows = spark.createDataFrame([(bytearray(np.array(i, "<u4").tobytes()),) for i in ids] + [(None,)], "ids binary")
    library = Tokenizer.from_file(tokenizer)
    got = [r.text for r in decode_ids(rows, tokenizer).collect()]
    assert got == [library.decode(i, skip_special_tokens=False) for i in ids] + [""]


def test_transducer_shares_endings_and_knows_only_its_words(tmp_path):
    words = {f"{a}{b}".encode(): (ord(a[0]), n) for a in ("walk", "talk", "balk") for b, n in (("ing", 1), ("ed", 2), ("", 3))}
    words |= {b"w": (9,), b"xing": (7, 1), "é".encode(): ()}
    path = tmp_path / "lexicon"
    path.write_bytes(compile_lexicon(words))
    found = Lexicon(str(path))
    for word, ids in words.items():
        assert np.frombuffer(found.get(word), "<u4").tolist() == list(ids)
    assert [found.get(w) for w in (b"walki", b"walks", b"q", b"walkingx", b"\xc3")] == [None] * 5
    # One state each for: the start, a letter, "al" twice, the shared "k", "i", "n", "e", both ends, and few more.
    assert len(found.finals) < 20
