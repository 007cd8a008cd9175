"""Token operators against the tokenizer libraries, on texts made up for the tests."""

import os
import random
import uuid
import zlib
from collections import defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from trailkit.llm.common import new_folder
from trailkit.llm.packing import pack_documents
from trailkit.llm.text_encoder import TextEncoder
from trailkit.llm.token_counts import TokenCounter, count_tokens
from trailkit.llm.token_store import EliasFano, read_token_store, write_token_store

FOLDER = os.environ["TOKENIZER_DIR"]
JSON_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
SIGNS = list("aZé ß\n\t  .,'!<|>_0²\u00a0\u2003\x1c漢😀Σσ") + ["<|endoftext|>", " 's", "'ll", " the", " Émile"]


def odd_texts(n: int) -> list[str]:
    rng = random.Random(7)
    return ["".join(rng.choices(SIGNS, k=rng.randint(0, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = [*odd_texts(60), None, "", "word " * 3000, "repeated", "repeated"]
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x"), (0, "same id", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, start string")


@pytest.mark.parametrize("name", JSON_FILES)
def test_encoder_equals_library(name):
    path = os.path.join(FOLDER, name)
    encoder, library = TextEncoder(path), Tokenizer.from_file(path)
    assert encoder.by_unit
    for text in odd_texts(5000):
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == ids


@pytest.mark.parametrize("n,top", [(0, 0), (1, 0), (1, 10**12), (500, 20), (500, 10**9), (5, 2**62)])
def test_elias_fano_round_trip(n, top):
    values = np.sort(np.random.default_rng(n).integers(0, top + 1, n))
    packed = EliasFano(EliasFano.encode(values))
    assert packed.values().tolist() == values.tolist()
    assert [packed.select(i) for i in range(n)] == values.tolist()
    with pytest.raises(IndexError):
        packed.select(n)


def test_store_round_trip(spark, docs):
    path = os.path.join(FOLDER, JSON_FILES[0])
    folder = new_folder(spark, "store")
    write_token_store(docs, folder, path, end_id=2, block_ids=500)
    rows = read_token_store(spark, folder).orderBy("start").collect()
    library, at, want = Tokenizer.from_file(path), 0, defaultdict(list)
    for r in docs.collect():
        want[r.doc_id].append(library.encode(r.text or "", add_special_tokens=False).ids + [2])
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in docs.collect()), key=lambda x: (x is not None, x))
    for r in rows:
        ids = np.frombuffer(r.ids, f"<u{r.id_bytes}").tolist()
        want[r.doc_id].remove(ids)
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    write_token_store(docs.limit(0), f"{folder}-{uuid.uuid4().hex}", path, end_id=2)


def test_chunked_counts_equal_whole_texts(spark, docs):
    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    texts = ["a" * 3000, " " * 3000, "漢字😀é" * 500, "ab" * 600 + " c" * 900, "<s> </s>" * 300, *odd_texts(50)]
    texts += ["".join(odd_texts(100))]
    assert TokenCounter(path, chunk=300, overlap=10).count(texts) == [len(library.encode(t)) for t in texts]
    got = count_tokens(docs, path, chunk=300, overlap=10).collect()
    want = [(r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or ""))) for r in docs.collect()]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert count_tokens(docs.limit(0), path).count() == 0


def test_packing_keeps_every_id_once(docs):
    path = os.path.join(FOLDER, JSON_FILES[1])
    library = Tokenizer.from_file(path)
    pieces = pack_documents(docs.where("doc_id > 0"), path, end_id=0, length=64, open_sequences=3).collect()
    texts = {r.doc_id: r.text or "" for r in docs.where("doc_id > 0").collect()}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert set(by_doc) == set(texts)
    for doc, own in by_doc.items():
        own.sort(key=lambda p: p.start)
        ids = [i for p in own for i in np.frombuffer(p.ids, f"<u{p.id_bytes}").tolist()]
        assert ids == library.encode(texts[doc], add_special_tokens=False).ids + [0]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        size = sum(p.length for p in own)
        assert size <= 64 and size & (size - 1) == 0
    assert pack_documents(docs, path, end_id=0, length=64).where("doc_id is null").count() >= 1
    assert pack_documents(docs.limit(0), path, end_id=0).count() == 0
