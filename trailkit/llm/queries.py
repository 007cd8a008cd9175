"""Corpus queries over a folder of Parquet tables, one function ``(spark, data_dir)`` each.

Tokenizer files are found in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkit.llm.block_naming import exact_copies
from trailkit.llm.common import new_folder
from trailkit.llm.filter_audit import audit_filters
from trailkit.llm.lexicon import build_lexicon, decode_ids, encode_texts
from trailkit.llm.near_duplicates import near_duplicates
from trailkit.llm.packing import pack_documents
from trailkit.llm.personal_data import KINDS, find_personal_data, written_spans
from trailkit.llm.phrase_index import contamination
from trailkit.llm.quality_classifier import score_quality
from trailkit.llm.ranked_search import rank_documents
from trailkit.llm.repeated_passages import remove_repeats
from trailkit.llm.token_counts import count_tokens
from trailkit.llm.token_store import read_token_store, write_token_store
from trailkit.llm.url_rules import judge_urls

TOKEN_LIMIT = 4096
URL_RULES = [
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to a store and describe each document from the files."""
    folder = new_folder(spark, "token-store")
    write_token_store(documents(spark, data_dir), folder, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_token_store(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    counts = count_tokens(documents(spark, data_dir), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 1024 tokens; one row per piece."""
    pieces = pack_documents(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return pieces.drop("ids", "id_bytes")


def exact_text_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of texts that are equal but for the case of A-Z."""
    return exact_copies(documents(spark, data_dir)).drop("text_a", "text_b")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block or allow every page by the URL rules above."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, spark.createDataFrame(URL_RULES, "rule string, verdict string")).drop("url")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality; labels of held-out documents are never learned from."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    scores = score_quality(documents(spark, data_dir), labels)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of emails, IP addresses, card and phone numbers in every document.

    The counts and ``base_sha256`` cover the spans of checked shape; ``spans``
    also has those found by learned patterns.
    """
    found = find_personal_data(documents(spark, data_dir))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *(count(k.name) for k in KINDS),
        F.sha2(written_spans(F.col("base")), 256).alias("base_sha256"),
        written_spans(F.col("spans")).alias("spans"),
    )


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link documents that share 85 % of their three-word shingles; one row per document."""
    return near_duplicates(documents(spark, data_dir), shingle=3, percent=85).drop("text_a", "text_b")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document consists of passages of the benchmark."""
    tests = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return contamination(documents(spark, data_dir), tests).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut every string of 400 bytes that also starts elsewhere out of all documents."""
    rows = remove_repeats(documents(spark, data_dir), length=400, keep_first=False)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s.to - s["from"])
    return rows.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove per language, at every step of each order they can run in."""
    return audit_filters(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def round_trip_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with a lexicon of the corpus's frequent words, and decode the ids again."""
    docs, tokenizer = documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json")
    encoded = encode_texts(docs, tokenizer, build_lexicon(docs, tokenizer))
    return decode_ids(encoded, tokenizer).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, by weighted terms."""
    return rank_documents(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
