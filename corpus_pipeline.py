"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns those to
go on with, with the columns of ``documents``; the last returns pieces of
documents with their places in the sequences. Every stage's result is written
before the next one reads it, so a run that loses executors only repeats tasks.

Null texts count as empty in every stage. Further columns pass through whatever
their names, and a table without rows passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkit.llm.block_naming import exact_copies
from trailkit.llm.common import drop_rows, free_name, new_folder
from trailkit.llm.near_duplicates import near_duplicates
from trailkit.llm.packing import pack_documents
from trailkit.llm.phrase_index import contamination
from trailkit.llm.quality_classifier import score_quality
from trailkit.llm.queries import tokenizer_file

END_OF_TEXT = 50256


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Scores depend on the text alone, so repeated rows stay or go together; an
    even chance keeps a document.
    """
    labels, score = spark.read.parquet(f"{data_dir}/labels.parquet"), free_name(docs, "score")
    return score_quality(docs, labels, score_col=score).where(F.col(score) >= 0.5).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text, whatever the case of A-Z.

    The one with the largest id stays, ids being compared as they are stored; of
    rows that repeat id and text, one. All empty texts are copies of each other.
    """
    return drop_rows(docs, exact_copies(docs), once=True)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group linked by 80 % of common five-word shingles.

    The one with the smallest id stays; of rows that repeat id and text, one. Texts
    without words are linked with nothing and all stay.
    """
    return drop_rows(docs, near_duplicates(docs), once=True)


def drop_test_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item, or a whole shorter item.

    Repeated rows go together; texts and items without words match nothing.
    """
    found = contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return drop_rows(docs, found.withColumn("kept", F.col("n_hit") == 0))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens.

    Every row is packed, repeated ones too; an empty text is its end token alone.
    """
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=END_OF_TEXT)


STAGES = [
    ("quality", keep_good_texts),
    ("exact copies", drop_exact_copies),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_test_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn over the ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
