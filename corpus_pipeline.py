"""From raw documents to packed training sequences, in four stored stages.

Each stage takes (spark, docs, source_dir) and returns a DataFrame, which is
written as Parquet and read again as the next one's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.llm.common import read_table, stored
from turnstile.llm.near_text import drop_near_duplicates
from turnstile.llm.packing import pack_documents
from turnstile.llm.quality import drop_poor
from turnstile.llm.queries import END_ID, WORD_TOKENIZER
from turnstile.llm.toxicity import drop_toxic, train_toxicity_model
from turnstile.llm.word_ids import tokenizer_file
from turnstile.session import apply_conf, new_work_dir


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality scorer rejects."""
    return drop_poor(docs, new_work_dir(spark, "quality"))


def harmless_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    labels = read_table(spark, source_dir, "labels").select("doc_id", "toxic")
    return drop_toxic(docs, train_toxicity_model(docs.select("doc_id", "text").join(labels, "doc_id")))


def distinct_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, which share 80 % of their shingles or more."""
    return drop_near_duplicates(docs, new_work_dir(spark, "near-text"), percent=80)


def packed_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences."""
    return pack_documents(docs, tokenizer_file(WORD_TOKENIZER), END_ID)


STAGES = [
    ("quality", good_documents),
    ("toxicity", harmless_documents),
    ("near-duplicates", distinct_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    apply_conf(spark)
    work = new_work_dir(spark, "corpus")
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"{work}/{name}")
    return docs
