"""Ready-to-run jobs over a folder of corpus tables.

Each takes ``(spark, source_dir)``, reads ``documents``, ``embeddings``, ``pages``,
``labels`` or ``benchmark`` there and returns a DataFrame. What a job stores on its way goes to
a fresh folder below the session's checkpoint folder. Tokenizer files are taken
from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm import (
    archives,
    articles,
    mixing,
    near_text,
    near_vectors,
    nearest,
    packing,
    pieces,
    quality,
    search,
    shards,
    toxicity,
)
from turnstile.llm.common import read_table
from turnstile.llm.word_ids import tokenizer_file
from turnstile.session import apply_conf, new_work_dir

WORD_TOKENIZER, PIECE_MODEL, END_ID = "word_bpe_49k.json", "piece_bpe_32k.model", 2


def _start(spark: SparkSession, purpose: str) -> str:
    apply_conf(spark)
    return new_work_dir(spark, purpose)


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 nearest neighbours of every hundredth vector."""
    vectors = read_table(spark, source_dir, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), _start(spark, "nearest"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents grouped with their near copies."""
    return near_text.near_duplicates(read_table(spark, source_dir, "documents"), _start(spark, "near-text"))


def page_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    found = articles.extract_articles(read_table(spark, source_dir, "pages"), _start(spark, "articles"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vectors grouped with those of a cosine of 0.95 or more."""
    return near_vectors.near_duplicate_vectors(read_table(spark, source_dir, "embeddings"), _start(spark, "near-vectors"))


def training_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write documents as token shards in training order and list what each slot holds."""
    work = _start(spark, "shards")
    docs = read_table(spark, source_dir, "documents")
    if not shards.write_shards(docs, f"{work}/shards", work, tokenizer_file(WORD_TOKENIZER), END_ID, key=1):
        return spark.createDataFrame([], "slot long, shard int, doc_id long, start long, length long, ids_crc32 long")
    found = shards.read_shards(spark, f"{work}/shards")
    return found.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity scores of all documents, by a model that never saw a quarter of them."""
    apply_conf(spark)
    docs = read_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_table(spark, source_dir, "labels").where(~held_out).select("doc_id", "toxic")
    model = toxicity.train_toxicity_model(docs.select("doc_id", "text").join(labels, "doc_id"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
        F.col("offending.sentence").alias("offending_sentences"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality scores of all documents, learned without labels."""
    return quality.score_quality(read_table(spark, source_dir, "documents"), _start(spark, "quality"))


def piece_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text that they decode to."""
    apply_conf(spark)
    found = pieces.encode_and_decode(read_table(spark, source_dir, "documents"), pieces.model_file(PIECE_MODEL))
    return found.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to compressed archives and list the records read back from them."""
    work = _start(spark, "archives")
    archives.write_archives(read_table(spark, source_dir, "pages"), f"{work}/archives", work)
    return archives.read_archives(spark, f"{work}/archives", payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents packed into training sequences of up to 4096 tokens."""
    apply_conf(spark)
    found = packing.pack_documents(read_table(spark, source_dir, "documents"), tokenizer_file(WORD_TOKENIZER), END_ID)
    return found.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def text_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """How probable each document is, by a model that never saw a seventh of them."""
    work = _start(spark, "text-probabilities")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    found = mixing.score_texts(read_table(spark, source_dir, "documents"), ~held_out, work)
    return found.select("doc_id", (~F.col("in_training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score", "bits_per_byte")


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    apply_conf(spark)
    return search.ranked_search(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
