"""Token shards in training order.

A keyed Feistel network permutes the numbers of all sequences; numbers that land
outside the range are put through it again until they land inside (cycle
walking). So every sequence has its own slot in the training order, worked out
from its number alone, and an epoch has another order under another key. Slots
are dealt over shards by range and records have one size, so a training run that
stopped at slot n seeks to record n and reads on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.common import in_slices, stored
from turnstile.llm.word_ids import word_encoder

SEQUENCE_TOKENS, SHARD_SEQUENCES = 1024, 16_384
HEADER = np.dtype([("slot", "<i8"), ("doc_id", "<i8"), ("start", "<u4"), ("length", "<u4")])


def permuted(numbers: np.ndarray, total: int, key: int, rounds: int = 6) -> np.ndarray:
    """A keyed permutation of 0 .. total - 1, applied to ``numbers``."""
    half = np.uint64(max(1, -(-max(total - 1, 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(0, 1 << 63, rounds, dtype=np.uint64)
    out = numbers.astype(np.uint64)
    outside = np.arange(len(out))
    while len(outside):
        left, right = out[outside] >> half, out[outside] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & mask)
        out[outside] = (left << half) | right
        outside = outside[out[outside] >= total]
    return out.astype(np.int64)


def stride(tokens: int = SEQUENCE_TOKENS) -> int:
    """Bytes of a record: header, 16-bit ids (zeros after the last) and a newline."""
    return HEADER.itemsize + 2 * tokens + 1


def _sequences(definition, end_id: int, tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = word_encoder(definition.value), TaskContext.get().partitionId(), 0
        last, width = np.array([end_id], "<u4").tobytes(), 2 * tokens
        waiting, first = b"", (None, 0)  # ids of a sequence to be, and where it starts
        compress = zstandard.ZstdCompressor(7).compress

        def made(rows: list[tuple]) -> pa.RecordBatch:
            docs, starts, ids = zip(*rows) if rows else ((), (), ())
            return pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(starts, pa.int64()), pa.array(map(compress, ids), pa.binary()),
                 pa.array([part] * len(rows), pa.int32()), pa.array(range(number, number + len(rows)), pa.int64())],
                ["doc_id", "start", "ids", "part", "number"])

        for batch in in_slices(batches, 500):
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                wide = np.frombuffer(encoder.encode(text) + last, "<u4")
                if wide.max() > 0xFFFF:
                    raise ValueError(f"token id {wide.max()} doesn't fit into 16 bits")
                found = wide.astype("<u2").tobytes()
                if not waiting:
                    first = (doc, 0)
                at = width - len(waiting)  # where the document is cut next
                waiting += found[:at]
                while len(waiting) == width:
                    rows.append((*first, waiting))
                    first, waiting = (doc, at // 2), found[at:at + width]
                    at += width
            yield made(rows)
            number += len(rows)
        yield made([(*first, waiting)] if waiting else [])
    return run


def _slots(total: int, key: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("slot")
            yield batch.set_column(at, "slot", pa.array(permuted(batch.column(at).to_numpy(), total, key)))
    return run


def _records(tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in in_slices(batches):
            records = []
            for slot, doc, start, packed in zip(*(batch.column(c).to_pylist() for c in ("slot", "doc_id", "start", "ids"))):
                ids = decompress(packed)
                header = np.array([(slot, -1 if doc is None else doc, start, len(ids) // 2)], HEADER)
                records.append((header.tobytes() + ids).ljust(stride(tokens) - 1, b"\0"))
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])
    return run


def write_shards(docs: DataFrame, path: str, work_dir: str, tokenizer: str, end_id: int, key: int,
                 tokens: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES) -> int:
    """Tokenise documents, join them, cut them into sequences and write those in training order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Each document
    is its ids and ``end_id``. Each task joins the documents that it reads and cuts them
    every ``tokens`` ids, so only its last sequence is shorter. A null or empty text is
    the end id alone; a null id is written as -1; repeated rows are written again. The
    vocabulary must have at most 65,536 ids. Returns the number of sequences; shard
    n is the file ``part-n-...`` with the slots from n * shard_sequences on.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)  # one file of a few megabytes
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    cut = stored(rows.mapInArrow(_sequences(definition, end_id, tokens),
                                 "doc_id long, start long, ids binary, part int, number long"), f"{work_dir}/sequences")
    # One row for each task that wrote sequences.
    counts = cut.groupBy("part").agg(F.max("number").alias("last")).orderBy("part").collect()
    total, first = 0, []
    for row in counts:
        first.append((row["part"], total))
        total += row["last"] + 1
    if not total:
        return 0
    offsets = docs.sparkSession.createDataFrame(first, "part int, before long")
    # Sequences travel compressed and become records of full size only where they are written.
    placed = (cut.join(F.broadcast(offsets), "part")
              .select("doc_id", "start", "ids", (F.col("number") + F.col("before")).alias("slot"))
              .mapInArrow(_slots(total, key), "doc_id long, start long, ids binary, slot long")
              .withColumn("shard", F.floor(F.col("slot") / shard_sequences).cast("int")))
    (placed.repartitionById(-(-total // shard_sequences), "shard").sortWithinPartitions("slot")
     .mapInArrow(_records(tokens), "record binary").select(F.col("record").cast("string"))
     .write.mode("errorifexists").option("lineSep", "\n").option("compression", "none").text(path))
    return total


def read_shards(spark: SparkSession, path: str, from_slot: int = 0, tokens: int = SEQUENCE_TOKENS,
                shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """The sequences from a slot on.

    Gives ``slot``, ``shard``, ``doc_id`` and ``start`` (the document and place of the
    first id), ``length`` and ``ids`` (binary, 16 bits each).
    """
    def sequences(records: Iterator[bytes]) -> Iterator[tuple]:
        for record in records:
            slot, doc_id, start, length = np.frombuffer(record, HEADER, 1)[0].tolist()
            if slot >= from_slot:
                ids = record[HEADER.itemsize:HEADER.itemsize + 2 * length]
                yield slot, slot // shard_sequences, doc_id, start, length, bytearray(ids)

    if from_slot:
        # Only the names of the shards reach the driver, not what they hold.
        files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path")
        shard = F.regexp_extract("path", r"/part-(\d+)-[^/]*$", 1).cast("int")
        path = ",".join(row["path"] for row in files.where(shard >= from_slot // shard_sequences).collect())
    # Records have one size, so a shard of any size splits between them.
    records = spark.sparkContext.binaryRecords(path, stride(tokens)) if path else spark.sparkContext.emptyRDD()
    return spark.createDataFrame(records.mapPartitions(sequences), verifySchema=False, schema=(
        "slot long, shard int, doc_id long, start long, length long, ids binary"))
