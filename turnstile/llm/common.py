"""Helpers shared by the training-data operators: stored steps, memos, graph components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps start from the files, so a lost executor never repeats the
    steps before them.
    """
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Memo(dict):
    """A dictionary that computes missing values and starts anew when full.

    ``map(memo.__getitem__, words)`` then costs one lookup for each repeated
    word. The bound on entries keeps a worker's memory flat on any vocabulary. Words
    of more than ``LONGEST`` letters, such as whole lines of text without spaces, seldom
    repeat and are never kept.
    """

    LONGEST = 48

    def __init__(self, compute: Callable, limit: int = 600_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(key) > self.LONGEST:
            return self.compute(key)
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what is made from one stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")).alias("h")).first()
    return row["n"], row["h"]


def _pull_to_minimum(edges: DataFrame) -> DataFrame:
    """Both star steps for (a > b) edges: every node's larger neighbours, then its
    smaller ones, are re-linked to the smallest node it is linked with."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    larger = (both.where("b > a").join(least, "a")
              .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
    least = larger.groupBy("a").agg(F.min("b").alias("m"))
    linked = larger.join(least, "a")
    return (linked.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(least.select("a", F.col("m").alias("b"))).distinct())


def components(edges: DataFrame, work_dir: str) -> DataFrame:
    """Connected components of an undirected graph of long ids.

    ``edges`` has columns ``a`` and ``b``. Returns ``node`` and ``component``
    (the smallest id reachable), for every node that has an edge to another.
    Alternates the large-star and small-star steps, which need a number of
    passes that grows with the logarithm of the graph, and stores each pass.
    No link or component reaches the driver, only a count and a hash that tell
    when nothing changes any more.
    """
    turned = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = stored(turned.distinct(), f"{work_dir}/pass-0")
    before, n = _fingerprint(current), 0
    while before[0]:
        n += 1
        current = stored(_pull_to_minimum(current), f"{work_dir}/pass-{n}")
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
