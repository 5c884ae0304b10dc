"""Nearest neighbours by multi-index hashing over learned binary codes.

A rotation learned on a bounded sample turns each vector into a binary code that
keeps angles (iterative quantisation). Codes are cut into substrings and each
substring has an index of its own. If two codes differ in at most r bits, one of
their m substrings differs in at most r / m bits, so probing the indexes for
those substrings retrieves every code within the radius. The vectors behind them
are then ranked by their exact distance.

The radius follows the data: a first search finds some neighbours, and the widest
angle at which a nearer vector can lie tells how many bits it may differ in.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.common import stored
from turnstile.llm.vectors import matrix, sample_matrix, usable_vectors

SUBSTRINGS = 8                      # of 8 bits each
SAMPLE_ROWS = 20_000                # the rotation is learned on so many vectors
BLOCK_ROWS, QUERY_ROWS = 4096, 4096  # indexed vectors and queries of a task
_BITS = np.bitwise_count(np.arange(256, dtype=np.uint8)).astype(np.int64)


@dataclass(frozen=True)
class Coder:
    """Centres vectors and projects them; the signs are the bits."""

    mean: np.ndarray
    projection: np.ndarray

    def codes(self, x: np.ndarray) -> np.ndarray:
        """A row of bytes for each vector, one byte for each substring."""
        return np.packbits((x - self.mean) @ self.projection > 0, axis=1)


def learn_codes(sample: np.ndarray, passes: int = 30) -> Coder:
    """Fit the rotation that brings the sample closest to the corners of a cube."""
    bits, draw = 8 * SUBSTRINGS, np.random.default_rng(11)
    mean = sample.mean(axis=0)
    centred = sample - mean
    _, _, axes = np.linalg.svd(centred.T @ centred)
    while len(axes) < bits:  # more bits than dimensions: further random rotations of the same axes
        turn, _ = np.linalg.qr(draw.standard_normal((centred.shape[1],) * 2))
        axes = np.vstack([axes, turn])
    axes = axes[:bits].T
    projected = centred @ axes
    rotation, _ = np.linalg.qr(draw.standard_normal((bits, bits)))
    for _ in range(passes):
        u, _, v = np.linalg.svd(np.where(projected @ rotation > 0, 1.0, -1.0).T @ projected)
        rotation = (u @ v).T
    return Coder(mean, axes @ rotation)


class SubstringIndex:
    """The rows of each value of each substring of a block of codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.starts = np.stack([np.searchsorted(codes[self.order[:, i], i], np.arange(257))
                                for i in range(SUBSTRINGS)])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every row whose code differs from ``code`` in at most ``radius`` bits."""
        whole, extra = divmod(radius, SUBSTRINGS)
        seen = np.zeros(len(self.codes), bool)
        for i in range(SUBSTRINGS):
            reach = whole if i <= extra else whole - 1
            starts = self.starts[i]
            for value in np.flatnonzero(_BITS[np.arange(256) ^ code[i]] <= reach):
                seen[self.order[starts[value]:starts[value + 1], i]] = True
        rows = np.flatnonzero(seen)
        return rows[_BITS[self.codes[rows] ^ code].sum(axis=1) <= radius]


def widest_angle(query: float, distance: float, shortest: float, longest: float) -> float:
    """The widest angle to a query of this length at which a vector within ``distance`` can lie,
    if vectors are between ``shortest`` and ``longest``."""
    length = np.clip(np.sqrt(max(query ** 2 - distance ** 2, 0.0)), shortest, longest)
    if not query or not length:
        return np.pi
    return float(np.arccos(np.clip((length ** 2 + query ** 2 - distance ** 2) / (2 * length * query), -1, 1)))


def _search(coder: Coder, k: int, margin: float):
    bits = 8 * SUBSTRINGS

    def nearest(query: np.ndarray, own: int, rows: np.ndarray, ids: np.ndarray, x: np.ndarray):
        rows = rows[ids[rows] != own]
        gap = x[rows] - query
        distance = np.sqrt(np.einsum("ij,ij->i", gap, gap))
        best = np.lexsort((ids[rows], distance))[:k]
        return rows[best], distance[best]

    def run(key: tuple, indexed: pa.Table, queries: pa.Table) -> pa.Table:
        out_query, out_id, out_score = [], [], []
        if indexed.num_rows and queries.num_rows:
            ids, x = indexed.column("vec_id").to_numpy(), matrix(indexed.column("embedding"))
            index = SubstringIndex(coder.codes(x))
            asked = matrix(queries.column("embedding"))
            own = queries.column("vec_id").to_numpy()
            lengths = np.linalg.norm(x - coder.mean, axis=1)
            shortest, longest = lengths.min(), lengths.max()
            for i, code in enumerate(coder.codes(asked)):
                radius, found = bits // 4, ()
                while True:
                    found, distance = nearest(asked[i], own[i], index.within(code, radius), ids, x)
                    if len(found) == k or radius >= bits:
                        break
                    radius += bits // 8
                if len(found):
                    length = np.linalg.norm(asked[i] - coder.mean)
                    share = widest_angle(length, distance[-1], shortest, longest) / np.pi
                    wanted = int(np.ceil(bits * share + margin * np.sqrt(bits * share * (1 - share))))
                    if wanted > radius:
                        found, distance = nearest(asked[i], own[i], index.within(code, min(wanted, bits)), ids, x)
                out_query += [own[i]] * len(found)
                out_id += ids[found].tolist()
                out_score += distance.tolist()
        return pa.table({"query_id": pa.array(out_query, pa.int64()), "vec_id": pa.array(out_id, pa.int64()),
                         "score": pa.array(out_score, pa.float64())})
    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, work_dir: str, k: int = 10,
                       margin: float = 2.0) -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for each of ``queries``, by Euclidean distance.

    Both need ``vec_id`` (long) and ``embedding``; other columns are ignored.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the distance
    in double precision), nearest first and ties to the smaller vec_id. A row with
    the query's own id is never its neighbour. Queries get fewer rows only if there
    are fewer candidates. Vectors that can't be compared (see ``usable_vectors``)
    take no part; an empty table gives no rows. A repeated query id is answered once.

    ``margin`` is in standard deviations of the bits that differ at a given angle:
    more find more of the true neighbours and look at more codes.
    """
    spark = vectors.sparkSession
    indexed = stored(usable_vectors(vectors), f"{work_dir}/indexed")
    asked = stored(usable_vectors(queries).dropDuplicates(["vec_id"]), f"{work_dir}/queries")
    total, n_queries = indexed.count(), asked.count()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not total or not n_queries or len(indexed.first()["embedding"]) != len(asked.first()["embedding"]):
        return empty
    coder = learn_codes(sample_matrix(indexed, total, SAMPLE_ROWS))
    blocks, parts = -(-total // BLOCK_ROWS), -(-n_queries // QUERY_ROWS)
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = (indexed.withColumn("block", dealt(blocks))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    right = (asked.withColumn("part", dealt(parts))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    found = (left.groupBy("block", "part").cogroup(right.groupBy("block", "part"))
             .applyInArrow(_search(coder, k, margin), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
