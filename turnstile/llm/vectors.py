"""Vectors between Spark rows and numpy: which ones are usable, bounded training samples."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the rows that can be compared.

    Leaves out vectors that are null, empty or zero or hold a null or non-finite
    component, and those whose length isn't the usual one of the table.
    """
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("embedding"))
            .where("vec_id is not null").where(finite)
            .where(F.exists("embedding", lambda x: x != 0)))
    usual = (rows.groupBy(F.size("embedding").alias("width")).count()
             .orderBy(F.desc("count"), "width").limit(1).collect())
    return rows.where(F.size("embedding") == (usual[0]["width"] if usual else 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column of equally long vectors as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    n = len(column)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(n, -1) if n else np.empty((0, 0))


def unit(x: np.ndarray) -> np.ndarray:
    """Rows at length 1; scaled first, so that tiny and huge vectors keep their direction."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def sample_matrix(vectors: DataFrame, total: int, rows: int) -> np.ndarray:
    """About ``rows`` vectors, chosen by a hash of their id: the same at every run."""
    part = vectors
    if total > rows:
        part = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int((1 << 30) * rows / total))
    return matrix(part.orderBy("vec_id").select("embedding").toArrow().column(0))
