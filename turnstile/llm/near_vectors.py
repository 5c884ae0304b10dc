"""Near-duplicate embeddings by spherical k-means cells and blocked products.

Every vector has a home cell, that of the nearest centroid. Two vectors that are
close enough to be linked can still have different homes, so a vector also
visits the cells whose border it is near: a vector within angle t of x can have
its home in cell c only if x is within angle t of the plane between both
centroids. Comparing residents with residents and with visitors finds every
link. Cells are compared in blocks, so a crowded cell is spread over tasks.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.common import components, stored
from turnstile.llm.vectors import matrix, sample_matrix, unit, usable_vectors

# Vectors of a block, and the aim for a cell; centroids are fitted on a sample.
BLOCK, CELL_ROWS, MAX_CELLS, SAMPLE_ROWS = 2048, 4096, 4096, 20_000


def spherical_kmeans(x: np.ndarray, cells: int, passes: int = 12) -> np.ndarray:
    """Unit centroids of unit vectors, by Lloyd's passes on the cosine."""
    cells = max(1, min(cells, len(x)))
    centroids = x[np.random.default_rng(7).choice(len(x), cells, replace=False)]
    for _ in range(passes):
        near = (x @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, near, x)
        length = np.linalg.norm(sums, axis=1)
        centroids = np.where(length[:, None] > 1e-9, sums / np.maximum(length, 1e-9)[:, None], centroids)
    return np.unique(centroids, axis=0)


def _assign(centroids: np.ndarray, cosine: float):
    reach = np.sqrt(1 - cosine * cosine) + 1e-9
    gaps = np.linalg.norm(centroids[:, None] - centroids[None], axis=2)
    np.fill_diagonal(gaps, 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            near = unit(matrix(batch.column(1))) @ centroids.T
            rows = np.arange(len(near))
            home = near.argmax(axis=1)
            # One of two linked vectors visiting the other is enough: the one of the later cell.
            visits = (near[rows, home][:, None] - near) / gaps[home] <= reach
            visits &= np.arange(len(centroids)) <= home[:, None]
            row, cell = np.nonzero(visits)
            picked = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [*picked.columns, pa.array(cell, pa.int32()), pa.array(cell == home[row])],
                ["rep", "embedding", "copies", "cell", "resident"])
    return run


def _spanning(links: np.ndarray) -> list[int]:
    """For each node of a boolean link matrix the first node of its component."""
    root, rest = np.full(len(links), -1), np.ones(len(links), bool)
    for start in np.flatnonzero(links.any(axis=1)):
        if root[start] >= 0:
            continue
        root[start], rest[start], queue = start, False, deque([start])
        while queue:
            found = np.flatnonzero(links[queue.popleft()] & rest)
            root[found], rest[found] = start, False
            queue.extend(found.tolist())
    return root


def _compare(cosine: float):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        same = key[1].as_py() == key[2].as_py()
        table = table.sort_by("rep")
        ids, copies = table.column("rep").to_numpy(), table.column("copies").to_numpy()
        left = table.column("left").to_numpy()
        x = unit(matrix(table.column("embedding")))
        a = np.flatnonzero(left)
        b = a if same else np.flatnonzero(~left)
        near = x[a] @ x[b].T >= cosine
        if same:
            np.fill_diagonal(near, False)
        links = np.zeros(len(ids), np.int64)
        links[a] += near @ copies[b]
        if not same:
            links[b] += near.T @ copies[a]
        linked = np.zeros((len(ids), len(ids)), bool)
        linked[np.ix_(a, b)] = near
        linked |= linked.T
        root = _spanning(linked)
        kept = np.flatnonzero(root >= 0)
        return pa.table({"a": ids[kept], "b": ids[root[kept]], "links": links[kept]})
    return run


def near_duplicate_vectors(vectors: DataFrame, work_dir: str, cosine: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine`` and group what is linked.

    ``vectors`` needs ``vec_id`` (long) and ``embedding`` (array of numbers);
    other columns are ignored. Returns for each row ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (the smallest vec_id reachable) and
    ``kept`` (the row is that vector: one representative of each group stays).

    Cosines are computed in double precision and all links are found. Vectors
    that can't be compared (see ``usable_vectors``) and rows without an id have
    no links and stay. Rows that repeat a vec_id count as copies of one another.
    An empty table gives no rows.
    """
    usable = usable_vectors(vectors)
    # Equal vectors are compared once and counted as often as they occur.
    groups = stored(usable.groupBy("embedding").agg(
        F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies")), f"{work_dir}/groups")
    total = groups.count()
    everything = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                                F.col("embedding").cast("array<double>").alias("embedding"))
    if not total:
        return everything.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                 F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sample = sample_matrix(groups.select(F.col("rep").alias("vec_id"), "embedding"), total, SAMPLE_ROWS)
    centroids = spherical_kmeans(unit(sample), min(MAX_CELLS, -(-total // CELL_ROWS)))

    placed = stored(groups.select("rep", "embedding", "copies").mapInArrow(
        _assign(centroids, cosine),
        "rep long, embedding array<double>, copies long, cell int, resident boolean"), f"{work_dir}/cells")
    sizes = placed.groupBy("cell").agg(
        F.ceil(F.count_if("resident") / BLOCK).cast("int").alias("homes"),
        F.ceil(F.count_if(~F.col("resident")) / BLOCK).cast("int").alias("guests"))
    # Residents' blocks are 0, 1, ... and visitors' blocks -1, -2, ...: a pair of blocks is a task.
    spread = lambda n: F.pmod(F.xxhash64("rep"), F.greatest(F.col(n), F.lit(1))).cast("int")
    upto = lambda first, n: F.when(F.col(n) > 0, F.sequence(F.lit(first), F.col(n) + first - 1)).otherwise(F.array())
    others = F.when(F.col("resident"), F.concat(
        upto(0, "homes"), F.transform(upto(1, "guests"), lambda g: -g))).otherwise(upto(0, "homes"))
    pairs = (placed.join(F.broadcast(sizes), "cell")  # at most MAX_CELLS rows
             .withColumn("own", F.when(F.col("resident"), spread("homes")).otherwise(-1 - spread("guests")))
             .withColumn("other", F.explode(others))
             .select("cell", F.greatest("own", "other").alias("i"), F.least("own", "other").alias("j"),
                     (F.col("own") >= F.col("other")).alias("left"), "rep", "embedding", "copies"))
    found = stored(pairs.groupBy("cell", "i", "j").applyInArrow(_compare(cosine), "a long, b long, links long"),
                   f"{work_dir}/links")
    groups_of = components(found.select("a", "b"), f"{work_dir}/components")
    counts = found.groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links"))
    named = (groups.join(counts, "rep", "left")
             .join(groups_of.withColumnRenamed("node", "rep"), "rep", "left")
             .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "rep").alias("component")))
    return (everything.join(named, "embedding", "left")
            .select("vec_id",
                    F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("links", F.lit(0))).alias("n_links"),
                    F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
