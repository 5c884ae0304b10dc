"""Near-duplicate documents by one-permutation MinHash.

1. Every document's set of word shingles gives one signature: a single hash
   deals its shingles over bins and each bin keeps its minimum. Empty bins copy
   a filled one, chosen by a hash of the bin alone (optimal densification).
2. Documents with equal sets become one representative. Signatures are cut into
   bands; in a bucket of equal bands every representative is linked with the
   smallest one only, so a bucket of n gives n - 1 candidate edges, not n².
3. Candidate clusters are the components of those stars. Within a cluster the
   full sets decide: a search over the real links visits every document that can
   be reached, in blocks, so that a cluster of any size is spread over tasks.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.common import components, in_slices, stored

BINS = 256
MISSED = 1e-4  # how often a pair at the lowest wanted similarity may share no band
# Documents of one cluster that a task compares at a time are two such blocks.
BLOCK = 128


def shingles(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles.

    ASCII letters are lower-cased; words end at ASCII white space. A text of
    fewer words than a shingle has its whole word sequence as its only shingle;
    without words the set is empty.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    n = len(found)
    if not n:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, n)
    size = min(words, n)
    mixed = np.full(n - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
        mixed += hashes[i:i + len(mixed)]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def _donor_order(bins: int) -> np.ndarray:
    """For each bin a fixed pseudo-random order in which it asks others for a value."""
    draw = np.random.default_rng(20_260_701)
    return np.stack([draw.permutation(bins) for _ in range(bins)])


_DONORS = _donor_order(BINS)
_EDGES = (np.arange(BINS, dtype=np.uint64) << np.uint64(56))


def signature(shingle_set: np.ndarray) -> np.ndarray:
    """The minimum of each bin; the top byte of a hash is its bin."""
    first = np.searchsorted(shingle_set, _EDGES)
    filled = np.append(first[1:], len(shingle_set)) > first
    least = shingle_set[np.minimum(first, len(shingle_set) - 1)]
    empty = np.flatnonzero(~filled)
    if len(empty):
        order = _DONORS[empty]
        least[empty] = least[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
    return least


def band_rows(percent: int) -> int:
    """The longest bands that still bring together nearly all pairs of this similarity."""
    missed = lambda rows: (1 - (percent / 100) ** rows) ** (BINS // rows)
    return next((rows for rows in range(BINS, 1, -1) if missed(rows) < MISSED), 1)


def band_keys(shingle_set: np.ndarray, rows: int) -> np.ndarray:
    bands = signature(shingle_set)[:BINS // rows * rows].reshape(-1, rows)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)
    for column in bands.T:
        keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25) + column
    return (keys ^ (keys >> np.uint64(28))).view(np.int64)


def _sketch(words: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sizes, high, low, bands = [], [], [], []
            for text in batch.column(1).to_pylist():
                found = shingles(text, words)
                sizes.append(len(found))
                both = np.frombuffer(xxhash.xxh3_128_digest(found.tobytes()), np.int64)
                high.append(both[0])
                low.append(both[1])
                bands.append(band_keys(found, rows) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(high, pa.int64()),
                 pa.array(low, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_high", "set_low", "bands"])
    return run


def _full_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sets = [shingles(text, words).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("cluster"), pa.array(sets, pa.large_binary())],
                ["doc_id", "cluster", "shingles"])
    return run


def reachable(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set the smallest index it reaches over links of the wanted similarity.

    A breadth-first search that compares one set at a time with all sets not yet
    reached, by marking its shingles in a lookup table.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(codes, np.cumsum(sizes)[:-1])
    marked = np.zeros(codes.max() + 1, np.int64)
    root = [-1] * len(sets)
    rest = np.arange(len(sets))
    while len(rest):
        start, rest = int(rest[0]), rest[1:]
        root[start], queue = start, deque([start])
        while queue and len(rest):
            i = queue.popleft()
            near = rest[(100 * np.minimum(sizes[rest], sizes[i])
                         >= percent * np.maximum(sizes[rest], sizes[i]))]
            if not len(near):
                continue
            marked[own[i]] = 1
            ends = np.cumsum(sizes[near])
            shared = np.add.reduceat(marked[np.concatenate([own[j] for j in near])],
                                     np.concatenate([[0], ends[:-1]]))
            marked[own[i]] = 0
            linked = near[100 * shared >= percent * (sizes[near] + sizes[i] - shared)]
            for j in linked:
                root[j] = start
            queue.extend(linked.tolist())
            rest = np.setdiff1d(rest, linked, assume_unique=True)
    return root


def _confirm(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        order = np.argsort(ids)
        binary = table.column("shingles").to_pylist()
        root = reachable([np.frombuffer(binary[i], np.uint64) for i in order], percent)
        return pa.table({"a": ids[order], "b": ids[order][root]})
    return run


def near_duplicates(docs: DataFrame, work_dir: str, percent: int = 85, words: int = 5) -> DataFrame:
    """Group documents whose shingle sets are near copies of each other.

    ``docs`` needs ``doc_id`` (unique, long) and ``text``; other columns are
    ignored. Documents are linked if 100 * |A ∩ B| >= percent * |A ∪ B|. Returns
    for each row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id reachable over links) and ``kept`` (the row is that document).

    Texts that are null or without words have no shingles and form components of
    their own, as do rows without an id (their component is null, they are kept).
    Rows that repeat a doc_id share its result. An empty table gives no rows.

    The length of the bands follows ``percent``, so that two sets at the lowest
    similarity miss every common bucket less than once in 10,000 times: 32 bands
    of 8 rows for 85, 42 bands of 6 rows for 80.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(texts.mapInArrow(
        _sketch(words, band_rows(percent)), "doc_id long, n_shingles long, set_high long, set_low long, bands array<long>"),
        f"{work_dir}/sketches")
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    sets = stored(usable.groupBy("set_high", "set_low").agg(
        F.min("doc_id").alias("rep"), F.first("bands").alias("bands")), f"{work_dir}/sets")

    banded = sets.select("rep", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("rep").alias("b"), F.max("rep").alias("last")).where("b < last")
    stars = banded.join(shared.select("band", "b"), "band").where("rep > b").select(F.col("rep").alias("a"), "b")
    clusters = stored(components(stars, f"{work_dir}/candidates"), f"{work_dir}/clusters")

    members = (texts.join(clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")), "doc_id")
               .mapInArrow(_full_sets(words), "doc_id long, cluster long, shingles binary"))
    blocks = clusters.groupBy(F.col("component").alias("cluster")).agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    pairs = (members.join(blocks, "cluster")
             .withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("doc_id", "cluster", "shingles",
                     F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    links = pairs.groupBy("cluster", "i", "j").applyInArrow(_confirm(percent), "a long, b long")
    found = stored(components(links, f"{work_dir}/links"), f"{work_dir}/found")

    named = sets.select("set_high", "set_low", "rep").join(
        found.withColumnRenamed("node", "rep"), "rep", "left").select(
        "set_high", "set_low", F.coalesce("component", "rep").alias("component"))
    own_set = F.when(F.col("n_shingles") > 0, F.col("set_high"))
    return (sketches.drop("bands").withColumn("set_high", own_set)
            .join(named, ["set_high", "set_low"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, work_dir: str, percent: int = 85) -> DataFrame:
    """The rows of ``docs`` but for those whose group of near copies another row stands for."""
    out = near_duplicates(docs, work_dir, percent).where("not kept").select("doc_id").distinct()
    return docs.join(out, "doc_id", "left_anti").select(docs.columns)
