"""Ranked lexical search of many queries at once, exact, by hashed max-sketches.

A document's score for a query sums, over the query's terms, a rarity weight times
an impact that grows with the term's occurrences and falls with the document's
length. Scoring every document for every query would look up every term of every
query in every document. Instead:

1. One pass over the documents counts them, their terms, and in how many documents
   each query term occurs.
2. A second pass folds each document's impacts into a sketch: every term hashes to a
   coordinate, which keeps the largest impact that falls on it. Looking a query's
   terms up in the sketch can only overstate them, so it bounds the score from above.
   Documents are scored exactly in the order of their bounds, until the bound falls
   below the score of the k-th best found.

Each task keeps its own k best for each query; the best of those are the result.
Queries are taken in blocks, so that what goes to every task stays small.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.common import in_slices

# Coordinates of a sketch, a power of two: several times the distinct terms of a usual document.
WIDTH = 4096
# Queries whose terms go to every task at a time.
QUERY_BLOCK = 1000

# Terms consist of ASCII letters, digits and everything beyond ASCII; only A-Z are lower-cased.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, repeats included."""
    return (text or b"").translate(_FOLD).split()


def impact(occurrences: int, length_factor: int) -> int:
    return 1_000_000_000 * occurrences // (1000 * occurrences + 8 * length_factor)


def _utf8(column: pa.Array) -> list[bytes | None]:
    return column.cast(pa.binary()).to_pylist()


def _count_terms(wanted: frozenset[bytes]):
    """(term, documents, occurrences) for each wanted term; the row without a term counts all."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding: Counter = Counter()
        documents = occurrences = 0
        for batch in batches:
            for text in _utf8(batch.column(0)):
                found = terms(text)
                documents += bool(found)
                occurrences += len(found)
                holding.update(wanted.intersection(found))
        yield pa.RecordBatch.from_pydict({
            "term": pa.array([None, *holding], pa.binary()),
            "documents": pa.array([documents, *holding.values()], pa.int64()),
            "occurrences": pa.array([occurrences] + [0] * len(holding), pa.int64())})
    return count


def _coordinate(term: bytes) -> int:
    return xxhash.xxh3_64_intdigest(term) & (WIDTH - 1)


class _Query:
    """A query's weighted terms and the k best documents found for it so far."""

    def __init__(self, weights: dict[bytes, int], k: int):
        self.weights, self.k = weights, k
        self.coordinates = np.array([_coordinate(t) for t in weights], np.int64)
        # Sums stay far below 2**53, so double precision holds them exactly.
        self.factors = np.array(list(weights.values()), np.float64)
        self.best: list[tuple[int, int]] = []  # heap of (score, -doc_id)

    def rank(self, sketches: np.ndarray, docs: list[tuple[int, Counter, int]]) -> None:
        bounds = sketches[:, self.coordinates] @ self.factors
        least = self.best[0][0] if len(self.best) == self.k else 1
        hopeful = np.flatnonzero(bounds >= least)
        for i in hopeful[np.argsort(-bounds[hopeful], kind="stable")]:
            if len(self.best) == self.k and bounds[i] < self.best[0][0]:
                break
            doc_id, counts, length_factor = docs[i]
            score = sum(w * impact(counts[t], length_factor) for t, w in self.weights.items() if t in counts)
            if score <= 0:
                continue
            if len(self.best) < self.k:
                heapq.heappush(self.best, (score, -doc_id))
            else:
                heapq.heappushpop(self.best, (score, -doc_id))


def _best_of_task(weights: list[dict[bytes, int]], documents: int, occurrences: int, k: int):
    """The k best documents of a task's share for each query, as (query, doc_id, score)."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = [_Query(w, k) for w in weights]
        for batch in in_slices(batches, 256):
            docs = []
            sketches = np.zeros((batch.num_rows, WIDTH))
            for doc_id, text in zip(batch.column(0).to_pylist(), _utf8(batch.column(1))):
                found = terms(text)
                if not found or doc_id is None:
                    continue
                length_factor = 10 + 90 * len(found) * documents // occurrences
                counts = Counter(found)
                impacts = {n: impact(n, length_factor) for n in set(counts.values())}
                np.maximum.at(sketches[len(docs)], np.fromiter(map(_coordinate, counts), np.int64, len(counts)),
                              np.fromiter(map(impacts.__getitem__, counts.values()), np.float64, len(counts)))
                docs.append((doc_id, counts, length_factor))
            for query in queries:
                query.rank(sketches[:len(docs)], docs)
        rows = [(i, -d, s) for i, query in enumerate(queries) for s, d in query.best]
        yield pa.RecordBatch.from_pydict({name: pa.array([r[i] for r in rows], pa.int64())
                                          for i, name in enumerate(("query", "doc_id", "score"))})
    return search


def _search_block(docs: DataFrame, items: list[tuple], k: int) -> DataFrame:
    """The k best documents for each of a block's (item_id, set of terms)."""
    wanted = frozenset().union(*(found for _, found in items))
    counted = (docs.select("text").mapInArrow(_count_terms(wanted), "term binary, documents long, occurrences long")
               .groupBy("term").agg(F.sum("documents"), F.sum("occurrences")).collect())
    totals = {None if r[0] is None else bytes(r[0]): (r[1], r[2]) for r in counted}
    documents, occurrences = totals.pop(None, (0, 0))
    rarity = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1))) for t, (held, _) in totals.items()}
    weights = [{t: rarity[t] for t in found if rarity.get(t, 0) > 0} for _, found in items]
    found = docs.select("doc_id", "text").mapInArrow(
        _best_of_task(weights, documents, occurrences, k), "query long, doc_id long, score long")
    ids = docs.sparkSession.createDataFrame(
        [(i, item_id) for i, (item_id, _) in enumerate(items)], "query long, item_id long")
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score"))


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents for each query, by exact scores.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` ``item_id`` and ``text``; other
    columns are ignored. Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.
    Equal scores rank by ascending id. Documents that share no term with a query,
    or only terms that nearly every document holds, aren't returned for it. A null or
    empty text has no terms; a document without an id is counted but never returned.
    Rows that repeat a query's id add their terms to it, each once; repeated documents rank
    one by one. Without documents or queries the result is empty.
    """
    blocks = math.ceil(queries.count() / QUERY_BLOCK)
    found = []
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text").collect()
        items: dict = {}
        for item_id, text in rows:
            items.setdefault(item_id, set()).update(terms((text or "").encode("utf-8", "surrogatepass")))
        if items:
            found.append(_search_block(docs, sorted(items.items(), key=lambda item: (item[0] is None, item[0])), k))
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found)
