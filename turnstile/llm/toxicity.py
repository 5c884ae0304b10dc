"""Toxic documents by multiple-instance learning.

Labels are known for documents, but it is single sentences that are toxic. Each
sentence gets a probability from its words, and a document is toxic unless every
one of its sentences is harmless (noisy-or). Training on document labels so
finds out which sentences offend, and the model can point at them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.common import Memo, in_slices

SAMPLE_DOCS = 12_000  # the model is trained on so many labelled documents, chosen by a hash of their id
BUCKETS = 1 << 20
_SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
_STRIP = "\"'.,;:!?()[]{}<>*#$%&|-_“”„«»…"


def _buckets(word: str) -> tuple[int, int]:
    """Buckets of a word and of its stem's beginning, whatever the case and marks around it."""
    word = word.strip(_STRIP).lower()
    hashed = lambda kind, part: xxhash.xxh32_intdigest((kind + part).encode("utf-8", "replace")) % (BUCKETS - 1)
    return hashed("w", word), hashed("s", word[:5])


def sentences(text: str | None) -> list[str]:
    return [s for s in _SENTENCE.findall(text or "") if not s.isspace()]


def noisy_or(log_odds: np.ndarray) -> float:
    """The chance that any sentence is toxic."""
    return float(-np.expm1(-np.logaddexp(0, log_odds).sum()))


class ToxicityModel:
    """Weights of buckets; other buckets weigh nothing."""

    def __init__(self, buckets: np.ndarray, weights: np.ndarray, constant: float):
        self.weights, self.constant = dict(zip(buckets.tolist(), weights.tolist())), constant
        self._words = Memo(lambda word: sum(self.weights.get(b, 0.0) for b in _buckets(word)), 500_000)

    def __reduce__(self):
        return ToxicityModel, (np.array(list(self.weights), np.int64), np.array(list(self.weights.values())), self.constant)

    def sentence_scores(self, found: list[str]) -> np.ndarray:
        """Log-odds of each sentence."""
        return np.array([self.constant + sum(map(self._words.__getitem__, s.split())) for s in found])


def train(column: np.ndarray, row: np.ndarray, document: np.ndarray, toxic: np.ndarray, weights: np.ndarray,
          passes: int = 200, penalty: float = 3e-5) -> tuple[np.ndarray, float]:
    """Fit word weights and the constant to document labels through the noisy-or.

    ``column`` and ``row`` say which weight counts in which sentence, ``document``
    has the document of each sentence, and ``weights`` where to start. No weight
    falls below zero: a sentence isn't made harmless by its other words.
    """
    constant = -6.0
    first, second = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, passes + 1):
        odds = constant + np.bincount(row, weights[column], len(document))
        chance = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        harmless = np.exp(-np.bincount(document, np.logaddexp(0, odds), len(toxic)))
        pull = np.where(toxic, -harmless / np.maximum(1 - harmless, 1e-9), 1.0)
        slope = chance * pull[document] / len(toxic)
        slopes = np.append(np.bincount(column, slope[row], len(weights)) + penalty, slope.sum())
        first, second = 0.9 * first + 0.1 * slopes, 0.99 * second + 0.01 * slopes ** 2
        move = 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-9)
        weights, constant = np.maximum(weights - move[:-1], 0.0), constant - move[-1]
    return weights, float(constant)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each bucket how many documents, and how many toxic ones, have it."""
    memo = Memo(_buckets, 300_000)
    for batch in in_slices(batches, 500):
        often, toxic = Counter(), Counter()
        for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            found = {b for word in set(text.split()) for b in memo[word]}
            often.update(found)
            if label > 0:
                toxic.update(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(often.keys(), pa.int32()), pa.array(often.values(), pa.int64()),
             pa.array([toxic[b] for b in often], pa.int64())], ["bucket", "often", "often_toxic"])


def _featurise(place: dict[int, int]):
    """The places of the wanted buckets in each document, and the sentence of each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = Memo(lambda word: [place[b] for b in _buckets(word) if b in place], 300_000)
        for batch in in_slices(batches, 500):
            columns, rows, sizes = [], [], []
            for text in batch.column(1).to_pylist():
                found = sentences(text)
                pairs = [(c, i) for i, s in enumerate(found) for c in {c for word in s.split() for c in memo[word]}]
                columns.append([c for c, _ in pairs])
                rows.append([i for _, i in pairs])
                sizes.append(len(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(columns, pa.list_(pa.int32())),
                 pa.array(rows, pa.list_(pa.int32()))], ["toxic", "sentences", "columns", "rows"])
    return run


def train_toxicity_model(labelled: DataFrame) -> ToxicityModel:
    """A model from rows of ``doc_id``, ``text`` and ``toxic`` (0 or 1).

    Trains on about ``SAMPLE_DOCS`` of them. Only words that are commoner in toxic
    documents can get a weight. Rows without a text or label are left out. Without
    any toxic document the model calls everything harmless.
    """
    rows = labelled.where("text is not null and toxic is not null").select(
        "doc_id", F.col("toxic").cast("int").alias("toxic"), "text")
    total = rows.count()
    if total > SAMPLE_DOCS:
        rows = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int((1 << 30) * SAMPLE_DOCS / total))
    rows = rows.select("toxic", "text")
    used = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("toxic") > 0).alias("toxic")).first()
    if not used["toxic"]:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), -20.0)
    base = (used["toxic"] + 0.5) / (used["n"] + 1)
    lift = (F.sum("often_toxic") + base) / (F.sum("often") + 1) / base
    telling = (rows.mapInArrow(_count_words, "bucket int, often long, often_toxic long").groupBy("bucket")
               .agg(lift.alias("lift"), F.sum("often_toxic").alias("often_toxic"))
               .where("often_toxic >= 3 and lift > 1.5").orderBy("bucket").toArrow())  # of at most BUCKETS
    buckets = telling.column("bucket").to_numpy().astype(np.int64)
    sample = rows.mapInArrow(_featurise({int(b): i for i, b in enumerate(buckets)}),
                             "toxic int, sentences long, columns array<int>, rows array<int>").toArrow()
    flat = lambda name: pa.concat_arrays([c.flatten() for c in sample.column(name).chunks]).to_numpy()
    sizes = sample.column("sentences").to_numpy()
    words = pc.list_value_length(sample.column("columns")).to_numpy()
    weights, constant = train(
        flat("columns"), flat("rows") + np.repeat(np.cumsum(sizes) - sizes, words),
        np.repeat(np.arange(len(sizes)), sizes), sample.column("toxic").to_numpy() > 0,
        0.5 * np.log(telling.column("lift").to_numpy()))
    return ToxicityModel(buckets[weights > 0], weights[weights > 0], constant)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every document and locate its offending sentences.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns for
    each row ``doc_id``, ``score`` (0 to 1) and ``offending`` (the sentences that are
    likelier toxic than not, with their scores). Null and empty texts have no
    sentences and score 0. Rows are scored by their text alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("sentence", pa.string()), ("score", pa.float64())]))
        for batch in in_slices(batches):
            scores, offending = [], []
            for text in batch.column(1).to_pylist():
                found = sentences(text)
                odds = model.sentence_scores(found)
                scores.append(noisy_or(odds) if found else 0.0)
                offending.append([{"sentence": found[i].strip(), "score": float(1 / (1 + np.exp(-odds[i])))}
                                  for i in np.flatnonzero(odds > 0)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(offending, kind)],
                                             ["doc_id", "score", "offending"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double, offending array<struct<sentence:string,score:double>>")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``; all columns stay as they are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            odds = (model.sentence_scores(sentences(text)) for text in batch.column("text").to_pylist())
            yield batch.filter(pa.array([not len(o) or noisy_or(o) < threshold for o in odds], pa.bool_()))
    return docs.mapInArrow(run, docs.schema)
